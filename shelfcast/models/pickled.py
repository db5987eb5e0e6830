"""Score rows with a pickled Python model, such as a scikit-learn estimator.

Unpickling can execute arbitrary code, so only load trusted files.
"""

from __future__ import annotations

import io
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, struct

from shelfcast import filesystem
from shelfcast.errors import InputError
from shelfcast.functions.cells import quote_name
from shelfcast.models.base import RAW_SCORE

MAX_MODEL_BYTES = 512 * 1024 * 1024


@dataclass(frozen=True)
class PickledModel:
    """A model whose ``predict`` maps a pandas DataFrame of named inputs to one value per row.

    The file is unpickled only on the executors, once per task, using joblib if available.
    """

    version: str
    content: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: str) -> Self:
        size = filesystem.file_size(spark, path)
        if not 0 < size <= MAX_MODEL_BYTES:
            raise InputError(
                f"{path} has {size} bytes; a model may have 1 to {MAX_MODEL_BYTES}"
            )
        file = (
            spark.read.format("binaryFile").load(filesystem.escape_glob(path)).first()
        )
        return cls(version, spark.sparkContext.broadcast(bytes(file.content)))

    def add_scores(self, rows: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        content = self.content

        @pandas_udf("double")
        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            try:
                from joblib import load
            except ImportError:
                load = pickle.load
            model = load(io.BytesIO(content.value))
            for batch in batches:
                scores = np.asarray(model.predict(batch), dtype=float)
                if scores.shape not in ((len(batch),), (len(batch), 1)):
                    raise ValueError(
                        f"The model must return one value per row, not {scores.shape} "
                        f"for {len(batch)} rows"
                    )
                yield pd.Series(scores.reshape(-1))

        return rows.withColumn(RAW_SCORE, predict(struct(*map(quote_name, input_cols))))
