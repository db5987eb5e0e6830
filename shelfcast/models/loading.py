"""Load a saved model in any supported format."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from shelfcast import filesystem
from shelfcast.errors import InputError
from shelfcast.models.base import Model
from shelfcast.models.pickled import PickledModel
from shelfcast.models.spark_ml import SparkMlModel
from shelfcast.models.trees import TreeModel
from shelfcast.schemas import DEFAULT_MODEL_VERSION, MAX_MODEL_VERSION, MODEL_LEAVES


def load_model(
    spark: SparkSession,
    path: str,
    version: str = DEFAULT_MODEL_VERSION,
    allow_empty: bool = False,
) -> Model:
    """Load a Spark ML pipeline directory, a Parquet table of tree leaves, or a pickled object.

    ``version`` labels the model's forecasts and selects the model from a table of leaves. A
    version without leaves would always predict 0, so it is rejected unless ``allow_empty`` is set.
    """
    if len(version) > MAX_MODEL_VERSION:
        raise InputError(f"A model version has at most {MAX_MODEL_VERSION} characters")
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"No model at {path}")
    is_directory = filesystem.is_directory(spark, path)
    if is_directory and filesystem.exists(spark, f"{path}/metadata"):
        return SparkMlModel(version, PipelineModel.read().session(spark).load(path))
    if is_directory or path.endswith(".parquet"):
        model = TreeModel.from_table(
            spark.read.schema(MODEL_LEAVES.schema).parquet(path), version
        )
        if not model.leaves and not allow_empty:
            raise InputError(f"{path} holds no model of version {version!r}")
        return model
    return PickledModel.load(spark, path, version)
