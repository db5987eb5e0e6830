"""Spark ML pipeline wrapper for forecast models, and linear regression training."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from shelfcast.functions.cells import is_finite, quote_name
from shelfcast.models.base import RAW_SCORE

PREDICTION = "prediction"
# Minimal L2 regularization to keep the fit solvable when features are collinear.
RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class SparkMlModel:
    """A fitted pipeline that reads the named inputs and adds a ``prediction`` column."""

    version: str
    pipeline: PipelineModel

    def add_scores(self, rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
        input_df = rows.select(struct("*").alias("_row"), *map(quote_name, inputs))
        score = col(PREDICTION).cast("double").alias(RAW_SCORE)
        return self.pipeline.transform(input_df).select("_row.*", score)


def fit_linear_pipeline(
    train_df: DataFrame, inputs: Sequence[str], label: str
) -> PipelineModel:
    """Fit a linear regression of ``label`` on ``inputs``, using rows with a finite label.

    Missing or infinite inputs are imputed with 0 and flagged in a per-feature indicator column, so
    the model learns their effect. Predictions are always finite, and 0 without training rows.
    """
    labelled_df = train_df.filter(is_finite(col(label))).select(
        label, *map(quote_name, inputs)
    )
    feature_exprs = {}
    for index, name in enumerate(inputs):
        value = f"try_cast({quote_name(name)} AS double)"
        feature_exprs[f"_value_{index}"] = f"IF({_is_finite(value)}, {value}, 0D)"
        feature_exprs[f"_absent_{index}"] = f"IF({_is_finite(value)}, 0D, 1D)"
    stages = [
        _add_columns(feature_exprs),
        VectorAssembler(inputCols=list(feature_exprs), outputCol="_terms"),
        LinearRegression(
            featuresCol="_terms",
            labelCol=label,
            predictionCol="_fit",
            regParam=RIDGE_PENALTY,
        ),
        _add_columns({PREDICTION: f"IF({_is_finite('_fit')}, _fit, 0D)"}),
    ]
    if labelled_df.isEmpty():
        return PipelineModel([_add_columns({PREDICTION: "0D"})])
    return Pipeline(stages=stages).fit(labelled_df)


def _is_finite(expr: str) -> str:
    return f"abs({expr}) < double('inf')"


def _add_columns(columns: dict[str, str]) -> SQLTransformer:
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")
