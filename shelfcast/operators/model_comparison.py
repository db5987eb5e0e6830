"""Backtest candidate models on batches that have ground truth before switching models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, inline, lit, struct

from shelfcast.functions.derived import absolute_error
from shelfcast.functions.metrics import root_mean_square
from shelfcast.models.base import RAW_SCORE, Model
from shelfcast.operators.actuals import join_actuals_by_position
from shelfcast.operators.batches import filter_by_months, count_batch_rows
from shelfcast.operators.scoring import add_predictions, feature_columns
from shelfcast.schemas import MONTH

SCORE_SCHEMA = "struct<model_version:string,raw_score:double,predicted:double>"


def compare_models(
    features: DataFrame, ground_truth: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Compute error metrics per batch and model version. ``n_clipped`` counts negative raw scores.

    All models score in one pass, and the ground truth is joined only once.
    """
    batch_sizes = count_batch_rows(features, ground_truth)
    feature_cols = feature_columns(features)
    df = filter_by_months(
        features, [size.month for size in batch_sizes if size.can_pair]
    )
    score_structs = []
    for index, model in enumerate(models):
        renames = {RAW_SCORE: f"_score_{index}", "predicted": f"_predicted_{index}"}
        df = add_predictions(df, model, feature_cols).withColumnsRenamed(renames)
        score_structs.append(
            struct(lit(model.version), *renames.values()).cast(SCORE_SCHEMA)
        )
    return (
        join_actuals_by_position(df, ground_truth, batch_sizes)
        .select(
            MONTH,
            "actual",
            inline(array(*score_structs).cast(f"array<{SCORE_SCHEMA}>")),
        )
        .groupBy(MONTH, "model_version")
        .agg(
            count("*").alias("n_scored"),
            count_if(col(RAW_SCORE) < 0).alias("n_clipped"),
            count(absolute_error()).alias("n_evaluated"),
            root_mean_square(absolute_error()).alias("global_rmse"),
            avg(absolute_error()).alias("mae"),
        )
    )
