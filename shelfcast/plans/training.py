"""Train a model for the publishing job, for teams that do not supply their own."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.cells import is_finite
from shelfcast.functions.derived import absolute_error
from shelfcast.functions.metrics import root_mean_square
from shelfcast.models.base import RAW_SCORE
from shelfcast.models.loading import load_model
from shelfcast.models.spark_ml import fit_linear_pipeline
from shelfcast.operators.actuals import join_actuals_by_position
from shelfcast.operators.batches import filter_by_months, count_batch_rows
from shelfcast.operators.scoring import add_predictions, feature_columns
from shelfcast.scratch import materialize

log = logging.getLogger(__name__)


def train_model(
    features_df: DataFrame, truth_df: DataFrame, model_path: str
) -> DataFrame:
    """Fit on batches with usable ground truth, holding out the latest, and save to ``model_path``.

    The saved model is reloaded the same way as in publishing and used to score the holdout batch.
    Returns the holdout rows with ``actual`` and ``predicted``.
    """
    spark = features_df.sparkSession
    feature_cols = feature_columns(features_df)
    sizes = count_batch_rows(features_df, truth_df)
    months = [size.month for size in sizes if size.can_pair]
    labelled_df = materialize(
        join_actuals_by_position(filter_by_months(features_df, months), truth_df, sizes)
    )

    pipeline = fit_linear_pipeline(
        filter_by_months(labelled_df, months[:-1]), feature_cols, "actual"
    )
    pipeline.write().session(spark).save(model_path)

    model = load_model(spark, model_path)
    holdout_df = add_predictions(
        filter_by_months(labelled_df, months[-1:]), model, feature_cols
    )
    (rmse,) = (
        holdout_df.filter(is_finite(col("actual")))
        .agg(root_mean_square(absolute_error()))
        .first()
    )
    log.info(
        "Saved a model at %s; held-out root mean squared error %s", model_path, rmse
    )
    return holdout_df.drop(*feature_cols, RAW_SCORE)
