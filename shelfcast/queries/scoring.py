"""Queries for feature scoring and model evaluation. None of them publish results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.cells import parse_month
from shelfcast.models.trees import TreeModel
from shelfcast.operators import actuals, scoring
from shelfcast.operators.batches import filter_by_months
from shelfcast.operators.model_comparison import compare_models
from shelfcast.plans.training import train_model
from shelfcast.queries.sql_parts import (
    BATCHES,
    LATEST_REPORTS,
    PAIRED_FEATURES,
    SCORED_FEATURES,
    score_features_sql,
)
from shelfcast.schemas import (
    DEFAULT_MONTH,
    FEATURES,
    GROUND_TRUTH,
    KEYED_ACTUALS,
    MODEL_LEAVES,
    MONTH,
    PAIR,
)
from shelfcast.scratch import create_temp_dir
from shelfcast.sources.snapshot import Snapshot

MONTHS_AHEAD = 6


def score_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score features with the current tree model, returning raw scores and scores clipped at 0."""
    snapshot = Snapshot(spark, data_dir)
    model = TreeModel.from_table(snapshot.read(MODEL_LEAVES))
    return scoring.score(snapshot.read(FEATURES), model)


SCORE_FEATURES_SQL = f"""
SELECT row_pos, forecast_month, item_id, shop_id, raw_score, predicted FROM {SCORED_FEATURES}
"""


def attach_actuals_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join features to ground truth by row position within each batch."""
    snapshot = Snapshot(spark, data_dir)
    joined_df = actuals.attach_by_position(
        snapshot.read(FEATURES), snapshot.read(GROUND_TRUTH)
    )
    return joined_df.select("row_pos", MONTH, "row_no", *PAIR, "actual")


ATTACH_ACTUALS_BY_POSITION_SQL = f"""
SELECT row_pos, forecast_month, row_no, item_id, shop_id, actual
FROM {PAIRED_FEATURES} JOIN {BATCHES} USING (forecast_month)
WHERE status <> 'length_mismatch'
"""


def attach_actuals_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join scored features to reported sales on item, shop and forecast date."""
    reports_df = Snapshot(spark, data_dir).read(KEYED_ACTUALS)
    evaluated_df = actuals.attach_by_key(score_features(spark, data_dir), reports_df)
    return evaluated_df.select("row_pos", MONTH, *PAIR, "predicted", "actual", "rmse")


ATTACH_ACTUALS_BY_KEY_SQL = f"""
SELECT row_pos, forecast_month, item_id, shop_id, predicted,
       units AS actual, abs(predicted - units) AS rmse
FROM {SCORED_FEATURES} LEFT JOIN {LATEST_REPORTS} USING (item_id, shop_id, forecast_month)
"""


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each saved model version on each batch with usable ground truth."""
    snapshot = Snapshot(spark, data_dir)
    models = TreeModel.all_versions(snapshot.read(MODEL_LEAVES))
    return compare_models(snapshot.read(FEATURES), snapshot.read(GROUND_TRUTH), models)


COMPARE_MODEL_VERSIONS_SQL = f"""
WITH trials AS (
    SELECT * EXCLUDE (raw_score, predicted, rmse),
           unnest((SELECT list(DISTINCT model_version) FROM model_leaves)) AS model_version
    FROM {PAIRED_FEATURES} JOIN {BATCHES} USING (forecast_month)
    WHERE truth_rows = rows_read
)
SELECT forecast_month, model_version, count(*) AS n_scored,
       count(*) FILTER (raw_score < 0) AS n_clipped, count(actual) AS n_evaluated,
       sqrt(avg((predicted - actual) ** 2)) AS global_rmse, avg(abs(predicted - actual)) AS mae
FROM {score_features_sql("trials", "f.model_version")}
GROUP BY forecast_month, model_version
"""


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the default month's batch six months ahead, using predictions as lag features."""
    snapshot = Snapshot(spark, data_dir)
    model = TreeModel.from_table(snapshot.read(MODEL_LEAVES))
    batch_df = filter_by_months(snapshot.read(FEATURES), [parse_month(DEFAULT_MONTH)])
    forecasts_df = scoring.forecast_recursively(batch_df, model, MONTHS_AHEAD)
    return forecasts_df.select("row_pos", "horizon", *PAIR, MONTH, "predicted")


def _next_step_sql(horizon: int) -> str:
    features_sql = f"""(
        SELECT * EXCLUDE (raw_score, predicted) REPLACE (
            predicted AS units_lag_1, s.units_lag_1 AS units_lag_2, s.units_lag_2 AS units_lag_3,
            month(s.forecast_month + INTERVAL 1 MONTH) AS month_of_year,
            (s.forecast_month + INTERVAL 1 MONTH)::DATE AS forecast_month, {horizon} AS horizon)
        FROM step_{horizon - 1} s
    )"""
    return f"step_{horizon} AS {score_features_sql(features_sql)}"


RECURSIVE_FORECAST_SQL = f"""
WITH batch AS (SELECT *, 1 AS horizon FROM features WHERE forecast_month = DATE '{DEFAULT_MONTH}'),
step_1 AS {score_features_sql("batch")},
{", ".join(_next_step_sql(horizon) for horizon in range(2, MONTHS_AHEAD + 1))}
SELECT row_pos, horizon, item_id, shop_id, forecast_month, predicted
FROM ({" UNION ALL ".join(f"FROM step_{horizon}" for horizon in range(1, MONTHS_AHEAD + 1))})
"""


def train_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, and return its predictions for the held-out latest batch."""
    snapshot = Snapshot(spark, data_dir)
    model_path = f"{create_temp_dir(spark, 'model')}/linear"
    holdout_df = train_model(
        snapshot.read(FEATURES), snapshot.read(GROUND_TRUTH), model_path
    )
    return holdout_df.select("row_pos", *PAIR, "actual", "predicted")
