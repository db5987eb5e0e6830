"""History queries per item-shop pair: lag features, bias streaks and expected errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import history
from shelfcast.queries.sql_parts import expected_errors_sql
from shelfcast.schemas import DEFAULT_MONTH
from shelfcast.sources.snapshot import Snapshot


def next_month_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next month's sales lag features from stored actuals for each active item-shop pair."""
    return history.build_lag_features(
        Snapshot(spark, data_dir).forecasts, DEFAULT_MONTH
    )


NEXT_MONTH_LAGS_SQL = f"""
SELECT DATE '{DEFAULT_MONTH}' AS forecast_month, item_id, shop_id,
       month(DATE '{DEFAULT_MONTH}')::INTEGER AS month_of_year,
       avg(actual) FILTER (age = 1) AS units_lag_1, avg(actual) FILTER (age = 2) AS units_lag_2,
       avg(actual) FILTER (age = 3) AS units_lag_3, avg(actual) FILTER (age = 12) AS units_lag_12,
       avg(units_lag_1) OVER (PARTITION BY item_id) AS item_mean_lag_1
FROM (
    SELECT item_id, shop_id, actual,
           date_diff('month', forecast_month, DATE '{DEFAULT_MONTH}') AS age
    FROM forecasts
)
WHERE actual IS NOT NULL AND age BETWEEN 1 AND 12
GROUP BY item_id, shop_id
"""


def bias_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find over- or under-forecast streaks of six or more months for each item-shop pair."""
    return history.find_bias_streaks(Snapshot(spark, data_dir).forecasts)


BIAS_STREAKS_SQL = """
WITH months AS (
    SELECT item_id, shop_id, date_trunc('month', forecast_month)::DATE AS month_start,
           sum(predicted - actual) AS error, sign(round(error, 6)) AS side
    FROM forecasts WHERE isfinite(predicted - actual)
    GROUP BY item_id, shop_id, month_start
), marked AS (
    SELECT *, coalesce(side <> lag(side) OVER series
                  OR date_diff('month', lag(month_start) OVER series, month_start) > 1,
              true) AS starts
    FROM months WINDOW series AS (PARTITION BY item_id, shop_id ORDER BY month_start)
)
SELECT item_id, shop_id, if(side > 0, 'over', 'under') AS direction,
       min(month_start) AS first_month, max(month_start) AS last_month,
       count(*) AS n_months, sum(error) AS net_error
FROM (
    SELECT *, count_if(starts) OVER (PARTITION BY item_id, shop_id ORDER BY month_start) AS run
    FROM marked
)
WHERE side <> 0
GROUP BY item_id, shop_id, side, run
HAVING count(*) >= 6
"""


def expected_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the error of each forecast that has no actual yet."""
    snapshot = Snapshot(spark, data_dir)
    return history.estimate_errors(snapshot.forecasts, snapshot.products)


EXPECTED_ERRORS_SQL = f"FROM {expected_errors_sql('forecasts')}"
