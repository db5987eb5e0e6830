"""Model evaluation queries: error metrics for the stored forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import baselines, evaluation, scatter
from shelfcast.queries.sql_parts import CATEGORIZED_FORECASTS
from shelfcast.sources.snapshot import Snapshot

CALIBRATION_TEST_START = "2025-10-01"

EVALUATED_FORECASTS = (
    f"(SELECT * FROM {CATEGORIZED_FORECASTS} WHERE actual IS NOT NULL)"
)


def _load_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    snapshot = Snapshot(spark, data_dir)
    return snapshot.forecasts, snapshot.products


def category_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by mean forecast error, highest first."""
    return evaluation.rank_categories(
        evaluation.category_errors(*_load_tables(spark, data_dir))
    )


CATEGORY_ERRORS_SQL = f"""
SELECT category, count(*) AS n_forecasts, avg(rmse) AS model_rmse,
       avg(abs(predicted - actual)) AS model_mae,
       row_number() OVER (ORDER BY round(avg(rmse), 6) DESC, category NULLS LAST) AS row_no
FROM {EVALUATED_FORECASTS}
GROUP BY category
"""


def evaluation_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the macro-averaged (unweighted) category errors and the category count."""
    return evaluation.macro_average_errors(
        evaluation.category_errors(*_load_tables(spark, data_dir))
    )


EVALUATION_KPIS_SQL = f"""
SELECT avg(model_rmse) AS mean_rmse, avg(model_mae) AS mean_mae, count(*) AS n_categories
FROM ({CATEGORY_ERRORS_SQL})
"""


def monthly_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The true root mean squared error of each published date and model version."""
    return evaluation.monthly_errors(Snapshot(spark, data_dir).forecasts)


MONTHLY_RMSE_SQL = """
SELECT forecast_month, model_version, count(*) AS n_forecasts, count(actual) AS n_evaluated,
       sqrt(avg((predicted - actual) ** 2)) AS global_rmse,
       avg(abs(predicted - actual)) AS mae, avg(predicted - actual) AS bias
FROM forecasts
GROUP BY forecast_month, model_version
"""


def shop_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecast errors per shop and per city."""
    snapshot = Snapshot(spark, data_dir)
    return evaluation.shop_errors(snapshot.forecasts, snapshot.shops)


SHOP_ERRORS_SQL = """
SELECT split_part(shop_name, ' ', 1) AS city, shop_id, count(*) AS n_forecasts,
       sqrt(avg((predicted - actual) ** 2)) AS global_rmse,
       avg(abs(predicted - actual)) AS mae, avg(predicted - actual) AS bias
FROM forecasts JOIN shops USING (shop_id)
WHERE actual IS NOT NULL
GROUP BY GROUPING SETS ((city, shop_id), (city))
"""


def category_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month error trend for each category."""
    return evaluation.category_error_trend(*_load_tables(spark, data_dir))


CATEGORY_ERROR_TREND_SQL = f"""
WITH errors AS (
    SELECT category, date_trunc('month', forecast_month)::DATE AS month_start, rmse
    FROM {EVALUATED_FORECASTS}
)
SELECT m.category, m.month_start,
       count(*) FILTER (e.month_start = m.month_start) AS n_forecasts,
       avg(rmse) FILTER (e.month_start = m.month_start) AS mae,
       avg(rmse) FILTER (e.month_start = m.month_start - INTERVAL 1 MONTH) AS previous_mae,
       avg(rmse) AS trailing_mae
FROM (SELECT DISTINCT category, month_start FROM errors) m
JOIN errors e ON e.category IS NOT DISTINCT FROM m.category
    AND e.month_start BETWEEN m.month_start - INTERVAL 2 MONTH AND m.month_start
GROUP BY m.category, m.month_start
"""


def worst_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the highest forecast error in each category."""
    return evaluation.worst_products(*_load_tables(spark, data_dir))


WORST_PRODUCTS_SQL = f"""
SELECT item_id, category,
       row_number() OVER (
           PARTITION BY category ORDER BY round(avg(rmse), 6) DESC, item_id) AS row_no,
       product, count(*) AS n_forecasts, avg(rmse) AS mae
FROM {EVALUATED_FORECASTS}
GROUP BY item_id, category, product
QUALIFY row_no <= 10
"""


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the absolute error for each category."""
    return evaluation.error_quantiles(*_load_tables(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 2,000 evaluated forecasts by key for the predicted vs. actual plot."""
    return scatter.sample_points_by_key(*_load_tables(spark, data_dir))


SCATTER_SAMPLE_SQL = f"""
SELECT *, max(greatest(predicted, actual)) OVER () AS axis_max
FROM (
    SELECT row_number() OVER (
               ORDER BY item_id, shop_id, forecast_month, predicted, actual) AS row_no,
           predicted, actual, category
    FROM {EVALUATED_FORECASTS}
    QUALIFY row_no <= 2000
)
"""


def random_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of 2,000 evaluated forecasts for plotting."""
    return scatter.sample_points_by_hash(*_load_tables(spark, data_dir))


def naive_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model with a naive baseline (the previous month's sales) per category."""
    return baselines.compare_with_naive_baseline(*_load_tables(spark, data_dir))


NAIVE_BASELINE_COMPARISON_SQL = f"""
SELECT category, count(*) AS n_compared,
       sqrt(avg((predicted - actual) ** 2)) AS model_rmse,
       sqrt(avg((naive - actual) ** 2)) AS naive_rmse,
       avg(abs(predicted - actual)) AS model_mae, avg(abs(naive - actual)) AS naive_mae,
       model_rmse / nullif(naive_rmse, 0) AS rmse_ratio
FROM (
    SELECT *, (
        SELECT avg(actual) FROM forecasts p
        WHERE p.item_id = f.item_id AND p.shop_id = f.shop_id
          AND date_diff('month', p.forecast_month, f.forecast_month) = 1
    ) AS naive
    FROM {EVALUATED_FORECASTS} f
)
WHERE naive IS NOT NULL
GROUP BY category
"""


def calibrate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear calibration per category and evaluate it on the held-out latest months."""
    return baselines.calibrate_categories(
        *_load_tables(spark, data_dir), CALIBRATION_TEST_START
    )


CALIBRATE_CATEGORIES_SQL = f"""
WITH finite AS (
    SELECT *, forecast_month < DATE '{CALIBRATION_TEST_START}' AS trains
    FROM {EVALUATED_FORECASTS} WHERE isfinite(predicted) AND isfinite(actual)
), lines AS (
    SELECT category, count(DISTINCT predicted) FILTER (trains) > 1 AS can_fit,
           if(can_fit, regr_slope(actual, predicted) FILTER (trains), 1) AS slope,
           if(can_fit, regr_intercept(actual, predicted) FILTER (trains), 0) AS intercept
    FROM finite GROUP BY category
)
SELECT l.category, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
       slope, intercept,
       sqrt(avg((predicted - actual) ** 2) FILTER (NOT trains)) AS rmse_before,
       sqrt(avg((greatest(intercept + slope * predicted, 0) - actual) ** 2) FILTER (NOT trains))
           AS rmse_after
FROM finite f JOIN lines l ON f.category IS NOT DISTINCT FROM l.category
GROUP BY l.category, slope, intercept
"""
