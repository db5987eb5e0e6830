"""Dry runs of the jobs that create the store or update forecasts. Writes go to a working copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit

from shelfcast.frames import union_all
from shelfcast.models.trees import TreeModel
from shelfcast.operators import reports
from shelfcast.operators.quality import null_counts
from shelfcast.plans import late_actuals, month_end, publishing
from shelfcast.queries.scoring import score_features
from shelfcast.queries.sql_parts import (
    BATCHES,
    KNOWN_ITEM_PREDICATE,
    KNOWN_SHOP_PREDICATE,
    LATEST_REPORTS,
    PAIRED_FEATURES,
    SCORED_FEATURES,
    expected_errors_sql,
    score_features_sql,
    stored_column_sql,
)
from shelfcast.schemas import (
    DEFAULT_MONTH,
    FEATURES,
    FORECASTS,
    GROUND_TRUTH,
    KEYED_ACTUALS,
    MODEL_LEAVES,
    MONTH,
    PAIR,
    PRODUCTS,
    SHELF_PRICES,
    SHOPS,
    STORE_TABLES,
)
from shelfcast.scratch import materialize
from shelfcast.sources.snapshot import Snapshot

WITHDRAWN_MONTH = "2025-06-01"


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the snapshot into a new store, rerun store creation, and return row and null counts."""
    store = Snapshot(spark, data_dir).working_copy(*STORE_TABLES).create()
    return union_all(
        null_counts(store.read(table)).select(lit(table.name).alias("table_name"), "*")
        for table in STORE_TABLES
    )


CREATE_STORE_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
           count(*) - count({stored_column_sql(name)}) AS n_null
    FROM {table.name}
    """ for table in STORE_TABLES for name in table.columns)


def publish_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every batch and return the run log with each batch's status and row counts."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_copy(SHOPS, PRODUCTS, FORECASTS)
    model = TreeModel.from_table(snapshot.read(MODEL_LEAVES))
    publishing.publish_batches(
        store, model, snapshot.read(FEATURES), snapshot.read(GROUND_TRUTH)
    )
    return store.read(publishing.PUBLISH_RUNS).drop("target_column", "run_at")


PUBLISH_RUN_COUNTS_SQL = f"""
SELECT forecast_month, status, rows_read, truth_rows,
       if(status = 'published', coalesce(n_stored, 0), 0) AS rows_replaced,
       if(status = 'published', rows_read, 0) AS rows_written,
       if(status = 'published', batch_rmse, NULL) AS global_rmse
FROM {BATCHES}
JOIN (
    SELECT forecast_month, sqrt(avg(rmse ** 2)) AS batch_rmse
    FROM {PAIRED_FEATURES} GROUP BY forecast_month
) USING (forecast_month)
LEFT JOIN (
    SELECT forecast_month, count(*) AS n_stored FROM forecasts GROUP BY forecast_month
) USING (forecast_month)
"""


def publish_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every batch, quarantining invalid rows, and return each feature row's outcome."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_copy(SHOPS, PRODUCTS, FORECASTS)
    model = TreeModel.from_table(snapshot.read(MODEL_LEAVES))
    features = snapshot.read(FEATURES)
    ground_truth = snapshot.read(GROUND_TRUTH)
    outcomes = publishing.publish_by_row(store, model, features, ground_truth)
    return outcomes.select(
        "row_pos", MONTH, *PAIR, "predicted", "actual", "rmse", "outcome"
    )


PUBLISH_WITH_QUARANTINE_SQL = f"""
SELECT row_pos, forecast_month, item_id, shop_id, predicted, actual, rmse,
       CASE WHEN NOT {KNOWN_ITEM_PREDICATE} THEN 'bad_item' WHEN NOT {KNOWN_SHOP_PREDICATE} THEN 'bad_shop'
            ELSE 'published' END AS outcome
FROM {PAIRED_FEATURES}
"""


def republish_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecasts that publishing would add, remove or replace, without writing."""
    forecasts = Snapshot(spark, data_dir).forecasts
    return reports.republish_diff(forecasts, score_features(spark, data_dir))


REPUBLISH_DIFF_SQL = f"""
SELECT forecast_month, item_id, shop_id,
       coalesce(o.n_rows, 0) AS old_rows, coalesce(n.n_rows, 0) AS new_rows,
       o.units AS old_units, n.units AS new_units,
       CASE WHEN o.n_rows IS NULL THEN 'added' WHEN n.n_rows IS NULL THEN 'removed'
            ELSE 'replaced' END AS outcome
FROM (
    SELECT forecast_month, item_id, shop_id, count(*) AS n_rows, sum(predicted) AS units
    FROM forecasts WHERE forecast_month IN (SELECT forecast_month FROM features) GROUP BY ALL
) o FULL JOIN (
    SELECT forecast_month, item_id, shop_id, count(*) AS n_rows, sum(predicted) AS units
    FROM {SCORED_FEATURES} WHERE item_id IS NOT NULL AND shop_id IS NOT NULL GROUP BY ALL
) n USING (forecast_month, item_id, shop_id)
"""


def clear_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the forecasts for one date and return row counts per date before and after."""
    store = Snapshot(spark, data_dir).working_copy(FORECASTS)
    counts_before = materialize(
        store.forecasts.groupBy(MONTH).agg(count("*").alias("rows_before"))
    )
    publishing.withdraw_month(store, WITHDRAWN_MONTH)
    rows_after = coalesce("n_rows", lit(0)).alias("rows_after")
    joined = counts_before.join(
        reports.summarize_stored_months(store.forecasts), MONTH, "left"
    )
    return joined.select(MONTH, "rows_before", rows_after, "total_predicted")


CLEAR_MONTH_SQL = f"""
SELECT forecast_month, count(*) AS rows_before,
       count(*) FILTER (forecast_month <> DATE '{WITHDRAWN_MONTH}') AS rows_after,
       sum(predicted) FILTER (forecast_month <> DATE '{WITHDRAWN_MONTH}') AS total_predicted
FROM forecasts
GROUP BY forecast_month
"""


def merge_late_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving actuals from sales reports and return every forecast with its outcome."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_copy(FORECASTS)
    changes = late_actuals.merge_late_actuals(store, snapshot.read(KEYED_ACTUALS))
    return (
        store.forecasts.select("forecast_id", MONTH, "predicted", "actual", "rmse")
        .join(changes.select("forecast_id", "outcome"), "forecast_id", "left")
        .fillna({"outcome": "unchanged"})
    )


MERGE_LATE_ACTUALS_SQL = f"""
SELECT forecast_id, forecast_month, predicted, coalesce(units, f.actual) AS actual,
       abs(predicted - coalesce(units, f.actual)) AS rmse,
       CASE WHEN units IS NULL OR units = f.actual THEN 'unchanged'
            WHEN f.actual IS NULL THEN 'filled' ELSE 'corrected' END AS outcome
FROM forecasts f LEFT JOIN {LATEST_REPORTS} USING (item_id, shop_id, forecast_month)
"""


def close_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the month-end pipeline and return next month's forecasts with expected errors."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_copy(SHOPS, PRODUCTS, FORECASTS)
    model = TreeModel.from_table(snapshot.read(MODEL_LEAVES))
    sales = snapshot.read(KEYED_ACTUALS)
    prices = snapshot.read(SHELF_PRICES)
    month_end.close_month(store, DEFAULT_MONTH, sales, prices, model)
    return store.read(month_end.FINANCE_OUTLOOK)


CLOSE_MONTH_SQL = f"""
WITH merged AS (
    SELECT f.* REPLACE (coalesce(units, f.actual) AS actual),
           date_diff('month', forecast_month, DATE '{DEFAULT_MONTH}') AS age
    FROM forecasts f LEFT JOIN {LATEST_REPORTS} USING (item_id, shop_id, forecast_month)
), lags AS (
    SELECT item_id, shop_id,
           avg(actual) FILTER (age = 1) AS units_lag_1, avg(actual) FILTER (age = 2) AS units_lag_2,
           avg(actual) FILTER (age = 3) AS units_lag_3,
           avg(actual) FILTER (age = 12) AS units_lag_12
    FROM merged GROUP BY item_id, shop_id
), prices AS (
    SELECT *, date_diff('month', price_month, DATE '{DEFAULT_MONTH}') AS age FROM shelf_prices
    QUALIFY price_id = max(price_id) OVER (PARTITION BY item_id, shop_id, age)
), batch AS (
    SELECT item_id, shop_id, row_number() OVER (ORDER BY item_id, shop_id) AS row_no,
           month(DATE '{DEFAULT_MONTH}') AS month_of_year,
           date_diff('month', p.on_sale_since, DATE '{DEFAULT_MONTH}') AS months_on_sale,
           units_lag_1, units_lag_2, units_lag_3, units_lag_12, item_mean_lag_1, p.list_price,
           CASE WHEN isfinite(p.sale_price) AND isfinite(q.sale_price) AND q.sale_price <> 0
                THEN p.sale_price / q.sale_price END AS price_ratio, p.promo_days
    FROM (FROM prices WHERE age = 0) p
    LEFT JOIN (FROM prices WHERE age = 1) q USING (item_id, shop_id)
    LEFT JOIN lags USING (item_id, shop_id)
    LEFT JOIN (
        SELECT item_id, avg(units_lag_1) AS item_mean_lag_1 FROM lags GROUP BY item_id
    ) USING (item_id)
), afterwards AS (
    SELECT forecast_id, item_id, shop_id, forecast_month, predicted, actual
    FROM merged WHERE age > 0
    UNION ALL
    SELECT (SELECT coalesce(max(forecast_id), 0) FROM forecasts) + row_no, item_id, shop_id,
           DATE '{DEFAULT_MONTH}', predicted, NULL
    FROM {score_features_sql("batch")} WHERE {KNOWN_ITEM_PREDICATE} AND {KNOWN_SHOP_PREDICATE}
)
SELECT item_id, shop_id, forecast_id, forecast_month, predicted, 'v1.0' AS model_version,
       expected_error, basis
FROM {expected_errors_sql("afterwards")}
WHERE forecast_month = DATE '{DEFAULT_MONTH}'
"""
