"""Finance reports, exports and parameterized ad hoc queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.frames import union_all
from shelfcast.operators import reports
from shelfcast.plans import exports
from shelfcast.queries.sql_parts import CATEGORIZED_FORECASTS, NAMED_FORECASTS
from shelfcast.scratch import create_temp_dir
from shelfcast.sources.snapshot import Snapshot

EXPORT_MONTH = "2025-12-01"
PREVIEW_MONTH = "2025-10-01"
PREVIEW_CATEGORY = "Kids' Books"

REPORT_ROW_NUMBER = """row_number() OVER (
    ORDER BY category NULLS LAST, product, item_id, shop, predicted, rmse NULLS LAST)"""


def recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest twelve forecast dates for the export's month picker."""
    return reports.recent_months(Snapshot(spark, data_dir).forecasts)


RECENT_MONTHS_SQL = """
SELECT forecast_month, row_number() OVER (ORDER BY forecast_month DESC) AS row_no
FROM forecasts
GROUP BY forecast_month
QUALIFY row_no <= 12
"""


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 rows of one category's monthly report, with the total row count."""
    snapshot = Snapshot(spark, data_dir)
    report = reports.report_rows(
        snapshot.forecasts,
        snapshot.products,
        snapshot.shops,
        PREVIEW_MONTH,
        PREVIEW_CATEGORY,
    )
    return reports.preview_report(report)


REPORT_PREVIEW_SQL = f"""
SELECT {REPORT_ROW_NUMBER} AS row_no, item_id, product, category, shop, forecast_month,
       predicted AS forecast_units, rmse AS estimated_error, count(*) OVER () AS total_rows
FROM {NAMED_FORECASTS}
WHERE forecast_month = DATE '{PREVIEW_MONTH}' AND category = $${PREVIEW_CATEGORY}$$
QUALIFY row_no <= 50
"""


def export_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one month's report for all products to CSV and read it back."""
    output_dir = create_temp_dir(spark, "export")
    export = exports.export_monthly_report(
        Snapshot(spark, data_dir), EXPORT_MONTH, output_dir
    )
    return exports.read_export(spark, export)


EXPORT_MONTHLY_REPORT_SQL = f"""
SELECT row_no, item_id, nullif(product, '') AS product, nullif(category, '') AS category,
       nullif(shop, '') AS shop, forecast_month,
       predicted AS forecast_units, rmse AS estimated_error
FROM (
    SELECT {REPORT_ROW_NUMBER} AS row_no, *
    FROM {NAMED_FORECASTS} WHERE forecast_month = DATE '{EXPORT_MONTH}'
)
"""


def export_category_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one month as a CSV report per category and return the manifest without file paths."""
    output_dir = create_temp_dir(spark, "export")
    manifest = exports.export_category_reports(
        Snapshot(spark, data_dir), EXPORT_MONTH, output_dir
    )
    return manifest.drop("location")


EXPORT_CATEGORY_REPORTS_SQL = f"""
SELECT category,
       'pronostico_{EXPORT_MONTH}_' || replace(category, ' ', '_') || '.csv' AS download_name,
       count(*) AS n_rows, sum(predicted) AS forecast_units, count(actual) AS n_errors
FROM {NAMED_FORECASTS}
WHERE forecast_month = DATE '{EXPORT_MONTH}' AND category IS NOT NULL
GROUP BY category
"""


def named_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all forecasts with product and shop names as a denormalized table and read it back."""
    path = f"{create_temp_dir(spark, 'export')}/named_forecasts"
    return exports.export_forecast_history(Snapshot(spark, data_dir), path)


NAMED_FORECASTS_SQL = f"""
SELECT forecast_id, item_id, shop_id, forecast_month, product, category, shop, city,
       predicted, actual, rmse
FROM {NAMED_FORECASTS}
"""


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum forecast and actual units by date and category, with date subtotals and a grand total."""
    snapshot = Snapshot(spark, data_dir)
    return reports.monthly_totals(snapshot.forecasts, snapshot.products)


MONTHLY_TOTALS_SQL = f"""
SELECT CASE grouping(forecast_month, category)
           WHEN 0 THEN 'category' WHEN 1 THEN 'month' ELSE 'total' END AS grain,
       forecast_month, category, count(*) AS n_forecasts, sum(predicted) AS forecast_units,
       count(actual) AS n_evaluated, sum(predicted) FILTER (actual IS NOT NULL) AS evaluated_units,
       sum(actual) AS actual_units
FROM {CATEGORIZED_FORECASTS}
GROUP BY ROLLUP (forecast_month, category)
HAVING count(*) > 0
"""


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of items with a forecast for each published date and category."""
    snapshot = Snapshot(spark, data_dir)
    return reports.forecast_coverage(snapshot.forecasts, snapshot.products)


FORECAST_COVERAGE_SQL = """
SELECT forecast_month, category_name AS category, count(DISTINCT p.item_id) AS n_items,
       count(DISTINCT f.item_id) AS n_covered, n_covered / n_items AS coverage,
       count(f.forecast_id) FILTER (actual IS NULL) AS n_waiting
FROM (
    SELECT *, unnest((SELECT list(DISTINCT forecast_month) FROM forecasts)) AS forecast_month
    FROM products
) p LEFT JOIN forecasts f USING (item_id, forecast_month)
GROUP BY forecast_month, category_name
"""

CATEGORY_TOTAL_QUERY = """
SELECT :category AS category, count(*) AS n_forecasts, sum(predicted) AS forecast_units
FROM forecasts JOIN products USING (item_id)
WHERE forecast_month >= :since AND category_name = :category
"""
TOTALS_START_DATE = date(2025, 1, 1)
CATEGORIES_WITH_QUOTES = ("Kids' Books", 'Posters "Retro"', "x' OR '1'='1")


def bound_value_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized query for categories whose quotes would break interpolated SQL."""
    snapshot = Snapshot(spark, data_dir)
    return union_all(
        snapshot.query(
            CATEGORY_TOTAL_QUERY, {"since": TOTALS_START_DATE, "category": category}
        )
        for category in CATEGORIES_WITH_QUOTES
    )


BOUND_VALUE_QUERY_SQL = f"""
SELECT chosen.category, count(forecast_id) AS n_forecasts, sum(predicted) AS forecast_units
FROM (VALUES {", ".join(f"($${name}$$)" for name in CATEGORIES_WITH_QUOTES)}) chosen(category)
LEFT JOIN {CATEGORIZED_FORECASTS} f
    ON f.category = chosen.category AND forecast_month >= DATE '{TOTALS_START_DATE}'
GROUP BY chosen.category
"""
