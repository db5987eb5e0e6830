"""Reports for finance and planning: one month in detail, and totals over all months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping_id,
    lit,
    when,
)

from shelfcast.frames import union_all
from shelfcast.functions import metrics
from shelfcast.functions.cells import parse_month
from shelfcast.operators.batches import filter_by_months, collect_distinct_months
from shelfcast.operators.catalog import join_catalogs, join_products
from shelfcast.operators.joins import join_summary
from shelfcast.operators.ordering import top_k_rows, sort_rows
from shelfcast.schemas import MONTH, PAIR, PAIR_MONTH

PREVIEW_ROWS = 50
RECENT_MONTHS = 12


def recent_months(forecasts: DataFrame, limit: int = RECENT_MONTHS) -> DataFrame:
    """Return the latest distinct forecast dates, newest first."""
    return top_k_rows(forecasts.select(MONTH).distinct(), [desc(MONTH)], limit)


def summarize_stored_months(forecasts: DataFrame) -> DataFrame:
    """Return the row count, number of actuals and total predicted units for each date."""
    return forecasts.groupBy(MONTH).agg(
        count("*").alias("n_rows"),
        count("actual").alias("n_actuals"),
        F.sum("predicted").alias("total_predicted"),
    )


def report_order() -> list[Column]:
    sort_cols = [
        "category",
        "product",
        "item_id",
        "shop",
        "forecast_units",
        "estimated_error",
    ]
    return [asc_nulls_last(name) for name in sort_cols]


def report_rows(
    forecasts: DataFrame,
    products: DataFrame,
    shops: DataFrame,
    month: date | str,
    category: str | None = None,
) -> DataFrame:
    """Build the unsorted monthly report, with one row per forecast for that exact date."""
    enriched = join_catalogs(
        forecasts.filter(col(MONTH) == parse_month(month)), products, shops
    )
    if category is not None:
        enriched = enriched.filter(col("category") == category)
    return enriched.select(
        "item_id",
        "product",
        "category",
        "shop",
        MONTH,
        col("predicted").alias("forecast_units"),
        col("rmse").alias("estimated_error"),
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Sort the output of ``report_rows`` by category and product, nulls last."""
    return sort_rows(report, report_order())


def preview_report(report: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows of the sorted report, with the full row count as ``total_rows``."""
    total_rows = report.agg(count("*")).scalar().alias("total_rows")
    return top_k_rows(report, report_order(), limit).select(
        "row_no", *report.columns, total_rows
    )


def forecast_history(
    forecasts: DataFrame, products: DataFrame, shops: DataFrame
) -> DataFrame:
    """Return all forecasts with their catalog names as a denormalized table for reporting tools."""
    dimension_cols = ["product", "category", "shop", "city"]
    metric_cols = ["predicted", "actual", "rmse"]
    enriched = join_catalogs(forecasts, products, shops)
    return enriched.select("forecast_id", *PAIR_MONTH, *dimension_cols, *metric_cols)


def monthly_totals(forecasts: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up forecast and actual units per date and category, per date, and in total.

    ``grain`` distinguishes subtotals from the null category. ``evaluated_units`` sums only
    forecasts that have an actual, so that it can be compared with ``actual_units``.
    """
    agg_exprs = {
        "n_forecasts": count("*"),
        "forecast_units": F.sum("predicted"),
        "n_evaluated": count("actual"),
        "evaluated_units": F.sum(when(col("actual").isNotNull(), col("predicted"))),
        "actual_units": F.sum("actual"),
    }
    item_totals = forecasts.groupBy("item_id", MONTH).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    level = grouping_id()
    grain = when(level == 0, "category").when(level == 1, "month").otherwise("total")
    return (
        join_products(item_totals, products)
        .rollup(MONTH, "category")
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in agg_exprs))
        .select("grain", MONTH, "category", *agg_exprs)
    )


def forecast_coverage(forecasts: DataFrame, products: DataFrame) -> DataFrame:
    """Count items with a forecast and forecasts awaiting actuals, per published date and category.

    Every category gets a row for every date, so a category that a run skipped shows as 0.
    """
    pending_count = count_if(col("actual").isNull()).alias("n_waiting")
    covered = join_products(
        forecasts.groupBy("item_id", MONTH).agg(pending_count), products
    )
    dates = lit(collect_distinct_months(forecasts)).cast("array<date>")
    expected = (
        products.groupBy(col("category_name").alias("category"))
        .agg(count("*").alias("n_items"))
        .select(explode(dates).alias(MONTH), "category", "n_items")
    )
    return (
        union_all([expected, covered.withColumn("n_covered", lit(1))])
        .groupBy(MONTH, "category")
        .agg(
            metrics.total("n_items").alias("n_items"),
            metrics.total("n_covered").alias("n_covered"),
            (metrics.total("n_covered") / metrics.total("n_items")).alias("coverage"),
            metrics.total("n_waiting").alias("n_waiting"),
        )
    )


def store_summary(
    forecasts: DataFrame, products: DataFrame, issues: DataFrame
) -> DataFrame:
    """Summarize forecasts per date and category: count, units, mean error and count with an issue."""
    flagged_pairs = issues.select(*PAIR).distinct().withColumn("is_flagged", lit(True))
    item_totals = (
        join_summary(forecasts, flagged_pairs, PAIR)
        .groupBy("item_id", MONTH)
        .agg(*metrics.error_sums(), count("is_flagged").alias("n_flagged"))
    )
    return (
        join_products(item_totals, products)
        .groupBy(MONTH, "category")
        .agg(
            F.sum("n_forecasts").alias("n_forecasts"),
            F.sum("forecast_units").alias("forecast_units"),
            metrics.mae().alias("mean_rmse"),
            F.sum("n_flagged").alias("n_flagged"),
        )
    )


def republish_diff(forecasts: DataFrame, scored: DataFrame) -> DataFrame:
    """Return the changes that publishing ``scored`` would make, per item and shop on its dates.

    Both sides are unioned and aggregated once instead of using a full outer join.
    """
    existing = filter_by_months(forecasts, collect_distinct_months(scored)).selectExpr(
        *PAIR_MONTH, "predicted AS old"
    )
    incoming = scored.dropna(subset=PAIR).selectExpr(
        *PAIR_MONTH, "predicted AS new", "1 AS is_new"
    )
    outcome = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("replaced")
    )
    return (
        union_all([existing, incoming])
        .groupBy(MONTH, *PAIR)
        .agg(
            count("old").alias("old_rows"),
            count("is_new").alias("new_rows"),
            F.sum("old").alias("old_units"),
            F.sum("new").alias("new_units"),
        )
        .withColumn("outcome", outcome)
    )
