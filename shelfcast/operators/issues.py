"""Reports that join product issues and user feedback to their forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    asc_nulls_last,
    bitwise_not,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    explode,
    first,
    isnull,
    last,
    lit,
    max_by,
    struct,
)

from shelfcast.frames import union_all
from shelfcast.functions import metrics
from shelfcast.operators.catalog import join_catalogs, join_products
from shelfcast.operators.evaluation import mean_errors, worst_items_per_group
from shelfcast.operators.joins import (
    broadcast_if_small,
    join_summary,
    salted_join,
    sieve,
)
from shelfcast.operators.ordering import add_row_numbers_single_partition, sort_rows
from shelfcast.schemas import MONTH, PAIR, PAIR_MONTH
from shelfcast.scratch import materialize

SUGGESTIONS_PER_SHOP = 20


def issue_report(
    issues: DataFrame,
    products: DataFrame,
    shops: DataFrame,
    forecasts: DataFrame,
    status: str | None = None,
) -> DataFrame:
    """Return issues with catalog names, newest first, one row per forecast of the item and shop.

    An issue without forecasts yields one row with a null ``rmse``. The forecasts are scanned once
    to select those with an issue. Their counts identify both the issues without forecasts and the
    skewed keys that need salting.
    """
    if status is not None:
        issues = issues.filter(col("status") == status)
    flagged = forecasts.join(
        broadcast_if_small(issues.select(*PAIR)), PAIR, "left_semi"
    )
    errors = materialize(flagged.select("forecast_id", *PAIR, "rmse"))
    counts = errors.groupBy(*PAIR).agg(count("*").alias("n_forecasts"))
    enriched = materialize(
        join_catalogs(join_summary(issues, counts, PAIR), products, shops)
    )
    matched = salted_join(
        errors, enriched, PAIR, n_facts="n_forecasts", fact_id="forecast_id"
    )
    report = union_all([matched, enriched.filter(col("n_forecasts").isNull())]).select(
        "issue_id",
        "product",
        "shop",
        "category",
        "reason",
        "status",
        "reported_at",
        "rmse",
    )
    order = [desc_nulls_first("reported_at"), "issue_id", asc_nulls_last("rmse")]
    return sort_rows(report, order)


def issue_category_shares(
    issues: DataFrame, products: DataFrame, shops: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Compute each category's share of the ``issue_report`` rows, per status and overall.

    A null ``status_filter`` denotes the unfiltered report. Counts refer to report rows, not issues.
    Each issue is weighted by its forecast count, which avoids building the report.
    """
    weighted_issues = _with_forecast_counts(issues, forecasts)
    status_filters = array_distinct(array("status", lit(None)))
    total_rows = F.sum("n_rows").over(Window.partitionBy("status_filter"))
    return (
        join_catalogs(weighted_issues, products, shops)
        .withColumn("status_filter", explode(status_filters))
        .groupBy("status_filter", "category")
        .agg(F.sum(coalesce("n_forecasts", lit(1))).alias("n_rows"))
        .withColumn("total_rows", total_rows)
        .withColumn("share", col("n_rows") / col("total_rows"))
    )


def list_statuses(
    issues: DataFrame, products: DataFrame, shops: DataFrame
) -> DataFrame:
    """Return the distinct statuses, including null, numbered by first appearance in the report."""
    # Descending order on this key matches the report: null timestamp, then latest, then lowest id.
    sort_key = struct(isnull("reported_at"), "reported_at", bitwise_not("issue_id"))
    statuses = (
        join_catalogs(issues, products, shops)
        .groupBy("status")
        .agg(F.max(sort_key).alias("lead"))
    )
    return add_row_numbers_single_partition(statuses, [desc("lead")]).select(
        "status", "row_no"
    )


def errors_before_and_after_issues(
    issues: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return one row per issue with the forecast MAE through its report date and after it."""
    daily_sums = (
        _prefilter_forecasts(forecasts, issues)
        .groupBy(*PAIR_MONTH)
        .agg(*metrics.error_sums())
    )
    is_before = col(MONTH) <= col("reported_at").cast("date")
    return (
        issues.join(daily_sums, PAIR, "left")
        .groupBy("issue_id")
        .agg(
            *(first(name).alias(name) for name in [*PAIR, "status"]),
            metrics.total("n_forecasts").alias("n_forecasts"),
            metrics.total("n_evaluated").alias("n_evaluated"),
            metrics.mae().alias("mae"),
            metrics.mae(is_before).alias("mae_before"),
            metrics.mae(~is_before).alias("mae_after"),
        )
    )


def unflagged_high_errors(
    forecasts: DataFrame,
    issues: DataFrame,
    products: DataFrame,
    limit: int = SUGGESTIONS_PER_SHOP,
) -> DataFrame:
    """Return each shop's highest-error items, excluding those with an issue of any status."""
    unflagged = mean_errors(forecasts, *PAIR).join(
        _distinct_item_shop_pairs(issues), PAIR, "left_anti"
    )
    worst_items = worst_items_per_group(
        join_products(unflagged, products), "shop_id", limit
    )
    return worst_items.select(
        "shop_id", "item_id", "row_no", "product", "n_forecasts", "mae"
    )


def comments_with_forecast(feedback: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join each comment to the latest forecast for its item and shop as of the comment date.

    Ties go to the higher forecast id. This as-of join reduces both sides to one row per item, shop
    and day before the union, so window sizes are bounded by the number of days even for hot keys.
    """
    forecast_cols = ["forecast_id", MONTH, "predicted", "actual", "rmse"]
    latest_exprs = [
        max_by(name, "forecast_id").alias(name)
        for name in forecast_cols
        if name != MONTH
    ]
    daily_forecasts = (
        _prefilter_forecasts(forecasts, feedback)
        .groupBy(*PAIR_MONTH)
        .agg(*latest_exprs)
        .select(
            *PAIR, col(MONTH).alias("day"), struct(*forecast_cols).alias("forecast")
        )
    )
    comments = feedback.withColumn("day", col("created_at").cast("date"))
    lookup_keys = (
        comments.select(*PAIR, "day")
        .dropna()
        .distinct()
        .withColumn("is_asked", lit(True))
    )
    as_of_window = (
        Window.partitionBy(*PAIR)
        .orderBy("day", asc_nulls_first("is_asked"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    as_of_forecasts = (
        union_all([daily_forecasts, lookup_keys])
        .withColumn("forecast", last("forecast", ignorenulls=True).over(as_of_window))
        .filter("is_asked")
    )
    return comments.join(as_of_forecasts, [*PAIR, "day"], "left").select(
        "feedback_id", *PAIR, "author", "created_at", "forecast.*"
    )


def _distinct_item_shop_pairs(rows: DataFrame) -> DataFrame:
    return rows.select(*PAIR).distinct()


def _prefilter_forecasts(forecasts: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Bloom-filter forecasts by the item-shop pairs in ``keys_df``; a later join drops false positives.

    Excluded forecasts are never shuffled, even when there are too many pairs to broadcast.
    """
    return sieve(forecasts, keys_df, PAIR)


def _with_forecast_counts(issues: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add ``n_forecasts``, the number of forecasts for the issue's item and shop; null if none."""
    counts = (
        _prefilter_forecasts(forecasts, issues)
        .groupBy(*PAIR)
        .agg(count("*").alias("n_forecasts"))
    )
    return join_summary(issues, counts, PAIR)
