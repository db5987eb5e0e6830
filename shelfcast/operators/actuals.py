"""Join actual sales to forecasts, by row position within a batch or by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from shelfcast.functions.cells import nan_to_null
from shelfcast.functions.derived import absolute_error
from shelfcast.operators.batches import (
    BatchSize,
    filter_by_months,
    count_batch_rows,
    ensure_row_numbers,
)
from shelfcast.operators.joins import join_summary, sieve
from shelfcast.schemas import MONTH, PAIR_MONTH


def join_actuals_by_position(
    df: DataFrame, truth: DataFrame | None, sizes: list[BatchSize]
) -> DataFrame:
    """Add ground-truth ``units`` as ``actual``, joining on batch date and row number.

    Only batches with equal row counts on both sides are matched; all others get null.
    """
    numbered_df = ensure_row_numbers(df)
    months = [size.month for size in sizes if size.can_pair]
    if truth is None or not months:
        return numbered_df.withColumn("actual", lit(None).cast("double"))
    actuals = ensure_row_numbers(filter_by_months(truth, months)).select(
        MONTH, "row_no", nan_to_null(col("units")).alias("actual")
    )
    return numbered_df.join(actuals, [MONTH, "row_no"], "left")


def attach_by_position(df: DataFrame, truth: DataFrame) -> DataFrame:
    """Join actuals by position, dropping batches whose ground truth has a mismatched row count."""
    sizes = count_batch_rows(df, truth)
    valid_months = [size.month for size in sizes if not size.is_mismatched]
    return join_actuals_by_position(filter_by_months(df, valid_months), truth, sizes)


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate sales reports, keeping the latest per item, shop and date.

    Reports are ordered by ``reported_at`` (null is oldest), with ties broken by highest ``units``.
    Reports with a missing key or units are dropped. Input order and duplicates have no effect.
    """
    latest = F.max(struct("reported_at", "units")).alias("winner")
    valid_reports = reports.dropna(subset=[*PAIR_MONTH, "units"])
    return (
        valid_reports.groupBy(*PAIR_MONTH).agg(latest).select(*PAIR_MONTH, "winner.*")
    )


def attach_by_key(df: DataFrame, reports: DataFrame) -> DataFrame:
    """Join scored rows to sales reports to add ``actual`` and ``rmse``, null where unmatched."""
    actuals = get_latest_reports(reports).select(
        *PAIR_MONTH, col("units").alias("actual")
    )
    return join_summary(df, actuals, PAIR_MONTH).withColumn("rmse", absolute_error())


def find_changed_actuals(forecasts: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the id, date, ``new_actual`` and ``outcome`` of forecasts that ``reports`` update."""
    matched_df = join_summary(
        forecasts, get_latest_reports(reports), PAIR_MONTH, "inner"
    )
    return matched_df.filter(~col("actual").eqNullSafe(col("units"))).select(
        "forecast_id",
        MONTH,
        col("units").alias("new_actual"),
        when(col("actual").isNull(), "filled").otherwise("corrected").alias("outcome"),
    )


def apply_actuals(forecasts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply updates from ``find_changed_actuals`` to ``forecasts`` and recompute the errors.

    Only rows that may have changed are shuffled, and those are then rebalanced by date. Forecasts
    already partitioned by date can therefore be written back without repartitioning.
    """
    updated_df = (
        sieve(forecasts, changes, ["forecast_id"])
        .join(changes.select("forecast_id", "new_actual"), "forecast_id", "left")
        .withColumn("actual", coalesce("new_actual", "actual"))
        .drop("new_actual")
        .hint("rebalance", MONTH)
    )
    unchanged_df = sieve(forecasts, changes, ["forecast_id"], "left_anti")
    return updated_df.unionByName(unchanged_df).withColumn("rmse", absolute_error())
