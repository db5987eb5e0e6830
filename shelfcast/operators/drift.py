"""Measure feature drift relative to a baseline batch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    lit,
    spark_partition_id,
    try_divide,
    when,
)

from shelfcast.errors import InputError
from shelfcast.functions.cells import is_finite, nan_to_null, parse_month, quote_name
from shelfcast.operators.batches import filter_by_months, collect_distinct_months
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.operators.scoring import feature_columns
from shelfcast.schemas import MONTH
from shelfcast.scratch import keeps_only_result, materialize

COMPARISON_KEYS = [MONTH, "feature_name"]


@keeps_only_result
def feature_drift(features: DataFrame, baseline: date | str | None = None) -> DataFrame:
    """Compare each feature of every later batch with the ``baseline``, by default the first batch.

    ``distance`` is the exact Kolmogorov-Smirnov distance between the finite values: 0 for equal
    distributions, at most 1, and null if either batch has none. The missing shares are the fraction
    of all rows that are null or NaN.
    """
    months = collect_distinct_months(features)
    baseline = parse_month(baseline) if baseline else min(months, default=date.max)
    if months and baseline not in months:
        raise InputError(f"There is no feature batch dated {baseline} to compare with")
    later_months = [month for month in months if month > baseline]

    counts = materialize(
        _value_counts(filter_by_months(features, [baseline, *later_months]))
    )
    stats = counts.groupBy(*COMPARISON_KEYS).agg(
        F.sum(when(is_finite(col("value")), col("n")).otherwise(0)).alias("n_values"),
        (F.sum(col("n") * isnull("value").cast("int")) / F.sum("n")).alias(
            "missing_share"
        ),
    )
    baseline_stats = filter_by_months(stats, [baseline]).toDF(
        "baseline_month", "feature_name", "n_baseline", "baseline_missing_share"
    )
    joined_stats = materialize(
        filter_by_months(stats, later_months).join(baseline_stats, "feature_name")
    )
    distances = _compute_ks_distances(
        counts.filter(is_finite(col("value"))), joined_stats, baseline, later_months
    )
    return joined_stats.join(distances, COMPARISON_KEYS, "left").select(
        *COMPARISON_KEYS,
        "baseline_month",
        "n_baseline",
        "n_values",
        "distance",
        "baseline_missing_share",
        "missing_share",
    )


def _value_counts(features: DataFrame) -> DataFrame:
    """Count each value per batch and feature, reducing frequent values to a single row."""
    numeric_cols = [
        nan_to_null(col(quote_name(name)).try_cast("double")).alias(name)
        for name in feature_columns(features)
    ]
    unpivoted_df = features.unpivot(MONTH, numeric_cols, "feature_name", "value")
    return unpivoted_df.groupBy(*COMPARISON_KEYS, "value").agg(count("*").alias("n"))


def _compute_ks_distances(
    counts: DataFrame, stats: DataFrame, baseline: date, later_months: list[date]
) -> DataFrame:
    """Compute the maximum gap between empirical CDFs, range-partitioning to limit task size."""
    is_baseline = col(MONTH) == baseline
    target_months = when(is_baseline, lit(later_months).cast("array<date>")).otherwise(
        array(MONTH)
    )
    count_cols = {
        "ours": when(~is_baseline, col("n")),
        "theirs": when(is_baseline, col("n")),
    }
    partitioned_df = materialize(
        counts.withColumns({name: n.otherwise(0) for name, n in count_cols.items()})
        .withColumn(MONTH, explode(target_months))
        .repartitionByRange(*COMPARISON_KEYS, "value")
        .withColumn("block", spark_partition_id())
    )
    partition_totals = partitioned_df.groupBy(*COMPARISON_KEYS, "block").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offset_window = Window.partitionBy(*COMPARISON_KEYS).orderBy("block")
    offsets = partition_totals.select(
        *COMPARISON_KEYS,
        "block",
        *(
            (F.sum(name).over(offset_window) - col(name)).alias(f"{name}_before")
            for name in count_cols
        ),
    )
    value_window = Window.partitionBy(*COMPARISON_KEYS, "block").orderBy("value")
    batch_cumsum, baseline_cumsum = (
        col(f"{name}_before") + F.sum(name).over(value_window) for name in count_cols
    )
    cdf_gap = F.abs(
        try_divide(batch_cumsum, "n_values") - try_divide(baseline_cumsum, "n_baseline")
    )
    return (
        partitioned_df.join(
            broadcast_if_small(offsets.join(stats, COMPARISON_KEYS)),
            [*COMPARISON_KEYS, "block"],
        )
        .withColumn("gap", cdf_gap)
        .groupBy(*COMPARISON_KEYS)
        .agg(F.max("gap").alias("distance"))
    )
