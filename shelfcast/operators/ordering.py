"""Sorting, top-k and row numbering that avoid processing a large group in a single task.

``row_number`` over a whole table or month would move it to one partition. The distributed
``add_row_numbers_*`` functions instead split the rows into ordered blocks of bounded size, number
the rows within each block, and offset them by the total size of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from shelfcast.operators.joins import broadcast_if_small
from shelfcast.scratch import materialize

SortOrder = Sequence[Column | str]

# A block covers 2**18 positions and a span 2**23 blocks, which leaves 2**23 spans in 64 bits.
BLOCK_BITS = 18
SPAN_BITS = 23

TOP_K_SALTS = 64


def sort_rows(df: DataFrame, order: SortOrder) -> DataFrame:
    """Sort globally, breaking ties by input partition id so that skewed sort keys are split up."""
    return (
        df.withColumn("_tie", spark_partition_id()).orderBy(*order, "_tie").drop("_tie")
    )


def add_row_numbers_single_partition(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add ``row_no`` to a result small enough for one task, such as a page or a dropdown list."""
    return df.withColumn(
        "row_no", row_number().over(Window.orderBy(*order)).cast("bigint")
    )


def top_k_rows(df: DataFrame, order: SortOrder, limit: int | None) -> DataFrame:
    """Return the first ``limit`` rows in ``order``, or all if None, with a 1-based ``row_no``."""
    if limit is None:
        return add_row_numbers_distributed(df, order).orderBy("row_no")
    return add_row_numbers_single_partition(df.orderBy(*order).limit(limit), order)


def prefilter_top_k(df: DataFrame, predicate: Column, limit: int | None) -> DataFrame:
    """Filter by ``predicate`` if at least ``limit`` rows match; otherwise return all rows.

    ``predicate`` must select rows that sort before all others, so the top-k result is unchanged.
    Spark pushes it down below the joins in ``df``, pruning most of a large table before the join.
    """
    filtered = df.filter(predicate)
    return (
        filtered if limit is not None and filtered.limit(limit).count() == limit else df
    )


def top_k_rows_per_group(
    df: DataFrame, group_col: str, order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``row_no``.

    Each salt bucket of a group is reduced to ``limit`` rows first, so the final ranking processes
    at most ``TOP_K_SALTS * limit`` rows per group regardless of its size.
    """
    salted_window = Window.partitionBy(group_col, "_salt").orderBy(*order)
    group_window = Window.partitionBy(group_col).orderBy(*order)
    return (
        df.withColumn("_salt", spark_partition_id() % TOP_K_SALTS)
        .withColumn("_place", row_number().over(salted_window))
        .filter(col("_place") <= limit)
        .withColumn("_place", row_number().over(group_window))
        .filter(col("_place") <= limit)
        .withColumn("row_no", col("_place").cast("bigint"))
        .drop("_salt", "_place")
    )


def add_row_numbers_by_position(
    df: DataFrame, group_col: str, position_col: str = "row_pos"
) -> DataFrame:
    """Add a 1-based ``row_no`` per group, ordered by a unique integer position that may have gaps.

    The high bits of the position identify its block and span. Positions are unique, so this bounds
    every window without sampling, regardless of their distribution. ``group_col`` must be non-null.
    """
    # A non-nullable block avoids a null filter on the joins, so both uses of ``blocks`` share a scan.
    block_id = shiftright(
        coalesce(col(position_col).cast("bigint"), lit(0)), BLOCK_BITS
    )
    with_block_id = df.withColumn("_block", block_id)
    blocks = (
        with_block_id.groupBy(group_col, "_block")
        .agg(count("*").alias("_size"))
        .withColumn("_span", shiftright("_block", SPAN_BITS))
    )
    span_offsets = (
        blocks.groupBy(group_col, "_span")
        .agg(F.sum("_size").alias("_size"))
        .select(
            group_col,
            "_span",
            _row_offset([group_col], ["_span"]).alias("_span_offset"),
        )
    )
    offsets = (
        blocks.withColumn("_offset", _row_offset([group_col, "_span"], ["_block"]))
        .join(span_offsets, [group_col, "_span"])
        .select(
            group_col, "_block", (col("_span_offset") + col("_offset")).alias("_offset")
        )
    )
    block_window = Window.partitionBy(group_col, "_block").orderBy(position_col)
    return (
        with_block_id.withColumn("row_no", row_number().over(block_window))
        .join(offsets, [group_col, "_block"])
        .withColumn("row_no", col("_offset") + col("row_no"))
        .drop("_block", "_offset")
    )


def add_row_numbers_distributed(df: DataFrame, order: SortOrder) -> DataFrame:
    """Add a consecutive, 1-based ``row_no`` in the given order to a DataFrame of any size.

    Sorting samples its range boundaries, so the sorted rows are materialized before being counted.
    """
    with_block_id = materialize(
        with_partition_counter(sort_rows(df, order)).withColumn(
            "_block", spark_partition_id()
        )
    )
    numbered = add_row_numbers_from_blocks(
        with_block_id, compute_block_stats(with_block_id, ["_block"]), ["_block"]
    )
    return numbered.select(*df.columns, "row_no")


def with_partition_counter(df: DataFrame) -> DataFrame:
    """Add ``_counter``, consecutive within each partition. Materialize the result before use."""
    return df.withColumn("_counter", monotonically_increasing_id())


def compute_block_stats(df: DataFrame, block_cols: Sequence[str]) -> DataFrame:
    """Return the size and first counter of each block of consecutive ``with_partition_counter`` values."""
    return df.groupBy(*block_cols).agg(
        count("*").alias("_size"), F.min("_counter").alias("_first")
    )


def add_row_numbers_from_blocks(
    df: DataFrame,
    block_stats: DataFrame,
    block_cols: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Convert block counters to a ``row_no`` that continues across blocks in ``block_cols`` order.

    ``block_stats`` comes from ``compute_block_stats``, and its columns are included in the output.
    The caller may have added ``groups`` columns to it; numbering restarts at 1 in each group.
    """
    offsets = broadcast_if_small(
        block_stats.withColumn("_offset", _row_offset(groups, block_cols))
    )
    row_no = col("_offset") + col("_counter") - col("_first") + 1
    return df.join(offsets, list(block_cols)).withColumn("row_no", row_no)


def _row_offset(groups: Sequence[str], order: Sequence[str]) -> Column:
    running_window = (
        Window.partitionBy(*groups)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_size").over(running_window) - col("_size")
