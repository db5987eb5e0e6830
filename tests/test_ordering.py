"""Tests that distributed row numbering and top-k match an in-memory Python sort."""

from __future__ import annotations

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, greatest, least, lit, spark_partition_id

from shelfcast.frames import create_local_dataframe
from shelfcast.operators import ordering
from shelfcast.operators.joins import broadcast_if_small
from tests.builders import collect_rows, collect_sorted_rows, spark_settings

BLOCK = 2**ordering.BLOCK_BITS
SPAN = 2 ** (ordering.BLOCK_BITS + ordering.SPAN_BITS)
BOUNDARY_POSITIONS = [
    -(2**63),
    -SPAN - 1,
    -SPAN,
    -1,
    0,
    BLOCK - 1,
    BLOCK,
    SPAN - 1,
    SPAN,
    2**63 - 1,
]
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(-(2**63), 2**63 - 1), st.sampled_from("ab"), min_size=30
    )
)
@example(dict.fromkeys(reversed(BOUNDARY_POSITIONS), "a"))
@example({})
def test_positions_are_ranked_within_each_group(spark, batch_by_position):
    df = create_local_dataframe(
        spark, batch_by_position.items(), "row_pos bigint, batch string"
    )
    expected = [
        (batch, position, rank)
        for batch in "ab"
        for rank, position in enumerate(
            sorted(p for p in batch_by_position if batch_by_position[p] == batch), 1
        )
    ]
    numbered_df = ordering.add_row_numbers_by_position(df, "batch")
    assert collect_sorted_rows(numbered_df, "batch", "row_pos", "row_no") == expected


def test_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(0, 3000, 1, 7).select(
        greatest(col("id") % 100, lit(60)).alias("key")
    )
    with spark_settings(spark, NO_COALESCE_SETTINGS):
        numbered_df = ordering.add_row_numbers_distributed(df, [desc("key")])
    expected = sorted((max(n % 100, 60) for n in range(3000)), reverse=True)
    assert collect_sorted_rows(numbered_df, "row_no", "key") == list(
        enumerate(expected, 1)
    )


def test_sort_splits_skewed_key_across_partitions(spark):
    df = spark.range(0, 8000, 1, 16).select((col("id") % 10 == 0).alias("key"))
    with spark_settings(spark, NO_COALESCE_SETTINGS):
        partition_ids = (
            ordering.sort_rows(df, ["key"]).select(spark_partition_id()).collect()
        )
    assert (
        max(partition_ids.count(partition_id) for partition_id in set(partition_ids))
        < 8000 / 4
    )


def test_salting_preserves_top_k_rows_per_group(spark):
    df = spark.range(0, 999, 1, 9).withColumn("shop", least(col("id") % 5, lit(2)))
    top_k_df = ordering.top_k_rows_per_group(df, "shop", [col("id") % 111, "id"], 4)
    expected = [
        (shop, rank, row_id)
        for shop in range(3)
        for rank, row_id in enumerate(
            sorted(
                (n for n in range(999) if min(n % 5, 2) == shop), key=lambda n: n % 111
            )[:4],
            1,
        )
    ]
    assert collect_sorted_rows(top_k_df, "shop", "row_no", "id") == expected


@pytest.mark.parametrize(("limit", "n_kept"), [(4, 5), (5, 5), (6, 100), (None, 100)])
def test_top_k_prefilter_applies_only_when_enough_rows_match(spark, limit, n_kept):
    candidates_df = ordering.prefilter_top_k(spark.range(100), col("id") < 5, limit)
    assert candidates_df.count() == n_kept
    top_k_df = ordering.top_k_rows(candidates_df, ["id"], limit)
    assert collect_rows(top_k_df) == [(n, n + 1) for n in range(100)][:limit]


def test_skips_broadcast_above_max_rows(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, max_rows=9) is df
    assert collect_sorted_rows(
        broadcast_if_small(df, max_rows=10)
    ) == collect_sorted_rows(df)
