"""Tests for k-d tree sharding. All texts are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shelfcast.frames import create_local_dataframe
from shelfcast.llm.sharding import shard_documents, write_shards
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_clashing_columns,
)


def group_by_shard(sharded):
    shards = defaultdict(list)
    for row in sorted(sharded.collect(), key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in rows] == list(range(len(rows))) for rows in shards.values()
    )
    return shards


def total_text_bytes(rows):
    return sum(len((row.text or "").encode()) + 1 for row in rows)


def test_shards_are_balanced_despite_skew_from_duplicate_texts(spark):
    rng = random.Random(1)
    duplicated_texts = [
        generate_text(rng.randint(1, 90), n, rng.choice(["en", "fr"]))
        for n in range(1000)
    ] * 2
    shards = group_by_shard(
        shard_documents(
            documents(spark, duplicated_texts + [generate_text(45, 5000)] * 1000), 11
        )
    )
    rows = [row for shard_rows in shards.values() for row in shard_rows]
    assert sorted(shards) == list(range(11))
    assert sorted(row.doc_id for row in rows) == list(range(3000))
    expected_bytes = pytest.approx(total_text_bytes(rows) / 11, rel=0.02)
    assert all(
        total_text_bytes(shard_rows) == expected_bytes for shard_rows in shards.values()
    )
    assert all(
        shard_rows == sorted(shard_rows, key=lambda row: row.doc_id)
        for shard_rows in shards.values()
    )
    shard_by_doc_id = {row.doc_id: row.shard for row in rows}
    assert all(shard_by_doc_id[n] == shard_by_doc_id[n + 1000] for n in range(1000))


def test_splits_at_median_of_widest_dimension(spark):
    grid = spark.range(64).selectExpr(
        "id AS doc_id", "'123' AS text", "id % 8 AS x", "id div 8 y"
    )
    sharded = shard_documents(
        grid.repartition(5), target_bytes=64, dimensions=["x", "y"]
    )
    bounding_boxes = sharded.groupBy("shard").agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    )
    assert collect_sorted_rows(bounding_boxes) == [
        (0, 0, 3, 0, 3),
        (1, 0, 3, 4, 7),
        (2, 4, 7, 0, 3),
        (3, 4, 7, 4, 7),
    ]


def test_edge_case_rows_round_trip_through_written_shards(spark, tmp_path):
    rows = [
        (1, None, None),
        (2, "", "en"),
        (None, "🎲", "fr"),
        *[(3, "twice", "de")] * 2,
    ]
    rows.append((4, generate_text(100_000, 1), "en"))
    docs = with_clashing_columns(create_local_dataframe(spark, rows, DOCUMENT_SCHEMA))
    dimension_with_nans = when(col("doc_id") > 2, float("nan")).otherwise(col("doc_id"))
    sharded = shard_documents(docs, 16, dimensions=["lang", dimension_with_nans])
    assert sharded.columns == docs.columns
    write_shards(sharded, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert set(group_by_shard(written)) <= set(range(16))
    assert collect_sorted_rows(written.drop("shard", "slot")) == collect_sorted_rows(
        docs.drop("shard", "slot")
    )


def test_empty_input_returns_no_rows_and_invalid_shard_count_raises(no_docs):
    assert shard_documents(no_docs, 16).isEmpty()
    with pytest.raises(ValueError, match="shards"):
        shard_documents(no_docs, 0)
