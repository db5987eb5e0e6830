"""Tests for the union-find, shared postings and id lookups used by the similarity operators."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa

from shelfcast.frames import create_local_dataframe
from shelfcast.llm import arrays, columns, postings
from shelfcast.llm.components import connected_components
from tests.builders import collect_rows, collect_sorted_rows
from tests.llm.corpora import components


def test_connected_components_are_exact_when_split_across_tasks(spark):
    rng = random.Random(1)
    path_edges = [(n, n + 1) for n in range(-150, 150)]
    star_edges = [(2**62, n) for n in range(1000, 1200)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    edges = [*path_edges, *star_edges, *random_edges, *path_edges[:5], (7, 7)]
    result_df = connected_components(
        create_local_dataframe(spark, edges, "left long, right long"), 60
    )
    assert collect_sorted_rows(result_df) == sorted(
        components({n for edge in edges for n in edge}, edges).items()
    )


def test_finds_all_shared_keys_across_chunks_and_ignores_duplicate_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(postings, "CHARACTERS_PER_CALL", 200)
    monkeypatch.setattr(postings, "POSTINGS_PER_PART", 20)
    monkeypatch.setattr(postings, "CROWD", 3)
    rng = random.Random(2)
    keys = [rng.getrandbits(63) for _ in range(600)]
    rows = [
        (n, " ".join(map(str, [keys[0], *rng.sample(keys, 2)]))) for n in range(200)
    ]
    rows += [(500, "12345")] * 40

    def extract_keys(texts):
        pairs = [
            (index, int(key))
            for index, text in enumerate(texts)
            for key in text.split()
        ]
        doc_indices, values = zip(*pairs)
        return np.array(doc_indices), np.array(values, np.uint64)

    ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for key in text.split():
            ids_by_key[int(key)].add(doc_id)
    texts_df = create_local_dataframe(
        spark, rows, "id bigint, text string"
    ).repartition(3)
    expected = [
        (doc_id, min(len(ids), 3), key, min(ids) if len(ids) < 3 else None)
        for key, ids in ids_by_key.items()
        for doc_id in ids
        if len(ids) > 1
    ]
    result_df = postings.find_shared_buckets(texts_df, extract_keys, 600).selectExpr(
        "id", "inline(buckets)"
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_joins_are_exact_when_bloom_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(columns, "SIEVE_WORDS", 1)
    df = create_local_dataframe(spark, [(n,) for n in [*range(300), None]], "id int")
    lookup_df = create_local_dataframe(
        spark, [(n, -n) for n in range(0, 300, 5)], "id bigint, detail int"
    )
    assert collect_sorted_rows(columns.semi_join(df, "id", lookup_df)) == [
        (n,) for n in range(0, 300, 5)
    ]
    expected_unmatched = [(n,) for n in range(300) if n % 5] + [(None,)]
    assert (
        collect_sorted_rows(columns.anti_join(df, "id", lookup_df))
        == expected_unmatched
    )
    expected_details = {
        n: None if n is None or n % 5 else -n for n in [*range(300), None]
    }
    assert (
        dict(collect_rows(columns.sparse_left_join(df, "id", lookup_df)))
        == expected_details
    )


def test_per_batch_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    assert max(
        collect_rows(arrays.per_batch(texts_df, get_batch_sizes, "n_bytes bigint"))
    ) < (3_000_000,)
