"""Tests for top-k search against a brute-force baseline that scores and sorts all vectors."""

from __future__ import annotations

import math
import random

import pytest

from shelfcast.errors import InputError
from shelfcast.frames import create_local_dataframe
from shelfcast.llm import top_k
from shelfcast.llm.top_k import top_k_search
from tests.builders import collect_sorted_rows
from tests.llm.corpora import with_clashing_columns


def make_vectors_df(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id bigint, embedding array<double>")


def brute_force(queries, corpus, k):
    def quantize_valid_vectors(rows):
        non_null = [
            (n, v) for n, v in rows if n is not None and v is not None and None not in v
        ]
        finite = [(n, v) for n, v in non_null if all(map(math.isfinite, v))]
        return [(n, [math.floor(256 * x) for x in v]) for n, v in finite]

    hits = []
    for query_id, query in quantize_valid_vectors(queries):
        candidates = [
            (n, v) for n, v in quantize_valid_vectors(corpus) if n != query_id
        ]
        ranking = sorted(
            (-sum(a * b for a, b in zip(query, v)), n) for n, v in candidates
        )
        hits += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranking[:k], start=1)
        ]
    return sorted(hits)


def test_matches_brute_force_across_multiple_query_blocks(spark):
    rng = random.Random(1)
    rows = [(n, [rng.uniform(-1, 1) for _ in range(6)]) for n in range(-200, 200)]
    result = top_k_search(
        make_vectors_df(spark, rows[::20]),
        make_vectors_df(spark, rows),
        7,
        queries_per_block=8,
    )
    assert collect_sorted_rows(result) == brute_force(rows[::20], rows, 7)


def test_tied_candidates_are_pruned_by_id_before_sorting(spark, monkeypatch):
    original_above_cut = top_k._BlockSearch._above_cut
    candidate_counts = []

    def above_cut_spy(*args):
        candidate_counts.append((hits := original_above_cut(*args)).count())
        return hits

    monkeypatch.setattr(top_k._BlockSearch, "_above_cut", above_cut_spy)
    ids = [-(2**63), 2**63 - 1, *range(0, 3000, 3)]
    rows = [(n, [0.5, 0.5]) for n in ids] + [(1, [1.0, 1.0]), (2, [0.0, 0.0])]
    queries = [rows[0], rows[500], *rows[-2:]]
    result = top_k_search(make_vectors_df(spark, queries), make_vectors_df(spark, rows))
    assert collect_sorted_rows(result) == brute_force(queries, rows, 5)
    assert candidate_counts == [4 * 5]


def test_handles_invalid_vectors_duplicates_and_scores_beyond_double_precision(spark):
    rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan]),
        (4, [-math.inf]),
        (None, [1.0]),
        (5, []),
    ]
    rows += [(6, [-0.001]), (7, [1.0, 2.0, 3.0]), (7, [1.0, 2.0, 3.0])]
    rows += [(8, [1e6 + 0.004, 1.0]), (9, [1e6 + 0.004, 1.004])]
    vectors_df = with_clashing_columns(make_vectors_df(spark, rows))
    assert collect_sorted_rows(
        top_k_search(vectors_df, vectors_df, k=9)
    ) == brute_force(rows, rows, 9)


def test_empty_inputs_return_no_rows_and_overflow_raises(spark):
    single_df = make_vectors_df(spark, [(1, [1.0])])
    empty_df = make_vectors_df(spark, [])
    assert all(
        top_k_search(*pair).isEmpty()
        for pair in [
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        ]
    )
    with pytest.raises(InputError, match="64 bits"):
        top_k_search(single_df, make_vectors_df(spark, [(2, [1e30])]))
