"""Tests for the Jaccard join against a brute-force all-pairs baseline. All texts are synthetic."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.frames import create_local_dataframe
from shelfcast.llm import jaccard_join, verification
from shelfcast.llm.jaccard_join import PartEnum, drop_similar, similar_groups
from tests.builders import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    apply_random_edits,
    generate_text,
)


def brute_force(texts, shingle_size, threshold):
    shingles = {
        n: corpora.word_shingles(text, shingle_size) for n, text in enumerate(texts)
    }
    components = corpora.jaccard_components(shingles, threshold)
    return [(n, len(shingles[n]), components[n]) for n in shingles]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.integers(1, 400), st.integers(30, 99), st.floats(0, 1), st.integers(0, 2**32))
def test_signature_overlap_at_threshold_exceeds_slack(
    size, percent, left_fraction, seed
):
    scheme = PartEnum(1, Fraction(percent, 100))
    n_different = size * 100 // percent - size
    hashes = np.random.default_rng(seed).integers(
        1, 2**64, size + n_different, np.uint64
    )
    n_left = round(left_fraction * n_different)
    left = np.sort(hashes[: size + n_left])
    right = np.sort(hashes[n_left:])

    def matches_in_band(band):
        (a, slack_a), (b, slack_b) = scheme.signatures(left, band), scheme.signatures(
            right, band
        )
        return len(np.intersect1d(a, b)) > max(slack_a, slack_b)

    shared_bands = set(scheme.bands(len(left))) & set(scheme.bands(len(right)))
    assert n_different == 0 or any(map(matches_in_band, shared_bands))
    assert len(scheme.bands(len(left))) <= 2


@pytest.mark.parametrize(("width", "threshold"), [(4, 0.85), (1, 0.5)])
def test_groups_match_brute_force_across_text_lengths(spark, width, threshold):
    originals = [
        generate_text(size, size) for size in [*range(1, 60, 2), 150, 400, 30_000]
    ]
    texts = [
        apply_random_edits(text, n % 4, n) for text in originals[3:] for n in range(6)
    ] + originals
    texts += [
        " ".join(corpora.generate_words(400, 9)[start : start + 100])
        for start in range(0, 300, 6)
    ]
    texts += [
        None,
        "",
        " \t\n",
        "",
        "A  b\x0bC",
        "a b c",
        "É",
        "é",
        "x y",
        "x y",
        "x " * 50,
    ]
    result = similar_groups(documents(spark, texts), width, threshold)
    assert collect_sorted_rows(result) == brute_force(texts, width, threshold)


def test_similarity_threshold_is_inclusive(spark):
    words = corpora.generate_words(40, 1)
    texts = [
        " ".join(part) for part in (words[:20], words[:17], words[20:], words[20:36])
    ]
    result = similar_groups(documents(spark, texts), shingle_words=1, threshold=0.85)
    assert collect_sorted_rows(result, "component_id") == [(0,), (0,), (2,), (3,)]


def test_groups_match_brute_force_with_many_pairs_near_threshold(spark):
    texts = [
        apply_random_edits(generate_text(120, 1), 1 + n % 5, n) for n in range(150)
    ]
    texts += [apply_random_edits(text, 1, 1000 + n) for n, text in enumerate(texts)]
    expected = brute_force(texts, 4, 0.85)
    assert 20 < len({component_id for *_, component_id in expected}) < 150
    assert (
        collect_sorted_rows(similar_groups(documents(spark, texts), 4, 0.85, 30_000))
        == expected
    )


def test_verification_scales_linearly_for_large_near_duplicate_groups(
    spark, monkeypatch
):
    original_compare = verification._compare_in_tiles
    tile_sizes = []

    def compare_spy(df, *args):
        tile_sizes.extend(size for _, size in df.groupBy("tile").count().collect())
        return original_compare(df, *args)

    monkeypatch.setattr(verification, "_compare_in_tiles", compare_spy)
    texts = [f"{generate_text(150, 1)} number{n}" for n in range(900)] + [
        generate_text(150, 2)
    ] * 900
    result = similar_groups(documents(spark, texts), block_weight=60_000)
    assert collect_sorted_rows(result.groupBy("component_id").count()) == [
        (0, 900),
        (900, 900),
    ]
    assert (
        max(tile_sizes) < 3 * verification.MIN_BLOCK_ROWS and sum(tile_sizes) < 4 * 900
    )


def test_shared_passage_generates_few_candidates(spark, monkeypatch):
    candidate_counts = []

    def verified_links_spy(buckets, *args, **kwargs):
        candidate_counts.append(buckets.filter("size(buckets) > 0").count())
        return verification.verified_links(buckets, *args, **kwargs)

    monkeypatch.setattr(jaccard_join, "verified_links", verified_links_spy)
    texts = [f"{generate_text(100, 0)} {generate_text(200, n)}" for n in range(1, 301)]
    assert (
        similar_groups(documents(spark, texts))
        .filter("doc_id <> component_id")
        .isEmpty()
    )
    assert candidate_counts[0] < 30


def test_boilerplate_heavy_documents_match_brute_force_without_cross_block_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(verification, "_crossing_tiles", pytest.fail)
    texts = [f"{generate_text(140, 0)} {generate_text(50, n)}" for n in range(1, 301)]
    texts += [apply_random_edits(text, 3, n) for n, text in enumerate(texts[:20])]
    assert collect_sorted_rows(similar_groups(documents(spark, texts))) == brute_force(
        texts, 5, 0.8
    )


def test_drop_similar_keeps_one_doc_id_per_group_and_preserves_columns(spark):
    first = generate_text(80, 1)
    second = generate_text(80, 2)
    rows = [
        (5, first),
        (3, first + " end"),
        (None, first),
        (7, None),
        (8, None),
        (9, ""),
    ]
    rows += [
        (1, second),
        (1, second),
        (4, second),
        (4, generate_text(80, 3)),
        (6, generate_text(80, 3)),
    ]
    docs = create_local_dataframe(
        spark, [(*row, None) for row in rows], DOCUMENT_SCHEMA
    )
    docs = corpora.with_clashing_columns(docs)
    deduplicated = drop_similar(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "id") == [
        (n, "mine") for n in (1, 1, 3, 7, 8, 9, None)
    ]


def test_empty_input_returns_no_groups_and_invalid_threshold_raises(no_docs):
    assert similar_groups(no_docs).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        similar_groups(no_docs, threshold=0)
