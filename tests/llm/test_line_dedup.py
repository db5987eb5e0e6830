"""Tests for fuzzy line deduplication against an all-pairs baseline. All texts are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from shelfcast.frames import create_local_dataframe
from shelfcast.llm.line_dedup import LineMinHash, dedup_lines
from tests.builders import collect_sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    apply_random_edits,
    generate_text,
)


def brute_force(texts):
    lines = {
        (n, idx): ln
        for n, text in enumerate(texts)
        for idx, ln in enumerate(text.split("\n"))
    }
    shingles = {
        key: corpora.ngrams(line.strip(" \t\r"), 5) for key, line in lines.items()
    }
    components = corpora.jaccard_components(shingles, 0.8)
    retained_keys = [key for key in lines if components[key] == key]
    return [
        (n, "\n".join(lines[key] for key in retained_keys if key[0] == n))
        for n in range(len(texts))
    ]


@pytest.mark.parametrize("length", [22, 94, 904])
def test_lsh_recall_is_high_for_pairs_at_threshold(length):
    minhash = LineMinHash(5, 0.8)
    rng = np.random.default_rng(length)
    n_changed = (length - 4) // 9
    texts = [
        "".join(map(chr, rng.integers(256, 999, length + n_changed)))
        for _ in range(1500)
    ]
    left = [text[:length] for text in texts]
    right = [text[n_changed:] for text in texts]
    assert corpora.is_similar(
        corpora.ngrams(left[0], 5), corpora.ngrams(right[0], 5), 0.8
    )
    assert not corpora.is_similar(
        corpora.ngrams(left[0], 5), corpora.ngrams(right[0], 5), 0.801
    )
    band_matches = (minhash.postings(left)[1] == minhash.postings(right)[1]).reshape(
        len(texts), -1
    )
    assert band_matches.any(axis=1).mean() > 0.985


def test_signature_is_independent_of_other_lines_in_batch():
    minhash = LineMinHash(5, 0.8)
    lines = ["abcde", generate_text(40, 1), "🎲" * 9, generate_text(3, 2)]
    unbatched = np.concatenate([minhash.signatures([line]) for line in lines], axis=1)
    assert (minhash.signatures(lines) == unbatched).all()


def test_keeps_first_line_per_group_when_group_exceeds_block_size(spark):
    footer = generate_text(25, 0)
    texts = [
        "\n".join(
            [
                generate_text(15, 1 + n // 3),
                "",
                apply_random_edits(footer, n % 3, n),
                f" ok{n % 2}\r",
                "\t",
            ]
        )
        for n in range(120)
    ]
    texts.append(
        "\n".join(
            [
                generate_text(20_000, 7),
                generate_text(20_000, 7) + " more",
                generate_text(12, 8),
            ]
            * 2
        )
    )
    result = dedup_lines(documents(spark, texts), block_weight=40_000)
    assert collect_sorted_rows(result, "doc_id", "text") == brute_force(texts)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(1, None), (2, ""), (3, "same\nsame"), (3, "same\nsame"), (4, "no id\nown")]
    rows += [(None, "no id"), (5, "same")]
    docs = create_local_dataframe(
        spark, [(*row, None) for row in rows], DOCUMENT_SCHEMA
    )
    docs = corpora.with_clashing_columns(docs)
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "n_removed"]
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_lines", "n_removed", "kept"
    ) == [
        (1, None, 0, 0, "mine"),
        (2, "", 1, 0, "mine"),
        (3, "same", 2, 1, "mine"),
        (3, "same", 2, 1, "mine"),
        (4, "own", 2, 1, "mine"),
        (5, "", 1, 1, "mine"),
        (None, "no id", 1, 0, "mine"),
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert dedup_lines(no_docs).isEmpty()
