"""Test benchmark matching against brute-force pairwise containment. All texts are synthetic."""

from __future__ import annotations

import re

import pytest

from shelfcast.frames import create_local_dataframe
from shelfcast.llm.decontamination import drop_contaminated, find_benchmark_items
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    apply_random_edits,
    generate_text,
    ngrams,
    with_clashing_columns,
)

pytestmark = pytest.mark.usefixtures("without_python_workers")


def benchmark(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


def shingles(text):
    return ngrams(re.findall(r"[^\W_]+", text.lower()), 5)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_matches_brute_force_across_item_lengths(spark, threshold):
    items = [generate_text(size, size) for size in (5, 6, 9, 14, 20, 37, 68, 150, 600)]
    texts = [
        f"{generate_text(50, 1000 + n)} {apply_random_edits(item, n * len(item) // 600, n)} {generate_text(n, 2000 + n)}"
        for item in items
        for n in range(14)
    ]
    texts += [
        f"{generate_text(60_000, 3000)} {items[3]}",
        items[3].upper().replace(" ", ",\n"),
    ]
    texts.append(" ".join(items[3].split()[:-2]))
    shingle_sets = list(map(shingles, items))
    containments = [
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(shingle_sets)
    ]
    assert (len(texts) - 1, 3, 0.8) in containments
    benchmark_df = benchmark(spark, list(enumerate(items)))
    matches_df = find_benchmark_items(
        documents(spark, texts), benchmark_df, threshold=threshold
    )
    assert collect_sorted_rows(matches_df) == [
        row for row in containments if row[2] >= threshold
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    item = generate_text(20, 1)
    null_id_item = generate_text(20, 2)
    items = [
        (1, item),
        (1, item),
        (2, None),
        (3, "?!"),
        (4, "two words"),
        (None, null_id_item),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "Two words."),
        (4, "more than two words are in here"),
    ]
    rows += [
        (5, item),
        (5, item),
        (6, f"see {null_id_item}"),
        (None, generate_text(9, 3)),
    ]
    docs_df = with_clashing_columns(
        create_local_dataframe(spark, [(*row, None) for row in rows], DOCUMENT_SCHEMA)
    )
    benchmark_df = with_clashing_columns(benchmark(spark, items))
    assert collect_sorted_rows(find_benchmark_items(docs_df, benchmark_df)) == [
        (3, 4, 1),
        (5, 1, 1),
        (6, None, 1),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [(1,), (2,), (4,), (None,)]


def test_empty_corpus_or_benchmark_returns_no_matches(spark, no_docs):
    assert find_benchmark_items(
        no_docs, benchmark(spark, [(1, generate_text(9, 1))])
    ).isEmpty()
    assert find_benchmark_items(
        documents(spark, [generate_text(9, 1)]), benchmark(spark, [])
    ).isEmpty()
