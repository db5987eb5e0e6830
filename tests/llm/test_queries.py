"""Tests for the corpus report queries on the sample tables."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.llm import queries
from tests.builders import collect_rows, collect_sorted_rows
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def docs(spark, sample_dir):
    return queries.read_table(spark, sample_dir, "documents")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["nearest_vectors", "near_duplicate_groups", "benchmark_contamination"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sql, sample_dir)


def test_deduplicated_lines_are_unique(spark, sample_dir, docs):
    texts = [
        text
        for (text,) in collect_rows(
            queries.deduplicated_lines(spark, sample_dir), "text"
        )
    ]
    lines = [
        line.strip() for text in texts for line in text.split("\n") if line.strip()
    ]
    assert len(texts) == docs.count() and len(lines) == len(set(lines))


def test_detects_all_license_notices(spark, sample_dir, docs):
    result = queries.document_licenses(spark, sample_dir).join(docs, "doc_id")
    has_notice = col("text").rlike("(?i)licensed under|released under|rights reserved")
    assert result.filter(has_notice != (col("licenses") != "")).isEmpty()


def test_shards_contain_all_documents_and_are_balanced_by_size(spark, sample_dir, docs):
    shards = queries.document_shards(spark, sample_dir)
    texts = [
        (n, text.encode()) for n, text in collect_sorted_rows(docs, "doc_id", "text")
    ]
    expected = [(n, len(text) + 1, zlib.crc32(text)) for n, text in texts]
    assert collect_sorted_rows(shards, "doc_id", "size", "text_crc32") == expected
    sizes = [size for _, size in collect_rows(shards.groupBy("shard").sum("size"))]
    assert len(sizes) == 16 and max(sizes) - min(sizes) < max(
        size for _, size, _ in expected
    )


def test_mixing_rates_achieve_target_weights_for_true_languages(
    spark, sample_dir, docs
):
    rates = queries.mixing_rates(spark, sample_dir).join(docs, "doc_id")
    tokens = dict(
        collect_rows(rates.groupBy("lang").agg(F.sum(col("rate") * col("n_tokens"))))
    )
    shares = {lang: n / sum(tokens.values()) for lang, n in tokens.items()}
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.005)


def test_language_predictions_are_accurate_on_held_out_documents(
    spark, sample_dir, docs
):
    predictions = (
        queries.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert predictions.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.99


def test_held_out_toxicity_predictions_beat_all_negative_baseline(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir, "labels")
    predictions = (
        queries.document_toxicity(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    n_errors, n_toxic = predictions.selectExpr(
        "count_if(predicted <> toxic)", "sum(toxic)"
    ).first()
    assert n_errors < n_toxic
