"""Tests for data mixing by soft domain membership. The languages are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.frames import create_local_dataframe
from shelfcast.llm.mixing import fit_mixture, resample, train_domain_model
from tests.builders import collect_rows, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_clashing_columns,
)

pytestmark = pytest.mark.usefixtures("without_python_workers")

WEIGHTS = {"en": 2, "de": 5, "fr": 3}


@pytest.fixture
def model(three_languages):
    return train_domain_model(three_languages.withColumn("domain", col("lang")), 60)


def expected_tokens(rows, domain):
    return sum(row.rate * row.n_tokens * row.posteriors[domain] for row in rows)


def test_resamples_unlabeled_documents_to_target_weights(spark, model):
    languages = ["en", "en", "de", "fr"] * 400
    docs = documents(
        spark,
        [generate_text(30, 500 + n, lang) for n, lang in enumerate(languages)],
        None,
    )
    mixture = fit_mixture(docs, model, WEIGHTS, size=0.8)
    rates = mixture.rates.collect()
    sampled_counts = Counter(
        languages[doc_id]
        for (doc_id,) in collect_rows(resample(docs, mixture), "doc_id")
    )
    for domain, weight in WEIGHTS.items():
        n_docs = 0.8 * 1600 * weight / 10
        assert expected_tokens(rates, domain) == pytest.approx(30 * n_docs, rel=1e-3)
        assert mixture.expected_tokens[domain] == pytest.approx(
            expected_tokens(rates, domain)
        )
        assert sampled_counts[domain] == pytest.approx(n_docs, rel=0.12)


def test_mixed_domain_document_gets_split_posterior_and_intermediate_rate(spark):
    labeled = create_local_dataframe(
        spark, [(1, "a", "x"), (2, "b", "y")], "doc_id int, text string, domain string"
    )
    docs = documents(spark, ["a " * 20, "b " * 20, "a b " * 10])
    mixture = fit_mixture(docs, train_domain_model(labeled), {"x": 3, "y": 1})
    only_x, only_y, both = sorted(mixture.rates.collect())
    assert both.posteriors == pytest.approx({"x": 0.5, "y": 0.5})
    assert [only_x.rate, both.rate, only_y.rate] == pytest.approx(
        [1.75, 1.0, 0.25], abs=1e-3
    )


def test_rates_are_clipped_to_bounds_when_target_is_infeasible(three_languages, model):
    mixture = fit_mixture(three_languages, model, {"fr": 1, "unheard": 5}, max_rate=2)
    rows = mixture.rates.collect()
    available_tokens = {
        name: sum(row.n_tokens * row.posteriors[name] for row in rows)
        for name in WEIGHTS
    }
    residuals = {
        d: (expected_tokens(rows, d) - mixture.target_tokens[d]) / available_tokens[d]
        for d in WEIGHTS
    }
    gradients = [
        sum(row.posteriors[name] * residuals[name] for name in WEIGHTS) for row in rows
    ]
    # At the optimum, any rate with a nonzero gradient must be at the corresponding bound.
    assert {row.rate for row, gradient in zip(rows, gradients) if gradient > 0.05} <= {
        0
    }
    assert {row.rate for row, gradient in zip(rows, gradients) if gradient < -0.05} == {
        2
    }
    assert {row.rate for row in rows if row.posteriors["fr"] < 1e-4} == {0}
    assert mixture.expected_tokens["fr"] < 0.6 * mixture.target_tokens["fr"]


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, generate_text(10, 1)),
        *[(3, generate_text(10, 2, "de"))] * 2,
    ]
    rows.append((4, generate_text(100_000, 3, "fr")))
    docs = with_clashing_columns(
        create_local_dataframe(spark, [(*row, None) for row in rows], DOCUMENT_SCHEMA)
    )
    mixture = fit_mixture(docs, model, WEIGHTS)
    rates = collect_sorted_rows(mixture.rates, "doc_id", "n_tokens", F.round("rate", 1))
    assert rates == [(1, 0, 1), (2, 0, 1), (3, 20, 4), (4, 100_000, 0.3), (None, 10, 4)]
    resampled = resample(docs, mixture)
    assert resampled.columns == docs.columns
    counts = Counter(
        collect_rows(resampled.filter("doc_id IS DISTINCT FROM 4"), "doc_id", "copies")
    )
    assert counts == {(1, "mine"): 1, (2, "mine"): 1, (3, "mine"): 8, (None, "mine"): 4}


def test_resample_is_noop_without_documents_or_labels(three_languages, no_docs, model):
    assert resample(no_docs, fit_mixture(no_docs, model, WEIGHTS)).isEmpty()
    empty_model = train_domain_model(no_docs.withColumn("domain", col("lang")))
    resampled = resample(
        three_languages, fit_mixture(three_languages, empty_model, WEIGHTS)
    )
    assert collect_sorted_rows(resampled) == collect_sorted_rows(three_languages)
