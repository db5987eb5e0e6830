"""Tests for language identification on held-out texts. The languages are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfcast.frames import create_local_dataframe
from shelfcast.llm import language_id
from shelfcast.llm.language_id import (
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    documents,
    generate_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model(three_languages):
    return train_language_model(three_languages, max_docs_per_language=50)


def test_identifies_held_out_documents_using_full_text(spark, model):
    rows = [
        (n, generate_text(5, 1000 + n, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 50)
    ]
    rows.append(
        (
            999,
            f"{generate_text(5_000, 1, 'en')} {generate_text(50_000, 2, 'fr')}".upper(),
            "fr",
        )
    )
    predictions = identify_languages(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA), model
    )
    assert predictions.filter(
        "lang_pred = lang AND score BETWEEN 0.5 AND 1"
    ).count() == len(rows)


def test_score_matches_exact_ngram_hit_rate(spark):
    training_text = generate_text(30, 1)
    text = generate_text(200, 2)
    model = train_language_model(documents(spark, [training_text]))
    hit_rate = np.isin(
        language_id.hash_letter_ngrams(text),
        language_id.hash_letter_ngrams(training_text),
    ).mean()
    assert model.identify(text) == ("en", pytest.approx(hit_rate, abs=1e-6))


def test_saturated_bloom_filter_false_positives_do_not_change_prediction(model):
    saturated_bits = (
        np.random.default_rng(0).random(model.planes.shape) < 0.97
    ).astype(np.uint8) << 3
    rates = np.append(model.false_positive_rates, 0.97**3)
    languages = (*model.languages, "xx")
    extended_model = language_id.LanguageModel(
        languages, model.planes | saturated_bits, rates
    )
    assert (
        extended_model.identify(
            f"{generate_text(400, 1, 'de')} {generate_text(200, 1, 'fr')}"
        )[0]
        == "de"
    )


def test_supports_more_than_eight_languages(spark):
    def generate_script_text(script, seed):
        rng = random.Random(seed)
        return "".join(chr(0x4E00 + 8 * script + rng.randrange(8)) for _ in range(300))

    rows = [(n, generate_script_text(n % 20, n), f"script{n % 20}") for n in range(100)]
    model = train_language_model(create_local_dataframe(spark, rows, DOCUMENT_SCHEMA))
    assert all(
        model.identify(generate_script_text(n, 999))[0] == f"script{n}"
        for n in range(20)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rows = [
        (1, None, "en"),
        (2, "", "en"),
        (3, "12 ½ _?!", None),
        (4, "кириллица здесь", "en"),
    ]
    rows += [(None, generate_text(9, 1, "de"), None)] * 2 + [
        (5, generate_text(9, 1, "de"), "fr")
    ]
    docs = with_clashing_columns(create_local_dataframe(spark, rows, DOCUMENT_SCHEMA))
    predictions = collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert predictions[:4] == [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (4, predictions[3][1], 0.0),
    ]
    assert predictions[3][1] in SYLLABLES
    filtered = filter_known_languages(docs, model)
    assert filtered.columns == docs.columns
    assert collect_sorted_rows(filtered, "doc_id", "lang", "score") == [
        (5, "fr", "mine"),
        (None, "de", "mine"),
        (None, "de", "mine"),
    ]


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark, no_docs):
    empty_model = train_language_model(no_docs)
    docs = documents(spark, ["some words", "123"])
    assert collect_sorted_rows(identify_languages(docs, empty_model), "lang_pred") == [
        ("und",),
        ("und",),
    ]
    assert collect_sorted_rows(filter_known_languages(docs, empty_model), "doc_id") == [
        (0,)
    ]
    assert identify_languages(no_docs, empty_model).isEmpty()
