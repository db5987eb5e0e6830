"""Tests for the toxicity classifier on held-out texts. Languages and insults are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfcast.frames import create_local_dataframe
from shelfcast.llm import text_cnn, toxicity
from shelfcast.llm.text_cnn import TextCnn, encode, sigmoid
from shelfcast.llm.toxicity import (
    calibrate_threshold,
    score_toxicity,
    train_toxicity_model,
)
from tests.builders import collect_rows, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    generate_text,
    with_clashing_columns,
    generate_words,
)

INSULTS = {
    "en": ["blorg", "snivvel"],
    "de": ["wumpfel", "grolzig"],
    "fr": ["zigouf", "plouxon"],
}
LABEL_SCHEMA = "doc_id bigint, toxic int"


def example(number):
    rng = random.Random(number)
    lang = list(SYLLABLES)[number % 3]
    words = generate_words(rng.randint(10, 150), number, lang)
    toxic = int(number % 5 == 0)
    for _ in range(2 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS[lang]))
    return number, " ".join(words), lang, toxic


def make_labeled_examples(spark, doc_ids):
    return create_local_dataframe(
        spark, map(example, doc_ids), f"{DOCUMENT_SCHEMA}, toxic int"
    )


@pytest.fixture(scope="module")
def model(spark):
    train_df = with_clashing_columns(make_labeled_examples(spark, range(600)))
    edge_case_labels = create_local_dataframe(
        spark, [(1, None), (None, 1), (2, 7), (10**6, 1), (0, 1)], LABEL_SCHEMA
    )
    return train_toxicity_model(
        train_df, train_df.select("doc_id", "toxic").union(edge_case_labels)
    )


def test_classifies_held_out_texts_in_every_language(spark, model):
    scored = score_toxicity(make_labeled_examples(spark, range(1000, 1600)), model)
    assert scored.filter("predicted <> toxic").count() <= 6
    assert set(model.thresholds) == set(SYLLABLES)


def test_score_uses_full_text_and_ignores_other_columns(spark, model):
    long_text = generate_text(2 * text_cnn.WORDS_PER_PASS, 1)
    rows = [
        (1, None, None),
        (2, "", "de"),
        (3, long_text, "en"),
        (4, f"{long_text} BLORG!", "en"),
    ]
    rows += [(5, "a snivvel", "fr"), (None, "a snivvel", None)]
    scored = score_toxicity(
        with_clashing_columns(create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)),
        model,
    )
    _, scores, predicted = zip(
        *collect_sorted_rows(scored, "doc_id", "score", "predicted")
    )
    assert predicted == (0, 0, 0, 1, 1, 1)
    assert scores[0] == scores[1] and scores[4] == scores[5]


def test_wide_filters_learn_toxic_phrase_of_non_toxic_words():
    def encode_example(number):
        first = generate_text(2, number)
        last = generate_text(2, number + 9000)
        return encode(
            f"{first} go away {last}" if number % 2 else f"away {first} go {last}"
        )

    network = TextCnn.train(
        [encode_example(n) for n in range(3000)], np.arange(3000) % 2
    )
    assert (
        np.mean(
            [(network.logit(encode_example(n)) > 0) == n % 2 for n in range(5000, 5200)]
        )
        > 0.95
    )


def test_gradients_match_finite_differences():
    texts = [encode(example(n)[1]) for n in range(10)]
    labels = (np.arange(10) % 5 == 0).astype(int)
    base_network = TextCnn.train(texts, labels)
    rng = np.random.default_rng(1)
    network = TextCnn(
        *(
            param * rng.normal(1, 0.5, param.shape)
            for param in vars(base_network).values()
        )
    )

    def compute_loss():
        probs = sigmoid(np.array([network.logit(text) for text in texts]))
        likelihood = text_cnn.LABEL_NOISE + (1 - text_cnn.LABEL_NOISE) * probs
        return -np.log(np.where(labels, likelihood, 1 - likelihood)).mean()

    for name, (indices, gradient) in network.gradients(texts, labels).items():
        loss_before = compute_loss()
        getattr(network, name)[indices] += 1e-6 * gradient
        assert compute_loss() - loss_before == pytest.approx(
            1e-6 * np.sum(gradient**2), rel=1e-2
        ), name


def test_calibration_moves_threshold_only_with_sufficient_evidence():
    logits = np.array([-9.0] * 20 + [-3.0] * 20)
    labels = np.array([0] * 20 + [1] * 20)
    assert -9 < calibrate_threshold(logits, labels, start=0.0) <= -3
    assert calibrate_threshold(logits[19:21], labels[19:21], start=0.0) == 0
    assert calibrate_threshold(logits[:0], labels[:0], start=1.5) == 1.5


def test_training_shards_respect_document_and_byte_limits(spark):
    train_df = make_labeled_examples(spark, range(300))

    def collect_shards(**limits):
        rows = collect_rows(
            toxicity._prepare_training_examples(train_df, train_df, **limits),
            "part",
            "size",
            "text",
        )
        texts = [
            [text for *_, text in shard]
            for shard in toxicity._iter_shards(rows, **limits)
        ]
        assert sorted(
            (text,) for shard in texts for text in shard
        ) == collect_sorted_rows(train_df, "text")
        return texts

    by_rows = collect_shards(max_docs=40, max_bytes=10**9)
    by_bytes = collect_shards(max_docs=40, max_bytes=5_000)
    assert max(map(len, by_rows)) == 40
    assert 3_500 < max(len("".join(shard).encode()) for shard in by_bytes) <= 5_000


def test_learns_rare_insults_from_all_shards_regardless_of_partitioning(spark):
    def make_rare_insult_examples(doc_ids):
        rows = [(n, generate_text(12, n), "en", 0) for n in doc_ids if n % 3]
        rows += [
            (n, f"{generate_text(12, n)} {n % 180:03}ugh", "en", 1)
            for n in doc_ids
            if n % 3 == 0
        ]
        return create_local_dataframe(spark, rows, f"{DOCUMENT_SCHEMA}, toxic int")

    train_df = make_rare_insult_examples(range(1800))
    base_model, repartitioned_model = (
        train_toxicity_model(df, df, max_docs=150)
        for df in (train_df, train_df.repartition(5))
    )
    scored = score_toxicity(make_rare_insult_examples(range(3600, 3960)), base_model)
    assert scored.filter("predicted <> toxic").count() <= 3
    assert np.array_equal(
        base_model.network.embeddings, repartitioned_model.network.embeddings
    )
    assert base_model.thresholds == repartitioned_model.thresholds


def test_calibration_uses_counts_as_sample_weights():
    logits = np.array([-3.0, -9.0])
    labels = np.array([1, 0])
    assert (
        calibrate_threshold(logits, labels, start=0.0, counts=np.array([20, 1])) == -6
    )
    assert calibrate_threshold(logits, labels, start=0.0, counts=np.array([1, 20])) == 0


def test_model_trained_without_labels_predicts_non_toxic(spark, no_docs):
    empty_model = train_toxicity_model(
        no_docs, create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert (
        score_toxicity(make_labeled_examples(spark, range(10)), empty_model)
        .filter("predicted = 1")
        .isEmpty()
    )
    assert score_toxicity(no_docs, empty_model).isEmpty()
