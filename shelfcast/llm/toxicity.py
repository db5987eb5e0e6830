"""Score documents for toxicity with a convolutional classifier, calibrated by language.

The network is trained on every labelled document by iterative parameter mixing (McDonald, Hall and
Mann, NAACL 2010): in each epoch, tasks train replicas on shards of the examples, and Spark averages
their weight deltas. Each language has its own decision threshold. The language is identified from
the text itself, so a score depends only on the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    rint,
    xxhash64,
)

from shelfcast.llm import columns
from shelfcast.llm.arrays import per_batch, apply_arrow_udf, iter_rows
from shelfcast.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from shelfcast.llm.text_cnn import (
    EMBEDDING_SIZE,
    EPOCHS,
    N_BUCKETS,
    TextCnn,
    class_sizes,
    count_buckets,
    encode,
    sigmoid,
)
from shelfcast.scratch import keeps_only_result, materialize, scope

MAX_SHARD_DOCS = 4_000
MAX_SHARD_BYTES = 16_000_000
# Hash partitioning is slightly uneven, so leave headroom when sizing shards.
SHARD_FILL = 0.9
# Deltas are summed as integer multiples of this step, so the result is independent of sum order.
WEIGHT_STEP = 2.0**-22

# Thresholds are calibrated on 1 in CALIBRATION_FOLDS examples, with a network trained without them.
CALIBRATION_FOLDS = 4
# Moving a threshold by one logit must prevent this many errors. This regularizes languages with
# few examples towards the global threshold.
THRESHOLD_PENALTY_PER_LOGIT = 1.0
# Bin width of the histogram of holdout logits; the outermost bins are open-ended.
LOGIT_STEP = 1 / 128
MAX_LOGIT = 64.0

_DELTA_COLUMNS = [f"change_{i}" for i in range(EMBEDDING_SIZE)]


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier with per-language logit thresholds and a ``fallback`` for other languages."""

    network: TextCnn
    languages: LanguageModel
    thresholds: dict[str, float]
    fallback: float

    def score(self, text: str) -> float:
        """Return a score from 0 to 1, where 0.5 is the threshold for the text's language."""
        threshold = self.thresholds.get(self.languages.identify(text)[0], self.fallback)
        return float(sigmoid(self.network.logit(encode(text)) - threshold))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_SHARD_DOCS,
    max_bytes: int = MAX_SHARD_BYTES,
) -> ToxicityModel:
    """Train on all ``docs`` (``doc_id``, ``text``, ``lang``) that have a ``toxic`` label.

    A task holds one shard at a time: at most ``max_docs`` untruncated texts and ``max_bytes``
    bytes, or a single oversized text. Only weights and counts of bounded size are collected to the
    driver. Null ids and labels other than 0 and 1 are ignored, and examples are deduplicated by
    text and label. If either class has no examples, every text gets about the same score.
    """
    with scope():
        examples = _prepare_training_examples(docs, labels, max_docs, max_bytes)
        lang_model = train_language_model(
            examples, max_docs_per_language=examples.count()
        )
        holdout_net, network = _train_networks(examples, max_docs, max_bytes)
        histogram = _count_logits(
            examples.filter("is_unseen"), holdout_net, lang_model
        ).toArrow()
    predicted_langs, logits, y_true, counts = (
        column.to_numpy() for column in histogram.columns
    )
    fallback = calibrate_threshold(logits, y_true, 0.0, counts)
    thresholds = {}
    for lang in lang_model.languages:
        mask = predicted_langs == lang
        thresholds[lang] = calibrate_threshold(
            logits[mask], y_true[mask], fallback, counts[mask]
        )
    return ToxicityModel(network, lang_model, thresholds, fallback)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) to ``docs``.

    Null text is scored as an empty string. All rows are kept, including duplicates, and existing
    ``score`` and ``predicted`` columns are overwritten.
    """
    scored = docs.withColumn(
        "score", apply_arrow_udf(model.score, "double", columns.text())
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def calibrate_threshold(
    logits: np.ndarray, y_true: np.ndarray, start: float, counts: np.ndarray | int = 1
) -> float:
    """Return the threshold that minimizes errors plus a penalty on its distance from ``start``.

    ``counts`` is the number of examples that each entry represents.
    """
    order = np.argsort(logits)
    sorted_logits = logits[order]
    cutoffs = np.append(start, (sorted_logits[1:] + sorted_logits[:-1]) / 2)
    cum_negatives, cum_positives = (
        np.cumulative_sum((counts * (y_true == label))[order], include_initial=True)
        for label in (0, 1)
    )
    n_below = np.searchsorted(sorted_logits, cutoffs)
    errors = cum_positives[n_below] + cum_negatives[-1] - cum_negatives[n_below]
    return float(
        cutoffs[np.argmin(errors + THRESHOLD_PENALTY_PER_LOGIT * abs(cutoffs - start))]
    )


@keeps_only_result
def _prepare_training_examples(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> DataFrame:
    """Return deduplicated labelled texts, partitioned by ``part`` with about one shard in each."""
    valid_labels = (
        labels.select(columns.doc_id(), col("toxic").cast("int"))
        .filter(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
        .distinct()
    )
    examples = materialize(
        columns.sieve(
            docs.select(columns.doc_id(), columns.text(), "lang"),
            "doc_id",
            valid_labels,
        )
        .join(valid_labels, "doc_id")
        .groupBy("text", "toxic")
        .agg(*(F.min(name).alias(name) for name in ("doc_id", "lang")))
        .withColumns({"draw": xxhash64("text", "toxic"), "size": octet_length("text")})
    )
    n_docs, n_bytes = examples.agg(count("*"), coalesce(F.sum("size"), lit(0))).first()
    n_partitions = max(
        1, math.ceil(max(n_docs / max_docs, n_bytes / max_bytes) / SHARD_FILL)
    )
    return (
        examples.withColumn("is_unseen", col("draw") % CALIBRATION_FOLDS == 0)
        .withColumn("part", pmod(xxhash64("draw"), lit(n_partitions)).cast("int"))
        .repartitionById(n_partitions, "part")
        .sortWithinPartitions("part", "draw")
    )


def _iter_shards(
    rows: Iterable[tuple], max_docs: int, max_bytes: int
) -> Iterator[list[tuple]]:
    """Group ``(part, size, ...)`` rows into shards by ``part``, splitting any over a limit."""
    for _, partition_rows in groupby(rows, itemgetter(0)):
        shard, n_bytes = [], 0
        for row in partition_rows:
            if shard and (len(shard) == max_docs or n_bytes + row[1] > max_bytes):
                yield shard
                shard, n_bytes = [], 0
            shard.append(row)
            n_bytes += row[1]
        yield shard


def _train_networks(
    examples: DataFrame, max_docs: int, max_bytes: int
) -> tuple[TextCnn, TextCnn]:
    """Train two networks in the same passes: one without the holdout set, one on all examples."""
    train_counts, holdout_counts = _bucket_counts(examples)
    weights, trainable = {}, {}
    for include_holdout, counts in (
        (False, train_counts),
        (True, train_counts + holdout_counts),
    ):
        weights[include_holdout] = TextCnn.initial(
            counts, np.random.default_rng(0)
        ).weights()
        if class_sizes(counts).all():
            trainable[include_holdout] = weights[include_holdout]
    for epoch in range(EPOCHS if trainable else 0):
        weights_bc = examples.sparkSession.sparkContext.broadcast(trainable)
        try:
            with scope():
                deltas = _average_weight_deltas(
                    examples, weights_bc, epoch, max_docs, max_bytes
                ).toArrow()
        finally:
            weights_bc.destroy()
        network_keys, row_indices, *values = (
            column.to_numpy() for column in deltas.columns
        )
        for include_holdout, current_weights in trainable.items():
            mask = network_keys == include_holdout
            current_weights[row_indices[mask]] += np.column_stack(
                [value[mask] for value in values]
            )
    return TextCnn.from_weights(weights[False]), TextCnn.from_weights(weights[True])


def _bucket_counts(examples: DataFrame) -> np.ndarray:
    """Aggregate ``count_buckets`` by label, separately for the training and holdout sets."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count_buckets(
            ((encode(text), group) for text, group in iter_rows(batches)), 4
        ).ravel()
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": indices, "n": counts[indices]})

    df = examples.select("text", 2 * col("is_unseen").cast("int") + col("toxic"))
    sums = (
        per_batch(df, count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    totals = np.zeros((2, 2, N_BUCKETS), np.int64)
    totals.put(sums[0].to_numpy(), sums[1].to_numpy())
    return totals


@keeps_only_result
def _average_weight_deltas(
    examples: DataFrame, shared: Broadcast, epoch: int, max_docs: int, max_bytes: int
) -> DataFrame:
    """Train for one epoch and return each weight row's mean delta, weighted by shard size.

    Only shards that updated a row count towards its mean, so updates to rare words are not diluted.
    """

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(iter_rows(batches), max_docs, max_bytes):
            partition_ids, _, texts, labels, held_out = zip(*shard)
            texts = list(map(encode, texts))
            labels = np.array(labels)
            is_train = ~np.array(held_out)
            for include_holdout, initial in shared.value.items():
                mask = is_train | include_holdout
                if not mask.any():
                    continue
                updated = initial.copy()
                rng = np.random.default_rng([epoch, partition_ids[0]])
                TextCnn.from_weights(updated).learn(
                    list(compress(texts, mask)), labels[mask], rng
                )
                indices = np.flatnonzero((updated != initial).any(axis=1))
                metadata = np.full(len(indices), include_holdout), np.full(
                    len(indices), mask.sum()
                )
                yield pa.record_batch(
                    [*metadata, indices, *(updated[indices] - initial[indices]).T],
                    names=["sees_all", "n", "place", *_DELTA_COLUMNS],
                )

    def weighted_mean(name: str) -> Column:
        quantized = rint(col(name) / WEIGHT_STEP).cast("bigint")
        return (
            (F.sum(quantized * col("n")) / F.sum("n") * WEIGHT_STEP)
            .cast("float")
            .alias(name)
        )

    df = examples.select("part", "size", "text", "toxic", "is_unseen")
    delta_ddl = ", ".join(f"{name} float" for name in _DELTA_COLUMNS)
    deltas = per_batch(
        df, train_shards, f"sees_all boolean, n bigint, place bigint, {delta_ddl}"
    )
    return deltas.groupBy("sees_all", "place").agg(*map(weighted_mean, _DELTA_COLUMNS))


def _count_logits(
    examples: DataFrame, network: TextCnn, lang_model: LanguageModel
) -> DataFrame:
    """Count examples by predicted language, logit bin and label."""
    logit = apply_arrow_udf(
        lambda text: network.logit(encode(text)), "double", col("text")
    )
    clipped = greatest(lit(-MAX_LOGIT), least("logit", lit(MAX_LOGIT)))
    logit_bin = (floor(clipped / LOGIT_STEP) * LOGIT_STEP).alias("step")
    scored = identify_languages(examples, lang_model).withColumn("logit", logit)
    return scored.groupBy("lang_pred", logit_bin, "toxic").count()
