"""A small convolutional text classifier (Kim, EMNLP 2014) in NumPy.

Each word vector is the sum of hashed embeddings for the word and its prefixes, so inflected forms
share parameters. Filters of several widths are convolved over the text and max-pooled into a
logistic output layer, so a predictive phrase has the same effect regardless of text length.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from numpy.random import Generator

from shelfcast.llm.arrays import code_points, hash_spans

STEM_LENGTHS = (3, 5)
N_FORMS = 1 + len(STEM_LENGTHS)
BUCKET_BITS = 19
N_BUCKETS = 1 << BUCKET_BITS
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
WORDS_PER_PASS = 50_000

EPOCHS = 4
MIN_STEPS = 100
BATCH_SIZE = 32
LEARNING_RATE = 0.1
EMBEDDING_LEARNING_RATE = 0.02
# The loss assumes this fraction of texts is labeled 1 regardless of content. Otherwise the network
# would memorize these examples and associate their benign words with the positive class.
LABEL_NOISE = 0.02

_PADDING = 0
_FORM_LENGTHS = np.array([1 << 31, *STEM_LENGTHS])[:, None]
_MAX_WIDTH = max(FILTER_WIDTHS)
_N_FILTERS = len(FILTER_WIDTHS) * FILTERS_PER_WIDTH
# All filters are stored at the maximum width; this mask zeroes the unused taps of narrower filters.
_TAPS = (np.arange(_MAX_WIDTH)[:, None] < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH))[
    :, :, None
]
_SHAPES = (
    (N_BUCKETS, EMBEDDING_SIZE),
    (_MAX_WIDTH, _N_FILTERS, EMBEDDING_SIZE),
    (_N_FILTERS,),
    (_N_FILTERS,),
    (1,),
)


def encode(text: str) -> np.ndarray:
    """Encode text as embedding indices, one column per word, padded to fit the widest filter.

    Words are lowercased alphanumeric runs. The rows hold the indices of the word and its stems.
    """
    codes = code_points(f" {text.lower()} ")
    is_alnum = np.strings.isalnum(codes.view("U1"))
    starts, ends = np.flatnonzero(is_alnum[1:] != is_alnum[:-1]).reshape(-1, 2).T + 1
    hashes = hash_spans(codes, starts, np.minimum(ends, starts + _FORM_LENGTHS))
    buckets = np.full((N_FORMS, len(starts) + _MAX_WIDTH), _PADDING, np.int32)
    buckets[:, : len(starts)] = np.maximum(hashes >> (64 - BUCKET_BITS), 1)
    return buckets


def count_buckets(
    examples: Iterable[tuple[np.ndarray, int]], n_classes: int = 2
) -> np.ndarray:
    """Return the per-class document frequency of each hash bucket in the encoded texts."""
    counts = np.zeros((n_classes, N_BUCKETS), np.int64)
    for text, label in examples:
        counts[label, text] += 1
    return counts


def class_sizes(counts: np.ndarray) -> np.ndarray:
    """Return texts per class from the ``count_buckets`` padding counts, as every text is padded."""
    return counts[:, _PADDING]


def sigmoid(logits: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class TextCnn:
    """A binary text CNN. ``filters`` is indexed by tap, filter and embedding dimension."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def train(
        cls, texts: Sequence[np.ndarray], labels: np.ndarray, seed: int = 0
    ) -> Self:
        """Train on in-memory encoded texts. Deterministic for a given input and seed."""
        rng = np.random.default_rng(seed)
        model = cls.initial(count_buckets(zip(texts, labels)), rng)
        if len(set(labels.tolist())) == 2:
            for _ in range(EPOCHS):
                model.learn(texts, labels, rng)
        return model

    @classmethod
    def from_weights(cls, weights: np.ndarray) -> Self:
        """Build a model from views of ``weights``, so training updates that array in place."""
        params = np.split(
            weights.reshape(-1), np.cumsum([math.prod(shape) for shape in _SHAPES])
        )
        return cls(*(param.reshape(shape) for param, shape in zip(params, _SHAPES)))

    def weights(self) -> np.ndarray:
        """Return a copy of all parameters, packed into rows of length ``EMBEDDING_SIZE``."""
        flat = np.concatenate([param.ravel() for param in vars(self).values()])
        return np.pad(flat, (0, -len(flat) % EMBEDDING_SIZE)).reshape(
            -1, EMBEDDING_SIZE
        )

    def learn(
        self, texts: Sequence[np.ndarray], labels: np.ndarray, rng: Generator
    ) -> None:
        """Run one Adagrad epoch on the log loss, making multiple passes over small datasets."""
        n_passes = math.ceil(MIN_STEPS * BATCH_SIZE / (EPOCHS * len(texts)))
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(n_passes)])
        grad_sq_sums = {
            name: np.full_like(values, 1e-2) for name, values in vars(self).items()
        }
        for batch in np.array_split(order, math.ceil(len(order) / BATCH_SIZE)):
            gradients = self.gradients([texts[i] for i in batch], labels[batch])
            for name, (indices, grad) in gradients.items():
                lr = EMBEDDING_LEARNING_RATE if name == "embeddings" else LEARNING_RATE
                grad_sq_sums[name][indices] += grad**2
                getattr(self, name)[indices] -= (
                    lr * grad / np.sqrt(grad_sq_sums[name][indices])
                )

    def logit(self, text: np.ndarray) -> float:
        hidden = np.maximum(self._pool(text)[0] + self.filter_biases, 0)
        return float(hidden @ self.output + self.output_bias[0])

    def gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> dict[str, tuple]:
        """Return the gradient of the mean log loss as ``(indices, values)`` for each parameter.

        Only each filter's argmax window contributes, so the embedding gradient is sparse.
        """
        pooled, windows = map(np.stack, zip(*map(self._pool, texts)))
        hidden = np.maximum(pooled + self.filter_biases, 0)
        probs = sigmoid(hidden @ self.output + self.output_bias)
        soft_targets = labels * probs / (LABEL_NOISE + (1 - LABEL_NOISE) * probs)
        grad_logits = (probs - soft_targets) / len(texts)
        grad_pooled = grad_logits[:, None] * self.output * (hidden > 0)
        word_vectors = self.embeddings[windows].sum(axis=1)
        is_word = (windows != _PADDING)[..., None]
        grad_words = grad_pooled[:, None, None, :, None] * self.filters * is_word
        buckets, inverse_indices = np.unique(windows, return_inverse=True)
        grad_embeddings = np.zeros((len(buckets), EMBEDDING_SIZE))
        np.add.at(
            grad_embeddings,
            inverse_indices.ravel(),
            grad_words.reshape(-1, EMBEDDING_SIZE),
        )
        return {
            "embeddings": (buckets, grad_embeddings),
            "filters": (
                ...,
                np.einsum("bf,btfe->tfe", grad_pooled, word_vectors) * _TAPS,
            ),
            "filter_biases": (..., grad_pooled.sum(axis=0)),
            "output": (..., grad_logits @ hidden),
            "output_bias": (..., grad_logits.sum()),
        }

    def _pool(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return max-pooled responses and argmax windows (indexed by word form, tap and filter)."""
        pooled = np.full(_N_FILTERS, -np.inf)
        positions = np.zeros(_N_FILTERS, np.int64)
        for start in range(0, text.shape[1] - _MAX_WIDTH + 1, WORDS_PER_PASS):
            chunk = text[:, start : start + WORDS_PER_PASS + _MAX_WIDTH - 1]
            word_vectors = sum(self.embeddings.take(chunk, axis=0))
            n_windows = len(word_vectors) - _MAX_WIDTH + 1
            responses = sum(
                tap @ word_vectors[i : i + n_windows].T
                for i, tap in enumerate(self.filters)
            )
            chunk_argmax = responses.argmax(axis=1)
            chunk_max = responses[np.arange(_N_FILTERS), chunk_argmax]
            positions = np.where(chunk_max > pooled, start + chunk_argmax, positions)
            pooled = np.maximum(pooled, chunk_max)
        return pooled, text[:, positions + np.arange(_MAX_WIDTH)[:, None]]

    @classmethod
    def initial(cls, counts: np.ndarray, rng: Generator) -> Self:
        """Initialize small random weights, with label association as one embedding dimension.

        Max pooling propagates gradients to only a few words, so a purely random initialization
        would need many epochs to find rare predictive words. ``counts`` is from ``count_buckets``.
        """
        embeddings = 0.01 * rng.standard_normal((N_BUCKETS, EMBEDDING_SIZE), np.float32)
        embeddings[:, 0] = _compute_label_association(counts)
        embeddings[_PADDING] = 0
        filters = rng.normal(0, 0.1, (_MAX_WIDTH, _N_FILTERS, EMBEDDING_SIZE))
        filters[:, :, 0] += 0.5
        sizes = class_sizes(counts)
        prior = (sizes[1] + 1) / (sizes.sum() + 3)
        params = (
            embeddings,
            filters * _TAPS,
            np.zeros(_N_FILTERS),
            np.full(_N_FILTERS, 1 / _N_FILTERS),
            np.log([prior / (1 - prior)]),
        )
        return cls(*(param.astype(np.float32, copy=False) for param in params))


def _compute_label_association(counts: np.ndarray) -> np.ndarray:
    """Return how far each bucket's positive rate exceeds the base rate, clipped at zero.

    Uses the lower bound of the Wilson score interval to down-weight rare words.
    """
    sizes = class_sizes(counts)
    n_positive = counts[1]
    n_total = np.maximum(counts.sum(axis=0), 1)
    z = 3.0
    margin = z * np.sqrt(n_positive * (n_total - n_positive) / n_total + z**2 / 4)
    lower_bound = (n_positive + z**2 / 2 - margin) / (n_total + z**2)
    return np.maximum(lower_bound - sizes[1] / max(sizes.sum(), 1), 0)
