"""Language identification with bit-sliced Bloom filters over letter n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share the same hash
functions and are interleaved so that each cell holds one bit per language. The bitwise AND of an
n-gram's cells gives a bitmask of all languages that contain it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import and_, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    coalesce,
    col,
    explode,
    shiftright,
)

from shelfcast.errors import InputError
from shelfcast.llm import columns
from shelfcast.llm.arrays import (
    GOLDEN,
    code_points,
    iter_chunks,
    per_batch,
    apply_arrow_udf,
    iter_rows,
)
from shelfcast.scratch import staged

UNDETERMINED = "und"
LONGEST_NGRAM = 4
MAX_LANGUAGES = 256
MAX_DOCS_PER_LANGUAGE = 5_000

# Cell indices are three bit ranges of an n-gram's 64-bit hash. A cell uses 1 byte per 8 languages.
CELL_BITS = 21
N_CELLS = 1 << CELL_BITS
HASH_SHIFTS = (0, CELL_BITS, 2 * CELL_BITS)

# Minimum frequency for adding an n-gram to a language's filter, relative to its highest frequency
# in any language. This excludes noise from quotations and mislabelled documents.
MIN_RELATIVE_FREQUENCY = 0.1
NGRAMS_PER_COUNT = 1_000_000

# Lookup table: row m holds the eight bits of mask m.
_MASK_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


@dataclass(frozen=True)
class LanguageModel:
    """Bit-sliced Bloom filters. ``planes[p, cell]`` covers languages ``8 * p`` to ``8 * p + 7``."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, text: str) -> tuple[str, float]:
        """Return the best-matching language and the fraction of the text's n-grams it contains."""
        hashes = hash_letter_ngrams(text).view(np.int64)
        if not len(hashes) or not self.languages:
            return UNDETERMINED, 0.0
        probes = (
            self.planes.take((hashes >> n) & (N_CELLS - 1), axis=1) for n in HASH_SHIFTS
        )
        hit_rates = _popcounts(reduce(and_, probes))[: len(self.languages)] / len(
            hashes
        )
        # Correct for false positives, which increase with a filter's fill ratio.
        scores = (hit_rates - self.false_positive_rates) / (
            1 - self.false_positive_rates
        )
        best_idx = int(np.argmax(scores))
        return self.languages[best_idx], max(float(scores[best_idx]), 0.0)


def hash_letter_ngrams(text: str) -> np.ndarray:
    """Hash lowercased n-grams of length 2 and up, collapsing runs of non-letters to one space."""
    codes = code_points(f" {text.lower()} ")
    is_letter = np.strings.isalpha(codes.view("U1"))
    keep_mask = is_letter.copy()
    keep_mask[1:] |= is_letter[:-1]
    keep_mask[0] = True
    symbols = np.maximum(codes * is_letter, ord(" "))[keep_mask].astype(np.uint64)
    hashes_by_length = [symbols * GOLDEN]
    for offset in range(1, LONGEST_NGRAM):
        hashes_by_length.append((hashes_by_length[-1][:-1] + symbols[offset:]) * GOLDEN)
    return np.concatenate(hashes_by_length[1:])


def train_language_model(
    docs: DataFrame, max_docs_per_language: int = MAX_DOCS_PER_LANGUAGE
) -> LanguageModel:
    """Train each Bloom filter on the full text of about ``max_docs_per_language`` documents.

    Rows with a null ``lang`` or no letters are ignored, and duplicate texts count once. Only the
    filters are collected to the driver: 2 MiB per eight languages.
    """
    labelled = docs.select("doc_id", col("lang").cast("string"), columns.text())
    sample = columns.sample_per_class(labelled, "lang", max_docs_per_language)
    texts = sample.select("lang", "text").distinct().sortWithinPartitions("lang")
    partial_counts = per_batch(
        texts, _count_ngrams, "lang string, ngram bigint, n bigint"
    )
    with staged(
        partial_counts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    ) as counts:
        totals = dict(
            counts.groupBy("lang").sum("n").limit(MAX_LANGUAGES + 1).collect()
        )
        if len(totals) > MAX_LANGUAGES:
            raise InputError(f"lang has more than {MAX_LANGUAGES} different values")
        languages = tuple(sorted(totals))
        cells = _build_filter_cells(
            counts, languages, [totals[lang] for lang in languages]
        ).toArrow()

    planes = np.zeros((max(1, -(-len(languages) // 8)), N_CELLS), np.uint8)
    planes.view(np.int64).ravel()[cells["word"].to_numpy()] = cells["bits"].to_numpy()
    fill_ratios = _popcounts(planes)[: len(languages)] / (N_CELLS + 1)
    return LanguageModel(languages, planes, fill_ratios ** len(HASH_SHIFTS))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) columns, based only on each row's full text.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model
    is empty. Ties are broken by language sort order. All rows are kept, including duplicates, and
    existing columns with either output name are overwritten.
    """
    temp_col = columns.unique_column_name(docs, "found")
    prediction = apply_arrow_udf(
        model.identify, "lang string, score double", columns.text()
    )
    return (
        docs.withColumn(temp_col, prediction)
        .withColumns(
            {"lang_pred": col(temp_col)["lang"], "score": col(temp_col)["score"]}
        )
        .drop(temp_col)
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Keep documents in a language the model was trained on, preserving the input columns.

    Drops documents with no letters or a score below ``min_score``, and fills a null ``lang`` with
    the prediction. An empty model cannot score text, so it only drops documents with no letters.
    """
    if not model.languages:
        return docs.filter(columns.text().rlike(r"\p{L}"))
    temp_col = columns.unique_column_name(docs, "found")
    prediction = apply_arrow_udf(
        model.identify, "lang string, score double", columns.text()
    )
    language = col(temp_col)["lang"]
    score = col(temp_col)["score"]
    return (
        docs.withColumn(temp_col, prediction)
        .filter((language != UNDETERMINED) & (score >= min_score))
        .withColumn("lang", coalesce("lang", language))
        .drop(temp_col)
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, rows in groupby(iter_rows(batches), itemgetter(0)):
        for chunk in iter_chunks(
            (hash_letter_ngrams(text) for _, text in rows), len, NGRAMS_PER_COUNT
        ):
            ngrams, counts = np.unique(
                np.concatenate(chunk).view(np.int64), return_counts=True
            )
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(ngrams)), "ngram": ngrams, "n": counts}
            )


def _build_filter_cells(
    counts: DataFrame, languages: tuple[str, ...], totals: list[int]
) -> DataFrame:
    """Build the bit planes as little-endian 64-bit words of eight cells, omitting zero words."""
    lang_idx = (
        array_position(columns.constant_array(languages, "string"), col("lang")) - 1
    )
    frequency = col("n") / columns.constant_array(totals, "bigint")[col("number")]
    cells = [shiftright("ngram", n).bitwiseAND(N_CELLS - 1) for n in HASH_SHIFTS]
    byte_offset = shiftright("number", 3) * N_CELLS + col("cell")
    bit_offset = (byte_offset % 8) * 8 + col("number") % 8
    return (
        counts.withColumn("number", lang_idx)
        .withColumn(
            "relative_use",
            frequency / F.max(frequency).over(Window.partitionBy("ngram")),
        )
        .filter(col("relative_use") >= MIN_RELATIVE_FREQUENCY)
        .select("number", explode(array(*cells)).alias("cell"))
        .groupBy(shiftright(byte_offset, 3).alias("word"))
        .agg(bit_or(columns.bit_mask(bit_offset)).alias("bits"))
    )


def _popcounts(masks: np.ndarray) -> np.ndarray:
    """Count the set bits for each language in ``masks``, which has one row per plane."""
    return np.concatenate(
        [np.bincount(plane, minlength=256) @ _MASK_BITS for plane in masks]
    )
