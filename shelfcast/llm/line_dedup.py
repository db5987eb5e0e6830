"""Remove duplicate and near-duplicate lines from a corpus, keeping the first occurrence."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from shelfcast.llm import columns
from shelfcast.llm.arrays import GOLDEN, code_points, mix64, hash_shingles
from shelfcast.llm.components import connected_components
from shelfcast.llm.postings import find_shared_buckets
from shelfcast.llm.verification import BLOCK_WEIGHT, verified_links
from shelfcast.scratch import keeps_only_result, materialize

N_BANDS = 24
# Use the most rows per LSH band that still achieve this recall for pairs at the threshold.
MIN_RECALL = 0.995
MAX_BAND_ROWS = 16
TRIM_CHARS = " \t\r"

_EMPTY_BIN = np.iinfo(np.uint32).max
_MULTIPLIER = GOLDEN >> 32


class LineMinHash:
    """Banded MinHash (LSH) signatures of character shingles.

    Uses one-permutation hashing with optimal densification (Shrivastava, ICML 2017): each shingle
    is hashed into a single bin, and each empty bin copies the first non-empty bin in its own probe
    sequence. This costs one hash per character instead of one per character per bin.
    """

    def __init__(
        self, shingle_chars: int, threshold: float, n_bands: int = N_BANDS
    ) -> None:
        self.shingle_chars = shingle_chars
        self.n_bands = n_bands
        recalls = {
            n: 1 - (1 - threshold**n) ** n_bands for n in range(1, MAX_BAND_ROWS + 1)
        }
        self.band_rows = max(
            (n for n in recalls if recalls[n] >= MIN_RECALL), default=1
        )
        self.n_bins = n_bands * self.band_rows
        hashes = mix64(np.arange(1, self.n_bins**2 + 1, dtype=np.uint64)).reshape(
            self.n_bins, -1
        )
        np.fill_diagonal(hashes, 0)
        self.lenders = np.argsort(hashes)
        self.preferences = 0.25 ** np.argsort(self.lenders)

    def shingles(self, line: str) -> np.ndarray:
        return hash_shingles(code_points(line), self.shingle_chars)

    def postings(self, lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return line indices and a key per band. Lines shorter than a shingle get no LSH keys."""
        lengths = np.array([len(line) for line in lines])
        line_indices = np.argsort(lengths)[(lengths < self.shingle_chars).sum() :]
        signatures = self.signatures([lines[i] for i in line_indices])
        keys = np.repeat(np.arange(self.n_bands, dtype=np.uint64), len(line_indices))
        for values in signatures.reshape(self.band_rows, -1):
            keys *= GOLDEN
            keys += values
        return np.tile(line_indices, self.n_bands), mix64(keys)

    def signatures(self, lines: Sequence[str]) -> np.ndarray:
        """Return a column of ``n_bins`` min-hashes per line. Lines must contain a full shingle."""
        lengths = np.array([len(line) for line in lines], np.int64)
        hashes = self._hash_shingles(code_points("".join(lines)))
        flat_indices = ((hashes >> 16) * self.n_bins >> 16) * len(lines)
        flat_indices += np.repeat(np.arange(len(lines), dtype=np.uint32), lengths)[
            : len(hashes)
        ]
        hashes >>= 1
        cross_line_indices = np.cumsum(lengths)[:-1, None] - np.arange(
            1, self.shingle_chars
        )
        hashes[cross_line_indices] = _EMPTY_BIN
        min_hashes = np.full((self.n_bins, len(lines)), _EMPTY_BIN, np.uint32)
        np.minimum.at(min_hashes.ravel(), flat_indices.astype(np.intp), hashes)
        return self._fill_empty_bins(min_hashes)

    def _hash_shingles(self, codes: np.ndarray) -> np.ndarray:
        """Hash each shingle to 32 bits, which is enough because collisions only add candidates."""
        n_shingles = max(len(codes) - self.shingle_chars + 1, 0)
        hashes = np.zeros(n_shingles, np.uint32)
        for offset in range(self.shingle_chars):
            hashes += codes[offset : offset + n_shingles]
            hashes *= _MULTIPLIER
        hashes ^= hashes >> 15
        hashes *= _MULTIPLIER
        return hashes

    def _fill_empty_bins(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill each bin from the first non-empty bin in its probe sequence, starting with itself.

        Each probe's weight exceeds the sum of all later weights, so the floating-point exponent
        of the sum over non-empty bins identifies the first one.
        """
        _, exponents = np.frexp(
            self.preferences @ (min_hashes != _EMPTY_BIN).astype(np.float64)
        )
        bin_indices, line_indices = np.indices(min_hashes.shape, sparse=True)
        source_bins = self.lenders.take(
            bin_indices * self.n_bins + (1 - exponents >> 1)
        )
        return min_hashes.take(source_bins * min_hashes.shape[1] + line_indices)


def dedup_lines(
    docs: DataFrame,
    shingle_chars: int = 5,
    threshold: float = 0.8,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Deduplicate the lines in ``text`` and add ``n_lines`` and ``n_removed`` columns.

    Lines are compared after trimming spaces, tabs and carriage returns. Two lines are linked if
    the Jaccard similarity of their character shingles is at least ``threshold``. Only the first
    line of each connected component is kept, ordered by ``doc_id`` (nulls first), then position.
    Every link is verified. MinHash misses about 1 in 300 pairs at the threshold and very few
    above it. Lines are identified by a 64-bit hash.

    Blank lines are always kept, and null text stays null with zero lines. Rows with the same id
    and text are treated as one document and get the same result. Other columns pass through unless
    they share a name with an output column. Empty input returns an empty DataFrame.
    """
    key_col, temp_col = (
        columns.unique_column_name(docs, name) for name in ("document", "kept")
    )
    retained = _find_retained_lines(docs, shingle_chars, threshold, block_weight).toDF(
        key_col, temp_col
    )
    rebuilt = columns.let(
        _split_lines(), lambda lines: _rebuild_text(lines, col(temp_col))
    )
    result = col(temp_col)
    has_text = col("text").isNotNull()
    return (
        docs.join(retained, _document_key() == col(key_col), "left")
        .withColumn(temp_col, rebuilt)
        .withColumn("n_lines", when(has_text, result["n_lines"]).otherwise(0))
        .withColumn("n_removed", result["n_removed"])
        .withColumn("text", when(has_text, result["text"]))
        .drop(key_col, temp_col)
    )


@keeps_only_result
def _find_retained_lines(
    docs: DataFrame, shingle_chars: int, threshold: float, block_weight: int
) -> DataFrame:
    """Return, per ``document``, the positions of lines that occur first in their cluster."""
    min_similarity = columns.threshold_to_fraction(threshold)
    scheme = LineMinHash(shingle_chars, threshold)
    lines = (
        docs.select(_document_key().alias("document"), "text")
        .select("document", posexplode(_split_lines()).alias("position", "line"))
        .withColumn("text", _trim_line(col("line")))
        .filter(col("text") != "")
        .withColumn("id", xxhash64("text"))
    )
    location = struct("document", "position")
    deduped = materialize(lines.groupBy("id").agg(F.min(location).alias("at")))
    texts = lines.select("id", "text")
    buckets = find_shared_buckets(
        texts, scheme.postings, deduped.count() * scheme.n_bands
    )
    edges = verified_links(
        buckets, texts, scheme.shingles, min_similarity, block_weight
    )
    clusters = materialize(connected_components(edges))
    cluster_members = columns.sieve(deduped, "id", clusters).join(clusters, "id")
    canonical = cluster_members.groupBy("component").agg(F.min("at").alias("at"))
    retained = (
        columns.anti_join(deduped, "id", clusters)
        .select("at")
        .union(canonical.select("at"))
    )
    return retained.groupBy("at.document").agg(
        collect_list("at.position").alias("positions")
    )


def _document_key() -> Column:
    """Build a composite key that distinguishes documents even with null or duplicate ids."""
    return struct(columns.doc_id(), xxhash64("text").alias("version"))


def _split_lines() -> Column:
    return split(columns.text(), "\n")


def _trim_line(line: Column) -> Column:
    """Trim the line only if it is padded, since trimming a character set scans the whole line."""
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in TRIM_CHARS)
    )
    return when(is_padded, trim(line, lit(TRIM_CHARS))).otherwise(line)


def _rebuild_text(lines: Column, retained_positions: Column) -> Column:
    positions = sequence(lit(0), size(lines) - 1)
    blank_positions = F.filter(positions, lambda i: _trim_line(lines[i]) == "")
    return columns.let(
        sort_array(concat(blank_positions, coalesce(retained_positions, array()))),
        lambda output_positions: struct(
            array_join(transform(output_positions, lambda i: lines[i]), "\n").alias(
                "text"
            ),
            size(lines).alias("n_lines"),
            (size(lines) - size(output_positions)).alias("n_removed"),
        ),
    )
