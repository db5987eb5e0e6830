"""Exact document similarity self-join on the Jaccard similarity of word shingles.

Candidate pairs are generated from PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006). The
Hamming distance between two similar sets has an upper bound determined by their size band. The
shingle hash space is partitioned into groups, and each group into cells, with enough groups that
the differences cannot affect every signature. Each signature covers a set's shingles in one subset
of a group's cells, so two similar sets are guaranteed to share at least one.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, sort_array

from shelfcast.llm import columns
from shelfcast.llm.arrays import hash_words, apply_arrow_udf, mix64, hash_shingles
from shelfcast.llm.components import connected_components
from shelfcast.llm.postings import build_postings, find_shared_buckets
from shelfcast.llm.verification import BLOCK_WEIGHT, verified_links
from shelfcast.scratch import keeps_only_result, materialize

# A group still yields a shared signature if the sets differ in at most TOLERATED of its cells.
CELLS_PER_GROUP = 3
TOLERATED = 1
SUBSETS = np.array(
    list(combinations(range(CELLS_PER_GROUP), CELLS_PER_GROUP - TOLERATED))
)

# Fraction of extra groups. They add shared signatures, which lets the prefix filter prune more.
SPARE_GROUP_SHARE = 1 / 3
MIN_BAND_GROWTH = Fraction(5, 4)
MAX_SET_SIZE = 1 << 31


class PartEnum:
    """Signature generator for word-shingle sets at a given Jaccard threshold.

    A pair is matched in the size band of its smaller set. Bands are wide enough that a set only
    needs its own band and at most the one below. A signature's lowest bit stores the band parity.
    """

    def __init__(self, shingle_words: int, threshold: Fraction) -> None:
        self.shingle_words = shingle_words
        self.threshold = threshold
        growth = max(threshold**-2, MIN_BAND_GROWTH)
        self.band_tops = [0]
        while self.band_tops[-1] < MAX_SET_SIZE:
            self.band_tops.append(math.floor((self.band_tops[-1] + 1) * growth))

    def shingles(self, text: str) -> np.ndarray:
        """Hash the word shingles. Using ``bytes`` makes lowercasing and splitting ASCII-only."""
        return hash_shingles(
            hash_words(text.encode().lower().split()), self.shingle_words
        )

    def describe(self, text: str) -> tuple[int, bytes, int, list[int]]:
        """Return the set size, digest, signature count and prunable counts by band parity."""
        shingles = self.shingles(text)
        n_keys, prunable_counts = 0, [0, 0]
        for band in self.bands(len(shingles)):
            keys, prunable_counts[band % 2] = self.signatures(shingles, band)
            n_keys += len(keys)
        return len(shingles), xxhash.xxh3_128_digest(shingles), n_keys, prunable_counts

    def postings(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        def compute_keys(shingles: np.ndarray) -> np.ndarray:
            by_band = [
                self.signatures(shingles, band)[0] for band in self.bands(len(shingles))
            ]
            return np.concatenate([shingles[:0], *by_band])

        return build_postings([compute_keys(self.shingles(text)) for text in texts])

    def bands(self, size: int) -> list[int]:
        """Return the bands of a set and its smaller matches, skipping exact-match-only bands."""
        first, last = (
            bisect_left(self.band_tops, n) for n in (self._min_overlap(size), size)
        )
        return [
            band
            for band in range(first, last + 1)
            if self._distance(self.band_tops[band])
        ]

    def signatures(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
        """Return a sorted set's signatures for a band and the number that can be safely pruned.

        Empty signatures would match unrelated sets, so they are pruned first. If two similar sets
        share only empty signatures, both have exceeded their pruning budget. Such sets also emit
        a prefix of their smallest shingle hashes as keys, long enough to guarantee an overlap.
        """
        size = len(shingles)
        band_max = self.band_tops[band]
        min_groups = self._distance(band_max) // (TOLERATED + 1) + 1
        n_groups = math.ceil(min_groups * (1 + SPARE_GROUP_SHARE))
        n_cells = n_groups * CELLS_PER_GROUP
        cells = ((shingles >> 32) * np.uint64(n_cells) >> 32).view(np.int64)
        cell_sums = np.zeros(n_cells, np.uint64)
        np.add.at(cell_sums, cells, shingles)
        projections = cell_sums.reshape(n_groups, CELLS_PER_GROUP)[:, SUBSETS].sum(
            axis=2
        )
        keys = (projections + np.arange(1, len(SUBSETS) + 1, dtype=np.uint64))[
            projections != 0
        ]

        min_shared = _min_shared_signatures(
            n_groups, self._distance(min(size, band_max))
        )
        n_prunable = min_shared - 1 - (projections.size - len(keys))
        if n_prunable < 0:
            keys = np.append(keys, shingles[: size - self._min_overlap(size) + 1])
        return mix64(keys + np.uint64(band << 32)) << 1 | band % 2, max(n_prunable, 0)

    def _min_overlap(self, size: int) -> int:
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def _distance(self, smaller_size: int) -> int:
        """Return the maximum Hamming distance (symmetric difference size) of two similar sets."""
        return (
            smaller_size * self.threshold.denominator // self.threshold.numerator
            - smaller_size
        )


def _min_shared_signatures(n_groups: int, distance: int) -> int:
    """Count shared signatures in the worst case: ``distance`` differences spread evenly."""

    def count_unchanged(n_changed_cells: int) -> int:
        return math.comb(
            max(CELLS_PER_GROUP - n_changed_cells, 0), CELLS_PER_GROUP - TOLERATED
        )

    n_diffs, n_extra = divmod(distance, n_groups)
    return (n_groups - n_extra) * count_unchanged(n_diffs) + n_extra * count_unchanged(
        n_diffs + 1
    )


@keeps_only_result
def similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Text is split on ASCII whitespace and only A to Z are lowercased. Two documents are linked if
    the Jaccard similarity of their shingle sets is at least ``threshold``. ``component_id`` is the
    smallest id in the connected component. The result is exact except for collisions between
    64-bit shingle hashes.

    A text shorter than ``shingle_words`` yields one shingle. Null or blank text yields none and
    never matches. Rows with the same id get the same component, and rows with a null id get a null
    component. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    scheme = PartEnum(shingle_words, columns.threshold_to_fraction(threshold))
    texts = docs.select(columns.doc_id().alias("id"), columns.text())
    schema = "n_shingles bigint, digest binary, n_keys bigint, spare array<int>"
    stats_col = apply_arrow_udf(scheme.describe, schema, col("text"))
    set_stats = materialize(
        texts.select("id", stats_col.alias("set")).select("id", "set.*")
    )

    # Deduplicate identical sets by digest so that only the smallest id enters the similarity join.
    valid = set_stats.filter(col("id").isNotNull() & (col("n_shingles") > 0))
    canonical = materialize(
        valid.groupBy("digest", "n_keys", "spare").agg(F.min("id").alias("id"))
    )
    exact_matches = canonical.select("digest", col("id").alias("first")).join(
        valid, "digest"
    )
    duplicate_edges = exact_matches.filter(col("id") != col("first")).select(
        "first", "id"
    )
    duplicate_ids = materialize(valid.select("id").join(canonical, "id", "left_anti"))

    deduped = columns.anti_join(
        texts.filter(col("id").isNotNull()), "id", duplicate_ids
    )
    n_keys = canonical.agg(F.sum("n_keys")).first()[0] or 0
    buckets = _apply_prefix_filter(
        find_shared_buckets(deduped, scheme.postings, n_keys), canonical
    )
    edges = verified_links(
        buckets, texts, scheme.shingles, scheme.threshold, block_weight, sift=True
    )

    components = connected_components(edges.union(duplicate_edges))
    return set_stats.join(components, "id", "left").select(
        col("id").alias("doc_id"),
        "n_shingles",
        coalesce("component", "id").alias("component_id"),
    )


def drop_similar(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each ``similar_groups`` cluster.

    Rows with a null id or no words are kept, as are all rows that share a retained id. Columns
    are unchanged.
    """
    groups = similar_groups(docs, shingle_words, threshold)
    duplicates = groups.filter(col("doc_id") != col("component_id"))
    return columns.anti_join(docs, "doc_id", duplicates)


def _apply_prefix_filter(buckets: DataFrame, set_stats: DataFrame) -> DataFrame:
    """Drop each set's most frequent signatures, up to its pruning budget.

    Two similar sets always retain their rarest shared signature. Documents that overlap only in
    boilerplate share too few signatures to retain any, so they never become candidates.
    """
    min_prunable = array(*(F.min(col("spare")[parity]) for parity in (0, 1)))
    budgets = set_stats.groupBy("id").agg(min_prunable.alias("spare"))

    def prune(parity: int) -> Column:
        band_buckets = F.filter(
            "buckets", lambda bucket: bucket["key"].bitwiseAND(1) == parity
        )
        sorted_buckets = sort_array(band_buckets, asc=False)
        return F.slice(sorted_buckets, col("spare")[parity] + 1, F.size("buckets"))

    return buckets.join(budgets, "id").select(
        "id", concat(prune(0), prune(1)).alias("buckets")
    )
