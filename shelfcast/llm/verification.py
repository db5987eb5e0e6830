"""Turn buckets of candidate texts into graph edges verified by exact Jaccard similarity.

Candidate pairs are never enumerated, since one bucket may hold a third of the corpus. Instead,
texts are partitioned into *tiles* of bounded weight. Each tile compares all its texts in one matrix
product and returns only a spanning forest.

A small bucket is verified entirely in its pivot's tile. Such a tile has fewer than ``CROWD`` texts
per key of the pivot, regardless of corpus size. Texts in hot (oversized) buckets go through three
more steps, all of which preserve connectivity:

1. Optional prefix filtering: texts are rebucketed by enough of their rarest shingles that two
   similar texts must share one. This splits hot buckets whose texts share only a common passage.
2. The remaining hot buckets are split into blocks. If there are many, linear-cost contraction
   rounds follow: a few representatives are sampled per component, those with a common key share
   blocks, and each block is a tile. This merges any number of near-duplicates into one component.
3. Two blocks are compared in a tile wherever they share a bucket and span different components.
   So only texts that are similar but below the threshold need more than linear work.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_min,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import (
    iter_chunks,
    has_adjacent_duplicate,
    per_batch,
    apply_arrow_udf,
    iter_rows,
    is_run_start,
)
from shelfcast.llm.columns import sieve
from shelfcast.llm.components import find_roots, union_find
from shelfcast.llm.postings import build_postings, find_shared_buckets
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.scratch import materialize

# Maps a text to the distinct 64-bit hashes of its shingles.
SetFunction = Callable[[str], np.ndarray]

# A text's weight is its byte length plus ROW_WEIGHT, which bounds both rows and bytes per block.
BLOCK_WEIGHT = 1_000_000
ROW_WEIGHT = 2_000
MIN_BLOCK_ROWS = 32
DELEGATES = 4
# Up to this many blocks, comparing all pairs is cheap enough to skip contraction.
FEW_BLOCKS = 8

MATRIX_COLUMNS = 4_096
LINKS_PER_BATCH = 10_000


def verified_links(
    buckets: DataFrame,
    texts: DataFrame,
    set_of: SetFunction,
    threshold: Fraction,
    block_weight: int = BLOCK_WEIGHT,
    sift: bool = False,
) -> DataFrame:
    """Return edges (``left``, ``right``) that connect all similar texts sharing a bucket.

    ``buckets`` is the output of ``find_shared_buckets``, and ``texts`` has ``id`` and ``text``.
    Both are read once. Every edge joins two texts whose similarity is at least ``threshold``.
    ``sift`` enables prefix filtering of hot buckets, which helps when most shingles are rare, as
    with word shingles but not character shingles.
    """

    def compare_tiles(tiles: DataFrame) -> DataFrame:
        return materialize(_compare_in_tiles(tiles, set_of, threshold))

    pivot_tiles, hot_df = _split_by_bucket_size(buckets, texts, block_weight)
    if sift and (n_bytes := hot_df.agg(F.sum(octet_length("text"))).first()[0]):
        texts = hot_df.select("id", "text", col("keys").alias("first_keys"))
        prefix_buckets = _build_prefix_buckets(texts, set_of, threshold, n_bytes)
        prefix_tiles, hot_df = _split_by_bucket_size(
            prefix_buckets, texts, block_weight
        )
        # Unrelated hot buckets share single shingles, so the original keys separate them better.
        pivot_tiles = pivot_tiles.union(prefix_tiles)
        hot_df = hot_df.withColumn("keys", col("first_keys"))
    edges = compare_tiles(pivot_tiles)
    n_rows, total_weight = hot_df.agg(count("*"), F.sum("weight")).first()
    if not n_rows:
        return edges

    hot_df = hot_df.select("id", "text", "keys", "weight", col("id").alias("component"))
    for round_no in range(
        _count_contraction_rounds(n_rows, math.ceil(total_weight / block_weight))
    ):
        representatives = _assign_blocks(
            materialize(_sample_representatives(hot_df, round_no)), block_weight
        )
        edges = edges.union(
            compare_tiles(representatives.withColumnRenamed("block", "tile"))
        )
        joined = hot_df.join(find_roots(edges), "id", "left")
        hot_df = materialize(
            joined.withColumn("component", coalesce("root", "id")).drop("root")
        )
    return edges.union(compare_tiles(_crossing_tiles(hot_df, block_weight)))


def find_similar_pairs(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs, in both orders, of sets with Jaccard similarity >= ``threshold``."""
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    shared_indices = order[has_adjacent_duplicate(shingles[order])]
    row_indices = np.repeat(np.arange(len(sets)), sizes)[shared_indices]
    col_indices = np.cumsum(is_run_start(shingles[shared_indices])) - 1
    n_columns = col_indices[-1] + 1 if len(col_indices) else 0

    overlap = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, n_columns, MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(col_indices, (start, start + MATRIX_COLUMNS)))
        incidence = np.zeros(
            (len(sets), min(MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        incidence[row_indices[chunk], col_indices[chunk] - start] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return np.nonzero(_meets_threshold(overlap, sizes[:, None] + sizes, threshold))


def _find_component_roots(sets: Sequence[np.ndarray], threshold: Fraction) -> list[int]:
    """Return the lowest index in each set's connected component."""

    def is_similar_to_first(other: np.ndarray) -> bool:
        overlap = len(np.intersect1d(sets[0], other, assume_unique=True))
        return _meets_threshold(overlap, len(sets[0]) + len(other), threshold)

    # Fast path: most tiles hold a few near-duplicates of their first text and need no matrix.
    if all(map(is_similar_to_first, sets[1:])):
        return [0] * len(sets)
    if len(sets) == 2:
        return [0, 1]
    return union_find(len(sets), *find_similar_pairs(sets, threshold)).tolist()


def _meets_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold: Fraction
):
    union = size_sum - overlap
    return (overlap > 0) & (
        overlap * threshold.denominator >= union * threshold.numerator
    )


def _compare_in_tiles(
    rows: DataFrame, set_of: SetFunction, threshold: Fraction
) -> DataFrame:
    def iter_spanning_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int]]:
        for _, tile in groupby(iter_rows(batches), itemgetter(0)):
            _, ids, texts = zip(*tile)
            roots = (
                _find_component_roots([set_of(text) for text in texts], threshold)
                if len(ids) > 1
                else []
            )
            yield from (
                (ids[root], id_) for root, id_ in zip(roots, ids) if ids[root] != id_
            )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for edges in iter_chunks(
            iter_spanning_edges(batches), lambda _: 1, LINKS_PER_BATCH
        ):
            yield pa.record_batch(
                dict(zip(("left", "right"), np.array(edges, np.int64).T))
            )

    tiles = (
        rows.select("tile", "id", "text")
        .repartition("tile")
        .sortWithinPartitions("tile", "id")
    )
    return per_batch(tiles, compare_partition, "left bigint, right bigint")


def _split_by_bucket_size(
    buckets: DataFrame, texts: DataFrame, block_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Return texts assigned to a ``tile`` per pivot, and texts with hot ``keys`` and a weight."""
    hot_buckets = F.filter("buckets", lambda bucket: bucket["pivot"].isNull())
    memberships = buckets.select(
        "id",
        array_compact(array_distinct("buckets.pivot")).alias("pivots"),
        array_distinct(hot_buckets["key"]).alias("keys"),
    )
    candidate_keys = materialize(memberships).filter(size("pivots") + size("keys") > 0)
    weight = least(
        octet_length("text") + ROW_WEIGHT, lit(block_weight // MIN_BLOCK_ROWS)
    )
    candidate_texts = (
        sieve(texts, "id", candidate_keys).distinct().join(candidate_keys, "id")
    )
    candidates = materialize(candidate_texts.withColumn("weight", weight))
    pivot_tiles = candidates.select(explode("pivots").alias("tile"), "id", "text")
    return pivot_tiles, candidates.filter(size("keys") > 0)


def _build_prefix_buckets(
    texts: DataFrame, set_of: SetFunction, threshold: Fraction, n_bytes: int
) -> DataFrame:
    """Bucket texts by shingle, dropping the n - 1 most frequent if an overlap of n is required."""
    buckets = find_shared_buckets(
        texts, lambda batch: build_postings(list(map(set_of, batch))), n_bytes
    )
    min_overlap = apply_arrow_udf(
        lambda text: math.ceil(len(set_of(text)) * threshold), "int", col("text")
    )
    overlaps = (
        texts.select("id", min_overlap.alias("n"))
        .groupBy("id")
        .agg(F.min("n").alias("n"))
    )
    by_frequency_desc = sort_array("buckets", asc=False)
    rarest = F.slice(by_frequency_desc, greatest("n", lit(1)), size("buckets"))
    return buckets.join(overlaps, "id").select("id", rarest.alias("buckets"))


def _count_contraction_rounds(n_rows: int, n_blocks: int) -> int:
    """Return the number of rounds needed for all representatives to fit in a single block."""
    if n_blocks <= FEW_BLOCKS:
        return 0
    return 1 + math.ceil(math.log(n_blocks, n_rows / n_blocks / DELEGATES))


def _find_heavy_groups(rows: DataFrame, group: str, block_weight: int) -> DataFrame:
    """Return the groups larger than a quarter of a block, with their ``group_weight``."""
    weights = rows.groupBy(group).agg(F.sum("weight").alias("group_weight"))
    return broadcast_if_small(weights.filter(col("group_weight") > block_weight / 4))


def _assign_blocks(rows: DataFrame, block_weight: int) -> DataFrame:
    """Add ``block``, salting each heavy ``family`` over dedicated blocks; the rest share blocks."""
    heavy_groups = _find_heavy_groups(rows, "family", block_weight)
    signed_weights = rows.select("weight").union(
        heavy_groups.select(-col("group_weight"))
    )
    n_shared_blocks = signed_weights.agg(F.sum("weight")).first()[0] // block_weight + 1
    salt = pmod(xxhash64("id", "family"), ceil(col("group_weight") / block_weight))
    shared_id = pmod(xxhash64("family"), lit(n_shared_blocks))
    block = when(col("group_weight").isNull(), shared_id).otherwise(
        xxhash64("family", salt)
    )
    return (
        rows.join(heavy_groups, "family", "left")
        .withColumn("block", block)
        .drop("group_weight")
    )


def _hot_key_minhash(seed: Column) -> Column:
    """Return a MinHash of a text's hot keys, so texts in mostly the same buckets often collide."""
    return array_min(transform("keys", lambda key: xxhash64(key, seed)))


def _sample_representatives(hot_df: DataFrame, round_no: int) -> DataFrame:
    """Sample up to ``DELEGATES`` texts per component, each with its own ``family`` hash seed."""
    sample_slot = pmod(xxhash64("id", lit(round_no)), lit(DELEGATES if round_no else 1))
    blocking_key = _hot_key_minhash(col("seat") + round_no * DELEGATES).alias("family")
    return (
        hot_df.withColumn("seat", sample_slot)
        .groupBy("component", "seat")
        .agg(F.min(struct(blocking_key, "id", "text", "weight")).alias("delegate"))
        .select("delegate.*")
    )


def _crossing_tiles(hot_df: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles covering every pair of texts in the same bucket but different components.

    Heavy components get dedicated blocks, which need not be compared with each other.
    """
    heavy_groups = _find_heavy_groups(hot_df, "component", block_weight).toDF(
        "component", "component_size"
    )
    with_sizes = hot_df.join(heavy_groups, "component", "left")
    blocking_key = when(
        col("component_size").isNull(), _hot_key_minhash(lit(0))
    ).otherwise(col("component"))
    with_blocks = _assign_blocks(
        with_sizes.withColumn("family", blocking_key), block_weight
    )
    block_stats = (
        with_blocks.withColumn("key", explode("keys"))
        .groupBy("key", "block")
        .agg(F.min("component"), F.max("component"), F.max("component_size"))
        .toDF("key", "block", "low", "high", "size")
    )
    tile = xxhash64(least("block", "other"), greatest("block", "other"))
    tile_rows = with_blocks.join(_find_block_pairs(block_stats), "block").filter(
        arrays_overlap("keys", "common_keys")
    )
    return tile_rows.withColumn("tile", tile)


def _find_block_pairs(block_stats: DataFrame) -> DataFrame:
    """Return the block pairs (``block``, ``other``) to compare, with their ``common_keys``.

    ``block_stats`` has the min (``low``) and max (``high``) component per bucket and block. Rows
    entirely within a bucket's largest component appear on only one side of the join, so they are
    never paired with each other.
    """
    largest = F.max(struct("size", "low")).over(Window.partitionBy("key"))["low"]
    not_largest = (col("low") != col("largest")) | (col("high") != col("largest"))
    right = (
        block_stats.withColumn("largest", largest)
        .filter(not_largest)
        .drop("size", "largest")
    )
    symmetric_pairs = array(
        struct("block", "other"), expr("struct(other block, block other)")
    )
    return (
        block_stats.join(right.toDF("key", "other", "other_low", "other_high"), "key")
        .filter(least("low", "other_low") != greatest("high", "other_high"))
        .select("key", inline(symmetric_pairs))
        .groupBy("block", "other")
        .agg(collect_set("key").alias("common_keys"))
    )
