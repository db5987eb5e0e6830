"""Exact top-k inner-product search by distributed histogram selection.

Scores are never shuffled or sorted in bulk. Each pass scores a block of queries against the whole
corpus and aggregates a histogram per query, narrowing the range that contains its kth score. Ties
at that score are resolved by the same selection over ids. A final pass filters to the top k rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sqrt,
    transform,
    xxhash64,
)

from shelfcast.errors import InputError
from shelfcast.scratch import keeps_only_result, materialize, create_temp_dir

QUERIES_PER_BLOCK = 4_096
SCORES_PER_TILE = 2_000_000
BIN_BITS = 10
N_BINS = 1 << BIN_BITS
LARGEST_EXACT_DOUBLE = 2**53
LARGEST_SCORE = 2**62

_HITS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score bigint"
_HIGHEST = np.iinfo(np.int64).max


@dataclass(frozen=True)
class QueryBlock:
    """A matrix of query vectors: float64 if that gives exact scores, otherwise int64."""

    matrix: np.ndarray

    def tiles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield corpus ids and their score matrix (one row per query) in bounded-size tiles."""
        tile_rows = max(1, SCORES_PER_TILE // max(self.matrix.shape))
        for batch in batches:
            for start in range(0, batch.num_rows, tile_rows):
                chunk = batch.slice(start, tile_rows)
                vectors = _as_matrix(
                    chunk["vector"], self.matrix.shape[1], self.matrix.dtype
                )
                yield chunk["id"].to_numpy(), (self.matrix @ vectors.T).astype(np.int64)


@keeps_only_result
def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 5,
    scale: float = 256,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` hits: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``. Each component x is quantized to
    floor(scale * x), so scores are exact integers. Ties are broken by the smaller id, and a query
    never matches its own id.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Shorter vectors
    are zero-padded. A query with fewer than ``k`` candidates returns all of them. Duplicate corpus
    rows are separate candidates, and each duplicate query gets its own results. Other columns are
    ignored; an empty input returns no rows. Raises ``InputError`` if scores could overflow 64 bits.

    Queries are broadcast about ``queries_per_block`` at a time, and the corpus is never shuffled.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = corpus.sparkSession
    queries, corpus = (
        materialize(_quantize_embeddings(df, scale)) for df in (queries, corpus)
    )
    n_queries, n_dims, query_norm = queries.agg(
        count("*"), F.max(size("vector")), F.max("norm")
    ).first()
    corpus_norm, *id_range = corpus.agg(F.max("norm"), F.min("id"), F.max("id")).first()
    hits_dir = create_temp_dir(spark, "hits")
    if n_queries and corpus_norm is not None:
        # No inner product exceeds the product of the norms; the margin covers rounding error.
        bound = 1.001 * max(query_norm, 1) * max(corpus_norm, 1)
        if bound > LARGEST_SCORE:
            raise InputError(f"At scale {scale}, scores may not fit into 64 bits")
        dtype = np.float64 if bound < LARGEST_EXACT_DOUBLE else np.int64
        for block in _iter_query_blocks(
            queries, math.ceil(n_queries / queries_per_block)
        ):
            matrix = _as_matrix(block["vector"].combine_chunks(), n_dims, dtype)
            search = _BlockSearch(
                corpus.select("id", "vector"), block["id"].to_numpy(), matrix
            )
            search.best(k, math.ceil(bound), id_range).write.mode("append").parquet(
                hits_dir
            )
    return spark.read.schema(_HITS_SCHEMA).parquet(hits_dir)


@dataclass(frozen=True)
class _BlockSearch:
    """Top-k search over the whole corpus for one block of queries."""

    corpus: DataFrame
    query_ids: np.ndarray
    matrix: np.ndarray

    def best(self, k: int, score_bound: int, id_range: list[int]) -> DataFrame:
        query_indices = np.arange(len(self.query_ids))
        n_needed = np.full(len(query_indices), k)
        min_score, n_tied = self._select(
            query_indices, n_needed, -score_bound, score_bound
        )
        max_id = np.full(len(query_indices), _HIGHEST)
        # Bitwise NOT reverses the id order, so selecting the highest values picks the smallest ids.
        tied, (first_id, last_id) = np.flatnonzero(n_tied), id_range
        max_id[tied] = ~self._select(
            tied, n_tied[tied], ~last_id, ~first_id, min_score[tied]
        )[0]

        window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        ranked = self._above_cut(min_score, max_id).withColumn(
            "rank", row_number().over(window)
        )
        return ranked.filter(col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _select(
        self,
        queries: np.ndarray,
        n_needed: np.ndarray,
        lower_bound: int,
        upper_bound: int,
        tie_scores: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's cutoff for its top ``n_needed`` values, and how many ties to keep.

        The tie count is 0 if all values at the cutoff are kept. Selection runs over the scores or,
        if ``tie_scores`` is given, over the bitwise-inverted ids of the rows with that score.
        """
        cutoff = np.full(len(queries), lower_bound, np.int64)
        n_needed = n_needed.copy()
        range_bits = (upper_bound - lower_bound).bit_length()
        while range_bits and (pending := np.flatnonzero(n_needed)).size:
            shift = max(range_bits - BIN_BITS, 0)
            scores = None if tie_scores is None else tie_scores[pending]
            counts = self._histograms(
                queries[pending],
                n_needed[pending],
                cutoff[pending],
                range_bits,
                shift,
                scores,
            )
            bins, n_above, n_in_bin = _find_kth_bin(counts, n_needed[pending])
            cutoff[pending] += bins << shift
            n_remaining = n_needed[pending] - n_above
            n_needed[pending] = np.where(n_in_bin > n_remaining, n_remaining, 0)
            range_bits = shift
        return cutoff, n_needed

    def _histograms(
        self,
        queries: np.ndarray,
        n_needed: np.ndarray,
        start: np.ndarray,
        range_bits: int,
        shift: int,
        tie_scores: np.ndarray | None,
    ) -> np.ndarray:
        """Count each query's values in ``[start, start + 2**range_bits)`` using ``N_BINS`` bins."""
        block = QueryBlock(self.matrix[queries])
        query_ids = self.query_ids[queries, None]
        max_offset = np.uint64((1 << range_bits) - 1)

        def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((len(query_ids), N_BINS), np.int64)
            for ids, scores in block.tiles(batches):
                values = scores if tie_scores is None else ~ids
                offsets = (values - start[:, None]).view(np.uint64)
                mask = (
                    (values >= start[:, None])
                    & (offsets <= max_offset)
                    & (ids != query_ids)
                )
                if tie_scores is not None:
                    mask &= scores == tie_scores[:, None]
                slots = np.repeat(np.arange(len(query_ids)) * N_BINS, mask.sum(axis=1))
                np.add.at(
                    counts.ravel(), slots + (offsets[mask] >> shift).view(np.int64), 1
                )
            # The global kth value is at least this partition's kth value, so prune lower bins.
            counts[np.arange(N_BINS) < _find_kth_bin(counts, n_needed)[0][:, None]] = 0
            slots = np.flatnonzero(counts)
            yield pa.record_batch({"slot": slots, "n": counts.ravel()[slots]})

        partial_counts = self.corpus.mapInArrow(count_bins, "slot bigint, n bigint")
        merged_counts = (
            partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
        )
        totals = np.zeros((len(queries), N_BINS), np.int64)
        totals.ravel()[merged_counts["slot"].to_numpy()] = merged_counts["n"].to_numpy()
        return totals

    def _above_cut(self, min_score: np.ndarray, max_id: np.ndarray) -> DataFrame:
        block = QueryBlock(self.matrix)
        query_ids = self.query_ids

        def filter_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, scores in block.tiles(batches):
                query, row = np.nonzero(scores >= min_score[:, None])
                score = scores[query, row]
                vec_id = ids[row]
                query_id = query_ids[query]
                meets_cutoff = (score > min_score[query]) | (vec_id <= max_id[query])
                hits = {
                    "query": query,
                    "query_id": query_id,
                    "vec_id": vec_id,
                    "score": score,
                }
                yield pa.record_batch(hits).filter(meets_cutoff & (vec_id != query_id))

        schema = "query bigint, query_id bigint, vec_id bigint, score bigint"
        return self.corpus.mapInArrow(filter_hits, schema)


def _find_kth_bin(
    counts: np.ndarray, k: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bin of each histogram's kth highest value, and the counts above and in it."""
    tail_counts = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
    bins = np.maximum((tail_counts >= k[:, None]).sum(axis=1) - 1, 0)
    rows = np.arange(len(counts))
    return bins, tail_counts[rows, bins] - counts[rows, bins], counts[rows, bins]


def _quantize_embeddings(df: DataFrame, scale: float) -> DataFrame:
    def is_finite(x: Column) -> Column:
        return coalesce(F.abs(x) < math.inf, lit(False))

    embedding = col("embedding").cast("array<double>")
    norm_sq = aggregate(
        embedding, lit(0.0), lambda acc, x: acc + (F.abs(x * scale) + 1) ** 2
    )
    return df.filter(col("vec_id").isNotNull() & forall(embedding, is_finite)).select(
        col("vec_id").cast("bigint").alias("id"),
        transform(embedding, lambda x: floor(x * scale)).alias("vector"),
        sqrt(norm_sq).alias("norm"),
    )


def _iter_query_blocks(queries: DataFrame, n_blocks: int) -> Iterator[pa.Table]:
    """Yield query blocks, hash-partitioned by a materialized row id to spread out duplicates."""
    block = pmod(xxhash64(monotonically_increasing_id()), lit(n_blocks))
    partitioned = materialize(
        queries.withColumn("block", block).sortWithinPartitions("block")
    )
    for block_id in range(n_blocks):
        if (table := partitioned.filter(col("block") == block_id).toArrow()).num_rows:
            yield table


def _as_matrix(
    vectors: pa.ListArray, n_dims: int, dtype: type | np.dtype
) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating to the query dimension ``n_dims``."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(vectors)), lengths)
    col_indices = np.arange(len(values)) - (np.cumsum(lengths) - lengths)[row_indices]
    in_bounds = col_indices < n_dims
    matrix = np.zeros((len(vectors), n_dims), dtype)
    matrix[row_indices[in_bounds], col_indices[in_bounds]] = values[in_bounds]
    return matrix
