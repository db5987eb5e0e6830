"""Find buckets (signature keys) shared by multiple texts.

A posting is a (key, text id) pair. This is the first and by far the largest shuffle of a similarity
join. Nearly all keys are unique, so postings are shuffled in packed arrays and only those with a
shared key are kept.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from shelfcast.llm.arrays import (
    iter_chunks,
    has_adjacent_duplicate,
    per_batch,
    iter_rows,
    is_run_start,
)

# Maps texts to postings, as parallel arrays of text indices and unsigned 64-bit keys.
KeyFunction = Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]]

# A bucket with at least this many ids is oversized. Postings beyond this cap need not be counted.
CROWD = 32

CHARACTERS_PER_CALL = 100_000
CHARACTERS_PER_ROW = 50
POSTINGS_PER_PART = 500_000
MIN_PARTS = 256


class _Postings(NamedTuple):
    keys: np.ndarray
    ids: np.ndarray

    def at(self, selection: np.ndarray) -> _Postings:
        return _Postings(self.keys[selection], self.ids[selection])


def build_postings(key_lists: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text key arrays into the text indices and keys that a ``KeyFunction`` returns."""
    text_indices = np.repeat(
        np.arange(len(key_lists)), [len(keys) for keys in key_lists]
    )
    return text_indices, np.concatenate(key_lists)


def find_shared_buckets(
    texts: DataFrame, key_fn: KeyFunction, estimated_postings: int
) -> DataFrame:
    """Return each ``id`` that shares a key with another id, along with its shared ``buckets``.

    Each bucket has a ``size`` capped at ``CROWD``, a ``key`` and a ``pivot`` (its smallest id, or
    null if the bucket is oversized). ``texts`` must have non-null ``id`` and ``text`` columns.

    ``estimated_postings`` is used to split the key space into partitions that each fit in a task.
    Hot keys do not skew these partitions: each input chunk sends at most ``CROWD`` postings per
    key, enough to mark the bucket as oversized, and routes the rest to an overflow partition.
    """
    n_partitions = max(MIN_PARTS, math.ceil(estimated_postings / POSTINGS_PER_PART))

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_postings(_iter_postings(batches, key_fn)):
            capped, overflow = _deduplicate_and_cap(chunk)
            yield _pack(
                ((capped.keys >> 32) * np.uint64(n_partitions) >> 32).view(np.int64),
                capped,
            )
            overflow_partition = -1 - (int(capped.keys.sum()) >> 1)
            yield _pack(np.full(len(overflow.keys), overflow_partition), overflow)

    # Sort so that a retried task produces the same chunks regardless of input order.
    sorted_df = texts.select("id", "text").sortWithinPartitions("id", "text")
    return (
        per_batch(
            sorted_df,
            partition_postings,
            "part bigint, keys array<bigint>, ids array<bigint>",
        )
        .repartition("part")
        .sortWithinPartitions("part")
        .transform(
            per_batch,
            _merge_postings,
            "id bigint, size bigint, key bigint, pivot bigint",
        )
        .repartition("id")
        .groupBy("id")
        .agg(collect_list(struct("size", "key", "pivot")).alias("buckets"))
    )


def _iter_postings(
    batches: Iterator[pa.RecordBatch], key_fn: KeyFunction
) -> Iterator[_Postings]:
    distinct_rows = (row for row, _ in groupby(iter_rows(batches)))
    chunks = iter_chunks(
        distinct_rows, lambda row: len(row[1]) + CHARACTERS_PER_ROW, CHARACTERS_PER_CALL
    )
    for rows in chunks:
        ids, texts = zip(*rows)
        text_indices, keys = key_fn(texts)
        if len(keys):
            yield _Postings(keys, np.array(ids, np.int64)[text_indices])


def _chunk_postings(segments: Iterable[_Postings]) -> Iterator[list[_Postings]]:
    return iter_chunks(segments, lambda segment: len(segment.keys), POSTINGS_PER_PART)


def _deduplicate_and_cap(segments: Sequence[_Postings]) -> tuple[_Postings, _Postings]:
    """Sort and deduplicate postings, returning the first ``CROWD`` per key and the overflow."""
    combined = _Postings(*map(np.concatenate, zip(*segments)))
    keys, ids = sorted_postings = combined.at(np.argsort(combined.keys))
    tie_indices = np.flatnonzero(has_adjacent_duplicate(keys))
    ids[tie_indices] = ids[
        tie_indices[np.lexsort((ids[tie_indices], keys[tie_indices]))]
    ]
    unique = sorted_postings.at(is_run_start(keys) | is_run_start(ids))
    is_overflow = np.zeros(len(unique.keys), bool)
    is_overflow[CROWD:] = unique.keys[CROWD:] == unique.keys[:-CROWD]
    return unique.at(~is_overflow), unique.at(is_overflow)


def _pack(partition_ids: np.ndarray, postings: _Postings) -> pa.RecordBatch:
    starts = np.flatnonzero(is_run_start(partition_ids))
    offsets = np.append(starts, len(partition_ids)).astype(np.int32)
    keys, ids = (
        pa.ListArray.from_arrays(offsets, values.view(np.int64)) for values in postings
    )
    return pa.record_batch({"part": partition_ids[starts], "keys": keys, "ids": ids})


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, _Postings]]:
    for batch in batches:
        partition_ids = batch["part"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(partition_ids)), len(partition_ids)]
        ):
            keys, ids = (
                batch[name][start:end].flatten().to_numpy()
                for name in _Postings._fields
            )
            yield partition_ids[start], _Postings(keys, ids)


def _merge_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for partition_id, rows in groupby(_unpack(batches), itemgetter(0)):
        segments, capped = map(itemgetter(1), rows), []
        if partition_id < 0:
            yield from map(_to_oversized_buckets, segments)
            continue
        for chunk in _chunk_postings(segments):
            *capped, overflow = _deduplicate_and_cap([*capped, *chunk])
            yield _to_oversized_buckets(overflow)
        yield _to_sized_buckets(capped[0].at(has_adjacent_duplicate(capped[0].keys)))


def _to_sized_buckets(postings: _Postings) -> pa.RecordBatch:
    starts = np.flatnonzero(is_run_start(postings.keys))
    sizes = np.diff(starts, append=len(postings.keys))
    return _build_bucket_batch(
        postings, np.repeat(sizes, sizes), np.repeat(postings.ids[starts], sizes)
    )


def _to_oversized_buckets(postings: _Postings) -> pa.RecordBatch:
    return _build_bucket_batch(
        postings, np.full(len(postings.ids), CROWD), postings.ids
    )


def _build_bucket_batch(
    postings: _Postings, sizes: np.ndarray, pivot_ids: np.ndarray
) -> pa.RecordBatch:
    keys, ids = postings
    pivots = pa.array(pivot_ids, mask=sizes == CROWD)
    return pa.record_batch({"id": ids, "size": sizes, "key": keys, "pivot": pivots})
