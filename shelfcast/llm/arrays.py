"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ROWS_PER_SLICE = 256

# By default a batch of text can reach 64 MiB, and a task holds several copies of it in memory.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 values with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= FIRST_MIXER
    mixed ^= mixed >> 27
    mixed *= SECOND_MIXER
    mixed ^= mixed >> 31
    return mixed


def hash_words(words: Sequence[bytes | str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_windows(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` symbols."""
    n_windows = max(len(symbols) - width + 1, 0)
    hashes = symbols[:n_windows].astype(np.uint64)
    for offset in range(1, width):
        hashes *= GOLDEN
        hashes += symbols[offset : offset + n_windows]
    return mix64(hashes)


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit polynomial hash of each ``symbols[start:end]``, using prefix sums."""
    powers = np.cumprod(np.full(len(symbols), GOLDEN, np.uint64))
    prefix_sums = np.cumulative_sum(symbols * powers, include_initial=True)
    inverse_powers = np.cumprod(
        np.full(len(symbols), pow(GOLDEN, -1, 1 << 64), np.uint64)
    )
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def hash_shingles(symbols: np.ndarray, width: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes. A sequence shorter than ``width`` is one shingle."""
    return distinct(hash_windows(symbols, min(width, max(len(symbols), 1))))


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def has_adjacent_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the values that equal an adjacent value."""
    is_duplicate = ~is_run_start(values)
    is_duplicate[:-1] |= is_duplicate[1:]
    return is_duplicate


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting one slice at a time to limit memory use."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_PER_SLICE):
            yield from zip(
                *(c.to_pylist() for c in batch.slice(start, ROWS_PER_SLICE).columns)
            )


def iter_chunks[T](
    items: Iterable[T], size_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Yield consecutive chunks of items, flushing each once its total size reaches ``limit``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def per_batch(rows: DataFrame, function: Callable, returns: str) -> DataFrame:
    """Apply ``mapInArrow`` with a capped batch size, for rows that may be large."""
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(function, returns)


def apply_arrow_udf(
    function: Callable[..., Any], returns: str, *inputs: Column
) -> Column:
    """Apply ``function`` to ``inputs`` row by row in an Arrow UDF."""
    _limit_arrow_batch_size(SparkSession.active())
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        return pa.array([function(*row) for row in iter_rows([batch])], arrow_type)

    # Marked nondeterministic only so the optimizer does not re-evaluate the UDF in a later filter.
    return arrow_udf(apply, result_type).asNondeterministic()(*inputs)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size unless it is already explicitly configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
