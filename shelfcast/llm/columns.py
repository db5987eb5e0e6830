"""Column expressions and join helpers shared by the corpus operators. None uses a Python UDF."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    create_map,
    from_json,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    transform,
    try_element_at,
    xxhash64,
)

# Maximum size of the Bloom filter in 64-bit words, regardless of the number of ids.
SIEVE_WORDS = 1 << 20


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a threshold to a fraction for exact comparison, so that 17/20 meets 0.85."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return transform(array(value), lambda x: body(x))[0]


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal as a single expression in the query plan, regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def sample_per_class(rows: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Downsample each class to about ``max_rows`` rows, using a hash of ``doc_id``.

    Smaller classes are kept in full. Rows with a null label are dropped.
    """
    labelled = rows.filter(col(label_col).isNotNull())
    counts = (
        labelled.groupBy(label_col).count().filter(col("count") > max_rows).collect()
    )
    if not counts:
        return labelled
    rates = create_map(*(lit(x) for label, n in counts for x in (label, max_rows / n)))
    rate = coalesce(try_element_at(rates, col(label_col)), lit(1.0))
    return labelled.filter(uniform(doc_id(), lit(label_col)) < rate)


def uniform(*keys: Column) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def semi_join(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Return the rows whose integer ``key`` appears in the same column of ``ids``."""
    return _join_on_ids(sieve(rows, key, ids), key, ids, "left_semi")


def anti_join(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Return the rows whose integer ``key`` is not in ``ids``, including rows with a null key."""
    candidates = sieve(rows, key, ids)
    return sieve(rows, key, ids, "left_anti").union(
        _join_on_ids(candidates, key, ids, "left_anti")
    )


def sparse_left_join(rows: DataFrame, key: str, lookup: DataFrame) -> DataFrame:
    """Left join on the integer ``key``, optimized for when few rows have a match in ``lookup``."""
    joined = sieve(rows, key, lookup).join(lookup, key, "left")
    return joined.unionByName(
        sieve(rows, key, lookup, "left_anti"), allowMissingColumns=True
    )


def sieve(
    rows: DataFrame, key: str, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``key`` may be in ``ids`` or, with ``left_anti``, is definitely not.

    Uses a broadcast single-hash Bloom filter of bounded size. An exact join must follow to remove
    false positives, but most documents skip its shuffle. With billions of ids the filter
    saturates, which affects performance but not correctness.
    """
    key_hash = xxhash64(col(key).cast("bigint"))
    word_index = pmod(key_hash, lit(SIEVE_WORDS))
    mask = bit_mask(shiftrightunsigned(key_hash, 58))
    word_col = unique_column_name(rows, "sieve_word")
    bits_col = unique_column_name(rows, "sieve_bits")
    bitmap = ids.groupBy(word_index.alias(word_col)).agg(bit_or(mask).alias(bits_col))
    is_set = col(key).isNotNull() & (mask.bitwiseAND(col(bits_col)) != 0)
    return rows.join(broadcast(bitmap), (word_index == col(word_col)) & is_set, how)


def _join_on_ids(rows: DataFrame, key: str, ids: DataFrame, how: str) -> DataFrame:
    right_key = unique_column_name(rows, "wanted")
    return rows.join(
        ids.select(col(key).alias(right_key)), col(key) == col(right_key), how
    )
