"""Join helpers for very large tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

MAX_BROADCAST_ROWS = 200_000
ROWS_PER_SALT = 20_000
MAX_SALTS = 2_000
# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 1 << 20


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Compute a narrow summary once and mark it for broadcast, unless it exceeds ``max_rows``.

    Spark overestimates the size of a large table's aggregate and would shuffle the other join side
    before runtime statistics arrive. Above the limit, return ``rows`` unchanged for a shuffle join.
    """
    arrow_table = rows.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return rows
    return broadcast(rows.sparkSession.createDataFrame(arrow_table, rows.schema))


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``summary`` grouped by the same keys.

    Spark splits a skewed join partition only when both sides come straight from a shuffle. The
    summary would reuse the partitioning of its aggregation, so it is rebalanced first.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def sieve(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return ``rows`` whose keys are in ``keys_df``, plus false positives, without shuffling ``rows``.

    Uses a broadcast Bloom filter of bounded size that sets two bits of one word per key. This
    prunes most rows before the exact join that must follow; at a hundred million keys it saturates
    but stays correct. Key columns with mismatched types would hash differently, so they are skipped.
    ``left_anti`` returns the complement: rows whose keys are definitely absent.
    """
    same_type_keys = [
        name for name in keys if rows.select(name).dtypes == keys_df.select(name).dtypes
    ]
    key_hash = xxhash64(lit(0), *same_type_keys)
    one = lit(1).cast("bigint")
    word_index = pmod(key_hash, lit(SIEVE_WORDS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (52, 58)
    )
    first_bit, second_bit = (
        call_function("shiftleft", one, pos) for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(col("_bits")) == mask
    )
    return rows.join(broadcast(bloom_filter), might_contain, how)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    n_facts: str,
    fact_id: str,
) -> DataFrame:
    """Inner join ``facts`` to ``dimension``, salting hot keys to spread them over many tasks.

    The ``n_facts`` column of ``dimension`` must hold each key's fact count, with null meaning 0.
    For hot keys only, each fact is salted by its id and dimension rows are replicated to all salts.
    """
    required_salts = ceil(coalesce(n_facts, lit(0)) / ROWS_PER_SALT)
    n_salts = greatest(lit(1), least(required_salts, lit(MAX_SALTS)))
    hot_keys = (
        dimension.filter(n_salts > 1).select(*keys, n_salts.alias("_salts")).distinct()
    )
    salt = pmod(F.hash(fact_id), coalesce("_salts", lit(1)))
    salted = facts.join(broadcast_if_small(hot_keys), list(keys), "left").withColumn(
        "_salt", salt
    )
    replicated = dimension.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt", "_salts")
