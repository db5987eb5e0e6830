"""Deduplication by key, duplicate key detection and foreign key checks against the catalogs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, min_by, struct

from shelfcast.frames import union_all
from shelfcast.schemas import PAIR


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order_col``.

    Unlike a window, an aggregate reduces heavily duplicated keys before the shuffle.
    """
    first_row = min_by(
        struct(*(name for name in df.columns if name not in key_cols)), order_col
    )
    return (
        df.groupBy(*key_cols).agg(first_row.alias("first")).select(*key_cols, "first.*")
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its count as ``n_rows``. Keys containing a null are skipped."""
    counts = (
        df.select(*key_cols).dropna().groupBy(*key_cols).agg(count("*").alias("n_rows"))
    )
    return counts.filter(col("n_rows") > 1)


def flag_invalid_foreign_keys(
    df: DataFrame, products: DataFrame, shops: DataFrame
) -> DataFrame:
    """Add ``bad_item`` and ``bad_shop``: whether the id is null or absent from its catalog."""
    for catalog, key, flag in (
        (products, "item_id", "bad_item"),
        (shops, "shop_id", "bad_shop"),
    ):
        known_ids = catalog.select(key, lit(False).alias(flag))
        df = df.join(known_ids, key, "left").fillna({flag: True})
    return df


def find_unknown_ids(
    df: DataFrame, group_col: str, products: DataFrame, shops: DataFrame
) -> DataFrame:
    """Find each group's item and shop ids that are missing from their catalog, including nulls.

    Returns ``group_col``, ``key_column``, ``key_value`` and ``n_rows``. Ids are aggregated before
    the join, so a hot id contributes only one row per group.
    """
    key_cols = ["key_column", "key_value"]
    known_ids = union_all(
        catalog.unpivot([], column, *key_cols)
        for catalog, column in zip((products, shops), PAIR)
    )
    id_counts = (
        df.unpivot(group_col, PAIR, *key_cols)
        .groupBy(group_col, *key_cols)
        .agg(count("*").alias("n_rows"))
    )
    return id_counts.join(known_ids, key_cols, "left_anti").select(
        group_col, *key_cols, "n_rows"
    )


def find_orphan_keys(
    tables: Mapping[str, DataFrame], products: DataFrame, shops: DataFrame
) -> DataFrame:
    """Find ids referenced by ``tables`` that are missing from the catalogs. Null ids are ignored."""
    ids = union_all(
        df.select(lit(name).alias("source_table"), *PAIR) for name, df in tables.items()
    )
    return find_unknown_ids(ids, "source_table", products, shops).filter(
        col("key_value").isNotNull()
    )
