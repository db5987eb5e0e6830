"""Shop and item catalogs: conform raw rows, list picker options and join names to facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, when

from shelfcast.frames import union_all
from shelfcast.functions import csv_lines
from shelfcast.functions.cells import empty_to_null, id_cell, number_cell
from shelfcast.functions.derived import city_of
from shelfcast.operators.joins import join_summary
from shelfcast.operators.ordering import top_k_rows, add_row_numbers_single_partition
from shelfcast.operators.quality import constraint_violation_reasons
from shelfcast.schemas import Table

SHOP_HEADER = ("shop_name", "shop_id")
ITEM_PICKER_ROWS = 200


def parse_shop_lines(
    lines: DataFrame, header: Sequence[str] = SHOP_HEADER
) -> DataFrame:
    """Parse ``csv_line`` into ``is_readable``, ``shop_id``, ``shop_name`` and ``city``."""
    line = col("csv_line")
    name, shop_id = (
        csv_lines.extract_field(line, len(header), header.index(c)) for c in SHOP_HEADER
    )
    return (
        lines.withColumn("is_readable", csv_lines.is_readable(line, len(header)))
        .withColumns({"shop_id": number_cell(shop_id), "shop_name": name})
        .withColumn("city", city_of(col("shop_name")))
        .drop("csv_line")
    )


def conform_items(raw_df: DataFrame) -> DataFrame:
    """Conform raw item rows to the store's schema, keeping their source file and position.

    The two category columns are optional. Empty strings and unparseable category ids become null.
    """

    def string_col(name: str) -> Column:
        return (col(name) if name in raw_df.columns else lit(None)).cast("string")

    is_readable = col("is_readable") if "is_readable" in raw_df.columns else lit(True)
    return raw_df.select(
        "row_pos",
        "file_name",
        is_readable.alias("is_readable"),
        id_cell(string_col("item_id")).alias("item_id"),
        empty_to_null(string_col("item_name")).alias("item_name"),
        number_cell(string_col("item_category_id")).alias("category_id"),
        empty_to_null(string_col("item_category_name")).alias("category_name"),
    )


def validate_entries(entries: DataFrame, table: Table) -> DataFrame:
    """Validate conformed rows against ``table`` and add ``reasons``, an empty string if valid."""
    reasons = when(col("is_readable"), constraint_violation_reasons(table)).otherwise(
        "unreadable"
    )
    return entries.withColumn("reasons", reasons)


def classify_entries(
    validated_df: DataFrame, existing_df: DataFrame, key: str
) -> DataFrame:
    """Add ``outcome`` and ``winner_pos`` to validated rows, as if loading them one at a time.

    Invalid rows are ``quarantined``, and valid rows with an existing key are ``already_stored``.
    Among the rest, the first row per key is ``inserted`` and its duplicates are ``repeated``; for
    these, ``winner_pos`` is the position of the inserted row.
    """
    is_valid = col("reasons") == ""
    first_rows = (
        validated_df.filter(is_valid)
        .groupBy(key)
        .agg(F.min("row_pos").alias("winner_pos"))
    )
    outcome = (
        when(~is_valid, "quarantined")
        .when(col("winner_pos").isNull(), "already_stored")
        .when(col("winner_pos") == col("row_pos"), "inserted")
        .otherwise("repeated")
    )
    return join_summary(
        validated_df, first_rows.join(existing_df, key, "left_anti"), [key]
    ).withColumns({"outcome": outcome, "winner_pos": when(is_valid, col("winner_pos"))})


def union_catalogs(shops: DataFrame, products: DataFrame) -> DataFrame:
    """Union the shop and item catalogs, with ``kind`` as the discriminator column."""
    shop_cols = [
        "'shop' AS kind",
        "shop_id AS entry_id",
        "shop_name AS entry_name",
        "city",
    ]
    item_cols = ["'item' AS kind", "item_id AS entry_id", "item_name AS entry_name"]
    category_cols = ["category_id", "category_name"]
    return union_all(
        [shops.selectExpr(*shop_cols), products.selectExpr(*item_cols, *category_cols)]
    )


def list_categories(products: DataFrame) -> DataFrame:
    """Return distinct category names, numbered in code point order with null last."""
    categories = products.select(col("category_name").alias("category")).distinct()
    return add_row_numbers_single_partition(categories, [asc_nulls_last("category")])


def list_shops(shops: DataFrame) -> DataFrame:
    """List all shops by name, with ``picked_id`` as the shop id that each name resolves to."""
    lookup_df = build_name_lookup(shops, "shop_name", "shop_id").withColumnRenamed(
        "shop_id", "picked_id"
    )
    numbered_df = add_row_numbers_single_partition(
        shops.join(lookup_df, "shop_name"), ["shop_name", "shop_id"]
    )
    return numbered_df.select("shop_id", "shop_name", "row_no", "picked_id")


def list_items(products: DataFrame, limit: int | None = ITEM_PICKER_ROWS) -> DataFrame:
    """Return the first ``limit`` items by name, for the feedback form's product picker."""
    return top_k_rows(
        products.select("item_id", "item_name"), ["item_name", "item_id"], limit
    )


def build_name_lookup(entries: DataFrame, name_col: str, key: str) -> DataFrame:
    """Map each name to its highest id (the last one listed) and its row count, ``n_entries``."""
    return entries.groupBy(name_col).agg(
        F.max(key).alias(key), count("*").alias("n_entries")
    )


def join_products(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product`` and ``category``, dropping fact rows with no matching item."""
    lookup_df = products.selectExpr(
        "item_id", "item_name AS product", "category_name AS category"
    )
    return facts.join(lookup_df, "item_id")


def join_shops(facts: DataFrame, shops: DataFrame) -> DataFrame:
    """Add ``shop`` and ``city``, dropping fact rows with no matching shop."""
    return facts.join(
        shops.selectExpr("shop_id", "shop_name AS shop", "city"), "shop_id"
    )


def join_catalogs(facts: DataFrame, products: DataFrame, shops: DataFrame) -> DataFrame:
    """Join facts to both catalogs.

    No broadcast hint is used: Spark automatically broadcasts a catalog whose files are small, and
    otherwise uses a shuffle join and splits skewed partitions.
    """
    return join_products(join_shops(facts, shops), products)
