"""Catalog queries: picker options, name lookups, shop CSV parsing and row-level item loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import catalog
from shelfcast.plans.catalog_load import load_items_by_row
from shelfcast.queries.sql_parts import KNOWN_ITEM_PREDICATE, parse_bigint_sql
from shelfcast.schemas import ITEM_ROWS, PRODUCTS, SHOP_LINES
from shelfcast.sources.snapshot import Snapshot


def list_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category filter options."""
    return catalog.list_categories(Snapshot(spark, data_dir).products)


LIST_CATEGORIES_SQL = """
SELECT category, row_number() OVER (ORDER BY category NULLS LAST) AS row_no
FROM (SELECT DISTINCT category_name AS category FROM products)
"""


def list_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shop picker options, with the id that each name resolves to."""
    return catalog.list_shops(Snapshot(spark, data_dir).shops)


LIST_SHOPS_SQL = """
SELECT shop_id, shop_name, row_number() OVER (ORDER BY shop_name, shop_id) AS row_no,
       max(shop_id) OVER (PARTITION BY shop_name) AS picked_id
FROM shops
"""


def list_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product picker options: the first 200 items sorted by name."""
    return catalog.list_items(Snapshot(spark, data_dir).products)


LIST_ITEMS_SQL = """
SELECT item_id, item_name, row_number() OVER (ORDER BY item_name, item_id) AS row_no
FROM products
QUALIFY row_no <= 200
"""


def item_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item id that each product name resolves to, and how many items share the name."""
    lookup_df = catalog.build_name_lookup(
        Snapshot(spark, data_dir).products, "item_name", "item_id"
    )
    return lookup_df.withColumnRenamed("n_entries", "n_items")


ITEM_NAME_LOOKUP_SQL = """
SELECT item_name, max(item_id) AS item_id, count(*) AS n_items FROM products GROUP BY item_name
"""


def read_shops_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw shop CSV lines into typed rows with a derived city, flagging malformed lines."""
    return catalog.parse_shop_lines(Snapshot(spark, data_dir).read(SHOP_LINES))


READ_SHOPS_CSV_SQL = f"""
SELECT row_pos, file_name, is_readable, {parse_bigint_sql("cells[2]")} AS shop_id,
       nullif(cells[1], '') AS shop_name, split_part(nullif(cells[1], ''), ' ', 1) AS city
FROM (
    SELECT *, coalesce(regexp_full_match(csv_line, pattern), false) AS is_readable,
           list_transform(
               [regexp_extract(csv_line, pattern, 1), regexp_extract(csv_line, pattern, 2)],
               lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"')
                                 ELSE cell END) AS cells
    FROM (
        SELECT *, '^("(?:[^"]|"")*"|[^,"][^,]*|),("(?:[^"]|"")*"|[^,"][^,]*|)$' AS pattern
        FROM shop_lines
    )
)
"""


def load_items_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming items, quarantining invalid rows, and return each row's outcome."""
    snapshot = Snapshot(spark, data_dir)
    items_df = catalog.conform_items(snapshot.read(ITEM_ROWS))
    outcomes_df = load_items_by_row(snapshot.working_copy(PRODUCTS), items_df)
    return outcomes_df.select(
        "row_pos", "file_name", "item_id", "outcome", "winner_pos"
    )


VALID_ITEM_PREDICATE = """coalesce(
    item_id IS NOT NULL AND length(item_name) BETWEEN 1 AND 500
    AND coalesce(length(item_category_name), 0) <= 200, false)"""

LOAD_ITEMS_WITH_QUARANTINE_SQL = f"""
SELECT row_pos, file_name, item_id,
       CASE WHEN NOT is_good THEN 'quarantined' WHEN is_stored THEN 'already_stored'
            WHEN first_pos < row_pos THEN 'repeated' ELSE 'inserted' END AS outcome,
       CASE WHEN is_good AND NOT is_stored THEN first_pos END AS winner_pos
FROM (
    SELECT *, min(row_pos) FILTER (is_good) OVER (PARTITION BY item_id) AS first_pos
    FROM (SELECT *, {VALID_ITEM_PREDICATE} AS is_good, {KNOWN_ITEM_PREDICATE} AS is_stored FROM item_rows)
)
"""
