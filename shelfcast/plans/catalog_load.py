"""Load the shop and item catalogs. Only new ids are inserted, so loads are idempotent."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from shelfcast.frames import run_concurrently
from shelfcast.operators.catalog import validate_entries, classify_entries
from shelfcast.operators.keys import first_per_key
from shelfcast.schemas import PRODUCTS, SHOPS, Table
from shelfcast.scratch import materialize, scope, staged
from shelfcast.sources.catalog_files import Files, named_paths, read_items, read_shops
from shelfcast.sources.store import Store

log = logging.getLogger(__name__)


def _build_quarantine_table(catalog: Table) -> Table:
    columns = {
        "row_pos": "bigint",
        "file_name": "string",
        **catalog.columns,
        "reasons": "string",
    }
    return Table(
        f"rejected_{catalog.name}", columns, key=("file_name", "row_pos", "reasons")
    )


REJECTED_SHOPS = _build_quarantine_table(SHOPS)
REJECTED_PRODUCTS = _build_quarantine_table(PRODUCTS)

CATALOG_LOADS = Table(
    "catalog_loads",
    {
        "run_no": "int",
        "kind": "string",
        "file_name": "string",
        "status": "string",
        "rows_read": "bigint",
        "rows_bad": "bigint",
        "rows_inserted": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    time_column="loaded_at",
)


class FileLoadResult(NamedTuple):
    """Status (``loaded`` or ``refused``) and row counts for one file in a load run."""

    run_no: int
    kind: str
    file_name: str
    status: str
    rows_read: int
    rows_bad: int
    rows_inserted: int


class CatalogFiles(NamedTuple):
    """Input CSV files and read options for a catalog load.

    Attributes:
        shops, items: Files or directories. A directory of part files is treated as one file.
        order_column: Column that defines the row order. Defaults to file and line order.
        shop_line_end: Line separator of the shop files, if not a standard line break.
    """

    shops: Files
    items: Files
    order_column: str | None = None
    shop_line_end: str | None = None


@scope()
def load_catalog(store: Store, files: CatalogFiles) -> list[FileLoadResult]:
    """Create the store if it does not exist, then load the shop and item files.

    A file with any invalid row is rejected entirely, and its invalid rows are quarantined. Existing
    rows are never updated, and new ids are deduplicated by keeping the first row. Each file's result
    is returned and appended to ``catalog_loads``. Safe to rerun after a failure at any point.
    """
    spark = store.create().spark

    def validate_shops() -> _FileValidationResult:
        entries_df = read_shops(
            spark, files.shops, files.order_column, files.shop_line_end
        )
        return _validate_files(store, SHOPS, files.shops, entries_df)

    def validate_items() -> _FileValidationResult:
        entries_df = read_items(spark, files.items, files.order_column)
        return _validate_files(store, PRODUCTS, files.items, entries_df)

    steps = [validate_shops, validate_items, lambda: store.last_id(CATALOG_LOADS) + 1]
    shop_validation, item_validation, run_no = run_concurrently(spark, steps)
    shop_results = _insert_new_ids(store, SHOPS, shop_validation, run_no, "shop")
    return shop_results + _insert_new_ids(
        store, PRODUCTS, item_validation, run_no, "item"
    )


def load_items_by_row(store: Store, items_df: DataFrame) -> DataFrame:
    """Load conformed items, quarantining invalid rows instead of rejecting entire files.

    Returns every row with the ``outcome`` and ``winner_pos`` columns from ``classify_entries``.
    """
    outcomes_df = materialize(
        classify_entries(
            validate_entries(items_df, PRODUCTS), store.products, "item_id"
        )
    )
    store.insert_missing(
        REJECTED_PRODUCTS, outcomes_df.filter(col("outcome") == "quarantined")
    )
    store.append(PRODUCTS, outcomes_df.filter(col("outcome") == "inserted"))
    return outcomes_df


class _FileValidationResult(NamedTuple):
    """Rows from the valid files, plus per-file counts of rows read and of invalid rows, if any."""

    clean: DataFrame
    rows_read: dict[str, int]
    rows_bad: dict[str, int]


def _validate_files(
    store: Store, catalog: Table, files: Files, entries_df: DataFrame
) -> _FileValidationResult:
    validated_df = validate_entries(entries_df, catalog)
    is_invalid = col("reasons") != ""
    counts = (
        validated_df.groupBy("file_name")
        .agg(count("*"), count_if(is_invalid))
        .collect()
    )
    rows_read = dict.fromkeys(named_paths(files), 0) | {
        name: n_rows for name, n_rows, _ in counts
    }
    invalid_counts = {name: n_invalid for name, _, n_invalid in counts if n_invalid}
    if invalid_counts:
        quarantine = _build_quarantine_table(catalog)
        store.insert_missing(quarantine, validated_df.filter(is_invalid))
        for name, n_invalid in sorted(invalid_counts.items()):
            log.warning(
                "Refused %s for %d bad rows; see table %s",
                name,
                n_invalid,
                quarantine.name,
            )
    valid_df = validated_df.filter(~col("file_name").isin(list(invalid_counts)))
    return _FileValidationResult(valid_df, rows_read, invalid_counts)


def _insert_new_ids(
    store: Store, catalog: Table, files: _FileValidationResult, run_no: int, kind: str
) -> list[FileLoadResult]:
    deduplicated_df = first_per_key(files.clean, catalog.key, "row_pos")
    with staged(
        deduplicated_df.join(store.read(catalog), list(catalog.key), "left_anti")
    ) as new_df:
        inserted_counts = dict(new_df.groupBy("file_name").count().collect())
        if inserted_counts:
            store.append(catalog, new_df)
    results = []
    for name, n_rows in files.rows_read.items():
        n_invalid = files.rows_bad.get(name, 0)
        status = "refused" if n_invalid else "loaded"
        results.append(
            FileLoadResult(
                run_no,
                kind,
                name,
                status,
                n_rows,
                n_invalid,
                inserted_counts.get(name, 0),
            )
        )
    store.record(CATALOG_LOADS, results)
    n_read = sum(files.rows_read.values())
    n_inserted = sum(inserted_counts.values())
    log.info("Read %d rows for %s and inserted %d", n_read, catalog.name, n_inserted)
    return results
