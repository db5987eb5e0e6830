"""Tests for loading catalogs from CSV files. The invalid rows are synthetic."""

from __future__ import annotations

import pytest

from shelfcast import Store
from shelfcast.plans import catalog_load
from shelfcast.plans.catalog_load import CatalogFiles, load_catalog, load_items_by_row
from shelfcast.schemas import PRODUCTS
from shelfcast.sources.catalog_files import read_items
from tests.builders import FailOnWriteStore, collect_sorted_rows, write_text

INVALID_ITEMS_CSV = (
    f"item_id,item_name\n5,Fine\n6,\n,Nameless\n7,{'x' * 501}\n8,One,too many\n"
)


@pytest.fixture
def files(tmp_path) -> CatalogFiles:
    csv_contents = {
        "shops": "shop_name,shop_id\nNorth Mall,0\nSouth,2\nSecond of its id,0\n",
        "bad shops": f"shop_name,shop_id\nFine,3\n,4\n{'x' * 101},5\n",
        "bad items": INVALID_ITEMS_CSV,
        "items": f"item_name,item_id,item_category_id\n{'🎲' * 500},5,2\n",
        "no items": "item_id,item_name\n",
    }
    paths = {
        name: write_text(tmp_path / f"{name}.csv", text)
        for name, text in csv_contents.items()
    }
    shop_paths = {name: path for name, path in paths.items() if "shops" in name}
    return CatalogFiles(
        shop_paths,
        {name: path for name, path in paths.items() if name not in shop_paths},
    )


def test_loads_valid_files_and_rejects_invalid_files_entirely(
    spark, tmp_path, files, caplog
):
    store = Store(spark, str(tmp_path / "new store"))
    assert load_catalog(store, files) == [
        (1, "shop", "shops", "loaded", 3, 0, 2),
        (1, "shop", "bad shops", "refused", 3, 2, 0),
        (1, "item", "bad items", "refused", 5, 4, 0),
        (1, "item", "items", "loaded", 1, 0, 1),
        (1, "item", "no items", "loaded", 0, 0, 0),
    ]
    assert collect_sorted_rows(store.shops) == [
        (0, "North Mall", "North"),
        (2, "South", "South"),
    ]
    assert collect_sorted_rows(store.products) == [(5, "🎲" * 500, 2, None)]
    assert "Refused bad items for 4 bad rows" in caplog.text
    assert collect_sorted_rows(
        store.read(catalog_load.REJECTED_SHOPS), "shop_id", "reasons"
    ) == [
        (4, "shop_name missing"),
        (5, "city too_long"),
    ]
    assert collect_sorted_rows(
        store.read(catalog_load.REJECTED_PRODUCTS), "item_id", "reasons"
    ) == [
        (6, "item_name missing"),
        (7, "item_name too_long"),
        (8, "unreadable"),
        (None, "item_id missing"),
    ]


def test_rerun_completes_load_that_failed_after_writing_shops(empty_store, files):
    with pytest.raises(RuntimeError, match="stopped"):
        load_catalog(FailOnWriteStore(empty_store, PRODUCTS), files)
    assert (empty_store.shops.count(), empty_store.products.count()) == (2, 0)

    load_catalog(empty_store, files)
    assert (empty_store.shops.count(), empty_store.products.count()) == (2, 1)
    assert empty_store.read(catalog_load.REJECTED_SHOPS).count() == 2
    grouped_loads = empty_store.read(catalog_load.CATALOG_LOADS).groupBy(
        "run_no", "kind"
    )
    assert collect_sorted_rows(grouped_loads.sum("rows_inserted")) == [
        (1, "shop", 2),
        (2, "item", 1),
        (2, "shop", 0),
    ]


def test_load_by_row_reports_every_outcome_and_is_idempotent(
    spark, catalog_store, tmp_path
):
    csv_text = INVALID_ITEMS_CSV + "6,Named this time\n5,Again\n1,Renamed\n"
    items = read_items(spark, write_text(tmp_path / "items.csv", csv_text))

    outcomes = load_items_by_row(catalog_store, items)
    assert [
        row[1:]
        for row in collect_sorted_rows(outcomes, "row_pos", "outcome", "winner_pos")
    ] == [
        ("inserted", 1),
        *[("quarantined", None)] * 4,
        ("inserted", 6),
        ("repeated", 1),
        ("already_stored", None),
    ]
    assert (
        load_items_by_row(catalog_store, items).filter("outcome = 'inserted'").isEmpty()
    )
    stored = collect_sorted_rows(catalog_store.products, "item_id", "item_name")
    assert stored[0] == (1, "Pen")
    assert stored[4:] == [(5, "Fine"), (6, "Named this time")]
    assert catalog_store.read(catalog_load.REJECTED_PRODUCTS).count() == 4
