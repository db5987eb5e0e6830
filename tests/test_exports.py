"""Tests for exports, read back with Python's CSV reader to mimic downstream tools."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from shelfcast.frames import create_local_dataframe
from shelfcast.plans import exports
from shelfcast.schemas import PRODUCTS
from tests.builders import APR, FEB, collect_sorted_rows, spark_settings
from tests.odd_tables import TEXTS

HEADER = "item_id,product,category,shop,forecast_month,forecast_units,estimated_error"
CATEGORIES = ["Gift Cards", "Gift_Cards", "../../up: [1]*", "🎲" * 200]
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_csv_records(export_dir: str) -> list[list[str]]:
    records = []
    for part_file in sorted(Path(export_dir).glob("part-*.csv")):
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file)
        assert header == HEADER.split(",")
        records += rows
    return records


@pytest.fixture
def april_store(spark, catalog_store):
    """A store with one April forecast per combination of edge-case product name and category."""
    name_category_pairs = [
        (name, category) for name in TEXTS for category in CATEGORIES
    ]
    items = [
        (n, name, None, category)
        for n, (name, category) in enumerate(name_category_pairs, start=10)
    ]
    products = create_local_dataframe(spark, items, PRODUCTS.schema)
    catalog_store.append(PRODUCTS, products)
    batch = products.selectExpr(
        "item_id AS forecast_id", "item_id", "0 shop_id", "0.1D predicted"
    )
    catalog_store.replace_month(APR, batch)
    return catalog_store


def test_single_file_export_is_sorted_and_never_overwritten(chain, tmp_path):
    export = exports.export_monthly_report(chain, FEB, str(tmp_path), single_file=True)
    name = "pronostico_2024-02-01_Todo_el_catálogo.csv"
    assert export == (f"{tmp_path}/{name}", 4, name)
    assert Path(export.path).read_text("utf-8").splitlines() == [
        HEADER,
        "3,Tea,Food,South,2024-02-01,20.0,9.0",
        "1,Pen,Office,North Mall,2024-02-01,12.0,4.0",
        "2,Pen,Office,North Mall,2024-02-01,0.0,3.0",
        "4,Odd,,South,2024-02-01,5.0,0.0",
    ]
    with pytest.raises(FileExistsError):
        exports.export_monthly_report(chain, FEB, str(tmp_path))


def test_empty_report_writes_no_files(chain, tmp_path):
    assert exports.export_monthly_report(chain, FEB, str(tmp_path), "office")[:2] == (
        None,
        0,
    )
    assert not list(tmp_path.iterdir())


def test_part_files_are_globally_sorted_and_stay_in_output_dir(
    spark, april_store, tmp_path
):
    with spark_settings(spark, NO_COALESCE_SETTINGS):
        export = exports.export_monthly_report(
            april_store, APR, f"{tmp_path}/out", CATEGORIES[2]
        )
    assert Path(export.path).resolve().parent == tmp_path / "out"
    assert len(list(Path(export.path).glob("part-*"))) > 1
    assert [record[1] for record in read_csv_records(export.path)] == sorted(TEXTS)
    exported_rows = collect_sorted_rows(
        exports.read_export(spark, export), "row_no", "product"
    )
    assert exported_rows == [
        (n, name or None) for n, name in enumerate(sorted(TEXTS), start=1)
    ]


def test_exports_category_with_very_long_name(april_store, tmp_path):
    export = exports.export_monthly_report(
        april_store, APR, f"{tmp_path}/out", CATEGORIES[3]
    )
    assert len(read_csv_records(export.path)) == len(TEXTS)


def test_download_name_is_not_truncated_and_file_names_do_not_collide(chain, tmp_path):
    category = "Я" * 197 + " /%"
    export = exports.export_monthly_report(chain, FEB, str(tmp_path), category)
    assert export.download_name == f"pronostico_2024-02-01_{'Я' * 197}_/%.csv"
    similar_categories = [
        None,
        "Todo el catálogo",
        "a b",
        "a_b",
        "a%5Fb",
        "a/b",
        "a%2Fb",
        category,
        "Я" * 200,
    ]
    assert len({exports._file_name(FEB, name) for name in similar_categories}) == len(
        similar_categories
    )


def test_categories_with_same_download_name_get_separate_reports(
    spark, april_store, tmp_path
):
    with spark_settings(spark, NO_COALESCE_SETTINGS):
        exports.export_category_reports(april_store, APR, f"{tmp_path}/out")
    manifest = spark.read.parquet(f"{tmp_path}/out/manifest").collect()

    assert sorted(entry.category for entry in manifest) == sorted(CATEGORIES)
    download_names = [entry.download_name for entry in manifest]
    assert download_names.count("pronostico_2024-04-01_Gift_Cards.csv") == 2
    for entry in manifest:
        assert Path(entry.location).resolve().parent == tmp_path / "out/reports"
        expected = [[name, entry.category] for name in sorted(TEXTS)]
        assert [record[1:3] for record in read_csv_records(entry.location)] == expected


def test_history_month_partition_can_be_read_independently(spark, chain, tmp_path):
    exports.export_forecast_history(chain, f"{tmp_path}/history")
    march_df = spark.read.parquet(f"{tmp_path}/history/forecast_month=2024-03-01")
    assert march_df.collect() == [
        (6, 1, 0, "Pen", "Office", "North Mall", "North", 7.0, None, None)
    ]
