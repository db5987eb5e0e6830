"""Tests for creating, writing to and querying the store."""

from __future__ import annotations

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import ParseException
from pyspark.sql.functions import (
    collect_list,
    current_timestamp,
    raise_error,
    sort_array,
    when,
)

from shelfcast import Store, filesystem, scratch
from shelfcast.errors import InputError, StoreError
from shelfcast.frames import create_local_dataframe
from shelfcast.plans.audit import audit_store
from shelfcast.schemas import FEEDBACK, FORECASTS, ISSUES, SHOPS
from tests.builders import (
    APR,
    SAMPLE_DATA,
    FEB,
    JAN,
    MAR,
    NOON,
    collect_rows,
    collect_sorted_rows,
)


def batch(spark, *ids: int):
    schema = "forecast_id bigint, item_id bigint, shop_id bigint, predicted double"
    return create_local_dataframe(
        spark, [(forecast_id, 1, 0, 1.5) for forecast_id in ids], schema
    )


def get_forecast_ids_by_month(store: Store) -> dict[date, list[int]]:
    ids = sort_array(collect_list("forecast_id"))
    return dict(store.forecasts.groupBy("forecast_month").agg(ids).collect())


def test_store_can_be_reopened_from_files_alone(spark, chain, tmp_path):
    location = str(tmp_path / "the chain's 100% store")
    Store(spark, location).create().copy_from(chain)
    reopened_store = Store(spark, location, database="reopened")
    assert collect_sorted_rows(reopened_store.forecasts) == SAMPLE_DATA["forecasts"]
    reopened_store.create().copy_from(chain)
    assert collect_sorted_rows(spark.table("reopened.shops")) == SAMPLE_DATA["shops"]


def test_partition_written_via_another_catalog_is_visible_and_can_be_cleared(
    spark, empty_store
):
    other_store = Store(spark, empty_store.location, database="elsewhere")
    other_store.replace_month(JAN, batch(spark, 1))
    other_store.replace_month(FEB, batch(spark, 2))
    empty_store.replace_month(JAN, batch(spark))
    assert (
        get_forecast_ids_by_month(empty_store)
        == get_forecast_ids_by_month(other_store)
        == {FEB: [2]}
    )


def test_reading_nonexistent_store_fails(spark, tmp_path):
    with pytest.raises(StoreError, match="No store"):
        Store(spark, str(tmp_path / "typo")).read(SHOPS)


def test_database_name_cannot_be_shared_by_two_stores(spark, empty_store, tmp_path):
    with pytest.raises(StoreError, match="outside the store"):
        Store(spark, str(tmp_path / "other"), empty_store.database).create()


def test_rejects_table_without_dynamic_partition_overwrite(spark, tmp_path):
    spark.sql(f"CREATE DATABASE by_hand LOCATION '{tmp_path}'")
    spark.sql(
        f"CREATE TABLE by_hand.forecasts ({FORECASTS.schema}) USING parquet "
        "PARTITIONED BY (forecast_month)"
    )
    with pytest.raises(StoreError, match="partitionOverwriteMode"):
        Store(spark, str(tmp_path), "by_hand").replace_month(JAN, batch(spark, 1))


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark, empty_store):
    issue_df = create_local_dataframe(
        spark, [(1, 1, 0)], "issue_id bigint, item_id bigint, shop_id bigint"
    )
    empty_store.append(ISSUES, issue_df, now=NOON)
    empty_store.append(
        ISSUES, issue_df.selectExpr("*", "NULL AS status", "NULL AS reported_at")
    )
    empty_store.replace_month(JAN, batch(spark, 1))

    assert collect_sorted_rows(empty_store.issues, "status", "reported_at") == [
        ("pendiente", NOON),
        (None, None),
    ]
    ((version, created_at),) = collect_rows(
        empty_store.forecasts, "model_version", "created_at"
    )
    assert version == "v1.0"
    assert abs(created_at - datetime.now()).days < 1
    with pytest.raises(InputError, match="shop_id"):
        empty_store.append(ISSUES, issue_df.drop("shop_id"))


def test_insert_missing_skips_existing_keys_and_keeps_first_duplicate(
    spark, catalog_store
):
    rows = [(3, 5, "Later"), (1, 0, "Renamed"), (2, 5, "First")]
    shops_df = create_local_dataframe(
        spark, rows, "row_pos bigint, shop_id bigint, shop_name string"
    )
    counts = [
        catalog_store.insert_missing(SHOPS, shops_df, first_by="row_pos")
        for _ in range(2)
    ]
    assert counts == [1, 0]
    names = dict(collect_rows(catalog_store.shops, "shop_id", "shop_name"))
    assert names == {0: "North Mall", 2: "South", 5: "First"}


def test_append_keeps_duplicates(store, chain):
    assert store.append(FEEDBACK, chain.feedback) == 1
    assert collect_sorted_rows(store.feedback) == SAMPLE_DATA["feedback"] * 2


def test_replace_month_overwrites_only_target_partition(spark, store):
    mid_february = date(2024, 2, 15)
    assert store.replace_month(FEB, batch(spark, 20, 21)) == 2
    store.replace_month("2024-02-15", batch(spark, 22))
    assert get_forecast_ids_by_month(store) == {
        JAN: [1],
        FEB: [20, 21],
        mid_february: [22],
        MAR: [6],
    }

    for month in (FEB, APR):
        assert store.replace_month(month, batch(spark)) == 0
    assert get_forecast_ids_by_month(store) == {JAN: [1], mid_february: [22], MAR: [6]}
    store.replace_month(FEB, batch(spark, 23))
    assert get_forecast_ids_by_month(store)[FEB] == [23]


def test_mid_write_failure_leaves_partition_unchanged(spark, store):
    class FailOnLastRowStore(Store):
        def write(self, table, df, overwrite):
            failing_expr = when(df.forecast_id < 22, df.predicted).otherwise(
                raise_error("lost")
            )
            sorted_df = df.sortWithinPartitions("forecast_month", "forecast_id")
            super().write(
                table, sorted_df.withColumn("predicted", failing_expr), overwrite
            )

    with pytest.raises(Exception, match="lost"):
        FailOnLastRowStore(spark, store.location).replace_month(
            FEB, batch(spark, 20, 21, 22)
        )
    assert collect_sorted_rows(store.forecasts) == SAMPLE_DATA["forecasts"]


def test_replace_partitions_fails_on_row_outside_target_partitions(store, chain):
    with pytest.raises(Exception, match="outside the forecasts partitions"):
        store.replace_partitions(FORECASTS, [FEB], chain.forecasts.limit(2))
    assert collect_sorted_rows(store.forecasts) == SAMPLE_DATA["forecasts"]


def test_query_binds_parameters_and_is_read_only(store):
    sql = "SELECT count(*) FROM forecasts JOIN products USING (item_id) WHERE category_name = ?;"
    assert collect_rows(store.query(sql, ["Office"])) == [(4,)]
    assert collect_rows(store.query(sql, ["x' OR '1'='1"])) == [(0,)]
    sql = "WITH s AS (FROM shops) SELECT '{a}', city FROM s WHERE shop_id >= :low ORDER BY 2 DESC"
    assert collect_rows(store.query(sql, {"low": 0})) == [
        ("{a}", "South"),
        ("{a}", "North"),
    ]
    with pytest.raises(ParseException):
        store.query(f"DROP TABLE {store.database}.shops")


def test_audit_detects_constraint_violations(spark, store):
    assert audit_store(store).filter("n_rows > 0").isEmpty()
    rows = [(7, 1, 0, None, "x" * 51, None), (8, 9, None, None, None, None)]
    store.append(ISSUES, create_local_dataframe(spark, rows, ISSUES.schema))
    assert collect_sorted_rows(audit_store(store).filter("n_rows > 0")) == [
        ("issues", "item_id unknown", 1),
        ("issues", "key repeated", 2),
        ("issues", "shop_id missing", 1),
        ("issues", "status too_long", 1),
    ]


def test_temp_dirs_are_created_under_checkpoint_dir(spark):
    checkpoint_dir = filesystem.qualify_path(spark, scratch.get_checkpoint_dir(spark))
    assert scratch.create_temp_dir(spark, "test").startswith(f"{checkpoint_dir}/test-")


def test_staged_rows_are_computed_once_and_cleaned_up(spark):
    with scratch.staged(
        spark.range(3).select(current_timestamp().alias("now"))
    ) as staged_df:
        assert staged_df.collect() == staged_df.collect()
        files = staged_df.inputFiles()
    assert files and not any(filesystem.exists(spark, path) for path in files)


def test_cluster_requires_explicit_checkpoint_dir():
    def make_stub_session(conf: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_checkpoint_dir(
            make_stub_session({"spark.checkpoint.dir": "/shared"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_stub_session({}))
