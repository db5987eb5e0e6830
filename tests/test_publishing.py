"""Tests for publishing monthly forecasts, merging late actuals and refreshing the store."""

from __future__ import annotations

import math

import pytest
from pyspark import cloudpickle

from shelfcast import Store, filesystem
from shelfcast.frames import create_local_dataframe
from shelfcast.operators.batches import filter_by_months
from shelfcast.plans import publishing
from shelfcast.plans.catalog_load import CatalogFiles, load_catalog
from shelfcast.plans.late_actuals import merge_late_actuals
from shelfcast.plans.refresh import refresh_store
from shelfcast.schemas import FEEDBACK, FORECASTS, KEYED_ACTUALS, SUBMISSIONS
from shelfcast.scratch import get_checkpoint_dir
from tests.builders import (
    APR,
    SAMPLE_DATA,
    FEB,
    JAN,
    MAR,
    NOON,
    SqlExpressionModel,
    FailOnWriteStore,
    make_post,
    collect_sorted_rows,
    write_text,
)

HEADER = "item_id,shop_id,signal\n"
FEATURES = HEADER + "1,0,-2\n1,0,35.5\n3,2,4\n"
FEATURE_SCHEMA = (
    "row_pos long, forecast_month date, item_id long, shop_id long, signal double"
)
TRUTH_SCHEMA = "row_pos bigint, forecast_month date, units double"


def publish(
    store,
    input_dir,
    features_csv=FEATURES,
    truth=None,
    model=SqlExpressionModel(),
    **options,
):
    truth_path = truth and write_text(input_dir / "truth.csv", truth)
    feature_path = write_text(input_dir / "features.csv", features_csv)
    return publishing.publish_month(store, model, feature_path, truth_path, **options)


def test_publish_scores_clips_evaluates_and_overwrites_month(store, tmp_path, caplog):
    caplog.set_level("INFO", "shelfcast")
    run = publish(
        store,
        tmp_path,
        truth="by,units\na,3\nb,31.5\nc,NaN\n",
        month=FEB,
        run_time=NOON,
    )

    assert run == (FEB, "published", 3, 3, 4, 3, math.sqrt(12.5), "units")
    assert f"root mean squared error {math.sqrt(12.5)}" in caplog.text
    assert collect_sorted_rows(store.read(publishing.PUBLISH_RUNS)) == [(*run, NOON)]
    assert collect_sorted_rows(store.forecasts) == [
        SAMPLE_DATA["forecasts"][0],
        SAMPLE_DATA["forecasts"][5],
        (7, 1, 0, FEB, 0.0, 3.0, 3.0, "v1.0", NOON),
        (8, 1, 0, FEB, 35.5, 31.5, 4.0, "v1.0", NOON),
        (9, 3, 2, FEB, 4.0, None, None, "v1.0", NOON),
    ]


@pytest.mark.parametrize(
    ("units", "actuals"), [(("", ""), [None, None]), (("NA", "2"), [None, 2])]
)
def test_missing_actuals_do_not_change_target_column(
    catalog_store, tmp_path, units, actuals
):
    truth = "counted_by,units,returned_units\na,{},3\nb,{},4\n".format(*units)
    run = publish(catalog_store, tmp_path, HEADER + "1,0,1\n1,0,2\n", truth)
    assert run.target_column == "units"
    assert collect_sorted_rows(catalog_store.forecasts, "predicted", "actual") == [
        *zip([1, 2], actuals)
    ]


def test_pickled_model_receives_null_markers_and_empty_features_as_nan(
    catalog_store, tmp_path
):
    class MissingCountModel:
        def predict(self, inputs):
            assert list(inputs.dtypes) == ["float64"] * 2
            return inputs.isna().sum(axis=1)

    (tmp_path / "model.pkl").write_bytes(cloudpickle.dumps(MissingCountModel()))
    features_csv = "item_id,shop_id,marked,empty\n1,0,N/A,\n2,0,3,\n"
    publish(catalog_store, tmp_path, features_csv, model=str(tmp_path / "model.pkl"))
    assert collect_sorted_rows(catalog_store.forecasts, "item_id", "predicted") == [
        (1, 2.0),
        (2, 1.0),
    ]


def test_load_and_publish_clean_up_temp_dirs(spark, store, tmp_path):
    entries_before = filesystem.list_directory(spark, get_checkpoint_dir(spark))
    items_path = write_text(tmp_path / "items.csv", "item_id,item_name\n9,Cup\n")
    load_catalog(store, CatalogFiles([], items_path))
    publish(store, tmp_path, truth="units\n1\n2\n3\n")
    assert filesystem.list_directory(spark, get_checkpoint_dir(spark)) == entries_before


def test_republishing_default_month_does_not_duplicate_rows(catalog_store, tmp_path):
    runs = [publish(catalog_store, tmp_path) for _ in range(2)]
    assert [
        (str(run.forecast_month), run.rows_replaced, run.global_rmse) for run in runs
    ] == [
        ("2026-01-01", 0, None),
        ("2026-01-01", 3, None),
    ]
    stored = collect_sorted_rows(
        catalog_store.forecasts, "forecast_id", "actual", "rmse"
    )
    assert stored == [(4, None, None), (5, None, None), (6, None, None)]


@pytest.mark.parametrize(
    ("features", "truth", "status"),
    [
        (FEATURES, "units\n1\n2\n", "length_mismatch"),
        (FEATURES + "99,0,1\n", None, "bad_keys"),
        (FEATURES + "1,,1\n", None, "bad_keys"),
        (FEATURES + "1,0,NaN\n", None, "no_prediction"),
    ],
)
def test_rejected_batch_leaves_partition_unchanged(
    store, tmp_path, caplog, features, truth, status
):
    run = publish(store, tmp_path, features, truth, month=FEB)
    assert (run.status, run.rows_replaced, run.rows_written) == (status, 0, 0)
    assert f"Refused the batch of 2024-02-01: {status}" in caplog.text
    assert collect_sorted_rows(store.forecasts) == SAMPLE_DATA["forecasts"]


def test_model_failure_leaves_partition_unchanged(store, tmp_path):
    model = SqlExpressionModel("IF(signal > 30, raise_error('model broke'), signal)")
    with pytest.raises(Exception, match="model broke"):
        publish(store, tmp_path, model=model, month=FEB)
    assert collect_sorted_rows(store.forecasts) == SAMPLE_DATA["forecasts"]


def test_missing_model_fails_before_any_write(empty_store, tmp_path):
    with pytest.raises(FileNotFoundError, match="No model"):
        publish(empty_store, tmp_path, model=str(tmp_path / "absent.pkl"))
    assert empty_store.read(publishing.PUBLISH_RUNS).isEmpty()


def test_empty_batch_clears_partition(store, tmp_path):
    assert publish(store, tmp_path, HEADER, month=FEB) == (
        FEB,
        "published",
        0,
        0,
        4,
        0,
        None,
        None,
    )
    assert collect_sorted_rows(store.forecasts, "forecast_month") == [(JAN,), (MAR,)]


def test_valid_batches_publish_with_unique_ids_despite_rejected_batch(spark, store):
    rows = [
        (50, APR, 2, 0, 2.0),
        (10, APR, 1, 0, 1.0),
        (20, FEB, 9, 0, 1.0),
        (30, JAN, 3, 2, 3.0),
    ]
    runs = publishing.publish_batches(
        store, SqlExpressionModel(), create_local_dataframe(spark, rows, FEATURE_SCHEMA)
    )
    assert [run[:2] for run in runs] == [
        (JAN, "published"),
        (FEB, "bad_keys"),
        (APR, "published"),
    ]
    stored = collect_sorted_rows(
        store.forecasts, "forecast_id", "forecast_month", "predicted"
    )
    assert stored[4:] == [(6, MAR, 7.0), (7, JAN, 3.0), (8, APR, 1.0), (9, APR, 2.0)]


def test_rejecting_row_preserves_ground_truth_alignment(spark, store):
    def publish_rows(first_item_id: int) -> None:
        rows = [(10, FEB, first_item_id, 0, 1.0), (20, FEB, 2, 0, 2.0)]
        truth_df = create_local_dataframe(
            spark, [(7, FEB, 10.0), (8, FEB, 20.0)], TRUTH_SCHEMA
        )
        publishing.publish_by_row(
            store,
            SqlExpressionModel(),
            create_local_dataframe(spark, rows, FEATURE_SCHEMA),
            truth_df,
        )

    def collect_february_rows(table):
        return collect_sorted_rows(
            filter_by_months(store.read(table), [FEB]), "item_id", "actual"
        )

    for _ in range(2):
        publish_rows(first_item_id=99)
        assert collect_february_rows(FORECASTS) == [(2, 20.0)]
        assert collect_february_rows(publishing.REJECTED_FORECASTS) == [(99, 10.0)]
    publish_rows(first_item_id=1)
    assert collect_february_rows(FORECASTS) == [(1, 10.0), (2, 20.0)]
    assert collect_february_rows(publishing.REJECTED_FORECASTS) == []


def test_late_actuals_rewrite_only_changed_partitions(spark, store):
    rows = [
        (1, 0, JAN, 8.0, NOON),
        (1, 0, FEB, 99.0, None),
        (1, 0, FEB, -1.0, NOON),
        (1, 0, MAR, 5.0, NOON),
        (1, 0, MAR, math.nan, NOON),
        (1, 0, APR, 1.0, NOON),
    ]
    actuals_df = create_local_dataframe(spark, rows, KEYED_ACTUALS.schema)
    files_before = set(store.forecasts.inputFiles())

    changes_df = merge_late_actuals(store, actuals_df)
    assert collect_sorted_rows(changes_df) == [
        (2, FEB, -1.0, "corrected"),
        (6, MAR, 5.0, "filled"),
    ]
    stored = collect_sorted_rows(store.forecasts)
    assert [row for row in stored if row not in SAMPLE_DATA["forecasts"]] == [
        (2, 1, 0, FEB, 12.0, -1.0, 13.0, "v0.9", NOON),
        (6, 1, 0, MAR, 7.0, 5.0, 2.0, "v0.9", NOON),
    ]
    assert len(stored) == 6
    files_after = set(store.forecasts.inputFiles())
    assert [str(JAN) in path for path in files_before & files_after] == [True]

    assert merge_late_actuals(store, actuals_df).isEmpty()
    assert set(store.forecasts.inputFiles()) == files_after


def test_refresh_initializes_store_when_retried_after_failure(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    catalog = CatalogFiles(
        write_text(tmp_path / "shops.csv", "shop_name,shop_id\nNorth,0\nSouth,2\n"),
        write_text(tmp_path / "items.csv", "item_id,item_name\n1,Pen\n2,Ink\n3,Tea\n"),
    )
    batches = publishing.BatchFiles({FEB: write_text(tmp_path / "x.csv", FEATURES)}, {})
    posts_df = create_local_dataframe(
        spark, [make_post(1), make_post(2, item_id=99)], SUBMISSIONS.schema
    )

    with pytest.raises(RuntimeError, match="stopped"):
        refresh_store(
            FailOnWriteStore(store, FEEDBACK),
            catalog,
            SqlExpressionModel(),
            batches,
            posts_df,
        )
    result = refresh_store(store, catalog, SqlExpressionModel(), batches, posts_df)

    assert result.feedback == (2, 1, 1, 1, 0)
    tables = (
        store.shops,
        store.products,
        store.forecasts,
        store.feedback,
        store.issues,
    )
    assert [table.count() for table in tables] == [2, 3, 3, 1, 1]
