"""Tests for recovery from interrupted commits and the month-end close. All data is synthetic."""

from __future__ import annotations

import pytest

from shelfcast import Store, filesystem
from shelfcast.errors import StoreError
from shelfcast.frames import create_local_dataframe
from shelfcast.plans.late_actuals import merge_late_actuals
from shelfcast.plans.month_end import FINANCE_OUTLOOK, close_month
from shelfcast.plans.publishing import REJECTED_FORECASTS, publish_month, withdraw_month
from shelfcast.schemas import FORECASTS, KEYED_ACTUALS, SHELF_PRICES
from shelfcast.sources.store import PENDING_FORECASTS, PENDING_MONTHS_FILE
from tests.builders import (
    SAMPLE_DATA,
    FEB,
    JAN,
    MAR,
    NOON,
    SqlExpressionModel,
    FailOnWriteStore,
    collect_sorted_rows,
    write_text,
)


class FailOnSwapStore(Store):
    """Store that fails after deleting the old forecast partitions, before writing the new ones."""

    def write(self, table, df, overwrite):
        if table is FORECASTS:
            self._clear(table, self.pending_months())
            raise RuntimeError("stopped by the test")
        super().write(table, df, overwrite)


def test_merge_recovers_from_mid_commit_failure_without_data_loss(spark, store):
    actuals_df = create_local_dataframe(
        spark, [(3, 2, FEB, 21.0, NOON)], KEYED_ACTUALS.schema
    )
    expected = [
        (*row[:5], 21.0, 1.0, *row[7:]) if row[0] == 4 else row
        for row in SAMPLE_DATA["forecasts"]
    ]
    failing_store = FailOnSwapStore(spark, store.location)
    for job in (
        lambda: merge_late_actuals(failing_store, actuals_df),
        failing_store.recover,
    ):
        with pytest.raises(RuntimeError, match="stopped"):
            job()
        assert spark.table(f"{store.database}.forecasts").count() == 2
        assert collect_sorted_rows(store.forecasts) == expected
    with pytest.raises(StoreError, match="recover"):
        store.replace_month(JAN, store.forecasts.limit(1))

    assert merge_late_actuals(Store(spark, store.location), actuals_df).isEmpty()
    assert collect_sorted_rows(store.recover().forecasts) == expected
    assert not store.pending_months() and store.read(PENDING_FORECASTS).isEmpty()


def test_publish_and_withdraw_recover_from_mid_commit_failure(spark, store, tmp_path):
    failing_store = FailOnSwapStore(spark, store.location)
    feature_path = write_text(
        tmp_path / "features.csv", "item_id,shop_id,signal\n1,0,5\n"
    )
    with pytest.raises(RuntimeError, match="stopped"):
        publish_month(failing_store, SqlExpressionModel(), feature_path, month=FEB)
    store.recover()
    with pytest.raises(RuntimeError, match="stopped"):
        withdraw_month(failing_store, JAN)
    recovered = collect_sorted_rows(
        store.recover().forecasts, "forecast_month", "predicted"
    )
    assert recovered == [(FEB, 5.0), (MAR, 7.0)]


def test_recover_ignores_truncated_pending_months_file(spark, store):
    filesystem.write_text(
        spark, f"{store.location}/{PENDING_MONTHS_FILE}", "2024-01-01 2024-0"
    )
    assert collect_sorted_rows(store.recover().forecasts) == SAMPLE_DATA["forecasts"]


def test_close_month_uses_merged_actuals_and_can_be_rerun(spark, store):
    actuals_df = create_local_dataframe(
        spark, [(1, 0, FEB, 19.0, NOON)], KEYED_ACTUALS.schema
    )
    price_rows = [
        (n, item_id, 0, MAR, 2.0, 2.0, 0, JAN) for n, item_id in enumerate([1, 99])
    ]
    prices_df = create_local_dataframe(spark, price_rows, SHELF_PRICES.schema)
    model = SqlExpressionModel("units_lag_1")
    with pytest.raises(RuntimeError, match="stopped"):
        close_month(
            FailOnWriteStore(store, FINANCE_OUTLOOK), MAR, actuals_df, prices_df, model
        )

    assert close_month(store, MAR, actuals_df, prices_df, model) == (0, 1, 1)
    outlook_df = store.read(FINANCE_OUTLOOK).drop("forecast_id")
    assert collect_sorted_rows(outlook_df) == [
        (1, 0, MAR, 19.0, "v1.0", 4.0, "category")
    ]
    assert collect_sorted_rows(
        store.read(REJECTED_FORECASTS), "item_id", "outcome"
    ) == [(99, "bad_item")]

    assert close_month(store, MAR, actuals_df, prices_df.limit(0), model) == (0, 0, 0)
    assert store.forecasts.count() == 5 and store.read(FINANCE_OUTLOOK).isEmpty()
