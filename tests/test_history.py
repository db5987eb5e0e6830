"""Tests for lags, bias streaks and error estimates, using series short enough to check by hand."""

from __future__ import annotations

import math
from datetime import date

from shelfcast.frames import create_local_dataframe
from shelfcast.operators import history
from shelfcast.schemas import SHELF_PRICES
from tests.builders import APR, FEB, JAN, MAR, with_scan_counter, collect_sorted_rows

SCHEMA = "item_id bigint, shop_id bigint, forecast_month date, predicted double, actual double"


def test_lag_features_use_calendar_months_without_lookahead(spark):
    sales = [
        (0, date(2023, 3, 1), 99.0),
        (0, date(2023, 4, 1), 12.0),
        (0, JAN, 3.0),
        (0, MAR, 1.0),
        (0, date(2024, 3, 15), 3.0),
        (0, APR, 99.0),
        (1, MAR, 6.0),
        (2, MAR, None),
    ]
    rows = [(1, shop, month, 0.0, actual) for shop, month, actual in sales]
    assert collect_sorted_rows(
        history.build_lag_features(create_local_dataframe(spark, rows, SCHEMA), APR)
    ) == [
        (APR, 1, 0, 4, 2.0, None, 3.0, 12.0, 4.0),
        (APR, 1, 1, 4, 6.0, None, None, None, 4.0),
    ]


def test_bias_streak_ends_on_gap_zero_error_or_sign_change(spark):
    errors = [1.0, 2.0, None, 1.0, 0.0, 1.0, -1.0, -2.0, -3.0, 1.0]
    rows = [
        (1, 0, date(2024, month, 1), 5.0, None if error is None else 5 - error)
        for month, error in enumerate(errors, start=1)
    ]
    assert collect_sorted_rows(
        history.find_bias_streaks(
            create_local_dataframe(spark, rows, SCHEMA), min_months=2
        )
    ) == [
        (1, 0, "over", JAN, FEB, 2, 3.0),
        (1, 0, "under", date(2024, 7, 1), date(2024, 9, 1), 3, -6.0),
    ]


def test_error_estimate_uses_finest_grain_with_enough_observations(spark, chain):
    evaluated_rows = [
        (1, 0, JAN, 0.0, 1.0),
        (1, 0, FEB, 0.0, 3.0),
        (1, 2, FEB, 0.0, 5.0),
    ]
    evaluated_rows += [(2, 0, FEB, 0.0, 7.0)]
    unevaluated_rows = [
        (item, shop, MAR, 0.0, None) for item, shop in [(1, 0), (1, 2), (2, 0), (3, 0)]
    ]
    rows = [
        (forecast_id, *row)
        for forecast_id, row in enumerate(evaluated_rows + unevaluated_rows)
    ]
    forecasts = create_local_dataframe(spark, rows, f"forecast_id bigint, {SCHEMA}")
    estimates = history.estimate_errors(forecasts, chain.products, min_evidence=2)
    assert collect_sorted_rows(
        estimates, "item_id", "shop_id", "expected_error", "basis"
    ) == [
        (1, 0, 2.0, "series"),
        (1, 2, 3.0, "item"),
        (2, 0, 4.0, "category"),
        (3, 0, None, None),
    ]


def test_error_estimate_uses_only_prior_months_and_keeps_unknown_items(spark, chain):
    mid_march = date(2024, 3, 15)
    rows = [(1, 0, JAN, 0.0, 2.0), (1, 0, MAR, 0.0, 50.0), (1, 0, APR, 0.0, 90.0)]
    rows += [(4, 0, JAN, 0.0, 6.0), (98, 0, JAN, 0.0, 7.0)]
    rows += [(item, 2, mid_march, 0.0, None) for item in (1, 98, 99)] + [
        (1, 2, JAN, 0.0, None)
    ]
    rows_with_ids = [(forecast_id, *row) for forecast_id, row in enumerate(rows)]
    forecasts, get_scan_count = with_scan_counter(
        create_local_dataframe(spark, rows_with_ids, f"forecast_id long, {SCHEMA}")
    )
    estimates = history.estimate_errors(forecasts, chain.products, min_evidence=1)
    assert collect_sorted_rows(
        estimates, "item_id", "forecast_month", "expected_error", "basis"
    ) == [
        (1, JAN, None, None),
        (1, mid_march, 2.0, "item"),
        (98, mid_march, 7.0, "item"),
        (99, mid_march, None, None),
    ]
    assert get_scan_count() == 2


def test_planned_features_use_latest_price_in_calendar_month(spark, chain):
    prices = [
        (1, 1, 0, FEB, 9.0, 8.0, 0, JAN),
        (2, 1, 0, MAR, 9.0, 9.0, 0, JAN),
        (3, 1, 0, date(2024, 3, 20), 7.0, 4.0, None, date(2023, 12, 31)),
        (4, 1, 2, FEB, 9.0, 0.0, 0, None),
        (5, 1, 2, MAR, math.nan, 5.0, 3, None),
        (6, 3, 2, FEB, 1.0, 1.0, 0, JAN),
        (7, 3, 2, APR, 1.0, 1.0, 0, JAN),
    ]
    prices_df = create_local_dataframe(spark, prices, SHELF_PRICES.schema)
    assert collect_sorted_rows(
        history.build_planned_features(chain.forecasts, prices_df, MAR)
    ) == [
        (MAR, 1, 0, 3, 3, 16.0, 8.0, None, None, 16.0, 7.0, 0.5, None),
        (MAR, 1, 2, 3, None, None, None, None, None, 16.0, None, None, 3),
    ]
