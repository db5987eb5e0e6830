"""Queries on a snapshot so small that every result is worked out by hand. All of it is made up.

It has a null category, a calendar gap, a mid-month date, repeats, ties, null times and unknown ids.
"""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from math import inf, nan, sqrt

import pytest

from shelfcast.queries import (
    catalog,
    evaluation,
    explorer,
    feedback,
    publishing,
    quality,
    reports,
    scoring,
)
from shelfcast.queries.sql_parts import FEATURE_NAMES
from tests.builders import make_post
from tests.odd_tables import write_snapshot

JUL, SEP, OCT, NOV, DEC = (date(2025, month, 1) for month in (7, 9, 10, 11, 12))
MID_OCT = date(2025, 10, 15)
DATES = (JUL, SEP, OCT, MID_OCT, NOV)
JUNE_30 = datetime(2025, 6, 30, 23)
OCT_14 = datetime(2025, 10, 14)
OCT_15 = datetime(2025, 10, 15)
GAMES_CATEGORY = "Board Games"
UNUSED_FEATURES = sorted(set(FEATURE_NAMES) - {"units_lag_1", "list_price"})
NULL_VALUE = (None,)


def make_feature_row(row_pos, month, item_id, shop_id, lag, price):
    values = {"units_lag_1": lag, "list_price": price}
    return row_pos, month, item_id, shop_id, *map(values.get, FEATURE_NAMES)


INPUT_TABLES = {
    "shops": [(0, "North Mall"), (1, "North Gate"), (2, " Outlet")],
    "products": [
        (1, "Go", 1, GAMES_CATEGORY),
        (2, "Go", 1, GAMES_CATEGORY),
        (3, "ant", None, None),
        (4, "Zip", 2, "DIY"),
    ],
    "forecasts": [
        (1, 1, 0, JUL, 2, 3, None, None),
        (2, 1, 0, SEP, 4, 7, None, None),
        (3, 1, 0, SEP, 6, 11, None, None),
        (4, 2, 1, OCT, 0, 3, None, None),
        (5, 1, 0, MID_OCT, 5, 8, None, None),
        (6, 3, 2, OCT, 6, 2, None, None),
        (7, 1, 0, NOV, 9, None, None, None),
        (8, 99, 1, NOV, 1, None, None, None),
    ],
    "feedback": [
        (1, 1, 0, "Ana", "early", JUNE_30),
        (2, 1, 0, "Ana", " low ", OCT_14),
        (3, 1, 0, "Bo", "undated", None),
        (4, 1, 0, "Bo", "twice", OCT_15),
        (5, 1, 0, "Bo", "twice", OCT_15),
        (6, 98, 0, "Bo", "stray", OCT_15),
    ],
    "issues": [
        (1, 1, 0, "low", "pendiente", datetime(2025, 7, 1, 12)),
        (2, 3, 2, None, None, None),
        (3, 4, 0, "new", "resuelto", OCT_14),
    ],
    "features": [
        make_feature_row(10, NOV, 1, 0, 9.0, 1.0),
        make_feature_row(30, NOV, 1, 0, nan, 2.0),
        make_feature_row(20, NOV, None, 0, inf, 3.0),
        make_feature_row(40, NOV, 2, 7, 1.0, 4.0),
        make_feature_row(50, DEC, 4, 0, None, 3.0),
    ],
    # Version 1.0 scores 3 if the first lag is above 5 and -1 otherwise; version 2.0 always 2.
    "model_leaves": [
        (1, "v1.0", 0, [], -1.0),
        (2, "v1.0", 1, [("units_lag_1", 5.0, True, False)], 4.0),
        (3, "v2.0", 0, [], 2.0),
    ],
    "ground_truth": [
        *[
            (at, NOV, "till", units, 0)
            for at, units in [(9, 0.0), (1, 5.0), (2, nan), (7, -1.0)]
        ],
        *[(at, DEC, "till", 1.0, 0) for at in (11, 12)],
    ],
    "keyed_actuals": [
        (1, 0, NOV, 50.0, None),
        (1, 0, NOV, -2.0, OCT_14),
        (1, 0, NOV, -4.0, OCT_14),
        (1, 0, NOV, nan, OCT_15),
        (None, 0, NOV, 1.0, OCT_14),
    ],
    "item_rows": [
        (1, "a.csv", 5, "x" * 500, None, "y" * 201),
        (2, "b.csv", 5, "", None, None),
        (3, "b.csv", None, " ", None, None),
    ],
    "submissions": [
        *[make_post(1), make_post(3, item_id=97, comment_text=None)] * 2,
        make_post(2, author="é" * 201),
    ],
}

EXPECTED_RESULTS = {
    evaluation.shop_errors: [
        ("North", 0, 4, sqrt(44 / 4), 3, -3),
        ("North", 1, 1, 3, 3, -3),
        ("North", None, 5, sqrt(53 / 5), 3, -3),
        ("", 2, 1, 4, 4, 4),
        ("", None, 1, 4, 4, 4),
    ],
    evaluation.category_error_trend: [
        (GAMES_CATEGORY, JUL, 1, 1, None, 1),
        (GAMES_CATEGORY, SEP, 2, 4, None, 9 / 3),
        (GAMES_CATEGORY, OCT, 2, 3, 4, 14 / 4),
        (None, OCT, 1, 4, None, 4),
    ],
    evaluation.worst_products: [
        (1, GAMES_CATEGORY, 1, "Go", 4, 3),
        (2, GAMES_CATEGORY, 2, "Go", 1, 3),
        (3, None, 1, "ant", 1, 4),
    ],
    evaluation.calibrate_categories: [
        (GAMES_CATEGORY, 3, 2, 2, -1, 3, sqrt(5)),
        (None, 0, 1, 1, 0, 4, 4),
    ],
    reports.monthly_totals: [
        ("category", JUL, GAMES_CATEGORY, 1, 2, 1, 2, 3),
        ("category", SEP, GAMES_CATEGORY, 2, 10, 2, 10, 18),
        ("category", OCT, GAMES_CATEGORY, 1, 0, 1, 0, 3),
        ("category", OCT, None, 1, 6, 1, 6, 2),
        ("category", MID_OCT, GAMES_CATEGORY, 1, 5, 1, 5, 8),
        ("category", NOV, GAMES_CATEGORY, 1, 9, 0, None, None),
        ("month", JUL, None, 1, 2, 1, 2, 3),
        ("month", SEP, None, 2, 10, 2, 10, 18),
        ("month", OCT, None, 2, 6, 2, 6, 5),
        ("month", MID_OCT, None, 1, 5, 1, 5, 8),
        ("month", NOV, None, 1, 9, 0, None, None),
        ("total", None, None, 7, 32, 6, 23, 34),
    ],
    reports.forecast_coverage: [
        *[(day, GAMES_CATEGORY, 2, 1, 0.5, int(day == NOV)) for day in DATES],
        *[(day, None, 1, int(day == OCT), int(day == OCT), 0) for day in DATES],
        *[(day, "DIY", 1, 0, 0, 0) for day in DATES],
    ],
    reports.recent_months: [(NOV, 1), (MID_OCT, 2), (OCT, 3), (SEP, 4), (JUL, 5)],
    explorer.explorer_kpis_all_filters: [
        (None, None, 7, 2, 19 / 6, 5),
        (None, GAMES_CATEGORY, 6, 1, 3, 5),
        (0, None, 5, 1, 3, 4),
        (0, GAMES_CATEGORY, 5, 1, 3, 4),
        (1, None, 1, 1, 3, 1),
        (1, GAMES_CATEGORY, 1, 1, 3, 1),
        (2, None, 1, 1, 4, 1),
    ],
    explorer.forecast_series: [
        *[(1, JUL, "actual", 3), (2, JUL, "predicted", 2)],
        *[(3, SEP, "actual", 7), (4, SEP, "actual", 11)],
        *[(5, SEP, "predicted", 4), (6, SEP, "predicted", 6)],
        *[(7, MID_OCT, "actual", 8), (8, MID_OCT, "predicted", 5)],
        *[(9, NOV, "actual", None), (10, NOV, "predicted", 9)],
    ],
    catalog.list_items: [(1, "Go", 1), (2, "Go", 2), (4, "Zip", 3), (3, "ant", 4)],
    feedback.feedback_with_forecast: [
        (1, 1, 0, "Ana", JUNE_30, *NULL_VALUE * 5),
        (2, 1, 0, "Ana", OCT_14, 3, SEP, 6, 11, 5),
        (3, 1, 0, "Bo", None, *NULL_VALUE * 5),
        (4, 1, 0, "Bo", OCT_15, 5, MID_OCT, 5, 8, 3),
        (5, 1, 0, "Bo", OCT_15, 5, MID_OCT, 5, 8, 3),
        (6, 98, 0, "Bo", OCT_15, *NULL_VALUE * 5),
    ],
    feedback.recent_feedback: [
        (1, "Go", "North Mall", "Bo", "undated", None),
        (2, "Go", "North Mall", "Bo", "twice", OCT_15),
        (3, "Go", "North Mall", "Bo", "twice", OCT_15),
        (4, "Go", "North Mall", "Ana", " low ", OCT_14),
        (5, "Go", "North Mall", "Ana", "early", JUNE_30),
    ],
    feedback.issue_error_summary: [
        (1, 1, 0, "pendiente", 5, 4, 3, 1, 11 / 3),
        (2, 3, 2, None, 1, 1, 4, None, None),
        (3, 4, 0, "resuelto", 0, 0, None, None, None),
    ],
    feedback.unflagged_high_errors: [(1, 2, 1, "Go", 1, 3)],
    publishing.republish_diff: [
        (NOV, 1, 0, 1, 2, 9, 3, "replaced"),
        (NOV, 2, 7, 0, 1, None, 0, "added"),
        (NOV, 99, 1, 1, 0, 1, None, "removed"),
        (DEC, 4, 0, 0, 1, None, 0, "added"),
    ],
    scoring.compare_model_versions: [
        (NOV, "v1.0", 4, 2, 3, sqrt(5 / 3), 1),
        (NOV, "v2.0", 4, 0, 3, sqrt(22 / 3), 8 / 3),
    ],
    scoring.attach_actuals_by_key: [
        (10, NOV, 1, 0, 3, -2, 5),
        (20, NOV, None, 0, 3, None, None),
        (30, NOV, 1, 0, 0, -2, 2),
        (40, NOV, 2, 7, 0, None, None),
        (50, DEC, 4, 0, 0, None, None),
    ],
    scoring.attach_actuals_by_position: [
        (10, NOV, 1, 1, 0, 5),
        (20, NOV, 2, None, 0, None),
        (30, NOV, 3, 1, 0, -1),
        (40, NOV, 4, 2, 7, 0),
    ],
    quality.feature_profile: [
        (NOV, "units_lag_1", 4, 1, 1, 1, 9, 5),
        (NOV, "list_price", 4, 0, 0, 1, 4, 2.5),
        (DEC, "list_price", 1, 0, 0, 3, 3, 3),
        *[(NOV, name, 4, 4, 0, *NULL_VALUE * 3) for name in UNUSED_FEATURES],
        *[
            (DEC, name, 1, 1, 0, *NULL_VALUE * 3)
            for name in ["units_lag_1", *UNUSED_FEATURES]
        ],
    ],
    quality.feature_drift: [
        (DEC, "units_lag_1", NOV, 2, 0, None, 0.25, 1),
        (DEC, "list_price", NOV, 4, 1, 0.5, 0, 0),
        *[(DEC, name, NOV, 0, 0, None, 1, 1) for name in UNUSED_FEATURES],
    ],
    quality.column_violations: [
        ("features", 20, "item_id", "missing", None),
        ("item_rows", 1, "item_category_name", "too_long", 201),
        ("item_rows", 2, "item_name", "missing", None),
        ("item_rows", 3, "item_id", "missing", None),
        ("submissions", 2, "author", "too_long", 201),
        ("submissions", 3, "comment_text", "missing", None),
    ],
    quality.orphan_keys: [
        ("features", "shop_id", 7, 1),
        ("feedback", "item_id", 98, 1),
        ("forecasts", "item_id", 99, 1),
        ("submissions", "item_id", 97, 2),
    ],
    quality.duplicate_keys: [
        ("features", 1, 0, NOV, 2),
        ("forecasts", 1, 0, SEP, 2),
        ("item_rows", 5, None, None, 2),
        ("submissions", 2, 0, None, 2),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("tiny"), INPUT_TABLES)


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_gives_the_result_worked_out_by_hand(spark, tiny_dir, query):
    def rounded(rows) -> Counter:
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows
        )

    assert rounded(query(spark, tiny_dir).collect()) == rounded(EXPECTED_RESULTS[query])
