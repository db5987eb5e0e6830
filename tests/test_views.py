"""Test the dashboard views on the small retail chain against hand-computed rows and ordering."""

from __future__ import annotations

import math

import pytest

from shelfcast.operators import (
    baselines,
    catalog,
    evaluation,
    explorer,
    issues,
    reports,
    scatter,
)
from tests.builders import FEB, JAN, MAR, collect_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def star(chain):
    return chain.forecasts, chain.products, chain.shops


def column(df, name: str) -> list:
    return [row[name] for row in df.collect()]


def test_explore_filters_by_shop_id_zero_and_combines_filters(star):
    assert column(explorer.explore(*star, shop_id=0), "forecast_month") == [
        MAR,
        FEB,
        FEB,
        JAN,
    ]
    assert column(explorer.explore(*star, category="Food"), "product") == ["Tea"]
    assert explorer.explore(*star, shop_id=0, category="Food").isEmpty()


@pytest.mark.parametrize(
    ("limit", "figures"),
    [(None, (6, 3, 3.6, 3)), (2, (2, 1, 4.0, 2)), (1, (1, 1, None, 1))],
)
def test_page_kpis_use_only_page_rows_and_count_products_by_name(star, limit, figures):
    assert collect_rows(explorer.page_kpis(explorer.explore(*star, limit=limit))) == [
        figures
    ]


def test_pages_by_shop_includes_shops_without_rows_on_latest_date(star):
    pages = explorer.pages_by_shop(*star, limit=1)
    assert collect_sorted_rows(pages, "shop_id", "forecast_month", "product") == [
        (0, MAR, "Pen"),
        (2, FEB, "Tea"),
    ]


def test_monthly_report_sorts_null_category_last(star):
    assert column(reports.sort_report(reports.report_rows(*star, FEB)), "item_id") == [
        3,
        1,
        2,
        4,
    ]
    preview = reports.preview_report(reports.report_rows(*star, FEB, "Office"), limit=1)
    assert collect_rows(preview, "item_id", "total_rows") == [(1, 2)]


def test_catalog_sorts_nulls_last_and_resolves_duplicate_names_to_max_id(chain):
    assert column(catalog.list_categories(chain.products), "category") == [
        "Food",
        "Office",
        None,
    ]
    lookup = catalog.build_name_lookup(chain.products, "item_name", "item_id")
    assert collect_sorted_rows(lookup) == [("Odd", 4, 1), ("Pen", 2, 2), ("Tea", 3, 1)]


def test_categories_rank_in_both_directions_and_have_equal_weight_in_macro_average(
    chain,
):
    errors = evaluation.category_errors(chain.forecasts, chain.products)
    assert collect_rows(evaluation.rank_categories(errors)) == [
        ("Food", 1, 9.0, 9.0, 1),
        ("Office", 3, 3.0, 3.0, 2),
        (None, 1, 0.0, 0.0, 3),
    ]
    best_first = evaluation.rank_categories(errors, worst_first=False)
    assert column(best_first, "category") == [None, "Office", "Food"]
    assert collect_rows(evaluation.macro_average_errors(errors)) == [(4.0, 4.0, 3)]


def test_monthly_errors_computes_true_rmse(chain):
    assert collect_sorted_rows(
        evaluation.monthly_errors(chain.forecasts).drop("model_version")
    ) == [
        (JAN, 1, 1, 2.0, 2.0, 2.0),
        (FEB, 4, 4, math.sqrt(26.5), 4.0, 0.5),
        (MAR, 1, 0, None, None, None),
    ]


def test_scatter_diagonal_spans_only_sampled_points(chain):
    points = scatter.sample_points_by_key(chain.forecasts, chain.products, limit=2)
    assert collect_rows(points) == [
        (1, 10.0, 8.0, "Office", 16.0),
        (2, 12.0, 16.0, "Office", 16.0),
    ]


def test_naive_baseline_uses_previous_month_actual(chain):
    comparison = baselines.compare_with_naive_baseline(chain.forecasts, chain.products)
    assert collect_rows(comparison) == [("Office", 1, 4.0, 8.0, 4.0, 8.0, 0.5)]


def test_issues_are_counted_once_per_forecast(chain):
    tables = chain.issues, chain.products, chain.shops, chain.forecasts
    assert collect_rows(issues.issue_report(*tables), "issue_id", "rmse") == [
        (2, None),
        (1, 2.0),
        (1, 4.0),
        (1, None),
    ]
    assert issues.issue_report(*tables, status="pendiente").count() == 3
    assert collect_sorted_rows(issues.issue_category_shares(*tables)) == [
        ("pendiente", "Office", 3, 3, 1.0),
        ("resuelto", "Food", 1, 1, 1.0),
        (None, "Food", 1, 4, 0.25),
        (None, "Office", 3, 4, 0.75),
    ]
    assert column(issues.list_statuses(*tables[:3]), "status") == [
        "resuelto",
        "pendiente",
    ]
