"""Check approximate and randomized queries against brute-force results, within tolerance."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from shelfcast import Snapshot
from shelfcast.operators import scatter
from shelfcast.queries import evaluation, explorer, scoring
from shelfcast.queries.sql_parts import BATCHES, PAIRED_FEATURES
from tests.builders import collect_rows
from tests.comparing import run_sql


def test_approx_product_counts_are_within_tolerance_and_other_kpis_are_exact(
    spark, snapshot_dir
):
    sql = f"SELECT * FROM ({explorer.EXPLORER_KPIS_ALL_FILTERS_SQL}) WHERE category IS NULL"
    exact = {row["shop_id"]: row for row in run_sql(sql, snapshot_dir).to_pylist()}
    estimates = explorer.approx_explorer_kpis(spark, snapshot_dir).collect()

    assert Counter(row.shop_id for row in estimates) == Counter(exact.keys())
    for row in estimates:
        expected = exact[row.shop_id]
        assert row.n_rows == expected["n_rows"]
        assert row.mean_rmse == pytest.approx(expected["mean_rmse"], nan_ok=True)
        assert row.approx_products == pytest.approx(
            expected["n_products"], rel=0.05, abs=2
        )


def test_approx_quantiles_are_observed_errors_within_rank_tolerance(
    spark, snapshot_dir
):
    def nan_last_key(error: float) -> tuple:
        return (1, 0) if math.isnan(error) else (0, error)

    sql = f"SELECT category, list(rmse) AS errors FROM {evaluation.EVALUATED_FORECASTS} GROUP BY category"
    errors_by_category = {
        row["category"]: row["errors"] for row in run_sql(sql, snapshot_dir).to_pylist()
    }
    estimates = evaluation.approx_error_quantiles(spark, snapshot_dir).collect()

    assert Counter(row.category for row in estimates) == Counter(
        errors_by_category.keys()
    )
    for row in estimates:
        errors = sorted(map(nan_last_key, errors_by_category[row.category]))
        assert (row.n_forecasts, nan_last_key(row.max_error)) == (
            len(errors),
            errors[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(errors, nan_last_key(estimate)) + 1
            max_rank = bisect_right(errors, nan_last_key(estimate))
            tolerance = 0.005 * len(errors) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(errors) <= max_rank + tolerance
            )


def test_random_sample_is_representative_subset_of_eligible_rows(spark, snapshot_dir):
    columns = [
        "forecast_id",
        "shop_id",
        "forecast_month",
        "predicted",
        "actual",
        "category",
    ]
    sql = f"SELECT {', '.join(columns)} FROM {evaluation.EVALUATED_FORECASTS}"
    eligible = {
        row["forecast_id"]: row for row in run_sql(sql, snapshot_dir).to_pylist()
    }
    sample = sorted(evaluation.random_scatter_sample(spark, snapshot_dir).collect())

    assert [row.row_no for row in sample] == list(
        range(1, min(2000, len(eligible)) + 1)
    )
    assert [row.forecast_id for row in sample] == sorted(
        {row.forecast_id for row in sample}
    )
    for row in sample:
        assert repr(row[1:]) == repr(tuple(eligible[row.forecast_id].values()))
    for column in ("category", "shop_id", "forecast_month"):
        sample_counts = Counter(row[column] for row in sample)
        for value, count in Counter(row[column] for row in eligible.values()).items():
            assert sample_counts[value] / len(sample) == pytest.approx(
                count / len(eligible), abs=0.05
            )


def test_random_sample_depends_only_on_seed(spark, sample_dir, monkeypatch):
    tables = Snapshot(spark, sample_dir)

    def draw_sample(forecasts, seed):
        return sorted(
            collect_rows(
                scatter.sample_points_by_hash(forecasts, tables.products, 50, seed)
            )
        )

    baseline = draw_sample(tables.forecasts, seed=1)
    assert baseline == draw_sample(tables.forecasts.repartition(5), seed=1)
    assert baseline != draw_sample(tables.forecasts, seed=2)
    monkeypatch.setattr(scatter, "DRAW_MARGIN", 0)
    assert baseline == draw_sample(tables.forecasts, seed=1)


def paired_features(snapshot_dir: str):
    sql = f"""
        SELECT * FROM {PAIRED_FEATURES} JOIN {BATCHES} USING (forecast_month)
        WHERE truth_rows = rows_read ORDER BY row_pos
    """
    return run_sql(sql, snapshot_dir)


def test_trained_model_scores_every_held_out_row(spark, snapshot_dir):
    labeled_rows = paired_features(snapshot_dir).to_pylist()
    latest_month = max((row["forecast_month"] for row in labeled_rows), default=None)
    result = sorted(scoring.train_forecast_model(spark, snapshot_dir).collect())

    assert [row[:4] for row in result] == [
        (row["row_pos"], row["item_id"], row["shop_id"], row["actual"])
        for row in labeled_rows
        if row["forecast_month"] == latest_month
    ]
    assert all(0 <= row.predicted < math.inf for row in result)


def test_trained_model_beats_least_squares_on_three_lags(spark, sample_dir):
    labeled_pdf = paired_features(sample_dir).to_pandas()
    labeled_pdf = labeled_pdf[np.isfinite(labeled_pdf.actual)]
    is_held_out = (
        labeled_pdf.forecast_month == labeled_pdf.forecast_month.max()
    ).to_numpy()
    lags = (
        labeled_pdf[["units_lag_1", "units_lag_2", "units_lag_3"]]
        .assign(intercept=1.0)
        .to_numpy()
    )
    lags = np.where(np.isfinite(lags), lags, 0)
    actuals = labeled_pdf.actual.to_numpy()
    weights, *_ = np.linalg.lstsq(lags[~is_held_out], actuals[~is_held_out])
    baseline_rmse = np.sqrt(
        np.mean((lags[is_held_out] @ weights - actuals[is_held_out]) ** 2)
    )

    result = scoring.train_forecast_model(spark, sample_dir).toArrow().to_pandas()
    assert np.sqrt(((result.predicted - result.actual) ** 2).mean()) < baseline_rmse
