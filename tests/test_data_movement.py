"""Tests for the shuffle volume of jobs over the full forecast history. All data is synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, date_add, expr, spark_partition_id, when

from shelfcast import Store
from shelfcast.frames import create_local_dataframe
from shelfcast.operators import history, issues, joins
from shelfcast.plans import late_actuals
from shelfcast.schemas import FORECASTS, KEYED_ACTUALS, MONTH
from shelfcast.scratch import materialize
from shelfcast.sources.store import PENDING_FORECASTS
from tests.builders import (
    FEB,
    JAN,
    NOON,
    collect_rows,
    collect_sorted_rows,
    spark_settings,
)

N_SERIES, N_MONTHS = 200, 24
N_FORECASTS = N_SERIES * N_MONTHS
NO_BROADCAST_OR_AQE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def count_shuffled_rows(df) -> int:
    """Execute ``df`` and return the total number of shuffle records written.

    Automatic broadcast joins and AQE are disabled to simulate large input tables.
    """

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        node_records *= node.nodeName() != "ReusedExchange"
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    with spark_settings(df.sparkSession, NO_BROADCAST_OR_AQE_SETTINGS):
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def forecasts(spark):
    """Two years of forecasts for one shop, each overpredicting by one unit."""
    df = spark.range(N_FORECASTS).selectExpr(
        "id AS forecast_id",
        f"id % {N_SERIES} AS item_id",
        "0L AS shop_id",
        f"add_months(DATE '{JAN}', int(id DIV {N_SERIES})) AS forecast_month",
        "3D AS predicted",
        "2D AS actual",
        "1D AS rmse",
    )
    return materialize(df)


@pytest.mark.parametrize(
    "n_words, key_type", [(1 << 20, "bigint"), (1, "bigint"), (8, "int")]
)
def test_prefilter_loses_no_rows_when_saturated_or_key_types_differ(
    spark, monkeypatch, n_words, key_type
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", n_words)
    df = spark.range(500).selectExpr("nullif(id, 499) AS key")
    join_keys = spark.range(0, 490, 7).select(col("id").cast(key_type).alias("key"))
    candidates, unmatched = (
        joins.sieve(df, join_keys, ["key"], how) for how in ("left_semi", "left_anti")
    )
    assert set(collect_rows(join_keys)) <= set(collect_rows(candidates))
    assert collect_sorted_rows(candidates.union(unmatched)) == collect_sorted_rows(df)


def test_merge_shuffles_only_forecasts_with_late_actuals(
    spark, empty_store, forecasts, monkeypatch
):
    shuffle_counts = []

    def record_shuffle_count(df):
        shuffle_counts.append(count_shuffled_rows(df))
        return df

    class ShuffleCountingStore(Store):
        def write(self, table, df, overwrite):
            super().write(
                table,
                record_shuffle_count(df) if table is PENDING_FORECASTS else df,
                overwrite,
            )

    monkeypatch.setattr(
        late_actuals, "materialize", lambda df: materialize(record_shuffle_count(df))
    )
    empty_store.append(FORECASTS, forecasts)
    sales = [(1, 0, date(2024, month, 1), 7.0, NOON) for month in range(1, 13)]
    actuals = create_local_dataframe(spark, sales, KEYED_ACTUALS.schema)
    late_actuals.merge_late_actuals(
        ShuffleCountingStore(spark, empty_store.location), actuals
    )
    stored_counts = empty_store.forecasts.groupBy("actual", "rmse").count()
    assert collect_sorted_rows(stored_counts) == [
        (2.0, 1.0, N_FORECASTS - 12),
        (7.0, 4.0, 12),
    ]
    assert 0 < sum(shuffle_counts) <= 10 * len(sales)


def test_bias_streak_partitions_have_bounded_size(forecasts, monkeypatch):
    monkeypatch.setattr(history, "ROWS_PER_TASK", 240)
    streaks = history.find_bias_streaks(forecasts)
    assert (
        collect_rows(streaks, "n_months", "net_error")
        == [(N_MONTHS, N_MONTHS)] * N_SERIES
    )
    partition_sizes = (
        streaks.withColumn("task", spark_partition_id()).groupBy("task").sum("n_months")
    )
    assert max(n_rows for _, n_rows in partition_sizes.collect()) <= 2 * 240


def test_error_estimates_for_one_date_do_not_shuffle_full_history(forecasts, chain):
    target_date = date(2025, 10, 15)
    is_mid_month = col("item_id") % 3 != 0
    df = forecasts.withColumns(
        {
            MONTH: when(is_mid_month, date_add(MONTH, 14)).otherwise(col(MONTH)),
            "actual": expr(
                "IF(item_id = 2 OR forecast_id % 7 = 0, NULL, forecast_id % 11 + 0D)"
            ),
        }
    )
    target_estimates = history.estimate_errors(df, chain.products, month=target_date)
    all_estimates = history.estimate_errors(df, chain.products)
    assert collect_sorted_rows(target_estimates) == collect_sorted_rows(
        all_estimates.filter(col(MONTH) == target_date)
    )
    assert set(collect_rows(target_estimates, "basis")) == {("series",), ("category",)}
    assert count_shuffled_rows(target_estimates) < N_FORECASTS / 2


def test_shuffles_only_forecasts_for_pairs_with_comments(forecasts, chain):
    comments = issues.comments_with_forecast(chain.feedback, forecasts)
    assert collect_rows(comments, "feedback_id", "forecast_id", MONTH) == [
        (1, N_SERIES + 1, FEB)
    ]
    assert count_shuffled_rows(comments) <= 3 * N_MONTHS


def test_shuffles_only_forecasts_for_pairs_with_issues(forecasts, chain):
    assert (
        count_shuffled_rows(
            issues.errors_before_and_after_issues(chain.issues, forecasts)
        )
        <= 6 * N_MONTHS
    )


def test_prefilter_false_positives_do_not_change_results(forecasts, chain, monkeypatch):
    def collect_results():
        return [
            collect_sorted_rows(
                issues.comments_with_forecast(chain.feedback, forecasts)
            ),
            collect_sorted_rows(
                issues.errors_before_and_after_issues(chain.issues, forecasts)
            ),
            collect_sorted_rows(
                issues.issue_category_shares(
                    chain.issues, chain.products, chain.shops, forecasts
                )
            ),
        ]

    prefiltered_results = collect_results()
    monkeypatch.setattr(issues, "sieve", lambda df, *_: df)
    assert collect_results() == prefiltered_results
