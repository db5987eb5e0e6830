"""Tests for the physical plan properties that jobs need to scale to large, skewed data."""

from __future__ import annotations

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, spark_partition_id, when

from shelfcast import Snapshot
from shelfcast.models.trees import TreeModel
from shelfcast.operators import (
    actuals,
    baselines,
    evaluation,
    explorer,
    issues,
    joins,
    keys,
    reports,
)
from shelfcast.operators.scoring import forecast_recursively, score
from shelfcast.plans.exports import export_monthly_report
from shelfcast.queries import scoring
from shelfcast.schemas import FEATURES, KEYED_ACTUALS, MODEL_LEAVES, PAIR, PAIR_MONTH
from shelfcast.scratch import materialize
from tests.builders import FEB, JAN, MAR, with_scan_counter, spark_settings

JIT_LIMIT_BYTES = 8000

# Scale thresholds down to the sample so Spark plans as if dimension tables were too large to broadcast.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "512",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        with spark_settings(
            df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
        ):
            df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> Snapshot:
    return Snapshot(spark, sample_dir)


@pytest.fixture(scope="module")
def hot(sample):
    """Return the sample forecasts with a third reassigned to one flagged (item, shop, date) key."""
    hot_key_row = sample.forecasts.join(sample.issues, PAIR).dropna().first()
    use_hot_key = F.abs(F.hash("forecast_id")) % 3 == 0
    skewed_cols = {
        name: when(use_hot_key, lit(str(hot_key_row[name])).cast(sql_type)).otherwise(
            col(name)
        )
        for name, sql_type in sample.forecasts.select(*PAIR_MONTH, "created_at").dtypes
    }
    return materialize(sample.forecasts.withColumns(skewed_cols).repartition(8))


def forecasts_to_feedback(forecasts_df):
    return forecasts_df.selectExpr(
        "forecast_id AS feedback_id", *PAIR, "'' AS author", "created_at"
    )


SKEWED_JOINS = {
    "names": lambda tables, df: reports.forecast_history(
        df, tables.products, tables.shops
    ),
    "key check": lambda tables, df: keys.flag_invalid_foreign_keys(
        df, tables.products, tables.shops
    ),
    "actuals": lambda tables, df: actuals.attach_by_key(
        df.drop("actual"), tables.read(KEYED_ACTUALS)
    ),
    "late actuals": lambda tables, df: actuals.find_changed_actuals(
        df, tables.read(KEYED_ACTUALS)
    ),
    "naive forecast": lambda tables, df: baselines.compare_with_naive_baseline(
        df, tables.products
    ),
    "issue report": lambda tables, df: issues.issue_report(
        tables.issues, tables.products, tables.shops, df
    ),
    "as-of join": lambda tables, df: issues.comments_with_forecast(
        forecasts_to_feedback(df), df
    ),
}


@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_aqe_splits_skewed_join_key_across_tasks(spark, sample, hot, plan_of, name):
    with spark_settings(spark, LARGE_TABLE_CONF):
        result_df = SKEWED_JOINS[name](sample, hot)
        result_df.toArrow()
        assert re.search(r"Join\(skew=true\) \[item_id", plan_of(result_df))


def test_salted_join_reduces_skew_without_aqe_and_preserves_rows(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    facts_df = spark.range(6000).withColumn("key", greatest("id", lit(3000)))
    counts_df = facts_df.groupBy("key").count()
    dimension_df = counts_df.withColumn("subject", explode(lit(["a", "b"])))
    with spark_settings(
        spark, {**LARGE_TABLE_CONF, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = joins.salted_join(
            facts_df, dimension_df, ["key"], n_facts="count", fact_id="id"
        )
        rows = joined_df.select(
            "id", "subject", spark_partition_id().alias("task")
        ).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, name) for n in range(6000) for name in "ab"
    ]
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 10


def test_salted_join_does_not_treat_key_without_facts_as_skewed(spark, plan_of):
    dimension_df = spark.range(2).selectExpr("id AS key", "nullif(id, 0) AS n_facts")
    facts_df = spark.range(1, 2).selectExpr("id", "id AS key")
    joined_df = joins.salted_join(
        facts_df, dimension_df, ["key"], n_facts="n_facts", fact_id="id"
    )
    assert "LeftOuter" not in plan_of(joined_df)
    assert joined_df.collect() == [(1, 1, 1)]


def test_issue_report_and_export_each_scan_forecasts_once(chain, tmp_path):
    forecasts_df, get_scan_count = with_scan_counter(chain.forecasts)
    assert issues.issue_report(
        chain.issues, chain.products, chain.shops, forecasts_df
    ).collect()
    assert get_scan_count() == 1
    tables = SimpleNamespace(
        spark=chain.spark,
        forecasts=forecasts_df,
        products=chain.products,
        shops=chain.shops,
    )
    assert export_monthly_report(tables, FEB, str(tmp_path)).n_rows == 4
    assert get_scan_count() == 2


def test_errors_are_aggregated_per_item_before_join(spark, sample, plan_of):
    with spark_settings(spark, LARGE_TABLE_CONF):
        plan = plan_of(evaluation.category_errors(sample.forecasts, sample.products))
    assert (
        "partial_sum"
        in plan[plan.index("SortMergeJoin") : plan.index("forecasts.parquet")]
    )
    assert "ReadSchema: struct<item_id:bigint,predicted:double,actual:double>" in plan


def test_forecast_totals_use_parquet_aggregate_pushdown(store, plan_of):
    totals_df = store.forecast_totals()
    assert "PushedAggregation: [COUNT(*), MAX(forecast_id)]" in plan_of(totals_df)
    assert sorted(totals_df.collect()) == [(JAN, 1, 1), (FEB, 4, 5), (MAR, 1, 6)]
    assert "parquet" in store.spark.conf.get("spark.sql.sources.useV1SourceList")


def test_monthly_report_and_full_explorer_page_prune_to_one_partition(store, plan_of):
    tables = store.forecasts, store.products, store.shops
    assert re.search(
        r"PartitionFilters: .*= 2024-02-01", plan_of(reports.report_rows(*tables, FEB))
    )
    page_plan = plan_of(explorer.explore(*tables, shop_id=0, limit=1))
    assert re.search(r"PartitionFilters: .*= 2024-03-01", page_plan)
    assert "TakeOrderedAndProject" in page_plan
    assert "EqualTo(shop_id,0)" in page_plan


def test_positional_join_partitions_windows_by_block(spark, sample_dir, plan_of):
    plan = plan_of(scoring.attach_actuals_by_position(spark, sample_dir))
    assert "SinglePartition" not in plan
    windows = re.findall(r"row_number\(\) windowspecdefinition\((.*?) ASC", plan)
    assert len(windows) == 2
    assert all("_block" in window for window in windows)


@pytest.mark.parametrize("months", [None, 6])
def test_tree_scoring_runs_in_jvm_within_jit_method_size_limit(sample, plan_of, months):
    features_df = sample.read(FEATURES)
    model = TreeModel.from_table(sample.read(MODEL_LEAVES), "v2.0")
    scored_df = (
        forecast_recursively(features_df, model, months)
        if months
        else score(features_df, model)
    )
    assert not re.search("Exchange|Python", plan_of(scored_df))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(scored_df, "codegen"))
    assert max(map(int, method_sizes)) < JIT_LIMIT_BYTES
