"""Tests for scoring with tree ensembles, pickled models and Spark ML pipelines."""

from __future__ import annotations

import math
import random

import pytest
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from shelfcast import Snapshot
from shelfcast.errors import InputError
from shelfcast.frames import create_local_dataframe
from shelfcast.models import pickled, trees
from shelfcast.models.loading import load_model
from shelfcast.models.spark_ml import SparkMlModel, fit_linear_pipeline
from shelfcast.operators.scoring import feature_columns, forecast_recursively, score
from shelfcast.schemas import FEATURES, MODEL_LEAVES
from tests.builders import (
    APR,
    FEB,
    JAN,
    MAR,
    SqlExpressionModel,
    collect_rows,
    collect_sorted_rows,
)
from tests.odd_tables import write_edge_case_snapshot


@pytest.fixture(scope="module")
def features(spark):
    rows = [(1, 0, 2.0, 4.0), (2, 0, 1.0, -3.0), (3, 0, 1.0, None)]
    return create_local_dataframe(
        spark, rows, "item_id bigint, shop_id bigint, `z.z` double, a double"
    )


def save_stub_model(predict, output_dir) -> str:
    """Pickle a stub model with the given ``predict`` function and return its path."""
    path = output_dir / "model.pkl"
    path.write_bytes(
        cloudpickle.dumps(type("Model", (), {"predict": staticmethod(predict)})())
    )
    return str(path)


def holds(condition, feature_values: dict) -> bool:
    if condition is None or None in list(condition):
        return False
    value = feature_values.get(condition.feature)
    if value is None or math.isnan(value):
        return condition.if_missing
    return (value > condition.threshold) == condition.is_above


@pytest.mark.parametrize(
    "most_compiled", [trees.MAX_COMPILED_LEAVES, 0], ids=["sql", "numpy"]
)
def test_tree_scores_equal_sum_of_matching_leaves(
    spark, tmp_path, monkeypatch, most_compiled
):
    monkeypatch.setattr(trees, "MAX_COMPILED_LEAVES", most_compiled)
    snapshot = Snapshot(spark, write_edge_case_snapshot(tmp_path, seed=5))
    features_df = snapshot.read(FEATURES)
    leaves = snapshot.read(MODEL_LEAVES).filter("model_version = 'v1.0'").collect()

    expected = {}
    for row in features_df.collect():
        feature_values = {name: row[name] for name in feature_columns(features_df)}
        matching_leaves = (
            leaf
            for leaf in leaves
            if all(holds(c, feature_values) for c in leaf.conditions)
        )
        expected[row.row_pos] = sum(leaf.leaf_value for leaf in matching_leaves)

    scored_df = score(features_df, load_model(spark, snapshot.path(MODEL_LEAVES)))
    assert dict(collect_rows(scored_df, "row_pos", "raw_score")) == expected


def test_largest_compiled_ensemble_matches_numpy_scores(spark, sample_dir, monkeypatch):
    features_df = Snapshot(spark, sample_dir).read(FEATURES)
    rng = random.Random(0)
    feature_cols = feature_columns(features_df)

    def build_tree(n_leaves: int, path=()) -> list[trees.Leaf]:
        if n_leaves == 1:
            return [trees.Leaf(path, rng.randrange(-8, 8) / 4)]
        split = trees.Split(
            rng.choice(feature_cols), rng.uniform(0, 8), rng.random() < 0.5
        )
        n_above = rng.choice([1, n_leaves // 2])
        return build_tree(n_above, (*path, (split, True))) + build_tree(
            n_leaves - n_above, (*path, (split, False))
        )

    depth = trees.MAX_COMPILED_DEPTH
    leaves = [
        leaf
        for _ in range(trees.MAX_COMPILED_LEAVES // depth)
        for leaf in build_tree(depth)
    ]
    model = trees.TreeModel("v1.0", tuple(leaves))
    compiled_scores = collect_sorted_rows(
        score(features_df, model), "row_pos", "raw_score"
    )
    monkeypatch.setattr(trees, "MAX_COMPILED_LEAVES", 0)
    assert (
        collect_sorted_rows(score(features_df, model), "row_pos", "raw_score")
        == compiled_scores
    )


def test_scores_very_deep_tree(spark, features):
    path = [("a", n / 100, True, False) for n in range(399)]
    leaves_df = create_local_dataframe(
        spark, [(1, "v1.0", 0, path, 2.5)], MODEL_LEAVES.schema
    )
    scored_df = score(features, trees.TreeModel.from_table(leaves_df))
    assert collect_sorted_rows(scored_df, "item_id", "predicted") == [
        (1, 2.5),
        (2, 0.0),
        (3, 0.0),
    ]


def test_load_model_rejects_missing_or_oversized_model(
    spark, sample_dir, tmp_path, monkeypatch
):
    leaves_path = Snapshot(spark, sample_dir).path(MODEL_LEAVES)
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path / "absent.pkl"))
    with pytest.raises(InputError, match="no model of version 'v9'"):
        load_model(spark, leaves_path, "v9")
    monkeypatch.setattr(trees, "MAX_LEAVES", 10)
    monkeypatch.setattr(pickled, "MAX_MODEL_BYTES", 10)
    for path in (leaves_path, save_stub_model(lambda inputs: inputs.a, tmp_path)):
        with pytest.raises(InputError):
            load_model(spark, path)


def test_pickled_model_receives_ordered_feature_columns_without_ids(
    spark, features, tmp_path
):
    def predict(inputs):
        if list(inputs.columns) != ["z.z", "a"]:
            raise ValueError(list(inputs.columns))
        return inputs["z.z"] * inputs["a"]

    scored_df = score(features, load_model(spark, save_stub_model(predict, tmp_path)))
    assert collect_sorted_rows(scored_df, "item_id", "predicted") == [
        (1, 8.0),
        (2, 0.0),
        (3, None),
    ]


@pytest.mark.parametrize(
    "predict", [lambda inputs: [], lambda inputs: inputs, lambda inputs: 1.0]
)
def test_pickled_model_must_return_one_value_per_row(
    spark, features, tmp_path, predict
):
    with pytest.raises(Exception, match="one value per row"):
        score(features, load_model(spark, save_stub_model(predict, tmp_path))).collect()


def test_saved_spark_pipeline_scores_without_access_to_id_columns(
    spark, features, tmp_path
):
    def build_pipeline(expression: str) -> PipelineModel:
        statement = f"SELECT *, {expression} AS prediction FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])

    build_pipeline("a + 1").save(str(tmp_path / "model"))
    scored_df = score(features, load_model(spark, str(tmp_path / "model")))
    assert collect_sorted_rows(scored_df, "item_id", "predicted") == [
        (1, 5.0),
        (2, 0.0),
        (3, None),
    ]
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        score(features, SparkMlModel("v1.0", build_pipeline("item_id")))


def test_training_fits_linear_trend_and_missing_value_effect(spark):
    rows = [(float(n), 2.0 * n + 1) for n in range(20)]
    rows += [
        (None, 7.0),
        (math.nan, 7.0),
        (math.inf, 7.0),
        (3.0, math.inf),
        (3.0, None),
    ]
    train_df = create_local_dataframe(spark, rows, "x double, units double")
    scored_df = fit_linear_pipeline(train_df, ["x"], "units").transform(train_df)
    predictions = [row.prediction for row in scored_df.collect()]
    assert predictions == pytest.approx(
        [units for _, units in rows[:23]] + [7, 7], abs=0.01
    )


def test_score_validates_id_columns_before_calling_model(features):
    with pytest.raises(InputError, match="shop_id"):
        score(features.drop("shop_id"), SqlExpressionModel("no_such_column"))


def test_recursive_forecast_uses_predictions_as_lag_features(spark):
    schema = (
        "item_id bigint, shop_id bigint, forecast_month date, month_of_year int, "
        "units_lag_1 double, units_lag_2 double, units_lag_3 double"
    )
    features_df = create_local_dataframe(
        spark, [(1, 0, JAN, 1, 30.0, None, 10.0)], schema
    )
    forecasts_df = forecast_recursively(
        features_df,
        SqlExpressionModel("coalesce(units_lag_3, -9) + month_of_year"),
        months=4,
    )
    assert collect_sorted_rows(
        forecasts_df, "horizon", "forecast_month", "predicted"
    ) == [
        (1, JAN, 11.0),
        (2, FEB, 0.0),
        (3, MAR, 33.0),
        (4, APR, 15.0),
    ]
