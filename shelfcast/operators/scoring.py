"""Predict units from feature rows. Scoring is row by row and needs no shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    inline,
    lit,
    month,
    struct,
    when,
)

from shelfcast.errors import InputError
from shelfcast.functions.cells import nan_to_null
from shelfcast.functions.derived import clip_negative
from shelfcast.models.base import RAW_SCORE, Model
from shelfcast.operators.keys import flag_invalid_foreign_keys
from shelfcast.schemas import MONTH, PAIR

# Row identifier columns, which are excluded from the model inputs.
NON_FEATURE_COLUMNS = ("row_pos", "row_no", MONTH, *PAIR)

PUBLISHED = "published"

SALES_LAGS = ("units_lag_1", "units_lag_2", "units_lag_3")
SEASON_COLUMN = "month_of_year"


def feature_columns(features: DataFrame) -> list[str]:
    """Return the feature columns in table order. Raise if either required id column is missing."""
    if missing_cols := [name for name in PAIR if name not in features.columns]:
        raise InputError(f"Features lack the id columns {missing_cols}")
    return [name for name in features.columns if name not in NON_FEATURE_COLUMNS]


def add_predictions(
    df: DataFrame, model: Model, feature_cols: Sequence[str]
) -> DataFrame:
    """Add ``raw_score`` and ``predicted``: the score floored at 0, or null if there is none."""
    predicted = clip_negative(nan_to_null(col(RAW_SCORE)))
    return model.add_scores(df, feature_cols).withColumn("predicted", predicted)


def score(features: DataFrame, model: Model) -> DataFrame:
    """Score each row, replacing the feature columns with ``raw_score`` and ``predicted``."""
    scored = add_predictions(features, model, feature_columns(features))
    id_cols = [name for name in features.columns if name in NON_FEATURE_COLUMNS]
    return scored.select(*id_cols, RAW_SCORE, "predicted")


def with_outcome(scored: DataFrame, products: DataFrame, shops: DataFrame) -> DataFrame:
    """Add each scored row's ``outcome``: ``published``, or its first rejection reason."""
    outcome = (
        when(col("bad_item"), "bad_item")
        .when(col("bad_shop"), "bad_shop")
        .when(col("predicted").isNull(), "no_prediction")
        .otherwise(PUBLISHED)
    )
    return flag_invalid_foreign_keys(scored, products, shops).select(
        *scored.columns, outcome.alias("outcome")
    )


def forecast_recursively(features: DataFrame, model: Model, months: int) -> DataFrame:
    """Forecast ``months`` months with a one-month model by feeding predictions back as sales lags.

    After each step the lags shift by one month, the prediction becomes the first lag, and the
    month of year advances. Each feature row yields one row per ``horizon``, starting at 1.
    """
    if months < 1:
        raise ValueError("Forecast at least one month")
    feature_cols = feature_columns(features)
    df, horizon_structs = features, []
    for horizon in range(1, months + 1):
        prediction_col = f"_predicted_{horizon}"
        next_features = dict(zip(SALES_LAGS, map(col, ["predicted", *SALES_LAGS])))
        next_features[SEASON_COLUMN] = month(add_months(MONTH, horizon))
        df = (
            add_predictions(df, model, feature_cols)
            .withColumns({prediction_col: col("predicted"), **next_features})
            .drop(RAW_SCORE, "predicted")
        )
        horizon_structs.append(
            struct(
                lit(horizon).alias("horizon"),
                add_months(MONTH, horizon - 1).alias(MONTH),
                col(prediction_col).alias("predicted"),
            )
        )
    id_cols = [
        name
        for name in features.columns
        if name in NON_FEATURE_COLUMNS and name != MONTH
    ]
    return df.select(*id_cols, inline(array(*horizon_structs)))
