"""Compare forecasts with a naive previous-month baseline and a linear calibration."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    try_divide,
    when,
)

from shelfcast.frames import union_all
from shelfcast.functions import metrics
from shelfcast.functions.cells import is_finite, parse_month
from shelfcast.functions.derived import clip_negative, month_index, absolute_error
from shelfcast.operators.catalog import join_products
from shelfcast.operators.evaluation import filter_evaluated
from shelfcast.schemas import MONTH, PAIR


def compare_with_naive_baseline(forecasts: DataFrame, products: DataFrame) -> DataFrame:
    """Compare model errors with those of a naive previous-month forecast, per category.

    The naive forecast is the mean actual for the same item and shop in the previous calendar month.
    Rows without one are excluded from both sides. ``rmse_ratio`` below 1 favours the model.
    """
    evaluated_df = filter_evaluated(forecasts).withColumn(
        "period", month_index(col(MONTH))
    )
    naive_df = (
        evaluated_df.groupBy(*PAIR, "period")
        .agg(avg("actual").alias("naive"))
        .withColumn("period", col("period") + 1)
    )
    naive_error = absolute_error("naive")
    item_errors = (
        evaluated_df.join(naive_df, [*PAIR, "period"])
        .groupBy("item_id")
        .agg(
            *metrics.error_sums(),
            F.sum(naive_error).alias("naive_absolute_sum"),
            F.sum(naive_error * naive_error).alias("naive_squared_sum"),
        )
    )
    return (
        join_products(item_errors, products)
        .groupBy("category")
        .agg(
            F.sum("n_forecasts").alias("n_compared"),
            metrics.rmse().alias("model_rmse"),
            sqrt(metrics.mean_per_forecast("naive_squared_sum")).alias("naive_rmse"),
            metrics.mae().alias("model_mae"),
            metrics.mean_per_forecast("naive_absolute_sum").alias("naive_mae"),
        )
        .withColumn("rmse_ratio", try_divide("model_rmse", "naive_rmse"))
    )


def calibrate_categories(
    forecasts: DataFrame, products: DataFrame, test_from: date | str
) -> DataFrame:
    """Fit ``actual = intercept + slope * predicted`` per category, and test it on later dates.

    Dates before ``test_from`` form the training set; with fewer than two distinct predictions, the
    fit defaults to the identity. The remaining dates give the RMSE before and after calibration.
    """
    predicted = col("predicted")
    actual = col("actual")
    finite_df = forecasts.filter(is_finite(predicted) & is_finite(actual))
    is_training = col(MONTH) < parse_month(test_from)
    can_fit = F.min(predicted) < F.max(predicted)
    coefs = (
        join_products(finite_df.filter(is_training), products)
        .groupBy("category")
        .agg(
            count("*").alias("n_train"),
            when(can_fit, regr_slope(actual, predicted)).alias("slope"),
            when(can_fit, regr_intercept(actual, predicted)).alias("intercept"),
        )
    )
    # Join the coefficients to the items, since joining to forecasts on category could be skewed.
    item_coefs = products.join(
        coefs, col("category_name").eqNullSafe(col("category")), "left"
    )
    slope = coalesce("slope", lit(1.0))
    intercept = coalesce("intercept", lit(0.0))
    calibrated = clip_negative(intercept + slope * predicted)
    test_metrics = (
        finite_df.filter(~is_training)
        .join(item_coefs, "item_id")
        .groupBy(col("category_name").alias("category"))
        .agg(
            count("*").alias("n_test"),
            metrics.root_mean_square(predicted - actual).alias("rmse_before"),
            metrics.root_mean_square(calibrated - actual).alias("rmse_after"),
        )
    )
    output_cols = [
        "n_train",
        "n_test",
        "slope",
        "intercept",
        "rmse_before",
        "rmse_after",
    ]
    return (
        union_all([coefs, test_metrics])
        .groupBy("category")
        .agg(*(F.max(name).alias(name) for name in output_cols))
        .fillna({"n_train": 0, "n_test": 0, "slope": 1.0, "intercept": 0.0})
    )
