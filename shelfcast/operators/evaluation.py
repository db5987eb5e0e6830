"""Evaluate stored forecasts against the actual sales available so far.

Most reports pre-aggregate errors per item or shop before joining a catalog, to avoid join skew.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    isnan,
    lit,
    nanvl,
    percentile_approx,
    trunc,
    try_divide,
    when,
)

from shelfcast.functions import metrics
from shelfcast.functions.derived import month_index, absolute_error
from shelfcast.operators.actuals import get_latest_reports
from shelfcast.operators.catalog import join_products, join_shops
from shelfcast.operators.joins import join_summary
from shelfcast.operators.ordering import (
    top_k_rows_per_group,
    add_row_numbers_single_partition,
)
from shelfcast.schemas import MONTH, PAIR_MONTH

WORST_PRODUCTS_LIMIT = 10
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Approximate quantiles have a relative rank error of about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def filter_evaluated(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts with a non-null actual."""
    return forecasts.filter(col("actual").isNotNull())


def category_errors(forecasts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the mean error per category, including the null category.

    ``model_rmse`` is the mean of the stored per-row ``rmse``, which is an absolute error. It
    therefore equals ``model_mae``; use ``monthly_errors`` for the true RMSE.
    """
    rmse_aggs = F.sum("rmse").alias("stored"), count("rmse").alias("n_stored")
    item_errors = (
        filter_evaluated(forecasts)
        .groupBy("item_id")
        .agg(*metrics.error_sums(), *rmse_aggs)
    )
    return (
        join_products(item_errors, products)
        .groupBy("category")
        .agg(
            F.sum("n_forecasts").alias("n_forecasts"),
            try_divide(F.sum("stored"), F.sum("n_stored")).alias("model_rmse"),
            metrics.mae().alias("model_mae"),
        )
    )


def rank_categories(errors: DataFrame, worst_first: bool = True) -> DataFrame:
    """Rank the output of ``category_errors`` by error, descending if ``worst_first``."""
    error = metrics.round_for_ranking("model_rmse")
    error_order = error.desc_nulls_first() if worst_first else error.asc_nulls_last()
    return add_row_numbers_single_partition(
        errors, [error_order, asc_nulls_last("category")]
    )


def macro_average_errors(errors: DataFrame) -> DataFrame:
    """Average the output of ``category_errors``, weighting each category equally."""
    return errors.agg(
        avg("model_rmse").alias("mean_rmse"),
        avg("model_mae").alias("mean_mae"),
        count("*").alias("n_categories"),
    )


def monthly_errors(forecasts: DataFrame) -> DataFrame:
    """True root mean squared error, mean absolute error and bias per date and model version."""
    error = col("predicted") - col("actual")
    return forecasts.groupBy(MONTH, "model_version").agg(
        count("*").alias("n_forecasts"),
        count("actual").alias("n_evaluated"),
        metrics.root_mean_square(error).alias("global_rmse"),
        avg(F.abs(error)).alias("mae"),
        avg(error).alias("bias"),
    )


def shop_errors(forecasts: DataFrame, shops: DataFrame) -> DataFrame:
    """Compute RMSE, MAE and bias per shop, plus city rollups with a null ``shop_id``."""
    shop_sums = (
        filter_evaluated(forecasts).groupBy("shop_id").agg(*metrics.error_sums())
    )
    return (
        join_shops(shop_sums, shops)
        .groupingSets([["city", "shop_id"], ["city"]], "city", "shop_id")
        .agg(
            F.sum("n_forecasts").alias("n_forecasts"),
            metrics.rmse().alias("global_rmse"),
            metrics.mae().alias("mae"),
            metrics.bias().alias("bias"),
        )
    )


def category_error_trend(forecasts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly, previous-month and trailing three-month MAE per category.

    The windows use range frames over calendar months, so a month without forecasts stays a gap
    instead of being replaced by an older month.
    """
    item_errors = (
        filter_evaluated(forecasts)
        .groupBy("item_id", trunc(MONTH, "month").alias("month_start"))
        .agg(*metrics.error_sums())
    )
    monthly_sums = (
        join_products(item_errors, products)
        .groupBy("category", "month_start")
        .agg(
            F.sum("n_forecasts").alias("n_forecasts"),
            F.sum("absolute_sum").alias("absolute_sum"),
        )
    )
    month_window = Window.partitionBy("category").orderBy(
        month_index(col("month_start"))
    )

    def mae_between(start: int, end: int) -> Column:
        frame = month_window.rangeBetween(start, end)
        return F.sum("absolute_sum").over(frame) / F.sum("n_forecasts").over(frame)

    return monthly_sums.select(
        "category",
        "month_start",
        "n_forecasts",
        (col("absolute_sum") / col("n_forecasts")).alias("mae"),
        mae_between(-1, -1).alias("previous_mae"),
        mae_between(-2, 0).alias("trailing_mae"),
    )


def sum_errors_against_reports(
    forecasts: DataFrame, reports: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum errors per date, category and shop, using sales reports instead of stored actuals."""
    matched_df = join_summary(
        forecasts, get_latest_reports(reports), PAIR_MONTH, "inner"
    )
    enriched_df = join_products(matched_df.withColumn("actual", col("units")), products)
    return enriched_df.groupBy(MONTH, "category", "shop_id").agg(*metrics.error_sums())


def errors_by_shop_and_overall(error_sums: DataFrame) -> DataFrame:
    """Compute metrics from ``sum_errors_against_reports`` per shop and overall (null shop)."""
    keys = [MONTH, "category"]
    return error_sums.groupingSets([[*keys, "shop_id"], keys], *keys, "shop_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_evaluated", "absolute_sum", "squared_sum")
        ),
        metrics.mae().alias("mae"),
        metrics.rmse().alias("global_rmse"),
    )


def mean_errors(forecasts: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_forecasts`` and ``mae`` over the evaluated forecasts, grouped by ``keys``."""
    aggs = [count("*").alias("n_forecasts"), avg(absolute_error()).alias("mae")]
    return filter_evaluated(forecasts).groupBy(*keys).agg(*aggs)


def worst_items_per_group(errors: DataFrame, group_col: str, limit: int) -> DataFrame:
    """Rank ``mean_errors`` rows by descending MAE and keep the top ``limit`` per group."""
    order = [metrics.round_for_ranking("mae").desc(), "item_id"]
    return top_k_rows_per_group(errors, group_col, order, limit)


def worst_products(
    forecasts: DataFrame, products: DataFrame, limit: int = WORST_PRODUCTS_LIMIT
) -> DataFrame:
    """Return the items with the highest MAE in each category, across all shops and dates."""
    item_errors = join_products(mean_errors(forecasts, "item_id"), products)
    worst_items = worst_items_per_group(item_errors, "category", limit)
    return worst_items.select(
        "item_id", "category", "row_no", "product", "n_forecasts", "mae"
    )


def error_quantiles(forecasts: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and exact maximum of absolute error per category.

    The sketch cannot order NaN, so NaN is replaced with infinity and restored using exact counts.
    """
    error = absolute_error()
    sketch = percentile_approx(
        nanvl(error, lit(math.inf)), list(QUANTILES.values()), QUANTILE_ACCURACY
    )

    def quantile(index: int, probability: float) -> Column:
        in_nan_range = probability * count("*") > count_if(~isnan(error))
        is_nan = in_nan_range | (count_if(error == math.inf) == 0)
        return when((sketch[index] == math.inf) & is_nan, math.nan).otherwise(
            sketch[index]
        )

    return (
        join_products(filter_evaluated(forecasts), products)
        .groupBy("category")
        .agg(
            count("*").alias("n_forecasts"),
            *(
                quantile(index, QUANTILES[name]).alias(name)
                for index, name in enumerate(QUANTILES)
            ),
            F.max(error).alias("max_error"),
        )
    )
