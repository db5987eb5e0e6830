"""Historical metrics per item-shop series: sales lags, persistent bias and expected error.

Each series is first aggregated to at most one row per calendar month, so window sizes are bounded
by the number of months and are not affected by skewed items.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    first,
    greatest,
    isnotnull,
    last_day,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    trunc,
    try_divide,
    when,
)

from shelfcast.functions import metrics
from shelfcast.functions.cells import is_finite, nan_to_null, parse_month
from shelfcast.functions.derived import month_index
from shelfcast.operators.evaluation import filter_evaluated
from shelfcast.operators.joins import join_summary
from shelfcast.schemas import MONTH, PAIR, PAIR_MONTH
from shelfcast.scratch import materialize

LAGS = (1, 2, 3, 12)
MIN_BIAS_MONTHS = 6
MIN_EVIDENCE = 3
ROWS_PER_TASK = 250_000


def build_lag_features(forecasts: DataFrame, month: date | str) -> DataFrame:
    """Build the sales lag features for ``month`` from the stored actuals.

    Returns one row per item and shop with an actual in the previous twelve months. Each lag is
    that calendar month's mean actual, or null if it has none. ``item_mean_lag_1`` is the mean of
    the item's first lag across shops. Actuals from the target month onward are never used.
    """
    target_date = lit(parse_month(month))
    month_start = trunc(target_date, "month")
    in_lookback = (col(MONTH) >= add_months(month_start, -max(LAGS))) & (
        col(MONTH) < month_start
    )
    months_ago = month_index(target_date) - month_index(col(MONTH))
    lag_exprs = {
        f"units_lag_{lag}": avg(when(months_ago == lag, col("actual"))) for lag in LAGS
    }
    series_lags = (
        filter_evaluated(forecasts)
        .filter(in_lookback)
        .groupBy(*PAIR)
        .agg(*(expr.alias(name) for name, expr in lag_exprs.items()))
    )
    return series_lags.select(
        target_date.alias(MONTH),
        *PAIR,
        F.month(target_date).alias("month_of_year"),
        *lag_exprs,
        avg("units_lag_1").over(Window.partitionBy("item_id")).alias("item_mean_lag_1"),
    )


def build_planned_features(
    forecasts: DataFrame, prices: DataFrame, month: date | str
) -> DataFrame:
    """Build the feature batch for ``month``, with all ten model inputs, from the price plan.

    Returns one row per item and shop priced in that calendar month, using the highest ``price_id``.
    ``price_ratio`` is the sale price divided by the previous month's, and is null unless both are
    finite and the previous one is not 0. Lags come from ``build_lag_features``; a new series has
    null lags but still gets its item's mean. NaN is converted to null.
    """
    target_date = lit(parse_month(month))
    month_start = trunc(target_date, "month")
    is_current = col("price_month") >= month_start
    in_last_two_months = col("price_month").between(
        add_months(month_start, -1), last_day(target_date)
    )

    def get_latest_value(name: str, condition: Column) -> Column:
        return max_by(name, when(condition, col("price_id")))

    price_cols = ("price_id", "list_price", "sale_price", "promo_days", "on_sale_since")
    current_prices = (
        prices.filter(in_last_two_months)
        .groupBy(*PAIR)
        .agg(
            *(get_latest_value(name, is_current).alias(name) for name in price_cols),
            get_latest_value("sale_price", ~is_current).alias("earlier_price"),
        )
        .filter(col("price_id").isNotNull())
    )
    lags = materialize(build_lag_features(forecasts, month))
    item_means = lags.groupBy("item_id").agg(
        first("item_mean_lag_1").alias("item_mean_lag_1")
    )
    has_finite_prices = is_finite(col("sale_price")) & is_finite(col("earlier_price"))
    with_lags = current_prices.join(lags.drop("item_mean_lag_1"), PAIR, "left")
    numeric_cols = [
        *(f"units_lag_{lag}" for lag in LAGS),
        "item_mean_lag_1",
        "list_price",
    ]
    return join_summary(with_lags, item_means, ["item_id"]).select(
        target_date.alias(MONTH),
        *PAIR,
        F.month(target_date).alias("month_of_year"),
        (month_index(target_date) - month_index(col("on_sale_since"))).alias(
            "months_on_sale"
        ),
        *(nan_to_null(col(name)).alias(name) for name in numeric_cols),
        when(has_finite_prices, try_divide("sale_price", "earlier_price")).alias(
            "price_ratio"
        ),
        "promo_days",
    )


def find_bias_streaks(
    forecasts: DataFrame, min_months: int = MIN_BIAS_MONTHS
) -> DataFrame:
    """Find runs of at least ``min_months`` consecutive months with same-sign errors per series.

    Random errors change sign, so a long run suggests an effect the model does not capture. A
    month's error is the sum of its finite errors. A zero sum or a month without actuals ends a run.
    """
    net_error = metrics.round_for_ranking("net_error")
    monthly_errors = (
        _monthly_errors(forecasts)
        .filter(net_error != 0)
        .withColumn("direction", when(net_error > 0, "over").otherwise("under"))
    )
    # Gaps and islands: month index minus rank is constant within a run, so it serves as the run id.
    rank = row_number().over(
        Window.partitionBy(*PAIR, "direction").orderBy("month_start")
    )
    return (
        monthly_errors.withColumn("run", month_index(col("month_start")) - rank)
        .groupBy(*PAIR, "direction", "run")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            count("*").alias("n_months"),
            F.sum("net_error").alias("net_error"),
        )
        .filter(col("n_months") >= min_months)
        .drop("run")
    )


def _monthly_errors(forecasts: DataFrame) -> DataFrame:
    """Sum ``net_error`` per series and month, partitioned by series at about ``ROWS_PER_TASK`` rows.

    Spark sizes tasks by compressed bytes, which can put millions of these narrow rows in one hash
    table, so the partition count is derived from the row count instead. Each series is first
    pre-aggregated per input partition, so a hot key is still spread over many tasks.
    """
    parallelism = forecasts.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(forecasts.count() / ROWS_PER_TASK))
    error = col("predicted") - col("actual")
    error_sum = F.sum("net_error").alias("net_error")
    return (
        forecasts.filter(is_finite(error))
        .select(
            *PAIR, trunc(MONTH, "month").alias("month_start"), error.alias("net_error")
        )
        .withColumn("share", spark_partition_id())
        .repartition(n_partitions, *PAIR, "share")
        .groupBy(*PAIR, "share", "month_start")
        .agg(error_sum)
        .repartition(n_partitions, *PAIR)
        .groupBy(*PAIR, "month_start")
        .agg(error_sum)
    )


def estimate_errors(
    forecasts: DataFrame,
    products: DataFrame,
    min_evidence: int = MIN_EVIDENCE,
    month: date | str | None = None,
) -> DataFrame:
    """Estimate the error of each pending forecast, meaning one that has no actual yet.

    ``expected_error`` is the mean absolute error over earlier calendar months, at the most specific
    ``basis`` with at least ``min_evidence`` evaluated forecasts: ``series``, ``item`` or
    ``category``. Both columns are null if no level has enough. Items missing from the catalog have
    no category fallback. The forecasts are scanned twice: for the sums and for the pending rows.

    If ``month`` is given, only forecasts for that exact date are estimated. They share the same
    cutoff, so each series' earlier months are aggregated into a single row.
    """
    month_no = month_index(col(MONTH)).alias("month_no")
    is_pending = col("actual").isNull()
    if month is not None:
        target_date = lit(parse_month(month))
        forecasts = forecasts.filter(col(MONTH) <= target_date)
        month_no = greatest(month_no, month_index(target_date) - 1).alias("month_no")
        is_pending &= col(MONTH) == target_date
    sum_exprs = [F.sum(name).alias(name) for name in ("n_evaluated", "absolute_sum")]

    def add_historical_mae(
        monthly_sums: DataFrame, key_cols: list[str], output_col: str
    ) -> DataFrame:
        """Add the MAE of prior months. Every forecast month has a row for pending rows to join to."""
        prior_window = Window.partitionBy(*key_cols).orderBy("month_no")
        prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
        n_evaluated, error_sum = (
            F.sum(c).over(prior_window) for c in ("n_evaluated", "absolute_sum")
        )
        mae = when(n_evaluated >= min_evidence, try_divide(error_sum, n_evaluated))
        return monthly_sums.withColumn(output_col, mae).drop(
            "n_evaluated", "absolute_sum"
        )

    has_pending = bool_or(is_pending).alias("waits")
    by_month = forecasts.groupBy(*PAIR, month_no).agg(
        *metrics.error_sums(), has_pending
    )
    series_sums = materialize(
        by_month.select(*PAIR, "month_no", "n_evaluated", "absolute_sum", "waits")
    )
    # The struct makes the join null-safe for null categories, while unknown items stay unmatched.
    categories = products.select("item_id", struct("category_name").alias("category"))
    item_sums = materialize(
        series_sums.groupBy("item_id", "month_no")
        .agg(*sum_exprs)
        .join(categories, "item_id", "left")
    )
    category_sums = (
        item_sums.dropna(subset="category")
        .groupBy("category", "month_no")
        .agg(*sum_exprs)
    )
    fallbacks = join_summary(
        add_historical_mae(item_sums, ["item_id"], "item_mae"),
        add_historical_mae(category_sums, ["category"], "category_mae"),
        ["category", "month_no"],
    )
    pending = forecasts.filter(is_pending).select("*", month_no)
    series_mae = add_historical_mae(series_sums, PAIR, "series_mae").filter("waits")
    with_series_mae = join_summary(pending, series_mae, [*PAIR, "month_no"])
    bases = ("series", "item", "category")
    return join_summary(with_series_mae, fallbacks, ["item_id", "month_no"]).select(
        "forecast_id",
        *PAIR_MONTH,
        "predicted",
        coalesce(*(f"{basis}_mae" for basis in bases)).alias("expected_error"),
        coalesce(*(when(isnotnull(f"{basis}_mae"), basis) for basis in bases)).alias(
            "basis"
        ),
    )
