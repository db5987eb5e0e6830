"""Two-phase forecast error metrics, so that facts can be pre-aggregated before a join.

``error_sums`` reduces forecast rows to additive partial aggregates. ``mae``, ``rmse`` and
``bias`` roll those up to any coarser grain, weighting every forecast equally.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, sqrt, try_divide, when

RANKING_DECIMALS = 6


def root_mean_square(error: Column) -> Column:
    """Aggregate raw errors to their root mean square, skipping nulls."""
    return sqrt(avg(error * error))


def error_sums() -> list[Column]:
    """Return additive aggregates of ``predicted`` and ``actual``. Spark prunes unused ones."""
    error = col("predicted") - col("actual")
    return [
        count("*").alias("n_forecasts"),
        count("actual").alias("n_evaluated"),
        F.sum("predicted").alias("forecast_units"),
        F.sum(error).alias("error_sum"),
        F.sum(F.abs(error)).alias("absolute_sum"),
        F.sum(error * error).alias("squared_sum"),
    ]


def mean_per_forecast(sum_col: str, condition: Column | None = None) -> Column:
    """Return the mean per evaluated forecast over groups matching ``condition``; null if none."""
    predicate = lit(True) if condition is None else condition
    return try_divide(
        F.sum(when(predicate, col(sum_col))), F.sum(when(predicate, col("n_evaluated")))
    )


def mae(condition: Column | None = None) -> Column:
    return mean_per_forecast("absolute_sum", condition)


def rmse() -> Column:
    return sqrt(mean_per_forecast("squared_sum"))


def bias() -> Column:
    return mean_per_forecast("error_sum")


def total(count_col: str) -> Column:
    """Sum a count column, returning 0 for empty input."""
    return coalesce(F.sum(count_col), lit(0))


def round_for_ranking(mean_col: str) -> Column:
    """Round a mean to remove floating-point noise that depends on summation order."""
    return F.round(mean_col, RANKING_DECIMALS)
