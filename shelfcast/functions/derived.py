"""Expressions for the store's derived columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, month, substring, substring_index, when, year

REASON_LENGTH = 200


def city_of(shop_name: Column) -> Column:
    """Return the raw shop name up to its first space, or the whole name if it has no space."""
    return substring_index(shop_name, " ", 1)


def clip_negative(score: Column) -> Column:
    """Clip negative scores to zero. Unlike ``greatest``, this preserves nulls."""
    return when(score < 0, 0.0).otherwise(score)


def absolute_error(
    predicted_col: str = "predicted", actual_col: str = "actual"
) -> Column:
    """Return the absolute error of a forecast, or null if its actual is missing."""
    return F.abs(col(predicted_col) - col(actual_col))


def issue_reason(comment: Column) -> Column:
    """Truncate a comment for use as the issue reason. The full comment is stored separately."""
    return substring(comment, 1, REASON_LENGTH)


def month_index(date_col: Column) -> Column:
    """Return a month index counted from year 0, so that consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col)
