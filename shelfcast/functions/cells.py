"""Parse raw input fields into typed values, normalizing missing values to null."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, nullif, regexp_extract, when

NUMERIC_CELL_PATTERN = r"\A *(-?[0-9]{1,18})(?:\.[0-9]+)? *\z"


def quote_name(name: str) -> str:
    """Backtick-quote a source column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null or empty. Whitespace is not considered blank."""
    return text.isNull() | (text == "")


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def nan_to_null(number: Column) -> Column:
    """Cast to double and replace NaN with null so that sums and means skip it."""
    return nanvl(number.cast("double"), lit(None).cast("double"))


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(number.cast("double")) < math.inf


def number_cell(text: Column) -> Column:
    """Parse the integer part of a decimal such as ``7``, `` 7 `` or ``7.9``; null if invalid."""
    return empty_to_null(regexp_extract(text, NUMERIC_CELL_PATTERN, 1)).cast("bigint")


def id_cell(text: Column) -> Column:
    """Parse a bigint id, accepting decimals: some tools write ``7.0`` if the column has nulls."""
    return when(text.contains("."), number_cell(text)).otherwise(
        text.try_cast("bigint")
    )


def parse_month(month: date | str) -> date:
    """Parse a forecast date from an ISO string without truncating it to the start of the month."""
    return date.fromisoformat(month) if isinstance(month, str) else month
