"""Type inference and casting for the string columns of feature and ground-truth files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    trim,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    NumericType,
    StringType,
    StructType,
)

from shelfcast.functions.cells import nan_to_null, quote_name

ColumnTypes = Mapping[str, DataType]

# Missing-value markers written by spreadsheets, databases and DataFrame libraries.
MISSING_MARKERS = (
    *("", "NA", "N/A", "n/a", "#NA", "#N/A", "<NA>"),
    *("NULL", "null", "None", "NaN", "nan", "-NaN", "-nan"),
)

# Inference picks the first type that matches all non-missing values, falling back to string.
TYPE_PATTERNS = (
    (DoubleType(), r"(?i)\A[-+]?((\d++\.?\d*+|\.\d++)(e[-+]?\d++)?|inf|infinity)\z"),
    (BooleanType(), r"(?i)\A(true|false)\z"),
)


def parse_column_types(schema: str) -> ColumnTypes:
    """Parse a DDL string such as ``"price double, promo int"`` into types by column name."""
    return {field.name: field.dataType for field in StructType.fromDDL(schema)}


def infer_types(
    df: DataFrame, columns: Sequence[str], delivery_names: Sequence[str]
) -> dict[str, ColumnTypes]:
    """Infer column types separately for each delivery. Columns with no values default to double."""

    def flag_mismatches(name: str) -> Column:
        value = _missing_to_null(name)
        return array(*(bool_or(~value.rlike(pattern)) for _, pattern in TYPE_PATTERNS))

    def select_type(mismatches: list[bool | None]) -> DataType:
        return next(
            (
                dtype
                for (dtype, _), mismatch in zip(TYPE_PATTERNS, mismatches)
                if not mismatch
            ),
            StringType(),
        )

    results = (
        df.groupBy("_delivery").agg(array(*map(flag_mismatches, columns))).collect()
    )
    defaults = dict.fromkeys(delivery_names, dict.fromkeys(columns, DoubleType()))
    return defaults | {
        name: dict(zip(columns, map(select_type, flags))) for name, flags in results
    }


def cast_cell(name: str, dtype: DataType) -> Column:
    """Cast the string column ``name`` to ``dtype``, using double for all numeric types.

    Unless ``dtype`` is string, missing values become null. Any other value that cannot be cast
    fails the job that reads it.
    """
    if isinstance(dtype, StringType):
        return col(quote_name(name))
    text = _missing_to_null(name)
    is_numeric = isinstance(dtype, NumericType)
    message = concat(
        lit(f"Column {name} should hold {dtype.simpleString()} values, not "), text
    )
    cast_error = when(text.isNotNull(), raise_error(message))
    value = coalesce(text.try_cast(DoubleType() if is_numeric else dtype), cast_error)
    return (nan_to_null(value) if is_numeric else value).alias(name)


def _missing_to_null(name: str) -> Column:
    text = trim(col(quote_name(name)), lit(" \t\r"))
    return when(~text.isin(*MISSING_MARKERS), text)
