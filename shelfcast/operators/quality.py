"""Data quality checks against table constraints, and feature profiling."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from shelfcast.frames import union_all
from shelfcast.functions.cells import is_blank, is_finite, nan_to_null, quote_name
from shelfcast.functions.metrics import total
from shelfcast.operators.keys import find_duplicate_keys
from shelfcast.operators.scoring import feature_columns
from shelfcast.schemas import MONTH, PAIR, Table


def rejection_reasons(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the ``rules`` that are true, or an empty string."""
    return concat_ws(",", *(when(violated, name) for name, violated in rules.items()))


def constraint_violation_reasons(table: Table) -> Column:
    """Which of the table's limits a row breaks, as in ``item_id missing,item_name too_long``."""
    return rejection_reasons(
        {
            f"{name} {kind}": violated
            for name, kind, violated in _column_constraints(table)
        }
    )


def column_violations(df: DataFrame, table: Table, id_col: str) -> DataFrame:
    """Return one row per ``missing`` required value or ``too_long`` value (with its length)."""

    def build_violation(name: str, kind: str) -> Column:
        length = F.length(name) if kind == "too_long" else lit(None).cast("int")
        labels = lit(name).alias("column_name"), lit(kind).alias("violation")
        return struct(*labels, length.alias("n_chars"))

    violations = [
        when(violated, build_violation(name, kind))
        for name, kind, violated in _column_constraints(table)
    ]
    return df.filter(constraint_violation_reasons(table) != "").select(
        lit(table.name).alias("source_table"),
        col(id_col).alias("row_id"),
        inline(array_compact(array(*violations))),
    )


def audit_table(
    df: DataFrame, table: Table, products: DataFrame, shops: DataFrame
) -> DataFrame:
    """Count the rows that violate each integrity constraint of ``table``, including zero counts."""
    count_exprs = {
        f"{name} {kind}": count_if(violated)
        for name, kind, violated in _column_constraints(table)
    }
    counts = df.agg(*(expr.alias(rule) for rule, expr in count_exprs.items()))
    results = [counts.unpivot([], list(count_exprs), "rule", "n_rows")]

    key_violations = {"key repeated": find_duplicate_keys(df, table.key)}
    if set(PAIR) <= set(table.columns):
        for key, catalog in zip(PAIR, (products, shops)):
            id_counts = (
                df.dropna(subset=key).groupBy(key).agg(count("*").alias("n_rows"))
            )
            key_violations[f"{key} unknown"] = id_counts.join(catalog, key, "left_anti")
    for rule, invalid_keys in key_violations.items():
        results.append(
            invalid_keys.agg(lit(rule).alias("rule"), total("n_rows").alias("n_rows"))
        )
    return union_all(results).select(
        lit(table.name).alias("table_name"), "rule", "n_rows"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with ``column_name``, the total ``n_rows`` and its ``n_null``."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("n_rows"),
            count_if(col(name).isNull()).alias("n_null"),
        )
        for name in df.columns
    ]
    return df.agg(array(*column_stats).alias("figures")).select(inline("figures"))


def feature_profile(features: DataFrame) -> DataFrame:
    """Profile each feature per batch: missing and infinite counts, and the finite range and mean.

    All features are aggregated in a single pass; only the result is unpivoted to long format.
    """

    def build_stats(name: str) -> Column:
        value = nan_to_null(col(quote_name(name)).try_cast("double"))
        finite_value = when(is_finite(value), value)
        return struct(
            lit(name).alias("feature_name"),
            count("*").alias("n_rows"),
            (count("*") - count(value)).alias("n_missing"),
            (count(value) - count(finite_value)).alias("n_infinite"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            avg(finite_value).alias("mean_value"),
        )

    profile = array(*(build_stats(name) for name in feature_columns(features)))
    return (
        features.groupBy(MONTH)
        .agg(profile.alias("profile"))
        .select(MONTH, inline("profile"))
    )


def _column_constraints(table: Table) -> Iterator[tuple[str, str, Column]]:
    """Yield the column name, violation kind and violation condition of each column constraint."""
    for name in table.required:
        is_string = table.columns.get(name) == "string"
        yield name, "missing", is_blank(col(name)) if is_string else col(name).isNull()
    for name, max_length in table.max_lengths.items():
        yield name, "too_long", F.length(name) > max_length
