"""Batch helpers. A batch is the set of input or stored rows that share a forecast date."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from shelfcast.operators.ordering import add_row_numbers_by_position
from shelfcast.schemas import MONTH

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchSize:
    """Feature and ground-truth row counts for one forecast date."""

    month: date
    rows_read: int
    truth_rows: int

    @property
    def can_pair(self) -> bool:
        return 0 < self.truth_rows == self.rows_read

    @property
    def is_mismatched(self) -> bool:
        return self.truth_rows not in (0, self.rows_read)


def count_batch_rows(features: DataFrame, truth: DataFrame | None) -> list[BatchSize]:
    """Count feature and ground-truth rows per feature batch, oldest first; warn on mismatches."""
    tagged_df = features.select(MONTH, lit(True).alias("is_feature"))
    if truth is not None:
        tagged_df = tagged_df.union(truth.select(MONTH, lit(False)))
    counts = tagged_df.groupBy(MONTH).agg(
        count_if("is_feature"), count_if(~col("is_feature"))
    )
    sizes = [BatchSize(*row) for row in sorted(counts.collect())]
    sizes = [size for size in sizes if size.rows_read]
    for size in sizes:
        if size.is_mismatched:
            log.warning(
                "Ground truth of %s cannot be used: %d rows for %d feature rows",
                size.month,
                size.truth_rows,
                size.rows_read,
            )
    return sizes


def collect_distinct_months(df: DataFrame, column: str = MONTH) -> list[date]:
    """Collect the distinct dates in ``column``, oldest first. Low cardinality makes this safe."""
    return sorted(
        row[column] for row in df.select(column).dropna().distinct().collect()
    )


def filter_by_months(df: DataFrame, months: list[date]) -> DataFrame:
    return df.filter(col(MONTH).isin(months))


def ensure_row_numbers(df: DataFrame) -> DataFrame:
    """Add the per-batch ``row_no`` column if missing. Rows read from files already have it."""
    return df if "row_no" in df.columns else add_row_numbers_by_position(df, MONTH)
