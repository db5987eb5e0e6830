"""Test helpers and small synthetic datasets whose expected results can be computed by hand."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from shelfcast import Store
from shelfcast.frames import create_local_dataframe
from shelfcast.schemas import SUBMISSIONS, Table
from shelfcast.sources.tables import TableSource

JAN, FEB, MAR, APR = (date(2024, month, 1) for month in (1, 2, 3, 4))
NOON = datetime(2024, 2, 10, 12)

FORECASTS = [
    (1, 0, JAN, 10.0, 8.0, 2.0),
    (1, 0, FEB, 12.0, 16.0, 4.0),
    (2, 0, FEB, 0.0, 3.0, 3.0),
    (3, 2, FEB, 20.0, 11.0, 9.0),
    (4, 2, FEB, 5.0, 5.0, 0.0),
    (1, 0, MAR, 7.0, None, None),
]
SAMPLE_DATA = {
    "shops": [(0, "North Mall", "North"), (2, "South", "South")],
    "products": [
        (1, "Pen", 1, "Office"),
        (2, "Pen", 1, "Office"),
        (3, "Tea", 2, "Food"),
        (4, "Odd", None, None),
    ],
    "forecasts": [(n, *row, "v0.9", NOON) for n, row in enumerate(FORECASTS, start=1)],
    "feedback": [(1, 1, 0, "Ana", "Too high", NOON)],
    "issues": [
        (1, 1, 0, "Too high", "pendiente", NOON),
        (2, 3, 0, None, "resuelto", datetime(2024, 3, 1)),
    ],
}


class SampleTables(TableSource):
    """In-memory source with two shops, four items, six forecasts, one comment and two issues."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def read(self, table: Table) -> DataFrame:
        return create_local_dataframe(self.spark, SAMPLE_DATA[table.name], table.schema)


@dataclass(frozen=True)
class SqlExpressionModel:
    """Stub model that scores rows with a single SQL expression."""

    expression: str = "signal"
    version: str = "v1.0"

    def add_scores(self, df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        return df.withColumn("raw_score", expr(self.expression).cast("double"))


class FailOnWriteStore(Store):
    """Store at the same location that simulates a crash just before writing the given table."""

    def __init__(self, store: Store, table: Table) -> None:
        super().__init__(store.spark, store.location)
        self.stop_at = table

    def write(self, table: Table, df: DataFrame, overwrite: bool) -> None:
        if table.name == self.stop_at.name:
            raise RuntimeError("stopped by the test")
        super().write(table, df, overwrite)


def make_post(post_id: int, **overrides) -> tuple:
    """Build a valid post that flags item 2 in shop 0, then apply ``overrides``."""
    defaults = dict(
        zip(
            SUBMISSIONS.columns,
            (post_id, 2, 0, "Ana", f"Comment {post_id}", True, NOON),
        )
    )
    return tuple({**defaults, **overrides}.values())


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted in ascending order with nulls last."""
    return sorted(
        collect_rows(df, *columns), key=lambda row: [(v is None, v) for v in row]
    )


def with_scan_counter(df: DataFrame) -> tuple[DataFrame, Callable[[], float]]:
    """Return an instrumented ``df`` and a function that reports how many times it was scanned."""
    n_rows = df.count()
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), lambda: rows_read.value / n_rows


def write_text(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key)
            if value is not None:
                spark.conf.set(key, value)
