"""The forecast store: Parquet tables under one root directory, registered in the Spark catalog."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import partial
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    localtimestamp,
    raise_error,
    when,
)

from shelfcast import filesystem
from shelfcast.errors import InputError, StoreError
from shelfcast.frames import create_local_dataframe, run_concurrently
from shelfcast.functions.cells import parse_month, quote_name
from shelfcast.operators.keys import first_per_key
from shelfcast.schemas import FORECASTS, MONTH, STORE_TABLES, Table
from shelfcast.sources.tables import TableSource

log = logging.getLogger(__name__)

# Until a commit completes, its forecasts are staged in this table and its dates in this file.
PENDING_FORECASTS = Table("pending_forecasts", FORECASTS.columns)
PENDING_MONTHS_FILE = "pending_months.txt"
LIST_TERMINATOR = ";"

# These settings let Spark compute COUNT and MAX from Parquet footers without scanning any rows.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def apply_defaults(
    df: DataFrame, table: Table, now: datetime | None = None
) -> DataFrame:
    """Select and cast the columns of ``df`` to match the table schema.

    A missing optional column is filled with its default, the run time ``now`` or null. A missing
    required column raises ``InputError``. Explicit nulls are preserved.
    """
    if missing := [name for name in table.required if name not in df.columns]:
        raise InputError(f"Rows for {table.name} lack the columns {missing}")

    def resolve(name: str) -> Column:
        if name in df.columns:
            return col(name)
        if name == table.time_column:
            return localtimestamp() if now is None else lit(now.isoformat())
        return lit(table.defaults.get(name))

    return df.select(
        *(
            resolve(name).cast(dtype).alias(name)
            for name, dtype in table.columns.items()
        )
    )


class Store(TableSource):
    """Reads and writes the tables at ``location``.

    A write becomes visible only after its Spark job succeeds. Parquet tables have no locking, so
    each table supports only one writer at a time.

    Overwriting a partition is not atomic. New forecasts are therefore written to a staging table
    first, and only then are their dates marked as pending and their partitions overwritten. If the
    overwrite is interrupted, those dates are read from the staging table until ``recover``
    completes the commit.

    Args:
        database: Catalog database that exposes the tables to other tools. Defaults to a name
            derived from the location.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.location = filesystem.qualify_path(spark, location)
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.database = database or f"shelfcast_{digest[:16]}"
        self._registered: set[str] = set()
        self._listed_at: dict[str, int] = {}

    def create(self) -> Self:
        """Create the five tables if they do not exist. Existing rows are preserved."""
        filesystem.make_directory(self.spark, self.location)
        self._registered.clear()
        self._listed_at.clear()
        for table in STORE_TABLES:
            self._name(table)
        return self

    def read(self, table: Table) -> DataFrame:
        table_name = self._name(table)
        self._adopt_partitions(table, table_name)
        self.spark.catalog.refreshTable(table_name)
        df = self.spark.table(table_name).select(*table.columns)
        if table is FORECASTS and (months := self.pending_months()):
            return df.filter(~col(MONTH).isin(months)).union(self._pending_rows())
        return df

    def pending_months(self) -> list[date]:
        """Return the dates of an incomplete commit. A truncated marker file is ignored."""
        path = f"{self.location}/{PENDING_MONTHS_FILE}"
        line = filesystem.exists(self.spark, path) and filesystem.read_first_line(
            self.spark, path
        )
        dates, terminator, _ = (line or "").partition(LIST_TERMINATOR)
        return list(map(date.fromisoformat, dates.split())) if terminator else []

    def recover(self) -> Self:
        """Complete a forecast commit interrupted by a crash. No-op if none is pending."""
        if months := self.pending_months():
            log.warning(
                "Finishing the interrupted commit of %d forecast dates", len(months)
            )
            self._finish_commit(months)
        return self

    def last_id(self, table: Table) -> int:
        """Return the maximum id in ``table``, or 0 if it is empty."""
        return self.read(table).agg(coalesce(F.max(table.id_column), lit(0))).first()[0]

    def forecast_totals(self) -> DataFrame:
        """Read ``n_rows`` and ``last_id`` per date from Parquet footers. Call ``recover`` first."""
        session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        for key, value in AGGREGATE_PUSHDOWN_SETTINGS.items():
            session.conf.set(key, value)
        path = filesystem.escape_glob(self._folder(FORECASTS))
        aggregates = F.count("*").alias("n_rows"), F.max("forecast_id").alias("last_id")
        return (
            session.read.schema(FORECASTS.schema)
            .parquet(path)
            .groupBy(MONTH)
            .agg(*aggregates)
        )

    def append(self, table: Table, df: DataFrame, now: datetime | None = None) -> int:
        """Append ``df`` without deduplicating and return the number of rows written."""
        df = _rebalance_partitions(apply_defaults(df, table, now), table.partition_by)
        return self._write_and_count(table, df, [F.count("*")], overwrite=False)[0]

    def record(
        self, table: Table, entries: Sequence[tuple], now: datetime | None = None
    ) -> None:
        """Append a few job log entries, each a tuple of all columns except the time column."""
        fields = (
            f"{name} {dtype}"
            for name, dtype in table.columns.items()
            if name != table.time_column
        )
        self.append(
            table, create_local_dataframe(self.spark, entries, ", ".join(fields)), now
        )

    def insert_missing(
        self,
        table: Table,
        df: DataFrame,
        first_by: str | None = None,
        stored_where: Column | None = None,
    ) -> int:
        """Insert rows whose key is not yet in the table and return their count. Idempotent.

        Args:
            first_by: Ordering column for deduplication; the row with the lowest value per key is
                kept. Omit it only if keys are unique in ``df``.
            stored_where: A predicate that every existing row with a matching key must satisfy. It
                lets a small insert avoid scanning most of a large table.
        """
        existing_df = self.read(table)
        if stored_where is not None:
            existing_df = existing_df.filter(stored_where)
        if first_by is not None:
            df = first_per_key(df, table.key, first_by)
        return self.append(table, df.join(existing_df, list(table.key), "left_anti"))

    def replace_partitions(
        self,
        table: Table,
        values: Sequence[Any],
        df: DataFrame,
        now: datetime | None = None,
        rebalance: bool = True,
    ) -> dict[Any, int]:
        """Overwrite the partitions listed in ``values`` with ``df``, leaving the others unchanged.

        A listed partition with no input rows is truncated, and a row in an unlisted partition
        fails the write. New files are staged and committed at the end, so ``df`` may be read from
        the same table and a failed write changes nothing. Returns the row count per partition.

        Args:
            rebalance: Shuffle the rows into evenly sized files. Disable it if ``df`` is already
                clustered by partition, for example when it was read from the table.
        """
        if not values:
            return {}
        if table is FORECASTS and self.pending_months():
            raise StoreError(
                "A commit of forecasts was cut short; recover the store first"
            )
        partition_col = col(table.partition_by)
        error = raise_error(
            lit(f"A row lies outside the {table.name} partitions to replace")
        )
        validated_col = when(partition_col.isin(*values), partition_col).otherwise(
            error
        )
        df = apply_defaults(df, table, now).withColumn(
            table.partition_by, validated_col
        )
        if rebalance:
            df = _rebalance_partitions(
                df, table.partition_by if len(values) > 1 else None
            )
        if table is not FORECASTS:
            return self._swap_in(table, values, df)
        self.write(PENDING_FORECASTS, df, overwrite=True)
        self._note_pending(values)
        return self._finish_commit(values)

    def replace_month(self, month: date | str, batch_df: DataFrame) -> int:
        """Overwrite the forecasts for this exact date. An empty ``batch_df`` deletes them."""
        month = parse_month(month)
        month_df = batch_df.withColumn(MONTH, lit(month))
        return self.replace_partitions(FORECASTS, [month], month_df)[month]

    def copy_from(
        self, source: TableSource, tables: Iterable[Table] = STORE_TABLES
    ) -> None:
        """Copy tables from ``source`` unchanged, skipping non-empty targets to avoid duplicates."""

        def copy_table(table: Table) -> None:
            if self.read(table).isEmpty():
                self.append(table, source.read(table))
            else:
                log.warning(
                    "Table %s already has rows and is left as it is", table.name
                )

        run_concurrently(self.spark, [partial(copy_table, table) for table in tables])

    def write(self, table: Table, df: DataFrame, overwrite: bool) -> None:
        """Write a prepared DataFrame in one Spark job. All other write methods delegate to this."""
        table_name = self._name(table)
        path = self._folder(table)
        self._adopt_partitions(table, table_name)
        df.write.insertInto(table_name, overwrite=overwrite)
        self._listed_at[table.name] = filesystem.modification_time(self.spark, path)

    def _swap_in(
        self, table: Table, values: Sequence[Any], df: DataFrame
    ) -> dict[Any, int]:
        counts = [count_if(col(table.partition_by) == value) for value in values]
        rows_written = dict(
            zip(values, self._write_and_count(table, df, counts, overwrite=True))
        )
        self._clear(
            table, [value for value, count in rows_written.items() if count == 0]
        )
        return rows_written

    def _finish_commit(self, months: Sequence[date]) -> dict[date, int]:
        """Publish the staged forecasts and clear staging. Safe to retry after any interruption."""
        rows_written = self._swap_in(FORECASTS, months, self._pending_rows())
        self._note_pending([])
        self.write(
            PENDING_FORECASTS,
            create_local_dataframe(self.spark, [], FORECASTS.schema),
            overwrite=True,
        )
        return rows_written

    def _pending_rows(self) -> DataFrame:
        """Read the staged forecasts.

        Reading by path makes a DataFrame that outlives the commit fail instead of return no rows.
        """
        path = filesystem.escape_glob(self._folder(PENDING_FORECASTS))
        return self.spark.read.schema(FORECASTS.schema).parquet(path)

    def _note_pending(self, months: Sequence[date]) -> None:
        text = " ".join(map(str, months)) + LIST_TERMINATOR
        filesystem.write_text(
            self.spark, f"{self.location}/{PENDING_MONTHS_FILE}", text
        )

    def _write_and_count(
        self, table: Table, df: DataFrame, counts: Sequence[Column], overwrite: bool
    ) -> list[int]:
        if table.partition_by:
            df = df.select(*_data_columns(table), table.partition_by)
        observation = Observation()
        exprs = {f"count_{index}": expr for index, expr in enumerate(counts)}
        observed_df = df.observe(
            observation, *(expr.alias(name) for name, expr in exprs.items())
        )
        self.write(table, observed_df, overwrite)
        metrics = observation.get
        return [metrics[name] for name in exprs]

    def _clear(self, table: Table, values: Sequence[Any]) -> None:
        """Truncate partitions explicitly, as dynamic overwrite skips those with no input rows."""
        table_name = self._name(table)
        null_columns = ", ".join(f"NULL AS {column}" for column in _data_columns(table))
        for value in values:
            if filesystem.exists(
                self.spark, f"{self._folder(table)}/{table.partition_by}={value}"
            ):
                self.spark.sql(
                    f"INSERT OVERWRITE {table_name} PARTITION ({table.partition_by} = :value) "
                    f"SELECT {null_columns} WHERE false",
                    {"value": str(value)},
                )

    def _name(self, table: Table) -> str:
        """Return the qualified catalog name of ``table``, registering it on first use."""
        table_name = f"{quote_name(self.database)}.{table.name}"
        if table.name not in self._registered:
            if self.spark.catalog.tableExists(table_name):
                self._check_registration(table, table_name)
            else:
                self._register(table, table_name)
            self._registered.add(table.name)
        return table_name

    def _register(self, table: Table, table_name: str) -> None:
        if not filesystem.exists(self.spark, self.location):
            raise StoreError(f"No store at {self.location}; create it first")
        filesystem.make_directory(self.spark, self._folder(table))
        partitioning = ""
        if table.partition_by:
            partitioning = f"PARTITIONED BY ({table.partition_by}) OPTIONS (partitionOverwriteMode 'dynamic')"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_name(self.database)} LOCATION :folder",
            {"folder": self.location},
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({table.schema}) USING parquet {partitioning} "
            "LOCATION :folder",
            {"folder": self._folder(table)},
        )
        self._adopt_partitions(table, table_name)

    def _adopt_partitions(self, table: Table, table_name: str) -> None:
        """Register partitions written by an application that uses a different catalog.

        A new partition updates the modification time of the table directory, so the directory is
        listed only when that time has changed or is unavailable.
        """
        if not table.partition_by:
            return
        modified_at = filesystem.modification_time(self.spark, self._folder(table))
        if not modified_at or modified_at != self._listed_at.get(table.name):
            self.spark.catalog.recoverPartitions(table_name)
            self._listed_at[table.name] = modified_at

    def _folder(self, table: Table) -> str:
        return f"{self.location}/{table.name}"

    def _check_registration(self, table: Table, table_name: str) -> None:
        """Validate the location and partition overwrite mode of an existing catalog table.

        Without dynamic mode, an overwrite would delete all of the table's other partitions.
        """
        details = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {table_name}").collect()
        }
        location = filesystem.qualify_path(self.spark, details["Location"])
        if location != self._folder(table):
            raise StoreError(
                f"{table_name} lies at {location}, outside the store at {self.location}"
            )
        options = details.get("Storage Properties", "").lower()
        if table.partition_by and "partitionoverwritemode=dynamic" not in options:
            raise StoreError(
                f"{table_name} needs the table option partitionOverwriteMode 'dynamic'"
            )


def _rebalance_partitions(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Hint Spark to coalesce small partitions and split large ones for evenly sized files."""
    return df.hint("rebalance", partition_by) if partition_by else df.hint("rebalance")


def _data_columns(table: Table) -> list[str]:
    return [name for name in table.columns if name != table.partition_by]
