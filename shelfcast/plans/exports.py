"""Exports for people and tools outside the store. An existing export is never overwritten."""

from __future__ import annotations

import hashlib
import logging
import re
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    format_string,
    left,
    lit,
    regexp_replace,
    replace,
    sha2,
)
from pyspark.sql.types import StructType

from shelfcast import filesystem
from shelfcast.frames import create_local_dataframe
from shelfcast.functions.cells import parse_month
from shelfcast.operators import reports
from shelfcast.operators.ordering import sort_rows
from shelfcast.schemas import MONTH
from shelfcast.scratch import materialize, create_temp_dir, scope
from shelfcast.sources import csv_files
from shelfcast.sources.tables import TableSource

log = logging.getLogger(__name__)

# The download name that finance expects, and the label used when no category is selected.
DOWNLOAD_NAME_TEMPLATE = "pronostico_%s_%s.csv"
ALL_CATEGORIES_LABEL = "Todo el catálogo"

# Characters that are invalid in file names or could cause name collisions between categories.
FILE_NAME_ESCAPE_PATTERN = re.compile(r"[/\\:%_\x00-\x1f]")
MAX_LABEL_BYTES = 200
FOLDER_LABEL_LENGTH = 60

REPORT_SCHEMA = (
    "item_id bigint, product string, category string, shop string, forecast_month date, "
    "forecast_units double, estimated_error double"
)


class ExportResult(NamedTuple):
    """Output path, row count and download name of an exported report.

    An empty report has no path. The path may be truncated or escaped; the download name never is.
    """

    path: str | None
    n_rows: int
    download_name: str


@scope()
def export_monthly_report(
    tables: TableSource,
    month: date | str,
    folder: str,
    category: str | None = None,
    single_file: bool = False,
) -> ExportResult:
    """Write one date's forecasts, optionally filtered by category, as sorted CSV under ``folder``.

    The output is a directory of part files, globally sorted when read in name order. ``single_file``
    writes one plain file instead. It uses a single task, so reserve it for reports opened manually.
    """
    spark, month = tables.spark, parse_month(month)
    label = (ALL_CATEGORIES_LABEL if category is None else category).replace(" ", "_")
    download_name = DOWNLOAD_NAME_TEMPLATE % (month, label)
    path = f"{folder}/{_file_name(month, category)}"
    if filesystem.exists(spark, path):
        raise FileExistsError(path)

    report_df = materialize(
        reports.report_rows(
            tables.forecasts, tables.products, tables.shops, month, category
        )
    )
    n_rows = report_df.count()
    if not n_rows:
        log.warning("Nothing to export for %s", month)
        return ExportResult(None, 0, download_name)
    sorted_df = reports.sort_report(report_df)
    if single_file:
        temp_dir = create_temp_dir(spark, "export")
        sorted_df.coalesce(1).write.options(**csv_files.WRITE_OPTIONS).csv(
            temp_dir, mode="append"
        )
        filesystem.copy_single_part_file(spark, temp_dir, path)
    else:
        sorted_df.write.options(**csv_files.WRITE_OPTIONS).csv(path)
    log.info("Exported %d rows to %s, to be offered as %s", n_rows, path, download_name)
    return ExportResult(path, n_rows, download_name)


def read_export(spark: SparkSession, export: ExportResult) -> DataFrame:
    """Read an exported report back from its files, with each row's position as ``row_no``."""
    if export.path is None:
        return create_local_dataframe(spark, [], f"row_no bigint, {REPORT_SCHEMA}")
    column_types = {
        field.name: field.dataType for field in StructType.fromDDL(REPORT_SCHEMA)
    }
    files = csv_files.find_deliveries(spark, {"report": export.path})
    records_df = csv_files.read_records(
        spark, files, multi_line=True, types=column_types
    )
    return records_df.selectExpr("_row_no AS row_no", *column_types)


def export_category_reports(
    tables: TableSource, month: date | str, folder: str
) -> DataFrame:
    """Write all category reports for one date in a single job, then write their manifest.

    Reports go to ``reports/report=<label>`` and the manifest to ``manifest`` under ``folder``.
    Returns the manifest, which lists each report's download name, location and summary statistics
    computed from the written files. Items without a category are excluded.
    """
    spark, month = tables.spark, parse_month(month)
    reports_folder = f"{folder}/reports"
    manifest_folder = f"{folder}/manifest"
    report_df = reports.report_rows(
        tables.forecasts, tables.products, tables.shops, month
    )
    labelled_df = report_df.dropna(subset="category").withColumn(
        "report", _folder_label("category")
    )
    sorted_df = sort_rows(labelled_df, ["report", *reports.report_order()])
    sorted_df.write.options(**csv_files.WRITE_OPTIONS).partitionBy("report").csv(
        reports_folder
    )

    written_df = spark.read.options(
        **csv_files.CSV_DIALECT, multiLine=True, lineSep="\n"
    ).csv(filesystem.escape_glob(reports_folder), f"{REPORT_SCHEMA}, report string")
    category_label = replace("category", lit(" "), lit("_"))
    manifest_df = (
        written_df.fillna({"category": ""})
        .groupBy("category", "report")
        .agg(
            format_string(
                DOWNLOAD_NAME_TEMPLATE, lit(str(month)), category_label
            ).alias("download_name"),
            count("*").alias("n_rows"),
            F.sum("forecast_units").alias("forecast_units"),
            count("estimated_error").alias("n_errors"),
            concat(lit(f"{reports_folder}/report="), "report").alias("location"),
        )
        .drop("report")
    )
    return _write_table(manifest_df, manifest_folder)


def export_forecast_history(tables: TableSource, path: str) -> DataFrame:
    """Write all forecasts with catalog names as Parquet partitioned by date, and read them back."""
    history_df = reports.forecast_history(
        tables.forecasts, tables.products, tables.shops
    )
    return _write_table(history_df.hint("rebalance", MONTH), path, MONTH)


def _file_name(month: date, category: str | None) -> str:
    """Return the download name, escaped or truncated as needed for a valid, unique file name."""
    label = ALL_CATEGORIES_LABEL if category is None else category
    label = FILE_NAME_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", label)
    label = label.replace(" ", "%20" if category == ALL_CATEGORIES_LABEL else "_")
    if len(encoded := label.encode()) > MAX_LABEL_BYTES:
        prefix = encoded[:MAX_LABEL_BYTES].decode(errors="ignore")
        label = f"{prefix}-{hashlib.sha256(encoded).hexdigest()[:16]}"
    return DOWNLOAD_NAME_TEMPLATE % (month, label)


def _folder_label(category: str) -> Column:
    """Build a readable, filesystem-safe directory name with a hash suffix for uniqueness."""
    sanitized = regexp_replace(
        left(category, lit(FOLDER_LABEL_LENGTH)), "[^A-Za-z0-9]", "_"
    )
    return concat(sanitized, lit("-"), sha2(category, 256))


def _write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(
        filesystem.escape_glob(path)
    )
    return written_df.select(*df.columns)
