"""Read UTF-8 CSV deliveries, resolving columns by header name and tracking row positions.

A delivery is a single file, or a directory of files that share a header and are ordered by name.
Spark binds CSV columns by position and does not guarantee file order. Deliveries are therefore
scanned in groups with the same header, and row positions are derived from file path and offset.
"""

from __future__ import annotations

import csv
import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    inline,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from shelfcast import filesystem
from shelfcast.errors import InputError
from shelfcast.operators.ordering import (
    compute_block_stats,
    add_row_numbers_from_blocks,
    with_partition_counter,
)
from shelfcast.scratch import materialize

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {**CSV_DIALECT, "emptyValue": "", "lineSep": "\n"}

# Metadata columns added by the readers.
POSITION_COLUMNS = ("_delivery", "_delivery_no", "_row_no", "_opens_file")
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


@dataclass(frozen=True)
class Delivery:
    """A named input file or directory, with its index in the input order and its header line.

    ``record_end`` is the header's line terminator, either LF or CRLF.
    """

    name: str
    place: int
    path: str
    header_line: str
    record_end: str

    @property
    def raw_header(self) -> list[str]:
        return next(csv.reader([self.header_line]))

    @property
    def header(self) -> list[str]:
        """Column names, with unnamed columns defaulting to ``_c<position>``."""
        return [name or f"_c{index}" for index, name in enumerate(self.raw_header)]


def find_deliveries(
    spark: SparkSession,
    paths: Mapping[str, str],
    required: Sequence[str] = (),
    line_sep: str | None = None,
) -> list[Delivery]:
    """Read and validate each path's header, raising if a ``required`` column is missing."""
    deliveries = []
    for index, (name, path) in enumerate(paths.items()):
        if not filesystem.exists(spark, path):
            raise FileNotFoundError(path)
        line = filesystem.read_first_line(spark, path, line_sep)
        if not line:
            raise InputError(f"{path} does not start with a header line")
        record_end = (
            "\r\n"
            if filesystem.read_first_line(spark, path, "\n").endswith("\r")
            else "\n"
        )
        delivery = Delivery(
            name, index, path, line.removeprefix(BYTE_ORDER_MARK), record_end
        )
        header = delivery.header
        if missing := [column for column in required if column not in header]:
            raise InputError(f"{path} lacks the columns {missing}; it has {header}")
        if len({column.lower() for column in header}) < len(header):
            raise InputError(f"{path} names a column twice: {header}")
        deliveries.append(delivery)
    return deliveries


def group_by_header(deliveries: Iterable[Delivery]) -> list[list[Delivery]]:
    """Group deliveries by header and line terminator, so each group can be read in one scan."""
    groups: dict[tuple[str, str], list[Delivery]] = {}
    for delivery in deliveries:
        groups.setdefault((delivery.header_line, delivery.record_end), []).append(
            delivery
        )
    return list(groups.values())


def read_records(
    spark: SparkSession,
    group: Sequence[Delivery],
    multi_line: bool,
    types: Mapping[str, DataType] | None = None,
    strict: bool = True,
) -> DataFrame:
    """Parse deliveries that share a header. Columns not listed in ``types`` are read as strings.

    Adds ``_delivery`` (name), ``_delivery_no`` (index) and ``_row_no`` (1-based per delivery).
    A record with the wrong number of fields or a type mismatch fails a ``strict`` read; otherwise
    its ``is_readable`` flag is false.

    With ``multi_line``, records use the header's line terminator and quoted line breaks are
    preserved. Tasks cannot find record boundaries mid-file, so each file is read by one task and
    large deliveries should use part files. Otherwise each line is a record and files are splittable.
    """
    header, types = group[0].header, types or {}
    fields = [
        StructField(raw_name, types.get(name, StringType()))
        for raw_name, name in zip(group[0].raw_header, header)
    ]
    reader = spark.read.options(**CSV_DIALECT, enforceSchema=False)
    if multi_line:
        reader = reader.options(multiLine=True, lineSep=group[0].record_end)
    if strict:
        raw_df = reader.csv(_glob_patterns(group), StructType(fields), mode="FAILFAST")
        return _add_row_positions(raw_df, header, group)
    schema = StructType([*fields, StructField("_broken", StringType())])
    raw_df = reader.csv(
        _glob_patterns(group), schema, columnNameOfCorruptRecord="_broken"
    )
    records_df = _add_row_positions(raw_df, [*header, "_broken"], group)
    return records_df.withColumn("is_readable", col("_broken").isNull()).drop("_broken")


def read_lines(
    spark: SparkSession, group: Sequence[Delivery], line_sep: str | None
) -> DataFrame:
    """Read raw non-header lines as ``csv_line``, with the position columns of ``read_records``.

    Here ``_row_no`` also counts header lines. ``line_sep`` defaults to any standard line ending.
    """
    lines_df = _add_row_positions(
        spark.read.text(_glob_patterns(group), lineSep=line_sep), ["csv_line"], group
    )
    is_data_line = (
        when(~col("_opens_file"), True)
        .when(col("csv_line") == group[0].header_line, False)
        .otherwise(
            raise_error(concat(lit("Parts differ in their header: "), "_delivery"))
        )
    )
    return lines_df.filter(is_data_line)


def _glob_patterns(group: Sequence[Delivery]) -> list[str]:
    return list(
        dict.fromkeys(filesystem.escape_glob(delivery.path) for delivery in group)
    )


def _add_row_positions(
    df: DataFrame, names: Sequence[str], group: Sequence[Delivery]
) -> DataFrame:
    """Materialize ``df`` to parse it once, then number rows per delivery by file and offset."""
    spark = df.sparkSession
    block_keys = ["_file", "_start"]
    temp_names = [f"_cell_{index}" for index in range(len(names))]
    with_metadata_df = df.select(
        "*", "_metadata.file_path", "_metadata.file_block_start"
    )
    staged_df = materialize(
        with_partition_counter(with_metadata_df.toDF(*temp_names, *block_keys))
    )
    blocks_df = compute_block_stats(staged_df, block_keys).select(
        "*", inline(_match_file_to_deliveries(spark, group))
    )
    return add_row_numbers_from_blocks(
        staged_df, blocks_df, block_keys, ["_delivery_no"]
    ).select(
        *(col(temp_name).alias(name) for temp_name, name in zip(temp_names, names)),
        "_delivery",
        "_delivery_no",
        col("row_no").alias("_row_no"),
        ((col("_start") == 0) & (col("_counter") == col("_first"))).alias(
            "_opens_file"
        ),
    )


def _match_file_to_deliveries(spark: SparkSession, group: Sequence[Delivery]) -> Column:
    """Look up deliveries by ``_file`` or its directory. Fail on no match to avoid data loss."""
    entries_by_uri: dict[str, list[dict]] = {}
    for delivery in group:
        entry = {"_delivery": delivery.name, "_delivery_no": delivery.place}
        entries_by_uri.setdefault(filesystem.to_uri(spark, delivery.path), []).append(
            entry
        )
    lookup = from_json(
        lit(json.dumps(entries_by_uri)),
        "map<string,array<struct<_delivery:string,_delivery_no:bigint>>>",
    )
    unmatched_error = raise_error(concat(lit("No delivery names the file "), "_file"))
    parent_dir = regexp_replace("_file", "/[^/]*$", "")
    return coalesce(lookup[col("_file")], lookup[parent_dir], unmatched_error)
