"""Read shop and item catalog files and conform them to the store's catalog schemas.

Both readers add ``file_name``, ``is_readable`` and ``row_pos``. The position increases across
deliveries in input order, or is read from ``order_column`` if the files define their own order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from shelfcast.frames import create_local_dataframe, union_all
from shelfcast.functions import csv_lines
from shelfcast.functions.cells import id_cell
from shelfcast.operators.catalog import conform_items, parse_shop_lines
from shelfcast.schemas import PRODUCTS, SHOPS, Table
from shelfcast.sources import csv_files

Files = str | Sequence[str] | Mapping[str, str]

POSITIONS_PER_DELIVERY = 10**13


def named_paths(files: Files) -> dict[str, str]:
    """Map delivery names to paths, using the path as the name when none is given."""
    if isinstance(files, Mapping):
        return dict(files)
    return {path: path for path in ([files] if isinstance(files, str) else files)}


def read_shops(
    spark: SparkSession,
    files: Files,
    order_column: str | None = None,
    line_sep: str | None = None,
) -> DataFrame:
    """Read shop files line by line, so a malformed line cannot corrupt the next record."""

    def read_group(group: list[csv_files.Delivery]) -> DataFrame:
        header = group[0].header
        position = _global_row_position()
        if order_column:
            order_value = csv_lines.extract_field(
                col("csv_line"), len(header), header.index(order_column)
            )
            position = coalesce(id_cell(order_value), position)
        lines_df = csv_files.read_lines(spark, group, line_sep).select(
            position.alias("row_pos"), col("_delivery").alias("file_name"), "csv_line"
        )
        return parse_shop_lines(lines_df, header)

    groups = _group_deliveries(spark, files, SHOPS, order_column, line_sep)
    return union_all([_empty_catalog_df(spark, SHOPS), *map(read_group, groups)])


def read_items(
    spark: SparkSession, files: Files, order_column: str | None = None
) -> DataFrame:
    """Read item files. Columns may come in any order, and unknown ones are ignored.

    Names may contain line breaks, so part files are read in parallel but are not splittable.
    """

    def read_group(group: list[csv_files.Delivery]) -> DataFrame:
        position = _global_row_position()
        if order_column:
            position = coalesce(id_cell(col(order_column)), position)
        raw_df = csv_files.read_records(spark, group, multi_line=True, strict=False)
        positioned_df = raw_df.withColumns(
            {"row_pos": position, "file_name": col("_delivery")}
        )
        return conform_items(positioned_df)

    groups = _group_deliveries(spark, files, PRODUCTS, order_column)
    return union_all([_empty_catalog_df(spark, PRODUCTS), *map(read_group, groups)])


def _group_deliveries(
    spark: SparkSession,
    files: Files,
    table: Table,
    order_column: str | None,
    line_sep: str | None = None,
) -> list[list[csv_files.Delivery]]:
    required = [*table.required, order_column] if order_column else table.required
    deliveries = csv_files.find_deliveries(
        spark, named_paths(files), required, line_sep
    )
    return csv_files.group_by_header(deliveries)


def _global_row_position() -> Column:
    return col("_delivery_no") * POSITIONS_PER_DELIVERY + col("_row_no")


def _empty_catalog_df(spark: SparkSession, table: Table) -> DataFrame:
    schema = f"row_pos bigint, file_name string, is_readable boolean, {table.schema}"
    return create_local_dataframe(spark, [], schema)
