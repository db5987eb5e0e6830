"""Read feature and ground-truth files, with one delivery per forecast date.

Both readers return ``forecast_month`` and ``row_no``, the row's position within its batch.
Ground truth has no key of its own, so these columns are the only way to join it to features.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import DoubleType, NumericType, StringType

from shelfcast import filesystem
from shelfcast.errors import InputError
from shelfcast.frames import create_local_dataframe, union_all
from shelfcast.functions.cells import id_cell, quote_name
from shelfcast.operators.scoring import NON_FEATURE_COLUMNS
from shelfcast.schemas import MONTH, PAIR
from shelfcast.sources import csv_files
from shelfcast.sources.cell_types import (
    ColumnTypes,
    parse_column_types,
    infer_types,
    cast_cell,
)

log = logging.getLogger(__name__)

ROW_POSITION_SCHEMA = "forecast_month date, row_no bigint"
RESERVED_NAMES = {*NON_FEATURE_COLUMNS, *csv_files.POSITION_COLUMNS} - set(PAIR)


@dataclass(frozen=True)
class GroundTruth:
    """Ground truth for a set of forecast dates.

    Attributes:
        rows: Ground-truth records, with the target in the ``units`` column.
        targets: Source name of the target column for each date, or None if its file is missing.
    """

    rows: DataFrame
    targets: dict[date, str | None]

    def summary(self) -> DataFrame:
        """Return ground-truth availability and summary statistics for each requested date."""
        dates_df = create_local_dataframe(
            self.rows.sparkSession,
            [
                (month, column is not None, column)
                for month, column in self.targets.items()
            ],
            "forecast_month date, has_truth boolean, target_column string",
        )
        stats_df = self.rows.groupBy(MONTH).agg(
            count("*").alias("n_rows"),
            count_if(col("units").isNull()).alias("n_missing"),
            F.sum("units").alias("total_units"),
        )
        return dates_df.join(stats_df, MONTH, "left").fillna(0, ["n_rows", "n_missing"])


def read_feature_sets(
    spark: SparkSession, paths: Mapping[date, str], schema: str | None = None
) -> list[tuple[list[date], DataFrame]]:
    """Read feature files and return one ``(dates, DataFrame)`` pair per distinct feature schema.

    The item and shop IDs are followed by any number of features, in file order. Numeric features
    are cast to double, and markers such as ``NA`` become null. ``schema`` specifies types by column
    name, as in ``"price double, promo int"``. If omitted, types are inferred per batch.

    Each line is parsed as one record, so files of any size can be split and read in parallel.
    """
    deliveries = csv_files.find_deliveries(
        spark, _index_paths_by_name(paths), required=PAIR
    )
    for delivery in deliveries:
        if conflicts := [
            name for name in delivery.header if name.lower() in RESERVED_NAMES
        ]:
            raise InputError(
                f"{delivery.path} has features with the reserved names {conflicts}"
            )

    months, dfs = defaultdict(list), defaultdict(list)
    for group in csv_files.group_by_header(deliveries):
        raw_df = csv_files.read_records(spark, group, multi_line=False)
        names = [name for name in group[0].header if name not in PAIR]
        by_schema = defaultdict(list)
        for delivery, types in _resolve_types(raw_df, group, names, schema).items():
            by_schema[
                tuple((name, types.get(name, StringType())) for name in names)
            ].append(delivery)
        for fields, delivery_names in by_schema.items():
            id_columns = (id_cell(col(name)).alias(name) for name in PAIR)
            columns = (
                *_place(),
                *id_columns,
                *(cast_cell(name, dtype) for name, dtype in fields),
            )
            dfs[fields].append(
                raw_df.filter(col("_delivery").isin(delivery_names)).select(*columns)
            )
            months[fields] += map(date.fromisoformat, delivery_names)
    return [(months[fields], union_all(dfs[fields])) for fields in dfs]


def read_features(
    spark: SparkSession, paths: Mapping[date, str], schema: str | None = None
) -> DataFrame:
    """Union the results of ``read_feature_sets``. Batches must have the same columns and types."""
    feature_sets = read_feature_sets(spark, paths, schema)
    if len({frozenset(df.dtypes) for _, df in feature_sets}) > 1:
        raise InputError(
            "Feature files that are read together must agree in columns and types"
        )
    return (
        union_all(df for _, df in feature_sets)
        if feature_sets
        else _empty_features_df(spark, schema)
    )


def read_ground_truth(
    spark: SparkSession,
    paths: Mapping[date, str],
    schema: str | None = None,
    target: str | None = None,
) -> GroundTruth:
    """Read each batch's ground truth. A missing file logs a warning; any other problem raises.

    ``target`` names the target column and defaults to each batch's first numeric column. Empty
    values and markers such as ``NA`` are treated as null and ignored during type inference.
    """
    existing = {
        month: path for month, path in paths.items() if filesystem.exists(spark, path)
    }
    for month in sorted(paths.keys() - existing.keys()):
        log.warning(
            "No ground truth for %s at %s; going on without it", month, paths[month]
        )

    deliveries = csv_files.find_deliveries(
        spark, _index_paths_by_name(existing), [target] if target else []
    )
    dfs = [create_local_dataframe(spark, [], f"{ROW_POSITION_SCHEMA}, units double")]
    targets = dict.fromkeys(paths)
    for group in csv_files.group_by_header(deliveries):
        header = group[0].header
        raw_df = csv_files.read_records(spark, group, multi_line=True)
        target_ddl = f"{quote_name(target)} double" if target else None
        by_target = defaultdict(list)
        for delivery, types in _resolve_types(
            raw_df, group, header, target_ddl or schema
        ).items():
            targets[date.fromisoformat(delivery)] = column = infer_target_column(
                header, types
            )
            by_target[column].append(delivery)
            log.info("The ground truth of %s is its column %s", delivery, column)
        for column, delivery_names in by_target.items():
            units = cast_cell(column, DoubleType()).alias("units")
            dfs.append(
                raw_df.filter(col("_delivery").isin(delivery_names)).select(
                    *_place(), units
                )
            )
    return GroundTruth(union_all(dfs), targets)


def infer_target_column(header: Sequence[str], types: ColumnTypes) -> str:
    """Return the first numeric column, even if it is an ID. Specify the target to avoid this."""
    for name in header:
        if isinstance(types.get(name), NumericType):
            return name
    raise InputError(f"Ground truth has no numeric column among {list(header)}")


def _index_paths_by_name(paths: Mapping[date, str]) -> dict[str, str]:
    return {month.isoformat(): path for month, path in paths.items()}


def _empty_features_df(spark: SparkSession, schema: str | None) -> DataFrame:
    df = create_local_dataframe(
        spark, [], f"{ROW_POSITION_SCHEMA}, item_id bigint, shop_id bigint"
    )
    names = parse_column_types(schema) if schema else []
    null_double = lit(None).cast("double")
    return df.withColumns(
        {name: null_double for name in names if name not in NON_FEATURE_COLUMNS}
    )


def _place() -> list[Column]:
    return [col("_delivery").cast("date").alias(MONTH), col("_row_no").alias("row_no")]


def _resolve_types(
    raw_df: DataFrame,
    group: list[csv_files.Delivery],
    names: Sequence[str],
    schema: str | None,
) -> dict[str, ColumnTypes]:
    delivery_names = [delivery.name for delivery in group]
    if schema is None:
        return infer_types(raw_df, names, delivery_names)
    return dict.fromkeys(delivery_names, parse_column_types(schema))
