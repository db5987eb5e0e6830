"""Read-only table source with one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.functions.derived import city_of, absolute_error
from shelfcast.schemas import FORECASTS, SHOPS, Table
from shelfcast.scratch import create_temp_dir
from shelfcast.sources.store import Store
from shelfcast.sources.tables import TableSource


class Snapshot(TableSource):
    """An extract of the store's tables and pending inputs.

    A snapshot may omit the two derived columns, a shop's ``city`` and a forecast's ``rmse``;
    they are computed on read.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        reader = (
            self.spark.read.schema(table.schema) if table.columns else self.spark.read
        )
        df = reader.parquet(self.path(table))
        if table is SHOPS:
            return df.withColumn("city", city_of(col("shop_name")))
        if table is FORECASTS:
            return df.withColumn("rmse", absolute_error())
        return df

    def working_copy(self, *tables: Table) -> Store:
        """Copy ``tables`` to a temporary store for dry runs. It is deleted by application exit."""
        store = Store(self.spark, create_temp_dir(self.spark, "store")).create()
        store.copy_from(self, tables)
        return store
