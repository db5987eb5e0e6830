"""Common read interface for the live store and read-only snapshots."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfcast.schemas import (
    FEEDBACK,
    FORECASTS,
    ISSUES,
    PRODUCTS,
    SHOPS,
    STORE_TABLES,
    Table,
)


class TableSource(ABC):
    """Base class for data sources that provide the five store tables."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read ``table`` with its declared columns."""

    @property
    def shops(self) -> DataFrame:
        return self.read(SHOPS)

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @property
    def forecasts(self) -> DataFrame:
        return self.read(FORECASTS)

    @property
    def feedback(self) -> DataFrame:
        return self.read(FEEDBACK)

    @property
    def issues(self) -> DataFrame:
        return self.read(ISSUES)

    def query(
        self, sql: str, params: Mapping[str, Any] | Sequence[Any] = ()
    ) -> DataFrame:
        """Run a ``SELECT`` statement that references the five tables by unqualified name.

        ``params`` are bound to ``:name`` or ``?`` markers and never interpolated into the SQL. The
        statement runs as a subquery, so it is read-only.
        """
        dfs = {
            table.name: self.read(table)
            for table in STORE_TABLES
            if table.name in sql.lower()
        }
        ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in dfs)
        subquery = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
        args = dict(params) if isinstance(params, Mapping) else list(params)
        select = f"SELECT * FROM (\n{subquery}\n)"
        return self.spark.sql(f"WITH {ctes} {select}" if dfs else select, args, **dfs)
