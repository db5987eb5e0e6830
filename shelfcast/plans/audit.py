"""Audit stored tables against their constraints. Parquet enforces none, and other tools may write too."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.frames import union_all
from shelfcast.operators.quality import audit_table
from shelfcast.schemas import STORE_TABLES
from shelfcast.sources.tables import TableSource


def audit_store(tables: TableSource) -> DataFrame:
    """Count violations per table and rule: required values, lengths, unique and foreign keys."""
    products, shops = tables.products, tables.shops
    return union_all(
        audit_table(tables.read(table), table, products, shops)
        for table in STORE_TABLES
    )
