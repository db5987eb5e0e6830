"""Sync the store to the relational database that backs a dashboard."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from shelfcast.functions.cells import parse_month
from shelfcast.operators.batches import filter_by_months
from shelfcast.schemas import FEEDBACK, ISSUES, PRODUCTS, SHOPS
from shelfcast.sources.database import Database
from shelfcast.sources.tables import TableSource

log = logging.getLogger(__name__)


def sync_database(
    store: TableSource, database: Database, months: Iterable[date | str]
) -> None:
    """Insert new shops, items, comments and issues, then replace the forecasts for ``months``.

    Inserts skip existing rows, so a status set manually in the database is preserved. Each step
    runs in a single transaction and is idempotent.
    """
    for table in (SHOPS, PRODUCTS, FEEDBACK, ISSUES):
        n_inserted = database.insert_missing(table, store.read(table))
        log.info("Added %d rows to the database's %s", n_inserted, table.name)
    for month in map(parse_month, months):
        n_deleted, n_inserted = database.replace_month(
            month, filter_by_months(store.forecasts, [month])
        )
        log.info(
            "Replaced %d forecasts of %s in the database by %d",
            n_deleted,
            month,
            n_inserted,
        )
