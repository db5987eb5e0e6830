"""Merge late-arriving actual sales into published forecasts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from shelfcast.operators.actuals import apply_actuals, find_changed_actuals
from shelfcast.operators.batches import filter_by_months, collect_distinct_months
from shelfcast.operators.joins import sieve
from shelfcast.schemas import FORECASTS, PAIR_MONTH
from shelfcast.scratch import materialize
from shelfcast.sources.store import Store

log = logging.getLogger(__name__)


def merge_late_actuals(store: Store, reports: DataFrame) -> DataFrame:
    """Backfill or correct actuals from keyed sales reports and recompute errors without rescoring.

    Only date partitions with reports are read and only changed ones are rewritten, so repeating
    a merge is a no-op. Safe to rerun after a failure at any point. Returns the changes produced
    by ``find_changed_actuals``.
    """
    forecasts_df = filter_by_months(
        store.recover().forecasts, collect_distinct_months(reports)
    )
    changes_df = materialize(
        find_changed_actuals(sieve(forecasts_df, reports, PAIR_MONTH), reports)
    )
    changed_months = collect_distinct_months(changes_df)
    merged_df = apply_actuals(
        filter_by_months(forecasts_df, changed_months), changes_df
    )
    store.replace_partitions(FORECASTS, changed_months, merged_df, rebalance=False)
    log.info("Merged late actuals into %d forecast dates", len(changed_months))
    return changes_df
