"""Update forecast error metrics from a stream of shop sales reports and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfcast.frames import union_all
from shelfcast.operators.actuals import get_latest_reports
from shelfcast.operators.batches import filter_by_months, collect_distinct_months
from shelfcast.operators.evaluation import (
    errors_by_shop_and_overall,
    sum_errors_against_reports,
)
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.schemas import KEYED_ACTUALS, MONTH, Table
from shelfcast.scratch import staged
from shelfcast.sources.store import Store
from shelfcast.streaming.arrivals import start_micro_batch_query

SALES_REPORTS = Table("sales_reports", KEYED_ACTUALS.columns, partition_by=MONTH)

SHOP_MONTH_KEY = ["shop_id", MONTH]
# Maximum number of shop ids pushed down to scans. Above it, only the subsequent join filters shops.
MAX_SHOP_FILTER_IDS = 1_000

# A null shop_id marks the rollup across all shops.
REPORTED_ERRORS = Table(
    "reported_errors",
    {
        "forecast_month": "date",
        "category": "string",
        "shop_id": "bigint",
        "n_evaluated": "bigint",
        "absolute_sum": "double",
        "squared_sum": "double",
        "mae": "double",
        "global_rmse": "double",
    },
    partition_by=MONTH,
)


def stream_errors(
    reports: DataFrame, store: Store, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``reported_errors``: errors against reported sales per date and category."""
    return start_micro_batch_query(
        reports,
        lambda batch_df, _: update_errors(store, batch_df),
        checkpoint,
        interval,
    )


def update_errors(store: Store, reports: DataFrame) -> None:
    """Append ``reports`` to ``sales_reports`` and recompute errors for affected shops and dates.

    The latest report is selected by a max aggregate, so duplicates from a replayed micro-batch are
    harmless. Recomputing the sums instead of adjusting them lets a correction replace the earlier
    value exactly. Other shops keep their stored sums; a date with none is computed in full.
    """
    with staged(get_latest_reports(reports)) as latest_df:
        months = collect_distinct_months(latest_df)
        store.append(SALES_REPORTS, latest_df)

        existing_df = filter_by_months(store.read(REPORTED_ERRORS), months).dropna(
            subset="shop_id"
        )
        affected_keys = broadcast_if_small(latest_df.select(*SHOP_MONTH_KEY).distinct())
        unchanged_df = existing_df.join(affected_keys, SHOP_MONTH_KEY, "left_anti")
        existing_months = collect_distinct_months(existing_df)
        shop_filter = _shop_pushdown_filter(latest_df)
        new_months = [month for month in months if month not in existing_months]

        def filter_affected(df: DataFrame) -> DataFrame:
            pruned_df = filter_by_months(df, existing_months).filter(shop_filter)
            return union_all(
                [
                    pruned_df.join(affected_keys, SHOP_MONTH_KEY, "left_semi"),
                    filter_by_months(df, new_months),
                ]
            )

        all_reports = store.read(SALES_REPORTS)
        recomputed_df = sum_errors_against_reports(
            filter_affected(store.forecasts),
            filter_affected(all_reports),
            store.products,
        )
        errors_df = errors_by_shop_and_overall(union_all([unchanged_df, recomputed_df]))
        store.replace_partitions(REPORTED_ERRORS, months, errors_df)


def current_errors(store: Store) -> DataFrame:
    """Return errors per date and category across all shops, as of the latest micro-batch."""
    overall_df = store.read(REPORTED_ERRORS).filter(col("shop_id").isNull())
    return overall_df.select(MONTH, "category", "n_evaluated", "mae", "global_rmse")


def _shop_pushdown_filter(reports: DataFrame) -> Column:
    """Build a Parquet pushdown predicate that matches at least the shops in ``reports``."""
    shops = (
        reports.select("shop_id").distinct().limit(MAX_SHOP_FILTER_IDS + 1).collect()
    )
    if len(shops) > MAX_SHOP_FILTER_IDS:
        return lit(True)
    return col("shop_id").isin([shop_id for (shop_id,) in shops])
