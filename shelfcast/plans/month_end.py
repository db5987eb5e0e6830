"""Month-end pipeline that turns shop sales reports into next month's forecasts for finance."""

from __future__ import annotations

import logging
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfcast.functions.cells import parse_month
from shelfcast.models.base import Model
from shelfcast.operators import history
from shelfcast.operators.batches import filter_by_months
from shelfcast.operators.ordering import add_row_numbers_distributed
from shelfcast.plans.late_actuals import merge_late_actuals
from shelfcast.plans.publishing import publish_by_row
from shelfcast.schemas import MONTH, PAIR, Table
from shelfcast.scratch import materialize, scope
from shelfcast.sources.store import Store

log = logging.getLogger(__name__)

FEATURE_BATCHES = Table(
    "feature_batches",
    {
        "row_no": "bigint",
        "forecast_month": "date",
        "item_id": "bigint",
        "shop_id": "bigint",
        "month_of_year": "int",
        "months_on_sale": "int",
        **{f"units_lag_{lag}": "double" for lag in history.LAGS},
        "item_mean_lag_1": "double",
        "list_price": "double",
        "price_ratio": "double",
        "promo_days": "int",
    },
    partition_by=MONTH,
)

FINANCE_OUTLOOK = Table(
    "finance_outlook",
    {
        "item_id": "bigint",
        "shop_id": "bigint",
        "forecast_id": "bigint",
        "forecast_month": "date",
        "predicted": "double",
        "model_version": "string",
        "expected_error": "double",
        "basis": "string",
    },
    partition_by=MONTH,
)


class MonthEndResult(NamedTuple):
    """Counts of changed actuals and of published and quarantined feature rows in one run."""

    actuals_changed: int
    published: int
    set_aside: int


@scope()
def close_month(
    store: Store,
    month: date | str,
    reports: DataFrame,
    prices: DataFrame,
    model: Model,
    run_time: datetime | None = None,
) -> MonthEndResult:
    """Merge reported sales, then build, publish and report forecasts for the upcoming ``month``.

    Writes features to ``feature_batches``, rows with unknown ids to ``rejected_forecasts``, and
    forecasts with expected errors to ``finance_outlook``. Each step reads the previous step's stored
    output and overwrites only that date's partition, so the job is safe to rerun after a failure.
    """
    months = [parse_month(month)]
    n_actuals_changed = merge_late_actuals(store, reports).count()

    features_df = materialize(
        history.build_planned_features(store.forecasts, prices, month)
    )
    batch_counts = store.replace_partitions(
        FEATURE_BATCHES, months, add_row_numbers_distributed(features_df, PAIR)
    )
    batch_df = filter_by_months(store.read(FEATURE_BATCHES), months)
    publish_by_row(store, model, batch_df, run_time=run_time, expected=months)

    outlook_df = history.estimate_errors(store.forecasts, store.products, month=month)
    outlook_df = outlook_df.withColumn("model_version", lit(model.version))
    n_published = sum(
        store.replace_partitions(FINANCE_OUTLOOK, months, outlook_df).values()
    )
    result = MonthEndResult(
        n_actuals_changed, n_published, sum(batch_counts.values()) - n_published
    )
    log.info("Closed the month before %s: %s", month, result)
    return result
