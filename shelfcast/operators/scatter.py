"""Sample points for the scatter plot of predicted versus actual units."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, shiftrightunsigned, xxhash64

from shelfcast.operators.catalog import join_products
from shelfcast.operators.evaluation import filter_evaluated
from shelfcast.operators.ordering import (
    top_k_rows,
    prefilter_top_k,
    add_row_numbers_single_partition,
)
from shelfcast.schemas import MONTH, PAIR_MONTH

SCATTER_ROWS = 2_000
DRAW_RANGE = 2**62
# Oversampling factor for the hash prefilter, to allow for forecasts without actuals.
DRAW_MARGIN = 8


def sample_points_by_key(
    forecasts: DataFrame, products: DataFrame, limit: int = SCATTER_ROWS
) -> DataFrame:
    """Return the first evaluated forecasts by key, with the plot diagonal's end as ``axis_max``."""
    (max_item_id,) = (
        products.orderBy("item_id").limit(limit).agg(F.max("item_id")).first()
    )
    points = join_products(filter_evaluated(forecasts), products)
    points = prefilter_top_k(points, col("item_id") <= max_item_id, limit)
    axis_max = F.max(greatest("predicted", "actual")).over(Window.partitionBy())
    return top_k_rows(points, [*PAIR_MONTH, "predicted", "actual"], limit).select(
        "row_no", "predicted", "actual", "category", axis_max.alias("axis_max")
    )


def sample_points_by_hash(
    forecasts: DataFrame, products: DataFrame, size: int = SCATTER_ROWS, seed: int = 0
) -> DataFrame:
    """Sample evaluated forecasts uniformly by taking those with the lowest seeded hash of their id.

    Unlike ``rand``, a hash selects the same rows regardless of partitioning or task retries.
    """
    id_hash = shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), "forecast_id"), 2)
    cutoff = min(
        DRAW_RANGE, DRAW_RANGE * DRAW_MARGIN * size // max(forecasts.count(), 1)
    )
    points = prefilter_top_k(
        join_products(filter_evaluated(forecasts), products), id_hash < cutoff, size
    )
    sampled = points.orderBy(id_hash, "forecast_id").limit(size)
    return add_row_numbers_single_partition(sampled, ["forecast_id"]).select(
        "row_no", "forecast_id", "shop_id", MONTH, "predicted", "actual", "category"
    )
