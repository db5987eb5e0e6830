"""Forecast explorer queries: pages of the latest forecasts, their KPIs and chart data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    xxhash64,
)

from shelfcast.frames import union_all
from shelfcast.functions import metrics
from shelfcast.operators.catalog import join_catalogs
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.operators.ordering import (
    top_k_rows,
    top_k_rows_per_group,
    prefilter_top_k,
    add_row_numbers_single_partition,
)
from shelfcast.schemas import MONTH, PAIR

PAGE_ROWS = 500
PAGE_COLUMNS = ["row_no", "product", "shop", MONTH, "predicted", "actual", "rmse"]
# 2**14 HyperLogLog registers give a standard error of about 0.8 percent.
SKETCH_BITS = 14


def _newest_first() -> list[Column]:
    return [
        desc(MONTH),
        *map(asc_nulls_last, ["shop_id", "item_id", "predicted", "actual"]),
    ]


def _is_latest_month(forecasts: DataFrame) -> Column:
    return col(MONTH) == forecasts.agg(F.max(MONTH)).first()[0]


def explore(
    forecasts: DataFrame,
    products: DataFrame,
    shops: DataFrame,
    shop_id: int | None = None,
    category: str | None = None,
    limit: int | None = PAGE_ROWS,
) -> DataFrame:
    """Return the latest forecasts with catalog names. None disables a filter; 0 is a valid shop id.

    Older dates are read only if the latest date has too few rows to fill the page.
    """
    enriched_df = join_catalogs(forecasts, products, shops)
    if shop_id is not None:
        enriched_df = enriched_df.filter(col("shop_id") == shop_id)
    if category is not None:
        enriched_df = enriched_df.filter(col("category") == category)
    candidates = prefilter_top_k(enriched_df, _is_latest_month(forecasts), limit)
    return top_k_rows(candidates, _newest_first(), limit).select(*PAGE_COLUMNS)


def pages_by_shop(
    forecasts: DataFrame, products: DataFrame, shops: DataFrame, limit: int = PAGE_ROWS
) -> DataFrame:
    """Build the explorer page for every shop in one run.

    If the latest date fills a shop's page, its older forecasts are pruned before any shuffle.
    Catalog names are joined only after the limit is applied.
    """
    is_latest = _is_latest_month(forecasts)
    latest_df = forecasts.filter(is_latest).join(products, "item_id", "left_semi")
    full_page_shops = (
        latest_df.groupBy(col("shop_id").alias("filled"))
        .count()
        .filter(col("count") >= limit)
    )
    can_prune = (col("shop_id") == col("filled")) & ~is_latest
    pruned_df = forecasts.join(
        broadcast_if_small(full_page_shops), can_prune, "left_anti"
    )
    candidates = pruned_df.join(products, "item_id", "left_semi")
    pages = top_k_rows_per_group(candidates, "shop_id", _newest_first(), limit)
    return join_catalogs(pages, products, shops).select("shop_id", *PAGE_COLUMNS)


def page_kpis(page: DataFrame) -> DataFrame:
    """Compute the KPIs for one page. Products are counted by name, not by id."""
    return page.agg(
        count("*").alias("n_rows"),
        count_distinct("product").alias("n_products"),
        avg("rmse").alias("mean_rmse"),
        count_distinct(MONTH).alias("n_months"),
    )


def page_series(page: DataFrame) -> DataFrame:
    """Unpivot a page for a line chart: two points per forecast, oldest first, not aggregated."""
    points = page.unpivot(MONTH, ["predicted", "actual"], "series", "units")
    order = [MONTH, "series", asc_nulls_last("units")]
    return add_row_numbers_single_partition(points, order).select(
        "row_no", MONTH, "series", "units"
    )


def kpis_for_all_filters(
    forecasts: DataFrame, products: DataFrame, shops: DataFrame
) -> DataFrame:
    """Compute ``page_kpis`` per filter combination with no row limit; a null key means no filter.

    A cube with two distinct counts would expand every forecast into twelve rows. Dates and names
    are therefore pre-aggregated separately, then exploded into their filter combinations.
    """
    keys = ["shop_id", "category"]
    by_date = join_catalogs(forecasts, products, shops).groupBy(*keys, MONTH)
    grouped_dates = _explode_filter_combinations(
        by_date.agg(*metrics.error_sums())
    ).groupBy(*keys)
    distinct_pairs = join_catalogs(forecasts.select(*PAIR).distinct(), products, shops)
    grouped_products = _explode_filter_combinations(distinct_pairs).groupBy(*keys)
    partial_kpis = [
        grouped_dates.agg(
            F.sum("n_forecasts").alias("n_rows"),
            metrics.mae().alias("mean_rmse"),
            count_distinct(MONTH).alias("n_months"),
        ),
        grouped_products.agg(count_distinct("product").alias("n_products")),
    ]
    kpi_cols = ["n_rows", "n_products", "mean_rmse", "n_months"]
    return (
        union_all(partial_kpis)
        .groupBy(*keys)
        .agg(*(F.max(name).alias(name) for name in kpi_cols))
    )


def approximate_kpis(
    forecasts: DataFrame, products: DataFrame, shops: DataFrame
) -> DataFrame:
    """Compute the row count, mean error and approximate distinct product name count per shop.

    A null shop is the grand total. Names are hashed first because the sketch skips empty strings.
    """
    hashed_df = products.withColumn("item_name", xxhash64("item_name"))
    pairs = join_catalogs(
        forecasts.groupBy(*PAIR).agg(*metrics.error_sums()), hashed_df, shops
    )
    return pairs.rollup("shop_id").agg(
        F.sum("n_forecasts").alias("n_rows"),
        metrics.mae().alias("mean_rmse"),
        hll_sketch_estimate(hll_sketch_agg("product", SKETCH_BITS)).alias(
            "approx_products"
        ),
    )


def _explode_filter_combinations(df: DataFrame) -> DataFrame:
    """Emit a row per matching filter combination. Null categories match only "all categories"."""
    category_filters = array_distinct(array("category", lit(None)))
    exploded_df = df.withColumn("shop_id", explode(array("shop_id", lit(None))))
    return exploded_df.withColumn("category", explode(category_filters))
