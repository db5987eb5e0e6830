"""Forecast explorer queries, unfiltered or filtered by the lowest shop id and the top category."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfcast.frames import run_concurrently, union_all
from shelfcast.operators import explorer
from shelfcast.queries.sql_parts import NAMED_FORECASTS
from shelfcast.sources.snapshot import Snapshot

CATEGORY = "Board Games"

SHOP_FILTER = "shop_id = (SELECT min(shop_id) FROM shops)"
CATEGORY_FILTER = f"category = '{CATEGORY}'"
NEWEST_FIRST = "forecast_month DESC, shop_id, item_id, predicted, actual NULLS LAST"


def _load_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    snapshot = Snapshot(spark, data_dir)
    return snapshot.forecasts, snapshot.products, snapshot.shops


def _get_min_shop_id(shops: DataFrame) -> int | None:
    return shops.agg(F.min("shop_id")).first()[0]


def _page_sql(predicate: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY {NEWEST_FIRST}) AS row_no,
               product, shop, forecast_month, predicted, actual, rmse
        FROM {NAMED_FORECASTS} WHERE {predicate}
        QUALIFY row_no <= 500
    """


def explore_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default explorer page: the latest 500 forecasts with product and shop names."""
    return explorer.explore(*_load_tables(spark, data_dir))


EXPLORE_FORECASTS_SQL = _page_sql("true")


def explore_shop_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 forecasts for ``CATEGORY`` in the shop with the lowest id."""
    forecasts, products, shops = _load_tables(spark, data_dir)
    return explorer.explore(
        forecasts, products, shops, _get_min_shop_id(shops), CATEGORY
    )


EXPLORE_SHOP_CATEGORY_SQL = _page_sql(f"{SHOP_FILTER} AND {CATEGORY_FILTER}")


def explorer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page KPIs with no filter, the shop filter, the category filter, and both."""
    forecasts, products, shops = _load_tables(spark, data_dir)
    shop_id = _get_min_shop_id(shops)
    filter_options = {
        "all": (None, None),
        "shop": (shop_id, None),
        "category": (None, CATEGORY),
        "both": (shop_id, CATEGORY),
    }
    explore = partial(explorer.explore, forecasts, products, shops)
    pages = run_concurrently(
        spark, [partial(explore, *filters) for filters in filter_options.values()]
    )
    return union_all(
        explorer.page_kpis(page).select(lit(filter_name).alias("filter_choice"), "*")
        for filter_name, page in zip(filter_options, pages)
    )


EXPLORER_KPIS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{filter_name}' AS filter_choice, count(*) AS n_rows, count(DISTINCT product) AS n_products,
           avg(rmse) AS mean_rmse, count(DISTINCT forecast_month) AS n_months
    FROM ({_page_sql(predicate)})
    """
    for filter_name, predicate in {
        "all": "true",
        "shop": SHOP_FILTER,
        "category": CATEGORY_FILTER,
        "both": f"{SHOP_FILTER} AND {CATEGORY_FILTER}",
    }.items()
)


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual time series for the ``explore_shop_category`` page."""
    return explorer.page_series(explore_shop_category(spark, data_dir))


FORECAST_SERIES_SQL = f"""
WITH page AS ({EXPLORE_SHOP_CATEGORY_SQL})
SELECT row_number() OVER (ORDER BY forecast_month, series, units NULLS LAST) AS row_no, *
FROM (
    SELECT forecast_month, 'predicted' AS series, predicted AS units FROM page
    UNION ALL SELECT forecast_month, 'actual', actual FROM page
)
"""


def explorer_pages_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 forecasts for each shop."""
    return explorer.pages_by_shop(*_load_tables(spark, data_dir))


EXPLORER_PAGES_BY_SHOP_SQL = f"""
SELECT shop_id, row_number() OVER (PARTITION BY shop_id ORDER BY {NEWEST_FIRST}) AS row_no,
       product, shop, forecast_month, predicted, actual, rmse
FROM {NAMED_FORECASTS}
QUALIFY row_no <= 500
"""


def explorer_kpis_all_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs over all forecasts for every combination of shop and category filters."""
    return explorer.kpis_for_all_filters(*_load_tables(spark, data_dir))


EXPLORER_KPIS_ALL_FILTERS_SQL = f"""
SELECT shop_id, category, count(*) AS n_rows, count(DISTINCT product) AS n_products,
       avg(rmse) AS mean_rmse, count(DISTINCT forecast_month) AS n_months
FROM {NAMED_FORECASTS}
GROUP BY CUBE (shop_id, category)
HAVING count(*) > 0 AND (category IS NOT NULL OR grouping(category) = 1)
"""


def approx_explorer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per shop and overall, using an approximate distinct product count for speed."""
    return explorer.approximate_kpis(*_load_tables(spark, data_dir))
