"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

from __future__ import annotations

FEATURE_NAMES = (
    "month_of_year",
    "months_on_sale",
    "units_lag_1",
    "units_lag_2",
    "units_lag_3",
    "units_lag_12",
    "item_mean_lag_1",
    "list_price",
    "price_ratio",
    "promo_days",
)


def stored_column_sql(column: str) -> str:
    """Return SQL for a store column, deriving ``city`` and ``rmse``, which snapshots omit."""
    derived = {
        "city": "split_part(shop_name, ' ', 1)",
        "rmse": "abs(predicted - actual)",
    }
    return derived.get(column, column)


def nan_to_null(expr: str) -> str:
    return f"if(isnan({expr}), NULL, {expr})"


def parse_bigint_sql(expr: str) -> str:
    digits = rf"regexp_extract({expr}, '^ *(-?[0-9]{{1,18}})(\.[0-9]+)? *$', 1)"
    return f"try_cast({digits} AS BIGINT)"


def score_features_sql(relation: str, version_expr: str = "'v1.0'") -> str:
    """Build a subquery that adds ``raw_score`` and ``predicted`` to the rows of ``relation``."""
    cases = " ".join(f"WHEN '{name}' THEN f.{name}::DOUBLE" for name in FEATURE_NAMES)
    feature_value = nan_to_null(f"CASE c.feature {cases} END")
    return f"""(
        SELECT *, CASE WHEN raw_score < 0 THEN 0 ELSE raw_score END AS predicted
        FROM (
            SELECT f.*, coalesce(sum(l.leaf_value) FILTER (
                len(l.conditions) = len(list_filter(l.conditions, lambda c:
                    c.feature IS NOT NULL AND c.threshold IS NOT NULL
                    AND c.is_above IS NOT NULL AND c.if_missing IS NOT NULL
                    AND coalesce(({feature_value} > c.threshold) = c.is_above, c.if_missing)))
            ), 0) AS raw_score
            FROM {relation} f LEFT JOIN model_leaves l ON l.model_version = {version_expr}
            GROUP BY ALL
        )
    )"""


def expected_errors_sql(relation: str) -> str:
    """Build a subquery estimating the error of each forecast in ``relation`` with no actual."""
    prior_months = "ORDER BY month_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"""(
        SELECT forecast_id, item_id, shop_id, forecast_month, predicted,
               CASE basis WHEN 'series' THEN of_series WHEN 'item' THEN of_item
                          WHEN 'category' THEN of_category END AS expected_error, basis
        FROM (
            SELECT *, avg(error) OVER series AS of_series, avg(error) OVER item AS of_item,
                   avg(error) OVER same_category AS of_category,
                   CASE WHEN count(error) OVER series >= 3 THEN 'series'
                        WHEN count(error) OVER item >= 3 THEN 'item'
                        WHEN is_known AND count(error) OVER same_category >= 3 THEN 'category'
                   END AS basis
            FROM (
                SELECT f.*, category_name, item_name IS NOT NULL AS is_known,
                       abs(predicted - actual) AS error,
                       year(forecast_month) * 12 + month(forecast_month) AS month_no
                FROM {relation} f LEFT JOIN products USING (item_id)
            )
            WINDOW series AS (PARTITION BY item_id, shop_id {prior_months}),
                   item AS (PARTITION BY item_id {prior_months}),
                   same_category AS (PARTITION BY is_known, category_name {prior_months})
        )
        WHERE actual IS NULL
    )"""


SCORED_FEATURES = score_features_sql("features")

CATEGORIZED_FORECASTS = """(
    SELECT f.*, abs(predicted - actual) AS rmse, item_name AS product, category_name AS category
    FROM forecasts f JOIN products USING (item_id)
)"""

NAMED_FORECASTS = f"""(
    SELECT f.*, shop_name AS shop, split_part(shop_name, ' ', 1) AS city
    FROM {CATEGORIZED_FORECASTS} f JOIN shops USING (shop_id)
)"""

KNOWN_ITEM_PREDICATE = "coalesce(item_id IN (SELECT item_id FROM products), false)"
KNOWN_SHOP_PREDICATE = "coalesce(shop_id IN (SELECT shop_id FROM shops), false)"

VALID_POST_PREDICATE = f"""(
    coalesce(length(author) BETWEEN 1 AND 200 AND comment_text <> '', false)
    AND {KNOWN_ITEM_PREDICATE} AND {KNOWN_SHOP_PREDICATE}
)"""

BATCH_ROW_NUMBER = "row_number() OVER (PARTITION BY forecast_month ORDER BY row_pos)"

BATCHES = f"""(
    SELECT forecast_month, rows_read, coalesce(n_truth, 0) AS truth_rows,
           CASE WHEN n_truth <> rows_read THEN 'length_mismatch'
                WHEN NOT has_good_keys THEN 'bad_keys'
                ELSE 'published' END AS status
    FROM (
        SELECT forecast_month, count(*) AS rows_read,
               bool_and({KNOWN_ITEM_PREDICATE} AND {KNOWN_SHOP_PREDICATE}) AS has_good_keys
        FROM features GROUP BY forecast_month
    ) LEFT JOIN (
        SELECT forecast_month, count(*) AS n_truth FROM ground_truth GROUP BY forecast_month
    ) USING (forecast_month)
)"""

PAIRED_FEATURES = f"""(
    SELECT f.*, t.actual, abs(f.predicted - t.actual) AS rmse
    FROM (SELECT *, {BATCH_ROW_NUMBER} AS row_no FROM {SCORED_FEATURES}) f
    LEFT JOIN (
        SELECT forecast_month, {BATCH_ROW_NUMBER} AS row_no, {nan_to_null("units")} AS actual
        FROM ground_truth JOIN {BATCHES} USING (forecast_month)
        WHERE truth_rows = rows_read
    ) t USING (forecast_month, row_no)
)"""

LATEST_REPORTS = """(
    SELECT item_id, shop_id, forecast_month, units
    FROM keyed_actuals
    WHERE NOT isnan(units)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY item_id, shop_id, forecast_month
        ORDER BY reported_at DESC NULLS LAST, units DESC)
)"""
