"""Read-only data quality checks of inputs and stored tables against the store's constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.frames import union_all
from shelfcast.operators import drift, keys, quality
from shelfcast.operators.feedback import deduplicate_posts
from shelfcast.plans import audit
from shelfcast.queries.sql_parts import (
    FEATURE_NAMES,
    KNOWN_ITEM_PREDICATE,
    KNOWN_SHOP_PREDICATE,
    stored_column_sql,
)
from shelfcast.schemas import (
    FEATURES,
    FEEDBACK,
    FORECASTS,
    ISSUES,
    ITEM_ROWS,
    KEYED_ACTUALS,
    PAIR,
    PAIR_MONTH,
    STORE_TABLES,
    SUBMISSIONS,
    Table,
)
from shelfcast.sources.snapshot import Snapshot

TABLES_WITH_IDS = (FEATURES, KEYED_ACTUALS, SUBMISSIONS, FORECASTS, FEEDBACK, ISSUES)


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input values that are required but missing, or exceed the column's maximum length."""
    snapshot = Snapshot(spark, data_dir)
    id_columns = (
        (ITEM_ROWS, "row_pos"),
        (FEATURES, "row_pos"),
        (SUBMISSIONS, "submission_id"),
    )
    return union_all(
        quality.column_violations(snapshot.read(table), table, id_column)
        for table, id_column in id_columns
    ).distinct()


COLUMN_VIOLATIONS_SQL = """
WITH cells(source_table, row_id, column_name, cell, is_required, longest) AS (
    SELECT 'item_rows', row_pos, 'item_id', item_id::VARCHAR, true, NULL FROM item_rows
    UNION SELECT 'item_rows', row_pos, 'item_name', item_name, true, 500 FROM item_rows
    UNION SELECT 'item_rows', row_pos, 'item_category_name', item_category_name, false, 200
          FROM item_rows
    UNION SELECT 'features', row_pos, 'item_id', item_id::VARCHAR, true, NULL FROM features
    UNION SELECT 'features', row_pos, 'shop_id', shop_id::VARCHAR, true, NULL FROM features
    UNION SELECT 'submissions', submission_id, 'item_id', item_id::VARCHAR, true, NULL
          FROM submissions
    UNION SELECT 'submissions', submission_id, 'shop_id', shop_id::VARCHAR, true, NULL
          FROM submissions
    UNION SELECT 'submissions', submission_id, 'author', author, true, 200 FROM submissions
    UNION SELECT 'submissions', submission_id, 'comment_text', comment_text, true, NULL
          FROM submissions
)
SELECT source_table, row_id, column_name,
       if(length(cell) > longest, 'too_long', 'missing') AS violation,
       nullif(length(cell), 0)::INTEGER AS n_chars
FROM cells
WHERE length(cell) > longest OR (is_required AND coalesce(cell, '') = '')
"""


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item and shop ids in input or fact tables that are missing from the dimension tables."""
    snapshot = Snapshot(spark, data_dir)
    tables = {table.name: snapshot.read(table) for table in TABLES_WITH_IDS}
    return keys.find_orphan_keys(tables, snapshot.products, snapshot.shops)


ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS source_table, '{key}' AS key_column, {key} AS key_value,
           count(*) AS n_rows
    FROM {table.name} ANTI JOIN {dim_table} USING ({key})
    WHERE {key} IS NOT NULL
    GROUP BY {key}
    """
    for table in TABLES_WITH_IDS
    for key, dim_table in (("item_id", "products"), ("shop_id", "shops"))
)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in input items, features, stored forecasts and issue flags."""
    snapshot = Snapshot(spark, data_dir)
    flags = deduplicate_posts(snapshot.read(SUBMISSIONS).filter("flag_issue"))
    checks = (
        (ITEM_ROWS, snapshot.read(ITEM_ROWS), ["item_id"]),
        (FEATURES, snapshot.read(FEATURES), PAIR_MONTH),
        (FORECASTS, snapshot.forecasts, PAIR_MONTH),
        (SUBMISSIONS, flags, PAIR),
    )
    duplicates = union_all(
        keys.find_duplicate_keys(df, key_columns).withColumn(
            "source_table", lit(table.name)
        )
        for table, df, key_columns in checks
    )
    return duplicates.select("source_table", *PAIR_MONTH, "n_rows")


DUPLICATE_KEYS_SQL = """
SELECT *, count(*) AS n_rows
FROM (
    SELECT 'forecasts' AS source_table, item_id, shop_id, forecast_month FROM forecasts
    UNION ALL SELECT 'item_rows', item_id, NULL, NULL FROM item_rows
    UNION ALL SELECT 'features', item_id, shop_id, forecast_month FROM features
              WHERE shop_id IS NOT NULL
    UNION ALL SELECT 'submissions', item_id, shop_id, NULL FROM (SELECT DISTINCT * FROM submissions)
              WHERE shop_id IS NOT NULL AND flag_issue
)
WHERE item_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
"""


def audit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each constraint on the five stored tables."""
    return audit.audit_store(Snapshot(spark, data_dir))


def _rules_sql(table: Table) -> dict[str, str]:
    key = ", ".join(table.key)
    rules = {
        f"{name} missing": f"coalesce({name}::VARCHAR, '') = ''"
        for name in table.required
    }
    for name, max_length in table.max_lengths.items():
        rules[f"{name} too_long"] = f"length({stored_column_sql(name)}) > {max_length}"
    duplicates_sql = (
        f"SELECT ({key}) FROM {table.name} GROUP BY {key} HAVING count(*) > 1"
    )
    rules["key repeated"] = f"({key}) IN ({duplicates_sql})"
    if table in TABLES_WITH_IDS:
        rules |= {
            "item_id unknown": f"NOT {KNOWN_ITEM_PREDICATE}",
            "shop_id unknown": f"NOT {KNOWN_SHOP_PREDICATE}",
        }
    return rules


AUDIT_STORE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{rule}' AS rule, count(*) AS n_rows
    FROM {table.name} WHERE {violation_predicate}
    """
    for table in STORE_TABLES
    for rule, violation_predicate in _rules_sql(table).items()
)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing value count, range and mean of each feature per batch."""
    return quality.feature_profile(Snapshot(spark, data_dir).read(FEATURES))


FEATURE_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT forecast_month, '{name}' AS feature_name, count(*) AS n_rows,
           count(*) FILTER (cell IS NULL OR isnan(cell)) AS n_missing,
           count(*) FILTER (isinf(cell)) AS n_infinite,
           min(cell) FILTER (isfinite(cell)) AS min_value,
           max(cell) FILTER (isfinite(cell)) AS max_value,
           avg(cell) FILTER (isfinite(cell)) AS mean_value
    FROM (SELECT forecast_month, {name}::DOUBLE AS cell FROM features)
    GROUP BY forecast_month
    """ for name in FEATURE_NAMES)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift in later batches, using the first batch as the baseline."""
    return drift.feature_drift(Snapshot(spark, data_dir).read(FEATURES))


FEATURE_DRIFT_SQL = f"""
WITH cells AS (
    SELECT forecast_month, unnest({list(FEATURE_NAMES)}) AS feature_name,
           unnest([{", ".join(FEATURE_NAMES)}]::DOUBLE[]) AS x,
           (SELECT min(forecast_month) FROM features) AS baseline_month
    FROM features
), compared AS (
    SELECT later AS forecast_month, feature_name, baseline_month, x,
           cells.forecast_month = later AS is_later, coalesce(isnan(x), true)::INT AS is_missing
    FROM cells JOIN (SELECT DISTINCT forecast_month AS later FROM features)
      ON later > baseline_month AND cells.forecast_month IN (later, baseline_month)
), running AS (
    SELECT *, count(*) FILTER (isfinite(x) AND is_later) OVER whole AS n_ours,
           count(*) FILTER (isfinite(x) AND NOT is_later) OVER whole AS n_theirs,
           count(*) FILTER (isfinite(x) AND is_later) OVER (whole ORDER BY x) AS ours,
           count(*) FILTER (isfinite(x) AND NOT is_later) OVER (whole ORDER BY x) AS theirs
    FROM compared WINDOW whole AS (PARTITION BY forecast_month, feature_name)
)
SELECT forecast_month, feature_name, baseline_month, n_theirs AS n_baseline, n_ours AS n_values,
       max(abs(ours / nullif(n_ours, 0) - theirs / nullif(n_theirs, 0))) AS distance,
       avg(is_missing) FILTER (NOT is_later) AS baseline_missing_share,
       avg(is_missing) FILTER (is_later) AS missing_share
FROM running
GROUP BY ALL
"""
