"""Schemas, keys, constraints and defaults for the five store tables and their inputs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

# Defaults used by jobs when the caller provides no value.
DEFAULT_MONTH = "2026-01-01"
DEFAULT_MODEL_VERSION = "v1.0"
PENDING = "pendiente"

# Maximum string length per column, in code points.
MAX_SHOP_NAME = 200
MAX_CITY = 100
MAX_ITEM_NAME = 500
MAX_CATEGORY_NAME = 200
MAX_MODEL_VERSION = 50
MAX_AUTHOR = 200
MAX_STATUS = 50

MONTH = "forecast_month"
PAIR = ["item_id", "shop_id"]
PAIR_MONTH = [*PAIR, MONTH]


@dataclass(frozen=True)
class Table:
    """A table's schema and constraints.

    Parquet does not enforce constraints, so jobs validate them before writing.

    Attributes:
        columns: SQL type of each column, in order, starting with the ID column if there is one.
        key: Columns that identify a row; ``Store.insert_missing`` keeps them unique.
        partition_by: Partition column; each partition can be read and overwritten separately.
        required: Columns that must not contain nulls or empty strings.
        max_lengths: Maximum string length per column.
        defaults: Default values for columns omitted on write.
        time_column: Timestamp column that defaults to the run time when omitted on write.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)
    time_column: str | None = None

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


SHOPS = Table(
    "shops",
    {"shop_id": "bigint", "shop_name": "string", "city": "string"},
    key=("shop_id",),
    required=("shop_id", "shop_name"),
    max_lengths={"shop_name": MAX_SHOP_NAME, "city": MAX_CITY},
)

PRODUCTS = Table(
    "products",
    {
        "item_id": "bigint",
        "item_name": "string",
        "category_id": "bigint",
        "category_name": "string",
    },
    key=("item_id",),
    required=("item_id", "item_name"),
    max_lengths={"item_name": MAX_ITEM_NAME, "category_name": MAX_CATEGORY_NAME},
)

# ``rmse`` is computed per row, so it reduces to |predicted - actual|.
FORECASTS = Table(
    "forecasts",
    {
        "forecast_id": "bigint",
        "item_id": "bigint",
        "shop_id": "bigint",
        "forecast_month": "date",
        "predicted": "double",
        "actual": "double",
        "rmse": "double",
        "model_version": "string",
        "created_at": "timestamp_ntz",
    },
    key=("forecast_id",),
    partition_by=MONTH,
    required=("forecast_id", "item_id", "shop_id", "forecast_month", "predicted"),
    max_lengths={"model_version": MAX_MODEL_VERSION},
    defaults={"model_version": DEFAULT_MODEL_VERSION},
    time_column="created_at",
)

FEEDBACK = Table(
    "feedback",
    {
        "feedback_id": "bigint",
        "item_id": "bigint",
        "shop_id": "bigint",
        "author": "string",
        "comment_text": "string",
        "created_at": "timestamp_ntz",
    },
    key=("feedback_id",),
    required=("feedback_id", "item_id", "shop_id", "author", "comment_text"),
    max_lengths={"author": MAX_AUTHOR},
    time_column="created_at",
)

ISSUES = Table(
    "issues",
    {
        "issue_id": "bigint",
        "item_id": "bigint",
        "shop_id": "bigint",
        "reason": "string",
        "status": "string",
        "reported_at": "timestamp_ntz",
    },
    key=("item_id", "shop_id"),
    required=("issue_id", "item_id", "shop_id"),
    max_lengths={"status": MAX_STATUS},
    defaults={"status": PENDING},
    time_column="reported_at",
)

STORE_TABLES = (SHOPS, PRODUCTS, FORECASTS, FEEDBACK, ISSUES)

# Input tables. ``row_pos`` is unique and increases in delivery order, but may have gaps.

SHOP_LINES = Table(
    "shop_lines", {"row_pos": "bigint", "file_name": "string", "csv_line": "string"}
)

ITEM_ROWS = Table(
    "item_rows",
    {
        "row_pos": "bigint",
        "file_name": "string",
        "item_id": "bigint",
        "item_name": "string",
        "item_category_id": "string",
        "item_category_name": "string",
    },
    required=("item_id", "item_name"),
    max_lengths={"item_name": MAX_ITEM_NAME, "item_category_name": MAX_CATEGORY_NAME},
)

# Feature columns depend on the model, so no schema is declared.
FEATURES = Table("features", {}, required=("item_id", "shop_id"))

GROUND_TRUTH = Table(
    "ground_truth",
    {
        "row_pos": "bigint",
        "forecast_month": "date",
        "counted_by": "string",
        "units": "double",
        "returned_units": "int",
    },
)

KEYED_ACTUALS = Table(
    "keyed_actuals",
    {
        "item_id": "bigint",
        "shop_id": "bigint",
        "forecast_month": "date",
        "units": "double",
        "reported_at": "timestamp_ntz",
    },
)

# Planned prices. A higher ``price_id`` supersedes a lower one for the same item, shop and month.
SHELF_PRICES = Table(
    "shelf_prices",
    {
        "price_id": "bigint",
        "item_id": "bigint",
        "shop_id": "bigint",
        "price_month": "date",
        "list_price": "double",
        "sale_price": "double",
        "promo_days": "int",
        "on_sale_since": "date",
    },
)

MODEL_LEAVES = Table(
    "model_leaves",
    {
        "leaf_id": "bigint",
        "model_version": "string",
        "tree_no": "int",
        "conditions": (
            "array<struct<feature:string,threshold:double,is_above:boolean,if_missing:boolean>>"
        ),
        "leaf_value": "double",
    },
)

SUBMISSIONS = Table(
    "submissions",
    {
        "submission_id": "bigint",
        "item_id": "bigint",
        "shop_id": "bigint",
        "author": "string",
        "comment_text": "string",
        "flag_issue": "boolean",
        "submitted_at": "timestamp_ntz",
    },
    key=("submission_id",),
    required=("item_id", "shop_id", "author", "comment_text"),
    max_lengths={"author": MAX_AUTHOR},
)
