"""A small snapshot of edge-case values. All data, including malformed lines, is synthetic.

Only ids are unique and only required columns are non-null. Fact rows may have no matching item or
shop, issues may share an item-shop pair, row positions interleave across files, and stored numbers
may be NaN.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.queries.sql_parts import FEATURE_NAMES

INTEGER_FEATURES = ("month_of_year", "months_on_sale", "promo_days")
FEATURE_SCHEMA = ", ".join(
    ["row_pos bigint", "forecast_month date", "item_id bigint", "shop_id bigint"]
    + [
        f"{name} {'int' if name in INTEGER_FEATURES else 'double'}"
        for name in FEATURE_NAMES
    ]
)

TEXTS = [
    "Pen",
    "pen",
    " Pen ",
    "",
    " ",
    '"',
    '"Quoted", twice ""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nbreaks\n",
    "tab\there",
    "#hash",
    "nan",
    "null",
    "ёж añil",
    "🎲 dice",
    "～ above the dice in UTF-16 only",
    "../../up",
]
CATEGORIES = [
    *["Board Games", "Kids' Books"] * 3,
    "Board_Games",
    "board games",
    'Posters "Retro"',
    "../a/b: [c]*\n",
    "",
    None,
]
SHOP_IDS = [-3, 0, 1, 2, 2**40]
ITEM_IDS = [-(2**63), -1, *range(40), 2**63 - 1]
MONTHS = [date(2025, month, 1) for month in (1, 3, 4, 5, 6, 9, 10, 11, 12)]
MONTHS += [date(2024, 12, 31), date(2025, 6, 15), date(2026, 1, 1)]

VALID_SHOP_LINES = [
    '"North, ""Mall""",7',
    'Bare "inner" quote,8.9',
    '" Leading"," 9 "',
    "back\\,-10",
    '"two\nlines",11',
    "Renamed,0",
    "Second of its id,7",
    f"{'🎲' * 100} {'x' * 99},12",
]
MALFORMED_SHOP_LINES = [
    None,
    "",
    ",",
    '"",20',
    '"open,21',
    '"closed"early,22',
    "a,b,23",
    "Point,24.",
    "Tab,\t25",
    "Digits,٢٦",
    "Break,27\n",
    f"Long id,{'1' * 19}",
    f"{'x' * 101},28",
    '"' + 'long ""' * 3000 + '",29',
    "Fine,30",
]


def write_edge_case_snapshot(
    output_dir: Path, seed: int = 0, empty: bool = False
) -> str:
    """Write all tables to ``output_dir``. Requires an active Spark session."""
    tables = _generate_edge_case_rows(random.Random(seed))
    return write_snapshot(
        output_dir, {name: [] for name in tables} if empty else tables
    )


def write_snapshot(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        table = getattr(schemas, name.upper())
        fields = StructType.fromDDL(table.schema or FEATURE_SCHEMA)
        schema = to_arrow_schema(
            StructType([f for f in fields if f.name not in ("city", "rmse")])
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _generate_edge_case_rows(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def random_positions(count: int) -> list[int]:
        dense = rng.sample(range(-300, 300), count // 2)
        sparse = [
            choice([-1, 1]) * rng.randrange(2**10, 2**63)
            for _ in range(count - len(dense))
        ]
        return rng.sample(dense + sparse, count)

    def random_item_shop(*extra_ids: int | None) -> tuple[int | None, int | None]:
        if rng.random() < 1 / 3:
            return 1, -3
        return choice(ITEM_IDS + [*extra_ids] * 3), choice(SHOP_IDS * 3 + [*extra_ids])

    def random_number(*special_values: float | None) -> float | None:
        is_special = special_values and rng.random() < 0.15
        return choice(special_values) if is_special else rng.randrange(-8, 80) / 4

    def random_timestamp(*special_values: None) -> datetime | None:
        if special_values and rng.random() < 0.15:
            return None
        return datetime.fromisoformat(str(choice(MONTHS))) + timedelta(
            microseconds=choice([-1, 0, 1])
        )

    def random_text(*special_values: str | None) -> str | None:
        return choice(TEXTS + [*special_values])

    def random_feature_value(name: str) -> float | None:
        if name in INTEGER_FEATURES:
            return choice([None, *range(12)])
        return random_number(None, math.nan, math.inf, -math.inf)

    def random_split_condition() -> dict | None:
        threshold = random_number(math.inf, -math.inf, math.nan, None)
        condition = {
            "feature": choice(
                [*FEATURE_NAMES, "item_id", "UNITS_LAG_1", "unknown`", None]
            ),
            "threshold": threshold,
            "is_above": choice([True, False] * 9 + [None]),
            "if_missing": choice([True, False] * 9 + [None]),
        }
        return choice([condition] * 19 + [None])

    forecasts = [
        (
            7 * n - 50,
            *random_item_shop(99),
            choice(MONTHS),
            random_number(),
            random_number(None),
        )
        + (choice(["a", None]), random_timestamp(None))
        for n in range(900)
    ]
    forecasts += [
        (10_001, 50, 1, date(2025, 12, 1), math.nan, 1.0, "a", None),
        (10_002, 50, 1, date(2025, 11, 1), 1e-7, math.nan, "a", None),
        (10_003, 51, 2, date(2025, 12, 1), math.inf, 2.0, "a", None),
        (10_004, 52, 2, date(2025, 12, 1), 1.23456789012345e11, None, "a", None),
    ]
    # Per batch: feature row count, ground-truth row count, and ids missing from a catalog.
    batches = {
        date(2025, 7, 1): (40, 40, ()),
        date(2025, 8, 1): (20, 19, ()),
        date(2025, 9, 1): (40, 40, (None, 99)),
        date(2025, 10, 1): (1, 1, ()),
        date(2025, 11, 1): (30, 30, ()),
        date(2025, 12, 1): (0, 5, ()),
        date(2026, 1, 1): (30, 0, ()),
        date(2026, 2, 1): (40, 0, (7,)),
    }
    feature_months = [
        month for month, (size, _, _) in batches.items() for _ in range(size)
    ]
    ground_truth_months = [
        month for month, (_, size, _) in batches.items() for _ in range(size)
    ]
    shop_lines = [(choice(["a.csv", "b b/%.csv"]), line) for line in VALID_SHOP_LINES]
    shop_lines += [(choice(["", "_c.csv"]), line) for line in MALFORMED_SHOP_LINES]
    category_ids = [
        "7",
        "7.0",
        " -7.9 ",
        "n/a",
        "",
        "7.",
        "+7",
        "1e3",
        "7\n",
        "9" * 19,
        None,
    ]
    item_rows = [
        (
            choice("ab"),
            choice([*ITEM_IDS[-5:], 2**63 - 2, *range(60, 75)]),
            random_text() or "🎲" * 500,
        )
        + (choice(category_ids), choice([*CATEGORIES, "🎲" * 200]))
        for _ in range(60)
    ] + [
        ("c", choice([None, *range(70, 80)]), random_text(None, "x" * 501))
        + ("1", choice(["x" * 201, "y", None]))
        for _ in range(30)
    ]
    posts = [
        (
            n,
            *random_item_shop(None, 99),
            random_text(None, "🎲" * 200, "x" * 201),
            random_text(None, "🎲" * 300),
        )
        + (choice([True, False, None]), random_timestamp())
        for n in range(40, 240)
    ]

    def add_row_positions(rows: list[tuple]) -> list[tuple]:
        return [
            (position, *row) for position, row in zip(random_positions(len(rows)), rows)
        ]

    return {
        "shops": list(
            zip(SHOP_IDS, ["North Mall", "North Mall", " Lead", "", 'North "B",\n'])
        ),
        "products": [
            (item, random_text(), choice([1, None]), choice(CATEGORIES))
            for item in ITEM_IDS
        ]
        + [(item, "Rare", None, f"Rare {item}") for item in (50, 51, 52, 53)],
        "forecasts": forecasts,
        "feedback": [
            (
                n,
                *random_item_shop(99),
                random_text(),
                random_text(),
                random_timestamp(None),
            )
            for n in range(-5, 70)
        ],
        "issues": [
            (
                n,
                *random_item_shop(99),
                random_text(None),
                choice(["pendiente", "Pendiente", "", None]),
                random_timestamp(None),
            )
            for n in range(30)
        ],
        "shop_lines": add_row_positions(shop_lines),
        "item_rows": add_row_positions(item_rows),
        "features": add_row_positions(
            [
                (
                    m,
                    *random_item_shop(*batches[m][2]),
                    *map(random_feature_value, FEATURE_NAMES),
                )
                for m in feature_months
            ]
        ),
        "ground_truth": add_row_positions(
            [
                (
                    month,
                    choice([random_text(), None]),
                    random_number(None, math.nan),
                    choice([0, None]),
                )
                for month in ground_truth_months
            ]
        ),
        "keyed_actuals": [
            (
                *random_item_shop(None, 99),
                choice([*MONTHS[4:], None]),
                random_number(None, math.nan),
                random_timestamp(None),
            )
            for _ in range(400)
        ],
        "model_leaves": [
            (n, choice(["v1.0", "v1.0", "V1.0"]), n // 4)
            + (
                [random_split_condition() for _ in range(rng.randrange(4))],
                random_number() - 9,
            )
            for n in range(120)
        ],
        "submissions": posts + rng.choices(posts, k=40) + posts[-1:] * 60,
        "shelf_prices": [
            (
                n,
                *random_item_shop(99),
                choice([*MONTHS[7:], date(2026, 1, 20), date(2026, 2, 1)]),
            )
            + (
                random_number(None, math.nan),
                random_number(None, math.nan, 0.0, math.inf),
            )
            + (choice([None, 0, 7]), choice([None, *MONTHS]))
            for n in range(500)
        ],
    }
