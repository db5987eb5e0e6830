"""Check column expressions against example values and a pure-Python reference implementation."""

from __future__ import annotations

import itertools
import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from shelfcast.frames import create_local_dataframe
from shelfcast.functions import cells, csv_lines, derived
from tests.builders import collect_rows

CASES = [
    (
        derived.city_of,
        "string",
        {
            "North Mall": "North",
            "South": "South",
            " Lead": "",
            "!Ёрск ТЦ": "!Ёрск",
            None: None,
        }
        | {"St.Mary-Sur Road": "St.Mary-Sur", "No\xa0break here": "No\xa0break"},
    ),
    (
        cells.number_cell,
        "string",
        {
            "7": 7,
            " 7 ": 7,
            "7.0": 7,
            "-3.7": -3,
            "-0.9": 0,
            "007": 7,
            "9" * 18: 10**18 - 1,
        }
        | dict.fromkeys(
            ["", "n/a", "7.", ".7", "+7", "1e3", "7\n", "\t7", "٧", "1" * 19, None]
        ),
    ),
    (
        cells.id_cell,
        "string",
        {"7": 7, "7.0": 7, str(2**63 - 1): 2**63 - 1, "9007199254740993.0": 2**53 + 1}
        | dict.fromkeys(["", "x", "x.y", str(2**63), None]),
    ),
    (derived.clip_negative, "double", {-2.0: 0.0, 0.0: 0.0, 35.5: 35.5, None: None}),
    (
        cells.nan_to_null,
        "double",
        {math.nan: None, None: None, math.inf: math.inf, 1.5: 1.5},
    ),
    (
        cells.is_finite,
        "double",
        {math.nan: False, -math.inf: False, 0.0: True, None: None},
    ),
    (cells.is_blank, "string", {"": True, None: True, " ": False}),
    (derived.issue_reason, "string", {"🎲" * 250: "🎲" * 200, " short ": " short "}),
]


@pytest.mark.parametrize(("function", "sql_type", "cases"), CASES)
def test_function_returns_expected_values(spark, function, sql_type, cases):
    input_df = create_local_dataframe(
        spark, [(value,) for value in cases], f"value {sql_type}"
    )
    assert [
        row[0] for row in collect_rows(input_df.select(function(input_df.value)))
    ] == list(cases.values())


def test_parse_month_preserves_day_and_rejects_non_iso_dates():
    assert cells.parse_month("2025-06-15") == date(2025, 6, 15)
    with pytest.raises(ValueError):
        cells.parse_month("01/06/2025")


def brute_force_split(line: str) -> list[str] | None:
    """Split a line into two well-formed CSV fields by trying each comma, or return None."""

    def unquote(field: str) -> str | None:
        if not field.startswith('"'):
            return None if "," in field else field
        inner = field[1:-1]
        has_valid_quoting = (
            len(field) > 1
            and field.endswith('"')
            and '"' not in inner.replace('""', "")
        )
        return inner.replace('""', '"') if has_valid_quoting else None

    for comma_index in (i for i, character in enumerate(line) if character == ","):
        fields = [unquote(line[:comma_index]), unquote(line[comma_index + 1 :])]
        if None not in fields:
            return fields
    return None


def test_csv_parsing_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('a",\\', repeat=length)
    ]
    line_col = col("line")
    parsed_df = create_local_dataframe(
        spark, [(text,) for text in lines], "line string"
    ).select(
        line_col,
        csv_lines.is_readable(line_col, 2),
        *(csv_lines.extract_field(line_col, 2, i) for i in (0, 1)),
    )
    for text, is_parseable, *fields in parsed_df.collect():
        expected = brute_force_split(text)
        assert is_parseable == (expected is not None), text
        assert fields == [field or None for field in expected or ["", ""]], text
