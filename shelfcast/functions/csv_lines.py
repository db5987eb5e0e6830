"""Strict CSV line parsing, needed because ``from_csv`` silently repairs malformed quotes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    regexp_extract,
    replace,
    substring,
    when,
)

from shelfcast.functions.cells import empty_to_null

# A field is either fully quoted with inner quotes doubled, or has no comma and no leading quote.
# Possessive quantifiers prevent a stack overflow in the regex engine on long fields.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+)'


def _build_line_pattern(n_fields: int) -> str:
    return r"\A" + ",".join([FIELD_PATTERN] * n_fields) + r"\z"


def is_readable(line: Column, n_fields: int) -> Column:
    """Return whether ``line`` consists of exactly ``n_fields`` well-formed fields. Never null."""
    return coalesce(line.rlike(_build_line_pattern(n_fields)), lit(False))


def extract_field(line: Column, n_fields: int, index: int) -> Column:
    """Return the unquoted field at 0-based ``index``; null if empty or the line is malformed."""
    raw = regexp_extract(line, _build_line_pattern(n_fields), index + 1)
    unquoted = replace(substring(raw, 2, length(raw) - 2), lit('""'), lit('"'))
    return empty_to_null(when(raw.startswith('"'), unquoted).otherwise(raw))
