"""Tests that each built-in query with an exact result matches its reference SQL in DuckDB."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

from shelfcast import queries
from tests.comparing import assert_matches_sql


def queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        members = vars(importlib.import_module(module_info.name))
        for name, sql in members.items():
            if name.endswith("_SQL"):
                query = members[name.removesuffix("_SQL").lower()]
                yield pytest.param(query, sql, id=query.__name__)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, snapshot_dir, query, sql):
    assert_matches_sql(query(spark, snapshot_dir), sql, snapshot_dir)
