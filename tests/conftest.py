"""Shared fixtures: a local SparkSession, snapshots for query tests, and a small store."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from shelfcast import Store, build_session
from shelfcast.schemas import PRODUCTS, SHOPS
from tests.builders import SampleTables
from tests.odd_tables import write_edge_case_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session", params=["sample", "odd", "empty"])
def snapshot_dir(request, spark, tmp_path_factory) -> str:
    """A snapshot directory, parametrized over realistic, edge-case and empty tables."""
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    return write_edge_case_snapshot(
        tmp_path_factory.mktemp("snapshot"), empty=request.param == "empty"
    )


@pytest.fixture(scope="session")
def chain(spark) -> SampleTables:
    return SampleTables(spark)


@pytest.fixture
def empty_store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store")).create()


@pytest.fixture
def catalog_store(empty_store, chain) -> Store:
    """A store with the sample shop and product dimensions and empty fact tables."""
    empty_store.copy_from(chain, [SHOPS, PRODUCTS])
    return empty_store


@pytest.fixture
def store(empty_store, chain) -> Store:
    """A store populated with all sample tables."""
    empty_store.copy_from(chain)
    return empty_store
