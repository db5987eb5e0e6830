"""Corpus fixtures shared across operator tests. All texts are synthetic."""

from __future__ import annotations

import pytest

from shelfcast.frames import create_local_dataframe
from tests.llm.corpora import DOCUMENT_SCHEMA, SYLLABLES, generate_text


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_local_dataframe(spark, [], DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def three_languages(spark):
    """300 documents in three languages, half of them labeled ``en``."""
    languages = ["en", *SYLLABLES] * 75
    rows = [
        (n, generate_text(20 + n % 60, n, lang), lang)
        for n, lang in enumerate(languages)
    ]
    return create_local_dataframe(spark, rows, DOCUMENT_SCHEMA)


@pytest.fixture
def without_python_workers(spark, monkeypatch):
    """Disable Python workers so that any UDF or RDD function defined afterwards fails when run."""
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-python-on-the-workers")
