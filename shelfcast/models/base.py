"""The model interface used by the scoring jobs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

RAW_SCORE = "raw_score"


class Model(Protocol):
    """A trained model that scores each row independently."""

    version: str

    def add_scores(self, rows: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        """Add a double ``raw_score`` column to ``rows``, computed only from ``input_cols``."""
