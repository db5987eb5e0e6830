"""Tree ensembles stored as a table with one row per leaf.

A row's score is the sum of ``leaf_value`` over the leaves whose ``conditions`` all hold. A
condition on a missing or unknown feature holds if ``if_missing`` is true. Otherwise it holds if
``value > threshold`` equals ``is_above``. A condition with a null field never holds.
"""

from __future__ import annotations

import logging
import math
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, expr, pandas_udf, struct

from shelfcast.errors import InputError
from shelfcast.functions.cells import quote_name
from shelfcast.models.base import RAW_SCORE
from shelfcast.schemas import DEFAULT_MODEL_VERSION

log = logging.getLogger(__name__)

MAX_LEAVES = 500_000
MAX_COMPILED_LEAVES = 1_024
MAX_COMPILED_DEPTH = 16
LEAVES_PER_TERM = 32


class Split(NamedTuple):
    """A decision node that tests whether a feature exceeds a threshold."""

    feature: str
    threshold: float
    missing_is_above: bool


class Leaf(NamedTuple):
    """A leaf value and its path from the root, as ``(split, is_above)`` pairs."""

    path: tuple[tuple[Split, bool], ...]
    value: float


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble scored as a Spark expression, or by a pandas UDF if too large to compile."""

    version: str
    leaves: tuple[Leaf, ...]

    @classmethod
    def from_table(
        cls, leaves_df: DataFrame, version: str = DEFAULT_MODEL_VERSION
    ) -> Self:
        """Load one model version from a leaf table. A version without leaves scores every row 0."""
        models = cls.all_versions(leaves_df.where(col("model_version") == version))
        return models[0] if models else cls(version, ())

    @classmethod
    def all_versions(cls, leaves_df: DataFrame) -> list[Self]:
        rows = leaves_df.limit(MAX_LEAVES + 1).collect()
        if len(rows) > MAX_LEAVES:
            raise InputError(
                f"Tree models of more than {MAX_LEAVES} leaves are not supported"
            )
        leaves_by_version: dict[str, list[Leaf]] = {}
        for row in sorted(
            rows, key=lambda row: (row.model_version, row.tree_no, row.leaf_id)
        ):
            leaves = leaves_by_version.setdefault(row.model_version, [])
            if all(
                cond is not None and None not in tuple(cond) for cond in row.conditions
            ):
                leaves.append(
                    Leaf(
                        tuple(map(_normalize_condition, row.conditions)), row.leaf_value
                    )
                )
        return [
            cls(version, tuple(leaves)) for version, leaves in leaves_by_version.items()
        ]

    def add_scores(self, rows: DataFrame, inputs: Sequence[str]) -> DataFrame:
        used_features = sorted(
            {split.feature for leaf in self.leaves for split, _ in leaf.path}
        )
        if missing := [name for name in used_features if name not in inputs]:
            log.warning(
                "Features lack %s; model %s takes them as missing",
                missing,
                self.version,
            )
        values = {
            name: f"try_cast({quote_name(name) if name in inputs else 'NULL'} AS double)"
            for name in used_features
        }
        depth = max((len(leaf.path) for leaf in self.leaves), default=0)
        if depth > MAX_COMPILED_DEPTH or (
            depth and len(self.leaves) > MAX_COMPILED_LEAVES
        ):
            return rows.withColumn(
                RAW_SCORE, self._vectorized(rows.sparkSession, values)
            )
        return rows.withColumn(RAW_SCORE, self._compiled(values))

    def _compiled(self, values: Mapping[str, str]) -> Column:
        """Compile the ensemble into a single SQL expression.

        ``greatest(term, term)`` equals ``term``, but triggers subexpression elimination, so Spark
        generates a separate Java method per term. In a single method the trees are too large for
        the JIT compiler, and scoring takes about twenty times as long.
        """
        starts = range(0, len(self.leaves), LEAVES_PER_TERM)
        terms = (
            _build_nested_if(self.leaves[start : start + LEAVES_PER_TERM], values)
            for start in starts
        )
        return expr(
            " + ".join(f"greatest({term}, {term})" for term in terms)
            or _double_literal(0.0)
        )

    def _vectorized(self, spark: SparkSession, values: Mapping[str, str]) -> Column:
        """Score Arrow batches with NumPy, reusing path prefixes shared by consecutive leaves."""
        feature_index = {name: index for index, name in enumerate(values)}
        # Use plain tuples so that workers do not need this package to unpickle them.
        traversal, previous_path = [], ()
        for path, value in self.leaves:
            prefix_len = sum(takewhile(bool, map(operator.eq, path, previous_path)))
            steps = [
                (feature_index[split.feature], *split[1:], branch)
                for split, branch in path
            ]
            traversal.append((prefix_len, steps[prefix_len:], value))
            previous_path = path
        broadcast_traversal = spark.sparkContext.broadcast(traversal)

        @pandas_udf("double")
        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            for batch in batches:
                columns = np.ascontiguousarray(batch.to_numpy(dtype=float).T)
                scores = np.zeros(len(batch))
                rows_at_depth = [np.arange(len(batch))]
                for prefix_len, steps, value in broadcast_traversal.value:
                    del rows_at_depth[prefix_len + 1 :]
                    for col_index, threshold, missing_is_above, branch in steps:
                        feature = columns[col_index][rows_at_depth[-1]]
                        above = np.where(
                            np.isnan(feature), missing_is_above, feature > threshold
                        )
                        rows_at_depth.append(rows_at_depth[-1][above == branch])
                    scores[rows_at_depth[-1]] += value
                yield pd.Series(scores)

        return score(struct(*map(expr, values.values())))


def _normalize_condition(condition: Row) -> tuple[Split, bool]:
    """Normalize a condition so that both branches of a node share the same ``Split``."""
    threshold = math.inf if math.isnan(condition.threshold) else condition.threshold
    missing_is_above = condition.if_missing == condition.is_above
    return Split(condition.feature, threshold, missing_is_above), condition.is_above


def _build_nested_if(leaves: Sequence[Leaf], values: Mapping[str, str]) -> str:
    """Build nested SQL ``IF``s that sum ``leaves``, evaluating each shared split only once."""
    terms = [_double_literal(leaf.value) for leaf in leaves if not leaf.path]
    branches_by_split: dict[Split, dict[bool, list[Leaf]]] = {}
    for path, value in leaves:
        if path:
            split, branch = path[0]
            branches_by_split.setdefault(split, {True: [], False: []})[branch].append(
                Leaf(path[1:], value)
            )
    for split, branches in branches_by_split.items():
        value = values[split.feature]
        threshold = _double_literal(split.threshold)
        above = _build_nested_if(branches[True], values)
        below = _build_nested_if(branches[False], values)
        # Spark orders NaN above all numbers, so a less-than test fails for both NaN and null.
        # Both predicates use that form so that missing values take the else branch.
        if split.missing_is_above:
            terms.append(f"IF({value} <= {threshold}, {below}, {above})")
        else:
            terms.append(f"IF(-{value} < -({threshold}), {above}, {below})")
    return " + ".join(terms) or _double_literal(0.0)


def _double_literal(value: float) -> str:
    return f"{value!r}D" if math.isfinite(value) else f"double('{value}')"
