"""Scan documents for credentials, using a trigram index to select candidate rules per document."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from shelfcast.llm import columns, trigram_index
from shelfcast.llm.arrays import apply_arrow_udf
from shelfcast.scratch import keeps_only_result, materialize


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    Finds leftmost, non-overlapping matches, then drops those whose capture ``group`` is shorter
    than ``min_length``.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII)

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = self.regex.finditer(text)
        return (
            m.span() for m in matches if len(m[self.group] or "") >= self.min_length
        )


# Provider-agnostic patterns: credential assignments, access key ids and long hex strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----[\w+/=\r\n]*"
    ),
    SecretRule("github_token", r"\b(gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("gitlab_token", r"\bglpat-[\w-]{20,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]{3,}@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return ``doc_id`` and the detected ``spans`` (``kind``, ``start``, ``end``) per input row.

    Offsets are zero-based code point indices with an exclusive end. Spans are sorted by start, then
    by rule order, and spans from different rules may overlap. Each rule runs only on documents that
    pass its trigram prefilter, or on all documents if it has no required trigrams.

    Null or empty text produces no spans. Rows with duplicate ids are scanned individually, and rows
    with a null id are scanned with every rule. Other columns are ignored. Empty input produces
    empty output.
    """
    queries = {
        i: trigram_index.trigram_query(rule.regex) for i, rule in enumerate(rules)
    }
    indexed_queries = {
        i: query for i, query in queries.items() if query != trigram_index.ANY_TEXT
    }
    unindexed_rule_ids = [i for i in queries if i not in indexed_queries]

    def find_spans(
        text: str, candidate_rule_ids: list[int] | None
    ) -> list[tuple[str, int, int]]:
        rule_ids = unindexed_rule_ids + (candidate_rule_ids or [])
        matches = sorted(
            (start, i, end) for i in rule_ids for start, end in rules[i].spans(text)
        )
        return [(rules[i].kind, start, end) for start, i, end in matches]

    texts = docs.select(columns.doc_id(), columns.text())
    joined_df = columns.sparse_left_join(
        texts, "doc_id", _find_candidate_docs(texts, indexed_queries)
    )
    indexed_rule_ids = columns.constant_array(indexed_queries, "int")
    rules_to_run = when(col("doc_id").isNull(), indexed_rule_ids).otherwise(
        col("queries")
    )
    spans_schema = "array<struct<kind: string, start: bigint, end: bigint>>"
    return joined_df.select(
        "doc_id",
        apply_arrow_udf(find_spans, spans_schema, col("text"), rules_to_run).alias(
            "spans"
        ),
    )


@keeps_only_result
def _find_candidate_docs(
    texts: DataFrame, queries: dict[int, trigram_index.Query]
) -> DataFrame:
    index = trigram_index.build_index(
        texts, trigram_index.collect_query_trigrams(queries.values())
    )
    return trigram_index.search_index(materialize(index), queries)
