"""Tests for indexed secret scanning against a full-scan baseline. All credentials are fake."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.frames import create_local_dataframe
from shelfcast.llm import queries, trigram_index
from shelfcast.llm.secret_scan import RULES, SecretRule, scan_secrets
from shelfcast.llm.trigram_index import (
    ANY_TEXT,
    build_index,
    search_index,
    trigram_query,
)
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_clashing_columns,
)

# One fake secret per rule, built from filler characters.
SAMPLES = [
    "Api_Key': \"made/up+value",
    "AKIA" + "Z" * 16,
    "0f" * 16,
    "-----BEGIN TEST PRIVATE KEY-----\nmadeup==\n",
    "ghp_" + "x" * 36,
    "glpat-" + "x" * 20,
    "xoxb-" + "x" * 10,
    "sk_live_" + "x" * 16,
    "AIza" + "x" * 35,
    ".".join(["eyJ" + "x" * 8] * 3),
    "Bearer " + "x" * 20,
    "scheme://someone:madeup@host",
]
PATTERNS = [
    r"ab(cd|e)?fg[h-j]k",
    r"(?i)x+yzw{2,}(abc)*def",
    r"(abcd|.*)ef[^g]hij",
    r"(?:é[ab]{3}|q\d+rst){2}",
    r"[a-h][a-h][a-h][a-h]z(?=zz)",
    r"(one|two){0,2}three{4}",
]


def matches_query(query, text):
    postings = dict.fromkeys(trigram_index._trigram_codes(text).tolist(), np.array([1]))
    return query == ANY_TEXT or len(query.run(postings)) == 1


@pytest.mark.parametrize("pattern", PATTERNS + [rule.pattern for rule in RULES])
@settings(max_examples=25, deadline=None, database=None)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    regex = re.compile(pattern, re.ASCII)
    text = data.draw(st.from_regex(regex, alphabet=st.characters(codec="utf-8")))
    assert matches_query(trigram_query(regex), text)


def test_only_hex_rule_requires_full_scan():
    queries_by_kind = {rule.kind: trigram_query(rule.regex) for rule in RULES}
    assert [
        kind
        for kind, query in queries_by_kind.items()
        if matches_query(query, generate_text(99, 1))
    ] == ["hex"]


def test_full_index_supports_ad_hoc_queries(spark, monkeypatch):
    monkeypatch.setattr(trigram_index, "SEGMENT_CHARACTERS", 300)
    index = build_index(
        documents(spark, ["a NEEDLE", "need a ladle", "pin", "", "needles"] * 4)
    )
    queries_by_id = {
        n: trigram_query(re.compile(p, re.A))
        for n, p in enumerate(["needle", "pin|ladle"])
    }
    query_ids_by_doc = {0: [0], 1: [1], 2: [1], 4: [0]}
    expected = [
        (n, query_ids_by_doc[n % 5]) for n in range(20) if n % 5 in query_ids_by_doc
    ]
    assert collect_sorted_rows(search_index(index, queries_by_id)) == expected


def test_spans_match_full_scan(spark):
    texts = [
        f"🎲 {generate_text(n, n)} {secret} {generate_text(5, n)}"
        for n, secret in enumerate(SAMPLES)
    ]
    texts += [
        None,
        "",
        "token = short",
        f"{generate_text(200_000, 1)} {' '.join(SAMPLES)}",
    ]
    rows = [*enumerate(texts), (None, SAMPLES[1]), (0, SAMPLES[4]), (0, SAMPLES[4])]
    docs = with_clashing_columns(
        create_local_dataframe(spark, [(*row, None) for row in rows], DOCUMENT_SCHEMA)
    )

    expected = defaultdict(list)
    actual = defaultdict(list)
    for doc_id, text in rows:
        spans = [
            (rule.kind, *span) for rule in RULES for span in rule.spans(text or "")
        ]
        expected[doc_id].append(sorted(spans, key=lambda span: span[1]))
    for doc_id, spans in scan_secrets(docs).collect():
        actual[doc_id].append(list(map(tuple, spans)))
    assert {n: sorted(spans) for n, spans in actual.items()} == {
        n: sorted(spans) for n, spans in expected.items()
    }
    assert all(expected[n][0][0][0] == rule.kind for n, rule in enumerate(RULES))


def test_report_uses_code_point_offsets_and_does_not_rescan_rejected_matches(
    spark, tmp_path
):
    texts = [
        "🎲 TOKEN=" + "a" * 32 + " xoxb-" + "x" * 10,
        "token:secret: madeupvalue",
        None,
    ]
    texts.append("paſſword=madeupvalue AKIA" + "Z" * 11)
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    generic_spans = "assign:2:40,hex:8:40"
    digest, empty_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (generic_spans, "")
    )
    assert collect_sorted_rows(queries.document_secrets(spark, str(tmp_path))) == [
        (0, 1, 0, 1, digest, f"{generic_spans},slack_token:41:56"),
        *[(n, 0, 0, 0, empty_digest, "") for n in (1, 2, 3)],
    ]


def test_handles_empty_input_and_no_indexed_rules(spark, no_docs):
    assert scan_secrets(no_docs).isEmpty()
    result = scan_secrets(documents(spark, ["pin 1234"]), [SecretRule("pin", r"\d{4}")])
    assert collect_sorted_rows(result) == [(0, [("pin", 4, 8)])]
