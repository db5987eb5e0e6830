"""An inverted index of trigrams that finds the documents a regular expression could match.

A pattern is compiled into a Boolean query over trigrams that every matching text satisfies,
following Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three bytes
of UTF-8 with A to Z lower-cased, so patterns must use ASCII-only case folding.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, monotonically_increasing_id

from shelfcast.llm import columns
from shelfcast.llm.arrays import (
    distinct,
    iter_chunks,
    per_batch,
    iter_rows,
    is_run_start,
)

# Subpatterns with more alternatives are approximated or treated as wildcards. This can only make
# a query less selective.
MAX_CLASS_SIZE = 8
MAX_STRINGS = 64

# The index is partitioned by document, so segment size bounds even a common trigram's posting list.
SEGMENT_CHARACTERS = 4_000_000
CHARACTERS_PER_ROW = 100

_NO_IDS = np.empty(0, np.int64)


@dataclass(frozen=True)
class Query:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: frozenset[Query | int]

    def trigrams(self) -> set[int]:
        return set().union(
            *({t} if isinstance(t, int) else t.trigrams() for t in self.terms)
        )

    def run(self, postings: Mapping[int, np.ndarray]) -> np.ndarray:
        """Return the intersection (AND) or union (OR) of the terms' posting lists."""
        posting_lists = (
            postings.get(term, _NO_IDS) if isinstance(term, int) else term.run(postings)
            for term in self.terms
        )
        return reduce(np.intersect1d if self.needs_all else np.union1d, posting_lists)


ANY_TEXT = Query(True, frozenset())


def trigram_query(pattern: re.Pattern) -> Query:
    """Build a query that all texts matching ``pattern`` satisfy; ``ANY_TEXT`` if unconstrained."""
    if not pattern.flags & re.ASCII:
        raise ValueError(
            "Compile the pattern with re.ASCII, as the index folds only A to Z"
        )
    return _as_query(
        _analyze_sequence(regex_parser.parse(pattern.pattern, pattern.flags))
    )


def build_index(docs: DataFrame, trigrams: Collection[int] | None = None) -> DataFrame:
    """Build posting lists: ``segment``, ``trigram`` and the segment's ``doc_ids`` that contain it.

    If ``trigrams`` is given, only those are indexed, which is enough for a known set of queries.
    No shuffle is needed. Materialize the index before use, as a recomputed task may produce
    different segments. Rows with a null id are skipped.
    """
    allowlist = None if trigrams is None else list(trigrams)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_indexed = np.full(1 << 24, allowlist is None)
        is_indexed[allowlist or []] = True
        for segment in iter_chunks(
            iter_rows(batches), _estimate_row_size, SEGMENT_CHARACTERS
        ):
            row_numbers, ids, texts = zip(*segment)
            codes_per_doc = map(_trigram_codes, texts)
            doc_trigrams = [
                distinct(codes[is_indexed.take(codes)]) for codes in codes_per_doc
            ]
            yield _build_posting_lists(
                row_numbers[0], np.array(ids, np.int64), doc_trigrams
            )

    valid_docs = docs.filter(col("doc_id").isNotNull())
    texts = valid_docs.select(
        monotonically_increasing_id(), columns.doc_id(), columns.text()
    )
    return per_batch(
        texts, index_partition, "segment bigint, trigram int, doc_ids array<bigint>"
    )


def search_index(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return each ``doc_id`` that matches any of ``queries``, with all matching query keys."""

    def search_segment(segment: pa.Table) -> pa.Table:
        posting_lists = (ids.values.to_numpy() for ids in segment["doc_ids"])
        postings = dict(zip(segment["trigram"].to_pylist(), posting_lists))
        matches = [query.run(postings) for query in queries.values()]
        keys = np.repeat(
            np.array(list(queries), np.int32), [len(ids) for ids in matches]
        )
        return pa.table({"doc_id": np.concatenate(matches), "query": keys})

    return (
        index.filter(
            col("trigram").isin(sorted(collect_query_trigrams(queries.values())))
        )
        .groupBy("segment")
        .applyInArrow(search_segment, "doc_id bigint, query int")
        .groupBy("doc_id")
        .agg(collect_set("query").alias("queries"))
    )


def collect_query_trigrams(queries: Iterable[Query]) -> set[int]:
    return set().union(*(query.trigrams() for query in queries))


def _estimate_row_size(row: tuple[int, int, str]) -> int:
    return len(row[-1]) + CHARACTERS_PER_ROW


def _trigram_codes(text: str | bytes) -> np.ndarray:
    content = text.encode() if isinstance(text, str) else text
    octets = np.frombuffer(content.lower(), np.uint8).astype(np.int32)
    return octets[:-2] << 16 | octets[1:-1] << 8 | octets[2:]


def _build_posting_lists(
    segment: int, ids: np.ndarray, doc_trigrams: Sequence[np.ndarray]
) -> pa.RecordBatch:
    trigrams = np.concatenate(doc_trigrams)
    order = np.argsort(trigrams)
    trigrams = trigrams[order]
    doc_ids = np.repeat(ids, [len(codes) for codes in doc_trigrams])[order]
    starts = np.flatnonzero(is_run_start(trigrams))
    postings = pa.ListArray.from_arrays(
        np.append(starts, len(doc_ids)).astype(np.int32), doc_ids
    )
    return pa.record_batch(
        {
            "segment": np.full(len(starts), segment),
            "trigram": trigrams[starts],
            "doc_ids": postings,
        }
    )


# The result of analyzing a subpattern: every literal it can match, or else a trigram query.
LiteralsOrQuery = set[bytes] | Query


def _analyze_sequence(nodes: Iterable[tuple]) -> LiteralsOrQuery:
    """Concatenate adjacent nodes' literals, starting a new run above ``MAX_STRINGS`` strings."""
    clauses, literals = [], {b""}
    for result in (_analyze_node(str(opcode), argument) for opcode, argument in nodes):
        if isinstance(result, Query):
            clauses, literals = [*clauses, _as_query(literals), result], {b""}
        elif len(literals) * len(result) > MAX_STRINGS:
            clauses, literals = [*clauses, _as_query(literals)], result
        else:
            literals = {prefix + suffix for prefix in literals for suffix in result}
    return _all_of([*clauses, _as_query(literals)]) if clauses else literals


def _analyze_node(opcode: str, argument) -> LiteralsOrQuery:
    match opcode:
        case "LITERAL":
            return {chr(argument).encode().lower()}
        case "RANGE" if argument[1] - argument[0] < MAX_CLASS_SIZE:
            return {
                chr(code).encode().lower()
                for code in range(argument[0], argument[1] + 1)
            }
        case "IN":
            return _analyze_alternation(
                [_analyze_sequence([member]) for member in argument], MAX_CLASS_SIZE
            )
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]], MAX_STRINGS
            )
        case "SUBPATTERN":
            return _analyze_sequence(argument[-1])
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            return _analyze_repeat(*argument)
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {b""}
    return ANY_TEXT


def _analyze_repeat(
    min_count: int, max_count: int, body: Iterable[tuple]
) -> LiteralsOrQuery:
    if max_count <= 3:
        return _analyze_alternation(
            [_analyze_sequence([*body] * n) for n in range(min_count, max_count + 1)],
            MAX_STRINGS,
        )
    return _as_query(_analyze_sequence([*body] * min(min_count, 3)))


def _analyze_alternation(
    branches: Sequence[LiteralsOrQuery], max_strings: int
) -> LiteralsOrQuery:
    if all(isinstance(branch, set) for branch in branches):
        if len(literals := set().union(*branches)) <= max_strings:
            return literals
    return _any_of(map(_as_query, branches))


def _as_query(known: LiteralsOrQuery) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        Query(True, frozenset(_trigram_codes(literal).tolist())) for literal in known
    )


def _all_of(queries: Iterable[Query]) -> Query:
    return Query(True, frozenset(queries) - {ANY_TEXT})


def _any_of(queries: Iterable[Query]) -> Query:
    clauses = frozenset(queries)
    return ANY_TEXT if ANY_TEXT in clauses else Query(False, clauses)
