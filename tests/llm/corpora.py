"""Synthetic test corpora and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.frames import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at".split(),
    "de": "sch ei ung ich ber ge zu pf ü ß keit".split(),
    "fr": "eau oi que é è ou ment ç ai elle ux".split(),
}

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "id key row score found kept document copies shard slot block size split first wanted "
    "sieve_word sieve_bits n_lines licenses lang_pred predicted component_id rate domain"
).split()


def generate_words(n_words: int, seed: int, lang: str = "en") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_text(n_words: int, seed: int, lang: str = "en") -> str:
    return " ".join(generate_words(n_words, seed, lang))


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Apply random word substitutions, insertions and deletions to ``text``."""
    rng, words = random.Random(seed), text.split(" ")
    for i in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"edit{seed}x{i}"] * rng.randint(0, 1)
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "en"
) -> DataFrame:
    """Create a document DataFrame from ``texts`` with sequential ids starting at 0."""
    return create_local_dataframe(
        spark, [(n, text, lang) for n, text in enumerate(texts)], DOCUMENT_SCHEMA
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = {name: lit("mine") for name in [*CLASHING_NAMES, "with.dot"]}
    return df.withColumns(extra_cols)


def word_shingles(text: str | None, n: int) -> set[tuple]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return ngrams(re.findall(r"[^\x20\x09-\x0D]+", lowercased), n)


def ngrams(tokens: Sequence, n: int) -> set[tuple]:
    starts = range(max(len(tokens) - n + 1, 1)) if tokens else ()
    return {tuple(tokens[start : start + n]) for start in starts}


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def is_similar(left: set, right: set, threshold: float) -> bool:
    overlap = len(left & right)
    return overlap > 0 and overlap >= Fraction(str(threshold)) * (
        len(left) + len(right) - overlap
    )


def jaccard_components(sets: Mapping[Hashable, set], threshold: float) -> dict:
    pairs = combinations(sets, 2)
    return components(
        sets, ((a, b) for a, b in pairs if is_similar(sets[a], sets[b], threshold))
    )
