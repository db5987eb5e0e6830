"""Detect licence statements by sentence matching, using only built-in Spark functions.

Follows German, Manabe and Inoue (ASE 2010): split the text into sentences, normalise those with
legal keywords, map each to the id of a known licence sentence, and match the id sequence against
ordered rules. The scan runs as a single projection with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    array_sort,
    arrays_overlap,
    col,
    concat,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from shelfcast.llm import columns
from shelfcast.llm.license_rules import (
    CATEGORIES,
    HEADING,
    LEGAL_KEYWORDS_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    SPELLING_NORMALIZATIONS,
    LicenseRule,
)

UNKNOWN = "unknown"
NONE = "none"

# Do not split on a single newline (notices are hard-wrapped) or after "v." or "ver.".
SENTENCE_END = r"[.!?](?<!\b[Vv]\.)(?<!\b[Vv]er\.)\s|\n[ \t\r]*+\n"
PUNCTUATION = r"[^\p{L}\p{N}©.]++"
STRAY_DOT = r"\.(?!\d)|(?<!\d)\."
UNKNOWN_TERMS = r"\blicensed under\b|\bspdx license\b|\bpermission is\b|\bredistribut"


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Add ``sentence_ids``, ``licenses`` and ``license_category`` columns to ``docs``.

    ``licenses`` lists the distinct licences detected, in order of appearance, and the most
    restrictive one determines the category. If no rule matches, the category is ``unknown`` when
    the text contains licence sentences and ``none`` otherwise, including for null or empty text.

    The full text is scanned. All rows are kept, including duplicates, and existing columns with
    the same name as an output column are overwritten.
    """
    temp_col = columns.unique_column_name(docs, "found")

    def build_result(ids: Column) -> Column:
        return columns.let(
            _apply_rules(ids, rules),
            lambda licenses: struct(
                ids.alias("sentence_ids"),
                licenses.alias("licenses"),
                _classify_licenses(ids, licenses, rules).alias("license_category"),
            ),
        )

    output_cols = ("sentence_ids", "licenses", "license_category")
    return (
        docs.withColumn(
            temp_col,
            columns.let(_extract_sentence_ids(columns.text(), patterns), build_result),
        )
        .withColumns({name: col(temp_col)[name] for name in output_cols})
        .drop(temp_col)
    )


def normalize_sentence(sentence: Column) -> Column:
    cleaned = regexp_replace(lower(sentence), STRAY_DOT, " ")
    normalized = trim(regexp_replace(cleaned, PUNCTUATION, " "))
    for pattern, replacement in SPELLING_NORMALIZATIONS:
        normalized = regexp_replace(normalized, pattern, replacement)
    return normalized


def _extract_sentence_ids(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids of the licence-related sentences in ``text``, in order of appearance."""

    def has_keyword(passage: Column) -> Column:
        return passage.rlike(f"(?i){LEGAL_KEYWORDS_PATTERN}")

    def match_sentence(sentence: Column) -> Column:
        return columns.let(
            normalize_sentence(sentence),
            lambda normalized: _match_known_sentences(normalized, patterns),
        )

    ids = flatten(
        transform(F.filter(split(text, SENTENCE_END), has_keyword), match_sentence)
    )
    return when(has_keyword(text), ids).otherwise(array().cast("array<string>"))


def _match_known_sentences(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the ids matching a normalised sentence. Several can match if a full stop is missing.

    An unrecognised sentence that states licence terms yields ``UNKNOWN``, which prevents rules
    from matching across it.
    """
    offsets = array(
        *(regexp_instr(sentence, lit(pattern)) for pattern in patterns.values())
    )
    ids = columns.constant_array(patterns, "string")

    def order_matches(positions: Column) -> Column:
        starts = array_sort(array_distinct(array_remove(positions, 0)))
        matched_ids = transform(
            starts, lambda start: ids[array_position(positions, start) - 1]
        )
        is_unknown = (size(starts) == 0) & sentence.rlike(UNKNOWN_TERMS)
        return when(is_unknown, array(lit(UNKNOWN))).otherwise(matched_ids)

    return columns.let(offsets, order_matches)


def _apply_rules(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Detect licences by concatenating the ids and replacing each rule's match with its licence."""

    def encode_sequence(sequence: str) -> str:
        return "".join(f"<{sentence_id}>" for sentence_id in sequence.split())

    encoded = concat(lit("<"), array_join(ids, "><"), lit(">"))
    for rule in rules:
        pattern = (
            f"(?:{encode_sequence(HEADING)}){{0,20}}{encode_sequence(rule.sequence)}"
        )
        encoded = regexp_replace(encoded, pattern, f"[{rule.license}]")
    licenses = array_distinct(regexp_extract_all(encoded, lit(r"\[([^\]]+)\]")))
    return when(size(ids) > 0, licenses).otherwise(ids)


def _classify_licenses(
    ids: Column, licenses: Column, rules: Sequence[LicenseRule]
) -> Column:
    category = when(size(ids) > 0, UNKNOWN).otherwise(NONE)
    for name in CATEGORIES:
        category_licenses = sorted(
            {rule.license for rule in rules if rule.category == name}
        )
        has_match = arrays_overlap(
            licenses, columns.constant_array(category_licenses, "string")
        )
        category = when(has_match, name).otherwise(category)
    return category
