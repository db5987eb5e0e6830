"""Detect benchmark contamination in documents using only built-in Spark functions.

The Jaccard similarity of a short item and a long document is near 0 even if the document contains
the item, so matching uses containment: the fraction of the item's shingles found in the document.

Items are partitioned by size, as in LSH Ensemble (Zhu et al., VLDB 2016), and each partition uses
a MinHash length suited to its size range. An item's signature is its smallest shingle hashes. A
document's signature is all its hashes up to the largest signature hash in the partitions it is
long enough to match, so it grows with the document and recall does not drop for long documents.
Candidate pairs with enough signature overlap are then verified against the exact shingles.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    ceil,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from shelfcast.llm import columns
from shelfcast.scratch import keeps_only_result, materialize

WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"

# Small items have no false negatives: their signatures have more hashes than a match may lack.
# Large items' signatures are capped at the length that gives this miss rate at the threshold.
MISS_PROBABILITY = 1e-12


@keeps_only_result
def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for pairs at or above ``threshold``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Text is lowercased and tokenized into runs
    of letters and digits, so matching ignores punctuation and formatting.

    A text with fewer than ``shingle_words`` words is a single shingle; such an item only matches
    an entire document. Null texts, texts without words and documents with a null id never match.
    ``item_id`` may be null. Rows with duplicate ids produce one pair with the maximum containment.
    Other columns are ignored, and an empty input returns no rows.
    """
    min_ratio = columns.threshold_to_fraction(threshold)
    items = materialize(_sketch_items(benchmark, shingle_words, min_ratio))
    texts = docs.filter(col("doc_id").isNotNull()).select(
        columns.doc_id(), columns.text()
    )
    candidates = materialize(_find_candidate_pairs(texts, items, shingle_words))

    candidate_docs = columns.semi_join(texts, "doc_id", candidates).select(
        "doc_id",
        array_distinct(_transform_shingles(shingle_words)).alias("doc_shingles"),
    )
    n_shared = F.size(array_intersect("doc_shingles", "shingles"))
    return (
        candidates.join(items.select("item", "item_id", "shingles", "n_needed"), "item")
        .join(candidate_docs, "doc_id")
        .groupBy(
            "doc_id", "item", "item_id", "n_needed", F.size("shingles").alias("size")
        )
        .agg(F.max(n_shared).alias("n_shared"))
        .filter(col("n_shared") >= col("n_needed"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(col("n_shared") / col("size")).alias("containment"))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop documents whose id is flagged by ``find_benchmark_items``, preserving all columns."""
    matches = find_benchmark_items(docs, benchmark, shingle_words, threshold)
    return columns.anti_join(docs, "doc_id", matches)


def _transform_shingles(
    width: int, func: Callable[[Column], Column] = lambda shingle: shingle
) -> Column:
    """Split the ``text`` column into shingles of ``width`` words and apply ``func`` to each."""

    def build_shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(F.size(words) - width, lit(0)))
        shingles = transform(
            starts,
            lambda n: func(concat_ws(" ", *(get(words, n + i) for i in range(width)))),
        )
        return when(F.size(words) > 0, shingles)

    return columns.let(
        regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0), build_shingles
    )


def _sketch_items(
    benchmark: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Compute each item's shingles, size partition, signature and minimum overlaps for a match."""

    def min_overlap(size: Column) -> Column:
        return ceil(size.cast("bigint") * threshold.numerator / threshold.denominator)

    size = F.size("shingles")
    max_size = columns.bit_mask(col("partition"))
    max_length = (
        math.ceil(math.log(MISS_PROBABILITY, 1 - threshold)) if threshold < 1 else 1
    )
    signature_length = least(
        max_size - min_overlap(max_size) + 1, lit(max_length)
    ).cast("int")
    hashes = sort_array(transform("shingles", lambda shingle: xxhash64(shingle)))
    max_missing = size - col("n_needed")
    return (
        benchmark.select("item_id", columns.text())
        .distinct()
        .select(
            "item_id",
            array_distinct(_transform_shingles(shingle_words)).alias("shingles"),
        )
        .filter(col("shingles").isNotNull())
        .withColumn("item", monotonically_increasing_id())
        .withColumn("n_needed", min_overlap(size))
        .withColumn("partition", ceil(log2(size)))
        .withColumn("signature", F.slice(hashes, 1, signature_length))
        .withColumn("min_hits", greatest(F.size("signature") - max_missing, lit(1)))
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Return (``doc_id``, ``item``) pairs whose signatures share at least ``min_hits`` hashes."""
    partitions = items.groupBy("partition").agg(
        F.max(array_max("signature")), F.min("n_needed")
    )
    bounds = [(max_hash, min_size) for _, max_hash, min_size in partitions.collect()]

    def build_signature(hashes: Column) -> Column:
        cutoffs = [
            when(F.size(hashes) >= size, lit(max_hash)) for max_hash, size in bounds
        ]
        return columns.let(
            array_max(array(*cutoffs).cast("array<bigint>")),
            lambda max_hash: F.filter(hashes, lambda value: value <= max_hash),
        )

    doc_signature = columns.let(
        _transform_shingles(shingle_words, xxhash64), build_signature
    )
    probes = texts.select("doc_id", explode(doc_signature).alias("hash"))
    inverted_index = items.select(
        "item", "min_hits", explode("signature").alias("hash")
    )
    return (
        columns.sieve(probes, "hash", inverted_index)
        .distinct()
        .join(inverted_index, "hash")
        .groupBy("doc_id", "item", "min_hits")
        .count()
        .filter(col("count") >= col("min_hits"))
        .select("doc_id", "item")
    )
