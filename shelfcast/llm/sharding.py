"""Partition a corpus into shards of similar byte size using a k-d tree over document metadata.

Each tree node covers a range of shards and is split at the byte-weighted median of its widest
dimension, so each shard covers one bounding box in the metadata space. All nodes at a level are
split together using histograms. The texts are shuffled only once, at the end.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    greatest,
    inline,
    length,
    lit,
    log1p,
    octet_length,
    replace,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm import columns
from shelfcast.operators.ordering import (
    compute_block_stats,
    add_row_numbers_from_blocks,
    sort_rows,
    with_partition_counter,
)
from shelfcast.scratch import materialize, staged

# Bounds the size of the tree, which stores one split threshold per shard and is sent to every task.
MAX_SHARDS = 1 << 20

# A position along a dimension packs the coordinate, text hash and id hash into one integer. The
# hashes break ties so that a median always exists, and keep duplicate texts adjacent.
COORDINATE_BITS = 16
TEXT_BITS = 26
ID_BITS = 20
TIE_BITS = TEXT_BITS + ID_BITS
BIN_BITS = 10

# The median search stops once its range holds at most UNRESOLVED_FRACTION of a shard's bytes.
# Duplicate texts are split only if their total size exceeds both SPLITTABLE_FRACTION of a shard
# and the size of the largest document.
UNRESOLVED_FRACTION = 0.002
SPLITTABLE_FRACTION = 0.02


def text_metadata() -> list[Column]:
    """Return default dimensions: log size, log line count and chars per byte (lower if non-ASCII)."""
    text = coalesce("text", lit(""))
    n_bytes = octet_length(text)
    n_newlines = n_bytes - octet_length(replace(text, lit("\n")))
    return [log1p(n_bytes), log1p(n_newlines), length(text) / greatest(n_bytes, lit(1))]


def stored_size() -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus one byte for the separator."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint") + 1


@dataclass(frozen=True)
class KdTree:
    """A k-d tree where ``dimensions[n]`` and ``cuts[n]`` separate shards < n from shards >= n."""

    ranges: list[tuple[float, float]]
    dimensions: list[int]
    cuts: list[int]

    @property
    def depth(self) -> int:
        return (len(self.cuts) - 1).bit_length()

    def positions(self) -> Column:
        """Return a point's position along each dimension, scaled to the corpus-wide range."""

        def encode_position(dimension: int, low: float, high: float) -> Column:
            scaled = (col("coordinates")[dimension] - low) / (high - low or 1)
            quantized = coalesce(F.round(scaled * ((1 << COORDINATE_BITS) - 1)), lit(0))
            return shiftleft(quantized.cast("bigint"), TIE_BITS) + col("tie")

        return array(
            *(encode_position(i, *bounds) for i, bounds in enumerate(self.ranges))
        )

    def descend(self, points: DataFrame, levels: int) -> DataFrame:
        """Add each point's node at depth ``levels``: shard range ``[first, end)`` and ``split``."""
        dimensions = columns.constant_array(self.dimensions, "int")
        cuts = columns.constant_array(self.cuts, "bigint")

        def make_node(first: Column, end: Column) -> Column:
            split = shiftright(first + end, 1)
            return struct(first.alias("first"), split.alias("split"), end.alias("end"))

        def select_child(parent: Column, _level: Column) -> Column:
            first = parent["first"]
            split = parent["split"]
            end = parent["end"]
            goes_left = (first < split) & (
                col("positions")[dimensions[split]] < cuts[split]
            )
            return when(goes_left, make_node(first, split)).otherwise(
                make_node(split, end)
            )

        root = make_node(lit(0), lit(len(self.cuts)))
        node = aggregate(array_repeat(lit(0), levels), root, select_child)
        positions_df = points.withColumn("positions", self.positions())
        return positions_df.select("*", inline(array(node)))


def shard_documents(
    docs: DataFrame,
    n_shards: int | None = None,
    target_bytes: int = 1 << 30,
    dimensions: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (row index within the shard by ``doc_id``) columns.

    The target shard size is the corpus size divided by ``n_shards`` if given, otherwise
    ``target_bytes``. Shards deviate from it by at most roughly the size of the largest document.
    ``dimensions`` are numeric or string columns and default to ``text_metadata``. Null and
    non-finite coordinates are treated as the minimum value.

    Duplicate texts with identical metadata go to the same shard unless that would unbalance the
    shards; those that also share an id are never split. All rows are preserved, and null text
    counts as one byte. Small inputs may leave some shards empty. Existing ``shard`` and ``slot``
    columns are overwritten. Empty input produces empty output.
    """
    dimensions = dimensions or text_metadata()
    text_hash = shiftrightunsigned(xxhash64("text"), 64 - TEXT_BITS)
    id_hash = shiftrightunsigned(xxhash64(columns.doc_id()), 64 - ID_BITS)
    points = docs.select(
        struct("*").alias("row"),
        _coordinates(docs, dimensions).alias("coordinates"),
        (shiftleft(text_hash, ID_BITS) + id_hash).alias("tie"),
        stored_size().alias("size"),
    )
    with staged(points.drop("row")) as metadata_df:
        tree = _build_kd_tree(metadata_df, len(dimensions), n_shards, target_bytes)
    sharded_df = tree.descend(points, tree.depth).select(
        "row", col("first").alias("shard")
    )
    numbered_df = _assign_slots(sharded_df)
    row = (
        col("row").withField("shard", col("shard")).withField("slot", col("row_no") - 1)
    )
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write ``shard_documents`` output to a new directory as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _coordinates(docs: DataFrame, dimensions: Sequence[Column | str]) -> Column:
    def to_coordinate(dimension: Column | str) -> Column:
        value = col(dimension) if isinstance(dimension, str) else dimension
        is_categorical = docs.select(value).dtypes[0][1] == "string"
        numeric_value = (F.hash(value) if is_categorical else value).cast("double")
        return when(F.abs(numeric_value) < math.inf, numeric_value)

    return array(*map(to_coordinate, dimensions))


def _build_kd_tree(
    points: DataFrame, n_dims: int, n_shards: int | None, target_bytes: int
) -> KdTree:
    axes = [col("coordinates")[i] for i in range(n_dims)]
    total_bytes, max_doc_bytes, *ranges = points.agg(
        F.sum("size"),
        F.max("size"),
        *(array(F.min(axis), F.max(axis)) for axis in axes),
    ).first()
    if n_shards is None:
        n_shards = math.ceil((total_bytes or 1) / target_bytes)
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"There can be 1 to {MAX_SHARDS} shards, not {n_shards}")
    bounds = [(low or 0.0, high or 0.0) for low, high in ranges]
    tree = KdTree(bounds, dimensions=[0] * n_shards, cuts=[0] * n_shards)
    for level in range(tree.depth if total_bytes else 0):
        non_leaf_points = tree.descend(points, level).filter(
            col("split") > col("first")
        )
        _split_level(tree, non_leaf_points, total_bytes / n_shards, max_doc_bytes)
    return tree


@dataclass(frozen=True)
class _MedianSearch:
    """Search state for a split threshold located ``wanted`` bytes into ``[low, high]``."""

    low: int
    high: int
    wanted: float

    @property
    def is_one_text(self) -> bool:
        return self.low >> ID_BITS == self.high >> ID_BITS

    @property
    def bin_shift(self) -> int:
        """Log2 of the bin width. Duplicate texts share a bin until only one group remains."""
        min_shift = 0 if self.is_one_text else ID_BITS
        return max((self.high - self.low).bit_length() - BIN_BITS, min_shift)


def _split_level(
    tree: KdTree, points: DataFrame, shard_bytes: float, max_doc_bytes: int
) -> None:
    """Set the split dimension and threshold in ``tree`` for every node present in ``points``."""
    searches: dict[int, _MedianSearch] = {}

    def update_search(split: int, search: _MedianSearch, range_bytes: int) -> None:
        is_unsplittable = search.is_one_text and range_bytes <= max(
            SPLITTABLE_FRACTION * shard_bytes, max_doc_bytes
        )
        if (
            search.low == search.high
            or is_unsplittable
            or range_bytes <= UNRESOLVED_FRACTION * shard_bytes
        ):
            tree.cuts[split] = (
                search.low if search.wanted < range_bytes / 2 else search.high + 1
            )
        else:
            searches[split] = search

    axes = [col("positions")[i] for i in range(len(tree.ranges))]
    node_stats_df = points.groupBy("first", "split", "end").agg(
        F.sum("size"), *(array(F.min(axis), F.max(axis)) for axis in axes)
    )
    for first, split, end, size, *extents in node_stats_df.collect():
        widths = [(high >> TIE_BITS) - (low >> TIE_BITS) for low, high in extents]
        tree.dimensions[split] = widest_dim = widths.index(max(widths))
        low, high = extents[widest_dim]
        update_search(
            split,
            _MedianSearch(low, high, size * (split - first) / (end - first)),
            size,
        )

    while searches:
        for median_bin in _find_median_bins(tree, points, searches):
            target_offset = searches.pop(median_bin.split).wanted - median_bin.before
            update_search(
                median_bin.split,
                _MedianSearch(median_bin.low, median_bin.high, target_offset),
                median_bin.size,
            )


def _find_median_bins(
    tree: KdTree, points: DataFrame, searches: dict[int, _MedianSearch]
) -> list[Row]:
    """Build a byte-weighted histogram of each node's search range and return its median bin."""

    def lookup_search_field(field: str, element_type: str) -> Column:
        values = [
            getattr(searches.get(split), field, None) for split in range(len(tree.cuts))
        ]
        return columns.constant_array(values, element_type)[col("split")]

    position = col("positions")[
        columns.constant_array(tree.dimensions, "int")[col("split")]
    ]
    bin_id = call_function(
        "shiftright", col("position"), lookup_search_field("bin_shift", "int")
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("split").orderBy("low"))
    target_offset = lookup_search_field("wanted", "double")
    return (
        points.select("split", "size", position.alias("position"))
        .filter(
            col("position").between(
                lookup_search_field("low", "bigint"),
                lookup_search_field("high", "bigint"),
            )
        )
        .groupBy("split", bin_id.alias("bin"))
        .agg(F.sum("size"), F.min("position"), F.max("position"))
        .toDF("split", "bin", "size", "low", "high")
        .withColumn("before", cumulative_bytes - col("size"))
        .filter(
            (col("before") <= target_offset)
            & (target_offset < col("before") + col("size"))
        )
        .collect()
    )


def _assign_slots(sharded_df: DataFrame) -> DataFrame:
    """Number rows within each shard, range-partitioning to spread large shards across tasks."""
    sort_keys = ["shard", col("row.doc_id"), xxhash64("row.text")]
    sorted_df = with_partition_counter(sort_rows(sharded_df, sort_keys))
    blocks_df = materialize(sorted_df.withColumn("block", spark_partition_id()))
    block_keys = ["shard", "block"]
    return add_row_numbers_from_blocks(
        blocks_df,
        compute_block_stats(blocks_df, block_keys),
        block_keys,
        groups=["shard"],
    )
