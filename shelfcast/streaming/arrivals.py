"""Shared streaming helpers for reading a file source and processing micro-batches.

The jobs use no watermarks because they must accept arbitrarily late data: an item-shop pair only
ever has one issue, and corrections or duplicates can arrive at any time. State is therefore kept in
store tables. Spark replays an interrupted micro-batch, so every batch handler is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str | int | bool,
) -> DataFrame:
    """Stream files from ``path`` and its subdirectories, oldest first.

    ``options`` are passed to Spark's file source; ``maxBytesPerTrigger`` limits micro-batch size.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    return reader.format(file_format).load(path)


def start_micro_batch_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch(df, batch_id)`` on each micro-batch, saving progress in ``checkpoint``.

    With an ``interval`` such as ``"1 minute"``, the query runs indefinitely. Without one, it
    processes all available data and stops, which suits scheduled jobs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint).start()
