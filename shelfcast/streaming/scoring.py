"""Score feature rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from shelfcast.models.base import Model
from shelfcast.operators.scoring import PUBLISHED, score, with_outcome
from shelfcast.schemas import Table
from shelfcast.scratch import staged
from shelfcast.sources.store import Store
from shelfcast.streaming.arrivals import start_micro_batch_query

# Spark sets this local property to the streaming query id, which is persisted in the checkpoint.
QUERY_ID_PROPERTY = "sql.streaming.queryId"

PREDICTIONS = Table(
    "predictions",
    {
        "row_pos": "bigint",
        "forecast_month": "date",
        "item_id": "bigint",
        "shop_id": "bigint",
        "predicted": "double",
        "model_version": "string",
        "increment": "string",
    },
    partition_by="increment",
)

REJECTED_PREDICTIONS = Table(
    "rejected_predictions",
    {**PREDICTIONS.columns, "outcome": "string"},
    partition_by="increment",
)


def stream_predictions(
    features: DataFrame,
    store: Store,
    model: Model,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each incoming row and write it to ``predictions`` or ``rejected_predictions``.

    Each micro-batch writes to its own partition of both tables, so a replay overwrites its earlier
    output without scanning older rows. The partition value includes the query id, so a query with
    a different checkpoint adds new partitions instead of overwriting existing ones.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = (
            f"{store.spark.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)}-{batch_id}"
        )
        metadata_cols = {
            "model_version": lit(model.version),
            "increment": lit(partition),
        }
        is_valid = col("outcome") == PUBLISHED
        with staged(
            with_outcome(score(batch_df, model), store.products, store.shops)
        ) as scored_df:
            output_df = scored_df.withColumns(metadata_cols)
            store.replace_partitions(
                PREDICTIONS, [partition], output_df.filter(is_valid)
            )
            store.replace_partitions(
                REJECTED_PREDICTIONS, [partition], output_df.filter(~is_valid)
            )

    return start_micro_batch_query(features, process_batch, checkpoint, interval)
