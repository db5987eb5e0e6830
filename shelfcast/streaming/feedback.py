"""Streaming ingestion and daily aggregation of feedback posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators import feedback
from shelfcast.operators.batches import collect_distinct_months
from shelfcast.plans.feedback_intake import submit_feedback
from shelfcast.schemas import Table
from shelfcast.scratch import staged
from shelfcast.sources.store import Store
from shelfcast.streaming.arrivals import start_micro_batch_query

POST_OUTCOMES = Table(
    "post_outcomes",
    {
        "submission_id": "bigint",
        "post_date": "date",
        "shop_id": "bigint",
        "is_rejected": "boolean",
        "is_flagged": "boolean",
        "post_month": "date",
    },
    key=("submission_id",),
    partition_by="post_month",
)

DAILY_POSTS = Table(
    "daily_posts",
    {
        "post_date": "date",
        "shop_id": "bigint",
        "n_posts": "bigint",
        "n_rejected": "bigint",
        "n_flagged": "bigint",
        "post_month": "date",
    },
    partition_by="post_month",
)


def stream_feedback(
    posts: DataFrame, store: Store, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Run ``submit_feedback`` on each micro-batch. The first flag to arrive opens the issue."""
    return start_micro_batch_query(
        posts,
        lambda batch_df, _: submit_feedback(store, batch_df),
        checkpoint,
        interval,
    )


def stream_daily_counts(
    posts: DataFrame, store: Store, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_posts``: counts of posts, rejections and flags per day and shop."""
    return start_micro_batch_query(
        posts,
        lambda batch_df, _: update_daily_counts(store, batch_df),
        checkpoint,
        interval,
    )


def update_daily_counts(store: Store, posts: DataFrame) -> None:
    """Insert deduplicated posts into ``post_outcomes`` and recompute counts for the affected days.

    A duplicate has the same timestamp as its original, so deduplication only scans those days.
    """
    post_month = trunc("post_date", "month")
    validated_df = feedback.validate_posts(posts, store.products, store.shops)
    outcomes_df = feedback.deduplicate_posts(feedback.post_outcomes(validated_df))
    with staged(outcomes_df.withColumn("post_month", post_month)) as staged_df:
        days = collect_distinct_months(staged_df, "post_date")
        months = sorted({day.replace(day=1) for day in days})
        month_filter = col("post_month").isin(months)
        day_filter = col("post_date").isin(days)
        store.insert_missing(
            POST_OUTCOMES, staged_df, stored_where=month_filter & day_filter
        )
    recomputed_df = feedback.daily_counts(
        store.read(POST_OUTCOMES).filter(month_filter & day_filter)
    )
    unchanged_df = store.read(DAILY_POSTS).filter(month_filter & ~day_filter)
    counts_df = unchanged_df.unionByName(
        recomputed_df.withColumn("post_month", post_month)
    )
    store.replace_partitions(DAILY_POSTS, months, counts_df)
