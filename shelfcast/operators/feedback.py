"""Validate feedback form posts and convert them into comments and issues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    desc_nulls_first,
    length,
    lit,
    struct,
)

from shelfcast.functions.cells import is_blank
from shelfcast.functions.derived import issue_reason
from shelfcast.operators.catalog import join_catalogs
from shelfcast.operators.keys import flag_invalid_foreign_keys
from shelfcast.operators.ordering import top_k_rows, prefilter_top_k
from shelfcast.operators.quality import rejection_reasons
from shelfcast.schemas import MAX_AUTHOR, PAIR

RECENT_COMMENTS_LIMIT = 50


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate by ``submission_id``. Delivery is at-least-once, so duplicates are expected."""
    return posts.dropDuplicates(["submission_id"])


def validate_posts(
    posts: DataFrame, products: DataFrame, shops: DataFrame
) -> DataFrame:
    """Add ``reasons``, listing each failed validation rule, or an empty string for valid posts."""
    rules = {
        "no_author": is_blank(col("author")),
        "long_author": length("author") > MAX_AUTHOR,
        "no_comment": is_blank(col("comment_text")),
        "bad_item": col("bad_item"),
        "bad_shop": col("bad_shop"),
    }
    flagged_df = flag_invalid_foreign_keys(posts, products, shops)
    return flagged_df.select(*posts.columns, rejection_reasons(rules).alias("reasons"))


def split_posts(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split posts into accepted and rejected, keeping ``reasons`` only on the rejected ones."""
    is_valid = col("reasons") == ""
    return validated_df.filter(is_valid).drop("reasons"), validated_df.filter(~is_valid)


def posts_to_comments(accepted_df: DataFrame) -> DataFrame:
    """Map accepted posts to the feedback table schema, reusing their submission ids."""
    column_mapping = {"submission_id": "feedback_id", "submitted_at": "created_at"}
    return accepted_df.withColumnsRenamed(column_mapping).drop("flag_issue")


def find_id_conflicts(accepted_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return accepted posts whose id matches an existing comment with different content."""
    content = struct(*PAIR, "author", "comment_text")
    lookup_df = existing_df.select(
        col("feedback_id").alias("submission_id"), content.alias("stored")
    )
    conflicts = accepted_df.join(lookup_df, "submission_id").filter(
        content != col("stored")
    )
    return conflicts.select(*accepted_df.columns, lit("id_taken").alias("reasons"))


def posts_to_issues(accepted_df: DataFrame) -> DataFrame:
    """Convert accepted posts with ``flag_issue`` set into issue rows."""
    return accepted_df.filter("flag_issue").select(
        col("submission_id").alias("issue_id"),
        *PAIR,
        issue_reason(col("comment_text")).alias("reason"),
        col("submitted_at").alias("reported_at"),
    )


def post_outcomes(validated_df: DataFrame) -> DataFrame:
    """Return each validated post's rejection and issue flags, omitting its text columns."""
    is_valid = col("reasons") == ""
    return validated_df.select(
        "submission_id",
        col("submitted_at").cast("date").alias("post_date"),
        "shop_id",
        (~is_valid).alias("is_rejected"),
        (is_valid & coalesce("flag_issue", lit(False))).alias("is_flagged"),
    )


def daily_counts(outcomes: DataFrame) -> DataFrame:
    """Count posts, rejections and valid flags by day and shop, including null and unknown shops."""
    return outcomes.groupBy("post_date", "shop_id").agg(
        count("*").alias("n_posts"),
        count_if("is_rejected").alias("n_rejected"),
        count_if("is_flagged").alias("n_flagged"),
    )


def union_comments_and_issues(feedback: DataFrame, issues: DataFrame) -> DataFrame:
    """Union comments and issues into one log, with ``kind`` as the discriminator column."""
    comments = feedback.selectExpr(
        "'comment' AS kind",
        "feedback_id AS entry_id",
        *PAIR,
        "author",
        "comment_text AS body",
        "NULL AS status",
        "created_at AS entered_at",
    )
    return comments.union(
        issues.selectExpr(
            "'issue'", "issue_id", *PAIR, "NULL", "reason", "status", "reported_at"
        )
    )


def recent_comments(
    feedback: DataFrame,
    products: DataFrame,
    shops: DataFrame,
    limit: int = RECENT_COMMENTS_LIMIT,
) -> DataFrame:
    """Return the latest comments with product and shop names. Null timestamps sort first."""
    (week_start,) = feedback.agg(date_sub(F.max("created_at").cast("date"), 7)).first()
    in_last_week = col("created_at").isNull() | (col("created_at") >= week_start)
    candidates = prefilter_top_k(
        join_catalogs(feedback, products, shops), in_last_week, limit
    )
    order = [desc_nulls_first("created_at"), desc("feedback_id")]
    return top_k_rows(candidates, order, limit).select(
        "row_no", "product", "shop", "author", "comment_text", "created_at"
    )
