"""Store posts from the feedback form as comments, and open issues for the flagged ones."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nullif, when

from shelfcast.frames import run_concurrently
from shelfcast.operators import feedback
from shelfcast.operators.ordering import add_row_numbers_distributed
from shelfcast.schemas import FEEDBACK, ISSUES, SUBMISSIONS, Table
from shelfcast.scratch import keeps_only_result, materialize, staged
from shelfcast.sources.store import Store

log = logging.getLogger(__name__)

REJECTED_POSTS = Table(
    "rejected_posts", {**SUBMISSIONS.columns, "reasons": "string"}, key=SUBMISSIONS.key
)


class IntakeResult(NamedTuple):
    """Counts of distinct posts read, posts rejected and rows inserted in one run.

    ``ids_taken`` counts valid posts skipped because their id conflicts with another comment.
    """

    posts: int
    rejected: int
    new_comments: int
    new_issues: int
    ids_taken: int


class FormIntakeResult(NamedTuple):
    """Per-post outcomes, with counts for ``rejected``, ``commented`` and ``opened_issue``."""

    outcomes: DataFrame
    counts: dict[str, int]

    @property
    def rejected(self) -> DataFrame:
        return self.outcomes.filter(col("outcome") == "rejected")


def submit_feedback(store: Store, posts: DataFrame) -> IntakeResult:
    """Store valid posts by ``submission_id``, and open issues for newly flagged item-shop pairs.

    Invalid posts and id conflicts are quarantined in ``rejected_posts`` with their reasons and do
    not block other posts. All three writes skip existing rows, and issues are derived from all valid
    posts rather than only the new ones. The job is therefore idempotent, and a rerun after a partial
    failure completes the remaining writes. ``posts`` is read only once.
    """
    deduplicated_df = feedback.deduplicate_posts(posts)
    with staged(
        feedback.validate_posts(deduplicated_df, store.products, store.shops)
    ) as validated_df:
        n_posts, n_rejected, min_id, max_id = validated_df.agg(
            count("*"),
            count_if(col("reasons") != ""),
            F.min("submission_id"),
            F.max("submission_id"),
        ).first()
        if not n_posts:
            return IntakeResult(0, 0, 0, 0, 0)
        accepted_df, rejected_df = feedback.split_posts(validated_df)
        in_id_range = col("feedback_id").between(min_id, max_id)
        conflicts_df = feedback.find_id_conflicts(
            accepted_df, store.feedback.filter(in_id_range)
        )
        if n_conflicts := conflicts_df.count():
            log.warning("%d valid posts have the id of another comment", n_conflicts)
            rejected_df = rejected_df.unionByName(conflicts_df)
        if n_rejected or n_conflicts:
            quarantine_posts(
                store, rejected_df, col("submission_id").between(min_id, max_id)
            )
        comments_df = feedback.posts_to_comments(accepted_df)
        n_new_comments = store.insert_missing(
            FEEDBACK, comments_df, stored_where=in_id_range
        )
        n_new_issues = open_issues(store, feedback.posts_to_issues(accepted_df))
    result = IntakeResult(
        n_posts, n_rejected, n_new_comments, n_new_issues, n_conflicts
    )
    log.info("Took in feedback: %s", result)
    return result


def quarantine_posts(
    store: Store, rejected_df: DataFrame, stored_where: Column | None = None
) -> None:
    """Quarantine rejected posts with all fields and rejection reasons, skipping duplicates."""
    if n_inserted := store.insert_missing(
        REJECTED_POSTS, rejected_df, stored_where=stored_where
    ):
        log.warning("Rejected %d posts; see table %s", n_inserted, REJECTED_POSTS.name)


def open_issues(store: Store, flagged_df: DataFrame) -> int:
    """Open an issue for each flagged item-shop pair without one, keeping the lowest post id."""
    return store.insert_missing(ISSUES, flagged_df, first_by="issue_id")


def submit_form_posts(
    store: Store, posts: DataFrame, order: Sequence[str] = ("submitted_at",)
) -> FormIntakeResult:
    """Ingest posts without ids: store valid ones and open issues for newly flagged item-shop pairs.

    Posts are numbered by ``order`` as ``post_no``, and new rows get ids above the current maximum.
    Each post is returned with its ``outcome``, any rejection ``reasons``, and the ids, reason and
    status of the rows it created. Posts cannot be deduplicated without ids, so a rerun appends the
    comments again. ``submit_feedback`` reports posts whose ids conflict with those assigned here.
    """
    outcomes_df = _store_form_posts(store, posts, order)
    counts = dict.fromkeys(("rejected", "commented", "opened_issue"), 0)
    counts |= dict(outcomes_df.groupBy("outcome").count().collect())
    log.log(
        logging.WARNING if counts["rejected"] else logging.INFO,
        "Form posts: %s",
        counts,
    )
    return FormIntakeResult(outcomes_df, counts)


@keeps_only_result
def _store_form_posts(
    store: Store, posts: DataFrame, order: Sequence[str]
) -> DataFrame:
    validated_df = materialize(
        feedback.validate_posts(posts, store.products, store.shops)
    )
    numbered_df = add_row_numbers_distributed(validated_df, order).withColumnRenamed(
        "row_no", "post_no"
    )
    accepted_df = add_row_numbers_distributed(
        feedback.split_posts(numbered_df)[0], ["post_no"]
    )
    max_comment_id, max_issue_id = run_concurrently(
        store.spark, [lambda: store.last_id(FEEDBACK), lambda: store.last_id(ISSUES)]
    )
    comment_id = col("row_no") + max_comment_id
    issue_id = col("post_no") + max_issue_id
    store.append(
        FEEDBACK,
        feedback.posts_to_comments(accepted_df.withColumn("submission_id", comment_id)),
    )
    open_issues(
        store,
        feedback.posts_to_issues(accepted_df.withColumn("submission_id", issue_id)),
    )

    comments_df = accepted_df.select("post_no", comment_id.alias("feedback_id")).join(
        store.feedback.filter(col("feedback_id") > max_comment_id),
        "feedback_id",
        "left_semi",
    )
    issues_df = store.issues.filter(col("issue_id") > max_issue_id).select(
        (col("issue_id") - max_issue_id).alias("post_no"),
        "issue_id",
        col("reason").alias("issue_reason"),
        "status",
    )
    outcome = (
        when(col("reasons") != "", "rejected")
        .when(col("issue_id").isNotNull(), "opened_issue")
        .otherwise("commented")
    )
    return (
        numbered_df.join(comments_df, "post_no", "left")
        .join(issues_df, "post_no", "left")
        .withColumns({"outcome": outcome, "reasons": nullif("reasons", lit(""))})
    )
