"""Business feedback queries: post ingestion and reports on comments and flagged products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfcast.operators import feedback, issues
from shelfcast.plans import feedback_intake
from shelfcast.queries.sql_parts import (
    CATEGORIZED_FORECASTS,
    KNOWN_ITEM_PREDICATE,
    KNOWN_SHOP_PREDICATE,
    VALID_POST_PREDICATE,
)
from shelfcast.schemas import (
    FEEDBACK,
    ISSUES,
    PAIR,
    PENDING,
    PRODUCTS,
    SHOPS,
    SUBMISSIONS,
)
from shelfcast.scratch import materialize
from shelfcast.sources.snapshot import Snapshot

FORM_ORDER = ("submitted_at", "submission_id")

POST_REJECTION_REASONS = f"""concat_ws(',',
    CASE WHEN coalesce(author, '') = '' THEN 'no_author' END,
    CASE WHEN length(author) > 200 THEN 'long_author' END,
    CASE WHEN coalesce(comment_text, '') = '' THEN 'no_comment' END,
    CASE WHEN NOT {KNOWN_ITEM_PREDICATE} THEN 'bad_item' END,
    CASE WHEN NOT {KNOWN_SHOP_PREDICATE} THEN 'bad_shop' END
)"""

FLAGS_WITHOUT_ISSUE = f"""(
    SELECT DISTINCT * FROM submissions ANTI JOIN issues USING (item_id, shop_id)
    WHERE flag_issue AND {VALID_POST_PREDICATE}
)"""


def _split_posts(snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    posts = feedback.deduplicate_posts(snapshot.read(SUBMISSIONS))
    return feedback.split_posts(
        feedback.validate_posts(posts, snapshot.products, snapshot.shops)
    )


def open_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open issues for valid flagged posts and return the new issues with their flag counts."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_copy(ISSUES)
    accepted, _ = _split_posts(snapshot)
    flags = materialize(feedback.posts_to_issues(accepted))
    feedback_intake.open_issues(store, flags)
    flag_counts = flags.groupBy(*PAIR).agg(count("*").alias("n_flags"))
    return store.issues.join(snapshot.issues, PAIR, "left_anti").join(flag_counts, PAIR)


OPEN_ISSUES_SQL = f"""
SELECT item_id, shop_id, submission_id AS issue_id, left(comment_text, 200) AS reason,
       'pendiente' AS status, submitted_at AS reported_at, count(*) OVER pair AS n_flags
FROM {FLAGS_WITHOUT_ISSUE}
WINDOW pair AS (PARTITION BY item_id, shop_id)
QUALIFY submission_id = min(submission_id) OVER pair
"""


def submit_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all posts, then return every stored comment and issue."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_copy(SHOPS, PRODUCTS, FEEDBACK, ISSUES)
    feedback_intake.submit_feedback(store, snapshot.read(SUBMISSIONS))
    return feedback.union_comments_and_issues(store.feedback, store.issues)


SUBMIT_FEEDBACK_SQL = f"""
SELECT 'comment' AS kind, feedback_id AS entry_id, item_id, shop_id, author, comment_text AS body,
       NULL::VARCHAR AS status, created_at AS entered_at
FROM feedback
UNION ALL
SELECT DISTINCT 'comment', submission_id, item_id, shop_id, author, comment_text, NULL, submitted_at
FROM submissions WHERE {VALID_POST_PREDICATE} AND submission_id NOT IN (SELECT feedback_id FROM feedback)
UNION ALL
SELECT 'issue', issue_id, item_id, shop_id, NULL, reason, status, reported_at FROM issues
UNION ALL
SELECT 'issue', issue_id, item_id, shop_id, NULL, reason, status, reported_at
FROM ({OPEN_ISSUES_SQL})
"""


def rejected_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine posts that fail validation and return them with all rejection reasons."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_copy()
    _, rejected = _split_posts(snapshot)
    feedback_intake.quarantine_posts(store, rejected)
    return store.read(feedback_intake.REJECTED_POSTS).drop("comment_text", "flag_issue")


REJECTED_SUBMISSIONS_SQL = f"""
SELECT DISTINCT submission_id, item_id, shop_id, author, submitted_at, {POST_REJECTION_REASONS} AS reasons
FROM submissions
WHERE NOT {VALID_POST_PREDICATE}
"""


def append_feedback_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append posts with generated ids instead of their source ids and return the new comments."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_copy(SHOPS, PRODUCTS, FEEDBACK)
    last_id = store.last_id(FEEDBACK)
    feedback_intake.submit_form_posts(store, snapshot.read(SUBMISSIONS), FORM_ORDER)
    return store.feedback.filter(col("feedback_id") > last_id)


APPEND_FEEDBACK_WITH_IDS_SQL = f"""
SELECT (SELECT coalesce(max(feedback_id), 0) FROM feedback)
           + row_number() OVER (ORDER BY submitted_at, submission_id) AS feedback_id,
       item_id, shop_id, author, comment_text, submitted_at AS created_at
FROM submissions
WHERE {VALID_POST_PREDICATE}
"""


def submit_form_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posts with generated ids instead of their source ids and return each outcome."""
    snapshot = Snapshot(spark, data_dir)
    store = snapshot.working_copy(SHOPS, PRODUCTS, FEEDBACK, ISSUES)
    result = feedback_intake.submit_form_posts(
        store, snapshot.read(SUBMISSIONS), FORM_ORDER
    )
    added_columns = ("feedback_id", "issue_id", "issue_reason", "status")
    return result.outcomes.select(
        "post_no", *PAIR, "submitted_at", "outcome", "reasons", *added_columns
    )


SUBMIT_FORM_POSTS_SQL = f"""
WITH posts AS (
    SELECT *, row_number() OVER (ORDER BY submitted_at, submission_id) AS post_no,
           nullif({POST_REJECTION_REASONS}, '') AS reasons
    FROM submissions
), openers AS (
    SELECT min(post_no) AS opener FROM posts ANTI JOIN issues USING (item_id, shop_id)
    WHERE flag_issue AND reasons IS NULL GROUP BY item_id, shop_id
)
SELECT post_no, item_id, shop_id, submitted_at,
       CASE WHEN reasons IS NOT NULL THEN 'rejected'
            WHEN opener IS NOT NULL THEN 'opened_issue' ELSE 'commented' END AS outcome,
       reasons,
       CASE WHEN reasons IS NULL THEN (SELECT coalesce(max(feedback_id), 0) FROM feedback)
           + post_no - count(reasons) OVER (ORDER BY post_no) END AS feedback_id,
       (SELECT coalesce(max(issue_id), 0) FROM issues) + opener AS issue_id,
       CASE WHEN opener IS NOT NULL THEN left(comment_text, 200) END AS issue_reason,
       CASE WHEN opener IS NOT NULL THEN 'pendiente' END AS status
FROM posts LEFT JOIN openers ON opener = post_no
"""


def recent_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 comments with product and shop names."""
    snapshot = Snapshot(spark, data_dir)
    return feedback.recent_comments(
        snapshot.feedback, snapshot.products, snapshot.shops
    )


RECENT_FEEDBACK_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, feedback_id DESC) AS row_no,
       item_name AS product, shop_name AS shop, author, comment_text, created_at
FROM feedback JOIN products USING (item_id) JOIN shops USING (shop_id)
QUALIFY row_no <= 50
"""


def feedback_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each comment to the latest forecast for its item and shop as of the comment date."""
    snapshot = Snapshot(spark, data_dir)
    return issues.comments_with_forecast(snapshot.feedback, snapshot.forecasts)


FEEDBACK_WITH_FORECAST_SQL = """
SELECT feedback_id, c.item_id, c.shop_id, author, c.created_at,
       forecast_id, forecast_month, predicted, actual, abs(predicted - actual) AS rmse
FROM feedback c LEFT JOIN forecasts f
    ON f.item_id = c.item_id AND f.shop_id = c.shop_id AND forecast_month <= c.created_at::DATE
QUALIFY 1 = row_number() OVER (
    PARTITION BY feedback_id ORDER BY forecast_month DESC, forecast_id DESC)
"""


def issue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all issues with product and shop names, one row per forecast for the item and shop."""
    snapshot = Snapshot(spark, data_dir)
    return issues.issue_report(
        snapshot.issues, snapshot.products, snapshot.shops, snapshot.forecasts
    )


ISSUE_REPORT_SQL = """
SELECT issue_id, item_name AS product, shop_name AS shop, category_name AS category,
       reason, status, reported_at, abs(predicted - actual) AS rmse
FROM issues JOIN products USING (item_id) JOIN shops USING (shop_id)
LEFT JOIN forecasts USING (item_id, shop_id)
"""


def pending_issue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending issues from ``issue_report``, dropping the issue id for display."""
    snapshot = Snapshot(spark, data_dir)
    report = issues.issue_report(
        snapshot.issues,
        snapshot.products,
        snapshot.shops,
        snapshot.forecasts,
        status=PENDING,
    )
    return report.drop("issue_id")


PENDING_ISSUE_REPORT_SQL = f"""
SELECT * EXCLUDE (issue_id) FROM ({ISSUE_REPORT_SQL}) WHERE status = 'pendiente'
"""


def issues_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issue report row counts and shares by category, overall and per status."""
    snapshot = Snapshot(spark, data_dir)
    return issues.issue_category_shares(
        snapshot.issues, snapshot.products, snapshot.shops, snapshot.forecasts
    )


ISSUES_BY_CATEGORY_SQL = f"""
WITH report AS ({ISSUE_REPORT_SQL})
SELECT *, n_rows / total_rows AS share
FROM (
    SELECT status_filter, category, count(*) AS n_rows,
           (sum(count(*)) OVER (PARTITION BY status_filter))::BIGINT AS total_rows
    FROM (
        SELECT status AS status_filter, category FROM report WHERE status IS NOT NULL
        UNION ALL SELECT NULL, category FROM report
    )
    GROUP BY status_filter, category
)
"""


def list_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the status filter options in order of first appearance in the issue report."""
    snapshot = Snapshot(spark, data_dir)
    return issues.list_statuses(snapshot.issues, snapshot.products, snapshot.shops)


LIST_STATUSES_SQL = """
SELECT status, row_number() OVER (ORDER BY min(place)) AS row_no
FROM (
    SELECT status, row_number() OVER (ORDER BY reported_at DESC NULLS FIRST, issue_id) AS place
    FROM issues JOIN products USING (item_id) JOIN shops USING (shop_id)
)
GROUP BY status
"""


def issue_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per issue with the forecast error before and after it was reported."""
    snapshot = Snapshot(spark, data_dir)
    return issues.errors_before_and_after_issues(snapshot.issues, snapshot.forecasts)


ISSUE_ERROR_SUMMARY_SQL = """
SELECT issue_id, item_id, shop_id, status, count(forecast_id) AS n_forecasts,
       count(actual) AS n_evaluated, avg(abs(predicted - actual)) AS mae,
       avg(abs(predicted - actual)) FILTER (forecast_month <= reported_at::DATE) AS mae_before,
       avg(abs(predicted - actual)) FILTER (forecast_month > reported_at::DATE) AS mae_after
FROM issues LEFT JOIN forecasts USING (item_id, shop_id)
GROUP BY issue_id, item_id, shop_id, status
"""


def unflagged_high_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 unflagged items with the highest forecast error in each shop."""
    snapshot = Snapshot(spark, data_dir)
    return issues.unflagged_high_errors(
        snapshot.forecasts, snapshot.issues, snapshot.products
    )


UNFLAGGED_HIGH_ERRORS_SQL = f"""
SELECT shop_id, item_id,
       row_number() OVER (
           PARTITION BY shop_id ORDER BY round(avg(rmse), 6) DESC, item_id) AS row_no,
       product, count(*) AS n_forecasts, avg(rmse) AS mae
FROM {CATEGORIZED_FORECASTS} ANTI JOIN issues USING (item_id, shop_id)
WHERE actual IS NOT NULL
GROUP BY shop_id, item_id, product
QUALIFY row_no <= 20
"""
