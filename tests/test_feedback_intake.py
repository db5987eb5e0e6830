"""Tests for feedback ingestion. All authors and comments are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from shelfcast import Store
from shelfcast.frames import create_local_dataframe
from shelfcast.plans.feedback_intake import (
    REJECTED_POSTS,
    submit_feedback,
    submit_form_posts,
)
from shelfcast.schemas import ISSUES, PRODUCTS, SHOPS, SUBMISSIONS
from tests.builders import (
    SAMPLE_DATA,
    NOON,
    FailOnWriteStore,
    with_scan_counter,
    make_post,
    collect_sorted_rows,
)

EARLIER = datetime(2024, 1, 1)


def posts(spark, *rows):
    return create_local_dataframe(spark, rows, SUBMISSIONS.schema)


def test_quarantines_invalid_posts_with_reasons_and_ingests_valid_posts(
    spark, catalog_store
):
    invalid_rows = [
        make_post(1, author="", comment_text=None, item_id=9, shop_id=None),
        make_post(2, author="x" * 201),
    ]
    valid_rows = [
        make_post(3, author=" ", comment_text=" ", flag_issue=None),
        make_post(4, author="🎲" * 200),
    ]
    posts_df = posts(spark, *invalid_rows, *valid_rows, *invalid_rows, *valid_rows)

    assert submit_feedback(catalog_store, posts_df) == (4, 2, 2, 1, 0)
    assert submit_feedback(catalog_store, posts_df) == (4, 2, 0, 0, 0)
    assert collect_sorted_rows(catalog_store.feedback, "feedback_id") == [(3,), (4,)]
    assert collect_sorted_rows(catalog_store.read(REJECTED_POSTS)) == [
        (*invalid_rows[0], "no_author,no_comment,bad_item,bad_shop"),
        (*invalid_rows[1], "long_author"),
    ]


def test_first_flagged_post_opens_issue_and_existing_issues_are_unchanged(spark, store):
    long_comment = "é" * 250
    rows = [
        make_post(11, submitted_at=EARLIER),
        make_post(10, comment_text=long_comment),
    ]
    submit_feedback(store, posts(spark, *rows, make_post(12, item_id=3)))

    assert collect_sorted_rows(store.issues) == [
        *SAMPLE_DATA["issues"],
        (10, 2, 0, "é" * 200, "pendiente", NOON),
    ]
    assert collect_sorted_rows(store.feedback)[1] == (
        10,
        2,
        0,
        "Ana",
        long_comment,
        NOON,
    )
    assert store.feedback.count() == 4


def test_rerun_recovers_from_failure_between_comment_and_issue_writes(
    spark, catalog_store
):
    with pytest.raises(RuntimeError, match="stopped"):
        submit_feedback(
            FailOnWriteStore(catalog_store, ISSUES), posts(spark, make_post(1))
        )
    assert (catalog_store.feedback.count(), catalog_store.issues.count()) == (1, 0)
    assert submit_feedback(catalog_store, posts(spark, make_post(1))) == (1, 0, 0, 1, 0)


@settings(max_examples=3, deadline=None, database=None, phases=[Phase.generate])
@given(
    st.lists(st.tuples(st.integers(1, 5), st.booleans()), min_size=8), st.integers(1, 7)
)
def test_overlapping_batches_match_single_batch(
    spark, chain, tmp_path_factory, item_flags, split_index
):
    store = Store(spark, str(tmp_path_factory.mktemp("store"))).create()
    store.copy_from(chain, [SHOPS, PRODUCTS])
    rows = [
        make_post(n, item_id=item, flag_issue=flag)
        for n, (item, flag) in enumerate(item_flags)
    ]
    for batch in (rows[:split_index], rows[split_index // 2 :]):
        submit_feedback(store, posts(spark, *batch))

    valid_rows = [
        (n, item, flag) for n, (item, flag) in enumerate(item_flags) if item != 5
    ]
    first_flagged_ids = {item: n for n, item, flag in reversed(valid_rows) if flag}
    assert collect_sorted_rows(store.feedback, "feedback_id", "item_id") == [
        row[:2] for row in valid_rows
    ]
    assert collect_sorted_rows(store.issues, "item_id", "issue_id") == sorted(
        first_flagged_ids.items()
    )


def test_posts_without_ids_get_sequential_ids_after_existing_max(spark, store):
    rows = [
        make_post(7),
        make_post(7),
        make_post(8, author=None),
        make_post(9, submitted_at=EARLIER),
    ]
    result = submit_form_posts(store, posts(spark, *rows).drop("submission_id"))
    assert result.counts == {"rejected": 1, "commented": 2, "opened_issue": 1}
    assert collect_sorted_rows(result.rejected, "comment_text", "reasons") == [
        ("Comment 8", "no_author")
    ]
    assert collect_sorted_rows(
        result.outcomes, "feedback_id", "issue_id", "issue_reason"
    )[:2] == [
        (2, 3, "Comment 9"),
        (3, None, None),
    ]
    assert collect_sorted_rows(store.issues)[-1] == (
        3,
        2,
        0,
        "Comment 9",
        "pendiente",
        EARLIER,
    )
    assert collect_sorted_rows(store.feedback, "feedback_id", "comment_text") == [
        (1, "Too high"),
        (2, "Comment 9"),
        (3, "Comment 7"),
        (4, "Comment 7"),
    ]


def test_post_with_conflicting_id_is_reported_and_quarantined(spark, catalog_store):
    submit_form_posts(catalog_store, posts(spark, make_post(7)).drop("submission_id"))
    assert (
        submit_feedback(
            catalog_store, posts(spark, make_post(1), make_post(2))
        ).ids_taken
        == 1
    )
    assert collect_sorted_rows(catalog_store.read(REJECTED_POSTS)) == [
        (*make_post(1), "id_taken")
    ]
    assert collect_sorted_rows(catalog_store.feedback, "comment_text") == [
        ("Comment 2",),
        ("Comment 7",),
    ]


def test_posts_are_scanned_once(spark, catalog_store):
    posts_df, get_scan_count = with_scan_counter(
        posts(spark, make_post(1), make_post(2, author=None))
    )
    submit_feedback(catalog_store, posts_df)
    assert get_scan_count() == 1
