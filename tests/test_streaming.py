"""Tests that streams match batch results across micro-batch boundaries, restarts and duplicates.

All posts and sales reports are synthetic.
"""

from __future__ import annotations

import math
import re
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from shelfcast import Store
from shelfcast.frames import create_local_dataframe
from shelfcast.operators.batches import filter_by_months
from shelfcast.schemas import ISSUES, KEYED_ACTUALS, SUBMISSIONS
from shelfcast.streaming import actuals, feedback, scoring
from shelfcast.streaming.arrivals import read_file_stream
from tests.builders import (
    FEB,
    JAN,
    NOON,
    SqlExpressionModel,
    FailOnWriteStore,
    make_post,
    collect_sorted_rows,
)

PAST_TIMESTAMP = datetime(2020, 5, 5)


class FileStreamHarness:
    """Test harness that writes input files and runs a streaming job on them from its checkpoint."""

    def __init__(self, store, folder, schema, job):
        self.store = store
        self.schema = schema
        self.job = job
        self.folder = str(folder / "inbox")
        self.checkpoint = str(folder / "progress")

    def deliver(self, *rows):
        create_local_dataframe(self.store.spark, rows, self.schema).write.parquet(
            self.folder, "append"
        )
        return self

    def start(self, store=None, **options):
        stream_df = read_file_stream(self.store.spark, self.folder, self.schema)
        return self.job(
            stream_df, store or self.store, checkpoint=self.checkpoint, **options
        )

    def run(self):
        self.start().awaitTermination()

    def run_until(self, failing_table):
        with pytest.raises(StreamingQueryException, match="stopped"):
            self.start(FailOnWriteStore(self.store, failing_table)).awaitTermination()


def test_feedback_is_written_exactly_once_despite_restart_and_late_duplicates(
    catalog_store, tmp_path
):
    harness = FileStreamHarness(
        catalog_store, tmp_path, SUBMISSIONS.schema, feedback.stream_feedback
    )
    harness.deliver(make_post(1), make_post(2, author="")).run()
    harness.deliver(
        make_post(3), make_post(4, item_id=3, submitted_at=PAST_TIMESTAMP)
    ).run_until(ISSUES)
    assert (catalog_store.feedback.count(), catalog_store.issues.count()) == (3, 1)

    harness.deliver(make_post(1), make_post(5, item_id=3)).run()
    assert collect_sorted_rows(catalog_store.feedback, "feedback_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(catalog_store.issues, "issue_id", "item_id") == [
        (1, 2),
        (4, 3),
    ]


def test_running_stream_picks_up_new_files(catalog_store, tmp_path):
    harness = FileStreamHarness(
        catalog_store, tmp_path, SUBMISSIONS.schema, feedback.stream_feedback
    )
    query = harness.deliver().start(interval="100 milliseconds")
    try:
        harness.deliver(make_post(1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(catalog_store.issues, "issue_id") == [(1,)]


def test_daily_counts_include_late_posts_and_skip_duplicates(catalog_store, tmp_path):
    def collect_counts():
        return collect_sorted_rows(
            catalog_store.read(feedback.DAILY_POSTS).drop("post_month")
        )

    harness = FileStreamHarness(
        catalog_store, tmp_path, SUBMISSIONS.schema, feedback.stream_daily_counts
    )
    harness.deliver(make_post(5), make_post(5), make_post(6, shop_id=None)).run()
    assert collect_counts() == [(NOON.date(), 0, 1, 0, 1), (NOON.date(), None, 1, 1, 0)]

    harness.deliver(
        make_post(1, submitted_at=PAST_TIMESTAMP, flag_issue=None)
    ).run_until(feedback.DAILY_POSTS)
    harness.deliver(make_post(5), make_post(2, author="")).run()
    assert collect_counts() == [
        (date(2020, 5, 5), 0, 1, 0, 0),
        (NOON.date(), 0, 2, 1, 1),
        (NOON.date(), None, 1, 1, 0),
    ]


def test_corrected_actuals_supersede_earlier_reports(store, tmp_path):
    def collect_error_metrics():
        return collect_sorted_rows(actuals.current_errors(store))

    harness = FileStreamHarness(
        store, tmp_path, KEYED_ACTUALS.schema, actuals.stream_errors
    )
    initial_rows = [
        (1, 0, FEB, math.inf, PAST_TIMESTAMP),
        (2, 0, FEB, 4.0, NOON),
        (1, 0, JAN, 9.0, None),
    ]
    harness.deliver(*initial_rows).run()
    assert collect_error_metrics() == [
        (JAN, "Office", 1, 1.0, 1.0),
        (FEB, "Office", 2, math.inf, math.inf),
    ]

    harness.deliver((1, 0, FEB, 15.0, NOON)).run_until(actuals.REPORTED_ERRORS)
    harness.deliver(
        initial_rows[0], (2, 0, FEB, 50.0, PAST_TIMESTAMP), (4, 2, FEB, 7.0, None)
    ).run()
    assert collect_error_metrics() == [
        (JAN, "Office", 1, 1.0, 1.0),
        (FEB, "Office", 2, 3.5, math.sqrt(12.5)),
        (FEB, None, 1, 2.0, 2.0),
    ]


def test_recomputes_errors_only_for_reporting_shop_unless_aggregates_are_missing(
    store, chain
):
    def report_sales(item_id, shop_id, units):
        rows = [(item_id, shop_id, FEB, units, NOON)]
        actuals.update_errors(
            store, create_local_dataframe(store.spark, rows, KEYED_ACTUALS.schema)
        )
        return collect_sorted_rows(actuals.current_errors(store), "category", "mae")

    report_sales(1, 0, 15.0)
    store.replace_month(
        FEB, filter_by_months(chain.forecasts, [FEB]).withColumn("predicted", lit(0))
    )
    assert report_sales(3, 2, 1.0) == [("Food", 1.0), ("Office", 3.0)]

    empty_df = create_local_dataframe(store.spark, [], actuals.REPORTED_ERRORS.schema)
    store.replace_partitions(actuals.REPORTED_ERRORS, [FEB], empty_df)
    assert report_sales(3, 2, 1.0) == [("Food", 1.0), ("Office", 15.0)]


def test_writes_predictions_exactly_once_and_quarantines_invalid_rows(
    catalog_store, tmp_path
):
    schema = "row_pos bigint, forecast_month date, item_id bigint, shop_id bigint, signal double"
    job = partial(scoring.stream_predictions, model=SqlExpressionModel())
    harness = FileStreamHarness(catalog_store, tmp_path, schema, job)
    harness.deliver((1, FEB, 1, 0, -1.0)).run()
    harness.deliver((2, FEB, 1, 0, 2.0), (3, FEB, 9, 0, 3.0)).run_until(
        scoring.REJECTED_PREDICTIONS
    )
    harness.deliver((4, JAN, 1, None, 4.0), (5, JAN, 1, 0, None)).run()

    predictions_df = catalog_store.read(scoring.PREDICTIONS)
    assert collect_sorted_rows(predictions_df, "row_pos", "predicted") == [
        (1, 0.0),
        (2, 2.0),
    ]
    assert collect_sorted_rows(
        catalog_store.read(scoring.REJECTED_PREDICTIONS), "row_pos", "outcome"
    ) == [
        (3, "bad_item"),
        (4, "bad_shop"),
        (5, "no_prediction"),
    ]


def test_second_stream_preserves_existing_predictions(catalog_store, tmp_path):
    schema = "row_pos bigint, forecast_month date, item_id bigint, shop_id bigint, signal double"
    job = partial(scoring.stream_predictions, model=SqlExpressionModel())
    for row_pos, month in enumerate([JAN, FEB]):
        harness = FileStreamHarness(catalog_store, tmp_path / str(month), schema, job)
        harness.deliver((row_pos, month, 1, 0, 1.0)).run()
    predictions_df = catalog_store.read(scoring.PREDICTIONS)
    assert collect_sorted_rows(predictions_df, "forecast_month") == [(JAN,), (FEB,)]


def test_incremental_updates_push_down_date_and_shop_filters(spark, store, capsys):
    class ExplainOnWriteStore(Store):
        def write(self, table, df, overwrite):
            if overwrite:
                df.explain("formatted")
            super().write(table, df, overwrite)

    def extract_pushed_filters(table: str, plans: str) -> list[str]:
        return re.findall(rf"Location: .*/{table}/.*\n.*\nPushedFilters: (.*)", plans)

    explain_store = ExplainOnWriteStore(spark, store.location)
    actuals_df = create_local_dataframe(
        spark, [(3, 2, FEB, 1.0, NOON)], KEYED_ACTUALS.schema
    )
    actuals.update_errors(store, actuals_df)
    actuals.update_errors(explain_store, actuals_df)
    feedback.update_daily_counts(
        explain_store, create_local_dataframe(spark, [make_post(1)], SUBMISSIONS.schema)
    )
    plans = capsys.readouterr().out
    expected_filters = dict.fromkeys(
        ["forecasts", "sales_reports"], "EqualTo(shop_id,2)"
    )
    for table, predicate in (
        expected_filters | {"post_outcomes": "EqualTo(post_date,2024-02-10)"}
    ).items():
        scans = extract_pushed_filters(table, plans)
        assert scans and all(predicate in scan for scan in scans)
