"""Command-line interface with one subcommand per job, for use from a shell or scheduler."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql.functions import col

from shelfcast import filesystem
from shelfcast.errors import InputError, StoreError
from shelfcast.models.loading import load_model
from shelfcast.operators.scoring import PUBLISHED
from shelfcast.plans.audit import audit_store
from shelfcast.plans.catalog_load import CatalogFiles, load_catalog
from shelfcast.plans.exports import export_monthly_report
from shelfcast.plans.feedback_intake import submit_feedback, submit_form_posts
from shelfcast.plans.late_actuals import merge_late_actuals
from shelfcast.plans.month_end import close_month
from shelfcast.plans.publishing import publish_month, withdraw_month
from shelfcast.schemas import (
    DEFAULT_MODEL_VERSION,
    DEFAULT_MONTH,
    KEYED_ACTUALS,
    SHELF_PRICES,
    SUBMISSIONS,
)
from shelfcast.session import build_session
from shelfcast.sources.snapshot import Snapshot
from shelfcast.sources.store import Store
from shelfcast.streaming.arrivals import read_file_stream
from shelfcast.streaming.feedback import stream_feedback

log = logging.getLogger(__name__)

# Exit codes: the job succeeded, failed to run, or ran but rejected some of its data.
DONE, FAILED, REFUSED = 0, 1, 3


def main(argv: Sequence[str] | None = None) -> int:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    store = Store(build_session(), options.store, options.database)
    try:
        return options.run(store, options)
    except (InputError, StoreError, FileNotFoundError, FileExistsError) as error:
        log.error("%s: %s", type(error).__name__, error)
        return FAILED


def _import_snapshot(store: Store, options: argparse.Namespace) -> int:
    """Create the store and move existing Parquet tables into it."""
    store.create().copy_from(Snapshot(store.spark, options.folder))
    return DONE


def _load_catalog(store: Store, options: argparse.Namespace) -> int:
    """Create the store if needed and add new shops and items from CSV files."""
    results = load_catalog(store, CatalogFiles(options.shops, options.items))
    return REFUSED if any(result.rows_bad for result in results) else DONE


def _publish(store: Store, options: argparse.Namespace) -> int:
    """Score a feature file and replace one month's forecasts."""
    result = publish_month(
        store,
        load_model(store.spark, options.model, options.model_version),
        options.features,
        options.truth,
        options.month,
        feature_schema=options.feature_schema,
        truth_schema=options.truth_schema,
        target=options.target,
    )
    return DONE if result.status == PUBLISHED else REFUSED


def _withdraw(store: Store, options: argparse.Namespace) -> int:
    """Remove the forecasts of one date."""
    withdraw_month(store, options.month)
    return DONE


def _merge_actuals(store: Store, options: argparse.Namespace) -> int:
    """Merge keyed sales reports into the stored forecasts."""
    merge_late_actuals(
        store, store.spark.read.schema(KEYED_ACTUALS.schema).parquet(options.path)
    )
    return DONE


def _close_month(store: Store, options: argparse.Namespace) -> int:
    """Merge sales reports, then build, publish and report the coming month's forecasts."""
    reports = store.spark.read.schema(KEYED_ACTUALS.schema).parquet(options.reports)
    prices = store.spark.read.schema(SHELF_PRICES.schema).parquet(options.prices)
    model = load_model(store.spark, options.model, options.model_version)
    return (
        REFUSED
        if close_month(store, options.month, reports, prices, model).set_aside
        else DONE
    )


def _recover(store: Store, options: argparse.Namespace) -> int:
    """Complete a forecast commit that was interrupted by a crash."""
    store.recover()
    return DONE


def _submit_feedback(store: Store, options: argparse.Namespace) -> int:
    """Ingest feedback submissions and open issues."""
    submissions = store.spark.read.schema(SUBMISSIONS.schema).parquet(options.path)
    if options.without_ids:
        if filesystem.exists(store.spark, options.without_ids):
            raise FileExistsError(options.without_ids)
        form_result = submit_form_posts(store, submissions)
        form_result.outcomes.write.parquet(options.without_ids)
        return REFUSED if form_result.counts["rejected"] else DONE
    result = submit_feedback(store, submissions)
    return REFUSED if result.rejected or result.ids_taken else DONE


def _stream_feedback(store: Store, options: argparse.Namespace) -> int:
    """Ingest feedback submissions from a file stream."""
    submissions = read_file_stream(store.spark, options.folder, SUBMISSIONS.schema)
    stream_feedback(
        submissions, store, options.checkpoint, options.interval
    ).awaitTermination()
    return DONE


def _export(store: Store, options: argparse.Namespace) -> int:
    """Write one month's report as CSV."""
    export_monthly_report(
        store, options.month, options.folder, options.category, options.one_file
    )
    return DONE


def _query(store: Store, options: argparse.Namespace) -> int:
    """Show the result of a SELECT over the five tables."""
    store.query(options.text, dict(options.value)).show(options.rows, truncate=False)
    return DONE


def _audit(store: Store, options: argparse.Namespace) -> int:
    """Report data quality violations in the stored tables."""
    violations = audit_store(store).filter(col("n_rows") > 0).collect()
    for violation in violations:
        log.warning("%s: %s in %d rows", *violation)
    return REFUSED if violations else DONE


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Run a job on a forecast store."
    )
    parser.add_argument("--store", required=True, help="the store's folder")
    parser.add_argument(
        "--database", help="the catalog database to register its tables in"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add = add_command("import", _import_snapshot)
    add(
        "folder",
        help="holds shops.parquet, products.parquet and the other three tables",
    )

    add = add_command("load-catalog", _load_catalog)
    add(
        "--shops", nargs="*", default=[], help="CSV files or folders of parts, in order"
    )
    add(
        "--items", nargs="*", default=[], help="CSV files or folders of parts, in order"
    )

    add = add_command("publish", _publish)
    add(
        "--model",
        required=True,
        help="a table of tree leaves, a Spark ML pipeline or a pickle",
    )
    add("--model-version", default=DEFAULT_MODEL_VERSION)
    add("--features", required=True, help="a CSV file or a folder of parts")
    add(
        "--feature-schema",
        help="column types such as 'price double', to skip inferring them",
    )
    add("--truth", help="ground truth with one row per feature row, in the same order")
    add(
        "--truth-schema", help="the ground truth's column types, to skip inferring them"
    )
    add("--target", help="the ground truth's column, if not its first numeric one")
    add("--month", type=date.fromisoformat, default=DEFAULT_MONTH)

    add = add_command("withdraw", _withdraw)
    add("month", type=date.fromisoformat)

    add = add_command("merge-actuals", _merge_actuals)
    add("path", help=f"Parquet with {', '.join(KEYED_ACTUALS.columns)}")

    add = add_command("close-month", _close_month)
    add("month", type=date.fromisoformat, help="the date to forecast")
    add(
        "--reports",
        required=True,
        help=f"Parquet with {', '.join(KEYED_ACTUALS.columns)}",
    )
    add(
        "--prices",
        required=True,
        help=f"Parquet with {', '.join(SHELF_PRICES.columns)}",
    )
    add(
        "--model",
        required=True,
        help="a table of tree leaves, a Spark ML pipeline or a pickle",
    )
    add("--model-version", default=DEFAULT_MODEL_VERSION)

    add_command("recover", _recover)

    add = add_command("submit-feedback", _submit_feedback)
    add("path", help=f"Parquet with {', '.join(SUBMISSIONS.columns)}")
    add(
        "--without-ids",
        metavar="FOLDER",
        help="give out ids; write each post's outcome here",
    )

    add = add_command("stream-feedback", _stream_feedback)
    add("folder", help="where Parquet files of posts arrive")
    add("--checkpoint", required=True, help="a shared folder for the stream's progress")
    add(
        "--interval",
        help="such as '1 minute'; without it, stop when all files are taken in",
    )

    add = add_command("export", _export)
    add("month", type=date.fromisoformat)
    add("folder")
    add("--category")
    add(
        "--one-file",
        action="store_true",
        help="a single file instead of a folder of parts",
    )

    add = add_command("query", _query)
    add("text", help="may hold :name markers")
    add("--value", nargs=2, action="append", default=[], metavar=("NAME", "VALUE"))
    add("--rows", type=int, default=50, help="how many rows to show")

    add_command("audit", _audit)
    return parser
