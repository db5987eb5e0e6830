"""Run the end-to-end monthly refresh for a store."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfcast.models.base import Model
from shelfcast.plans.catalog_load import CatalogFiles, FileLoadResult, load_catalog
from shelfcast.plans.feedback_intake import IntakeResult, submit_feedback
from shelfcast.plans.publishing import BatchFiles, BatchResult, publish_files
from shelfcast.sources.store import Store


class RefreshResult(NamedTuple):
    """Results of the catalog load, publishing and feedback ingestion jobs."""

    files: list[FileLoadResult]
    batches: list[BatchResult]
    feedback: IntakeResult


def refresh_store(
    store: Store,
    catalog_files: CatalogFiles,
    model: Model,
    batch_files: BatchFiles,
    posts: DataFrame,
) -> RefreshResult:
    """Load the catalogs, publish the batches, then ingest feedback.

    Downstream jobs validate ids against the updated catalogs. Each job is safe to rerun, so the
    refresh can be restarted after a failure.
    """
    load_results = load_catalog(store, catalog_files)
    batch_results = publish_files(store, model, batch_files)
    return RefreshResult(load_results, batch_results, submit_feedback(store, posts))
