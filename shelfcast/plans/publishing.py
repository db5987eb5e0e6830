"""Score feature batches and publish the forecasts for each batch's date.

Publishing overwrites the partition for that exact date, regardless of model version, so it is
safe to rerun. All batches are processed in a single pass over the data.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, map_from_arrays

from shelfcast.frames import create_local_dataframe, run_concurrently
from shelfcast.functions.cells import parse_month
from shelfcast.functions.derived import absolute_error
from shelfcast.functions.metrics import root_mean_square
from shelfcast.models.base import RAW_SCORE, Model
from shelfcast.models.loading import load_model
from shelfcast.operators.actuals import join_actuals_by_position
from shelfcast.operators.batches import (
    BatchSize,
    filter_by_months,
    count_batch_rows,
    collect_distinct_months,
)
from shelfcast.operators.keys import find_unknown_ids
from shelfcast.operators.scoring import PUBLISHED, score, with_outcome
from shelfcast.schemas import DEFAULT_MONTH, FORECASTS, MONTH, Table
from shelfcast.scratch import materialize, scope, staged
from shelfcast.sources.batch_files import read_feature_sets, read_ground_truth
from shelfcast.sources.store import Store

log = logging.getLogger(__name__)

PUBLISH_RUNS = Table(
    "publish_runs",
    {
        "forecast_month": "date",
        "status": "string",
        "rows_read": "bigint",
        "truth_rows": "bigint",
        "rows_replaced": "bigint",
        "rows_written": "bigint",
        "global_rmse": "double",
        "target_column": "string",
        "run_at": "timestamp_ntz",
    },
    time_column="run_at",
)

REJECTED_FORECASTS = Table(
    "rejected_forecasts",
    {
        "row_no": "bigint",
        "forecast_month": "date",
        "item_id": "bigint",
        "shop_id": "bigint",
        "predicted": "double",
        "actual": "double",
        "rmse": "double",
        "outcome": "string",
    },
    partition_by=MONTH,
)


class BatchResult(NamedTuple):
    """Result of publishing one batch.

    ``status`` is ``published`` or the reason the partition was left unchanged: ``length_mismatch``
    with the ground truth, ``bad_keys`` (null or unknown ids), or ``no_prediction`` for some row.
    ``target_column`` is the column of the ground-truth file used as the actual sales.
    """

    forecast_month: date
    status: str
    rows_read: int
    truth_rows: int
    rows_replaced: int = 0
    rows_written: int = 0
    global_rmse: float | None = None
    target_column: str | None = None


class BatchFiles(NamedTuple):
    """Input CSV files, keyed by date, and read options for one or more batches.

    The schemas specify types by column name and avoid a schema inference pass. ``target`` is
    the ground-truth column, which defaults to the first numeric one.
    """

    features: Mapping[date, str]
    truth: Mapping[date, str]
    feature_schema: str | None = None
    truth_schema: str | None = None
    target: str | None = None


def publish_month(
    store: Store,
    model: Model | str,
    feature_path: str,
    truth_path: str | None = None,
    month: date | str = DEFAULT_MONTH,
    run_time: datetime | None = None,
    **read_options: str | None,
) -> BatchResult:
    """Publish one month from its feature file and optional ground-truth file.

    Args:
        model: A loaded model, or the path of a saved model to load with the default version.
        read_options: The optional fields of ``BatchFiles``.
    """
    model = load_model(store.spark, model) if isinstance(model, str) else model
    month = parse_month(month)
    truth_paths = {month: truth_path} if truth_path else {}
    files = BatchFiles({month: feature_path}, truth_paths, **read_options)
    (result,) = publish_files(store, model, files, run_time)
    return result


@scope()
def publish_files(
    store: Store, model: Model, files: BatchFiles, run_time: datetime | None = None
) -> list[BatchResult]:
    """Read the batch files and publish them with ``publish_batches``."""
    spark = store.spark
    feature_sets, truth = run_concurrently(
        spark,
        [
            lambda: read_feature_sets(spark, files.features, files.feature_schema),
            lambda: read_ground_truth(
                spark, files.truth, files.truth_schema, files.target
            ),
        ],
    )
    results = []
    for months, features_df in feature_sets:
        results += publish_batches(
            store, model, features_df, truth.rows, months, run_time, truth.targets
        )
    return sorted(results)


def publish_batches(
    store: Store,
    model: Model,
    features_df: DataFrame,
    truth_df: DataFrame | None = None,
    expected: Sequence[date] = (),
    run_time: datetime | None = None,
    target_columns: Mapping[date, str | None] | None = None,
) -> list[BatchResult]:
    """Publish or reject each batch in full. A rejected batch does not block the others.

    Each batch's result is returned and appended to the ``publish_runs`` table.

    Args:
        features_df: ``forecast_month``, ``row_pos`` or ``row_no``, the ids and the model's inputs.
        truth_df: ``forecast_month``, ``row_pos`` or ``row_no``, and ``units``.
        expected: Dates treated as batches even without rows. An empty batch clears its partition.
        target_columns: The source column of each batch's ``units``, recorded in the run log.
    """
    store.recover()
    unknown_ids_df = find_unknown_ids(features_df, MONTH, store.products, store.shops)
    observed_sizes, invalid_key_months, (stored_counts, max_id) = run_concurrently(
        store.spark,
        [
            lambda: count_batch_rows(features_df, truth_df),
            lambda: collect_distinct_months(unknown_ids_df),
            lambda: _get_store_stats(store),
        ],
    )
    sizes = _index_sizes_by_month(observed_sizes, expected)
    rejections = dict.fromkeys(invalid_key_months, "bad_keys")
    rejections |= {
        month: "length_mismatch" for month, size in sizes.items() if size.is_mismatched
    }

    valid_batches = [size for month, size in sizes.items() if month not in rejections]
    agg_exprs = [count_if(col("predicted").isNull()), root_mean_square(col("rmse"))]
    with staged(
        _predict(model, features_df, truth_df, valid_batches)
    ) as predictions_df:
        metrics = predictions_df.groupBy(MONTH).agg(*agg_exprs).collect()
        rejections |= {
            month: "no_prediction" for month, n_unscored, _ in metrics if n_unscored
        }
        accepted_batches = [
            size for size in valid_batches if size.month not in rejections
        ]
        written_counts = _replace_forecasts(
            store, predictions_df, accepted_batches, max_id, model.version, run_time
        )

    rmse_by_month = {month: rmse for month, _, rmse in metrics}
    results = []
    for month, size in sizes.items():
        result = BatchResult(
            month, rejections.get(month, PUBLISHED), size.rows_read, size.truth_rows
        )
        if month in written_counts:
            result = BatchResult(
                *result[:4],
                stored_counts.get(month, 0),
                written_counts[month],
                rmse_by_month.get(month),
            )
        _log_run(result)
        results.append(result._replace(target_column=(target_columns or {}).get(month)))
    store.record(PUBLISH_RUNS, results, run_time)
    return results


def publish_by_row(
    store: Store,
    model: Model,
    features_df: DataFrame,
    truth_df: DataFrame | None = None,
    run_time: datetime | None = None,
    expected: Sequence[date] = (),
) -> DataFrame:
    """Publish every batch, quarantining only its invalid rows in ``rejected_forecasts``.

    Actuals are joined before any row is quarantined to keep positions aligned. Ground truth with a
    mismatched row count is ignored. An ``expected`` date without rows has its partition cleared.
    Returns every row with its ``outcome``.
    """
    store.recover()
    observed_sizes, (_, max_id) = run_concurrently(
        store.spark,
        [
            lambda: count_batch_rows(features_df, truth_df),
            lambda: _get_store_stats(store),
        ],
    )
    sizes = list(_index_sizes_by_month(observed_sizes, expected).values())
    predictions_df = _predict(model, features_df, truth_df, sizes)
    outcomes_df = materialize(with_outcome(predictions_df, store.products, store.shops))

    is_valid = col("outcome") == PUBLISHED
    valid_df = outcomes_df.filter(is_valid)
    rejected_df = outcomes_df.filter(~is_valid)
    months = [size.month for size in sizes]
    rejected_counts = store.replace_partitions(REJECTED_FORECASTS, months, rejected_df)
    written_counts = _replace_forecasts(
        store, valid_df, sizes, max_id, model.version, run_time
    )
    for month in months:
        log.info(
            "Published %s: %d rows, %d set aside",
            month,
            written_counts[month],
            rejected_counts[month],
        )
    return outcomes_df


def withdraw_month(store: Store, month: date | str) -> None:
    """Delete the forecasts for this exact date by overwriting its partition with an empty batch."""
    store.recover().replace_month(
        month, create_local_dataframe(store.spark, [], FORECASTS.schema)
    )


def _index_sizes_by_month(
    observed_sizes: list[BatchSize], expected: Sequence[date]
) -> dict[date, BatchSize]:
    empty_sizes = {month: BatchSize(month, 0, 0) for month in expected}
    return dict(
        sorted((empty_sizes | {size.month: size for size in observed_sizes}).items())
    )


def _predict(
    model: Model,
    features_df: DataFrame,
    truth_df: DataFrame | None,
    sizes: list[BatchSize],
) -> DataFrame:
    """Score the batches, then join actuals. Scoring first avoids shuffling the feature columns."""
    scored_df = score(
        filter_by_months(features_df, [size.month for size in sizes]), model
    ).drop(RAW_SCORE)
    return join_actuals_by_position(scored_df, truth_df, sizes).withColumn(
        "rmse", absolute_error()
    )


def _get_store_stats(store: Store) -> tuple[dict[date, int], int]:
    """Return the stored row count per date and the maximum forecast id."""
    totals = store.forecast_totals().collect()
    return {month: n for month, n, _ in totals}, max(
        (max_id for *_, max_id in totals), default=0
    )


def _replace_forecasts(
    store: Store,
    predictions_df: DataFrame,
    batches: list[BatchSize],
    max_id: int,
    model_version: str,
    run_time: datetime | None,
) -> dict[date, int]:
    """Overwrite each batch's forecast partition, assigning it its own id range above ``max_id``."""
    if not batches:
        return {}
    months = [batch.month for batch in batches]
    id_offsets = list(
        accumulate((batch.rows_read for batch in batches[:-1]), initial=max_id)
    )
    id_offset = map_from_arrays(lit(months), lit(id_offsets))[col(MONTH)]
    forecasts_df = filter_by_months(predictions_df, months).withColumns(
        {"forecast_id": id_offset + col("row_no"), "model_version": lit(model_version)}
    )
    return store.replace_partitions(FORECASTS, months, forecasts_df, run_time)


def _log_run(result: BatchResult) -> None:
    if result.status == PUBLISHED:
        message = "Published %s: %d rows replace %d; root mean squared error %s"
        log.info(
            message,
            result.forecast_month,
            result.rows_written,
            result.rows_replaced,
            result.global_rmse,
        )
    else:
        log.warning("Refused the batch of %s: %s", result.forecast_month, result.status)
