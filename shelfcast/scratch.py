"""Temporary directories on storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shelfcast.filesystem import TemporaryDirectory

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(
        TemporaryDirectory(spark, tempfile.gettempdir(), "shelfcast").path
    )
    return sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the checkpoint directory and return its path.

    It is deleted when the enclosing ``scope`` exits, or at application exit if there is no scope.
    """
    temp_dir = TemporaryDirectory(spark, get_checkpoint_dir(spark), prefix)
    if (cleanup := _active_scope.get()) is not None:
        cleanup.callback(temp_dir.close)
    return temp_dir.path


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write the result to a temporary directory and read it back.

    The result is unaffected by executor loss or by overwriting a source table.
    Unlike a checkpoint, Parquet also supports column pruning and gives accurate size statistics.
    """
    return _materialize_to_parquet(rows, create_temp_dir(rows.sparkSession, "rows"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the files on exit, so long-running jobs do not leak them."""
    spark = rows.sparkSession
    with closing(
        TemporaryDirectory(spark, get_checkpoint_dir(spark), "rows")
    ) as temp_dir:
        yield _materialize_to_parquet(rows, temp_dir.path)


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the temporary directories created in the block or decorated job."""
    with ExitStack() as cleanup, _activate_scope(cleanup):
        yield


def keeps_only_result[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a multi-step operator to materialize its result and delete intermediate files.

    Shuffle files are deleted after each step's write, and temporary directories after the last.
    """

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        df = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        conf = df.sparkSession.conf
        with ExitStack() as cleanup:
            cleanup.callback(conf.set, SHUFFLE_CLEANUP, conf.get(SHUFFLE_CLEANUP))
            conf.set(SHUFFLE_CLEANUP, "true")
            with _activate_scope(cleanup):
                result_df = operator(*args, **kwargs)
            return materialize(result_df)

    return wrapper


@contextmanager
def _activate_scope(cleanup: ExitStack) -> Iterator[None]:
    token = _active_scope.set(cleanup)
    try:
        yield
    finally:
        _active_scope.reset(token)


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
