"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelflake.session import SMALL_TASK_SETTINGS, is_local, temporary_settings
from shelflake.sources.storage import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files are never read again once a table is written, so they can be cleaned up.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelflake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder in shared storage that is deleted when its scope or the application exits."""
    return TemporaryFolder(spark, _scope.get() or get_shared_folder(spark), label).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Required for long-running jobs."""
    folder = TemporaryFolder(spark, get_shared_folder(spark), "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table, clean up its shuffle files, and read it back."""
    with temporary_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that they are computed only once.

    This truncates the lineage, survives executor loss, and gives the planner an accurate size.
    """
    return store(rows, f"{scratch_folder(rows.sparkSession, label)}/rows")


def materialize_in_small_tasks(rows: DataFrame, label: str) -> DataFrame:
    """Run :func:`materialize` with small tasks, for plans where each task sorts its whole input."""
    with temporary_settings(rows.sparkSession, SMALL_TASK_SETTINGS):
        return materialize(rows, label)


def materialize_result(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = f"{scratch_folder(spark, label)}/rows"
    with scratch_scope(spark):
        return store(compute(), path)
