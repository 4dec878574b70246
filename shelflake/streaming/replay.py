"""Replay stored tables through streaming jobs to backfill or rebuild a job's table.

The rows are delivered unchanged, in several loads. The job runs after each load and then stops, so
every load after the first is a restart from the job's checkpoint.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from shelflake.session import SMALL_TASK_SETTINGS, temporary_settings
from shelflake.sources.layout import OPEN_FILES_SETTING
from shelflake.sources.raw_zone import land_uploads
from shelflake.sources.scratch import scratch_folder
from shelflake.sources.storage import Folder
from shelflake.streaming.runner import (
    StreamConfig,
    StreamingJob,
    stream_lines,
    stream_parquet,
)

DEFAULT_NUM_LOADS = 3

_StreamFactory = Callable[[SparkSession, str], DataFrame]


def replay_table(
    df: DataFrame,
    group_keys: Sequence[str],
    job: StreamingJob,
    num_loads: int = DEFAULT_NUM_LOADS,
) -> DataFrame:
    """Stream ``df`` through ``job`` and return the job's output table.

    Rows with the same ``group_keys`` arrive in the same load. Loads are not in event-time order.
    """
    scratch_dir = scratch_folder(job.spark, "replay")
    staging = Folder(job.spark, f"{scratch_dir}/waiting")
    # Spark falls back to a sort-based write as soon as it reaches the open file limit.
    with temporary_settings(
        df.sparkSession, {**SMALL_TASK_SETTINGS, OPEN_FILES_SETTING: str(num_loads + 1)}
    ):
        writer = df.select("*", _assign_load(group_keys, num_loads)).write.partitionBy(
            "load"
        )
        writer.parquet(staging.path, compression="zstd")
    if not any(staging.data_files()):
        # Write an empty file: otherwise no batch would run and there would be no table to return.
        df.limit(0).write.parquet(f"{staging.path}/load=0")
    # A file source sizes its tasks at each batch, using the settings of the session that opened it.
    with temporary_settings(job.spark, SMALL_TASK_SETTINGS):
        return _replay_loads(
            scratch_dir, num_loads, partial(stream_parquet, schema=df.schema), job
        )


def replay_uploads(
    uploads_df: DataFrame, job: StreamingJob, num_loads: int = DEFAULT_NUM_LOADS
) -> DataFrame:
    """Land uploads in a raw zone in arbitrary date order, run ``job`` and return its table."""
    scratch_dir = scratch_folder(job.spark, "replay")
    land_uploads(
        uploads_df.select("*", _assign_load(["file_id"], num_loads)),
        f"{scratch_dir}/waiting",
        ["load"],
    )
    return _replay_loads(scratch_dir, num_loads, stream_lines, job)


def _assign_load(group_keys: Sequence[str], num_loads: int) -> Column:
    return pmod(xxhash64(*group_keys), lit(num_loads)).alias("load")


def _replay_loads(
    scratch_dir: str, num_loads: int, open_stream: _StreamFactory, job: StreamingJob
) -> DataFrame:
    """Deliver each load with a single folder move, run ``job`` after each, and return its table."""
    staging = Folder(job.spark, f"{scratch_dir}/waiting")
    config = StreamConfig(f"{scratch_dir}/checkpoint")
    for load in range(num_loads):
        Folder(job.spark, f"{staging.path}/load={load}").create()
        staging.move(f"load={load}", f"{scratch_dir}/inbox/load-{load}")
        job.watch(
            open_stream(job.spark, f"{scratch_dir}/inbox/*"), config
        ).awaitTermination()
    return job.read()
