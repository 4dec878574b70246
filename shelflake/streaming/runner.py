"""Shared streaming components: the job interface, file sources, checkpoints and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shelflake.functions.quoting import quote_name
from shelflake.session import SHUFFLE_PARTITIONS, temporary_settings, get_unset_settings
from shelflake.sources import raw_zone
from shelflake.sources.catalog import describe_table
from shelflake.sources.storage import Folder

_SOURCE_OPTIONS = {
    # By default Spark silently skips a file that is a week older than the newest one it has seen.
    "maxFileAge": "36500d",
    # Commit a large backlog 4 TiB at a time, so that an interruption does not lose all progress.
    "maxBytesPerTrigger": str(4 * 2**40),
}

_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB settings that keep unbounded state on disk instead of on the heap."""
    return get_unset_settings(spark, _ROCKSDB_SETTINGS)


def get_small_state_settings(
    spark: SparkSession, max_partitions: int
) -> dict[str, str]:
    """Return settings that cap the number of shuffle partitions for bounded state.

    Each partition writes a checkpoint file in every micro-batch.
    """
    num_partitions = min(int(spark.conf.get(SHUFFLE_PARTITIONS)), max_partitions)
    return {SHUFFLE_PARTITIONS: str(num_partitions)}


def stream_lines(spark: SparkSession, zone: str) -> DataFrame:
    """Stream text lines from the raw zone, reading each file once regardless of age."""
    options = {**_SOURCE_OPTIONS, **raw_zone.LINE_OPTIONS}
    return (
        spark.readStream.options(**options)
        .text(zone, recursiveFileLookup=True)
        .toDF("line")
    )


def stream_parquet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream Parquet files from a folder, reading each file once regardless of age."""
    return spark.readStream.schema(schema).options(**_SOURCE_OPTIONS).parquet(folder)


def read_table_stream(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Stream a catalog table, reading each file once regardless of age."""
    table_name = quote_name(database, table)
    reader = spark.readStream.options(**_SOURCE_OPTIONS)
    metadata = describe_table(spark, table_name)
    if "Location" not in metadata or not Folder(spark, metadata["Location"]).is_file():
        return reader.table(table_name)
    # File sources only accept directories and globs, so use a glob for a single-file table.
    folder, _, file_name = metadata["Location"].rpartition("/")
    return reader.load(
        f"{folder}/{{{file_name}}}",
        metadata["Provider"],
        spark.table(table_name).schema,
    )


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming job.

    Without an ``interval``, such as ``"1 minute"``, the job processes available input and stops.
    """

    checkpoint: str
    interval: str | None = None

    def each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], object],
        output_mode: str = "append",
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``handler(batch_df, load_id)`` for each micro-batch.

        The batch is committed after the handler returns. A batch retried after a restart keeps its
        load id. Ids are otherwise unique, even if the checkpoint is recreated at the same path.
        """
        checkpoint_dir = Folder(stream.sparkSession, self.checkpoint)
        if not checkpoint_dir.exists("stream_id"):
            checkpoint_dir.create_text("stream_id", uuid4().hex)
        stream_id = checkpoint_dir.read_text("stream_id")

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df, f"{stream_id}-{batch_id}")

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
        return self._start(stream.sparkSession, writer, settings)

    def append_to(
        self, stream: DataFrame, folder: str, settings: Mapping[str, str] | None = None
    ) -> StreamingQuery:
        """Start a query that appends each row exactly once to a dedicated Parquet folder."""
        writer = stream.writeStream.format("parquet").option("path", folder)
        return self._start(stream.sparkSession, writer, settings)

    def _start(
        self,
        spark: SparkSession,
        writer: DataStreamWriter,
        settings: Mapping[str, str] | None,
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with temporary_settings(spark, settings or {}):
            return writer.trigger(**trigger).start(checkpointLocation=self.checkpoint)


@dataclass
class StreamingJob(ABC):
    """Base class for jobs that incrementally update the table at ``path`` from a stream."""

    spark: SparkSession
    path: str

    @abstractmethod
    def watch(self, stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start the streaming query, resuming from the checkpoint in ``config``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output table as of the latest micro-batch."""


def deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys`` within each Arrow batch, before any shuffle.

    Stateful operators have no map-side combine, so every duplicate of a hot key would otherwise
    be shuffled to a single task.
    """
    keys = list(keys)

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(keep_first_per_key, stream.schema)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row to arrive for each key.

    There is no watermark, so duplicates are detected no matter how late they arrive.
    """
    return deduplicate_within_batches(stream, keys).dropDuplicates(list(keys))
