"""Parquet tables with atomic commits, so that readers never see a partial update.

Each write goes to a new folder, then commits a journal entry listing the folders in the snapshot.
"""

import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import min_by, struct, substring_index
from pyspark.sql.types import StructType

from shelflake.sources.catalog import register_external_table, register_partitions
from shelflake.sources.commits import Journal
from shelflake.sources.layout import partitioned_writer
from shelflake.sources.storage import Folder

_VERSION_COLUMN = "snapshot_version"

# The folder name that Spark gives to a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_version() -> Column:
    """Return the 1-based version that wrote a row, for use in :class:`KeyedTable` precedence."""
    return substring_index(_VERSION_COLUMN, "_", 1).cast("long")


class SnapshotTable:
    """A table that supports full and partition-level overwrites."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._spark = spark
        self._home = Folder(spark, path)
        self._partition_by = partition_by
        self._journal = Journal(spark, f"{path}/_snapshots")

    def exists(self) -> bool:
        """Return whether the table has a committed snapshot."""
        return self._journal.latest().note is not None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._rows_of(self._current()).drop(_VERSION_COLUMN)

    def overwrite(self, df: DataFrame) -> None:
        """Replace the entire table with ``df``."""
        self._commit(df, keeps=lambda folder: False)

    def replace_partitions(
        self, df: DataFrame, should_replace: Callable[[list[str]], bool]
    ) -> None:
        """Add ``df`` and drop the existing partitions whose string values match ``should_replace``.

        The other partitions are neither read nor rewritten.
        """
        self._commit(
            df, keeps=lambda folder: not should_replace(_parse_partition_values(folder))
        )

    def register(self, database: str, table: str) -> None:
        """Register the current snapshot in the catalog."""
        snapshot = self._current()
        base_path = self._home.path
        schema = StructType.fromJson(snapshot["schema"])
        folders = snapshot["folders"]
        if not self._partition_by:
            folder = f"{base_path}/{folders[0]}"
            register_external_table(
                self._spark, database, table, folder, "parquet", schema, ()
            )
            return
        partition_columns = self._partition_by
        partitions = {
            folder: dict(
                zip(
                    partition_columns,
                    (
                        value or _HIVE_DEFAULT_PARTITION
                        for value in _parse_partition_values(folder)
                    ),
                )
            )
            for folder in folders
        }
        register_partitions(
            self._spark,
            database,
            table,
            schema,
            base_path,
            partitions,
            partition_columns,
        )

    def superseded_folders(self) -> list[str]:
        """Return version folders the current snapshot does not reference, for the owner to delete.

        Writes that may still be in progress are excluded.
        """
        latest_version, snapshot = self._journal.latest()
        referenced = (
            {folder.partition("/")[0] for folder in snapshot["folders"]}
            if snapshot
            else set()
        )
        matches = [
            re.fullmatch(rf"{_VERSION_COLUMN}=(\d+)_\w+", name)
            for name in self._home.subfolders()
        ]
        finished = {
            match[0] for match in matches if match and int(match[1]) <= latest_version
        }
        return [f"{self._home.path}/{name}" for name in sorted(finished - referenced)]

    def _folders(self) -> list[str]:
        snapshot = self._journal.latest().note
        return snapshot["folders"] if snapshot else []

    def _current(self) -> dict:
        snapshot = self._journal.latest().note
        if snapshot is None:
            raise FileNotFoundError(f"no table has been written to {self._home.path}")
        return snapshot

    def _rows_of(self, snapshot: dict) -> DataFrame:
        schema = StructType.fromJson(snapshot["schema"]).add(_VERSION_COLUMN, "string")
        paths = [f"{self._home.path}/{folder}" for folder in snapshot["folders"]]
        reader = self._spark.read.schema(schema).option("basePath", self._home.path)
        return reader.parquet(*paths).select(schema.names)

    def _commit(self, df: DataFrame, keeps: Callable[[str], bool]) -> None:
        version = self._journal.latest().number + 1
        version_folder = f"{_VERSION_COLUMN}={version}_{uuid4().hex}"
        writer = (
            partitioned_writer(df, self._partition_by)
            if self._partition_by
            else df.write
        )
        writer.parquet(f"{self._home.path}/{version_folder}", compression="snappy")

        retained = list(filter(keeps, self._folders()))
        added = self._home.subfolders(version_folder, depth=len(self._partition_by))
        self._journal.write(
            version, {"schema": df.schema.jsonValue(), "folders": retained + added}
        )


class KeyedTable(SnapshotTable):
    """A merge-on-read table with one row per key.

    An upsert writes only its own rows, so its cost scales with batch size, not table size. Reads
    return the row that sorts first by ``precedence`` for each key, by default the latest written.
    The table is compacted once it has more than ``max_parts`` writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        precedence: Sequence[Column] = (),
        max_parts: int = 16,
    ):
        super().__init__(spark, path)
        self._keys = keys
        self._precedence = precedence or [-write_version()]
        self._max_parts = max_parts

    def read(self) -> DataFrame:
        """Read the current snapshot, deduplicated by key according to ``precedence``."""
        snapshot = self._current()
        df = self._rows_of(snapshot)
        columns = [name for name in df.columns if name != _VERSION_COLUMN]
        if len(snapshot["folders"]) > 1:
            values = struct(*(name for name in columns if name not in self._keys))
            top_row = min_by(values, struct(*self._precedence)).alias("winner")
            df = df.groupBy(*self._keys).agg(top_row).select(*self._keys, "winner.*")
        return df.select(columns)

    def register(self, database: str, table: str) -> None:
        """Compact the table so that plain Parquet readers can use it, then register it."""
        self.overwrite(self.read())
        super().register(database, table)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have at most one row per key."""
        self._commit(df, keeps=lambda folder: True)
        if len(self._folders()) > self._max_parts:
            self.overwrite(self.read())


def _parse_partition_values(folder: str) -> list[str]:
    values = [unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:]]
    return ["" if value == _HIVE_DEFAULT_PARTITION else value for value in values]
