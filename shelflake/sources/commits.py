"""Two mechanisms for exactly-once writes, neither of which deletes data.

A journal commits a new table state by writing one small file. An idempotent append uses a load ID
to detect retries. Both assume a single writer per directory at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from secrets import randbelow
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from shelflake.sources.layout import partitioned_writer
from shelflake.sources.storage import Folder

_OPEN, _DONE = "_open_loads", "_loads"


class JournalEntry(NamedTuple):
    """A journal entry's 1-based sequence number and JSON payload."""

    number: int
    note: dict | None


class Journal:
    """An append-only log of numbered JSON files. The latest entry holds the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def latest(self) -> JournalEntry:
        """Return the latest entry, or ``JournalEntry(0, None)`` if the journal is empty.

        Sequence numbers are contiguous, so binary search finds it without listing the directory.
        """
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        last = bisect_left(
            range(1, upper_bound), True, key=lambda number: not self._has(number)
        )
        return JournalEntry(
            last, json.loads(self._folder.read_text(self._name(last))) if last else None
        )

    def write(self, number: int, payload: dict) -> None:
        """Write the entry after ``number - 1``. Fails if another writer has already created it."""
        self._folder.create_text(self._name(number), json.dumps(payload))

    def _has(self, number: int) -> bool:
        return self._folder.exists(self._name(number))

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"


@dataclass(frozen=True)
class FileLayout:
    """A table's storage layout. ``clocks`` lists the columns that hold the write timestamp.

    Rows are shuffled by output partition before writing, unless ``in_place`` is set.
    """

    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    clocks: Sequence[str] = ()
    in_place: bool = False


def append_once(
    df: DataFrame, path: str, load_id: str | None, layout: FileLayout = FileLayout()
) -> bool:
    """Append rows to ``path`` idempotently. Return False if the load was already committed.

    Spark writes files prefixed with the load ID directly to the target, and a marker file records
    the load as open, then committed. Retrying an open load reads its files and appends only the
    missing rows, so visible data is never rolled back and no per-file operations are needed.
    Without a ``load_id``, retries cannot be detected and the append is not idempotent.
    """
    folder = Folder(df.sparkSession, path)
    options = dict(layout.options)
    if load_id is not None:
        if folder.exists(f"{_DONE}/{load_id}"):
            return False
        if folder.exists(f"{_OPEN}/{load_id}"):
            df = _find_unwritten_rows(df, path, load_id, layout)
        else:
            folder.create_text(f"{_OPEN}/{load_id}", "")
        options["mapreduce.output.basename"] = _file_prefix(load_id)
        # Use a separate staging directory to avoid committing an interrupted job's leftover files.
        options["mapreduce.job.application.attempt.id"] = str(1 + randbelow(2**30))

    writer = partitioned_writer(df, layout.partition_by, layout.in_place)
    writer.format(layout.file_format).options(**options).save(path)
    if load_id is not None:
        folder.move(f"{_OPEN}/{load_id}", f"{folder.path}/{_DONE}/{load_id}")
    return True


def get_uncommitted_file_prefixes(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Return the file name prefixes of uncommitted loads. Retries depend on these files."""
    return tuple(map(_file_prefix, Folder(spark, f"{path}/{_OPEN}").data_files()))


def _file_prefix(load_id: str) -> str:
    return f"load-{load_id}.part"


def _find_unwritten_rows(
    df: DataFrame, path: str, load_id: str, layout: FileLayout
) -> DataFrame:
    reader = df.sparkSession.read.schema(df.schema).format(layout.file_format)
    written_df = reader.load(path, pathGlobFilter=f"{_file_prefix(load_id)}*")
    comparable_df = df.drop(*layout.clocks)
    missing_df = comparable_df.exceptAll(written_df.select(comparable_df.columns))
    write_timestamps = dict.fromkeys(layout.clocks, current_timestamp())
    return missing_df.select(
        *(write_timestamps.get(name, col(name)).alias(name) for name in df.columns)
    )
