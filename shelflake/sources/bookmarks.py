"""Job bookmarks that track which inputs a batch job has loaded."""

from collections.abc import Callable
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit, xxhash64

from shelflake.sources.commits import Journal, append_once
from shelflake.sources.storage import Folder

LoadFunction = Callable[[DataFrame, str], None]


class Bookmark:
    """A table of inputs, identified by integer keys, and the load attempts that read them.

    Each attempt writes a manifest of its inputs, loads them, then commits. An interrupted attempt
    is retried with the same manifest and load ID, so the target can detect data that it has
    already written, even if new inputs have arrived since.
    """

    def __init__(self, spark: SparkSession, path: str, *keys: str):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._key_schema = ", ".join(f"{key} bigint" for key in keys)
        self._table = f"{path}/entries"
        self._journal = Journal(spark, f"{path}/_attempts")
        Folder(spark, self._table).create()

    def entries(self) -> DataFrame:
        """Return the keys, ``attempt_id``, ``read_at`` and ``committed_at`` of every entry."""
        schema = f"{self._key_schema}, attempt_id bigint, read_at timestamp, committed_at timestamp"
        return self._spark.read.schema(schema).parquet(self._table)

    def adopt(self, history_df: DataFrame) -> None:
        """Seed the bookmark with external entries. Only the first call has an effect."""
        self._record(history_df.select(*self.entries().columns), "adopted")

    def pending(self, inputs_df: DataFrame) -> DataFrame:
        """Return the distinct keys in ``inputs_df`` that no attempt has committed."""
        committed = self.entries().filter(col("committed_at").isNotNull())
        input_keys = inputs_df.select(
            *(col(key).cast("long") for key in self._keys)
        ).distinct()
        return input_keys.join(
            committed.select(self._keys).distinct(), self._keys, "left_anti"
        )

    def load_pending(self, inputs_df: DataFrame, load_fn: LoadFunction) -> DataFrame:
        """Call ``load_fn(keys, load_id)`` on pending inputs, commit, and return the loaded keys.

        ``load_fn`` must be idempotent: repeating a completed load ID must add nothing.
        """
        _, last_attempt = self._journal.latest()
        resumed_attempt = (
            last_attempt if last_attempt and not last_attempt["committed"] else None
        )
        if resumed_attempt:
            self._finish(resumed_attempt, load_fn)

        attempt = {"load_id": uuid4().hex, "read_at": datetime.now(UTC).isoformat()}
        self.pending(inputs_df).write.parquet(self._list_of(attempt))
        keys = self._keys_of(attempt)
        if not keys.isEmpty():
            self._note(attempt, committed=False)
            self._finish(attempt, load_fn)
        return keys.union(self._keys_of(resumed_attempt)) if resumed_attempt else keys

    def _finish(self, attempt: dict, load_fn: LoadFunction) -> None:
        keys = self._keys_of(attempt)
        load_fn(keys, attempt["load_id"])
        entries_df = keys.select(
            *self._keys,
            xxhash64(lit(attempt["load_id"])).alias("attempt_id"),
            lit(attempt["read_at"]).cast("timestamp").alias("read_at"),
            current_timestamp().alias("committed_at"),
        )
        self._record(entries_df, attempt["load_id"])
        self._note(attempt, committed=True)

    def _record(self, entries_df: DataFrame, load_id: str) -> None:
        append_once(entries_df, self._table, load_id)

    def _note(self, attempt: dict, committed: bool) -> None:
        self._journal.write(
            self._journal.latest()[0] + 1, {**attempt, "committed": committed}
        )

    def _list_of(self, attempt: dict) -> str:
        return f"{self._path}/planned/{attempt['load_id']}"

    def _keys_of(self, attempt: dict) -> DataFrame:
        return self._spark.read.schema(self._key_schema).parquet(self._list_of(attempt))
