"""Streaming crawl monitoring that handles out-of-order and duplicate responses.

A run must be in ``runs`` by the time its pages are read; pages from unknown runs are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from shelflake.functions.times import MICROS_PER_SECOND, MINUTE, time_bucket, utc_date
from shelflake.operators.crawls import (
    REQUEST_KEYS,
    completed_runs,
    is_failure,
    requests_in_range,
)
from shelflake.sources.scratch import materialize, scratch_scope
from shelflake.sources.snapshots import KeyedTable
from shelflake.streaming.logs import DatePartitionedLog, collect_distinct_days
from shelflake.streaming.runner import (
    StreamConfig,
    StreamingJob,
    deduplicate_stream,
    get_large_state_settings,
)

_PAGE_ARRIVAL_SCHEMA = (
    "run_id bigint, page int, status int, fetched_at timestamp, max_pages int"
)
_RUN_COMPLETION_SCHEMA = (
    "run_id bigint, outcome string, last_page int, finished_at timestamp"
)


@dataclass
class RunCompletionEvents(StreamingJob):
    """Emits one completion event per run, in the micro-batch that completes its pages.

    Pages and events are logged by run start date. Each batch reads only the affected partitions,
    checks only its own runs, and rewrites nothing. Completion is determined by partial aggregation,
    so even a very large run is never sent to a single task, as it would be with per-run state.
    """

    runs: DataFrame

    def watch(self, stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        return config.each_batch(
            stream.select(*REQUEST_KEYS, "status", "fetched_at"), self._absorb
        )

    def read(self) -> DataFrame:
        return self._announced().read().drop("day")

    def _absorb(self, pages: DataFrame, load_id: str) -> None:
        arrival_log = DatePartitionedLog(
            self.spark, f"{self.path}/arrivals", _PAGE_ARRIVAL_SCHEMA
        )
        completion_log = self._announced()
        runs = self.runs.withColumn("day", utc_date(col("started_at")))
        with scratch_scope(self.spark):
            batch_requests = materialize(
                requests_in_range(pages, runs, "day"), "arrived"
            )
            arrival_log.append(batch_requests, load_id)
            days = collect_distinct_days(batch_requests)
            affected_runs = batch_requests.select("run_id", "day").distinct()
            pending_runs = affected_runs.join(
                completion_log.read(days), "run_id", "left_anti"
            )
            logged_requests = arrival_log.read(days).join(
                pending_runs, "run_id", "left_semi"
            )
            completed = completed_runs(logged_requests.dropDuplicates(REQUEST_KEYS))
            completion_log.append(completed.join(affected_runs, "run_id"), load_id)

    def _announced(self) -> DatePartitionedLog:
        return DatePartitionedLog(
            self.spark, f"{self.path}/announced", _RUN_COMPLETION_SCHEMA
        )


@dataclass
class CrawlSessions(StreamingJob):
    """Sessionizes each shop's requests, ending a session after ``gap_minutes`` of inactivity.

    Requests in the same gap-sized time bucket always share a session. Each batch therefore
    pre-aggregates by bucket, which spreads a skewed shop across all tasks, and then merges the
    buckets into the stored sessions of the affected shops only.
    """

    runs: DataFrame
    gap_minutes: int = 10

    def watch(self, stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        new_requests = deduplicate_stream(
            stream.select(*REQUEST_KEYS, "status", "fetched_at"), REQUEST_KEYS
        )
        return config.each_batch(
            new_requests, self._absorb, settings=get_large_state_settings(self.spark)
        )

    def read(self) -> DataFrame:
        return self._shops().read().select("shop_id", inline("sessions"))

    def _absorb(self, new_requests: DataFrame, load_id: str) -> None:
        sessions_table = self._shops()
        gap_seconds = self.gap_minutes * MINUTE
        with scratch_scope(self.spark):
            # Start from the runs to avoid the stream's SparkSession, which cannot split skewed joins.
            spans = (
                self.runs.select("run_id", "shop_id")
                .join(materialize(new_requests, "requests"), "run_id")
                .groupBy(
                    "shop_id", time_bucket(col("fetched_at"), gap_seconds).alias("slot")
                )
                .agg(
                    F.min("fetched_at").alias("first_at"),
                    F.max("fetched_at").alias("last_at"),
                    count("*").alias("requests"),
                    count_if(is_failure(col("status"))).alias("failures"),
                )
                .drop("slot")
            )
            if sessions_table.exists():
                stored_shops = sessions_table.read()
                if not stored_shops.filter(col("load_id") == load_id).isEmpty():
                    return
                affected_shops = stored_shops.join(spans, "shop_id", "left_semi")
                spans = spans.unionByName(
                    affected_shops.select("shop_id", inline("sessions"))
                )
            sessions_table.upsert(
                _merge_spans_into_sessions(spans, gap_seconds).withColumn(
                    "load_id", lit(load_id)
                )
            )

    def _shops(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path, ["shop_id"])


def _merge_spans_into_sessions(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge possibly overlapping time spans into a ``sessions`` array for each shop."""
    shop_window = Window.partitionBy("shop_id").orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        shop_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("first_at") - unix_micros(max_previous_end)
    session = struct(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("requests").alias("requests"),
        F.sum("failures").alias("failures"),
    )
    return (
        spans.withColumn("is_break", idle_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("number", count_if("is_break").over(shop_window))
        .groupBy("shop_id", "number")
        .agg(session.alias("session"))
        .groupBy("shop_id")
        .agg(collect_list("session").alias("sessions"))
    )
