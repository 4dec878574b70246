"""Reports that are updated incrementally from a stream of raw records.

The state is one row per band, or per shop and hour, and does not grow with the number of records.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from shelflake.functions.times import HOUR, parse_instant, time_bucket
from shelflake.operators.curation import cleaning_audit, curate
from shelflake.operators.relational import with_columns_no_pushdown
from shelflake.operators.reports import sort_by_rating_band, stock_stats
from shelflake.sources.snapshots import KeyedTable, SnapshotTable
from shelflake.streaming.runner import (
    StreamConfig,
    StreamingJob,
    get_small_state_settings,
)


class BandSummary(StreamingJob):
    """Publishes the record count, mean price and stock of each rating band after every batch."""

    def watch(self, stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        summary = stock_stats(curate(stream), "rating_band")
        settings = get_small_state_settings(self.spark, max_partitions=1)
        return config.each_batch(summary, self._publish, "complete", settings)

    def read(self) -> DataFrame:
        return sort_by_rating_band(SnapshotTable(self.spark, self.path).read())

    def _publish(self, summary: DataFrame, _: str) -> None:
        SnapshotTable(self.spark, self.path).overwrite(summary)


class HourlyAudit(StreamingJob):
    """Counts read, kept and dropped records per shop and scrape hour.

    Each batch upserts the new totals for the affected hours only.
    """

    def watch(self, stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        hour_start = timestamp_seconds(
            time_bucket(parse_instant(col("scraped_at")), HOUR) * HOUR
        )
        windowed = with_columns_no_pushdown(stream, window_start=hour_start).filter(
            col("window_start").isNotNull()
        )
        hourly_counts = cleaning_audit(windowed, "shop_id", "window_start")
        settings = get_small_state_settings(self.spark, max_partitions=200)
        return config.each_batch(hourly_counts, self._upsert, "update", settings)

    def read(self) -> DataFrame:
        return self._table().read()

    def _upsert(self, hourly_counts: DataFrame, _: str) -> None:
        self._table().upsert(hourly_counts)

    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.path, ["shop_id", "window_start"])
