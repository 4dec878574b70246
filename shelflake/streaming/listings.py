"""Streaming jobs that track listings from raw records that may arrive out of order.

State is kept in the stored tables. Merges are order-independent and idempotent, so replaying a
batch has no effect.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    struct,
    trunc,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from shelflake.functions.times import utc_date
from shelflake.operators import history, listings
from shelflake.operators.skew import prefilter_by_keys
from shelflake.session import SMALL_TASK_SETTINGS
from shelflake.sources.layout import would_write_full_files
from shelflake.sources.scratch import materialize, scratch_scope
from shelflake.sources.snapshots import KeyedTable
from shelflake.streaming.logs import DatePartitionedLog, collect_distinct_days
from shelflake.streaming.runner import StreamConfig, StreamingJob

_PRICE_POINT_KEYS = ["detail_url", "seen_at"]
_PRICE_POINT_SCHEMA = "detail_url string, seen_at timestamp, price_gbp double"


class CurrentListings(StreamingJob):
    """Maintains each listing's latest title, price, rating and stock."""

    def watch(self, stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        return config.each_batch(stream, self._upsert, settings=SMALL_TASK_SETTINGS)

    def read(self) -> DataFrame:
        return self._table().read()

    def _upsert(self, raw_records: DataFrame, _: str) -> None:
        with scratch_scope(self.spark):
            latest = listings.current_listings(raw_records)
            self._table().upsert(
                latest.select("detail_url", *listings.STATE_COLUMNS, "last_seen")
            )

    def _table(self) -> KeyedTable:
        precedence = listings.state_sort_keys("last_seen")
        return KeyedTable(self.spark, self.path, ["detail_url"], precedence)


@dataclass
class PriceAlerts(StreamingJob):
    """Maintains alerts for price drops of at least ``min_percent``.

    Each listing's latest price is stored, so in-order observations need no history lookup. A late
    observation can create, update or retract an alert. To handle this, history is partitioned by
    week, and a batch reads the weeks of its late observations plus the nearest weeks in which those
    listings were seen. Only alerts in the affected time range are written.
    """

    min_percent: int = 20

    def watch(self, stream: DataFrame, config: StreamConfig) -> StreamingQuery:
        return config.each_batch(stream, self._absorb, settings=SMALL_TASK_SETTINGS)

    def read(self) -> DataFrame:
        return self._alerts().read().filter(col("price_gbp").isNotNull())

    def _absorb(self, raw_records: DataFrame, load_id: str) -> None:
        history_log = DatePartitionedLog(
            self.spark, f"{self.path}/history", _PRICE_POINT_SCHEMA
        )
        state_table = KeyedTable(self.spark, f"{self.path}/latest", ["detail_url"])
        with scratch_scope(self.spark):
            price_points = listings.sightings(raw_records).select(
                *_PRICE_POINT_KEYS, "price_gbp", _week_start().alias("day")
            )
            price_points = materialize(price_points, "points")
            affected_listings = materialize(
                _summarize_affected_listings(price_points, state_table), "listings"
            )
            self._judge(price_points, affected_listings, history_log)
            history_log.append(
                price_points, load_id, would_write_full_files(price_points, ["day"])
            )
            weeks = array_union("weeks", coalesce("known.weeks", "weeks")).alias(
                "weeks"
            )
            latest_point = least("last", "known.last").alias("last")
            state_table.upsert(
                affected_listings.select("detail_url", latest_point, weeks)
            )

    def _judge(
        self,
        price_points: DataFrame,
        affected_listings: DataFrame,
        history_log: DatePartitionedLog,
    ) -> None:
        """Idempotently upsert alerts, starting from each listing's earliest new observation.

        History is prefiltered at the scan and shuffled once. Observations outside a listing's
        affected range may remain: they change no alert inside it, and no alert outside is written.
        """
        is_late = col("since") <= col("known.last.seen_at")
        surrounding_week = explode(_surrounding_known_weeks()).alias("day")
        lookup_keys = affected_listings.filter(is_late).select(
            "detail_url", surrounding_week
        )
        weeks = collect_distinct_days(lookup_keys)

        history_points = history_log.read(weeks)
        if weeks:
            key = xxhash64("detail_url", "day").alias("key")
            history_points = prefilter_by_keys(
                history_points.select("*", key), lookup_keys.select(key), "key"
            )
        previous_points = affected_listings.filter(~is_late).select(
            "detail_url", "known.last.*"
        )
        point_dfs = [
            df.select(*_PRICE_POINT_KEYS, "price_gbp")
            for df in (price_points, history_points, previous_points)
        ]
        skew_estimate_keys = price_points.select("detail_url").union(
            history_log.read(weeks).select("detail_url")
        )
        drops = history.price_drops(
            reduce(DataFrame.union, point_dfs), self.min_percent, skew_estimate_keys
        )

        alerts_table = self._alerts()
        if weeks:
            # The full outer join leaves retracted alerts with a null price, as a tombstone.
            drops = drops.join(
                alerts_table.read().select(_PRICE_POINT_KEYS), _PRICE_POINT_KEYS, "full"
            )
        affected_ranges = affected_listings.select(
            "detail_url", "since", _next_known_week().alias("until")
        )
        is_affected = (col("seen_at") >= col("since")) & (_week_start() <= col("until"))
        alerts_table.upsert(
            drops.join(affected_ranges, "detail_url")
            .filter(is_affected)
            .select(drops.columns)
        )

    def _alerts(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/alerts", _PRICE_POINT_KEYS)


def _week_start() -> Column:
    return trunc(utc_date(col("seen_at")), "week")


def _surrounding_known_weeks() -> Column:
    """Return a listing's known weeks, from the last before its new points to the first after."""
    first_new_week = array_min("weeks")
    lower_bound = coalesce(
        array_max(F.filter("known.weeks", lambda week: week < first_new_week)),
        first_new_week,
    )
    return F.filter(
        "known.weeks", lambda week: week.between(lower_bound, _next_known_week())
    )


def _next_known_week() -> Column:
    """Return a listing's first known week after its new points, falling back to their last week."""
    last_new_week = array_max("weeks")
    return coalesce(
        array_min(F.filter("known.weeks", lambda week: week > last_new_week)),
        last_new_week,
    )


def _summarize_affected_listings(
    price_points: DataFrame, state_table: KeyedTable
) -> DataFrame:
    """Aggregate ``last``, ``weeks`` and ``since`` per listing and join stored state as ``known``."""
    batch_summary = price_points.groupBy("detail_url").agg(
        F.min(struct(listings.descending_time_key(), "price_gbp", "seen_at")).alias(
            "last"
        ),
        collect_set("day").alias("weeks"),
        F.min("seen_at").alias("since"),
    )
    stored_state = (
        state_table.read() if state_table.exists() else batch_summary.limit(0)
    )
    known_state = stored_state.select(
        "detail_url", struct("last", "weeks").alias("known")
    )
    return batch_summary.join(known_state, "detail_url", "left")
