"""Skew-tolerant window functions over the preceding and following rows of each key.

A standard window sorts all rows of a key in one task. A segmented :class:`Ordering` splits each key
into segments, such as minutes, and runs the window within each segment. A boundary row at each end
of a segment summarizes the rows beyond it, so the result is identical to the standard window's.

For example, this adds each sighting's previous price and the number of sightings before it::

    timeline = Ordering(keys=("detail_url",), order=("seen_at",), stretch=minute_of_seen_at)
    timeline.annotate(rows, previous_price=lag_value(price), earlier=total_before(F.lit(1)))
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    reverse,
    sort_array,
    struct,
    zeroifnull,
)

from shelflake.operators.skew import spread, measure_key_skew
from shelflake.sources.scratch import materialize_in_small_tasks

_SEGMENT_COL = "_stretch"
_SIDE_COL = "_side"


@dataclass(frozen=True)
class WindowFeature:
    """A value computed from the rows strictly before, or strictly after, the current row.

    Attributes:
        value: The input expression, evaluated for each row.
        scan: Builds the window expression over the input values.
        summary: Builds an aggregate from the values and their sort keys. Its result can replace
            those values in the window.
    """

    value: Column
    scan: Callable[[Column, "Ordering"], Column]
    summary: Callable[[Column, Column], Column]


def lag_value(value: Column) -> WindowFeature:
    """Return a feature for the previous row's value."""
    return WindowFeature(value, lambda v, rows: lag(v).over(rows.window()), max_by)


def lead_value(value: Column) -> WindowFeature:
    """Return a feature for the next row's value."""
    return WindowFeature(value, lambda v, rows: lead(v).over(rows.window()), min_by)


def total_before(value: Column) -> WindowFeature:
    """Sum an integer column over all preceding rows, giving 0 if there are none."""

    def scan(values: Column, rows: Ordering) -> Column:
        return zeroifnull(F.sum(values).over(_cumulative_frame(rows.window(), -1)))

    return WindowFeature(value, scan, lambda values, _: F.sum(values))


def total_after(value: Column) -> WindowFeature:
    """Sum an integer column over all following rows, using subtraction to avoid a second sort."""

    def scan(values: Column, rows: Ordering) -> Column:
        full_frame, running_frame = (
            _cumulative_frame(rows.window(), end)
            for end in (Window.unboundedFollowing, 0)
        )
        return F.sum(values).over(full_frame) - F.sum(values).over(running_frame)

    return WindowFeature(value, scan, lambda values, _: F.sum(values))


def running_min(value: Column, ahead: bool = False) -> WindowFeature:
    """Compute the minimum non-null value of all preceding rows, or following rows if ``ahead``."""

    def scan(values: Column, rows: Ordering) -> Column:
        return F.min(values).over(_cumulative_frame(rows.window(backwards=ahead), -1))

    return WindowFeature(value, scan, lambda values, _: F.min(values))


def last_few(value: Column, n: int) -> WindowFeature:
    """Collect up to ``n`` preceding values into an array, most recent first."""

    def take_last_n(arrays: Column) -> Column:
        return F.slice(flatten(reverse(arrays)), 1, n)

    def scan(arrays: Column, rows: Ordering) -> Column:
        return take_last_n(collect_list(arrays).over(rows.window().rowsBetween(-n, -1)))

    def summarize(arrays: Column, sort_key: Column) -> Column:
        keyed_arrays = collect_list(struct(sort_key, arrays.alias("values")))
        return take_last_n(sort_array(keyed_arrays)["values"])

    return WindowFeature(array(value), scan, summarize)


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


@dataclass(frozen=True)
class Ordering:
    """A window partitioned by ``keys`` and sorted by ``order``, which together identify a row.

    ``stretch`` is an optional segment expression and must be non-decreasing in the sort order.
    ``size`` is the approximate row count, which determines the number of partitions.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    stretch: Column | None = None
    size: int = 0

    def apply(
        self,
        rows: DataFrame,
        transform: Callable[[DataFrame, "Ordering"], DataFrame],
        weigh: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``transform`` with this ordering, segmented for hot keys and unsegmented otherwise.

        Both paths give the same rows, but segmenting costs extra passes that only hot keys need.
        Skew is measured on ``weigh`` if given, a cheaper table with at least as many rows per key.
        """
        is_hot, cold_count, hot_count = measure_key_skew(
            rows if weigh is None else weigh, self.keys
        )
        unsegmented = replace(self, stretch=None, size=cold_count)
        if is_hot is None:
            return transform(rows, unsegmented)
        segmented = replace(self, size=hot_count)
        return transform(rows.filter(~is_hot), unsegmented).unionByName(
            transform(rows.filter(is_hot), segmented)
        )

    def places(self, rows: DataFrame) -> GroupedData:
        """Group rows by the partition and sort keys, so that ties can be aggregated into one row.

        Unsegmented keys are not skewed, so this and every later window share one shuffle by key.
        """
        if self.stretch is None:
            rows = spread(rows, self.keys, self.size)
        return rows.groupBy(*self.keys, *self.order)

    def annotate(self, rows: DataFrame, **features: WindowFeature) -> DataFrame:
        """Add one column per window feature."""
        values_df = rows.withColumns(
            {name: feature.value for name, feature in features.items()}
        )
        scan = self._scan if self.stretch is None else self._scan_by_stretch
        return scan(values_df, features)

    def window(self, backwards: bool = False) -> WindowSpec:
        """Return the unsegmented window spec over each key's rows."""
        direction = desc if backwards else asc
        return Window.partitionBy(*self.keys).orderBy(*map(direction, self.order))

    def _scan(
        self, values_df: DataFrame, features: Mapping[str, WindowFeature]
    ) -> DataFrame:
        window_exprs = {
            name: feature.scan(col(name), self) for name, feature in features.items()
        }
        return values_df.withColumns(window_exprs)

    def _scan_by_stretch(
        self, values_df: DataFrame, features: Mapping[str, WindowFeature]
    ) -> DataFrame:
        segment_keys = (*self.keys, _SEGMENT_COL)
        sort_key = struct(*self.order)
        values_df = materialize_in_small_tasks(
            values_df.withColumn(_SEGMENT_COL, self.stretch), "stretches"
        )

        # Window over one summary row per segment to get the values carried in from other segments.
        summaries = (
            spread(values_df, segment_keys, self.size)
            .groupBy(*segment_keys)
            .agg(
                *(
                    feature.summary(col(name), sort_key).alias(name)
                    for name, feature in features.items()
                )
            )
        )
        summaries = spread(summaries, self.keys, self.size)
        boundary_values = Ordering(self.keys, (_SEGMENT_COL,))._scan(
            summaries, features
        )

        # Pad both ends of each segment with those values so that its window frames include them.
        padding = boundary_values.withColumn(_SIDE_COL, explode(lit([-1, 1])))
        padded_df = values_df.withColumn(_SIDE_COL, lit(0)).unionByName(
            padding, allowMissingColumns=True
        )
        padded_df = spread(padded_df, segment_keys, self.size)
        windowed_df = Ordering(segment_keys, (_SIDE_COL, *self.order))._scan(
            padded_df, features
        )
        return windowed_df.filter(col(_SIDE_COL) == 0).drop(_SEGMENT_COL, _SIDE_COL)
