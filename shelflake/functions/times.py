"""UTC timestamp and date helpers, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    day,
    floor,
    format_string,
    lit,
    lpad,
    month,
    pmod,
    unix_micros,
    unix_seconds,
    when,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d{{6}})?Z\z"


def parse_instant(text: Column) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss[.ffffff]Z`` timestamp. Return null if malformed or invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_instant(instant: Column) -> Column:
    """Format a timestamp, omitting zero fractional seconds. Inverse of :func:`parse_instant`."""
    second_of_day = pmod(unix_seconds(instant), lit(DAY))
    micros = pmod(unix_micros(instant), lit(MICROS_PER_SECOND))
    time_parts = (
        floor(second_of_day / HOUR),
        floor(second_of_day % HOUR / MINUTE),
        second_of_day % MINUTE,
    )
    return concat(
        utc_date(instant).cast("string"),
        format_string("T%02d:%02d:%02d", *time_parts),
        when(micros > 0, format_string(".%06dZ", micros)).otherwise("Z"),
    )


def time_bucket(instant: Column, bucket_seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width bucket, counted from the Unix epoch."""
    return floor(unix_seconds(instant) / bucket_seconds)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def day_columns(instant: Column) -> list[Column]:
    """Build the raw zone's zero-padded ``year``, ``month`` and ``day`` partition columns."""
    date = utc_date(instant)
    return [
        lpad(year(date).cast("string"), 4, "0").alias("year"),
        lpad(month(date).cast("string"), 2, "0").alias("month"),
        lpad(day(date).cast("string"), 2, "0").alias("day"),
    ]


def upload_day() -> Column:
    """Concatenate the ``year``, ``month`` and ``day`` columns with hyphens, without validation."""
    return concat_ws("-", "year", "month", "day")


def upload_date() -> Column:
    """Parse the ``year``, ``month`` and ``day`` columns as a date. Return null if invalid."""
    return when(
        upload_day().rlike(rf"\A{_DATE_PATTERN}\z"), upload_day().try_cast("date")
    )
