"""UTC time arithmetic based on epoch time, so results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    rint,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from closequarters.functions.columns import ColumnOrName

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400


def time_bucket(ts: ColumnOrName, bucket_s: int) -> Column:
    """Return the index of the epoch-aligned bucket of ``bucket_s`` seconds containing ``ts``."""
    return floor(unix_seconds(ts) / bucket_s)


def time_buckets_in_window(
    ts: ColumnOrName, before_s: int, after_s: int, bucket_s: int
) -> Column:
    """Return an array of the time buckets that overlap the window around ``ts``."""
    epoch_s = unix_seconds(ts)
    return sequence(
        floor((epoch_s - before_s) / bucket_s), floor((epoch_s + after_s) / bucket_s)
    )


def truncate_to_minute(ts: ColumnOrName) -> Column:
    """Truncate ``ts`` to the start of its minute."""
    return timestamp_seconds(time_bucket(ts, MINUTE_S) * MINUTE_S)


def utc_date(ts: ColumnOrName) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(time_bucket(ts, DAY_S).cast("int"))


def format_utc_timestamp(ts: ColumnOrName) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return format_string(
        "%s %02d:%02d:%02d",
        utc_date(ts).cast("string"),
        pmod(time_bucket(ts, HOUR_S), 24),
        pmod(time_bucket(ts, MINUTE_S), 60),
        pmod(unix_seconds(ts), 60),
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_seconds(end) - unix_seconds(start)


def add_seconds(ts: ColumnOrName, seconds: Column | float) -> Column:
    """Add ``seconds``, which may be negative or fractional, to ``ts``."""
    micros = rint(lit(seconds) * 1e6).cast("long")
    return timestamp_micros(unix_micros(ts) + micros)


def time_grid(start_s: Column, end_s: Column, step_s: int) -> Column:
    """Return an array of the multiples of ``step_s`` in ``[start_s, end_s]``, or null if none."""
    first_tick = ceil(start_s / step_s) * step_s
    return when(first_tick <= end_s, sequence(first_tick, end_s, lit(step_s)))
