"""Sessionise rows that are close in time into spans with a ``start_ts`` and an ``end_ts``.

Rows are pre-aggregated into partial spans (``pieces``) that each belong to a single session, and
only those are sorted. Their number per key is bounded by the time range, not by the row count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from closequarters.functions.clock import seconds_between, add_seconds, time_bucket

# Maps a column name to its aggregate function. The function must be able to re-aggregate its own
# partial results, as ``sum``, ``min`` and ``max`` can.
Measures = Mapping[str, Callable[[str], Column]]


def to_instant_spans(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Convert rows to zero-length spans that start and end at ``ts_col``."""
    return df.withColumns({"start_ts": col(ts_col), "end_ts": col(ts_col)})


def to_centred_spans(df: DataFrame, ts_col: str, half_window_s: int) -> DataFrame:
    """Convert rows to spans extending ``half_window_s`` seconds either side of ``ts_col``."""
    return df.withColumns(
        {
            "start_ts": add_seconds(ts_col, -half_window_s),
            "end_ts": add_seconds(ts_col, half_window_s),
        }
    )


def merge_spans_by_key(
    spans: DataFrame, keys: Sequence[str], measures: Measures
) -> DataFrame:
    """Merge all spans with the same ``keys`` into a single span that covers them."""
    agg_funcs = {"start_ts": F.min, "end_ts": F.max, **measures}
    return spans.groupBy(*keys).agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )


def assign_session_numbers(
    pieces: DataFrame, keys: Sequence[str], gap_s: int
) -> DataFrame:
    """Add ``span_no``, a per-key session number that increments after gaps longer than ``gap_s``."""
    window = Window.partitionBy(*keys).orderBy("start_ts")
    prev_max_end = F.max("end_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        pieces.withColumn("opens", seconds_between(prev_max_end, "start_ts") > gap_s)
        .withColumn("span_no", count_if("opens").over(running_window))
        .drop("opens")
    )


def chain(
    pieces: DataFrame, keys: Sequence[str], gap_s: int, measures: Measures
) -> DataFrame:
    """Merge each key's partial spans that are at most ``gap_s`` apart. Sorts each key in one task."""
    return merge_spans_by_key(
        assign_session_numbers(pieces, keys, gap_s), [*keys, "span_no"], measures
    ).drop("span_no")


def with_session_bucket(spans: DataFrame, gap_s: int) -> DataFrame:
    """Add ``piece``, a ``gap_s``-wide time bucket. A key's spans that start in one share a session."""
    return spans.withColumn("piece", time_bucket("start_ts", gap_s))


def sessionise(
    spans: DataFrame, keys: Sequence[str], gap_s: int, measures: Measures
) -> DataFrame:
    """Merge each key's spans that are at most ``gap_s`` apart. Scales to any number of spans."""
    pieces = merge_spans_by_key(
        with_session_bucket(spans, gap_s), [*keys, "piece"], measures
    )
    return chain(pieces, keys, gap_s, measures)
