"""Bucketed range joins between rows and the time windows around events.

Joining on the vessel alone would compare its full history with each of its events in a single
task. Adding a time bucket to the join key keeps the work proportional to the windows and
distributes high-volume vessels across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, xxhash64

from closequarters.functions.clock import (
    MINUTE_S,
    time_buckets_in_window,
    add_seconds,
    time_bucket,
)
from closequarters.operators.skew import fits_broadcast, lookup_semi_join, tiled_join

TILE_ROWS = 20_000


@dataclass(frozen=True)
class TimeWindows:
    """One window per ``moments`` row, from ``before_s`` before ``anchor`` to ``after_s`` after.

    A row belongs to a window if it matches on ``keys`` and its ``ts`` is in range (inclusive).
    """

    moments: DataFrame
    anchor: str
    before_s: int
    after_s: int
    keys: Sequence[str] = ("mmsi",)

    def join(self, df: DataFrame, row_id: str | None = None) -> DataFrame:
        """Join each row to every window that contains it, keeping the columns of both.

        Inputs that can exceed a few rows per second need a ``row_id``, which is used to salt skewed
        windows across several tasks. Keys with very many windows are also split across tasks.
        """
        join_keys = [*self.keys, "window_bucket"]
        df = df.withColumn("window_bucket", time_bucket("ts", self._bucket_s))
        windows = self._in_buckets(self._bucket_s)
        if row_id or not fits_broadcast(self.moments):
            salt_hashes = xxhash64(row_id or "ts"), xxhash64(*self.moments.columns)
            joined = tiled_join(df, windows, join_keys, salt_hashes, TILE_ROWS)
        else:
            joined = df.join(broadcast(windows), join_keys)
        start = add_seconds(self.anchor, -self.before_s)
        end = add_seconds(self.anchor, self.after_s)
        return joined.filter(col("ts").between(start, end)).drop("window_bucket")

    def narrow(self, df: DataFrame, bucket_s: int | None = None) -> DataFrame:
        """Semi-join rows to the windows' time buckets for a cheap superset of the matching rows."""
        bucket_s = bucket_s or self._bucket_s
        join_keys = [*self.keys, "window_bucket"]
        window_keys = self._in_buckets(bucket_s).select(*join_keys)
        bucketed = df.withColumn("window_bucket", time_bucket("ts", bucket_s))
        anchors = self.moments.select(*self.keys, self.anchor)
        return lookup_semi_join(bucketed, window_keys, join_keys, anchors).drop(
            "window_bucket"
        )

    def histories(self, df: DataFrame) -> DataFrame:
        """Return all rows for the keys that have a window, regardless of timestamp."""
        return lookup_semi_join(df, self.moments.select(*self.keys), self.keys)

    @property
    def _bucket_s(self) -> int:
        """Bucket size of at least the window length, so a window overlaps at most two buckets."""
        return max(self.before_s + self.after_s, MINUTE_S)

    def _in_buckets(self, bucket_s: int) -> DataFrame:
        buckets = time_buckets_in_window(
            self.anchor, self.before_s, self.after_s, bucket_s
        )
        return self.moments.withColumn("window_bucket", explode(buckets))
