"""Track points, one per vessel and second, and the steps between them.

An MMSI has at most 86,400 points per day, however many vessels share it. Windows are therefore
partitioned by vessel and day to bound partition size, and day boundaries are handled separately.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lag,
    lead,
    max_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from closequarters.functions.clock import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    time_buckets_in_window,
    truncate_to_minute,
    seconds_between,
    add_seconds,
    time_bucket,
    time_grid,
)
from closequarters.functions.columns import weighted_mean
from closequarters.functions.geo import haversine_m, interpolate
from closequarters.operators.copies import row_weight
from closequarters.operators.skew import find_skewed_keys, estimate_sort_partitions
from closequarters.operators.spans import Measures, chain

POINT_FIELDS = ("ts", "lat", "lon", "sog", "cog")

# A longer interval between consecutive points counts as a track gap rather than a step.
MAX_STEP_S = 600

# Skew threshold: an MMSI with more reports than this could overload a vessel-day partition.
FLOOD_REPORTS = 2_000_000

_HELD_REACH_S = HOUR_S


def mean_position(weight: Column) -> list[Column]:
    """Return aggregates for the weighted mean ``lat`` and ``lon`` and the ``fixes`` count."""
    means = [weighted_mean(name, weight).alias(name) for name in ("lat", "lon")]
    return [*means, F.sum(weight).alias("fixes")]


def track_points(fixes: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate fixes per vessel and second: mean position, and the first fix's SOG and COG."""
    return _aggregate_points(fixes, [*group_cols, "mmsi", "ts"])


def track_days(
    fixes: DataFrame, skewed_fixes: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """Build ``track_points`` pre-partitioned by vessel and day for ``assign_overlapping_days``.

    Downstream vessel-day windows need no further shuffle or sort. ``held_in`` is the partition
    day; points shortly before midnight are also replicated into the next day.
    ``skewed_fixes`` holds all fixes of MMSIs too large for one task; these are pre-aggregated.
    ``tasks`` is the partition count and defaults to the session's shuffle partitions.
    """
    point_cols = ["mmsi", *POINT_FIELDS]
    fixes = fixes.select(*point_cols, row_weight(fixes).alias("copies"))
    if skewed_fixes is not None:
        fixes = fixes.union(track_points(skewed_fixes).select(*point_cols, "fixes"))
    daily_fixes = assign_overlapping_days(fixes, _HELD_REACH_S).withColumnRenamed(
        "day", "held_in"
    )
    partition_cols = ["mmsi", "held_in"]
    partitioned = (
        daily_fixes.repartition(tasks, *partition_cols)
        if tasks
        else daily_fixes.repartition(*partition_cols)
    )
    return _aggregate_points(partitioned, [*partition_cols, "t", "ts"])


def build_staged_track_days(fixes: DataFrame) -> DataFrame:
    """Build ``track_days`` from staged fixes, which are cheap to count and check for skew."""
    skewed_keys = find_skewed_keys(fixes, ["mmsi"], FLOOD_REPORTS)
    num_partitions = estimate_sort_partitions(fixes)
    if skewed_keys is None:
        return track_days(fixes, tasks=num_partitions)
    return track_days(
        *[fixes.join(skewed_keys, "mmsi", how) for how in ("anti", "semi")],
        num_partitions,
    )


def assign_overlapping_days(points: DataFrame, lookback_s: int = 0) -> DataFrame:
    """Add ``day`` and epoch second ``t``, copying each day's last ``lookback_s`` into the next."""
    if "held_in" not in points.columns:
        days = explode(time_buckets_in_window("ts", 0, lookback_s, DAY_S))
        return points.select("*", days.alias("day"), unix_seconds("ts").alias("t"))
    if lookback_s > _HELD_REACH_S:
        return assign_overlapping_days(
            assign_overlapping_days(points).drop("day", "t"), lookback_s
        )
    # Spark pushes this filter below the shuffle, so unneeded copies are never shuffled.
    points_in_range = points.filter(col("t") + lookback_s >= col("held_in") * DAY_S)
    return points_in_range.withColumnRenamed("held_in", "day")


def _aggregate_points(fixes: DataFrame, keys: Sequence[str]) -> DataFrame:
    first_fix = F.min(struct("lat", "lon", "sog", "cog")).alias("first")
    points = fixes.groupBy(*keys).agg(*mean_position(row_weight(fixes)), first_fix)
    return points.select(*keys, "lat", "lon", "first.sog", "first.cog", "fixes")


def get_latest_per_minute(points: DataFrame) -> DataFrame:
    """Return the latest point per vessel and minute, with ``fixes`` summed over the minute."""
    latest_values = [max_by(name, "ts").alias(name) for name in POINT_FIELDS]
    by_minute = assign_overlapping_days(points).groupBy(
        "mmsi", "day", truncate_to_minute("ts").alias("minute_ts")
    )
    return by_minute.agg(*latest_values, F.sum("fixes").alias("fixes")).drop("day")


def vessel_day_window() -> WindowSpec:
    """Return a window partitioned by vessel and ``day``, ordered by the epoch second ``t``."""
    return Window.partitionBy("mmsi", "day").orderBy("t")


def with_lookback_columns(
    points: DataFrame, lookback_s: int, columns: dict[str, Column]
) -> DataFrame:
    """Add ``columns`` over ``vessel_day_window()``, including ``lookback_s`` of the prior day."""
    extended = assign_overlapping_days(points, lookback_s).withColumns(columns)
    return extended.filter(col("day") == time_bucket("ts", DAY_S))


def with_previous(points: DataFrame, max_gap_s: int = MAX_STEP_S) -> DataFrame:
    """Add the struct ``prev``: the vessel's previous point, if at most ``max_gap_s`` earlier."""
    prev_point = lag(struct(*POINT_FIELDS)).over(vessel_day_window())
    prev_within_gap = when(step_seconds() <= max_gap_s, col("prev"))
    return with_lookback_columns(points, max_gap_s, {"prev": prev_point}).withColumn(
        "prev", prev_within_gap
    )


def with_neighbours(points: DataFrame) -> DataFrame:
    """Add ``prev`` and ``next``: the time and position of the adjacent points, with no gap limit.

    Only the first and last point of each day need rows from other days, so only they are shuffled
    a second time.
    """
    position = struct("ts", "lat", "lon")
    within_day = assign_overlapping_days(points).withColumns(
        {
            "prev": lag(position).over(vessel_day_window()),
            "next": lead(position).over(vessel_day_window()),
        }
    )
    is_boundary = col("prev").isNull() | col("next").isNull()
    vessel_window = Window.partitionBy("mmsi").orderBy("t")
    boundary_points = within_day.filter(is_boundary).withColumns(
        {
            "prev": coalesce("prev", lag(position).over(vessel_window)),
            "next": coalesce("next", lead(position).over(vessel_window)),
        }
    )
    return within_day.filter(~is_boundary).unionByName(boundary_points).drop("day", "t")


def step_seconds() -> Column:
    """Return the seconds elapsed from ``prev`` to the current point."""
    return seconds_between("prev.ts", "ts")


def step_metres() -> Column:
    """Return the distance in metres from ``prev`` to the current point."""
    return haversine_m("prev.lat", "prev.lon", "lat", "lon")


def merge_consecutive_steps(steps: DataFrame, measures: Measures) -> DataFrame:
    """Merge filtered ``with_previous`` rows into runs of contiguous steps.

    Runs are built within each day without another shuffle. Those that could continue across
    midnight are then merged per vessel; every other run gets its own grouping key.
    """
    spans = steps.withColumns({"start_ts": col("prev.ts"), "end_ts": col("ts")})
    daily_runs = chain(spans, ["mmsi", "day"], 0, measures)
    padded_end_day = time_bucket(add_seconds("end_ts", MAX_STEP_S), DAY_S)
    intraday_key = when(
        time_bucket("start_ts", DAY_S) == padded_end_day, col("start_ts")
    )
    return chain(
        daily_runs.withColumn("apart", intraday_key), ["mmsi", "apart"], 0, measures
    ).drop("apart")


def resample_to_minutes(steps: DataFrame) -> DataFrame:
    """Explode each ``with_previous`` step into one row per minute boundary it crosses or ends on.

    Adds the struct ``tick`` with ``ts``, the interpolated ``lat`` and ``lon``, and ``observed``.
    """
    start_s = coalesce(unix_seconds("prev.ts") + 1, "t")
    ticks = steps.withColumn("tick_s", explode(time_grid(start_s, col("t"), MINUTE_S)))
    is_observed = col("tick_s") == col("t")
    elapsed_s = col("tick_s") - unix_seconds("prev.ts")
    position = [
        when(is_observed, col(name))
        .otherwise(interpolate(f"prev.{name}", name, elapsed_s, step_seconds()))
        .alias(name)
        for name in ("lat", "lon")
    ]
    tick = struct(
        timestamp_seconds("tick_s").alias("ts"),
        *position,
        is_observed.alias("observed"),
    )
    return ticks.withColumn("tick", tick).drop("tick_s")


def minute_positions(points: DataFrame) -> DataFrame:
    """Interpolate each vessel's position at every whole minute, leaving track gaps unfilled."""
    return resample_to_minutes(with_previous(points)).select("mmsi", "tick.*")
