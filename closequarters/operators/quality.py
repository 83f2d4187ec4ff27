"""Data quality checks: malformed cells, high-volume and shared MMSIs, position jumps and gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    forall,
    grouping,
    inline,
    isnull,
    last,
    lit,
    struct,
    upper,
    when,
)

from closequarters.functions.cells import CELL_PARSERS, malformed_text, parse_mmsi
from closequarters.functions.clock import (
    MINUTE_S,
    seconds_between,
    time_bucket,
    utc_date,
)
from closequarters.functions.columns import sum_if, weighted_mean
from closequarters.functions.geo import KNOT_M_PER_S, NAUTICAL_MILE_M, haversine_m
from closequarters.functions.vessels import trim_to_null
from closequarters.operators.cleaning import has_plausible_speed, is_in_box
from closequarters.operators.points import (
    MAX_STEP_S,
    step_metres,
    step_seconds,
    with_neighbours,
)
from closequarters.operators.skew import lookup_join
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.scratch import stage

MAX_KNOTS = 50.0


def validate_cells(reports: DataFrame) -> DataFrame:
    """Count missing and malformed cells per file and column in one scan, with an example value."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("cells"),
            count_if(f"{name}_missing").alias("missing"),
            count(f"{name}_malformed").alias("malformed"),
            F.min(f"{name}_malformed").alias("example"),
        )
        for name in CELL_PARSERS
    ]
    cell_checks = reports.select(
        "source_file",
        *[isnull(name).alias(f"{name}_missing") for name in CELL_PARSERS],
        *[malformed_text(name).alias(f"{name}_malformed") for name in CELL_PARSERS],
    )
    file_stats = cell_checks.groupBy("source_file").agg(
        array(*column_stats).alias("tallies")
    )
    file_passes = forall("tallies", lambda stats: stats["malformed"] == 0)
    return file_stats.select(
        "source_file", inline("tallies"), file_passes.alias("file_passes")
    )


def find_heavy_reporters(reports: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the MMSIs that sent more than ``min_share`` of the reports for a ``file_date``.

    Counts are exact. Partial aggregation means a hot MMSI shuffles only one row per task.
    """
    grouped = reports.groupBy("file_date", parse_mmsi("mmsi").alias("mmsi"))
    mmsi_counts = stage(grouped.agg(count("*").alias("reports")), "reporters").dropna()
    daily_totals = mmsi_counts.groupBy("file_date").agg(
        F.sum("reports").alias("day_reports")
    )
    counts_with_totals = lookup_join(mmsi_counts, daily_totals, ["file_date"], "inner")
    return counts_with_totals.filter(col("reports") > col("day_reports") * min_share)


def shared_ids(
    fixes: DataFrame,
    max_spread_m: float = NAUTICAL_MILE_M,
    min_conflicts: int = 5,
    count_names: bool = True,
) -> DataFrame:
    """Return each MMSI and day with conflicting positions in at least ``min_conflicts`` minutes."""
    keyed_fixes = fixes.select(
        "mmsi",
        utc_date("ts").alias("report_date"),
        time_bucket("ts", MINUTE_S).alias("minute"),
        upper(trim_to_null("name")).alias("name"),
        "lat",
        "lon",
    )
    day_key = ["mmsi", "report_date"]
    spread_m = haversine_m(F.min("lat"), F.min("lon"), F.max("lat"), F.max("lon"))
    # Grouping sets produce the per-minute and per-name rows in a single scan.
    grouping_sets = (
        [[*day_key, "minute"], [*day_key, "name"]]
        if count_names
        else [[*day_key, "minute"]]
    )
    grouped = keyed_fixes.groupingSets(grouping_sets, *day_key, "minute", "name")
    group_stats = grouped.agg(when(grouping("minute") == 0, spread_m).alias("spread_m"))
    daily_stats = group_stats.groupBy(*day_key).agg(
        count("minute").alias("active_minutes"),
        count_if(col("spread_m") > max_spread_m).alias("conflict_minutes"),
        F.max("spread_m").alias("max_spread_m"),
        *([count("name").alias("distinct_names")] if count_names else []),
    )
    return daily_stats.filter(col("conflict_minutes") >= min_conflicts)


def detect_position_jumps(points: DataFrame, max_knots: float = MAX_KNOTS) -> DataFrame:
    """Return points implying a speed above ``max_knots``, flagging isolated outliers as spikes."""

    def implied_knots(start: Column, end: Column) -> Column:
        distance_m = haversine_m(start["lat"], start["lon"], end["lat"], end["lon"])
        return distance_m / seconds_between(start["ts"], end["ts"]) / KNOT_M_PER_S

    prev_point = col("prev")
    point = struct("ts", "lat", "lon")
    next_point = col("next")
    is_spike = (implied_knots(point, next_point) > max_knots) & (
        implied_knots(prev_point, next_point) <= max_knots
    )
    steps = with_neighbours(points).select(
        "mmsi",
        "ts",
        "lat",
        "lon",
        step_seconds().alias("elapsed_s"),
        step_metres().alias("distance_m"),
        implied_knots(prev_point, point).alias("implied_kn"),
        is_spike.eqNullSafe(True).alias("is_spike"),
    )
    return steps.filter(col("implied_kn") > max_knots)


def detect_track_gaps(
    reports: DataFrame, settings: Settings = DEFAULTS, min_gap_s: int = MAX_STEP_S
) -> DataFrame:
    """Find track gaps in ``get_ship_reports`` and count the reports cleaning dropped in each.

    A gap cannot fit inside one time bucket of ``min_gap_s``, so each bucket is reduced to its
    first and last point and its counts of dropped reports before a vessel's history is sorted.
    """
    intervals = _get_interval_endpoints(
        _aggregate_by_second(reports, settings), min_gap_s
    )
    vessel_window = Window.partitionBy("mmsi").orderBy("interval")
    preceding_window = vessel_window.rowsBetween(Window.unboundedPreceding, -1)
    last_point = col("last").withField("dropped", col("so_far") + col("before_last"))
    steps = (
        intervals.withColumn(
            "so_far", F.sum("dropped").over(vessel_window) - col("dropped")
        )
        .withColumn("prev", last(last_point, ignorenulls=True).over(preceding_window))
        .selectExpr(
            "mmsi", "prev", "first.*", "so_far + before_first - prev.dropped AS dropped"
        )
    )
    return steps.filter(step_seconds() > min_gap_s).select(
        "mmsi",
        col("prev.ts").alias("from_ts"),
        col("ts").alias("to_ts"),
        step_seconds().alias("gap_s"),
        step_metres().alias("distance_m"),
        col("prev.sog").alias("sog_before"),
        col("dropped").alias("dropped_reports"),
    )


def _aggregate_by_second(reports: DataFrame, settings: Settings) -> DataFrame:
    """Return a ``point`` per vessel and second, or the ``dropped`` count if no fix is valid."""
    is_fix = (has_plausible_speed(settings) & is_in_box(settings.region)).eqNullSafe(
        True
    )
    weight = when(is_fix, 1)
    position = [
        weighted_mean(when(is_fix, col(axis)), weight).alias(axis)
        for axis in ("lat", "lon")
    ]
    speed = F.min(when(is_fix, struct("lat", "lon", "sog")))["sog"].alias("sog")
    return reports.groupBy("mmsi", "ts").agg(
        when(F.max(is_fix), struct("ts", *position, speed)).alias("point"),
        when(F.max(is_fix), 0).otherwise(count("*")).alias("dropped"),
    )


def _get_interval_endpoints(per_second: DataFrame, interval_s: int) -> DataFrame:
    """Return the endpoints per vessel and interval, and the dropped report count before each."""
    interval_window = Window.partitionBy("mmsi", "interval")
    endpoints = {
        "first": F.min("point").over(interval_window),
        "last": F.max("point").over(interval_window),
    }
    return (
        per_second.withColumn("interval", time_bucket("ts", interval_s))
        .withColumns(endpoints)
        .groupBy("mmsi", "interval", *endpoints)
        .agg(
            F.sum("dropped").alias("dropped"),
            sum_if(col("ts") < col("first.ts"), "dropped").alias("before_first"),
            sum_if(col("ts") < col("last.ts"), "dropped").alias("before_last"),
        )
    )
