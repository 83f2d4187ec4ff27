"""Close passes for all vessel types: proximity, overtaking, sessions and predicted breaches."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, hypot, least, lit, struct

from closequarters.functions.clock import MINUTE_S, truncate_to_minute, seconds_between
from closequarters.functions.columns import with_pushdown_barrier
from closequarters.functions.geo import (
    KNOT_M_PER_S,
    NAUTICAL_MILE_M,
    north_east_components,
    time_of_closest_approach,
)
from closequarters.functions.vessels import is_valid_course
from closequarters.operators.detection import (
    SIDES,
    VESSEL_PAIR,
    headings_cross,
    pair_fixes,
    within_hull_limit,
)
from closequarters.operators.proximity import find_near_pairs
from closequarters.operators.skew import lookup_join
from closequarters.operators.spans import to_instant_spans, sessionise
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.scratch import stage

PAIR_MINUTE_KEY = (*VESSEL_PAIR, "minute_ts")


def group_by_pair_and_minute(pairs: DataFrame) -> GroupedData:
    """Group fix pairs by vessel pair and ``minute_ts`` (``ts_a`` truncated to the minute)."""
    return pairs.groupBy(*VESSEL_PAIR, truncate_to_minute("ts_a").alias("minute_ts"))


def find_proximity_minutes(
    fixes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the minutes in which two vessels were within the proximity band, at any speed."""
    return group_by_pair_and_minute(find_near_pairs(fixes, settings)).agg(
        F.sum("copies").alias("fix_pairs"),
        F.min("sep_m").alias("min_sep_m"),
        F.min(least("sog_a", "sog_b")).alias("min_sog"),
    )


def find_parallel_passes(fixes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the minutes when two vessels passed at speed within hull distance without crossing."""
    pairs = pair_fixes(fixes, settings, at_speed=True).filter(
        ~headings_cross(settings.min_crossing_deg)
        & within_hull_limit(settings.hull_margin_m)
    )
    detail_cols = ["ts_a", "ts_b", "sog_a", "sog_b"]
    pair_minutes = group_by_pair_and_minute(pairs).agg(
        F.sum("copies").alias("fix_pairs"),
        F.min(struct("sep_m", *detail_cols)).alias("closest"),
    )
    faster_mmsi = expr(
        "CASE WHEN sog_a > sog_b THEN mmsi_a WHEN sog_b > sog_a THEN mmsi_b END"
    )
    closest_cols = [f"closest.{name}" for name in (*detail_cols, "sep_m")]
    return pair_minutes.select(*PAIR_MINUTE_KEY, "fix_pairs", *closest_cols).withColumn(
        "faster_mmsi", faster_mmsi
    )


def find_proximity_sessions(
    fixes: DataFrame,
    settings: Settings = DEFAULTS,
    min_sog: float = 2.0,
    gap_s: int = 180,
    min_duration_s: int = 600,
) -> DataFrame:
    """Return sessions in which two vessels stayed near each other while both were under way."""
    # A vessel that is stationary for a whole minute cannot qualify, so prune harbour traffic early.
    bucketed_fixes = fixes.withColumn("minute_ts", truncate_to_minute("ts"))
    moving_minutes = (
        bucketed_fixes.filter(col("sog") >= min_sog)
        .select("mmsi", "minute_ts")
        .distinct()
    )
    moving_fixes = lookup_join(
        bucketed_fixes,
        moving_minutes,
        moving_minutes.columns,
        "left_semi",
        sized_like=fixes,
    )
    staged_fixes = stage(
        moving_fixes.select("mmsi", "ts", "lat", "lon", "sog", "copies"), "under-way"
    )

    close_minutes = to_instant_spans(
        find_proximity_minutes(staged_fixes, settings).filter(
            col("min_sog") >= min_sog
        ),
        "minute_ts",
    )
    sessions = sessionise(
        close_minutes.withColumns(
            {"close_minutes": lit(1), "total_sep_m": col("min_sep_m")}
        ),
        VESSEL_PAIR,
        gap_s,
        {"close_minutes": F.sum, "min_sep_m": F.min, "total_sep_m": F.sum},
    )
    return (
        sessions.filter(seconds_between("start_ts", "end_ts") >= min_duration_s)
        .withColumn("mean_sep_m", col("total_sep_m") / col("close_minutes"))
        .drop("total_sep_m")
    )


def predict_breaches(
    latest_points: DataFrame,
    settings: Settings = DEFAULTS,
    max_range_m: float = NAUTICAL_MILE_M,
    horizon_s: float = 600.0,
) -> DataFrame:
    """Predict safety limit breaches from ``get_latest_per_minute``, assuming constant velocity."""
    v_north, v_east = north_east_components(col("sog") * KNOT_M_PER_S, "cog")
    velocities = latest_points.filter(is_valid_course("cog")).select(
        "mmsi", "ts", "lat", "lon", "sog", v_north.alias("v_lat"), v_east.alias("v_lon")
    )
    # The band only has to cover the ``max_range_m`` radius; the exact range filter is below.
    search_settings = replace(
        settings, proximity_m=max_range_m + 1, bucket_s=MINUTE_S, across_buckets=False
    )
    pairs = find_near_pairs(stage(velocities, "movers"), search_settings, at_speed=True)

    latest_ts = greatest("ts_a", "ts_b")
    reported_offset = []
    rel_position = []
    rel_velocity = []
    for axis, metres_per_degree in settings.region.metres_per_degree.items():
        displacement_a, displacement_b = (
            col(f"v_{axis}_{s}") * seconds_between(f"ts_{s}", latest_ts) for s in SIDES
        )
        reported_offset.append(expr(f"{axis}_b - {axis}_a") * metres_per_degree)
        rel_position.append(reported_offset[-1] + displacement_b - displacement_a)
        rel_velocity.append(expr(f"v_{axis}_b - v_{axis}_a"))

    seconds_ahead = col("seconds_ahead")
    predicted_sep = hypot(
        rel_position[0] + rel_velocity[0] * seconds_ahead,
        rel_position[1] + rel_velocity[1] * seconds_ahead,
    )
    return (
        pairs.withColumns(
            {
                "minute_ts": truncate_to_minute("ts_a"),
                "range_m": hypot(*reported_offset),
            }
        )
        .filter(col("range_m") <= max_range_m)
        .select(
            "*",
            with_pushdown_barrier(
                seconds_ahead=time_of_closest_approach(
                    rel_position, rel_velocity, horizon_s
                )
            ),
        )
        .select(
            *PAIR_MINUTE_KEY,
            "range_m",
            predicted_sep.alias("predicted_sep_m"),
            seconds_ahead,
        )
        .filter(col("predicted_sep_m") <= settings.safety_limit_m)
    )
