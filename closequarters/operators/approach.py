"""Reconstruction analysis: continuous-time closest approach, hull gaps and safety limit breaches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    struct,
    try_divide,
    unix_seconds,
    when,
)

from closequarters.functions.clock import add_seconds
from closequarters.functions.columns import with_pushdown_barrier
from closequarters.functions.geo import haversine_m, segment_distance, project_segment
from closequarters.operators.detection import SIDES
from closequarters.operators.reconstruction import Reconstruction

# Over this latitude span, the length of a degree of longitude varies by under 0.03% below 60 degrees.
_FLAT_LAT_DEGREES = 0.01
_GAP_TIE_M = 0.001


def find_limit_breaches(reconstruction: Reconstruction) -> DataFrame:
    """Return one row per run of consecutive ticks in which a case was within the safety limit."""
    key = reconstruction.key
    step_s = reconstruction.settings.step_s
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy("ts"))
    breach_ticks = reconstruction.profiles().filter("within_limit")
    runs = breach_ticks.withColumn(
        "run", unix_seconds("ts") - row_number * step_s
    ).groupBy(*key, "run")
    return runs.agg(
        F.min("ts").alias("from_ts"),
        F.max("ts").alias("to_ts"),
        count("*").alias("ticks"),
        count_if("held").alias("held_ticks"),
        F.min("sep_m").alias("min_sep_m"),
    ).drop("run")


def compute_hull_gaps(reconstruction: Reconstruction) -> DataFrame:
    """Compute each refinable case's minimum hull gap, with hulls as segments along their headings."""
    key = reconstruction.key
    scales = reconstruction.settings.region.metres_per_degree
    offsets_m = [
        expr(f"{axis}_b - {axis}_a") * metres for axis, metres in scales.items()
    ]
    hull_a, hull_b = [
        (expr(f"greatest(from_{side}.length_m, 0) / 2"), col(f"from_{side}.heading"))
        for side in SIDES
    ]
    projections = with_pushdown_barrier(
        view_a=project_segment(*offsets_m, hull_a, hull_b),
        view_b=project_segment(*offsets_m, hull_b, hull_a),
    )
    return (
        reconstruction.ticks(latest=["length_m", "heading"])
        .filter("refinable AND sep_m IS NOT NULL")
        .select(*key, "ts", projections)
        .withColumn("gap_m", segment_distance(col("view_a"), col("view_b")))
        .withColumn("min_gap_m", F.min("gap_m").over(Window.partitionBy(*key)))
        .filter(col("gap_m") <= col("min_gap_m") + _GAP_TIE_M)
        .groupBy(*key)
        .agg(F.min("ts").alias("gap_ts"), F.min("min_gap_m").alias("min_gap_m"))
        .withColumn("contact", col("min_gap_m") == 0)
    )


def compute_continuous_approaches(reconstruction: Reconstruction) -> DataFrame:
    """Compute each refinable case's continuous-time closest approach while both tracks are observed.

    Both vessels move linearly within a leg, so the time of closest approach has a closed form in a
    planar projection. Legs in which both change latitude significantly are split into segments
    short enough for that approximation to hold.
    """
    key = reconstruction.key
    t = col("t")
    motion_columns = {}
    is_observed = lit(True)
    has_endpoints = lit(True)
    for side in SIDES:
        start = col(f"from_{side}")
        end = col(f"to_{side}")
        is_observed &= start.isNotNull() & (end.isNotNull() | (start["t"] == t))
        has_endpoints &= start.isNotNull() & end.isNotNull()
        for axis in ("lat", "lon"):
            rate = coalesce(
                (end[axis] - start[axis]) / (end["t"] - start["t"]), lit(0.0)
            )
            motion_columns[f"{axis}_rate_{side}"] = rate
            motion_columns[f"{axis}_{side}"] = start[axis] + rate * (t - start["t"])
    duration = when(has_endpoints, col("next_t") - t).otherwise(0)
    legs = reconstruction.legs().filter("refinable")
    legs = legs.withColumns(
        {**motion_columns, "observed": is_observed, "duration": duration}
    )

    min_lat_change = least(F.abs("lat_rate_a"), F.abs("lat_rate_b")) * col("duration")
    segment_count = floor(min_lat_change / _FLAT_LAT_DEGREES) + 1
    index = col("part")
    segment_s = col("duration") / segment_count
    segments = legs.withColumn(
        "part", explode(sequence(lit(0), segment_count - 1))
    ).withColumns(
        {
            "begin": index * segment_s,
            "end": (index + 1) * segment_s,
            "moment": (index + 0.5) * segment_s,
        }
    )
    # The second iteration uses the projection scale at the first solution instead of the midpoint.
    for _ in range(2):
        segments = segments.withColumn("moment", _closest_approach_time())

    distance = haversine_m(
        *[_position_at_moment(axis, side) for side in SIDES for axis in ("lat", "lon")]
    )
    closest_approach = struct(distance.alias("sep_m"), (t + col("moment")).alias("t"))
    cases = segments.groupBy(*key).agg(
        greatest(F.min("from_a.t"), F.min("from_b.t")).alias("first_t"),
        least(F.max("from_a.t"), F.max("from_b.t")).alias("last_t"),
        F.min(when(col("observed"), closest_approach)).alias("nearest"),
    )
    return cases.select(
        *key,
        add_seconds("ts_a", col("first_t")).alias("overlap_start"),
        add_seconds("ts_a", col("last_t")).alias("overlap_end"),
        add_seconds("ts_a", col("nearest.t")).alias("cpa_ts"),
        col("nearest.sep_m").alias("cpa_sep_m"),
    )


def _position_at_moment(axis: str, side: str) -> Column:
    return expr(f"{axis}_{side} + {axis}_rate_{side} * moment")


def _closest_approach_time() -> Column:
    """Return the closest approach time in [``begin``, ``end``], using the projection at ``moment``."""
    lon_scale_sq = cos(radians(_position_at_moment("lat", "a"))) * cos(
        radians(_position_at_moment("lat", "b"))
    )
    dlat = expr("lat_b - lat_a")
    dlon = expr("lon_b - lon_a")
    dlat_rate = expr("lat_rate_b - lat_rate_a")
    dlon_rate = expr("lon_rate_b - lon_rate_a")
    unclamped_time = try_divide(
        -(dlat * dlat_rate + lon_scale_sq * dlon * dlon_rate),
        dlat_rate**2 + lon_scale_sq * dlon_rate**2,
    )
    return least(greatest("begin", unclamped_time), "end")
