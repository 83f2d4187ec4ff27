"""Estimate ship domains: the clearance that moving vessels keep from others in each direction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    count,
    count_distinct,
    degrees,
    expr,
    floor,
    pmod,
    sqrt,
    when,
)

from closequarters.functions.clock import MINUTE_S, add_seconds
from closequarters.functions.geo import NAUTICAL_MILE_M, metres_to_degrees
from closequarters.operators.proximity import SearchRadius, grid_join
from closequarters.operators.ranking import compute_exact_percentiles
from closequarters.operators.skew import lookup_join
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.scratch import stage

# A one-minute distance outside this range indicates drift or a position jump, and gives no course.
RUN_RANGE_M = (150.0, 1_500.0)
SECTOR_DEG = 30
SMALL_BELOW_M, MEDIUM_BELOW_M = 50.0, 150.0


def ship_domains(
    positions: DataFrame, vessel_directory: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate clearances by length class and sector: count, vessels, 5th percentile, median."""
    length = col("length_m")
    length_class = (
        when(length.isNull(), "unknown")
        .when(length < SMALL_BELOW_M, "small")
        .when(length < MEDIUM_BELOW_M, "medium")
        .otherwise("large")
    )
    lengths = stage(vessel_directory.select("mmsi", "length_m"), "lengths")
    classified = lookup_join(clearances(positions, settings), lengths, ["mmsi"])
    classified = stage(
        classified.withColumn("length_class", length_class), "clearances"
    )
    key = ["length_class", "sector"]
    counts = classified.groupBy(*key).agg(
        count("*").alias("clearances"), count_distinct("mmsi").alias("vessels")
    )
    percentiles = compute_exact_percentiles(
        classified, key, "clearance_m", {"p05_m": 5, "median_m": 50}
    )
    return counts.join(percentiles, key)


def clearances(
    positions: DataFrame,
    settings: Settings = DEFAULTS,
    range_m: float = NAUTICAL_MILE_M,
) -> DataFrame:
    """Return the distance to the nearest vessel in range per moving vessel, minute and ``sector``.

    ``positions`` is the output of ``minute_positions``. Sector 0 is centred on the course to the
    next minute's position, and the others are numbered clockwise.
    """
    scales = settings.region.metres_per_degree

    def get_distance_and_bearing(start: str, end: str) -> tuple[Column, Column]:
        north, east = (
            expr(f"{axis}{end} - {axis}{start}") * scales[axis] for axis in scales
        )
        return sqrt(north * north + east * east), degrees(atan2(east, north))

    points = stage(positions.select("mmsi", "ts", "lat", "lon"), "minute-positions")
    next_points = points.withColumn("ts", add_seconds("ts", -MINUTE_S)).toDF(
        "mmsi", "ts", "lat_to", "lon_to"
    )
    travelled_m, course = get_distance_and_bearing("", "_to")
    moving = points.join(next_points, ["mmsi", "ts"]).filter(
        travelled_m.between(*RUN_RANGE_M)
    )
    radius = SearchRadius(
        *metres_to_degrees(range_m + 1, settings.region.center_lat), 0, MINUTE_S
    )
    pairs = grid_join(
        moving.select(*points.columns, course.alias("course")), points, points, radius
    )
    distance, bearing = get_distance_and_bearing("_p", "_h")
    sector = floor(pmod(bearing - col("course_p") + SECTOR_DEG / 2, 360) / SECTOR_DEG)
    return (
        pairs.filter((distance > 0) & (distance <= range_m))
        .groupBy(
            expr("mmsi_p AS mmsi"),
            expr("ts_p AS ts"),
            sector.cast("int").alias("sector"),
        )
        .agg(F.min(distance).alias("clearance_m"))
    )
