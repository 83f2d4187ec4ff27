"""Distances, angles and spatial grid cells. Angles are in degrees clockwise from north."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    col,
    cos,
    floor,
    greatest,
    hypot,
    least,
    lit,
    nanvl,
    pmod,
    radians,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
)

from closequarters.functions.columns import ColumnOrName, column

# Spherical Earth model and nautical unit conversions used by all measurements.
EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 111_132.0
NAUTICAL_MILE_M = 1_852.0
KNOT_M_PER_S = NAUTICAL_MILE_M / 3_600

_FLOAT_TOLERANCE = 1e-9


def haversine_m(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance in metres, or null if any coordinate is null."""
    lat1, lon1, lat2, lon2 = map(column, (lat1, lon1, lat2, lon2))
    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    half_chord = sqrt(
        _haversine(lat2 - lat1) + cos_lat_product * _haversine(lon2 - lon1)
    )
    # For antipodal points, rounding can push the half chord above 1, where asin returns NaN.
    return nanvl(asin(half_chord), lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)


def initial_bearing(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the initial great-circle bearing from point 1 to point 2, in (-180, 180]."""
    lat1_rad = radians(lat1)
    lat2_rad = radians(lat2)
    delta_lon = radians(column(lon2) - column(lon1))
    east = sin(delta_lon) * cos(lat2_rad)
    north = cos(lat1_rad) * sin(lat2_rad) - sin(lat1_rad) * cos(lat2_rad) * cos(
        delta_lon
    )
    return F.degrees(atan2(east, north))


def metres_to_degrees(
    metres: Column | float, at_lat: Column | float
) -> tuple[Column, Column]:
    """Convert ``metres`` to degrees of latitude and degrees of longitude at ``at_lat``."""
    metres = lit(metres)
    lon_degree_m = cos(radians(lit(at_lat))) * METRES_PER_DEGREE
    return metres / METRES_PER_DEGREE, metres / lon_degree_m


def angular_difference(course1: ColumnOrName, course2: ColumnOrName) -> Column:
    """Return the smaller angle between two courses. Courses above 360 are not normalized."""
    abs_diff = F.abs(column(course1) - column(course2))
    return least(abs_diff, 360 - abs_diff)


def signed_turn(before: ColumnOrName, after: ColumnOrName) -> Column:
    """Return the shortest turn between any two directions, in [-180, 180).

    Positive values are turns to starboard.
    """
    return pmod(column(after) - column(before) + 180, 360) - 180


def north_east_components(
    magnitude: ColumnOrName, direction: ColumnOrName
) -> tuple[Column, Column]:
    """Decompose a vector into its north and east components."""
    magnitude = column(magnitude)
    angle = radians(direction)
    return magnitude * cos(angle), magnitude * sin(angle)


def interpolate(
    start: ColumnOrName, end: ColumnOrName, elapsed: Column, duration: Column
) -> Column:
    """Linearly interpolate from ``start`` to ``end`` at the fraction ``elapsed / duration``."""
    start = column(start)
    return start + (column(end) - start) * elapsed / duration


def time_of_closest_approach(
    rel_position: Sequence[Column],
    rel_velocity: Sequence[Column],
    max_time: Column | float,
) -> Column:
    """Return the earliest time of minimum separation in ``[0, max_time]`` at constant velocity."""
    neg_dot_product = -(
        rel_position[0] * rel_velocity[0] + rel_position[1] * rel_velocity[1]
    )
    unclamped_time = try_divide(
        neg_dot_product, rel_velocity[0] ** 2 + rel_velocity[1] ** 2
    )
    return least(greatest(lit(0.0), unclamped_time), lit(max_time))


def grid_cell(
    cells_per_lat_degree: int, cells_per_lon_degree: int
) -> dict[str, Column]:
    """Return the grid indices ``cell_y`` and ``cell_x`` for a row's ``lat`` and ``lon``."""
    return {
        "cell_y": floor(col("lat") * cells_per_lat_degree),
        "cell_x": floor(col("lon") * cells_per_lon_degree),
    }


def project_segment(
    north: Column,
    east: Column,
    reference: tuple[Column, Column],
    other: tuple[Column, Column],
) -> Column:
    """Project the line segment ``other`` onto the axes along and across ``reference``.

    Each segment is a (half length, direction) pair. ``north`` and ``east`` are the offset between
    their centres. Segments are symmetric about their centres, so the offset may point either way.
    """
    (half_length, direction), (other_half_length, other_direction) = reference, other
    unit_north, unit_east = north_east_components(lit(1.0), direction)
    extent_along, extent_across = north_east_components(
        other_half_length, other_direction - direction
    )
    return struct(
        half_length.alias("own_half"),
        (north * unit_north + east * unit_east).alias("along"),
        (east * unit_north - north * unit_east).alias("across"),
        extent_along.alias("reach_along"),
        extent_across.alias("reach_across"),
    )


def segment_distance(first: Column, second: Column) -> Column:
    """Return the minimum distance between two segments, or exactly 0 if they touch or cross.

    ``first`` and ``second`` are the ``project_segment`` results with each segment as the reference.
    """

    def crosses_axis(projection: Column) -> Column:
        return F.abs(projection["across"]) + _FLOAT_TOLERANCE < F.abs(
            projection["reach_across"]
        )

    def endpoint_distance(projection: Column, sign: int) -> Column:
        along_gap = (
            F.abs(projection["along"] + projection["reach_along"] * sign)
            - projection["own_half"]
        )
        return hypot(
            greatest(along_gap, lit(0.0)),
            projection["across"] + projection["reach_across"] * sign,
        )

    min_distance = least(
        *[
            endpoint_distance(projection, sign)
            for projection in (first, second)
            for sign in (-1, 1)
        ]
    )
    intersects = (min_distance <= _FLOAT_TOLERANCE) | (
        crosses_axis(first) & crosses_axis(second)
    )
    return when(intersects, 0.0).otherwise(min_distance)
