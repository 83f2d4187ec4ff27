"""Geofencing against many monitored areas at once.

Each area is indexed in the finest grid in which it covers only a few cells, so a position is tested
only against the areas that share one of its cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
)

from closequarters.functions.geo import haversine_m, metres_to_degrees
from closequarters.operators.skew import lookup_join
from closequarters.operators.spans import to_instant_spans, sessionise

VISIT_GAP_S = 1_800

_CELL_DEGREES = (1 / 64, 1 / 4, 4.0, 64.0)
_MAX_CELLS_ACROSS = 16
_BBOX_COLUMNS = ("south", "north", "west", "east")


def with_bounding_box(areas: DataFrame) -> DataFrame:
    """Add each area's bounding box and ``defect``: the rejection reason, or null if it is valid."""
    lat = col("center_lat")
    lon = col("center_lon")
    radius = col("radius_m")
    lat_radius, lon_radius = metres_to_degrees(radius, lat)
    bounds = (lat - lat_radius, lat + lat_radius, lon - lon_radius, lon + lon_radius)
    rejection_reason = F.expr("""CASE
          WHEN center_lat IS NULL OR center_lon IS NULL THEN 'no centre'
          WHEN radius_m IS NULL OR isnan(radius_m) OR radius_m <= 0 THEN 'no positive radius'
          WHEN NOT (south > -90 AND north < 90) THEN 'touches a pole'
          WHEN NOT (west > -180 AND east < 180) THEN 'touches the antimeridian'
        END""")
    return areas.withColumns(dict(zip(_BBOX_COLUMNS, bounds))).withColumn(
        "defect", rejection_reason
    )


def get_valid_areas(areas: DataFrame) -> DataFrame:
    """Return the valid areas with their bounding boxes."""
    return with_bounding_box(areas).filter(col("defect").isNull()).drop("defect")


def get_rejected_areas(areas: DataFrame) -> DataFrame:
    """Return the invalid areas with their rejection reasons."""
    return (
        with_bounding_box(areas)
        .filter("defect IS NOT NULL")
        .select("area_id", "area_name", "defect")
    )


def join_area_boxes(positions: DataFrame, areas: DataFrame) -> DataFrame:
    """Join positions to the id and geometry of each valid area whose bounding box contains them."""
    extent = greatest(col("north") - col("south"), col("east") - col("west"))
    candidate_sizes = [
        when(extent <= size * _MAX_CELLS_ACROSS, size) for size in _CELL_DEGREES
    ]
    geofences = get_valid_areas(areas).select(
        "area_id",
        "center_lat",
        "center_lon",
        "radius_m",
        *_BBOX_COLUMNS,
        coalesce(*candidate_sizes).alias("grid"),
    )
    cell_sizes = sorted(geofences.agg(collect_set("grid")).first()[0]) or [
        _CELL_DEGREES[-1]
    ]

    def cell_index(coord_col: str) -> Column:
        return floor(col(coord_col) / col("grid"))

    geofence_strips = geofences.withColumn(
        "fence_y", explode(sequence(cell_index("south"), cell_index("north")))
    )
    geofence_cells = geofence_strips.withColumn(
        "fence_x", explode(sequence(cell_index("west"), cell_index("east")))
    )
    position_cells = positions.withColumn("grid", explode(lit(cell_sizes))).withColumns(
        {"fence_y": cell_index("lat"), "fence_x": cell_index("lon")}
    )
    join_keys = ["grid", "fence_y", "fence_x"]
    return (
        lookup_join(position_cells, geofence_cells, join_keys, "inner")
        .filter("lat BETWEEN south AND north AND lon BETWEEN west AND east")
        .drop(*join_keys, *_BBOX_COLUMNS)
    )


def is_in_circle() -> Column:
    """Return whether a row from ``join_area_boxes`` also lies within the area's exact radius."""
    return haversine_m("center_lat", "center_lon", "lat", "lon") <= col("radius_m")


def join_area_circles(positions: DataFrame, areas: DataFrame) -> DataFrame:
    """Join positions to each valid area whose circle contains them."""
    return join_area_boxes(positions, areas).filter(is_in_circle())


def count_geofence_traffic(positions: DataFrame, areas: DataFrame) -> DataFrame:
    """Count reports and vessels in each area's box and circle: 0 if no traffic, null if invalid."""
    vessel_counts = (
        join_area_boxes(positions, areas)
        .groupBy("area_id", "mmsi")
        .agg(count("*").alias("in_box"), count_if(is_in_circle()).alias("in_circle"))
    )
    aggregations = {
        "box_reports": F.sum("in_box"),
        "box_vessels": count("*"),
        "circle_reports": F.sum("in_circle"),
        "circle_vessels": count_if(col("in_circle") > 0),
    }
    area_counts = vessel_counts.groupBy("area_id").agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    all_areas = with_bounding_box(areas).select(
        "area_id", col("defect").isNull().alias("usable")
    )
    return all_areas.join(area_counts, "area_id", "left").withColumns(
        {name: when(col("usable"), coalesce(name, lit(0))) for name in aggregations}
    )


def sessionise_visits(
    positions: DataFrame, areas: DataFrame, gap_s: int = VISIT_GAP_S
) -> DataFrame:
    """Group each vessel's reports in an area's circle into visits, split at gaps over ``gap_s``."""
    spans = to_instant_spans(join_area_circles(positions, areas)).withColumns(
        {"reports": lit(1), "min_sog": col("sog"), "max_sog": col("sog")}
    )
    aggregations = {"reports": F.sum, "min_sog": F.min, "max_sog": F.max}
    visits = sessionise(spans, ["area_id", "mmsi"], gap_s, aggregations)
    return visits.withColumnsRenamed({"start_ts": "entered_ts", "end_ts": "left_ts"})
