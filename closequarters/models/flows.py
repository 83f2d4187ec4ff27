"""Cluster the main traffic flows and detect vessels with anomalous courses."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, count, expr, floor, lit, log

from closequarters.functions.clock import utc_date
from closequarters.functions.geo import grid_cell, north_east_components
from closequarters.functions.vessels import is_valid_course
from closequarters.operators.skew import lookup_join
from closequarters.operators.traffic import UNDER_WAY_SOG
from closequarters.settings import DEFAULTS, Region, Settings
from closequarters.sources.scratch import stage

CRUISING_SOG = 5.0

# Scales the direction features for clustering: opposite courses are twice this distance apart.
DIRECTION_WEIGHT_KM = 20.0

# Grid resolution for the baseline course distribution, in cells per degree (latitude, longitude).
COURSE_GRID = (10, 5)
COURSE_SECTORS = 12

_DIMENSIONS = ("north_km", "east_km", "dir_north", "dir_east")
_CONVERGENCE_TOLERANCE = 0.005


def project_to_km(region: Region) -> list[Column]:
    """Project positions to planar ``north_km`` and ``east_km`` offsets from the region's centre."""
    lat_km, lon_km = region.km_per_degree
    return [
        ((col("lat") - region.center_lat) * lat_km).alias("north_km"),
        ((col("lon") - region.center_lon) * lon_km).alias("east_km"),
    ]


def filter_cruising_minutes(minutes: DataFrame, region: Region) -> DataFrame:
    """Return vessel-minutes at cruising speed with a valid course, projected by ``project_to_km``."""
    cruising = minutes.filter((col("sog") >= CRUISING_SOG) & is_valid_course("cog"))
    return cruising.select("mmsi", "cog", *project_to_km(region))


def cluster_flows(minutes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Cluster traffic by position and direction with k-means, returning up to 24 centroids.

    Clusters are initialised from the region's four quadrants times six course sectors instead of
    random points, so the centroids do not depend on the input partitioning. Each iteration is one
    aggregation. Iteration stops once a centroid update would cut the squared error by at most 0.5%.
    """
    directions = dict(
        zip(_DIMENSIONS[2:], north_east_components(lit(DIRECTION_WEIGHT_KM), "cog"))
    )
    quadrant = expr("if(north_km < 0, 2, 0) + if(east_km < 0, 1, 0)")
    initial_cluster = (quadrant * 6 + floor(col("cog") / 60)).alias("flow_id")
    features = filter_cruising_minutes(minutes, settings.region).withColumns(directions)
    vectors = stage(features.select(*_DIMENSIONS, initial_cluster), "flow-vectors")

    clusters = _collect_cluster_stats(vectors.withColumn("squared", lit(0.0)))
    flows = []
    while clusters:
        centroids = [cluster.mean for cluster in clusters]
        clusters = _collect_cluster_stats(_assign_to_nearest(vectors, centroids))
        flows = [
            (c.flow_id, *centroids[c.flow_id], c.points, c.sum_sq) for c in clusters
        ]
        cost_reduction = sum(
            c.points * math.dist(c.mean, centroids[c.flow_id]) ** 2 for c in clusters
        )
        if cost_reduction <= _CONVERGENCE_TOLERANCE * sum(
            cluster.sum_sq for cluster in clusters
        ):
            break
    centroid_fields = ", ".join(f"{name} double" for name in _DIMENSIONS)
    schema = f"flow_id int, {centroid_fields}, points bigint, sum_sq double"
    return minutes.sparkSession.createDataFrame(flows, schema)


def _collect_cluster_stats(assignments: DataFrame) -> list[Row]:
    """Collect one row per cluster with the ``mean``, ``points`` and ``sum_sq`` of its vectors."""
    # Round to nine decimals to mask summation-order differences; constant values stay exact.
    means = [
        expr(f"if(min({d}) = max({d}), min({d}), round(avg({d}), 9))")
        for d in _DIMENSIONS
    ]
    stats = assignments.groupBy("flow_id").agg(
        array(*means).alias("mean"),
        count("*").alias("points"),
        F.sum("squared").alias("sum_sq"),
    )
    return sorted(stats.collect())


def _assign_to_nearest(
    vectors: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    """Add the index of each vector's nearest centroid and the ``squared`` distance to it."""
    centroid_matrix = np.array(centroids)

    @arrow_udf("flow_id int, squared double")
    def find_nearest(*features: pa.Array) -> pa.Array:
        squared_distances = (
            (np.column_stack(features)[:, None] - centroid_matrix) ** 2
        ).sum(axis=2)
        nearest = [
            squared_distances.argmin(axis=1).astype(np.int32),
            squared_distances.min(axis=1),
        ]
        return pa.StructArray.from_arrays(nearest, ["flow_id", "squared"])

    return vectors.withColumn("nearest", find_nearest(*_DIMENSIONS)).select(
        *_DIMENSIONS, "nearest.*"
    )


def score_course_anomalies(
    minutes: DataFrame, grid: tuple[int, int] = COURSE_GRID
) -> DataFrame:
    """Compute anomaly scores per vessel and day against each grid cell's course distribution.

    The baseline is leave-one-out: a vessel's own counts are subtracted from each total.
    """
    cell_keys = ["cell_y", "cell_x"]
    sector = floor(col("cog") / (360 / COURSE_SECTORS)).alias("sector")
    under_way = minutes.filter((col("sog") >= UNDER_WAY_SOG) & is_valid_course("cog"))
    grouped = under_way.withColumns(grid_cell(*grid)).groupBy(
        *cell_keys, sector, "mmsi", utc_date("ts").alias("report_date")
    )
    counts = stage(grouped.agg(count("*").alias("points")), "course-counts")

    def sum_cell_points(*extra_keys: str) -> Column:
        return F.sum("points").over(Window.partitionBy(*cell_keys, *extra_keys))

    sector_counts = counts.groupBy(*cell_keys, "sector").agg(
        F.sum("points").alias("points")
    )
    totals = sector_counts.select(
        *cell_keys,
        "sector",
        col("points").alias("in_sector"),
        sum_cell_points().alias("in_cell"),
    )
    baseline_sector_points = col("in_sector") - sum_cell_points("mmsi", "sector")
    baseline_cell_points = col("in_cell") - sum_cell_points("mmsi")
    scored = (
        lookup_join(counts, totals, [*cell_keys, "sector"])
        .withColumn("others", baseline_cell_points)
        .withColumn(
            "surprise",
            -log((baseline_sector_points + 1) / (col("others") + COURSE_SECTORS)),
        )
    )
    return scored.groupBy("mmsi", "report_date").agg(
        F.sum("points").alias("points"),
        expr("sum(surprise * points) / sum(points) AS mean_surprise"),
        F.max("surprise").alias("max_surprise"),
    )
