"""Compute traffic density and episode rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from closequarters.functions.clock import MINUTE_S, time_bucket
from closequarters.functions.geo import grid_cell
from closequarters.functions.vessels import normalize_vessel_type
from closequarters.operators.components import with_grid_component
from closequarters.operators.detection import explode_vessel_pairs
from closequarters.operators.movements import STILL_SOG
from closequarters.operators.skew import lookup_join
from closequarters.sources.scratch import stage

# Grid cells per degree of latitude and of longitude.
HOTSPOT_GRID = (50, 25)
MOORING_GRID = (200, 100)

UNDER_WAY_SOG = 1.0
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

_CELL_KEY = ("cell_y", "cell_x")
_QUANTILE_ACCURACY = 5_000


def _per_100_hours(count_column: str, minutes_column: str) -> Column:
    return try_divide(col(count_column) * 100 * 60, minutes_column)


def compute_encounter_rates(fixes: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return each vessel's episode statistics and episode rate per 100 hours under way."""
    moving_minute = when(col("sog") >= UNDER_WAY_SOG, time_bucket("ts", MINUTE_S))
    exposure = fixes.groupBy("mmsi").agg(
        count_distinct(moving_minute).alias("moving_minutes")
    )
    episode_stats = (
        explode_vessel_pairs(episodes)
        .groupBy("mmsi")
        .agg(
            count("*").alias("episodes"),
            count_if("sharp_turn").alias("sharp_episodes"),
            count_distinct("mmsi_a", "mmsi_b").alias("partners"),
            F.min("sep_m").alias("min_sep_m"),
        )
    )
    return (
        exposure.join(episode_stats, "mmsi", "left")
        .fillna(0, ["episodes", "sharp_episodes", "partners"])
        .withColumn("episodes_per_100h", _per_100_hours("episodes", "moving_minutes"))
    )


def compute_hotspots(
    fixes: DataFrame, episodes: DataFrame, grid: tuple[int, int] = HOTSPOT_GRID
) -> DataFrame:
    """Return each grid cell's traffic, episode count and episode rate per 100 vessel-hours."""
    traffic = (
        _count_presence_minutes(fixes, grid)
        .groupBy(*_CELL_KEY)
        .agg(count("*").alias("vessels"), F.sum("minutes").alias("vessel_minutes"))
    )
    episode_counts = (
        episodes.withColumns(grid_cell(*grid))
        .groupBy(*_CELL_KEY)
        .agg(count("*").alias("episodes"))
    )
    return (
        traffic.join(episode_counts, list(_CELL_KEY), "left")
        .fillna(0, ["episodes"])
        .withColumn("episodes_per_100h", _per_100_hours("episodes", "vessel_minutes"))
    )


def _count_presence_minutes(
    fixes: DataFrame, grid: tuple[int, int], *extra_aggs: Column
) -> DataFrame:
    """Count the distinct clock ``minutes`` with a fix, per grid cell and vessel."""
    minutes = count_distinct(time_bucket("ts", MINUTE_S)).alias("minutes")
    return (
        fixes.withColumns(grid_cell(*grid))
        .groupBy(*_CELL_KEY, "mmsi")
        .agg(minutes, *extra_aggs)
    )


def find_mooring_areas(
    fixes: DataFrame, grid: tuple[int, int] = MOORING_GRID, min_minutes: int = 5
) -> DataFrame:
    """Cluster adjacent grid cells that each have at least ``min_minutes`` of stationary time."""
    bounds = {
        f"{axis}_{suffix}": (agg_fn, axis)
        for axis in ("lat", "lon")
        for suffix, agg_fn in (("min", F.min), ("max", F.max))
    }
    extents = [agg_fn(axis).alias(name) for name, (agg_fn, axis) in bounds.items()]
    berths = stage(
        _count_presence_minutes(fixes.filter(col("sog") < STILL_SOG), grid, *extents),
        "berths",
    )

    cell_minutes = berths.groupBy(*_CELL_KEY).agg(F.sum("minutes").alias("minutes"))
    dense_cells = stage(
        cell_minutes.filter(col("minutes") >= min_minutes).select(*_CELL_KEY),
        "dense-cells",
    )
    clustered = lookup_join(
        berths,
        with_grid_component(dense_cells, _CELL_KEY),
        _CELL_KEY,
        "inner",
        sized_like=dense_cells,
    )
    areas = clustered.groupBy("patch").agg(
        F.min(struct(*_CELL_KEY)).alias("first"),
        count_distinct(*_CELL_KEY).alias("cells"),
        count_distinct("mmsi").alias("vessels"),
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in bounds.items()],
    )
    return areas.select("first.*", "cells", "vessels", *bounds)


def compute_motion_quantiles(stepped_fixes: DataFrame) -> DataFrame:
    """Approximate ``sog`` and ``cog_delta`` quantiles per vessel type using mergeable sketches."""
    normalized = stepped_fixes.withColumn(
        "vessel_type", normalize_vessel_type("vessel_type")
    )
    values = normalized.unpivot(
        "vessel_type", ["sog", "cog_delta"], "metric", "value"
    ).dropna()
    percentiles = percentile_approx(
        "value", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = [
        percentiles[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return values.groupBy("vessel_type", "metric").agg(
        count("*").alias("n"), *quantile_columns
    )
