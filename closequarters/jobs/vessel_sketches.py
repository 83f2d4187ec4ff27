"""Approximate distinct vessel counts per grid cell, using mergeable daily HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from closequarters.functions.clock import utc_date
from closequarters.functions.geo import grid_cell
from closequarters.sources.store import Store

SKETCHES = "vessel_sketches"

# Grid cells per degree of latitude and longitude, respectively.
SKETCH_GRID = (10, 5)

# 2 ** 13 registers: at most 8 kB per sketch, with a standard error of about 1.2%.
_LOG_REGISTERS = 13


def store_sketches(
    store: Store, fixes: DataFrame, grid: tuple[int, int] = SKETCH_GRID
) -> None:
    """Merge ``fixes`` into the sketch for each cell and day. The operation is idempotent."""
    key_cols = ["cell_y", "cell_x", "report_date"]
    binned = fixes.withColumns({**grid_cell(*grid), "report_date": utc_date("ts")})
    sketches = binned.groupBy(*key_cols).agg(
        hll_sketch_agg("mmsi", _LOG_REGISTERS).alias("sketch")
    )
    with store.update() as txn:
        if txn.has(SKETCHES):
            combined = sketches.unionByName(txn.read(SKETCHES))
            sketches = combined.groupBy(*key_cols).agg(
                hll_union_agg("sketch").alias("sketch")
            )
        txn.replace(SKETCHES, sketches)


def estimate_distinct_vessels(store: Store) -> DataFrame:
    """Estimate distinct vessels per cell and day, plus cell totals with ``report_day`` 'ALL'."""
    cell_cols = ["cell_y", "cell_x"]
    daily = store.read(SKETCHES).withColumn(
        "report_day", col("report_date").cast("string")
    )
    grouped = daily.groupingSets(
        [[*cell_cols, "report_day"], cell_cols], *cell_cols, "report_day"
    )
    vessel_count = hll_sketch_estimate(hll_union_agg("sketch")).alias("vessels")
    return grouped.agg(vessel_count).fillna("ALL")
