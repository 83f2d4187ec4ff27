"""Spatiotemporal proximity joins, implemented as an equi-join on grid cells.

Target rows stay in their own cell. Probe rows are replicated to every cell within their search
radius, so each nearby pair is matched exactly once and distant pairs are never compared. Rows are
partitioned by blocks of many cells, so nearly all of the replication happens after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    floor,
    inline,
    lit,
    mode,
    pmod,
    sequence,
    struct,
    when,
)

from closequarters.functions.clock import (
    time_buckets_in_window,
    seconds_between,
    time_bucket,
)
from closequarters.functions.geo import haversine_m, metres_to_degrees
from closequarters.operators.skew import (
    find_skewed_keys,
    estimate_sort_partitions,
    tiled_join,
)
from closequarters.settings import DEFAULTS, Settings

TILE_ROWS = 2_000

# Cells three radii wide average under three copies per probe; cells of one radius would need nine.
_CELL_SIZE_IN_RADII = 3
_RADIUS_MARGIN_FACTOR = 1.000001

# Block size in search radii, in space and time. About one probe in twelve goes to a second block.
_BLOCK_REACHES, _BLOCK_TIME_REACHES = 48, 16
# Block duration in buckets when the time radius is zero; contiguous track segments compress well.
_BLOCK_BUCKETS = 10
# Approximate replication factor per fix, across both sides of the join.
_CELL_COPIES = 3


@dataclass(frozen=True)
class SearchRadius:
    """A probe's search distance on each axis. ``seconds=0`` limits it to its own time bucket.

    When every row is a probe, searching only ``northward`` is enough, as matches are symmetric.
    """

    lat: Column
    lon: Column
    seconds: int
    bucket_s: int
    northward: bool = False

    def own_cell(self) -> dict[str, Column]:
        """Return the coordinates of the grid cell containing a row."""
        cell = {"grid_t": time_bucket("ts", self.bucket_s)}
        for axis, degrees in (("lat", self.lat), ("lon", self.lon)):
            cell[f"grid_{axis}"] = floor(col(axis) / (degrees * _CELL_SIZE_IN_RADII))
        return cell

    def cells_touched(self) -> dict[str, Column]:
        """Return, for each ``own_cell`` coordinate, an array of its values within the radius."""
        cells = {
            "grid_t": time_buckets_in_window(
                "ts", self.seconds, self.seconds, self.bucket_s
            )
        }
        for axis, degrees in (("lat", self.lat), ("lon", self.lon)):
            signs = (0, 1) if self.northward and axis == "lat" else (-1, 1)
            bounds = (
                col(axis) + degrees * sign * _RADIUS_MARGIN_FACTOR for sign in signs
            )
            first, last = (
                floor(bound / (degrees * _CELL_SIZE_IN_RADII)) for bound in bounds
            )
            cells[f"grid_{axis}"] = sequence(first, last)
        return cells

    def own_task(self, tasks: int) -> Column:
        """Return the partition ID of the block containing a row, given ``tasks`` partitions."""
        return self._task(tasks, 0, 0, 0)

    def tasks_touched(self, tasks: int) -> Column:
        """Return an array of the distinct partition IDs of the blocks within a row's radius."""
        time_offsets = (-1, 1) if self.seconds else (0,)
        lat_offsets = (0, 1) if self.northward else (-1, 1)
        corners = product(time_offsets, lat_offsets, (-1, 1))
        return array_distinct(
            array(*[self._task(tasks, *corner) for corner in corners])
        )

    def _task(self, tasks: int, time_offset: int, north: int, east: int) -> Column:
        """Return the partition ID of the block at the given offsets from a row, in search radii."""
        block_s = self.seconds * _BLOCK_TIME_REACHES or self.bucket_s * _BLOCK_BUCKETS
        block = [
            expr(
                f"floor((unix_seconds(ts) + {time_offset * self.seconds}) / {block_s})"
            )
        ]
        for axis, degrees, sign in (("lat", self.lat, north), ("lon", self.lon, east)):
            block.append(
                floor(
                    (col(axis) / degrees + sign * _RADIUS_MARGIN_FACTOR)
                    / _BLOCK_REACHES
                )
            )
        return pmod(F.hash(*block), lit(tasks))


def grid_join(
    probes: DataFrame,
    targets: DataFrame,
    source_fixes: DataFrame,
    radius: SearchRadius,
    keys: Sequence[str] = (),
    either_side_filter: Column | None = None,
) -> DataFrame:
    """Join rows of different vessels that match on ``keys`` and are within ``radius``.

    Both sides need ``mmsi``, ``ts``, ``lat`` and ``lon``. Non-key columns are suffixed with ``_p``
    for ``probes`` and ``_h`` for ``targets``. ``source_fixes`` holds the fixes that both sides
    derive from; if any of its cells is skewed, a tiled join is used. Two rows that both fail
    ``either_side_filter`` are never compared.
    """
    cell_cols = radius.own_cell()
    dominant_mmsi = mode("mmsi").alias("leader")
    skewed_cells = find_skewed_keys(
        source_fixes.withColumns(cell_cols), list(cell_cols), TILE_ROWS, dominant_mmsi
    )
    # The time bucket comes first, because Spark sorts fastest when the first key is selective.
    grid_keys = list(cell_cols)
    target_cells = array(
        struct(*[value.alias(name) for name, value in cell_cols.items()])
    )
    if skewed_cells is None:
        num_partitions = estimate_sort_partitions(source_fixes, _CELL_COPIES)
        probes, targets = _copartition_by_block(probes, targets, radius, num_partitions)
        target_cells = when(
            col("task") == radius.own_task(num_partitions), target_cells
        )
        grid_keys.append("task")
    targets = targets.select("*", inline(target_cells))
    probes = probes.withColumns({"reach_lat": radius.lat, "reach_lon": radius.lon})
    for name, cells in radius.cells_touched().items():
        probes = probes.withColumn(name, explode(cells))
    if either_side_filter is not None:
        allowed_probe_flags = when(either_side_filter, lit([True, False])).otherwise(
            lit([True])
        )
        probes = probes.withColumn(
            "probe_passes", coalesce(either_side_filter, lit(False))
        )
        targets = targets.withColumn("probe_passes", explode(allowed_probe_flags))
        grid_keys.append("probe_passes")

    keys = [*grid_keys, *keys]
    probes = _suffix_columns(probes, "p", keys)
    targets = _suffix_columns(targets, "h", keys)
    if skewed_cells is None:
        # Force a sort-merge join: compressed fixes can look broadcastable before the explode.
        candidates = probes.join(targets.hint("merge"), keys)
    else:
        candidates = _join_skewed_cells(probes, targets, keys, skewed_cells)
    matches = candidates.filter(
        "abs(lat_p - lat_h) <= reach_lat_p AND abs(lon_p - lon_h) <= reach_lon_p"
        " AND mmsi_p != mmsi_h"
    )
    if radius.seconds:
        matches = matches.filter(
            F.abs(seconds_between("ts_p", "ts_h")) <= radius.seconds
        )
    return matches.drop(*grid_keys, "reach_lat_p", "reach_lon_p")


def _copartition_by_block(
    probes: DataFrame, targets: DataFrame, radius: SearchRadius, tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both sides by ``task``, so a join including that key needs no further shuffle.

    A self-join is shuffled only once, so its targets include copies outside their own partition.
    """
    keyed_probes = probes.withColumn("task", explode(radius.tasks_touched(tasks)))
    keyed_targets = (
        keyed_probes
        if targets is probes
        else targets.withColumn("task", radius.own_task(tasks))
    )
    return keyed_probes.repartitionById(tasks, "task"), keyed_targets.repartitionById(
        tasks, "task"
    )


def _suffix_columns(df: DataFrame, suffix: str, keys: Sequence[str]) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    return df.selectExpr(
        *keys, *[f"{name} AS {name}_{suffix}" for name in non_key_cols]
    )


def _join_skewed_cells(
    probes: DataFrame, targets: DataFrame, keys: Sequence[str], skewed_cells: DataFrame
) -> DataFrame:
    """Run a tiled join that skips self-pairs of the most frequent vessel in each skewed cell.

    Every other vessel has fewer self-pairs than pairs with the dominant one, so a single hot MMSI
    cannot make the join do much more work than its output requires.
    """
    cell_keys = [name for name in keys if name in skewed_cells.columns]
    dominant_vessels = skewed_cells.select(*cell_keys, "leader")
    # The dominant vessel's probes have ``leads`` set; only other vessels get a matching copy.
    target_flags = expr(
        "explode(if(mmsi_h != leader, array(true, false), array(false)))"
    )
    probes = probes.join(dominant_vessels, cell_keys, "left").withColumn(
        "leads", expr("mmsi_p <=> leader")
    )
    targets = targets.join(dominant_vessels, cell_keys, "left").withColumn(
        "leads", target_flags
    )
    salt_hashes = tuple(
        expr(f"xxhash64(mmsi_{s}, ts_{s}, lat_{s}, lon_{s})") for s in "ph"
    )
    sides = probes.drop("leader"), targets.drop("leader")
    return tiled_join(*sides, [*keys, "leads"], salt_hashes, TILE_ROWS).drop("leads")


def find_near_pairs(
    fixes: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    between: tuple[Column, Column] | None = None,
    at_speed: bool = False,
    by: Sequence[str] = (),
    band_lat: Column | None = None,
) -> DataFrame:
    """Return unique pairs of fixes from different vessels within a time bucket and proximity band.

    Side ``a`` has the lower MMSI. Columns are suffixed with ``_a`` and ``_b``. The result also has
    the distance ``sep_m`` and, for deduplicated fixes, the pair's ``copies`` count.

    Args:
        between: Two predicates on a single fix. One fix of a pair must satisfy the first and the
            other the second, so fixes of the same kind are never compared.
        at_speed: Keep only pairs that reach the minimum combined speed. At least one vessel must
            then reach half of it, so moored vessels are never compared with each other.
        by: Columns that divide the fixes into independent groups.
        band_lat: Reference latitude for the band's longitude width. Defaults to the region centre.
    """
    columns = [name for name in fixes.columns if name not in by]
    probe_filter, target_filter = between or (lit(True), lit(True))
    probes = fixes.filter(probe_filter).withColumn("both_kinds", target_filter)
    targets = (
        fixes.filter(target_filter).withColumn("both_kinds", probe_filter)
        if between
        else probes
    )
    speed_filter = col("sog") >= settings.min_combined_sog / 2 if at_speed else None

    reference_lat = settings.region.center_lat if band_lat is None else band_lat
    band = metres_to_degrees(settings.proximity_m, reference_lat)
    if settings.across_buckets and settings.bucket_s > 1:
        radius = SearchRadius(
            *band,
            settings.bucket_s - 1,
            settings.bucket_s * _CELL_SIZE_IN_RADII,
            not between,
        )
    else:
        radius = SearchRadius(*band, 0, settings.bucket_s, not between)

    # Deduplicate mirrored pairs: fixes that satisfy both predicates can match in both directions.
    probe_is_lower = "mmsi_p < mmsi_h"
    matches = grid_join(probes, targets, fixes, radius, by, speed_filter).filter(
        f"{probe_is_lower} OR NOT (both_kinds_p AND both_kinds_h)"
        if between
        else f"lat_p < lat_h OR lat_p = lat_h AND {probe_is_lower}"
    )
    pairs = matches.selectExpr(
        *by,
        *[f"if({probe_is_lower}, {name}_p, {name}_h) AS {name}_a" for name in columns],
        *[f"if({probe_is_lower}, {name}_h, {name}_p) AS {name}_b" for name in columns],
        *(["copies_p * copies_h AS copies"] if "copies" in columns else []),
    )
    if at_speed:
        pairs = pairs.filter(reaches_combined_speed(settings.min_combined_sog))
    return pairs.withColumn("sep_m", haversine_m("lat_a", "lon_a", "lat_b", "lon_b"))


def reaches_combined_speed(knots: Column | float) -> Column:
    """Return whether a pair's speeds sum to at least ``knots``, regardless of direction."""
    return col("sog_a") + col("sog_b") >= knots
