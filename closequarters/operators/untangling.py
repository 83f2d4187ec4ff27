"""Separate the tracks of vessels that use the same MMSI at the same time.

Each fix is projected backwards by dead reckoning and linked to the best-matching earlier fix.
A fix has at most one predecessor, so vessels that meet or cross keep separate trails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    struct,
    unix_seconds,
    upper,
    when,
    xxhash64,
)

from closequarters.functions.geo import (
    KNOT_M_PER_S,
    NAUTICAL_MILE_M,
    north_east_components,
)
from closequarters.functions.vessels import is_valid_course
from closequarters.operators.components import with_component
from closequarters.operators.proximity import TILE_ROWS
from closequarters.operators.quality import shared_ids
from closequarters.operators.skew import (
    find_skewed_keys,
    lookup_join,
    estimate_sort_partitions,
    tiled_join,
)
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.scratch import stage

_STEP_S = 30
_CELL_M = 1_000.0

# Approximate number of grid cells probed per fix.
_CELLS_PER_FIX = 25
# Period length in multiples of link_s, and the most fixes per MMSI and period one task can handle.
_PERIOD_LINKS, _PERIOD_ROWS = 4, 100_000

# Additional link penalties, expressed in metres of dead-reckoning error.
_COST_PER_SECOND = 0.5
_COST_PER_M_PER_S = 30.0
_UNCERTAINTY_COST = 60.0
_COST_MARGIN = 100.0


def summarise_shared_id_trails(
    fixes: DataFrame,
    settings: Settings = DEFAULTS,
    link_s: int = 300,
    max_error_m: float = 200.0,
) -> DataFrame:
    """Return the endpoints, fix count and vessel name of each trail from ``assign_trails``."""
    point = struct("ts", "lat", "lon")
    trails = assign_trails(fixes, settings, link_s, max_error_m).groupBy(
        "mmsi", "trail", "name"
    )
    endpoints = F.min(point).alias("first"), F.max(point).alias("last")
    return trails.agg(*endpoints, F.sum("copies").alias("fixes")).selectExpr(
        "mmsi",
        *[f"first.{field} AS start_{field}" for field in ("ts", "lat", "lon")],
        *[f"last.{field} AS end_{field}" for field in ("ts", "lat", "lon")],
        "fixes",
        "name",
    )


def assign_trails(
    fixes: DataFrame,
    settings: Settings = DEFAULTS,
    link_s: int = 300,
    max_error_m: float = 200.0,
) -> DataFrame:
    """Return the staged fixes of shared MMSIs, labelled with a per-vessel ``trail`` and ``name``.

    A link spans at most ``link_s``, has a dead-reckoning error of at most ``max_error_m``, and
    never joins different names. Missing names are filled with the trail's most frequent name.
    """
    shared_mmsis = stage(
        shared_ids(fixes, count_names=False).select("mmsi").distinct(), "shared-ids"
    )
    speed = col("sog") * KNOT_M_PER_S
    metres_per_degree = settings.region.metres_per_degree
    v_north, v_east = north_east_components(when(is_valid_course("cog"), speed), "cog")
    projected_fixes = lookup_join(
        fixes, shared_mmsis, ["mmsi"], "left_semi"
    ).withColumns(
        {
            "name": upper(nullif(btrim("name", lit(" @")), lit(""))),
            "t": unix_seconds("ts"),
            "north": col("lat") * metres_per_degree["lat"],
            "east": col("lon") * metres_per_degree["lon"],
            **{"speed": speed, "v_north": v_north, "v_east": v_east},
        }
    )
    projected_fixes = stage(projected_fixes, "shared-fixes")
    links = _select_best_links(
        _find_candidate_links(projected_fixes, link_s, max_error_m)
    )
    trail_fixes = with_component(projected_fixes, "fix_id", links).withColumnRenamed(
        "component", "trail"
    )

    name_counts = (
        trail_fixes.filter("name IS NOT NULL").groupBy("trail", "name").count()
    )
    most_frequent_names = name_counts.groupBy("trail").agg(
        F.max(struct("count", "name"))["name"].alias("usual")
    )
    enriched = lookup_join(
        trail_fixes, stage(most_frequent_names, "trail-names"), ["trail"]
    )
    return enriched.withColumn("name", coalesce("name", "usual")).select(
        *fixes.columns, "trail"
    )


def _find_candidate_links(
    projected_fixes: DataFrame, link_s: int, max_error_m: float
) -> DataFrame:
    """Pair each fix ``p`` with its candidate predecessors ``h`` and compute the link ``cost``.

    For each 30-second lookback step, a fix probes only the grid cells near its estimated position.
    """
    motion = struct(
        "fix_id", "name", "t", "north", "east", "speed", "v_north", "v_east"
    )
    steps = expr(f"sequence(floor((t - {link_s}) / {_STEP_S}), floor(t / {_STEP_S}))")
    cell_columns = {"step": floor(col("t") / _STEP_S)}
    cell_columns |= {
        f"cell_{axis}": floor(col(axis) / _CELL_M) for axis in ("north", "east")
    }
    join_keys = [*cell_columns, "mmsi"]
    has_skew = (
        find_skewed_keys(
            projected_fixes.withColumns(cell_columns), join_keys, TILE_ROWS
        )
        is not None
    )
    copartitioned = (
        None if has_skew else _copartition_by_period(projected_fixes, link_s)
    )
    probe_side, build_side = copartitioned or (projected_fixes, projected_fixes)
    probe_side = probe_side.withColumn("step", explode(steps))
    build_side = build_side.withColumns(cell_columns)
    lookback_s = col("t") - (col("step") + 0.5) * _STEP_S
    uncertainty_s = (
        when(isnull("v_north"), F.abs(lookback_s)).otherwise(0) + _STEP_S / 2
    )
    radius_m = max_error_m + least(col("speed") * uncertainty_s, lit(NAUTICAL_MILE_M))
    for axis in ("north", "east"):
        estimate = col(axis) - coalesce(col(f"v_{axis}") * lookback_s, lit(0.0))
        cells = sequence(
            floor((estimate - radius_m) / _CELL_M),
            floor((estimate + radius_m) / _CELL_M),
        )
        probe_side = probe_side.withColumn(f"cell_{axis}", explode(cells))

    join_keys += ["task"] if copartitioned else []
    sides = probe_side.select(*join_keys, motion.alias("p")), build_side.select(
        *join_keys, motion.alias("h")
    )
    if copartitioned:
        candidates = sides[0].join(sides[1].hint("shuffle_hash"), join_keys)
    else:
        candidates = tiled_join(
            *sides, join_keys, (xxhash64("p.fix_id"), xxhash64("h.fix_id")), TILE_ROWS
        )
    velocity_delta = expr("hypot(p.v_north - h.v_north, p.v_east - h.v_east)")
    cost = (
        col("miss")
        + expr("p.t - h.t") * _COST_PER_SECOND
        + coalesce(velocity_delta, expr("abs(p.speed - h.speed)")) * _COST_PER_M_PER_S
        + (isnull(velocity_delta).cast("int") + expr("int(NOT p.name <=> h.name)"))
        * _UNCERTAINTY_COST
    )
    return (
        candidates.filter(
            f"p.t - h.t BETWEEN 1 AND {link_s} AND nvl(p.name = h.name, true)"
        )
        .withColumn("miss", _dead_reckoning_error())
        .filter(col("miss") <= max_error_m)
        .withColumn("cost", cost)
    )


def _copartition_by_period(
    projected_fixes: DataFrame, link_s: int
) -> tuple[DataFrame, DataFrame] | None:
    """Co-partition both join sides by ``task``, copying probe rows to each period they search.

    This avoids a shuffle after exploding by cell. Returns None if any (MMSI, period) is skewed.
    """
    period_s = _PERIOD_LINKS * max(link_s, _STEP_S)
    periods = [floor((col("t") - lookback_s) / period_s) for lookback_s in (0, link_s)]
    with_period = projected_fixes.withColumn("period", periods[0])
    if find_skewed_keys(with_period, ["mmsi", "period"], _PERIOD_ROWS) is not None:
        return None
    num_partitions = estimate_sort_partitions(projected_fixes, _CELLS_PER_FIX)
    current_partition, lookback_partition = (
        pmod(F.hash("mmsi", period), lit(num_partitions)) for period in periods
    )
    probe_side = projected_fixes.withColumn(
        "task", explode(array_distinct(array(current_partition, lookback_partition)))
    )
    build_side = projected_fixes.withColumn("task", current_partition)
    return probe_side.repartitionById(
        num_partitions, "task"
    ), build_side.repartitionById(num_partitions, "task")


def _select_best_links(candidates: DataFrame) -> DataFrame:
    """Keep each fix's lowest-cost link, unless another link to its predecessor costs much less."""
    best = F.min(struct("cost", "h.t", "h.north", "h.east", "h.fix_id")).alias("best")
    best_per_fix = candidates.groupBy(expr("p.fix_id AS src")).agg(best)
    links = stage(
        best_per_fix.selectExpr("src", "best.fix_id AS dst", "best.cost"), "links"
    )
    min_costs = links.groupBy("dst").agg(F.min("cost").alias("cheapest"))
    return links.join(min_costs, "dst").filter(
        col("cost") <= col("cheapest") + _COST_MARGIN
    )


def _dead_reckoning_error() -> Column:
    """Return the ``h`` to ``p`` position error at mean velocity, or mean speed if no course."""
    axis_errors = [
        f"p.{axis} - h.{axis} - (p.t - h.t)"
        f" * coalesce((p.v_{axis} + h.v_{axis}) / 2, p.v_{axis}, h.v_{axis})"
        for axis in ("north", "east")
    ]
    distance_error = "hypot(p.north - h.north, p.east - h.east) - (p.t - h.t) * (p.speed + h.speed) / 2"
    return expr(f"coalesce(hypot({', '.join(axis_errors)}), abs({distance_error}))")
