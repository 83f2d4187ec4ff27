"""Shipping lane network detection using a Hough transform.

Ships sail straight legs between waypoints, so a lane is modelled as a straight corridor that many
distinct vessels follow, in either direction; a bend appears as two intersecting lanes. Tracks are
first aggregated to distinct vessel counts per grid cell and direction. The size of that table, and
of everything derived from it, is bounded by the region's area rather than by traffic volume.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lag,
    lit,
    median,
    nullif,
    pmod,
    row_number,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    var_pop,
)

from closequarters.functions.geo import north_east_components
from closequarters.models.flows import filter_cruising_minutes, project_to_km
from closequarters.operators.ranking import with_row_number
from closequarters.operators.skew import lookup_join
from closequarters.settings import DEFAULTS, Region, Settings
from closequarters.sources.scratch import stage

CELL_KM = 2.0
SECTOR_DEG = 2

# Lines are divided into bins ("stations") of this length.
STATION_KM = 5.0

# A cell votes for the lines within this many cells and sectors of its own.
_VOTE_REACH = 2
_LINE_KEY = ("axis", "strip")
_POSITION_COLUMNS = ("north_km", "east_km")
_TILE_KEY = ("tile_y", "tile_x")

# Project ``north_km``, ``east_km`` along and across a line through the origin in direction ``axis``.
_ALONG_AXIS_SQL = "north_km * cos(radians(axis)) + east_km * sin(radians(axis))"
_ACROSS_AXIS_SQL = "east_km * cos(radians(axis)) - north_km * sin(radians(axis))"


@dataclass(frozen=True)
class LaneRules:
    """Thresholds that a candidate line must meet to qualify as a lane."""

    min_standout: float = 2.5
    """Minimum z-score of the line's vote score among all lines."""
    min_length_km: float = 20.0
    max_break_km: float = 40.0
    """A longer gap in traffic splits the line in two."""
    min_station_share: float = 0.1
    """Stations below this fraction of the line's median traffic are dropped as noise."""
    following_deg: float = 5.0
    min_following_lift: float = 2.0
    """Minimum lift over chance of corridor traffic steering within ``following_deg`` of the line."""
    min_width_km: float = 1.0
    """Narrower measured widths are clamped to this value."""


def learn_lanes(samples: DataFrame, rules: LaneRules = LaneRules()) -> DataFrame:
    """Detect lanes in ``filter_cruising_minutes`` output, assigning ``lane_id`` busiest first.

    A lane's centre line runs ``length_km`` from ``from_north``, ``from_east`` in direction
    ``axis``; its corridor of ``width_km`` extends two standard deviations to either side.
    """
    votes = _compute_line_votes(stage(_aggregate_cell_stats(samples), "lane-evidence"))
    supporting_votes = _split_into_stretches(
        _select_supporting_votes(votes, _select_peak_lines(votes, rules)), rules
    )
    fitted = _fit_centre_lines(supporting_votes, rules).filter(
        col("length_km") >= rules.min_length_km
    )
    sort_key = struct(-col("support"), "from_north", "from_east")
    lines = stage(with_row_number(fitted, sort_key, "lane_id").drop("support"), "lines")
    lanes = _filter_travelled_lines(lines, samples, rules).withColumnRenamed(
        "lane_id", "place"
    )
    return stage(with_row_number(lanes, col("place"), "lane_id").drop("place"), "lanes")


def _filter_travelled_lines(
    lines: DataFrame, samples: DataFrame, rules: LaneRules
) -> DataFrame:
    """Drop lines with too little aligned traffic, which only connect harbours and lane crossings."""
    matched = match_positions_to_lanes(samples, group_lanes_by_tile(lines)).filter(
        "lane_id = other_lane_id"
    )
    is_aligned = (
        F.abs(pmod(col("cog") - col("axis") + 90, 180) - 90) <= rules.following_deg
    )
    lift = avg(is_aligned.cast("int")) * 90 / rules.following_deg
    lifts = (
        lookup_join(matched, lines, ["lane_id"])
        .groupBy("lane_id")
        .agg(lift.alias("lift"))
    )
    return lines.join(
        lifts.filter(col("lift") >= rules.min_following_lift), "lane_id", "semi"
    )


def _aggregate_cell_stats(samples: DataFrame) -> DataFrame:
    """Compute vessel count, mean position and cross-track variance per cell and course ``sector``."""
    cell_key = [floor(col(axis) / CELL_KM) for axis in _POSITION_COLUMNS]
    cells = (
        samples.withColumn("sector", floor(col("cog") % 180 / SECTOR_DEG))
        .withColumn("axis", (col("sector") + 0.5) * SECTOR_DEG)
        .groupBy(*cell_key, "sector")
        .agg(
            count_distinct("mmsi").alias("vessels"),
            *[F.round(avg(axis), 6).alias(axis) for axis in _POSITION_COLUMNS],
            F.round(var_pop(expr(_ACROSS_AXIS_SQL)), 6).alias("in_cell"),
        )
    )
    return cells.select("sector", "vessels", *_POSITION_COLUMNS, "in_cell")


def _compute_line_votes(cell_stats: DataFrame) -> DataFrame:
    """Return one weighted vote per cell and nearby line, keyed by ``axis`` and lateral ``strip``."""
    offsets = explode(sequence(lit(-_VOTE_REACH), lit(_VOTE_REACH)))
    turn_weight, shift_weight = (
        1 - (col(name) / (_VOTE_REACH + 1)) ** 2 for name in ("turn", "shift")
    )
    return (
        cell_stats.withColumn("turn", offsets)
        .withColumn("axis", pmod((col("sector") + col("turn") + 0.5) * SECTOR_DEG, 180))
        .selectExpr("*", f"{_ALONG_AXIS_SQL} AS along", f"{_ACROSS_AXIS_SQL} AS across")
        .withColumn("station", floor(col("along") / STATION_KM))
        .withColumn("shift", offsets)
        .withColumn("strip", floor(col("across") / CELL_KM) + col("shift"))
        .withColumn("weight", col("vessels") * turn_weight * shift_weight)
    )


def _select_peak_lines(votes: DataFrame, rules: LaneRules) -> DataFrame:
    """Return lines whose ``score`` is at least ``min_standout`` standard deviations above the mean.

    Summing square roots over stations favours traffic along the whole line over one busy harbour.
    """
    stations = votes.groupBy(*_LINE_KEY, "station")
    lines = stations.agg(F.sum("weight").alias("weight")).groupBy(*_LINE_KEY)
    scores = stage(
        lines.agg(F.round(F.sum(sqrt("weight")), 6).alias("score")), "lane-scores"
    )
    (threshold,) = scores.agg(
        avg("score") + stddev_pop("score") * rules.min_standout
    ).first()
    return scores.filter(col("score") >= lit(threshold))


def _select_supporting_votes(votes: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep each cell's vote for its top line; drop side lobes, which lose most of their votes."""
    cell_window = Window.partitionBy("sector", *_POSITION_COLUMNS).orderBy(
        desc("score"), *_LINE_KEY
    )
    net_support = expr("sum(if(backs, weight, -weight))").over(
        Window.partitionBy(*_LINE_KEY)
    )
    return (
        lookup_join(votes, lines, _LINE_KEY, "inner")
        .withColumn("backs", row_number().over(cell_window) == 1)
        .withColumn("majority", net_support > 0)
        .filter("backs AND majority")
    )


def _split_into_stretches(supporting_votes: DataFrame, rules: LaneRules) -> DataFrame:
    """Drop each line's low-traffic stations and assign a ``stretch`` id between long gaps."""
    line_window = Window.partitionBy(*_LINE_KEY)
    station_window = Window.partitionBy(*_LINE_KEY, "station")
    ordered_window = line_window.orderBy("along")
    gap_km = col("along") - lag("along").over(ordered_window)
    return (
        supporting_votes.withColumn("at_station", F.sum("vessels").over(station_window))
        .withColumn("usual", median("at_station").over(line_window))
        .filter(col("at_station") >= col("usual") * rules.min_station_share)
        .withColumn("breaks", gap_km > rules.max_break_km)
        .withColumn("stretch", count_if("breaks").over(ordered_window))
    )


def _fit_centre_lines(supporting_votes: DataFrame, rules: LaneRules) -> DataFrame:
    """Fit a least-squares line to each stretch's supporting cells, weighted by vessel count."""

    def mean(value: str) -> str:
        return f"(sum(vessels * {value}) / sum(vessels))"

    def covariance(x: str, y: str) -> str:
        return f"({mean(f'{x} * {y}')} - {mean(x)} * {mean(y)})"

    slope = (
        f"try_divide({covariance('along', 'across')}, {covariance('along', 'along')})"
    )
    residual_variance = (
        f"{covariance('across', 'across')} - {slope} * {covariance('along', 'across')}"
    )
    fitted = supporting_votes.groupBy(*_LINE_KEY, "stretch").agg(
        F.sum("vessels").alias("support"),
        F.min("along").alias("start"),
        F.max("along").alias("end"),
        expr(slope).alias("slope"),
        expr(f"{mean('across')} - {slope} * {mean('along')}").alias("intercept"),
        expr(f"{residual_variance} + {mean('in_cell')}").alias("scatter"),
    )
    lateral_offset = "(intercept + slope * start)"
    return fitted.filter("slope IS NOT NULL").selectExpr(
        "support",
        f"start * cos(radians(axis)) - {lateral_offset} * sin(radians(axis)) AS from_north",
        f"start * sin(radians(axis)) + {lateral_offset} * cos(radians(axis)) AS from_east",
        "axis + degrees(atan(slope)) AS axis",
        "(end - start) * hypot(1, slope) AS length_km",
        f"greatest(4 * sqrt(abs(scatter)), {rules.min_width_km}) AS width_km",
    )


def _explode_to_tiles(lanes: DataFrame) -> DataFrame:
    """Return one row per lane and ``STATION_KM`` square tile that its corridor may intersect."""
    tiles = lanes.selectExpr(
        "*", f"explode(sequence(0, ceil(length_km / {STATION_KM}))) station"
    )
    buffer_km = f"(width_km + {STATION_KM}) / 2"
    for name, start, trig_fn in zip(
        _TILE_KEY, ("from_north", "from_east"), ("cos", "sin")
    ):
        centre = f"{start} + station * {STATION_KM} * {trig_fn}(radians(axis))"
        low, high = (
            f"floor(({centre} {sign} {buffer_km}) / {STATION_KM})" for sign in "-+"
        )
        tiles = tiles.withColumn(name, expr(f"explode(sequence({low}, {high}))"))
    return tiles.drop("station").distinct()


def group_lanes_by_tile(lanes: DataFrame) -> DataFrame:
    """Collect the lanes that may intersect each tile into a ``lanes`` array."""
    tiles = _explode_to_tiles(lanes).groupBy(*_TILE_KEY)
    return stage(
        tiles.agg(collect_list(struct(*lanes.columns)).alias("lanes")), "lane-tiles"
    )


def match_positions_to_lanes(positions: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return one row per position and containing lane, plus one per pair of such lanes.

    ``other_lane_id`` is the higher id of a pair, and equals ``lane_id`` for a single lane.
    """
    north = "(north_km - l.from_north)"
    east = "(east_km - l.from_east)"
    along = f"{north} * cos(radians(l.axis)) + {east} * sin(radians(l.axis))"
    across = f"{east} * cos(radians(l.axis)) - {north} * sin(radians(l.axis))"
    is_inside = (
        f"abs({across}) <= l.width_km / 2 AND {along} >= 0 AND {along} <= l.length_km"
    )
    containing_lanes = f"filter(lanes, l -> {is_inside})"
    tile_indices = [floor(col(axis) / STATION_KM) for axis in _POSITION_COLUMNS]
    tiled_positions = positions.withColumns(dict(zip(_TILE_KEY, tile_indices)))
    return (
        lookup_join(tiled_positions, tiles, _TILE_KEY, "inner")
        .selectExpr(*positions.columns, f"{containing_lanes}.lane_id AS ids")
        .withColumn("lane_id", explode("ids"))
        .withColumn("other_lane_id", explode("ids"))
        .filter("lane_id <= other_lane_id")
        .drop("ids")
    )


def find_junctions(tiles: DataFrame) -> DataFrame:
    """Find centre line intersections at most half a corridor width beyond the end of either lane."""
    pairs = tiles.selectExpr("explode(lanes) AS p", "lanes").selectExpr(
        "p", "explode(lanes) AS q"
    )

    def distance_to_intersection(other_lane: str) -> str:
        north = "(q.from_north - p.from_north)"
        east = "(q.from_east - p.from_east)"
        offset = f"{north} * sin(radians({other_lane}.axis)) - {east} * cos(radians({other_lane}.axis))"
        return f"try_divide({offset}, sin(radians(q.axis - p.axis)))"

    return (
        pairs.filter("p.lane_id < q.lane_id")
        .distinct()
        .selectExpr(
            "*",
            f"{distance_to_intersection('q')} AS on_p",
            f"{distance_to_intersection('p')} AS on_q",
        )
        .filter("on_p BETWEEN -q.width_km / 2 AND p.length_km + q.width_km / 2")
        .filter("on_q BETWEEN -p.width_km / 2 AND q.length_km + p.width_km / 2")
        .selectExpr(
            "p.lane_id",
            "q.lane_id AS other_lane_id",
            "p.from_north + on_p * cos(radians(p.axis)) AS from_north",
            "p.from_east + on_p * sin(radians(p.axis)) AS from_east",
            "degrees(asin(abs(sin(radians(q.axis - p.axis))))) AS axis",
            "0D AS length_km",
            "greatest(p.width_km, q.width_km) AS width_km",
        )
    )


def build_lane_network(
    minutes: DataFrame,
    episodes: DataFrame,
    settings: Settings = DEFAULTS,
    rules: LaneRules = LaneRules(),
) -> DataFrame:
    """Return one row per lane and per junction, with its vessel and episode counts.

    For a lane, start and end span its centre line and ``angle_deg`` is its direction. A junction
    is the overlap of ``lane_id`` and ``other_lane_id``: start and end are both the point where
    the centre lines cross, and ``angle_deg`` is the angle between them.
    """
    region = settings.region
    samples = stage(filter_cruising_minutes(minutes, region), "lane-samples")
    lanes = learn_lanes(samples, rules)
    tiles = group_lanes_by_tile(lanes)
    join_keys = ["lane_id", "other_lane_id"]
    traffic_counts = (
        match_positions_to_lanes(samples, tiles)
        .groupBy(*join_keys)
        .agg(
            count_distinct("mmsi").alias("vessels"), count("*").alias("vessel_minutes")
        )
    )
    episode_positions = episodes.select(*project_to_km(region))
    episode_counts = (
        match_positions_to_lanes(episode_positions, tiles)
        .groupBy(*join_keys)
        .agg(count("*").alias("episodes"))
    )
    features = lanes.withColumn("other_lane_id", col("lane_id")).unionByName(
        find_junctions(tiles)
    )
    network = (
        features.join(traffic_counts, join_keys, "left")
        .join(episode_counts, join_keys, "left")
        .fillna(0)
    )
    return network.select(
        expr("if(lane_id = other_lane_id, 'lane', 'junction') AS feature"),
        "lane_id",
        nullif("other_lane_id", "lane_id").alias("other_lane_id"),
        *_position_along_lane("start", lit(0.0), region),
        *_position_along_lane("end", col("length_km"), region),
        pmod("axis", 360).alias("angle_deg"),
        "length_km",
        "width_km",
        "vessels",
        "vessel_minutes",
        "episodes",
    )


def _position_along_lane(prefix: str, along_km: Column, region: Region) -> list[Column]:
    north, east = north_east_components(along_km, "axis")
    lat_km, lon_km = region.km_per_degree
    return [
        ((col("from_north") + north) / lat_km + region.center_lat).alias(
            f"{prefix}_lat"
        ),
        ((col("from_east") + east) / lon_km + region.center_lon).alias(f"{prefix}_lon"),
    ]
