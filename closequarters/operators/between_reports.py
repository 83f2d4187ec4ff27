"""Detect close passes that occur between position reports.

A ship that reports every three minutes travels a kilometre in between, so two ships can nearly
collide without any two fixes being close. This module interpolates along track steps instead.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    hypot,
    least,
    lit,
    struct,
)

from closequarters.functions.clock import add_seconds
from closequarters.functions.columns import with_pushdown_barrier
from closequarters.functions.geo import KNOT_M_PER_S, time_of_closest_approach
from closequarters.operators.detection import VESSEL_PAIR
from closequarters.operators.points import step_seconds, with_previous
from closequarters.operators.proximity import find_near_pairs, reaches_combined_speed
from closequarters.operators.quality import MAX_KNOTS
from closequarters.operators.search import EPISODE_GAP_S
from closequarters.operators.spans import to_instant_spans, sessionise
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.scratch import stage

# Steps are split at multiples of this interval, which bounds the distance travelled per piece.
PIECE_S = 30

_AXES = ("lat", "lon")


def find_interpolated_passes(
    points: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per pass within the safety limit between any two vessels at speed.

    ``unseen_s`` is the time from the closest approach to a vessel's nearest report, taking the
    larger value of the two vessels. Higher values rely more heavily on linear interpolation.
    """
    pieces = _pieces(stage(_build_track_steps(points, settings), "track-steps"))
    # Each vessel stays within half a piece's travel distance of that piece's midpoint.
    radius_m = settings.safety_limit_m + MAX_KNOTS * KNOT_M_PER_S * PIECE_S
    pair_settings = replace(
        settings, proximity_m=radius_m, bucket_s=PIECE_S, across_buckets=False
    )
    pairs = find_near_pairs(pieces, pair_settings, at_speed=True)
    # Recompute derived columns after the join to avoid shuffling them.
    for s in "ab":
        exact_sog = _speed_knots(
            {axis: col(f"{axis}_rate_{s}") for axis in _AXES}, settings
        )
        pairs = pairs.withColumns(
            {f"sog_{s}": exact_sog, **_piece_time_bounds(f"_{s}")}
        )
    pairs = pairs.filter(reaches_combined_speed(settings.min_combined_sog)).selectExpr(
        "*", "greatest(begin_a, begin_b) AS begin", "least(end_a, end_b) AS end"
    )

    offset, velocity = [], []
    for axis, scale in settings.region.metres_per_degree.items():
        a, b = (f"({axis}_{s} + {axis}_rate_{s} * (begin - middle_{s}))" for s in "ab")
        offset.append(expr(f"{b} - {a}") * scale)
        velocity.append(expr(f"{axis}_rate_b - {axis}_rate_a") * scale)
    tcpa = col("later")
    cpa_s = col("begin") + tcpa
    report_gaps = [
        least(cpa_s - col(f"departed_{s}"), col(f"reached_{s}") - cpa_s) for s in "ab"
    ]
    closest = struct(
        hypot(offset[0] + velocity[0] * tcpa, offset[1] + velocity[1] * tcpa).alias(
            "cpa_sep_m"
        ),
        add_seconds("ts_a", F.round(cpa_s, 3)).alias("cpa_ts"),
        greatest(*report_gaps).alias("unseen_s"),
    )
    close_pairs = (
        pairs.filter("begin <= end")
        .withColumn(
            "later", time_of_closest_approach(offset, velocity, expr("end - begin"))
        )
        .select(*VESSEL_PAIR, with_pushdown_barrier(closest=closest))
        .filter(col("closest.cpa_sep_m") <= settings.safety_limit_m)
    )
    cpa_spans = to_instant_spans(close_pairs, "closest.cpa_ts")
    passes = sessionise(cpa_spans, VESSEL_PAIR, EPISODE_GAP_S, {"closest": F.min})
    return passes.select(
        *VESSEL_PAIR, "closest.cpa_ts", "closest.cpa_sep_m", "closest.unseen_s"
    )


def _build_track_steps(points: DataFrame, settings: Settings) -> DataFrame:
    """Return steps with a plausible speed, lasting ``step_s`` seconds up to epoch second ``t``.

    ``sog`` is the speed rounded up, which is compact and never excludes a pair that is fast enough.
    """
    steps = with_previous(points).select(
        *("mmsi", "t", step_seconds().alias("step_s"), *_AXES),
        *[col(f"prev.{axis}").alias(f"prev_{axis}") for axis in _AXES],
    )
    with_speed = steps.select(
        "*", with_pushdown_barrier(sog=_speed_knots(_step_rates(), settings))
    )
    return with_speed.filter(col("sog") <= MAX_KNOTS).withColumn("sog", ceil("sog"))


def _pieces(steps: DataFrame) -> DataFrame:
    """Split each step into one piece per time bucket, with ``ts`` as the bucket start.

    ``departed`` and ``reached`` are the step's start and end in seconds from ``ts``. The position
    is interpolated at the midpoint of the piece.
    """
    buckets = expr(f"sequence(floor((t - step_s) / {PIECE_S}), floor(t / {PIECE_S}))")
    rates = {f"{axis}_rate": rate for axis, rate in _step_rates().items()}
    return (
        steps.withColumns(rates)
        .withColumn("interval", explode(buckets))
        .withColumn("zero", col("interval") * PIECE_S)
        .selectExpr("*", "t - step_s - zero AS departed", "t - zero AS reached")
        .withColumns(_piece_time_bounds())
        .selectExpr(
            "mmsi",
            "timestamp_seconds(zero) AS ts",
            *[
                f"prev_{axis} + {axis}_rate * (middle - departed) AS {axis}"
                for axis in _AXES
            ],
            *(*rates, "sog", "departed", "reached"),
        )
    )


def _step_rates() -> dict[str, Column]:
    """Return a step's rate of change along each axis, in degrees per second."""
    return {axis: expr(f"({axis} - prev_{axis}) / step_s") for axis in _AXES}


def _speed_knots(rates: dict[str, Column], settings: Settings) -> Column:
    scales = settings.region.metres_per_degree
    return hypot(*[rate * scales[axis] for axis, rate in rates.items()]) / KNOT_M_PER_S


def _piece_time_bounds(suffix: str = "") -> dict[str, Column]:
    """Return the ``begin``, ``middle`` and ``end`` of a piece, in seconds from its ``ts``."""
    begin = greatest(f"departed{suffix}", lit(0))
    end = least(f"reached{suffix}", lit(PIECE_S))
    return {
        f"begin{suffix}": begin,
        f"middle{suffix}": (begin + end) / 2,
        f"end{suffix}": end,
    }
