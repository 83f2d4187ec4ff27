"""Despike, simplify and smooth tracks.

In all three filters, the result for a point depends on the results for other points, which window
functions cannot express. Spark partitions the tracks into vessel-days of at most 86,400 points and
sorts them; NumPy then processes batches of complete vessel-days within each task.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import row_number, timestamp_seconds

from closequarters.functions.geo import EARTH_RADIUS_M, KNOT_M_PER_S
from closequarters.operators import track_kernels
from closequarters.operators.movements import VOYAGE_GAP_S
from closequarters.operators.points import (
    MAX_STEP_S,
    assign_overlapping_days,
    vessel_day_window,
)
from closequarters.operators.quality import MAX_KNOTS

# Pickle the kernels by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(track_kernels)


def despike(points: DataFrame, max_knots: float = MAX_KNOTS) -> DataFrame:
    """Keep each day's first point and every point reachable from the last retained point."""
    despiked = _apply_kernels_per_vessel_day(
        points, [_make_despike_kernel(max_knots)], ["dropped_before"]
    )
    return despiked.select("mmsi", "ts", "lat", "lon", "dropped_before")


def simplify(
    points: DataFrame, tolerance_m: float = 25.0, gap_s: int = VOYAGE_GAP_S
) -> DataFrame:
    """Keep the points needed to interpolate all others to within ``tolerance_m``."""
    kernel = partial(
        track_kernels.simplify, tolerance=tolerance_m / EARTH_RADIUS_M, gap_s=gap_s
    )
    simplified = _apply_kernels_per_vessel_day(points, [kernel], ["piece_t"])
    return simplified.select(
        "mmsi", timestamp_seconds("piece_t").alias("piece_start"), "ts", "lat", "lon"
    )


def smooth(
    points: DataFrame,
    model: track_kernels.MotionModel = track_kernels.MotionModel(),
    max_knots: float = MAX_KNOTS,
) -> DataFrame:
    """Despike the tracks, then estimate each position with a Kalman smoother."""
    kernels = [
        _make_despike_kernel(max_knots),
        partial(track_kernels.smooth, model=model, gap_s=MAX_STEP_S),
    ]
    return _apply_kernels_per_vessel_day(points, kernels, []).select(
        "mmsi", "ts", "lat", "lon"
    )


def _make_despike_kernel(max_knots: float) -> Callable:
    return partial(
        track_kernels.despike, max_rate=max_knots * KNOT_M_PER_S / EARTH_RADIUS_M
    )


def _apply_kernels_per_vessel_day(
    points: DataFrame, kernels: list[Callable], added_columns: list[str]
) -> DataFrame:
    """Apply ``kernels`` in order to sorted vessel-days, returning ``added_columns`` as longs."""
    column_types = {"mmsi": "long", "t": "long", "lat": "double", "lon": "double"}
    column_types |= dict.fromkeys(added_columns, "long")
    return (
        assign_overlapping_days(points)
        .select("mmsi", "day", "t", "lat", "lon")
        # Unlike a repartition, a window skips the shuffle if already partitioned by vessel-day.
        .withColumn("place", row_number().over(vessel_day_window()))
        .sortWithinPartitions("mmsi", "day", "t")
        .mapInArrow(
            partial(track_kernels.run, kernels=kernels, names=list(column_types)),
            ", ".join(f"{name} {dtype}" for name, dtype in column_types.items()),
        )
        .withColumn("ts", timestamp_seconds("t"))
    )
