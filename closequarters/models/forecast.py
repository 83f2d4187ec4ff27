"""Short-term vessel position forecasting.

The forecast is dead reckoning from the last received point, plus a learned linear correction from
earlier points. The position at the tick itself is not used as a feature, because it is interpolated
from the next fix and would leak future data.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    hypot,
    lit,
    struct,
    unix_seconds,
    when,
)

from closequarters.functions.clock import DAY_S, seconds_between, time_bucket
from closequarters.functions.columns import with_pushdown_barrier
from closequarters.functions.geo import (
    KNOT_M_PER_S,
    haversine_m,
    metres_to_degrees,
    north_east_components,
)
from closequarters.functions.vessels import is_valid_course
from closequarters.models.forest import TEST, TRAIN
from closequarters.operators.points import (
    MAX_STEP_S,
    POINT_FIELDS,
    assign_overlapping_days,
    resample_to_minutes,
    step_seconds,
    vessel_day_window,
)
from closequarters.operators.quality import MAX_KNOTS
from closequarters.sources.scratch import stage

# Row offsets of the lag features, counted back from the last received point.
LAGS = (1, 4, 12)
FIT_PASSES = 8

_AXES = ("lat", "lon")
_FEATURE_COUNT = 4 * len(LAGS) + 1

# A deviation from the latest velocity above roughly this is a manoeuvre or another vessel, not noise.
_NOISE_SHARE, _NOISE_M_PER_S = 0.2, 0.3
# Trends measured over a much shorter interval than this are mostly noise.
_SETTLING_S = 60
_LOSS_SCALE_M = 100.0


def forecast_positions(
    points: DataFrame, horizon_s: int = 300, learn: bool = True
) -> DataFrame:
    """Forecast from each minute with a known position ``horizon_s`` later, and compute the error.

    A fifth of the vessels are held out, and the model trains on all remaining examples. With
    ``learn=False``, the forecast is a plain dead-reckoning baseline.
    """
    split = when(col("mmsi") % 5 == 0, TEST).otherwise(TRAIN)
    examples = _with_features(_build_examples(points, horizon_s), horizon_s)
    examples = stage(examples.withColumn("split", split), "examples")
    weights = _fit_correction(
        examples.filter(col("split") == TRAIN), FIT_PASSES if learn else 0
    )

    predictions = {}
    for axis, degrees_per_metre in zip(_AXES, metres_to_degrees(1.0, col("from_lat"))):
        displacement_deg = _predicted_displacement(axis, weights) * degrees_per_metre
        predictions[f"pred_{axis}"] = col(f"from_{axis}") + displacement_deg
    return examples.withColumns(predictions).select(
        "mmsi",
        "ts",
        "split",
        "true_lat",
        "true_lon",
        haversine_m("lat", "lon", "true_lat", "true_lon").alias("moved_m"),
        *predictions,
        haversine_m("pred_lat", "pred_lon", "true_lat", "true_lon").alias("error_m"),
    )


def _build_examples(points: DataFrame, horizon_s: int) -> DataFrame:
    """Return minute positions with their lagged points and the true position ``horizon_s`` later.

    Each example is assigned to the day of the point that supplies its target. The day's lookback
    covers that point's step, the horizon, the example's own step and the recent points before it.
    """
    point = struct(*POINT_FIELDS)
    offsets = sorted({lag + extra for lag in (0, *LAGS) for extra in (0, 1)})
    lag_columns = {
        f"behind_{n}": F.lag(point, n).over(vessel_day_window()) if n else point
        for n in offsets
    }
    steps = (
        assign_overlapping_days(points, horizon_s + 3 * MAX_STEP_S)
        .withColumns(lag_columns)
        .withColumn("prev", col("behind_1"))
        .withColumn("prev", when(step_seconds() <= MAX_STEP_S, col("prev")))
        .withColumn("is_own", col("day") == time_bucket("ts", DAY_S))
    )
    history_exprs = [
        f"if(tick.observed, behind_{n}, behind_{n + 1}) AS point_{n}"
        for n in (0, *LAGS)
    ]
    ticks = resample_to_minutes(steps).selectExpr(
        "mmsi", "day", "is_own", "tick.*", *history_exprs
    )
    time_window = Window.partitionBy("mmsi", "day").orderBy(unix_seconds("ts"))
    horizon_window = time_window.rangeBetween(horizon_s, horizon_s)
    targets = {
        f"true_{a}": F.max(when(col("is_own"), col(a))).over(horizon_window)
        for a in _AXES
    }
    return (
        ticks.withColumns(targets).filter("true_lat IS NOT NULL").drop("day", "is_own")
    )


def _with_features(ticks: DataFrame, horizon_s: int) -> DataFrame:
    """Add the last received position and per-axis displacement features in metres.

    The first feature is the dead-reckoning displacement. The others are deltas to it, assuming
    each lagged point's reported velocity, the observed velocity since that point, or a
    continuation of the recent turn rate and acceleration.
    """
    velocities = {"reported_0": _reported_velocity("point_0")}
    for lag in LAGS:
        is_recent = seconds_between(f"point_{lag}.ts", "point_0.ts") <= MAX_STEP_S
        velocities[f"reported_{lag}"] = when(
            is_recent, _reported_velocity(f"point_{lag}")
        )
        velocities[f"made_{lag}"] = when(
            is_recent, _observed_velocity_since(f"point_{lag}")
        )
    best_velocity = coalesce("reported_0", "made_1", "reported_1", lit([0.0, 0.0]))
    deltas = {f"{name}_change": _velocity_noise(name) for name in list(velocities)[1:]}
    lead_time_s = seconds_between("point_0.ts", "ts") + horizon_s
    trends = {
        f"trend_{lag}_{n}": array(*trend)
        for lag in LAGS
        for n, trend in enumerate(_trend_features(lag, col("ahead")))
    }
    # A single projection would generate a method too large for the JVM to compile.
    for name, value in {
        **velocities,
        "best": best_velocity,
        **deltas,
        "ahead": lead_time_s,
        **trends,
    }.items():
        ticks = ticks.select("*", with_pushdown_barrier(**{name: value}))

    rates = [_parts(name) for name in ("best", *deltas, *trends)]
    columns = []
    for axis, axis_rates in zip(_AXES, zip(*rates)):
        columns.append(col(f"point_0.{axis}").alias(f"from_{axis}"))
        columns += [
            (rate * col("ahead")).alias(f"{axis}_{n}")
            for n, rate in enumerate(axis_rates)
        ]
    return ticks.select("mmsi", "ts", "lat", "lon", "true_lat", "true_lon", *columns)


def _trend_features(lag: int, lead_time_s: Column) -> list[list[Column]]:
    """Extrapolate the along-track (speed) and cross-track (turn) velocity change since a point."""
    velocity = _parts("best")
    lag_delta = _parts(f"reported_{lag}_change")
    elapsed_s = coalesce(seconds_between(f"point_{lag}.ts", "point_0.ts"), lit(0))
    trend = [-dv * lead_time_s / (elapsed_s + _SETTLING_S) for dv in lag_delta]
    along_scale = (trend[0] * velocity[0] + trend[1] * velocity[1]) / (
        hypot(*velocity) + _NOISE_M_PER_S
    ) ** 2
    return [
        [along_scale * v for v in velocity],
        [dv - along_scale * v for dv, v in zip(trend, velocity)],
    ]


def _parts(velocity_col: str) -> tuple[Column, Column]:
    return col(velocity_col)[0], col(velocity_col)[1]


def _reported_velocity(point_col: str) -> Column:
    speed = col(f"{point_col}.sog") * KNOT_M_PER_S
    return when(
        is_valid_course(f"{point_col}.cog"),
        array(*north_east_components(speed, f"{point_col}.cog")),
    )


def _observed_velocity_since(point_col: str) -> Column:
    elapsed_s = seconds_between(f"{point_col}.ts", "point_0.ts")
    rates = [
        expr(f"point_0.{axis} - {point_col}.{axis}") / degrees_per_metre / elapsed_s
        for axis, degrees_per_metre in zip(
            _AXES, metres_to_degrees(1.0, col("point_0.lat"))
        )
    ]
    return when(hypot(*rates) <= MAX_KNOTS * KNOT_M_PER_S, array(*rates))


def _velocity_noise(velocity_col: str) -> Column:
    """Return the delta from the ``best`` velocity, damped where it is too large to be noise."""
    delta = [v - best for v, best in zip(_parts(velocity_col), _parts("best"))]
    noise_scale = hypot(*_parts("best")) * _NOISE_SHARE + _NOISE_M_PER_S
    damping = 1 + (hypot(*delta) / noise_scale) ** 4
    return array(*[coalesce(dv / damping, lit(0.0)) for dv in delta])


def _predicted_displacement(axis: str, weights: Sequence[float]) -> Column:
    terms = [f"{axis}_{n} * {weight!r}D" for n, weight in enumerate(weights)]
    return expr(" + ".join([f"{axis}_0", *terms]))


def _fit_correction(train_df: DataFrame, num_passes: int) -> list[float]:
    """Fit weights shared by both axes using iteratively reweighted least squares (IRLS).

    The Geman-McClure loss downweights examples with large residuals, so that stops, sharp turns
    and shared ids, which cannot be predicted from history, do not dominate the fit.
    """
    n_features = _FEATURE_COUNT
    weights = [0.0] * _FEATURE_COUNT
    for axis, degrees_per_metre in zip(_AXES, metres_to_degrees(1.0, col("from_lat"))):
        actual = expr(f"true_{axis} - from_{axis}") / degrees_per_metre
        train_df = train_df.withColumn(
            f"{axis}_{n_features}", actual - col(f"{axis}_0")
        )
    displacements = train_df.select(
        *[f"{axis}_{n}" for axis in _AXES for n in range(n_features + 1)]
    )
    for _ in range(num_passes):
        gram = _compute_normal_equations(displacements, weights)
        solution = np.linalg.solve(
            gram[:n_features, :n_features] + np.eye(n_features),
            gram[:n_features, n_features],
        )
        # Floating-point sums depend on summation order; round to keep results reproducible.
        weights = solution.round(5).tolist()
    return weights


def _compute_normal_equations(
    displacements: DataFrame, weights: Sequence[float]
) -> np.ndarray:
    """Compute the normal equations from rows holding each axis's features followed by its target.

    Each task computes a weighted Gram matrix for its partition, and Spark sums the matrices.
    """
    width = len(weights) + 1
    residual_coeffs = np.append(np.negative(weights), 1.0)

    def aggregate_partition(batches):
        gram = np.zeros((width, width))
        for batch in batches:
            axes = np.array([np.asarray(x) for x in batch.columns]).reshape(
                len(_AXES), width, -1
            )
            sample_weight = (
                1 + ((residual_coeffs @ axes) ** 2).sum(axis=0) / _LOSS_SCALE_M**2
            ) ** -2
            gram += sum((values * sample_weight) @ values.T for values in axes)
        yield pa.record_batch({"cell": np.arange(gram.size), "total": gram.ravel()})

    cells = (
        displacements.mapInArrow(aggregate_partition, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    totals = dict(cells.collect())
    return np.reshape(
        [totals.get(cell, 0.0) for cell in range(width**2)], (width, width)
    )
