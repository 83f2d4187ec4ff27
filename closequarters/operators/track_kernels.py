"""NumPy kernels for ``track_filters``.

Each kernel takes and returns arrays named ``mmsi``, ``day``, ``t``, ``lat`` and ``lon`` that hold
complete vessel-days in time order. Distances are great-circle central angles in radians.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Points = dict[str, np.ndarray]

CHUNK_POINTS = 200_000


class MotionModel(NamedTuple):
    """Variances, in metres and seconds, of a constant-velocity model with acceleration noise."""

    acceleration: float = 0.01
    observation: float = 100.0
    initial_position: float = 10_000.0
    initial_velocity: float = 100.0


def run(
    batches: Iterator[pa.RecordBatch],
    kernels: list[Callable[[Points], Points]],
    names: list[str],
) -> Iterator[pa.RecordBatch]:
    """Apply ``kernels`` to a sorted partition, buffering at most one chunk plus one vessel-day."""
    for chunk in _rebatch_by_vessel_day(batches):
        points = {name: chunk[name].to_numpy() for name in chunk.column_names}
        for kernel in kernels:
            points = kernel(points)
        yield pa.record_batch({name: points[name] for name in names})


def _rebatch_by_vessel_day(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= CHUNK_POINTS:
            table = pa.Table.from_batches(pending)
            last_day_start = _starts(
                {name: table[name].to_numpy() for name in ("mmsi", "day", "t")}
            )[-1]
            pending = table[last_day_start:].to_batches()
            if last_day_start:
                yield table[:last_day_start]
    if any(map(len, pending)):
        yield pa.Table.from_batches(pending)


def _starts(points: Points, gap_s: float = np.inf) -> np.ndarray:
    """Return segment start indices, splitting at each vessel-day and at gaps over ``gap_s``."""
    key_changed = (np.diff(points["mmsi"]) != 0) | (np.diff(points["day"]) != 0)
    return np.flatnonzero(np.r_[True, key_changed | (np.diff(points["t"]) > gap_s)])


def _haversine_angle(lat1, lon1, lat2, lon2) -> np.ndarray:
    sin_half_dlat = np.sin(np.radians(lat2 - lat1) / 2)
    sin_half_dlon = np.sin(np.radians(lon2 - lon1) / 2)
    cos_product = np.cos(np.radians(lat1)) * np.cos(np.radians(lat2))
    return 2 * np.arcsin(
        np.minimum(np.sqrt(sin_half_dlat**2 + cos_product * sin_half_dlon**2), 1)
    )


def despike(points: Points, max_rate: float) -> Points:
    """Drop points unreachable from the last retained point at ``max_rate`` radians per second."""
    t = points["t"]
    lat = points["lat"]
    lon = points["lon"]

    def is_reachable(origin, target) -> np.ndarray:
        distance = _haversine_angle(lat[origin], lon[origin], lat[target], lon[target])
        return distance <= max_rate * (t[target] - t[origin])

    starts = _starts(points)
    jumps = np.setdiff1d(
        np.flatnonzero(~is_reachable(np.s_[:-1], np.s_[1:])) + 1, starts
    )
    day_ends = np.r_[starts, len(t)][np.searchsorted(starts, jumps)]
    keep_mask = np.ones(len(t), bool)
    drop_counts = np.zeros(len(t), np.int64)
    resume_idx = -1
    for jump, day_end in zip(jumps.tolist(), day_ends.tolist()):
        if jump <= resume_idx:
            continue
        resume_idx, lookahead = jump + 1, 64
        while resume_idx < day_end:
            stop = min(resume_idx + lookahead, day_end)
            reachable_mask = is_reachable(jump - 1, np.s_[resume_idx:stop])
            if reachable_mask.any():
                resume_idx += reachable_mask.argmax()
                drop_counts[resume_idx] = resume_idx - jump
                break
            resume_idx, lookahead = stop, lookahead * 4
        keep_mask[jump:resume_idx] = False
    return {
        name: values[keep_mask]
        for name, values in {**points, "dropped_before": drop_counts}.items()
    }


def simplify(points: Points, tolerance: float, gap_s: int) -> Points:
    """Apply time-aware Douglas-Peucker, splitting all ranges above ``tolerance`` in each pass."""
    t = points["t"]
    lat = points["lat"]
    lon = points["lon"]
    starts = _starts(points, gap_s)
    sizes = np.diff(np.r_[starts, len(t)])
    first = np.repeat(starts, sizes)
    last = np.repeat(starts + sizes - 1, sizes)
    keep_mask = np.zeros(len(t), bool)
    keep_mask[first] = keep_mask[last] = True
    interior = np.flatnonzero(~keep_mask)
    left, right = first[interior], last[interior]
    while len(interior):
        elapsed, span = t[interior] - t[left], t[right] - t[left]
        interpolated = [
            axis[left] + (axis[right] - axis[left]) * elapsed / span
            for axis in (lat, lon)
        ]
        error = _haversine_angle(lat[interior], lon[interior], *interpolated)
        range_starts = np.flatnonzero(np.r_[True, np.diff(left) != 0])
        counts = np.diff(np.r_[range_starts, len(interior)])
        max_error = np.repeat(np.maximum.reduceat(error, range_starts), counts)
        pivot = np.repeat(
            np.minimum.reduceat(
                np.where(error == max_error, interior, len(t)), range_starts
            ),
            counts,
        )
        keep_mask[pivot[max_error > tolerance]] = True
        active_mask = (max_error > tolerance) & (interior != pivot)
        left, right = np.where(interior > pivot, pivot, left), np.where(
            interior < pivot, pivot, right
        )
        interior, left, right = (
            interior[active_mask],
            left[active_mask],
            right[active_mask],
        )
    return {
        name: values[keep_mask]
        for name, values in {**points, "piece_t": t[first]}.items()
    }


def smooth(points: Points, model: MotionModel, gap_s: int) -> Points:
    """Apply a Kalman filter and Rauch-Tung-Striebel smoother, vectorised across track segments.

    The estimate is linear in the positions and both axes share one model, so it can be computed
    in degrees, with latitude and longitude as the two columns of one state matrix.
    """
    observed = np.stack([points["lat"], points["lon"]], axis=1)
    starts = _starts(points, gap_s)
    sizes = np.diff(np.r_[starts, len(observed)])
    starts_by_size_desc = starts[np.argsort(-sizes)]
    active_counts = len(starts) - np.cumsum(np.bincount(sizes))[:-1]
    step_indices = [
        starts_by_size_desc[:count] + step for step, count in enumerate(active_counts)
    ]

    dt = np.diff(points["t"], prepend=0).astype(float)
    dt[starts] = 0
    ones, zeros = np.ones_like(dt), np.zeros_like(dt)
    transition = np.array([[ones, dt], [zeros, ones]]).transpose(2, 0, 1)
    unit_noise = np.array([[dt**3 / 3, dt**2 / 2], [dt**2 / 2, dt]])
    process_noise = model.acceleration * unit_noise.transpose(2, 0, 1)
    prior = np.stack([observed, np.zeros_like(observed)], axis=1)
    prior_cov = np.tile(
        np.diag([model.initial_position, model.initial_velocity]), (len(dt), 1, 1)
    )
    state = np.empty_like(prior)
    cov = np.empty_like(prior_cov)
    for step, idx in enumerate(step_indices):
        if step:
            prior[idx] = transition[idx] @ state[idx - 1]
            prior_cov[idx] = (
                transition[idx] @ cov[idx - 1] @ transition[idx].mT + process_noise[idx]
            )
        kalman_gain = prior_cov[idx, :, :1] / (
            prior_cov[idx, :1, :1] + model.observation
        )
        state[idx] = prior[idx] + kalman_gain * (observed[idx] - prior[idx, 0])[:, None]
        cov[idx] = prior_cov[idx] - kalman_gain * prior_cov[idx, :1]

    smoother_gain = cov[:-1] @ transition[1:].mT @ np.linalg.inv(prior_cov[1:])
    for idx in reversed(step_indices[1:]):
        state[idx - 1] += smoother_gain[idx - 1] @ (state[idx] - prior[idx])
    return {**points, "lat": state[:, 0, 0], "lon": state[:, 0, 1]}
