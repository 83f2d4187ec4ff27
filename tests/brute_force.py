"""Brute-force reference implementations of the algorithms that cannot be expressed in SQL."""

from __future__ import annotations

import numpy as np


def distance_m(lat1, lon1, lat2, lon2):
    """Compute the great-circle distance from the chord between two unit vectors."""

    def to_unit_vector(lat, lon):
        lat, lon = np.broadcast_arrays(np.radians(lat), np.radians(lon))
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
        )

    chord = np.linalg.norm(
        to_unit_vector(lat1, lon1) - to_unit_vector(lat2, lon2), axis=-1
    )
    return 2 * 6_371_000 * np.arcsin(chord / 2)


def remove_spikes(t, lat, lon) -> list[int]:
    """Return the indices of the points reachable at 50 knots from the previous retained point."""
    kept_indices = [0]
    for i in range(1, len(t)):
        prev = kept_indices[-1]
        if (
            distance_m(lat[prev], lon[prev], lat[i], lon[i])
            / (t[i] - t[prev])
            * 3600
            / 1852
            <= 50
        ):
            kept_indices.append(i)
    return kept_indices


def simplify(t, lat, lon) -> list[int]:
    """Return the indices retained by time-aware Douglas-Peucker with a 25 m tolerance."""
    kept_indices = {0, len(t) - 1}
    pending_segments = [(0, len(t) - 1)]
    while pending_segments:
        first, last = pending_segments.pop()
        endpoints, interior = [first, last], slice(first + 1, last)
        interpolated = [
            np.interp(t[interior], t[endpoints], axis[endpoints]) for axis in (lat, lon)
        ]
        errors = distance_m(lat[interior], lon[interior], *interpolated)
        if len(errors) and errors.max() > 25:
            split_index = first + 1 + int(errors.argmax())
            kept_indices.add(split_index)
            pending_segments += [(first, split_index), (split_index, last)]
    return sorted(kept_indices)


def smooth(t, positions_m):
    """Compute the constant-velocity model's posterior mean positions from its full covariance."""
    t = (t - t[0]).astype(float)
    t_min = np.minimum.outer(t, t)
    t_max = np.maximum.outer(t, t)
    covariance = (
        10_000 + 100 * t_min * t_max + 0.01 * t_min**2 * (t_max / 2 - t_min / 6)
    )
    return positions_m - 100 * np.linalg.solve(
        covariance + 100 * np.eye(len(t)), positions_m - positions_m[0]
    )


def components(edges) -> set[frozenset]:
    """Return the graph's connected components as sets of nodes."""
    groups: set[frozenset] = set()
    for edge in edges:
        overlapping = {group for group in groups if group & set(edge)}
        groups = groups - overlapping | {frozenset(edge).union(*overlapping)}
    return groups
