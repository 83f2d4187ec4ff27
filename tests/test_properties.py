"""Property-based tests for track kernels and sessionisation."""

from __future__ import annotations

import itertools
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from closequarters.functions.geo import EARTH_RADIUS_M, KNOT_M_PER_S
from closequarters.operators import track_kernels
from closequarters.operators.spans import sessionise
from tests import brute_force
from tests.fleets import at, make_dataframe, collect_rows

deterministic_settings = settings(derandomize=True, database=None, deadline=None)


@st.composite
def days(draw) -> track_kernels.Points:
    """Generate one vessel-day with stops, movement, position jumps and gaps of up to ten minutes."""
    displacement = st.sampled_from([0, 1e-4, 1e-3, 0.3]).flatmap(
        lambda bound: st.floats(-bound, bound)
    )
    steps = draw(
        st.lists(
            st.tuples(st.integers(1, 600), displacement, displacement),
            min_size=1,
            max_size=25,
        )
    )
    t, north, east = np.cumsum(steps, axis=0).T
    zeros = np.zeros(len(t), dtype=int)
    return {
        "mmsi": zeros,
        "day": zeros,
        "t": t.astype(int),
        "lat": 55 + north,
        "lon": 14 + east,
    }


@deterministic_settings
@given(days())
def test_despike_compares_against_last_retained_point(track):
    despiked = track_kernels.despike(track, 50 * KNOT_M_PER_S / EARTH_RADIUS_M)
    expected = brute_force.remove_spikes(track["t"], track["lat"], track["lon"])
    assert despiked["t"].tolist() == track["t"][expected].tolist()


@deterministic_settings
@given(days())
def test_simplify_keeps_error_within_tolerance(track):
    simplified = track_kernels.simplify(track, 25 / EARTH_RADIUS_M, gap_s=1_800)
    interpolated = [
        np.interp(track["t"], simplified["t"], simplified[axis])
        for axis in ("lat", "lon")
    ]
    assert (
        brute_force.distance_m(track["lat"], track["lon"], *interpolated).max()
        <= 25 + 1e-6
    )
    assert (simplified["t"][0], simplified["t"][-1]) == (track["t"][0], track["t"][-1])


@deterministic_settings
@given(days())
def test_smooth_returns_posterior_mean(track):
    smoothed = track_kernels.smooth(track, track_kernels.MotionModel(), gap_s=600)
    for axis in ("lat", "lon"):
        expected = brute_force.smooth(track["t"], track[axis])
        np.testing.assert_allclose(smoothed[axis], expected, rtol=0, atol=1e-7)


def test_sessionise_transitively_merges_spans_within_gap(spark):
    rng, gap_s = random.Random(0), 10
    starts = [(key, rng.randrange(-150, 150)) for key in range(40) for _ in range(15)]
    spans = [(key, start, start + rng.choice([0, 0, 3, 45])) for key, start in starts]
    edges = [
        (left, right)
        for left, right in itertools.combinations_with_replacement(sorted(spans), 2)
        if left[0] == right[0] and right[1] - left[2] <= gap_s
    ]
    expected = []
    for component in sorted(brute_force.components(edges), key=min):
        keys, start_times, end_times = zip(*component)
        expected.append(
            (
                keys[0],
                at(min(start_times)),
                at(max(end_times)),
                sum(map(spans.count, component)),
            )
        )
    rows = [(key, at(start), at(end), 1) for key, start, end in spans]
    spans_df = make_dataframe(
        spark, rows, "key bigint, start_ts timestamp, end_ts timestamp, n bigint"
    )
    sessions = collect_rows(
        sessionise(spans_df, ["key"], gap_s, {"n": F.sum}), "key", "start_ts"
    )
    assert [tuple(row.values()) for row in sessions] == expected
