"""Compare despiking, simplification and smoothing with per-track reference implementations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from closequarters.operators import track_filters, track_kernels
from closequarters.plans.inputs import Inputs
from closequarters.sources.scratch import stage
from tests import brute_force


@pytest.fixture(scope="module")
def points(spark, awkward_dir, data_root):
    point_dfs = [
        Inputs(spark, data_dir).points()
        for data_dir in (awkward_dir, str(data_root / "sf0.001"))
    ]
    return stage(
        point_dfs[0].union(point_dfs[1]).dropDuplicates(["mmsi", "ts"]), "test-points"
    )


@pytest.fixture(autouse=True)
def small_batches(spark, monkeypatch):
    """Make vessel-day groups span Arrow batch and chunk boundaries, as they do on large inputs."""
    monkeypatch.setattr(track_kernels, "CHUNK_POINTS", 100)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def to_sorted_pandas(df) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas().sort_values(["mmsi", "ts"], ignore_index=True)
    return pdf.assign(t=pdf["ts"].astype("int64") // 10**6)


def pieces(track: pd.DataFrame, gap_s: float = np.inf):
    segment_ids = (track["t"].diff() > gap_s).cumsum()
    return [
        segment
        for _, segment in track.groupby(
            [track["mmsi"], track["t"] // 86_400, segment_ids]
        )
    ]


def to_track_arrays(segment: pd.DataFrame):
    return [segment[name].to_numpy() for name in ("t", "lat", "lon")]


def test_despike_matches_reference(points):
    expected = []
    for vessel_day in pieces(to_sorted_pandas(points)):
        valid_indices = brute_force.remove_spikes(*to_track_arrays(vessel_day))
        expected.append(
            vessel_day.iloc[valid_indices].assign(
                dropped_before=np.diff(valid_indices, prepend=-1) - 1
            )
        )
    despiked_df = track_filters.despike(points)
    actual = to_sorted_pandas(despiked_df)
    pd.testing.assert_frame_equal(
        actual, pd.concat(expected, ignore_index=True)[actual.columns], check_exact=True
    )
    assert actual["dropped_before"].max() > 1
    assert track_filters.despike(despiked_df).count() == len(actual)


def test_despike_removes_long_run_of_outliers():
    num_points = 1_000
    lat = np.r_[55.0, np.full(num_points - 2, 56.0), 55.0]
    constant_key = np.zeros(num_points, dtype=int)
    vessel_day = {
        "mmsi": constant_key,
        "day": constant_key,
        "t": np.arange(num_points),
        "lat": lat,
        "lon": lat,
    }
    despiked = track_kernels.despike(vessel_day, max_rate=25 / 6_371_000)
    assert (despiked["t"].tolist(), despiked["dropped_before"].tolist()) == (
        [0, num_points - 1],
        [0, num_points - 2],
    )


def test_simplify_matches_reference(points):
    expected = [
        segment.iloc[brute_force.simplify(*to_track_arrays(segment))].assign(
            piece_start=lambda pdf: pdf["ts"].cummin()
        )
        for segment in pieces(to_sorted_pandas(points), 1_800)
    ]
    actual = to_sorted_pandas(track_filters.simplify(points))
    pd.testing.assert_frame_equal(
        actual, pd.concat(expected, ignore_index=True)[actual.columns], check_exact=True
    )
    assert len(actual) < points.count() / 2


def test_smooth_matches_reference(points):
    despiked = to_sorted_pandas(track_filters.despike(points))
    actual = to_sorted_pandas(track_filters.smooth(points))
    assert actual[["mmsi", "ts"]].equals(despiked[["mmsi", "ts"]])
    for segment in pieces(despiked, 600):
        for axis, metres_per_degree in (
            ("lat", 111_132),
            ("lon", 111_132 * np.cos(np.radians(55.225))),
        ):
            expected = brute_force.smooth(
                segment["t"].to_numpy(), segment[axis].to_numpy() * metres_per_degree
            )
            np.testing.assert_allclose(
                actual.loc[segment.index, axis] * metres_per_degree,
                expected,
                rtol=0,
                atol=1e-3,
            )
