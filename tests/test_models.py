"""Models recover known patterns in synthetic fleets and generalise to held-out vessels."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from closequarters.models import flows, forecast, lanes, risk, roles
from closequarters.operators.cleaning import get_valid_fixes
from closequarters.operators.points import get_latest_per_minute, track_points
from closequarters.operators.search import EncounterSearch
from closequarters.plans.inputs import Inputs
from tests.fleets import (
    CARGO,
    at,
    crossing,
    make_dataframe,
    place,
    report,
    collect_rows,
    make_straight_track,
)

pytestmark = pytest.mark.side_by_side


def make_track_points(spark, fleet):
    return track_points(get_valid_fixes(make_dataframe(spark, fleet)))


def test_role_classifier_learns_from_speed_without_label_leakage(spark):
    rng = random.Random(0)
    vessel_profiles = [
        ("General cargo", 14),
        ("Towing", 9),
        ("Fishing", 4),
        ("UNKNOWN", 9),
        (None, 14),
        ("Cargo", 14),
    ]
    fleet, ship_types = make_straight_track(CARGO - 1, range(19), 0), {}
    for i in range(120):
        ship_types[CARGO + i], knots = vessel_profiles[i % len(vessel_profiles)]
        fleet += make_straight_track(
            CARGO + i,
            range(0, 600, 30),
            rng.randrange(360),
            knots + rng.uniform(-1.5, 1.5),
        )

    def classify(types_by_mmsi, num_partitions):
        directory_df = make_dataframe(
            spark, list(types_by_mmsi.items()), "mmsi bigint, ship_type string"
        )
        points_df = make_track_points(spark, fleet).repartition(num_partitions)
        return collect_rows(roles.classify_roles(points_df, directory_df), "mmsi")

    predictions = classify(ship_types, 1)
    assert [row["mmsi"] for row in predictions] == list(ship_types)
    held_out = [row for row in predictions if row["split"] == "test"]
    assert len(held_out) == 16 and all(
        row["predicted"] == row["label"] for row in held_out
    )
    inferred_roles = {
        (ship_types[row["mmsi"]], row["predicted"])
        for row in predictions
        if row["split"] == "unlabelled"
    }
    assert inferred_roles == {("UNKNOWN", "tug_like"), (None, "cargo")}

    relabelled = classify(ship_types | {row["mmsi"]: "Tanker" for row in held_out}, 5)
    assert [row["confidence"] for row in relabelled] == [
        row["confidence"] for row in predictions
    ]
    assert {row["predicted"] for row in classify({}, 1)} == {None}
    assert {row["predicted"] for row in classify({CARGO + 1: "Tanker"}, 1)} == {
        "neither"
    }


def test_risk_scores_rank_held_out_close_calls_above_wide_passes(spark):
    fleet, notices = [], []
    for i in range(90):
        is_close, encounter_s = i % 2 == 0, i * 3_600
        mmsis = [CARGO + 2 * i, CARGO + 2 * i + 1]
        encounter = crossing(
            encounter_s, (5 if is_close else 70) + i / 5, range(-120, 121, 60)
        )
        fleet += [row | {"mmsi": str(int(row["mmsi"]) + 2 * i)} for row in encounter]
        outcome = "near miss" if is_close else "no danger"
        notices.append(
            (
                i,
                *mmsis[:: 1 if i % 4 else -1],
                at(encounter_s + 600),
                at(encounter_s),
                outcome,
            )
        )
        notices.append(
            (-i - 1, *mmsis, at(encounter_s + 601), at(encounter_s), "collision")
        )
    search = EncounterSearch.over_reports(make_dataframe(spark, fleet))
    scored = collect_rows(
        risk.score_episodes(search, make_dataframe(spark, notices, "incident_notices")),
        "start_ts",
    )
    assert [row["label"] for row in scored] == [True, False] * 45
    held_out = sorted(
        (row["score"], row["label"]) for row in scored if row["split"] == "test"
    )
    assert [label for _, label in held_out] == [False] * 15 + [True] * 15
    assert held_out[14][0] < 0.5 < held_out[15][0]


def median_relative_error(forecasts) -> float:
    moving = forecasts[(forecasts["split"] == "test") & (forecasts["moved_m"] > 300)]
    assert len(moving) > 100 and not forecasts.isna().any().any()
    return (moving["error_m"] / moving["moved_m"]).median()


def test_forecasts_are_accurate_and_beat_dead_reckoning_for_held_out_vessels(
    spark, month_dir
):
    points_df = Inputs(spark, month_dir).points()
    model_error, baseline_error = (
        median_relative_error(
            forecast.forecast_positions(points_df, learn=learn).toArrow().to_pandas()
        )
        for learn in (True, False)
    )
    assert model_error < min(0.1, 0.98 * baseline_error)


def test_forecast_learns_constant_rate_turns(spark):
    rng, fleet = random.Random(0), []
    for i in range(40):
        course = rng.uniform(0, 360)
        turn_deg = rng.uniform(-1.5, 1.5)
        north = 0.0
        east = 0.0
        for second in range(0, 1_800, 30):
            fleet.append(
                report(CARGO + i, second, north, east, cog=f"{course % 360:.3f}")
            )
            north += 154.33 * np.cos(np.radians(course + turn_deg / 2))
            east += 154.33 * np.sin(np.radians(course + turn_deg / 2))
            course += turn_deg
    model_error, baseline_error = (
        median_relative_error(
            forecast.forecast_positions(
                make_track_points(spark, fleet), learn=learn
            ).toPandas()
        )
        for learn in (True, False)
    )
    assert model_error < 0.2 * baseline_error


def test_forecast_does_not_use_future_fixes(spark):
    past = make_straight_track(CARGO, [-70, -40, -10], 90)
    forecasts = []
    for future_course in (90, 0):
        future = make_straight_track(CARGO, range(20, 400, 30), future_course)
        rows = collect_rows(
            forecast.forecast_positions(make_track_points(spark, past + future)), "ts"
        )
        assert [row["ts"] for row in rows] == [at(-60), at(0), at(60)]
        forecasts.append((rows[1]["pred_lat"], rows[1]["pred_lon"]))
    assert (
        forecasts[0] == forecasts[1] == pytest.approx(place(0, 300 * 10 * 1852 / 3600))
    )


@pytest.mark.parametrize("tables", ["month", "awkward"])
def test_flow_clusters_converge_and_fit_no_worse_than_fixed_bins(
    spark, folders, tables
):
    minutes_df = Inputs(spark, folders[tables]).minutes()
    clusters = flows.cluster_flows(minutes_df).toPandas().sort_values("flow_id")
    cruising = minutes_df.where("sog >= 5 AND cog >= 0 AND cog < 360").toPandas()
    north = (cruising["lat"] - 55.225) * 111.132
    east = (cruising["lon"] - 14.245) * 63.385
    course = np.radians(cruising["cog"])
    features = np.c_[north, east, 20 * np.cos(course), 20 * np.sin(course)]
    centroids = clusters[["north_km", "east_km", "dir_north", "dir_east"]].to_numpy()
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)

    def compute_inertia(labels):
        return sum(
            features[labels == k].var(axis=0).sum() * (labels == k).sum()
            for k in set(labels)
        )

    assert len(clusters) <= 24
    assert clusters["points"].tolist() == np.bincount(assignments).tolist()
    np.testing.assert_allclose(
        clusters["sum_sq"],
        np.bincount(assignments, squared_distances.min(axis=1)),
        atol=1e-9,
    )
    fixed_bins = ((north < 0) * 12 + (east < 0) * 6 + cruising["cog"] // 60).to_numpy()
    assert clusters["sum_sq"].sum() <= 1.01 * min(
        compute_inertia(assignments), compute_inertia(fixed_bins)
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_detects_same_six_lanes_in_sparse_and_dense_traffic(spark, data_root, size):
    inputs = Inputs(spark, str(data_root / size))
    detected_lanes = lanes.learn_lanes(
        flows.filter_cruising_minutes(inputs.minutes(), inputs.settings.region)
    ).collect()
    assert sorted(lane.axis for lane in detected_lanes) == pytest.approx(
        [18, 42, 55, 116, 162, 176], abs=3
    )


def test_detects_two_synthetic_lanes_and_their_junction_in_noisy_traffic(spark):
    rng = random.Random(0)
    junction, fleet = (10_000, -5_000), []
    offsets = [rng.gauss(0, 1_000) for _ in range(100)]
    for i, offset_m in enumerate(offsets):
        axis = 30 if i < 60 else 100
        axis_rad = np.radians(axis)
        waypoint = (
            0,
            junction[0] - offset_m * np.sin(axis_rad),
            junction[1] + offset_m * np.cos(axis_rad),
        )
        course = axis + 180 * (i % 2) + rng.uniform(-0.5, 0.5)
        fleet += make_straight_track(
            CARGO + i, range(-6_000, 6_000, 180), course, 15, waypoint
        )
    for i in range(100, 250):
        waypoint = (0, rng.uniform(-80_000, 80_000), rng.uniform(-80_000, 80_000))
        fleet += make_straight_track(
            CARGO + i, range(0, 1_800, 180), rng.uniform(0, 360), 10, waypoint
        )
    episodes_df = make_dataframe(
        spark, [place(*junction), place(-70_000, 70_000)], "lat double, lon double"
    )

    network_df = lanes.build_lane_network(
        get_latest_per_minute(make_track_points(spark, fleet)), episodes_df
    )
    detected_lanes = collect_rows(network_df.where(col("feature") == "lane"), "lane_id")
    assert [lane["angle_deg"] for lane in detected_lanes] == pytest.approx(
        [30, 100], abs=1
    )
    assert [lane["length_km"] for lane in detected_lanes] == pytest.approx(
        [92, 92], abs=8
    )
    expected_widths = [
        4 * np.std(lane_offsets) / 1_000
        for lane_offsets in (offsets[:60], offsets[60:])
    ]
    assert [lane["width_km"] for lane in detected_lanes] == pytest.approx(
        expected_widths, abs=0.25
    )
    (detected_junction,) = collect_rows(network_df.where(col("feature") == "junction"))
    assert (
        detected_junction["start_lat"],
        detected_junction["start_lon"],
    ) == pytest.approx(place(*junction), abs=0.01)
    assert (detected_junction["angle_deg"], detected_junction["episodes"]) == (
        pytest.approx(70, abs=1),
        1,
    )
