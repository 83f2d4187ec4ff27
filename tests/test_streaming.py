"""Streaming jobs restart after each input batch and must correct results when late data arrives."""

from __future__ import annotations

import itertools

import pyarrow.parquet as pq
import pytest

from closequarters.cli import main
from closequarters.jobs.history import FIXES
from closequarters.sources.store import Store
from closequarters.sources.tables import SCHEMAS
from closequarters.streaming import encounters, positions, tracks
from closequarters.streaming.feed import run_available_now, read_report_stream
from tests.fleets import (
    CARGO,
    SECONDS_PER_DAY,
    THIRD,
    TUG,
    make_arrow_table,
    at,
    crossing,
    make_dataframe,
    report,
    collect_rows,
    write_tables,
)

pytestmark = pytest.mark.side_by_side


class StreamHarness:
    """Run a streaming job on an input directory, restarting from its checkpoint for each batch."""

    def __init__(self, spark, base_dir, job, *job_args):
        self.spark = spark
        self.job = job
        self.arguments = job_args
        self.inbox = base_dir / "inbox"
        self.path = str(base_dir / "store")
        self.numbers = itertools.count()
        self.inbox.mkdir()

    def deliver(self, *reports) -> None:
        if reports:
            batch = make_arrow_table(reports, SCHEMAS["position_reports"])
            pq.write_table(batch, self.inbox / f"{next(self.numbers)}.parquet")
        run_available_now(
            self.job(
                read_report_stream(self.spark, str(self.inbox)),
                self.path,
                *self.arguments,
            )
        )

    def table(self, name, *columns) -> list[tuple]:
        df = Store(self.spark, self.path).read(name).select(*columns)
        return [tuple(row.values()) for row in collect_rows(df, columns[0])]


def test_clean_fixes_deduplicates_and_quarantines_late_reports(
    spark, tmp_path, stopped
):
    harness = StreamHarness(spark, tmp_path, positions.clean_fixes)
    with stopped(harness.path, "after commit"):
        harness.deliver(*[report(CARGO, 0, cog=None)] * 2)
    harness.deliver(
        *[
            report(CARGO, second, cog=None, days_late=days_late)
            for second, days_late in ((0, 2), (1, 2), (2, 3))
        ]
    )
    assert harness.table(FIXES, "ts") == [(at(0),), (at(1),)]
    assert harness.table(positions.UNTIMELY, "ts") == [(at(2),)]


@pytest.mark.parametrize("moment", ["before commit", "after commit"])
def test_vessel_state_counts_fixes_once_and_keeps_latest_fix(
    spark, tmp_path, stopped, moment
):
    harness = StreamHarness(spark, tmp_path, positions.vessel_states)
    with stopped(harness.path, moment):
        harness.deliver(
            report(CARGO, 50, vessel_name=""), report(TUG, 9, vessel_name=None)
        )
    harness.deliver(report(CARGO, 0, vessel_name="Åsa", days_late=20))
    assert harness.table(positions.VESSELS, "mmsi", "label", "ts", "fixes") == [
        (CARGO, "Åsa", at(50), 2),
        (TUG, f"MMSI {TUG}", at(9), 1),
    ]


def test_area_traffic_windows_include_reports_at_max_allowed_lateness(spark, tmp_path):
    areas_df = make_dataframe(
        spark, [(1, "Bay", "sea", 55.225, 14.245, 1_000.0)], "watch_areas"
    )
    harness = StreamHarness(spark, tmp_path, positions.area_traffic, areas_df)
    harness.deliver(
        report(CARGO, 0, sog=4),
        report(THIRD, 3 * SECONDS_PER_DAY - 1),
        report(TUG, 0, 900, 900),
    )
    harness.deliver(
        report(CARGO, 0, sog=4, days_late=2), report(TUG, 599, sog=10, days_late=2)
    )
    windows = harness.table(
        positions.WINDOWS, "window_start", "reports", "vessels", "mean_sog"
    )
    assert windows[:2] == [(at(-600), 3, 2, 6), (at(0), 3, 2, 6)]


def test_encounter_alert_requires_both_fixes_and_updates_to_closest_pair(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, encounters.encounter_alerts)
    harness.deliver(report(TUG, 5, ship_type="Tug", cog=0))
    assert harness.table(encounters.ALERTS, "ts_a") == []
    harness.deliver(report(CARGO, 10, 100, days_late=1))
    assert harness.table(encounters.ALERTS, "ts_a", "within_limit") == [(at(10), False)]
    harness.deliver(
        report(CARGO, 20, 30, days_late=2), report(CARGO, 30, 1, days_late=3)
    )
    assert harness.table(encounters.ALERTS, "ts_a", "within_limit") == [(at(20), True)]


def test_reconstruction_is_recomputed_when_next_day_data_completes_window(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, encounters.reconstructions)
    columns = ("ts_a", "refinable", "cpa_ts")
    harness.deliver(*crossing(miss_m=51.44, seconds=[-5]))
    assert harness.table(encounters.RECONSTRUCTIONS, *columns) == [
        (at(-5), False, at(-5))
    ]
    harness.deliver(*crossing(miss_m=51.44, seconds=[595]))
    assert harness.table(encounters.RECONSTRUCTIONS, *columns) == [
        (at(-5), True, at(5))
    ]


def test_late_fix_retracts_next_day_turn_alert(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, tracks.turn_alerts)
    harness.deliver(report(CARGO, -100, cog=0), report(CARGO, 100, cog=20))
    assert harness.table(tracks.TURN_ALERTS, "ts", "turn_deg") == [(at(100), 20)]
    harness.deliver(report(CARGO, -50, cog=10, days_late=2))
    assert harness.table(tracks.TURN_ALERTS, "ts") == []


def test_silence_alert_is_opened_closed_and_retracted(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, tracks.silence_alerts)
    steps = [
        ([report(CARGO, -300), report(TUG, 300, sog=0)], []),
        ([report(TUG, 301, sog=0)], [(at(-300), None)]),
        ([report(CARGO, 800, sog=0)], [(at(-300), at(800))]),
        ([report(CARGO, 300, days_late=1)], []),
    ]
    for batch, expected_alerts in steps:
        harness.deliver(*batch)
        assert (
            harness.table(tracks.SILENCE_ALERTS, "last_ts", "resumed_ts")
            == expected_alerts
        )


def test_late_fix_merges_two_voyages(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, tracks.voyages)
    columns = ("start_ts", "end_ts", "fixes")
    harness.deliver(
        *[report(CARGO, second) for second in (-SECONDS_PER_DAY, -1_800, 1_800)]
    )
    assert len(harness.table(tracks.VOYAGES, *columns)) == 3
    harness.deliver(report(CARGO, 0, days_late=2))
    assert harness.table(tracks.VOYAGES, *columns) == [
        (at(-SECONDS_PER_DAY), at(-SECONDS_PER_DAY), 1),
        (at(-1_800), at(1_800), 3),
    ]


def test_stream_command_applies_type_overrides_from_data_dir(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    store_path = str(tmp_path / "store")
    input_dir.mkdir()
    pq.write_table(
        make_arrow_table(crossing(), SCHEMAS["position_reports"]),
        input_dir / "1.parquet",
    )
    data_dir = write_tables(tmp_path, type_overrides=[(TUG, "Pilot")])
    assert main(["stream", "vessel_states", str(input_dir), data_dir, store_path]) == 0
    vessels = collect_rows(Store(spark, store_path).read(positions.VESSELS), "mmsi")
    assert [vessel["vessel_type"] for vessel in vessels] == ["Cargo", "Pilot"]
