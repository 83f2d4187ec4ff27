"""Tests that incremental I/O scales with the incoming batch, not with the stored history."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from closequarters.jobs import encounter_register, fix_load
from closequarters.jobs.history import FIXES, read_time_spans
from closequarters.operators.spans import to_instant_spans
from closequarters.plans import sql
from closequarters.sources.store import Store
from closequarters.streaming import encounters, positions, tracks
from tests.comparison import assert_same_rows, run_sql
from tests.fleets import (
    CARGO,
    SECONDS_PER_DAY,
    at,
    crossing,
    make_dataframe,
    report,
    write_tables,
)
from tests.test_streaming import StreamHarness

pytestmark = pytest.mark.side_by_side

DAYS, NOON = 8, SECONDS_PER_DAY // 2


def make_fleet() -> list[dict]:
    """Build reports for 20 vessel pairs that each meet once a day, staggered by 15 minutes."""
    return [
        row | {"mmsi": str(int(row["mmsi"]) + 2 * pair)}
        for day in range(DAYS)
        for pair in range(20)
        for row in crossing(
            day * SECONDS_PER_DAY + NOON + 900 * pair, seconds=range(-120, 121, 30)
        )
    ]


def late_report(day: int) -> dict:
    return report(
        CARGO,
        day * SECONDS_PER_DAY + NOON + 5,
        0,
        20,
        days_late=1,
        cog=140,
        source_file="late",
    )


def list_data_files(path: str) -> set[Path]:
    return set(Path(path.removeprefix("file:")).glob("version=*/**/*.parquet"))


def count_rows(files) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def corrupt_old_partitions(path: str) -> set[Path]:
    """Corrupt all but the last two date partitions so that reading an older one fails."""
    for file in list_data_files(path):
        if file.parent.name.partition("=")[2] < str(
            at((DAYS - 2) * SECONDS_PER_DAY).date()
        ):
            file.write_text("spoiled for the test")
    return list_data_files(path)


@pytest.mark.parametrize(
    "job",
    [
        *(positions.clean_fixes, positions.vessel_states, positions.area_traffic),
        *(encounters.encounter_alerts, encounters.reconstructions),
        *(tracks.turn_alerts, tracks.silence_alerts, tracks.voyages),
    ],
)
def test_single_report_batch_skips_old_partitions_and_writes_few_rows(
    spark, tmp_path, job
):
    areas_df = make_dataframe(
        spark, [(1, "Bay", "sea", 55.225, 14.245, 5_000.0)], "watch_areas"
    )
    stream = StreamHarness(
        spark, tmp_path, job, *([areas_df] if job is positions.area_traffic else [])
    )
    stream.deliver(*make_fleet())
    existing_files = corrupt_old_partitions(stream.path)
    version = Store(spark, stream.path).version
    stream.deliver(late_report(DAYS - 1))
    assert Store(spark, stream.path).version > version
    assert count_rows(list_data_files(stream.path) - existing_files) <= 8


def test_single_report_register_update_skips_old_partitions_and_writes_few_rows(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    encounter_register.update_register(store, make_dataframe(spark, make_fleet()))
    existing_files = corrupt_old_partitions(store.path)
    encounter_register.update_register(
        store, make_dataframe(spark, [late_report(DAYS - 1)])
    )
    assert 1 <= count_rows(list_data_files(store.path) - existing_files) <= 8


def test_daily_loads_match_full_batch_with_low_write_amplification(spark, tmp_path):
    store, reports = Store(spark, str(tmp_path / "store")), make_fleet()
    reports += map(late_report, range(DAYS - 1))
    for day in sorted({row["file_date"] for row in reports}):
        fix_load.load_fixes(
            store, make_dataframe(spark, [r for r in reports if r["file_date"] == day])
        )
    data_dir = write_tables(tmp_path, position_reports=reports)
    expected = run_sql(sql.build_query("clean_positions"), data_dir)
    assert_same_rows(store.read(FIXES).drop("file_date", "report_date"), expected)
    assert count_rows(list_data_files(store.path)) < 1.5 * len(expected)


def test_read_time_spans_pushes_down_filters_and_keeps_all_rows_with_many_spans(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    fix_load.load_fixes(store, make_dataframe(spark, make_fleet()))
    single_span_df = read_time_spans(
        store,
        FIXES,
        to_instant_spans(make_dataframe(spark, [(at(NOON),)], "ts timestamp")),
    )
    assert len(single_span_df.collect()) == 2
    plan = single_span_df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts" in plan.partition("PushedFilters")[2]
    assert len(single_span_df.inputFiles()) == 1
    assert read_time_spans(
        store, FIXES, to_instant_spans(store.read(FIXES))
    ).count() == len(make_fleet())
