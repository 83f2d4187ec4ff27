"""Tracks in large inputs are co-located without changing results or creating skewed partitions."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import input_file_name, lit

from closequarters.catalog import get_queries
from closequarters.operators import cleaning, reports, skew
from closequarters.operators.copies import collapse_duplicates
from closequarters.operators.proximity import SearchRadius
from closequarters.plans import sql
from closequarters.plans.inputs import Inputs
from closequarters.sources import scratch
from tests.comparison import assert_same_rows, run_sql
from tests.fleets import (
    CARGO,
    TUG,
    crossing,
    report,
    collect_rows,
    make_straight_track,
    write_tables,
)


@pytest.fixture(scope="module")
def spark(spark):
    """Yield a session where a few KB is a large input and 200 fixes per vessel-hour is a hot key."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "STORED_BYTES_PER_TASK", 4_000)
        patch.setattr(skew, "SORT_ROWS_PER_TASK", 1_000)
        patch.setattr(cleaning, "SAMPLE_ONE_IN", 2, raising=False)
        patch.setattr(cleaning, "CROWDED_HOUR_FIXES", 200, raising=False)
        yield session


def count_files_by_vessel(fixes_df) -> dict[int, int]:
    vessel_files_df = fixes_df.select("mmsi", input_file_name()).distinct()
    return dict(vessel_files_df.groupBy("mmsi").count().collect())


def test_per_area_search_writes_each_vessel_hour_to_one_file(
    spark, tmp_path, monkeypatch
):
    staged_dfs = []

    def stage_and_record(*args):
        staged_dfs.append(cleaning.stage_fixes(*args))
        return staged_dfs[-1]

    monkeypatch.setattr(reports, "stage_fixes", stage_and_record)
    areas = [(n, "Sound", "sea", 55.225, 14.245, n * 5_000.0) for n in (1, 2)]
    data_dir = write_tables(
        tmp_path, position_reports=crossing(1_800) * 2, watch_areas=areas
    )
    actual_rows = collect_rows(
        get_queries()["closest_incident_per_area"](spark, data_dir)
    )
    assert [(row["fixes"], row["encounters"]) for row in actual_rows] == [(84, 4)] * 2
    assert count_files_by_vessel(*staged_dfs) == {CARGO: 1, TUG: 1}


def test_staging_splits_only_skewed_hours_and_removes_all_duplicates(spark, tmp_path):
    skewed_reports = [report(CARGO, 0, north) for north in range(300)] + [
        report(CARGO, 0)
    ] * 300
    normal_reports = (
        make_straight_track(TUG, range(0, 600, 30), 0, vessel_name=None) * 2
    )
    inputs = Inputs(
        spark, write_tables(tmp_path, position_reports=skewed_reports + normal_reports)
    )
    fixes_df = inputs.staged_fixes()
    assert_same_rows(
        fixes_df.drop("fix_id"), collapse_duplicates(inputs.corrected_fixes())
    )
    assert fixes_df.select("fix_id").distinct().count() == 320
    file_counts = count_files_by_vessel(fixes_df)
    assert file_counts[TUG] == 1 and file_counts[CARGO] > 4


def test_consecutive_track_minutes_are_assigned_to_same_task(spark):
    minutes_df = spark.range(600).selectExpr(
        "timestamp_seconds(id * 60) AS ts", "1D lat", "1D lon"
    )
    task_col = SearchRadius(lit(1.0), lit(1.0), 0, 60).own_task(1_000)
    task_ids = [row[0] for row in minutes_df.select(task_col).collect()]
    assert len(set(task_ids[:10])) == 1 and len(set(task_ids)) > 50


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "name", ["detect_encounters", "encounters_with_filled_details", "proximity_pairs"]
)
def test_results_match_reference_sql(spark, awkward_dir, name):
    actual_df = get_queries()[name](spark, awkward_dir)
    assert_same_rows(actual_df, run_sql(sql.build_query(name), awkward_dir))
