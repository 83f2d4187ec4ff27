"""Tests for shuffle, sort and write counts, and for bounded task size as input grows."""

from __future__ import annotations

import random
import re
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id, timestamp_seconds

from closequarters.catalog import get_queries
from closequarters.jobs import encounter_register, fix_load
from closequarters.jobs.incident_register import update_from_folder
from closequarters.models import forecast
from closequarters.operators import skew
from closequarters.operators.intervals import TimeWindows
from closequarters.operators.proximity import SearchRadius, grid_join
from closequarters.sources.daily_files import HEADER_TITLES
from closequarters.sources.store import Store
from closequarters.streaming import encounters, positions, tracks
from tests.fleets import (
    CARGO,
    at,
    crossing,
    make_dataframe,
    collect_rows,
    make_straight_track,
    write_tables,
)
from tests.test_streaming import StreamHarness

pytestmark = pytest.mark.side_by_side


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\bExchange .*", plan)


@pytest.fixture(scope="module")
def watched(spark):
    """Yield a factory that returns a new session and the DataFrames it writes, by table name."""
    original_write = DataFrameWriter.parquet
    writes = defaultdict(lambda: defaultdict(list))

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        table = re.sub(r".*/(table=)?|-[0-9a-f]{32}$", "", path)
        writes[writer._df.sparkSession.conf.get("test.watch", "")][table].append(
            writer._df
        )
        original_write(writer, path)

    def create_tracked_session():
        session = spark.newSession()
        session_id = uuid.uuid4().hex
        session.conf.set("test.watch", session_id)
        return session, writes[session_id]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield create_tracked_session


def test_turn_alerts_shuffle_only_motion_columns(watched, tmp_path):
    spark, writes = watched()
    StreamHarness(spark, tmp_path, tracks.turn_alerts).deliver(*crossing())
    assert [find_shuffles(plan_of(df)) for df in writes["fixes"]] == [[]]
    assert "name" not in writes["resequenced"][0].columns


def test_forecast_examples_use_one_shuffle_and_no_join(watched, awkward_dir):
    spark, writes = watched()
    get_queries()["position_forecast"](spark, awkward_dir)
    (plan,) = map(plan_of, writes["examples"])
    assert len(find_shuffles(plan)) == 1 and "Join" not in plan


def test_normal_equations_are_summed_across_partitions(spark):
    examples_df = make_dataframe(
        spark, [(1, 62, 2, 84), (3, 6, 0, 0)], "a double, b double, c double, d double"
    )
    sums = forecast._compute_normal_equations(examples_df.repartition(3), [2.0])
    assert sums.tolist() == [[10.25, 75.5], [75.5, 2761.0]]


@pytest.mark.parametrize("seconds", [0, 5])
def test_grid_join_matches_once_across_blocks_without_shuffling_by_cell(spark, seconds):
    rng = random.Random(1)
    rows = [
        (n, rng.randrange(-9, 9), rng.uniform(-3, 3), rng.uniform(45, 51))
        for n in range(300)
    ]
    df = make_dataframe(spark, rows, "mmsi bigint, t bigint, lat double, lon double")
    df = df.withColumn("ts", timestamp_seconds("t"))
    joined_df = grid_join(df, df, df, SearchRadius(lit(1.0), lit(1.0), seconds, 15))
    assert not any(
        "grid_lat" in shuffle for shuffle in find_shuffles(plan_of(joined_df))
    )
    assert sorted(map(tuple, joined_df.select("mmsi_p", "mmsi_h").collect())) == [
        (left[0], right[0])
        for left in rows
        for right in rows
        if left != right
        and abs(left[2] - right[2]) <= 1
        and abs(left[3] - right[3]) <= 1
        if (
            abs(left[1] - right[1]) <= seconds
            if seconds
            else left[1] // 15 == right[1] // 15
        )
    ]


def test_pass_detection_reuses_exchange_for_both_join_sides(spark, tmp_path):
    data_dir = write_tables(tmp_path, position_reports=crossing())
    passes_df = get_queries()["passes_between_reports"](spark, data_dir)
    assert len(passes_df.collect()) == 1
    assert "ReusedExchange" in plan_of(passes_df)


def test_pass_detection_stores_unsplit_segments_and_uses_exact_speeds(
    watched, tmp_path
):
    spark, writes = watched()
    reports = [
        row
        for cpa_s, sog in ((0, 6.9), (3_600, 7.1))
        for mmsi, cog in ((CARGO, 90), (CARGO + 1, 0))
        for row in make_straight_track(
            mmsi, (cpa_s - 100, cpa_s + 100), cog, sog, through=(cpa_s, 0, 0)
        )
    ]
    data_dir = write_tables(tmp_path, position_reports=reports)
    (detected_pass,) = collect_rows(
        get_queries()["passes_between_reports"](spark, data_dir)
    )
    assert detected_pass["cpa_ts"] == at(3_600)
    assert sum(df.count() for dfs in writes.values() for df in dfs) == 4


def test_register_prunes_unused_columns_before_pairing_fixes(watched, tmp_path):
    spark, writes = watched()
    encounter_register.update_register(
        Store(spark, str(tmp_path)), make_dataframe(spark, crossing())
    )
    assert not {"nav_status", "heading_raw", "prev_cog"} & set(
        writes["fixes"][-1].columns
    )


def test_accepted_and_quarantined_reports_are_written_without_a_sort(
    watched, awkward_dir
):
    spark, writes = watched()
    get_queries()["report_quarantine"](spark, awkward_dir)
    plans = list(map(plan_of, writes["accepted"] + writes["quarantine"]))
    assert len(plans) == 2 and not any(
        find_shuffles(plan) or "Sort" in plan for plan in plans
    )


def test_clean_fixes_shuffles_once_per_batch(watched, tmp_path):
    spark, writes = watched()
    stream = StreamHarness(spark, tmp_path, positions.clean_fixes)
    for _ in range(2):
        stream.deliver(*crossing())
    assert [len(find_shuffles(plan_of(df))) for df in writes["fixes"]] == [1, 1]
    assert Store(spark, stream.path).read("fixes").count() == len(crossing())


def test_shared_mmsi_fixes_are_replicated_to_cells_after_shuffle(watched, tmp_path):
    spark, writes = watched()
    vessel_tracks = [
        make_straight_track(CARGO, range(0, 360, 60), 90, through=(0, north, 0))
        for north in (0, 9_000)
    ]
    data_dir = write_tables(
        tmp_path, position_reports=vessel_tracks[0] + vessel_tracks[1]
    )
    trails_df = get_queries()["shared_id_boats"](spark, data_dir)
    assert [row.fixes for row in trails_df.collect()] == [6, 6]
    assert not any(
        "cell_north" in shuffle
        for shuffle in find_shuffles(plan_of(writes["links"][0]))
    )


def test_encounter_alerts_write_fixes_without_a_shuffle(watched, tmp_path):
    spark, writes = watched()
    StreamHarness(spark, tmp_path, encounters.encounter_alerts).deliver(*crossing())
    assert not find_shuffles(plan_of(writes["fixes"][0]))


def test_load_fixes_writes_without_an_extra_shuffle(watched, tmp_path):
    spark, writes = watched()
    fix_load.load_fixes(Store(spark, str(tmp_path)), make_dataframe(spark, crossing()))
    (stored_df,) = writes["fixes"]
    assert not find_shuffles(plan_of(stored_df))


def test_large_window_set_prefilters_rows_with_broadcast_semi_join(spark):
    events_df = spark.range(400_000).selectExpr(
        "id AS mmsi", "timestamp_seconds(0) AS ts_a"
    )
    df = spark.range(399_900, 410_000).selectExpr(
        "id AS mmsi", "timestamp_seconds(id % 9) AS ts"
    )
    filtered_df = TimeWindows(events_df, "ts_a", 600, 600).narrow(df)
    assert re.search(r"BroadcastHashJoin \[pmod.*LeftSemi", plan_of(filtered_df))
    assert sorted(row.mmsi for row in filtered_df.collect()) == list(
        range(399_900, 400_000)
    )


def test_triage_materialises_histories_once_with_pruned_columns(watched, awkward_dir):
    spark, writes = watched()
    get_queries()["episode_triage"](spark, awkward_dir)
    (histories_df,) = writes["histories"]
    assert "nav_status" not in histories_df.columns


def test_backfill_searches_do_not_shuffle_fixes_by_cell(watched, awkward_dir):
    spark, writes = watched()
    get_queries()["override_backfill"](spark, awkward_dir)
    shuffles = [
        shuffle for df in writes["matches"] for shuffle in find_shuffles(plan_of(df))
    ]
    assert shuffles and not any("grid_lat" in shuffle for shuffle in shuffles)


def test_per_area_search_does_not_shuffle_fixes_by_cell(watched, awkward_dir):
    spark, writes = watched()
    get_queries()["closest_incident_per_area"](spark, awkward_dir)
    shuffles = [
        shuffle for df in writes["matches"] for shuffle in find_shuffles(plan_of(df))
    ]
    assert shuffles and not any("grid_lat" in shuffle for shuffle in shuffles)


def test_lane_samples_use_one_shuffle(watched, tmp_path):
    spark, writes = watched()
    data_dir = write_tables(tmp_path, position_reports=crossing())
    get_queries()["shipping_lane_network"](spark, data_dir)
    assert len(find_shuffles(plan_of(writes["lane-samples"][0]))) == 1


def test_fixes_from_files_are_written_without_pre_aggregation(watched, tmp_path):
    spark, writes = watched()
    lines = [[titles[0] for titles in HEADER_TITLES.values()]]
    lines += [[row[column] or "" for column in HEADER_TITLES] for row in crossing()]
    (tmp_path / "aisdk-2021-12-02.csv").write_text("\n".join(map(",".join, lines)))
    assert (
        update_from_folder(spark, str(tmp_path), str(tmp_path / "register")).count()
        == 1
    )
    assert not find_shuffles(plan_of(writes["fixes"][0]))


@pytest.fixture(scope="module")
def few_rows_per_task():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SORT_ROWS_PER_TASK", 2_000)
        yield skew.SORT_ROWS_PER_TASK


def count_result_partitions(spark, tmp_path, query: str, num_reports: int) -> int:
    reports = [
        row
        for n in range(num_reports // 100)
        for row in make_straight_track(CARGO + n, range(100), 90)
    ]
    result_df = get_queries()[query](
        spark, write_tables(tmp_path, position_reports=reports)
    )
    return result_df.select(spark_partition_id()).distinct().count()


def test_despiking_partition_count_scales_with_input(
    spark, tmp_path, few_rows_per_task
):
    assert (
        count_result_partitions(
            spark, tmp_path, "despiked_tracks", 4 * few_rows_per_task
        )
        == 4
    )


def test_simplification_partition_count_scales_with_input(
    spark, tmp_path, few_rows_per_task
):
    assert (
        count_result_partitions(
            spark, tmp_path, "simplified_tracks", 4 * few_rows_per_task
        )
        == 4
    )


def test_smoothing_partition_count_scales_with_input(
    spark, tmp_path, few_rows_per_task
):
    assert (
        count_result_partitions(
            spark, tmp_path, "smoothed_tracks", 4 * few_rows_per_task
        )
        == 4
    )


def test_cross_minute_search_does_not_shuffle_fixes_by_cell(watched, awkward_dir):
    spark, writes = watched()
    get_queries()["encounters_across_minutes"](spark, awkward_dir)
    shuffles = [
        shuffle for df in writes["matches"] for shuffle in find_shuffles(plan_of(df))
    ]
    assert shuffles and not any("grid_lat" in shuffle for shuffle in shuffles)
