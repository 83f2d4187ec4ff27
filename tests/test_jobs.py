"""Tests for incremental jobs: late-arriving data, idempotency and failure recovery."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from closequarters import Settings
from closequarters.jobs import (
    backfill,
    encounter_register,
    fix_load,
    publishing,
    quarantine,
    vessel_directory,
)
from closequarters.jobs.deliveries import get_loaded_deliveries
from closequarters.jobs.history import FIXES
from closequarters.plans import sql, stored
from closequarters.plans.inputs import Inputs
from closequarters.sources.store import Store
from tests.comparison import assert_same_rows, run_sql
from tests.fleets import (
    CARGO,
    SECONDS_PER_DAY,
    TUG,
    at,
    make_edge_case_reports,
    make_dataframe,
    report,
    collect_rows,
    write_tables,
)

pytestmark = pytest.mark.side_by_side


def test_stored_fixes_match_full_recompute_after_every_run(spark, tmp_path, stopped):
    store = Store(spark, str(tmp_path / "store"))
    reports = make_edge_case_reports()
    for day in (-1, 1, 30):
        delivered = [
            row
            for row in reports
            if row["file_date"] <= at(day * SECONDS_PER_DAY).date()
        ]
        if day == 1:
            with stopped(store.path):
                fix_load.load_fixes(store, make_dataframe(spark, delivered))
        fix_load.load_fixes(store, make_dataframe(spark, delivered))
        expected = run_sql(
            sql.build_query("clean_positions"),
            write_tables(tmp_path, position_reports=delivered),
        )
        assert_same_rows(store.read(FIXES).drop("file_date", "report_date"), expected)

    version = store.version
    assert fix_load.load_fixes(store, make_dataframe(spark, reports)) == []
    assert store.version == version
    files = {(row["file_date"], row["source_file"]) for row in reports}
    assert sorted(map(tuple, get_loaded_deliveries(store).collect())) == sorted(files)


@pytest.mark.parametrize(
    "job",
    [
        stored.daily_fix_load,
        stored.daily_encounter_upsert,
        stored.vessel_directory_upsert,
    ],
)
def test_new_source_file_for_loaded_dates_is_merged(spark, tmp_path, job):
    reports = make_edge_case_reports()
    tagged_reports = [
        row | {"source_file": f"feed-{n % 2}.csv"} for n, row in enumerate(reports)
    ]
    for delivered in (tagged_reports[::2], tagged_reports):
        data_dir = write_tables(tmp_path, position_reports=delivered)
        actual_df = job(spark, data_dir, store_dir=str(tmp_path / "store"))
    assert_same_rows(actual_df, run_sql(sql.build_query(job.__name__), data_dir))


def test_late_fixes_create_encounter_and_clear_sharp_turn_flag(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))

    def upsert_and_read(*reports):
        encounter_register.update_register(store, make_dataframe(spark, reports))
        entries = collect_rows(store.read(encounter_register.REGISTER))
        return [
            (entry["encounters"], entry["sharp_turn"], entry["first_known"].day)
            for entry in entries
        ]

    assert (
        upsert_and_read(
            report(CARGO, 0, cog=10), report(CARGO, 5 * SECONDS_PER_DAY, cog=90)
        )
        == []
    )
    first_day_dirs = store.folders(FIXES, [at(0).date()])
    assert upsert_and_read(
        report(TUG, 5 * SECONDS_PER_DAY, 20, ship_type="Tug", cog=0, days_late=3)
    ) == [(1, True, 10)]
    assert upsert_and_read(report(CARGO, 2 * SECONDS_PER_DAY, cog=85, days_late=9)) == [
        (1, False, 10)
    ]
    assert store.folders(FIXES, [at(0).date()]) == first_day_dirs


def test_register_rejects_across_buckets_setting(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    with pytest.raises(ValueError, match="clock minute"):
        encounter_register.update_register(
            store, make_dataframe(spark, []), settings=Settings(across_buckets=True)
        )


def test_late_report_fills_missing_fields_without_overwriting_newer_values(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "store"))
    newer = report(CARGO, 100, vessel_name=" New ", ship_type=" ", vessel_length=0)
    older = report(
        CARGO,
        0,
        500_000,
        vessel_name="Old",
        ship_type="Tug",
        vessel_length=30,
        days_late=2,
    )
    for delivery in (newer, older, older):
        vessel_directory.update_directory(store, make_dataframe(spark, [delivery]))
    (entry,) = collect_rows(vessel_directory.read_directory(store))
    assert tuple(entry.values()) == (CARGO, "New", "Tug", 30, at(0), at(100), 2)


def test_backfill_is_idempotent_and_reversible(spark, tmp_path, awkward_dir):
    store = Store(spark, str(tmp_path / "store"))
    inputs = Inputs(spark, awkward_dir)

    def read_encounters():
        return store.read(backfill.ENCOUNTERS).drop("encounter_date").toArrow()

    backfill.store_encounters(store, inputs.reports)
    original_encounters = read_encounters()
    assert backfill.backfill_overrides(store, inputs.overrides).count()
    assert_same_rows(
        read_encounters(), run_sql(sql.build_query("detect_encounters"), awkward_dir)
    )

    version = store.version
    assert backfill.backfill_overrides(store, inputs.overrides).isEmpty()
    assert store.version == version

    backfill.backfill_overrides(store, inputs.overrides.limit(0))
    assert_same_rows(read_encounters(), original_encounters)


def test_every_report_is_routed_unchanged_to_exactly_one_table(
    spark, tmp_path, awkward_dir
):
    store = Store(spark, str(tmp_path / "store"))
    inputs = Inputs(spark, awkward_dir)
    quarantine.validate_and_route_reports(store, inputs.reports)
    accepted_df = store.read("accepted")
    rejected_df = store.read("quarantine")
    assert_same_rows(accepted_df.union(rejected_df).drop("verdict"), inputs.reports)
    assert accepted_df.count() == inputs.fixes().count()
    assert rejected_df.filter(col("verdict") == "accepted").isEmpty()


def test_publish_retry_after_failure_writes_each_row_once(
    spark, tmp_path, month_dir, stopped
):
    store = Store(spark, str(tmp_path / "store"))
    search = Inputs(spark, month_dir).search()
    with stopped(store.path):
        publishing.publish(store, search)
    publishing.publish(store, search)
    query_by_table = {
        publishing.TRACKS: "encounter_tracks",
        publishing.PROFILES: "separation_profiles",
        publishing.APPROACHES: "reconstruct_encounters",
    }
    for table, query in query_by_table.items():
        assert_same_rows(
            store.read(table).drop("encounter_date"),
            run_sql(sql.build_query(query), month_dir),
        )
