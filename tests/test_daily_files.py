"""Tests for CSV ingestion, landing and incident detection. All test data is synthetic."""

from __future__ import annotations

import csv
from pathlib import Path

from closequarters.cli import main
from closequarters.jobs import publishing
from closequarters.jobs.incident_register import update_from_folder
from closequarters.jobs.landing import land_files, read_landed_reports
from closequarters.plans import sql
from closequarters.sources.daily_files import HEADER_TITLES, read_daily_folder
from closequarters.sources.store import Store
from tests.comparison import assert_same_rows, run_sql
from tests.fleets import (
    CARGO,
    SECONDS_PER_DAY,
    TUG,
    crossing,
    report,
    collect_rows,
    write_tables,
)

HEADER = "# Timestamp,MMSI,Latitude,Longitude,Navigational status,SOG,COG,Heading,Name,Ship type,Length"


def write_csv(path: Path, reports, variant: int = 0) -> None:
    columns = list(HEADER_TITLES)[:: -1 if variant else 1]
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        writer.writerow(HEADER_TITLES[column][-variant] for column in columns)
        writer.writerows([report[column] for column in columns] for report in reports)


def test_reports_round_trip_with_each_header_variant(spark, tmp_path):
    reports = [row | {"vessel_name": ' Å, "the" \\ship '} for row in crossing()]
    file_names = ["aisdk-2021-12-01.csv", "aisdk-2021-12-02 [a+b] 100%.csv"]
    for variant, name in enumerate(file_names):
        write_csv(tmp_path / name, reports, variant)
    expected = [
        {"file_name": name} | {c: row[c] for c in HEADER_TITLES}
        for name in file_names
        for row in reports
    ]
    actual_df = read_daily_folder(spark, str(tmp_path))
    assert collect_rows(actual_df, "file_name", "mmsi", "report_time") == expected


def test_reader_handles_malformed_rows_and_invalid_files(spark, tmp_path, caplog):
    lines = ['t,1,,,,,,,"",Tug,9,Other,x,x,,surplus', "", "   ", "t,2", HEADER]
    files = {
        "aisdk-2021-12-01.csv": "\ufeff"
        + "\n".join([f"{HEADER},Vessel type,a.b,name,", *lines]),
        "aisdk-2021-12-02.csv": HEADER.replace("SOG", "sog") + "\nt,3",
        "aisdk-2021-12-03.csv": "",
        "aisdk-2021-12-04.csv": HEADER,
        "AISDK-2021-12-05.csv": HEADER + "\nt,4",
        "aisdk-2021-12-06.csv.tmp": HEADER + "\nt,5",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    rows = collect_rows(read_daily_folder(spark, str(tmp_path)), "mmsi")
    actual = [(row["mmsi"], row["vessel_name"], row["ship_type"]) for row in rows]
    assert actual == [
        ("1", None, "Tug"),
        ("2", None, None),
        ("MMSI", "Name", "Ship type"),
    ]
    assert "refused aisdk-2021-12-02.csv: no column SOG" in caplog.text


def test_each_file_is_landed_once_across_failures_and_reruns(spark, tmp_path, stopped):
    input_dir = tmp_path / "inbox"
    store_dir = str(tmp_path / "raw")
    reports = crossing()
    input_dir.mkdir()
    assert land_files(Store(spark, store_dir), str(input_dir)).isEmpty()
    write_csv(input_dir / "aisdk-2021-12-02.csv", reports, variant=1)
    write_csv(input_dir / "notes.csv", reports)
    land_files(Store(spark, store_dir), str(input_dir))

    write_csv(input_dir / "aisdk-2021-12-01.csv", reports[:3])
    (input_dir / "aisdk-2021-12-03.csv").write_text("MMSI\n1\n")
    with stopped(store_dir):
        land_files(Store(spark, store_dir), str(input_dir))
    land_files(Store(spark, store_dir), str(input_dir))
    store = Store(spark, store_dir)
    version = store.version

    assert sorted(map(tuple, land_files(store, str(input_dir)).collect())) == [
        ("aisdk-2021-12-01.csv", "landed", 3, "Ship type"),
        ("aisdk-2021-12-02.csv", "landed", len(reports), "Vessel type"),
        ("aisdk-2021-12-03.csv", "refused", 0, None),
        ("notes.csv", "skipped", 0, None),
    ]
    assert store.version == version
    daily_counts = read_landed_reports(store).groupBy("file_date").count().collect()
    assert {file_date.day: count for file_date, count in daily_counts} == {
        1: 3,
        2: len(reports),
    }


def test_register_handles_out_of_order_files(spark, tmp_path, stopped):
    """The second file merges two episodes; the third only adds a fix to the merged window."""
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "register")
    input_dir.mkdir()
    batches = [
        (
            crossing(-500, 40, [0])
            + crossing(500, 20, [0])
            + crossing(3 * SECONDS_PER_DAY),
            [1, 1, 1],
        ),
        (crossing(0, 30, [0]) * 2, [6, 1]),
        ([report(CARGO, 1_000, 0, 2_000, sog=2)], [6, 1]),
    ]
    assert update_from_folder(spark, str(input_dir), output_dir).isEmpty()
    loaded_reports = []
    for i, (reports, expected_counts) in enumerate(batches):
        write_csv(input_dir / f"aisdk-2021-12-0{9 - i}.csv", reports, i % 2)
        if i == 1:
            with stopped(output_dir):
                update_from_folder(spark, str(input_dir), output_dir)
        register_df = update_from_folder(spark, str(input_dir), output_dir)
        assert [
            row["encounters"] for row in collect_rows(register_df, "start_ts")
        ] == expected_counts
        loaded_reports += reports
        data_dir = write_tables(tmp_path, position_reports=loaded_reports)
        assert_same_rows(
            register_df, run_sql(sql.build_query("incident_register"), data_dir)
        )
    assert collect_rows(register_df, "start_ts")[0]["min_sog_delta_a"] == -8

    version = Store(spark, output_dir).version
    assert main(["register", str(input_dir), output_dir]) == 0
    assert Store(spark, output_dir).version == version
    export_dir = str(tmp_path / "export")
    export_args = ["--output", export_dir, "--partition-by", "end_date"]
    assert main(["table", output_dir, "incidents", *export_args]) == 0
    assert spark.read.parquet(export_dir).count() == 2


def test_incident_command_publishes_closest_encounter_and_overwrites_on_rerun(
    spark, tmp_path, capsys
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    reports = [
        row | {"ship_type": "Undefined"}
        for row in crossing(0, 40) + crossing(SECONDS_PER_DAY, 20)
    ]
    for variant in range(2):
        write_csv(
            input_dir / f"aisdk-2021-12-0{variant + 1}.csv",
            reports[variant::2],
            variant,
        )
    tables = (publishing.APPROACHES, publishing.TRACKS, publishing.PROFILES)

    override_args = [
        "--override",
        f"{CARGO}=Cargo",
        "--override",
        f"{TUG}=Tug / Workboat",
    ]
    assert main(["incident", str(input_dir), output_dir, *override_args]) == 0
    assert f"V{TUG}" in capsys.readouterr().out
    store = Store(spark, output_dir)
    assert [store.read(table).count() for table in tables] == [1, 42, 241]
    assert [str(day) for day in store.dates(publishing.TRACKS)] == ["2021-12-03"]

    assert main(["incident", str(input_dir), output_dir]) == 0
    assert "No cargo ship and tug met" in capsys.readouterr().out
    assert [Store(spark, output_dir).read(table).count() for table in tables] == [
        0,
        0,
        0,
    ]


def test_incident_command_reports_error_when_no_file_matches(spark, tmp_path, capsys):
    write_csv(tmp_path / "aisdk-2022-01-01.csv", crossing())
    assert main(["incident", str(tmp_path), str(tmp_path / "output")]) == 1
    assert "matches aisdk-2021-12-*.csv" in capsys.readouterr().err


def test_landed_files_can_be_queried_with_custom_settings_and_no_overrides(
    spark, tmp_path
):
    write_csv(tmp_path / "aisdk-2021-12-02.csv", crossing(miss_m=200, seconds=[0]))
    raw_dir, data_dir, output_dir = (
        str(tmp_path / name) for name in ("raw", "tables", "found")
    )
    assert (
        main(
            [
                "land",
                str(tmp_path),
                raw_dir,
                "--output",
                f"{data_dir}/position_reports.parquet",
            ]
        )
        == 0
    )
    query_args = ["--hull-margin-m", "150", "--output", output_dir]
    assert main(["query", "encounter_report", data_dir, *query_args]) == 0
    assert [row["sep_m"] for row in spark.read.parquet(output_dir).collect()] == [200.1]


def test_query_and_table_commands(spark, awkward_dir, tmp_path, capsys):
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "counts")
    assert (
        main(
            [
                "query",
                "report_quarantine",
                awkward_dir,
                "--store-dir",
                store_dir,
                "--output",
                output_dir,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_dir).filter("verdict = 'bad_speed'").count()
    assert main(["table", store_dir, "quarantine"]) == 0
    assert "verdict" in capsys.readouterr().out
    assert main(["table", store_dir, "missing"]) == 1
    assert main(["query", "track_points", awkward_dir, "--store-dir", store_dir]) == 1
