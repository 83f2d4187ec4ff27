"""Builders for small test datasets. All vessels, reports, notices and bad values are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from closequarters.sources.tables import SCHEMAS

MIDNIGHT = datetime(2021, 12, 2, tzinfo=UTC)
SECONDS_PER_DAY = 86_400
CARGO = 210_000_000
TUG = 210_000_001
THIRD = 210_000_002

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(second: float) -> datetime:
    """Return the timestamp ``second`` seconds after ``MIDNIGHT``."""
    return MIDNIGHT + timedelta(seconds=second)


def place(north_m: float, east_m: float) -> tuple[float, float]:
    """Convert offsets in metres from the default region's centre to (latitude, longitude)."""
    return 55.225 + north_m / 111_132, 14.245 + east_m / (
        111_132 * math.cos(math.radians(55.225))
    )


def report(
    mmsi: object,
    second: int,
    north_m: float = 0,
    east_m: float = 0,
    days_late: int = 0,
    **overrides,
) -> dict:
    """Build a raw position report, by default for a cargo ship heading east at ten knots."""
    lat, lon = place(north_m, east_m)
    file_date = at(second + days_late * SECONDS_PER_DAY).date()
    row = {
        "mmsi": mmsi,
        "report_time": f"{at(second):%d/%m/%Y %H:%M:%S}",
        "latitude": f"{lat:.8f}",
        "longitude": f"{lon:.8f}",
        "nav_status": "Under way using engine",
        "sog": 10,
        "cog": 90,
        "heading": None,
        "vessel_name": f"V{mmsi}",
        "ship_type": "Cargo",
        "vessel_length": 90,
        "source_file": f"{file_date}.csv",
        **overrides,
    }
    string_fields = {
        name: None if value is None else str(value) for name, value in row.items()
    }
    return string_fields | {"file_date": file_date}


def make_straight_track(
    mmsi: int,
    seconds: Iterable[int],
    cog: float,
    sog: float = 10,
    through: tuple[float, float, float] = (0, 0, 0),
    **overrides,
) -> list[dict]:
    """Build reports along a straight track that passes ``through`` (second, north, east)."""
    ref_second, north, east = through
    speed = sog * 1852 / 3600
    angle = math.radians(cog)
    displacements = [(second, speed * (second - ref_second)) for second in seconds]
    return [
        report(
            mmsi,
            second,
            north + distance_m * math.cos(angle),
            east + distance_m * math.sin(angle),
            sog=sog,
            cog=cog,
            **overrides,
        )
        for second, distance_m in displacements
    ]


def crossing(
    crossing_second: int = 0,
    miss_m: float = 20,
    seconds: Sequence[int] = range(-300, 301, 30),
) -> list[dict]:
    """Build crossing tracks for an eastbound cargo ship and a northbound tug.

    The tug is ``miss_m`` metres east of the cargo ship at ``crossing_second``.
    """
    times = [crossing_second + second for second in seconds]
    tug_track = make_straight_track(
        TUG,
        times,
        0,
        through=(crossing_second, 0, miss_m),
        ship_type="Tug",
        vessel_length=30,
    )
    return (
        make_straight_track(CARGO, times, 90, through=(crossing_second, 0, 0))
        + tug_track
    )


def make_arrow_table(rows: Sequence[dict | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a Spark DDL schema string."""
    fields = [field.split() for field in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, rows: Sequence[dict | tuple], schema: str = "position_reports"
) -> DataFrame:
    """Build a DataFrame from rows; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(rows, SCHEMAS.get(schema, schema)))


def collect_rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps, sorted by ``sort_columns``."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def write_tables(output_dir: Path, **tables: Sequence[dict | tuple]) -> str:
    """Write every input table to ``output_dir`` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_reports(seed: int = 0) -> list[dict]:
    """Generate reports with boundary values, malformed fields, duplicates and late arrivals.

    Many are clustered in one small area around midnight.
    """
    rng = random.Random(seed)
    ship_types = [
        "Cargo",
        "TUG ",
        "Cargo tug",
        "Towing",
        None,
        "General cargo",
        "Tanker",
        "cargo tug",
        "Tug",
    ]
    report_intervals = [0, 0, 1, 5, 20, 20, 20, 30, 59, 60, 61, 120] * 4 + [600, 601]
    reports = []
    for i, primary_type in enumerate(ship_types):
        for start, end in (
            (-1_500, 1_200),
            (3 * SECONDS_PER_DAY + 3_300, 3 * SECONDS_PER_DAY + 3_900),
        ):
            second = start + rng.randrange(300)
            while second < end:
                reports.append(
                    report(
                        CARGO + i,
                        second,
                        rng.uniform(-350, 350),
                        rng.uniform(-350, 350),
                        days_late=rng.choice([0] * 12 + [-1, 1, 2, 3, 4]),
                        sog=rng.choice([0, 0.4, 1, 2, 6.9, 7, 7.1, 10, 14, 50, 50.1]),
                        cog=rng.choice([None, 0, 15, 90, 200.5, 345, 360, 409.5]),
                        heading=rng.choice([None, -1, 0, 36, 37, 180, 324, 360, 511]),
                        vessel_name=rng.choice([None, "", " ", "Åsa", "åsa ", f"V{i}"]),
                        ship_type=rng.choice([primary_type] * 8 + [None, ""]),
                        vessel_length=rng.choice([None, "x", -40, 0, 30, 90, 300]),
                    )
                )
                second += rng.choice(report_intervals)

    for i in range(6):
        berth = (20_000 + 500 * i, 20_000 + 300 * (i % 4))
        for second in range(-1_800, 1_800, rng.choice([150, 200, 300])):
            jittered_position = [metres + rng.uniform(-5, 5) for metres in berth]
            speed = rng.choice([0, 0.1, 0.4] * 4 + [0.5])
            reports.append(
                report(
                    300_000_000 + i,
                    second,
                    *jittered_position,
                    sog=speed,
                    cog=rng.randrange(360),
                )
            )
    for i in range(2):
        reports += make_straight_track(
            400_000_000 + i, range(-900, 900, 45), 45, 8, (0, -30_000, 80 * i)
        )
    for vessel_index in range(3):
        waypoint = (0, 9_000 * vessel_index, 2_000)
        reports += make_straight_track(
            444_444_444,
            range(-700, 700, 20 + vessel_index),
            120 * vessel_index,
            6,
            waypoint,
            vessel_name=f"B{vessel_index}",
        )
    reports += make_straight_track(
        500_000_000,
        [-2_000, -200, 1_601, 2 * SECONDS_PER_DAY, 9 * SECONDS_PER_DAY],
        10,
        0.01,
    )
    reports += [
        report(500_000_000, second, 200_000)
        for second in (-2_000, -900, -900, 5, SECONDS_PER_DAY)
    ]
    reports += crossing(6 * SECONDS_PER_DAY, seconds=[0]) + crossing(
        7 * SECONDS_PER_DAY, 35, range(-700, 701, 50)
    )

    malformed_values = [
        None,
        "",
        " ",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "7d",
        "\t7",
        "1,5",
        "31/02/2021 00:00:00",
    ]
    columns_to_corrupt = [
        "mmsi",
        "report_time",
        "latitude",
        "longitude",
        "sog",
        "cog",
        "heading",
        "vessel_length",
    ]
    base_reports = list(reports)
    reports += [
        rng.choice(base_reports) | {column: value}
        for column in columns_to_corrupt
        for value in malformed_values
    ]
    reports += [
        row | {"vessel_name": "Twin", "heading": "100"}
        for row in rng.sample(base_reports, 60)
    ]
    reports += [
        row | {"file_date": row["file_date"] + timedelta(1)}
        for row in rng.sample(base_reports, 60)
    ]
    reports += (
        rng.sample(base_reports, 60) + [report(CARGO, 30, 10, 10, sog=14, cog=270)] * 25
    )
    rng.shuffle(reports)
    return reports


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    """Write ``make_edge_case_reports`` output along with edge-case overrides, areas and notices."""
    areas = [
        (1, "Main", "sea", 55.225, 14.245, 92_600.0),
        (2, "Patch", "sea", *place(100, 0), 300.0),
        (3, "Quay", "harbour", *place(20_000, 20_000), 900.0),
        (4, "Roads", "anchorage", *place(20_500, 20_000), 1_500.0),
        (5, "Same roads", "anchorage", *place(20_500, 20_000), 1_500.0),
        (6, "Ocean", None, 40.0, 10.0, 3_000_000.0),
        (7, "Empty", "sea", -10.0, -20.0, 5_000.0),
        (8, "Pole", "sea", 89.9, 0.0, 50_000.0),
        (9, "Date line", "sea", 0.0, 179.9, 50_000.0),
        (10, "No centre", "harbour", None, 14.0, 1_000.0),
        (11, "No size", "harbour", 55.0, 14.0, 0.0),
        (12, "Not a number", "sea", 55.0, 14.0, math.nan),
    ]
    vessel_pairs = [
        (CARGO, TUG),
        (TUG, CARGO),
        (THIRD, CARGO + 6),
        (CARGO, 300_000_000),
        (CARGO, 1),
    ]
    vessel_pairs += [(400_000_000, 400_000_001), (CARGO, CARGO), (CARGO, None)]
    times = [
        at(0),
        at(-630.5),
        at(6 * SECONDS_PER_DAY),
        at(7 * SECONDS_PER_DAY + 600),
        at(20 * SECONDS_PER_DAY),
        None,
    ]
    outcomes = ["collision", "no danger", None, "near miss", "Collision"]
    events = [(*pair, time) for pair in vessel_pairs for time in times]
    return write_tables(
        output_dir,
        position_reports=make_edge_case_reports(seed),
        type_overrides=[
            (CARGO + 6, "Tug / Workboat"),
            (CARGO + 5, "Fishing"),
            (999, "Cargo"),
        ],
        watch_areas=areas,
        incident_notices=[
            (n, *event, at(21 * SECONDS_PER_DAY), outcomes[n % 5])
            for n, event in enumerate(events)
        ],
    )
