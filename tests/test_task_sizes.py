"""Task counts scale with input size for writes that aggregate or sort."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from closequarters.catalog import get_queries
from closequarters.jobs import backfill, fix_load
from closequarters.sources import scratch
from closequarters.sources.store import Store
from closequarters.sources.tables import read_table
from closequarters.streaming import encounters
from tests.fleets import crossing, write_tables
from tests.test_streaming import StreamHarness

MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session that defaults to one partition, with the target task size set to 2 KB."""
    monkeypatch.setattr(scratch, "STORED_BYTES_PER_TASK", 2_000, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set(MIN_PARTITIONS_KEY, 1)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    return session


@pytest.fixture
def tasks(monkeypatch) -> dict[str, list[int]]:
    """Record each write's minimum scan or shuffle partition count, keyed by table name."""
    original_write = DataFrameWriter.parquet
    task_counts = defaultdict(list)

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        partition_counts = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), ", plan)
        partition_counts.append(writer._df.sparkSession.conf.get(MIN_PARTITIONS_KEY))
        task_counts[re.sub(r".*/|-[0-9a-f]{32}$", "", path)].append(
            min(map(int, partition_counts))
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return task_counts


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_tables(tmp_path, position_reports=crossing())


def test_stage_partitions_scan_by_size_and_preserves_session_config(session, tmp_path):
    input_path = tmp_path / "numbers.parquet"
    pq.write_table(pa.table({"n": range(2_000)}), input_path, row_group_size=100)
    original_conf = session.conf.getAll
    df = session.read.parquet(str(input_path)).withColumn("task", spark_partition_id())
    staged_rows = scratch.stage(df, "numbers").collect()
    assert sorted(row.n for row in staged_rows) == list(range(2_000))
    target_partitions = math.ceil(
        input_path.stat().st_size / scratch.STORED_BYTES_PER_TASK
    )
    assert (
        target_partitions / 2
        < len({row.task for row in staged_rows})
        <= target_partitions
    )
    assert session.conf.getAll == original_conf


def test_per_area_search_deduplicates_in_multiple_tasks(session, tasks, data_dir):
    get_queries()["closest_incident_per_area"](session, data_dir)
    assert min(tasks["fixes"]) > 1


def test_backfill_deduplicates_in_multiple_tasks(session, tasks, data_dir):
    store = Store(session, f"{data_dir}/store")
    backfill.store_encounters(store, read_table(session, data_dir, "position_reports"))
    assert min(tasks["table=reported_fixes"]) > 1


def test_load_fixes_sorts_in_multiple_tasks(session, tasks, data_dir):
    store = Store(session, f"{data_dir}/store")
    fix_load.load_fixes(store, read_table(session, data_dir, "position_reports"))
    assert all(
        min(tasks[name]) > 1 for name in ("arrivals", "resequenced", "table=fixes")
    )


def test_encounter_alerts_deduplicate_in_multiple_tasks(session, tasks, tmp_path):
    StreamHarness(session, tmp_path, encounters.encounter_alerts).deliver(*crossing())
    assert min(tasks["fixes"]) > 1


def test_cross_minute_search_deduplicates_and_sorts_in_multiple_tasks(
    session, tasks, data_dir
):
    get_queries()["encounters_across_minutes"](session, data_dir)
    assert all(min(tasks[name]) > 1 for name in ("fixes", "surroundings"))
