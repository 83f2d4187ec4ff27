"""Publish reconstructions as date-partitioned tables and run the closest-incident pipeline."""

from __future__ import annotations

from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from closequarters.functions.clock import utc_date
from closequarters.operators.charts import render_case_charts
from closequarters.operators.reports import build_case_reports, format_incident_report
from closequarters.operators.search import EncounterSearch
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.daily_files import DAILY_FILE_PATTERN, read_daily_folder
from closequarters.sources.folders import Folder
from closequarters.sources.scratch import scratch_scope
from closequarters.sources.store import Store

TRACKS = "tracks"
PROFILES = "profiles"
APPROACHES = "approaches"
CHARTS = "charts"


def publish(
    store: Store, search: EncounterSearch, include_charts: bool = False
) -> None:
    """Atomically overwrite the tracks, separation profiles and approaches tables.

    Rows are partitioned by case date, so a window that crosses midnight stays in one partition.
    If ``include_charts`` is set, a chart of each case is published too.
    """
    reconstruction = search.reconstruction()
    tables = {
        TRACKS: reconstruction.tracks(),
        PROFILES: reconstruction.profiles(),
        APPROACHES: build_case_reports(search),
    }
    if include_charts:
        tables[CHARTS] = render_case_charts(reconstruction)
    with store.update() as txn:
        txn.drop(CHARTS)
        for name, df in tables.items():
            dated_df = df.withColumn("encounter_date", utc_date("ts_a"))
            txn.replace(name, dated_df, "encounter_date")


def summarize_published_tables(store: Store) -> DataFrame:
    """Return the published row counts and minimum CPA separation for each encounter date."""
    summary = (
        store.read(APPROACHES)
        .groupBy("encounter_date")
        .agg(
            count("*").alias("cases"),
            count_if("refinable").alias("refinable_cases"),
            F.min("cpa_sep_m").alias("min_cpa_sep_m"),
        )
    )
    count_cols = {TRACKS: "track_rows", PROFILES: "profile_rows"}
    for table, count_col in count_cols.items():
        counts = (
            store.read(table).groupBy("encounter_date").agg(count("*").alias(count_col))
        )
        summary = summary.join(counts, "encounter_date", "left").fillna(0, [count_col])
    return summary.select(
        "encounter_date",
        "cases",
        "refinable_cases",
        *count_cols.values(),
        "min_cpa_sep_m",
    )


def investigate_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    overrides: DataFrame | None = None,
    settings: Settings = DEFAULTS,
    pattern: str = DAILY_FILE_PATTERN,
    include_charts: bool = False,
) -> DataFrame:
    """Find the closest encounter in a folder of daily files, publish it, and return its report.

    If there are no encounters, the report and the published tables are empty.

    Raises:
        FileNotFoundError: If no file name in ``input_dir`` matches ``pattern``.
    """
    if not any(
        fnmatchcase(name, pattern) for name in Folder(spark, input_dir).file_names()
    ):
        raise FileNotFoundError(f"no file in {input_dir} matches {pattern}")
    store = Store(spark, output_dir)
    with scratch_scope():
        reports = read_daily_folder(spark, input_dir, pattern)
        publish(
            store,
            EncounterSearch.over_reports(reports, overrides, settings).closest(),
            include_charts,
        )
    return format_incident_report(store.read(APPROACHES))
