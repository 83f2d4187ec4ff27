"""Queries that run a write job and return results from its output tables.

Each writes to ``store_dir``, or to a scratch folder if none is given. When rerun against the same
``store_dir``, the incremental jobs ingest only new deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closequarters.jobs import (
    backfill,
    encounter_register,
    fix_load,
    publishing,
    quarantine,
    vessel_directory,
    vessel_sketches,
)
from closequarters.plans.inputs import Inputs
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.scratch import create_scratch_folder
from closequarters.sources.store import Store


def _open_store(spark: SparkSession, store_dir: str | None) -> Store:
    return Store(spark, store_dir or create_scratch_folder(spark, "store"))


def publish_reconstructions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Publish the tracks, profiles and approaches of all cases; return table sizes per date."""
    store = _open_store(spark, store_dir)
    publishing.publish(store, Inputs(spark, data_dir, settings).search())
    return publishing.summarize_published_tables(store)


def report_quarantine(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Store each report as accepted or quarantined; return the counts per file and verdict."""
    store = _open_store(spark, store_dir)
    quarantine.validate_and_route_reports(
        store, Inputs(spark, data_dir, settings).reports, settings
    )
    return quarantine.count_by_verdict(store)


def daily_fix_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Load all deliveries into the clean fixes table; return the counts per date and vessel."""
    store = _open_store(spark, store_dir)
    inputs = Inputs(spark, data_dir, settings)
    fix_load.load_fixes(store, inputs.reports, inputs.overrides, settings)
    return fix_load.compute_daily_counts(store, settings)


def daily_encounter_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert all deliveries into the encounter register, keyed by pair and minute; return it."""
    store = _open_store(spark, store_dir)
    inputs = Inputs(spark, data_dir, settings)
    encounter_register.update_register(
        store, inputs.reports, inputs.overrides, settings
    )
    return store.read(encounter_register.REGISTER).drop("encounter_date")


def vessel_directory_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Upsert each vessel's latest details from all deliveries; return the updated directory."""
    store = _open_store(spark, store_dir)
    vessel_directory.update_directory(
        store, Inputs(spark, data_dir, settings).reports, settings
    )
    return vessel_directory.read_directory(store)


def override_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Store encounters using reported types, backfill the type overrides and return the changes."""
    store = _open_store(spark, store_dir)
    inputs = Inputs(spark, data_dir, settings)
    backfill.store_encounters(store, inputs.reports, settings)
    return backfill.backfill_overrides(store, inputs.overrides, settings)


def approx_vessels_per_cell(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Store a distinct-vessel sketch per grid cell and day; return daily and overall estimates."""
    store = _open_store(spark, store_dir)
    vessel_sketches.store_sketches(store, Inputs(spark, data_dir, settings).fixes())
    return vessel_sketches.estimate_distinct_vessels(store)
