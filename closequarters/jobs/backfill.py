"""Backfill vessel type overrides into the stored encounters table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from closequarters.functions.clock import utc_date
from closequarters.functions.vessels import is_encounter_eligible
from closequarters.operators.cleaning import (
    apply_overrides,
    deduplicate_fixes,
    sample_located_reports,
    get_valid_fixes,
)
from closequarters.operators.detection import (
    ENCOUNTER_COLUMNS,
    SIDES,
    VESSEL_PAIR,
    match_encounters,
)
from closequarters.operators.search import EncounterSearch
from closequarters.operators.skew import lookup_join
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.scratch import stage
from closequarters.sources.store import Store

ENCOUNTERS = "encounters"
REPORTED_FIXES = "reported_fixes"
APPLIED_OVERRIDES = "applied_overrides"
CHANGES = "changes"


def store_encounters(
    store: Store, reports: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Store the encounters detected without overrides, plus the fixes needed to backfill them."""
    with store.update() as update:
        sample = sample_located_reports(reports, settings)
        update.replace(
            REPORTED_FIXES,
            deduplicate_fixes(get_valid_fixes(reports, None, settings), sample),
        )
        fixes = update.read(REPORTED_FIXES)
        update.replace(
            ENCOUNTERS,
            _select_encounters_with_date(EncounterSearch(fixes, settings)),
            "encounter_date",
        )
        update.replace(APPLIED_OVERRIDES, fixes.select("mmsi", "vessel_type").limit(0))


def backfill_overrides(
    store: Store, overrides: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply ``overrides`` to the stored encounters and return the pairs whose count changed.

    Encounters are recomputed and written only for vessels whose override was added, changed or
    removed.
    """
    requested = overrides.select("mmsi", "vessel_type")
    applied = store.read(APPLIED_OVERRIDES)
    changed_vessels = (
        requested.subtract(applied)
        .union(applied.subtract(requested))
        .select("mmsi")
        .distinct()
    )
    if changed_vessels.isEmpty():
        empty_df = store.read(ENCOUNTERS, dates=[])
        return _diff_encounter_counts(empty_df, empty_df)

    with store.update() as update:
        changed_vessels = stage(
            changed_vessels.withColumn("corrected", lit(True)), "corrected"
        )
        fixes = apply_overrides(update.read(REPORTED_FIXES), requested)
        before = stage(
            _filter_encounters_by_vessels(update.read(ENCOUNTERS), changed_vessels),
            "stale-encounters",
        )
        after = stage(
            _recompute_vessel_encounters(fixes, changed_vessels, settings),
            "corrected-encounters",
        )
        stale_keys = (
            before.unionByName(after).select(*VESSEL_PAIR, "encounter_date").distinct()
        )
        update.upsert(ENCOUNTERS, after, VESSEL_PAIR, "encounter_date", stale_keys)
        update.replace(APPLIED_OVERRIDES, requested)
        update.replace(CHANGES, _diff_encounter_counts(before, after))
    return store.read(CHANGES)


def _filter_encounters_by_vessels(
    encounters: DataFrame, changed_vessels: DataFrame
) -> DataFrame:
    flagged = encounters
    for side in SIDES:
        flags = changed_vessels.toDF(f"mmsi_{side}", f"corrected_{side}")
        flagged = lookup_join(flagged, flags, [f"mmsi_{side}"])
    return flagged.filter("corrected_a OR corrected_b").select(*encounters.columns)


def _recompute_vessel_encounters(
    fixes: DataFrame, changed_vessels: DataFrame, settings: Settings
) -> DataFrame:
    """Recompute the encounters that involve at least one of ``changed_vessels``."""
    flagged = lookup_join(fixes, changed_vessels, ["mmsi"])
    side_filters = (
        col("corrected").isNotNull() & is_encounter_eligible("type"),
        is_encounter_eligible("type"),
    )
    matches = match_encounters(flagged, settings, between=side_filters)
    return _select_encounters_with_date(EncounterSearch(fixes, settings, matches))


def _select_encounters_with_date(search: EncounterSearch) -> DataFrame:
    return search.listed().select(
        *ENCOUNTER_COLUMNS, utc_date("ts_a").alias("encounter_date")
    )


def _diff_encounter_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    combined = before.selectExpr("*", "false AS is_new").union(
        after.selectExpr("*", "true AS is_new")
    )
    old_count = count_if(~col("is_new"))
    new_count = count_if("is_new")
    counts = combined.groupBy(*VESSEL_PAIR).agg(
        old_count.alias("encounters_before"),
        new_count.alias("encounters_after"),
        when(old_count == 0, "added")
        .when(new_count == 0, "removed")
        .otherwise("changed")
        .alias("effect"),
        F.min(when(col("is_new"), col("sep_m"))).alias("min_sep_m"),
    )
    return counts.filter("encounters_before != encounters_after")
