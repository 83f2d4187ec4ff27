"""Derive each vessel's roles, latest attributes and last known position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from closequarters.functions.cells import parse_decimal
from closequarters.functions.vessels import (
    is_cargo,
    is_tug,
    is_tug_like,
    trim_to_null,
    vessel_label,
)
from closequarters.operators.cleaning import (
    apply_overrides,
    get_ship_reports,
    get_valid_fixes,
)
from closequarters.operators.sequencing import TRACK_ORDER
from closequarters.operators.skew import lookup_join
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.scratch import stage

_VESSEL_ATTRIBUTES = ("name", "ship_type", "length_m")
_ENTRY_MEASURES = {
    **dict.fromkeys(_VESSEL_ATTRIBUTES, F.max),
    "first_ts": F.min,
    "last_ts": F.max,
    "reports": F.sum,
}


def roles(fixes: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return one row per vessel and type with its role flags, after applying ``overrides``."""
    reported = fixes.groupBy("mmsi", "vessel_type").agg(
        count("*").alias("fixes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    with_overrides = reported.join(
        overrides.selectExpr("mmsi", "vessel_type AS override"), "mmsi", "left"
    )
    vessel_type = coalesce("override", "vessel_type")
    return with_overrides.groupBy(
        "mmsi",
        vessel_type.alias("vessel_type"),
        is_cargo(vessel_type).alias("is_cargo"),
        is_tug(vessel_type).alias("is_tug"),
        is_tug_like(vessel_type).alias("is_tug_like"),
        col("override").isNotNull().alias("overridden"),
    ).agg(
        F.sum("fixes").alias("fixes"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def build_directory_entries(
    reports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build one entry per vessel, timestamping each attribute so that entries can be merged."""

    def with_timestamp(value: Column) -> Column:
        return when(value.isNotNull(), struct("ts", value.alias("value")))

    length = parse_decimal("vessel_length")
    entries = get_ship_reports(
        reports, settings, keep=["ship_type", "vessel_length"]
    ).select(
        "mmsi",
        with_timestamp(trim_to_null("name")).alias("name"),
        with_timestamp(trim_to_null("ship_type")).alias("ship_type"),
        with_timestamp(when(length > 0, length)).alias("length_m"),
        col("ts").alias("first_ts"),
        col("ts").alias("last_ts"),
        lit(1).alias("reports"),
    )
    return merge_entries(entries)


def merge_entries(entries: DataFrame) -> DataFrame:
    """Merge entries per vessel, keeping each attribute's latest value regardless of row order."""
    aggs = [agg_fn(name).alias(name) for name, agg_fn in _ENTRY_MEASURES.items()]
    return entries.groupBy("mmsi").agg(*aggs)


def directory(entries: DataFrame) -> DataFrame:
    """Unwrap ``name``, ``ship_type`` and ``length_m`` from their timestamped structs."""
    return entries.withColumns(
        {name: col(name)["value"] for name in _VESSEL_ATTRIBUTES}
    )


def get_enriched_fixes(
    reports: DataFrame,
    overrides: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return fixes, filling missing name, type and length from the vessel's latest known values."""
    vessel_directory = directory(build_directory_entries(reports, settings))
    fixes = get_valid_fixes(
        reports, None, settings, keep=["ship_type", "vessel_length"]
    )
    attributes = stage(
        vessel_directory.select("mmsi", struct(*_VESSEL_ATTRIBUTES).alias("known")),
        "directory",
    )
    enriched = lookup_join(fixes, attributes, ["mmsi"]).withColumns(
        {
            "name": coalesce("name", "known.name"),
            "vessel_type": coalesce("ship_type", "known.ship_type", "vessel_type"),
            "length_m": coalesce(
                parse_decimal("vessel_length"), "known.length_m", "length_m"
            ),
        }
    )
    return apply_overrides(
        enriched.drop("known", "ship_type", "vessel_length"), overrides
    )


def get_latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return each vessel's last fix in track order, latest name and fix count. Supports streams."""
    fix = struct(*TRACK_ORDER)
    latest = fixes.groupBy("mmsi").agg(
        F.max(fix).alias("last"),
        F.max(when(col("name") != "", fix)).alias("last_named"),
        count("*").alias("fixes"),
    )
    state_columns = [
        f"last.{name}"
        for name in ("ts", "lat", "lon", "sog", "cog", "heading", "vessel_type")
    ]
    return latest.select(
        "mmsi",
        vessel_label("last_named.name", "mmsi").alias("label"),
        *state_columns,
        "fixes",
    )
