"""Parse and validate raw text reports into fixes: valid reports inside the bounding box."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    when,
)

from closequarters.functions.cells import (
    CELL_PARSERS,
    malformed_text,
    parse_decimal,
    parse_mmsi,
    parse_report_time,
)
from closequarters.functions.clock import HOUR_S, time_bucket
from closequarters.functions.columns import with_pushdown_barrier
from closequarters.functions.vessels import UNKNOWN_TYPE, effective_heading
from closequarters.operators.copies import collapse_duplicates
from closequarters.operators.skew import (
    find_skewed_keys,
    lookup_join,
    estimate_sort_partitions,
)
from closequarters.settings import DEFAULTS, Region, Settings
from closequarters.sources.scratch import estimate_scan_tasks, stage

FIX_COLUMNS = (
    "mmsi",
    "ts",
    "lat",
    "lon",
    "sog",
    "cog",
    "heading_raw",
    "heading",
    "length_m",
    "name",
    "nav_status",
    "vessel_type",
)
ACCEPTED = "accepted"

# Approximate skew threshold: one task deduplicates up to this many fixes per MMSI and hour.
CROWDED_HOUR_FIXES = 250_000
SAMPLE_ONE_IN = 1_000

# A deduplication task holds each fix twice while moving it from one hash table or sort to the next.
_DEDUP_SORT_COPIES = 2


def fail_on_malformed(reports: DataFrame) -> DataFrame:
    """Pass rows through, failing on any malformed cell with its file, column and value."""
    errors = [
        concat(lit(f"malformed {name} '"), malformed_text(name), lit("'"))
        for name in CELL_PARSERS
    ]
    first_error = coalesce(*errors)
    file_cols = [
        name for name in ("source_file", "file_name") if name in reports.columns
    ]
    message = concat_ws(" in ", first_error, *file_cols)
    return reports.filter(assert_true(first_error.isNull(), message).isNull())


def cast_reports(
    reports: DataFrame, settings: Settings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse every report, valid or not, into ``FIX_COLUMNS`` plus the columns in ``keep``."""
    if settings.strict:
        reports = fail_on_malformed(reports)
    position = with_pushdown_barrier(
        lat=parse_decimal("latitude"), lon=parse_decimal("longitude")
    )
    length = coalesce(parse_decimal("vessel_length"), lit(settings.default_length_m))
    # Parse the position first so a geofence can drop rows before the other columns are parsed.
    parsed = reports.select("*", position).select(
        "lat",
        "lon",
        with_pushdown_barrier(
            mmsi=parse_mmsi("mmsi"),
            ts=parse_report_time("report_time"),
            sog=parse_decimal("sog"),
        ),
        parse_decimal("cog").alias("cog"),
        parse_decimal("heading").alias("heading_raw"),
        length.alias("length_m"),
        col("vessel_name").alias("name"),
        "nav_status",
        coalesce("ship_type", lit(UNKNOWN_TYPE)).alias("vessel_type"),
        *keep,
    )
    with_heading = parsed.withColumn("heading", effective_heading("heading_raw", "cog"))
    return with_heading.select(*FIX_COLUMNS, *keep)


def apply_overrides(typed_reports: DataFrame, overrides: DataFrame | None) -> DataFrame:
    """Replace ``vessel_type`` for the vessels in ``overrides``, which must be unique by MMSI."""
    if overrides is None:
        return typed_reports
    corrections = overrides.select("mmsi", col("vessel_type").alias("corrected_type"))
    corrected = lookup_join(typed_reports, corrections, ["mmsi"])
    resolved = corrected.withColumn(
        "vessel_type", coalesce("corrected_type", "vessel_type")
    )
    return resolved.drop("corrected_type")


def has_ship_id(settings: Settings = DEFAULTS) -> Column:
    """Check whether ``mmsi`` is in the range assigned to ships."""
    return col("mmsi").between(*settings.mmsi_range)


def has_timestamp() -> Column:
    """Check whether the report's timestamp was parsed successfully."""
    return col("ts").isNotNull()


def has_plausible_speed(settings: Settings = DEFAULTS) -> Column:
    """Check whether ``sog`` is a plausible ship speed, including zero."""
    return col("sog").between(*settings.sog_range)


def has_valid_position() -> Column:
    """Check whether the coordinates are valid; transmitters send 91 and 181 for "not available"."""
    return (F.abs("lat") <= 90) & (F.abs("lon") <= 180)


def is_in_box(region: Region) -> Column:
    """Check whether the position is within the region's bounding box, boundaries included."""
    return col("lat").between(*region.lat_range) & col("lon").between(*region.lon_range)


def validation_status(settings: Settings = DEFAULTS) -> Column:
    """Return the first rejection reason for a typed report, or ``ACCEPTED``."""
    checks = {
        "bad_mmsi": has_ship_id(settings),
        "bad_time": has_timestamp(),
        "bad_position": has_valid_position(),
        "outside_area": is_in_box(settings.region),
        "bad_speed": has_plausible_speed(settings),
    }
    failures = [
        when(~check.eqNullSafe(True), reason) for reason, check in checks.items()
    ]
    return coalesce(*failures, lit(ACCEPTED))


def get_ship_reports(
    reports: DataFrame, settings: Settings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return typed reports with a valid ship MMSI and timestamp, regardless of other fields."""
    return cast_reports(reports, settings, keep).filter(
        has_ship_id(settings) & has_timestamp()
    )


def get_located_reports(
    reports: DataFrame, settings: Settings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Return valid typed reports without filtering by region."""
    ship_reports = get_ship_reports(reports, settings, keep)
    return ship_reports.filter(has_plausible_speed(settings) & has_valid_position())


def get_valid_fixes(
    reports: DataFrame,
    overrides: DataFrame | None = None,
    settings: Settings = DEFAULTS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one fix per valid report in the bounding box. Shuffle-free and streaming-safe."""
    in_region = get_located_reports(reports, settings, keep).filter(
        is_in_box(settings.region)
    )
    return apply_overrides(in_region, overrides)


def sample_for_partitioning(df: DataFrame) -> DataFrame | None:
    """Sample one in ``SAMPLE_ONE_IN`` stored rows, or return None if too few to partition."""
    return df.sample(1 / SAMPLE_ONE_IN, seed=0) if estimate_scan_tasks(df) > 1 else None


def sample_located_reports(
    reports: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame | None:
    """Sample the located reports, applying ``sample_for_partitioning`` before any parsing."""
    sample = sample_for_partitioning(reports)
    return None if sample is None else get_located_reports(sample, settings)


def deduplicate_fixes(fixes: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    """Deduplicate fixes, adding a ``copies`` count and a ``fix_id`` that is stable once written.

    ``sample`` comes from ``sample_for_partitioning`` on the fixes or a superset of them. If given,
    fixes are partitioned by track. It only affects partitioning and never changes the result.
    """
    deduped = (
        collapse_duplicates(fixes)
        if sample is None
        else _deduplicate_by_track(fixes, sample)
    )
    return deduped.withColumn("fix_id", monotonically_increasing_id())


def _deduplicate_by_track(fixes: DataFrame, sample: DataFrame) -> DataFrame:
    """Apply ``collapse_duplicates``, keeping each hour of a track in one partition.

    Consecutive fixes differ by a few bytes, so they compress well in this shuffle, on disk and in
    later shuffles. Hash partitioning on all columns compresses worse as the partition count grows,
    so it is only used for skewed hours, after map-side aggregation of duplicates.
    """
    key = ["mmsi", "track_hour"]
    hour = time_bucket("ts", HOUR_S).alias("track_hour")
    sampled_keys = stage(sample.select("mmsi", hour), "sampled-hours")
    num_partitions = estimate_sort_partitions(
        sampled_keys, SAMPLE_ONE_IN * _DEDUP_SORT_COPIES
    )
    skewed_keys = find_skewed_keys(
        sampled_keys, key, CROWDED_HOUR_FIXES // SAMPLE_ONE_IN
    )

    def dedup_and_sort(df: DataFrame) -> DataFrame:
        return collapse_duplicates(
            df.repartition(num_partitions, *key)
        ).sortWithinPartitions("mmsi", "ts")

    bucketed = fixes.select("*", hour)
    if skewed_keys is None:
        return dedup_and_sort(bucketed).drop("track_hour")
    regular, skewed = (
        bucketed.join(skewed_keys, key, how) for how in ("left_anti", "left_semi")
    )
    return (
        dedup_and_sort(regular)
        .unionByName(collapse_duplicates(skewed))
        .select(*fixes.columns, "copies")
    )


def stage_fixes(fixes: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    """Materialise the result of ``deduplicate_fixes`` as a scratch table.

    Pairing, sequencing and reconstruction all read this table to avoid scanning and parsing
    the raw text again.
    """
    return stage(deduplicate_fixes(fixes, sample), "fixes")
