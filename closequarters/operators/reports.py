"""Human-readable encounter outputs: the incident report, rankings, map frames and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    format_string,
    greatest,
    least,
    lit,
    struct,
    when,
)

from closequarters.functions.clock import utc_date, format_utc_timestamp
from closequarters.functions.columns import sum_if
from closequarters.functions.vessels import normalize_vessel_type, vessel_label
from closequarters.operators.areas import join_area_boxes, get_valid_areas
from closequarters.operators.cleaning import FIX_COLUMNS, stage_fixes
from closequarters.operators.copies import expand_duplicates, get_copies_upper_bound
from closequarters.operators.detection import (
    CASE_KEY,
    MATCH_ORDER,
    SIDES,
    VESSEL_PAIR,
    encounter_sort_key,
    match_encounters,
    explode_vessel_pairs,
)
from closequarters.operators.ranking import rank_top_n, with_rank_among
from closequarters.operators.reconstruction import APPROACH_COLUMNS
from closequarters.operators.search import EPISODE_KEY, EncounterSearch
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.scratch import stage

REPORT_COLUMNS = (
    *CASE_KEY,
    "name_a",
    "name_b",
    "sep_m",
    *APPROACH_COLUMNS,
    "min_sog_delta_a",
    "min_sog_delta_b",
    "max_observed_cog_delta",
    "cog_anomaly_detected",
)

# Decimal places shown in the incident report.
REPORT_DECIMALS = {
    "sep_m": 1,
    "cpa_sep_m": 2,
    "min_sog_delta_a": 2,
    "min_sog_delta_b": 2,
    "max_observed_cog_delta": 2,
}

# Pad each map edge by this fraction of the tracks' extent, subject to a minimum in degrees.
MAP_PADDING_SHARE = 0.35
MAP_MIN_PADDING_DEG = {"lat": 0.03, "lon": 0.05}
SHARP_TURN_MARK = "[HARD MANEUVER DETECTED]"


def build_case_reports(search: EncounterSearch) -> DataFrame:
    """Return one row per case with its closest approach and speed and course deltas, unrounded."""
    return search.reconstruction().outcomes().select(*REPORT_COLUMNS, "refinable")


def format_incident_report(cases: DataFrame) -> DataFrame:
    """Select and round the output of ``build_case_reports`` for display."""
    rounded_cols = {
        name: F.round(name, decimals) for name, decimals in REPORT_DECIMALS.items()
    }
    return cases.select(*REPORT_COLUMNS).withColumns(rounded_cols)


def caption() -> Column:
    """Build a one-line caption with the vessels, distance, time and any sharp-turn marker."""
    template = "%s vs %s: closest approach %.1f m at %s UTC"
    summary = format_string(
        template, "label_a", "label_b", "cpa_sep_m", format_utc_timestamp("cpa_ts")
    )
    return concat_ws(" ", summary, when(col("cog_anomaly_detected"), SHARP_TURN_MARK))


def with_map_frame(outcomes: DataFrame) -> DataFrame:
    """Add the vessel labels, padded extent and caption for each case's map."""
    frame_cols = {
        f"label_{side}": vessel_label(f"name_{side}", f"mmsi_{side}") for side in SIDES
    }
    for axis, min_padding in MAP_MIN_PADDING_DEG.items():
        low = col(f"min_{axis}")
        high = col(f"max_{axis}")
        padding = greatest((high - low) * MAP_PADDING_SHARE, lit(min_padding))
        frame_cols |= {f"{axis}_min": low - padding, f"{axis}_max": high + padding}
    return outcomes.withColumns(frame_cols).withColumn("caption", caption())


def map_frames(search: EncounterSearch) -> DataFrame:
    """Return one row per case with the labels, extent, marker and caption of its map."""
    extent_cols = ["lat_min", "lat_max", "lon_min", "lon_max"]
    frames = with_map_frame(search.reconstruction().outcomes())
    return frames.select(
        *CASE_KEY, "label_a", "label_b", *extent_cols, "cpa_lat", "cpa_lon", "caption"
    )


def list_encounters(search: EncounterSearch) -> DataFrame:
    """Return the IDs, names, timestamps and raw distance of every encounter, closest first."""
    expanded = expand_duplicates(search.matches, get_copies_upper_bound(search.matches))
    return expanded.orderBy(*MATCH_ORDER, "copy").select(*_encounter_list_columns())


def _encounter_list_columns() -> list[Column | str]:
    distance = F.round("sep_m", REPORT_DECIMALS["sep_m"]).alias("sep_m")
    return ["mmsi_a", "name_a", "mmsi_b", "name_b", "ts_a", "ts_b", distance]


def get_closest_encounters(search: EncounterSearch, count: int = 100) -> DataFrame:
    """Return the ``count`` closest encounters by raw distance, ranking duplicates separately."""
    top_matches = search.matches.select(*MATCH_ORDER).orderBy(*MATCH_ORDER).limit(count)
    candidates = search.narrowed_to(top_matches).encounters
    expanded = expand_duplicates(
        candidates.withColumn("copies", least("copies", lit(count))), count
    )
    ranked = rank_top_n(expanded, encounter_sort_key(), count, "sep_rank")
    return ranked.select("sep_rank", *_encounter_list_columns())


def get_closest_episodes(search: EncounterSearch, count: int = 100) -> DataFrame:
    """Return the ``count`` closest episodes by reconstructed distance, with their raw-distance rank."""
    output_cols = [*EPISODE_KEY, "sep_m", "cpa_ts", "cpa_sep_m", "refinable"]
    approaches = search.episode_reconstruction().approaches().select(*output_cols)
    top_episodes = rank_top_n(
        approaches, struct("cpa_sep_m", *EPISODE_KEY), count, "cpa_rank"
    )
    ranked = with_rank_among(
        stage(top_episodes, "top"),
        search.episode_spans,
        "sep_m",
        EPISODE_KEY,
        "raw_rank",
    )
    return ranked.select(col("cpa_rank").cast("long"), "raw_rank", *output_cols)


def find_closest_per_area(
    located_reports: DataFrame,
    areas: DataFrame,
    settings: Settings = DEFAULTS,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return the closest encounter per valid area, searching each independently in one pass.

    ``sample`` is the output of ``sample_located_reports`` for the same reports, and is used to
    co-locate each track's fixes.
    """
    group_cols = ["area_id"]
    geofenced = join_area_boxes(located_reports, areas).select(
        *group_cols, "center_lat", *FIX_COLUMNS
    )
    fixes = stage_fixes(
        geofenced, None if sample is None else join_area_boxes(sample, areas)
    )
    matches = match_encounters(
        fixes, settings, by=group_cols, band_lat=col("center_lat")
    )
    search = EncounterSearch(fixes, settings, matches, group_cols)
    closest_cases = search.closest().reconstruction().approaches()
    output_cols = [*CASE_KEY, "sep_m", "cpa_ts", "cpa_sep_m", "cog_anomaly_detected"]
    return (
        get_valid_areas(areas)
        .select(*group_cols)
        .join(
            fixes.groupBy(*group_cols).agg(F.sum("copies").alias("fixes")),
            group_cols,
            "left",
        )
        .join(
            search.matches.groupBy(*group_cols).agg(
                F.sum("copies").alias("encounters")
            ),
            group_cols,
            "left",
        )
        .fillna(0)
        .join(closest_cases.select(*group_cols, *output_cols), group_cols, "left")
    )


def summarise_encounters(
    matches: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate encounters by day and vessel types. Subtotals show rolled-up columns as 'ALL'."""
    day_cols = ["report_day"]
    type_cols = ["type_a", "type_b"]
    per_pair = matches.groupBy(
        utc_date("ts_a").cast("string").alias("report_day"),
        *[normalize_vessel_type(name).alias(name) for name in type_cols],
        *VESSEL_PAIR,
    ).agg(
        F.sum("copies").alias("encounters"),
        sum_if(col("sep_m") <= settings.safety_limit_m, "copies").alias("within_limit"),
        F.min("sep_m").alias("sep_m"),
    )
    is_side_a = col("side") == "a"
    grouped = explode_vessel_pairs(per_pair).groupingSets(
        [day_cols + type_cols, day_cols, type_cols, []], *day_cols, *type_cols
    )
    return grouped.agg(
        sum_if(is_side_a, "encounters").alias("encounters"),
        count_distinct(*VESSEL_PAIR).alias("vessel_pairs"),
        count_distinct("mmsi").alias("vessels"),
        sum_if(is_side_a, "within_limit").alias("within_limit"),
        F.min("sep_m").alias("min_sep_m"),
    ).fillna("ALL")
