"""Input tables and preprocessing steps shared by the named queries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from closequarters.functions.cells import parse_mmsi
from closequarters.operators.cleaning import (
    get_located_reports,
    sample_located_reports,
    stage_fixes,
    get_valid_fixes,
)
from closequarters.operators.points import (
    FLOOD_REPORTS,
    get_latest_per_minute,
    track_days,
    track_points,
)
from closequarters.operators.search import EncounterSearch
from closequarters.operators.skew import find_skewed_keys, estimate_sort_partitions
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.tables import read_table


@dataclass(frozen=True)
class Inputs:
    """The source tables in ``data_dir`` and the common DataFrames derived from them."""

    spark: SparkSession
    data_dir: str
    settings: Settings = DEFAULTS

    @property
    def reports(self) -> DataFrame:
        """The raw position reports."""
        return read_table(self.spark, self.data_dir, "position_reports")

    @property
    def overrides(self) -> DataFrame:
        """The manual vessel type overrides. This is the only optional table."""
        return read_table(self.spark, self.data_dir, "type_overrides", optional=True)

    @property
    def areas(self) -> DataFrame:
        """The watch area definitions."""
        return read_table(self.spark, self.data_dir, "watch_areas")

    @property
    def notices(self) -> DataFrame:
        """The incident notices submitted by crews."""
        return read_table(self.spark, self.data_dir, "incident_notices")

    def located(self) -> DataFrame:
        """Return valid reports without applying the region filter or type overrides."""
        return get_located_reports(self.reports, self.settings)

    def sample(self) -> DataFrame | None:
        """Return the sample of ``located`` used to partition the fixes of a large input."""
        return sample_located_reports(self.reports, self.settings)

    def fixes(self) -> DataFrame:
        """Return one row per valid report in the monitored region, without type overrides."""
        return get_valid_fixes(self.reports, None, self.settings)

    def corrected_fixes(self) -> DataFrame:
        """Return ``fixes`` with the type overrides applied."""
        return get_valid_fixes(self.reports, self.overrides, self.settings)

    def staged_motion(self, *extra_columns: str) -> DataFrame:
        """Stage the fixes with only MMSI, timestamp, position, speed and ``extra_columns``."""
        motion = self.fixes().select("mmsi", "ts", "lat", "lon", "sog", *extra_columns)
        return stage_fixes(motion, self.sample())

    def staged_fixes(self) -> DataFrame:
        """Stage ``corrected_fixes`` with all columns."""
        return stage_fixes(self.corrected_fixes(), self.sample())

    def points(self) -> DataFrame:
        """Return one track point per vessel and second."""
        return track_points(self.fixes())

    def track_days(self) -> DataFrame:
        """Return ``points`` partitioned by vessel and day, in one shuffle for non-skewed MMSIs."""
        reports = self.reports
        skewed_keys = find_skewed_keys(reports.select("mmsi"), ["mmsi"], FLOOD_REPORTS)
        num_partitions = estimate_sort_partitions(reports)
        if skewed_keys is None:
            return track_days(self.fixes(), tasks=num_partitions)
        join_condition = parse_mmsi("mmsi") == parse_mmsi("flood")
        skewed_ids = skewed_keys.selectExpr("mmsi AS flood")
        splits = (
            reports.join(skewed_ids, join_condition, how)
            for how in ("left_anti", "left_semi")
        )
        return track_days(
            *[get_valid_fixes(split, None, self.settings) for split in splits],
            num_partitions,
        )

    def minutes(self) -> DataFrame:
        """Return the latest track point per vessel and minute."""
        return get_latest_per_minute(self.track_days())

    def search(self) -> EncounterSearch:
        """Build an encounter search over all reports."""
        return EncounterSearch(self.staged_fixes(), self.settings)
