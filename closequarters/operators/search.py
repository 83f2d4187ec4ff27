"""Encounter search pipeline, from staged fixes to cases, episodes and their reconstruction."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from closequarters.operators.cleaning import (
    sample_located_reports,
    stage_fixes,
    get_valid_fixes,
)
from closequarters.operators.copies import expand_duplicates, get_copies_upper_bound
from closequarters.operators.detection import (
    CASE_KEY,
    MATCH_ORDER,
    VESSEL_PAIR,
    get_closest_per_case,
    encounter_sort_key,
    match_encounters,
    with_course_steps,
)
from closequarters.operators.reconstruction import Reconstruction, build_case_windows
from closequarters.operators.sequencing import sequence_fixes
from closequarters.operators.spans import Measures, to_instant_spans, sessionise
from closequarters.settings import DEFAULTS, Settings
from closequarters.sources.scratch import stage

EPISODE_GAP_S = 600
EPISODE_KEY = (*VESSEL_PAIR, "start_ts")


class EncounterSearch:
    """The tables of one encounter search, each computed on first access and then cached.

    Encounters are rare, so fixes are matched first, and only the hours of track around a match
    are then sequenced.

    Args:
        fixes: The result of ``stage_fixes``.
        matches: The matched pairs of fixes. Defaults to the result of ``match_encounters``.
        by: Columns that partition the fixes into independent searches.
    """

    def __init__(
        self,
        fixes: DataFrame,
        settings: Settings = DEFAULTS,
        matches: DataFrame | None = None,
        by: Sequence[str] = (),
    ):
        self.fixes = fixes
        self.settings = settings
        self.by = by
        self._matches = matches

    @classmethod
    def over_reports(
        cls,
        reports: DataFrame,
        overrides: DataFrame | None = None,
        settings: Settings = DEFAULTS,
    ) -> EncounterSearch:
        """Clean raw reports and create a search over the resulting fixes."""
        fixes = get_valid_fixes(reports, overrides, settings)
        return cls(
            stage_fixes(fixes, sample_located_reports(reports, settings)), settings
        )

    @cached_property
    def matches(self) -> DataFrame:
        """The matched pairs of deduplicated fixes, with ``copies`` but without course deltas."""
        if self._matches is not None:
            return stage(self._matches, "matches")
        return stage(match_encounters(self.fixes, self.settings, by=self.by), "matches")

    @cached_property
    def surroundings(self) -> DataFrame:
        """The sequenced fixes of the matched vessels in the hours around their matches."""
        windows = build_case_windows(self.matches, self.settings, self.by)
        return stage(sequence_fixes(self.fixes, self.by, windows), "surroundings")

    @cached_property
    def encounters(self) -> DataFrame:
        """``matches`` with both course deltas and the sharp-turn flag."""
        return with_course_steps(self.matches, self.surroundings, self.settings)

    def listed(self) -> DataFrame:
        """Return ``encounters`` expanded to one row per pair of reports, including duplicates."""
        return expand_duplicates(self.encounters, get_copies_upper_bound(self.matches))

    @cached_property
    def cases(self) -> DataFrame:
        """The closest encounter for each vessel pair and ``ts_a``."""
        return stage(get_closest_per_case(self.encounters, self.by), "cases")

    @cached_property
    def episode_spans(self) -> DataFrame:
        """One row per episode: a vessel pair's encounters, sessionised with a ten-minute gap.

        Includes the timestamps, count and minimum distance, none of which require sequencing.
        """
        return self._episodes(
            self.matches.withColumn("closest", struct("sep_m", "ts_a")), {}
        )

    @cached_property
    def episodes(self) -> DataFrame:
        """``episode_spans`` with the position of the closest encounter and the sharp-turn flag."""
        return self._episodes(
            self.encounters.withColumn("closest", encounter_sort_key()),
            {"cog_anomaly_detected": F.max},
            "closest.lat_a AS lat",
            "closest.lon_a AS lon",
            "cog_anomaly_detected AS sharp_turn",
        )

    def narrowed_to(self, match_keys: DataFrame) -> EncounterSearch:
        """Return a new search restricted to the matches whose keys are in ``match_keys``."""
        filtered_matches = self.matches.join(
            match_keys, match_keys.columns, "left_semi"
        )
        return EncounterSearch(self.fixes, self.settings, filtered_matches, self.by)

    def closest(self) -> EncounterSearch:
        """Return a new search restricted to the closest case by raw distance per ``by`` group."""
        if not self.by:
            return self.narrowed_to(
                self.matches.select(*MATCH_ORDER).sort(*MATCH_ORDER).limit(1)
            )
        closest_matches = self.matches.groupBy(*self.by).agg(
            F.min(struct(*MATCH_ORDER)).alias("best")
        )
        return self.narrowed_to(closest_matches.select(*self.by, "best.*"))

    def reconstruction(self, only: DataFrame | None = None) -> Reconstruction:
        """Return the full reconstruction of every case, or of those whose keys are in ``only``."""
        cases = (
            self.cases
            if only is None
            else self.cases.join(only, only.columns, "left_semi")
        )
        return Reconstruction(cases, self.surroundings, self.settings, self.by)

    def track_reconstruction(self) -> Reconstruction:
        """Return a reconstruction for tracks only, which needs just the matches' case keys."""
        return Reconstruction(
            self._case_keys(), self.surroundings, self.settings, self.by
        )

    def position_reconstruction(self) -> Reconstruction:
        """Return a reconstruction for positions and separations only, which also skips sequencing."""
        return Reconstruction.from_fleet(
            self._case_keys(), self.fixes, self.settings, self.by
        )

    def episode_reconstruction(self, sequenced: bool = False) -> Reconstruction:
        """Reconstruct each episode's closest case. The result's ``cases`` are the episodes."""
        column_mapping = {"closest_ts": "ts_a", "lat": "lat_a", "lon": "lon_a"}
        if sequenced:
            cases = self.episodes.withColumnsRenamed(column_mapping)
            return Reconstruction(cases, self.surroundings, self.settings, self.by)
        cases = self.episode_spans.withColumnsRenamed(column_mapping)
        return Reconstruction.from_fleet(cases, self.fixes, self.settings, self.by)

    def _case_keys(self) -> DataFrame:
        return self.matches.select(*self.by, *CASE_KEY).distinct()

    def _episodes(
        self, pairs: DataFrame, measures: Measures, *extra_exprs: str
    ) -> DataFrame:
        pair_keys = [*self.by, *VESSEL_PAIR]
        measures = {"copies": F.sum, "closest": F.min, **measures}
        episodes = sessionise(
            to_instant_spans(pairs, "ts_a"), pair_keys, EPISODE_GAP_S, measures
        ).selectExpr(
            *pair_keys,
            "start_ts",
            "end_ts",
            "copies AS encounters",
            "closest.ts_a AS closest_ts",
            "closest.sep_m",
            *extra_exprs,
        )
        return stage(episodes, "episodes")
