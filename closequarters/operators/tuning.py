"""Measure how many pairs each detection filter removes and how thresholds affect the results."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, pmod, xxhash64

from closequarters.functions.clock import time_bucket, utc_date
from closequarters.functions.columns import sum_if
from closequarters.functions.geo import metres_to_degrees
from closequarters.operators.cleaning import stage_fixes
from closequarters.operators.detection import (
    VESSEL_PAIR,
    headings_cross,
    pair_fixes,
    count_passed_filters,
    within_hull_limit,
)
from closequarters.operators.proximity import reaches_combined_speed
from closequarters.operators.search import EncounterSearch
from closequarters.settings import DEFAULTS, Settings

# Names for the candidate pairs remaining after 0, 1, 2, 3 and all 4 detection filters.
FUNNEL_STAGES = (
    "band_pairs",
    "heading_pairs",
    "speed_pairs",
    "role_pairs",
    "encounters",
)


def _evaluate_pair_filters(fixes: DataFrame, settings: Settings) -> DataFrame:
    return pair_fixes(fixes, settings).withColumn(
        "passed", count_passed_filters(settings)
    )


def _funnel_stage_counts() -> list[Column]:
    return [
        sum_if(col("passed") >= n, "copies").alias(name)
        for n, name in enumerate(FUNNEL_STAGES)
    ]


def count_bucket_pairs(fixes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count each day's fixes and the pairs of fixes from different vessels in one time bucket.

    Avoids a self-join by computing ``(sum(n)^2 - sum(n^2)) / 2`` over per-vessel fix counts.
    """
    settings.require_shared_buckets("counting pairs")
    bucket = time_bucket("ts", settings.bucket_s).alias("bucket")
    per_vessel = fixes.groupBy(utc_date("ts").alias("report_date"), bucket, "mmsi").agg(
        F.sum("copies").cast("decimal(18,0)").alias("n")
    )
    per_bucket = per_vessel.groupBy("report_date", "bucket").agg(
        expr("sum(n) AS fixes"), expr("(sum(n) * sum(n) - sum(n * n)) DIV 2 AS pairs")
    )
    return per_bucket.groupBy("report_date").agg(
        F.sum("fixes").cast("long").alias("fixes"), F.sum("pairs").alias("minute_pairs")
    )


def compute_funnel(fixes: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the pairs of fixes remaining after each detection filter, per day."""
    pairs_by_day = _evaluate_pair_filters(fixes, settings).groupBy(
        utc_date("ts_a").alias("report_date")
    )
    counts = count_bucket_pairs(fixes, settings).join(
        pairs_by_day.agg(*_funnel_stage_counts()), "report_date", "left"
    )
    return counts.fillna(0, list(FUNNEL_STAGES))


def estimate_from_sample(
    fixes: DataFrame, settings: Settings = DEFAULTS, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the size of a full search from one in ``one_in`` time buckets of unstaged fixes.

    Whole buckets are sampled by hashing the bucket number, since pairs only form within a bucket.
    """
    settings.require_shared_buckets("sampling")
    bucket_hash = xxhash64(lit(seed), time_bucket("ts", settings.bucket_s))
    sampled_fixes = stage_fixes(fixes.filter(pmod(bucket_hash, one_in) == 0))
    counts = _evaluate_pair_filters(sampled_fixes, settings).agg(
        *_funnel_stage_counts()
    )
    stages = counts.unpivot(
        [], ["band_pairs", "role_pairs", "encounters"], "stage", "sampled"
    )
    return stages.withColumn("estimate", col("sampled") * one_in)


def sweep_thresholds(
    fixes: DataFrame,
    settings: Settings = DEFAULTS,
    band_m: Sequence[int] = (150, 300, 600),
    crossing_deg: Sequence[int] = (20, 36, 60),
    combined_sog: Sequence[int] = (10, 14, 18),
    hull_margin_m: Sequence[int] = (0, 50, 100),
) -> DataFrame:
    """Count encounters for every threshold combination from one search with the loosest values."""
    loosest_settings = replace(
        settings,
        proximity_m=max(band_m),
        min_crossing_deg=min(crossing_deg),
        min_combined_sog=min(combined_sog),
        hull_margin_m=max(hull_margin_m),
    )

    def within_band(metres: Column) -> Column:
        max_dlat, max_dlon = metres_to_degrees(metres, settings.region.center_lat)
        return (expr("abs(lat_a - lat_b)") <= max_dlat) & (
            expr("abs(lon_a - lon_b)") <= max_dlon
        )

    thresholds = {
        "band_m": (band_m, within_band),
        "crossing_deg": (crossing_deg, headings_cross),
        "combined_sog": (combined_sog, reaches_combined_speed),
        "hull_margin_m": (hull_margin_m, within_hull_limit),
    }
    encounters = EncounterSearch(fixes, loosest_settings).encounters
    combinations = fixes.sparkSession.range(1, numPartitions=1).drop("id")
    for name, (values, predicate) in thresholds.items():
        exploded_values = explode(lit(sorted(set(values))))
        encounters = encounters.withColumn(name, exploded_values).filter(
            predicate(col(name))
        )
        combinations = combinations.withColumn(name, exploded_values)
    per_pair = encounters.groupBy(*thresholds, *VESSEL_PAIR).agg(
        F.sum("copies").alias("encounters"),
        sum_if("cog_anomaly_detected", "copies").alias("flagged"),
    )
    counts = per_pair.groupBy(*thresholds).agg(
        F.sum("encounters").alias("encounters"),
        count("*").alias("vessel_pairs"),
        F.sum("flagged").alias("flagged"),
    )
    return combinations.join(counts, list(thresholds), "left").fillna(0)
