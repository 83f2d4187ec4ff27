"""Ranks for small sets of rows and exact percentiles, computed without a global sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log1p,
    posexplode,
    sort_array,
    struct,
    when,
)

_BINS_PER_E_FOLD = 1_000


def with_row_number(small_df: DataFrame, sort_key: Column, rank_col: str) -> DataFrame:
    """Add a 1-based row number ``rank_col``, ordered by ``sort_key``. The input must be small."""
    entry = struct(sort_key.alias("place"), struct(*small_df.columns).alias("row"))
    sorted_entries = small_df.agg(sort_array(collect_list(entry)).alias("entries"))
    return sorted_entries.select(posexplode("entries")).selectExpr(
        f"pos + 1 AS {rank_col}", "col.row.*"
    )


def rank_top_n(df: DataFrame, sort_key: Column, n: int, rank_col: str) -> DataFrame:
    """Return the first ``n`` rows by ``sort_key``, with their row number in ``rank_col``."""
    return with_row_number(df.orderBy(sort_key).limit(n), sort_key, rank_col)


def with_rank_among(
    subset: DataFrame,
    population: DataFrame,
    distance_col: str,
    tiebreakers: Sequence[str],
    rank_col: str,
) -> DataFrame:
    """Rank a small ``subset`` within ``population`` by ``distance_col``, then ``tiebreakers``.

    A rank is the row count of all lower histogram bins plus the rank within the row's own bin.
    The bins are logarithmic, so under 17,000 of them cover every distance on Earth in metres.
    """
    bin_index = floor(log1p(distance_col) * _BINS_PER_E_FOLD).alias("bin")
    sort_key = struct(distance_col, *tiebreakers)
    binned_population = population.select(bin_index, sort_key.alias("rival"))

    subset_bins = lit(subset.select(bin_index).agg(collect_set("bin")).first()[0])
    higher_bins = F.filter(subset_bins.cast("array<long>"), lambda x: x > col("bin"))
    bin_counts = (
        binned_population.groupBy("bin")
        .count()
        .select(explode(higher_bins).alias("bin"), "count")
    )
    bin_offsets = bin_counts.groupBy("bin").agg(F.sum("count").alias("nearer"))

    binned_subset = (
        subset.select("*", bin_index)
        .join(bin_offsets, "bin", "left")
        .fillna(0, ["nearer"])
    )
    global_rank = F.max("nearer") + count_if(col("rival") <= sort_key)
    return (
        binned_population.join(broadcast(binned_subset), "bin")
        .groupBy(*subset.columns)
        .agg(global_rank.alias(rank_col))
    )


def compute_exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    distance_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``distance_col`` for a small number of groups.

    A histogram locates the bin containing each percentile, and only that bin's values are sorted.
    """
    binned = df.select(
        *group_cols,
        distance_col,
        floor(log1p(distance_col) * _BINS_PER_E_FOLD).alias("bin"),
    )
    group_window = Window.partitionBy(*group_cols)
    target_bins = (
        binned.groupBy(*group_cols, "bin")
        .count()
        .withColumn(
            "below", F.sum("count").over(group_window.orderBy("bin")) - col("count")
        )
        .withColumn("total", F.sum("count").over(group_window))
        .withColumn("percent", explode(lit(list(percentiles.values()))))
        .withColumn("place", expr("(total * percent + 99) div 100 - below"))
        .filter("place BETWEEN 1 AND count")
        .select(*group_cols, "bin", "percent", "place")
    )
    bin_window = Window.partitionBy(*group_cols, "percent").orderBy(distance_col)
    candidates = (
        binned.join(broadcast(target_bins), [*group_cols, "bin"])
        .groupBy(*group_cols, "percent", "place", distance_col)
        .count()
        .withColumn("reached", F.sum("count").over(bin_window))
        .filter("reached >= place")
    )
    percentile_aggs = [
        F.min(when(col("percent") == percent, col(distance_col))).alias(name)
        for name, percent in percentiles.items()
    ]
    return candidates.groupBy(*group_cols).agg(*percentile_aggs)
