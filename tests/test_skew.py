"""Code paths for skewed keys and large lookup tables preserve results and balance partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, collect_list, repeat, spark_partition_id, struct

from closequarters.catalog import get_queries
from closequarters.operators import copies, intervals, proximity, sequencing, skew
from closequarters.operators.cleaning import stage_fixes, get_valid_fixes
from closequarters.operators.components import connected_components
from closequarters.operators.skew import fits_broadcast
from closequarters.plans import sql
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql
from tests.fleets import CARGO, make_dataframe, report

pytestmark = pytest.mark.side_by_side


@pytest.fixture(scope="module")
def spark(spark):
    """Yield the session with broadcast joins disabled and skew handling triggered by a few rows."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(proximity, "TILE_ROWS", 8)
        patch.setattr(intervals, "TILE_ROWS", 30)
        patch.setattr(sequencing, "SLICE_ROWS", 2)
        patch.setattr(copies, "COPIES_PER_TASK", 7)
        patch.setattr(skew, "LOOKUP_ROWS_PER_TASK", 30)
        patch.setattr(skew, "fits_broadcast", lambda table: False)
        for key, value in conf_overrides.items():
            spark.conf.set(key, value)
        yield spark
    for key in conf_overrides:
        spark.conf.unset(key)


def largest_partition_fraction(df) -> float:
    partition_sizes = [
        row[1]
        for row in df.select(spark_partition_id().alias("p"))
        .groupBy("p")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_sequencing_spreads_identical_mmsi_and_timestamp_across_partitions(spark):
    fixes_df = stage_fixes(
        get_valid_fixes(
            make_dataframe(spark, [report(CARGO, 0, 20 * n, cog=n) for n in range(300)])
        )
    )
    sequenced_df = sequencing.sequence_fixes(fixes_df)
    correctly_ordered_df = sequenced_df.filter(
        "ordinal = cog AND prev_cog <=> nullif(cog - 1, -1)"
    )
    assert correctly_ordered_df.count() == 300
    assert largest_partition_fraction(correctly_ordered_df) < 0.25


def test_proximity_join_spreads_hot_cell_across_partitions(spark):
    fixes_df = stage_fixes(
        get_valid_fixes(
            make_dataframe(spark, [report(CARGO + n, 0) for n in range(100)])
        )
    )
    pairs_df = proximity.find_near_pairs(fixes_df)
    assert (
        pairs_df.count()
        == pairs_df.select("mmsi_a", "mmsi_b").distinct().count()
        == 100 * 99 // 2
    )
    assert largest_partition_fraction(pairs_df) < 0.25


def test_interval_join_spreads_hot_key_across_partitions(spark):
    cases_df = spark.range(300).selectExpr(
        "1L AS mmsi", "id", "timestamp_seconds(600) AS ts_a"
    )
    fixes_df = spark.range(600, 700).selectExpr(
        "1L AS mmsi", "timestamp_seconds(id) AS ts"
    )
    joined_df = intervals.TimeWindows(cases_df, "ts_a", 600, 600).join(fixes_df)
    assert joined_df.count() == joined_df.distinct().count() == 30_000
    assert largest_partition_fraction(joined_df) < 0.25


def test_long_strings_exceed_broadcast_limit_despite_low_row_count(spark):
    df = spark.range(200_000)
    assert fits_broadcast(df)
    assert not fits_broadcast(df.select(struct(repeat(col("id").cast("string"), 30))))


def test_expand_duplicates_spreads_heavily_duplicated_row_across_partitions(spark):
    expanded_df = copies.expand_duplicates(
        make_dataframe(spark, [(1, 1_000), (2, 7)], "id bigint, copies bigint"), 1_000
    )
    assert sorted(map(tuple, expanded_df.collect())) == [
        (1, n) for n in range(1_000)
    ] + [(2, n) for n in range(7)]
    assert largest_partition_fraction(expanded_df) < 0.25


def test_connected_components_handles_chain_star_reversed_edges_and_self_loops(spark):
    chain = list(range(150))
    random.Random(0).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *[(1_000, n) for n in range(1_001, 1_100)],
        (-1, -2),
        (-2, -1),
        (-1, -1),
    ]
    labels_df = connected_components(
        make_dataframe(spark, edges, "src bigint, dst bigint")
    )
    components = labels_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(row[1]) for row in components) == sorted(
        map(sorted, brute_force.components(edges))
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_positions",
        "encounter_tracks",
        "encounters_across_minutes",
        "encounter_witnesses",
        "proximity_pairs",
        "area_geofence_counts",
        "reconstruct_encounters",
    ],
)
def test_skew_handling_preserves_query_results(spark, awkward_dir, name):
    result_df = get_queries()[name](spark, awkward_dir)
    assert_same_rows(result_df, run_sql(sql.build_query(name), awkward_dir))
