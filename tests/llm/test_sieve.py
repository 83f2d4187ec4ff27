"""Tests that Bloom filter joins match plain joins while shuffling few rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from closequarters.llm import sieve
from closequarters.llm.rows import wrap_rows_with_key, row_key
from closequarters.operators import skew
from tests.llm.corpus import make_edge_case_rows, to_multiset, documents


@pytest.fixture(scope="module")
def no_broadcasts():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "fits_broadcast", lambda table: False)
        yield


@pytest.mark.side_by_side
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("chosen", ["doc_id IS NULL OR doc_id % 3 = 1", "false"])
def test_bloom_filter_join_matches_plain_join_on_edge_cases(
    spark, no_broadcasts, how, chosen
):
    docs = documents(spark, make_edge_case_rows())
    left_df = wrap_rows_with_key(docs, row_key())
    right_df = docs.filter(chosen).select(row_key(), lit(7).alias("found")).distinct()
    assert to_multiset(
        sieve.bloom_filter_join(left_df, right_df, "key", how)
    ) == to_multiset(left_df.join(right_df, "key", how))


@pytest.mark.side_by_side
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    left_df = spark.range(200_000)
    right_df = spark.range(0, 200_000, 20)
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        left_df, right_df, "id", n_pages=40
    )
    assert unmatched_df.filter("id % 20 = 0").isEmpty()
    assert 10_000 <= candidates_df.count() == 200_000 - unmatched_df.count() < 12_000
    assert (
        "hashpartitioning"
        not in unmatched_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.side_by_side
def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="one type"):
        sieve.bloom_filter_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id"
        )


@pytest.mark.parametrize("n_keys", [2_000, 3_000])
def test_saturated_or_skipped_bloom_filter_loses_no_rows(
    spark, no_broadcasts, monkeypatch, n_keys
):
    monkeypatch.setattr(sieve, "MAX_PAGES", 1)
    left_df = spark.range(-1, 5_000).selectExpr("nullif(id, -1) AS id")
    unmatched_df = sieve.bloom_filter_join(
        left_df, spark.range(n_keys), "id", "left_anti"
    )
    assert to_multiset(unmatched_df) == to_multiset(
        [value] for value in [None, *range(n_keys, 5_000)]
    )
