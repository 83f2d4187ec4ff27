"""Tests for SimHash fingerprints and connected components against a brute-force reference."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
import xxhash

from closequarters.llm import queries, simhash
from tests.llm.corpus import (
    make_edge_case_rows,
    to_multiset,
    documents,
    ascii_lower,
    generate_text,
    words_of,
)

pytestmark = pytest.mark.side_by_side


def fingerprint(text: str | None) -> int:
    words = words_of(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def groups(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force_pairs(values, radius=3):
    return [
        (a, b)
        for a, b in itertools.combinations(values, 2)
        if (a ^ b).bit_count() <= radius
    ]


def expected_rows(rows) -> list[tuple]:
    fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    values = {value for _, value in fingerprints}
    components = groups(values, brute_force_pairs(values))

    def find_min_doc_id(value):
        return min(
            (i for i, x in fingerprints if i is not None and x in components[value]),
            default=None,
        )

    return [(doc_id, value, find_min_doc_id(value)) for doc_id, value in fingerprints]


def test_matches_reference_on_edge_cases_and_near_duplicates(spark):
    original = generate_text(9, 1_500)
    rows = make_edge_case_rows() + [(n, f"{original} edit{n}") for n in range(20)]
    rows += [(30, "a b c d"), (31, "A  B\nC d")]
    result_df = simhash.find_near_duplicates(documents(spark, rows)).drop("key")
    expected = expected_rows(rows)
    assert to_multiset(result_df) == to_multiset(
        (doc_id, to_signed_int64(value), min_id) for doc_id, value, min_id in expected
    )
    assert len({value for _, value, min_id in expected if min_id == 0}) > 1


@pytest.mark.parametrize(
    "search",
    [
        simhash.SimHashConfig(),
        simhash.SimHashConfig(tile_size=8, bucket_size=50),
        simhash.SimHashConfig(radius=5, tile_size=30, bucket_size=1),
        simhash.SimHashConfig(radius=8, tile_size=30, bucket_size=1),
    ],
)
def test_components_match_brute_force_across_tile_and_bucket_sizes(spark, search):
    rng = random.Random(2)
    values = [0, 2**64 - 1] + [rng.getrandbits(64) for _ in range(100)]
    for _ in range(900):
        flipped_bits = rng.sample(range(rng.choice([20, 64])), rng.randint(1, 7))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in values], "fingerprint long"
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in simhash.links(fingerprints_df, search).collect()
    ]
    assert groups(values, edges) == groups(
        values, brute_force_pairs(set(values), search.radius)
    )


@pytest.mark.parametrize(
    ("n_values", "n_bands"),
    [(0, 1), (10**5, 1), (10**9, 4), (10**11, 10), (10**13, 20)],
)
def test_band_masks_bound_bucket_size_and_cover_all_pairs_within_radius(
    n_values, n_bands
):
    masks = simhash.choose_band_masks(n_values)
    assert len(masks) == n_bands
    assert n_values >> masks[0].bit_count() <= 4 * simhash.SimHashConfig.bucket_size
    for flipped_bits in itertools.combinations([1 << bit for bit in range(64)], 3):
        assert not all(sum(flipped_bits) & mask for mask in masks)


def test_tile_pairs_with_distant_popcounts_are_pruned(spark):
    fingerprints_df = spark.createDataFrame(
        [((1 << popcount) - 1,) for popcount in (1, 4, 8)], "fingerprint long"
    )
    pairs_df = simhash.build_tile_pairs(fingerprints_df).selectExpr(
        "bit_count(own[0])", "bit_count(other[0])"
    )
    assert to_multiset(pairs_df) == to_multiset([(1, 1), (1, 4), (4, 4), (8, 8)])


def test_dense_cluster_produces_few_edges(spark):
    fingerprints_df = spark.range(1 << 12).toDF("fingerprint")
    edges = simhash.links(fingerprints_df).collect()
    assert len(edges) < 8 << 12
    assert len({node for edge in edges for node in edge}) == 1 << 12


def test_deduplication_keeps_one_row_per_component(spark):
    docs = documents(
        spark,
        make_edge_case_rows()
        + [(130, generate_text(5, 40))] * 2
        + [(None, generate_text(5, 40))],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df) <= to_multiset(docs)
    expected_ids = [-5, 100, *range(103, 110), None, 120, 120, 130]
    assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
        (doc_id,) for doc_id in expected_ids
    )


def test_deduplication_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, month_dir):
    expected = expected_rows(
        queries.read_table(spark, month_dir, "documents").collect()
    )
    result_df = queries.simhash_components(spark, month_dir)
    assert to_multiset(result_df) == to_multiset(
        (doc_id, f"{value:016x}", min_id) for doc_id, value, min_id in expected
    )
