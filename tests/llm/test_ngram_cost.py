"""Test language model optimisations: compact packets, n-gram lookups and shard-local counts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from closequarters.llm import ngrams
from closequarters.llm.katz_estimation import SmoothingConfig, count_ngrams
from closequarters.llm.packets import Exchange, build_packet_table, pack, unpack
from closequarters.llm.rows import select_texts
from closequarters.llm.sequences import Sequences, build_ranked_vocabulary, tokenize
from tests.llm.corpus import documents

WORD = st.integers(0, 3) | st.integers(0, 2**40)
TRIGRAMS = st.lists(st.tuples(WORD, WORD, WORD))


def columns(trigrams) -> list[np.ndarray]:
    return list(np.array(trigrams, np.int64).reshape(-1, 3).T)


def test_pack_stores_only_significant_bytes():
    ids = np.random.default_rng(0).integers(60_000, size=1_000)
    table = pa.table(
        {"w1": ids, "block": np.full(1_000, 2**60), "row": np.arange(1_000) * 90}
    )
    packed_table = pa.ipc.open_stream(pack(table)).read_all()
    assert packed_table.nbytes == 1_000 * (2 + 0 + 1)


@pytest.mark.parametrize("kind", [np.int8, np.int32, np.int64, np.uint64])
@settings(deadline=None)
@given(data=st.data())
def test_integers_round_trip_through_packets(kind, data):
    low, high = np.iinfo(kind).min, np.iinfo(kind).max
    int_strategy = st.sampled_from([low, high, 0]) | st.integers(low, high)
    values = np.array(data.draw(st.lists(int_strategy)), kind)
    table = pa.table({"count": values, "row": values})
    assert unpack(build_packet_table([0], [pack(table)])).equals(table)


def test_unpack_handles_mixed_schemas_nulls_and_parquet():
    parquet_buffer = pa.BufferOutputStream()
    pq.write_table(pa.table({"id": [3]}), parquet_buffer)
    tables = {"id": [1]}, {"id": [None, 2], "backoff": [0.5, None]}
    packets = [
        *(pack(pa.table(x)) for x in tables),
        None,
        parquet_buffer.getvalue().to_pybytes(),
    ]
    expected = {"id": [1, None, 2, 3], "backoff": [None, 0.5, None, None]}
    assert unpack(build_packet_table([0] * 4, packets)).to_pydict() == expected


def test_send_partitions_numeric_rows_by_shard_and_preserves_order():
    rng = np.random.default_rng(0)
    row_ids = np.arange(100_000)
    shard_ids = rng.integers(300, size=len(row_ids))
    weights = rng.random(len(row_ids))
    backoffs = pa.array(weights, mask=weights < 0.1)
    table = pa.table({"row": row_ids, "n": row_ids * 0, "backoff": backoffs})
    packets = Exchange(300).send(table, shard_ids).sort_by("shard")
    assert packets["shard"].to_pylist() == list(range(300))
    assert all(
        unpack(packets.slice(n, 1)).equals(table.filter(shard_ids == n))
        for n in range(300)
    )


@settings(deadline=None)
@given(TRIGRAMS, TRIGRAMS)
def test_lookup_finds_exactly_the_known_ngrams(known_ngrams, other_ngrams):
    indices = ngrams.look_up_ngrams(
        columns(known_ngrams + other_ngrams), columns(known_ngrams)
    )
    actual = [known_ngrams[index] if index >= 0 else None for index in indices]
    assert actual == [
        ngram if ngram in known_ngrams else None
        for ngram in known_ngrams + other_ngrams
    ]


@settings(deadline=None)
@given(TRIGRAMS)
def test_prefix_counts_are_exact(windows):
    for n, (words, counts) in enumerate(
        ngrams.iter_prefix_counts(columns(windows)), start=1
    ):
        expected = Counter(window[:n] for window in windows)
        assert sorted(zip(zip(*words), counts)) == sorted(expected.items())


def test_hot_ngram_index_distinguishes_hashes_with_equal_low_bits():
    hashes = np.arange(6) << 40
    splits = np.ones(6, int)
    matches, hot_splits = ngrams.HotNgramIndex(
        hashes[[1, 2, 4]], np.array([7, 8, 9])
    ).find(hashes)
    splits[matches] = hot_splits
    assert splits.tolist() == [1, 7, 8, 1, 9, 1]


def test_only_hot_ngram_counts_are_reshuffled(spark, tmp_path):
    rows = [(n, f"x{n} " + "la " * 50 + f"y{n}") for n in range(200)]
    texts_df = select_texts(documents(spark, rows), lit(True).alias("is_training"))
    tokens = tokenize(texts_df, Exchange(4, block_bytes=8_000))
    vocabulary = build_ranked_vocabulary(tokens)
    sequences = Sequences.of(tokens, vocabulary, str(tmp_path))
    router = ngrams.ShardRouter.of(sequences, tokens.exchange, 3)
    ngrams_df, _ = count_ngrams(sequences, vocabulary, router, SmoothingConfig())
    reshuffled_counts = unpack(ngrams_df.filter("order = 3 AND has_spread").toArrow())
    local_counts = unpack(ngrams_df.filter("order = 3 AND NOT has_spread").toArrow())
    assert reshuffled_counts["count"].to_pylist() == [200 * 48]
    assert local_counts["count"].to_pylist() == [1] * 200 * 4
