"""Test the compressed shuffle and the array utilities shared by several operators."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st

from closequarters.llm.arrays import to_list_array, blocks, distinct, split_words
from closequarters.llm.packets import Exchange, map_shards, unpack
from closequarters.llm.rows import select_texts
from closequarters.llm.word_shuffle import answer_words, explode_words
from tests.llm.corpus import to_multiset, documents, generate_text, words_of


@pytest.mark.side_by_side
@pytest.mark.parametrize("fan_out", [3, 512])
def test_equal_keys_are_colocated_regardless_of_hop_count(spark, fan_out):
    def count_keys(packets):
        return unpack(packets).group_by("key").aggregate([([], "count_all")])

    keys_df = spark.range(0, 6_000, 1, 3).selectExpr("string(id % 200) AS key")
    shards = Exchange(20, fan_out=fan_out).spread(keys_df, ["key"])
    counts_df = map_shards(shards, count_keys, "key string, count_all long")
    assert to_multiset(counts_df) == to_multiset((str(key), 30) for key in range(200))


@pytest.mark.side_by_side
def test_distinct_words_are_encoded_once_and_reassembled_in_order(spark):
    def assign_random_ids(words):
        random_prefixes = np.random.default_rng().integers(1 << 40, size=len(words))
        return to_list_array(
            random_prefixes * 100 + pc.utf8_length(words).to_numpy(),
            np.ones(len(words), int),
        )

    texts = {doc_id: generate_text(doc_id, 200) for doc_id in range(20)}
    exchange = Exchange(10, block_bytes=3_000, fan_out=3)
    exploded = explode_words(
        select_texts(documents(spark, texts.items())), split_words, exchange
    )
    responses_df = map_shards(
        exploded.words, partial(answer_words, assign_random_ids, exchange)
    )
    encoded_df = exploded.reassemble(
        responses_df, lambda _, rows: rows, "doc_id long, ids array<long>"
    )
    word_id_pairs = {
        pair
        for doc_id, ids in encoded_df.collect()
        for pair in zip(words_of(texts.pop(doc_id)), ids, strict=True)
    }
    assert not texts
    assert len(word_id_pairs) == len({word for word, _ in word_id_pairs})
    assert all(word_id % 100 == len(word) for word, word_id in word_id_pairs)


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**63 - 1)))
def test_distinct_matches_numpy(values):
    values = np.array(values, np.int64)
    expected = np.unique_all(values)
    actual = distinct(values)
    assert actual.first.tolist() == expected.indices.tolist()
    assert actual.counts.tolist() == expected.counts.tolist()
    assert actual.numbers.tolist() == expected.inverse_indices.tolist()


@given(st.lists(st.text(max_size=40)), st.integers(1, 60))
def test_blocks_preserve_text_boundaries_and_order(texts, block_bytes):
    text_blocks = list(
        blocks([pa.record_batch({"text": pa.array(texts, pa.string())})], block_bytes)
    )
    assert [
        text for block in text_blocks for text in block["text"].to_pylist()
    ] == texts
    assert all(
        len("".join(block["text"].to_pylist()[1:]).encode()) <= block_bytes
        for block in text_blocks
    )
