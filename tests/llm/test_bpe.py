"""Test byte-pair encoding against tiktoken and verify encode/decode round trips."""

from __future__ import annotations

import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from closequarters.llm import bpe, queries
from tests.llm.corpus import make_edge_case_rows, to_multiset, documents, generate_text

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return queries.load_multilingual_ranks()


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.side_by_side
@pytest.mark.parametrize("block_bytes", [20_000, bpe.BLOCK_BYTES])
def test_edge_case_encoding_matches_tiktoken(spark, ranks, expected_ids, block_bytes):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, 900)) for doc_id in range(30)
    ]
    encoded_df = bpe.encode(documents(spark, rows), ranks, block_bytes=block_bytes)
    actual_df = encoded_df.withColumn("decoded", bpe.decode("token_ids", ranks))
    assert to_multiset(actual_df) == to_multiset(
        (r[0], expected_ids(r[1]), (r[1] or "").encode()) for r in rows
    )


@pytest.mark.side_by_side
def test_unicode_pretokenization_matches_tiktoken(spark, ranks, expected_ids):
    """After a letter or digit, "'s" is one token; after a symbol, the apostrophe joins the symbol."""
    code_points = [code for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    samples = [f"{chr(code)}'s" for code in code_points]
    rows = [
        (start, "".join(samples[start : start + 512]))
        for start in range(0, len(samples), 512)
    ]
    actual_ids = dict(bpe.encode(documents(spark, rows), ranks).collect())
    assert [
        doc_id for doc_id, text in rows if actual_ids[doc_id] != expected_ids(text)
    ] == []


@pytest.mark.side_by_side
@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_round_trip_handles_empty_and_null_input(spark, ranks, rows):
    actual_df = bpe.round_trip(documents(spark, rows), ranks)
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, [], b"") for doc_id, _ in rows
    )


@pytest.mark.side_by_side
def test_query_returns_digests_for_every_document(spark, month_dir, expected_ids):
    def build_expected_row(doc):
        ids = expected_ids(doc.text)
        contents = ",".join(map(str, ids)), doc.text or ""
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(x.encode()).hexdigest() for x in contents),
        )

    actual_df = queries.bpe_round_trip(spark, month_dir)
    docs = queries.read_table(spark, month_dir, "documents").collect()
    assert to_multiset(actual_df) == to_multiset(map(build_expected_row, docs))
    assert "ReusedExchange" in actual_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.side_by_side
def test_invalid_utf8_bytes_become_replacement_characters(spark, ranks):
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert bpe.round_trip(invalid_df, ranks).first().decoded == "a\ufffdb".encode()


@pytest.mark.side_by_side
def test_unknown_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        [([104, 105],), ([999],), ([None],), (None,)], "ids array<long>"
    )
    decoded = [
        row[0] for row in ids_df.select(bpe.decode("ids", SINGLE_BYTES)).collect()
    ]
    assert decoded == [b"hi", None, None, b""]


def test_merges_lowest_rank_first_and_leftmost_pair_on_ties():
    ranks = SINGLE_BYTES | {b"bc": 256, b"ab": 257, b"aa": 258}
    assert bpe.merge_bytes(b"abc", ranks) == [ord("a"), 256]
    assert bpe.merge_bytes(b"aaa", ranks) == [258, ord("a")]


@settings(deadline=None, max_examples=300)
@given(st.text("aeinrstßéж字", min_size=1, max_size=80))
def test_merge_bytes_matches_tiktoken(ranks, expected_ids, word):
    assert bpe.merge_bytes(word.encode(), ranks) == expected_ids(word)


def test_rejects_invalid_vocabularies_and_patterns(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(documents(spark, []), {b"a": 0})
    with pytest.raises(ValueError, match="groups"):
        bpe.encode(documents(spark, []), SINGLE_BYTES, "(a)|b")
