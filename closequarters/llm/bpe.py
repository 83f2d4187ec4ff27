"""Byte-level byte-pair encoding (BPE) and decoding using a token rank file.

Merging bytes is the expensive step and words repeat, so the corpus is exploded into pre-tokens with
their positions, each distinct pre-token is encoded exactly once, and the token IDs are joined back
in their original order (see ``word_shuffle``).
"""

from __future__ import annotations

import base64
import heapq
import sys
from collections.abc import Mapping
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce

from closequarters.functions.columns import ColumnOrName, column
from closequarters.llm.arrays import BLOCK_BYTES, to_list_array, iter_slices, lengths
from closequarters.llm.packets import Exchange, map_shards
from closequarters.llm.rows import select_texts
from closequarters.llm.word_shuffle import answer_words, explode_words

# GPT-2 style pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ENCODED_SCHEMA = "doc_id long, token_ids array<int>"

Ranks = Mapping[bytes, int]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file on the driver. Each line has a base64 token and its ID."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode the full ``text`` of each row of ``docs``, returning ``doc_id`` and ``token_ids``.

    Each match of ``pattern`` is encoded independently, with no special tokens. Pairs of equal rank
    merge left to right. Null or empty text produces no tokens. Rows with null IDs and duplicate
    rows are preserved, and other columns are ignored. A task holds ``block_bytes`` of text at a
    time, or a single document if that is larger.

    Letters and digits are defined by Arrow's Unicode tables. Newer ones known only to the
    ``regex`` package are treated as symbols, matching common tokenizer libraries.
    """
    return _encode_documents(
        docs, ranks, pattern, block_bytes, _build_token_rows, ENCODED_SCHEMA
    )


def decode(token_ids: ColumnOrName, ranks: Ranks) -> Column:
    """Decode an array of token IDs to bytes.

    IDs are looked up in order, without a shuffle. The token table is sent to every task because
    its size is bounded by the vocabulary. A null or empty array decodes to empty bytes; an array
    containing a null or unknown ID decodes to null.
    """
    tokens = _build_token_table(ranks)

    def join_bytes(id_lists: pa.Array) -> pa.Array:
        return _concat_token_bytes(tokens, id_lists)

    ids = coalesce(column(token_ids), array()).cast("array<int>")
    return arrow_udf(join_bytes, "binary")(ids)


def round_trip(
    docs: DataFrame,
    ranks: Ranks,
    pattern: str = SPLIT_PATTERN,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode ``docs`` and add a ``decoded`` column, using one Python worker instead of two."""
    finalize = partial(_build_decoded_rows, _build_token_table(ranks))
    return _encode_documents(
        docs, ranks, pattern, block_bytes, finalize, f"{ENCODED_SCHEMA}, decoded binary"
    )


def merge_bytes(word: bytes, ranks: Ranks) -> list[int]:
    """Encode one pre-token as token IDs. A heap of adjacent pairs keeps this O(n log n)."""
    if word in ranks:
        return [ranks[word]]
    get_rank, size = ranks.get, len(word)
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size - 1))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(word[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if middle >= end or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, size + 1
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size:
            prev_starts[end] = start
            if (rank := get_rank(word[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end <= size]


def _encode_documents(docs, ranks, pattern, block_bytes, finalize, schema):
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must not have capturing groups")
    texts = select_texts(docs)
    exchange = Exchange.sized_for(texts, block_bytes)
    exploded = explode_words(
        texts,
        partial(_pre_tokenize, pattern, _find_code_points_unknown_to_arrow()),
        exchange,
    )
    encode_shard = partial(answer_words, partial(_encode_words, ranks), exchange)
    return exploded.reassemble(
        map_shards(exploded.words, encode_shard), finalize, schema
    )


@cache
def _find_code_points_unknown_to_arrow() -> np.ndarray:
    """Return the code points that ``regex`` classifies as letters or digits but Arrow does not."""
    regex_alnum = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
    )
    unknown_to_arrow = regex_alnum.filter(pc.invert(pc.utf8_is_alnum(regex_alnum)))
    return np.fromiter(map(ord, unknown_to_arrow.to_pylist()), np.uint32)


def _pre_tokenize(pattern, newer, texts):
    splitter = regex.compile(pattern)
    is_unknown = np.zeros(sys.maxunicode + 1, bool)
    is_unknown[newer] = True
    replacements = dict.fromkeys(newer.tolist(), "\ufffd")

    def split(text: str) -> list[str]:
        if (
            text.isascii()
            or not is_unknown[np.frombuffer(text.encode("utf-32-le"), "<u4")].any()
        ):
            return splitter.findall(text)
        return [
            text[slice(*match.span())]
            for match in splitter.finditer(text.translate(replacements))
        ]

    pre_tokens = [pa.array(split(text.as_py()), pa.string()) for text in texts]
    return to_list_array(
        pa.concat_arrays(pre_tokens), np.fromiter(map(len, pre_tokens), np.int64)
    )


def _encode_words(ranks, words):
    ids = [merge_bytes(word, ranks) for word in words.cast(pa.binary()).to_pylist()]
    return pa.array(ids, pa.list_(pa.int32()))


def _build_token_rows(_block, rows):
    return rows.rename_columns({"ids": "token_ids"})


def _build_decoded_rows(tokens, block, rows):
    decoded = _concat_token_bytes(tokens, rows["ids"].combine_chunks())
    return _build_token_rows(block, rows).append_column("decoded", decoded)


def _build_token_table(ranks):
    return pa.record_batch(
        {"id": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )


def _concat_token_bytes(tokens, id_lists):
    decoded = [pa.array([], pa.binary())]
    for chunk in iter_slices(id_lists):
        token_bytes = tokens["bytes"].take(pc.index_in(chunk.flatten(), tokens["id"]))
        decoded.append(pc.binary_join(to_list_array(token_bytes, lengths(chunk)), b""))
    return pa.concat_arrays(decoded)
