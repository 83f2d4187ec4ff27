"""Encode a corpus as sequences of word ids for exact, efficient n-gram extraction."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
)

from closequarters.llm.arrays import to_list_array, lengths, split_words
from closequarters.llm.packets import (
    UNCOMPRESSED_WRITE_OPTIONS,
    PACKET_SCHEMA,
    Exchange,
    sum_by_keys,
    build_packet_table,
    pack,
    map_packets,
    map_shards,
    unpack,
)
from closequarters.llm.word_shuffle import ExplodedWords, answer_words, explode_words
from closequarters.sources.scratch import stage

# Words are ASCII-lowercased, so they cannot collide with these boundary tokens.
START, END = "<S>", "</S>"

# The id for out-of-vocabulary words and for padding past the end of a text or n-gram.
NO_WORD_ID = 0


def tokenize(texts: DataFrame, exchange: Exchange) -> ExplodedWords:
    """Split each ``text`` into words with boundary tokens, counting only ``is_training`` rows."""
    return explode_words(
        texts, _split_with_boundary_tokens, exchange, count_where="is_training"
    )


def build_ranked_vocabulary(tokens: ExplodedWords) -> DataFrame:
    """Return each counted ``word`` or boundary token, its ``count`` and frequency rank (``id``)."""
    counts = map_shards(tokens.words, _count_words, "word string, count long")
    ranked = stage(counts, "word-counts").orderBy(desc("count"), "word")
    # These ids hold the partition id in the high bits and the row offset within it in the low bits.
    ranked = stage(
        ranked.withColumn("id", monotonically_increasing_id()), "ranked-words"
    )
    partition_id = shiftright("id", 33)
    sizes = dict(ranked.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [1, *(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1))]
    ).tolist()
    rank = lit(offsets)[partition_id] + col("id") - shiftleft(partition_id, 33)
    return ranked.withColumn(
        "id", rank.cast("int" if offsets[-1] < 1 << 31 else "long")
    )


@dataclass(frozen=True)
class WordCounts:
    """A run-length encoded lookup from word id to count.

    N tokens have fewer than sqrt(2N) distinct counts, so this fits in every task's memory even
    when the vocabulary does not.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> WordCounts:
        """Build the lookup from the output of ``build_ranked_vocabulary``."""
        runs = (
            vocabulary.groupBy("count")
            .agg(F.min("id").alias("id"))
            .toArrow()
            .sort_by("id")
        )
        return cls(runs["id"].to_numpy(), np.r_[0, runs["count"].to_numpy()])

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right")]


class Block(NamedTuple):
    """A batch of ``rows`` with each token's row index (``owner``) and ``ids`` index (``slots``)."""

    number: int
    rows: pa.Table
    owner: np.ndarray
    slots: np.ndarray
    ids: np.ndarray

    def windows(self, size: int) -> list[np.ndarray]:
        """Return the ids of each token and of the next ``size - 1`` tokens in the same text."""
        word_ids = [self.ids.take(self.slots)]
        last_indices = np.flatnonzero(
            np.append(self.owner[1:] != self.owner[:-1], True)
        )
        while len(word_ids) < size:
            word_ids.append(np.roll(word_ids[-1], -1))
            word_ids[-1][last_indices] = NO_WORD_ID
        return word_ids


@dataclass(frozen=True)
class Sequences:
    """A staged table with one row per ``Block``. Each text includes its start and end tokens."""

    blocks: DataFrame

    @classmethod
    def of(
        cls, tokens: ExplodedWords, vocabulary: DataFrame, output_dir: str
    ) -> Sequences:
        """Encode the words as ids and write the result to ``output_dir``, which must be empty."""
        vocab_shards = tokens.exchange.spread(vocabulary.select("word", "id"), ["word"])
        look_up_ids = partial(_look_up_word_ids, tokens.exchange)
        responses = tokens.words.cogroup(vocab_shards).applyInArrow(
            look_up_ids, PACKET_SCHEMA
        )
        schema = f"{PACKET_SCHEMA}, slots binary, ids binary"
        blocks = tokens.rejoin(responses, _pack_block, schema)
        blocks.write.mode("append").options(**UNCOMPRESSED_WRITE_OPTIONS).parquet(
            output_dir
        )
        return cls(vocabulary.sparkSession.read.schema(schema).parquet(output_dir))

    def map(
        self, func: Callable[[Block], pa.Table], schema: str = PACKET_SCHEMA
    ) -> DataFrame:
        """Apply ``func`` to each block."""
        return map_packets(self.blocks, lambda row: func(_unpack_block(row)), schema)


def _split_with_boundary_tokens(texts):
    return split_words(
        pc.binary_join_element_wise(START, pc.ascii_lower(texts), END, " ")
    )


def _count_words(packets):
    words = unpack(packets)
    if words is None:
        return pa.table({})
    return sum_by_keys(
        words.select(["word", "count"]).filter(pc.greater(words["count"], 0)), ["word"]
    )


def _look_up_word_ids(exchange, asked, vocabulary):
    lookup = unpack(vocabulary) or pa.table(
        {"word": [""], "id": np.int32([NO_WORD_ID])}
    )

    def encode_words(words):
        ids = (
            lookup["id"].take(pc.index_in(words, lookup["word"])).fill_null(NO_WORD_ID)
        )
        return to_list_array(ids.combine_chunks(), np.ones(len(words), int))

    return answer_words(encode_words, exchange, asked)


def _pack_block(number, rows, ids):
    slots = rows["slots"].combine_chunks()
    rows = rows.drop_columns("slots").append_column("n_slots", pa.array(lengths(slots)))
    block = build_packet_table([number], [pack(rows)])
    for name, lists in (("slots", slots), ("ids", ids)):
        block = block.append_column(
            name, pa.array([pack(pa.table({name: lists.flatten()}))])
        )
    return block


def _unpack_block(row):
    rows = unpack(row)
    slots, ids = (
        unpack(pa.table({"packet": row[x]}))[x].to_numpy() for x in ("slots", "ids")
    )
    row_indices = np.repeat(
        np.arange(len(rows), dtype=np.int32), rows["n_slots"].to_numpy()
    )
    return Block(
        row["shard"][0].as_py(), rows.drop_columns("n_slots"), row_indices, slots, ids
    )
