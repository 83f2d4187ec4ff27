"""Encode the words of a corpus as token ids, processing each distinct word only once.

Each block of texts is dictionary-encoded into its distinct words and a layout, which stores the
dictionary index (slot) at each position. Words from all blocks are hash-partitioned into shards and
encoded there. The ids are shuffled back to their source blocks, where the layout restores the word
order. A word is shuffled once per block, regardless of its frequency.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, when

from closequarters.llm.arrays import (
    to_list_array,
    blocks,
    dictionary_encode_lists,
    lengths,
    list_parent_indices,
    sum_by_group,
)
from closequarters.llm.packets import (
    UNCOMPRESSED_WRITE_OPTIONS,
    PACKET_SCHEMA,
    Exchange,
    build_packet_table,
    pack,
    unpack,
)
from closequarters.sources.scratch import stage

Splitter = Callable[[pa.Array], pa.ListArray]
Translator = Callable[[pa.Array], pa.ListArray]


@dataclass(frozen=True)
class ExplodedWords:
    """A dictionary-encoded corpus: the ``words`` grouped by shard, and each block's layout."""

    words: GroupedData
    layouts: GroupedData
    exchange: Exchange

    def reassemble(
        self,
        responses: DataFrame,
        finish: Callable[[int, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``finish`` with each block's id and rows, with ``text`` replaced by ``ids``."""
        return self.rejoin(responses, partial(_restore_word_order, finish), schema)

    def rejoin(
        self, responses: DataFrame, finish: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Call ``finish`` with each block's id, its rows' ``slots``, and each slot's token ids."""
        cogrouped = self.layouts.cogroup(self.exchange.receive(responses))
        return cogrouped.applyInArrow(partial(_rejoin, finish), schema)


def explode_words(
    texts: DataFrame,
    split: Splitter,
    exchange: Exchange,
    count_where: str | None = None,
) -> ExplodedWords:
    """Split each ``text`` into words, keeping the other columns (simple types) in the layout.

    If ``count_where`` names a boolean column, each word gets a per-block ``count`` over the rows
    where it is true. The result is then staged, so words can be counted before they are encoded.
    """
    explode = partial(_explode, split, exchange, count_where)
    exploded = texts.mapInArrow(explode, f"{PACKET_SCHEMA}, is_layout boolean")
    exploded = (
        stage(exploded, "words", **UNCOMPRESSED_WRITE_OPTIONS)
        if count_where
        else exploded
    )
    # Both branches reuse this shuffle, so the texts are split once. Each nulls out the other's
    # packets, because a filter would be pushed below the shuffle and prevent exchange reuse.
    shuffled = exploded.repartition("shard")
    is_layout = col("is_layout")
    words = shuffled.select("shard", when(~is_layout, col("packet")).alias("packet"))
    layouts = shuffled.select("shard", when(is_layout, col("packet")).alias("packet"))
    return ExplodedWords(exchange.receive(words), layouts.groupBy("shard"), exchange)


def answer_words(
    translate: Translator, exchange: Exchange, packets: pa.Table
) -> pa.Table:
    """Encode each distinct word within a shard's task and send its ids to the requesting blocks."""
    requests = unpack(packets)
    if requests is None:
        return build_packet_table([], [])
    words = requests["word"].combine_chunks().dictionary_encode()
    ids = translate(words.dictionary).take(words.indices)
    return exchange.send(
        pa.table({"slot": requests["slot"], "ids": ids}), requests["block"].to_numpy()
    )


def _explode(split, exchange, count_where, batches):
    for block_index, block in enumerate(blocks(batches, exchange.block_bytes)):
        word_lists = split(block["text"])
        words, slots = dictionary_encode_lists(word_lists)
        slot_lists = to_list_array(slots.astype(np.int32), lengths(word_lists))
        layout = pack(
            pa.table(block.drop_columns("text")).append_column("slots", slot_lists)
        )
        block_id = _compute_block_id(block_index, layout, words)
        requests = {
            "word": words,
            "block": np.full(len(words), block_id),
            "slot": np.arange(len(words)),
        }
        if count_where:
            is_counted = np.repeat(np.asarray(block[count_where]), lengths(word_lists))
            requests["count"] = sum_by_group(
                slots[is_counted], None, len(words)
            ).astype(np.int32)
        packet_tables = exchange.send_by(
            pa.table(requests), ["word"]
        ), build_packet_table([block_id], [layout])
        for is_layout, packet_table in enumerate(packet_tables):
            layout_flags = pa.array(np.full(len(packet_table), is_layout, bool))
            yield from packet_table.append_column(
                "is_layout", layout_flags
            ).to_batches()


def _compute_block_id(block_index, layout, words):
    """Hash the block's position and content, so a retried task never gets another block's ids."""
    digest = hashlib.sha256(
        f"{TaskContext.get().partitionId()}/{block_index}/".encode()
    )
    digest.update(layout)
    digest.update(words.buffers()[2] or b"")
    return int.from_bytes(digest.digest()[:8]) >> 1


def _rejoin(finish, key, layout_packets, answer_packets):
    layout = unpack(layout_packets)
    responses = unpack(answer_packets)
    if layout is None and responses is None:
        return pa.table({})
    slots = pc.list_flatten(layout["slots"]).to_numpy() if layout else np.int32([])
    if slots.max(initial=-1) + 1 != len(responses or ()):
        raise RuntimeError(
            "the input changed when a task was repeated; store it as a table first"
        )
    ids = responses.sort_by("slot")["ids"] if responses else layout["slots"][:0]
    return finish(key[0].as_py(), layout, ids.combine_chunks())


def _restore_word_order(finish, block, layout, ids):
    slot_lists = layout["slots"].combine_chunks()
    ordered_ids = ids.take(slot_lists.flatten())
    id_lists = to_list_array(
        ordered_ids.flatten(),
        sum_by_group(
            list_parent_indices(slot_lists), lengths(ordered_ids), len(slot_lists)
        ),
    )
    return finish(block, layout.drop_columns("slots").append_column("ids", id_lists))
