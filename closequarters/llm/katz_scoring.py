"""Evaluate the Katz backoff recursion for every token in a corpus.

A token's probability at order n is its probability at order n - 1 times a factor: the context's
backoff weight for an unseen n-gram, otherwise the ratio of the n-gram's probability to its
suffix's. A factor depends only on the n-gram and its context, which are co-located in one shard.
Each token is therefore shuffled once, and only per-document sums of log factors are shuffled back.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from closequarters.llm.katz_estimation import ModelSummary
from closequarters.llm.ngrams import (
    ShardRouter,
    unpack_by_order,
    get_prefix_word_ids,
    look_up_ngrams,
)
from closequarters.llm.packets import (
    PACKET_SCHEMA,
    build_packet_table,
    pack,
    map_packets,
    unpack,
)
from closequarters.llm.sequences import Block, Sequences, WordCounts
from closequarters.sources.scratch import stage

# Number of model parts, applied sequentially. More parts use less disk but each rereads the corpus.
NUM_PARTS = 2

SCORES_SCHEMA = (
    "doc_id long, is_training boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


class _NgramIndex(NamedTuple):
    """Index of a shard's n-grams of one order. ``contexts`` is the subset with backoff weights."""

    words: list[np.ndarray]
    logs: np.ndarray
    """Cumulative log10 factor of each n-gram and its prefixes."""
    contexts: list[np.ndarray]
    backoffs: np.ndarray


def score_sequences(
    sequences: Sequences,
    model: DataFrame,
    routes: ShardRouter,
    summary: ModelSummary,
    word_counts: WordCounts,
) -> DataFrame:
    """Return a ``SCORES_SCHEMA`` row per document. ``model`` must be sharded by ``routes``."""
    receive = routes.exchange.receive
    spread_packets = (
        model.filter("has_spread") if "has_spread" in model.columns else model
    )
    replicas = routes.exchange.relayed(
        map_packets(spread_packets, lambda row: routes.send_copies(unpack(row)))
    )
    entries = model.select("shard", "packet").union(stage(replicas, "crowded-grams"))
    scores = sequences.map(partial(_score_unigrams, summary, word_counts))
    for part in range(NUM_PARTS):
        windows = receive(sequences.map(partial(_send_windows, routes, part)))
        shards = windows.cogroup(
            entries.filter(entries["shard"] % NUM_PARTS == part).groupBy("shard")
        )
        factors = receive(
            shards.applyInArrow(partial(_send_factors, routes, summary), PACKET_SCHEMA)
        )
        updated_scores = (
            scores.groupBy("shard")
            .cogroup(factors)
            .applyInArrow(_apply_factors, PACKET_SCHEMA)
        )
        scores = stage(updated_scores, "scores")
    return map_packets(scores, unpack, SCORES_SCHEMA)


def _score_unigrams(
    summary: ModelSummary, word_counts: WordCounts, block: Block
) -> pa.Table:
    """Compute each document's unigram ``score``, the base case of the recursion."""
    starts = np.searchsorted(
        block.owner, np.arange(len(block.rows), dtype=block.owner.dtype)
    )
    word_indices = block.slots.astype(np.intp)
    counts = word_counts(block.ids)
    unigram_probs = summary.discounted(1, counts) / max(summary.tokens, 1)

    def sum_by_document(word_values: np.ndarray) -> np.ndarray:
        token_values = word_values.take(word_indices)
        # Exclude the start token, which is never predicted.
        token_values[starts] = 0
        return np.add.reduceat(token_values, starts)

    scores = {
        "doc_id": block.rows["doc_id"],
        "is_training": block.rows["is_training"],
        "n_tokens": np.diff(starts, append=len(word_indices)) - 1,
        "n_known": sum_by_document(counts > 0).astype(np.int64),
        "train_tokens": np.full(len(block.rows), summary.tokens),
        "base_score": sum_by_document(
            np.log10((counts + 1) / (summary.tokens + summary.types + 1))
        ),
        "score": sum_by_document(
            np.log10(np.where(counts > 0, unigram_probs, summary.unknown))
        ),
    }
    return build_packet_table([block.number], [pack(pa.table(scores))])


def _send_windows(routes: ShardRouter, part: int, block: Block) -> pa.Table:
    source_columns = [pa.repeat(block.number, len(block.owner)), block.owner]
    windows = [*block.windows(routes.order), *source_columns]
    return routes.send_windows(
        pa.table(windows, [*routes.words, "block", "row"]), part, NUM_PARTS
    )


def _send_factors(routes, summary, window_packets, entry_packets):
    if not window_packets or not entry_packets:
        return build_packet_table([], [])
    index_by_order = _build_ngram_indexes(summary, unpack_by_order(entry_packets))
    windows = unpack(window_packets)
    log_factors = _compute_log_factors(
        get_prefix_word_ids(windows, routes.order), index_by_order
    )
    block = windows["block"].to_numpy()
    row = windows["row"].to_numpy()
    starts = np.flatnonzero(
        np.r_[True, (block[1:] != block[:-1]) | (row[1:] != row[:-1])]
    )
    sums = pa.table(
        {"row": row[starts], "log_factor": np.add.reduceat(log_factors, starts)}
    )
    return routes.exchange.send(sums, block[starts])


def _build_ngram_indexes(summary, by_order):
    """Build one index per order. Relies on each n-gram being co-located with its context."""
    index_by_order = {}
    for n, ngrams in by_order.items():
        words, log_factors = get_prefix_word_ids(ngrams, n), np.zeros(len(ngrams))
        if n > 1:
            context_indices = look_up_ngrams(words[:-1], index_by_order[n - 1].words)
            ngram_probs, suffix_probs = (
                summary.discounted(order, ngrams[count_column].to_numpy())
                / by_order[n - 1][count_column].to_numpy()[context_indices]
                for order, count_column in ((n, "count"), (n - 1, "suffix_count"))
            )
            log_factors = index_by_order[n - 1].logs[context_indices] + np.log10(
                ngram_probs / suffix_probs
            )
        backoffs = (
            ngrams["backoff"].to_numpy()
            if "backoff" in ngrams.column_names
            else np.empty(0)
        )
        backoff_rows = np.flatnonzero(~np.isnan(backoffs))
        index_by_order[n] = _NgramIndex(
            words,
            log_factors,
            [ids[backoff_rows] for ids in words],
            backoffs[backoff_rows],
        )
    return index_by_order


def _compute_log_factors(words, index_by_order):
    """Return each window's summed log10 factors over all its prefixes of two or more words.

    The longest n-gram is looked up first, since a match already includes its prefixes' factors.
    """
    log_factors, unseen = np.zeros(len(words[0])), np.arange(len(words[0]))
    if len(words) < 2:
        return log_factors
    if ngram_index := index_by_order.get(len(words)):
        row_indices = look_up_ngrams(words, ngram_index.words)
        log_factors, unseen = ngram_index.logs[row_indices], np.flatnonzero(
            row_indices < 0
        )
    context = [ids[unseen] for ids in words[:-1]]
    log_factors[unseen] = _compute_log_factors(context, index_by_order)
    if context_index := index_by_order.get(len(context)):
        log_factors[unseen] += np.log10(
            np.append(context_index.backoffs, 1)[
                look_up_ngrams(context, context_index.contexts)
            ]
        )
    return log_factors


def _apply_factors(text_packets, factor_packets):
    scores = unpack(text_packets)
    factors = unpack(factor_packets)
    if factors is None:
        return text_packets
    log_factors = np.bincount(
        factors["row"].to_numpy(), factors["log_factor"].to_numpy(), len(scores)
    )
    scores = scores.drop_columns("score").append_column(
        "score", pc.add(scores["score"], log_factors)
    )
    return build_packet_table([text_packets["shard"][0].as_py()], [pack(scores)])
