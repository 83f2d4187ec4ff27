"""Estimate a Katz model: counts, Good-Turing discounts and exactly normalising backoff weights."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode, when

from closequarters.llm.ngrams import (
    ShardRouter,
    unpack_by_order,
    get_prefix_word_ids,
    look_up_ngrams,
    iter_prefix_counts,
)
from closequarters.llm.packets import (
    UNCOMPRESSED_WRITE_OPTIONS,
    PACKET_SCHEMA,
    sum_by_keys,
    build_packet_table,
    pack,
    map_packets,
    map_shards,
    unpack,
)
from closequarters.llm.sequences import NO_WORD_ID, START, Sequences, WordCounts
from closequarters.sources.scratch import stage

# Each packet holds n-grams with the same order and home shard. Other shards need them only if
# ``has_spread`` is set, meaning that some may be spread across shards to mitigate skew.
STORED_SCHEMA = f"{PACKET_SCHEMA}, has_spread boolean, order int"

# ``frequencies[c]`` is the number of n-grams in the packet with count c, for low counts only.
_COUNTED_SCHEMA = f"{STORED_SCHEMA}, frequencies array<long>"


@dataclass(frozen=True)
class SmoothingConfig:
    """The model's n-gram order and discounting parameters."""

    order: int = 3
    reliable_count: int = 5
    """The highest count that Good-Turing discounting applies to."""
    least_deduction: float = 0.05
    """Fallback discount for all other counts, so unseen words always have nonzero probability."""

    def __post_init__(self):
        if self.order < 1 or not 0 < self.least_deduction < 1:
            raise ValueError(
                "orders start at one, and a deduction lies between zero and one"
            )

    def deductions(self, n: int, frequencies: Mapping[int, int]) -> list[float]:
        """Return order-``n`` discounts indexed by count; the last applies to all higher counts.

        ``frequencies`` maps each count to the number of n-grams with that count. Falls back to
        ``least_deduction`` where the data is too sparse for a valid Good-Turing estimate.
        """
        mass = [
            count * frequencies.get(count, 0)
            for count in range(self.reliable_count + 2)
        ]
        discounts = [0.0] + [self.least_deduction] * (self.reliable_count + 1)
        for count in range(1, self.reliable_count + 1):
            if mass[count] and mass[1] > mass[-1]:
                discount_fraction = (1 - mass[count + 1] / mass[count]) / (
                    1 - mass[-1] / mass[1]
                )
                if 0 < discount_fraction < 1:
                    discounts[count] = count * discount_fraction
        return discounts


@dataclass(frozen=True)
class ModelSummary:
    """Model-level statistics needed by every task."""

    tokens: int
    types: int
    unknown: float
    """The probability of an out-of-vocabulary word."""
    deductions: Sequence[Sequence[float]]
    shards: int

    def discounted(self, n: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts for n-grams of order ``n``."""
        return counts - np.take(self.deductions[n - 1], counts, mode="clip")


def count_ngrams(
    sequences: Sequences,
    vocabulary: DataFrame,
    routes: ShardRouter,
    smoothing: SmoothingConfig,
) -> tuple[DataFrame, ModelSummary]:
    """Return ``STORED_SCHEMA`` n-grams with ``count`` and ``suffix_count``, and a model summary."""
    count_histogram = (
        vocabulary.filter(col("word") != START).groupBy("count").agg(F.count("*"))
    )
    types_by_count = dict(sorted(count_histogram.collect()))
    tokens = sum(count * n_types for count, n_types in types_by_count.items())
    finish = partial(_build_counted_rows, smoothing, WordCounts.of(vocabulary), tokens)
    counts = _count_windows(sequences, routes, finish)

    discounts_by_order = [discounts := smoothing.deductions(1, types_by_count)]
    unknown_mass = sum(
        discounts[min(count, len(discounts) - 1)] * n_types
        for count, n_types in types_by_count.items()
    )
    for n in range(2, smoothing.order + 1):
        packet_frequencies = counts.filter(col("order") == n).select(
            posexplode("frequencies")
        )
        frequencies = dict(packet_frequencies.groupBy("pos").sum("col").collect())
        discounts_by_order.append(smoothing.deductions(n, frequencies))
    unknown_prob = unknown_mass / tokens if tokens else 1.0
    summary = ModelSummary(
        tokens,
        sum(types_by_count.values()),
        unknown_prob,
        discounts_by_order,
        routes.exchange.shards,
    )
    return _with_suffix_counts(counts.drop("frequencies"), routes), summary


def compute_backoff_weights(
    ngrams: DataFrame, routes: ShardRouter, summary: ModelSummary
) -> DataFrame:
    """Return all lower-order n-grams in ``STORED_SCHEMA``, with a ``backoff`` weight per context.

    The weight is the context's leftover probability mass, divided by the mass that the lower-order
    context assigns to words never observed after the full context.
    """
    sums = map_packets(
        ngrams.filter("order > 1"), partial(_send_context_sums, routes, summary)
    )
    contexts = ngrams.filter(col("order") < routes.order).groupBy("shard")
    shards = routes.exchange.receive(sums).cogroup(contexts)
    return shards.applyInArrow(
        partial(_compute_shard_backoff_weights, routes), STORED_SCHEMA
    )


def _count_windows(
    sequences: Sequences, routes: ShardRouter, finish: Callable
) -> DataFrame:
    """Count n-grams per shard. Only partial counts of spread n-grams need a second shuffle."""
    windows = routes.training_windows(sequences)
    count_shard = partial(_count_shard_ngrams, routes, finish)
    counts = stage(
        map_shards(windows, count_shard, _COUNTED_SCHEMA),
        "counts",
        **UNCOMPRESSED_WRITE_OPTIONS,
    )
    partial_counts = routes.exchange.receive(
        counts.filter("has_spread").select("shard", "packet")
    )
    totals = map_shards(
        partial_counts, partial(_merge_partial_counts, finish), _COUNTED_SCHEMA
    )
    return counts.filter("NOT has_spread").union(stage(totals, "spread-counts"))


def _with_suffix_counts(counts: DataFrame, routes: ShardRouter) -> DataFrame:
    """Add ``suffix_count`` to n-grams above order two via a lookup on the suffix's home shard."""
    receive = routes.exchange.receive
    shards = routes.exchange.shards
    # Responses refer to rows of the requesting packet, so spread n-grams need a separate shard key.
    shard_key = col("shard") + when(col("has_spread"), shards).otherwise(0)
    higher_order = counts.filter("order > 2").withColumn("shard", shard_key)
    requests = receive(
        map_packets(higher_order, partial(_request_suffix_counts, routes))
    )
    suffixes = counts.filter(col("order").between(2, routes.order - 1)).groupBy("shard")
    responses = requests.cogroup(suffixes).applyInArrow(
        partial(_look_up_suffix_counts, routes), PACKET_SCHEMA
    )
    # Stage the responses so the requests' shuffle files can be freed before the n-gram shuffle.
    responses = stage(responses, "suffix-counts")
    joined = higher_order.groupBy("shard").cogroup(receive(responses))
    joined = joined.applyInArrow(partial(_attach_suffix_counts, shards), STORED_SCHEMA)
    return counts.filter("order <= 2").union(joined)


def _get_shard_id(packets):
    return packets["shard"][0].as_py()


def _with_packet_metadata(packets, has_spread, orders):
    flagged = packets.append_column("has_spread", pa.repeat(has_spread, len(packets)))
    return flagged.append_column("order", pa.array(orders, pa.int32()))


def _build_stored_rows(shard, has_spread, by_order):
    packets = build_packet_table(
        [shard] * len(by_order), [pack(ngrams) for ngrams in by_order.values()]
    )
    return _with_packet_metadata(packets, has_spread, by_order.keys())


def _build_counted_rows(smoothing, word_counts, tokens, shard, has_spread, totals):
    by_order, frequencies = {}, []
    for n, ngrams in totals.items():
        if n <= 2:
            suffix_counts = (
                word_counts(ngrams["w2"].to_numpy())
                if n == 2
                else np.full(len(ngrams), tokens)
            )
            ngrams = ngrams.append_column("suffix_count", pa.array(suffix_counts))
        by_order[n], counts = ngrams, ngrams["count"].to_numpy()
        frequencies.append(
            np.bincount(counts[counts <= smoothing.reliable_count + 1], minlength=1)
        )
    frequencies = pa.array(frequencies, pa.list_(pa.int64()))
    return _build_stored_rows(shard, has_spread, by_order).append_column(
        "frequencies", frequencies
    )


def _count_shard_ngrams(routes, finish, packets):
    """Count a shard's n-grams, routing spread ones to their home shard with a null ``order``."""
    totals, outgoing = {}, []
    for words, counts in iter_prefix_counts(
        get_prefix_word_ids(unpack(packets), routes.order)
    ):
        ngrams = routes.grams(words, count=counts)
        is_complete = words[-1] != NO_WORD_ID
        is_spread = routes.is_spread(ngrams)
        outgoing.append(
            routes.send_home(ngrams.take(np.flatnonzero(is_complete & is_spread)))
        )
        if local_ngrams := ngrams.filter(is_complete & ~is_spread):
            totals[len(words)] = local_ngrams
    outgoing = pa.concat_tables(outgoing)
    tables = finish(_get_shard_id(packets), False, totals), _with_packet_metadata(
        outgoing, True, [None] * len(outgoing)
    )
    return pa.concat_tables(tables, promote_options="default")


def _merge_partial_counts(finish, packets):
    totals = {
        n: sum_by_keys(ngrams, ngrams.drop_columns("count").column_names)
        for n, ngrams in unpack_by_order(packets).items()
    }
    return finish(_get_shard_id(packets), True, totals)


def _find_ngram_indices(ngrams, lookup_table, n):
    """Return each n-gram's row index in ``lookup_table``, matching on the first ``n`` words."""
    return look_up_ngrams(
        get_prefix_word_ids(ngrams, n), get_prefix_word_ids(lookup_table, n)
    )


def _request_suffix_counts(routes, row):
    ngrams, n = unpack(row), row["order"][0].as_py()
    source_shard = pa.repeat(row["shard"][0], len(ngrams))
    row_indices = np.arange(len(ngrams), dtype=np.int32)
    suffix = ngrams.select(routes.words[1:n]).columns
    return routes.send_home(routes.grams(suffix, block=source_shard, row=row_indices))


def _look_up_suffix_counts(routes, questions, suffixes):
    if not questions:
        return build_packet_table([], [])
    suffixes_by_order = unpack_by_order(suffixes)
    outgoing = []
    for n, requests in unpack_by_order(questions).items():
        counts = suffixes_by_order[n]["count"].take(
            _find_ngram_indices(requests, suffixes_by_order[n], n)
        )
        responses = requests.select(["n", "row"]).append_column("count", counts)
        outgoing.append(routes.exchange.send(responses, requests["block"].to_numpy()))
    return pa.concat_tables(outgoing)


def _attach_suffix_counts(shards, gram_packets, answer_packets):
    """Append ``suffix_count``, keeping the n-grams sorted by word for better compression."""
    by_order = unpack_by_order(gram_packets)
    for n, responses in unpack_by_order(answer_packets).items():
        counts = np.empty(len(responses), np.int64)
        counts[responses["row"].to_numpy()] = responses["count"].to_numpy()
        by_order[n + 1] = by_order[n + 1].append_column(
            "suffix_count", pa.array(counts)
        )
    shard_key = _get_shard_id(gram_packets)
    return _build_stored_rows(shard_key % shards, shard_key >= shards, by_order)


def _send_context_sums(routes, summary, row):
    ngrams, n = unpack(row), row["order"][0].as_py()
    context = [ngrams[name].to_numpy() for name in routes.words[: n - 1]]
    # Pre-aggregate adjacent rows with the same context; the destination shard merges the sums.
    starts = np.flatnonzero(
        np.r_[True, np.any([ids[1:] != ids[:-1] for ids in context], axis=0)]
    )
    ngram_mass = np.add.reduceat(
        summary.discounted(n, ngrams["count"].to_numpy()), starts
    )
    suffix_mass = np.add.reduceat(
        summary.discounted(n - 1, ngrams["suffix_count"].to_numpy()), starts
    )
    words = [ids[starts] for ids in context]
    return routes.send_home(routes.grams(words, kept=ngram_mass, shorter=suffix_mass))


def _compute_shard_backoff_weights(routes, sum_packets, context_packets):
    by_order = unpack_by_order(context_packets)
    for n, sums in unpack_by_order(sum_packets).items():
        contexts = by_order[n]
        context_indices = _find_ngram_indices(sums, contexts, n)
        ngram_mass, suffix_mass = (
            np.bincount(context_indices, sums[sum_column].to_numpy(), len(contexts))
            / contexts[count_column].to_numpy()
            for sum_column, count_column in (
                ("kept", "count"),
                ("shorter", "suffix_count"),
            )
        )
        weights = pa.array((1 - ngram_mass) / (1 - suffix_mass), mask=ngram_mass == 0)
        by_order[n] = contexts.append_column("backoff", weights)
    return _build_stored_rows(_get_shard_id(context_packets), True, by_order)
