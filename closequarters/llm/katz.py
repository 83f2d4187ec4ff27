"""An n-gram language model with Good-Turing discounts and Katz backoff.

The probability of an observed n-gram is its discounted count divided by its context count. An
unseen n-gram backs off to the lower-order probability, scaled by a weight that makes the context's
probabilities sum to exactly one. Mass discounted from unigrams goes to the unknown word. See Katz,
"Estimation of probabilities from sparse data for the language model component of a speech
recognizer", IEEE Transactions on ASSP, 1987.

The model is a folder of tables, partitioned by order and shard, whose rows are packets of n-grams
(see ``packets``). Each n-gram is stored once: the highest order in ``grams``, lower orders with
their weights in ``backoffs``. No part of the model needs to fit on a single machine.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from closequarters.llm.arrays import BLOCK_BYTES
from closequarters.llm.katz_estimation import (
    STORED_SCHEMA,
    SmoothingConfig,
    ModelSummary,
    compute_backoff_weights,
    count_ngrams,
)
from closequarters.llm.katz_scoring import score_sequences
from closequarters.llm.ngrams import ShardRouter, word_columns
from closequarters.llm.packets import (
    UNCOMPRESSED_WRITE_OPTIONS,
    Exchange,
    map_packets,
    releasing_shuffles,
    unpack,
)
from closequarters.llm.rows import select_texts
from closequarters.llm.sequences import (
    Sequences,
    WordCounts,
    build_ranked_vocabulary,
    tokenize,
)
from closequarters.sources.folders import Folder, literal_path
from closequarters.sources.scratch import create_scratch_folder, scratch_scope, stage

_SUMMARY_FILE = "model.json"


class KatzModel:
    """A Katz backoff language model stored in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @property
    def summary(self) -> ModelSummary:
        """The model's totals and discounts. Written last, so they act as a completion marker."""
        return ModelSummary(
            **json.loads(Folder(self.spark, self.path).read_text(_SUMMARY_FILE))
        )

    def vocabulary(self) -> DataFrame:
        """Return the vocabulary with columns ``word``, ``id`` and ``count``."""
        return self.spark.read.parquet(literal_path(f"{self.path}/vocabulary"))

    def grams(self, n: int) -> DataFrame:
        """Return n-grams with ``count`` and ``suffix_count`` (the count without the first word)."""
        return self._rows(n, {"count": "long", "suffix_count": "long"})

    def backoffs(self, n: int) -> DataFrame:
        """Return ``n``-word contexts with their ``backoff`` weight. Omitted ones have weight 1."""
        return self._rows(n, {"backoff": "double"})

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Compute ``score``, the log10 probability of each full ``text``, which is always finite.

        Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended.
        The output also has ``doc_id``, the token count ``n_tokens``, the in-vocabulary token count
        ``n_known``, the model's ``train_tokens``, and the add-one unigram baseline ``base_score``.
        Null or empty text has only the end token. Null ids and duplicate rows are preserved, other
        columns are ignored, and empty input produces an empty result.
        """
        with releasing_shuffles(self.spark):
            sequences, routes = self._encode(
                docs, None, len(self.summary.deductions), block_bytes
            )
            routed_packets = map_packets(
                self._entries(), lambda row: routes.send_home(unpack(row))
            )
            resharded_model = stage(routes.exchange.relayed(routed_packets), "model")
            return self._score(resharded_model, sequences, routes).drop("is_training")

    def train(
        self,
        docs: DataFrame,
        smoothing: SmoothingConfig = SmoothingConfig(),
        block_bytes: int = BLOCK_BYTES,
    ) -> KatzModel:
        """Train on all rows, including duplicates. The folder must not already contain a model.

        If the input is empty, all words are unknown and every document scores zero.
        """
        with releasing_shuffles(self.spark), scratch_scope():
            self._train(docs, lit(True), smoothing, block_bytes)
        return self

    def train_and_score(
        self,
        docs: DataFrame,
        is_training: Column,
        smoothing: SmoothingConfig = SmoothingConfig(),
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Train on rows where ``is_training`` is true and score all rows, tokenizing only once."""
        with releasing_shuffles(self.spark):
            sequences, routes = self._train(docs, is_training, smoothing, block_bytes)
            return self._score(self._entries().drop("order"), sequences, routes)

    def _encode(
        self, docs: DataFrame, is_training: Column | None, order: int, block_bytes: int
    ) -> tuple[Sequences, ShardRouter]:
        """Encode texts as ids, first building the vocabulary from ``is_training`` rows if given."""
        texts = select_texts(
            docs, lit(is_training).eqNullSafe(True).alias("is_training")
        )
        exchange = Exchange.sized_for(texts, block_bytes)
        if is_training is None:
            # Even for small inputs, the model needs at least as many shards as it was trained with.
            exchange = replace(
                exchange, shards=max(exchange.shards, self.summary.shards)
            )
        folder = create_scratch_folder(self.spark, "sequences")
        with scratch_scope():
            tokens = tokenize(texts, exchange)
            if is_training is not None:
                build_ranked_vocabulary(tokens).write.parquet(f"{self.path}/vocabulary")
            sequences = Sequences.of(tokens, self.vocabulary(), folder)
        return sequences, ShardRouter.of(sequences, tokens.exchange, order)

    def _train(
        self,
        docs: DataFrame,
        is_training: Column,
        smoothing: SmoothingConfig,
        block_bytes: int,
    ) -> tuple[Sequences, ShardRouter]:
        sequences, routes = self._encode(
            docs, is_training, smoothing.order, block_bytes
        )
        with scratch_scope():
            counts_path = create_scratch_folder(self.spark, "grams")
            with scratch_scope():
                ngrams, summary = count_ngrams(
                    sequences, self.vocabulary(), routes, smoothing
                )
                writer = ngrams.write.options(**UNCOMPRESSED_WRITE_OPTIONS)
                writer.parquet(counts_path, mode="append", partitionBy="order")
            ngrams = self.spark.read.schema(STORED_SCHEMA).parquet(counts_path)
            self._write("backoffs", compute_backoff_weights(ngrams, routes, summary))
            self._write("grams", ngrams.filter(col("order") == smoothing.order))
        Folder(self.spark, self.path).create_text(
            _SUMMARY_FILE, json.dumps(asdict(summary))
        )
        return sequences, routes

    def _score(
        self, model: DataFrame, sequences: Sequences, routes: ShardRouter
    ) -> DataFrame:
        word_counts = WordCounts.of(self.vocabulary())
        return score_sequences(sequences, model, routes, self.summary, word_counts)

    def _entries(self) -> DataFrame:
        return self._packets("grams").union(self._packets("backoffs"))

    def _packets(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(STORED_SCHEMA).parquet(
            literal_path(f"{self.path}/{table_name}")
        )

    def _rows(self, n: int, value_types: Mapping[str, str]) -> DataFrame:
        columns = (
            dict.fromkeys(word_columns(n), dict(self.vocabulary().dtypes)["id"])
            | value_types
        )
        schema = ", ".join(map(" ".join, columns.items()))
        packets = self._entries().filter(col("order") == n)
        return map_packets(packets, partial(_select_non_null, list(columns)), schema)

    def _write(self, table_name: str, packets: DataFrame) -> None:
        packets.write.options(**UNCOMPRESSED_WRITE_OPTIONS).parquet(
            f"{self.path}/{table_name}", partitionBy="order"
        )


def _select_non_null(columns, packet):
    rows = unpack(packet)
    if not set(columns) <= set(rows.column_names):
        return pa.table({})
    return rows.select(columns).drop_null()
