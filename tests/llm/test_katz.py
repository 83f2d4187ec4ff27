"""Test the Katz model against a recursive reference and check that its probabilities sum to 1."""

from __future__ import annotations

import functools
import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from closequarters.llm import queries
from closequarters.llm.katz import KatzModel
from closequarters.llm.katz_estimation import (
    SmoothingConfig,
    compute_backoff_weights,
    count_ngrams,
)
from closequarters.llm.katz_scoring import score_sequences
from closequarters.llm.ngrams import ShardRouter
from closequarters.llm.packets import Exchange, map_shards, unpack
from closequarters.llm.rows import select_texts
from closequarters.llm.sequences import (
    Sequences,
    WordCounts,
    build_ranked_vocabulary,
    tokenize,
)
from closequarters.sources.scratch import stage
from tests.llm.corpus import make_edge_case_rows, documents, ascii_lower, words_of

pytestmark = pytest.mark.side_by_side

START, END = " start", " end"

# Hot keys with thousands of occurrences each: one unigram, one bigram that precedes many
# distinct words, and one bigram that follows them.
SKEWED_DOCS = [
    (1_001 + 4 * n, "la " * 600 + f"of the x{n} y{n % 7} in a " * 50) for n in range(60)
]


class ReferenceKatzModel:
    """In-memory Katz model that computes each backoff weight by summing probabilities."""

    def __init__(self, texts, smoothing: SmoothingConfig):
        self.order = smoothing.order
        self.followers = defaultdict(Counter)
        for context, word in (pair for text in texts for pair in self.tokens(text)):
            for start in range(len(context) + 1):
                self.followers[context[start:]][word] += 1
        counts_of_counts = defaultdict(Counter)
        for context, counts in self.followers.items():
            counts_of_counts[len(context)].update(counts.values())
        self.taken = [
            smoothing.deductions(n + 1, counts_of_counts[n]) for n in range(self.order)
        ]

    def tokens(self, text):
        words = (START, *words_of(ascii_lower(text)), END)
        return [
            (words[max(pos - self.order + 1, 0) : pos], words[pos])
            for pos in range(1, len(words))
        ]

    @functools.cache
    def seen(self, context):
        counts = self.followers[context]
        discounts = self.taken[len(context)]
        discounted_counts = {
            word: n - discounts[min(n, len(discounts) - 1)]
            for word, n in counts.items()
        }
        total = counts.total()
        return {word: n / total for word, n in discounted_counts.items() if n}

    @functools.cache
    def weight(self, context):
        lower_order_mass = sum(
            self.probability(context[1:], word)
            for word in self.seen(context)
            if context
        )
        return (1 - sum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def row(self, text):
        tokens = self.tokens(text)
        counts = self.followers[()]
        total = counts.total()
        return (
            *(len(tokens), sum(word in counts for _, word in tokens), total),
            sum(
                math.log10((counts[word] + 1) / (total + len(counts) + 1))
                for _, word in tokens
            ),
            sum(math.log10(self.probability(*token)) for token in tokens),
        )


def generate_markov_text(seed: int, n_words: int) -> str:
    """Generate text with about half the words Pareto-sampled and the rest set by the previous two."""
    rng, words = random.Random(seed), [0, 0]
    for _ in range(n_words):
        random_word = int(rng.paretovariate(0.6))
        words.append(
            (3 * words[-1] + words[-2] + 1) % 11 if rng.random() < 0.5 else random_word
        )
    return " ".join(f"W{word}" for word in words[2:])


def assert_scores_match(actual_df, expected) -> None:
    def sort_rows(rows):
        return sorted(
            map(tuple, rows), key=lambda row: (str(row[0]), round(row[-1], 3))
        )

    for actual_row, expected_row in zip(
        sort_rows(actual_df.collect()), sort_rows(expected), strict=True
    ):
        assert actual_row[:-2] == expected_row[:-2]
        assert actual_row[-2:] == pytest.approx(expected_row[-2:], rel=1e-9)


@pytest.mark.parametrize(
    "smoothing", [SmoothingConfig(), SmoothingConfig(order=1), SmoothingConfig(order=4)]
)
def test_scores_match_reference_model(spark, tmp_path, smoothing):
    rows = (
        make_edge_case_rows()
        + [(n, generate_markov_text(n, n)) for n in range(100)]
        + SKEWED_DOCS
    )
    actual_df = KatzModel(spark, str(tmp_path)).train_and_score(
        documents(spark, rows), col("doc_id") % 4 != 0, smoothing, block_bytes=60_000
    )
    training_mask = [row[0] is not None and row[0] % 4 != 0 for row in rows]
    reference = ReferenceKatzModel(
        [row[1] for row, is_training in zip(rows, training_mask) if is_training],
        smoothing,
    )
    assert_scores_match(
        actual_df,
        [
            (row[0], is_training, *reference.row(row[1]))
            for row, is_training in zip(rows, training_mask)
        ],
    )


def test_saved_model_is_normalised_and_outperforms_unigrams_on_held_out_text(
    spark, tmp_path
):
    texts = [generate_markov_text(n, 200) for n in range(60)]
    KatzModel(spark, str(tmp_path)).train(
        documents(spark, enumerate(texts)), block_bytes=10_000
    )
    model = KatzModel(spark, str(tmp_path))
    summary = model.summary
    word_ids = dict(model.vocabulary().select("word", "id").collect())
    counts = {
        row[:n]: row["count"] for n in (1, 2, 3) for row in model.grams(n).collect()
    }
    weights = {
        row[:n]: row.backoff for n in (1, 2) for row in model.backoffs(n).collect()
    }

    def compute_probability(ngram):
        if ngram in counts:
            discounted_count = (
                counts[ngram]
                - summary.deductions[len(ngram) - 1][min(counts[ngram], 6)]
            )
            return discounted_count / counts.get(ngram[:-1], summary.tokens)
        return (
            weights.get(ngram[:-1], 1) * compute_probability(ngram[1:])
            if ngram[1:]
            else summary.unknown
        )

    outcomes = [None, *(word_id for word, word_id in word_ids.items() if word != "<S>")]
    assert len(weights) > 200
    for context in [(), *weights]:
        assert sum(
            compute_probability((*context, w)) for w in outcomes
        ) == pytest.approx(1, abs=1e-10)

    held_out_rows = [
        (1, generate_markov_text(1_000, 2_000)),
        (2, "never seen"),
        (3, None),
    ]
    scored_df = model.score(documents(spark, held_out_rows))
    reference = ReferenceKatzModel(texts, SmoothingConfig())
    assert_scores_match(
        scored_df, [(doc_id, *reference.row(text)) for doc_id, text in held_out_rows]
    )
    held_out = scored_df.filter("doc_id = 1").first()
    assert held_out.score > 0.85 * held_out.base_score


def test_singleton_trigrams_are_stored_with_good_turing_discount(spark, tmp_path):
    texts = [generate_markov_text(n, 200) for n in range(30)]
    model = KatzModel(spark, str(tmp_path)).train(documents(spark, enumerate(texts)))
    padded_sequences = [(START, *text.split(), END) for text in texts]
    trigrams = Counter(
        ngram
        for words in padded_sequences
        for ngram in zip(words, words[1:], words[2:])
    )
    counts_of_counts = Counter(trigrams.values())
    assert Counter(row["count"] for row in model.grams(3).collect()) == counts_of_counts
    cutoff_correction = 6 * counts_of_counts[6] / counts_of_counts[1]
    discounted_count = (
        2 * counts_of_counts[2] / counts_of_counts[1] - cutoff_correction
    ) / (1 - cutoff_correction)
    assert 0 < discounted_count < 1
    assert 1 - model.summary.deductions[2][1] == pytest.approx(discounted_count)


def test_ngrams_are_stored_once_and_only_contexts_have_backoff_weights(spark, tmp_path):
    texts = [generate_markov_text(n, 200) for n in range(30)]
    model = KatzModel(spark, str(tmp_path)).train(documents(spark, enumerate(texts)))
    counts_by_context = ReferenceKatzModel(texts, SmoothingConfig()).followers
    stored_tables = [
        unpack(pq.read_table(file)) for file in tmp_path.glob("*/order=*/*.parquet")
    ]
    # Add one for the start token, the only n-gram that never follows a context.
    assert sum(map(len, stored_tables)) == sum(map(len, counts_by_context.values())) + 1
    for n in (1, 2):
        assert model.backoffs(n).count() == sum(
            len(context) == n for context in counts_by_context
        )


def test_hot_ngrams_do_not_cause_shard_skew(spark, tmp_path):
    rows = [(n, f"la la la la la la of the x{n} " * 20) for n in range(3_000)]
    texts_df = select_texts(documents(spark, rows), lit(True).alias("is_training"))
    tokens = tokenize(texts_df, Exchange.sized_for(texts_df, block_bytes=100_000))
    sequences = Sequences.of(tokens, build_ranked_vocabulary(tokens), str(tmp_path))
    router = ShardRouter.of(sequences, exchange := tokens.exchange, 3)
    packets_df = sequences.map(
        lambda x: router.send_windows(pa.table(x.windows(3), router.words))
    )
    shard_sizes_df = map_shards(
        exchange.receive(packets_df),
        lambda x: pa.table({"n": [len(unpack(x))]}),
        "n long",
    )
    max_shard_rows, total_rows = shard_sizes_df.agg(F.max("n"), F.sum("n")).first()
    assert total_rows == 3_000 * 182
    assert max_shard_rows < 1.5 * total_rows / exchange.shards


def test_scores_match_reference_with_multi_hop_shuffle(spark, tmp_path):
    rows = [(n, generate_markov_text(n, 60)) for n in range(40)] + SKEWED_DOCS[:5]
    smoothing = SmoothingConfig()
    texts_df = select_texts(documents(spark, rows), lit(True).alias("is_training"))
    tokens = tokenize(texts_df, Exchange(12, block_bytes=4_000, fan_out=3))
    vocabulary = build_ranked_vocabulary(tokens)
    sequences = Sequences.of(tokens, vocabulary, str(tmp_path))
    router = ShardRouter.of(sequences, tokens.exchange, smoothing.order)
    ngrams_df, summary = count_ngrams(sequences, vocabulary, router, smoothing)
    model_df = stage(
        ngrams_df.union(compute_backoff_weights(ngrams_df, router, summary)).drop(
            "order"
        ),
        "model",
    )
    actual_df = score_sequences(
        sequences, model_df, router, summary, WordCounts.of(vocabulary)
    )
    reference = ReferenceKatzModel([text for _, text in rows], smoothing)
    assert_scores_match(
        actual_df, [(doc_id, True, *reference.row(text)) for doc_id, text in rows]
    )


def test_good_turing_discounts_match_hand_computed_values():
    discounts = SmoothingConfig(reliable_count=2).deductions(
        2, {1: 100, 2: 25, 3: 10, 4: 500}
    )
    assert discounts == pytest.approx([0, 1 - 0.2 / 0.7, 2 - 2 * 0.3 / 0.7, 0.05])
    assert 100 * discounts[1] + 25 * discounts[2] == pytest.approx(100)
    assert SmoothingConfig(reliable_count=2).deductions(2, {1: 3, 2: 90}) == [
        0,
        0.05,
        0.05,
        0.05,
    ]


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_scores_are_zero_without_training_rows(spark, tmp_path, rows):
    actual_df = KatzModel(spark, str(tmp_path)).train_and_score(
        documents(spark, rows), lit(False)
    )
    assert_scores_match(
        actual_df, [(doc_id, False, 3, 0, 0, 0.0, 0.0) for doc_id, _ in rows]
    )


def test_query_matches_reference_model(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = queries.read_table(spark, data_dir, "documents").collect()
    is_held_out = {
        doc.doc_id: zlib.crc32(str(doc.doc_id).encode()) % 7 == 2 for doc in docs
    }
    reference = ReferenceKatzModel(
        [doc.text for doc in docs if not is_held_out[doc.doc_id]], SmoothingConfig()
    )
    expected = [
        (doc.doc_id, is_held_out[doc.doc_id], *reference.row(doc.text)) for doc in docs
    ]
    assert_scores_match(queries.language_model_scores(spark, data_dir), expected)
