"""Tests for text metrics against a Python reference, and for thresholds per language and source."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from closequarters.llm import quality_rules, queries, sketches
from tests.llm.corpus import (
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_text,
    words_of,
)

pytestmark = pytest.mark.side_by_side

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_base_counts(doc_id, text, *_):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        *(
            doc_id,
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text or "")),
        ),
        *(len(lines) - len(set(lines)), len(repeated_positions)),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def make_symbol_heavy_text(seed: int) -> str:
    return generate_text(seed, 150).replace(" ", "# ")


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "a b ", "É#", "\n", "\r\n", " ", "<|>"]
    noisy_rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(60))))
        for n in range(200, 500)
    ]
    rows = make_edge_case_rows() + noisy_rows
    evaluated_df = quality_rules.evaluate_quality(documents(spark, rows))
    assert to_multiset(evaluated_df.select(BASE_COLUMNS)) == to_multiset(
        expected_base_counts(*row) for row in rows
    )
    assert evaluated_df.filter("kept AND base_failed OR kept IS NULL").isEmpty()


def test_base_word_count_and_repetition_thresholds_are_inclusive(spark):
    def make_text(n_unique_words: int) -> str:
        return " ".join(
            ["a b c d e", *(f"w{n}" for n in range(n_unique_words)), "a b c d e"]
        )

    rows = [
        (1, generate_text(1, 10)),
        (2, generate_text(1, 9)),
        (3, make_text(40)),
        (4, make_text(39)),
    ]
    result_df = quality_rules.evaluate_quality(documents(spark, rows)).select(
        "doc_id", "base_failed"
    )
    assert dict(result_df.collect()) == {1: False, 2: True, 3: False, 4: True}


def test_thresholds_are_per_group_with_language_fallback(spark):
    rows = [(n, generate_text(n, 150), "en", "news") for n in range(400)]
    rows += [(1000 + n, make_symbol_heavy_text(n), "en", "code") for n in range(110)]
    rows += [
        (2000 + n, generate_text(n, 150, (4, 7)), "de", f"site{n}") for n in range(110)
    ]
    long_word_text = generate_text(7, 150, (4, 7))
    outliers = {
        3001: (make_symbol_heavy_text(7), "en", "news"),
        3002: (long_word_text, "en", "news"),
        3003: (make_symbol_heavy_text(7), "en", "tiny"),
        3004: (generate_text(7, 150), "de", "tiny"),
    }
    rows += [(doc_id, *fields) for doc_id, fields in outliers.items()]
    rejected_df = quality_rules.evaluate_quality(documents(spark, rows)).filter(
        "NOT kept"
    )
    assert dict(rejected_df.select("doc_id", "broken_rules").collect()) == {
        3001: ["symbol_share"],
        3002: ["word_length"],
        3003: ["symbol_share"],
        3004: ["word_length"],
    }


def test_duplicates_do_not_shift_thresholds(spark):
    rows = [(n, generate_text(n, 150)) for n in range(120)]
    rows += [(1000 + n, make_symbol_heavy_text(0)) for n in range(500)]
    filtered_df = quality_rules.filter_by_quality(documents(spark, rows))
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(120))


def test_filter_preserves_columns_and_handles_duplicate_ids(spark):
    docs = documents(
        spark, [*make_edge_case_rows(), (120, "too short"), (None, "too short")]
    )
    filtered_df = quality_rules.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df) == to_multiset(
        row for row in docs.collect() if not expected_base_counts(*row)[-1]
    )


def test_filter_handles_empty_input(spark):
    assert quality_rules.filter_by_quality(documents(spark, [])).isEmpty()


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = np.r_[np.zeros(300), np.random.default_rng(0).lognormal(0, 3, 2_700)]
    df = spark.createDataFrame([("all", n % 7, float(x)) for n, x in enumerate(values)])
    df = df.toDF("group", "delivery", "value")
    merged_df = sketches.merge(
        sketches.sketch(df, "value", ["group", "delivery"]), ["group"]
    )
    assert to_multiset(merged_df) == to_multiset(
        sketches.sketch(df, "value", ["group"])
    )
    probabilities = {"low": 0.05, "median": 0.5, "high": 0.99}
    estimates = sketches.estimate_quantiles(merged_df, ["group"], probabilities).first()
    for name, probability in probabilities.items():
        exact = np.quantile(values, probability, method="inverted_cdf")
        assert estimates[name] == pytest.approx(exact, rel=sketches.RELATIVE_ERROR)


def test_query_matches_reference_counts_and_labels(spark, month_dir):
    verdicts_df = queries.quality_verdicts(spark, month_dir)
    docs = queries.read_table(spark, month_dir, "documents").collect()
    assert to_multiset(verdicts_df.select(BASE_COLUMNS)) == to_multiset(
        expected_base_counts(*doc) for doc in docs
    )
    labels_df = queries.read_table(spark, month_dir, "labels")
    confusion = to_multiset(
        verdicts_df.filter("NOT base_failed")
        .join(labels_df, "doc_id")
        .select("quality", "kept")
    )
    assert confusion[1, False] <= 0.01 * confusion[1, True]
    assert confusion[0, True] <= 0.1 * confusion[0, False]
