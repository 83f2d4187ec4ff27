"""Test winnowing-based decontamination against a brute-force sliding-window search."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, inline

from closequarters.llm import decontamination, queries
from tests.llm.corpus import (
    make_edge_case_rows,
    to_multiset,
    documents,
    ascii_lower,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side


def tokenize(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def brute_force_matches(rows, items, window_size=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item[0], tokenize(item[1])) for item in items):
        for pos in range(max(len(words) - window_size + 1, 1) if words else 0):
            item_ids_by_ngram[words[pos : pos + window_size]].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, words in ((row[0], tokenize(row[1])) for row in rows):
        matched_positions, matched_item_ids = set(), set()
        for size in ngram_sizes:
            for pos in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[pos : pos + size]):
                    matched_positions |= set(range(pos, pos + size))
                    matched_item_ids |= item_ids
        starts = sorted(
            pos for pos in matched_positions if pos - 1 not in matched_positions
        )
        ends = sorted(
            pos + 1 for pos in matched_positions if pos + 1 not in matched_positions
        )
        yield doc_id, len(words), len(matched_positions), list(
            zip(starts, ends)
        ), sorted(matched_item_ids - {None})


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


@pytest.mark.parametrize(("shortest", "gram"), [(10, 5), (3, 5), (7, 1), (8, 10)])
def test_small_vocabulary_with_tied_hashes_matches_brute_force(spark, shortest, gram):
    rng = random.Random(shortest)

    def make_random_text(min_words: int, max_words: int) -> str:
        return " ".join(
            rng.choices(
                ["a", "B,", "é"], [5, 3, 1], k=rng.randint(min_words, max_words)
            )
        )

    items = [(n, make_random_text(shortest, 16)) for n in range(25)]
    rows = [(n, make_random_text(0, 80)) for n in range(150)]
    benchmark_df = make_benchmark_df(spark, items)
    actual_df = decontamination.find_contamination(
        documents(spark, rows), benchmark_df, gram=gram
    )
    expected = list(brute_force_matches(rows, items))
    assert to_multiset(actual_df) == to_multiset(expected)
    assert 10 < sum(row[2] > 0 for row in expected) < 150


def test_edge_case_documents_and_items_match_brute_force(spark):
    tail = " ".join(generate_text(0, 60_000).split()[-10:])
    question = generate_text(4, 40)
    items = [
        (1, tail.upper().replace("É", "é")),
        (2, question),
        (2, question),
        (10, question),
    ]
    items += [
        (None, generate_text(3, 40)),
        (4, None),
        (5, "?!"),
        (6, "two-words"),
        (7, "kelvin"),
    ]
    rows = make_edge_case_rows() + [(1, " ".join(question.split()[:9]))]
    docs_df = documents(spark, rows)
    benchmark_df = make_benchmark_df(spark, items)
    expected = list(brute_force_matches(rows, items))
    assert to_multiset(
        decontamination.find_contamination(docs_df, benchmark_df)
    ) == to_multiset(expected)
    clean_rows = [
        row for row, result in zip(docs_df.collect(), expected) if not result[2]
    ]
    assert to_multiset(
        decontamination.drop_contaminated(docs_df, benchmark_df)
    ) == to_multiset(clean_rows)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_handles_empty_documents_or_benchmark_table(spark, rows, items):
    actual_df = decontamination.find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert to_multiset(actual_df) == to_multiset(brute_force_matches(rows, items))


def test_winnowing_fingerprints_are_sparse_and_cover_every_window(spark):
    words_df = spark.createDataFrame(
        [(generate_text(1, 5_000).split(),)], "words array<string>"
    )
    fingerprints = words_df.select(
        inline(decontamination.winnow(col("words"), 5, 6))
    ).collect()
    positions = [fingerprint.position for fingerprint in fingerprints]
    assert len(positions) / 5_000 == pytest.approx(2 / 7, abs=0.02)
    assert max(b - a for a, b in zip(positions, positions[1:])) == 6


def test_query_matches_brute_force(spark, month_dir):
    def build_expected_row(doc_id, n_words, n_matched, _, item_ids):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        return doc_id, n_words, n_matched, len(item_ids), digest, n_matched > 0

    tables = (
        queries.read_table(spark, month_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = [build_expected_row(*row) for row in brute_force_matches(*tables)]
    assert any(row[-1] for row in expected)
    assert to_multiset(queries.benchmark_overlap(spark, month_dir)) == to_multiset(
        expected
    )
