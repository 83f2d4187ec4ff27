"""Tests for shrinking site priors towards host and corpus means, and the accuracy they add."""

from __future__ import annotations

import random

import pytest

from closequarters.llm import queries, site_quality
from tests.llm.corpus import (
    make_edge_case_rows,
    to_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

pytestmark = pytest.mark.side_by_side

LABELED_SCHEMA = "site struct<host: string, path: string>, hash long, label double, text_score double"


def compute_site_priors(
    spark, site_counts: dict[tuple, tuple[int, int]]
) -> dict[tuple, float]:
    """Return the prior of one ambiguous text per site, given its (good, poor) text counts."""
    rows = [
        (site, text_hash, None, score)
        for site, (n_good, n_poor) in site_counts.items()
        for text_hash, score in enumerate([0.5] + [1.0] * n_good + [0.0] * n_poor)
    ]
    priors_df = site_quality.with_site_prior(
        spark.createDataFrame(rows + rows[1:2] * 500, LABELED_SCHEMA)
    )
    return {
        tuple(row.site): row.site_prior
        for row in priors_df.filter("hash = 0").collect()
    }


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


def test_sparse_paths_shrink_to_host_mean_and_sparse_hosts_to_corpus_mean(spark):
    site_counts = {
        ("spam", "a"): (10, 190),
        ("spam", "b"): (50, 150),
        ("spam", "new"): (0, 0),
    }
    site_counts |= {
        ("news", "a"): (190, 10),
        ("news", "b"): (150, 50),
        ("news", "new"): (0, 0),
    }
    site_counts |= {
        ("lucky", "a"): (1, 0),
        ("unlucky", "a"): (0, 1),
        ("new", "a"): (0, 0),
    }
    priors = compute_site_priors(
        spark, site_counts | {(None, "a"): (30, 0), (None, "b"): (0, 30)}
    )
    assert priors["spam", "a"] == pytest.approx(0.05, abs=0.02)
    assert priors["news", "b"] == pytest.approx(0.75, abs=0.02)
    assert 0.75 < priors["news", "new"] < 0.85
    assert priors["spam", "new"] == pytest.approx(1 - priors["news", "new"])
    assert 0.55 < priors["lucky", "a"] < 0.9
    assert priors["new", "a"] == pytest.approx(0.5) == priors[None, "a"]


def test_sites_differing_only_by_sampling_noise_get_similar_priors(spark):
    rng = random.Random(4)
    good_counts = [sum(rng.random() < 0.7 for _ in range(10)) for _ in range(300)]
    priors = compute_site_priors(
        spark, {(f"h{n // 3}", f"p{n}"): (k, 10 - k) for n, k in enumerate(good_counts)}
    )
    assert max(good_counts) - min(good_counts) >= 6
    assert max(priors.values()) - min(priors.values()) < 0.1


def test_site_prior_resolves_ambiguous_texts_without_overriding_clear_ones(spark):
    """The label of a short text depends on its host and cannot be inferred from its content."""
    rows, true_labels = [], {}
    for doc_id in range(1_200):
        is_good_host = doc_id % 2
        bucket = doc_id // 12 % 10
        true_labels[doc_id] = is_good_host if bucket < 9 else 1 - is_good_host
        unambiguous_text = generate_text(doc_id, 200).replace(
            " ", " " if true_labels[doc_id] else "## "
        )
        url = f"https://www.Host{doc_id % 12}.example/part{doc_id % 7}/{doc_id}?x=/y/"
        rows.append(
            (
                doc_id,
                generate_text(doc_id, 20) if bucket < 3 else unambiguous_text,
                "en",
                url,
            )
        )
    train_labels = [
        (doc_id, label) for doc_id, label in true_labels.items() if doc_id < 600
    ]
    site_cols = site_quality.parse_url_site("source")
    scored_df = site_quality.classify(
        documents(spark, rows), make_labels_df(spark, train_labels), *site_cols
    )
    held_out = scored_df.filter("doc_id >= 600").collect()

    def accuracy(score_col: str) -> float:
        return (
            sum((row[score_col] >= 0.5) == true_labels[row.doc_id] for row in held_out)
            / 600
        )

    assert accuracy("text_score") < 0.9 < 0.97 < accuracy("score")


def test_parses_host_and_path_from_url(spark):
    urls = [
        "http://WWW.a.example:80/en/1.html",
        "https://b.example/1#/x/",
        "no url",
        None,
    ]
    parsed_df = spark.createDataFrame(zip(urls), "url string").select(
        *site_quality.parse_url_site("url")
    )
    assert to_multiset(parsed_df) == to_multiset(
        [("a.example", "en"), ("b.example", ""), *[(None, None)] * 2]
    )


@pytest.mark.parametrize(
    "known",
    [[], [(109, 1)], [(100, 0), (109, 1), (121, 1), (121, 0), (None, 1), (120, None)]],
)
def test_classify_handles_edge_case_rows_and_labels(spark, known):
    docs = documents(spark, make_edge_case_rows())
    scored_rows = site_quality.classify(
        docs, make_labels_df(spark, known), "source", "lang"
    ).collect()
    assert to_multiset([row.doc_id] for row in scored_rows) == to_multiset(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(
        0 <= row.score <= 1 if known else row.score == pytest.approx(0.5)
        for row in scored_rows
    )


def test_classify_handles_empty_input(spark):
    docs = documents(spark, [])
    labels_df = make_labels_df(spark, [(1, 1)])
    assert site_quality.classify(docs, labels_df, "source", "lang").isEmpty()


def test_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.quality_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion = to_multiset(labelled_df.select("quality", "predicted"))
    assert confusion[1, 0] <= 0.01 * confusion[1, 1]
    assert confusion[0, 1] <= 0.05 * confusion[0, 0]
