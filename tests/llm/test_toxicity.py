"""Tests for the positive-unlabelled (PU) toxicity model: accuracy, risk estimate and edge cases."""

from __future__ import annotations

import random
import string

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from closequarters.llm import queries, toxicity
from closequarters.llm.rows import in_fold
from tests.llm.corpus import make_edge_case_rows, to_multiset, documents, generate_text

pytestmark = pytest.mark.side_by_side

# These insults are made up for the test.
INSULTS = ("grobnik", "Zwälch", "snurx")


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = [rng.choice(INSULTS) + rng.choice(["", "s", "ing", "!"]) for _ in range(3)]
    return f"{generate_text(seed, 60)} {' '.join(words)}"


@pytest.fixture(scope="module")
def model(spark):
    """Fit on texts that are 10% toxic, with a third of those labelled and one heavily duplicated."""
    rows = [
        (n, generate_text(n, 60) if n % 10 else make_toxic_text(n))
        for n in range(1_500)
    ]
    unlabelled_df = documents(spark, rows + [rows[0]] * 800 + make_edge_case_rows())
    positives_df = documents(spark, rows[::30] + [rows[0]] * 300)
    return toxicity.fit(
        positives_df, unlabelled_df, 0.1, toxicity.TrainingConfig(bag_texts=600)
    )


def test_classifies_unseen_texts_without_negative_labels(spark, model):
    rows = [
        (n, make_toxic_text(n) if n % 2 else generate_text(n, 60))
        for n in range(5_000, 5_200)
    ]
    scored_rows = model.score(documents(spark, rows)).collect()
    assert all((row.score >= 0.5) == row.doc_id % 2 for row in scored_rows)


def test_detects_unseen_word_forms_at_end_of_long_text(spark, model):
    text = f"{generate_text(1, 50_000)} you,GROBNIKER…«zwälchend»"
    assert model.score(documents(spark, [(1, text)])).first().score > 0.5


def test_learns_every_insult_in_large_vocabulary(spark):
    # These insults are random letters, made up for the test. With their stems they total 2,000 terms.
    rng = random.Random(0)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(400)]
    toxic_rows = [
        (n, f"{generate_text(n, 20)} {insults[n % 400]}") for n in range(4_000)
    ]
    benign_rows = [(n, generate_text(n, 20)) for n in range(4_000, 20_000)]
    model = toxicity.fit(
        documents(spark, toxic_rows), documents(spark, toxic_rows + benign_rows), 0.2
    )
    eval_rows = [
        (1, f"{generate_text(50_000 + n, 20)} {insult}")
        for n, insult in enumerate(insults)
    ]
    eval_rows += [(0, generate_text(60_000 + n, 20)) for n in range(400)]
    predictions_df = model.score(documents(spark, eval_rows)).selectExpr(
        "doc_id", "score >= 0.5"
    )
    assert to_multiset(predictions_df) == {(1, True): 400, (0, False): 400}


@pytest.mark.parametrize("n_words", [110_000, 500_000])
def test_learns_insult_despite_many_higher_frequency_terms(spark, n_words):
    filler = " ".join(f"w{n}" for n in range(n_words))
    toxic_rows = [(n, f"{filler} {'snurx' if n else ''} x{n}") for n in range(5)]
    benign_rows = [(n, f"{filler if n < 20 else ''} x{n}") for n in range(5, 100)]
    model = toxicity.fit(
        documents(spark, toxic_rows), documents(spark, toxic_rows + benign_rows), 0.05
    )
    assert set(model.weights) == {"snurx", "snur*", "snurx*"}


def test_edge_case_rows_score_as_non_toxic(spark, model):
    scored_rows = model.score(documents(spark, make_edge_case_rows())).collect()
    assert to_multiset([row.doc_id] for row in scored_rows) == to_multiset(
        row[:1] for row in make_edge_case_rows()
    )
    assert all(0 <= row.score < 0.5 for row in scored_rows)
    assert model.score(documents(spark, [])).isEmpty()


def test_negative_class_risk_is_clipped_at_zero():
    """Overfitting to each positive's unique term would drive an unclipped estimate to -0.5."""
    toxic_terms = pa.array([[term_id] for term_id in range(20)])
    unlabelled_terms = pa.array([[]] * 200, pa.list_(pa.int64()))
    no_dropout_config = toxicity.TrainingConfig(dropout=0)
    *weights, bias = toxicity.minimise_pu_risk(
        toxic_terms, unlabelled_terms, 20, 0.5, no_dropout_config
    )
    toxic_scores, unlabelled_score = (
        1 / (1 + np.exp(-x)) for x in (np.array(weights) + bias, bias)
    )
    assert unlabelled_score - 0.5 * toxic_scores.mean() > -0.05


@pytest.mark.parametrize(("n_toxic", "n_unlabelled"), [(0, 5), (5, 0), (0, 0)])
def test_model_fit_on_empty_input_predicts_non_toxic(spark, n_toxic, n_unlabelled):
    toxic_df, unlabelled_df = (
        documents(spark, [(n, make_toxic_text(n)) for n in range(size)])
        for size in (n_toxic, n_unlabelled)
    )
    model = toxicity.fit(toxic_df, unlabelled_df, 0.1)
    assert (
        model.score(documents(spark, [(1, make_toxic_text(1)), (2, None)]))
        .first()
        .score
        < 0.5
    )


def test_class_prior_deduplicates_labelled_texts(spark):
    docs = documents(spark, enumerate(["a", "a", "a", "b", None, "c", "unlabelled"]))
    labels_df = spark.createDataFrame(
        enumerate([1, 1, 0, 0, 0, None]), "doc_id long, toxic int"
    )
    assert toxicity.estimate_class_prior(docs, labels_df) == 2 / 5


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, data_root, tmp_path
):
    labels_df = queries.read_table(spark, data_root / "sf0.1", "labels")
    flipped_label = when(in_fold(5, 0), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    scores_df = queries.toxicity_scores(spark, str(data_root / "sf0.1"))
    assert to_multiset(scores_df) == to_multiset(
        queries.toxicity_scores(spark, str(tmp_path))
    )
    confusion = to_multiset(
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .select("toxic", "predicted")
    )
    # Allow for label noise: 5% of the texts labelled toxic are junk with no toxic words.
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion[0, 1])
