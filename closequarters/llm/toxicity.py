"""Toxicity classifier trained with positive-unlabelled (PU) learning.

Moderators label toxic texts but rarely non-toxic ones. The loss on the negative class can still be
estimated as the loss on unlabelled data minus the contribution of its toxic fraction (the class
prior). That estimate is clamped at zero to prevent overfitting. See Kiryo, Niu, du Plessis and
Sugiyama, "Positive-unlabeled learning with non-negative risk estimator", NeurIPS 2017.

Training uses all unlabelled texts. They are partitioned into bags, each task fits a linear
classifier on one bag plus the positive examples, and the model parameters are averaged.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from closequarters.llm.arrays import (
    to_list_array,
    blocks,
    dictionary_encode_lists,
    distinct_pairs,
    list_parent_indices,
    split_words,
    sum_by_group,
)
from closequarters.llm.rows import select_texts, sanitize_text
from closequarters.llm.sieve import bloom_filter_join
from closequarters.sources.scratch import stage

# Word prefixes are also terms, so one example generalises to inflections and compounds.
STEM_LENGTHS = (4, 5, 6, 8)

# Feature selection thresholds: a term's minimum lift in toxic text and log-likelihood ratio.
_LEAST_LIFT, _LEAST_SURPRISE = 2.0, 5.0
_FIRST_WEIGHT, _FIRST_BIAS = 1.0, -3.0
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sample sizes and hyperparameters for training."""

    max_positives: int = 50_000
    """Maximum number of positive examples; those with the smallest hashes are kept."""
    bag_texts: int = 100_000
    steps: int = 300
    learning_rate: float = 0.05
    sparsity: float = 2e-5
    dropout: float = 0.5
    """Fraction of terms dropped at each step, so no toxic term relies on co-occurring ones."""


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose logit is ``bias`` plus the weight of each term present in a text.

    Stems end in ``*``. Weights are non-negative, so padding an insult with benign text cannot
    lower its score.
    """

    bias: float
    weights: Mapping[str, float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1, computed over each full ``text``.

        Null or empty texts get the minimum score. Null ids and duplicate rows are preserved,
        other columns are ignored, and empty input returns an empty result.
        """
        return select_texts(docs).mapInArrow(
            partial(_score, self), "doc_id long, score double"
        )


def estimate_class_prior(docs: DataFrame, labels: DataFrame) -> float:
    """Estimate the toxic fraction of distinct texts from a labelled random sample.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Conflicting labels resolve to toxic and null
    labels are skipped. Laplace smoothing keeps the estimate within (0, 1).
    """
    hashes = docs.select("doc_id", xxhash64(sanitize_text()).alias("hash"))
    doc_labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = (
        hashes.join(doc_labels, "doc_id")
        .groupBy("hash")
        .agg(F.max("toxic").alias("toxic"))
    )
    n_toxic, n_labelled = texts.agg(count_if(col("toxic") == 1), count("toxic")).first()
    return (n_toxic + 1) / (n_labelled + 2)


def fit(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the ``text`` of both DataFrames; ``prior`` is the toxic fraction of ``unlabelled``.

    Duplicate texts count once. If either input is empty, or no term is enriched in the positive
    examples, the model scores every text as non-toxic.
    """
    if not 0 < prior < 1:
        raise ValueError("the class prior must lie between zero and one")
    positives = _sample_positives(positives, training.max_positives)
    unlabelled, n_unlabelled = _with_text_weights(_hash_texts(unlabelled))
    terms = _select_enriched_terms(positives, unlabelled, n_unlabelled)
    if not len(terms):
        return ToxicityModel(_FIRST_BIAS, {})

    def encode_texts(texts: DataFrame) -> DataFrame:
        return texts.mapInArrow(
            partial(_encode_term_ids, terms), "hash long, terms array<int>"
        )

    positive_features = (
        encode_texts(positives).toArrow().sort_by("hash")["terms"].combine_chunks()
    )

    def fit_bag(bag: pa.Table) -> pa.Table:
        bag_features = bag.sort_by("hash")["terms"].combine_chunks()
        parameters = minimise_pu_risk(
            positive_features, bag_features, len(terms), prior, training
        )
        return pa.table({"place": np.arange(len(parameters)), "value": parameters})

    n_bags = -(-n_unlabelled // training.bag_texts)
    bags = encode_texts(unlabelled).distinct().groupBy(pmod("hash", lit(n_bags)))
    bag_models = bags.applyInArrow(fit_bag, "place long, value double")
    *weights, bias = (
        value for _, value in sorted(bag_models.groupBy("place").avg("value").collect())
    )
    return ToxicityModel(
        bias, {term: w for term, w in zip(terms.to_pylist(), weights) if w}
    )


def minimise_pu_risk(
    positives: pa.ListArray,
    unlabelled: pa.ListArray,
    n_terms: int,
    prior: float,
    training: TrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative PU risk (sigmoid loss) with Adam; return ``[*weights, bias]``."""
    parameters = np.append(np.full(n_terms, _FIRST_WEIGHT), _FIRST_BIAS)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    samples = [
        (list_parent_indices(x), x.flatten().to_numpy(), len(x))
        for x in (positives, unlabelled)
    ]
    rng = np.random.default_rng(0)

    def compute_mean_score_and_grad(doc_indices, term_ids, n_docs):
        keep_mask = rng.random(len(term_ids)) >= training.dropout
        doc_indices = doc_indices[keep_mask]
        term_ids = term_ids[keep_mask]
        scores = _sigmoid(
            np.bincount(doc_indices, parameters[term_ids], n_docs) + parameters[-1]
        )
        logit_grads = scores * (1 - scores) / n_docs
        return scores.mean(), np.append(
            np.bincount(term_ids, logit_grads[doc_indices], n_terms), logit_grads.sum()
        )

    for step in range(1, training.steps + 1):
        (positive_mean, positive_grad), (unlabelled_mean, unlabelled_grad) = (
            compute_mean_score_and_grad(*x) for x in samples
        )
        gradient = -prior * positive_grad
        if unlabelled_mean - prior * positive_mean >= 0:
            gradient += unlabelled_grad - prior * positive_grad
        gradient[:-1] += training.sparsity
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= training.learning_rate * update
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters


def _hash_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        xxhash64(sanitize_text()).alias("hash"), sanitize_text().alias("text")
    )


def _sample_positives(positives: DataFrame, limit: int) -> DataFrame:
    texts = stage(_hash_texts(positives).distinct(), "toxic-examples")
    max_hash = (
        texts.select("hash").orderBy("hash").limit(limit).agg(F.max("hash")).first()[0]
    )
    return texts.filter(col("hash") <= lit(max_hash))


def _with_text_weights(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows with a ``share`` weight (1 / occurrences), and the distinct text count."""
    text_counts = stage(texts.groupBy("hash").count(), "copies")
    joined = bloom_filter_join(texts, text_counts.filter("count > 1"), "hash")
    return (
        joined.selectExpr("hash", "text", "1 / nvl(count, 1) AS share"),
        text_counts.count(),
    )


def _select_enriched_terms(
    positives: DataFrame, unlabelled: DataFrame, n_unlabelled: int
) -> pa.Array:
    """Select terms that are overrepresented in the positives relative to the unlabelled texts."""
    partial_counts = positives.mapInArrow(_count_terms, "term string, n long")
    candidates = (
        partial_counts.groupBy("term").agg(F.sum("n").alias("seen")).filter("seen > 1")
    )
    candidates = stage(
        candidates.withColumn("id", monotonically_increasing_id()), "candidate-terms"
    )
    count_candidates = partial(
        _count_candidates, candidates.select("id", "term").toArrow()
    )
    partial_counts = unlabelled.mapInArrow(count_candidates, "id long, n double")
    background_counts = partial_counts.groupBy("id").agg(
        F.round(F.sum("n")).alias("overall")
    )
    observed = col("seen")
    background_rate = try_divide(coalesce("overall", lit(0)) + 1, lit(n_unlabelled))
    expected = positives.count() * background_rate
    ranked = (
        candidates.join(background_counts, "id", "left")
        .withColumn(
            "surprise", observed * log(observed / expected) - observed + expected
        )
        .filter(
            (observed > _LEAST_LIFT * expected) & (col("surprise") > _LEAST_SURPRISE)
        )
        .orderBy(desc("surprise"), "term")
    )
    return ranked.toArrow()["term"].combine_chunks()


def _find_terms(texts, terms):
    """Return the vocabulary and the distinct (document index, term id) pairs, ordered by document.

    The vocabulary is ``terms``, or every term in ``texts`` if ``terms`` is None.
    """
    validity, offsets, data = texts.buffers()
    cleaned_data = pa.py_buffer(bytes(data or b"").translate(_PUNCTUATION_TO_SPACE))
    word_lists = split_words(
        pa.Array.from_buffers(
            texts.type, len(texts), [validity, offsets, cleaned_data], 0, texts.offset
        )
    )
    words, codes = dictionary_encode_lists(word_lists)
    words = pc.utf8_lower(pc.replace_substring_regex(words, r"[^\pL\pM\pN]+", ""))
    forms = [words]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        forms.append(
            pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)
        )
    forms = pa.concat_arrays(forms)
    terms = pc.unique(forms.drop_null()) if terms is None else terms
    term_lookup = pc.index_in(forms, terms).fill_null(-1).to_numpy()
    term_lookup = term_lookup.reshape(len(STEM_LENGTHS) + 1, len(words)).T
    in_vocabulary = (term_lookup >= 0).any(axis=1)[codes]
    doc_indices = list_parent_indices(word_lists)[in_vocabulary]
    codes = codes[in_vocabulary]
    unique_indices = distinct_pairs(doc_indices, codes).first
    matches = term_lookup[codes[unique_indices]]
    doc_indices = doc_indices[unique_indices][np.nonzero(matches >= 0)[0]]
    term_ids = matches[matches >= 0]
    unique_indices = distinct_pairs(doc_indices, term_ids).first
    return terms, doc_indices[unique_indices], term_ids[unique_indices]


def _count_terms(batches):
    for block in blocks(batches):
        terms, _, term_ids = _find_terms(block["text"], None)
        yield pa.record_batch(
            {"term": terms, "n": sum_by_group(term_ids, None, len(terms))}
        )


def _count_candidates(candidates, batches):
    terms = candidates["term"].combine_chunks()
    totals = np.zeros(len(candidates))
    for block in blocks(batches):
        _, doc_indices, term_ids = _find_terms(block["text"], terms)
        totals += np.bincount(
            term_ids, block["share"].to_numpy()[doc_indices], len(terms)
        )
    yield from pa.table({"id": candidates["id"], "n": totals}).filter(
        totals > 0
    ).to_batches()


def _encode_term_ids(terms, batches):
    for block in blocks(batches):
        _, doc_indices, term_ids = _find_terms(block["text"], terms)
        term_lists = to_list_array(
            term_ids, sum_by_group(doc_indices, None, len(block))
        )
        yield pa.record_batch({"hash": block["hash"], "terms": term_lists})


def _score(model, batches):
    terms = pa.array(model.weights.keys(), pa.string())
    weights = np.r_[[*model.weights.values()]]
    for block in blocks(batches):
        _, doc_indices, term_ids = _find_terms(block["text"], terms)
        scores = _sigmoid(
            model.bias + np.bincount(doc_indices, weights[term_ids], len(block))
        )
        yield pa.record_batch({"doc_id": block["doc_id"], "score": scores})


def _sigmoid(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))
