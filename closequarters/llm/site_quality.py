"""A document quality classifier with site-level priors.

A logistic regression on text metrics gives each document's log likelihood ratio. Grouped
aggregation then estimates the rate of good documents under each path, shrunk towards the host's
rate, which is in turn shrunk towards the corpus rate. The shrinkage is estimated from the variance
between paths and between hosts (empirical Bayes, in the form of Jewell's hierarchical credibility
model). That rate replaces the classifier's prior, so the site only decides borderline documents.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
    xxhash64,
)

from closequarters.functions.columns import ColumnOrName, column
from closequarters.llm.expressions import sigmoid
from closequarters.llm.rows import sanitize_text
from closequarters.llm.text_measures import compute_text_metrics, ratio_columns
from closequarters.operators.skew import lookup_join
from closequarters.sources.scratch import stage

MAX_EXAMPLES = 100_000

_KNOT_QUANTILES = (0.0, 0.02, 0.1, 0.5, 0.9, 0.95, 1.0)
_RIDGE_PENALTY = 0.01
_NEWTON_STEPS = 25
# Clip site priors so that a document's own evidence can still outweigh them.
_PRIOR_RANGE = (0.01, 0.99)
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Classifier:
    """An additive log-odds model with one piecewise linear term per feature."""

    base_rate: float
    bias: float
    ramps: Sequence[tuple[str, float, float, float]]
    """Tuples of (feature, lower knot, upper knot, change in log odds between the knots)."""

    def evidence(self) -> Column:
        """Return the log likelihood ratio of good to poor from ``compute_text_metrics`` columns."""
        features = _build_features()
        terms = [
            weight * _clip((features[name] - low) / (high - low), 0.0, 1.0)
            for name, low, high, weight in self.ramps
        ]
        return sum(terms, lit(self.bias - _logit(self.base_rate))).alias("evidence")


def parse_url_site(url: ColumnOrName) -> tuple[Column, Column]:
    """Return a URL's host, without ``www.``, and its top-level directory; null if unparseable."""
    host, path = (try_parse_url(column(url), lit(part)) for part in ("HOST", "PATH"))
    return regexp_replace(lower(host), r"^www\.", ""), regexp_extract(
        path, "^/([^/]+)/", 1
    )


def classify(
    docs: DataFrame,
    labels: DataFrame,
    host: ColumnOrName,
    path: ColumnOrName,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_score``, ``site_prior`` and combined ``score``.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for poor. The classifier is fitted
    on at most ``max_examples`` distinct labelled texts; site priors use all rows. Null labels are
    skipped and conflicting ones averaged; with no labels every score is 0.5. Null texts are treated
    as empty and long ones are processed in full. A row without a host gets the corpus rate, and a
    null path is treated as a regular path. Duplicate rows are preserved, but duplicate texts count
    once per site. Other columns are ignored, and empty input gives an empty result.
    """
    site = struct(column(host).alias("host"), column(path).alias("path")).alias("site")
    metrics = stage(
        compute_text_metrics(docs, site, xxhash64(sanitize_text()).alias("hash")),
        "text-measures",
    )
    mean_labels = labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    labelled = lookup_join(metrics, mean_labels, ["doc_id"])
    classifier = fit(labelled, max_examples)
    text_score = sigmoid(col("evidence") + _logit(classifier.base_rate))
    scored = labelled.select("doc_id", "site", "hash", "label", classifier.evidence())
    with_priors = with_site_prior(
        stage(scored.withColumn("text_score", text_score), "evidence")
    )
    prior = col("site_prior")
    score = sigmoid(col("evidence") + log(prior / (1 - prior)))
    return with_priors.select(
        "doc_id", "text_score", "site_prior", score.alias("score")
    )


def fit(labelled: DataFrame, max_examples: int = MAX_EXAMPLES) -> Classifier:
    """Fit on the metrics of up to ``max_examples`` texts with a ``label``, by lowest ``hash``."""
    features = [value.alias(name) for name, value in _build_features().items()]
    texts = labelled.filter("label IS NOT NULL").groupBy("hash", *features)
    sample = (
        texts.agg(avg("label").alias("label"))
        .orderBy("hash")
        .limit(max_examples)
        .toArrow()
    )
    labels = sample["label"].to_numpy()
    if not len(labels):
        return Classifier(0.5, 0.0, ())
    segments, design = [], [np.ones(len(labels))]
    for name in _build_features():
        values = sample[name].to_numpy()
        knots = np.unique(np.quantile(values, _KNOT_QUANTILES)).tolist()
        for low, high in zip(knots, knots[1:]):
            segments.append((name, low, high))
            design.append(np.clip((values - low) / (high - low), 0, 1))
    bias, *weights = _fit_logistic_regression(np.column_stack(design), labels).tolist()
    ramps = [(*segment, weight) for segment, weight in zip(segments, weights)]
    return Classifier(float(labels.sum() + 1) / (len(labels) + 2), bias, ramps)


def with_site_prior(scored: DataFrame) -> DataFrame:
    """Add ``site_prior``: the posterior rate of good texts at the row's ``site``.

    Each text contributes its ``label``, falling back to its ``text_score``. To avoid double
    counting, the host estimate excludes the text's own path and the path estimate the text itself.
    """
    value = coalesce(avg("label"), F.max("text_score")).alias("value")
    texts = stage(scored.groupBy("site", "hash").agg(value), "site-texts")
    paths = texts.filter("site.host IS NOT NULL").groupBy("site")
    paths = paths.agg(
        expr("count(*) n"), expr("avg(value) mean"), expr("var_pop(value) var")
    )
    paths = stage(paths.withColumn("host", col("site.host")), "paths")
    global_mean = texts.agg(avg("value")).first()[0]
    within_variance = paths.selectExpr("try_divide(sum(n * var), sum(n - 1))").first()[
        0
    ]
    within_variance = (
        0.25 if within_variance is None else max(within_variance, _MIN_VARIANCE)
    )

    path_variance = _estimate_between_variance(
        paths.withColumn("weight", col("n") / within_variance), ["host"]
    )
    paths = paths.withColumn("weight", 1 / (path_variance + within_variance / col("n")))
    hosts = paths.groupBy("host").agg(
        expr("sum(weight) weight"), expr("sum(weight * mean) / sum(weight) mean")
    )
    hosts = stage(hosts, "hosts")
    host_variance = _estimate_between_variance(hosts, [])

    paths_with_hosts = lookup_join(
        paths, hosts.toDF("host", "host_weight", "host_mean"), ["host"]
    )
    host_precision = 1 / host_variance + expr("host_weight - weight")
    host_total = lit(global_mean) / host_variance + expr(
        "host_weight * host_mean - weight * mean"
    )
    prior_strength = within_variance / (path_variance + 1 / host_precision)
    posteriors = paths_with_hosts.select(
        "site",
        (prior_strength * host_total / host_precision + expr("n * mean")).alias("good"),
        (prior_strength + col("n")).alias("all"),
    )
    good_rate = coalesce(expr("(good - value) / (all - 1)"), lit(global_mean))
    priors = lookup_join(texts, stage(posteriors, "posteriors"), ["site"])
    priors = priors.select(
        "site", "hash", _clip(good_rate, *_PRIOR_RANGE).alias("site_prior")
    )
    return lookup_join(scored, priors, ["site", "hash"], sized_like=texts)


def _estimate_between_variance(
    members: DataFrame, group_columns: Sequence[str]
) -> float:
    """Estimate the variance of the true means of a group's members by the method of moments.

    Each member has an observed ``mean`` and a ``weight``, the inverse of that mean's variance.
    """
    groups = members.groupBy(*group_columns).agg(
        expr(
            "sum(weight * mean * mean) - pow(sum(weight * mean), 2) / sum(weight) scatter"
        ),
        expr("sum(weight) - sum(weight * weight) / sum(weight) scale"),
        expr("count(*) - 1 freedom"),
    )
    variance = groups.filter("freedom > 0").selectExpr(
        "sum(scatter - freedom) / sum(scale)"
    )
    return max(variance.first()[0] or 0, _MIN_VARIANCE)


def _build_features() -> dict[str, Column]:
    ratios = {
        name: coalesce(ratio, lit(0.0)) for name, ratio in ratio_columns().items()
    }
    return ratios | {"log_words": log1p("n_words")}


def _fit_logistic_regression(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit by Newton's method with a ridge penalty, halving any step that increases the loss."""

    def loss(weights: np.ndarray) -> float:
        log_odds = design @ weights
        log_loss = np.logaddexp(0, log_odds) - labels * log_odds
        return log_loss.sum() + _RIDGE_PENALTY / 2 * weights @ weights

    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = np.exp(-np.logaddexp(0, -(design @ weights)))
        hessian = design.T * (probs * (1 - probs)) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (probs - labels) + _RIDGE_PENALTY * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
