"""Quality rules with thresholds derived from the corpus, per language and source.

Long words are normal in German and symbols are normal on a programming site, so no fixed cutoff
fits every group. A quantile sketch is built for each ratio per language and source, and a document
is rejected when it falls outside the interquartile range (IQR) fences of its group. Unlike a
percentile cutoff, an IQR fence rejects nothing in a group that has no outliers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    size,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from closequarters.llm import sketches
from closequarters.llm.rows import row_key, sanitize_text, exclude_keys
from closequarters.llm.text_measures import (
    COUNT_METRICS,
    compute_text_metrics,
    ratio_columns,
)
from closequarters.operators.skew import lookup_join
from closequarters.sources.scratch import stage


@dataclass(frozen=True)
class QualityRule:
    """An upper bound, and optionally a lower bound, on a ratio from ``text_measures``.

    ``least_spread`` is a floor on the IQR, e.g. for a group where almost no document contains a
    symbol. A ratio computed from fewer than ``steady`` observations of its ``unit`` is noisier, so
    its fence widens in proportion to its standard error.
    """

    ratio: str
    least_spread: float
    two_sided: bool = False
    unit: str = "n_words"
    steady: int = 100


@dataclass(frozen=True)
class QualityPolicy:
    """The quality criteria that a document must meet."""

    min_words: int = 10
    """Together with ``max_repeat_percent``, defines the base check shared by all groups."""
    max_repeat_percent: int = 20
    rules: Sequence[QualityRule] = (
        QualityRule("word_length", 0.5, two_sided=True),
        QualityRule("symbol_share", 0.03),
        QualityRule("dup_line_share", 0.1, unit="n_lines", steady=10),
        QualityRule("stutter_share", 0.04),
        QualityRule("upper_share", 0.08),
        QualityRule("letterless_share", 0.06),
    )
    fence: float = 3.0
    """How far a ratio may lie beyond its quartile, in multiples of the IQR."""
    min_group_texts: int = 100
    """Smaller groups fall back to the quartiles of their language, then of the whole corpus."""


def evaluate_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Check the metrics of each full ``text`` against the fences of its ``lang`` and ``source``.

    Returns ``doc_id``, ``key``, the ``COUNT_METRICS``, ``base_failed``, ``broken_rules`` (the names
    of violated rules) and ``kept`` for each row. Null or empty text has no words and fails the base
    check. A null language or source forms a regular group. A ratio exactly on its fence passes.
    Duplicate rows are all evaluated, but duplicate texts count once towards their group's
    quartiles. Other columns are ignored, and empty input produces an empty result.
    """
    metrics = stage(compute_metrics_with_groups(docs), "text-measures")
    quartiles = stage(thresholds(sketch_ratios(metrics, policy), policy), "thresholds")
    violations = array_compact(
        array(*[_rule_violation(rule, policy) for rule in policy.rules])
    )
    return (
        lookup_join(metrics, quartiles, ["group"])
        .select(
            "doc_id",
            "key",
            *COUNT_METRICS,
            _fails_base_check(policy),
            violations.alias("broken_rules"),
        )
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
    )


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all columns."""
    return exclude_keys(
        docs,
        row_key("lang", "source"),
        evaluate_quality(docs, policy).filter("NOT kept"),
    )


def compute_metrics_with_groups(docs: DataFrame) -> DataFrame:
    """Compute each row's count metrics, along with its ``key``, ``group`` and ``text_hash``."""
    group = struct("lang", "source")
    text_hash = xxhash64(sanitize_text())
    extra_cols = (
        row_key("lang", "source"),
        group.alias("group"),
        text_hash.alias("text_hash"),
    )
    return compute_text_metrics(docs, *extra_cols)


def sketch_ratios(
    metrics: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Build a sketch per ``group`` and ``ratio`` from distinct texts that pass the base check."""
    distinct_texts = (
        metrics.filter(~_fails_base_check(policy)).drop("doc_id", "key").distinct()
    )
    ratios = [ratio_columns()[rule.ratio].alias(rule.ratio) for rule in policy.rules]
    long_form = distinct_texts.select("group", *ratios).unpivot(
        "group", None, "ratio", "value"
    )
    return sketches.sketch(long_form, "value", ["group", "ratio"])


def thresholds(
    ratio_sketches: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return the quartiles ``q1`` and ``q3`` per ``group``, in a column named after each ratio.

    ``ratio_sketches`` may be the union of sketches from multiple input batches.
    """
    merged = sketches.merge(ratio_sketches, ["group", "ratio"])
    merged = stage(merged.withColumn("language", struct("group.lang")), "sketches")

    def estimate_quartiles(name: str, keys: list[str], min_texts: int) -> DataFrame:
        estimates = sketches.estimate_quantiles(
            sketches.merge(merged, keys), keys, {"q1": 0.25, "q3": 0.75}
        )
        reliable_quartiles = when(col("count") >= min_texts, struct("q1", "q3"))
        return estimates.select(*keys, reliable_quartiles.alias(name))

    quartiles_by_level = (
        estimate_quartiles(
            "of_group", ["group", "language", "ratio"], policy.min_group_texts
        )
        .join(
            estimate_quartiles(
                "of_language", ["language", "ratio"], policy.min_group_texts
            ),
            ["language", "ratio"],
        )
        .join(broadcast(estimate_quartiles("of_corpus", ["ratio"], 0)), "ratio")
    )
    most_specific = coalesce("of_group", "of_language", "of_corpus")
    ratio_names = [rule.ratio for rule in policy.rules]
    return (
        quartiles_by_level.groupBy("group")
        .pivot("ratio", ratio_names)
        .agg(F.max(most_specific))
    )


def _fails_base_check(policy: QualityPolicy) -> Column:
    word_count = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * word_count
    return ((word_count < policy.min_words) | is_repetitive).alias("base_failed")


def _rule_violation(rule: QualityRule, policy: QualityPolicy) -> Column:
    value = ratio_columns()[rule.ratio]
    q1 = col(rule.ratio)["q1"]
    q3 = col(rule.ratio)["q3"]
    noise_factor = sqrt(greatest(try_divide(lit(rule.steady), rule.unit), lit(1.0)))
    margin = policy.fence * noise_factor * greatest(q3 - q1, lit(rule.least_spread))
    too_low = lit(rule.two_sided) & (value < q1 - margin)
    return when((value > q3 + margin) | too_low, rule.ratio)
