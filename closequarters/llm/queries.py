"""Queries that run the corpus operators on a directory of tables, each taking ``(spark, data_dir)``.

Large outputs, such as token ids and payloads, are reported as SHA-256 digests so that runs or
systems can be compared cheaply. Call the operators directly for the full output.
"""

from __future__ import annotations

import os
from dataclasses import replace
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from closequarters.llm import (
    bpe,
    decontamination,
    html_text,
    katz,
    quality_rules,
    secret_scan,
    simhash,
    site_quality,
    toxicity,
    warc,
)
from closequarters.llm.rows import in_fold, select_texts
from closequarters.llm.sieve import bloom_filter_join
from closequarters.sources.scratch import create_scratch_folder, stage

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_multilingual_ranks(tokenizer_dir: str | None = None) -> bpe.Ranks:
    """Load the ``RANKS_FILE`` vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, load_multilingual_ranks(tokenizer_dir)).select(
        "doc_id",
        _array_size(col("token_ids")).alias("n_tokens"),
        _digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training without the ``held_out`` fifth's text or labels.

    Labels provide the positive examples and the class prior; no text is treated as a known negative.
    """
    docs = select_texts(read_table(spark, data_dir, "documents"))
    held_out = in_fold(5, 0)
    train_docs = docs.filter(~held_out)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    toxic_ids = labels.filter("toxic = 1").select(col("doc_id").cast("long"))
    positives = bloom_filter_join(train_docs, toxic_ids, "doc_id", "left_semi")
    model = toxicity.fit(
        positives, train_docs, toxicity.estimate_class_prior(train_docs, labels)
    )
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label()
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title and visible text, preserving paragraphs, lists and tables."""
    return html_text.extract_text(read_table(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and site, without using ``held_out`` labels.

    Documents have no URL, so the source is used as the host and the language as the path.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return site_quality.classify(docs, labels, host="source", path="lang").select(
        *("doc_id", held_out.alias("held_out"), "score", _predicted_label()),
        *((col("score") >= 0.5).alias("kept"), "text_score", "site_prior"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC and read back each one's record metadata, payload size and digest."""
    archive_dir = create_scratch_folder(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    payload_metrics = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = (
        warc.read_archives(spark, archive_dir)
        .withColumns(payload_metrics)
        .drop("payload")
    )
    resolved = warc.resolve_revisits(stage(records, "records"), list(payload_metrics))
    return resolved.select("page_id", *payload_metrics, "record_type", "refers_to")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes its language and source thresholds."""
    return quality_rules.evaluate_quality(
        read_table(spark, data_dir, "documents")
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", array_join("broken_rules", ",").alias("broken_rules")),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of them."""
    model = katz.KatzModel(spark, create_scratch_folder(spark, "language-model"))
    scores = model.train_and_score(
        read_table(spark, data_dir, "documents"), ~in_fold(7, 2)
    )
    return scores.selectExpr(
        "doc_id", "NOT is_training AS held_out", *scores.columns[2:]
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        *("doc_id", "n_words", "n_hit"),
        _array_size(col("item_ids")).alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    components = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", fingerprint_hex, "component_id")


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Locate credentials in each document. With a ``ledger_dir``, later runs scan incrementally.

    Base rule findings span the whole match, so the span of an assignment starts at its name.
    """
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    rules = [
        replace(rule, whole_match=rule.kind in base_kinds) for rule in secret_scan.RULES
    ]
    ledger = secret_scan.ScanLedger(
        spark, ledger_dir or create_scratch_folder(spark, "secret-ledger"), rules
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return transform(
            findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )

    return ledger.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[_array_size(filter_findings(kind)).alias(f"n_{kind}") for kind in base_kinds],
        _digest(format_findings(filter_findings(*base_kinds))).alias("base_sha256"),
        array_join(format_findings(col("findings")), ",").alias("spans"),
    )


def _predicted_label() -> Column:
    return (col("score") >= 0.5).cast("int").alias("predicted")


def _array_size(values: Column) -> Column:
    return size(values).cast("long")


def _digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)
