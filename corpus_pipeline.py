"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of input tables, and
all but the last preserve the columns of ``docs``, including any extra ones. Every stage handles
null ids, languages and sources, duplicate rows, long texts and empty tables.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from closequarters.llm import bpe, decontamination, quality_rules, secret_scan, simhash
from closequarters.llm.queries import load_multilingual_ranks, read_table
from closequarters.session import build_session
from closequarters.sources.scratch import create_scratch_folder, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, and outliers within each language and source."""
    return quality_rules.filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, radius=3)
    )


def remove_benchmark_overlap(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an entire benchmark item or any of its word 10-grams."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``, keeping all documents."""
    ledger = secret_scan.ScanLedger(
        spark, create_scratch_folder(spark, "secret-ledger")
    )
    return ledger.redact(docs, derived={"n_chars": length})


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` per document. Null text has no tokens."""
    encoded = bpe.encode(docs, load_multilingual_ranks())
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_overlap),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``.

    Each result is written to the shared checkpoint folder and read back by the next stage, so
    executor loss recomputes at most part of one stage. Scratch tables are deleted after each stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        folder = create_scratch_folder(spark, name)
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.mode("append").parquet(folder)
        docs = spark.read.parquet(folder)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
