"""Tests for the five-stage pipeline on corpora with known defects, edge cases or no rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import length

import corpus_pipeline
from closequarters.llm import bpe, queries
from closequarters.operators import skew
from tests.llm.corpus import make_edge_case_rows, to_multiset, documents, generate_text

BENCHMARK_QUESTION = generate_text(50, 12)
# This credential is made up for the test.
SECRET = "MadeUp/Value+123"

CLEAN_DOCS = [(doc_id, generate_text(doc_id + 10, 300)) for doc_id in range(20)]
DIRTY_DOCS = [
    (30, CLEAN_DOCS[0][1]),
    (31, CLEAN_DOCS[1][1].replace("\n", "  ").capitalize()),
    (32, generate_text(32, 300).replace(" ", "### ")),
    (33, f"{generate_text(33, 300)} {BENCHMARK_QUESTION}"),
    (34, f"{generate_text(34, 300)} password = {SECRET}"),
]


def write_tables(spark, data_dir, rows) -> str:
    docs = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    docs.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_QUESTION)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_pipeline_drops_dirty_docs_and_redacts_secrets(
    spark, tmp_path, monkeypatch, broadcasts
):
    if not broadcasts:
        monkeypatch.setattr(skew, "fits_broadcast", lambda table: False)
    encoded_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, CLEAN_DOCS + DIRTY_DOCS)
    )
    decoded_text = bpe.decode("token_ids", queries.load_multilingual_ranks()).cast(
        "string"
    )
    redacted_doc = 34, DIRTY_DOCS[-1][1].replace(SECRET, "[SECRET]")
    assert to_multiset(encoded_df.select("doc_id", decoded_text)) == to_multiset(
        [*CLEAN_DOCS, redacted_doc]
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(("place", "n_kept"), list(enumerate([12, 17, 22, 23, 23])))
def test_each_stage_handles_edge_case_rows(spark, tmp_path, place, n_kept):
    data_dir = write_tables(spark, tmp_path, make_edge_case_rows() + DIRTY_DOCS)
    docs = queries.read_table(spark, data_dir, "documents")
    result_df = corpus_pipeline.STAGES[place][1](spark, docs, data_dir)
    assert result_df.count() == n_kept
    if place < 4:
        assert result_df.dtypes == docs.dtypes
        assert result_df.where("NOT n_chars <=> length(text)").isEmpty()


@pytest.mark.side_by_side
def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.secret_findings])
def test_native_query_plans_have_no_python_udfs_or_cross_joins(
    spark, month_dir, monkeypatch, query
):
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args, **kwargs):
        if writer._df.sparkSession is session:
            captured_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    session = spark.newSession()
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    captured_dfs.append(query(session, month_dir))
    assert len(captured_dfs) > 2
    for df in captured_dfs:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
