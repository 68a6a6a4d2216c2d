"""Tests for the built-in corpus queries on the sample tables."""

from __future__ import annotations

import re

import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, reverse, when
from tokenizers import Tokenizer

from tests.comparison import assert_same_table, run_sql
from tickloom.llm import queries
from tickloom.llm.__main__ import main
from tickloom.plans.definitions import plan_sql_path

QUERIES_WITH_SQL = (
    queries.benchmark_contamination,
    queries.exact_duplicates,
    queries.repeated_span_dedup,
    queries.url_verdicts,
)
JVM_ONLY_QUERIES = (
    queries.benchmark_contamination,
    queries.exact_duplicates,
    queries.line_chunk_dedup,
    queries.source_mix,
)


def join_with_sample_table(result_df, sample_dir: str, table_name: str) -> pd.DataFrame:
    return result_df.toPandas().merge(
        pd.read_parquet(f"{sample_dir}/{table_name}.parquet"), on="doc_id"
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    expected = run_sql(plan_sql_path(query).read_text(encoding="utf-8"), sample_dir)
    assert_same_table(query(spark, sample_dir).toArrow(), expected)


def test_token_counts_match_tokenizer(spark, sample_dir, tokenizer_path):
    result_pdf = join_with_sample_table(
        queries.token_budgets(spark, sample_dir), sample_dir, "documents"
    )
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        list(result_pdf.text), False, False
    )
    assert list(result_pdf.n_tokens) == [len(tokens) for tokens in encodings]
    assert list(result_pdf.n_bytes) == [len(text.encode()) for text in result_pdf.text]
    assert list(result_pdf.over_limit) == list(
        result_pdf.fit_chars < result_pdf.text.str.len()
    )


def test_quality_scores_have_high_recall_on_held_out_labels(spark, sample_dir):
    held_out_pdf = join_with_sample_table(
        queries.quality_scores(spark, sample_dir), sample_dir, "labels"
    ).query("held_out")
    recalls = (
        (held_out_pdf.predicted == held_out_pdf.quality)
        .groupby(held_out_pdf.quality)
        .mean()
    )
    assert len(recalls) == 2 and recalls.min() > 0.9


def test_source_mix_meets_targets_within_tolerance(spark, large_sample_dir):
    mix_pdf = join_with_sample_table(
        queries.source_mix(spark, large_sample_dir), large_sample_dir, "documents"
    )
    sources_pdf = mix_pdf.groupby("source").agg(
        {"taken": "sum", "size": "sum", "target": "first"}
    )
    assert sources_pdf.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert list(sources_pdf.taken) == pytest.approx(list(sources_pdf.target), rel=0.15)
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all() and (
        sources_pdf.target <= 2 * sources_pdf["size"]
    ).all()


def test_held_out_text_has_lower_bits_per_byte_than_reversed_text(
    spark, sample_dir, folder
):
    docs_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    should_reverse = queries.held_out(queries.LANGUAGE_MODEL_FOLDS) & (
        col("doc_id") % 2 == 0
    )
    text_col = when(should_reverse, reverse("text")).otherwise(col("text"))
    docs_df.withColumn("text", text_col).write.parquet(f"{folder}/documents.parquet")
    scores_pdf = queries.context_tree_scores(spark, folder).toPandas().query("held_out")
    reversed_median, original_median = scores_pdf.bits_per_byte.groupby(
        scores_pdf.doc_id % 2
    ).median()
    assert original_median < 3 and reversed_median > 2 * original_median


def test_cli_writes_query_result(spark, sample_dir, folder):
    main(["line_chunk_dedup", "--data", sample_dir, "--output", f"{folder}/result"])
    result_pdf = join_with_sample_table(
        spark.read.parquet(f"{folder}/result"), sample_dir, "documents"
    )
    result_pdf = result_pdf.sort_values("doc_id").rename(
        columns={"text_x": "cleaned", "text_y": "text"}
    )
    duplicates_pdf = result_pdf[result_pdf.text.duplicated() & (result_pdf.n_lines > 1)]
    assert len(duplicates_pdf) and not duplicates_pdf.cleaned.str.strip().any()
    assert list(result_pdf.cleaned != result_pdf.text) == list(result_pdf.n_removed > 0)


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES, ids=lambda query: query.__name__)
def test_query_plan_uses_only_jvm_operators_and_equi_joins(
    spark, sample_dir, monkeypatch, capsys, query
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    query(spark, sample_dir).explain()
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") > 1
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plans)
