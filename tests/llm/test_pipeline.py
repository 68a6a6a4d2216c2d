from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

import corpus_pipeline
from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

QUESTION = generate_text(5_000, 15)
CLEAN_ROWS = [(doc_id, generate_text(doc_id, 20 + 3 * doc_id)) for doc_id in range(60)]
# Synthetic low-quality documents.
LOW_QUALITY_ROWS = [
    (100 + doc_id, text.replace(" ", "### ")) for doc_id, text in CLEAN_ROWS[:30]
]
REJECTED_ROW_BY_STAGE = {
    "exact_dedup": (200, CLEAN_ROWS[10][1]),
    "near_dedup": (201, f"{CLEAN_ROWS[40][1]} tari"),
    "decontamination": (
        202,
        f"{generate_text(202, 50)} {QUESTION} {generate_text(203, 50)}",
    ),
}


def run_and_capture_stage_inputs(spark, monkeypatch, data_dir, rows):
    """Run the pipeline and return each stage's input rows, keyed by name, and the final output."""
    source = when(col("doc_id") % 3 > 0, (col("doc_id") % 3).cast("string"))
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_ROWS + edge_case_rows()] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_ROWS
    ]
    tables = {
        "documents": with_conflicting_columns(
            create_documents_df(spark, rows), "score"
        ).withColumn("source", source),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{data_dir}/{name}.parquet")
    stage_inputs = {}

    def wrap_stage(name, stage):
        def run_stage(session, docs, sf_dir):
            assert docs.dtypes == tables["documents"].dtypes
            stage_inputs[name] = Counter(row[:2] for row in docs.collect())
            return stage(session, docs, sf_dir)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return stage_inputs, corpus_pipeline.run(spark, data_dir).collect()


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(
    spark, monkeypatch, folder
):
    rows = (
        CLEAN_ROWS
        + LOW_QUALITY_ROWS
        + list(REJECTED_ROW_BY_STAGE.values())
        + edge_case_rows(long_words=3_000)
    )
    stage_inputs, mixed_rows = run_and_capture_stage_inputs(
        spark, monkeypatch, folder, rows
    )
    removed_by_stage = {
        name: stage_inputs[name] - stage_inputs[next_name]
        for name, next_name in zip(stage_inputs, list(stage_inputs)[1:])
    }
    assert set(removed_by_stage["quality"]) >= set(LOW_QUALITY_ROWS)
    assert all(
        row in removed_by_stage[name] for name, row in REJECTED_ROW_BY_STAGE.items()
    )
    assert (
        set(CLEAN_ROWS) <= set(stage_inputs["mixing"])
        and max(stage_inputs["mixing"].values()) == 1
    )

    def count_words(doc_rows):
        return sum(len((text or "").split()) for _, text, *_ in doc_rows)

    assert {row[:2] for row in mixed_rows} <= set(stage_inputs["mixing"])
    assert count_words(mixed_rows) == pytest.approx(
        1.5 * count_words(stage_inputs["mixing"]), rel=0.25
    )
    assert_columns_preserved(mixed_rows)


def test_empty_input_passes_through_every_stage(spark, monkeypatch, folder):
    stage_inputs, mixed_rows = run_and_capture_stage_inputs(
        spark, monkeypatch, folder, []
    )
    assert len(stage_inputs) == 5 and mixed_rows == []
