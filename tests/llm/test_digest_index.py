from __future__ import annotations

import hashlib
from collections import Counter
from pathlib import Path

from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)
from tickloom.llm.digest_index import DigestIndex


def admit_and_count_decisions(index, rows):
    return Counter(
        tuple(row[:4])
        for row in index.admit(create_documents_df(index.spark, rows)).collect()
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark, folder):
    rows = [
        (1, "ab"),
        (3, "a\tb"),
        (2, "a b"),
        (None, "ab\v"),
        (4, "AB"),
        (5, "a\u00a0b"),
    ]
    result = (
        DigestIndex(spark, folder).admit(create_documents_df(spark, rows)).collect()
    )
    assert {row.doc_id: row[1:4] for row in result} == {
        1: (2, 4, False),
        2: (2, 4, True),
        3: (2, 4, False),
        None: (2, 4, False),
        4: (4, 1, True),
        5: (5, 1, True),
    }
    digests = {row.text_sha256 for row in result if row.keep_id == 2}
    assert digests == {hashlib.sha256(b"ab").hexdigest()}


def test_index_persists_across_instances_and_admit_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "it's here")
    assert admit_and_count_decisions(
        DigestIndex(spark, path, buckets=2), [(7, "old")]
    ) == {(7, 7, 1, True): 1}
    batch = [(1, "o l d"), (2, "new"), (3, "new")]
    expected = {(1, 7, 1, False): 1, (2, 2, 2, True): 1, (3, 2, 2, False): 1}
    assert (
        admit_and_count_decisions(DigestIndex(spark, path, buckets=5), batch)
        == expected
    )
    assert admit_and_count_decisions(DigestIndex(spark, path), batch) == expected
    assert spark.read.parquet(f"{path}/digests").count() == 2
    assert [marker.name for marker in Path(path).glob("buckets=*")] == ["buckets=2"]


def test_deduplicates_edge_case_rows_and_preserves_columns(spark, folder):
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows()), "kept", "text_sha256", "n_chars"
    )
    deduplicated_df = DigestIndex(spark, folder).deduplicate(docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns
    assert_columns_preserved(rows)
    expected = [902, 903, 904, 905, 906, 906, None, -(2**63), 2**63 - 1]
    assert Counter(row.doc_id for row in rows) == Counter(expected)


def test_keeps_one_of_many_identical_rows(spark, folder):
    decision_counts = admit_and_count_decisions(
        DigestIndex(spark, folder), [(1, "same")] * 3_000
    )
    assert decision_counts == {(1, 1, 3_000, True): 1, (1, 1, 3_000, False): 2_999}


def test_empty_input_returns_no_decisions(spark, folder):
    assert not admit_and_count_decisions(DigestIndex(spark, folder), [])
