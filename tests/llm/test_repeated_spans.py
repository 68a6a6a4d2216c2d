from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    word_ngrams,
    with_conflicting_columns,
    words_of,
)
from tickloom.llm import edge_census
from tickloom.llm.repeated_spans import compact_paths, remove_repeated_spans


def brute_force_span_dedup(rows, k):
    first_doc_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in word_ngrams(words_of(text), k):
            first_doc_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words, removed_indices = words_of(text), set()
        for start, ngram in enumerate(word_ngrams(words, k)):
            if doc_id is not None and first_doc_by_ngram[ngram] < doc_id:
                removed_indices.update(range(start, start + k))
        yield doc_id, len(removed_indices), tuple(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def summary(rows):
    return Counter(
        (row.doc_id, row.n_removed, tuple(words_of(row.text))) for row in rows
    )


@pytest.mark.parametrize(("fingerprint_bits", "fan_out"), [(32, 2), (3, 100)])
def test_branching_graph_matches_brute_force_with_multiple_stages_and_hash_collisions(
    spark, monkeypatch, fingerprint_bits, fan_out
):
    monkeypatch.setattr(edge_census, "_MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(edge_census, "_SIGHTINGS_AT_ONCE", 500)
    rng = random.Random(1)
    doc_ids = rng.sample(range(-500, 500), 120)
    rows = [
        (doc_id, " ".join(rng.choices("abcé", k=rng.randint(0, 150))))
        for doc_id in doc_ids
    ]
    result = remove_repeated_spans(
        create_documents_df(spark, rows, 7), 6, fingerprint_bits
    ).collect()
    assert summary(result) == Counter(brute_force_span_dedup(rows, 6))


def test_long_passages_cycles_and_edge_cases_match_brute_force(spark):
    passage = generate_text(1, 200)
    rows = edge_case_rows() + [
        (1, f"{passage} {passage}"),
        (2, f"  Intro:\n{passage.replace(' ', '  ')}\n\nthe end\n"),
        (3, f"{passage} between {passage}"),
        (4, passage.upper()),
        (5, " ".join(passage.split()[:12])),
        (6, "ha " * 13),
        (7, "ha " * 5_000),
        (None, passage),
        (
            910,
            f"{generate_text(903, 30_000)} {generate_text(905, 40)} {generate_text(907, 30)} {generate_text(908, 30)}",
        ),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "n_removed", "runs"
    )
    result = remove_repeated_spans(docs_df).collect()
    assert summary(result) == Counter(brute_force_span_dedup(rows, 13))
    assert all(row[:2] in rows for row in result if not row.n_removed)
    rows_by_id = {row.doc_id: row for row in result}
    assert rows_by_id[2].text == "  Intro:\nthe end\n"
    assert rows_by_id[3].removed_spans == [(0, 200), (201, 200)]
    assert_columns_preserved(result)


def test_compact_paths_merges_across_tiles_and_splits_at_discontinuities(spark):
    paths = [
        (9, 3, 1, 0, 200),
        (9, 203, 1, 500, 53),
        (9, 256, 2, 253, 1),
        (9, 320, 1, 317, 64),
    ]
    edges = [
        (doc_id, start + offset, source_id, source_start + offset)
        for doc_id, start, source_id, source_start, length in paths
        for offset in range(length)
    ]
    schema = "doc_id long, start int, source_id long, source_start int"
    assert (
        sorted(compact_paths(spark.createDataFrame(edges, schema)).collect()) == paths
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).collect() == []
