from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    lowered,
    edge_case_rows,
    generate_text,
    word_ngrams,
    with_conflicting_columns,
)
from tickloom.llm import decontamination
from tickloom.llm.decontamination import (
    drop_contaminated,
    mark_contamination,
    remove_contaminated_spans,
    find_candidate_windows,
)

QUESTION = generate_text(1, 25)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, " ".join(QUESTION.split()[12:])),
    (2, "Two words?"),
    (3, "Ärger"),
    (None, "nameless item"),
    (4, None),
    (5, "?!"),
]
ROWS = [
    (
        1,
        f"{generate_text(2, 8)} {QUESTION.replace('a', 'A').replace(' ', ',--')}. {generate_text(3, 5)}",
    ),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[:10])),
    (4, "** TWO\nwords, then two words: the end"),
    (5, "ärger two"),
    (6, "Ärger"),
    (6, "Ärger"),
    (None, "a nameless_item"),
    (7, f"{generate_text(4, 30_000)} {QUESTION}"),
    *edge_case_rows(),
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force_contamination(doc_id, text):
    def tokenize(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(value))

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK_ITEMS:
        ngram_size = min(len(tokenize(item_text)), 10)
        item_ngrams = (
            set(word_ngrams(tokenize(item_text), ngram_size)) if ngram_size else set()
        )
        for start, ngram in enumerate(word_ngrams(words, ngram_size)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(hit_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


@pytest.mark.parametrize(
    "limits", [{}, {"BROADCAST_BYTES": 0}, {"HASH_SLOTS": 1}], ids=str
)
def test_mark_contamination_matches_brute_force(spark, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(decontamination, name, limit)
    docs = with_conflicting_columns(
        create_documents_df(spark, ROWS), "n_hit", "hit_spans", "item_id"
    )
    marked_rows = mark_contamination(
        docs, with_conflicting_columns(create_benchmark_df(spark))
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids)) for row in marked_rows
    )
    assert actual == Counter(brute_force_contamination(*row) for row in ROWS)
    assert (1, 38, 25, ("10", "9")) in actual
    assert_columns_preserved(marked_rows)


def test_single_word_item_and_common_prefix_add_no_false_candidates(spark):
    window = QUESTION.split()[:10]
    windows = spark.createDataFrame([(window,), (["yes"],)], "words array<string>")
    rows = [
        (n, f"{' '.join(window[:5])} {generate_text(100 + n, 20)}") for n in range(200)
    ]
    docs = create_documents_df(spark, [*rows, (200, f"yes {QUESTION}")])
    candidates = {
        (row.doc.doc_id, row.start)
        for row in find_candidate_windows(docs, windows).collect()
    }
    assert candidates == {(200, 0), (200, 1)}


def test_detects_high_frequency_passage_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 0)
    docs = create_documents_df(
        spark, [(n, f"{n} {QUESTION}" if n % 5 else "clean") for n in range(4_000)]
    )
    clean_rows = drop_contaminated(docs, create_benchmark_df(spark)).collect()
    assert sorted(row.doc_id for row in clean_rows) == list(range(0, 4_000, 5))


def test_removes_only_contaminated_spans(spark):
    rows = [ROWS[3], ROWS[4], ROWS[5], (8, None)]
    cleaned_df = remove_contaminated_spans(
        create_documents_df(spark, rows), create_benchmark_df(spark)
    )
    texts = {row.doc_id: row.text for row in cleaned_df.collect()}
    assert texts == {4: "** then the end", 5: "ärger two", 6: "", 8: None}


def test_drops_documents_with_any_contamination(spark):
    clean_rows = drop_contaminated(
        create_documents_df(spark, ROWS), create_benchmark_df(spark)
    ).collect()
    assert Counter(map(tuple, clean_rows)) == Counter(
        row for row in ROWS if not brute_force_contamination(*row)[2]
    )


def test_empty_inputs_produce_no_matches(spark):
    assert (
        mark_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, ROWS[:4]), create_benchmark_df(spark, [])
        ).count()
        == 4
    )
