from __future__ import annotations

from collections import Counter, defaultdict
from itertools import chain

import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm.line_chunks import line_chunks, remove_repeated_chunks
from tickloom.operators import joins


def generate_lines(seed: int, n_lines: int) -> list[str]:
    return [generate_text(seed * 100_000 + line_no, 6) for line_no in range(n_lines)]


def brute_force_duplicate_lines(
    rows: list[tuple[int, str]], chunks: set[str]
) -> dict[int, set[int]]:
    """Return the line numbers to remove per document by checking every chunk at every offset."""
    lengths = {chunk.count("\n") + 1 for chunk in chunks}
    occurrences = defaultdict(list)
    duplicate_lines = defaultdict(set)
    for doc_id, text in rows:
        lines = text.split("\n")
        for length in lengths:
            for start in range(len(lines) - length + 1):
                if (passage := "\n".join(lines[start : start + length])) in chunks:
                    occurrences[passage].append(
                        {(doc_id, start + n) for n in range(length)}
                    )
    protected_lines = set().union(*(matches[0] for matches in occurrences.values()))
    for occurrence in filter(protected_lines.isdisjoint, chain(*occurrences.values())):
        for doc_id, line_no in occurrence:
            duplicate_lines[doc_id].add(line_no)
    return duplicate_lines


FOOTER = generate_lines(1, 30)


def test_removes_duplicate_passage_at_any_offset_and_keeps_first_occurrence(spark):
    rows = [
        (n, "\n".join(generate_lines(10 + n, n) + FOOTER + generate_lines(50 + n, 2)))
        for n in range(12)
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_chunks(create_documents_df(spark, rows)).collect()
    }
    assert result[0].text == rows[0][1]
    for doc_id, text in rows[1:]:
        removed_lines = set(text.split("\n")) - set(result[doc_id].text.split("\n"))
        assert (
            removed_lines <= set(FOOTER)
            and len(removed_lines) == result[doc_id].n_removed >= 18
        )


def test_chunk_removal_matches_brute_force(spark):
    rows = [
        (
            n,
            "\n".join(
                generate_lines(n % 7, 9) + FOOTER[n % 5 :] + generate_lines(n, 3)
            ),
        )
        for n in range(40)
    ]
    rows.append((40, "\n".join(generate_lines(99, 5_000) * 2)))
    docs = create_documents_df(spark, rows)
    seen = set()
    duplicate_chunks = set()
    duplicate_chunk_lines = defaultdict(set)
    for (doc_id, _), start, length, chunk in sorted(line_chunks(docs).collect()):
        assert length > 1
        if chunk in seen:
            duplicate_chunks.add(chunk)
            duplicate_chunk_lines[doc_id].update(range(start, start + length))
        seen.add(chunk)
    removed_lines = brute_force_duplicate_lines(rows, duplicate_chunks)
    assert all(
        line_numbers <= removed_lines[doc_id]
        for doc_id, line_numbers in duplicate_chunk_lines.items()
    )
    expected = {
        doc_id: "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if n not in removed_lines[doc_id]
        )
        for doc_id, text in rows
    }
    assert {
        row.doc_id: row.text for row in remove_repeated_chunks(docs).collect()
    } == expected
    assert len(removed_lines[40]) > 4_980


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_keeps_one_occurrence_of_high_frequency_chunk(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    docs = create_documents_df(spark, [(n, "home\nabout") for n in range(3_500)])
    result = {row.doc_id: row.text for row in remove_repeated_chunks(docs).collect()}
    assert result == dict.fromkeys(range(3_500), "") | {0: "home\nabout"}


def test_preserves_single_lines_blank_runs_and_edge_case_rows(spark):
    unchanged_rows = [
        (1, "alone"),
        (2, "alone"),
        (3, "\n \n"),
        (4, "\n \n"),
        (5, "a\nb"),
        (5, "a\nb"),
    ]
    unchanged_rows += [(6, "a\nb "), *edge_case_rows()]
    docs = create_documents_df(spark, [*unchanged_rows, (7, "a\nb"), (None, "a\nb")])
    result = remove_repeated_chunks(
        with_conflicting_columns(docs, "n_lines", "removed_chunks")
    ).collect()
    assert Counter(row[:2] for row in result) == Counter(
        [*unchanged_rows, (7, ""), (None, "")]
    )
    counts = {row.doc_id: (row.n_lines, row.n_removed) for row in result}
    assert [counts[doc_id] for doc_id in (900, 901, 3, 7)] == [
        (0, 0),
        (0, 0),
        (3, 0),
        (2, 2),
    ]
    assert_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(create_documents_df(spark, [])).collect() == []


def test_removes_long_run_of_repeated_lines_within_document(spark):
    docs = create_documents_df(
        spark, [(1, "\n".join(["top", *["again"] * 400, "bottom"]))]
    )
    (row,) = remove_repeated_chunks(docs).collect()
    first_line, *middle_lines, last_line = row.text.split("\n")
    assert (first_line, set(middle_lines), last_line) == ("top", {"again"}, "bottom")
    assert 400 - len(middle_lines) == row.n_removed >= 394


def test_removes_repeated_line_runs_of_varying_length_and_offset(spark):
    unique_lines = {
        n: (generate_lines(10 + n, n), generate_lines(50 + n, 2)) for n in range(6)
    }
    rows = [
        (n, "\n".join(prefix + ["again"] * (181 + 37 * n) + suffix))
        for n, (prefix, suffix) in unique_lines.items()
    ]
    for row in remove_repeated_chunks(create_documents_df(spark, rows)).collect():
        remaining_lines = row.text.split("\n")
        assert [line for line in remaining_lines if line != "again"] == sum(
            unique_lines[row.doc_id], []
        )
        assert remaining_lines.count("again") in (
            range(6) if row.doc_id else range(2, 8)
        )


@pytest.mark.parametrize(("window", "radius"), [(2, 1), (1, 1), (3, 3)])
def test_hash_ties_produce_short_chunks_covering_all_lines(spark, window, radius):
    texts = [
        generate_lines(n, n % 3) + [f"again {n}"] * n + generate_lines(50 + n, n % 4)
        for n in range(2, 40)
    ]
    texts += [["tick", "tock"] * 100, ["top", *[""] * 9, "bottom"]]
    docs = create_documents_df(
        spark, [(n, "\n".join(text)) for n, text in enumerate(texts)]
    )
    covered_line_counts = Counter()
    for row in line_chunks(docs, window, radius).collect():
        assert row.length <= 11
        covered_line_counts[row.doc.doc_id] += row.length
    assert covered_line_counts == dict(enumerate(map(len, texts)))


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_removes_short_duplicate_block_regardless_of_context(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    blocks = [["home", "about"], ["home", "about", "help"], ["", " ", "imprint"]]
    unique_lines = {
        n: (generate_lines(10 + n, n % 5), generate_lines(100 + n, n % 4))
        for n in range(1, 61)
    }
    rows = [
        (n, "\n".join(prefix + blocks[n % 3] + suffix))
        for n, (prefix, suffix) in unique_lines.items()
    ]
    block_only_rows = [
        (100 + n, "\n".join(block)) for n, block in enumerate(blocks * 2)
    ]
    result = remove_repeated_chunks(
        create_documents_df(spark, rows + block_only_rows)
    ).collect()
    # The first two documents contain the first occurrences of all three blocks.
    expected = {
        n: "\n".join(prefix + suffix) for n, (prefix, suffix) in unique_lines.items()
    } | dict(rows[:2])
    assert {row.doc_id: row.text for row in result} == expected | {
        n: "" for n, _ in block_only_rows
    }


def test_counts_overlapping_duplicates_once_and_keeps_first_occurrence(spark):
    rows = [
        (n, "\n".join([f"top {n}", *["again"] * (100 + n), f"end {n}"]))
        for n in range(2)
    ]
    result = remove_repeated_chunks(create_documents_df(spark, rows))
    assert sorted(result.select("text", "n_removed", "removed_chunks").collect()) == [
        ("top 0\nagain\nagain\nend 0", 98, [(3, 98)]),
        ("top 1\nend 1", 101, [(1, 101)]),
    ]
