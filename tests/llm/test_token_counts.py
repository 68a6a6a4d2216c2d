from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm.prefix_encoder import INDIVISIBLE, PrefixEncoder
from tickloom.llm.token_counts import (
    count_tokens,
    build_prefix_tables,
    tokens_in_prefix,
    truncate_to_budget,
    with_prefix_tokens,
)

EDGE_CASE_FRAGMENTS = [
    *"a e n ing the 're 'll 's ' ! . 1 ß İ Σ é 漢 😀 </w> <|endoftext|> <|ENDOFTEXT|> <| |>".split(),
    *" \n\t\x1c\x85\u00a0\u2028\u200d\u0301\u0323\u0338\u1100\u1161\u11a8",
]


@pytest.fixture(scope="module")
def encoded_length(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def table_of(tokenizer_path):
    encoder = PrefixEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    return lambda text: next(build_prefix_tables(encoder, pa.array([text])))[0].tolist()


def test_prefix_counts_match_encoding_each_prefix(table_of, encoded_length):
    text = f" They're UNBELIEVABLY\t\tearly...  3.14 aaaaaaaaaaaaaaaaaaa 漢字 {generate_text(1, 60)}\n"
    assert table_of(text) == [encoded_length(text[:n]) for n in range(len(text) + 1)]


def test_special_tokens_and_combining_sequences_are_indivisible(table_of):
    assert table_of("a<|endoftext|>") == [0, 1, *[INDIVISIBLE] * 12, 2]
    assert table_of("e\u0301") == [0, INDIVISIBLE, 1]


@settings(max_examples=1_500, deadline=None, derandomize=True, database=None)
@given(
    parts=st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
    )
)
def test_prefix_counts_match_tokenizer_for_arbitrary_text(
    table_of, encoded_length, parts
):
    text = "".join(parts)
    prefix_table = table_of(text)
    assert len(prefix_table) == len(text) + 1 and prefix_table[-1] == encoded_length(
        text
    )
    assert all(
        count in (INDIVISIBLE, encoded_length(text[:n]))
        for n, count in enumerate(prefix_table)
    )


def test_edge_case_rows_are_counted_without_truncation(
    spark, tokenizer_path, encoded_length
):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows()), "n_tokens"
    )
    result = count_tokens(docs_df, tokenizer_path, budget=50).collect()
    assert len(result) == len(edge_case_rows())
    for row in result:
        assert row.n_tokens == encoded_length(row.text)
        assert encoded_length((row.text or "")[: row.fit_chars]) <= 50
        assert (row.fit_chars == len(row.text or "")) == (row.n_tokens <= 50)
    assert_columns_preserved(result)


def test_stored_prefix_tables_support_any_budget(
    spark, tokenizer_path, encoded_length, folder
):
    text = "Internationalisation isn't easy, is it?"
    docs_df = create_documents_df(spark, [(1, text), (2, ""), (3, None)], partitions=1)
    with_prefix_tokens(docs_df, tokenizer_path).write.parquet(f"{folder}/tables")
    columns = [
        *(truncate_to_budget(n) for n in range(12)),
        tokens_in_prefix(13),
        tokens_in_prefix(999),
    ]
    result = (
        spark.read.parquet(f"{folder}/tables")
        .orderBy("doc_id")
        .select(*columns)
        .collect()
    )
    prefixes = [text[:n] for n in range(len(text) + 1)]
    longest_prefixes = [
        max(p for p in prefixes if encoded_length(p) <= budget) for budget in range(12)
    ]
    assert list(result[0]) == [*longest_prefixes, 1, encoded_length(text)]
    assert list(result[1]) == [""] * 12 + [0, 0] and list(result[2]) == [None] * 12 + [
        0,
        0,
    ]


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    assert (
        count_tokens(create_documents_df(spark, []), tokenizer_path, budget=1).collect()
        == []
    )


def test_rejects_unsupported_tokenizer(spark, tokenizer_path):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(
            create_documents_df(spark, []),
            Path(tokenizer_path).with_name("byte_bpe_50k.json"),
            1,
        )
