"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "ta ri mo ne lu ka so vi de pa ön ñe shi".split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "doc key words start length hash node label count rate row_no a.b".split()
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text that shares no word 5-grams with text from other seeds."""
    rng = random.Random(seed)
    words = (rng.choices(_SYLLABLES, k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def edge_case_rows(long_words: int = 30_000) -> Rows:
    """Return null, empty, blank and very long texts, duplicate rows, and null and duplicate IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\v\f"),
        (903, generate_text(903, long_words)),
        (904, "x" * 50_000),
        (905, generate_text(905, 40)),
        (905, generate_text(905, 40)),
        (906, generate_text(906, 30)),
        (906, generate_text(907, 30)),
        (None, generate_text(908, 30)),
        (None, None),
        (-(2**63), "İstanbul\u00a0ΟΔΟΣ \U0001f600 a\x00b\x1fc"),
        (2**63 - 1, generate_text(909, 20)),
    ]


def create_documents_df(spark, rows: Rows, partitions: int = 3) -> DataFrame:
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``INTERNAL_COLUMN_NAMES`` and ``extra_columns`` as columns, all set to ``"mine"``."""
    return df.withColumns(
        dict.fromkeys([*INTERNAL_COLUMN_NAMES, *extra_columns], lit("mine"))
    )


def assert_columns_preserved(rows: list) -> None:
    assert rows and len(set(rows[0].__fields__)) == len(rows[0])
    assert {row[name] for row in rows for name in INTERNAL_COLUMN_NAMES} == {"mine"}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
