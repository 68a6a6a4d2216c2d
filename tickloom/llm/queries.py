"""Predefined corpus queries over a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url). Each query applies one operator to a whole table and
returns one row per input row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
)

from tickloom.llm.boosting import BoostedTrees
from tickloom.llm.decontamination import mark_contamination
from tickloom.llm.digest_index import DigestIndex
from tickloom.llm.documents import text_or_empty, word_count, words
from tickloom.llm.language_model import score_texts
from tickloom.llm.line_chunks import remove_repeated_chunks
from tickloom.llm.mixing import (
    assign_round_robin_weights,
    mix_sources,
    build_mixing_plan,
    source_sizes,
    with_mixing_plan,
)
from tickloom.llm.near_duplicates import cluster_near_duplicates
from tickloom.llm.quality import fit_quality_model, score_quality
from tickloom.llm.repeated_spans import remove_repeated_spans
from tickloom.llm.token_counts import count_tokens
from tickloom.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, UrlFilter
from tickloom.session import materialise

LANGUAGE_MODEL_FOLDS, QUALITY_FOLDS = 5, 3
TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048

# The standard mix: source weights (assigned round-robin), output size relative to the corpus, and
# the maximum upsampling rate per source.
MIX_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MIX_MAX_RATE = 2.0

# The standard URL rules: host, path and verdict.
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Flag rows in the holdout fold, after hashing ``doc_id`` into ``n_folds`` folds."""
    fold = crc32(col("doc_id").cast("string")) % n_folds
    return fold.eqNullSafe(1).alias("held_out")


def standard_quality_model(docs: DataFrame, labels: DataFrame) -> BoostedTrees:
    """Fit the quality model on the labels outside the holdout fold."""
    return fit_quality_model(docs, labels.filter(~held_out(QUALITY_FOLDS)))


def standard_mixing_plan(docs: DataFrame, size: Column) -> DataFrame:
    """Compute per-source target sizes and sampling rates for the standard mix."""
    weighted_sources = assign_round_robin_weights(source_sizes(docs, size), MIX_WEIGHTS)
    return build_mixing_plan(weighted_sources, MIX_VOLUME, MIX_MAX_RATE)


def context_tree_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each text's likelihood under a language model trained on four of the five folds."""
    docs = read_table(spark, folder, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    metric_cols = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )
    return score_texts(docs, training=~is_held_out).select(
        "doc_id", is_held_out, *metric_cols
    )


def token_budgets(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens, flag texts over 2,048 tokens, and report how many characters fit.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(
        read_table(spark, folder, "documents"), tokenizer_path, TOKEN_LIMIT
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "fit_chars",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's word count, source size and target, and sampled words and copies."""
    docs = read_table(spark, folder, "documents")
    row_no = monotonically_increasing_id().alias("row_no")
    doc_sizes = materialise(
        docs.select(row_no, "doc_id", "source", word_count().alias("size")), "sizes"
    )
    plan = standard_mixing_plan(doc_sizes, col("size"))
    copy_counts = mix_sources(doc_sizes, plan).groupBy("row_no").count()
    copies = coalesce("count", lit(0))
    sampled_words = (copies * col("size")).alias("taken")
    docs_with_plan = with_mixing_plan(
        doc_sizes.join(copy_counts, "row_no", "left"), plan
    )
    return docs_with_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, copies.alias("copies")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path, best-matching standard rule and verdict."""
    rules = spark.createDataFrame(list(URL_RULES), RULES_SCHEMA)
    pages = UrlFilter.build(rules).apply(read_table(spark, folder, "pages"))
    return pages.select("page_id", "host", "path", "rule", "verdict")


def line_chunk_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove chunks of consecutive lines that appear earlier in the corpus."""
    deduplicated = remove_repeated_chunks(read_table(spark, folder, "documents"))
    n_chunks = F.size("removed_chunks").cast("long").alias("n_removed_chunks")
    return deduplicated.select("doc_id", "n_lines", "n_removed", n_chunks, "text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a model trained without the held-out labels."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(
        docs, standard_quality_model(docs, read_table(spark, folder, "labels"))
    )
    return scored.select("doc_id", held_out(QUALITY_FOLDS), "score", "predicted")


def repeated_span_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document repeats from earlier ones, and hash the remaining words."""
    deduplicated = remove_repeated_spans(read_table(spark, folder, "documents"))
    return deduplicated.select("doc_id", "n_removed", words().alias("kept")).select(
        "doc_id",
        (F.size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to its canonical copy, ignoring differences in whitespace."""
    return DigestIndex.temporary(spark).admit(read_table(spark, folder, "documents"))
