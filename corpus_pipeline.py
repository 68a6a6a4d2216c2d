"""Turn raw documents into a training mix: filter, de-duplicate, decontaminate and mix them.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last returns a subset of
its input rows unchanged, including any extra columns. Null text is treated as empty, text is never
truncated, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.digest_index import DigestIndex
from tickloom.llm.documents import word_count
from tickloom.llm.mixing import mix_sources
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.quality import drop_low_quality
from tickloom.llm.queries import (
    read_table,
    standard_mixing_plan,
    standard_quality_model,
)
from tickloom.session import create_session, materialise


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a classifier trained on ``labels``. With no labels, keep all rows."""
    return drop_low_quality(
        docs, standard_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Keep the longest, breaking ties by smallest ID."""
    return DigestIndex.temporary(spark).deduplicate(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a word 10-gram from a ``benchmark`` item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to the standard mix and add ``copy_no``. Null counts as its own source."""
    return mix_sources(docs, standard_mixing_plan(docs, word_count()))


STAGES = [
    ("quality", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    parser.add_argument(
        "--output", required=True, help="the new Parquet table for the mix"
    )
    args = parser.parse_args()
    run(create_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
