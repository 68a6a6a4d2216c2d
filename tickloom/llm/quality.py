"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tickloom.llm.blocks import block_slices
from tickloom.llm.boosting import BoostingParams, BoostedTrees, fit_boosted_trees
from tickloom.llm.documents import text_or_empty
from tickloom.llm.text_statistics import STATISTICS, text_statistics

MAX_EXAMPLES = 50_000
THRESHOLD = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    params: BoostingParams = BoostingParams(),
) -> BoostedTrees:
    """Fit boosted trees on text statistics, using ``labels`` with columns ``(doc_id, quality)``.

    At most ``max_examples`` documents are sampled by id hash. Only their features are collected to
    the driver, not their texts. Labels other than 0 and 1, or with no matching document, are
    ignored. Examples are deduplicated by id, and conflicting labels resolve to 0. Unless both
    classes are present, the model predicts a constant score, which is 0.5 if there are no labels.
    """

    @arrow_udf("array<double>")
    def extract_features(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [text_statistics(texts[rows]) for rows in block_slices(texts)]
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
        return pa.ListArray.from_arrays(offsets, values.ravel())

    valid_labels = labels.filter(col("quality").isin(0, 1))
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("quality")
    )
    matched_labels = labels_by_id.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", text_or_empty()).join(
        broadcast(sampled_labels), "doc_id"
    )
    features = texts.select(
        "doc_id", "quality", extract_features("text").alias("statistics")
    )
    examples = features.groupBy("doc_id", "quality").agg(
        F.min("statistics").alias("statistics")
    )
    table = examples.toArrow().sort_by("doc_id")
    feature_matrix = (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return fit_boosted_trees(feature_matrix, table["quality"].to_numpy(), params)


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= 0.5``.

    The score depends only on the full text, so identical texts get the same score. Null is treated
    as empty. Existing columns with these names are overwritten, and empty input gives empty output.
    """
    scored = docs.withColumn("score", _quality_score_column(model))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged."""
    return docs.filter(_quality_score_column(model) >= threshold)


def _quality_score_column(model: BoostedTrees) -> Column:
    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        scores = [
            model.probabilities(text_statistics(texts[rows]))
            for rows in block_slices(texts)
        ]
        return pa.array(np.concatenate(scores))

    return predict_quality(text_or_empty())
