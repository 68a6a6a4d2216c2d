from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tickloom.llm.boosting import BoostingParams, fit_boosted_trees
from tickloom.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tickloom.llm.text_statistics import STATISTICS, text_statistics


def generate_example_text(seed: int) -> str:
    """Generate synthetic text: clean for odd seeds, low-quality for even seeds."""
    text = generate_text(seed, 20 + seed % 90)
    low_quality_variants = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        "buy " * len(text),
    ]
    return text if seed % 2 else low_quality_variants[seed % 3]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_text_statistics_for_short_and_empty_text():
    stats, empty_stats = text_statistics(pa.array(["Go on go on go on #1#", ""]))
    expected = {
        "upper_case_share": 1 / 22,
        "symbol_share": 2 / 22,
        "n_words": 7,
        "mean_word_bytes": 15 / 7,
        "longest_word_bytes": 3,
        "symbol_ended_word_share": 1 / 7,
        "distinct_word_share": 4 / 7,
        "top_word_share": 3 / 7,
        "distinct_trigram_share": 4 / 5,
    }
    assert {name: stats[STATISTICS.index(name)] for name in expected} == pytest.approx(
        expected
    )
    assert len(stats) == len(STATISTICS) and np.isfinite(empty_stats).all()


def test_boosted_trees_learn_xor_and_match_per_tree_traversal():
    features = np.random.default_rng(0).normal(size=(3_000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    model = fit_boosted_trees(
        features[:2_000], labels[:2_000], BoostingParams(n_trees=30, depth=3)
    )
    probabilities = model.probabilities(features[2_000:])
    assert ((probabilities >= 0.5) == labels[2_000:]).mean() > 0.98

    for row, probability in zip(features[2_000:2_020], probabilities):
        margin = model.prior
        for tree_offset in range(0, 30 * 8, 8):
            node = 1
            while node < 8:
                value = row[model.features[tree_offset + node]]
                node = 2 * node + (value > model.thresholds[tree_offset + node])
            margin += model.leaves[tree_offset + node - 8]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_out_of_range_uninformative_feature_does_not_affect_predictions():
    features = np.array([[0.0, 1], [0, 2], [1, 0], [1, 3]] * 20)
    probabilities = fit_boosted_trees(features, features[:, 0]).probabilities(
        np.array([[0.0, -9], [0, 1], [0, 9]])
    )
    assert len(set(probabilities)) == 1 and probabilities[0] < 0.01


def test_model_trained_on_capped_sample_classifies_held_out_documents(spark):
    docs = create_documents_df(
        spark, [(doc_id, generate_example_text(doc_id)) for doc_id in range(600)]
    )
    labels_df = create_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(400)])
    model = fit_quality_model(docs, labels_df, max_examples=200)
    retained_ids = {
        row.doc_id
        for row in drop_low_quality(docs.filter("doc_id >= 400"), model).collect()
    }
    assert len(retained_ids ^ set(range(401, 600, 2))) <= 2
    retrained_model = fit_quality_model(
        docs.repartition(5), labels_df, max_examples=200
    )
    np.testing.assert_array_equal(retrained_model.leaves, model.leaves)


def test_scores_all_rows_with_edge_case_documents_and_labels(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows()), "score", "predicted", "quality"
    )
    labels = [
        (900, 0),
        (903, 1),
        (905, 1),
        (906, 1),
        (906, 0),
        (904, None),
        (None, 1),
        (77, 5),
    ]
    scored_rows = score_quality(
        docs, fit_quality_model(docs, create_labels_df(spark, labels))
    ).collect()
    assert len(scored_rows) == len(edge_case_rows())
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.5) for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
    assert_columns_preserved(scored_rows)


def test_score_defaults_to_one_half_without_training_examples(spark):
    model = fit_quality_model(
        create_documents_df(spark, []), create_labels_df(spark, [(1, 1)])
    )
    assert score_quality(create_documents_df(spark, [(1, "any text")]), model).first()[
        2:
    ] == (0.5, 1)
    assert score_quality(create_documents_df(spark, []), model).collect() == []
