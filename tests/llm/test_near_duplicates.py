from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    lowered,
    edge_case_rows,
    generate_text,
    word_ngrams,
    with_conflicting_columns,
    words_of,
)
from tickloom.llm.blocks import lengths_to_offsets, mix64
from tickloom.llm.bucket_links import SimilarityConfig
from tickloom.llm.darts import WeightedSets, dart_signatures
from tickloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["uh", "oh"])
    return " ".join(words)


def brute_force_clusters(texts: list[str]) -> list[int]:
    weights = [
        Counter(
            {
                ngram: 1 + math.log(n)
                for ngram, n in Counter(word_ngrams(words, 5)).items()
            }
        )
        for words in map(words_of, map(lowered, texts))
    ]
    cluster_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(weights), 2):
        intersection = sum(min(a[ngram], b[ngram]) for ngram in a.keys() & b.keys())
        if intersection >= (0.8 - 1e-9) * (a.total() + b.total() - intersection):
            min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


@pytest.mark.parametrize("n_elements", [1, 7, 3_000])
def test_signature_match_rate_approximates_weighted_jaccard(n_elements):
    weights = np.random.default_rng(n_elements).uniform(0.5, 4, size=(2, n_elements))
    elements = np.sort(mix64(np.arange(1, n_elements + 1, dtype=np.uint64)))
    sets = WeightedSets(
        np.tile(elements, 2), weights.ravel(), lengths_to_offsets([n_elements] * 2)
    )
    signature_a, signature_b = dart_signatures(sets, 4_096)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (signature_a == signature_b).mean() == pytest.approx(similarity, abs=0.03)
    np.testing.assert_array_equal(dart_signatures(sets.part(1), 4_096)[0], signature_b)


def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tickloom.operators.joins.HOT_GROUPS", 10)
    variants = [
        apply_random_edits(generate_text(1, 150), seed, seed % 7) for seed in range(120)
    ]
    edit_chain = [generate_text(2, 120)]
    for step in range(20):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    shared_prefix_texts = [
        f"{generate_text(3, 80)} {generate_text(100 + n % 30, 5 + n % 30)} {n}"
        for n in range(90)
    ]
    repetitive_texts = ["ha " * n + generate_text(4, 8) for n in (5, 6, 9, 400, 500)]
    texts = (
        variants
        + edit_chain
        + shared_prefix_texts
        + repetitive_texts
        + [generate_text(200 + n, 60) for n in range(20)]
    )
    random.Random(0).shuffle(texts)

    docs = create_documents_df(spark, list(enumerate(texts)))
    actual = sorted(
        cluster_near_duplicates(docs, SimilarityConfig(first_challengers=4)).collect()
    )
    expected = brute_force_clusters(texts)
    assert actual == [
        (n, cluster_id, expected.count(cluster_id), n == cluster_id)
        for n, cluster_id in enumerate(expected)
    ]
    assert 40 < len(set(expected)) < 200


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    words = generate_text(5, 54).split()
    rows = edge_case_rows() + [
        (910, apply_random_edits(generate_text(903, 30_000), 1, 100)),
        (None, generate_text(906, 30).replace("a", "A").replace(" ", "\n")),
        (911, "too short"),
        (912, "Too  short"),
        (913, "too short too"),
        (914, " ".join(words)),
        (915, " ".join(words[:44])),
        (916, " ".join(words[11:])),
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows), "kept", "digest")
    deduplicated_rows = drop_near_duplicates(docs).collect()
    expected = [
        900,
        903,
        904,
        905,
        906,
        906,
        None,
        -(2**63),
        2**63 - 1,
        911,
        913,
        914,
        916,
    ]
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(expected)
    assert_columns_preserved(deduplicated_rows)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []
