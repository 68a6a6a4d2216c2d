from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    assert_columns_preserved,
    create_documents_df,
    lowered,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tickloom.llm.language_model import score_texts


class SequentialContextTree:
    """Reference context-tree weighting (CTW) model that updates each context path bit by bit."""

    def __init__(self, depth: int) -> None:
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.log_odds = defaultdict(float)

    def read(self, text: str | None, learn: bool) -> float:
        normalised_text = "".join(f"{word} " for word in words_of(lowered(text)))
        stream = b"\n" * self.depth + normalised_text.encode() + b"\n"
        log_prob = 0.0
        for position in range(self.depth, len(stream)):
            bits = f"{stream[position]:08b}"
            for bit_index in range(8):
                context = stream[position - self.depth : position]
                log_prob += math.log10(
                    self._chance(context, bits[:bit_index], int(bits[bit_index]), learn)
                )
        return log_prob

    def _chance(self, context: bytes, bit_prefix: str, bit: int, learn: bool) -> float:
        weighted_prob = None
        for context_start in range(self.depth + 1):
            node = bit_prefix, context[context_start:]
            node_prob = (self.counts[node][bit] + 0.5) / (sum(self.counts[node]) + 1)
            child_prob = weighted_prob or node_prob
            weight = 0.5 + 0.5 * math.tanh(self.log_odds[node] / 2)
            weighted_prob = weight * node_prob + (1 - weight) * child_prob
            if learn:
                self.counts[node][bit] += 1
                self.log_odds[node] += math.log(node_prob / child_prob)
        return weighted_prob


def scores_by_id(spark, rows, training, **options):
    return {
        r.doc_id: r
        for r in score_texts(
            create_documents_df(spark, rows), training, **options
        ).collect()
    }


@pytest.mark.parametrize(
    "options", [{"depth": 5}, {"depth": 3, "broadcast_bytes": 500}]
)
def test_scores_match_sequential_reference_model(spark, options):
    rows = [
        (n, generate_text(n, 3 * n).title().replace(" M", "\n\t M")) for n in range(14)
    ]
    rows += [(14, None), (15, "unseen 漢字 ÖN")]
    reference_model = SequentialContextTree(options["depth"])
    for _, text in rows[:10]:
        reference_model.read(text, learn=True)
    actual = scores_by_id(spark, rows, col("doc_id") < 10, **options)
    expected = [reference_model.read(text, learn=False) for _, text in rows]
    np.testing.assert_allclose(
        [actual[doc_id].score for doc_id, _ in rows], expected, rtol=1e-9
    )
    assert actual[13].bits_per_byte < 3 < actual[15].bits_per_byte


def test_unigram_baseline_counts_all_tokens_in_edge_case_rows(spark):
    def tokenize(text):
        return [*words_of(lowered(text)), None]

    rows = edge_case_rows()
    counts = Counter(
        token for n, text in rows if n in (901, 903, 905) for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "n_tokens", "training"
    )
    scored_rows = score_texts(
        docs, col("doc_id").isin(901, 903, 905), broadcast_bytes=4_000
    ).collect()
    assert Counter(row[:2] for row in scored_rows) == Counter(rows)
    for row in scored_rows:
        frequencies = [counts[token] for token in tokenize(row.text)]
        assert (row.n_tokens, row.n_known) == (
            len(frequencies),
            np.count_nonzero(frequencies),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in frequencies)
        )
        assert row.train_tokens == counts.total() and -math.inf < row.score < 0
    assert_columns_preserved(scored_rows)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    row = scores_by_id(spark, [(1, "ab")], lit(False))[1]
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
    assert (row.bits_per_byte, row.score) == pytest.approx((8, 4 * math.log10(1 / 256)))


def test_empty_input_returns_no_scores(spark):
    assert scores_by_id(spark, [], lit(True)) == {}
