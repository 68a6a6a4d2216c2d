"""Tests for tiled correlations against NumPy and for grouping by connected components."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.builders import create_df, minute_ms, collect_sorted_rows, symbols
from tickloom.catalog import DAY_MS, MINUTE_MS
from tickloom.operators.components import connected_components
from tickloom.operators.correlation import comoving_groups, return_correlations


def create_returns_df(spark, returns: dict[str, dict[int, float]]):
    rows = [
        (s, minute_ms(m), value)
        for s, series in returns.items()
        for m, value in series.items()
    ]
    return create_df(spark, "symbol string, timestamp_ms long, return double", rows)


@pytest.mark.parametrize(
    ("band_size", "period_ms"), [(256, 7 * DAY_MS), (2, 7 * MINUTE_MS)]
)
def test_correlations_match_numpy_regardless_of_tiling(spark, band_size, period_ms):
    rng = random.Random(8)
    returns = {
        f"S{n}": {m: rng.gauss(0, 1e-3) for m in rng.sample(range(60), 5 * n + 1)}
        for n in range(10)
    }
    returns["CONSTANT"] = dict.fromkeys(range(60), 0.1)
    returns["NEARLY_CONSTANT"] = {m: 0.1 + rng.gauss(0, 1e-7) for m in range(60)}
    returns["ONE_WILD"] = {m: rng.gauss(0, 1e-3) for m in range(60)} | {30: 1e6}

    expected = []
    for a, b in combinations(sorted(returns), 2):
        common_minutes = returns[a].keys() & returns[b].keys()
        if len(common_minutes) >= 3:
            paired_returns = np.array(
                [[returns[symbol][m] for m in common_minutes] for symbol in (a, b)]
            )
            correlation = (
                np.corrcoef(paired_returns)[0, 1]
                if np.ptp(paired_returns, axis=1).all()
                else None
            )
            expected.append(
                (a, b, len(common_minutes), pytest.approx(correlation, abs=1e-9))
            )
    returns_df = create_returns_df(spark, returns)
    assert (
        collect_sorted_rows(return_correlations(returns_df, 3, band_size, period_ms))
        == expected
    )


def test_overflowing_return_affects_only_pairs_sharing_its_minute(spark):
    increasing_returns = {0: 1.0, 1: 2.0, 2: 3.0}
    returns = {
        "A": increasing_returns | {3: 1e200},
        "B": increasing_returns,
        "C": increasing_returns | {3: 4.0},
    }
    assert collect_sorted_rows(
        return_correlations(create_returns_df(spark, returns))
    ) == [
        ("A", "B", 3, pytest.approx(1)),
        ("A", "C", 4, None),
        ("B", "C", 3, pytest.approx(1)),
    ]


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    chain = list(range(200))
    random.Random(9).shuffle(chain)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(500, 800)),
        (2_001, 2_000),
    ]
    roots = collect_sorted_rows(
        connected_components(create_df(spark, "a long, b long", edges))
    )
    assert roots == [
        *((node, 0) for node in range(200)),
        *((node, 500) for node in [*range(500, 800), 999]),
        (2_000, 2_000),
        (2_001, 2_000),
    ]


def test_strongly_correlated_symbols_are_grouped_transitively(spark):
    pairs = [
        ("A", "C", 0.4999996),
        ("B", "C", 0.9),
        ("C", "D", 0.4999),
        ("D", "E", None),
    ]
    correlations_df = create_df(
        spark, "symbol_a string, symbol_b string, correlation double", pairs
    )
    assert collect_sorted_rows(
        comoving_groups(symbols(spark, *"ABCDE"), correlations_df)
    ) == [
        ("A", "A", 3, 1),
        ("B", "A", 3, 1),
        ("C", "A", 3, 2),
        ("D", "D", 1, 0),
        ("E", "E", 1, 0),
    ]
