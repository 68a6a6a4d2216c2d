"""Numerical routines for context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

A byte is modelled as eight binary *decisions*, each identified by the preceding bits and each with
its own context tree over the preceding bytes. A node counts the zeros and ones seen in its context.
Its weighted probability is the mean of its Krichevsky-Trofimov (KT) estimate and the product of its
children's. Both depend only on counts, so the trees can be built from n-gram counts in any order.

An n-gram is packed with the predicted byte highest and the oldest context byte lowest. A node key
packs the decision above the context in the same way, so dropping its lowest byte gives the parent.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tickloom.llm.blocks import run_start_mask


@dataclass(frozen=True)
class TreeLevel:
    """Nodes at a single depth, sorted by key.

    ``counts`` has a column for zeros and one for ones. ``own_share`` is the posterior probability
    that a node's context is long enough, used as its mixture weight against all deeper nodes.
    """

    keys: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray


def leaves(
    ngrams: np.ndarray, counts: np.ndarray, depth: int
) -> tuple[TreeLevel, np.ndarray]:
    """Return the leaf level and each n-gram's eight indices into its flattened ``counts``."""
    marked_byte = (ngrams[:, None] >> 8 * depth) | 0x100
    context = ngrams[:, None] & ((1 << 8 * depth) - 1)
    bit_prefixes = marked_byte >> np.arange(7, -1, -1)
    node_keys = (bit_prefixes >> 1) << 8 * depth | context
    keys, node_idx = np.unique(node_keys.ravel(), return_inverse=True)
    count_idx = 2 * node_idx.reshape(-1, 8) + (bit_prefixes & 1)
    totals = np.bincount(
        count_idx.ravel(), np.repeat(counts, 8), 2 * len(keys)
    ).reshape(-1, 2)
    return (
        TreeLevel(keys, totals, _log_kt_estimate(totals), np.ones(len(keys))),
        count_idx,
    )


def aggregate_children(level: TreeLevel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the parent keys and the sums of their children's counts and log probabilities."""
    parent_keys = level.keys >> 8
    group_starts = np.flatnonzero(run_start_mask(parent_keys))
    sums = (
        np.add.reduceat(values, group_starts)
        for values in (level.counts, level.log_weighted)
    )
    return parent_keys[group_starts], *sums


def build_weighted_level(
    keys: np.ndarray, counts: np.ndarray, log_children: np.ndarray
) -> TreeLevel:
    """Build internal nodes from ``aggregate_children`` results covering all of their children."""
    log_kt = _log_kt_estimate(counts)
    log_sum = np.logaddexp(log_kt, log_children)
    return TreeLevel(keys, counts, log_sum - math.log(2), np.exp(log_kt - log_sum))


def build_ancestor_levels(level: TreeLevel, n_levels: int) -> list[TreeLevel]:
    """Return ``level`` followed by the ``n_levels`` ancestor levels above it."""
    levels = [level]
    for _ in range(n_levels):
        levels.append(build_weighted_level(*aggregate_children(levels[-1])))
    return levels


def predictions(levels: list[TreeLevel]) -> np.ndarray:
    """Return each leaf's probabilities of a zero and a one, mixed over the ``levels`` above it."""
    mixture = np.zeros_like(levels[0].counts)
    for height, level in enumerate(levels):
        node_idx = np.searchsorted(level.keys, levels[0].keys >> 8 * height)
        counts = level.counts[node_idx]
        kt_probs = (counts + 0.5) / (counts[:, :1] + counts[:, 1:] + 1)
        weight = level.own_share[node_idx, None]
        mixture = weight * kt_probs + (1 - weight) * mixture
    return mixture


def _log_kt_estimate(counts: np.ndarray) -> np.ndarray:
    """Return the log KT probability of any sequence with these counts of zeros and ones."""
    zeros, ones = counts.T
    numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return numerator - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct.tolist()), float, len(distinct))[
        inverse
    ]
