"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020).

For each shingle, a hash generates points (the paper's *darts*) in a weight-by-rank plane at a rate
of one per unit area. A dart hits a set if it lies below the shingle's weight. Each dart maps to one
signature coordinate, which stores the lowest-ranked hit. Two sets then agree in a coordinate with a
probability equal to their weighted Jaccard similarity. Only the lowest ranks are generated, so the
cost is roughly the set size plus the signature size, not their product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tickloom.llm.blocks import (
    HASH_INCREMENT,
    reduce_lists,
    mix64,
    explode_indices,
    count_values_per_list,
)

_NO_DART = np.iinfo(np.int64).max
_SETS_PER_BATCH = 64

# Poisson CDF of the number of darts per unit area, scaled to thresholds for a 64-bit hash.
_POISSON_CDF = np.cumsum(
    [math.exp(-1) / math.factorial(n_darts) for n_darts in range(13)]
)
_DART_THRESHOLDS = (_POISSON_CDF * 2.0**64).astype(np.uint64)


@dataclass(frozen=True)
class WeightedSets:
    """Sets of hashed elements with positive weights, each sorted in ascending order."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_occurrences(cls, hashes: np.ndarray, offsets: np.ndarray) -> WeightedSets:
        """Build one set per list, giving an element that occurs ``n`` times weight ``1 + ln n``."""
        elements, counts, set_offsets = count_values_per_list(hashes, offsets)
        return cls(elements, 1 + np.log(counts), set_offsets)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def part(self, start: int, count: int = 1) -> WeightedSets:
        """Return a slice of up to ``count`` sets beginning at index ``start``."""
        offsets = self.offsets[start : start + count + 1]
        element_slice = slice(offsets[0], offsets[-1])
        return WeightedSets(
            self.elements[element_slice],
            self.weights[element_slice],
            offsets - offsets[0],
        )

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return reduce_lists(np.add, self.weights, self.offsets)


def weighted_jaccard_similarities(
    left: WeightedSets, right: WeightedSets
) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity of each aligned pair of non-empty sets."""
    overlap = np.zeros(len(left))
    for i in range(len(left)):
        left_set, right_set = left.part(i), right.part(i)
        right_idx = np.searchsorted(right_set.elements[:-1], left_set.elements)
        min_weights = np.minimum(left_set.weights, right_set.weights[right_idx])
        overlap[i] = min_weights[
            right_set.elements[right_idx] == left_set.elements
        ].sum()
    return overlap / (left.totals() + right.totals() - overlap)


def dart_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    """Return one row per set with the minimum dart rank in each of ``size`` coordinates."""
    starts = range(0, len(sets), _SETS_PER_BATCH)
    return np.concatenate(
        [
            _compute_batch_signatures(sets.part(start, _SETS_PER_BATCH), size)
            for start in starts
        ]
    )


def band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one row per signature with a hash of each equal-length band, seeded by band index."""
    bands = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    hashes = np.arange(n_bands, dtype=np.uint64) * HASH_INCREMENT
    for coordinate in range(bands.shape[2]):
        hashes = mix64(hashes + bands[:, :, coordinate])
    return hashes.view(np.int64)


def _compute_batch_signatures(sets: WeightedSets, size: int) -> np.ndarray:
    # Split each element's weight into unit strips; the last strip may be only partly covered.
    element_idx, strip_offsets = explode_indices(np.ceil(sets.weights).astype(np.int64))
    strip_hashes = mix64(
        sets.elements[element_idx] + strip_offsets.view(np.uint64) * HASH_INCREMENT
    )
    coverage = (sets.weights[element_idx] - strip_offsets) * 0x10000
    set_idx = explode_indices(np.diff(sets.offsets))[0][element_idx]
    totals = sets.totals()

    signatures = np.full((len(sets), size), _NO_DART)
    rank_offsets = np.zeros(len(sets), np.int64)
    is_incomplete = totals > 0
    target_darts = size * (math.log(size) + 1)
    while is_incomplete.any():
        n_new_ranks = np.zeros_like(rank_offsets)
        n_new_ranks[is_incomplete] = np.ceil(target_darts / totals[is_incomplete])
        strip_idx, rank = explode_indices(n_new_ranks[set_idx])
        rank += rank_offsets[set_idx][strip_idx]
        area_hashes = mix64(
            strip_hashes[strip_idx] + rank.view(np.uint64) * HASH_INCREMENT
        )

        area_idx, dart_idx = explode_indices(
            np.searchsorted(_DART_THRESHOLDS, area_hashes)
        )
        darts = mix64(
            area_hashes[area_idx] + dart_idx.view(np.uint64) * HASH_INCREMENT
        ).view(np.int64)
        coordinates = ((darts >> 48) & 0xFFFF) * size >> 16
        dart_ranks = rank[area_idx] << 32 | darts & 0xFFFFFFFF
        dart_ranks[(darts >> 32) & 0xFFFF >= coverage[strip_idx][area_idx]] = _NO_DART
        np.minimum.at(
            signatures.ravel(),
            set_idx[strip_idx][area_idx] * size + coordinates,
            dart_ranks,
        )

        rank_offsets += n_new_ranks
        is_incomplete &= (signatures == _NO_DART).any(axis=1)
        target_darts = 2 * size
    return signatures
