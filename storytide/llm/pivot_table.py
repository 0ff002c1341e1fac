"""Find near-duplicate fingerprints within a task using pivot-based Hamming distance filtering.

By the triangle inequality, the distance between two fingerprints is at least the difference of
their distances to any pivot. A pair is pruned as soon as that difference exceeds the threshold for
one pivot, and the exact Hamming distance is computed only for the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from xxhash import xxh64_intdigest

# Each pivot prunes about half of the unrelated pairs at a threshold of three bits.
PIVOTS = np.array(
    [xxh64_intdigest(f"pivot {n}".encode()) for n in range(24)], np.uint64
)


def iter_candidate_pairs(
    fingerprints: np.ndarray, cells: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of fingerprint pairs that share a cell and pass every pivot filter.

    Each cell is sorted by distance to the first pivot, so pairs it would prune are never generated.
    """
    distances = np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in PIVOTS]
    ).astype(np.int8)
    order = np.lexsort((distances[0], cells))
    (first_distances, *other_distances), cells = (
        np.take(distances, order, axis=1),
        cells[order],
    )
    active = np.arange(len(order))
    for offset in range(1, len(order)):
        active = active[active + offset < len(order)]
        right = active + offset
        in_range = first_distances[right] - first_distances[active] <= max_distance
        active = left = active[in_range & (cells[right] == cells[active])]
        if not len(active):
            return
        for pivot_distances in other_distances:
            left = left[
                np.abs(pivot_distances[left + offset] - pivot_distances[left])
                <= max_distance
            ]
        yield order[left], order[left + offset]


def find_spanning_edges(
    fingerprints: np.ndarray, cells: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root index to the root of its near-duplicate connected component."""
    indices = np.arange(len(fingerprints))
    roots = indices.copy()
    for left, right in iter_candidate_pairs(fingerprints, cells, max_distance):
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        roots = _union_components(roots, left[is_match], right[is_match])
    return indices[roots != indices], roots[roots != indices]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
