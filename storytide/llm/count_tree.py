"""Set similarity join using an R-tree over count vectors (Zhang et al., 2017).

A set's elements are hashed into a few buckets, and its vector holds the count per bucket. The
overlap of two sets is at most the sum of their element-wise minimum counts, so the upper corner of
a bounding box gives an upper bound on the overlap with any set inside it.
"""

from __future__ import annotations

import numpy as np

from storytide.llm.batches import sizes_to_offsets

DIMENSIONS = 64
FAN_OUT = 16


def count_vector(elements: np.ndarray) -> np.ndarray:
    """Count a set's hashed elements per bucket."""
    buckets = (elements % DIMENSIONS).astype(np.int64)
    return np.bincount(buckets, minlength=DIMENSIONS).astype(np.int32)


def meets_jaccard_threshold(overlap, size, other_size, threshold_pct: int):
    """Return whether Jaccard similarity meets the threshold. Accepts scalars, arrays or columns."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


class CountTree:
    """An R-tree bulk-loaded top-down, splitting each node along its highest-variance dimension."""

    def __init__(self, points: np.ndarray) -> None:
        self._order = _bulk_load_order(points, np.arange(len(points)))
        upper = points[self._order]
        min_sizes = max_sizes = upper.sum(axis=1)
        self._levels = [(upper, min_sizes, max_sizes)]
        while len(upper) > FAN_OUT:
            starts = np.arange(0, len(upper), FAN_OUT)
            upper = np.maximum.reduceat(upper, starts)
            max_sizes = np.maximum.reduceat(max_sizes, starts)
            min_sizes = np.minimum.reduceat(min_sizes, starts)
            self._levels.insert(0, (upper, min_sizes, max_sizes))

    def search(
        self, point: np.ndarray, threshold_pct: int, mask: np.ndarray
    ) -> np.ndarray:
        """Return indices in ``mask`` whose upper bound meets the threshold, likeliest first."""
        size, nodes = point.sum(), np.zeros(1, int)
        for upper, min_sizes, max_sizes in self._levels:
            nodes = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
            nodes = nodes[nodes < len(upper)]
            if len(upper) == len(mask):
                nodes = nodes[mask[self._order[nodes]]]
            bound = np.minimum(
                np.minimum(upper[nodes], point).sum(axis=1), max_sizes[nodes]
            )
            passing = meets_jaccard_threshold(
                bound, size, np.maximum(min_sizes[nodes], bound), threshold_pct
            )
            nodes, bound = nodes[passing], bound[passing]
        return self._order[
            nodes[np.argsort(min_sizes[nodes] - 2 * bound, kind="stable")]
        ]


class TreeJoin:
    """Joins query sets against a tree of indexed sets. A set may be both queried and indexed."""

    def __init__(
        self,
        sets: list[np.ndarray],
        is_query: np.ndarray,
        is_indexed: np.ndarray,
        threshold_pct: int,
    ) -> None:
        self._asking = is_query
        self._stored = np.flatnonzero(is_indexed)
        self._percent = threshold_pct
        self._sizes = np.array([len(elements) for elements in sets])
        self._points = np.stack([count_vector(elements) for elements in sets])
        self._tree = CountTree(self._points[self._stored])
        universe, element_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._members = np.split(
            element_ids.astype(np.int32), sizes_to_offsets(self._sizes)[1:-1]
        )
        self._held = np.zeros(len(universe), bool)

    def pairs(self) -> np.ndarray:
        """Return similar pairs as four rows: query index, match index, overlap and union size."""
        results = []
        for query in np.flatnonzero(self._asking):
            matches, overlaps = self._verified(
                query, self._survivors(query, self._stored != query)
            )
            union_sizes = self._sizes[query] + self._sizes[matches] - overlaps
            results.append(
                np.stack([np.full(len(matches), query), matches, overlaps, union_sizes])
            )
        return np.concatenate(results, axis=1)

    def merged(self, labels: np.ndarray) -> np.ndarray:
        """Return the cluster labels after merging the clusters of all similar pairs.

        Sets that already share a label are not compared, so a large cluster of near duplicates
        costs about one verification per set.
        """
        labels = labels.copy()
        for query in np.flatnonzero(self._asking):
            candidates = self._survivors(query, labels[self._stored] != labels[query])
            batch_size = 1
            while len(candidates):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = batch_size * FAN_OUT
                if len(matches := self._verified(query, batch)[0]):
                    labels[np.isin(labels, labels[matches])] = labels[query]
                    candidates = candidates[labels[candidates] != labels[query]]
        return labels

    def _survivors(self, query: int, mask: np.ndarray) -> np.ndarray:
        already_queried = self._asking[self._stored] & (self._stored < query)
        candidates = self._tree.search(
            self._points[query], self._percent, mask & ~already_queried
        )
        return self._stored[candidates]

    def _verified(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates whose exact similarity meets the threshold, and their overlaps."""
        if not len(candidates):
            return candidates, candidates
        self._held[self._members[query]] = True
        in_query = self._held[
            np.concatenate([self._members[candidate] for candidate in candidates])
        ]
        self._held[self._members[query]] = False
        overlaps = np.add.reduceat(
            in_query, sizes_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        is_match = meets_jaccard_threshold(
            overlaps, self._sizes[query], self._sizes[candidates], self._percent
        )
        return candidates[is_match], overlaps[is_match]


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    if len(indices) <= FAN_OUT:
        return indices
    child_capacity = FAN_OUT
    while child_capacity * FAN_OUT < len(indices):
        child_capacity *= FAN_OUT
    indices = indices[np.argsort(points[indices, points[indices].var(axis=0).argmax()])]
    split_at = child_capacity * (-(-len(indices) // child_capacity) // 2)
    return np.concatenate(
        [_bulk_load_order(points, part) for part in np.split(indices, [split_at])]
    )
