"""Bin packing within a single task: best-fit decreasing and a lower bound on the bin count."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

# Highest step function order to try; higher orders are close to the identity function.
MAX_DUAL_FEASIBLE_ORDER = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, placing items longest first in the tightest fit."""
    assignments = np.empty(len(lengths), np.int64)
    free_capacities: list[int] = []
    bins_by_free_capacity: dict[int, list[int]] = {}
    num_bins = 0
    sorted_indices = np.argsort(-lengths, kind="stable")
    for item_index, length in zip(
        sorted_indices.tolist(), lengths[sorted_indices].tolist()
    ):
        best_fit_index = bisect_left(free_capacities, length)
        if best_fit_index == len(free_capacities):
            free_capacity = capacity
            bin_index = num_bins
            num_bins = num_bins + 1
        else:
            free_capacity = free_capacities[best_fit_index]
            bin_index = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del (
                    free_capacities[best_fit_index],
                    bins_by_free_capacity[free_capacity],
                )
        assignments[item_index] = bin_index
        if (remaining := free_capacity - length) not in bins_by_free_capacity:
            insort(free_capacities, remaining)
        bins_by_free_capacity.setdefault(remaining, []).append(bin_index)
    return assignments


def bin_count_lower_bound(length_counts: np.ndarray) -> int:
    """Return a lower bound on the bin count, given item counts for each length from 0 to capacity.

    A dual feasible function rescales items so that any set that fits in a bin still fits, so the
    rescaled total gives a lower bound. This uses the functions of Fekete and Schepers (2001): the
    identity and the step functions, each composed with every threshold function. A threshold
    discards items smaller than it, and counts items that leave less free capacity than it as a
    full bin.
    """
    capacity = len(length_counts) - 1
    lengths = np.arange(capacity + 1)
    rescalings = [lengths]
    for order in range(1, MAX_DUAL_FEASIBLE_ORDER + 1):
        steps, remainder = np.divmod((order + 1) * lengths, capacity)
        rescalings.append(np.where(remainder == 0, order * lengths, steps * capacity))

    thresholds = np.arange(capacity // 2 + 1)
    large_item_counts = (
        length_counts.sum() - np.cumsum(length_counts)[capacity - thresholds]
    )
    lower_bound = 0
    for sizes in rescalings:
        prefix_sums = np.concatenate([[0], np.cumsum(sizes * length_counts)])
        medium_item_totals = (
            prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        )
        lower_bound = max(
            lower_bound,
            int(
                (
                    large_item_counts
                    + (medium_item_totals + sizes[-1] - 1) // sizes[-1]
                ).max()
            ),
        )
    return lower_bound
