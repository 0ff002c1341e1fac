"""Pivotal prefix filtering on the bigrams of words (Deng, Li and Feng, 2014).

A word's prefix is its three rarest bigrams, and its pivots are two disjoint bigrams in that prefix.
A single edit changes at most one pivot. So for two words at edit distance one, the word whose
prefix ends with the rarer bigram has a pivot in the other word's prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from storytide.llm.batches import sizes_to_offsets
from storytide.llm.word_arrays import to_list_array, iter_text_slices

GRAM_LENGTH = 2
NUM_PIVOTS = 2
PREFIX_LENGTH = 3
MIN_WORD_LENGTH = PREFIX_LENGTH + GRAM_LENGTH - 1
# Tied bigrams are ordered by position, and an edit can insert two new ones before a pivot.
PREFIX_LENGTH_WITH_TIES = PREFIX_LENGTH + GRAM_LENGTH
# Bigrams are counted in a fixed-size hash table. Latin-1 bigrams each have their own slot; others
# may collide, which affects their order but not the results.
GRAM_SLOTS = 65_537


def with_pivots(words: DataFrame) -> DataFrame:
    """Add prefix and pivot columns to a materialized table of distinct ``word`` values and counts ``n``.

    ``prefix`` and ``pivots`` hold zero-based bigram positions. ``last_rank`` is the frequency rank
    (rarest first) of the most frequent bigram in the prefix.
    """
    counts = _count_grams(words)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = np.argsort(np.argsort(counts, kind="stable"))
        for batch in iter_text_slices(batches, "word"):
            gram_columns = _select_prefix_and_pivots(batch["word"], counts, ranks)
            yield pa.record_batch(
                {"word": batch["word"], "n": batch["n"], **gram_columns}
            )

    schema = "word string, n long, last_rank long, prefix array<int>, pivots array<int>"
    return words.select("word", "n").mapInArrow(process_batches, schema)


def select_min_weight_disjoint_grams(
    positions: np.ndarray, weights: np.ndarray, num_grams: int
) -> np.ndarray:
    """Select the ``num_grams`` disjoint grams of minimum total weight from each row of positions.

    Uses dynamic programming: after k steps, ``cost`` is the minimum weight of k + 1 disjoint grams
    ending with a given gram.
    """
    rows = np.arange(len(positions))
    precedes = positions[:, None, :] + GRAM_LENGTH <= positions[:, :, None]
    cost, predecessors = weights, []
    for _ in range(num_grams - 1):
        candidate_costs = np.where(precedes, cost[:, None, :], np.inf)
        predecessors.append(candidate_costs.argmin(axis=2))
        cost = weights + candidate_costs.min(axis=2)
    selected = [cost.argmin(axis=1)]
    for predecessor in reversed(predecessors):
        selected.insert(0, predecessor[rows, selected[0]])
    return np.stack([positions[rows, column] for column in selected], axis=1)


def _count_grams(words: DataFrame) -> np.ndarray:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, "word"):
            slots, counts = np.unique(
                _compute_gram_slots(batch["word"])[0], return_counts=True
            )
            yield pa.record_batch({"slot": slots, "grams": counts})

    counts_by_slot = (
        words.select("word")
        .mapInArrow(count_batches, "slot long, grams long")
        .groupBy("slot")
    )
    counts = np.zeros(GRAM_SLOTS, np.int64)
    for slot, count in counts_by_slot.sum("grams").collect():
        counts[slot] = count
    return counts


def _compute_gram_slots(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slots of all bigrams in word order, and the number of bigrams per word."""
    lengths = pc.utf8_length(words).to_numpy()
    code_points = np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    slots = (code_points[:-1] * 256 + code_points[1:]) % GRAM_SLOTS
    return np.delete(slots, sizes_to_offsets(lengths)[1:-1] - 1), lengths - 1


def _select_prefix_and_pivots(
    words: pa.Array, counts: np.ndarray, ranks: np.ndarray
) -> dict[str, pa.Array]:
    slots, sizes = _compute_gram_slots(words)
    word_ids = np.repeat(np.arange(len(words)), sizes)
    order = np.argsort(word_ids * GRAM_SLOTS + ranks[slots], kind="stable")
    starts = sizes_to_offsets(sizes)[:-1, None]
    last_index = sizes[:, None] - 1
    prefix_indices = range(PREFIX_LENGTH_WITH_TIES)
    rarest_indices = order[starts + np.minimum(prefix_indices, last_index)]
    positions = (rarest_indices - starts).astype(np.int32)
    slots = slots[rarest_indices]

    last_rank = ranks[slots[:, PREFIX_LENGTH - 1]]
    in_prefix = np.less_equal(prefix_indices, last_index) & (
        ranks[slots] <= last_rank[:, None]
    )
    pivots = select_min_weight_disjoint_grams(
        positions[:, :PREFIX_LENGTH], counts[slots[:, :PREFIX_LENGTH]], NUM_PIVOTS
    )
    return {
        "last_rank": pa.array(last_rank),
        "prefix": to_list_array(
            positions[in_prefix], sizes_to_offsets(in_prefix.sum(axis=1))
        ),
        "pivots": to_list_array(pivots.ravel(), NUM_PIVOTS * np.arange(len(words) + 1)),
    }
