"""The per-story E-step of the topic model: assigning a story's terms to topics.

Inference iterates over the terms of a story, which is a poor fit for column expressions. Spark
joins each story's terms to their topic weights, and NumPy iterates over a whole batch at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storytide.models.blocks import Block

# Dirichlet prior: the pseudo-count of every topic in each story.
DOC_TOPIC_PRIOR = 1.0
INFERENCE_ITERATIONS = 10
# Approximate story-term rows per slice of a block, sized to fit the cache. Stories are never split.
SLICE_CELLS = 1 << 13


class InferenceResult(NamedTuple):
    """Topic proportions per story and expected topic counts per row for a story-term batch."""

    cells: pa.RecordBatch
    starts: np.ndarray
    shares: np.ndarray
    assigned: np.ndarray
    probability: np.ndarray


def infer_topics(
    batches: Iterable[pa.RecordBatch], totals: dict[str, float]
) -> Iterator[InferenceResult]:
    """Apply ``run_variational_inference`` to story-term rows sorted by ``story_id``.

    Each row has ``occurrences`` and one column per topic in ``totals`` with the term's mass.
    """
    topic_totals = np.array(list(totals.values()))[:, None]
    for batch, offsets in _align_batches_to_stories(batches):
        masses = np.stack([batch[topic].to_numpy() for topic in totals])
        exp_elog_beta = exp_digamma(masses) / exp_digamma(topic_totals)
        result = run_variational_inference(
            offsets,
            batch["occurrences"].to_numpy(),
            exp_elog_beta,
            masses / topic_totals,
        )
        yield InferenceResult(batch, offsets, *result)


def assign_block(
    totals: dict[str, float], block: Block, masses: np.ndarray
) -> np.ndarray:
    """Return expected topic counts per story-term pair, with log likelihoods in the last row."""
    topic_totals = np.array(list(totals.values()))[:, None]
    exp_elog_beta = exp_digamma(masses) / exp_digamma(topic_totals)
    weights = masses / topic_totals
    result = np.empty((len(totals) + 1, len(block.places)))
    boundaries = np.unique(block.stories.searchsorted(block.stories[::SLICE_CELLS]))
    for chunk in starmap(slice, pairwise([*boundaries, None])):
        story_indices, term_indices, occurrences = (column[chunk] for column in block)
        offsets = np.flatnonzero(np.diff(story_indices, prepend=-1))
        chunk_params = (
            exp_elog_beta.take(term_indices, axis=1),
            weights.take(term_indices, axis=1),
        )
        _, result[:-1, chunk], probability = run_variational_inference(
            offsets, occurrences, *chunk_params
        )
        result[-1, chunk] = occurrences * np.log(probability)
    return result


def run_variational_inference(
    offsets: np.ndarray,
    occurrences: np.ndarray,
    exp_elog_beta: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run variational inference (Blei et al., 2003).

    Return the ``shares``, ``assigned`` and ``probability`` fields of ``InferenceResult``.
    """
    sizes = np.diff(offsets, append=len(occurrences))
    gamma = np.ones((len(weights), len(offsets)))
    for _ in range(INFERENCE_ITERATIONS):
        joint = exp_elog_beta * np.repeat(exp_digamma(gamma), sizes, axis=1)
        expected_counts = joint * (occurrences / sum(joint))
        gamma = DOC_TOPIC_PRIOR + np.add.reduceat(expected_counts, offsets, axis=1)
    proportions = gamma / sum(gamma)
    return (
        proportions,
        expected_counts,
        sum(np.repeat(proportions, sizes, axis=1) * weights),
    )


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to five digits for any positive x.

    Evaluates the asymptotic series at x + 6, then shifts back with the digamma recurrence.
    """
    return (x + 5.5 + 1 / (24 * (x + 5.5))) * np.exp(
        -sum(1 / (x + step) for step in range(6))
    )


def _align_batches_to_stories(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches that end on a story boundary, each with the start offsets of its stories."""
    remainder = None
    for batch in batches:
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        is_new_story = pc.not_equal(combined["story_id"][1:], combined["story_id"][:-1])
        offsets = np.flatnonzero(
            np.append(True, is_new_story.to_numpy(zero_copy_only=False))
        )
        if len(offsets) > 1:
            yield combined[: offsets[-1]], offsets[:-1]
        remainder = combined[offsets[-1] :]
    if remainder is not None:
        yield remainder, np.zeros(1, np.int64)
