"""Detect passages that repeat word for word, as in looping generated text and broken pages.

Runs are found by internal pattern matching (Kociumaka et al., 2015). A run of period q contains an
aligned block of between q/4 and q/2 words that occurs again q words later. The occurrences of each
dyadic block in the windows just after it are found with range successor queries on the suffix
array. Occurrences in one window form an arithmetic progression, of which only a few terms can be
periods. Each candidate is then extended in both directions by exact comparison, without hashing.

Texts are processed independently, so the job is a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from storytide.llm.batches import sizes_to_offsets
from storytide.llm.documents import document_id, text_or_empty
from storytide.llm.suffix_index import SuffixIndex
from storytide.llm.word_arrays import to_list_array, split_words, iter_text_slices

MIN_RUN_WORDS = 12
# A block of width w is searched for periods in (2w, 4w], i.e. the third and fourth windows of width w.
WINDOWS = 4
NEAR_WINDOWS = 2

RESULT_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "collapsed string"
)


def find_periodic_runs(
    documents: DataFrame, min_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Return the ``doc_id``, ``n_words``, periodic ``runs`` and ``collapsed`` text of each row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Each run is maximal
    and has a ``start``, a smallest ``period`` and a ``length`` of at least ``min_words`` and at
    least two periods. Runs may nest and overlap, and are sorted by start and then period. The
    collapsed text drops every word after the first period of any run and joins the remaining words
    with single spaces.

    Null and blank texts have no runs and collapse to the empty string. Long texts are not split,
    and need about 300 bytes of memory per word. Duplicate rows and null ids are preserved, other
    columns are ignored, and empty input produces an empty result.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, "text"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **_compute_result_columns(batch["text"], min_words),
                }
            )

    return documents.select(document_id(), text_or_empty().alias("text")).mapInArrow(
        process_batches, RESULT_SCHEMA
    )


def find_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return a (3, n) array of run starts, ends and periods. The last symbol must be unique."""
    index = SuffixIndex(symbols)
    anchor, period = np.concatenate(
        [np.zeros((2, 0), int), *_iter_candidates(index, min_length)], 1
    )
    start, end = index.stretch(anchor, period)
    runs = np.stack([start, end, period])[
        :, end - start >= np.maximum(min_length, 2 * period)
    ]
    runs = runs[:, np.lexsort((runs[2], runs[0]))]
    # Deduplicate by span: multiples of a period produce the same span and sort after it.
    first_indices = np.unique(runs[0] * index.size + runs[1], return_index=True)[1]
    return runs[:, np.sort(first_indices)]


def _iter_candidates(index: SuffixIndex, min_length: int) -> Iterator[np.ndarray]:
    """Yield (2, n) arrays of block positions and their candidate periods."""
    # At least half of any run is repeated, and that half must contain a whole lowest-level block.
    min_level = max((min_length + 3) // 4, 1).bit_length() - 1
    blocks_by_level = [
        index.repeated_blocks(level) for level in range(min_level, len(index.ranks))
    ]
    blocks = np.concatenate([np.zeros((4, 0), int), *blocks_by_level], axis=1)
    window = np.where(blocks[1] == 1 << min_level, 0, NEAR_WINDOWS)
    while blocks.size:
        first = index.positions.successor(
            blocks[2:], blocks[0] + 1 + window * blocks[1]
        )
        window = (first - blocks[0] - 1) // blocks[1]
        in_range = (first < index.size) & (window < WINDOWS)
        blocks = blocks[:, in_range]
        first = first[in_range]
        window = window[in_range] + 1
        anchor, width = blocks[:2]
        yield np.stack([anchor, first - anchor])

        second = index.positions.successor(blocks[2:], first + 1)
        window_end = np.minimum(anchor + window * width, index.size - 1)
        progressions = np.stack([anchor, first, second - first, window_end])[
            :, second <= window_end
        ]
        yield from _iter_progression_candidates(index, *progressions)


def _iter_progression_candidates(
    index: SuffixIndex,
    anchor: np.ndarray,
    first: np.ndarray,
    step: np.ndarray,
    window_end: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield candidate periods from the later terms of each arithmetic progression of occurrences.

    The block lies in one span with period ``step``, and its occurrences lie in another. A match
    ends where either span does, so a period must align their starts or their ends. Every term is
    a candidate only when the two spans touch.
    """
    anchor_start, anchor_end = index.stretch(anchor, step)
    start, end = index.stretch(first, step)
    for position in (
        first + step,
        anchor + start - anchor_start,
        anchor + end - anchor_end,
    ):
        yield np.stack([anchor, position - anchor])[
            :, (first < position) & (position <= window_end)
        ]

    term_counts = ((anchor_start != start) & (anchor_end >= start)) * (
        (window_end - first) // step
    )
    block_index = np.repeat(np.arange(len(anchor)), term_counts)
    term_index = (
        np.arange(len(block_index)) - sizes_to_offsets(term_counts)[block_index] + 1
    )
    yield np.stack(
        [
            anchor[block_index],
            (first - anchor)[block_index] + term_index * step[block_index],
        ]
    )


def _compute_result_columns(texts: pa.Array, min_words: int) -> dict[str, pa.Array]:
    """Compute the result columns for a batch of texts using one shared suffix index."""
    words, offsets = split_words(texts)
    text_ids = np.arange(len(texts))
    # Give each text its own alphabet and sentinel so that matches cannot cross text boundaries.
    symbols = np.insert(
        words.dictionary_encode().indices.to_numpy() + 1, offsets[1:], 0
    )
    symbol_text_ids = np.repeat(text_ids, np.diff(offsets) + 1)
    start, end, period = find_runs(
        symbol_text_ids * (len(words) + 1) + symbols, min_words
    )

    run_text_ids = symbol_text_ids[start]
    start, end = start - run_text_ids, end - run_text_ids
    fields = {
        "start": start - offsets[run_text_ids],
        "length": end - start,
        "period": period,
    }
    runs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    repeat_starts, repeat_ends = (
        np.bincount(boundary, minlength=len(words) + 1)
        for boundary in (start + period, end)
    )
    keep_mask = np.cumsum(repeat_starts - repeat_ends)[:-1] == 0
    return {
        "n_words": pa.array(np.diff(offsets)),
        "runs": to_list_array(
            runs, sizes_to_offsets(np.bincount(run_text_ids, minlength=len(texts)))
        ),
        "collapsed": pc.binary_join(
            to_list_array(
                words.filter(keep_mask), sizes_to_offsets(keep_mask)[offsets]
            ),
            pa.scalar(" ", words.type),
        ),
    }
