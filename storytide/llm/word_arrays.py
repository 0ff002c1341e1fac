"""Helpers for vectorized processing of the words of many texts as a single Arrow array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from storytide.llm.batches import iter_bounded_slices, sizes_to_offsets

# Small enough for a slice's per-word arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Yield rows in slices of about ``SLICE_BYTES`` of text. A longer text gets its own slice."""
    for batch in batches:
        for row_slice in iter_bounded_slices(
            pc.binary_length(batch[column]), SLICE_BYTES
        ):
            yield batch[row_slice]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened non-empty words and each text's offset."""
    words = pc.ascii_split_whitespace(texts)
    non_empty = pc.binary_length(words.flatten()).to_numpy() > 0
    return (
        words.flatten().filter(non_empty),
        sizes_to_offsets(non_empty)[sizes_to_offsets(words.value_lengths())],
    )


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
