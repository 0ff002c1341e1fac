"""Helpers for task functions that process Arrow batches with bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(np.asarray(sizes), dtype=np.int64)])


def iter_bounded_slices(sizes, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``; an oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def token_ids_to_binary(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split token IDs at ``offsets`` and encode each segment as little-endian uint32 bytes."""
    buffers = [(offsets * 4).astype(np.int32), np.ascontiguousarray(token_ids, "<u4")]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )
