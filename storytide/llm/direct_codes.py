"""Token id shards stored as directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Ids are ranked by their frequency in the shard, and each rank is split into one-byte chunks. Level 0
holds the lowest chunk of every token, level 1 the second chunk of those that have one, and so on.
A level's bitmap marks the entries that continue, and its rank directory counts the set bits
before each block of the bitmap. Locating a token in the next level takes one directory lookup
and one popcount, so any token or range can be read without decoding the preceding tokens.

Shard layout (little-endian):

    header     8 magic bytes; u64 counts of documents, symbols, and entries in each of 4 levels
    documents  i64 id, u64 token offset, u64 token count, u8 whether the id is non-null
    symbols    u32 id of each rank
    each level u8 chunks; and if the next level has entries: the bitmap, lowest bit first,
               and a u32 rank directory entry per 512 bits
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAGIC = b"DACIDS01"
HEADER_FORMAT = "<8s6Q"
NUM_LEVELS = 4
CHUNK_BITS = 8
RANK_BLOCK = 512
DOCUMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<u8"), ("tokens", "<u8"), ("has_id", "?")]
)


def encode_shard(
    doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
) -> Iterator[bytes]:
    """Yield the encoded shard's sections. ``offsets`` delimits the documents in ``token_ids``."""
    documents = np.empty(len(doc_ids), DOCUMENT_DTYPE)
    documents["doc_id"], documents["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
    documents["start"], documents["tokens"] = offsets[:-1], np.diff(offsets)

    frequency = np.bincount(token_ids)
    symbols = np.argsort(-frequency, kind="stable")[: np.count_nonzero(frequency)]
    rank = np.zeros(len(frequency), np.uint32)
    rank[symbols] = np.arange(len(symbols))

    sections, level_sizes, values = (
        [documents, symbols.astype("<u4")],
        [],
        rank[token_ids],
    )
    for _ in range(NUM_LEVELS):
        level_sizes.append(len(values))
        sections.append(values.astype(np.uint8))
        has_next_chunk = values >= 1 << CHUNK_BITS
        values = values[np.flatnonzero(has_next_chunk)] >> CHUNK_BITS
        if len(values):
            bitmap = np.packbits(has_next_chunk, bitorder="little")
            popcounts = np.bitwise_count(bitmap)
            prefix_counts = np.cumsum(popcounts, dtype=np.uint32) - popcounts
            sections += [bitmap, prefix_counts[:: RANK_BLOCK // 8].astype("<u4")]
    yield struct.pack(HEADER_FORMAT, MAGIC, len(documents), len(symbols), *level_sizes)
    yield from (section.tobytes() for section in sections)


class LevelOffsets(NamedTuple):
    """Byte offsets of a level's sections in the file."""

    chunks: int
    bitmap: int
    directory: int


class ShardReader:
    """Random-access reader for a shard in an open file. Fetches only the bytes each read needs."""

    def __init__(self, file: pa.NativeFile, first_byte: int = 0) -> None:
        self._file = file
        self._documents_at = first_byte + struct.calcsize(HEADER_FORMAT)
        header = file.read_at(struct.calcsize(HEADER_FORMAT), first_byte)
        if not header.startswith(MAGIC):
            raise ValueError("not a shard of token ids")
        _, self._documents, num_symbols, *level_sizes = struct.unpack(
            HEADER_FORMAT, header
        )
        self.tokens = level_sizes[0]
        offset = self._documents_at + self._documents * DOCUMENT_DTYPE.itemsize
        self._symbols = self._section(offset, "<u4", 0, num_symbols)
        offset += self._symbols.nbytes
        self._levels = []
        for size in filter(None, level_sizes):
            self._levels.append(
                LevelOffsets(offset, offset + size, offset + size + (size + 7) // 8)
            )
            offset = self._levels[-1].directory + 4 * (
                (size + RANK_BLOCK - 1) // RANK_BLOCK
            )

    def documents(self) -> np.ndarray:
        return self._section(self._documents_at, DOCUMENT_DTYPE, 0, self._documents)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids from ``start`` (inclusive) to ``stop`` (exclusive)."""
        if not 0 <= start <= stop <= self.tokens:
            raise IndexError(f"tokens {start} to {stop} of {self.tokens}")
        return self._symbols[self._ranks(0, start, stop)]

    def _ranks(self, depth: int, start: int, stop: int) -> np.ndarray:
        if start == stop:
            return np.zeros(0, np.uint32)
        level = self._levels[depth]
        values = self._section(level.chunks, "u1", start, stop).astype(np.uint32)
        if depth + 1 < len(self._levels):
            block, bit_offset = divmod(start, RANK_BLOCK)
            bitmap = self._section(
                level.bitmap, "u1", block * RANK_BLOCK // 8, (stop + 7) // 8
            )
            bits = np.unpackbits(bitmap, bitorder="little").view(bool)
            [block_rank] = self._section(
                level.directory, "<u4", block, block + 1
            ).tolist()
            next_start = block_rank + int(np.count_nonzero(bits[:bit_offset]))
            continued = np.flatnonzero(bits[bit_offset : bit_offset + len(values)])
            values[continued] |= (
                self._ranks(depth + 1, next_start, next_start + len(continued))
                << CHUNK_BITS
            )
        return values

    def _section(
        self, offset: int, dtype: str | np.dtype, start: int, stop: int
    ) -> np.ndarray:
        itemsize = np.dtype(dtype).itemsize
        data = self._file.read_at((stop - start) * itemsize, offset + start * itemsize)
        return np.frombuffer(data, dtype, stop - start)
