"""Hashed word shingle sets and partition signatures for set similarity joins.

Similar sets differ in a bounded number of elements. If the hash range is split into more
partitions than that bound, they must match exactly on some partitions (Arasu, Ganti and Kaushik,
2006). A signature identifies one partition and its contents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from storytide.llm.word_arrays import split_words

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

PARTITION_SIGNATURES_DDL = "array<struct<needed: int, signatures: array<long>>>"
PARTITION_SIGNATURES_TYPE = pa.list_(
    pa.struct({"needed": pa.int32(), "signatures": pa.list_(pa.int64())})
)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the distinct 64-bit hashes of each text's shingles, in ascending order.

    Only A-Z are lowercased, and words are split on ASCII whitespace only. A text with fewer than
    ``shingle_words`` words yields one shingle, and a text with no words yields none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    # Zero-pad after each text so that short texts still fill a shingle.
    padding_positions = np.repeat(offsets[1:], shingle_words)
    hashes = np.insert(
        vocabulary_hashes[encoded.indices.to_numpy()], padding_positions, 0
    )
    shingles = np.zeros(len(hashes) - shingle_words, np.uint64)
    for shift in range(shingle_words):
        shingles = _mixed(shingles + hashes[shift : shift + len(shingles)])

    word_counts = np.diff(offsets)
    starts = offsets[:-1] + shingle_words * np.arange(len(texts))
    ends = starts + np.minimum(
        word_counts, np.maximum(word_counts - shingle_words + 1, 1)
    )
    return [
        _deduplicate_sorted(shingles[start:end]) for start, end in zip(starts, ends)
    ]


def cuts(elements: np.ndarray, threshold_percent: int) -> list[dict]:
    """Return a set's ``signatures`` for each partition count it needs.

    The smaller set of a pair determines the partition count. A similar set shares at least one of
    any ``needed`` signatures from that partitioning. The result is empty for a set that can only
    be similar to its exact duplicates.
    """

    def max_differences(size: int) -> int:
        return size * (100 - threshold_percent) // threshold_percent

    max_diff = max_differences(len(elements))
    smallest_match_max_diff = max_differences(
        -(-len(elements) * threshold_percent // 100)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(elements))
    partitionings = []
    for bits in range(
        max(smallest_match_max_diff.bit_length(), 1), max_diff.bit_length() + 1
    ):
        # Extra partitions let a set skip those that contain only boilerplate.
        num_partitions = (5 << bits) // 4 + 1
        partition_ids = np.arange(num_partitions, dtype=np.uint64)
        boundaries = np.append(
            elements.searchsorted(partition_ids * (2**64 // num_partitions)),
            len(elements),
        )
        signatures = (
            np.diff(prefix_sums[boundaries])
            + (partition_ids + num_partitions * num_partitions) * GOLDEN_GAMMA
        )
        partitionings.append(
            {
                "needed": min(max_diff + 1, 1 << bits),
                "signatures": signatures.view(np.int64),
            }
        )
    return partitionings


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values = (values ^ values >> shift) * multiplier
    return values ^ values >> 31


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
