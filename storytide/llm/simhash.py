"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and pivot distance tables.

Fingerprints are deduplicated first. A single table of all distinct fingerprints would not fit in
one task, so they are bucketed: with the bits split into ``max_distance + 1`` blocks, any pair
within that Hamming distance matches on a whole block and shares that block's bucket. Oversized
buckets are split again on the bits that still vary. No bucket is truncated and no edge is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    size,
    struct,
    transform,
)
from xxhash import xxh64_intdigest

from storytide.llm.batches import iter_bounded_slices
from storytide.llm.components import find_connected_components
from storytide.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_id,
    select_distinct_documents,
    text_hash,
    text_or_empty,
)
from storytide.llm.pivot_table import find_spanning_edges
from storytide.operators.joins import lookup, anti_join, union_by_name
from storytide.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

MAX_BUCKET_ROWS = 1024
# Batch sizes within a task: rows per pivot table, and shingles per chunk of a long text.
TABLE_ROWS = 1 << 15
SHINGLE_BATCH_SIZE = 1 << 15


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Group rows into connected components, linking fingerprints at most ``max_distance`` bits apart.

    Returns each row's ``doc_id``, ``text_hash``, ``fingerprint`` (a long), ``component_id`` (the
    smallest id in its group), ``component_size``, and ``kept`` (whether it represents the group).
    Null and blank texts have fingerprint zero; long texts are not truncated. Duplicate rows are
    each counted and returned. Null ids sort last, and the text hash breaks ties.
    Other columns are ignored, and an empty input gives an empty result.
    """
    fingerprints = materialize(compute_fingerprints(documents, shingle_words))
    roots = find_connected_components(
        find_near_duplicate_edges(fingerprints, max_distance, max_bucket_rows)
    ).toDF("fingerprint", "root")
    members = lookup(fingerprints, roots, ["fingerprint"], "left").withColumns(
        {
            "root": coalesce("root", "fingerprint"),
            "standing": struct(
                isnull("doc_id").alias("nameless"), *DOCUMENT_KEY_COLUMNS
            ),
        }
    )
    groups = members.groupBy("root").agg(
        F.min("standing").alias("leader"), count("*").alias("component_size")
    )
    return lookup(members, groups, ["root"]).select(
        *DOCUMENT_KEY_COLUMNS,
        "fingerprint",
        col("leader.doc_id").alias("component_id"),
        "component_size",
        (col("standing") == col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one full row per near-duplicate group, even if the selected row is itself duplicated."""
    groups = group_near_duplicates(documents, shingle_words, max_distance)
    return select_distinct_documents(documents, groups.filter("kept"))


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``fingerprint``."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.select(DOCUMENT_KEY_COLUMNS).append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = documents.select(
        document_id(), text_hash(), text_or_empty().cast("binary").alias("text")
    )
    return texts.mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in the XXH64 of over half the shingles.

    Only A-Z are lowercased, and words are split on ASCII whitespace only. A text with fewer than
    ``shingle_words`` words is treated as one shingle.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_rows: int = MAX_BUCKET_ROWS
) -> DataFrame:
    """Return ``fingerprint`` edges with the same connected components as all near-duplicate pairs."""

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["members"].value_lengths().to_numpy()
            for chunk in iter_bounded_slices(sizes, TABLE_ROWS):
                values = batch["members"][chunk].flatten().to_numpy()
                bucket_ids = np.repeat(np.arange(len(sizes[chunk])), sizes[chunk])
                left, right = find_spanning_edges(
                    values.view(np.uint64), bucket_ids, max_distance
                )
                yield pa.record_batch({"left": values[left], "right": values[right]})

    bucketed = assign_bounded_buckets(
        fingerprints.select("fingerprint").distinct(), max_distance, max_bucket_rows
    )
    buckets = bucketed.groupBy("cell").agg(collect_list("fingerprint").alias("members"))
    return buckets.filter(size("members") > 1).mapInArrow(
        search_buckets, "left long, right long"
    )


def assign_bounded_buckets(
    distinct_fingerprints: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Assign each ``fingerprint`` to several buckets so every near-duplicate pair shares a ``cell``.

    A bucket has at most ``max(max_bucket_rows, 2 ** max_distance)`` members.
    """
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    needs_split = (col("members") > max_bucket_rows) & (
        bit_count("varying") > max_distance
    )
    # Spark would evaluate these constant lambdas for every row; as a subquery they run once.
    initial_masks = distinct_fingerprints.sparkSession.range(-1, 0).select(
        _split_bit_masks(col("id"), max_distance)
    )
    pending = distinct_fingerprints.withColumns(
        {"cell": lit(0), "blocks": initial_masks.scalar()}
    )
    finalized = []
    while True:
        bucketed = pending.withColumn("block", explode("blocks")).selectExpr(
            "fingerprint", "xxhash64(cell, block, fingerprint & block) AS cell"
        )
        bucket_stats = bucketed.groupBy("cell").agg(
            count("*").alias("members"), varying_bits.alias("varying")
        )
        block_masks = _split_bit_masks(col("varying"), max_distance).alias("blocks")
        oversized = materialize(
            bucket_stats.filter(needs_split).select("cell", block_masks)
        )
        if oversized.isEmpty():
            return union_by_name(*finalized, bucketed)
        finalized.append(anti_join(bucketed, oversized, "cell"))
        pending = materialize(lookup(bucketed, oversized, ["cell"]))


def _split_bit_masks(bits: Column, max_distance: int) -> Column:
    """Distribute the set bits round-robin across ``max_distance + 1`` masks."""
    single_bit_masks = expr("transform(sequence(0, 63), n -> shiftleft(1L, n))")
    set_bits = F.filter(single_bit_masks, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(
            set_bits, lambda _, index: index % (max_distance + 1) == block
        )
        return aggregate(
            block_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(max_distance)), build_mask)
