"""Pack documents into training sequences using iterative bin packing with lower-bound checks.

Pieces are hashed into partitions of bounded size, and each partition is packed with best-fit
decreasing. A partition that meets its dual-feasible lower bound is provably optimal and final. The
others keep their full sequences and reshuffle the rest for another round. Packing shuffles only
the lengths; the token ids stay in the table that the tokenizer wrote.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from storytide.llm.batches import token_ids_to_binary, sizes_to_offsets
from storytide.llm.bins import best_fit_decreasing, bin_count_lower_bound
from storytide.llm.documents import document_id
from storytide.llm.tokenizing import Vocabulary, sanitize_text
from storytide.operators.joins import lookup, union_by_name
from storytide.sources.scratch import materialize

PIECES_PER_PARTITION = 50_000
MAX_EXCHANGE_ROUNDS = 4

PIECE_SCHEMA = "doc_id long, piece int, start long, length long"
PLACEMENT_SCHEMA = (
    "piece_key long, sort_key long, length long, sequence_id long, offset long, filled long, "
    "partition long, sequences long, lower_bound long, saved long"
)


@dataclass(frozen=True)
class PackingResult:
    """The result of ``pack_documents``.

    ``pieces``: ``doc_id``, zero-based ``piece``, ``start`` in the document, ``length``, ``ids``
    (little-endian unsigned 32-bit integers) and a unique ``piece_key``.
    ``placements``: the ``sequence_id`` and ``offset`` of each ``piece_key``, with no gaps.
    ``certificates``: the ``sequences`` count and ``lower_bound`` per ``partition`` and ``exchange``.
    """

    pieces: DataFrame
    placements: DataFrame
    certificates: DataFrame
    capacity: int

    def placed_pieces(self) -> DataFrame:
        """Return the pieces joined with their placements."""
        return self.pieces.join(self.placements, "piece_key").drop("piece_key")

    def sequences(self) -> DataFrame:
        """Return each sequence's token ``ids`` with the ``doc_ids`` and ``offsets`` of its pieces."""
        parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
        token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
        grouped_df = (
            self.placed_pieces().groupBy("sequence_id").agg(parts.alias("parts"))
        )
        return grouped_df.withColumn("ids", token_ids).selectExpr(
            "sequence_id", "ids", "parts.doc_id AS doc_ids", "parts.offset AS offsets"
        )

    def lower_bound(self) -> int:
        """Return a lower bound on the number of sequences needed to pack all pieces."""
        length_counts = np.zeros(self.capacity + 1, np.int64)
        for length, count in self.pieces.groupBy("length").count().collect():
            length_counts[length] = count
        return bin_count_lower_bound(length_counts)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    partition_pieces: int = PIECES_PER_PARTITION,
    exchanges: int = MAX_EXCHANGE_ROUNDS,
) -> PackingResult:
    """Pack all documents into a small number of sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full pieces and a remainder. A null or
    empty text produces just the end token. Every row is packed, including duplicates and null ids.
    Pieces of equal length are ordered by hash, so the result is deterministic when ids are unique.
    Other columns are ignored, and empty input produces empty results.
    """
    pieces = chunk_documents(documents, vocabulary, capacity)
    pieces = materialize(pieces.withColumn("piece_key", monotonically_increasing_id()))
    return PackingResult(
        pieces, *place_pieces(pieces, capacity, partition_pieces, exchanges), capacity
    )


def chunk_documents(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each document into pieces of ``capacity`` tokens; the last may be shorter."""

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in vocabulary.encode(batches):
            piece_counts = (np.diff(offsets) + capacity - 1) // capacity
            doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_index = (
                np.arange(len(doc_index)) - sizes_to_offsets(piece_counts)[doc_index]
            )
            piece_offsets = np.append(
                offsets[doc_index] + piece_index * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_index * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": token_ids_to_binary(token_ids, piece_offsets),
                }
            )

    return documents.select(document_id(), sanitize_text()).mapInArrow(
        chunk_batches, f"{PIECE_SCHEMA}, ids binary"
    )


def place_pieces(
    pieces: DataFrame, capacity: int, partition_pieces: int, exchanges: int
) -> tuple[DataFrame, DataFrame]:
    """Compute the ``placements`` and ``certificates`` of a ``PackingResult``.

    Stops early when fewer than two partitions exceed their lower bound, or when the last round
    did not reduce the number of sequences.
    """
    hashed_df = pieces.withColumn("hash", xxhash64("doc_id", "piece", "length"))
    # Pieces with a null or duplicate id can share a hash, so rehash them to avoid partition skew.
    duplicate_hashes = materialize(hashed_df.groupBy("hash").count().where("count > 1"))
    sort_key = when(isnull("count"), col("hash")).otherwise(xxhash64("piece_key"))
    # Start with one sequence per piece.
    pending_df = lookup(hashed_df, duplicate_hashes, ["hash"], "left").select(
        "piece_key",
        "length",
        sort_key.alias("sort_key"),
        col("piece_key").alias("sequence_id"),
    )
    num_pending = pieces.count()
    partition_key = "sort_key"
    partition_offset = 0
    is_improvable = (col("sequences") > col("lower_bound")) & (col("filled") < capacity)
    finalized_dfs, certificates = [], []
    for exchange_round in range(exchanges + 1):
        num_partitions = max(1, math.ceil(num_pending / partition_pieces))
        partition_id = partition_offset + pmod(
            xxhash64(partition_key), lit(num_partitions)
        )
        packed_df = _pack_partitions(
            pending_df.withColumn("partition", partition_id), capacity
        )
        certificate = packed_df.groupBy(
            "partition", "sequences", "lower_bound", "saved"
        ).agg(
            count_if(is_improvable).alias("loose_pieces"),
            lit(exchange_round).alias("exchange"),
        )
        certificates.append(certificate)
        totals = _totals(certificate)
        if exchange_round == exchanges or totals.gaps < 2 or not totals.saved:
            finalized_dfs.append(packed_df)
            break
        finalized_dfs.append(packed_df.where(~is_improvable))
        # Shuffle whole sequences so that each receiving partition has a baseline packing to improve.
        pending_df = packed_df.where(is_improvable).select(pending_df.columns)
        num_pending = totals.loose_pieces
        partition_key = "sequence_id"
        partition_offset = partition_offset + num_partitions
    return union_by_name(*finalized_dfs).select(
        "piece_key", "sequence_id", "offset"
    ), union_by_name(*certificates)


def _totals(certificates: DataFrame) -> Row:
    return certificates.selectExpr(
        "count_if(sequences > lower_bound) AS gaps",
        "sum(loose_pieces) AS loose_pieces",
        "sum(saved) AS saved",
    ).first()


def _pack_partitions(partitioned_df: DataFrame, capacity: int) -> DataFrame:
    def repack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "sort_key"], ascending=False)
        lengths = pieces["length"].to_numpy()
        previous_bins = pd.factorize(pieces["sequence_id"])[0]
        bins = min(best_fit_decreasing(lengths, capacity), previous_bins, key=np.max)
        lengths_by_bin = pieces["length"].groupby(bins)
        return pieces.assign(
            sequence_id=(pieces["partition"].to_numpy() << 32) + bins,
            offset=lengths_by_bin.cumsum() - lengths,
            filled=lengths_by_bin.transform("sum"),
            sequences=bins.max() + 1,
            lower_bound=bin_count_lower_bound(
                np.bincount(lengths, minlength=capacity + 1)
            ),
            saved=previous_bins.max() - bins.max(),
        )

    return materialize(
        partitioned_df.groupBy("partition").applyInPandas(repack, PLACEMENT_SCHEMA)
    )
