import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from storytide.llm.bins import best_fit_decreasing, bin_count_lower_bound
from storytide.llm.packing import pack_documents, place_pieces, place_pieces
from storytide.llm.queries import load_default_vocabulary, get_packed_segments
from tests.compare import sort_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, table


def brute_force_min_bins(lengths, capacity, loads=()):
    """Return the minimum number of bins by trying every assignment of items to bins."""
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_bins(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def expected_pieces(rows, tokenizer, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_ids), np.array(
                piece_ids, "<u4"
            ).tobytes()


def validate_and_get_sequences(placed_rows, capacity):
    """Group pieces by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(placed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total <= capacity
    return sequences


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 24), st.lists(st.floats(0, 1), min_size=1, max_size=7))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(capacity, fractions):
    lengths = np.array([max(1, round(fraction * capacity)) for fraction in fractions])
    bins = best_fit_decreasing(lengths, capacity)
    lower_bound = bin_count_lower_bound(np.bincount(lengths, minlength=capacity + 1))
    assert np.bincount(bins, lengths).max() <= capacity
    assert (
        lengths.sum() / capacity
        <= lower_bound
        <= brute_force_min_bins(list(lengths), capacity)
        <= bins.max() + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.bincount([34] * 10, minlength=101)) == 5
    assert bin_count_lower_bound(np.bincount([70] * 4 + [35] * 4, minlength=101)) == 6


def test_best_fit_picks_bin_with_least_remaining_capacity():
    assert best_fit_decreasing(np.array([1, 7, 4, 5]), 10).tolist() == [1, 0, 1, 1]


def test_packs_edge_case_rows_without_losing_tokens(spark, tokenizer):
    rows = [*EDGE_CASE_ROWS, (1, "a " * 511), (2, "a " * 512)]
    packing = pack_documents(
        documents(spark, rows), load_default_vocabulary(spark, 1), 512
    )
    placed_rows = packing.placed_pieces().collect()
    assert sort_rows(row[:5] for row in placed_rows) == sort_rows(
        expected_pieces(rows, tokenizer, 512)
    )
    sequences = validate_and_get_sequences(placed_rows, 512)
    assert len(sequences) == packing.lower_bound()
    assert {row.sequence_id: row.ids for row in packing.sequences().collect()} == {
        sequence_id: b"".join(row.ids for row in pieces)
        for sequence_id, pieces in sequences.items()
    }


def test_exchange_rounds_reduce_sequence_count_for_suboptimal_partitions(spark):
    rng = random.Random(3)
    rows = [(i, i, 0, rng.randint(15, 80)) for i in range(2000)]
    pieces_df = table(
        spark, rows, "piece_key long, doc_id long, piece int, length long"
    )
    placements_df, certificates = place_pieces(
        pieces_df, 100, partition_pieces=100, exchanges=3
    )
    placed_rows, certificates = (
        pieces_df.join(placements_df, "piece_key").collect(),
        certificates.collect(),
    )

    assert sorted(row.piece_key for row in placed_rows) == list(range(2000))
    initial_count = sum(row.sequences for row in certificates if row.exchange == 0)
    saved_count = sum(row.saved for row in certificates if row.exchange > 0)
    assert (
        saved_count > 0
        and len(validate_and_get_sequences(placed_rows, 100))
        == initial_count - saved_count
    )
    assert all(row.lower_bound <= row.sequences for row in certificates)
    assert {
        row.loose_pieces for row in certificates if row.lower_bound == row.sequences
    } == {0}


def test_empty_input_returns_no_sequences(spark):
    packing = pack_documents(
        documents(spark, []), load_default_vocabulary(spark, 1), 16
    )
    assert packing.sequences().collect() == [] and packing.lower_bound() == 0


def test_query_returns_checksums_for_all_pieces(spark, small_sample, tokenizer):
    source_rows = pq.read_table(f"{small_sample}/documents.parquet").to_pylist()
    expected = expected_pieces(
        [(row["doc_id"], row["text"]) for row in source_rows], tokenizer, 4096
    )
    placed_rows = get_packed_segments(spark, small_sample).collect()
    assert sorted(row[:5] for row in placed_rows) == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    ]
    assert (
        len(validate_and_get_sequences(placed_rows, 4096))
        < sum(row.length for row in placed_rows) / 4096 + 2
    )


def test_duplicate_doc_ids_do_not_skew_partitions(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id piece_key", "7L doc_id", "0 piece", "10L length"
    )
    placements_df, certificates_df = place_pieces(
        pieces_df, 100, partition_pieces=300, exchanges=0
    )
    assert placements_df.count() == 3000
    assert max(row.sequences for row in certificates_df.collect()) < 40
