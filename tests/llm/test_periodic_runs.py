"""Test periodic run detection against a brute-force search. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from storytide.llm.periodic_runs import find_runs, find_periodic_runs
from storytide.llm.suffix_index import WaveletTree
from tests.compare import sort_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text

REPEATS_STRATEGY = some.tuples(
    some.lists(some.integers(1, 3), min_size=1, max_size=5), some.integers(1, 30)
)


def runs_of(symbols: list[int], min_length: int) -> list[tuple]:
    runs = find_runs(np.array([*symbols, 0]), min_length)
    return [(start, end - start, period) for start, end, period in runs.T.tolist()]


def test_wavelet_tree_finds_successor_in_every_range():
    values = np.random.default_rng(1).permutation(16).astype(np.int32)
    queries = np.array(
        [
            (lo, hi, target)
            for lo in range(17)
            for hi in range(lo, 17)
            for target in range(40)
        ]
    ).T
    expected = [
        min((v for v in values[lo:hi] if v >= target), default=16)
        for lo, hi, target in queries.T
    ]
    assert WaveletTree(values).successor(queries[:2], queries[2]).tolist() == expected


@settings(max_examples=400, deadline=None)
@given(
    some.lists(REPEATS_STRATEGY, max_size=4), some.integers(1, 3), some.integers(1, 40)
)
def test_nested_repeats_match_brute_force(parts, outer_repeats, min_length):
    symbols = [
        symbol for unit, repeats in parts for symbol in unit * repeats
    ] * outer_repeats
    assert runs_of(symbols, min_length) == brute_force.runs(symbols, min_length)


@pytest.mark.parametrize("min_length", [2, 12, 13, 29])
def test_sequences_with_many_runs_match_brute_force(min_length):
    previous, fibonacci = [1], [1, 2]
    while len(fibonacci) < 600:
        previous, fibonacci = fibonacci, fibonacci + previous
    adjacent_runs = [1, 2] * 70 + [1] + [1, 2] * 90
    random_symbols = random.Random(2).choices([1, 2], k=600)
    for symbols in (fibonacci, adjacent_runs, random_symbols):
        for offset in range(4):
            assert runs_of(symbols[offset:], min_length) == brute_force.runs(
                symbols[offset:], min_length
            )


def test_runs_match_brute_force_and_stay_within_document_boundaries(spark):
    rng = random.Random(3)
    units = [generate_text(rng, rng.randint(1, 40), "a b") for _ in range(40)]
    texts = [
        f" {generate_text(rng, 9)}\n{f'{unit} ' * rng.randint(1, 14)}end"
        for unit in units
    ]
    texts += ["ha " * 11, "ha " * 11, "ha\x0b" * 12, "Ha ha " * 6, "ha\xa0" * 30]
    rows = [*enumerate(texts), *(row for row in EDGE_CASE_ROWS if row[1] != LONG_TEXT)]
    expected = []
    for doc_id, text in rows:
        words = brute_force.split_words(text)
        runs = brute_force.runs(words, 12)
        expected.append((doc_id, len(words), runs, brute_force.collapsed(words, runs)))
    result_df = find_periodic_runs(documents(spark, rows).coalesce(2))
    assert sort_rows(map(tuple, result_df.collect())) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(result_df)


def test_long_texts_are_searched_without_truncation(spark):
    rows = [(1, LONG_TEXT), (2, "go " * 400_000 + "stop")]
    long_period_row, repeated_word_row = sorted(
        find_periodic_runs(documents(spark, rows)).collect()
    )
    assert (
        long_period_row.runs == [(0, 120_000, 4 * 977)]
        and len(long_period_row.collapsed.split()) == 4 * 977
    )
    assert repeated_word_row[1:] == (400_001, [(0, 400_000, 1)], "go stop")


def test_handles_empty_input_and_null_text(spark):
    assert find_periodic_runs(documents(spark, [])).collect() == []
    assert find_periodic_runs(documents(spark, [(1, None)])).collect() == [
        (1, 0, [], "")
    ]
