"""Test spelling variant detection against brute-force pairwise comparison. All words are synthetic."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from storytide.llm.pivotal_grams import select_min_weight_disjoint_grams
from storytide.llm.spelling import (
    assign_bounded_buckets,
    find_spelling_variants,
    extract_word_occurrences,
)
from tests.compare import sort_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, table, add_conflicting_columns


def find_variants(spark, words: list[str | None], **options) -> list[tuple]:
    occurrences_df = add_conflicting_columns(
        table(spark, zip(words), "word string")
    ).selectExpr("*", "0 AS n")
    return rows_of(find_spelling_variants(occurrences_df, **options))


@pytest.mark.parametrize("wanted", [2, 3])
def test_selects_min_weight_disjoint_grams(wanted):
    rng = np.random.default_rng(1)
    positions = np.array([rng.permutation(8)[: 2 * wanted - 1] for _ in range(300)])
    weights = rng.integers(1, 50, positions.shape)
    for selected, row_positions, row_weights in zip(
        select_min_weight_disjoint_grams(positions, weights, wanted), positions, weights
    ):
        weight_by_position = dict(zip(row_positions, row_weights))
        candidates = [
            subset
            for subset in combinations(sorted(row_positions), wanted)
            if min(np.diff(subset)) > 1
        ]
        assert tuple(selected) in candidates
        assert sum(map(weight_by_position.get, selected)) == min(
            sum(map(weight_by_position.get, subset)) for subset in candidates
        )


@pytest.mark.parametrize("letters, cell_words", [("ab", 3), ("abcé𝔸", 1000)])
def test_dense_vocabularies_match_brute_force_regardless_of_bucket_size(
    spark, letters, cell_words
):
    rng = random.Random(2)
    words = ["".join(rng.choices(letters, k=rng.randint(3, 10))) for _ in range(4000)]
    actual = find_variants(
        spark, words, min_length=4, min_count=1, cell_words=cell_words
    )
    assert actual == sort_rows(brute_force.expected_spelling_variants(words, 4, 1))


def test_preferred_forms_require_double_frequency_and_resolve_to_root(spark):
    word_counts = dict(
        color=3, colour=6, colours=12, dolours=24, dolors=48, dolor=5, collr=2
    )
    word_counts.update(greya=7, greyb=7, greyc=3, greyd=4)
    words = [None, *(word for word, count in word_counts.items() for _ in range(count))]
    variants_by_word = {row[0]: row[1:] for row in find_variants(spark, words)}
    assert variants_by_word["color"] == ("colour", "dolors", 3, 2, 6)
    assert variants_by_word["greyc"] == ("greya", "greya", 3, 3, 7)
    assert variants_by_word["greyd"] == (None, "greyd", 4, 3, None)
    assert "collr" not in variants_by_word


def test_skewed_bucket_is_split_to_max_size(spark):
    entries_df = spark.range(2000).selectExpr(
        "format_string('qz%06d', id * 487) word",
        "8 shorter",
        "0L cell",
        "2 head",
        "0 tail",
    )
    bucket_sizes_df = assign_bounded_buckets(entries_df, 20).groupBy("cell").count()
    assert max(size for _, size in bucket_sizes_df.collect()) <= 20


def test_handles_edge_case_documents_and_long_words(spark):
    long_word = "ab" * 100_000
    long_variants = [
        long_word,
        long_word,
        long_word + "c",
        "x" + long_word[1:],
        long_word[:777] + long_word[778:],
        long_word[2:] + "ba",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (1, "ÉCOLE École école, naïve×2 " * 3),
        (2, " ".join(long_variants * 3)),
    ]
    corpus_text = " ".join(brute_force.ascii_lower(text) for _, text in rows)
    expected = brute_force.expected_spelling_variants(
        re.findall("[a-zÀ-ÿ]+", corpus_text)
    )
    assert rows_of(
        find_spelling_variants(extract_word_occurrences(documents(spark, rows)))
    ) == sort_rows(expected)


def test_empty_input_returns_no_variants(spark):
    assert (
        find_spelling_variants(extract_word_occurrences(documents(spark, []))).collect()
        == []
    )


def test_rejects_unsupported_options(spark):
    for options in (dict(min_length=3), dict(form_ratio=1)):
        with pytest.raises(ValueError):
            find_variants(spark, [], **options)
