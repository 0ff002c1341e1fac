"""Check the Jaccard similarity join against an all-pairs comparison. All texts are synthetic."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from storytide.llm import queries
from storytide.llm.count_tree import CountTree, count_vector, meets_jaccard_threshold
from storytide.llm.jaccard import cluster_similar_documents, find_similar_pairs
from storytide.llm.shingle_sets import cuts
from tests.compare import connect_duckdb, sort_rows, rows_of, run_concurrently
from tests.llm import brute_force
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def families() -> list[tuple]:
    """Generate near-duplicate clusters, a chain of cumulative edits and texts sharing a long passage."""
    rng = random.Random(1)
    originals = [
        generate_text(rng, num_words) for num_words in (11, 20, 38, 75, 146, 300)
    ]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 4))
        for text in originals
        for _ in range(40)
    ]
    for _ in range(60):
        texts.append(apply_random_edits(rng, texts[-1], rng.randint(3, 8)))
    texts += [
        f"{originals[3]} {generate_text(rng, rng.randint(1, 30))}" for _ in range(60)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


ELEVEN_WORDS = "one two three four five six seven eight nine ten eleven"
EDGE_CASE_TEXTS = [
    ELEVEN_WORDS,
    f"{ELEVEN_WORDS.upper()}\ttwelve",
    f"x y {ELEVEN_WORDS}",
    "a b",
    "A  B",
    "a",
    "É",
    "é",
]
NEAR_DUPLICATE_ROWS = [*families(), (1000, None), (1001, "")]
CASES = {
    "whole pages": (families(), 3, 90, 2048),
    "tiny pages": (families(), 3, 90, 7),
    "loose": (families(), 5, 40, 50),
    "equal sets only": (families(), 1, 100, 2048),
    "odd rows": (
        [*EDGE_CASE_ROWS, (99, LONG_TEXT + " end"), *enumerate(EDGE_CASE_TEXTS)],
        3,
        90,
        2048,
    ),
    "empty": ([], 3, 90, 2048),
}


@pytest.fixture(scope="module")
def results(spark, small_sample):
    def make_task(rows, *options):
        return lambda: rows_of(
            cluster_similar_documents(documents(spark, rows), *options)
        )

    tasks = {name: make_task(*args) for name, args in CASES.items()}
    tasks["query"] = lambda: rows_of(
        queries.find_overlapping_documents(spark, small_sample)
    )
    tasks["pairs"] = lambda: list(
        map(
            rows_of, find_similar_pairs(documents(spark, NEAR_DUPLICATE_ROWS), 3, 90, 9)
        )
    )
    return run_concurrently(tasks)


@pytest.mark.parametrize("name", CASES)
def test_clusters_match_brute_force(results, name):
    assert results[name].result() == sort_rows(
        brute_force.expected_jaccard_pairs(*CASES[name][:3])
    )


def test_lists_each_similar_pair_of_distinct_texts_once(results):
    canonical_ids, expected_members = {}, []
    for doc_id, text in NEAR_DUPLICATE_ROWS:
        shingles = brute_force.get_shingles(text, 3)
        expected_members.append(
            (doc_id, canonical_ids.setdefault(shingles, doc_id) if shingles else doc_id)
        )
    expected_pairs = [
        (
            canonical_ids[left],
            canonical_ids[right],
            len(left & right) / len(left | right),
        )
        for left, right in combinations(canonical_ids, 2)
        if 10 * len(left & right) >= 9 * len(left | right)
    ]
    assert results["pairs"].result() == [expected_members, expected_pairs]


def test_query_matches_reference_sql(results, small_sample):
    expected = (
        connect_duckdb(small_sample).sql(queries.OVERLAPPING_DOCUMENTS_SQL).fetchall()
    )
    assert results["query"].result() == sort_rows(expected)


def test_count_tree_search_returns_exactly_the_points_within_bound():
    rng = np.random.default_rng(2)
    hash_pool = rng.integers(0, 2**63, 400, np.uint64)
    shingle_sets = [
        rng.choice(hash_pool[:size], size - 3, False)
        for size in rng.integers(20, 400, 700)
    ]
    points = np.stack(list(map(count_vector, shingle_sets)))
    tree = CountTree(points)
    candidate_mask = np.arange(700) % 5 > 0
    for point in points[:50]:
        within_bound = meets_jaccard_threshold(
            np.minimum(points, point).sum(1), point.sum(), points.sum(1), 90
        )
        assert sorted(tree.search(point, 90, candidate_mask)) == list(
            np.flatnonzero(within_bound & candidate_mask)
        )
        assert within_bound.mean() < 0.3


@settings(max_examples=300, deadline=None)
@given(some.integers(1, 700), some.integers(30, 99), some.floats(0, 1))
def test_signature_filter_has_no_false_negatives_at_threshold(
    num_shared, min_percent, left_fraction
):
    num_differences = num_shared * (100 - min_percent) // min_percent
    hash_pool = np.random.default_rng(num_shared).integers(
        0, 2**64, num_shared + num_differences, np.uint64
    )
    num_left_only = round(left_fraction * num_differences)
    left, right = (
        cuts(np.sort(hashes), min_percent)
        for hashes in (
            hash_pool[: num_left_only + num_shared],
            hash_pool[num_left_only:],
        )
    )
    assert num_differences == 0 or any(
        (a["signatures"] != b["signatures"]).sum() < min(a["needed"], b["needed"])
        for a in left
        for b in right
        if len(a["signatures"]) == len(b["signatures"])
    )


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError):
        cluster_similar_documents(documents(spark, []), min_percent=0)
