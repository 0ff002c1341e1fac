import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from storytide.llm.components import find_connected_components
from storytide.llm.pivot_table import iter_candidate_pairs
from storytide.llm.queries import find_near_duplicates
from storytide.llm.simhash import (
    assign_bounded_buckets,
    find_near_duplicate_edges,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.compare import sort_rows, rows_of
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_subset,
    documents,
    table,
)

MASK_64_BITS = 2**64 - 1
ROWS = [
    *EDGE_CASE_ROWS,
    (7, LONG_TEXT + " postscript"),
    (8, "Two\x0bWords"),
    (9, "two words"),
    (10, "É"),
]


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hash_counts = Counter(
        xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_counts = [
        sum(count for digest, count in hash_counts.items() if digest >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & MASK_64_BITS).bit_count() <= max_distance
    ]


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return components


def reference_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_components(fingerprints, find_close_pairs(fingerprints, 3))
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other in doc_fingerprints
            if other in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def generate_clustered_fingerprints():
    """Generate isolated fingerprints, a dense cluster, and a chain with distant endpoints."""
    rng = random.Random(5)

    def flip_random_bits(fingerprint, num_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(1, 6)) for _ in range(300)
    ]
    for _ in range(60):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([3, 3, 3, 3, 4]))
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_pivot_filter_prunes_most_pairs_without_false_negatives():
    fingerprints = generate_clustered_fingerprints()
    batches = iter_candidate_pairs(fingerprints, np.zeros(len(fingerprints), int), 3)
    candidates = {
        frozenset(fingerprints[[a, b]].tolist())
        for batch in batches
        for a, b in zip(*batch)
    }
    assert candidates >= set(map(frozenset, find_close_pairs(fingerprints.tolist(), 3)))
    assert len(candidates) < 0.1 * len(fingerprints) ** 2 / 2


@pytest.mark.parametrize("max_distance, cell_rows", [(3, 40), (5, 1024)])
def test_edges_yield_same_components_as_brute_force(spark, max_distance, cell_rows):
    fingerprints = generate_clustered_fingerprints().view(np.int64).tolist()
    fingerprints_df = table(spark, zip(fingerprints), "fingerprint long")
    edges = rows_of(find_near_duplicate_edges(fingerprints_df, max_distance, cell_rows))
    expected = reference_components(
        fingerprints, find_close_pairs(fingerprints, max_distance)
    )
    assert reference_components(fingerprints, edges) == expected


def test_buckets_do_not_exceed_max_size(spark):
    fingerprints_df = table(
        spark,
        zip(generate_clustered_fingerprints().view(np.int64).tolist()),
        "fingerprint long",
    )
    assert (
        max(
            Counter(
                row.cell
                for row in assign_bounded_buckets(fingerprints_df, 3, 40).collect()
            ).values()
        )
        <= 40
    )


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(2).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(500, 600)),
        (700, 700),
        (999, 500),
    ]
    components = reference_components({node for edge in edges for node in edge}, edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert rows_of(
        find_connected_components(table(spark, edges, "a long, b long"))
    ) == sorted(expected)


def test_grouping_matches_reference_on_edge_case_rows(spark):
    grouped_rows = group_near_duplicates(documents(spark, ROWS)).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint & MASK_64_BITS, row.component_id)
        for row in grouped_rows
    ]
    assert sort_rows(unsigned_rows) == sort_rows(reference_groups(ROWS))


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    input_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(input_df)
    assert_rows_subset(deduplicated_df, input_df)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [None, -(2**63), 7, 8, 10, 901, 905, 906, 906]
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_all_pairs_comparison(spark, small_sample):
    source_rows = pq.read_table(f"{small_sample}/documents.parquet").to_pylist()
    expected = reference_groups([(row["doc_id"], row["text"]) for row in source_rows])
    actual = [row[:3] for row in rows_of(find_near_duplicates(spark, small_sample))]
    assert actual == sorted(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )
