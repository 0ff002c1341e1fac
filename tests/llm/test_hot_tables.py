"""Compare corpus queries with brute force on skewed synthetic data with large duplicate groups."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from storytide.llm import queries
from tests.compare import sort_rows, rows_of
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, table


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus of equal parts exact duplicates, near-duplicates and texts sharing a line."""
    rng = random.Random(5)
    path = tmp_path_factory.mktemp("hot")
    duplicate_text = generate_text(rng, 80)
    base_text = generate_text(rng, 200)
    shared_line = generate_text(rng, 12)
    items = [generate_text(rng, 20) for _ in range(5)]
    texts = [duplicate_text] * 500 + [
        f"{base_text} {generate_text(rng, n % 16)}" for n in range(500)
    ]
    texts += [
        f"{generate_text(rng, 30)} {shared_line} {rng.choice(items + [''] * 20)}"
        for _ in range(500)
    ]
    rng.shuffle(texts)
    documents(spark, enumerate(texts)).repartition(12).write.parquet(
        f"{path}/documents.parquet"
    )
    benchmark_df = table(spark, enumerate(items), "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def texts(folder):
    arrow_table = pq.read_table(
        f"{folder}/documents.parquet", columns=["doc_id", "text"]
    )
    return dict(zip(*arrow_table.to_pydict().values()))


def test_exact_duplicates_match_dict_grouping(spark, folder, texts):
    ids_by_digest = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_digest[hashlib.sha256(text.encode()).hexdigest()].append(doc_id)
    groups = [(max(ids), ids, digest) for digest, ids in ids_by_digest.items()]
    expected = {
        (n, max_id, len(ids), n == max_id, digest)
        for max_id, ids, digest in groups
        for n in ids
    }
    rows = queries.exact_copies(spark, folder).collect()
    assert len(rows) == len(texts) and set(map(tuple, rows)) == expected


def test_near_duplicates_match_all_pairs_fingerprint_comparison(spark, folder, texts):
    rows = sorted(queries.find_near_duplicates(spark, folder).collect())
    fingerprints = np.array([int(row.fingerprint, 16) for row in rows], np.uint64)
    component_ids = np.full(len(fingerprints), -1)
    for i, row in enumerate(rows):
        stack = [fingerprints[i]] if component_ids[i] < 0 else []
        while stack:
            neighbors = np.flatnonzero(
                (np.bitwise_count(fingerprints ^ stack.pop()) <= 3)
                & (component_ids < 0)
            )
            component_ids[neighbors] = row.doc_id
            stack += set(fingerprints[neighbors])
    assert (
        len(rows) == len(texts)
        and [row.component_id for row in rows] == component_ids.tolist()
    )


def test_contamination_matches_substring_search(spark, folder, texts):
    items = pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist()
    items = [item.upper() for item in items]
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(map(text.upper().__contains__, items))
    }
    contaminated_rows = (
        queries.detect_benchmark_contamination(spark, folder)
        .filter("contaminated")
        .collect()
    )
    assert {row.doc_id for row in contaminated_rows} == expected_ids


def test_overlapping_documents_match_all_pairs_comparison(spark, folder, texts):
    expected = brute_force.expected_jaccard_pairs(list(texts.items()), 3, 90)
    assert rows_of(queries.find_overlapping_documents(spark, folder)) == sort_rows(
        expected
    )
