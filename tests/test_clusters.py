"""Tests for spherical k-means on story blocks, checked against a dense-matrix reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from storytide.models.blocks import StoryBlocks
from storytide.models.clusters import REASSIGNMENT_TOLERANCE, cluster_stories
from storytide.sources.scratch import CHECKPOINT_DIR_CONF, materialize
from tests.compare import get_physical_plan, rows_of
from tests.made_up import make_df

COUNTS_SCHEMA = "story_id string, term string, occurrences long"
STORIES, TERMS = 1200, 60


def make_term_count_matrix() -> np.ndarray:
    """Build story-term counts skewed to one of four term groups. Term 0 is in every story."""
    rng = random.Random(3)
    matrix = np.zeros((STORIES, TERMS), int)
    for story in range(1, STORIES):
        weights = [3 if term % 4 == story % 4 else 1 for term in range(TERMS)]
        np.add.at(matrix[story], rng.choices(range(TERMS), weights, k=50), 1)
    matrix[:, 0] += 1
    return matrix


@pytest.fixture(scope="module")
def fit(spark, tmp_path_factory):
    """Return the assignments, each iteration's row count and plan, and leftover scratch tables."""
    matrix = make_term_count_matrix()
    iterations = []
    original_term_sums = StoryBlocks.term_sums
    count_rows = [
        (str(s), f"term{t}", int(matrix[s, t])) for s, t in zip(*matrix.nonzero())
    ]
    session = spark.newSession()
    scratch_dir = tmp_path_factory.mktemp("scratch")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(CHECKPOINT_DIR_CONF, str(scratch_dir))
    counts_df = materialize(make_df(session, COUNTS_SCHEMA, count_rows))

    def spy_term_sums(*args):
        sums_df = original_term_sums(*args)
        iterations.append(
            (len(sums_df.collect()), get_physical_plan(sums_df).split("Initial")[0])
        )
        return sums_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoryBlocks, "term_sums", spy_term_sums)
        assignments = sorted(
            cluster_stories(counts_df).collect(), key=lambda row: int(row.story_id)
        )
    return assignments, iterations, [path.name for path in scratch_dir.glob("*/*")]


def test_sizes_and_similarities_match_dense_reference(fit):
    assignments = fit[0]
    matrix = make_term_count_matrix()
    assert [int(row.story_id) for row in assignments] == list(range(1, STORIES))
    vectors = (matrix * np.log((STORIES + 1) / ((matrix > 0).sum(axis=0) + 1)))[1:]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([row.cluster_id - 1 for row in assignments])
    centroids = np.stack(
        [vectors[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    cosines = vectors @ centroids.T / np.linalg.norm(centroids, axis=1)

    assert [row.similarity for row in assignments] == pytest.approx(
        cosines[range(len(labels)), labels]
    )
    assert [row.cluster_size for row in assignments] == np.bincount(labels)[
        labels
    ].tolist()
    assert [row.distinct_terms for row in assignments] == (matrix[1:] > 0).sum(
        axis=1
    ).tolist()
    assert (cosines.argmax(axis=1) != labels).mean() <= REASSIGNMENT_TOLERANCE


def test_recovers_ground_truth_clusters(fit):
    pair_counts = Counter((row.cluster_id, int(row.story_id) % 4) for row in fit[0])
    assert sum(count for _, count in pair_counts.most_common(4)) > 0.9 * STORIES


def test_iterations_shuffle_only_term_sums_and_clean_up_scratch_tables(fit):
    _, iterations, leftover_tables = fit
    assert len(iterations) >= 2 and not [
        name for name in leftover_tables if name.startswith("pass")
    ]
    for row_count, plan in iterations:
        assert row_count < np.count_nonzero(make_term_count_matrix()) / 50
        assert "Bucketed: true" in plan and not re.search(
            r"hashpartitioning\(story", plan
        )


def test_handles_fewer_distinct_vectors_than_clusters(spark):
    def run_clustering(*count_rows):
        clusters_df = cluster_stories(
            materialize(make_df(spark, COUNTS_SCHEMA, count_rows))
        )
        return rows_of(
            clusters_df.selectExpr("story_id", "cluster_size", "round(similarity, 9)")
        )

    assert run_clustering(("a", "bond", 1), ("b", "bond", 7)) == []
    result = run_clustering(("a", "bond", 1), ("b", "bond", 7), ("c", "zinc", 2))
    assert result == [("a", 2, 1), ("b", 2, 1), ("c", 1, 1)]
