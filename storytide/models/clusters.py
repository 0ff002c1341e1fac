"""Cluster stories by subject using spherical k-means on TF-IDF vectors.

Counts are stored once in blocks of stories, and centroids are a table keyed by term. Each iteration
sends a block the centroid rows for its distinct terms and gets back per-term sums, so the matrix is
never reshuffled; only a few metrics per centroid are collected to the driver. Sampling is
hash-based and sums are exact, so the result depends only on the input rows.
"""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, element_at, expr, lit

from storytide.functions.sums import deterministic_sum, uniform_hash_sql
from storytide.models.blocks import Block, StoryBlocks, story_blocks
from storytide.models.topics import SEED
from storytide.operators.corpus import rarity, aggregate_term_totals
from storytide.operators.joins import lookup, union_by_name
from storytide.sources.schemas import DOUBLE, INT, LONG, TEXT, build_struct
from storytide.sources.scratch import (
    IterationCheckpointer,
    materialize,
    create_small_df,
)

logger = logging.getLogger(__name__)

NUM_CLUSTERS = 4
MAX_INITIALIZATIONS = 5
# A run is imbalanced if one cluster ends up with more than this fraction of the stories.
MAX_CLUSTER_SHARE = 0.8
# A run has converged when at most this fraction of the stories would be reassigned.
REASSIGNMENT_TOLERANCE = 0.01
MAX_ITERATIONS = 100
# Tolerance for treating cosine similarities as equal.
EPSILON = 1e-9

ASSIGNMENT_SCHEMA = build_struct(cluster_id=INT, similarity=DOUBLE, distinct_terms=LONG)
CLUSTERED_STORY_SCHEMA = build_struct(
    story_id=TEXT,
    cluster_id=INT,
    cluster_size=LONG,
    similarity=DOUBLE,
    distinct_terms=LONG,
)


class Centroids(NamedTuple):
    """Each ``term`` with its IDF (``rarity``) and weight in every previous and current centroid.

    A story is assigned to the nearest previous centroid (``anchor_*``), and a current centroid
    (``centre_*``) is the sum of its members, so assignments never need to be stored. ``lengths``
    holds the L2 norms of the anchor columns, followed by those of the centre columns.
    """

    terms: DataFrame
    lengths: dict[str, float]

    def advance(
        self, blocks: StoryBlocks, checkpointer: IterationCheckpointer
    ) -> tuple[Centroids, list[int], int]:
        """Run one iteration and return the new centroids, cluster sizes and reassignment count."""
        anchor_columns, centre_columns, size_columns = (
            _numbered_column_names(name, len(self.lengths) // 2)
            for name in ("anchor", "centre", "size")
        )
        result_columns = [*centre_columns, *size_columns, "moved"]
        sums = blocks.term_sums(
            self._sent(blocks),
            partial(_compute_centroid_contributions, self.lengths),
            result_columns,
        )
        previous = self.terms.select("term", "rarity", *centre_columns).toDF(
            "term", "rarity", *anchor_columns
        )
        terms = (
            union_by_name(sums, previous)
            .groupBy("term")
            .agg(
                *(F.max(name).alias(name) for name in ("rarity", *anchor_columns)),
                *(deterministic_sum(name).alias(name) for name in result_columns),
            )
        )
        updated, (*sizes, num_reassigned) = _stored(
            terms,
            [*anchor_columns, *centre_columns],
            [*size_columns, "moved"],
            checkpointer,
        )
        return updated, sizes, num_reassigned

    def members(self, blocks: StoryBlocks) -> DataFrame:
        """Return the ``ASSIGNMENT_SCHEMA`` columns for each story with a non-zero TF-IDF vector."""
        assignments = blocks.story_rows(
            self._sent(blocks),
            partial(_assign_clusters, self.lengths),
            ASSIGNMENT_SCHEMA,
        )
        return assignments.filter("cluster_id > 0")

    def _sent(self, blocks: StoryBlocks) -> DataFrame:
        return lookup(
            blocks.terms, self.terms.select("term", "rarity", *self.lengths), ["term"]
        )


class KMeansResult(NamedTuple):
    """The result of a k-means run from one initialization."""

    centres: Centroids
    sizes: list[int]
    settled: bool

    @property
    def final(self) -> bool:
        """Whether to stop restarting. With fewer distinct unit vectors than clusters, all runs agree."""
        is_balanced = max(self.sizes) <= MAX_CLUSTER_SHARE * sum(self.sizes)
        return self.settled and (is_balanced or 0 in self.sizes)


def cluster_stories(counts: DataFrame, num_clusters: int = NUM_CLUSTERS) -> DataFrame:
    """Return each story's cluster and its cosine ``similarity`` to that cluster's centroid.

    ``counts`` is a materialized ``terms.term_counts`` table. A story whose terms all occur in every
    story has a zero TF-IDF vector and is excluded. Uses the first converged, balanced run, or the
    best run if none qualifies.
    """
    spark = counts.sparkSession
    num_stories, num_cells = counts.agg(count_distinct("story_id"), count("*")).first()
    idf = rarity(lit(num_stories), col("stories")).alias("rarity")
    term_idf = materialize(aggregate_term_totals(counts).select("term", idf))
    if term_idf.filter("rarity > 0").isEmpty():
        return create_small_df(spark, CLUSTERED_STORY_SCHEMA, [])

    results = []
    checkpointers = {
        SEED + attempt: IterationCheckpointer(spark)
        for attempt in range(MAX_INITIALIZATIONS)
    }
    with story_blocks(counts, num_cells) as blocks:
        for seed, checkpointer in checkpointers.items():
            initial_centroids = _init_centroids(
                counts, term_idf, blocks, num_clusters, seed, checkpointer
            )
            results.append(_run_kmeans(initial_centroids, blocks, checkpointer))
            if results[-1].final:
                break
        best = min(results, key=lambda result: (not result.settled, max(result.sizes)))
        assignments = materialize(best.centres.members(blocks))
    for checkpointer in checkpointers.values():
        checkpointer.release()
    if not best.settled:
        logger.warning("the clusters had not settled when their passes ended")
    cluster_size = element_at(lit(best.sizes), col("cluster_id")).cast("long")
    return assignments.withColumn("cluster_size", cluster_size).select(
        *CLUSTERED_STORY_SCHEMA.names
    )


def _init_centroids(
    counts: DataFrame,
    term_idf: DataFrame,
    blocks: StoryBlocks,
    num_clusters: int,
    seed: int,
    checkpointer: IterationCheckpointer,
) -> Centroids:
    """Sample stories as in k-means++, using each as a cluster's previous and current centroid.

    A story's sampling weight grows with its distance from the centroids already chosen and with its
    number of distinct terms, since a story with few terms would attract no other members.
    """
    anchor_columns = _numbered_column_names("anchor", num_clusters)
    centre_columns = _numbered_column_names("centre", num_clusters)
    vector_columns = [*anchor_columns, *centre_columns]
    zero_vectors = term_idf.withColumns(dict.fromkeys(vector_columns, lit(0.0)))
    centroids = Centroids(zero_vectors, dict.fromkeys(vector_columns, 0.0))
    sampling_key = expr(
        f"-ln({uniform_hash_sql('story_id', str(seed))}) / (1 - similarity) / distinct_terms"
    )
    for column_pair in zip(anchor_columns, centre_columns):
        candidates = centroids.members(blocks).filter(col("similarity") < 1 - EPSILON)
        if (story := candidates.orderBy(sampling_key, "story_id").first()) is None:
            break
        story_counts = counts.filter(col("story_id") == story.story_id).select(
            "term", "occurrences"
        )
        weights = dict.fromkeys(column_pair, expr("zeroifnull(occurrences) * rarity"))
        terms = (
            centroids.terms.join(story_counts, "term", "left")
            .withColumns(weights)
            .drop("occurrences")
        )
        centroids, _ = _stored(terms, vector_columns, [], checkpointer)
    return centroids


def _run_kmeans(
    initial_centroids: Centroids,
    blocks: StoryBlocks,
    checkpointer: IterationCheckpointer,
) -> KMeansResult:
    """Iterate until convergence or ``MAX_ITERATIONS``, stopping before a cluster would become empty."""
    centroids, sizes, _ = initial_centroids.advance(blocks, checkpointer)
    for _ in range(MAX_ITERATIONS):
        new_centroids, new_sizes, num_reassigned = centroids.advance(
            blocks, checkpointer
        )
        converged = num_reassigned <= REASSIGNMENT_TOLERANCE * sum(sizes)
        if converged or new_sizes.count(0) > sizes.count(0):
            break
        centroids, sizes = new_centroids, new_sizes
    return KMeansResult(centroids, sizes, converged)


def _stored(
    terms: DataFrame,
    vector_columns: list[str],
    counter_columns: list[str],
    checkpointer: IterationCheckpointer,
) -> tuple[Centroids, list[int]]:
    """Checkpoint centroids, collecting norms of ``vector_columns`` and sums of ``counter_columns``."""
    # Squared sums can overflow deterministic_sum, so use decimal sums, which are also exact.
    squared_norms = [
        f"sum(cast({name} * {name} AS decimal(38, 14))) AS {name}"
        for name in vector_columns
    ]
    totals = [f"sum(bigint({name})) AS {name}" for name in counter_columns]
    observed = terms.observe(
        observation := Observation(), *map(expr, squared_norms + totals)
    )
    # Convergence is detected one iteration late, so the previous checkpoint must be kept too.
    checkpointed = checkpointer.materialize(observed, keep=2)
    metrics = observation.get
    lengths = {name: float(metrics[name]) ** 0.5 for name in vector_columns}
    return Centroids(checkpointed, lengths), [metrics[name] for name in counter_columns]


def _numbered_column_names(prefix: str, num_clusters: int) -> list[str]:
    return [f"{prefix}_{cluster_id}" for cluster_id in range(1, num_clusters + 1)]


class _BlockSimilarities(NamedTuple):
    """L2-normalized ``weights`` per cell; other fields are per story. Zero vectors get cluster -1."""

    weights: np.ndarray
    cluster: np.ndarray
    nearest: np.ndarray
    similarity: np.ndarray

    @classmethod
    def of(
        cls, lengths: dict[str, float], block: Block, columns: np.ndarray
    ) -> _BlockSimilarities:
        idf, *vectors = columns
        tfidf = block.occurrences * idf[block.places]
        norms = np.sqrt(np.bincount(block.stories, tfidf * tfidf))
        weights = tfidf / np.where(norms > 0, norms, 1)[block.stories]
        cosines = np.full((len(vectors), len(norms)), -1.0)
        for row, vector, vector_norm in zip(cosines, vectors, lengths.values()):
            if vector_norm:
                row[:] = (
                    np.bincount(block.stories, weights * vector[block.places])
                    / vector_norm
                )
        anchor_cosines, centre_cosines = np.split(cosines, 2)
        cluster, nearest = (
            np.where(
                norms > 0, (scores > scores.max(axis=0) - EPSILON).argmax(axis=0), -1
            )
            for scores in (anchor_cosines, centre_cosines)
        )
        similarity = centre_cosines[cluster, np.arange(len(norms))].clip(0, 1)
        return cls(weights, cluster, nearest, similarity)


def _compute_centroid_contributions(
    lengths: dict[str, float], block: Block, columns: np.ndarray
) -> np.ndarray:
    """Return each cell's contribution to the centroids, cluster sizes and reassignment count."""
    similarities = _BlockSimilarities.of(lengths, block, columns)
    membership = (
        similarities.nearest[block.stories] == np.arange(len(lengths) // 2)[:, None]
    )
    # Count each story once, at its first cell.
    is_first_cell = np.diff(block.stories, prepend=-1) > 0
    is_reassigned = (similarities.nearest != similarities.cluster)[block.stories]
    return np.vstack(
        [
            membership * similarities.weights,
            membership & is_first_cell,
            is_reassigned & is_first_cell,
        ]
    )


def _assign_clusters(
    lengths: dict[str, float], block: Block, columns: np.ndarray
) -> list[np.ndarray]:
    similarities = _BlockSimilarities.of(lengths, block, columns)
    return [
        similarities.cluster.astype(np.int32) + 1,
        similarities.similarity,
        np.bincount(block.stories),
    ]
