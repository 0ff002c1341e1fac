"""Single-story keyword extraction with TextRank or a small per-story topic model.

Both iterate over the words of a single body, which is a poor fit for column expressions. Spark
cleans, counts and groups the text; NumPy runs only the iteration, on a whole batch of stories at
once. Initialization and stopping are per story, so results do not depend on the rest of the batch.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    inline,
    size,
    sort_array,
    struct,
    transform,
)

from storytide.models.inference import exp_digamma
from storytide.models.topics import SEED, NUM_TOPICS
from storytide.operators.terms import (
    TOPIC_SEPARATOR,
    TOPIC_WORDS_LIMIT,
    collect_ordered_list,
    select_top_terms,
)

DAMPING = 0.85
BASE_SCORE = 0.15
TEXTRANK_ITERATIONS = 20
COMPARISON_DECIMALS = 6

# The conventional Dirichlet prior on a story's topic proportions: 50 / number of topics.
DOC_TOPIC_PRIOR = 50.0
LIKELIHOOD_TOLERANCE = 1e-4
MAX_EM_ITERATIONS = 100


def extract_textrank_keywords(terms: DataFrame) -> DataFrame:
    """Select keywords by TextRank ``score``, given tokens and positions for one body per story."""
    textrank_udf = arrow_udf(textrank_scores, "array<double>")
    texts = terms.groupBy("story_id").agg(
        collect_ordered_list("token", "token_position").alias("text")
    )
    scored = texts.select(
        "story_id",
        array_distinct("text").alias("term"),
        textrank_udf("text").alias("score"),
    )
    term_scores = scored.select("story_id", inline(arrays_zip("term", "score")))
    return select_top_terms(term_scores, F.round("score", COMPARISON_DECIMALS))


def own_model_words(counts: DataFrame, topics: int = NUM_TOPICS) -> DataFrame:
    """Select keywords by fitting a separate topic model to each story's ``terms.term_counts``."""
    keywords = _select_single_story_terms(counts, topics).selectExpr(
        "story_id", "posexplode_outer(chosen)"
    )
    return keywords.selectExpr(
        "story_id", "col.term AS token", "col.occurrences", "pos + 1 AS word_rank"
    )


def summarize_single_story_topics(
    counts: DataFrame, topics: int = NUM_TOPICS
) -> DataFrame:
    """Return ``own_model_words`` as one row per story, with keywords concatenated in ``topics``."""
    return _select_single_story_terms(counts, topics).select(
        "story_id",
        array_join("chosen.term", TOPIC_SEPARATOR).alias("topics"),
        size("chosen").alias("word_count"),
        size("cells").cast("long").alias("distinct_terms"),
    )


def _select_single_story_terms(counts: DataFrame, topics: int) -> DataFrame:
    """Return each story's term counts as ``cells`` and its selected keywords as ``chosen``.

    The largest entries of the topic-term matrix are selected before deduplication, so a story
    gets fewer keywords when a term ranks highly in several topics.
    """

    @arrow_udf("array<int>")
    def top_term_indices_udf(stories: pa.Array) -> pa.Array:
        return heaviest_term_places(stories, topics)

    sorted_counts = sort_array(collect_list(struct("term", "occurrences")))
    stories = counts.groupBy("story_id").agg(sorted_counts.alias("cells"))
    with_indices = stories.withColumn(
        "places", array_distinct(top_term_indices_udf("cells.occurrences"))
    )
    return with_indices.withColumn(
        "chosen", transform("places", lambda index: col("cells")[index])
    )


def textrank_scores(texts: pa.Array) -> pa.Array:
    """Return TextRank scores for the distinct terms of each list, in order of first appearance."""
    encoded = texts.flatten().dictionary_encode()
    story_indices = np.repeat(np.arange(len(texts)), texts.value_lengths())
    nodes, node_keys = pd.factorize(
        story_indices * len(encoded.dictionary) + encoded.indices.to_numpy()
    )
    num_nodes = len(node_keys)
    left, right = nodes[:-1], nodes[1:]
    is_edge = (left != right) & (story_indices[:-1] == story_indices[1:])
    edge_keys = np.stack([left * num_nodes + right, right * num_nodes + left])[
        :, is_edge
    ]
    source, target = np.divmod(np.sort(pd.unique(edge_keys.ravel())), num_nodes)
    out_degree = np.bincount(source, minlength=num_nodes)[source]
    scores = np.ones(num_nodes)
    for _ in range(TEXTRANK_ITERATIONS):
        scores = BASE_SCORE + DAMPING * np.bincount(
            target, scores[source] / out_degree, num_nodes
        )
    offsets = np.searchsorted(
        node_keys // len(encoded.dictionary), np.arange(len(texts) + 1)
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), scores)


def heaviest_term_places(
    stories: pa.ListArray, topics: int = NUM_TOPICS
) -> pa.ListArray:
    """Return the term indices of each story's top ``own_topics`` weights, highest weight first."""
    weights = own_topics(stories, topics)
    sizes, offsets, term_indices = _compute_story_offsets(
        stories.value_lengths().to_numpy()
    )
    top_indices = []
    for _ in range(TOPIC_WORDS_LIMIT):
        max_weights = weights.max(axis=0)
        is_story_max = max_weights == np.repeat(
            np.maximum.reduceat(max_weights, offsets), sizes
        )
        top_indices.append(
            np.minimum.reduceat(
                np.where(is_story_max, term_indices, len(term_indices)), offsets
            )
        )
        columns = offsets + top_indices[-1]
        weights[weights[:, columns].argmax(axis=0), columns] = -1
    list_offsets = np.arange(len(stories) + 1, dtype=np.int32) * TOPIC_WORDS_LIMIT
    return pa.ListArray.from_arrays(
        list_offsets, np.stack(top_indices, axis=1).ravel().astype(np.int32)
    )


def own_topics(stories: pa.ListArray, topics: int = NUM_TOPICS) -> np.ndarray:
    """Fit per-story topic-term probabilities by variational EM, concatenated column-wise."""
    counts = stories.flatten().to_numpy()
    sizes, offsets, term_indices = _compute_story_offsets(
        stories.value_lengths().to_numpy()
    )
    noise = np.random.default_rng(SEED).random(topics * sizes.max())
    vocabulary_sizes = np.repeat(sizes, sizes)
    weights = (
        noise[np.arange(topics)[:, None] * vocabulary_sizes + term_indices]
        + 1 / vocabulary_sizes
    )
    weights /= np.repeat(np.add.reduceat(weights, offsets, axis=1), sizes, axis=1)
    gamma = np.tile(
        (DOC_TOPIC_PRIOR + np.add.reduceat(counts, offsets)) / topics, (topics, 1)
    )

    fitted = np.empty_like(weights)
    columns = np.arange(len(counts))
    prev_log_likelihood = -np.inf
    for _ in range(MAX_EM_ITERATIONS):
        joint = weights * np.repeat(
            exp_digamma(gamma) / exp_digamma(sum(gamma)), sizes, axis=1
        )
        probability = sum(joint)
        expected_counts = joint * (counts / probability)
        topic_totals = np.add.reduceat(expected_counts, offsets, axis=1)
        weights = expected_counts / np.repeat(topic_totals, sizes, axis=1)
        gamma = DOC_TOPIC_PRIOR / topics + topic_totals
        log_likelihood = np.add.reduceat(counts * np.log(probability), offsets)
        is_active = np.abs(
            log_likelihood - prev_log_likelihood
        ) > LIKELIHOOD_TOLERANCE * np.abs(log_likelihood)
        prev_log_likelihood = log_likelihood[is_active]
        if not is_active.all():
            # Drop converged stories from the batch.
            term_mask = np.repeat(is_active, sizes)
            fitted[:, columns[~term_mask]] = weights[:, ~term_mask]
            weights = weights.compress(term_mask, axis=1)
            gamma = gamma.compress(is_active, axis=1)
            counts = counts[term_mask]
            columns = columns[term_mask]
            sizes, offsets, _ = _compute_story_offsets(sizes[is_active])
        if not is_active.any():
            break
    fitted[:, columns] = weights
    return fitted


def _compute_story_offsets(
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the story sizes, their start offsets, and each term's index within its story."""
    offsets = np.cumsum(sizes) - sizes
    return sizes, offsets, np.arange(sizes.sum()) - np.repeat(offsets, sizes)
