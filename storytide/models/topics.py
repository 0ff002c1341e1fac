"""Corpus-level latent Dirichlet allocation (LDA), with the model stored as a table keyed by term.

Each iteration sends every stored block of stories the model rows for its terms, infers each story's
topics and aggregates the results by term into the next model, which replaces the previous one. Only
per-topic totals are collected to the driver. Initialization is hash-based and all sums are either
ordered or order-independent, so a fit depends only on its input rows and seed.

``counts`` arguments are ``terms.term_counts`` rows. They are read several times, so pass a stored
or materialized table.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_distinct,
    desc,
    lit,
)

from storytide.functions.sums import deterministic_sum, uniform_hash_sql
from storytide.models.blocks import StoryBlocks, story_blocks
from storytide.models.inference import InferenceResult, assign_block, infer_topics
from storytide.operators.joins import semi_join, lookup, anti_join, union_by_name
from storytide.operators.ranking import top_n_per_group
from storytide.operators.terms import select_top_terms
from storytide.sources.schemas import BOOLEAN, DOUBLE, INT, LONG, build_struct
from storytide.sources.scratch import (
    IterationCheckpointer,
    materialize,
    create_small_df,
)

logger = logging.getLogger(__name__)

NUM_TOPICS = 4
SEED = 1234
TERMS_PER_TOPIC = 10
CANDIDATE_TOPIC_COUNTS = (2, 4, 8)

# Dirichlet prior: the pseudo-count of every term in each topic.
TOPIC_TERM_PRIOR = 1.0
# Maximum difference between a term's initial topic masses.
INIT_NOISE_SCALE = 0.3
# The likelihood rises slowly, then quickly, then plateaus. A fit converges when an iteration gains
# at most this fraction of the largest gain; an absolute threshold would stop during the slow start.
CONVERGENCE_TOLERANCE = 0.05
MIN_ITERATIONS = 5
MAX_ITERATIONS = 50

TOPIC_COUNT_REPORT_SCHEMA = build_struct(
    topic_count=INT,
    train_stories=LONG,
    test_stories=LONG,
    vocabulary_size=LONG,
    test_occurrences=LONG,
    perplexity=DOUBLE,
    best=BOOLEAN,
)


@dataclass(frozen=True)
class TopicModel:
    """An LDA model whose ``terms`` table holds the expected count of each ``term`` per topic.

    ``taken`` maps each topic column to its sum. ``size`` is the vocabulary size and ``stories``
    is the number of training stories. An empty model scores no stories.
    """

    terms: DataFrame
    taken: dict[str, float]
    size: int
    stories: int

    @classmethod
    def fit(
        cls, counts: DataFrame, topics: int = NUM_TOPICS, seed: int = SEED
    ) -> TopicModel:
        """Fit a model on all stories and terms in ``counts``."""
        zero_totals = {f"topic_{number}": 0.0 for number in range(1, topics + 1)}
        terms = counts.selectExpr(
            "term", *(f"0D AS {topic}" for topic in zero_totals)
        ).limit(0)
        empty_model = cls(terms, zero_totals, 0, 0)
        noise_exprs = {
            topic: uniform_hash_sql("term", repr(topic), str(seed))
            for topic in zero_totals
        }
        init_exprs = [
            f"{TOPIC_TERM_PRIOR} + {INIT_NOISE_SCALE} * {noise_exprs[topic]} AS {topic}"
            for topic in noise_exprs
        ]

        def compute_initial_assignments(blocks: StoryBlocks) -> DataFrame:
            masses = blocks.terms.selectExpr("*", *init_exprs)
            return _sum_topic_assignments(
                blocks, masses, dict.fromkeys(zero_totals, 1.0)
            )

        return empty_model._learn(counts, compute_initial_assignments)

    def update(self, counts: DataFrame) -> TopicModel:
        """Return a model incrementally trained on additional stories, including their new terms.

        Existing topic-term counts are held fixed (Broderick et al., 2013), so topic numbers stay
        stable and the earlier stories are not needed.
        """
        return self._learn(counts, self.assignments)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TopicModel:
        stats = spark.read.parquet(f"{folder}/figures").first().asDict()
        vocabulary_size = stats.pop("size")
        num_stories = stats.pop("stories")
        return cls(
            spark.read.parquet(f"{folder}/terms"), stats, vocabulary_size, num_stories
        )

    def save(self, folder: str) -> None:
        """Write the model, including its full vocabulary, to a new folder."""
        schema = build_struct(
            size=LONG, stories=LONG, **dict.fromkeys(self.taken, DOUBLE)
        )
        stats = dict(self.taken, size=self.size, stories=self.stories)
        self.terms.write.parquet(f"{folder}/terms")
        create_small_df(self.terms.sparkSession, schema, [stats]).write.parquet(
            f"{folder}/figures"
        )

    def weights(self) -> DataFrame:
        """Return each ``term`` with its probability under each topic in the ``weights`` array."""
        weights = [
            (col(topic) + TOPIC_TERM_PRIOR) / total
            for topic, total in self._totals().items()
        ]
        return self.terms.select("term", array(*weights).alias("weights"))

    def shares(self, counts: DataFrame) -> DataFrame:
        """Infer each story's topic ``shares``, which sum to 1, from its ``known_terms``."""

        def to_story_columns(result: InferenceResult) -> dict:
            offsets = np.arange(
                0, result.shares.size + 1, len(result.shares), dtype=np.int32
            )
            return {
                "story_id": result.cells["story_id"].take(result.starts),
                "shares": pa.ListArray.from_arrays(offsets, result.shares.T.ravel()),
                "known_terms": np.add.reduceat(
                    result.cells["occurrences"].to_numpy(), result.starts
                ),
            }

        schema = "story_id string, shares array<double>, known_terms long"
        return self._cells(counts).inferred(to_story_columns, schema)

    def scores(self, counts: DataFrame) -> DataFrame:
        """Return in-vocabulary term counts with a ``score`` and the story's dominant ``topic``.

        The score is the term's probability in its story: share times weight, summed over topics.
        """

        def to_term_columns(result: InferenceResult) -> dict:
            sizes = np.diff(result.starts, append=len(result.cells))
            dominant_topic = np.repeat(
                result.shares.argmax(axis=0).astype(np.int32) + 1, sizes
            )
            columns = {
                name: result.cells[name] for name in ("story_id", "term", "occurrences")
            }
            return columns | {"score": result.probability, "topic": dominant_topic}

        schema = (
            "story_id string, term string, occurrences long, score double, topic int"
        )
        return self._cells(counts).inferred(to_term_columns, schema)

    def perplexity(self, counts: DataFrame) -> float | None:
        """Return the perplexity over in-vocabulary term occurrences, or None if there are none."""
        sum_exprs = [deterministic_sum("occurrences * ln(score)"), F.sum("occurrences")]
        log_likelihood, occurrences = self.scores(counts).agg(*sum_exprs).first()
        return occurrences and math.exp(-log_likelihood / occurrences)

    def assignments(self, blocks: StoryBlocks) -> DataFrame:
        """Return the expected topic counts and log likelihood per block and term."""
        return _sum_topic_assignments(
            blocks, self._with_masses(blocks.terms, "left"), self._totals()
        )

    def _totals(self) -> dict[str, float]:
        return {
            topic: total + TOPIC_TERM_PRIOR * max(self.size, 1)
            for topic, total in self.taken.items()
        }

    def _with_masses(self, df: DataFrame, how: str) -> DataFrame:
        mass_exprs = [
            f"zeroifnull({topic}) + {TOPIC_TERM_PRIOR} AS {topic}"
            for topic in self.taken
        ]
        return lookup(df, self.terms, ["term"], how).selectExpr(
            *df.columns, *mass_exprs
        )

    def _cells(self, counts: DataFrame) -> _InferenceInput:
        term_counts = counts.select("story_id", "term", "occurrences")
        return _InferenceInput(self._with_masses(term_counts, "inner"), self._totals())

    def _learn(
        self, counts: DataFrame, e_step: Callable[[StoryBlocks], DataFrame]
    ) -> TopicModel:
        num_stories, num_rows = counts.agg(
            count_distinct("story_id"), count("*")
        ).first()
        if not num_stories:
            return self
        sum_exprs = [
            deterministic_sum(name).alias(name) for name in (*self.taken, "likelihood")
        ]
        size_expr = count("*").alias("size")
        checkpointer = IterationCheckpointer(counts.sparkSession)
        log_likelihoods = []
        with story_blocks(counts, num_rows) as blocks:
            while not _has_converged(log_likelihoods):
                observation = Observation()
                term_totals = (
                    union_by_name(e_step(blocks), self.terms)
                    .groupBy("term")
                    .agg(*sum_exprs)
                )
                terms = checkpointer.materialize(
                    term_totals.observe(observation, size_expr, *sum_exprs)
                )
                metrics = dict(observation.get)
                log_likelihoods.append(metrics["likelihood"])
                topic_totals = {topic: metrics[topic] for topic in self.taken}
                model = TopicModel(
                    terms.drop("likelihood"),
                    topic_totals,
                    metrics["size"],
                    self.stories + num_stories,
                )
                e_step = model.assignments
        return model


@dataclass(frozen=True)
class _InferenceInput:
    """Term counts joined with their per-topic masses, and the total mass of each topic."""

    rows: DataFrame
    totals: dict[str, float]

    def inferred(
        self, to_columns: Callable[[InferenceResult], dict], schema: str
    ) -> DataFrame:
        totals = self.totals

        def infer_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(to_columns(result))
                for result in infer_topics(batches, totals)
            )

        partitioned = self.rows.repartition("story_id").sortWithinPartitions(
            "story_id", "term"
        )
        return partitioned.mapInArrow(infer_partition, schema)


def _sum_topic_assignments(
    blocks: StoryBlocks, masses: DataFrame, totals: dict[str, float]
) -> DataFrame:
    return blocks.term_sums(
        masses, partial(assign_block, totals), [*totals, "likelihood"]
    )


def _has_converged(log_likelihoods: Sequence[float]) -> bool:
    if len(log_likelihoods) < MIN_ITERATIONS:
        return False
    # Skip the first likelihood, which comes from the initialization rather than a fitted model.
    gains = [current - previous for previous, current in pairwise(log_likelihoods[1:])]
    has_plateaued = gains[-1] <= CONVERGENCE_TOLERANCE * max(gains)
    if not has_plateaued and len(log_likelihoods) == MAX_ITERATIONS:
        logger.warning(
            "the topic model was still improving after %d passes", MAX_ITERATIONS
        )
    return has_plateaued or len(log_likelihoods) == MAX_ITERATIONS


def likely_words(counts: DataFrame, topics: int = NUM_TOPICS) -> DataFrame:
    """Fit a model and select each story's most probable terms under its topic mixture."""
    return select_top_terms(TopicModel.fit(counts, topics).scores(counts), col("score"))


def get_topic_term_weights(model: TopicModel) -> DataFrame:
    """Return the topic-term matrix as rows of ``topic`` (1-based), ``term`` and ``beta``."""
    exploded = model.weights().selectExpr(
        "term", "posexplode(weights) AS (place, beta)"
    )
    return exploded.selectExpr("place + 1 AS topic", "term", "beta")


def get_top_terms(weights: DataFrame, limit: int = TERMS_PER_TOPIC) -> DataFrame:
    """Return the top ``get_topic_term_weights`` rows per topic, breaking ties by ascending term."""
    top_terms = top_n_per_group(
        weights, ["topic"], [desc("beta"), "term"], limit, "term_rank"
    )
    return top_terms.select("topic", "term_rank", "term", "beta")


def compute_topic_mixtures(counts: DataFrame) -> DataFrame:
    """Fit a model and return one row per story and topic, flagging the ``dominant`` topic."""
    story_shares = TopicModel.fit(counts).shares(counts)
    topic = col("place") + 1
    return story_shares.selectExpr(
        "*", "posexplode_outer(shares) AS (place, topic_share)"
    ).select(
        "story_id",
        topic.alias("topic"),
        "topic_share",
        (topic == _dominant_topic()).alias("dominant"),
        col("known_terms").alias("story_terms"),
    )


def classify_stories(model: TopicModel, counts: DataFrame) -> DataFrame:
    """Infer each story's dominant ``topic`` from its in-vocabulary terms; null if it has none."""
    unseen_by_story = anti_join(counts, model.terms, "term").groupBy("story_id")
    unseen_counts = unseen_by_story.agg(F.sum("occurrences").alias("unseen_terms"))
    return (
        model.shares(counts)
        .join(unseen_counts, "story_id", "full")
        .fillna(0)
        .select(
            "story_id",
            _dominant_topic().alias("topic"),
            array_max("shares").alias("topic_share"),
            "known_terms",
            "unseen_terms",
        )
    )


def build_version_report(
    versions: Sequence[TopicModel], counts: DataFrame
) -> DataFrame:
    """Report each version's ``get_top_terms`` and perplexity on the first version's vocabulary."""
    test_counts = materialize(semi_join(counts, versions[0].terms, "term"))

    def summarize_version(version: int, model: TopicModel) -> DataFrame:
        return get_top_terms(get_topic_term_weights(model)).select(
            lit(version).alias("model_version"),
            "*",
            lit(model.stories).cast("long").alias("stories"),
            lit(model.size).cast("long").alias("vocabulary_size"),
            lit(model.perplexity(test_counts)).cast("double").alias("perplexity"),
        )

    return union_by_name(
        *(
            summarize_version(version, model)
            for version, model in enumerate(versions, 1)
        )
    )


def compare_topic_counts(
    train_counts: DataFrame,
    test_counts: DataFrame,
    topic_counts: Sequence[int] = CANDIDATE_TOPIC_COUNTS,
) -> DataFrame:
    """Report the held-out perplexity on in-vocabulary terms for each number of topics.

    The models are fitted concurrently.
    """
    spark = train_counts.sparkSession
    held_out = materialize(semi_join(test_counts, train_counts, "term"))
    num_stories, occurrences = held_out.agg(
        count_distinct("story_id"), F.sum("occurrences")
    ).first()
    if num_stories == 0:
        return create_small_df(spark, TOPIC_COUNT_REPORT_SCHEMA, [])

    def run_trial(topics: int) -> dict:
        model = TopicModel.fit(train_counts, topics)
        train_stats = dict(train_stories=model.stories, vocabulary_size=model.size)
        return dict(
            train_stats, topic_count=topics, perplexity=model.perplexity(held_out)
        )

    with ThreadPoolExecutor(len(topic_counts)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_trial), n)
            for n in topic_counts
        ]
    trials = [future.result() for future in futures]
    best_trial = min(
        trials, key=lambda trial: (trial["perplexity"], trial["topic_count"])
    )
    test_stats = dict(test_stories=num_stories, test_occurrences=occurrences)
    report_rows = [
        dict(trial, **test_stats, best=trial is best_trial) for trial in trials
    ]
    return create_small_df(spark, TOPIC_COUNT_REPORT_SCHEMA, report_rows)


def _dominant_topic() -> Column:
    return array_position("shares", array_max("shares")).cast("int")
