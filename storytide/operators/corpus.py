"""Corpus-level term statistics. ``counts`` is the output of ``terms.term_counts``.

Most functions scan ``counts`` several times, so pass a stored or materialized table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    ln,
    spark_partition_id,
)

from storytide.operators.joins import lookup
from storytide.operators.ranking import with_row_number, top_n_per_group
from storytide.operators.terms import select_top_terms

# Terms that appear in more than this fraction of stories are too common to be informative.
STOP_WORD_CANDIDATE_SHARE = 0.25

COMPARISON_DECIMALS = 9
WORD_CLOUD_SIZE = 100
FREQUENT_TERM_SHARE = 0.001
SKETCH_MERGE_GROUPS = 256


def count_distinct_stories(df: DataFrame) -> Column:
    """Return the number of distinct stories in ``df`` as a scalar subquery."""
    return df.agg(count_distinct("story_id")).scalar()


def aggregate_term_totals(counts: DataFrame, *keys: str) -> DataFrame:
    """Compute document frequency (``stories``) and total ``occurrences`` per ``keys`` and term."""
    return counts.groupBy(*keys, "term").agg(
        count("*").alias("stories"), F.sum("occurrences").alias("occurrences")
    )


def assign_term_ids(counts: DataFrame) -> DataFrame:
    """Return ``aggregate_term_totals`` with a 1-based ``term_id``, by descending story count."""
    sort_order = [desc("stories"), desc("occurrences"), "term"]
    return with_row_number(aggregate_term_totals(counts), [], sort_order, "term_id")


def build_vocabulary_report(counts: DataFrame) -> DataFrame:
    """Return ``assign_term_ids`` with each term's story share and a stop word candidate flag."""
    story_share = col("stories") / count_distinct_stories(counts)
    terms = assign_term_ids(counts).select(
        "term_id", "term", "stories", "occurrences", story_share.alias("story_share")
    )
    return terms.withColumn(
        "stop_candidate", col("story_share") > STOP_WORD_CANDIDATE_SHARE
    )


def rarity(total_stories: Column, story_frequency: Column) -> Column:
    """Return the smoothed inverse document frequency (IDF) of a term."""
    return ln((total_stories + 1) / (story_frequency + 1))


def with_tfidf(counts: DataFrame) -> DataFrame:
    """Add each term's ``story_frequency`` and its smoothed, unnormalised ``tfidf``."""
    story_frequencies = counts.groupBy("term").agg(count("*").alias("story_frequency"))
    idf = rarity(count_distinct_stories(counts), col("story_frequency"))
    return lookup(counts, story_frequencies, ["term"]).withColumn(
        "tfidf", col("occurrences") * idf
    )


def distinctive_words(counts: DataFrame) -> DataFrame:
    """Select each story's topic words by TF-IDF score."""
    # Round so that equal scores such as 2 ln(x) and ln(x * x) tie despite floating-point error.
    return select_top_terms(with_tfidf(counts), F.round("tfidf", COMPARISON_DECIMALS))


def build_word_clouds(
    top_stories: DataFrame, counts: DataFrame, limit: int = WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the top terms in each day's ``top_stories``, weighting each story by ``readers``."""
    term_weights = (
        counts.join(top_stories, "story_id")
        .groupBy("visit_date", "term")
        .agg(expr("sum(occurrences * readers) AS weight"), count("*").alias("articles"))
    )
    top_terms = top_n_per_group(
        term_weights, ["visit_date"], [desc("weight"), "term"], limit, "place"
    )
    max_weight = F.max("weight").over(Window.partitionBy("visit_date"))
    return top_terms.drop("place").withColumn(
        "relative_size", col("weight") / max_weight
    )


def estimate_frequent_terms(
    terms: DataFrame, min_share: float = FREQUENT_TERM_SHARE
) -> DataFrame:
    """Return every ``token`` with at least ``min_share`` of the rows, and none below half that.

    Shuffles frequent-item sketches instead of the full vocabulary. A sketch of m items has an
    error below 3 / m of the total, so tracking 12 / min_share items keeps the error under
    0.25 * min_share, and a threshold of 0.75 * min_share separates the two cases. Sketches are
    merged in two stages so that no single task receives a sketch from every partition.
    """
    max_tracked = math.ceil(12 / min_share)
    max_candidates = math.ceil(2 / min_share)
    bucketed = terms.withColumn(
        "merge_group", spark_partition_id() % SKETCH_MERGE_GROUPS
    )
    partial_sketches = bucketed.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(token, {max_tracked})").alias("sketch"),
        count("*").alias("rows"),
    )
    # Combining zero sketches raises an error. Group by a constant so empty input yields no rows.
    merged_sketch = partial_sketches.groupBy(lit("corpus")).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("rows").alias("total_occurrences"),
    )
    estimates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_candidates})) AS (term, occurrences)",
        "total_occurrences",
    )
    return estimates.filter(
        col("occurrences") >= col("total_occurrences") * (0.75 * min_share)
    )
