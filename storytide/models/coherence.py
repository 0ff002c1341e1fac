"""Topic coherence, measured by how often a topic's top terms co-occur in a story."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    least,
    lit,
    ln,
    sort_array,
    struct,
    when,
)

from storytide.operators.corpus import count_distinct_stories
from storytide.operators.joins import lookup
from storytide.sources.scratch import materialize

TERM_PAIR_COLUMNS = ("topic", "rank_a", "rank_b", "term_a", "term_b")


def compute_term_coherence(top_terms: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute normalized pointwise mutual information for each topic's ``topics.get_top_terms`` pairs.

    ``npmi`` ranges from -1, for terms that never co-occur in ``counts``, to 1. ``coherence`` is its
    mean per topic. Each topic has few pairs, and a story only generates the pairs it contains.
    """
    story_terms = materialize(
        lookup(counts.select("story_id", "term"), materialize(top_terms), ["term"])
    )
    doc_freqs = materialize(story_terms.groupBy("topic", "term_rank", "term").count())
    cooccurrences = (
        _build_term_pairs(story_terms, "story_id")
        .groupBy(*TERM_PAIR_COLUMNS)
        .agg(count("*").alias("stories_both"))
    )
    pairs = _build_term_pairs(doc_freqs)
    for side in "ab":
        side_freqs = doc_freqs.selectExpr(
            "topic", f"term AS term_{side}", f"count AS stories_{side}"
        )
        pairs = pairs.join(side_freqs, ["topic", f"term_{side}"])

    joint_count = col("stories_both")
    num_stories = count_distinct_stories(counts)
    expected_count = col("stories_a") / num_stories * col("stories_b")
    npmi = (
        when(joint_count == 0, -1.0)
        .when(joint_count == num_stories, 1.0)
        .otherwise(
            least(
                ln(joint_count / expected_count) / ln(num_stories / joint_count),
                lit(1.0),
            )
        )
    )
    scored = (
        pairs.join(cooccurrences, list(TERM_PAIR_COLUMNS), "left")
        .fillna(0)
        .withColumn("npmi", npmi)
    )
    return scored.withColumn("coherence", avg("npmi").over(Window.partitionBy("topic")))


def _build_term_pairs(terms: DataFrame, *group_columns: str) -> DataFrame:
    sorted_terms = sort_array(collect_list(struct("term_rank", "term"))).alias("listed")
    return (
        terms.groupBy(*group_columns, "topic")
        .agg(sorted_terms)
        .selectExpr("*", "posexplode(listed) AS (place, a)")
        .selectExpr(
            "topic", "a", "explode(slice(listed, place + 2, size(listed))) AS b"
        )
        .select("topic", "a.term_rank", "b.term_rank", "a.term", "b.term")
        .toDF(*TERM_PAIR_COLUMNS)
    )
