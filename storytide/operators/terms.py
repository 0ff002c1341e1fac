"""Extract tokens, term counts and keywords from HTML story bodies.

Current versions are already partitioned by story, and every step here preserves that partitioning:
as long as the stop list is small enough to broadcast, tokens are never shuffled. Each task holds
the terms of all its stories, so pass stored stories through ``stories.repartition_stories`` first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    length,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from storytide.functions.markup import join_paragraphs, paragraph_text, paragraphs
from storytide.functions.text import clean_text, words
from storytide.operators.joins import lookup
from storytide.operators.ranking import top_n_per_group
from storytide.operators.stories import get_current_versions

# A term is a token of at least three characters; a story has up to six topic words.
MIN_TERM_LENGTH = 3
TOPIC_WORDS_LIMIT = 6
TOPIC_SEPARATOR = ", "

STORY_KEY = ("story_id",)


def extract_body_words(
    stories: DataFrame, keys: Sequence[str] = STORY_KEY, join_words: bool = True
) -> DataFrame:
    """Explode each cleaned ``body`` into one row per word: ``keys``, ``token_position``, ``token``.

    A body with no words yields one row with a null token. See ``clean_text`` for ``join_words``.
    """
    return text_words(stories, keys, paragraph_text(col("body")), join_words)


def extract_body_tokens(
    stories: DataFrame,
    stop_list: DataFrame,
    keys: Sequence[str] = STORY_KEY,
    join_words: bool = True,
) -> DataFrame:
    """Return the output of ``extract_body_words`` without null tokens or stop words."""
    tokens = extract_body_words(stories, keys, join_words).filter(
        col("token").isNotNull()
    )
    return lookup(tokens, stop_list.selectExpr("word AS token"), ["token"], "left_anti")


def filter_terms(tokens: DataFrame) -> DataFrame:
    """Keep tokens with at least ``MIN_TERM_LENGTH`` characters."""
    return tokens.filter(length("token") >= MIN_TERM_LENGTH)


def term_counts(
    stories: DataFrame, stop_list: DataFrame, keys: Sequence[str] = STORY_KEY
) -> DataFrame:
    """Build a sparse document-term matrix of ``occurrences``, grouped by ``keys`` and ``term``."""
    return count_terms(extract_body_tokens(stories, stop_list, keys), keys)


def count_terms(tokens: DataFrame, keys: Sequence[str] = STORY_KEY) -> DataFrame:
    """Compute ``term_counts`` from the output of ``extract_body_tokens``."""
    by_term = filter_terms(tokens).groupBy(*keys, col("token").alias("term"))
    return by_term.agg(count("*").alias("occurrences"))


def select_top_terms(
    terms: DataFrame,
    score: Column,
    keys: Sequence[str] = STORY_KEY,
    limit: int = TOPIC_WORDS_LIMIT,
) -> DataFrame:
    """Return each story's top-scoring terms as ``token`` and ``word_rank``; ties sort by term."""
    top_terms = top_n_per_group(terms, keys, [score.desc(), "term"], limit, "word_rank")
    return top_terms.withColumnRenamed("term", "token")


def frequent_words(counts: DataFrame, keys: Sequence[str] = STORY_KEY) -> DataFrame:
    """Select the most frequent terms in the output of ``term_counts`` as topic words."""
    return select_top_terms(counts, col("occurrences"), keys)


def get_current_term_counts(metadata: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Return ``term_counts`` for the current version of each story."""
    return term_counts(get_current_versions(metadata), stop_list)


def get_current_keywords(metadata: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Return the most frequent terms of each current story version, used as topics in all reports."""
    return frequent_words(get_current_term_counts(metadata, stop_list))


def keyword_changes(old_keywords: DataFrame, new_keywords: DataFrame) -> DataFrame:
    """Diff two keyword tables, labelling keywords found in only one as 'removed' or 'added'."""
    join_keys = ["story_id", "token"]
    before = old_keywords.select(
        *join_keys, struct("occurrences", "word_rank").alias("old")
    )
    after = new_keywords.select(
        *join_keys, struct("occurrences", "word_rank").alias("new")
    )
    changed = before.join(after, join_keys, "full").filter("old IS NULL OR new IS NULL")
    change_type = (
        when(col("old").isNull(), "added").otherwise("removed").alias("change_type")
    )
    return changed.withColumn("word", coalesce("old", "new")).select(
        *join_keys, change_type, "word.*"
    )


def collect_ordered_list(value_col: str, position_col: str) -> Column:
    """Aggregate each group's ``value_col`` into an array ordered by ``position_col``."""
    return sort_array(collect_list(struct(position_col, value_col)))[value_col]


def build_story_dimension(stories: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Build the story dimension, concatenating tokens as ``story_text`` and keywords as ``topics``."""
    occurrences = count("*").over(Window.partitionBy("story_id", "token"))
    term_sort_key = when(
        length("token") >= MIN_TERM_LENGTH, struct(-col("occurrences"), "token")
    )
    keywords = F.slice(sort_array(collect_set(term_sort_key)), 1, TOPIC_WORDS_LIMIT)[
        "token"
    ]
    story_texts = (
        extract_body_tokens(stories, stop_list)
        .withColumn("occurrences", occurrences)
        .groupBy("story_id")
        .agg(
            array_join(collect_ordered_list("token", "token_position"), " ").alias(
                "story_text"
            ),
            count("*").alias("token_count"),
            nullif(array_join(keywords, TOPIC_SEPARATOR), lit("")).alias("topics"),
        )
    )
    labels = stories.select("story_id", "primary_site", "published_at", "headline")
    return labels.join(story_texts, "story_id", "left").fillna(0, "token_count")


def find_stories_without_terms(
    stories: DataFrame, stop_list: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return stories with no terms; ``reason`` identifies the first stage that produced no text."""
    parsed = stories.select(*keys, paragraphs(col("body")).alias("contents"))
    with_paragraph_count = parsed.withColumn("paragraphs", array_size("contents"))
    tokens = text_words(
        with_paragraph_count, [*keys, "paragraphs"], join_paragraphs(col("contents"))
    )
    stop_words = stop_list.selectExpr("word AS token", "true AS stopped").distinct()
    token_stats = (
        lookup(tokens, stop_words, ["token"], "left")
        .groupBy(*keys, "paragraphs")
        .agg(
            count("token").alias("words"),
            F.max(when(col("stopped").isNull(), length("token"))).alias("longest"),
        )
    )
    reason = (
        when(col("paragraphs").isNull(), "no_body")
        .when(col("paragraphs") == 0, "no_paragraphs")
        .when(col("words") == 0, "no_words")
        .when(col("longest").isNull(), "only_stop_words")
        .when(col("longest") < MIN_TERM_LENGTH, "only_short_words")
    )
    return token_stats.select(*keys, reason.alias("reason")).filter(
        col("reason").isNotNull()
    )


def text_words(
    df: DataFrame, keys: Sequence[str], text: Column, join_words: bool = True
) -> DataFrame:
    """Tokenize a plain-text column, with the same output schema as ``extract_body_words``."""
    tokenized = df.select(*keys, words(clean_text(text, join_words)).alias("words"))
    # With a non-outer explode, Catalyst would infer a non-empty filter that cleans each text again.
    exploded = tokenized.selectExpr(*keys, "posexplode_outer(words) AS (place, token)")
    return exploded.selectExpr(*keys, "place + 1 AS token_position", "token")
