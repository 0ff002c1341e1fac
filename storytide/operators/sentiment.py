"""Lexicon-based sentiment scoring for stories and their audiences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lower,
    trim,
    when,
    zeroifnull,
)

from storytide.operators.joins import lookup, anti_join
from storytide.operators.sessions import VISITOR_COLUMN
from storytide.operators.terms import extract_body_words


def normalize_lexicon(lexicon: DataFrame) -> DataFrame:
    """Return one ``score`` per trimmed, lowercase ``word``, dropping words with conflicting scores."""
    by_word = lexicon.dropna().groupBy(trim(lower("word")).alias("word"))
    score_ranges = by_word.agg(
        F.min("score").alias("score"), F.max("score").alias("highest")
    )
    return score_ranges.filter("score = highest").drop("highest")


def compute_sentiment_scores(
    stories: DataFrame, stop_list: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Return each story's positive and negative word counts, total score and ``tone``."""
    # Remove stop words from the lexicon to avoid a second join on the much larger token table.
    scores = anti_join(normalize_lexicon(lexicon), stop_list, "word").withColumnRenamed(
        "word", "token"
    )
    score = col("score")
    sentiment = col("sentiment")
    totals = (
        lookup(extract_body_words(stories), scores, ["token"], "left")
        .groupBy("story_id")
        .agg(
            count_if(score > 0).alias("positive_words"),
            count_if(score < 0).alias("negative_words"),
            zeroifnull(F.sum(score)).alias("sentiment"),
        )
    )
    tone = (
        when(sentiment > 0, "positive")
        .when(sentiment < 0, "negative")
        .otherwise("neutral")
    )
    return totals.withColumn("tone", tone)


def compute_audience_sentiment(reads: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate ``compute_sentiment_scores`` output per day and country, weighted by reader count."""
    reader_counts = reads.groupBy("visit_date", "country", "story_id").agg(
        count_distinct(VISITOR_COLUMN).alias("readers")
    )
    readers = col("readers")
    sentiment = col("sentiment")
    total_reads = F.sum(readers)
    return (
        lookup(reader_counts, scores.select("story_id", "sentiment"), ["story_id"])
        .groupBy("visit_date", "country")
        .agg(
            total_reads.alias("story_reads"),
            (F.sum(readers * sentiment) / total_reads).alias("mean_sentiment"),
            (F.sum(when(sentiment > 0, readers).otherwise(0)) / total_reads).alias(
                "positive_share"
            ),
            (F.sum(when(sentiment < 0, readers).otherwise(0)) / total_reads).alias(
                "negative_share"
            ),
        )
    )
