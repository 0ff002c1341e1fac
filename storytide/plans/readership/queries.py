"""Story readership reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from storytide.operators import readership
from storytide.operators.alerts import filter_latest_window
from storytide.operators.corpus import build_word_clouds
from storytide.operators.facts import filter_latest_loads
from storytide.operators.joins import lookup
from storytide.operators.sentiment import (
    compute_audience_sentiment,
    compute_sentiment_scores,
)
from storytide.operators.sessions import story_reads
from storytide.operators.spells import sessionize_reads
from storytide.operators.stories import (
    get_current_labels,
    get_current_versions,
    get_current_versions_for_ids,
)
from storytide.operators.terms import term_counts
from storytide.sources.inputs import Inputs
from storytide.sources.scratch import materialize

ADVISORS = readership.Audience(
    ["Financial Advisor"], "city", ["Hong Kong", "London", "New York"]
)


def advisor_reading_48h(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stories read by financial advisors in Hong Kong, London and New York in the last two days."""
    inputs = Inputs(spark, folder)
    reads = readership.get_audience_reads(
        filter_latest_window(inputs.sessions), inputs.reader_areas, ADVISORS
    )
    labels = get_current_labels(inputs.metadata, "headline", "primary_site")
    enriched = lookup(
        readership.rank_stories_by_city(reads), labels, ["story_id"], "left"
    )
    return enriched.select("city", *labels.columns, "readers", "city_rank")


def top_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most-read articles worldwide for each day."""
    inputs = Inputs(spark, folder)
    label_columns = ["headline", "primary_site", "published_at"]
    labels = get_current_labels(inputs.metadata, *label_columns, "story_type")
    articles = labels.filter(col("story_type") == "article").drop("story_type")
    most_read = readership.get_most_read_by_day(story_reads(inputs.sessions), articles)
    return most_read.select(
        "visit_date", "day_rank", *articles.columns, "readers", "countries"
    )


def top_articles_word_cloud(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily word cloud from the terms of the top articles, weighted by reader count."""
    inputs = Inputs(spark, folder)
    most_read = materialize(
        top_articles(spark, folder).select("visit_date", "story_id", "readers")
    )
    stories = get_current_versions_for_ids(inputs.metadata, most_read)
    return build_word_clouds(most_read, term_counts(stories, inputs.stop_list))


def month_to_date_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Count each story's month-to-date distinct readers for every day it was read."""
    return readership.count_month_to_date_readers(
        story_reads(Inputs(spark, folder).sessions)
    )


def readership_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact distinct counts at each rollup level, since the fact counts are not additive."""
    return readership.rollup_distinct_counts(
        story_reads(Inputs(spark, folder).sessions)
    )


def readership_by_published_date(spark: SparkSession, folder: str) -> DataFrame:
    """Break down daily readership by story publication date."""
    inputs = Inputs(spark, folder)
    published_dates = get_current_labels(inputs.metadata, "published_at")
    return readership.aggregate_by_published_date(
        story_reads(inputs.sessions), published_dates
    )


def readership_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's daily reach and the number of readers exclusive to that site."""
    inputs = Inputs(spark, folder)
    sites = get_current_labels(inputs.metadata, "primary_site")
    return readership.aggregate_by_site(story_reads(inputs.sessions), sites)


def story_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of story age at read time for each site."""
    inputs = Inputs(spark, folder)
    stories = get_current_labels(inputs.metadata, "primary_site", "published_at")
    return readership.estimate_age_quantiles(story_reads(inputs.sessions), stories)


def audience_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the sentiment of the stories read, by country and day."""
    inputs = Inputs(spark, folder)
    stories = get_current_versions(inputs.metadata)
    scores = compute_sentiment_scores(
        stories, inputs.stop_list, inputs.sentiment_lexicon
    )
    return compute_audience_sentiment(story_reads(inputs.sessions), scores)


def reading_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each visitor's reads, splitting on inactivity gaps longer than 30 minutes."""
    return sessionize_reads(story_reads(Inputs(spark, folder).sessions))


def city_rank_movers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute day-over-day story rank changes in each city from the production fact table."""
    return readership.compute_rank_changes(
        filter_latest_loads(Inputs(spark, folder).fact_history)
    )
