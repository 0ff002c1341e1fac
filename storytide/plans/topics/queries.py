"""Reports and alerts on topics. A story's topics are its most frequent terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storytide.operators import alerts, audiences, keyword_graph
from storytide.operators.facts import get_known_area_reads
from storytide.operators.readership import Audience, get_audience_reads
from storytide.operators.sessions import (
    get_date_range,
    page_dimensions,
    story_reads,
    extract_story_shares,
)
from storytide.operators.stories import (
    get_current_versions,
    get_current_versions_for_ids,
)
from storytide.operators.terms import get_current_keywords, frequent_words, term_counts
from storytide.plans.readership.queries import ADVISORS
from storytide.sources import tables
from storytide.sources.inputs import Inputs
from storytide.sources.scratch import materialize
from storytide.sources.store import Store

FINANCE_STAFF = Audience(["Finance", "Accounting"], "country", ["Germany", "Japan"])
HUB_CITIES = [
    ("Hong Kong", "Hong Kong"),
    ("United Kingdom", "London"),
    ("United States", "New York"),
]


def common_topics_across_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Find topics common to advisors in Hong Kong, London and New York over the last two days."""
    inputs = Inputs(spark, folder)
    recent_sessions = alerts.filter_latest_window(inputs.sessions)
    reads = materialize(
        get_audience_reads(recent_sessions, inputs.reader_areas, ADVISORS)
    )
    return audiences.find_topics_in_all_cities(
        reads, _get_keywords_for_reads(inputs, reads), ADVISORS.places
    )


def trending_topics_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the topics read by finance and accounting professionals in Germany and Japan."""
    inputs = Inputs(spark, folder)
    reads = materialize(
        get_audience_reads(inputs.sessions, inputs.reader_areas, FINANCE_STAFF)
    )
    return audiences.compare_topics_by_country(
        reads, _get_keywords_for_reads(inputs, reads), FINANCE_STAFF.places
    )


def area_topic_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each functional area's affinity for each topic, relative to other known readers."""
    inputs = Inputs(spark, folder)
    reads = get_known_area_reads(page_dimensions(inputs.sessions), inputs.reader_areas)
    return audiences.compute_area_affinities(reads, _get_keywords(inputs))


def city_topic_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return city pairs whose top 20 topics overlap, with the topics they have in common."""
    inputs = Inputs(spark, folder)
    top_topics = audiences.get_top_city_topics(
        story_reads(inputs.sessions), _get_keywords(inputs)
    )
    return audiences.compute_city_overlaps(top_topics)


def hub_topic_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top topics each city has in common with Hong Kong, London and New York."""
    inputs = Inputs(spark, folder)
    top_topics = audiences.get_top_city_topics(
        story_reads(inputs.sessions), _get_keywords(inputs)
    )
    return audiences.compute_hub_overlaps(top_topics, HUB_CITIES)


def topic_reach_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each topic's trailing 1-, 2- and 7-day reach from stored daily sketches."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    sketches = audiences.build_daily_topic_sketches(
        story_reads(inputs.sessions), _get_keywords(inputs)
    )
    store.overwrite(tables.TOPIC_READER_SKETCHES, sketches)
    return audiences.estimate_trailing_reach(store.read(tables.TOPIC_READER_SKETCHES))


def topic_reading_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Run a Poisson test on reader counts per topic and city for the last two days."""
    inputs = Inputs(spark, folder)
    date_range = get_date_range(inputs.sessions)
    readers = alerts.topic_readers(
        story_reads(inputs.sessions), _get_keywords(inputs), date_range
    )
    return alerts.detect_reading_alerts(readers, date_range)


def topic_writing_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Run a Poisson test on the number of stories published per topic in the last two days."""
    inputs = Inputs(spark, folder)
    last_date = alerts.get_last_publication_date(inputs.metadata)
    stories = get_current_versions(
        alerts.filter_recently_published(inputs.metadata, last_date)
    )
    counts = term_counts(stories, inputs.stop_list, ["story_id", "published_at"])
    return alerts.detect_writing_alerts(frequent_words(counts), last_date)


def topic_sharing_alert_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill daily alerts for topics with an unusually high share count in a city."""
    inputs = Inputs(spark, folder)
    shares = extract_story_shares(inputs.sessions)
    return alerts.backfill_sharing_alerts(
        shares, _get_keywords(inputs), get_date_range(inputs.sessions)
    )


def topic_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Return keyword pairs that co-occur in at least two stories."""
    return keyword_graph.compute_keyword_pairs(
        materialize(_get_keywords(Inputs(spark, folder)))
    )


def related_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Find each story's top three related stories by keyword overlap (at least two keywords)."""
    return keyword_graph.find_related_stories(
        materialize(_get_keywords(Inputs(spark, folder)))
    )


def topic_word_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster keywords by linking each one to its nearest neighbor."""
    return keyword_graph.cluster_keywords(
        materialize(_get_keywords(Inputs(spark, folder)))
    )


def _get_keywords(inputs: Inputs) -> DataFrame:
    return get_current_keywords(inputs.metadata, inputs.stop_list).select(
        "story_id", "token"
    )


def _get_keywords_for_reads(inputs: Inputs, reads: DataFrame) -> DataFrame:
    """Extract keywords only for the stories in ``reads``, to avoid cleaning the whole corpus."""
    stories = get_current_versions_for_ids(inputs.metadata, reads)
    return frequent_words(term_counts(stories, inputs.stop_list))
