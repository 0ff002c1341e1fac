"""Queries that ingest, restate, repair and publish tables, each using a scratch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from storytide.jobs import publish, upkeep
from storytide.jobs.archive import look_up_stories, publish_archive
from storytide.jobs.star import StarSchema, publish_star
from storytide.operators.facts import compute_place_rankings, deduplicate_facts
from storytide.operators.sessions import (
    get_date_range,
    summarize_deliveries,
    split_late_arrivals,
    story_reads,
)
from storytide.operators.stories import (
    PRECEDENCE_COLUMNS,
    deduplicate_by_precedence,
    get_current_labels,
)
from storytide.operators.terms import get_current_keywords
from storytide.sources import tables
from storytide.sources.inputs import Inputs
from storytide.sources.scratch import scratch_folder
from storytide.sources.session_export import read_session_export, write_session_export
from storytide.sources.store import Store


def session_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Export sessions as daily JSON partitions, ingest them and summarize each stored day."""
    sessions = Inputs(spark, folder).sessions
    store = Store.in_scratch(spark)
    export_path = scratch_folder(spark, "export")
    write_session_export(sessions, export_path)
    ingested_days = upkeep.ingest_sessions(
        store, export_path, *get_date_range(sessions)
    )
    return summarize_deliveries(
        read_session_export(spark, export_path, ingested_days),
        store.read(tables.SESSIONS),
    )


def late_session_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Store rankings for on-time sessions, restate them with late arrivals and report changes."""
    sessions = Inputs(spark, folder).sessions
    store = Store.in_scratch(spark)
    on_time_sessions, late_sessions = split_late_arrivals(sessions)
    store.overwrite(
        tables.RANKINGS, compute_place_rankings(story_reads(on_time_sessions))
    )
    return upkeep.restate_rankings(store, sessions, late_sessions)


def story_body_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert current metadata into the stored stories and return each with its merge action."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    latest_stories = deduplicate_by_precedence(
        inputs.body_history, ["job_number", *PRECEDENCE_COLUMNS]
    )
    store.overwrite(
        tables.MERGED_STORIES, latest_stories.withColumn("merge_action", lit("keep"))
    )
    next_job_number = inputs.body_history.agg(
        zeroifnull(F.max("job_number")) + 1
    ).first()[0]
    upkeep.merge_current_stories(store, inputs.metadata, next_job_number)
    return store.read(tables.MERGED_STORIES)


def fact_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair a copy of the production fact table, leaving one load per day and no duplicates."""
    store = Store.in_scratch(spark)
    store.overwrite(tables.FACTS, Inputs(spark, folder).fact_history)
    upkeep.repair_facts(store)
    return store.read(tables.FACTS)


def stop_list_keyword_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store keywords using the standard stop list, add the custom list and report the changes."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    standard_stop_words = inputs.standard_stop_words
    store.overwrite(
        tables.KEYWORDS, get_current_keywords(inputs.metadata, standard_stop_words)
    )
    return upkeep.refresh_keywords(
        store, inputs.metadata, standard_stop_words, inputs.stop_list
    )


def story_text_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the story dimension, with each story's cleaned text and topic list."""
    inputs = Inputs(spark, folder)
    return publish.publish_story_text(
        Store.in_scratch(spark), inputs.metadata, inputs.stop_list
    )


def story_topic_star(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the denormalized dashboard table, with one row per repaired fact and keyword."""
    inputs = Inputs(spark, folder)
    keywords = get_current_keywords(inputs.metadata, inputs.stop_list)
    return publish.publish_topic_star(
        Store.in_scratch(spark), inputs.fact_history, keywords
    )


def story_ordered_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up bodies and topics for the latest fact date in an archive sorted by story."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    publish_archive(store, inputs.metadata, inputs.stop_list)
    max_date_key = inputs.fact_history.agg(F.max("date_key")).first()[0]
    return look_up_stories(
        store, inputs.fact_history.filter(col("date_key") == max_date_key)
    )


def stored_topic_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each topic's daily reads and top story, using bucketed tables to avoid a join shuffle."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    keywords = get_current_keywords(inputs.metadata, inputs.stop_list)
    headlines = get_current_labels(inputs.metadata, "headline")
    publish_star(store, deduplicate_facts(inputs.fact_history), keywords, headlines)
    return StarSchema.open(store).topic_history()


def dashboard_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Export each location's daily top ten stories to CSV for dashboards and read them back."""
    facts = Inputs(spark, folder).fact_history
    return publish.export_top_stories(facts, scratch_folder(spark, "extract"))
