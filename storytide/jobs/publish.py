"""Publish datasets for dashboards and other teams. Each job reads back and returns its output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storytide.operators.facts import filter_latest_loads, deduplicate_facts
from storytide.operators.joins import lookup
from storytide.operators.readership import get_top_stories_by_place
from storytide.operators.stories import get_current_versions
from storytide.operators.terms import build_story_dimension
from storytide.sources import tables
from storytide.sources.daily_csv import read_daily_csv, write_daily_csv
from storytide.sources.store import Store


def publish_story_text(
    store: Store, metadata_df: DataFrame, stop_list: DataFrame
) -> DataFrame:
    """Overwrite the story dimension, keeping stories whose body yields no text."""
    store.overwrite(
        tables.STORY_TEXT,
        build_story_dimension(get_current_versions(metadata_df), stop_list),
    )
    return store.read(tables.STORY_TEXT)


def publish_topic_star(
    store: Store, facts_df: DataFrame, topics: DataFrame
) -> DataFrame:
    """Overwrite the table of facts joined to ranked topic words, keeping stories without topics."""
    topic_words_df = topics.select("story_id", "token", "word_rank")
    star_df = lookup(deduplicate_facts(facts_df), topic_words_df, ["story_id"], "left")
    store.overwrite(tables.TOPIC_STAR, star_df.select(*tables.TOPIC_STAR.schema.names))
    return store.read(tables.TOPIC_STAR)


def export_top_stories(facts_df: DataFrame, output_dir: str) -> DataFrame:
    """Export the top stories per place as daily CSV, overwriting the days in ``facts_df``."""
    top_stories_df = get_top_stories_by_place(filter_latest_loads(facts_df))
    write_daily_csv(top_stories_df, output_dir)
    return read_daily_csv(facts_df.sparkSession, output_dir, top_stories_df.schema)
