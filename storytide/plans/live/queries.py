"""Streaming queries, backfilled into a scratch store.

Each query replays a full input table through its stream in several batches, restarts the stream
for each batch, and returns the final state of the live table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, unix_date, unix_seconds, zeroifnull

from storytide.functions.dates import to_event_time, key_to_date
from storytide.functions.sums import uniform_hash_sql
from storytide.sources import tables
from storytide.sources.inputs import Inputs
from storytide.sources.store import Store
from storytide.streaming import catalogue as streams
from storytide.streaming.feeds import ReplayTable, replay, replay_together


def stream_story_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stories read in each session, exactly once despite duplicate deliveries."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    replay(inputs.sessions, streams.reads(store, inputs))
    return store.read(tables.LIVE_READS)


def stream_story_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the story fact table, updated incrementally as sessions arrive."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    replay(inputs.sessions, streams.facts(store, inputs))
    return streams.VIEWS["facts"](store)


def stream_city_readers_48h(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate readers by city and site over 48-hour sliding windows starting each midnight UTC."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    replay(inputs.sessions, streams.city_readers(store, inputs))
    return store.read(tables.LIVE_CITY_READERS).drop("sketch", "start_day")


def stream_new_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Return stories that are not yet stored, each with the first session that read it."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    replay(inputs.sessions, streams.new_stories(store, inputs))
    return streams.VIEWS["new_stories"](store)


def stream_topic_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trending topics in each city, updated incrementally as sessions arrive."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    replay(inputs.sessions, streams.alerts(store, inputs))
    return store.read(tables.LIVE_ALERTS)


def stream_story_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each story's topic words, updated incrementally as versions arrive in any order."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    replay(inputs.metadata, streams.keywords(store, inputs))
    return streams.VIEWS["keywords"](store)


def stream_closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly readers per story as emitted at window close, along with late arrivals."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    sessions = _build_event_time_backlog(inputs.sessions, "exported_at")
    replay_together([sessions], streams.hourly_readership(store, inputs))
    return streams.VIEWS["hourly_readership"](store)


def stream_alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each period of consecutive days in which a topic trended in a city, with its peak."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    # Add a hash-based fraction so that a batch boundary can fall within a day.
    replay_order = unix_date(key_to_date("visit_date")) + expr(
        uniform_hash_sql("session_id")
    )
    replay_together(
        [ReplayTable(inputs.sessions, replay_order)],
        streams.alert_episodes(store, inputs),
    )
    return streams.VIEWS["alert_episodes"](store)


def stream_read_story_match(spark: SparkSession, folder: str) -> DataFrame:
    """Join each read to its story metadata, regardless of which arrives first."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    sessions = _build_event_time_backlog(inputs.sessions, "exported_at")
    versions = _build_event_time_backlog(inputs.metadata, "published_at")
    replay_together([sessions, versions], streams.matched_reads(store, inputs))
    return streams.VIEWS["matched_reads"](store)


def _build_event_time_backlog(df: DataFrame, event_time_col: str) -> ReplayTable:
    return ReplayTable(df, zeroifnull(unix_seconds(to_event_time(col(event_time_col)))))
