"""Track trending topics as episodes that open, peak and close, instead of alerting every day.

Two streaming queries are chained. The first deduplicates sessions and counts new shares by city,
topic and day. It aggregates in batch mode, which can split skewed story keys as a stateful stream
cannot, so the second query receives one row per key regardless of share volume. The second query
keeps baselines and open episodes in Spark's state store, and uses event-time timeouts to close
episodes that receive no further shares.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    date_from_unix_date,
    from_json,
    isnotnull,
    lit,
    sort_array,
    struct,
    timestamp_millis,
    to_json,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import ArrayType

from storytide.functions.dates import key_to_date, parse_day
from storytide.jobs.upkeep import get_partition_values
from storytide.operators.alerts import CITY_TOPIC_KEY
from storytide.operators.audiences import filter_located_reads
from storytide.operators.joins import lookup, anti_join, union_by_name, filter_by_keys
from storytide.operators.sessions import (
    CITY_COLUMNS,
    EMPTY_DATE_RANGE,
    extract_story_shares,
)
from storytide.sources import tables
from storytide.sources.schemas import INT, LONG, TEXT, WEB_SESSIONS, build_struct
from storytide.sources.scratch import materialize, create_small_df
from storytide.sources.store import Store
from storytide.streaming import trends
from storytide.streaming.feeds import Feed, StreamChain, get_batch_load_name
from storytide.streaming.state import extend

# The first query publishes its counts here for the second, atomically, one subfolder per batch.
SHARE_COUNTS_FOLDER = "streams/share_counts"
SHARE_COUNTS_SCHEMA = build_struct(
    **dict.fromkeys(CITY_TOPIC_KEY, TEXT),
    days=ArrayType(INT),
    shares=ArrayType(LONG),
    first_day=INT,
    last_day=INT,
)


def start_episodes(store: Store, feed: Feed, keywords: DataFrame) -> StreamChain:
    """Start the queries that append 'opened', 'grew' and 'closed' events to ``EPISODE_EVENTS``.

    A day is complete once a session from a later day arrives. Late shares still count towards
    subsequent windows and baselines, but do not change stored events.
    """
    if not store.files.exists(SHARE_COUNTS_FOLDER):
        store.files.write_text(f"{SHARE_COUNTS_FOLDER}/_started", "")
    count_query = _start_share_count_stream(store, feed, keywords)
    if not feed.interval:
        count_query.awaitTermination()
    counts_source = Feed(
        store.files.location(SHARE_COUNTS_FOLDER), feed.interval, sys.maxsize
    )
    return StreamChain([count_query, _start_episode_stream(store, counts_source)])


def alert_episodes(store: Store) -> DataFrame:
    """Return one row per episode, treating the latest day as complete.

    ``closed_date`` is null while an episode is open.
    """
    days = store.splits(tables.LIVE_SHARES)
    last_day = parse_day(days[-1]) if days else EMPTY_DATE_RANGE.last
    episode_stats = struct("alert_days", "peak_date", "peak_observed", "peak_expected")
    events_by_episode = store.read(tables.EPISODE_EVENTS).groupBy(
        *CITY_TOPIC_KEY, "opened_date"
    )
    latest_df = events_by_episode.agg(F.max(episode_stats).alias("latest"))
    end_date = date_add("opened_date", col("latest.alert_days"))
    closed_date = when(end_date <= last_day, end_date).alias("closed_date")
    return latest_df.select(*CITY_TOPIC_KEY, "opened_date", "latest.*", closed_date)


def _start_share_count_stream(
    store: Store, feed: Feed, keywords: DataFrame
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_name = get_batch_load_name(batch_id)
        if store.files.exists(f"{SHARE_COUNTS_FOLDER}/{load_name}"):
            return
        deduped_df = materialize(batch_df.distinct())
        if not (days := get_partition_values(deduped_df, "visit_date")):
            return
        existing_df = filter_by_keys(
            store.read(tables.LIVE_SHARES, days), deduped_df, "session_id"
        )
        extend(
            store,
            tables.LIVE_SHARES,
            anti_join(deduped_df, existing_df, "session_id"),
            load_name,
        )

        stored_days = store.splits(tables.LIVE_SHARES)
        date_range = {
            "first_day": parse_day(stored_days[0]),
            "last_day": parse_day(stored_days[-1]),
        }
        counts_df = _aggregate_daily_shares(
            store.read(tables.LIVE_SHARES, loads=[load_name]), keywords
        )
        # Add a null-key heartbeat row so that event time advances even without shares.
        counts_df = union_by_name(
            counts_df, create_small_df(store.spark, SHARE_COUNTS_SCHEMA, [{}])
        )
        output_df = counts_df.withColumns(
            {name: unix_date(lit(day)) for name, day in date_range.items()}
        )
        temp_path = f"{SHARE_COUNTS_FOLDER}-drafts/{uuid.uuid4().hex}"
        output_df.write.parquet(store.files.location(temp_path))
        store.files.rename(temp_path, f"{SHARE_COUNTS_FOLDER}/{load_name}")

    sessions_df = feed.read(store.spark, WEB_SESSIONS)
    shares_df = filter_located_reads(extract_story_shares(sessions_df)).select(
        *tables.LIVE_SHARES.schema.names
    )
    # A day without shares must still complete the previous day, so add a date-only row for each day.
    stream_df = union_by_name(shares_df, sessions_df.select("visit_date"))
    return feed.start(stream_df, process_batch, store, tables.LIVE_SHARES)


def _aggregate_daily_shares(shares_df: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return sorted ``days`` and their ``shares`` counts as parallel arrays per city and topic."""
    story_counts_df = shares_df.groupBy("story_id", "visit_date", *CITY_COLUMNS).count()
    daily_df = (
        lookup(story_counts_df, keywords.select("story_id", "token"), ["story_id"])
        .groupBy(*CITY_TOPIC_KEY, unix_date(key_to_date("visit_date")).alias("days"))
        .agg(F.sum("count").alias("shares"))
    )
    daily_counts = sort_array(collect_list(struct("days", "shares"))).alias("daily")
    return (
        daily_df.groupBy(*CITY_TOPIC_KEY)
        .agg(daily_counts)
        .select(*CITY_TOPIC_KEY, "daily.days", "daily.shares")
    )


def _start_episode_stream(store: Store, counts_source: Feed) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize, even on a retry: Spark commits a batch's state only if every row is consumed.
        extend(
            store,
            tables.EPISODE_EVENTS,
            materialize(batch_df),
            get_batch_load_name(batch_id),
        )

    event_time = timestamp_millis(
        col("last_day").cast("long") * trends.DAY_MILLISECONDS
    )
    counts_df = counts_source.read(store.spark, SHARE_COUNTS_SCHEMA).select(
        when(isnotnull("token"), to_json(struct(*CITY_TOPIC_KEY))).alias("topic"),
        to_json(struct("last_day", "days", "shares", "first_day")).alias("counts"),
        event_time.alias("midnight"),
    )
    # Keep the watermark just before the latest day, which may get more data in the next batch.
    counts_by_topic = counts_df.withWatermark("midnight", "1 second").groupBy("topic")
    timeout_conf = GroupStateTimeout.EventTimeTimeout
    events_df = counts_by_topic.applyInPandasWithState(
        trends.follow_trend,
        trends.EVENT_SCHEMA,
        trends.STATE_SCHEMA,
        "append",
        timeout_conf,
    )
    date_columns = {
        name: date_from_unix_date(name) for name in ("opened_date", "peak_date")
    }
    topic = from_json("topic", build_struct(**dict.fromkeys(CITY_TOPIC_KEY, TEXT)))
    output_df = (
        events_df.withColumns({**date_columns, "topic": topic})
        .select("topic.*", "*")
        .drop("topic")
    )
    return counts_source.start(output_df, process_batch, store, tables.EPISODE_EVENTS)
