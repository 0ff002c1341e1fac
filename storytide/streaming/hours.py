"""Hourly readership, published once when each window closes, with corrections for late sessions.

Sessions are windowed by ``visit_start``, but the watermark is driven by ``exported_at``: a window
closes when any session is exported at or after its deadline. Until then, its distinct reads and
their counts are held in Spark's state store. The watermark emits the counts and evicts both.

Spark drops rows that arrive behind the watermark, so every read also takes a branch that bypasses
the stateful operators. Reads they could not count are appended to ``HOUR_CORRECTIONS``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from storytide.functions.dates import (
    EPOCH,
    date_to_key,
    to_event_time,
    interval,
    truncate_to_hour,
    timestamp_literal,
)
from storytide.operators.joins import anti_join, union_by_name
from storytide.operators.sessions import story_reads
from storytide.sources import tables
from storytide.sources.schemas import WEB_SESSIONS
from storytide.sources.scratch import materialize
from storytide.sources.store import Store
from storytide.streaming.feeds import Feed, get_batch_load_name, get_checkpoint_folder
from storytide.streaming.state import extend, record_batch_progress

# Time from the start of an hourly window until it closes.
WATERMARK_DELAY = timedelta(hours=4)

HOUR_STORY_KEY = ("window_start", "story_id")


def start_hours(
    store: Store, feed: Feed, deadline: timedelta = WATERMARK_DELAY
) -> StreamingQuery:
    """Append each window's final counts to ``CLOSED_HOURS`` when it closes.

    A session is late if it was exported at or after its window's deadline. An on-time session whose
    file arrives after the window has closed is also a correction, unless it duplicates one that was
    already counted. ``HOUR_PROGRESS`` records how much state each batch evicted.
    """
    is_on_time = col("exported_at") < col("window_start") + interval(deadline)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state only if all its rows are consumed, even on a replay.
        batch_df = materialize(
            batch_df.withColumn("day", date_to_key(col("window_start")))
        )
        load_name = get_batch_load_name(batch_id)
        was_open = col("window_start") > timestamp_literal(
            _get_last_evicted_hour(store, batch_id)
        )
        is_read = col("session_id").isNotNull()
        is_counted = is_on_time & was_open
        metrics = batch_df.agg(
            (F.max("exported_at") - interval(deadline)).alias("watermark"),
            count("punctual_sessions").alias("released_counts"),
            zeroifnull(F.sum("punctual_sessions")).alias("released_reads"),
            count_if(is_read & is_counted).alias("counted"),
            collect_set(when(is_read & ~is_counted, col("day"))).alias("late_days"),
        ).first()

        if metrics.released_counts:
            closed_counts = batch_df.filter("punctual_sessions > 0").select(
                *tables.CLOSED_HOURS.schema.names
            )
            extend(store, tables.CLOSED_HOURS, closed_counts, load_name)
        if metrics.counted:
            counted_sessions = (
                batch_df.filter(is_read & is_counted)
                .select("session_id", "day")
                .distinct()
            )
            extend(store, tables.HOUR_RECEIPTS, counted_sessions, load_name)
        if metrics.late_days:
            corrections = _find_unrecorded_reads(
                store,
                batch_df.filter(is_read & ~is_counted),
                is_on_time,
                metrics.late_days,
            )
            extend(store, tables.HOUR_CORRECTIONS, corrections, load_name)
        record_batch_progress(store, tables.HOUR_PROGRESS, batch_id, **metrics.asDict())

    sessions = feed.read(store.spark, WEB_SESSIONS)
    window_start = truncate_to_hour(col("visit_start")).alias("window_start")
    reads = story_reads(sessions, "exported_at")
    reads = reads.select(window_start, "story_id", "session_id", "exported_at")
    # Every session advances the watermark, even if it is late or has no reads.
    heartbeats = sessions.select("exported_at")
    # Spark uses the minimum of the two watermarks, so a future-dated visit closes no window early.
    watermarked_heartbeats = _add_watermark(heartbeats, col("exported_at"), deadline)
    stream_df = union_by_name(
        _aggregate_hourly_counts(
            union_by_name(reads.filter(is_on_time), heartbeats), deadline
        ),
        reads,
        watermarked_heartbeats,
    )
    return feed.start(
        stream_df.drop("moment"), process_batch, store, tables.CLOSED_HOURS
    )


def hourly_readership(store: Store) -> DataFrame:
    """Return ``punctual_sessions``, ``late_sessions`` and a ``closed`` flag per hour and story.

    Counts for open windows are read from the stream's checkpointed state.
    """
    count_dfs = [*_read_open_window_counts(store), store.read(tables.CLOSED_HOURS)]
    watermark = store.read(tables.HOUR_PROGRESS).agg(F.max("watermark")).scalar()
    # After a mid-batch stop, the checkpoint may still hold part of an already published count.
    grouped = union_by_name(*count_dfs, store.read(tables.HOUR_CORRECTIONS)).groupBy(
        *HOUR_STORY_KEY
    )
    return grouped.agg(
        zeroifnull(F.max("punctual_sessions")).alias("punctual_sessions"),
        count("session_id").alias("late_sessions"),
    ).withColumn("closed", col("window_start") <= watermark)


def _add_watermark(df: DataFrame, event_time: Column, deadline: timedelta) -> DataFrame:
    delay = f"{deadline.total_seconds()} seconds"
    return df.withColumn("moment", to_event_time(event_time)).withWatermark(
        "moment", delay
    )


def _aggregate_hourly_counts(
    reads_and_heartbeats: DataFrame, deadline: timedelta
) -> DataFrame:
    """Count sessions per hour and story, avoiding skew via session keys and partial aggregation."""
    watermarked = _add_watermark(
        reads_and_heartbeats, coalesce("window_start", "exported_at"), deadline
    )
    # Only an event-time filter is not pushed below the watermark, which must see the heartbeats.
    reads = watermarked.filter(
        col("moment").eqNullSafe(to_event_time(col("window_start")))
    )
    distinct_reads = reads.dropDuplicates(["moment", "session_id", "story_id"])
    return distinct_reads.groupBy("moment", *HOUR_STORY_KEY).agg(
        count("*").alias("punctual_sessions")
    )


def _get_last_evicted_hour(store: Store, batch_id: int) -> datetime:
    """Return the eviction cutoff before a batch. Each batch evicts by the prior one's watermark."""
    prior_progress = store.read(tables.HOUR_PROGRESS).filter(
        col("batch_id") < batch_id - 1
    )
    return max(prior_progress.agg(F.max("watermark")).first()[0] or EPOCH, EPOCH)


def _find_unrecorded_reads(
    store: Store, reads: DataFrame, is_on_time: Column, days: list[int]
) -> DataFrame:
    """Return the distinct reads of sessions not yet counted or recorded as corrections."""
    recorded = store.read(tables.HOUR_CORRECTIONS, days)
    if not reads.filter(is_on_time).isEmpty():
        recorded = union_by_name(recorded, store.read(tables.HOUR_RECEIPTS, days))
    distinct_reads = reads.select(*tables.HOUR_CORRECTIONS.schema.names).distinct()
    return anti_join(distinct_reads, recorded, "session_id")


def _read_open_window_counts(store: Store) -> list[DataFrame]:
    checkpoint_folder = get_checkpoint_folder(tables.CLOSED_HOURS)
    if not store.files.matching(f"{checkpoint_folder}/commits/[0-9]*"):
        return []
    state_df = store.spark.read.format("statestore").load(
        store.files.location(checkpoint_folder)
    )
    return [
        state_df.selectExpr(
            "key.window_start", "key.story_id", "value.count punctual_sessions"
        )
    ]
