"""Sessionize each visitor's page views into reading spells by inactivity, across visits and days.

A shared cookie can cause heavy skew, so a visitor's views are never all sorted together. Views are
grouped into time buckets as long as the timeout, so all views in a bucket belong to the same spell.
Only each bucket's first and last view go through Spark's session windows, which merge the buckets
into exact spells.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    expr,
    floor,
    inline,
    sequence,
    session_window,
    struct,
)

from storytide.functions.dates import EPOCH, seconds_between, timestamp_literal
from storytide.operators.joins import lookup
from storytide.operators.sessions import HIT_TIME_EXPR, VISITOR_COLUMN
from storytide.sources.scratch import materialize

INACTIVITY_TIMEOUT = timedelta(minutes=30)

SPELL_KEY = (VISITOR_COLUMN, "spell_start", "spell_end")


def sessionize_reads(
    reads: DataFrame, timeout: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Aggregate ``sessions.story_reads`` output into one row per visitor and spell.

    A pause longer than ``timeout`` ends a spell. Each row has the first and last view times, distinct
    counts of ``page_views``, ``sessions`` and ``stories``, and the smallest story id read at the start
    of the spell as ``entry_story_id``.
    """
    timeout_seconds, remainder = divmod(timeout, timedelta(seconds=1))
    if timeout_seconds < 1 or remainder:
        raise ValueError("the pause must be a whole number of seconds")

    def time_bucket(time_col: str) -> Column:
        origin = timestamp_literal(EPOCH.replace(year=1))
        return floor(seconds_between(origin, col(time_col)) / timeout_seconds)

    event_time = expr(HIT_TIME_EXPR).alias("moment")
    events = reads.select(
        VISITOR_COLUMN, "session_id", "hit_position", "story_id", event_time
    )
    views = materialize(events).withColumn("slice", time_bucket("moment"))
    view = struct("moment", "story_id")
    buckets = views.groupBy(VISITOR_COLUMN, "slice").agg(
        array(F.min(view), F.max(view)).alias("ends")
    )
    boundary_views = buckets.select(VISITOR_COLUMN, inline("ends"))
    spells = boundary_views.groupBy(
        VISITOR_COLUMN, session_window("moment", f"{timeout_seconds} seconds")
    ).agg(
        F.min("moment").alias("spell_start"),
        F.max("moment").alias("spell_end"),
        F.min(view)["story_id"].alias("entry_story_id"),
    )
    spell_buckets = explode(
        sequence(time_bucket("spell_start"), time_bucket("spell_end"))
    )
    spell_views = lookup(
        views, spells.withColumn("slice", spell_buckets), [VISITOR_COLUMN, "slice"]
    )
    spell_stats = spell_views.groupBy(*SPELL_KEY, "entry_story_id").agg(
        count_distinct("session_id", "hit_position").alias("page_views"),
        count_distinct("session_id").alias("sessions"),
        count_distinct("story_id").alias("stories"),
    )
    return spell_stats.select(
        *SPELL_KEY, "page_views", "sessions", "stories", "entry_story_id"
    )
