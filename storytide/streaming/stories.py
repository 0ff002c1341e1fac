"""Streaming query over incoming story versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    lit,
    struct,
    to_date,
    trunc,
)
from pyspark.sql.streaming import StreamingQuery

from storytide.jobs.upkeep import get_partition_values
from storytide.operators.joins import semi_join, filter_by_keys
from storytide.operators.stories import (
    PRECEDENCE_COLUMNS,
    deduplicate_by_precedence,
    repartition_stories,
)
from storytide.operators.terms import frequent_words, term_counts
from storytide.sources import tables
from storytide.sources.schemas import STORY_METADATA
from storytide.sources.scratch import materialize
from storytide.sources.store import Store
from storytide.streaming.feeds import Feed, get_batch_load_name
from storytide.streaming.state import ChangeLog, extend

UNDATED_PARTITION = "undated"
# A version without terms writes one null-token row as a tombstone for the story's earlier keywords.
KEYWORD_CHANGELOG = ChangeLog(tables.LIVE_KEYWORDS, ["story_id"])


def start_keywords(store: Store, feed: Feed, stop_list: DataFrame) -> StreamingQuery:
    """Maintain ``live_keywords``: the keywords of each story's highest-precedence version so far.

    Superseding versions and their keywords are appended. A narrow index of publish dates resolves
    nearly all comparisons; a stored body is read only to break a tie on the publish date.
    """

    def process_batch(versions: DataFrame, batch_id: int) -> None:
        load_name = get_batch_load_name(batch_id)
        if load_name in store.loads(tables.LIVE_STORY_DATES):
            return
        newer_versions = materialize(_find_newer_versions(store, versions))
        if newer_versions.isEmpty():
            return
        dates = newer_versions.select("story_id", "published_at")
        keywords = frequent_words(
            term_counts(repartition_stories(newer_versions), stop_list)
        )
        KEYWORD_CHANGELOG.replace(
            store, dates.join(keywords, "story_id", "left"), batch_id
        )
        extend(store, tables.LIVE_STORY_VERSIONS, newer_versions, load_name)
        # Write the index last: until it has this batch, a replay finds the same newer versions.
        extend(
            store, tables.LIVE_STORY_DATES, dates, load_name, _get_latest_publish_dates
        )

    stream_df = feed.read(store.spark, STORY_METADATA)
    return feed.start(stream_df, process_batch, store, tables.LIVE_KEYWORDS)


def live_keywords(store: Store) -> DataFrame:
    """Return the keywords and publish date of each story's highest-precedence version so far."""
    return KEYWORD_CHANGELOG.current(store).filter("token IS NOT NULL")


def _find_newer_versions(store: Store, versions: DataFrame) -> DataFrame:
    """Return each story's best incoming version with its ``week``, if it supersedes the stored one."""
    week_start = date_format(trunc(to_date("published_at"), "week"), "yyyyMMdd")
    date_index = filter_by_keys(
        store.read(tables.LIVE_STORY_DATES), versions, "story_id"
    )
    stored_dates = _get_latest_publish_dates(date_index).select(
        "story_id", struct("published_at").alias("old")
    )
    # Inside a struct, a null date compares as the earliest.
    new_date = struct("published_at")
    old_date = col("old")
    candidates = materialize(
        deduplicate_by_precedence(versions, PRECEDENCE_COLUMNS)
        .join(stored_dates, "story_id", "left")
        .filter(old_date.isNull() | (new_date >= old_date))
        .withColumns(
            {
                "week": coalesce(week_start, lit(UNDATED_PARTITION)),
                "tied": new_date == old_date,
            }
        )
    )

    tied_candidates = candidates.filter("tied")
    stored_versions = store.read(
        tables.LIVE_STORY_VERSIONS, get_partition_values(tied_candidates, "week")
    )
    tied_stored_versions = semi_join(
        stored_versions, tied_candidates, "story_id"
    ).withColumn("stored", lit(True))
    combined = candidates.withColumn("stored", lit(False)).unionByName(
        tied_stored_versions, True
    )
    deduplicated = deduplicate_by_precedence(
        combined, [*PRECEDENCE_COLUMNS, "stored", "week"]
    )
    return deduplicated.filter("NOT stored").drop("stored")


def _get_latest_publish_dates(dates: DataFrame) -> DataFrame:
    return dates.groupBy("story_id").agg(F.max("published_at").alias("published_at"))
