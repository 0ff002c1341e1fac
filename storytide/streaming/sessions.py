"""Streaming queries over incoming web sessions."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.streaming import StreamingQuery

from storytide.functions.dates import date_to_key, format_day, parse_day
from storytide.functions.sketches import (
    estimate_distinct_readers,
    merge_sketches,
    build_reader_sketch,
)
from storytide.jobs.upkeep import get_partition_values
from storytide.operators.alerts import (
    CITY_TOPIC_KEY,
    count_new_topic_readers,
    detect_reading_alerts,
    window_start,
)
from storytide.operators.facts import (
    FACT_KEY,
    apply_count_deltas,
    compute_count_deltas,
    repartition_by_city_story,
    flag_added_dimensions,
    with_daily_rank,
    with_labels,
)
from storytide.operators.joins import lookup, union_by_name, filter_by_keys
from storytide.operators.sessions import (
    CITY_COLUMNS,
    VISITOR_COLUMN,
    DateRange,
    extract_story_dimensions,
    page_dimensions,
    aggregate_session_story_views,
    story_reads,
)
from storytide.sources import tables
from storytide.sources.schemas import WEB_SESSIONS
from storytide.sources.scratch import materialize
from storytide.sources.store import Store
from storytide.streaming.feeds import Feed, get_batch_load_name
from storytide.streaming.state import ChangeLog, bucket, extend

READER_WINDOW = "48 hours"
READER_WINDOW_SLIDE = "24 hours"

# A row with null counts is a tombstone that deletes earlier rows with the same key.
FACT_CHANGELOG = ChangeLog(tables.LIVE_FACTS, FACT_KEY)
LABEL_CHANGELOG = ChangeLog(tables.LIVE_FACT_LABELS, ["story_id"])
NEW_STORY_CHANGELOG = ChangeLog(tables.LIVE_NEW_STORIES, ["story_id"])

FIRST_SESSION_COLUMNS = ("first_visit_start", "first_session_id", "first_city")


def start_reads(store: Store, feed: Feed) -> StreamingQuery:
    """Append each session's story views to ``LIVE_READS``, skipping sessions already stored."""

    def process_batch(reads: DataFrame, batch_id: int) -> None:
        if get_batch_load_name(batch_id) in store.loads(tables.LIVE_READS):
            return
        views = materialize(aggregate_session_story_views(reads))
        # Duplicates of a session share its visit date, so only those partitions need checking.
        existing_views = store.read(
            tables.LIVE_READS, get_partition_values(views, "visit_date")
        )
        new_views = views.join(existing_views, "session_id", "left_anti").select(
            *views.columns
        )
        extend(store, tables.LIVE_READS, new_views, get_batch_load_name(batch_id))

    stream_df = story_reads(feed.read(store.spark, WEB_SESSIONS))
    return feed.start(stream_df, process_batch, store, tables.LIVE_READS)


def start_facts(
    store: Store, feed: Feed, reader_areas: DataFrame, labels: DataFrame
) -> StreamingQuery:
    """Incrementally maintain the story fact table returned by ``current_facts``.

    Each batch looks up the page dimensions already stored for its visitors and days, computes the
    count deltas, and upserts or deletes only the affected rows.
    """

    def process_batch(dimensions: DataFrame, batch_id: int) -> None:
        if get_batch_load_name(batch_id) in store.loads(tables.LIVE_PAGE_DIMENSIONS):
            return
        batch_dimensions = materialize(dimensions)
        days = get_partition_values(batch_dimensions, "visit_date")
        stored_dimensions = store.read(tables.LIVE_PAGE_DIMENSIONS, days)
        # Visitors and stories with no added rows yield no deltas, so false positives are harmless.
        prior_dimensions = filter_by_keys(
            stored_dimensions, batch_dimensions, VISITOR_COLUMN, exact=False
        )
        flagged = materialize(flag_added_dimensions(prior_dimensions, batch_dimensions))
        story_ids = materialize(
            extract_story_dimensions(flagged).select("story_id").distinct()
        )
        prior_facts = filter_by_keys(
            store.read(tables.LIVE_FACTS, days), story_ids, "story_id", exact=False
        )
        LABEL_CHANGELOG.replace(
            store, lookup(story_ids, labels, ["story_id"], "left"), batch_id
        )
        FACT_CHANGELOG.replace(
            store,
            apply_count_deltas(
                prior_facts, compute_count_deltas(flagged, reader_areas)
            ),
            batch_id,
        )
        # Write dimensions last: until they are stored, a replayed batch computes the same deltas.
        added_dimensions = flagged.filter("added").select(*batch_dimensions.columns)
        extend(
            store,
            tables.LIVE_PAGE_DIMENSIONS,
            added_dimensions,
            get_batch_load_name(batch_id),
        )

    dimensions = page_dimensions(feed.read(store.spark, WEB_SESSIONS)).dropna(
        subset="dim_value"
    )
    stream_df = dimensions.select(*tables.LIVE_PAGE_DIMENSIONS.schema.names)
    return feed.start(stream_df, process_batch, store, tables.LIVE_FACTS)


def current_facts(store: Store, days: Collection[str] | None = None) -> DataFrame:
    """Return the live story fact table, optionally limited to ``days``.

    Ranks are computed at read time, since one new reader can shift every rank for a location.
    Labels are stored once per story and joined last to keep them out of the shuffles.
    """
    changelog_df = store.read(tables.LIVE_FACTS, days)
    counts = FACT_CHANGELOG.latest(
        repartition_by_city_story(changelog_df, changelog_df.count())
    ).drop("revision")
    return with_labels(
        with_daily_rank(counts.filter("uvs IS NOT NULL")),
        LABEL_CHANGELOG.current(store),
    )


def start_city_readers(store: Store, feed: Feed, sites: DataFrame) -> StreamingQuery:
    """Maintain ``LIVE_CITY_READERS``: estimated distinct readers per sliding window, city and site.

    Each row holds a bounded-size sketch of its readers. Merging sessions into it is idempotent,
    and a late session can still update a window of any age.
    """
    group_columns = [
        "window_start",
        "window_end",
        *CITY_COLUMNS,
        "primary_site",
        "start_day",
    ]

    def process_batch(reads: DataFrame, _: int) -> None:
        window = F.window("visit_start", READER_WINDOW, READER_WINDOW_SLIDE)
        batch_sketches = materialize(
            lookup(reads, sites, ["story_id"], "left")
            .groupBy(window, *CITY_COLUMNS, "primary_site")
            .agg(
                build_reader_sketch().alias("sketch"),
                F.max("visit_start").alias("last_visit"),
            )
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
            .withColumn("start_day", date_to_key(col("window_start")))
        )
        days = get_partition_values(batch_sketches, "start_day")
        merged = (
            union_by_name(store.read(tables.LIVE_CITY_READERS, days), batch_sketches)
            .groupBy(*group_columns)
            .agg(
                merge_sketches("sketch").alias("sketch"),
                F.max("last_visit").alias("last_visit"),
            )
            .withColumn("readers", estimate_distinct_readers("sketch"))
        )
        store.replace_splits(tables.LIVE_CITY_READERS, merged, days)

    reads = story_reads(feed.read(store.spark, WEB_SESSIONS))
    stream_df = reads.select("visit_start", *CITY_COLUMNS, VISITOR_COLUMN, "story_id")
    return feed.start(stream_df, process_batch, store, tables.LIVE_CITY_READERS)


def start_new_stories(store: Store, feed: Feed, unstored: DataFrame) -> StreamingQuery:
    """Maintain ``NEW_STORY_CHANGELOG``: the first session to read each ``unstored`` story.

    ``unstored`` has one row per ``story_id``, with its ``headline`` and ``primary_site``.
    The output table doubles as the state: other stories are not tracked, and a batch upserts only
    stories that are new or for which it has an earlier session.
    """
    first_session = struct(*FIRST_SESSION_COLUMNS)

    def process_batch(reads: DataFrame, batch_id: int) -> None:
        earliest_reads = reads.groupBy("story_id").agg(
            F.min(first_session).alias("first")
        )
        candidates = materialize(
            earliest_reads.select("story_id", "first.*").join(unstored, "story_id")
        )
        existing_stories = NEW_STORY_CHANGELOG.current(store, wanted=candidates)
        existing_first_sessions = existing_stories.select(
            "story_id", first_session.alias("so_far")
        )
        is_new_or_earlier = col("so_far").isNull() | (first_session < col("so_far"))
        updates = materialize(
            candidates.join(existing_first_sessions, "story_id", "left").filter(
                is_new_or_earlier
            )
        )
        if not updates.isEmpty():
            NEW_STORY_CHANGELOG.replace(store, updates, batch_id)

    reads = story_reads(feed.read(store.spark, WEB_SESSIONS))
    stream_df = reads.select("story_id", "visit_start", "session_id", "city")
    return feed.start(
        stream_df.toDF("story_id", *FIRST_SESSION_COLUMNS),
        process_batch,
        store,
        tables.LIVE_NEW_STORIES,
    )


def start_topic_alerts(store: Store, feed: Feed, keywords: DataFrame) -> StreamingQuery:
    """Maintain ``LIVE_ALERTS``: topics with unusually high city readership in the latest window.

    Each batch appends the new readers per day, city and topic to both the daily counts and a
    running total. The significance test then reads only the window's two days and the totals,
    avoiding a scan of the full history.
    """

    def update_reader_counts(load_name: str, days: list[str]) -> None:
        prior_loads = set(store.loads(tables.LIVE_CITY_READS)) - {load_name}
        batch_reads = store.read(tables.LIVE_CITY_READS, days, [load_name])
        prior_reads = store.read(tables.LIVE_CITY_READS, days, prior_loads)
        new_reader_counts = count_new_topic_readers(batch_reads, prior_reads, keywords)
        extend(
            store, tables.LIVE_TOPIC_READERS, new_reader_counts, load_name, _sum_readers
        )
        daily_counts = store.read(tables.LIVE_TOPIC_READERS, loads=[load_name])
        totals = _sum_readers(daily_counts.drop("visit_date")).withColumn(
            "bucket", bucket(*CITY_COLUMNS)
        )
        extend(store, tables.LIVE_TOPIC_TOTALS, totals, load_name, _sum_readers)

    def process_batch(reads: DataFrame, batch_id: int) -> None:
        days = extend(
            store,
            tables.LIVE_CITY_READS,
            reads.distinct(),
            get_batch_load_name(batch_id),
        )
        if not days:
            return
        update_reader_counts(get_batch_load_name(batch_id), days)
        stored_days = store.splits(tables.LIVE_CITY_READS)
        date_range = DateRange(parse_day(stored_days[0]), parse_day(stored_days[-1]))
        window_days = [
            day
            for day in stored_days
            if day >= format_day(window_start(date_range.last))
        ]
        window_counts = store.read(
            tables.LIVE_TOPIC_READERS, window_days
        ).withColumnRenamed("readers", "new")
        counts = (
            union_by_name(window_counts, store.read(tables.LIVE_TOPIC_TOTALS))
            .groupBy(*CITY_TOPIC_KEY)
            .agg(
                F.sum("new").alias("observed"),
                expr("sum(readers) - sum(new) AS baseline"),
            )
        )
        alerts = detect_reading_alerts(counts, date_range).filter("alert")
        store.overwrite(
            tables.LIVE_ALERTS, alerts.select(*tables.LIVE_ALERTS.schema.names)
        )

    sessions = feed.read(store.spark, WEB_SESSIONS)
    reads = story_reads(sessions).select(*tables.LIVE_CITY_READS.schema.names)
    # A day without reads must still advance the window, so each day also gets a null-story row.
    stream_df = union_by_name(reads, sessions.select("visit_date"))
    return feed.start(stream_df, process_batch, store, tables.LIVE_ALERTS)


def _sum_readers(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*counts.drop("readers").columns).agg(
        F.sum("readers").alias("readers")
    )
