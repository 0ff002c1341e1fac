"""Poisson trend alerts: topics that are unusually frequent in a two-day window."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from storytide.functions.dates import format_day, key_to_date
from storytide.functions.poisson import poisson_tail
from storytide.operators.audiences import TASK_READS, filter_located_reads, with_topics
from storytide.operators.joins import semi_join, lookup
from storytide.operators.sessions import (
    CITY_COLUMNS,
    EMPTY_DATE_RANGE,
    VISITOR_COLUMN,
    DateRange,
    filter_date_range,
    get_date_range,
)
from storytide.operators.tasks import repartition_by_workload

WINDOW_DAYS = 2
WRITING_BASELINE_WINDOWS = 14

SIGNIFICANCE_LEVEL = 0.01
MIN_OBSERVED = 3
MIN_P_VALUE = 1e-12

CITY_TOPIC_KEY = (*CITY_COLUMNS, "token")


def window_start(last_day: date, num_windows: int = 1) -> date:
    """Return the first day of ``num_windows`` consecutive windows ending on ``last_day``."""
    return last_day - timedelta(num_windows * WINDOW_DAYS - 1)


def filter_latest_window(sessions: DataFrame) -> DataFrame:
    """Keep the sessions in the window that ends on the latest session date."""
    return filter_date_range(
        sessions, window_start(get_date_range(sessions).last), None
    )


def with_alerts(counts: DataFrame) -> DataFrame:
    """Add ``p_value`` and ``alert`` to rows with an ``observed`` and an ``expected`` count."""
    observed = col("observed")
    p_value = greatest(poisson_tail(observed, col("expected")), lit(MIN_P_VALUE))
    is_alert = (observed >= MIN_OBSERVED) & (col("p_value") < SIGNIFICANCE_LEVEL)
    return counts.withColumn("p_value", p_value).withColumn("alert", is_alert)


def topic_readers(
    reads: DataFrame, keywords: DataFrame, date_range: DateRange
) -> DataFrame:
    """Count distinct daily readers per city and topic.

    ``observed`` covers the latest window and ``baseline`` covers the days before it.
    """
    is_recent = col("visit_date") >= format_day(window_start(date_range.last))
    return (
        with_topics(
            filter_located_reads(reads),
            keywords,
            VISITOR_COLUMN,
            "visit_date",
            *CITY_COLUMNS,
        )
        .drop("story_id")
        .distinct()
        .groupBy(*CITY_TOPIC_KEY)
        .agg(
            count_if(is_recent).alias("observed"),
            count_if(~is_recent).alias("baseline"),
        )
    )


def count_new_topic_readers(
    new_reads: DataFrame, existing_reads: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Count ``readers`` per day, city and topic in ``new_reads`` but not in ``existing_reads``.

    Existing reads are reprocessed only for visitors with new reads on the same day and in that city.
    """
    reader_key = [VISITOR_COLUMN, "visit_date", *CITY_COLUMNS]
    incoming = filter_located_reads(new_reads).withColumn("new", lit(True))
    matched_existing = semi_join(existing_reads, incoming, *reader_key).withColumn(
        "new", lit(False)
    )
    topic_reads = lookup(
        incoming.unionByName(matched_existing),
        keywords.select("story_id", "token"),
        ["story_id"],
    )
    return (
        repartition_by_workload(
            topic_reads, new_reads.count(), TASK_READS, *reader_key, "token"
        )
        .groupBy(*reader_key, "token")
        .agg(bool_and("new").alias("new"))
        .filter("new")
        .groupBy("visit_date", *CITY_TOPIC_KEY)
        .agg(count("*").alias("readers"))
    )


def detect_reading_alerts(counts: DataFrame, date_range: DateRange) -> DataFrame:
    """Test the ``observed`` counts from ``topic_readers`` against their ``baseline``."""
    baseline_days = (window_start(date_range.last) - date_range.first).days
    candidates = counts.filter((col("observed") > 0) & lit(baseline_days > 0))
    expected = WINDOW_DAYS * col("baseline") / baseline_days
    return with_alerts(candidates.withColumn("expected", expected))


def get_last_publication_date(metadata: DataFrame) -> date:
    """Return the latest publication date, ignoring rows with a null ``story_id``."""
    stories = metadata.filter(col("story_id").isNotNull())
    return (
        stories.agg(F.max("published_at").cast("date")).first()[0]
        or EMPTY_DATE_RANGE.last
    )


def filter_recently_published(metadata: DataFrame, last_day: date) -> DataFrame:
    """Keep the story versions published in the writing alert's window or baseline period.

    A story's current version is its latest, so this filter cannot make an older version current.
    """
    first_day = window_start(last_day, WRITING_BASELINE_WINDOWS + 1)
    return metadata.filter(col("published_at") >= lit(first_day).cast("timestamp_ntz"))


def detect_writing_alerts(keywords: DataFrame, last_day: date) -> DataFrame:
    """Test each topic's story count in the latest window against its baseline.

    ``keywords`` must have ``published_at`` and cover the ``filter_recently_published`` stories.
    """
    is_recent = col("published_at").cast("date") >= window_start(last_day)
    counts = keywords.groupBy("token").agg(
        count_if(is_recent).alias("observed"), count_if(~is_recent).alias("baseline")
    )
    expected = col("baseline") / WRITING_BASELINE_WINDOWS
    return with_alerts(
        counts.filter(col("observed") > 0).withColumn("expected", expected)
    )


def backfill_sharing_alerts(
    shares: DataFrame, keywords: DataFrame, date_range: DateRange
) -> DataFrame:
    """Return the topic sharing alerts that would have fired on each past day.

    A day's shares count only toward the windows ending on that day and the next. No other day
    can raise an alert for them, which avoids a cross join with the calendar.
    """
    daily_shares = (
        filter_located_reads(shares)
        .groupBy("visit_date", *CITY_COLUMNS, "story_id")
        .agg(count_distinct("session_id").alias("shares"))
        .withColumn("day", key_to_date("visit_date"))
    )
    window_counts = (
        lookup(daily_shares, keywords.select("story_id", "token"), ["story_id"])
        .withColumn("age", explode(sequence(lit(0), lit(WINDOW_DAYS - 1))))
        .groupBy(date_add("day", "age").alias("alert_date"), *CITY_TOPIC_KEY)
        .agg(
            F.sum("shares").alias("observed"),
            F.sum(when(col("age") == 0, col("shares")).otherwise(0)).alias("that_day"),
        )
    )
    running_total = F.sum("that_day").over(
        Window.partitionBy(*CITY_TOPIC_KEY).orderBy("alert_date")
    )
    baseline_days = datediff("alert_date", lit(date_range.first)) - (WINDOW_DAYS - 1)
    candidates = (
        window_counts.withColumn("earlier", running_total - col("observed"))
        .filter((baseline_days > 0) & (col("alert_date") <= date_range.last))
        .withColumn("expected", try_divide(WINDOW_DAYS * col("earlier"), baseline_days))
    )
    return with_alerts(candidates).filter("alert").drop("that_day", "earlier", "alert")
