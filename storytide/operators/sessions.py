"""Flatten nested sessions into rows of reads, shares and accounts."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, count_distinct, expr

from storytide.functions.dates import format_day, key_to_date, parse_day

# Hit types, and the indexes of the custom dimensions that hold the story id and account id.
PAGE_HIT = "PAGE"
SOCIAL_HIT = "SOCIAL"
STORY_DIMENSION_INDEX = 7
ACCOUNT_DIMENSION_INDEX = 59

# Each day's data is loaded at 09:00 the following day.
LOAD_DELAY = "INTERVAL 33 HOURS"

HIT_TIME_EXPR = "visit_start + coalesce(hit_ms, 0) * INTERVAL 1 MILLISECOND"

VISITOR_COLUMN = "full_visitor_id"
CITY_COLUMNS = ("country", "city")
PLACE_COLUMNS = (*CITY_COLUMNS, "latitude", "longitude")


class DateRange(NamedTuple):
    """An inclusive range of calendar days from ``first`` to ``last``."""

    first: date
    last: date


# Placeholder range for an empty table, where any range selects no rows.
EMPTY_DATE_RANGE = DateRange(date(1970, 1, 1), date(1970, 1, 1))


def get_date_range(df: DataFrame) -> DateRange:
    """Collect the min and max ``visit_date``, so later scans can use them for partition pruning."""
    min_date, max_date = df.agg(F.min("visit_date"), F.max("visit_date")).first()
    return (
        DateRange(parse_day(min_date), parse_day(max_date))
        if min_date
        else EMPTY_DATE_RANGE
    )


def filter_date_range(
    df: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter rows to an inclusive ``visit_date`` range; None leaves that end unbounded."""
    if start_date is not None:
        df = df.filter(col("visit_date") >= format_day(start_date))
    if end_date is not None:
        df = df.filter(col("visit_date") <= format_day(end_date))
    return df


def split_late_arrivals(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sessions into on-time and late-arriving, relative to their day's load time."""
    load_time = key_to_date("visit_date").cast("timestamp_ntz") + expr(LOAD_DELAY)
    is_late = col("exported_at") > load_time
    return sessions.filter(~is_late), sessions.filter(is_late)


def flatten_hits(sessions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per custom dimension of each hit, with the session and location columns.

    Exploding twice stays within whole-stage codegen, and is several times faster than filtering
    the arrays with higher-order functions first. The hits are projected into one array per field
    beforehand, so that nested schema pruning reads only the fields a query uses. Additional
    session columns can be passed through with ``extra_cols``.
    """
    session_cols = [
        "session_id",
        VISITOR_COLUMN,
        "visit_date",
        "visit_start",
        *extra_cols,
    ]
    hit_arrays = sessions.selectExpr(
        *session_cols,
        "geo_network.*",
        "hits.hit_type AS types",
        "hits.hit_ms AS offsets",
        "hits.custom_dimensions AS dimensions",
    )
    hits = hit_arrays.selectExpr("*", "posexplode_outer(types) AS (hit, hit_type)")
    return hits.selectExpr(
        "*", "posexplode(dimensions[hit]) AS (place, dimension)"
    ).selectExpr(
        *session_cols,
        *PLACE_COLUMNS,
        "hit + 1 AS hit_position",
        "hit_type",
        "offsets[hit] AS hit_ms",
        "place + 1 AS dim_position",
        "dimension.*",
    )


def page_dimensions(sessions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the flattened story and account dimensions of page views."""
    is_story_or_account = col("dim_index").isin(
        STORY_DIMENSION_INDEX, ACCOUNT_DIMENSION_INDEX
    )
    return flatten_hits(sessions, *extra_cols).filter(
        (col("hit_type") == PAGE_HIT) & is_story_or_account
    )


def extract_story_dimensions(dimensions: DataFrame) -> DataFrame:
    """Filter flattened dimensions to non-null story ids, renaming the value to ``story_id``."""
    has_story_id = (col("dim_index") == STORY_DIMENSION_INDEX) & col(
        "dim_value"
    ).isNotNull()
    return dimensions.filter(has_story_id).withColumnRenamed("dim_value", "story_id")


def story_reads(sessions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per story id on a page view, including duplicates."""
    return extract_story_dimensions(page_dimensions(sessions, *extra_cols))


def extract_story_shares(sessions: DataFrame) -> DataFrame:
    """Return one row per story id on a social hit, including duplicates."""
    return extract_story_dimensions(
        flatten_hits(sessions).filter(col("hit_type") == SOCIAL_HIT)
    )


def aggregate_session_story_views(reads: DataFrame) -> DataFrame:
    """Return the page view count and first read time per session and story."""
    keys = ["session_id", "story_id", VISITOR_COLUMN, "visit_date", *CITY_COLUMNS]
    read_at = expr(HIT_TIME_EXPR)
    return reads.groupBy(*keys).agg(
        count_distinct("hit_position").alias("page_views"),
        F.min(read_at).alias("first_read_at"),
    )


def summarize_deliveries(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Return daily ``delivered`` row counts, with metrics for the deduplicated ``stored`` sessions."""
    row_counts = delivered.groupBy("visit_date").agg(count("*").alias("delivered_rows"))
    read_counts = (
        story_reads(stored).groupBy("visit_date").agg(count("*").alias("story_reads"))
    )
    session_stats = stored.groupBy("visit_date").agg(
        count("*").alias("sessions"),
        count_distinct(VISITOR_COLUMN).alias("visitors"),
        F.sum(array_size("hits.hit_number")).alias("hit_count"),
        F.max("visit_start").alias("last_start"),
    )
    summary = (
        row_counts.join(session_stats, "visit_date", "left")
        .join(read_counts, "visit_date", "left")
        .fillna(0)
    )
    metric_cols = [
        "delivered_rows",
        "sessions",
        "visitors",
        "hit_count",
        "story_reads",
        "last_start",
    ]
    return summary.select("visit_date", *metric_cols)
