"""Readership reports. ``reads`` is the output of ``sessions.story_reads``."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    expr,
    greatest,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from storytide.functions.dates import key_to_date, seconds_between
from storytide.operators.facts import (
    UNKNOWN_AREA,
    VISITOR_DAY_KEY,
    get_known_area_reads,
)
from storytide.operators.joins import lookup, union_by_name
from storytide.operators.ranking import rank_members, top_n_per_group
from storytide.operators.sessions import (
    CITY_COLUMNS,
    PLACE_COLUMNS,
    VISITOR_COLUMN,
    page_dimensions,
)
from storytide.sources.scratch import materialize

TOP_STORIES_LIMIT = 10

ROLLUP_GRAINS = {
    "total": (),
    "date": ("visit_date",),
    "country": ("country",),
    "date_country": ("visit_date", "country"),
    "date_country_city": ("visit_date", "country", "city"),
}

AGE_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# An approximate quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 10_000


class Audience(NamedTuple):
    """A reader segment defined by functional areas and places; ``level`` is "city" or "country"."""

    areas: Sequence[str]
    level: str
    places: Sequence[str]


def get_audience_reads(
    sessions: DataFrame, reader_areas: DataFrame, audience: Audience
) -> DataFrame:
    """Return ``facts.get_known_area_reads`` filtered to an audience.

    The reader's account may come from a session in another place.
    """
    audience_areas = reader_areas.filter(col("functional_area").isin(*audience.areas))
    reads = get_known_area_reads(
        page_dimensions(sessions), audience_areas, audience.level
    )
    return reads.filter(col(audience.level).isin(*audience.places))


def rank_stories_by_city(reads: DataFrame) -> DataFrame:
    """Count distinct ``readers`` per city name and story, and add the story's ``city_rank``."""
    counts = reads.groupBy("city", "story_id").agg(
        count_distinct(VISITOR_COLUMN).alias("readers")
    )
    return rank_members(counts, ["city"], "story_id", "readers", "city_rank")


def get_most_read_by_day(
    reads: DataFrame, stories: DataFrame, limit: int = TOP_STORIES_LIMIT
) -> DataFrame:
    """Return the most-read of the given ``stories`` per day, with their columns and a ``day_rank``."""
    keys = ("visit_date", "story_id")
    counts = reads.groupBy(*keys).agg(
        count_distinct(VISITOR_COLUMN).alias("readers"),
        count_distinct("country").alias("countries"),
    )
    eligible = lookup(counts, stories, ["story_id"])
    return top_n_per_group(
        eligible, ["visit_date"], [desc("readers"), "story_id"], limit, "day_rank"
    )


def count_month_to_date_readers(reads: DataFrame) -> DataFrame:
    """Count daily, first-time-this-month and month-to-date readers per story and day.

    A reader's active days in a month are stored as a bitmask, with the first day in the lowest bit.
    """
    day_masks = (
        reads.selectExpr(
            "story_id",
            VISITOR_COLUMN,
            "left(visit_date, 6) || '01' AS month",
            "shiftleft(1L, int(right(visit_date, 2)) - 1) AS day_bit",
        )
        .groupBy("story_id", "month", VISITOR_COLUMN)
        .agg(bit_or("day_bit").alias("days"))
    )
    daily_counts = (
        day_masks.selectExpr(
            "story_id", "month", "days", "explode(sequence(0, 30)) AS day"
        )
        .filter("bit_get(days, day) = 1")
        .groupBy("story_id", "month", "day")
        .agg(
            count("*").alias("day_readers"),
            count_if(expr("days % shiftleft(1L, day) = 0")).alias("first_time_readers"),
        )
    )
    month_to_date_window = Window.partitionBy("story_id", "month").orderBy("day")
    return daily_counts.select(
        "story_id",
        date_add(key_to_date("month"), "day").alias("read_date"),
        key_to_date("month").alias("month_start"),
        "day_readers",
        "first_time_readers",
        F.sum("first_time_readers").over(month_to_date_window).alias("month_readers"),
    )


def rollup_distinct_counts(reads: DataFrame) -> DataFrame:
    """Compute exact distinct counts of readers, sessions and stories at each of the ``ROLLUP_GRAINS``.

    Ids are deduplicated at the finest grain before they are expanded to the coarser ones.
    A session has one day and one place, so session counts are additive from that grain up.
    """
    finest_grain = ROLLUP_GRAINS["date_country_city"]
    metrics = ["readers", "sessions", "stories"]
    ids = reads.selectExpr(
        *finest_grain,
        f"{VISITOR_COLUMN} AS readers",
        "string(session_id) AS sessions",
        "story_id AS stories",
    )
    members = ids.unpivot(list(finest_grain), metrics, "kind", "member").distinct()
    is_additive = col("kind") == "sessions"
    grain_structs = [
        struct(
            lit(grain).alias("grain"),
            *[
                (col(name) if name in keys else lit(None)).alias(name)
                for name in finest_grain
            ],
        )
        for grain, keys in ROLLUP_GRAINS.items()
    ]
    member = when(~is_additive, col("member")).alias("member")
    return (
        members.select(inline(array(*grain_structs)), "kind", member)
        .groupBy("grain", *finest_grain, "kind", "member")
        .count()
        .withColumn("count", when(is_additive, col("count")).otherwise(1))
        .groupBy("grain", *finest_grain)
        .agg(
            *[
                F.sum(when(col("kind") == metric, col("count"))).alias(metric)
                for metric in metrics
            ]
        )
    )


def compute_enrichment_by_country(
    reads: DataFrame, visitor_areas: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Compute enrichment coverage per day and country.

    Readers are matched against the output of ``facts.resolve_visitor_areas``, and stories
    against ``metadata``.
    """
    keys = ("visit_date", "country")
    visitor_flags = visitor_areas.groupBy(*VISITOR_DAY_KEY).agg(
        bool_or(col("account_id").isNotNull()).alias("signed_in"),
        bool_or(col("functional_area") != UNKNOWN_AREA).alias("known_area"),
    )
    known_stories = metadata.selectExpr("story_id", "true AS known_story").distinct()
    readers = lookup(
        reads.select(*keys, VISITOR_COLUMN).distinct(),
        visitor_flags,
        VISITOR_DAY_KEY,
        "left",
    )
    stories = lookup(
        reads.select(*keys, "story_id").distinct(), known_stories, ["story_id"], "left"
    )
    return (
        union_by_name(readers, stories)
        .groupBy(*keys)
        .agg(
            count(VISITOR_COLUMN).alias("readers"),
            count_if("signed_in").alias("signed_in_readers"),
            count_if("known_area").alias("known_area_readers"),
            count("story_id").alias("stories"),
            (count("story_id") - count("known_story")).alias("unknown_stories"),
        )
        .withColumn("area_coverage", col("known_area_readers") / col("readers"))
    )


def aggregate_by_published_date(reads: DataFrame, stories: DataFrame) -> DataFrame:
    """Break down each day's readership by the ``published_at`` date of the stories read."""
    counts = reads.groupBy("visit_date", "story_id").agg(
        count_distinct(VISITOR_COLUMN).alias("readers")
    )
    by_published_date = (
        lookup(counts, stories, ["story_id"], "left")
        .groupBy("visit_date", col("published_at").cast("date").alias("published_date"))
        .agg(F.sum("readers").alias("story_reads"), count("*").alias("stories"))
    )
    daily_total = F.sum("story_reads").over(Window.partitionBy("visit_date"))
    return by_published_date.select(
        "visit_date",
        "published_date",
        datediff(key_to_date("visit_date"), "published_date").alias("age_days"),
        "story_reads",
        "stories",
        (col("story_reads") / daily_total).alias("day_share"),
    )


def aggregate_by_site(reads: DataFrame, stories: DataFrame) -> DataFrame:
    """Compute stories, readers, exclusive readers and reach per day and ``primary_site``."""
    keys = ("visit_date", "primary_site")
    distinct_reads = reads.select(*VISITOR_DAY_KEY, "story_id").distinct()
    reads_with_site = materialize(lookup(distinct_reads, stories, ["story_id"], "left"))
    site_counts = reads_with_site.groupBy(*keys).agg(
        count_distinct("story_id").alias("stories"),
        count_distinct(VISITOR_COLUMN).alias("readers"),
    )
    # Wrap the site in a struct so that min and max do not skip nulls.
    site = struct("primary_site")
    by_exclusive_site = (
        reads_with_site.groupBy(*VISITOR_DAY_KEY)
        .agg(when(F.min(site) == F.max(site), F.min(site)).alias("sole"))
        .groupBy("visit_date", "sole")
        .count()
    )
    exclusive_counts = by_exclusive_site.filter("sole IS NOT NULL").select(
        "visit_date", "sole.*", "count"
    )
    daily_totals = by_exclusive_site.groupBy("visit_date").agg(
        F.sum("count").alias("day_readers")
    )
    return lookup(
        lookup(site_counts, exclusive_counts, keys, "left"),
        daily_totals,
        ["visit_date"],
    ).select(
        *site_counts.columns,
        zeroifnull("count").alias("exclusive_readers"),
        (col("readers") / col("day_readers")).alias("reach"),
    )


def estimate_age_quantiles(reads: DataFrame, stories: DataFrame) -> DataFrame:
    """Estimate quantiles of story age at the start of the reading session, per ``primary_site``."""
    session_stories = reads.select("session_id", "visit_start", "story_id").distinct()
    dated_stories = stories.filter(col("published_at").isNotNull())
    age = greatest(seconds_between(col("published_at"), col("visit_start")), lit(0))
    quantiles = percentile_approx(age, list(AGE_QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        lookup(session_stories, dated_stories, ["story_id"])
        .groupBy("primary_site")
        .agg(
            count("*").alias("story_reads"),
            *[quantiles[i].alias(name) for i, name in enumerate(AGE_QUANTILES)],
        )
    )


def compute_rank_changes(facts: DataFrame) -> DataFrame:
    """Rank the fact table's stories per day and city, and compare with the previous day's rank."""
    city_day_keys = ("date_key", *CITY_COLUMNS)
    visitor_counts = (
        facts.groupBy("date_key", *PLACE_COLUMNS, "story_id")
        .agg(F.max("uvs").alias("uvs"))
        .groupBy(*city_day_keys, "story_id")
        .agg(F.sum("uvs").alias("visitors"))
    )
    ranked = rank_members(
        visitor_counts, city_day_keys, "story_id", "visitors", "city_rank"
    )
    epoch_day = unix_date(key_to_date("date_key"))
    prev_day_window = (
        Window.partitionBy(*CITY_COLUMNS, "story_id")
        .orderBy(epoch_day)
        .rangeBetween(-1, -1)
    )
    with_prev_rank = ranked.withColumn(
        "previous_rank", F.max("city_rank").over(prev_day_window)
    )
    return with_prev_rank.withColumn(
        "places_gained", col("previous_rank") - col("city_rank")
    )


def get_top_stories_by_place(
    facts: DataFrame, limit: int = TOP_STORIES_LIMIT
) -> DataFrame:
    """Return the fact table's top stories per day and place, deduplicated across functional areas."""
    story_cols = ("headline", "primary_site", "published_at")
    top_stories = facts.filter(col("daily_rank") <= limit)
    return top_stories.select(
        "date_key", *PLACE_COLUMNS, "daily_rank", "story_id", *story_cols, "uvs"
    ).distinct()
