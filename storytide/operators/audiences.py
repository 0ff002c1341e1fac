"""Audience metrics by topic. ``keywords`` has one row per ``story_id`` and topic ``token``."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    array_min,
    arrays_overlap,
    col,
    collect_list,
    count_distinct,
    date_add,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from storytide.functions.dates import key_to_date
from storytide.functions.sketches import (
    estimate_distinct_readers,
    merge_sketches,
    build_reader_sketch,
)
from storytide.operators.joins import lookup
from storytide.operators.ranking import compute_ranks_with_ties, top_n_per_group
from storytide.operators.sessions import CITY_COLUMNS, VISITOR_COLUMN
from storytide.operators.tasks import repartition_by_workload
from storytide.operators.terms import TOPIC_SEPARATOR
from storytide.sources.scratch import materialize

TOP_TOPICS_LIMIT = 20
REACH_DAYS = (1, 2, 7)
# Number of salt buckets for the city self-join, where one topic may be a hot key across all cities.
CITY_BLOCKS = 32
# Target reads per task for distinct aggregations by topic. Each read has up to six topics.
TASK_READS = 100_000


def with_topics(reads: DataFrame, keywords: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate reads on ``columns`` and ``story_id``, then join each story's topic tokens.

    Rows that differ only in ``story_id`` share a partition, sized for about ``TASK_READS`` reads.
    """
    distinct_reads = materialize(reads.select(*columns, "story_id").distinct())
    topic_reads = lookup(
        distinct_reads, keywords.select("story_id", "token"), ["story_id"]
    )
    return repartition_by_workload(
        topic_reads, distinct_reads.count(), TASK_READS, *columns, "token"
    )


def filter_located_reads(reads: DataFrame) -> DataFrame:
    """Return reads with a non-null country and city."""
    return reads.filter("country IS NOT NULL AND city IS NOT NULL")


def find_topics_in_all_cities(
    reads: DataFrame, keywords: DataFrame, cities: Sequence[str]
) -> DataFrame:
    """Return topics read in all of the given cities, with a ``<city>_readers`` column per city."""
    topic_reads = with_topics(
        reads.filter(col("city").isin(*cities)), keywords, "city", VISITOR_COLUMN
    )
    city_reader_counts = {
        f"{_to_column_name(city)}_readers": count_distinct(
            when(col("city") == city, col(VISITOR_COLUMN))
        )
        for city in cities
    }
    topic_counts = topic_reads.groupBy("token").agg(
        *[count.alias(name) for name, count in city_reader_counts.items()],
        count_distinct(VISITOR_COLUMN).alias("readers"),
        count_distinct("story_id").alias("stories"),
    )
    return topic_counts.filter(array_min(array(*city_reader_counts)) > 0)


def compare_topics_by_country(
    reads: DataFrame, keywords: DataFrame, countries: Sequence[str]
) -> DataFrame:
    """Pivot to ``<country>_readers`` and ``<country>_rank`` per functional area and topic."""
    group_keys = ["functional_area", "country"]
    counts = materialize(
        with_topics(
            reads.filter(col("country").isin(*countries)),
            keywords,
            *group_keys,
            VISITOR_COLUMN,
        )
        .groupBy(*group_keys, "token")
        .agg(count_distinct(VISITOR_COLUMN).alias("readers"))
    )
    ranked = lookup(
        counts,
        compute_ranks_with_ties(counts, group_keys, "readers", "rank"),
        [*group_keys, "readers"],
    )
    pivot_columns = {
        f"{_to_column_name(country)}_{metric}": when(
            col("country") == country, col(metric)
        )
        for metric in ("readers", "rank")
        for country in countries
    }
    pivoted = ranked.groupBy("functional_area", "token").agg(
        *[F.max(value).alias(name) for name, value in pivot_columns.items()]
    )
    return pivoted.fillna(
        0, [name for name in pivot_columns if name.endswith("_readers")]
    )


def compute_area_affinities(reads: DataFrame, keywords: DataFrame) -> DataFrame:
    """Compute each topic's readership ``lift`` per functional area, relative to all known readers."""
    visitor_topics = materialize(
        with_topics(reads, keywords, VISITOR_COLUMN, "functional_area")
        .drop("story_id")
        .distinct()
    )
    reader_count = count_distinct(VISITOR_COLUMN)
    area_topic_counts = visitor_topics.groupBy("functional_area", "token").agg(
        F.count("*").alias("readers")
    )
    area_counts = visitor_topics.groupBy("functional_area").agg(
        reader_count.alias("area_readers")
    )
    topic_counts = visitor_topics.groupBy("token").agg(
        reader_count.alias("topic_readers")
    )
    overall_share = col("topic_readers") / visitor_topics.agg(reader_count).scalar()
    joined = lookup(
        lookup(area_topic_counts, area_counts, ["functional_area"]),
        topic_counts,
        ["token"],
    )
    return joined.withColumn(
        "lift", col("readers") / col("area_readers") / overall_share
    )


def get_top_city_topics(
    reads: DataFrame, keywords: DataFrame, limit: int = TOP_TOPICS_LIMIT
) -> DataFrame:
    """Return the most-read topics per country and city as ``topics``, an array sorted by token."""
    counts = (
        with_topics(
            filter_located_reads(reads), keywords, *CITY_COLUMNS, VISITOR_COLUMN
        )
        .groupBy(*CITY_COLUMNS, "token")
        .agg(count_distinct(VISITOR_COLUMN).alias("readers"))
    )
    top_topics = top_n_per_group(
        counts, CITY_COLUMNS, [desc("readers"), "token"], limit, "place"
    )
    return top_topics.groupBy(*CITY_COLUMNS).agg(
        sort_array(collect_list("token")).alias("topics")
    )


def compute_city_overlaps(
    city_topics: DataFrame, num_salt_buckets: int = CITY_BLOCKS
) -> DataFrame:
    """Compute the overlap for each pair of ``get_top_city_topics`` rows that share a topic.

    The output is quadratic in the number of cities; prefer ``compute_hub_overlaps`` for large
    inputs. Cities are self-joined on topic, and each pair is kept only for its first shared topic,
    which avoids a deduplication shuffle. Salting spreads hot topics across tasks.
    """
    exploded = materialize(city_topics).selectExpr(
        "*", "posexplode(topics) AS (place, token)"
    )

    def build_join_side(suffix: str) -> DataFrame:
        aliased_columns = [
            f"{name} AS {name}_{suffix}" for name in (*CITY_COLUMNS, "topics")
        ]
        return exploded.selectExpr(
            "token", *aliased_columns, f"slice(topics, 1, place) AS earlier_{suffix}"
        )

    left = build_join_side("a").withColumn(
        "block", pmod(F.hash("country_a", "city_a"), lit(num_salt_buckets))
    )
    right = build_join_side("b").withColumn(
        "block", explode(sequence(lit(0), lit(num_salt_buckets - 1)))
    )
    pairs = (
        left.repartition(num_salt_buckets, "token", "block")
        .join(right.hint("shuffle_hash"), ["token", "block"])
        .filter("country_a < country_b OR (country_a = country_b AND city_a < city_b)")
        .filter(~arrays_overlap("earlier_a", "earlier_b"))
    )
    pair_keys = ["country_a", "city_a", "country_b", "city_b"]
    return pairs.select(*pair_keys, *_build_overlap_columns("topics_a", "topics_b"))


def compute_hub_overlaps(
    city_topics: DataFrame, hubs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the overlap of each ``get_top_city_topics`` row with every other hub sharing a topic.

    ``hubs`` are (country, city) pairs. Cost and output size are linear in the number of cities.
    """
    city_topics = materialize(city_topics)
    hub_rows = city_topics.filter(
        array_contains(lit([list(hub) for hub in hubs]), array(*CITY_COLUMNS))
    )
    # The collected array is bounded: one element per hub requested by the caller.
    hub_array = hub_rows.agg(collect_list(struct(*CITY_COLUMNS, "topics"))).scalar()
    pairs = city_topics.withColumn("hubs", hub_array).selectExpr(
        "*", "inline(hubs) AS (hub_country, hub_city, hub_topics)"
    )
    return (
        pairs.filter("country != hub_country OR city != hub_city")
        .select(
            *CITY_COLUMNS,
            "hub_country",
            "hub_city",
            *_build_overlap_columns("topics", "hub_topics"),
        )
        .filter("shared_topics > 0")
    )


def _build_overlap_columns(topics: str, other_topics: str) -> list[Column]:
    shared_topics = sort_array(array_intersect(topics, other_topics))
    shared_count = size(shared_topics)
    return [
        shared_count.alias("shared_topics"),
        (shared_count / (size(topics) + size(other_topics) - shared_count)).alias(
            "jaccard"
        ),
        array_join(shared_topics, TOPIC_SEPARATOR).alias("topics"),
    ]


def build_daily_topic_sketches(reads: DataFrame, keywords: DataFrame) -> DataFrame:
    """Build one mergeable ``sketch`` of distinct readers per topic and day."""
    # Pre-aggregate by story so that a hot story contributes only one row per day to the join.
    story_sketches = reads.groupBy("story_id", "visit_date").agg(
        build_reader_sketch().alias("sketch")
    )
    return (
        lookup(story_sketches, keywords.select("story_id", "token"), ["story_id"])
        .groupBy("token", "visit_date")
        .agg(merge_sketches("sketch").alias("sketch"))
    )


def estimate_trailing_reach(
    sketches: DataFrame, window_days: Sequence[int] = REACH_DAYS
) -> DataFrame:
    """Estimate trailing n-day reach, ``readers_<n>d``, per ``build_daily_topic_sketches`` row."""
    age = col("age")
    reach_estimates = [
        estimate_distinct_readers(merge_sketches(when(age < days, col("sketch"))))
        for days in window_days
    ]
    return (
        sketches.withColumn("day", key_to_date("visit_date"))
        .withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy("token", date_add("day", age).alias("last_day"))
        .agg(
            F.max(when(age == 0, col("visit_date"))).alias("visit_date"),
            *[
                estimate.alias(f"readers_{days}d")
                for days, estimate in zip(window_days, reach_estimates)
            ],
        )
        .filter(col("visit_date").isNotNull())
        .drop("last_day")
    )


def _to_column_name(label: str) -> str:
    return re.sub(r"\W+", "_", label.lower())
