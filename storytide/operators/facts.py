"""Build the story fact table: reader counts by story, location and day.

``dimensions`` is the output of ``sessions.page_dimensions``; ``reads`` is its story rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    flatten,
    lit,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from storytide.functions.sketches import estimate_distinct_readers, build_reader_sketch
from storytide.operators.joins import lookup, union_by_name
from storytide.operators.ranking import rank_members
from storytide.operators.sessions import (
    ACCOUNT_DIMENSION_INDEX,
    CITY_COLUMNS,
    PLACE_COLUMNS,
    VISITOR_COLUMN,
    extract_story_dimensions,
)
from storytide.operators.tasks import range_partition_by_workload
from storytide.sources.schemas import FACT_FIELDS
from storytide.sources.scratch import materialize

UNKNOWN_AREA = "n/a"
# Target number of dimension or count rows per task when computing deltas.
CHANGES_PER_TASK = 300_000

DAY_PLACE_KEY = ("visit_date", *PLACE_COLUMNS)
RANKING_KEY = (*DAY_PLACE_KEY, "story_id")
FACT_KEY = (*RANKING_KEY, "functional_area")
VISITOR_DAY_KEY = (VISITOR_COLUMN, "visit_date")
# Apart from their ranks, fact rows depend only on other rows with the same key.
CITY_STORY_KEY = ("story_id", "visit_date", *CITY_COLUMNS)
FACT_LABEL_COLUMNS = ("primary_site", "published_at", "headline")


def resolve_visitor_areas(dimensions: DataFrame, reader_areas: DataFrame) -> DataFrame:
    """Return the maximum ``account_id`` per visitor and day, one row per ``functional_area``."""
    accounts = (
        dimensions.filter(col("dim_index") == ACCOUNT_DIMENSION_INDEX)
        .groupBy(*VISITOR_DAY_KEY)
        .agg(F.max("dim_value").alias("account_id"))
    )
    account_areas = reader_areas.fillna(UNKNOWN_AREA, "functional_area").distinct()
    visitor_areas = lookup(
        accounts, account_areas, ["account_id"], "left", match_nulls=False
    )
    return visitor_areas.fillna(UNKNOWN_AREA, "functional_area")


def deduplicate_reads(reads: DataFrame, *place_columns: str) -> DataFrame:
    """Deduplicate reads on visitor, day, story and ``place_columns``."""
    return reads.select(*VISITOR_DAY_KEY, "story_id", *place_columns).distinct()


def get_known_area_reads(
    dimensions: DataFrame, reader_areas: DataFrame, *place_columns: str
) -> DataFrame:
    """Join deduplicated reads to each of the visitor's known functional areas for that day."""
    reads = deduplicate_reads(extract_story_dimensions(dimensions), *place_columns)
    return _join_known_areas(reads, resolve_visitor_areas(dimensions, reader_areas))


def count_place_readers(reads: DataFrame) -> DataFrame:
    """Count distinct visitors (``uvs``) per day, place and story."""
    return _count_by_place(deduplicate_reads(reads, *PLACE_COLUMNS))


def estimate_place_readers(reads: DataFrame) -> DataFrame:
    """Approximate ``count_place_readers`` with sketches, in one shuffle of bounded size per group."""
    grouped = reads.groupBy("story_id", *DAY_PLACE_KEY)
    return grouped.agg(
        estimate_distinct_readers(build_reader_sketch()).alias("uvs")
    ).select(*RANKING_KEY, "uvs")


def with_daily_rank(place_counts: DataFrame) -> DataFrame:
    """Add ``daily_rank``, ranking stories by ``uvs`` within each day and place."""
    return rank_members(place_counts, DAY_PLACE_KEY, "story_id", "uvs", "daily_rank")


def compute_place_rankings(reads: DataFrame) -> DataFrame:
    """Return ``count_place_readers`` with ``daily_rank`` added."""
    return with_daily_rank(count_place_readers(reads))


def area_readers(dimensions: DataFrame, reader_areas: DataFrame) -> DataFrame:
    """Count distinct visitors (``uvs_by_fa``) per day, city, story and known functional area."""
    # Start from the same rows as count_place_readers so Spark can reuse the scan and shuffle.
    return _count_by_area(
        get_known_area_reads(dimensions, reader_areas, *PLACE_COLUMNS)
    )


def compute_reader_counts(dimensions: DataFrame, reader_areas: DataFrame) -> DataFrame:
    """Left join ``count_place_readers`` to ``area_readers`` on day, city and story.

    ``uvs`` repeats across areas and ``uvs_by_fa`` across a city's coordinates, so neither measure
    is additive. A place with a null country or city matches no area.
    """
    place_counts = count_place_readers(extract_story_dimensions(dimensions))
    return _with_areas(place_counts, area_readers(dimensions, reader_areas))


def compute_ranked_reader_counts(
    dimensions: DataFrame, reader_areas: DataFrame
) -> DataFrame:
    """Return ``compute_reader_counts`` with ``daily_rank``, ranked before the area join fans out.

    The nested sessions are scanned once. Places, accounts and areas are all derived from each
    visitor's distinct dimension values, which are much smaller than the raw sessions.
    """
    visitor_dimensions = dimensions.select(
        *VISITOR_DAY_KEY, "dim_index", "dim_value", *PLACE_COLUMNS
    )
    visitor_dimensions = materialize(visitor_dimensions.distinct())
    reads = extract_story_dimensions(visitor_dimensions)
    area_counts = _count_by_area(
        _join_known_areas(
            reads, resolve_visitor_areas(visitor_dimensions, reader_areas)
        )
    )
    return _with_areas(with_daily_rank(_count_by_place(reads)), area_counts)


def flag_added_dimensions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union and deduplicate two stored dimension tables; ``added`` flags rows not in ``existing``.

    Among a visitor's rows for a day that differ only in coordinates, one is flagged
    ``first_in_city``, preferring an existing row. The result is range-partitioned by day and visitor.
    """
    combined = union_by_name(existing, incoming.withColumn("added", lit(True))).fillna(
        False, "added"
    )
    partitioned = range_partition_by_workload(
        combined,
        combined.count(),
        CHANGES_PER_TASK,
        "visit_date",
        VISITOR_COLUMN,
        "dim_value",
        *CITY_COLUMNS,
    )
    deduplicated = partitioned.groupBy(*incoming.columns).agg(
        bool_and("added").alias("added")
    )
    city_window = Window.partitionBy(
        *VISITOR_DAY_KEY, *CITY_COLUMNS, "dim_index", "dim_value"
    ).orderBy("added")
    return deduplicated.withColumn("first_in_city", row_number().over(city_window) == 1)


def compute_count_deltas(
    flagged_dimensions: DataFrame, reader_areas: DataFrame
) -> DataFrame:
    """Compute ``place_change`` and ``area_change`` deltas from ``flag_added_dimensions`` output.

    Reader counts are additive across visitors, so existing rows are needed only for the incoming
    visitors. An added read counts towards the areas of the visitor's account. An existing read is
    reassigned only if that account changed: from the old account's areas to the new account's.
    """
    accounts = (
        flagged_dimensions.filter(col("dim_index") == ACCOUNT_DIMENSION_INDEX)
        .groupBy(*VISITOR_DAY_KEY)
        .agg(
            expr("max(dim_value) AS new"),
            expr("max(if(added, null, dim_value)) AS old"),
        )
    )
    stack_args = "true, new, 1, false, nullif(new, old), 1, false, nullif(old, new), -1"
    account_deltas = accounts.selectExpr(
        "*", f"stack(3, {stack_args}) AS (added, account_id, area_change)"
    )
    account_areas = reader_areas.select("account_id", "functional_area")
    known_areas = account_areas.filter(
        col("functional_area") != UNKNOWN_AREA
    ).distinct()
    visitor_deltas = lookup(
        account_deltas, known_areas, ["account_id"], match_nulls=False
    )

    reads = extract_story_dimensions(flagged_dimensions)
    area_deltas = lookup(
        reads.filter("first_in_city").dropna(subset=CITY_COLUMNS),
        visitor_deltas,
        [*VISITOR_DAY_KEY, "added"],
    )
    return union_by_name(
        reads.filter("added").selectExpr(*RANKING_KEY, "1 AS place_change"),
        area_deltas.select(*CITY_STORY_KEY, "functional_area", "area_change"),
    )


def repartition_by_city_story(df: DataFrame, estimated_rows: int) -> DataFrame:
    """Range-partition evenly by day, city and story, keeping ``CITY_STORY_KEY`` groups together."""
    return range_partition_by_workload(
        df, estimated_rows, CHANGES_PER_TASK, "visit_date", *CITY_COLUMNS, "story_id"
    )


def apply_count_deltas(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply ``compute_count_deltas`` output to reader counts and return only the changed rows.

    ``counts`` must contain complete ``CITY_STORY_KEY`` groups of ``compute_reader_counts`` rows.
    For each key, the row with the highest ``revision`` is current. Deleted rows are tombstones with
    null counts, in both input and output. The only shuffle is ``repartition_by_city_story``.
    """
    metric_to_delta = {"uvs": "place_change", "uvs_by_fa": "area_change"}
    latest_counts = [
        max_by(metric, "revision").alias(metric) for metric in metric_to_delta
    ]
    delta_sums = [
        F.sum(delta_column).alias(delta_column)
        for delta_column in metric_to_delta.values()
    ]
    # Counting area deltas would execute their join, so estimate one per place delta.
    estimated_rows = (
        counts.count() + 2 * deltas.filter("place_change IS NOT NULL").count()
    )
    merged = (
        repartition_by_city_story(union_by_name(counts, deltas), estimated_rows)
        .groupBy(*FACT_KEY)
        .agg(*latest_counts, *delta_sums)
    )

    def build_updated_count(metric: str, *group_keys: str) -> Column:
        window = Window.partitionBy(*CITY_STORY_KEY, *group_keys)
        previous_count = F.max(metric).over(window)
        delta = F.sum(metric_to_delta[metric]).over(window)
        updated_count = zeroifnull(previous_count) + zeroifnull(delta)
        return when(
            updated_count != 0, struct(*group_keys, updated_count.alias(metric))
        )

    key_fields = "latitude, longitude, functional_area"
    place_count = build_updated_count("uvs", "latitude", "longitude")
    area_count = build_updated_count("uvs_by_fa", "functional_area")
    city_stories = (
        merged.withColumns({"place": place_count, "area": area_count})
        .groupBy(*CITY_STORY_KEY)
        .agg(
            collect_set("place").alias("places"),
            collect_set("area").alias("areas"),
            expr(
                f"collect_list(if(uvs IS NULL, null, struct({key_fields}, uvs, uvs_by_fa))) AS old"
            ),
        )
    )
    default_areas_sql = (
        f"array(struct('{UNKNOWN_AREA}' AS functional_area, bigint(null) AS uvs_by_fa))"
    )
    row_sql = "struct(p.latitude, p.longitude, a.functional_area, p.uvs, a.uvs_by_fa)"
    new_rows_sql = f"transform(places, p -> transform(if(size(areas) = 0, {default_areas_sql}, areas), a -> {row_sql}))"
    array_type = city_stories.schema["old"].dataType.simpleString()
    tombstone_sql = "r -> struct(r.latitude, r.longitude, r.functional_area, bigint(null), bigint(null))"
    old_keys_sql, new_keys_sql = (
        f"cast(transform({column}, {tombstone_sql}) AS {array_type})"
        for column in ("old", "new")
    )
    changed_rows_sql = (
        f"concat(array_except(new, old), array_except({old_keys_sql}, {new_keys_sql}))"
    )
    with_new_rows = city_stories.withColumn(
        "new", flatten(expr(new_rows_sql)).cast(array_type)
    )
    return with_new_rows.selectExpr(
        *CITY_STORY_KEY, f"inline({changed_rows_sql})"
    ).select(*FACT_KEY, *metric_to_delta)


def with_labels(ranked_counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Join current ``FACT_LABEL_COLUMNS`` onto ``compute_ranked_reader_counts`` to form fact rows."""
    return lookup(ranked_counts, labels, ["story_id"], "left").select(
        "visit_date", *FACT_FIELDS
    )


def build_story_facts(
    dimensions: DataFrame, reader_areas: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build the fact table. ``labels`` holds each known story's current ``FACT_LABEL_COLUMNS``."""
    return with_labels(compute_ranked_reader_counts(dimensions, reader_areas), labels)


def find_ranking_changes(old_rankings: DataFrame, new_rankings: DataFrame) -> DataFrame:
    """Return the inserted and updated rows in ``new_rankings`` relative to ``old_rankings``."""
    previous = old_rankings.selectExpr(
        *RANKING_KEY, "uvs AS old_uvs", "daily_rank AS old_rank"
    )
    joined = lookup(new_rankings, previous, ["story_id", *DAY_PLACE_KEY], "left")
    changed = joined.filter("NOT (uvs <=> old_uvs AND daily_rank <=> old_rank)")
    change_type = when(col("old_uvs").isNull(), "insert").otherwise("update")
    return changed.select(
        *RANKING_KEY,
        change_type.alias("change_type"),
        "old_uvs",
        "uvs",
        "old_rank",
        "daily_rank",
    )


def filter_latest_loads(facts: DataFrame) -> DataFrame:
    """Return the production rows from each day's latest load."""
    latest_loads = facts.groupBy("date_key").agg(
        F.max("sys_run_time").alias("sys_run_time")
    )
    # Safe to broadcast: one row per calendar day, regardless of the fact table's size.
    return lookup(
        facts, broadcast(latest_loads), ["date_key", "sys_run_time"], "left_semi"
    )


def aggregate_daily_story_reads(facts: DataFrame) -> DataFrame:
    """Sum visitors across places per day and story, using only each day's latest load."""
    place_counts = (
        filter_latest_loads(facts)
        .groupBy("story_id", "date_key", *PLACE_COLUMNS)
        .agg(F.max("uvs"))
    )
    return place_counts.groupBy("story_id", "date_key").agg(
        F.sum("max(uvs)").alias("story_reads")
    )


def deduplicate_facts(facts: DataFrame) -> DataFrame:
    """Production without superseded loads and without rows that were appended twice."""
    return filter_latest_loads(facts).distinct()


def refresh_fact_labels(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Overwrite ``FACT_LABEL_COLUMNS`` for each story in ``labels``, even with null values."""
    current_labels = labels.select(
        "story_id", struct(*FACT_LABEL_COLUMNS).alias("current")
    )
    resolved_labels = coalesce("current", struct(*FACT_LABEL_COLUMNS))
    joined = lookup(facts, current_labels, ["story_id"], "left")
    return joined.withColumns(
        {label: resolved_labels[label] for label in FACT_LABEL_COLUMNS}
    ).drop("current")


def _join_known_areas(reads: DataFrame, visitor_areas: DataFrame) -> DataFrame:
    known_areas = visitor_areas.filter(col("functional_area") != UNKNOWN_AREA).drop(
        "account_id"
    )
    return lookup(reads, known_areas, VISITOR_DAY_KEY)


def _count_by_place(distinct_reads: DataFrame) -> DataFrame:
    return distinct_reads.groupBy(*RANKING_KEY).agg(count("*").alias("uvs"))


def _count_by_area(area_reads: DataFrame) -> DataFrame:
    grouped = area_reads.groupBy(
        "visit_date", *CITY_COLUMNS, "story_id", "functional_area"
    )
    return grouped.agg(count_distinct(VISITOR_COLUMN).alias("uvs_by_fa"))


def _sum_by_area(counts: DataFrame) -> DataFrame:
    grouped = counts.groupBy(*CITY_STORY_KEY, "functional_area")
    return grouped.agg(F.sum("uvs_by_fa").alias("uvs_by_fa")).filter("uvs_by_fa != 0")


def _with_areas(place_counts: DataFrame, area_counts: DataFrame) -> DataFrame:
    joined = lookup(
        place_counts, area_counts, CITY_STORY_KEY, "left", match_nulls=False
    )
    return joined.fillna(UNKNOWN_AREA, "functional_area")
