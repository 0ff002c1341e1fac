"""Queries for the story fact table and its intermediate tables, over all input dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storytide.operators import facts
from storytide.operators.sessions import (
    PLACE_COLUMNS,
    VISITOR_COLUMN,
    flatten_hits,
    page_dimensions,
    story_reads,
)
from storytide.operators.stories import (
    get_current_labels,
    get_current_versions,
    count_versions,
)
from storytide.sources.inputs import Inputs


def story_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return each story's reader count and rank by day and location, split by functional area."""
    inputs = Inputs(spark, folder)
    labels = get_current_labels(inputs.metadata, *facts.FACT_LABEL_COLUMNS)
    return facts.build_story_facts(
        page_dimensions(inputs.sessions), inputs.reader_areas, labels
    )


def session_hits_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten deduplicated sessions to one row per hit and custom dimension, for ad hoc analysis."""
    sessions = Inputs(spark, folder).sessions.dropDuplicates(["session_id"])
    hit_columns = ["hit_position", "hit_type", "dim_position", "dim_index", "dim_value"]
    return flatten_hits(sessions).select(
        "session_id", VISITOR_COLUMN, "visit_date", *PLACE_COLUMNS, *hit_columns
    )


def story_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return each story's current metadata row with the number of distinct versions received."""
    metadata = Inputs(spark, folder).metadata
    return get_current_versions(metadata).join(
        count_versions(metadata), "story_id", "left"
    )


def story_rank_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Rank stories by distinct reader count within each day and location."""
    return facts.compute_place_rankings(story_reads(Inputs(spark, folder).sessions))


def approx_story_readers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct readers of each story by day and location."""
    return facts.estimate_place_readers(story_reads(Inputs(spark, folder).sessions))


def visitor_functional_area(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each signed-in visitor's daily account and its functional areas ('n/a' if unknown)."""
    inputs = Inputs(spark, folder)
    return facts.resolve_visitor_areas(
        page_dimensions(inputs.sessions), inputs.reader_areas
    )


def story_readers_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct readers of each story by day, city and known functional area."""
    inputs = Inputs(spark, folder)
    return facts.area_readers(page_dimensions(inputs.sessions), inputs.reader_areas)
