"""Deduplicate story metadata to the current version and identify new stories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from storytide.functions.text import row_digest
from storytide.operators.tasks import repartition_by_workload
from storytide.sources.schemas import STORY_FIELDS
from storytide.sources.scratch import materialize

# The current version is the maximum row ordered by these columns; nulls sort lowest.
SHORT_PRECEDENCE_COLUMNS = ("published_at", "headline")
PRECEDENCE_COLUMNS = (
    *SHORT_PRECEDENCE_COLUMNS,
    "body",
    "summary",
    "primary_site",
    "story_type",
    "ga_type",
)

# Target bytes of body text per task when counting and sorting words.
TASK_BODY_BYTES = 8 << 20


def deduplicate_by_precedence(
    versions: DataFrame, precedence_columns: Sequence[str]
) -> DataFrame:
    """Return the ``precedence_columns`` of the maximum row for each non-null ``story_id``."""
    grouped = versions.filter(col("story_id").isNotNull()).groupBy("story_id")
    return grouped.agg(F.max(struct(*precedence_columns)).alias("best")).select(
        "story_id", "best.*"
    )


def repartition_stories(
    stories: DataFrame, keys: Sequence[str] = ("story_id",)
) -> DataFrame:
    """Repartition stored stories to about ``TASK_BODY_BYTES`` per task before tokenization."""
    total_bytes = stories.agg(F.sum(octet_length("body"))).first()[0]
    return repartition_by_workload(stories, total_bytes, TASK_BODY_BYTES, *keys)


def get_current_versions(metadata: DataFrame) -> DataFrame:
    """Return the current version of each story, in partitions of about ``TASK_BODY_BYTES``.

    Body sizes are computed first so that one shuffle can both repartition and deduplicate.
    Deduplication runs before repartitioning only if one story's versions exceed the target size.
    """
    versions = metadata.filter(col("story_id").isNotNull())
    story_sizes = versions.groupBy("story_id").agg(
        F.sum(octet_length("body")).alias("bytes")
    )
    total_bytes, max_story_bytes = story_sizes.agg(
        F.sum("bytes"), zeroifnull(F.max("bytes"))
    ).first()
    if max_story_bytes > TASK_BODY_BYTES:
        current = repartition_by_workload(
            deduplicate_by_precedence(versions, PRECEDENCE_COLUMNS),
            total_bytes,
            TASK_BODY_BYTES,
            "story_id",
        )
    else:
        current = deduplicate_by_precedence(
            repartition_by_workload(versions, total_bytes, TASK_BODY_BYTES, "story_id"),
            PRECEDENCE_COLUMNS,
        )
    return current.select(*STORY_FIELDS)


def get_current_versions_for_ids(
    metadata: DataFrame, story_ids: DataFrame
) -> DataFrame:
    """Return the current version of each story in ``story_ids``, which should be materialized.

    If ``story_ids`` is small, Spark filters out all other bodies during the scan. Otherwise the
    join reuses the deduplication shuffle, so no body is shuffled twice.
    """
    distinct_ids = story_ids.select("story_id").distinct()
    return get_current_versions(metadata).join(distinct_ids, "story_id", "left_semi")


def get_current_labels(metadata: DataFrame, *labels: str) -> DataFrame:
    """Return ``story_id`` and the ``labels`` of each current version without shuffling bodies.

    Bodies make up nearly all of the table's size but only break ties between versions with the
    same date and headline. They are read only if tied versions disagree on a requested label,
    and compared only for those stories.
    """
    extra_labels = [label for label in labels if label not in SHORT_PRECEDENCE_COLUMNS]
    current = deduplicate_by_precedence(
        metadata, [*SHORT_PRECEDENCE_COLUMNS, *extra_labels]
    ).select("story_id", *labels)
    if not extra_labels:
        return current
    ambiguous_ids = materialize(
        metadata.filter(col("story_id").isNotNull())
        .groupBy("story_id", *SHORT_PRECEDENCE_COLUMNS)
        .agg(
            (F.min(struct(*extra_labels)) != F.max(struct(*extra_labels))).alias("open")
        )
        .filter("open")
        .select("story_id")
    )
    if ambiguous_ids.isEmpty():
        return current
    resolved = get_current_versions_for_ids(metadata, ambiguous_ids).select(
        "story_id", *labels
    )
    return current.join(ambiguous_ids, "story_id", "left_anti").unionByName(resolved)


def count_versions(metadata: DataFrame) -> DataFrame:
    """Count the distinct rows for each non-null ``story_id`` as ``versions``."""
    grouped = metadata.filter(col("story_id").isNotNull()).groupBy("story_id")
    return grouped.agg(
        count_distinct(row_digest(*PRECEDENCE_COLUMNS)).alias("versions")
    )


def find_missing_story_ids(reads: DataFrame, stored_stories: DataFrame) -> DataFrame:
    """Return the distinct ``story_id`` values in ``reads`` that are not in ``stored_stories``."""
    read_ids, stored_ids = (
        df.select("story_id").distinct() for df in (reads, stored_stories)
    )
    return read_ids.join(stored_ids, "story_id", "left_anti")


def new_stories(
    reads: DataFrame, metadata: DataFrame, stored_stories: DataFrame
) -> DataFrame:
    """Return the current version of each story that has been read but is not yet stored."""
    return get_current_versions_for_ids(
        metadata, materialize(find_missing_story_ids(reads, stored_stories))
    )


def find_conflicting_new_stories(
    reads: DataFrame, metadata: DataFrame, stored_stories: DataFrame
) -> DataFrame:
    """Return stories that have been read, are not yet stored and have multiple ``versions``."""
    conflicts = count_versions(metadata).filter(col("versions") > 1)
    return conflicts.join(
        find_missing_story_ids(reads, stored_stories), "story_id", "left_semi"
    )


def merge_stories(target: DataFrame, source: DataFrame, job_number: int) -> DataFrame:
    """Upsert ``source`` into ``target``. Both must have one row per story.

    ``merge_action`` records the outcome for each story. Inserted and updated rows are assigned
    ``job_number``.
    """
    existing = target.select(
        "story_id", "job_number", struct(*PRECEDENCE_COLUMNS).alias("old")
    )
    incoming = source.select("story_id", struct(*PRECEDENCE_COLUMNS).alias("new"))
    action = (
        when(col("old").isNull(), "insert")
        .when(col("new") != col("old"), "update")
        .otherwise("keep")
    )
    merged = existing.join(incoming, "story_id", "full").withColumns(
        {"merge_action": action, "story": coalesce("new", "old")}
    )
    job_number_col = when(col("merge_action") == "keep", col("job_number")).otherwise(
        job_number
    )
    return merged.select(
        "story_id", "story.*", job_number_col.alias("job_number"), "merge_action"
    )
