"""Story archive: bodies and topics range-partitioned by story id for efficient point lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, lit

from storytide.operators.joins import union_by_name
from storytide.operators.stories import get_current_versions, repartition_stories
from storytide.operators.terms import (
    TOPIC_SEPARATOR,
    frequent_words,
    collect_ordered_list,
    term_counts,
)
from storytide.sources import tables
from storytide.sources.ranged import (
    FileSizeOptions,
    lookup_by_key,
    write_range_partitioned,
)
from storytide.sources.schemas import STORY_METADATA
from storytide.sources.scratch import materialize, temporary_scratch
from storytide.sources.store import Store


@temporary_scratch()
def publish_archive(
    store: Store,
    metadata: DataFrame,
    stop_list: DataFrame,
    sizes: FileSizeOptions = FileSizeOptions(),
) -> None:
    """Rewrite all current stories and their keywords, publishing both atomically via one index."""
    archive_dir = store.new_folder("published/archive")
    stories = materialize(get_current_versions(metadata))
    topics = materialize(
        frequent_words(term_counts(repartition_stories(stories), stop_list))
    )

    def write_dataset(name: str, df: DataFrame, *sort_cols: str) -> DataFrame:
        index = write_range_partitioned(
            df, f"{archive_dir}/{name}", ["story_id", *sort_cols], sizes
        )
        return index.withColumn("content", lit(name))

    file_index = union_by_name(
        write_dataset("stories", stories), write_dataset("topics", topics, "word_rank")
    )
    store.overwrite(tables.ARCHIVE_FILES, file_index)


def look_up_stories(store: Store, ids_df: DataFrame) -> DataFrame:
    """Return a ``found`` flag and the archived data for each distinct ``story_id`` in ``ids_df``.

    The data consists of the ``story_position`` among all stories, ``headline``, ``body``, and
    ``topics`` in rank order. Ids must match exactly, and a null id is never found.
    """
    distinct_ids = materialize(ids_df.select("story_id").distinct())
    file_index = store.read(tables.ARCHIVE_FILES)
    stories = lookup_by_key(
        file_index.filter("content = 'stories'"),
        STORY_METADATA,
        distinct_ids,
        "story_id",
    )
    keywords = lookup_by_key(
        file_index.filter("content = 'topics'"),
        tables.KEYWORDS.schema,
        distinct_ids,
        "story_id",
    )
    topics_col = array_join(
        collect_ordered_list("token", "word_rank"), TOPIC_SEPARATOR
    ).alias("topics")
    topics = keywords.groupBy("story_id").agg(topics_col)
    joined_df = distinct_ids.join(stories, "story_id", "left").join(
        topics, "story_id", "left"
    )
    position_exprs = ["position IS NOT NULL AS found", "position AS story_position"]
    return joined_df.selectExpr(
        "story_id", *position_exprs, "headline", "body", "topics"
    )
