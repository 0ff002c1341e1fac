"""Idempotent maintenance jobs that refresh or repair stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from storytide.operators.facts import (
    FACT_LABEL_COLUMNS,
    compute_place_rankings,
    find_ranking_changes,
    refresh_fact_labels,
    deduplicate_facts,
)
from storytide.operators.joins import semi_join, anti_join
from storytide.operators.sessions import story_reads
from storytide.operators.stories import (
    get_current_labels,
    get_current_versions,
    get_current_versions_for_ids,
    merge_stories,
)
from storytide.operators.terms import (
    get_current_keywords,
    frequent_words,
    keyword_changes,
    term_counts,
)
from storytide.sources import tables
from storytide.sources.scratch import materialize, temporary_scratch
from storytide.sources.session_export import list_exported_days, read_session_export
from storytide.sources.store import Store, Table


def get_partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a day, month or bucket."""
    return [value for (value,) in df.select(column).distinct().collect()]


def replace_rows(
    store: Store,
    table: Table,
    delete_keys_df: DataFrame,
    insert_df: DataFrame,
    partitions: Sequence | None = None,
) -> None:
    """Atomically delete rows matching ``delete_keys_df`` on all its columns and add ``insert_df``.

    If both are known to fall within certain ``partitions``, pass them to read and rewrite only
    those.
    """
    updated_df = anti_join(
        store.read(table, partitions), delete_keys_df, *delete_keys_df.columns
    ).unionByName(insert_df)
    if partitions is None:
        store.overwrite(table, updated_df)
    else:
        store.replace_splits(table, updated_df, partitions)


def ingest_sessions(
    store: Store, export_path: str, first_day: date, last_day: date
) -> list[str]:
    """Deduplicate and store the exported sessions for a date range; return the days found."""
    days = list_exported_days(store.spark, export_path, first_day, last_day)
    sessions = read_session_export(store.spark, export_path, days).dropDuplicates(
        ["session_id"]
    )
    store.replace_splits(tables.SESSIONS, sessions, days)
    return days


@temporary_scratch()
def restate_rankings(store: Store, sessions: DataFrame, late: DataFrame) -> DataFrame:
    """Recompute rankings for days with late-arriving sessions and return the rows that changed.

    ``sessions`` must include the ``late`` ones, because distinct reader counts are not additive.
    """
    days = get_partition_values(late, "visit_date")
    previous_df = store.read(tables.RANKINGS, days)
    restated_df = compute_place_rankings(
        story_reads(sessions.filter(col("visit_date").isin(days)))
    )
    store.replace_splits(tables.RANKINGS, restated_df, days)
    return find_ranking_changes(previous_df, store.read(tables.RANKINGS, days))


def merge_current_stories(store: Store, metadata: DataFrame, job_number: int) -> None:
    """Upsert the current story versions into the merged story table."""
    target_df = store.read(tables.MERGED_STORIES)
    merged_df = merge_stories(target_df, get_current_versions(metadata), job_number)
    store.overwrite(tables.MERGED_STORIES, merged_df)


def repair_facts(store: Store) -> None:
    """Remove duplicate appends and superseded loads of a day from the production fact table."""
    store.overwrite(tables.FACTS, deduplicate_facts(store.read(tables.FACTS)))


@temporary_scratch()
def relabel_facts(store: Store, metadata: DataFrame) -> None:
    """Update production facts with each story's current section, date and headline."""
    labels_df = get_current_labels(metadata, *FACT_LABEL_COLUMNS)
    store.overwrite(
        tables.FACTS, refresh_fact_labels(store.read(tables.FACTS), labels_df)
    )


@temporary_scratch()
def refresh_keywords(
    store: Store, metadata: DataFrame, old_list: DataFrame, new_list: DataFrame
) -> DataFrame:
    """Update the stored keywords after a stop word list change and return the keyword changes.

    If stop words were only added, a story can gain a keyword only by losing one, so only those
    stories are reprocessed. A removed stop word may appear in any story and forces a full refresh.
    """
    previous_df = store.read(tables.KEYWORDS)
    if anti_join(old_list.dropna(), new_list, "word").isEmpty():
        stop_word_matches_df = semi_join(
            previous_df, new_list.selectExpr("word AS token"), "token"
        )
        affected_ids_df = materialize(
            stop_word_matches_df.select("story_id").distinct()
        )
        term_counts_df = term_counts(
            get_current_versions_for_ids(metadata, affected_ids_df), new_list
        )
        replace_rows(
            store, tables.KEYWORDS, affected_ids_df, frequent_words(term_counts_df)
        )
    else:
        store.overwrite(tables.KEYWORDS, get_current_keywords(metadata, new_list))
    return keyword_changes(previous_df, store.read(tables.KEYWORDS))
