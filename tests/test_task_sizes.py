"""Tests that row-exploding steps scale their task count with input size. All data is synthetic."""

from __future__ import annotations

import random
import re
import time
from datetime import datetime
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from storytide.jobs.topic_load import EXTRACTORS, run_topic_load
from storytide.operators.alerts import count_new_topic_readers
from storytide.operators.audiences import with_topics
from storytide.operators.keyword_graph import find_related_stories
from storytide.operators.phrases import mark_phrase_matches
from storytide.operators.sessions import story_reads
from storytide.operators.stories import get_current_versions
from storytide.operators.terms import get_current_keywords, text_words
from storytide.plans.text import queries as text
from storytide.plans.topics import queries as topics
from storytide.plans.upkeep import queries as upkeep
from storytide.sources import tables
from storytide.sources.inputs import Inputs
from storytide.streaming import catalogue as streams
from storytide.streaming.feeds import REPLAY_DELIVERIES, replay
from tests.compare import get_physical_plan, rows_of
from tests.made_up import make_fact_row, make_df, hit, session, story, write_tables

NUM_STORIES = 240
STORIES_PER_TASK = 20
# Size of a body of eight four-letter words, including spaces and paragraph tags.
BODY_BYTES = 46
WORDS = ["bond", "zinc", "gold", "corn", "bank", "loan", "debt", "euro", "rate"]


def make_synthetic_tables() -> dict[str, list[dict]]:
    rng = random.Random(1)
    story_ids = [f"s{n}" for n in range(NUM_STORIES)]
    return dict(
        story_metadata=[
            story(story_id, " ".join(rng.choices(WORDS, k=8))) for story_id in story_ids
        ],
        web_sessions=[
            session(f"v{n}", "20240301", hit(*story_ids[n:90:30])) for n in range(30)
        ],
        fact_history=[make_fact_row(20240301, "s0", datetime(2024, 3, 2))],
        custom_stop_words=[{"word": "bond"}, {"word": "gold corn"}],
    )


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> Inputs:
    return Inputs(
        spark,
        write_tables(tmp_path_factory.mktemp("stories"), **make_synthetic_tables()),
    )


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(
        "storytide.operators.stories.TASK_BODY_BYTES", STORIES_PER_TASK * BODY_BYTES
    )


def get_max_partition_size(df) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("copies, shuffles", [(1, 1), (50, 2)])
def test_current_versions_use_small_partitions_despite_duplicates(
    inputs, copies, shuffles
):
    duplicates_df = inputs.metadata.filter("story_id = 's0'").crossJoin(
        inputs.spark.range(copies)
    )
    current_df = get_current_versions(inputs.metadata.union(duplicates_df.drop("id")))
    assert get_physical_plan(current_df).count("Exchange hashpartitioning") == shuffles
    assert get_max_partition_size(current_df) < 2 * STORIES_PER_TASK
    assert rows_of(current_df) == rows_of(inputs.metadata)


def test_phrase_removal_uses_small_partitions(inputs):
    assert (
        get_max_partition_size(text.story_phrase_removal(inputs.spark, inputs.folder))
        < 2 * STORIES_PER_TASK
    )


def test_phrase_matching_marks_each_token_once_without_aggregating_by_position(spark):
    stories_df = make_df(
        spark, "story_id string, body string", [("s", "<p>a b c d</p>")]
    )
    marked_df = mark_phrase_matches(
        stories_df, make_df(spark, "word string", zip(["a b", "a b c", "a b x y"]))
    )
    assert not re.search(
        r"Aggregate\(keys?=\[[^\]]*token_position", get_physical_plan(marked_df)
    )
    actual_df = marked_df.select("token", "match_length", "in_phrase")
    expected = [
        ("a", 3, True),
        ("b", None, True),
        ("c", None, True),
        ("d", None, False),
    ]
    assert rows_of(actual_df) == expected


@pytest.fixture
def texts_per_task(monkeypatch) -> list[int]:
    """Record the largest partition's row count for each DataFrame that is tokenized."""
    max_sizes = []

    def text_words_spy(df, *args):
        max_sizes.append(get_max_partition_size(df))
        return text_words(df, *args)

    monkeypatch.setattr("storytide.operators.terms.text_words", text_words_spy)
    return max_sizes


@pytest.mark.parametrize(
    "query",
    [
        upkeep.stop_list_keyword_refresh,
        topics.area_topic_affinity,
        topics.city_topic_overlap,
        text.document_term_matrix,
        topics.hub_topic_overlap,
        topics.topic_cooccurrence,
        topics.topic_reach_windows,
        topics.topic_sharing_alert_history,
        topics.topic_word_groups,
        text.story_keywords,
        upkeep.story_topic_star,
        topics.topic_reading_alert,
        upkeep.stored_topic_history,
        topics.related_stories,
    ],
)
def test_queries_count_terms_in_small_partitions(inputs, texts_per_task, query):
    query(inputs.spark, inputs.folder)
    assert max(texts_per_task) < 2 * STORIES_PER_TASK


def test_joining_topics_to_reads_uses_small_partitions(inputs, monkeypatch):
    reads_df = story_reads(inputs.sessions)
    keywords_df = get_current_keywords(inputs.metadata, inputs.stop_list)
    expected = rows_of(with_topics(reads_df, keywords_df, "full_visitor_id"))
    monkeypatch.setattr("storytide.operators.audiences.TASK_READS", 10)
    actual_df = with_topics(reads_df, keywords_df, "full_visitor_id")
    assert (
        rows_of(actual_df) == expected
        and get_max_partition_size(actual_df) < len(expected) / 4
    )


@pytest.mark.parametrize(
    "stream",
    [
        streams.alerts,
        streams.alert_episodes,
    ],
)
def test_streams_count_terms_in_small_partitions(inputs, store, texts_per_task, stream):
    stream(store, inputs)
    assert max(texts_per_task) < 2 * STORIES_PER_TASK


def test_replay_writes_batches_without_buffering_all_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "storytide.streaming.feeds.scratch_folder", lambda *_: str(tmp_path)
    )
    isolated_spark = spark.newSession()
    ids = range(300_000)
    isolated_spark.conf.set("parquet.block.size", 16_384)
    original_conf = isolated_spark.conf.getAll

    def yield_batches_and_wait_for_flush(_):
        yield from pa.table({"id": ids}).to_batches(10_000)
        for _ in range(300):
            file_sizes = [file.stat().st_size for file in tmp_path.rglob("*.parquet")]
            if sum(size > 16_384 for size in file_sizes) == REPLAY_DELIVERIES:
                return
            time.sleep(0.1)
        raise TimeoutError("the task holds its rows back until it has read them all")

    start_stream = Mock()
    replay(
        isolated_spark.range(0, 1, 1, 1).mapInArrow(
            yield_batches_and_wait_for_flush, "id long"
        ),
        start_stream,
    )
    replayed_df = isolated_spark.read.parquet(
        str(tmp_path / "arrived"), recursiveFileLookup=True
    )
    assert sorted(replayed_df.toArrow()["id"].to_pylist()) == list(ids)
    assert (
        start_stream.call_count == REPLAY_DELIVERIES
        and isolated_spark.conf.getAll == original_conf
    )


def test_count_new_topic_readers_repartitions_by_visitor(inputs, monkeypatch):
    reads_df = story_reads(inputs.sessions)
    keywords_df = get_current_keywords(inputs.metadata, inputs.stop_list)
    previous_reads_df = reads_df.filter("story_id < 's3'")
    expected = rows_of(
        count_new_topic_readers(reads_df, previous_reads_df, keywords_df)
    )
    monkeypatch.setattr("storytide.operators.alerts.TASK_READS", 10)
    actual_df = count_new_topic_readers(reads_df, previous_reads_df, keywords_df)
    assert re.search(
        r"hashpartitioning\(full_visitor_id.*REPARTITION_BY_NUM",
        get_physical_plan(actual_df),
    )
    assert expected and rows_of(actual_df) == expected


def test_topic_load_counts_terms_in_small_partitions(inputs, store, texts_per_task):
    store.append(
        tables.STORIES, inputs.metadata.selectExpr("*", "1L AS job_number"), "job-1"
    )
    ledger_row = dict(
        job_number=1,
        distinct_story_load=NUM_STORIES,
        accumulated_story_load=NUM_STORIES,
    )
    store.log(tables.LEDGER, [ledger_row], "job-1")
    assert run_topic_load(store, inputs.stop_list, EXTRACTORS["counts"]).promoted
    assert max(texts_per_task) < 2 * STORIES_PER_TASK


def test_find_related_stories_uses_small_partitions(inputs, monkeypatch):
    keywords_df = get_current_keywords(inputs.metadata, inputs.stop_list)
    expected = rows_of(find_related_stories(keywords_df))
    monkeypatch.setattr("storytide.operators.keyword_graph.TASK_KEYWORDS", 120)
    actual_df = find_related_stories(keywords_df)
    assert (
        rows_of(actual_df) == expected
        and get_max_partition_size(actual_df) < len(expected) / 4
    )
