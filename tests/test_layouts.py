"""Tests for read-optimized table layouts: sorted by story ID for lookups, bucketed for joins."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from storytide.jobs.archive import look_up_stories, publish_archive
from storytide.jobs.star import STORY_SHARD_KEY, StarSchema, publish_star
from storytide.operators.joins import MAX_PUSHDOWN_KEYS
from storytide.sources.ranged import FileSizeOptions
from storytide.sources.schemas import FACT_HISTORY, STORY_METADATA
from storytide.sources.scratch import create_small_df
from storytide.sources.store import Store
from tests.compare import assert_same_rows, get_physical_plan, count_scanned_rows
from tests.made_up import make_fact_row, make_df, story
from tests.scenarios import FIRST

IDS = sorted(
    [*(f"S{n:05d}" for n in range(0, 12_000, 2)), "", " S", "s00002", "\uffff", "📈"]
)
TEXTS = {
    story_id: None if n % 7 == 0 else f"zinc bond bond {n}"
    for n, story_id in enumerate(IDS)
}
FILES, BUCKETS = 6, 8


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    story_rows = [story(story_id, text) for story_id, text in TEXTS.items()] + [
        story(None)
    ]
    random.Random(1).shuffle(story_rows)
    metadata_df = create_small_df(spark, STORY_METADATA, story_rows)
    empty_stop_words_df = make_df(spark, "word string", [])
    publish_archive(
        Store(spark, folder),
        metadata_df,
        empty_stop_words_df,
        FileSizeOptions(FILES, 4000),
    )
    return folder


def look_up_ids(spark, archive, ids: list):
    return look_up_stories(
        Store(spark, archive), make_df(spark, "story_id string", zip(ids))
    )


@pytest.mark.parametrize("content", ["stories", "topics"])
def test_parallel_write_produces_sorted_files_with_disjoint_key_ranges(
    archive, content
):
    paths = archive.glob(f"published/archive/*/{content}/*.parquet")
    ids_per_file = sorted(pq.read_table(path)["story_id"].to_pylist() for path in paths)
    assert len(ids_per_file) == FILES and all(
        ids == sorted(ids) for ids in ids_per_file
    )
    assert all(
        prev_ids[-1] < next_ids[0] for prev_ids, next_ids in pairwise(ids_per_file)
    )
    assert max(map(len, ids_per_file)) < 2 * min(map(len, ids_per_file))


@pytest.mark.parametrize("known", [0, 40, MAX_PUSHDOWN_KEYS + 1])
def test_lookup_matches_python_reference_for_any_request_size(spark, archive, known):
    edge_case_ids = [
        "",
        "📈",
        "\uffff",
        "📈📈",
        "S00001",
        "S00002 ",
        "s00002",
        "s00002",
        None,
    ]
    requested_ids = edge_case_ids + random.Random(known).sample(IDS, known)

    def build_expected_row(story_id: str | None) -> tuple:
        if story_id not in TEXTS:
            return (story_id, False, None, None, None, None)
        story_row = story(story_id, TEXTS[story_id])
        topics = TEXTS[story_id] and "bond, zinc"
        return (
            story_id,
            True,
            IDS.index(story_id) + 1,
            story_row["headline"],
            story_row["body"],
            topics,
        )

    assert_same_rows(
        look_up_ids(spark, archive, requested_ids).collect(),
        map(build_expected_row, set(requested_ids)),
    )


def test_lookup_prunes_files_and_row_groups(spark, archive):
    result_df = look_up_ids(spark, archive, ["S00100", "S01100", "S11900"])
    assert sum("/stories/" in path for path in result_df.inputFiles()) == 2
    assert 3 <= count_scanned_rows(result_df, "/stories/") < 0.06 * len(IDS)


def test_bloom_filters_skip_row_groups_for_missing_ids_within_key_range(spark, archive):
    result_df = look_up_ids(
        spark, archive, [f"S{n:05d}" for n in range(1, 12_000, 150)]
    )
    assert sum("/stories/" in path for path in result_df.inputFiles()) == FILES
    assert count_scanned_rows(result_df, "/stories/") < 0.06 * len(IDS)


def test_lookup_handles_empty_request_and_missing_archive(spark, archive, tmp_path):
    assert look_up_ids(spark, archive, []).collect() == []
    assert [
        row.found for row in look_up_ids(spark, tmp_path, ["S00002"]).collect()
    ] == [False]


RNG = random.Random(2)
# Skew the data: one hot story accounts for a third of the fact rows.
FACTS = [
    make_fact_row(
        20240301 + n % 4,
        "hot" if n % 3 == 0 else f"s{RNG.randrange(300)}",
        FIRST,
        city=RNG.choice([None, *map(str, range(200))]),
        functional_area=RNG.choice("xyz"),
        uvs=RNG.randint(1, 4),
    )
    for n in range(9000)
]
TOPICS = {
    story_id: RNG.sample("abcdefgh", 2)
    for story_id in ["hot", *(f"s{n}" for n in range(250))]
}


@pytest.fixture(scope="module")
def star_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("the star's")
    topic_rows = [
        (story_id, token, 1, 1) for story_id in TOPICS for token in TOPICS[story_id]
    ]
    topics_df = make_df(
        spark,
        "story_id string, token string, occurrences long, word_rank int",
        topic_rows,
    )
    details_df = make_df(
        spark, "story_id string, headline string", [(s, s.upper()) for s in TOPICS]
    )
    facts_df = create_small_df(spark, FACT_HISTORY, FACTS)
    publish_star(Store(spark, folder), facts_df, topics_df, details_df, BUCKETS)
    return folder


@pytest.fixture(scope="module")
def star(spark, star_folder) -> StarSchema:
    """Open the star schema in a new session with its catalog entries dropped and broadcast joins off."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    for table in session.catalog.listTables(pattern="storytide_*"):
        if star_folder.name in str(
            session.sql(f"DESCRIBE EXTENDED {table.name}").collect()
        ):
            session.sql(f"DROP TABLE {table.name}")
    return StarSchema.open(Store(session, star_folder))


def test_bucketed_tables_join_without_shuffle(star):
    joined_df = star.facts.join(star.topics, STORY_SHARD_KEY).join(
        star.details, STORY_SHARD_KEY
    )
    assert len(joined_df.collect()) == 2 * sum(
        row["story_id"] in TOPICS for row in FACTS
    )
    assert get_physical_plan(joined_df).count(
        "SortMergeJoin"
    ) >= 2 and "Exchange" not in get_physical_plan(joined_df)


def test_hot_story_does_not_skew_buckets(star_folder):
    paths = star_folder.glob("published/star/*/facts/*.parquet")
    ids_per_file = [pq.read_table(path)["story_id"].to_pylist() for path in paths]
    assert (
        len(ids_per_file) == BUCKETS
        and max(map(len, ids_per_file)) < 1.6 * len(FACTS) / BUCKETS
    )
    assert sum("hot" in ids for ids in ids_per_file) > BUCKETS / 2


def test_topic_history_matches_python_reference_and_shuffles_only_aggregates(star):
    city_visitors = Counter()
    story_reads = Counter()
    topic_stories = defaultdict(list)
    for row in FACTS:
        city_key = (row["date_key"], row["story_id"], row["city"])
        city_visitors[city_key] = max(city_visitors[city_key], row["uvs"])
    for (day, story_id, _), visitors in city_visitors.items():
        story_reads[day, story_id] += visitors
    for (day, story_id), count in story_reads.items():
        for token in TOPICS.get(story_id, [None]):
            topic_stories[day, token].append((-count, story_id))
    expected = []
    for key, stories in topic_stories.items():
        (neg_max_reads, top_story_id), total_reads = min(stories), -sum(
            count for count, _ in stories
        )
        expected.append(
            (
                *key,
                len(stories),
                total_reads,
                top_story_id,
                -neg_max_reads,
                key[1] and top_story_id.upper(),
            )
        )

    history_df = star.topic_history()
    assert_same_rows(history_df.collect(), expected)
    assert all(
        "token" in keys
        for keys in re.findall(r"Exchange (.*)", get_physical_plan(history_df))
    )


def test_open_raises_when_star_schema_is_missing(store):
    with pytest.raises(FileNotFoundError):
        StarSchema.open(store)
