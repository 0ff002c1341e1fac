"""Tests for the state of streaming tables between micro-batches and after a batch is retried."""

from __future__ import annotations

import random
from datetime import datetime
from functools import partial

from storytide.operators.facts import apply_count_deltas
from storytide.plans.facts.queries import story_fact
from storytide.sources import schemas, tables
from storytide.sources.schemas import INT, LONG, TEXT, build_struct
from storytide.sources.store import Table
from storytide.streaming import catalogue as streams
from storytide.streaming.state import (
    MAX_FOLDERS,
    ChangeLog,
    extend,
    select_folders_to_compact,
)
from tests.compare import get_physical_plan, rows_of
from tests.made_up import make_df, hit, session, story
from tests.scenarios import THREE_DAY_INPUTS, scenario


def get_input_files(world, table: Table, path_filter: str = "") -> set[str]:
    return {
        path for path in world.store.read(table).inputFiles() if path_filter in path
    }


def count_batch_rows(world, table: Table, batch_id: int) -> int:
    return world.store.read(table, loads=[f"batch-{batch_id}"]).count()


def make_location(index: int) -> tuple:
    return ("Land", f"Town {index}", "1", "2")


@scenario
def test_streamed_reads_are_deduplicated(world):
    start_stream = streams.reads(world.store, world.inputs())
    duplicate_session = session("u", "20240310", hit("a", "a"), hit("a"))
    world.deliver(start_stream, duplicate_session, duplicate_session)
    world.deliver(
        start_stream, duplicate_session, session("late", "20230101", hit("a"))
    )
    world.repeat_last_batch(start_stream)
    page_views = world.stored(tables.LIVE_READS, "full_visitor_id", "page_views")
    assert page_views == [("late", 1), ("u", 2)]


@scenario
def test_later_session_upserts_streamed_fact_rows(world):
    areas = [{"account_id": "R1", "functional_area": "Finance"}]
    start_stream = streams.facts(world.store, world.inputs(reader_areas=areas))
    read_facts = partial(
        world.live, "facts", "story_id", "functional_area", "daily_rank"
    )
    world.deliver(
        start_stream,
        session("u", "20240301", hit("b")),
        session("u", "20240302", hit("c")),
    )
    assert read_facts() == [("b", "n/a", 1), ("c", "n/a", 1)]
    other_day_files = get_input_files(world, tables.LIVE_FACTS, "visit_date=20240302")
    world.deliver(start_stream, session("u", "20240301", hit("a", "b", account="R1")))
    world.repeat_last_batch(start_stream)
    assert read_facts() == [("a", "Finance", 1), ("b", "Finance", 2), ("c", "n/a", 1)]
    assert (
        other_day_files
        and get_input_files(world, tables.LIVE_FACTS, "visit_date=20240302")
        == other_day_files
    )


@scenario
def test_single_session_does_not_rewrite_large_partition(world):
    start_stream = streams.facts(world.store, world.inputs())
    sessions = [
        session(f"v{n}", "20240301", hit("b"), place=make_location(n % 200))
        for n in range(2000)
    ]
    world.deliver(start_stream, *sessions)
    files_before = get_input_files(world, tables.LIVE_FACTS)
    world.deliver(
        start_stream, session("v7", "20240301", hit("a"), place=make_location(3))
    )
    assert files_before < get_input_files(world, tables.LIVE_FACTS)
    assert count_batch_rows(world, tables.LIVE_FACTS, 1) == 1
    facts = world.live("facts", "story_id", "uvs", "daily_rank")
    assert facts == [("a", 1, 2)] + [("b", 10, 1)] * 200


@scenario
def test_small_batch_across_many_cities_writes_only_changed_rows(world):
    rng = random.Random(1)

    def make_random_session() -> dict:
        story_ids = [f"story {int(rng.paretovariate(0.3))}" for _ in range(3)]
        page_hit = hit(
            *story_ids, account=rng.choice([None, None, "R0", "R1", "R2", "unlisted"])
        )
        location = (*make_location(rng.randrange(40))[:3], rng.choice("12"))
        return session(f"v{rng.randrange(3000)}", "20240301", page_hit, place=location)

    sessions = [make_random_session() for _ in range(6000)]
    areas = [{"account_id": f"R{n}", "functional_area": f"area {n}"} for n in range(3)]
    inputs = world.inputs(web_sessions=sessions, reader_areas=areas)
    start_stream = streams.facts(world.store, inputs)
    world.deliver(start_stream, *sessions[60:])
    files_before = get_input_files(world, tables.LIVE_FACTS)
    facts_before = world.live("facts")
    world.deliver(start_stream, *sessions[:60])
    facts = world.live("facts")
    assert facts == rows_of(story_fact(world.spark, inputs.folder))
    assert files_before < get_input_files(world, tables.LIVE_FACTS)
    changed_rows = {row[:-1] for row in facts_before} ^ {row[:-1] for row in facts}
    changed_keys = {(*row[:6], row[8]) for row in changed_rows}
    assert (
        count_batch_rows(world, tables.LIVE_FACTS, 1)
        == len(changed_keys)
        < len(facts) / 10
    )


@scenario
def test_streamed_fact_tracks_account_changes_and_stores_each_headline_once_per_batch(
    world,
):
    rng = random.Random(4)
    locations = [
        make_location(1),
        (*make_location(1)[:2], None, None),
        make_location(2),
        ("Land", None, "1", "2"),
        None,
    ]

    def make_random_session() -> dict:
        page_hit = hit(*rng.choices("abc", k=2), account=rng.choice([None, *"1234"]))
        visit_date = rng.choice(["20240301", "20240302"])
        return session(
            f"v{rng.randrange(15)}", visit_date, page_hit, place=rng.choice(locations)
        )

    sessions = [make_random_session() for _ in range(90)]
    account_areas = [
        ("1", "Finance"),
        ("2", "Finance"),
        ("2", "Law"),
        ("2", "Law"),
        ("3", None),
    ]
    areas = [
        {"account_id": account, "functional_area": area}
        for account, area in account_areas
    ]
    inputs = world.inputs(
        web_sessions=sessions, reader_areas=areas, story_metadata=[story("a")]
    )
    start_stream = streams.facts(world.store, inputs)
    for batch in (sessions[:30], sessions[20:60], sessions[60:]):
        world.deliver(start_stream, *batch)
    assert world.live("facts") == rows_of(story_fact(world.spark, inputs.folder))
    assert "headline" not in world.store.read(tables.LIVE_FACTS).columns
    assert count_batch_rows(world, tables.LIVE_FACT_LABELS, 2) == 3


def test_apply_count_deltas_uses_one_shuffle(spark):
    key_columns = (
        "visit_date country city latitude longitude story_id functional_area".split()
    )
    key_schema = ", ".join(f"{name} string" for name in key_columns)
    key_prefix = ("20240301", *make_location(1), "a")
    stored_rows = [(*key_prefix, "n/a", 1, None, 0), (*key_prefix, "n/a", 2, None, 1)]
    delta_rows = [
        (*key_prefix, None, 1, None),
        (*key_prefix[:3], None, None, "a", "Law", None, 1),
    ]
    counts_df = make_df(
        spark, f"{key_schema}, uvs long, uvs_by_fa long, revision long", stored_rows
    )
    deltas_df = make_df(
        spark, f"{key_schema}, place_change int, area_change int", delta_rows
    )
    updated_df = apply_count_deltas(counts_df, deltas_df)
    assert get_physical_plan(updated_df).count("Exchange") == 1
    assert rows_of(updated_df) == [
        (*key_prefix, "Law", 3, 1),
        (*key_prefix, "n/a", None, None),
    ]


@scenario
def test_story_streams_write_only_stories_in_current_batch(world):
    stories = [story(f"s{n:03d}", "bond yield") for n in range(500)]
    sessions = [session("u", "20240301", hit(row["story_id"])) for row in stories]
    start_new_stories = streams.new_stories(
        world.store, world.inputs(story_metadata=stories)
    )
    start_keywords = streams.keywords(world.store, world.inputs())
    metadata_feed = world.second_feed()
    for batch_slice in (slice(5, None), slice(5)):
        world.deliver(start_new_stories, *sessions[batch_slice])
        world.drop_off(
            *stories[batch_slice], schema=schemas.STORY_METADATA, feed=metadata_feed
        )
        start_keywords(metadata_feed).awaitTermination()
    assert (len(world.live("new_stories")), len(world.live("keywords"))) == (500, 1000)
    output_tables = [
        tables.LIVE_NEW_STORIES,
        tables.LIVE_STORY_DATES,
        tables.LIVE_KEYWORDS,
    ]
    assert [count_batch_rows(world, table, 1) for table in output_tables] == [5, 5, 10]


@scenario
def test_change_log_keeps_latest_rows_per_key_and_does_not_compact_large_folder(world):
    table = Table(
        "live",
        "notes",
        build_struct(key=INT, value=TEXT, revision=LONG),
        sorted_by="key",
    )
    change_log, rng, latest = ChangeLog(table, ["key"]), random.Random(2), {}
    for batch_id in range(MAX_FOLDERS + 3):
        keys = rng.sample(range(6), 2) if batch_id else range(5000)
        updates = {
            key: [str(rng.random()) for _ in range(rng.randint(1, 3))] for key in keys
        }
        rows = [(key, value) for key in updates for value in updates[key]]
        change_log.replace(
            world.store, make_df(world.spark, "key int, value string", rows), batch_id
        )
        latest |= updates
    assert rows_of(change_log.current(world.store)) == sorted(
        (k, v) for k in latest for v in latest[k]
    )
    assert len(
        world.store.loads(table)
    ) < MAX_FOLDERS and "batch-0" in world.store.loads(table)


def test_size_based_compaction_limits_write_amplification():
    folder_sizes, rows_rewritten = {}, 0
    for batch_id in range(10_000):
        if len(folder_sizes) >= MAX_FOLDERS and (
            compacted_size := sum(
                map(folder_sizes.pop, select_folders_to_compact(folder_sizes))
            )
        ):
            folder_sizes[f"merged-{batch_id}"], rows_rewritten = (
                compacted_size,
                rows_rewritten + compacted_size,
            )
        folder_sizes[f"batch-{batch_id}"] = 1
        assert len(folder_sizes) <= 15
    assert rows_rewritten < 10 * 10_000


@scenario
def test_account_propagates_to_visitors_earlier_and_later_cities(world):
    areas = [{"account_id": f"R{n}", "functional_area": f"area {n}"} for n in (1, 2)]
    start_stream = streams.facts(world.store, world.inputs(reader_areas=areas))
    for index, account in enumerate(["R1", "R2", None]):
        session_row = session(
            "u", "20240301", hit("a", account=account), place=make_location(index)
        )
        world.deliver(start_stream, session_row)
    assert world.live("facts", "functional_area") == [("area 2",)] * 3


@scenario
def test_compaction_bounds_folder_and_load_counts(world):
    table = Table("live", "notes", build_struct(day=TEXT, value=INT), split_by="day")
    for batch_id in range(MAX_FOLDERS + 2):
        batch_df = make_df(world.spark, "day string, value int", [("busy", batch_id)])
        for _ in range(2):
            assert extend(world.store, table, batch_df, f"batch-{batch_id}") == ["busy"]
    assert len(world.store.loads(table)) == len(get_input_files(world, table)) == 3
    assert world.stored(table, "value") == [
        (batch_id,) for batch_id in range(MAX_FOLDERS + 2)
    ]


@scenario
def test_late_and_duplicate_readers_are_merged_into_their_windows(world):
    start_stream = streams.city_readers(world.store, world.inputs())
    midnight = datetime(2024, 3, 10)
    world.deliver(
        start_stream, session("u", "20240310", hit("a"), visit_start=midnight)
    )
    world.deliver(
        start_stream,
        session("u", "20240309", hit("a")),
        session("v", "20240309", hit("a")),
    )
    world.repeat_last_batch(start_stream)
    assert world.stored(tables.LIVE_CITY_READERS, "window_start", "readers") == [
        (datetime(2024, 3, 8), 2),
        (datetime(2024, 3, 9), 2),
        (midnight, 1),
    ]


@scenario
def test_late_arriving_session_corrects_first_session_of_new_story(world):
    start_stream = streams.new_stories(world.store, world.inputs(**THREE_DAY_INPUTS))
    world.deliver(
        start_stream, session("u", "20240302", hit("a", "unknown"), session_id=1)
    )
    assert world.live("new_stories", "first_session_id") == [(1,)]
    world.deliver(
        start_stream, session("v", "20240301", hit("a"), session_id=2, place=None)
    )
    world.repeat_last_batch(start_stream)
    assert world.live("new_stories", "first_session_id", "first_city") == [(2, None)]
    files_before = get_input_files(world, tables.LIVE_NEW_STORIES)
    world.deliver(start_stream, session("w", "20240303", hit("a")))
    assert get_input_files(world, tables.LIVE_NEW_STORIES) == files_before


@scenario
def test_alert_counts_distinct_readers_and_clears_when_window_advances(world):
    inputs = world.inputs(story_metadata=[story("a", "bond yield"), story("b", "bond")])
    start_stream = streams.alerts(world.store, inputs)
    initial_sessions = [session(visitor, "20240310", hit("a")) for visitor in "uvv"]
    world.deliver(start_stream, *initial_sessions, session("idle", "20240301"))
    world.deliver(
        start_stream, *[session(visitor, "20240310", hit("b")) for visitor in "vw"]
    )
    world.repeat_last_batch(start_stream)
    assert world.stored(tables.LIVE_ALERTS, "token", "observed") == [("bond", 3)]
    world.deliver(start_stream, session("idle", "20240312"))
    assert world.stored(tables.LIVE_ALERTS, "token") == []


@scenario
def test_streamed_keywords_use_current_story_version(world):
    start_stream = streams.keywords(world.store, world.inputs())
    send_batch = partial(world.deliver, start_stream, schema=schemas.STORY_METADATA)
    april = datetime(2024, 4, 1)
    send_batch(
        story("a", "bond"), story("b", "zinc"), story("c", "coal", published_at=None)
    )
    send_batch(
        story("a", "older", published_at=None),
        story("b", None, published_at=april),
        story("c", "wind", published_at=april),
        story(None, "nobody"),
    )
    world.repeat_last_batch(start_stream)
    send_batch(story("b", "zinc"))
    assert world.live("keywords", "story_id", "token") == [("a", "bond"), ("c", "wind")]

    files_before = get_input_files(world, tables.LIVE_STORY_VERSIONS)
    send_batch(
        story("a", "tied and greater"), story("c", "tied and less", published_at=april)
    )
    assert ("a", "greater") in world.live("keywords", "story_id", "token")
    assert ("c", "wind") in world.live("keywords", "story_id", "token")
    assert files_before < get_input_files(world, tables.LIVE_STORY_VERSIONS)
