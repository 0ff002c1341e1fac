"""Tests for event-time streams against Python references, with restarts and out-of-order data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial
from itertools import groupby, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.errors import StreamingQueryException

from storytide.sources import schemas, tables
from storytide.streaming import catalogue as streams
from storytide.streaming.hours import WATERMARK_DELAY, start_hours
from storytide.streaming.matching import StreamJoinConfig, start_matching
from storytide.streaming.trends import TrendState
from tests.compare import assert_same_rows
from tests.made_up import LONDON, hit, session, story
from tests.scenarios import scenario

# DST starts on this day in the test session's time zone, so 02:30 does not exist.
MIDNIGHT = datetime(2024, 3, 10)
ONE_MICROSECOND = timedelta(microseconds=1)


def at(hours: float) -> datetime:
    return MIDNIGHT + timedelta(hours=hours)


def make_visit(start: datetime, exported_at: datetime, *story_ids: str) -> dict:
    return session(
        "u",
        f"{start:%Y%m%d}",
        hit(*story_ids),
        visit_start=start,
        exported_at=exported_at,
    )


def get_story_ids(visit: dict) -> set[str]:
    return {
        dim["dim_value"]
        for hit_row in visit["hits"]
        for dim in hit_row["custom_dimensions"]
    }


def get_state_metric(query, metric: str) -> list[int]:
    """Return a query progress metric for each batch, summed over all stateful operators."""
    return [
        sum(op[metric] for op in batch["stateOperators"])
        for batch in query.recentProgress
    ]


def run_one_file_per_batch(env, start_stream) -> None:
    start_stream(replace(env.feed, max_batch_bytes=1)).awaitTermination()


@scenario
def test_hourly_window_is_emitted_once_at_watermark_and_state_is_evicted(env):
    start_stream = partial(start_hours, env.store)
    first_visit = make_visit(at(2.5), at(3), "a", "b")
    env.deliver(
        start_stream,
        first_visit,
        first_visit,
        make_visit(at(3), at(6) - ONE_MICROSECOND, "a"),
    )
    env.deliver(
        start_stream,
        first_visit,
        make_visit(at(3) - ONE_MICROSECOND, at(6) - ONE_MICROSECOND, "a"),
    )
    assert env.stored(tables.CLOSED_HOURS, "story_id") == []
    assert env.live("hourly_readership")[0] == (at(2), "a", 2, 0, False)

    closing_query = env.deliver(start_stream, make_visit(at(5), at(6)))
    env.repeat_last_batch(start_stream)
    published = env.stored(
        tables.CLOSED_HOURS, "window_start", "story_id", "punctual_sessions"
    )
    assert published == [(at(2), "a", 2), (at(2), "b", 1)]
    assert max(
        env.stored(tables.HOUR_PROGRESS, "released_counts", "released_reads")
    ) == (2, 3)
    assert sum(get_state_metric(closing_query, "numRowsRemoved")) == 2 + 3
    assert get_state_metric(closing_query, "numRowsTotal")[-1] == 2

    files = env.store.read(tables.CLOSED_HOURS).inputFiles()
    late_visit = make_visit(at(2), at(6), "a", "c")
    env.deliver(start_stream, late_visit, late_visit)
    env.deliver(start_stream, late_visit)
    assert env.store.read(tables.CLOSED_HOURS).inputFiles() == files
    assert env.live("hourly_readership") == [
        (at(2), "a", 2, 1, True),
        (at(2), "b", 1, 0, True),
        (at(2), "c", 0, 1, True),
        (at(3), "a", 1, 0, False),
    ]


@scenario
def test_future_dated_visit_closes_no_window_and_failed_batch_loses_no_data(env):
    env.drop_off(
        make_visit(at(1), at(2), "a"),
        make_visit(at(100), at(2), "a"),
        make_visit(at(-9), at(2), "a"),
    )
    with pytest.raises(StreamingQueryException):
        start_hours(
            env.failing_after(tables.HOUR_RECEIPTS), env.feed
        ).awaitTermination()
    env.deliver(partial(start_hours, env.store), make_visit(at(1), at(3), "a"))
    assert env.live("hourly_readership") == [
        (at(-9), "a", 0, 1, True),
        (at(1), "a", 2, 0, False),
        (at(100), "a", 1, 0, False),
    ]


@scenario
def test_out_of_order_files_count_each_session_exactly_once(env):
    rng = random.Random(1)
    start_offsets = [rng.uniform(0, 30) for _ in range(200)]
    time_pairs = [
        (at(hours), at(hours + rng.expovariate(0.5))) for hours in start_offsets
    ]
    visits = [make_visit(*pair, *rng.sample("abc", 2)) for pair in time_pairs]
    visits.sort(key=lambda visit: visit["exported_at"])
    delayed = visits[::9]
    on_time = [visit for i, visit in enumerate(visits) if i % 9]
    for offset in range(0, len(on_time), 30):
        batch, batch_time = (
            on_time[offset : offset + 30],
            on_time[offset]["exported_at"],
        )
        late_visits = [
            visit
            for visit in delayed
            if visit["exported_at"] < batch_time - timedelta(hours=5)
        ]
        env.drop_off(*batch, *late_visits, *on_time[:offset:7])
    env.drop_off(*delayed)
    run_one_file_per_batch(env, partial(start_hours, env.store))

    hours = [
        visit["visit_start"].replace(minute=0, second=0, microsecond=0)
        for visit in visits
    ]
    expected = Counter(
        (hour, story_id)
        for hour, visit in zip(hours, visits)
        for story_id in get_story_ids(visit)
    )
    rows = env.live("hourly_readership")
    assert {
        (hour, story_id): on_time_count + late_count
        for hour, story_id, on_time_count, late_count, _ in rows
    } == expected
    late_by_export_time = sum(
        visit["exported_at"] >= hour + WATERMARK_DELAY
        for hour, visit in zip(hours, visits)
    )
    assert sum(row[3] for row in rows) > 2 * late_by_export_time


def reference_episodes(daily_shares: list[int]) -> list[tuple]:
    """Return (start day, length, peak day, observed, expected) per episode, counting from day 0."""
    alerts = []
    for day in range(2, len(daily_shares)):
        observed, expected = sum(daily_shares[day - 1 : day + 1]), 2 * sum(
            daily_shares[: day - 1]
        ) / (day - 1)
        poisson_cdf = sum(
            expected**n / math.factorial(n) for n in range(observed)
        ) * math.exp(-expected)
        alerts.append(
            (day, observed, expected) if observed >= 3 and poisson_cdf > 0.99 else None
        )
    runs = [list(run) for is_alert, run in groupby(alerts, bool) if is_alert]
    return [
        (run[0][0], len(run), *max(run, key=lambda alert: alert[1])) for run in runs
    ]


@settings(max_examples=300, deadline=None)
@given(
    some.lists(
        some.lists(some.sampled_from([1, 1, 2, 9]), max_size=3), min_size=1, max_size=14
    )
)
def test_trend_state_opens_and_closes_each_episode_once(daily_increments):
    trend, events = TrendState(0, 0), []
    for day, share_count in (
        (day, count)
        for day, increments in enumerate(daily_increments)
        for count in increments
    ):
        events += trend.add(day, share_count)
    events += trend.advance(len(daily_increments) + 9)
    expected = reference_episodes([*map(sum, daily_increments), 0, 0])
    assert [event[1:] for event in events if event[0] == "closed"] == expected
    assert [event[1] for event in events if event[0] == "opened"] == [
        episode[0] for episode in expected
    ]


def shares(day: int, count: int, story_id: str = "a", place=LONDON) -> list[dict]:
    share_hit = hit(story_id, kind="SOCIAL")
    return [
        session("u", f"202403{day + 1:02d}", share_hit, place=place)
        for _ in range(count)
    ]


@scenario
def test_idle_episode_survives_restarts_and_closes_as_event_time_advances(env):
    start_stream = streams.alert_episodes(
        env.store, env.inputs(story_metadata=[story("a", "bond")])
    )
    read_events = partial(
        env.stored, tables.EPISODE_EVENTS, "alert_days", "peak_observed", "event"
    )
    spike = shares(8, 6)
    env.deliver(start_stream, *shares(0, 1), *spike[:4])
    assert read_events() == [(1, 4, "opened")]
    env.deliver(start_stream, *spike[2:])
    env.repeat_last_batch(start_stream, tables.EPISODE_EVENTS.name)
    env.repeat_last_batch(start_stream, tables.LIVE_SHARES.name)

    env.deliver(start_stream, session("idle", "20240310"))
    assert env.live("alert_episodes", "alert_days", "closed_date") == [(2, None)]
    env.deliver(start_stream, session("idle", "20240320"), *shares(1, 1))
    assert read_events() == [
        (1, 4, "opened"),
        (1, 6, "grew"),
        (2, 6, "closed"),
        (2, 6, "grew"),
    ]
    opened_date = date(2024, 3, 9)
    closed_date = date(2024, 3, 11)
    episode = (*LONDON[:2], "bond", opened_date, 2, opened_date, 6, 2 / 7, closed_date)
    assert env.live("alert_episodes") == [episode]


@scenario
def test_episodes_with_processing_time_trigger_match_reference(env):
    rng = random.Random(2)
    story_texts = {"a": "bond yield", "b": "bond zinc", "c": "the"}
    versions = [story(story_id, text) for story_id, text in story_texts.items()]
    inputs = env.inputs(story_metadata=versions, stop_words=[{"word": "the"}])
    visits = [session("idle", "20240301")]
    daily_shares = defaultdict(lambda: [0] * 15)
    for day, story_id, city in product(range(15), "abcd", [None, *"UVWXYZ"]):
        count = rng.choice([0, 0, 0, 0, 1, 2, 12])
        visits += shares(day, count, story_id, ("Land", city, "1", "2")) * rng.randint(
            1, 2
        )
        for token in story_texts[story_id].split() if city and story_id in "ab" else ():
            daily_shares[city, token][day] += count

    pipeline = streams.alert_episodes(env.store, inputs)(
        replace(env.feed, interval="1 second")
    )
    for i in range(3):
        env.drop_off(*visits[i * len(visits) // 3 : (i + 1) * len(visits) // 3])
        pipeline.queries[0].processAllAvailable()
    pipeline.queries[1].processAllAvailable()
    pipeline.stop()

    def day_to_date(day: int) -> date | None:
        return date(2024, 3, day + 1) if day < 15 else None

    expected = [
        (
            "Land",
            *key,
            day_to_date(start_day),
            days,
            day_to_date(peak_day),
            *metrics,
            day_to_date(start_day + days),
        )
        for key, counts in daily_shares.items()
        for start_day, days, peak_day, *metrics in reference_episodes(counts)
    ]
    assert len(expected) > 5
    assert_same_rows(env.live("alert_episodes"), expected)


JOIN_CONFIG = StreamJoinConfig(
    timedelta(days=2), timedelta(hours=5), timedelta(hours=1), salts=3
)


def run_match_stream(env, visits=(), versions=(), store=None):
    env.drop_off(*visits)
    env.drop_off(*versions, schema=schemas.STORY_METADATA, feed=env.second_feed())
    query = start_matching(store or env.store, env.feed, env.second_feed(), JOIN_CONFIG)
    query.awaitTermination()
    return query


@scenario
def test_read_is_buffered_until_story_arrives_or_reported_unmatched_once(env):
    early_visit = make_visit(at(2.5), at(3), "soon", "never", "backdated")
    run_match_stream(
        env, [early_visit, early_visit], [story("other", published_at=at(2))]
    )
    assert env.live("matched_reads", "matched") == [(False,)] * 3
    run_match_stream(
        env,
        [],
        [story("soon", published_at=at(7.5)), story("never", published_at=None)],
    )
    assert env.stored(tables.READ_MATCHES, "story_id") == [("soon",)]
    assert env.stored(tables.UNMATCHED_READS, "story_id") == []
    assert "late" not in "".join(env.store.splits(tables.ARRIVED_VERSIONS))

    query = run_match_stream(
        env, [make_visit(at(200), at(201), "x")], [story("x", published_at=at(200))]
    )
    assert get_state_metric(query, "numRowsTotal")[-1] == 1 + JOIN_CONFIG.salts
    run_match_stream(
        env, [early_visit], [story("backdated", published_at=at(2.5 - 48))]
    )
    assert env.stored(tables.UNMATCHED_READS, "story_id") == [
        ("backdated",),
        ("never",),
    ]
    assert env.live("matched_reads", "story_id", "headline") == [
        ("backdated", "About backdated"),
        ("never", None),
        ("soon", "About soon"),
        ("x", "About x"),
    ]


@scenario
def test_reads_share_one_state_row_per_story_and_day_but_match_individually(env):
    visits = [make_visit(at(hour), at(48), "a") for hour in range(48)]
    query = run_match_stream(env, visits, [story("other", published_at=at(-46))])
    assert get_state_metric(query, "numRowsTotal")[-1] == 2 + JOIN_CONFIG.salts
    run_match_stream(env, [], [story("a", published_at=at(hour)) for hour in (-45, 50)])
    assert "late" not in "".join(env.store.splits(tables.ARRIVED_VERSIONS))
    assert env.stored(tables.READ_MATCHES, "visit_start", "published_at") == [
        *((at(hour), at(-45)) for hour in range(4)),
        *((at(hour), at(50)) for hour in range(45, 48)),
    ]


@scenario
def test_join_matches_reference_with_out_of_order_data_and_failed_batch(env):
    rng = random.Random(3)
    story_ids = [f"story {n}" for n in range(25)]

    def random_timestamp() -> datetime:
        return at(rng.randrange(-100, 100)) + rng.choice(
            [-ONE_MICROSECOND, 0 * ONE_MICROSECOND, ONE_MICROSECOND]
        )

    def random_version() -> dict:
        overrides = dict(headline=rng.choice("hi"), primary_site=rng.choice("xyz"))
        return story(
            rng.choice(story_ids),
            rng.choice("abc"),
            published_at=random_timestamp(),
            **overrides,
        )

    def split_with_jitter(rows: list[dict], time_col: str) -> list[list[dict]]:
        rows = sorted(
            rows, key=lambda row: row[time_col] + timedelta(hours=rng.expovariate(0.03))
        )
        return [rows[n * len(rows) // 4 : (n + 1) * len(rows) // 4] for n in range(4)]

    visits = [
        make_visit(random_timestamp(), at(0), *rng.sample(story_ids, 3))
        for _ in range(400)
    ]
    versions = [random_version() for _ in range(80)]
    versions += [
        dict(version, body="<p>b</p>", primary_site="tied") for version in versions[:30]
    ]
    batches = list(
        zip(
            split_with_jitter(visits + visits[:50], "visit_start"),
            split_with_jitter(versions, "published_at"),
        )
    )
    run_match_stream(env, *batches[0])
    with pytest.raises(StreamingQueryException):
        run_match_stream(env, *batches[1], store=env.failing_after(tables.READ_MATCHES))
    for batch in batches[2:]:
        run_match_stream(env, *batch)

    expected = []
    for visit, story_id in (
        (visit, story_id) for visit in visits for story_id in get_story_ids(visit)
    ):
        candidates = [
            (
                version["published_at"],
                version["headline"],
                version["body"],
                version["primary_site"],
            )
            for version in versions
            if version["story_id"] == story_id
            and -JOIN_CONFIG.before
            <= version["published_at"] - visit["visit_start"]
            <= JOIN_CONFIG.after
        ]
        published_at, headline, _, site = max(candidates, default=[None] * 4)
        read = (visit["session_id"], story_id, visit["visit_start"])
        expected.append((*read, bool(candidates), published_at, headline, site))
    assert_same_rows(env.live("matched_reads"), expected)
    unmatched = env.stored(tables.UNMATCHED_READS, "session_id", "story_id")
    assert len(unmatched) == len(set(unmatched))
    assert set(unmatched) >= {
        row[:2] for row in expected if not row[3] and row[2] < at(80)
    }
