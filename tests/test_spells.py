"""Test sessionization of page views into reading spells against a pure-Python reference."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from storytide.operators.sessions import story_reads
from storytide.operators.spells import INACTIVITY_TIMEOUT, sessionize_reads
from storytide.sources.schemas import WEB_SESSIONS
from storytide.sources.scratch import create_small_df
from tests.compare import assert_same_rows, get_physical_plan, rows_of
from tests.made_up import hit, session

# Daylight saving time starts on this night in the test Spark session's time zone, skipping an hour.
BASE_TIMESTAMP = datetime(2024, 3, 9, 22)


def compute_spells(spark, visits: list[dict], timeout: timedelta = INACTIVITY_TIMEOUT):
    return sessionize_reads(
        story_reads(create_small_df(spark, WEB_SESSIONS, visits)), timeout
    )


def compute_reference_spells(visits: list[dict], timeout: timedelta) -> list[tuple]:
    views_by_visitor, spells = defaultdict(list), []
    for visit in {record["session_id"]: record for record in visits}.values():
        for event in visit["hits"]:
            story_ids = sorted(
                {dimension["dim_value"] for dimension in event["custom_dimensions"]}
                - {None}
            )
            event_time = visit["visit_start"] + timedelta(
                milliseconds=event["hit_ms"] or 0
            )
            if story_ids and event["hit_type"] == "PAGE":
                views_by_visitor[visit["full_visitor_id"]].append(
                    (event_time, story_ids, visit["session_id"])
                )
    for visitor_id, views in views_by_visitor.items():
        for view in sorted(views):
            if (
                not spells
                or spells[-1][0] != visitor_id
                or view[0] - spells[-1][1][-1][0] > timeout
            ):
                spells.append((visitor_id, []))
            spells[-1][1].append(view)
    rows = []
    for visitor_id, views in spells:
        event_times, story_ids, session_ids = zip(*views)
        counts = (len(views), len(set(session_ids)), len(set().union(*story_ids)))
        rows.append(
            (visitor_id, event_times[0], event_times[-1], *counts, story_ids[0][0])
        )
    return rows


def test_spell_ends_only_when_gap_exceeds_timeout(spark):
    start_times = [BASE_TIMESTAMP + n * INACTIVITY_TIMEOUT for n in range(12)]
    after_timeout = start_times[-1] + INACTIVITY_TIMEOUT + timedelta(microseconds=1)
    visits = [
        session("u", "20240309", hit("b", "a"), visit_start=ts)
        for ts in [*start_times, after_timeout]
    ]
    assert rows_of(compute_spells(spark, visits * 2)) == [
        ("u", BASE_TIMESTAMP, start_times[-1], 12, 12, 2, "a"),
        ("u", after_timeout, after_timeout, 1, 1, 2, "a"),
    ]


@pytest.mark.parametrize("pause", [INACTIVITY_TIMEOUT, timedelta(seconds=70)])
def test_spells_with_skewed_visitor_id_match_python_reference(spark, pause):
    rng = random.Random(1)

    def make_random_hit() -> dict:
        story_ids = rng.choices([None, "", *"abcdefgh"], k=rng.randrange(3))
        offset_ms = rng.choice(
            [None, -5, 0, 70_000, 1_800_000, rng.randrange(4_000_000)]
        )
        return hit(
            *story_ids, kind=rng.choice(["PAGE"] * 5 + ["page", "SOCIAL"]), ms=offset_ms
        )

    visits = [
        session(
            "shared" if i % 3 == 0 else f"v{rng.randrange(150)}",
            "20240309",
            *(make_random_hit() for _ in range(rng.randrange(5))),
            visit_start=BASE_TIMESTAMP + timedelta(minutes=rng.randrange(3000)),
        )
        for i in range(1500)
    ]
    actual_df = compute_spells(spark, visits + visits[:200], pause)
    assert_same_rows(actual_df.collect(), compute_reference_spells(visits, pause))
    assert "MergingSessions" in get_physical_plan(
        actual_df
    ) and "Window [" not in get_physical_plan(actual_df)


def test_no_views_yield_no_spells_and_fractional_second_timeout_is_rejected(spark):
    assert compute_spells(spark, [session("u", "20240309")]).collect() == []
    with pytest.raises(ValueError):
        compute_spells(spark, [], timedelta(milliseconds=1500))
