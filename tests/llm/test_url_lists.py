"""All hosts and URL lists in this module are synthetic test data."""

import random
from datetime import datetime, timedelta

from storytide.llm.url_lists import ACTIONS, apply_url_lists, build_validity_intervals
from tests.compare import sort_rows, get_physical_plan, rows_of
from tests.llm.corpus import assert_no_python_udfs, table, add_conflicting_columns

CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"
CHANGES_SCHEMA = (
    "list_name string, entry string, action string, effective_at timestamp_ntz"
)


def at(minutes):
    """Return a timestamp `minutes` after midnight on the day daylight saving time starts."""
    return datetime(2024, 3, 10) + timedelta(minutes=minutes)


def reference_verdict(url, fetched_at, changes):
    host, _, path = url.partition("/")
    latest_actions = {}
    for list_name, entry, action, effective_at in sorted(
        changes, key=lambda c: (c[3], ACTIONS.index(c[2]))
    ):
        if effective_at <= fetched_at:
            latest_actions[list_name, entry] = action
    matches = [(-1, "unlisted", None)]
    for (_, entry), action in latest_actions.items():
        entry_host, _, entry_path = entry.partition("/")
        path_matches = not entry_path or f"{path}/".startswith(f"{entry_path}/")
        if (
            action != "remove"
            and f".{host}".endswith(f".{entry_host}")
            and path_matches
        ):
            matches.append((100 * len(entry_host) + len(entry_path), action, entry))
    return max(matches)[1:]


def test_builds_validity_intervals_from_change_log(spark):
    change_log = [
        ("block", 0),
        ("remove", 10),
        ("allow", 20),
        ("remove", 500),
        ("block", 500),
    ]
    changes_df = table(
        spark,
        [
            ("ads", "A.example/", action, at(minutes))
            for action, minutes in change_log * 2
        ],
        CHANGES_SCHEMA,
    )
    intervals_df = build_validity_intervals(changes_df).select(
        "valid_from", "valid_to", "action", "entry"
    )
    assert rows_of(intervals_df) == [
        (at(0), at(10), "block", "a.example"),
        (at(20), at(500), "allow", "a.example"),
        (at(500), None, "block", "a.example"),
    ]


def test_verdicts_match_change_log_replay(spark):
    rng = random.Random(8)
    hosts = ["a.example", "x.a.example", "y.x.a.example", "xa.example", "b.example"]
    urls = [host + path for host in hosts for path in ("", "/p", "/p/q", "/pq")]
    timestamps = [
        at(1440 * day + minutes)
        for day in (0, 1, 4)
        for minutes in (0, 0.25, 0.5, 1, 130, 150, 190)
    ]
    choice = rng.choice
    changes = [
        (choice("12"), choice(urls), choice(ACTIONS), choice(timestamps))
        for _ in range(150)
    ]
    captures = [(page_id, choice(urls), choice(timestamps)) for page_id in range(600)]
    result_df = apply_url_lists(
        table(spark, captures, CAPTURES_SCHEMA), table(spark, changes, CHANGES_SCHEMA)
    )
    expected = [
        (page_id, *reference_verdict(url, fetched_at, changes))
        for page_id, url, fetched_at in captures
    ]
    assert rows_of(result_df.select("page_id", "verdict", "entry")) == expected
    assert_no_python_udfs(result_df)
    assert "NestedLoop" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_handles_edge_case_captures_and_changes(spark):
    changes = [
        (None, "https://Bad.example/ads", "BLOCK", at(5)),
        ("ads", None, "block", at(0)),
        ("ads", "", "block", at(0)),
        ("ads", "good.example", None, at(0)),
        ("ads", "good.example", "block", None),
    ]
    cases = [
        (1, " HTTP://me:x@WWW.bad.example.:80/x/../%41ds//1?a=b#c", at(5), "block"),
        (2, "http://bad.example/ads", at(4), "unlisted"),
        (3, "http://bad.example@good.example/ads?bad.example/ads", at(9), "unlisted"),
        (4, "//" + "a." * 2000 + "bad.example/ads" + "/%" * 2000, at(9), "block"),
        (None, "bad.example/ads", at(9), "block"),
        (None, "bad.example/ads", at(9), "block"),
        (5, "bad.example/ads", None, "unknown"),
        (6, None, at(9), "unknown"),
        (7, "", at(9), "unknown"),
    ]
    captures_df = add_conflicting_columns(table(spark, cases, CAPTURES_SCHEMA))
    result_df = apply_url_lists(captures_df, table(spark, changes, CHANGES_SCHEMA))
    assert result_df.columns[: len(captures_df.columns)] == captures_df.columns
    assert rows_of(
        result_df.select("page_id", "verdict", "kept", "address")
    ) == sort_rows((case[0], case[3], case[3] != "block", "mine") for case in cases)


def test_handles_empty_inputs(spark):
    captures_df = table(spark, [(1, "a.example", at(1))], CAPTURES_SCHEMA)
    changes_df = table(spark, [("ads", "a.example", "block", at(0))], CHANGES_SCHEMA)
    assert (
        apply_url_lists(captures_df, changes_df.limit(0)).first().verdict == "unlisted"
    )
    assert apply_url_lists(captures_df.limit(0), changes_df).collect() == []
