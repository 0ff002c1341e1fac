"""Boundary tests for the data quality gates."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from storytide.jobs import gates
from storytide.jobs.fact_load import AuditState
from storytide.operators.audit import VolumeBand, check_ledger, extend_ledger, reconcile
from storytide.sources import schemas, tables
from storytide.sources.scratch import create_small_df
from tests.compare import rows_of
from tests.made_up import make_audit_row, make_fact_row, make_df

LEDGER_SCHEMA = "job_number long, distinct_story_load long, accumulated_story_load long"
MONDAY = datetime(2024, 3, 4, 9)
TUESDAY = datetime(2024, 3, 5, 9)


@pytest.mark.parametrize(
    "mark, last_run, violations",
    [
        (None, None, 0),
        ("20240304", MONDAY, 0),
        ("20240305", MONDAY, 1),
        ("20240304", TUESDAY, 1),
        ("20240305", TUESDAY, 2),
    ],
)
def test_same_day_guard(mark, last_run, violations):
    assert (
        gates.check_same_day_load(TUESDAY.date(), mark, last_run).violations
        == violations
    )


@pytest.mark.parametrize(
    "rows, passed",
    [(499_999, False), (500_000, True), (5_000_000, True), (5_000_001, False)],
)
def test_row_count_bounds_are_inclusive(rows, passed):
    assert gates.volume(rows, VolumeBand()).passed is passed


@pytest.mark.parametrize(
    "rows, counted, passed", [(3, 3, True), (3, 4, False), (0, 0, False), (0, 3, False)]
)
def test_topic_input_must_be_non_empty_and_match_ledger(rows, counted, passed):
    assert gates.topic_input(rows, counted).passed is passed


@pytest.mark.parametrize(
    "rows, loaded, passed",
    [(200, 199, True), (1000, 995, True), (199, 198, False), (0, 0, False)],
)
def test_missing_topics_tolerance_is_half_a_percent(rows, loaded, passed):
    assert gates.missing_topics(rows, loaded).passed is passed


def test_duplicate_gates_count_story_rows_and_distinct_topic_keys(spark):
    stories_df = make_df(spark, "versions long", [(1,), (2,), (3,)])
    assert gates.check_duplicate_stories(stories_df).violations == 5
    assert gates.check_duplicate_stories(stories_df.limit(0)).passed
    topics_df = make_df(
        spark, "story_id string, token string", [("a", "x")] * 3 + [("b", "x")]
    )
    assert gates.check_duplicate_topics(topics_df).violations == 1


def test_one_wrong_running_total_fails_two_ledger_rows(spark):
    ledger_df = make_df(
        spark, LEDGER_SCHEMA, [(1, 5, 5), (3, 2, 8), (7, 1, 8), (8, 0, 8)]
    )
    assert gates.ledger(check_ledger(ledger_df)).violations == 2


def test_ledger_starts_from_zero_and_keeps_one_row_per_job(spark):
    initial_df = extend_ledger(make_df(spark, LEDGER_SCHEMA, []), 1, 5)
    extended_df = extend_ledger(extend_ledger(initial_df, 4, 0), 4, 2)
    assert rows_of(extended_df) == [(1, 5, 5), (4, 2, 7)]


def test_reconciliation_detects_unaudited_loads_and_days_loaded_twice(spark):
    audit_df = create_small_df(
        spark, schemas.LOAD_AUDIT, [make_audit_row(1, "20240303", MONDAY)]
    )
    fact_rows = [
        make_fact_row(20240303, "a", MONDAY),
        make_fact_row(20240303, "a", TUESDAY),
    ]
    for count, violations in [(0, 0), (1, 0), (2, 2)]:
        facts_df = create_small_df(spark, schemas.FACT_HISTORY, fact_rows[:count])
        assert (
            gates.reconciliation(reconcile(facts_df, audit_df)).violations == violations
        )


def test_rejected_job_consumes_job_number_without_advancing_high_water_mark(spark):
    audit_rows = [
        make_audit_row(1, None, MONDAY),
        make_audit_row(1, "20240229", MONDAY, shard=2),
        make_audit_row(3, "20240304", TUESDAY, flag=0),
    ]
    state = AuditState.of(create_small_df(spark, schemas.LOAD_AUDIT, audit_rows))
    assert (state.first_unloaded_day, state.next_job_number) == (date(2024, 3, 1), 4)
    empty_state = AuditState.of(create_small_df(spark, schemas.LOAD_AUDIT, []))
    assert (empty_state.first_unloaded_day, empty_state.next_job_number) == (None, 1)


def test_gate_results_are_logged_with_code_and_message(store):
    gates.record_gates(
        store, [gates.volume(0, VolumeBand(1, 2))], job_number=7, run_time=MONDAY
    )
    assert rows_of(store.read(tables.GATE_LOG)) == [
        (MONDAY, 7, "volume", False, 1, "0 rows staged, 1 to 2 accepted", 0, 0)
    ]
