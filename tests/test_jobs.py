"""Multi-run tests for load and maintenance jobs: crash recovery, quality gates and idempotency."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest

from storytide.jobs import gates, upkeep
from storytide.jobs.daily import run_daily
from storytide.jobs.drills import run_with_crash_after
from storytide.jobs.fact_load import rebuild_reconciliation, run_fact_load
from storytide.jobs.faults import accept_faults, accepted_faults, find_current_faults
from storytide.jobs.status import get_job_history, get_run_history
from storytide.jobs.story_load import run_story_load
from storytide.jobs.topic_load import TopicOptions, get_extractor, run_topic_load
from storytide.operators.terms import frequent_words
from storytide.sources import tables
from storytide.sources.inputs import HISTORY_INPUT_NAMES, Inputs
from storytide.sources.scratch import create_small_df
from storytide.sources.store import Store
from tests.compare import rows_of
from tests.made_up import make_audit_row, make_fact_row, make_df, make_ledger_row, story
from tests.scenarios import (
    PERMISSIVE_BAND,
    FIRST,
    SECOND,
    THIRD,
    THREE_DAY_INPUTS,
    scenario,
)


@scenario
def test_daily_run_recovers_from_crash_after_each_write(world):
    run = world.daily(**THREE_DAY_INPUTS)
    run_with_crash_after(
        world.store, tables.GATE_LOG, partial(run, run_time=FIRST.replace(hour=11))
    )
    run_with_crash_after(world.store, tables.LOAD_AUDIT, partial(run, run_time=FIRST))
    assert world.stored(tables.FACTS, "story_id") == []
    restart = partial(run, run_time=FIRST.replace(hour=13))
    remaining_tables = (
        tables.FACTS,
        tables.STORIES,
        tables.RUN_TIME_LOG,
        tables.TOPICS,
        tables.TOPIC_LOG,
    )
    for table in remaining_tables:
        run_with_crash_after(world.store, table, restart)
    assert restart(world.store).succeeded
    assert rows_of(get_run_history(world.store)) == [
        (1, "loaded", 1, "20240301", 2, 1, 1, 1, 1, 1)
    ]
    assert world.stored(tables.FACTS, "sys_run_time") == [(FIRST,)] * 2
    assert world.stored(tables.STORIES, "story_id") == [("a",)]
    assert world.stored(tables.TOPICS, "token") == [("bond",)]


@scenario
def test_interrupted_job_is_completed_before_next_days_job(world):
    run = world.daily(**THREE_DAY_INPUTS)
    run_with_crash_after(world.store, tables.LOAD_AUDIT, partial(run, run_time=FIRST))
    assert run(world.store, run_time=SECOND).job_number == 2
    assert world.stored(tables.STORIES, "story_id", "job_number") == [
        ("a", 1),
        ("b", 2),
    ]
    assert rows_of(
        get_job_history(world.store).select("sys_run_time", "production_rows")
    ) == [
        (FIRST, 2),
        (SECOND, 2),
    ]
    timings = world.stored(
        tables.RUN_TIME_LOG, "job_number", *tables.DAILY_STEPS, "total_run_time"
    )
    _, *step_durations, total_duration = timings[-1]
    assert min(step_durations) > 0 and sum(step_durations) <= total_duration


@scenario
def test_refused_run_writes_only_to_logs(world):
    def list_version_files() -> set[Path]:
        return set(world.folder.glob("store/*/*/v*.json"))

    run = world.daily(**THREE_DAY_INPUTS)
    run(world.store, run_time=FIRST, extractor=None)
    files_before = list_version_files()
    result = run(world.store, run_time=FIRST.replace(hour=23))
    assert (result.outcome, result.succeeded) == ("refused", False)
    assert {path.parent.name for path in list_version_files() - files_before} == {
        "gates",
        "runs",
    }


@scenario
def test_rejected_load_stays_in_staging_and_allows_same_day_retry(world):
    load = partial(run_fact_load, inputs=world.inputs(**THREE_DAY_INPUTS))
    assert load(world.store, run_time=SECOND).outcome == "rejected"
    assert len(world.stored(tables.FACT_STAGING, "story_id")) == 4
    assert world.store.loads(tables.FACTS) == []
    retry = partial(load, run_time=SECOND, band=PERMISSIVE_BAND)
    run_with_crash_after(world.store, tables.FACTS, retry)
    resumed = retry(world.store)
    assert resumed.job.job_number == 2 and all(gate.passed for gate in resumed.gates)
    assert rows_of(get_job_history(world.store).select("flag", "production_rows")) == [
        (0, 0),
        (1, 4),
    ]
    assert retry(world.store).outcome == "refused"


@scenario
def test_stories_blocked_by_failed_reconciliation_load_after_repair(world):
    previous_run_time = datetime(2024, 2, 28, 9)
    history = dict(
        fact_history=[make_fact_row(20240227, "old", previous_run_time)] * 2,
        load_audit=[make_audit_row(1, "20240227", previous_run_time)],
        body_ledger=[make_ledger_row(1, 0, 0)],
    )
    run = partial(world.daily(**THREE_DAY_INPUTS, **history), extractor=None)
    run.keywords["inputs"].hand_over(world.store, *HISTORY_INPUT_NAMES)
    blocked_run = run(world.store, run_time=SECOND)
    assert (
        blocked_run.outcome == "loaded"
        and "gate reconciliation failed" in blocked_run.message
    )
    assert world.stored(tables.STORIES, "story_id") == []
    upkeep.repair_facts(world.store)
    assert run(world.store, run_time=THIRD).succeeded
    assert world.stored(tables.STORIES, "story_id", "job_number") == [
        ("a", 3),
        ("b", 3),
    ]


@scenario
def test_gates_pass_accepted_faults_but_fail_on_changed_or_new_faults(world):
    previous_run_time = datetime(2024, 2, 28, 9)
    history = dict(
        fact_history=[make_fact_row(20240227, "old", previous_run_time)] * 2,
        load_audit=[make_audit_row(1, "20240227", previous_run_time)],
        body_ledger=[make_ledger_row(1, 0, 5)],
    )
    run = world.daily(**THREE_DAY_INPUTS, **history)
    inputs = run.keywords["inputs"]
    inputs.hand_over(world.store, *HISTORY_INPUT_NAMES)
    assert rows_of(find_current_faults(world.store)) == [
        ("ledger-1", "0 stories and 0 more gave 5"),
        ("load-1-20240227", "job 1 at 2024-02-28 09:00:00: 2 rows"),
    ]
    with pytest.raises(ValueError, match="no fault called"):
        accept_faults(world.store, "a typo", ["ledger-2"])

    accept_faults(world.store, "appended twice", ["load-1-20240227"])
    assert "gate ledger failed" in run(world.store, run_time=FIRST).message
    accept_faults(world.store, "counted by hand", ["ledger-1"])
    assert run(world.store, run_time=SECOND).succeeded
    assert world.stored(tables.TOPICS, "token") == [("bond",), ("zinc",)]
    assert any(
        "accepted: ledger-1" in message
        for (message,) in world.stored(tables.GATE_LOG, "message")
    )

    world.store.append(tables.FACTS, inputs.fact_history.limit(1), "tampering")
    assert "gate reconciliation failed" in run(world.store, run_time=THIRD).message
    unaudited_df = create_small_df(
        world.spark, tables.FACTS.schema, [make_fact_row(20200101, "a", datetime.min)]
    )
    world.store.append(tables.FACTS, unaudited_df, "tampering")
    reconciliation_df = rebuild_reconciliation(world.store)
    gate_result = gates.reconciliation(reconciliation_df, accepted_faults(world.store))
    assert (gate_result.violations, gate_result.accepted, gate_result.passed) == (
        2,
        1,
        False,
    )


@scenario
def test_duplicate_staged_story_blocks_load(world):
    class DuplicatingStore(Store):
        def overwrite(self, table, rows, load="all"):
            super().overwrite(table, rows.union(rows), load)

    metadata_df = world.inputs(**THREE_DAY_INPUTS).metadata
    faulty_store = DuplicatingStore(world.spark, world.store.files.root)
    [gate_result] = run_story_load(faulty_store, metadata_df, metadata_df, 1)
    assert (gate_result.code, gate_result.violations) == ("duplicate_story", 4)
    assert world.store.loads(tables.STORIES) == world.store.loads(tables.LEDGER) == []


@scenario
def test_duplicate_staged_topic_word_blocks_load(world):
    history = dict(
        body_history=[story("a", job_number=1)], body_ledger=[make_ledger_row(1, 1, 1)]
    )
    inputs = world.inputs(**history)
    inputs.hand_over(world.store, *HISTORY_INPUT_NAMES)
    result = run_topic_load(
        world.store, inputs.stop_list, lambda df: frequent_words(df.union(df))
    )
    assert [(g.code, g.violations) for g in result.gates if not g.passed] == [
        ("duplicate_topic", 2)
    ]
    assert world.store.loads(tables.TOPICS) == []
    assert world.stored(tables.TOPIC_LOG, "flag") == [(0,)]


@scenario
def test_topic_options_control_story_filter_terms_and_topic_count(world):
    stories = [story("a", "running 5 runs"), story("b", None, story_type="video")]
    inputs = world.inputs(
        body_history=[
            dict(row, job_number=1) for row in (*stories, story("c", story_type=None))
        ],
        body_ledger=[make_ledger_row(1, 3, 3)],
    )
    inputs.hand_over(world.store, *HISTORY_INPUT_NAMES)
    options = TopicOptions(story_type="article", stemmed=True, join_words=False)
    load = partial(run_topic_load, world.store, inputs.stop_list, options=options)
    assert load(get_extractor("model", topics=1)).promoted
    assert world.stored(
        tables.TOPIC_STAGING, "story_id", "token", "occurrences", "topic"
    ) == [("a", "run", 2, 1)]
    assert load().gates[0].checked == 0


@scenario
def test_error_is_logged_and_reraised(world):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_daily(world.store, Inputs(world.spark, world.folder / "absent"), FIRST)
    assert world.stored(tables.RUN_LOG, "outcome", "succeeded") == [("failed", False)]


@scenario
def test_job_without_new_stories_is_recorded_in_ledger(world):
    inputs = world.inputs(
        story_metadata=[story("a", "revised")],
        body_history=[story("a", "stored", job_number=1)],
        body_ledger=[make_ledger_row(1, 1, 1), make_ledger_row(1, 0, 7, shard=2)],
    )
    inputs.hand_over(world.store, tables.STORIES, tables.LEDGER)
    gate_results = run_story_load(world.store, inputs.metadata, inputs.metadata, 2)
    assert {g.code: g.passed for g in gate_results} == {
        "duplicate_story": True,
        "ledger": False,
    }
    assert world.stored(tables.STORIES, "body") == [("<p>stored</p>",)]
    assert world.stored(tables.LEDGER, "*") == [(1, 1, 8, 0, 0), (2, 0, 8, 8, 1)]


@scenario
def test_topics_stay_in_staging_while_missing_rate_exceeds_threshold(world):
    inputs = world.inputs(
        body_history=[story("a", "bond", job_number=1), story("b", None, job_number=2)],
        body_ledger=[make_ledger_row(1, 1, 1), make_ledger_row(2, 1, 2)],
    )
    inputs.hand_over(world.store, *HISTORY_INPUT_NAMES)
    assert not run_topic_load(world.store, inputs.stop_list, frequent_words).promoted
    assert world.stored(tables.TOPIC_STAGING, "token") == [("bond",)]
    assert world.stored(tables.TOPICS, "token") == []
    log_columns = ("job_number", "input_count", "output_count", "flag")
    assert world.stored(tables.TOPIC_LOG, *log_columns) == [(1, 2, 1, 0)]

    lenient_options = TopicOptions(max_missing_rate=0.5)
    run_topic_load(
        world.store, inputs.stop_list, frequent_words, options=lenient_options
    )
    assert world.stored(tables.TOPICS, "token") == [("bond",)]
    assert world.stored(tables.TOPIC_LOG, *log_columns) == [(1, 2, 1, 0), (2, 2, 1, 1)]


@scenario
def test_topic_model_handles_only_empty_bodies(world):
    history = dict(
        body_history=[story("a", "", job_number=1)],
        body_ledger=[make_ledger_row(1, 1, 1)],
    )
    inputs = world.inputs(**history)
    inputs.hand_over(world.store, *HISTORY_INPUT_NAMES)
    assert not run_topic_load(world.store, inputs.stop_list).promoted
    assert world.stored(tables.TOPIC_LOG, "input_count", "output_count") == [(1, 0)]


@scenario
def test_interrupted_topic_load_is_not_duplicated_when_more_jobs_are_pending(world):
    inputs = world.inputs(**THREE_DAY_INPUTS)
    load = partial(run_topic_load, stop_list=inputs.stop_list, extractor=frequent_words)
    run_story_load(
        world.store, make_df(world.spark, "story_id string", ["a"]), inputs.metadata, 1
    )
    run_with_crash_after(world.store, tables.TOPICS, load)
    run_story_load(world.store, inputs.metadata, inputs.metadata, 2)
    assert load(world.store).job_number == 2
    assert world.stored(tables.TOPICS, "token", "job_number") == [
        ("bond", 1),
        ("zinc", 2),
    ]


@scenario
def test_restatement_and_merge_are_idempotent(world):
    inputs = world.inputs(**THREE_DAY_INPUTS)
    late_sessions_df = inputs.sessions.filter("visit_date = '20240302'")
    assert (
        upkeep.restate_rankings(world.store, inputs.sessions, late_sessions_df).count()
        == 2
    )
    assert (
        upkeep.restate_rankings(world.store, inputs.sessions, late_sessions_df).count()
        == 0
    )
    for job_number, action in [(1, "insert"), (2, "keep")]:
        upkeep.merge_current_stories(world.store, inputs.metadata, job_number)
        merged_rows = world.stored(tables.MERGED_STORIES, "job_number", "merge_action")
        assert merged_rows == [(1, action)] * 2
