"""Tests for production checksum verification and load rollback."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col

from storytide.jobs.rollback import roll_back, add_remaining_totals
from storytide.jobs.seals import record_fact_checksums, verify_facts
from storytide.operators.fingerprints import (
    find_differing_ranges,
    build_fingerprint_tree,
)
from storytide.plans.loads.queries import load_rollback
from storytide.sources import tables
from storytide.sources.inputs import HISTORY_INPUT_NAMES
from storytide.sources.schemas import FACT_HISTORY
from storytide.sources.scratch import create_small_df
from storytide.sources.store import Store
from tests.compare import assert_same_rows, rows_of, count_scanned_rows
from tests.made_up import make_audit_row, make_fact_row, make_ledger_row, story
from tests.scenarios import FIRST, SECOND, THIRD, THREE_DAY_INPUTS, scenario


def make_facts_df(world, rows: list[dict]):
    return create_small_df(world.spark, FACT_HISTORY, rows)


def production(days: int = 10) -> list[dict]:
    return [
        make_fact_row(
            20240301 + day,
            f"{prefix}{n}",
            FIRST + timedelta(day // 2),
            city="York",
            uvs=n,
        )
        for day in range(days)
        for prefix in "AB📈"
        for n in range(20)
    ]


@scenario
def test_detects_changed_value_when_row_counts_match(world):
    rows, store = production(), world.store
    store.overwrite(tables.FACTS, make_facts_df(world, rows))
    record_fact_checksums(store)
    store.overwrite(tables.FACTS, make_facts_df(world, rows[::-1]).repartition(5))
    assert verify_facts(store).gate.passed

    rows[-1]["uvs"] += 1
    store.overwrite(tables.FACTS, make_facts_df(world, rows))
    gate, ranges_df, stories_df = verify_facts(store)
    range_key = (rows[-1]["sys_run_time"], 20240310, "📈")
    assert (gate.violations, gate.checked) == (
        1,
        30,
    ) and "day 20240310, ids '📈'" in gate.message
    assert rows_of(ranges_df) == [(*range_key, 20, 20, True)]
    assert count_scanned_rows(stories_df, "production/facts") == 2 * 60
    assert rows_of(stories_df) == [(*range_key, "📈19", 1, 1, 1, 1, True)]
    assert world.stored(tables.GATE_LOG, "code", "violations") == [
        ("content", 0),
        ("content", 1),
    ]
    record_fact_checksums(store, afresh=True)
    assert verify_facts(store).gate.passed


@scenario
def test_fingerprints_detect_changes_missed_by_naive_hashes_and_sets(world):
    cases = {
        "moved": ([dict(country="x")], [dict(city="x")]),
        "blank": ([dict(headline=None)], [dict(headline="")]),
        "cut": ([dict(country="ab", city="c")], [dict(country="a", city="bc")]),
        "repeats": (
            [dict(uvs=1)] * 3 + [dict(uvs=2)],
            [dict(uvs=1)] + [dict(uvs=2)] * 3,
        ),
        "swapped": ([dict(uvs=1, daily_rank=2)], [dict(uvs=2, daily_rank=1)]),
        "": (
            [dict(published_at=FIRST)],
            [dict(published_at=FIRST + timedelta(microseconds=1))],
        ),
        "unchanged": ([dict(uvs=1), dict(uvs=2)], [dict(uvs=2), dict(uvs=1)]),
    }
    snapshots = [
        [
            make_fact_row(1, name, FIRST, **fields)
            for name in cases
            for fields in cases[name][n]
        ]
        for n in (0, 1)
    ]
    ranges_df = find_differing_ranges(
        *(build_fingerprint_tree(make_facts_df(world, rows)) for rows in snapshots)
    )
    assert {row.id_range for row in ranges_df.collect()} == {"", *"mbcrs"}


@scenario
def test_diff_against_incremental_checksums_matches_python_reference(world):
    rng = random.Random(1)
    old_rows = production(6)
    store = world.store
    for batch in range(3):
        store.append(
            tables.FACTS,
            make_facts_df(world, old_rows[120 * batch :][:120]),
            f"job-{batch}",
        )
        record_fact_checksums(store)
    record_fact_checksums(store)
    new_rows = [
        row for row in old_rows[60:] for _ in range(rng.choice([1] * 60 + [0, 2]))
    ]
    new_rows = [
        dict(row, city=None) if rng.random() < 0.03 else row for row in new_rows
    ]
    new_rows.append(make_fact_row(20240401, "", THIRD + timedelta(30)))
    store.overwrite(tables.FACTS, make_facts_df(world, new_rows))

    def count_by(rows, *keys: str) -> Counter:
        return Counter(tuple(dict(row)[key] for key in keys) for row in rows)

    before, after = (
        Counter(tuple(row.items()) for row in rows) for rows in (old_rows, new_rows)
    )
    multisets = [before, after, before - after, after - before]
    story_counts = [
        count_by(rows.elements(), "sys_run_time", "date_key", "story_id")
        for rows in multisets
    ]
    day_counts = [
        count_by(rows, "sys_run_time", "date_key") for rows in (old_rows, new_rows)
    ]
    matching_days = dict(day_counts[0].items() & day_counts[1].items())
    expected = [
        (
            *day,
            story_id[:1],
            story_id,
            *(counts[*day, story_id] for counts in story_counts),
            tuple(day) in matching_days,
        )
        for *day, story_id in story_counts[2] + story_counts[3]
    ]
    assert_same_rows(verify_facts(store).stories.collect(), expected)


@scenario
def test_run_after_rollback_reloads_rolled_back_days(world):
    run = world.daily(**THREE_DAY_INPUTS)
    store = world.store
    for run_time in (FIRST, SECOND):
        assert run(store, run_time=run_time).succeeded
    record_fact_checksums(store)
    first_load_files = store.read(tables.FACTS, loads=["job-1"]).inputFiles()

    assert rows_of(add_remaining_totals(roll_back(store, 2), store)) == [
        (2, 2, 1, 2, 1, "20240301", 1)
    ]
    assert store.read(tables.FACTS).inputFiles() == first_load_files
    assert world.stored(tables.LOAD_AUDIT, "job_number", "flag") == [(1, 1), (2, 0)]
    assert world.stored(tables.TOPICS, "story_id") == [("a",)]
    assert world.stored(tables.RECONCILIATION, "job_number", "job_success") == [(1, 1)]
    assert verify_facts(store).gate.passed

    assert run(store, run_time=THIRD).succeeded
    assert world.stored(tables.RECONCILIATION, "job_number", "date_key") == [
        (1, 20240301),
        (3, 20240302),
        (3, 20240303),
    ]
    assert world.stored(tables.TOPICS, "story_id", "job_number") == [("a", 1), ("b", 3)]


@scenario
def test_rollback_is_resumable_and_idempotent(world):
    class FailAfterCommitStore(Store):
        def revise(self, table, affected, revised) -> None:
            previous_version = self.version(table)
            super().revise(table, affected, revised)
            if self.version(table) > previous_version:
                raise OSError("the store went away")

    run_times = {1: FIRST, 2: SECOND, 3: SECOND, 4: None}
    inputs = world.inputs(
        fact_history=[
            make_fact_row(20240301, "a", FIRST),
            *[make_fact_row(20240302, "b", SECOND)] * 3,
        ],
        load_audit=[
            make_audit_row(job, f"2024030{job}", run_time)
            for job, run_time in run_times.items()
        ],
        body_history=[story("a", job_number=1), *[story("b", job_number=5)] * 2],
        body_ledger=[
            make_ledger_row(1, 1, 1),
            make_ledger_row(1, 0, 6, shard=2),
            make_ledger_row(6, 2, 9),
        ],
    )
    inputs.hand_over(world.store, *HISTORY_INPUT_NAMES)
    for _ in range(4):
        with pytest.raises(OSError):
            roll_back(FailAfterCommitStore(world.spark, world.store.files.root), 2)

    run_rollback = partial(roll_back, world.store, 2)
    removed_counts = [(2, 3, 0), (3, 0, 0), (4, 0, 0), (5, 0, 2), (6, 0, 0)]
    remaining_totals = (1, 1, "20240301", 7)
    assert rows_of(add_remaining_totals(run_rollback(), world.store)) == [
        (*job, *remaining_totals) for job in removed_counts
    ]
    versions = list(map(world.store.version, (*HISTORY_INPUT_NAMES, tables.GATE_LOG)))
    assert rows_of(run_rollback()) == removed_counts
    assert (
        list(map(world.store.version, (*HISTORY_INPUT_NAMES, tables.GATE_LOG)))
        == versions
    )
    assert world.stored(tables.GATE_LOG, "code") == [("rollback",)]
    assert (
        world.store.superseded(tables.FACTS) == [] and inputs.fact_history.count() == 4
    )
    assert (
        world.store.read(tables.FACTS, [20240301])
        .filter(col("story_id") == "a")
        .count()
        == 1
    )


@scenario
def test_rollback_is_noop_when_all_audited_jobs_reconcile(world):
    facts = [
        make_fact_row(20240301, "a", FIRST),
        make_fact_row(20240302, "unaudited", SECOND),
    ]
    inputs = world.inputs(
        fact_history=facts, load_audit=[make_audit_row(1, "20240301", FIRST)]
    )
    assert load_rollback(world.spark, inputs.folder).collect() == []
