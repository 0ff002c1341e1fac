"""Tests for reconciliation based on stored row counts."""

from __future__ import annotations

import shutil
from collections import Counter
from datetime import timedelta

from storytide.cli import main
from storytide.jobs.fact_load import rebuild_reconciliation
from storytide.jobs.tallies import get_current_row_counts, update_row_counts
from storytide.sources import tables
from storytide.sources.inputs import HISTORY_INPUT_NAMES
from storytide.sources.schemas import FACT_HISTORY
from storytide.sources.scratch import create_small_df
from tests.compare import rows_of, count_scanned_rows
from tests.made_up import make_audit_row, make_fact_row
from tests.scenarios import FIRST, scenario


def load(world, job_number: int, rows_per_day: dict[int, int]) -> None:
    """Append the given number of fact rows for each day and write the job's audit record."""
    run_time = FIRST + timedelta(job_number)
    rows = [
        make_fact_row(day, str(n), run_time)
        for day, count in rows_per_day.items()
        for n in range(count)
    ]
    world.store.append(
        tables.FACTS,
        create_small_df(world.spark, FACT_HISTORY, rows),
        f"job-{job_number}",
    )
    audit_row = make_audit_row(job_number, str(max(rows_per_day)), run_time, len(rows))
    world.store.log(tables.LOAD_AUDIT, [audit_row], f"job-{job_number}")


def update_tallies_and_count_rows_read(world) -> int:
    """Check the row counts against a full count, store them, and return the fact rows scanned."""
    row_counts_df = get_current_row_counts(world.store)
    actual = Counter()
    for row in row_counts_df.collect():
        actual[row.date_key, row.sys_run_time] += row.entry
    assert actual == Counter(world.stored(tables.FACTS, "date_key", "sys_run_time"))
    update_row_counts(world.store)
    return count_scanned_rows(row_counts_df, "production/facts") + count_scanned_rows(
        row_counts_df, "fact_history"
    )


@scenario
def test_only_new_and_rewritten_folders_are_counted(world):
    assert update_tallies_and_count_rows_read(world) == 0
    load(world, 1, {20240301: 500, 20240302: 300})
    assert update_tallies_and_count_rows_read(world) == 800
    load(world, 2, {20240302: 5, 20240303: 7})
    assert update_tallies_and_count_rows_read(world) == 12
    assert update_tallies_and_count_rows_read(world) == 0

    load(world, 2, {20240304: 3})
    assert update_tallies_and_count_rows_read(world) == 3
    world.store.revise(
        tables.FACTS,
        lambda df: df.filter("story_id = '400'"),
        lambda df: df.filter("story_id != '400'"),
    )
    assert update_tallies_and_count_rows_read(world) == 499


@scenario
def test_external_history_is_recounted_only_when_its_files_change(world):
    history = [make_fact_row(20240201, str(n), FIRST) for n in range(40)]
    world.inputs(fact_history=history).hand_over(world.store, *HISTORY_INPUT_NAMES)
    assert update_tallies_and_count_rows_read(world) == 40
    load(world, 1, {20240301: 2})
    assert update_tallies_and_count_rows_read(world) == 2
    world.inputs(fact_history=history[:25])
    assert update_tallies_and_count_rows_read(world) == 25


@scenario
def test_file_added_out_of_band_fails_reconciliation(world):
    load(world, 1, {20240301: 4})
    load(world, 2, {20240302: 6})
    columns = ("job_number", "entry", "job_success")
    assert rows_of(rebuild_reconciliation(world.store).select(*columns)) == [
        (1, 4, 1),
        (2, 6, 1),
    ]
    (file,) = world.folder.glob("store/production/facts/*/date_key=20240301/*.parquet")
    shutil.copy(file, file.with_name("copy.parquet"))
    assert rows_of(rebuild_reconciliation(world.store).select(*columns)) == [
        (1, 8, 0),
        (2, 6, 1),
    ]
    assert main(["recount", "--store", world.store.files.root], world.spark) == 1


@scenario
def test_recount_ignores_stored_row_counts(world):
    load(world, 1, {20240301: 4})
    row_counts_df = update_row_counts(world.store)
    # Inject an error into the stored counts.
    world.store.overwrite(
        tables.FACT_TALLIES, row_counts_df.withColumn("entry", row_counts_df.entry + 1)
    )
    assert rows_of(rebuild_reconciliation(world.store).select("job_success")) == [(0,)]
    assert main(["recount", "--store", world.store.files.root], world.spark) == 0
    assert world.stored(tables.RECONCILIATION, "entry", "job_success") == [(4, 1)]
