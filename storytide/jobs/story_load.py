"""Daily story load: insert stories read for the first time and record their count in the ledger."""

from __future__ import annotations

from datetime import datetime
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from storytide.functions.dates import timestamp_literal
from storytide.jobs import gates
from storytide.jobs.fact_load import format_load_name
from storytide.jobs.faults import accepted_faults
from storytide.jobs.gates import GateResult
from storytide.jobs.timing import StepTimer
from storytide.operators.audit import (
    check_ledger,
    extend_ledger,
    aggregate_ledger_by_job,
)
from storytide.operators.stories import new_stories
from storytide.sources import tables
from storytide.sources.scratch import temporary_scratch
from storytide.sources.store import ADOPTED_LOAD, Store


def run_story_load(
    store: Store,
    reads_df: DataFrame,
    metadata_df: DataFrame,
    job_number: int,
    run_time: datetime | None = None,
    timer: StepTimer | None = None,
) -> list[GateResult]:
    """Insert the current version of each ``story_id`` in ``reads_df`` not yet in production.

    Existing stories are never updated. A ledger row is added even if there are no new stories; a
    failed ledger check is logged but not rolled back. Rerunning an interrupted job resumes it.
    """
    timer = timer or StepTimer()
    load_name = format_load_name(job_number)
    already_published = load_name in store.loads(tables.STORIES)

    with timer.step("stage_stories"), temporary_scratch():
        if not already_published:
            new_stories_df = new_stories(
                reads_df, metadata_df, store.read(tables.STORIES)
            )
            job_stories_df = new_stories_df.withColumn(
                "job_number", lit(job_number).cast("long")
            )
            store.overwrite(tables.STORY_STAGING, job_stories_df)
        staged_df = store.read(tables.STORY_STAGING)
        version_counts_df = staged_df.groupBy("story_id").agg(
            count("*").alias("versions")
        )
        results = [gates.check_duplicate_stories(version_counts_df)]

    if gates.all_passed(results):
        with timer.step("publish_stories"):
            if not already_published:
                store.append(tables.STORIES, staged_df, load_name)
        with timer.step("extend_ledger"):
            if load_name not in store.loads(tables.LEDGER):
                ledger_df = aggregate_ledger_by_job(store.read(tables.LEDGER))
                extended_ledger_df = extend_ledger(
                    ledger_df, job_number, staged_df.count()
                )
                store.overwrite(
                    tables.LEDGER, check_ledger(extended_ledger_df), load_name
                )
            results.append(
                gates.ledger(store.read(tables.LEDGER), accepted_faults(store))
            )

    timings = dict(
        timer.log_fields(), job_number=job_number, total_run_time=timer.elapsed()
    )
    store.log(tables.RUN_TIME_LOG, [timings], load_name)
    gates.record_gates(store, results, f"{load_name}-stories", job_number, run_time)
    return results


def get_pending_facts(store: Store) -> DataFrame:
    """Return the facts published by this store's own jobs since the last story load.

    This normally covers one job. After a run that stopped at a failed gate it covers several, so
    that the stories of that run are not missed.
    """
    processed_loads = {ADOPTED_LOAD, *store.loads(tables.LEDGER)}
    pending_loads = takewhile(
        lambda load: load not in processed_loads,
        reversed(store.loads(tables.LOAD_AUDIT)),
    )
    pending_audit_df = store.read(tables.LOAD_AUDIT, loads=list(pending_loads))
    # Filter on a literal run time so that predicate pushdown skips the files of older loads.
    min_run_time = pending_audit_df.agg(F.min("sys_run_time")).first()[0]
    return store.read(tables.FACTS).filter(
        col("sys_run_time") >= timestamp_literal(min_run_time)
    )


def rebuild_ledger(store: Store) -> GateResult:
    """Revalidate the ledger, rewrite it with one row per job, and record the gate result."""
    store.overwrite(
        tables.LEDGER, check_ledger(aggregate_ledger_by_job(store.read(tables.LEDGER)))
    )
    result = gates.ledger(store.read(tables.LEDGER), accepted_faults(store))
    gates.record_gates(store, [result])
    return result
