"""Incremental daily fact load: stage, audit, publish and reconcile the dates not yet loaded."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from storytide.functions.dates import parse_day, timestamp_literal
from storytide.jobs import gates
from storytide.jobs.faults import accepted_faults
from storytide.jobs.gates import GateResult
from storytide.jobs.tallies import update_row_counts
from storytide.jobs.timing import StepTimer
from storytide.operators.audit import (
    VolumeBand,
    aggregate_audit_by_job,
    reconcile_counts,
)
from storytide.operators.facts import (
    FACT_LABEL_COLUMNS,
    compute_ranked_reader_counts,
    with_labels,
)
from storytide.operators.joins import semi_join
from storytide.operators.sessions import filter_date_range, page_dimensions
from storytide.operators.stories import get_current_labels
from storytide.sources import tables
from storytide.sources.inputs import Inputs
from storytide.sources.scratch import temporary_scratch
from storytide.sources.store import Store


def format_load_name(job_number: int) -> str:
    """Return the load name under which a job's rows are stored in every table."""
    return f"job-{job_number}"


@dataclass(frozen=True)
class AuditedJob:
    """Audit record of a fact load. ``entry`` is the row count; ``flag`` is 1 if it was accepted."""

    job_number: int
    min_date: str | None
    max_date: str | None
    sys_run_time: datetime | None
    entry: int
    flag: int

    @property
    def name(self) -> str:
        return format_load_name(self.job_number)


@dataclass(frozen=True)
class AuditState:
    """Incremental load state. Rejected jobs use a job number but don't move the high-water mark."""

    last: AuditedJob | None
    last_accepted: AuditedJob | None

    @classmethod
    def of(cls, audit_df: DataFrame) -> AuditState:
        jobs = aggregate_audit_by_job(audit_df).selectExpr("struct(*) AS job")
        latest_jobs = jobs.selectExpr(
            "max(job)", "max(job) FILTER (WHERE job.flag = 1)"
        ).first()
        return cls(*[row and AuditedJob(**row.asDict()) for row in latest_jobs])

    @property
    def mark(self) -> str | None:
        """The high-water mark: the latest date that has been loaded."""
        return self.last_accepted and self.last_accepted.max_date

    @property
    def mark_run_time(self) -> datetime | None:
        return self.last_accepted and self.last_accepted.sys_run_time

    @property
    def first_unloaded_day(self) -> date | None:
        return parse_day(self.mark) + timedelta(days=1) if self.mark else None

    @property
    def next_job_number(self) -> int:
        return self.last.job_number + 1 if self.last else 1

    def unused_run_time(self, requested_time: datetime) -> datetime:
        """Return a run time distinct from the last job's, as it links production rows to jobs."""
        last_run_time = self.last and self.last.sys_run_time
        if (
            last_run_time
            and requested_time <= last_run_time < requested_time + timedelta(seconds=1)
        ):
            return last_run_time + timedelta(microseconds=1)
        return requested_time


@dataclass(frozen=True)
class FactLoadResult:
    """Result of a fact load. ``job`` is None if the load was refused."""

    job: AuditedJob | None
    gates: list[GateResult]

    @property
    def outcome(self) -> str:
        if self.job is None:
            return "refused"
        return "loaded" if self.job.flag else "rejected"


def run_fact_load(
    store: Store, inputs: Inputs, run_time: datetime, band: VolumeBand = VolumeBand()
) -> FactLoadResult:
    """Load story facts for all dates after the high-water mark, through ``run_time``'s UTC date.

    A job interrupted after writing its audit row is resumed first, with its original job number
    and run time. If it ran on the same date as ``run_time``, no new job is started.
    """
    state = AuditState.of(store.read(tables.LOAD_AUDIT))
    job = get_last_resumable_job(store, state)
    if job and job.flag and _reconciled(job) not in store.loads(tables.GATE_LOG):
        resumed_result = finish_fact_load(store, job, StepTimer())
        if job.sys_run_time.date() == run_time.date():
            return resumed_result
    return start_fact_load(store, inputs, state, run_time, band, StepTimer())


def get_last_resumable_job(store: Store, state: AuditState) -> AuditedJob | None:
    """Return the last audited job, unless it is from imported history and cannot be resumed."""
    return (
        state.last
        if state.last and state.last.name in store.loads(tables.LOAD_AUDIT)
        else None
    )


def start_fact_load(
    store: Store,
    inputs: Inputs,
    state: AuditState,
    run_time: datetime,
    band: VolumeBand,
    timer: StepTimer,
) -> FactLoadResult:
    """Run a new job. If interrupted before its audit row is written, there is nothing to resume."""
    same_day_gate = gates.check_same_day_load(
        run_time.date(), state.mark, state.mark_run_time
    )
    if not same_day_gate.passed:
        gates.record_gates(store, [same_day_gate], run_time=run_time)
        return FactLoadResult(None, [same_day_gate])

    run_time = state.unused_run_time(run_time)
    with timer.step("stage_facts"), temporary_scratch():
        store.overwrite(
            tables.FACT_STAGING,
            _build_facts(inputs, state.first_unloaded_day, run_time),
        )
    with timer.step("audit_facts"):
        date_aggs = [F.min("date_key").cast("string"), F.max("date_key").cast("string")]
        min_date, max_date, row_count = (
            store.read(tables.FACT_STAGING).agg(*date_aggs, count("*")).first()
        )
        volume_gate = gates.volume(row_count, band)
        job = AuditedJob(
            state.next_job_number,
            min_date,
            max_date,
            run_time,
            row_count,
            int(volume_gate.passed),
        )
        gates.record_gates(
            store,
            [same_day_gate, volume_gate],
            f"{job.name}-staged",
            job.job_number,
            run_time,
        )
        store.log(tables.LOAD_AUDIT, [dict(asdict(job), shard_id=1)], job.name)
    return FactLoadResult(
        job, [same_day_gate, volume_gate, *finish_fact_load(store, job, timer).gates]
    )


def finish_fact_load(store: Store, job: AuditedJob, timer: StepTimer) -> FactLoadResult:
    """Publish and reconcile an audited job if it was accepted. This operation is idempotent.

    A failed reconciliation is recorded but not rolled back, as it usually concerns earlier loads.
    """
    if not job.flag:
        return FactLoadResult(job, [])
    if job.name not in store.loads(tables.FACTS):
        with timer.step("publish_facts"):
            store.append(tables.FACTS, store.read(tables.FACT_STAGING), job.name)
    with timer.step("reconcile_facts"):
        gate_result = gates.reconciliation(
            rebuild_reconciliation(store), accepted_faults(store)
        )
    gates.record_gates(
        store, [gate_result], _reconciled(job), job.job_number, job.sys_run_time
    )
    return FactLoadResult(job, [gate_result])


def rebuild_reconciliation(store: Store, recount: bool = False) -> DataFrame:
    """Reconcile all production row counts with the audit table, then store and return the result.

    Only new and changed directories are counted, unless ``recount`` is set.
    """
    reconciled_df = reconcile_counts(
        update_row_counts(store, recount), store.read(tables.LOAD_AUDIT)
    )
    store.overwrite(tables.RECONCILIATION, reconciled_df)
    return store.read(tables.RECONCILIATION)


def _reconciled(job: AuditedJob) -> str:
    return f"{job.name}-reconciled"


def _build_facts(
    inputs: Inputs, first_day: date | None, run_time: datetime
) -> DataFrame:
    sessions = filter_date_range(inputs.sessions, first_day, run_time.date())
    ranked_counts = compute_ranked_reader_counts(
        page_dimensions(sessions), inputs.reader_areas
    )
    # Filter the metadata first, as only a small fraction of all stories is read on a given day.
    story_versions = semi_join(inputs.metadata, ranked_counts, "story_id")
    facts = with_labels(
        ranked_counts, get_current_labels(story_versions, *FACT_LABEL_COLUMNS)
    )
    keyed_facts = facts.withColumn("date_key", col("visit_date").cast("int")).drop(
        "visit_date"
    )
    return keyed_facts.withColumn("sys_run_time", timestamp_literal(run_time))
