"""Scheduled entry point that runs the fact, story and topic loads in sequence."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from storytide.jobs.fact_load import (
    AuditState,
    FactLoadResult,
    finish_fact_load,
    format_load_name,
    get_last_resumable_job,
    start_fact_load,
)
from storytide.jobs.gates import all_passed
from storytide.jobs.story_load import get_pending_facts, run_story_load
from storytide.jobs.timing import StepTimer
from storytide.jobs.topic_load import (
    Extractor,
    TopicOptions,
    run_topic_load,
    was_promoted,
)
from storytide.models.topics import likely_words
from storytide.operators.audit import VolumeBand
from storytide.sources import tables
from storytide.sources.inputs import Inputs
from storytide.sources.store import Store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRunResult:
    """Result of a daily run, as recorded in the run log.

    ``outcome`` is the fact load status ('loaded', 'rejected' or 'refused'), or 'failed' after an
    exception. ``succeeded`` is true if the facts were loaded and all later quality gates passed.
    """

    outcome: str
    job_number: int | None
    succeeded: bool
    message: str


def run_daily(
    store: Store,
    inputs: Inputs,
    run_time: datetime,
    band: VolumeBand = VolumeBand(),
    extractor: Extractor | None = likely_words,
    options: TopicOptions = TopicOptions(),
) -> DailyRunResult:
    """Load facts, stories and, unless ``extractor`` is None, topics. A failed gate ends the run.

    All state is persisted in the store. An interrupted job is resumed first, with its original
    job number and run time. If it ran on the same date as ``run_time``, no new job is started.
    """
    run_downstream = partial(_run_downstream_loads, store, inputs, extractor, options)
    try:
        state = AuditState.of(store.read(tables.LOAD_AUDIT))
        job = get_last_resumable_job(store, state)
        if job and job.name not in store.loads(tables.RUN_LOG):
            timer = StepTimer()
            fact_result = finish_fact_load(store, job, timer)
            resumed_result = _log_run(
                store, run_time, run_downstream(fact_result, timer)
            )
            if job.sys_run_time.date() == run_time.date():
                return resumed_result
        timer = StepTimer()
        fact_result = start_fact_load(store, inputs, state, run_time, band, timer)
        return _log_run(store, run_time, run_downstream(fact_result, timer))
    except Exception as error:
        _log_run(
            store,
            run_time,
            DailyRunResult("failed", None, False, f"{type(error).__name__}: {error}"),
        )
        raise


def _run_downstream_loads(
    store: Store,
    inputs: Inputs,
    extractor: Extractor | None,
    options: TopicOptions,
    facts: FactLoadResult,
    timer: StepTimer,
) -> DailyRunResult:
    """Run the story and topic loads, skipping the remaining loads once a quality gate fails."""
    job, gate_results = facts.job, list(facts.gates)
    is_loaded = facts.outcome == "loaded"
    if is_loaded and all_passed(gate_results):
        pending_df = get_pending_facts(store)
        gate_results += run_story_load(
            store, pending_df, inputs.metadata, job.job_number, job.sys_run_time, timer
        )
    if (
        is_loaded
        and all_passed(gate_results)
        and extractor
        and not was_promoted(store, job.sys_run_time)
    ):
        topic_result = run_topic_load(
            store, inputs.stop_list, extractor, job.sys_run_time, options
        )
        gate_results += topic_result.gates

    failures = [
        f"gate {gate.code} failed: {gate.message}"
        for gate in gate_results
        if not gate.passed
    ]
    timings = [
        f"{step} took {seconds:.2f} s" for step, seconds in timer.seconds.items()
    ]
    message = "; ".join([f"facts {facts.outcome}", *failures, *timings])
    return DailyRunResult(
        facts.outcome, job and job.job_number, is_loaded and not failures, message
    )


def _log_run(
    store: Store, run_time: datetime, result: DailyRunResult
) -> DailyRunResult:
    """Append a result to the run log. An entry under a job's name also marks that job complete."""
    run_no = len(store.loads(tables.RUN_LOG)) + 1
    load_name = (
        f"run-{run_no}"
        if result.job_number is None
        else format_load_name(result.job_number)
    )
    store.log(
        tables.RUN_LOG,
        [dict(asdict(result), run_no=run_no, run_time=run_time)],
        load_name,
    )
    level = logging.INFO if result.succeeded else logging.WARNING
    logger.log(level, "run %d: %s", run_no, result.message)
    return result
