"""Queries that run the daily loads against a scratch store: dry runs and recovery scenarios.

Dry runs preview the next load from the input history tables, while recovery scenarios start from
an empty store. Neither modifies the inputs.
"""

from __future__ import annotations

import sys
from datetime import datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from storytide.jobs.daily import run_daily
from storytide.jobs.drills import run_with_crash_after
from storytide.jobs.fact_load import AuditState, format_load_name, run_fact_load
from storytide.jobs.faults import accept_faults
from storytide.jobs.rollback import (
    find_last_mismatched_job,
    roll_back,
    add_remaining_totals,
)
from storytide.jobs.status import (
    get_gate_summary,
    get_job_history,
    summarize_production_by_day,
    get_run_history,
)
from storytide.jobs.story_load import run_story_load
from storytide.jobs.topic_load import Extractor, TopicOptions, run_topic_load
from storytide.models.single_story import own_model_words
from storytide.models.topics import likely_words
from storytide.operators.audit import VolumeBand
from storytide.operators.sessions import filter_date_range, get_date_range, story_reads
from storytide.operators.terms import frequent_words
from storytide.sources import tables
from storytide.sources.inputs import HISTORY_INPUT_NAMES, Inputs
from storytide.sources.store import Store

ACCEPT_ALL_BAND = VolumeBand(1, sys.maxsize)
REJECT_ALL_BAND = VolumeBand(sys.maxsize, sys.maxsize)
MORNING = time(9)
NOON = time(12)
KEYWORD_DETAIL_COLUMNS = ("occurrences", "score", "topic")


def story_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact rows added to production by a load on the morning after the last session date."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    inputs.hand_over(store, tables.FACTS, tables.LOAD_AUDIT)
    job = run_fact_load(store, inputs, _get_next_run_time(inputs), ACCEPT_ALL_BAND).job
    loaded_facts = store.read(tables.FACTS, loads=[job.name] if job else [])
    return loaded_facts.withColumn(
        "job_number", lit(job and job.job_number).cast("long")
    )


def story_body_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stories the next job adds to production, with the ledger's new running total."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    inputs.hand_over(store, tables.STORIES, tables.LEDGER)
    audit_state = AuditState.of(inputs.load_audit)
    reads = story_reads(
        filter_date_range(inputs.sessions, audit_state.first_unloaded_day, None)
    )
    run_story_load(store, reads, inputs.metadata, audit_state.next_job_number)
    loaded_stories = store.read(
        tables.STORIES, loads=[format_load_name(audit_state.next_job_number)]
    )
    ledger_entry = store.read(tables.LEDGER).filter(
        col("job_number") == audit_state.next_job_number
    )
    running_total = ledger_entry.select("accumulated_story_load").scalar()
    return loaded_stories.withColumn("accumulated_story_load", running_total)


def story_topic_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return topic words staged using one model for all pending stories, with promotion status."""
    return _run_topic_load(Inputs(spark, folder), likely_words).drop(
        *KEYWORD_DETAIL_COLUMNS
    )


def per_story_topic_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return topic words staged using a separate model per pending story, with promotion status."""
    return _run_topic_load(Inputs(spark, folder), own_model_words).drop(
        *KEYWORD_DETAIL_COLUMNS
    )


def article_stem_topic_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return word stems staged using an eight-topic model, for pending articles only."""
    options = TopicOptions(story_type="article", stemmed=True)
    return _run_topic_load(
        Inputs(spark, folder), partial(likely_words, topics=8), options
    )


def daily_run_gate_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result of each gate the next daily run would reach, starting from the history tables."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    inputs.hand_over(store, *HISTORY_INPUT_NAMES)
    run_daily(store, inputs, _get_next_run_time(inputs), ACCEPT_ALL_BAND)
    return store.read(tables.GATE_LOG).drop("checked", "accepted")


def daily_run_known_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gate results of the next daily run after accepting historical discrepancies."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    inputs.hand_over(store, *HISTORY_INPUT_NAMES)
    accept_faults(store, "left behind by the loads before this store")
    run_daily(store, inputs, _get_next_run_time(inputs), ACCEPT_ALL_BAND)
    return get_gate_summary(store)


def daily_run_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Return the history of three daily runs: one a week before the last session date and two on it."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    for run_time in _get_noon_run_times(inputs, 7, 0, 0):
        run_daily(store, inputs, run_time, ACCEPT_ALL_BAND)
    return get_run_history(store)


def daily_run_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize production by day after two runs, where the second crashes and restarts three times."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    first_run_time, second_run_time = _get_noon_run_times(inputs, 7, 0)
    run_load = partial(run_daily, inputs=inputs, band=ACCEPT_ALL_BAND, extractor=None)
    run_load(store, run_time=first_run_time)
    for crash_after_table in (tables.LOAD_AUDIT, tables.FACTS, tables.STORIES):
        run_with_crash_after(
            store, crash_after_table, partial(run_load, run_time=second_run_time)
        )
    run_load(store, run_time=second_run_time)
    return summarize_production_by_day(store)


def fact_load_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit history of three fact loads, where the third backfills the rejected second."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    for run_time, bounds in zip(
        _get_noon_run_times(inputs, 13, 1, 0),
        (ACCEPT_ALL_BAND, REJECT_ALL_BAND, ACCEPT_ALL_BAND),
    ):
        run_fact_load(store, inputs, run_time, bounds)
    return get_job_history(store)


def load_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Roll back the last mismatched job and all later jobs, reporting removed and remaining totals."""
    store = Store.in_scratch(spark)
    history_tables = (tables.FACTS, tables.LOAD_AUDIT, tables.STORIES, tables.LEDGER)
    Inputs(spark, folder).hand_over(store, *history_tables)
    if (mismatched_job := find_last_mismatched_job(store)) is not None:
        roll_back(store, mismatched_job)
    return add_remaining_totals(store.read(tables.ROLLBACKS), store)


def topic_load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequency-based production topics after a crash between publishing and logging."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    inputs.hand_over(store, tables.STORIES, tables.LEDGER, tables.TOPIC_LOG)
    run_load = partial(
        run_topic_load, stop_list=inputs.stop_list, extractor=frequent_words
    )
    run_with_crash_after(store, tables.TOPICS, run_load)
    run_load(store)
    # Idempotency check: nothing is pending, so this run must leave the topics unchanged.
    run_load(store)
    return store.read(tables.TOPICS).drop("word_rank")


def _run_topic_load(
    inputs: Inputs, extractor: Extractor, options: TopicOptions = TopicOptions()
) -> DataFrame:
    store = Store.in_scratch(inputs.spark)
    inputs.hand_over(store, tables.STORIES, tables.LEDGER, tables.TOPIC_LOG)
    result = run_topic_load(store, inputs.stop_list, extractor, options=options)
    return store.read(tables.TOPIC_STAGING).select(
        "story_id",
        "word_rank",
        "token",
        *KEYWORD_DETAIL_COLUMNS,
        lit(result.promoted).alias("promoted"),
        lit(result.job_number).cast("long").alias("job_number"),
    )


def _get_next_run_time(inputs: Inputs) -> datetime:
    return datetime.combine(
        get_date_range(inputs.sessions).last + timedelta(days=1), MORNING
    )


def _get_noon_run_times(inputs: Inputs, *days_before_last: int) -> list[datetime]:
    last_day_noon = datetime.combine(get_date_range(inputs.sessions).last, NOON)
    return [last_day_noon - timedelta(days) for days in days_before_last]
