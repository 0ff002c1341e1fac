"""Load status reports built from a store's logs and production tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    least,
    lit,
    when,
    zeroifnull,
)

from storytide.jobs.gates import GATE_CODES
from storytide.operators.audit import aggregate_audit_by_job, aggregate_ledger_by_job
from storytide.sources import tables
from storytide.sources.store import Store


def get_run_history(store: Store) -> DataFrame:
    """Return one row per daily run, with the metrics of each load it reached."""
    fact_jobs_df = aggregate_audit_by_job(store.read(tables.LOAD_AUDIT))
    story_jobs_df = aggregate_ledger_by_job(store.read(tables.LEDGER))
    topic_jobs_df = store.read(tables.TOPIC_LOG).selectExpr(
        "sys_run_time",
        "'loaded' AS outcome",
        "input_count AS topic_input",
        "output_count AS topic_output",
        "flag AS topic_flag",
    )
    return (
        store.read(tables.RUN_LOG)
        .join(fact_jobs_df, "job_number", "left")
        .join(story_jobs_df, "job_number", "left")
        .join(topic_jobs_df, ["sys_run_time", "outcome"], "left")
        .selectExpr(
            "run_no",
            "outcome",
            "job_number",
            "max_date",
            "entry",
            "distinct_story_load AS new_stories",
            "accumulated_story_load AS accumulated_stories",
            "topic_input",
            "topic_output",
            "topic_flag",
        )
    )


def get_gate_summary(store: Store) -> DataFrame:
    """Return the logged gate results, numbered by their position in the daily run.

    Gates whose violations can be accepted report the full count; any other failed gate reports 1.
    """
    supports_acceptance = col("code").isin("reconciliation", "ledger")
    violations = when(supports_acceptance, col("violations")).otherwise(
        least("violations", lit(1))
    )
    return store.read(tables.GATE_LOG).select(
        array_position(lit(list(GATE_CODES)), col("code")).cast("int").alias("gate_no"),
        "checked",
        violations.alias("violations"),
        "accepted",
        "passed",
    )


def get_job_history(store: Store) -> DataFrame:
    """Return one row per audited fact job, with its row count in production."""
    facts_df = store.read(tables.FACTS)
    production_counts_df = facts_df.groupBy("sys_run_time").agg(
        count("*").alias("production_rows")
    )
    jobs_df = aggregate_audit_by_job(store.read(tables.LOAD_AUDIT))
    joined_df = jobs_df.join(production_counts_df, "sys_run_time", "left").fillna(
        0, "production_rows"
    )
    return joined_df.select(*jobs_df.columns, "production_rows")


def summarize_production_by_day(store: Store) -> DataFrame:
    """Return fact, story and stored body counts per day and load, with the job's metrics."""
    body_counts_df = (
        store.read(tables.STORIES).groupBy("story_id").agg(count("*").alias("bodies"))
    )
    daily_counts_df = (
        store.read(tables.FACTS)
        .groupBy("date_key", "sys_run_time", "story_id")
        .count()
        .join(body_counts_df, "story_id", "left")
        .groupBy("date_key", "sys_run_time")
        .agg(
            F.sum("count").alias("fact_rows"),
            count("*").alias("stories"),
            zeroifnull(F.sum("bodies")).alias("stored_bodies"),
        )
    )
    return (
        daily_counts_df.join(
            aggregate_audit_by_job(store.read(tables.LOAD_AUDIT)),
            "sys_run_time",
            "left",
        )
        .join(aggregate_ledger_by_job(store.read(tables.LEDGER)), "job_number", "left")
        .selectExpr(
            "date_key",
            "job_number",
            "fact_rows",
            "stories",
            "stored_bodies",
            "entry AS job_entry",
            "distinct_story_load AS job_new_stories",
        )
    )
