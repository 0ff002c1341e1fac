"""Roll back a faulty load and all later ones so that the next run reprocesses their days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, when, zeroifnull

from storytide.jobs import gates
from storytide.jobs.fact_load import AuditState, rebuild_reconciliation
from storytide.operators.audit import aggregate_ledger_by_job, reconcile
from storytide.operators.joins import semi_join, anti_join, union_by_name
from storytide.sources import tables
from storytide.sources.store import Store


def find_last_mismatched_job(store: Store) -> int | None:
    """Return the highest audited job number whose production rows do not match the audit table."""
    audit_df = store.read(tables.LOAD_AUDIT)
    mismatched_df = reconcile(store.read(tables.FACTS), audit_df).filter(
        "job_success = 0"
    )
    return (
        semi_join(mismatched_df, audit_df, "job_number", "sys_run_time")
        .agg(F.max("job_number"))
        .first()[0]
    )


def roll_back(store: Store, first_job: int) -> DataFrame:
    """Roll back ``first_job`` and later jobs; return the removed fact and story counts per job.

    Deletes their facts, checksums, stories and ledger rows, along with any orphaned topics. Their
    audit rows are kept and flagged as rejected. Only directories containing affected rows are
    rewritten. Rerunning resumes an interrupted rollback and is a no-op after a completed one.
    """
    audit_df = store.read(tables.LOAD_AUDIT)
    is_rolled_back = col("job_number") >= first_job
    load_name = f"rollback-{first_job}-before-{AuditState.of(audit_df).next_job_number}"
    runs_df = (
        audit_df.filter(is_rolled_back)
        .groupBy("sys_run_time")
        .agg(F.min("job_number").alias("job_number"))
    )
    if load_name not in store.loads(tables.ROLLBACKS):
        store.append(
            tables.ROLLBACKS,
            _build_removal_summary(store, runs_df).filter(is_rolled_back),
            load_name,
        )
    removals_df = store.read(tables.ROLLBACKS, loads=[load_name])
    if load_name in store.loads(tables.GATE_LOG):
        return removals_df

    # Update the audit table first: if the rollback is interrupted, the next daily run then fails
    # its gate instead of leaving a gap in the data.
    store.revise(
        tables.LOAD_AUDIT,
        lambda df: df.filter(is_rolled_back & (col("flag") != 0)),
        lambda df: df.withColumn(
            "flag", when(is_rolled_back, 0).otherwise(col("flag"))
        ),
    )
    for table in (tables.FACTS, tables.FACT_SEALS):
        store.revise(
            table,
            lambda df: semi_join(df, runs_df, "sys_run_time"),
            lambda df: anti_join(df, runs_df, "sys_run_time"),
        )
    for table in (tables.STORIES, tables.LEDGER):
        store.revise(
            table,
            lambda df: df.filter(is_rolled_back),
            lambda df: df.filter(~is_rolled_back),
        )
    stories_df = store.read(tables.STORIES)
    store.revise(
        tables.TOPICS,
        lambda df: anti_join(df, stories_df, "story_id"),
        lambda df: semi_join(df, stories_df, "story_id"),
    )
    rebuild_reconciliation(store)
    gates.record_gates(
        store, [gates.rollback(first_job, removals_df)], load_name, first_job
    )
    return removals_df


def add_remaining_totals(removals_df: DataFrame, store: Store) -> DataFrame:
    """Add the store's current fact and story counts, watermark and ledger total as columns."""
    ledger_total = zeroifnull(max_by("accumulated_story_load", "job_number"))
    return removals_df.withColumns(
        {
            "remaining_facts": store.read(tables.FACTS).agg(count("*")).scalar(),
            "remaining_stories": store.read(tables.STORIES).agg(count("*")).scalar(),
            "mark": lit(AuditState.of(store.read(tables.LOAD_AUDIT)).mark).cast(
                "string"
            ),
            "accumulated_stories": aggregate_ledger_by_job(store.read(tables.LEDGER))
            .agg(ledger_total)
            .scalar(),
        }
    )


def _build_removal_summary(store: Store, runs_df: DataFrame) -> DataFrame:
    """For every known job, count its stories and the facts from its runs in ``runs_df``."""
    fact_counts_df = (
        store.read(tables.FACTS)
        .groupBy("sys_run_time")
        .count()
        .join(runs_df, "sys_run_time")
    )
    job_dfs = [
        store.read(table)
        for table in (tables.LOAD_AUDIT, tables.STORIES, tables.LEDGER)
    ]
    grouped_by_job = union_by_name(fact_counts_df, *job_dfs).groupBy("job_number")
    removed_facts = zeroifnull(F.sum("count")).alias("removed_facts")
    return grouped_by_job.agg(removed_facts, count("story_id").alias("removed_stories"))
