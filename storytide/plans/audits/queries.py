"""Data quality checks for previous and upcoming loads. Gate results are logged to a scratch store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from storytide.jobs import gates, upkeep
from storytide.jobs.fact_load import AuditState, rebuild_reconciliation
from storytide.jobs.seals import record_fact_checksums, verify_facts
from storytide.jobs.story_load import rebuild_ledger
from storytide.operators import audit
from storytide.operators.facts import (
    aggregate_daily_story_reads,
    compute_reader_counts,
    resolve_visitor_areas,
)
from storytide.operators.readership import compute_enrichment_by_country
from storytide.operators.sessions import page_dimensions, story_reads
from storytide.operators.stories import (
    find_conflicting_new_stories,
    get_current_versions,
)
from storytide.operators.terms import find_stories_without_terms
from storytide.sources import tables
from storytide.sources.inputs import Inputs
from storytide.sources.scratch import materialize
from storytide.sources.store import Store


def load_window_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the session dates in the next load and count late sessions that will never be loaded."""
    inputs = Inputs(spark, folder)
    audit_state = AuditState.of(inputs.load_audit)
    return audit.build_watermark_report(
        inputs.sessions, audit_state.mark, audit_state.mark_run_time
    )


def load_volume_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each day's fact count against the row count bounds, treating it as a separate load."""
    inputs = Inputs(spark, folder)
    # Skip ranks and story labels because they do not affect the row count.
    facts = compute_reader_counts(page_dimensions(inputs.sessions), inputs.reader_areas)
    return audit.check_daily_volumes(facts, inputs.load_audit)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile production row counts by job and day against the load audit."""
    store = Store.in_scratch(spark)
    Inputs(spark, folder).hand_over(store, tables.FACTS, tables.LOAD_AUDIT)
    return rebuild_reconciliation(store)


def reconciliation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Check that every production load reconciles and that each day was loaded only once."""
    store = Store.in_scratch(spark)
    Inputs(spark, folder).hand_over(store, tables.FACTS, tables.LOAD_AUDIT)
    reconciliation = rebuild_reconciliation(store)
    gates.record_gates(store, [gates.reconciliation(reconciliation)])
    return audit.summarize_reconciliation(reconciliation)


def fact_content_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find stories whose fact checksums change after repair and relabelling, even if counts match."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    inputs.hand_over(store, tables.FACTS)
    record_fact_checksums(store)
    upkeep.repair_facts(store)
    upkeep.relabel_facts(store, inputs.metadata)
    return verify_facts(store).stories


def load_calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report each day in production's date range as missing, loaded or reloaded, with its expected job."""
    inputs = Inputs(spark, folder)
    return audit.compute_calendar_coverage(inputs.fact_history, inputs.load_audit)


def duplicate_story_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return new stories with conflicting metadata rows. The gate passes only if there are none."""
    inputs = Inputs(spark, folder)
    reads = story_reads(inputs.sessions)
    conflicts = materialize(
        find_conflicting_new_stories(reads, inputs.metadata, inputs.body_history)
    )
    gate_result = gates.check_duplicate_stories(conflicts)
    gates.record_gates(Store.in_scratch(spark), [gate_result])
    return conflicts.withColumn("violations", lit(gate_result.violations).cast("long"))


def story_ledger_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the ledger with one row per job and validate it internally and against stored stories."""
    inputs = Inputs(spark, folder)
    store = Store.in_scratch(spark)
    inputs.hand_over(store, tables.LEDGER)
    rebuild_ledger(store)
    return audit.reconcile_ledger_with_store(
        store.read(tables.LEDGER), inputs.body_history
    )


def topic_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """List jobs with stories pending topic extraction and count failed runs starting at each job."""
    inputs = Inputs(spark, folder)
    return audit.get_topic_backlog_by_job(
        inputs.body_history, inputs.body_ledger, inputs.topic_log
    )


def topic_load_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Rerun the topic load's input, missing-rate and duplicate checks for each stored job."""
    inputs = Inputs(spark, folder)
    return audit.run_topic_checks_by_job(
        inputs.body_history, inputs.body_ledger, inputs.stop_list
    )


def stories_without_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return stories that yield no topic words, with the first stage that produced no text."""
    inputs = Inputs(spark, folder)
    keys = ["story_id", "story_type", "primary_site"]
    return find_stories_without_terms(
        get_current_versions(inputs.metadata), inputs.stop_list, keys
    )


def fact_topic_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report topic coverage of daily readership, with the reasons for missing topics."""
    inputs = Inputs(spark, folder)
    reads = materialize(aggregate_daily_story_reads(inputs.fact_history))
    topic_states = audit.get_topic_states(
        reads, inputs.metadata, inputs.body_history, inputs.topic_log, inputs.stop_list
    )
    return audit.aggregate_reads_by_state(reads, topic_states)


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much readership matches the account list and story metadata, by day and country."""
    inputs = Inputs(spark, folder)
    visitor_areas = resolve_visitor_areas(
        page_dimensions(inputs.sessions), inputs.reader_areas
    )
    return compute_enrichment_by_country(
        story_reads(inputs.sessions), visitor_areas, inputs.metadata
    )
