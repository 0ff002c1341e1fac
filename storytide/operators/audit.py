"""Audit checks for load windows, row volumes, reconciliation and the story ledger.

Unpartitioned window functions in this module run over one row per calendar day or per daily
job. Shards and fact rows are always aggregated first.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    first,
    format_string,
    lag,
    lit,
    max_by,
    row_number,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
    zeroifnull,
)

from storytide.functions.dates import date_to_key, key_to_date, timestamp_literal
from storytide.functions.text import row_digest
from storytide.operators.joins import semi_join, lookup, union_by_name
from storytide.operators.stories import repartition_stories
from storytide.operators.terms import (
    extract_body_tokens,
    frequent_words,
    filter_terms,
    term_counts,
)

# Maximum fraction of stories in a topic load that may have no topic words.
MAX_MISSING_RATE = 0.005
TOPIC_STATES = ("unknown", "not_stored", "waiting", "no_text", "covered")


class VolumeBand(NamedTuple):
    """Inclusive lower and upper bounds on the row count of a fact load."""

    least: int = 500_000
    most: int = 5_000_000


def aggregate_audit_by_job(audit: DataFrame) -> DataFrame:
    """Aggregate the load audit's shards into one row per job."""
    return audit.groupBy("job_number").agg(
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        F.max("sys_run_time").alias("sys_run_time"),
        F.sum("entry").alias("entry"),
        bool_or(col("flag") == 1).cast("int").alias("flag"),
    )


def build_watermark_report(
    sessions: DataFrame, watermark: str | None, run_time: datetime | None
) -> DataFrame:
    """Report whether each day is after the ``watermark`` and how many late sessions were skipped."""
    is_late = col("exported_at") > timestamp_literal(run_time)
    daily_counts = (
        sessions.select("visit_date", "session_id", is_late.alias("late"))
        .distinct()
        .groupBy("visit_date")
        .agg(count("*").alias("sessions"), count_if("late").alias("late"))
        .withColumn("mark", lit(watermark).cast("string"))
    )
    is_pending = col("mark").isNull() | (col("visit_date") > col("mark"))
    return daily_counts.select(
        "visit_date",
        "mark",
        is_pending.alias("pending"),
        datediff(key_to_date("visit_date"), key_to_date("mark")).alias(
            "days_after_mark"
        ),
        "sessions",
        when(is_pending, 0).otherwise(col("late")).alias("skipped_sessions"),
    )


def check_daily_volumes(
    facts: DataFrame, audit: DataFrame, band: VolumeBand = VolumeBand()
) -> DataFrame:
    """Build audit rows that treat each day as the next load.

    ``flag`` checks the row count against ``band``; ``scaled_flag`` against 0.2x to 2x the mean.
    """
    daily_counts = facts.groupBy(col("visit_date").alias("max_date")).agg(
        count("*").alias("entry")
    )
    last_job = audit.agg(zeroifnull(F.max("job_number"))).scalar()
    date_window = Window.orderBy("max_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_count = F.sum("entry").over(full_window)
    scaled_count = col("entry") * count("*").over(full_window)
    return daily_counts.select(
        (last_job + row_number().over(date_window)).alias("job_number"),
        "max_date",
        "entry",
        col("entry").between(*band).cast("int").alias("flag"),
        ((5 * scaled_count >= total_count) & (scaled_count <= 2 * total_count))
        .cast("int")
        .alias("scaled_flag"),
    )


def reconcile(facts: DataFrame, audit: DataFrame) -> DataFrame:
    """Count production rows per job, day and run time, and check job totals against the audit.

    Loads missing from the audit are reported as failures under job 0.
    """
    return reconcile_counts(facts.withColumn("entry", lit(1)), audit)


def reconcile_counts(counts: DataFrame, audit: DataFrame) -> DataFrame:
    """Like ``reconcile``, for pre-aggregated fact counts (``entry``) by day and run time."""
    load_counts = counts.groupBy("date_key", "sys_run_time").agg(
        F.sum("entry").alias("entry")
    )
    audit_counts = audit.groupBy("job_number", "sys_run_time").agg(
        F.sum("entry").alias("audited")
    )
    job_window = Window.partitionBy("job_number")
    job_totals = audit_counts.withColumn("audited", F.sum("audited").over(job_window))
    totals_match = F.sum("entry").over(job_window).eqNullSafe(col("audited"))
    return load_counts.join(job_totals, "sys_run_time", "left").select(
        zeroifnull("job_number").alias("job_number"),
        "date_key",
        "sys_run_time",
        "entry",
        totals_match.cast("int").alias("job_success"),
    )


def summarize_reconciliation(reconciliation: DataFrame) -> DataFrame:
    """Return a single row counting failed ``reconcile`` rows and days loaded more than once."""
    daily_counts = reconciliation.groupBy("date_key").agg(
        count("*").alias("rows"), count_if(col("job_success") != 1).alias("failed")
    )
    totals = daily_counts.agg(
        zeroifnull(F.sum("rows")).alias("checked_rows"),
        zeroifnull(F.sum("failed")).alias("failed_rows"),
        count_if(col("rows") > 1).alias("contested_dates"),
    )
    violation_count = col("failed_rows") + col("contested_dates")
    return totals.withColumns(
        {"violations": violation_count, "passed": violation_count == 0}
    )


def list_reconciliation_violations(reconciliation: DataFrame) -> DataFrame:
    """List the ``name`` and ``figures`` of each violation ``summarize_reconciliation`` counts."""
    load_label = format_string(
        "job %s at %s", "job_number", col("sys_run_time").cast("string")
    )
    load_details = reconciliation.withColumn(
        "figures", format_string("%s: %s rows", load_label, "entry")
    )
    failed_loads = load_details.filter("job_success != 1").select(
        format_string("load-%s-%s", "job_number", "date_key").alias("name"), "figures"
    )
    duplicate_days = (
        load_details.groupBy(format_string("day-%s", "date_key").alias("name"))
        .agg(sort_array(collect_list("figures")).alias("loads"))
        .filter(size("loads") > 1)
    )
    return failed_loads.union(duplicate_days.select("name", array_join("loads", "; ")))


def compute_calendar_coverage(facts: DataFrame, audit: DataFrame) -> DataFrame:
    """Return each day in the production date range with its load counts.

    ``due_job`` is the first accepted job whose ``max_date`` is on or after that day.
    """
    load_counts = facts.groupBy("date_key", "sys_run_time").agg(
        count("*").alias("fact_rows")
    )
    date_range = facts.agg(
        F.min("date_key").alias("first"), F.max("date_key").alias("last")
    )
    dates = date_range.select(
        explode(sequence(key_to_date("first"), key_to_date("last")))
    )
    calendar = dates.select(
        date_to_key(col("col")).alias("date_key"), lit(True).alias("wanted")
    )
    accepted_jobs = audit.filter("flag = 1 AND max_date IS NOT NULL").select(
        col("max_date").cast("int").alias("date_key"), "job_number"
    )
    day_state = when(col("loads") == 0, "missing").when(col("loads") == 1, "single")
    return (
        union_by_name(calendar, load_counts, accepted_jobs)
        .groupBy("date_key")
        .agg(
            count("sys_run_time").alias("loads"),
            zeroifnull(F.sum("fact_rows")).alias("fact_rows"),
            F.min("job_number").alias("job_number"),
            bool_or("wanted").alias("wanted"),
        )
        .withColumn("day_state", day_state.otherwise("multiple"))
        .withColumn(
            "due_job", F.min("job_number").over(Window.orderBy(desc("date_key")))
        )
        .filter("wanted")
        .drop("job_number", "wanted")
    )


def aggregate_ledger_by_job(ledger: DataFrame) -> DataFrame:
    """Sum the story ledger into one row per job."""
    return ledger.groupBy("job_number").agg(
        F.sum("distinct_story_load").alias("distinct_story_load"),
        F.sum("accumulated_story_load").alias("accumulated_story_load"),
    )


def extend_ledger(
    job_ledger: DataFrame, job_number: int, new_story_count: int
) -> DataFrame:
    """Add a job's new stories to the output of ``aggregate_ledger_by_job``.

    The job's running total continues from that of the highest job number.
    """
    new_total = (
        zeroifnull(max_by("accumulated_story_load", "job_number")) + new_story_count
    )
    new_entry = job_ledger.agg(new_total.alias("new_total")).withColumns(
        {"job_number": lit(job_number), "distinct_story_load": lit(new_story_count)}
    )
    running_total = coalesce(F.max("new_total"), F.max("accumulated_story_load"))
    return (
        union_by_name(job_ledger, new_entry)
        .groupBy("job_number")
        .agg(
            F.sum("distinct_story_load").alias("distinct_story_load"),
            running_total.alias("accumulated_story_load"),
        )
    )


def check_ledger(job_ledger: DataFrame) -> DataFrame:
    """Check that each running total in ``aggregate_ledger_by_job`` grew by the job's story count.

    Adds the previous total as ``previous_load`` and the result as ``story_load_success``.
    """
    previous_total = lag("accumulated_story_load", 1, 0).over(
        Window.orderBy("job_number")
    )
    increment_matches = "accumulated_story_load - previous_load = distinct_story_load"
    with_previous_total = job_ledger.withColumn("previous_load", previous_total)
    return with_previous_total.withColumn(
        "story_load_success", expr(increment_matches).cast("int")
    )


def list_ledger_violations(checked_ledger: DataFrame) -> DataFrame:
    """List the ``name`` and ``figures`` of each row that failed ``check_ledger``."""
    count_columns = ["previous_load", "distinct_story_load", "accumulated_story_load"]
    return checked_ledger.filter("story_load_success != 1").select(
        format_string("ledger-%s", "job_number").alias("name"),
        format_string("%s stories and %s more gave %s", *count_columns).alias(
            "figures"
        ),
    )


def reconcile_ledger_with_store(ledger: DataFrame, stories: DataFrame) -> DataFrame:
    """Add per-job and cumulative stored row counts, and a match flag, to ``check_ledger`` output."""
    stored_counts = stories.groupBy("job_number").agg(count("*").alias("stored_rows"))
    return (
        ledger.join(stored_counts, "job_number", "full")
        .fillna(0, "stored_rows")
        .withColumn(
            "stored_total", F.sum("stored_rows").over(Window.orderBy("job_number"))
        )
        .withColumn("matches_store", col("stored_rows") == col("distinct_story_load"))
        .filter(col("distinct_story_load").isNotNull())
    )


def get_topic_backlog_by_job(
    stories: DataFrame, ledger: DataFrame, topic_log: DataFrame
) -> DataFrame:
    """Return the jobs the next topic load must process, with the failed run count for each."""
    last_successful_job = topic_log.filter("flag = 1").agg(F.max("job_number")).scalar()
    combined = union_by_name(
        stories.select("job_number", "story_id"),
        ledger.select("job_number", "distinct_story_load"),
        topic_log.filter("flag != 1").select("job_number", "flag"),
    )
    job_counts = combined.groupBy("job_number").agg(
        count("story_id").alias("stored_rows"),
        zeroifnull(F.sum("distinct_story_load")).alias("ledger_count"),
        count("flag").alias("failed_runs"),
    )
    return job_counts.filter(
        coalesce(col("job_number") > last_successful_job, lit(True))
    )


def get_topic_states(
    story_ids: DataFrame,
    metadata: DataFrame,
    stories: DataFrame,
    topic_log: DataFrame,
    stop_list: DataFrame,
) -> DataFrame:
    """Return the topic pipeline stage reached by each distinct ``story_id`` in ``story_ids``.

    ``topic_state`` is the furthest stage reached in ``TOPIC_STATES``. Bodies are tokenized only for
    requested stories that a topic load has processed, so ``story_ids`` should be materialized.
    """
    last_successful_job = topic_log.filter("flag = 1").agg(F.max("job_number")).scalar()
    processed = stories.filter(col("job_number") <= last_successful_job)
    with_terms = filter_terms(
        extract_body_tokens(semi_join(processed, story_ids, "story_id"), stop_list)
    )
    stages = (story_ids, metadata, stories, processed, with_terms)
    indexed_stages = [
        df.select("story_id", lit(i).alias("stage")) for i, df in enumerate(stages)
    ]
    stage_bounds = (
        union_by_name(*indexed_stages)
        .groupBy("story_id")
        .agg(F.min("stage"), F.max("stage"))
    )
    topic_state = lit(list(TOPIC_STATES))[col("last")].alias("topic_state")
    return (
        stage_bounds.toDF("story_id", "first", "last")
        .filter("first = 0")
        .select("story_id", topic_state)
    )


def aggregate_reads_by_state(reads: DataFrame, states: DataFrame) -> DataFrame:
    """Roll up ``facts.aggregate_daily_story_reads`` by day and ``get_topic_states`` state."""
    daily_counts = (
        lookup(reads, states, ["story_id"])
        .groupBy("date_key", "topic_state")
        .agg(count("*").alias("stories"), F.sum("story_reads").alias("story_reads"))
    )
    daily_total = F.sum("story_reads").over(Window.partitionBy("date_key"))
    return daily_counts.withColumn("day_share", try_divide("story_reads", daily_total))


def run_topic_checks_by_job(
    stories: DataFrame, ledger: DataFrame, stop_list: DataFrame
) -> DataFrame:
    """Run the three topic load checks per job, treating each body row as separately staged."""
    body_keys = ("job_number", "story_id", "digest", "copies")
    bodies = stories.groupBy(
        "job_number", "story_id", row_digest("body").alias("digest")
    ).agg(first("body").alias("body"), count("*").alias("copies"))
    staged_counts = (
        frequent_words(
            term_counts(repartition_stories(bodies, body_keys), stop_list, body_keys),
            body_keys,
        )
        .groupBy("job_number", "story_id", "token")
        .agg(F.sum("copies").alias("times"))
        .groupBy("job_number")
        .agg(
            count_distinct("story_id").alias("loaded_stories"),
            count_if(col("times") > 1).alias("duplicate_pairs"),
        )
    )
    input_counts = stories.groupBy("job_number").agg(count("*").alias("input_rows"))
    ledger_counts = ledger.groupBy("job_number").agg(
        F.sum("distinct_story_load").alias("ledger_count")
    )
    job_counts = (
        input_counts.join(ledger_counts, "job_number", "full")
        .join(staged_counts, "job_number", "left")
        .fillna(0)
    )

    input_rows = col("input_rows")
    input_passed = (input_rows == col("ledger_count")) & (input_rows != 0)
    missing_rate = try_divide(input_rows - col("loaded_stories"), input_rows)
    missing_passed = (input_rows != 0) & (missing_rate <= MAX_MISSING_RATE)
    all_passed = input_passed & missing_passed & (col("duplicate_pairs") == 0)
    return job_counts.select(
        "job_number",
        "input_rows",
        "ledger_count",
        input_passed.alias("input_passed"),
        "loaded_stories",
        missing_rate.alias("missing_rate"),
        missing_passed.alias("missing_passed"),
        "duplicate_pairs",
        all_passed.cast("int").alias("flag"),
    )
