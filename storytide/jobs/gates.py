"""Data quality gates for the load jobs, and logging of their results."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, format_string, when, zeroifnull

from storytide.functions.dates import format_day, utc_now
from storytide.operators import audit
from storytide.operators.audit import MAX_MISSING_RATE, VolumeBand
from storytide.operators.joins import semi_join
from storytide.sources import tables
from storytide.sources.store import Store

logger = logging.getLogger(__name__)

# Listed in the order the daily run evaluates them.
GATE_CODES = (
    "same_day",
    "volume",
    "reconciliation",
    "duplicate_story",
    "ledger",
    "topic_input",
    "missing_topics",
    "duplicate_topic",
)


@dataclass(frozen=True)
class GateResult:
    """Result of one gate over ``checked`` items. It passes if all violations are accepted."""

    code: str
    violations: int
    message: str
    checked: int | None = None
    accepted: int = 0

    @property
    def passed(self) -> bool:
        return self.violations == self.accepted

    def excusing(self, faults_df: DataFrame, accepted_df: DataFrame) -> GateResult:
        """Return a copy that accepts the violations matching ``accepted_df`` on name and figures."""
        # Safe to collect: each violation is a day or a daily job, so there are few of them.
        names = sorted(
            fault.name
            for fault in semi_join(faults_df, accepted_df, "name", "figures").collect()
        )
        message = f"{self.message}; accepted: {', '.join(names) or 'none'}"
        return replace(self, accepted=len(names), message=message)


def all_passed(results: Sequence[GateResult]) -> bool:
    return all(result.passed for result in results)


def record_gates(
    store: Store,
    results: Sequence[GateResult],
    load_name: str | None = None,
    job_number: int | None = None,
    run_time: datetime | None = None,
) -> None:
    """Write gate results to the gate log table and to the logger.

    Reusing an earlier ``load_name`` replaces the results recorded under it.
    """
    run_fields = dict(sys_run_time=run_time or utc_now(), job_number=job_number)
    records = [
        dict(run_fields, passed=result.passed, **asdict(result)) for result in results
    ]
    store.log(tables.GATE_LOG, records, load_name or f"check-{utc_now().isoformat()}")
    for result in results:
        level = logging.INFO if result.passed else logging.WARNING
        logger.log(level, "gate %s: %s", result.code, result.message)


def check_same_day_load(
    day: date, watermark: str | None, last_run_time: datetime | None
) -> GateResult:
    """Fail if the watermark is already at ``day`` or the last accepted load ran on that day."""
    reasons = []
    if watermark == format_day(day):
        reasons.append("production already reaches it")
    if last_run_time is not None and last_run_time.date() == day:
        reasons.append("a load was already accepted on it")
    return GateResult(
        "same_day", len(reasons), f"{day}: {' and '.join(reasons) or 'not loaded yet'}"
    )


def volume(row_count: int, band: VolumeBand) -> GateResult:
    """Fail if the staged row count is outside the expected bounds."""
    out_of_bounds = not band.least <= row_count <= band.most
    message = f"{row_count} rows staged, {band.least} to {band.most} accepted"
    return GateResult("volume", int(out_of_bounds), message, row_count)


def reconciliation(
    reconciled_df: DataFrame, accepted_df: DataFrame | None = None
) -> GateResult:
    """Fail if production does not match the audit table or contains a day from multiple loads."""
    summary = audit.summarize_reconciliation(reconciled_df).first()
    message = (
        f"{summary.failed_rows} of {summary.checked_rows} loaded days disagree with the audit; "
        f"{summary.contested_dates} days were loaded more than once"
    )
    result = GateResult(
        "reconciliation", summary.violations, message, summary.checked_rows
    )
    return (
        result.excusing(
            audit.list_reconciliation_violations(reconciled_df), accepted_df
        )
        if accepted_df
        else result
    )


def check_duplicate_stories(version_counts_df: DataFrame) -> GateResult:
    """Count the rows that belong to duplicated stories, given each story's ``versions`` count."""
    duplicate_versions = when(col("versions") > 1, col("versions"))
    stats_df = version_counts_df.agg(
        count("*"), count(duplicate_versions), zeroifnull(F.sum(duplicate_versions))
    )
    story_count, duplicate_story_count, duplicate_row_count = stats_df.first()
    message = f"{duplicate_story_count} new stories come more than once, in {duplicate_row_count} rows"
    return GateResult("duplicate_story", duplicate_row_count, message, story_count)


def ledger(checked_df: DataFrame, accepted_df: DataFrame | None = None) -> GateResult:
    """Count the ledger rows whose running total is inconsistent with the previous row."""
    job_count, invalid_count = checked_df.selectExpr(
        "count(*)", "count_if(story_load_success != 1)"
    ).first()
    result = GateResult(
        "ledger",
        invalid_count,
        f"{invalid_count} ledger rows do not follow from the one before",
        job_count,
    )
    return (
        result.excusing(audit.list_ledger_violations(checked_df), accepted_df)
        if accepted_df
        else result
    )


def topic_input(pending_count: int, ledger_count: int) -> GateResult:
    """Fail if no stories are pending topic extraction or their count differs from the ledger."""
    message = f"{pending_count} stories pending, {ledger_count} in the ledger"
    return GateResult(
        "topic_input",
        int(pending_count == 0 or pending_count != ledger_count),
        message,
        pending_count,
    )


def missing_topics(
    pending_count: int,
    loaded_count: int,
    max_rate: float = MAX_MISSING_RATE,
    exempt_count: int = 0,
) -> GateResult:
    """Fail if the share of non-exempt pending stories without topic words exceeds ``max_rate``."""
    eligible_count = pending_count - exempt_count
    within_tolerance = pending_count > 0 and (
        eligible_count == 0
        or (eligible_count - loaded_count) / eligible_count <= max_rate
    )
    message = f"{eligible_count - loaded_count} of {eligible_count} stories have no topic words, {max_rate:.1%} are tolerated"
    return GateResult(
        "missing_topics", int(not within_tolerance), message, loaded_count
    )


def check_duplicate_topics(staged_df: DataFrame) -> GateResult:
    """Count the duplicated (``story_id``, ``token``) pairs in the staged topics."""
    pair_counts_df = staged_df.groupBy("story_id", "token").count()
    row_count, duplicate_count = pair_counts_df.selectExpr(
        "zeroifnull(sum(count))", "count_if(count > 1)"
    ).first()
    message = f"{duplicate_count} pairs of story and word come more than once"
    return GateResult("duplicate_topic", duplicate_count, message, row_count)


def content(changed_ranges_df: DataFrame, checked_count: int) -> GateResult:
    """Count the production ID ranges whose checksums differ from the recorded ones."""
    load_time = col("sys_run_time").cast("string")
    min_label = F.min(
        format_string("load %s, day %s, ids '%s'", load_time, "date_key", "id_range")
    )
    changed_count, counts_agree_count, first_label = changed_ranges_df.agg(
        count("*"), count_if("counts_agree"), min_label
    ).first()
    message = f"{changed_count} id ranges differ from their seals, {counts_agree_count} on days whose counts agree"
    return GateResult(
        "content",
        changed_count,
        f"{message}; first: {first_label}" if first_label else message,
        checked_count,
    )


def rollback(first_job: int, removals_df: DataFrame) -> GateResult:
    """Build the gate log entry for a rollback, which never has violations."""
    sum_exprs = [
        zeroifnull(F.sum(column)) for column in ("removed_facts", "removed_stories")
    ]
    job_count, fact_count, story_count = removals_df.agg(count("*"), *sum_exprs).first()
    message = f"undid {job_count} jobs from job {first_job} on: {fact_count} facts and {story_count} stories"
    return GateResult("rollback", 0, message, job_count)
