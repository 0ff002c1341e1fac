"""Content reconciliation: record checksums of production loads and verify them later."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from storytide.functions.dates import timestamp_literal
from storytide.jobs import gates
from storytide.jobs.upkeep import get_partition_values
from storytide.operators.fingerprints import (
    find_changed_stories,
    find_differing_ranges,
    build_fingerprint_tree,
)
from storytide.operators.joins import semi_join, union_by_name
from storytide.sources import tables
from storytide.sources.scratch import materialize, temporary_scratch
from storytide.sources.store import Store


class VerificationResult(NamedTuple):
    """The gate result, the mismatched ID ``ranges``, and the changed ``stories`` within them.

    ``stories`` is evaluated lazily and scans only the days of the mismatched ranges.
    """

    gate: gates.GateResult
    ranges: DataFrame
    stories: DataFrame


def record_fact_checksums(store: Store, afresh: bool = False) -> None:
    """Record checksums for the loads that ran after the last checksummed load.

    With ``afresh``, reset the baseline to all of current production instead, for example after an
    intentional repair.
    """
    version = store.version(tables.FACTS)
    facts_df = store.read(tables.FACTS, version=version)
    load_name = f"facts-version-{version}"
    if not afresh:
        if load_name in store.loads(tables.FACT_SEALS):
            return
        watermark = (
            store.read(tables.FACT_SEALS, ["load"])
            .agg(F.max("sys_run_time"))
            .first()[0]
        )
        facts_df = (
            facts_df.filter(col("sys_run_time") > timestamp_literal(watermark))
            if watermark
            else facts_df
        )
    checksums_df = build_fingerprint_tree(facts_df).withColumn(
        "facts_version", lit(version).cast("long")
    )
    (store.overwrite if afresh else store.append)(
        tables.FACT_SEALS, checksums_df, load_name
    )


def verify_facts(store: Store) -> VerificationResult:
    """Verify production against its checksums, and record the result and the mismatched ranges.

    A load without a recorded checksum counts as added. Baseline rows are read from the table
    versions that were checksummed. If a file was modified in place, its range is reported but the
    original rows are no longer available for comparison.
    """
    version = store.version(tables.FACTS)
    recorded_checksums_df = store.read(tables.FACT_SEALS)
    with temporary_scratch():
        current_checksums_df = materialize(
            build_fingerprint_tree(store.read(tables.FACTS, version=version))
        )
        store.overwrite(
            tables.CHANGED_RANGES,
            find_differing_ranges(recorded_checksums_df, current_checksums_df),
        )
        changed_ranges_df = store.read(tables.CHANGED_RANGES)
        result = gates.content(
            changed_ranges_df, current_checksums_df.filter("level = 'range'").count()
        )
    gates.record_gates(store, [result])

    days = get_partition_values(changed_ranges_df, "date_key")
    changed_loads_df = semi_join(
        store.read(tables.FACT_SEALS, ["load"]), changed_ranges_df, "sys_run_time"
    )

    def read_baseline_facts(baseline_version: int) -> DataFrame:
        facts_df = store.read(tables.FACTS, days, version=baseline_version)
        return semi_join(
            facts_df,
            changed_loads_df.filter(col("facts_version") == baseline_version),
            "sys_run_time",
        )

    baseline_df = union_by_name(
        *map(
            read_baseline_facts,
            get_partition_values(changed_loads_df, "facts_version") or [0],
        )
    )
    current_df = store.read(tables.FACTS, days, version=version)
    return VerificationResult(
        result,
        changed_ranges_df,
        find_changed_stories(baseline_df, current_df, changed_ranges_df),
    )
