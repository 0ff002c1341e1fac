"""Diff two fact table snapshots using a fingerprint tree over load, day and story ID range.

A node's fingerprint is derived from the sum of its rows' 128-bit hashes. Sums are order-independent,
reflect duplicates, support partial aggregation, and roll up from ranges to days to loads. They
detect accidental changes but are not secure against deliberately crafted collisions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    md5,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from storytide.operators.joins import lookup, union_by_name
from storytide.sources.schemas import FACT_HISTORY

ID_RANGE_KEY = ("sys_run_time", "date_key", "id_range")
# Grouping keys for each tree level, from coarsest to finest.
LEVEL_KEYS = {"load": ID_RANGE_KEY[:1], "day": ID_RANGE_KEY[:2], "range": ID_RANGE_KEY}
HASH_COLUMNS = ("first_hash", "second_hash")


def with_id_range(facts: DataFrame) -> DataFrame:
    """Add ``id_range``, the first code point of ``story_id``."""
    return facts.withColumn("id_range", substring("story_id", 1, 1))


def build_fingerprint_tree(facts: DataFrame) -> DataFrame:
    """Return one row per tree node with its ``level``, keys, ``fact_rows`` and ``fingerprint``."""
    # xxhash64 skips nulls, so hash null flags too in order to detect a value moving to a null column.
    hash_inputs = [*FACT_HISTORY.names, *map(isnull, FACT_HISTORY.names)]
    hashes = {
        name: xxhash64(lit(name), *hash_inputs).cast("decimal(20)")
        for name in HASH_COLUMNS
    }
    sums = [F.sum(name).alias(name) for name in ("fact_rows", *HASH_COLUMNS)]
    hashed_rows = with_id_range(facts).withColumns({"fact_rows": lit(1), **hashes})
    nodes = (
        hashed_rows.groupBy(*ID_RANGE_KEY)
        .agg(*sums)
        .groupingSets(list(LEVEL_KEYS.values()), *ID_RANGE_KEY)
    )
    level = when(isnull("date_key"), "load").when(isnull("id_range"), "day")
    return nodes.agg(*sums).select(
        level.otherwise("range").alias("level"),
        *ID_RANGE_KEY,
        "fact_rows",
        md5(concat_ws(":", "fact_rows", *HASH_COLUMNS)).alias("fingerprint"),
    )


def find_differing_ranges(old_tree: DataFrame, new_tree: DataFrame) -> DataFrame:
    """Return the ID ranges that differ between two trees, descending only into mismatched nodes.

    Each range has ``old_rows`` and ``new_rows``. ``counts_agree`` is true when the row count for its
    load and day is unchanged, meaning that a row count check would miss the difference.
    """
    combined = union_by_name(
        old_tree.selectExpr(
            "level", *ID_RANGE_KEY, "fact_rows AS old_rows", "fingerprint AS old"
        ),
        new_tree.selectExpr(
            "level", *ID_RANGE_KEY, "fact_rows AS new_rows", "fingerprint AS new"
        ),
    )

    def find_mismatches(
        level: str, nodes: DataFrame, *passthrough_columns: str
    ) -> DataFrame:
        grouped = nodes.filter(col("level") == level).groupBy(
            *LEVEL_KEYS[level], *passthrough_columns
        )
        row_counts = [
            zeroifnull(F.sum(name)).alias(name) for name in ("old_rows", "new_rows")
        ]
        fingerprints_match = F.max("old").eqNullSafe(F.max("new")).alias("same")
        return (
            grouped.agg(*row_counts, fingerprints_match).filter("NOT same").drop("same")
        )

    changed_loads = find_mismatches("load", combined).select(*LEVEL_KEYS["load"])
    changed_days = find_mismatches(
        "day", lookup(combined, changed_loads, LEVEL_KEYS["load"])
    )
    changed_days = changed_days.selectExpr(
        *LEVEL_KEYS["day"], "old_rows = new_rows AS counts_agree"
    )
    return find_mismatches(
        "range", lookup(combined, changed_days, LEVEL_KEYS["day"]), "counts_agree"
    )


def find_changed_stories(
    old_facts: DataFrame, new_facts: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Return changed stories within ``find_differing_ranges``, with lost and gained row counts.

    Rows are compared as multisets, so duplicates count.
    """
    combined = union_by_name(
        old_facts.withColumn("old_rows", lit(1)),
        new_facts.withColumn("new_rows", lit(1)),
    )
    candidate_rows = lookup(
        with_id_range(combined),
        ranges.select(*ID_RANGE_KEY, "counts_agree"),
        ID_RANGE_KEY,
    )
    row_counts = [
        zeroifnull(F.sum(name)).alias(name) for name in ("old_rows", "new_rows")
    ]
    story_diffs = (
        candidate_rows.groupBy(*FACT_HISTORY.names, "id_range", "counts_agree")
        .agg(*row_counts)
        .groupBy(*ID_RANGE_KEY, "story_id", "counts_agree")
        .agg(
            *row_counts,
            expr("sum(greatest(old_rows - new_rows, 0)) AS lost_rows"),
            expr("sum(greatest(new_rows - old_rows, 0)) AS gained_rows"),
        )
    )
    changed = story_diffs.filter("lost_rows + gained_rows > 0")
    return changed.select(*changed.drop("counts_agree").columns, "counts_agree")
