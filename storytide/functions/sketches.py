"""Mergeable sketches for approximate distinct reader counts.

A theta sketch retains the 4,096 smallest hashes (at most 32 KB). It is exact below that many
readers and has a standard error of 1.6% above. The result depends only on the set of readers,
not on row order, duplicates or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

LG_NOMINAL_ENTRIES = 12


def build_reader_sketch(visitor_col: str = "full_visitor_id") -> Column:
    """Aggregate a group's visitor ids into a theta sketch."""
    # Hash the ids first, because the sketch would otherwise ignore an empty id.
    return theta_sketch_agg(xxhash64(visitor_col), LG_NOMINAL_ENTRIES)


def merge_sketches(sketch: Column | str) -> Column:
    """Aggregate a group's theta sketches into their union."""
    return theta_union_agg(sketch, LG_NOMINAL_ENTRIES)


def estimate_distinct_readers(sketch: Column | str) -> Column:
    return theta_sketch_estimate(sketch)
