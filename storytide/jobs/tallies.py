"""Cached per-directory row counts of the fact table, so that loads need not rescan its history.

The store never modifies a published directory, so each is counted once. A cached count is valid
while the directory belongs to the table and its ``Store.stamps`` entry is unchanged. Files added or
removed outside the store are detected, and only the affected directory is recounted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from storytide.sources import tables
from storytide.sources.schemas import TEXT, build_struct
from storytide.sources.scratch import create_small_df
from storytide.sources.store import ORIGIN_COLUMN, Store

FOLDER_STAMP_SCHEMA = build_struct(origin=TEXT, stamp=TEXT)


def get_current_row_counts(store: Store, recount: bool = False) -> DataFrame:
    """Return production row counts as ``entry``, by ``origin``, day and run time.

    Scans only directories without a valid cached count, or all of them with ``recount``. Nothing
    is written.
    """
    stamps = store.stamps(tables.FACTS)
    cached_counts_df = store.read(tables.FACT_TALLIES)
    cached_stamps = {}
    if store.version(tables.FACT_TALLIES) and not recount:
        # Safe to collect: one row per directory, as in the table's pointer file.
        cached_stamps = dict(
            cached_counts_df.select(*FOLDER_STAMP_SCHEMA.names).distinct().collect()
        )
    stale_origins = [
        origin for origin, stamp in stamps.items() if cached_stamps.get(origin) != stamp
    ]

    records = [dict(origin=origin, stamp=stamp) for origin, stamp in stamps.items()]
    stamps_df = create_small_df(store.spark, FOLDER_STAMP_SCHEMA, records)
    new_counts_df = (
        store.read_origins(tables.FACTS, stale_origins)
        .groupBy(col(ORIGIN_COLUMN).alias("origin"), "date_key", "sys_run_time")
        .agg(count("*").alias("entry"))
        .join(stamps_df, "origin")
    )
    return (
        new_counts_df.unionByName(
            cached_counts_df.join(stamps_df, FOLDER_STAMP_SCHEMA.names, "left_semi")
        )
        if cached_stamps
        else new_counts_df
    )


def update_row_counts(store: Store, recount: bool = False) -> DataFrame:
    """Save the result of ``get_current_row_counts`` for the next load and return it."""
    store.overwrite(tables.FACT_TALLIES, get_current_row_counts(store, recount))
    return store.read(tables.FACT_TALLIES)
