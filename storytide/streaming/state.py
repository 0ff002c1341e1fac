"""State tables for streaming queries, laid out to minimize the I/O of each micro-batch."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate
from operator import methodcaller
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit, pmod, xxhash64

from storytide.operators.joins import filter_by_keys
from storytide.operators.ranking import top_n_per_group
from storytide.sources.scratch import create_small_df
from storytide.sources.store import Transform, Store, Table
from storytide.streaming.feeds import get_batch_load_name

# Fixed for the lifetime of a store.
BUCKETS = 8
# Number of folders in a partition that triggers compaction of the small ones.
MAX_FOLDERS = 8


class ChangeLog(NamedTuple):
    """A merge-on-read table in which appended rows supersede earlier rows of the same ``group``.

    Rows carry their batch id as ``revision``. Reads return each group's latest revision and
    compaction drops the rest, so a batch writes only the groups it changes.
    """

    table: Table
    group: Sequence[str]

    def replace(self, store: Store, df: DataFrame, batch_id: int) -> None:
        """Upsert the groups in ``df``, unless this batch has already been written."""
        versioned_df = df.withColumn("revision", lit(batch_id).cast("long"))
        output_df = versioned_df.select(*self.table.schema.names)
        extend(store, self.table, output_df, get_batch_load_name(batch_id), self.latest)

    def current(
        self,
        store: Store,
        partitions: Collection | None = None,
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally filtered by partition and ``wanted`` sort keys."""
        df = store.read(self.table, partitions)
        if wanted is not None:
            df = filter_by_keys(df, wanted, self.table.sorted_by)
        return self.latest(df).drop("revision")

    def latest(self, df: DataFrame) -> DataFrame:
        """Return the rows of each group's latest revision in ``df``."""
        order_by = [desc("revision")]
        return top_n_per_group(
            df, self.group, order_by, 1, "place", keep_ties=True
        ).drop("place")


def bucket(*keys: str) -> Column:
    return pmod(xxhash64(*keys), lit(BUCKETS)).cast("int")


def extend(
    store: Store,
    table: Table,
    df: DataFrame,
    load_name: str,
    merge_fn: Transform = methodcaller("distinct"),
) -> list[str]:
    """Idempotently append a batch's rows and return the partitions that contain them.

    Small folders in fragmented partitions are first compacted with ``merge_fn``, so that neither
    files nor load names accumulate.
    """
    if load_name not in store.loads(table):
        fragmented_partitions = store.crowded_splits(table, MAX_FOLDERS)
        if small_folders := {
            folder
            for sizes in fragmented_partitions
            for folder in select_folders_to_compact(sizes)
        }:
            store.merge_folders(table, small_folders, merge_fn)
        store.append(table, df, load_name)
    return store.splits(table, load_name)


def select_folders_to_compact(folder_sizes: Mapping[str, int]) -> list[str]:
    """Return the longest size-ordered prefix in which no folder is larger than the rest combined.

    Each compaction thus at least doubles the size of the folder holding a row, so both write
    amplification and the number of remaining folders are logarithmic.
    """
    folders = sorted(folder_sizes, key=folder_sizes.get)
    cumulative_sizes = accumulate(map(folder_sizes.get, folders))
    valid_lengths = [
        n
        for n, total in enumerate(cumulative_sizes, 1)
        if 2 * folder_sizes[folders[n - 1]] <= total
    ]
    return folders[: max(valid_lengths, default=0)]


def record_batch_progress(
    store: Store, progress_table: Table, batch_id: int, **figures
) -> None:
    """Append one row of batch metrics. As the batch's last write, this also marks it complete."""
    progress_df = create_small_df(
        store.spark, progress_table.schema, [dict(figures, batch_id=batch_id)]
    )
    extend(store, progress_table, progress_df, get_batch_load_name(batch_id))
