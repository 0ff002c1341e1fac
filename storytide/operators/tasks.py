"""Partition sizing for transformations that expand one row into many.

Adaptive query execution sizes tasks by input bytes. When a task explodes its input into far more
rows and then aggregates or sorts them, the partition count must be based on that workload instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def repartition_by_workload(
    df: DataFrame, total_work: int | None, work_per_task: int, *keys: str
) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` so each task gets about ``work_per_task`` of ``total_work``.

    Input that fits in one task is returned unchanged. Downstream aggregations and windows whose
    keys include ``keys`` need no further shuffle, so they preserve this partitioning.
    """
    num_partitions = math.ceil((total_work or 0) / work_per_task)
    if num_partitions <= 1:
        return df
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def range_partition_by_workload(
    df: DataFrame, total_work: int, work_per_task: int, *keys: str
) -> DataFrame:
    """Range-partition ``df`` by ``keys``, sized by workload. Co-locating similar rows improves compression."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(total_work / work_per_task),
        parallelism if total_work * parallelism > work_per_task else 1,
    )
    return df.repartitionByRange(num_partitions, *keys)
