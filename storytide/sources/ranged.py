"""Parquet files range-partitioned by a string key, for key lookups without a full scan.

Each task sorts and writes a non-overlapping key range. An index with one row per file is used to
prune files; within each file, column statistics and Bloom filters prune row groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    get,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from storytide.operators.joins import filter_by_keys
from storytide.sources.scratch import create_small_df


class FileSizeOptions(NamedTuple):
    """Output file sizing. If ``files`` is unset, adaptive query execution picks the file count."""

    files: int | None = None
    row_group_bytes: int = 4 << 20


def write_range_partitioned(
    df: DataFrame,
    output_path: str,
    sort_cols: Sequence[str],
    size_options: FileSizeOptions = FileSizeOptions(),
) -> DataFrame:
    """Write a materialized ``df`` to a new directory, range-partitioned by ``sort_cols[0]``.

    Returns the file index: each file's ``path``, ``first_key``, ``last_key`` and ``rows_before``.
    """
    key_col = sort_cols[0]
    options = {
        "parquet.block.size": size_options.row_group_bytes,
        f"parquet.bloom.filter.enabled#{key_col}": True,
        "parquet.bloom.filter.adaptive.enabled": True,
    }
    repartitioned = df.repartitionByRange(*filter(None, [size_options.files, key_col]))
    repartitioned.sortWithinPartitions(*sort_cols).write.options(**options).parquet(
        output_path
    )

    written = df.sparkSession.read.schema(df.schema).parquet(output_path)
    file_keys = written.select(
        concat(lit(f"{output_path}/"), "_metadata.file_name").alias("path"), key_col
    )
    file_index = file_keys.groupBy("path").agg(
        F.min(key_col).alias("first_key"),
        F.max(key_col).alias("last_key"),
        count("*").alias("rows"),
    )
    row_offset = F.sum("rows").over(Window.orderBy("first_key")) - col("rows")
    return file_index.withColumn("rows_before", row_offset).drop("rows")


def lookup_by_key(
    file_index: DataFrame, schema: StructType, lookup_keys: DataFrame, key_col: str
) -> DataFrame:
    """Return rows matching the materialized ``lookup_keys``, with their global 1-based ``position``."""
    spark = file_index.sparkSession
    if not (paths := _find_files_for_keys(file_index, lookup_keys, key_col)):
        return create_small_df(spark, schema, []).withColumn(
            "position", lit(None).cast("long")
        )
    candidates = spark.read.schema(schema).parquet(*paths)
    matched = filter_by_keys(
        candidates.select("*", "_metadata.file_name", "_metadata.row_index"),
        lookup_keys,
        key_col,
    )
    file_offsets = file_index.select(
        substring_index("path", "/", -1).alias("file_name"), "rows_before"
    )
    # Safe to broadcast: the index has one row per write task, regardless of table size.
    with_offsets = matched.join(broadcast(file_offsets), "file_name")
    return with_offsets.selectExpr(
        *schema.names, "rows_before + row_index + 1 AS position"
    )


def _find_files_for_keys(
    file_index: DataFrame, lookup_keys: DataFrame, key_col: str
) -> list[str]:
    """Return the files whose key range contains a lookup key, using a binary search per key."""

    def binary_search_step(current_idx: Column, bit: Column) -> Column:
        next_idx = current_idx + F.pow(2, bit).cast("int")
        return when(
            get("files", next_idx)["first_key"] <= col(key_col), next_idx
        ).otherwise(current_idx)

    sorted_files = file_index.agg(
        sort_array(collect_list(struct("first_key", "last_key", "path")))
    )
    bits = sequence(length(F.bin(size("files"))), lit(0))
    candidate_file = get("files", aggregate(bits, lit(-1), binary_search_step)).alias(
        "file"
    )
    key_files = lookup_keys.select(
        key_col, sorted_files.scalar().alias("files")
    ).select(key_col, candidate_file)
    matching_files = (
        key_files.filter(col(key_col) <= col("file.last_key"))
        .select("file.path")
        .distinct()
    )
    return [path for (path,) in matching_files.collect()]
