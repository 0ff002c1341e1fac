"""Skew-safe ranking within groups, which avoids sorting an oversized group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from storytide.operators.joins import semi_join, lookup, anti_join
from storytide.sources.scratch import materialize

# Maximum group size, in rows, to sort in a single task.
ROWS_PER_TASK = 100_000

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    output_col: str,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their rank in ``output_col``.

    For limits up to 1,000, Spark applies the group limit in each task before the shuffle, so
    skewed groups are not a problem.
    """
    rank = F.rank() if keep_ties else row_number()
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(output_col, rank.over(window)).filter(col(output_col) <= limit)


def rank_members(
    df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    score_col: str,
    output_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Rank all members of each group from 1, by score descending and then member ascending.

    A member may have several rows, all with the same score. Group sizes are computed first: groups
    that fit in one task are ranked with a window function, and larger ones with ``with_row_number``.
    """
    order_by = [desc(score_col), member_col]
    window_rank = (
        dense_rank()
        .over(Window.partitionBy(*group_cols).orderBy(*order_by))
        .cast("long")
    )
    df = materialize(df)
    skewed_keys = df.groupBy(*group_cols).count().filter(col("count") > rows_per_task)
    if skewed_keys.isEmpty():
        return df.withColumn(output_col, window_rank)

    skewed_keys = materialize(skewed_keys)
    small_df = anti_join(df, skewed_keys, *group_cols)
    large_df = semi_join(df, skewed_keys, *group_cols)
    ranks = with_row_number(
        large_df.select(*group_cols, member_col, score_col).distinct(),
        group_cols,
        order_by,
        output_col,
    )
    ranked_large_df = lookup(large_df, ranks.drop(score_col), [member_col, *group_cols])
    return small_df.withColumn(output_col, window_rank).unionByName(ranked_large_df)


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, or globally if ``group_cols`` is empty.

    ``order_by`` must not have ties. Rows are range-partitioned evenly, regardless of group size. A
    row's number is its position among its group's rows in the partition, plus the group's row count
    in earlier partitions.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    # Range partition boundaries are sampled, so materialize before anything depends on them.
    sorted_df = materialize(
        df.orderBy(*group_cols, *order_by).withColumns(position_cols)
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    offsets = (
        sorted_df.groupBy(*group_cols, "_slice")
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(*group_cols, "_slice", (running_count - col("_last")).alias("_offset"))
    )
    with_offsets = lookup(sorted_df, offsets, [*group_cols, "_slice"])
    return with_offsets.select(
        *df.columns, (col("_place") + col("_offset")).alias(output_col)
    )


def compute_ranks_with_ties(
    df: DataFrame, group_cols: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Rank each distinct ``count_col`` value per group as 1 plus the number of rows with a greater value.

    The window runs over the distinct values only, and counts that sum to n have fewer than
    sqrt(2n) + 1 distinct values.
    """
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy(desc(count_col))
    )
    histogram = df.groupBy(*group_cols, count_col).agg(count("*").alias("_rows"))
    return histogram.select(
        *group_cols, count_col, (running_count - col("_rows") + 1).alias(output_col)
    )
