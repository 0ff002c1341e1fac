"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from storytide.operators.sieve import BloomFilter

# Maximum number of keys to collect to the driver and push down as a scan filter.
MAX_PUSHDOWN_KEYS = 1000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = True,
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it is small enough; otherwise it shuffles both sides and AQE
    splits the skewed partitions. Splitting requires both sides to be shuffled for this join, but
    a table just grouped by the same keys would reuse its partitioning. Null-safe equality
    prevents that reuse, so it is used even for keys without nulls.

    List the highest-cardinality key first: Spark sorts on its prefix before comparing full rows.
    """
    aliases = {key: f"_table_{key}" for key in keys}
    conditions = [f"{key} <=> {alias}" for key, alias in aliases.items()]
    if not match_nulls:
        conditions += [f"{key} IS NOT NULL" for key in keys]
    joined = rows.join(
        table.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def semi_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose join keys are present in ``other``."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def filter_by_keys(
    rows: DataFrame,
    target_keys: DataFrame,
    key: str,
    max_pushdown_keys: int = MAX_PUSHDOWN_KEYS,
    exact: bool = True,
) -> DataFrame:
    """Filter stored rows to those whose string or integer ``key`` is in ``target_keys``.

    ``target_keys`` may be evaluated several times. Small key sets are pushed down to the scan, where
    Parquet statistics and Bloom filters skip non-matching data. Larger sets use a semi join, after
    a Bloom filter drops most non-matching rows ahead of the shuffle. If ``exact`` is false, the
    join is skipped and the result may include a few false-positive keys with all their rows.
    """
    distinct_keys = target_keys.select(key).dropna().distinct()
    collected_keys = [value for (value,) in distinct_keys.take(max_pushdown_keys + 1)]
    if len(collected_keys) <= max_pushdown_keys:
        # A SQL string sends the list to the JVM in one call instead of several calls per key.
        literals = [
            f"string(X'{k.encode().hex()}')" if isinstance(k, str) else str(k)
            for k in collected_keys
        ]
        return rows.filter(
            f"{key} IN ({', '.join(literals)})" if collected_keys else "false"
        )
    bloom_filter = BloomFilter.of(
        distinct_keys.select(xxhash64(key).alias("hash")), "hash"
    )
    candidate_rows = rows.filter(bloom_filter.may_hold(xxhash64(key)))
    return semi_join(candidate_rows, distinct_keys, key) if exact else candidate_rows


def anti_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose join keys are absent from ``other``. Null keys match only null keys."""
    return lookup(rows, other.select(*keys).distinct(), keys, "left_anti")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by ``groupBy`` aligns any number of tables by key in a single shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
