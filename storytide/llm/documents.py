"""Document schema conventions and helpers shared by all corpus operators.

A document has an integer ``doc_id`` and a ``text``; null text is treated as empty. Ids should be
unique. Rows with duplicate or null ids are distinguished by their text, and rows with the same id
and text are the same document. Other columns may have any name and type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    struct,
    to_json,
    xxhash64,
)

from storytide.functions.sums import uniform_hash_sql
from storytide.operators.joins import lookup
from storytide.operators.ranking import top_n_per_group

DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")


def document_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC32 of its id. Null ids have no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def presample_by_hash(df: DataFrame, limit: int, key: str) -> DataFrame:
    """Keep up to roughly ``2 * limit`` rows with the smallest ``draw``, a hash of ``key``.

    Ordering by ``draw`` and taking ``limit`` rows then gives a sample. Without this prefilter, a
    single task would receive ``limit`` rows from every partition.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return df.withColumn("draw", expr(uniform_hash_sql(key))).filter(
        col("draw") < fraction
    )


def select_distinct_documents(
    documents: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Return one full row per document key in ``selected_keys``. The texts are shuffled once."""
    tiebreaker = to_json(col("row").dropFields("text"))
    deduplicated = top_n_per_group(
        _wrap_in_struct(documents), ["identity"], [tiebreaker], 1, "place"
    )
    return deduplicated.join(_distinct_document_keys(selected_keys), "identity").select(
        "row.*"
    )


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the full rows whose document key is not in ``excluded_keys``."""
    # An anti join would be pushed below the projection and rehash the text in every comparison.
    flagged_keys = _distinct_document_keys(excluded_keys).withColumn(
        "rejected", lit(True)
    )
    joined = lookup(_wrap_in_struct(documents), flagged_keys, ["identity"], "left")
    return joined.filter("rejected IS NULL").select("row.*")


def _wrap_in_struct(documents: DataFrame) -> DataFrame:
    """Nest each row in a struct so its column names cannot collide with internal columns."""
    return documents.select(
        _document_key(document_id(), text_hash()), struct("*").alias("row")
    )


def _distinct_document_keys(df: DataFrame) -> DataFrame:
    return df.select(_document_key(*DOCUMENT_KEY_COLUMNS)).distinct()


def _document_key(*columns: Column | str) -> Column:
    """Build a single non-null string key, so that a window and a join can share one shuffle."""
    return concat_ws(":", *columns).alias("identity")
