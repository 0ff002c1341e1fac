"""Read and write the daily session export: JSON Lines partitioned by ``visit_date=yyyyMMdd``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storytide.functions.dates import format_day
from storytide.sources.files import Folder
from storytide.sources.schemas import WEB_SESSIONS

DAY_PARTITION_PREFIX = "visit_date="

# Spark's default format would truncate timestamps to milliseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def write_session_export(sessions: DataFrame, base_path: str) -> None:
    """Write sessions to a new directory in the same format as the upstream export."""
    writer = sessions.hint("rebalance", "visit_date").write.partitionBy("visit_date")
    writer.option("timestampNTZFormat", TIMESTAMP_FORMAT).json(
        base_path, compression="snappy"
    )


def list_exported_days(
    spark: SparkSession, base_path: str, start_date: date, end_date: date
) -> list[str]:
    """List the days from ``start_date`` to ``end_date``, inclusive, that have an export partition."""
    partitions = Folder(spark, base_path).matching(f"{DAY_PARTITION_PREFIX}*")
    days = [partition.removeprefix(DAY_PARTITION_PREFIX) for partition in partitions]
    return [
        day for day in days if format_day(start_date) <= day <= format_day(end_date)
    ]


def read_session_export(
    spark: SparkSession, base_path: str, days: Sequence[str]
) -> DataFrame:
    """Read the partitions for the given days, failing on any record that does not match the schema."""
    reader = spark.read.schema(WEB_SESSIONS).options(
        basePath=base_path, mode="FAILFAST", timestampNTZFormat=TIMESTAMP_FORMAT
    )
    paths = [f"{base_path}/{DAY_PARTITION_PREFIX}{day}" for day in days]
    return reader.json(paths).select(*WEB_SESSIONS.names)
