"""UTF-8 CSV files for dashboards and spreadsheets, partitioned by ``date_key=yyyyMMdd``.

Quotes are escaped by doubling, as spreadsheets expect. Nulls are written as empty fields and
empty strings as ``""``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = dict(
    header=True,
    encoding="UTF-8",
    escape='"',
    lineSep="\n",
    ignoreLeadingWhiteSpace=False,
    ignoreTrailingWhiteSpace=False,
    timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
)


def write_daily_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by ``date_key``, overwriting only the partitions it contains."""
    (
        df.hint("rebalance", "date_key")
        .write.partitionBy("date_key")
        .options(partitionOverwriteMode="dynamic", **CSV_OPTIONS)
        .csv(path, mode="overwrite")
    )


def read_daily_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_daily_csv``, preserving the original values exactly."""
    # Spark reads any string equal to the null marker as null, so it must not occur in the data.
    null_marker = uuid.uuid4().hex
    reader = spark.read.options(
        multiLine=True, mode="FAILFAST", nullValue=null_marker, **CSV_OPTIONS
    )
    return reader.csv(path, schema).select(*schema.names)
