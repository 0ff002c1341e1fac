"""Bucketed, sorted Parquet tables that Spark can join and aggregate without a shuffle.

Spark reads bucketing metadata only from its catalog. Each session therefore registers the files
as an external table if it is missing, so no persistent metastore is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storytide.sources.files import Folder


class Bucketed(NamedTuple):
    """A Parquet table in ``folder``, bucketed and sorted by ``keys``, with one file per bucket."""

    folder: str
    schema: StructType
    keys: Sequence[str]
    buckets: int

    @property
    def name(self) -> str:
        return f"storytide_{sha256(self.folder.encode()).hexdigest()[:32]}"

    def write(self, df: DataFrame) -> None:
        self._register(df.sparkSession)
        repartitioned = df.select(*self.schema.names).repartition(
            self.buckets, *self.keys
        )
        repartitioned.write.insertInto(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        self._register(spark)
        return spark.table(self.name)

    def forget(self, spark: SparkSession) -> None:
        """Drop the table from the catalog without deleting its data files."""
        spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def _register(self, spark: SparkSession) -> None:
        bucket_cols = ", ".join(self.keys)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toNullable().toDDL()})"
            f" USING parquet CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {self.buckets} BUCKETS"
            f" LOCATION {Folder(spark, self.folder).absolute()!r}"
        )
