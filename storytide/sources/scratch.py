"""Scratch storage shared by all executors, so that intermediate results survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storytide.sources.files import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_temp_folders: ContextVar[list[Folder] | None] = ContextVar(
    "temporary_scratch", default=None
)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path inside the folder that the session names in ``spark.checkpoint.dir``."""
    app_id = spark.sparkContext.applicationId
    path = (
        f"{_get_checkpoint_dir(spark)}/storytide-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )
    if (tracked_folders := _temp_folders.get()) is not None:
        tracked_folders.append(Folder(spark, path))
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage and gives the
    optimizer accurate size statistics.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, "table"))


class IterationCheckpointer:
    """Manages checkpoints for iterative jobs, where each result is needed only to compute the next."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: list[Folder] = []

    def materialize(self, df: DataFrame, keep: int = 1) -> DataFrame:
        """Checkpoint an iteration's result, then delete all but the latest ``keep`` checkpoints."""
        checkpointed = _write_and_reload(df, self.next_folder())
        self.release(keep)
        return checkpointed

    def next_folder(self) -> str:
        self._made.append(Folder(self._spark, scratch_folder(self._spark, "pass")))
        return self._made[-1].root

    def release(self, keep: int = 0) -> None:
        """Delete all but the latest ``keep`` directories created by this checkpointer."""
        while len(self._made) > keep:
            self._made.pop(0).remove()


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories created in a ``with`` block or decorated function.

    Use when all results are written to a store, so that daily and streaming jobs leave no
    scratch data behind.
    """
    tracked_folders: list[Folder] = []
    token = _temp_folders.set(tracked_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def create_small_df(
    spark: SparkSession, schema: StructType, records: Sequence[Mapping]
) -> DataFrame:
    """Create a DataFrame from a few records, such as log entries. Missing columns are null."""
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="storytide-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
