"""File stream sources, and helpers for running streaming queries and replaying tables as files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from storytide.sources.files import Folder
from storytide.sources.scratch import scratch_folder, temporary_scratch
from storytide.sources.store import Store, Table

REPLAY_DELIVERIES = 3
# Once a task has this many files open, Spark falls back to sorting its remaining rows by partition.
MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads Parquet files from a folder and its subfolders.

    ``interval`` is the trigger interval, such as "5 minutes". Without one, the query processes all
    available files and stops. ``max_batch_bytes`` splits a backlog into several micro-batches.
    """

    folder: str
    interval: str | None = None
    max_batch_bytes: int = 64 * 2**30

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", self.max_batch_bytes
        )
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        store: Store,
        target: Table,
    ) -> StreamingQuery:
        """Start or resume the query that maintains ``target``, checkpointing to the store."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = store.files.location(get_checkpoint_folder(target))
        writer = stream_df.writeStream.outputMode("append").trigger(**trigger)
        process_with_cleanup = temporary_scratch()(process_batch)
        return writer.foreachBatch(process_with_cleanup).start(
            checkpointLocation=checkpoint_path
        )


class StreamChain(NamedTuple):
    """Chained streaming queries, each feeding the next, that are awaited or stopped together."""

    queries: Sequence[StreamingQuery]

    def awaitTermination(self) -> None:
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


class ReplayTable(NamedTuple):
    """A table to replay, split by quantiles of the numeric ``order`` column or else round-robin."""

    rows: DataFrame
    order: Column | None = None

    def delivery(self, deliveries: int) -> Column:
        if self.order is None:
            return monotonically_increasing_id() % deliveries
        probabilities = [index / deliveries for index in range(1, deliveries)]
        bounds = self.rows.select(self.order.alias("order")).approxQuantile(
            "order", probabilities, 0.01
        )
        return sum(((self.order > bound).cast("int") for bound in bounds), lit(0))

    def deal_out(self, deliveries: int, output_path: str) -> None:
        """Write the rows partitioned by delivery, in a single pass and without sorting.

        Each task keeps one file open per delivery, so it buffers one row group per file instead of
        all its input rows. Spark only exposes this as a session config, which is restored afterwards.
        """
        delivery_df = self.rows.withColumn("delivery", self.delivery(deliveries))
        conf = delivery_df.sparkSession.conf
        previous_max_writers = conf.get(MAX_FILE_WRITERS_CONF, None)
        conf.set(MAX_FILE_WRITERS_CONF, deliveries + 1)
        try:
            delivery_df.write.partitionBy("delivery").parquet(output_path)
        finally:
            if previous_max_writers is None:
                conf.unset(MAX_FILE_WRITERS_CONF)
            else:
                conf.set(MAX_FILE_WRITERS_CONF, previous_max_writers)


# A callable that starts or resumes a stream from its sources.
StreamStarter = Callable[..., StreamingQuery | StreamChain]


def get_checkpoint_folder(target: Table) -> str:
    """Return the store-relative checkpoint folder of the query that maintains ``target``."""
    return f"streams/{target.name}"


def get_batch_load_name(batch_id: int) -> str:
    """Return the load name under which a micro-batch is appended."""
    return f"batch-{batch_id}"


def replay(
    df: DataFrame, start: StreamStarter, deliveries: int = REPLAY_DELIVERIES
) -> None:
    """Backfill a stream with all rows of ``df``, restarting it for each delivery of files.

    Rows are assigned round-robin, so dates, duplicates and versions are spread across deliveries.
    """
    replay_together([ReplayTable(df)], start, deliveries)


@temporary_scratch()
def replay_together(
    backlogs: Sequence[ReplayTable],
    start: StreamStarter,
    deliveries: int = REPLAY_DELIVERIES,
) -> None:
    """Replay one backlog per stream source, with each delivery containing part of every backlog."""
    spark = backlogs[0].rows.sparkSession
    folders = [Folder(spark, scratch_folder(spark, "replay")) for _ in backlogs]
    for backlog, folder in zip(backlogs, folders):
        backlog.deal_out(deliveries, folder.location("waiting"))
        folder.write_text("arrived/_started", "")
    for index in range(deliveries):
        pending_folders = [
            folder for folder in folders if folder.exists(f"waiting/delivery={index}")
        ]
        for folder in pending_folders:
            folder.rename(f"waiting/delivery={index}", f"arrived/delivery-{index}")
        if pending_folders:
            start(
                *(Feed(folder.location("arrived")) for folder in folders)
            ).awaitTermination()
