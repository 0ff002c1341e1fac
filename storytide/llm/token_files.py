"""Store a tokenized corpus as random-access binary files; see ``direct_codes``.

Each task writes its shards sequentially to its own file, then Spark commits a Parquet ``manifest``
listing them. Files from failed or duplicate task attempts are not in the manifest, so readers
ignore them. The folder must be on a file system accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from storytide.llm.batches import token_ids_to_binary, sizes_to_offsets
from storytide.llm.direct_codes import ShardReader, encode_shard
from storytide.llm.documents import DOCUMENT_KEY_COLUMNS, document_id, text_hash
from storytide.llm.tokenizing import EncodedBatch, Vocabulary, sanitize_text
from storytide.operators.joins import lookup
from storytide.sources.files import Folder
from storytide.sources.scratch import materialize, temporary_scratch

SHARD_SCHEMA = "file string, first_byte long, tokens long, documents long"
# Bin size, in tokens, used to match positions to shards with an equi-join.
CHUNK_TOKENS = 1 << 20


class TokenFiles:
    """A folder of shards that together form a single stream of token ids."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.folder = Folder(spark, folder).absolute()

    @temporary_scratch()
    def write(self, documents: DataFrame, vocabulary: Vocabulary) -> None:
        """Write each document's token ids, followed by the end id, in ascending ``doc_id`` order.

        A null or empty text produces only the end id, and long texts are never split across shards.
        Null ``doc_id`` values sort first, ties are broken by text hash, and duplicate rows are
        preserved. Other columns are ignored, and empty input produces an empty manifest. Raises
        ``FileExistsError`` if the folder already has a manifest.
        """
        folder = self.folder
        if Folder(self._spark, folder).matching("manifest"):
            raise FileExistsError(f"{folder} already holds token files")

        shards = materialize(
            documents.select(document_id(), text_hash(), sanitize_text())
            .repartitionByRange(*DOCUMENT_KEY_COLUMNS)
            .sortWithinPartitions(*DOCUMENT_KEY_COLUMNS)
            .mapInArrow(
                lambda batches: _write_shards(folder, vocabulary.encode(batches)),
                f"{SHARD_SCHEMA}, task long",
            )
        )
        _with_start_offsets(shards).write.parquet(f"{folder}/manifest")

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``first_byte``, ``tokens``, ``documents`` and ``start``."""
        return self._spark.read.schema(f"{SHARD_SCHEMA}, start long").parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

        The ids are encoded as little-endian unsigned 32-bit integers.
        """
        folder = self.folder

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (row for batch in batches for row in batch.to_pylist()):
                with open_shard(folder, entry["file"], entry["first_byte"]) as shard:
                    index, ids = shard.documents(), shard.read(0, shard.tokens)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            index["doc_id"].copy(), mask=~index["has_id"]
                        ),
                        "start": entry["start"] + index["start"].astype(np.int64),
                        "n_tokens": index["tokens"].astype(np.int64),
                        "ids": token_ids_to_binary(
                            ids, sizes_to_offsets(index["tokens"])
                        ),
                    }
                )

        # The manifest is tiny relative to the data it lists, so set the partition count explicitly.
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        shards = self.manifest().repartition(num_partitions, "start")
        return shards.mapInArrow(
            read_shards, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each distinct, in-range ``position`` using random access."""
        folder = self.folder

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in batch["start"].unique():
                    requests = batch.filter(pc.equal(batch["start"], start))
                    [entry] = requests[:1].to_pylist()
                    with open_shard(
                        folder, entry["file"], entry["first_byte"]
                    ) as shard:
                        ids = [
                            shard.read(offset, offset + 1)[0]
                            for offset in requests["place"].to_pylist()
                        ]
                    yield pa.record_batch(
                        {
                            "position": requests["position"],
                            "token_id": np.array(ids, np.int64),
                        }
                    )

        first_chunk = f"start div {CHUNK_TOKENS}"
        last_chunk = f"(start + tokens) div {CHUNK_TOKENS}"
        shards = self.manifest().selectExpr(
            "*", f"explode(sequence({first_chunk}, {last_chunk})) AS stretch"
        )
        binned_positions = positions.selectExpr(
            "bigint(position) AS position", f"position div {CHUNK_TOKENS} AS stretch"
        )
        return (
            lookup(binned_positions.distinct(), shards, ["stretch"])
            .filter("position >= start AND position < start + tokens")
            .selectExpr(
                "file", "first_byte", "start", "position", "position - start AS place"
            )
            .sortWithinPartitions("position")
            .mapInArrow(read_tokens, "position long, token_id long")
        )


@contextmanager
def open_shard(folder: str, name: str, first_byte: int) -> Iterator[ShardReader]:
    """Open a shard listed in the manifest. Training code can call this without a Spark session."""
    fs, root = _resolve_file_system(folder)
    with fs.open_input_file(f"{root}/{name}") as file:
        yield ShardReader(file, first_byte)


def _write_shards(
    folder: str, batches: Iterable[EncodedBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(folder)
    fs.create_dir(root)
    partition_id = TaskContext.get().partitionId()
    name = f"tokens-{partition_id:06}-{uuid.uuid4().hex}.dac"
    with fs.open_output_stream(f"{root}/{name}") as file:
        for doc_ids, ids, offsets in batches:
            entry = dict(
                file=name,
                first_byte=file.tell(),
                tokens=len(ids),
                documents=len(doc_ids),
            )
            file.writelines(encode_shard(doc_ids, ids, offsets))
            yield pa.RecordBatch.from_pylist([dict(entry, task=partition_id)])


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a scheme and does not percent-encode paths.
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", folder), safe=":/@"))


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Add ``start`` offsets with a two-level prefix sum: across task totals, then within each task."""

    def tokens_before(window: WindowSpec) -> Column:
        return F.sum("tokens").over(window) - col("tokens")

    tasks = shards.groupBy("task").agg(F.sum("tokens").alias("tokens"))
    tasks = tasks.select(
        "task", tokens_before(Window.orderBy("task")).alias("task_start")
    )
    start = col("task_start") + tokens_before(
        Window.partitionBy("task").orderBy("first_byte")
    )
    return (
        shards.join(tasks, "task").withColumn("start", start).drop("task", "task_start")
    )
