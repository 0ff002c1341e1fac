"""Exact deduplication using Patricia tries over full document texts.

Length and hash only determine a text's bucket, and therefore its partition and subtree. The trie
compares texts byte for byte, so hash collisions never merge different texts.

Buckets arrive sorted, so a trie that exceeds its memory budget spills completed subtrees to the
output. Duplicates in a skewed bucket of n rows are combined map-side, so each input task shuffles
their text once. The bucket is salted by input task into sqrt(n) parts, whose terminal nodes are
merged in a final trie. Each part holds about sqrt(n) ids, or one input task's ids if that is more.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    sqrt,
)
from pyspark.sql.pandas.types import from_arrow_schema

from storytide.llm.batches import iter_bounded_slices
from storytide.llm.documents import (
    document_id,
    select_distinct_documents,
    text_hash,
    text_or_empty,
)
from storytide.llm.radix_trie import RadixTrie
from storytide.sources.scratch import materialize

MAX_TRIE_BYTES = 32 << 20
# Texts that are not pre-aggregated are passed through in batches of this size.
MAX_BATCH_BYTES = 2 << 20
SKEW_THRESHOLD_ROWS = 512
# Caps the broadcast list of salted buckets. A bucket beyond the cap holds less than
# 1 / SALTED_BUCKETS of all rows.
SALTED_BUCKETS = 100_000

KeepPolicy = Literal["smallest", "largest"]

BUCKET_COLUMNS = ("length", "text_hash", "salt")
BUCKET_KEY_FORMAT = ">Iqi"
UNSALTED = -1
MEMBER_BYTES = 40
ENTRY_SCHEMA = pa.schema(
    {
        "length": pa.int32(),
        "text_hash": pa.int64(),
        "salt": pa.int32(),
        "content": pa.binary(),
        "members": pa.list_(pa.int64()),
        "owner": pa.int64(),
        "copies": pa.int64(),
    }
)
TERMINAL_SCHEMA = ENTRY_SCHEMA.append(pa.field("text_sha256", pa.string()))


def find_exact_duplicates(
    documents: DataFrame,
    keep: KeepPolicy = "smallest",
    trie_bytes: int = MAX_TRIE_BYTES,
    crowded_rows: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Map each row to the smallest or largest id among the rows with identical text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash``.
    Null and empty texts are equal; texts of any length are compared in full. Every occurrence of a
    duplicate row is counted and returned. A null id is kept only if its group has no non-null id.
    Other columns are ignored, and empty input gives an empty result.
    """
    # Terminal nodes keep the minimum id. Bitwise NOT reverses the order of all longs.
    id_sort_key = {"smallest": col, "largest": bitwise_not}[keep]
    content = text_or_empty().cast("binary")
    rows = documents.select(
        document_id(),
        text_hash(),
        content.alias("content"),
        length(content).alias("length"),
    )
    entries = _salt_skewed_buckets(rows, crowded_rows).withColumns(
        {"members": array("doc_id"), "owner": id_sort_key("doc_id"), "copies": lit(1)}
    )
    partial_groups = _aggregate_buckets(
        _pre_aggregate_entries(entries, trie_bytes), trie_bytes
    )
    partial_groups = materialize(
        partial_groups.withColumn("part", monotonically_increasing_id())
    )

    salted = partial_groups.where(col("salt") != UNSALTED)
    desalted = salted.withColumns({"salt": lit(UNSALTED), "members": array("part")})
    merged_by_part = _aggregate_buckets(desalted, trie_bytes).withColumn(
        "part", explode("members")
    )
    groups = partial_groups.where(col("salt") == UNSALTED).unionByName(
        merged_by_part.drop("members").join(salted.select("part", "members"), "part")
    )
    return groups.withColumn("doc_id", explode("members")).select(
        "doc_id",
        id_sort_key("owner").alias("keep_id"),
        col("copies").alias("group_size"),
        col("doc_id").eqNullSafe(id_sort_key("owner")).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Return one full row per distinct text, even if the kept row is itself duplicated."""
    return select_distinct_documents(
        documents, find_exact_duplicates(documents, keep).where("kept")
    )


def _salt_skewed_buckets(df: DataFrame, crowded_rows: int) -> DataFrame:
    bucket_sizes = (
        df.groupBy("length", "text_hash").count().where(col("count") > crowded_rows)
    )
    skewed_buckets = materialize(
        bucket_sizes.orderBy(desc("count")).limit(SALTED_BUCKETS)
    )
    # The partition id, unlike a row's position in the partition, is stable across task retries.
    salt = pmod(spark_partition_id(), ceil(sqrt("count")))
    with_counts = df.join(broadcast(skewed_buckets), ["length", "text_hash"], "left")
    return with_counts.withColumn("salt", coalesce(salt, lit(UNSALTED)))


def _pre_aggregate_entries(entries: DataFrame, trie_bytes: int) -> DataFrame:
    map_fn = partial(combine_crowded, trie_bytes=trie_bytes)
    return entries.select(*ENTRY_SCHEMA.names).mapInArrow(
        map_fn, from_arrow_schema(ENTRY_SCHEMA)
    )


def _aggregate_buckets(entries: DataFrame, trie_bytes: int) -> DataFrame:
    sorted_entries = (
        entries.select(*ENTRY_SCHEMA.names)
        .repartition(*BUCKET_COLUMNS)
        .sortWithinPartitions(*BUCKET_COLUMNS)
    )
    map_fn = partial(trie_terminals, trie_bytes=trie_bytes)
    return sorted_entries.mapInArrow(map_fn, from_arrow_schema(TERMINAL_SCHEMA))


@dataclass
class TerminalNode:
    """Aggregation state for the entries with identical text."""

    members: list[int | None] = field(default_factory=list)
    owner: int | None = None
    copies: int = 0

    def add(self, members: list[int | None], owner: int | None, copies: int) -> None:
        self.members += members
        self.copies += copies
        if owner is not None and (self.owner is None or owner < self.owner):
            self.owner = owner


class DedupTrie:
    """Aggregates ``ENTRY_SCHEMA`` rows into one row per bucket and text."""

    def __init__(self) -> None:
        self._trie, self._members = RadixTrie(), 0

    @property
    def held_bytes(self) -> int:
        return self._trie.held_bytes + self._members * MEMBER_BYTES

    def add(self, entry: dict) -> None:
        node = self._trie.insert(_encode_bucket_key(entry) + entry["content"])
        node.value = node.value or TerminalNode()
        node.value.add(entry["members"], entry["owner"], entry["copies"])
        self._members += len(entry["members"])

    def spill(self) -> Iterator[dict]:
        self._members = 0
        for key, terminal in self._trie.spill():
            bucket = dict(
                zip(BUCKET_COLUMNS, struct.unpack_from(BUCKET_KEY_FORMAT, key))
            )
            yield dict(
                bucket,
                content=key[struct.calcsize(BUCKET_KEY_FORMAT) :],
                **vars(terminal),
            )


def combine_crowded(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate salted ``ENTRY_SCHEMA`` rows within the ``trie_bytes`` memory budget.

    Unsalted rows are passed through. Row order is arbitrary.
    """
    trie = DedupTrie()
    for batch in _split_batches(batches):
        is_salted = pc.not_equal(batch["salt"], UNSALTED)
        yield batch.filter(pc.invert(is_salted)).cast(ENTRY_SCHEMA)
        for entry in batch.filter(is_salted).to_pylist():
            trie.add(entry)
        if trie.held_bytes > trie_bytes:
            yield pa.RecordBatch.from_pylist(list(trie.spill()), ENTRY_SCHEMA)
    yield pa.RecordBatch.from_pylist(list(trie.spill()), ENTRY_SCHEMA)


def trie_terminals(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate ``ENTRY_SCHEMA`` rows into one ``TERMINAL_SCHEMA`` row per bucket and text.

    The input must be sorted by bucket.
    """
    trie, current_bucket_key = DedupTrie(), None
    for batch in _split_batches(batches):
        for entry in batch.to_pylist():
            bucket_key = _encode_bucket_key(entry)
            if bucket_key != current_bucket_key and trie.held_bytes > trie_bytes:
                yield _build_terminal_batch(trie)
            trie.add(entry)
            current_bucket_key = bucket_key
    yield _build_terminal_batch(trie)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_bounded_slices(batch["length"], MAX_BATCH_BYTES)
    )


def _encode_bucket_key(entry: dict) -> bytes:
    return struct.pack(BUCKET_KEY_FORMAT, *(entry[name] for name in BUCKET_COLUMNS))


def _build_terminal_batch(trie: DedupTrie) -> pa.RecordBatch:
    rows = [
        dict(
            entry,
            text_sha256=hashlib.sha256(entry["content"]).hexdigest(),
            # Only salted buckets need their content for the second aggregation.
            content=None if entry["salt"] == UNSALTED else entry["content"],
        )
        for entry in trie.spill()
    ]
    return pa.RecordBatch.from_pylist(rows, TERMINAL_SCHEMA)
