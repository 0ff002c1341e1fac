"""Block storage of the term count matrix for iterative models, written once and split by story.

Blocks are stored in a bucketed table, so iterations never shuffle the counts. Each iteration sends
a block the model rows for its distinct terms and gets back one row per term.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, StructType

from storytide.sources.bucketed import Bucketed
from storytide.sources.schemas import BINARY, LONG, TEXT, build_struct
from storytide.sources.scratch import IterationCheckpointer

BLOCK_CELLS = 1 << 20
# The block count depends only on the data, so sums are reproducible on any cluster.
MIN_BLOCKS = 8
# Extra buckets make it less likely that two blocks share a task. Spark allows up to 100,000.
BUCKETS_PER_BLOCK = 3
MAX_BUCKETS = 100_000

BLOCK_SCHEMA = build_struct(
    block=LONG,
    terms=ArrayType(TEXT),
    story_ids=ArrayType(TEXT),
    stories=BINARY,
    places=BINARY,
    occurrences=BINARY,
)


class Block(NamedTuple):
    """Sparse (COO) matrix cells sorted by story and term: story index, local term index and count."""

    stories: np.ndarray
    places: np.ndarray
    occurrences: np.ndarray


class StoryBlocks(NamedTuple):
    """A blocked count matrix. ``terms`` lists each ``block``'s distinct terms by index (``place``)."""

    cells: DataFrame
    terms: DataFrame

    def term_sums(
        self,
        term_weights: DataFrame,
        block_fn: Callable[[Block, np.ndarray], np.ndarray],
        result_columns: Sequence[str],
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and sum its per-cell results by block and ``term``.

        ``term_weights`` is ``terms`` with extra numeric columns. ``block_fn`` receives them as a
        matrix with one column per term, and returns one row of per-cell values per result column.
        """

        def process_block(block_table: pa.Table, terms: pa.Table) -> pa.Table:
            block, term_names, weights = _decode_block(block_table, terms)
            sums = [np.bincount(block.places, row) for row in block_fn(block, weights)]
            return pa.table({"term": term_names, **dict(zip(result_columns, sums))})

        schema = ", ".join(
            ["term string", *(f"{name} double" for name in result_columns)]
        )
        cogrouped = (
            self.cells.drop("story_ids")
            .groupBy("block")
            .cogroup(term_weights.groupBy("block"))
        )
        return cogrouped.applyInArrow(process_block, schema)

    def story_rows(
        self,
        term_weights: DataFrame,
        block_fn: Callable[[Block, np.ndarray], Sequence[np.ndarray]],
        result_schema: StructType,
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and return its per-story results with ``story_id``."""

        def process_block(block_table: pa.Table, terms: pa.Table) -> pa.Table:
            block, _, weights = _decode_block(block_table, terms)
            results = dict(zip(result_schema.names, block_fn(block, weights)))
            return pa.table({"story_id": block_table["story_ids"][0].values, **results})

        cogrouped = self.cells.groupBy("block").cogroup(term_weights.groupBy("block"))
        return cogrouped.applyInArrow(
            process_block, StructType([*build_struct(story_id=TEXT), *result_schema])
        )


def _decode_block(
    block_table: pa.Table, terms: pa.Table
) -> tuple[Block, pa.ChunkedArray, np.ndarray]:
    """Deserialize a block and return it with its terms and their weights, ordered by ``place``."""
    block = Block(
        *(
            np.frombuffer(block_table[name][0].as_py(), np.int64)
            for name in Block._fields
        )
    )
    terms = terms.sort_by("place")
    return (
        block,
        terms["term"],
        np.stack(terms.drop_columns(["block", "place", "term"]).columns),
    )


@contextmanager
def story_blocks(counts: DataFrame, cells: int) -> Iterator[StoryBlocks]:
    """Store a ``terms.term_counts`` table of ``cells`` rows as blocks, which are deleted on exit."""

    def encode_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("story_id", "ascending"), ("term", "ascending")])
        stories = rows["story_id"].combine_chunks().dictionary_encode()
        terms = rows["term"].combine_chunks().dictionary_encode()
        block = Block(stories.indices, terms.indices, rows["occurrences"])._asdict()
        binary_columns = {
            name: [np.asarray(values, np.int64).tobytes()]
            for name, values in block.items()
        }
        dictionaries = {"terms": terms.dictionary, "story_ids": stories.dictionary}
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in dictionaries.items()
        }
        return pa.table({"block": rows["block"][:1], **list_columns, **binary_columns})

    spark = counts.sparkSession
    num_blocks = max(MIN_BLOCKS, cells // BLOCK_CELLS + 1)
    checkpointer = IterationCheckpointer(spark)
    num_buckets = min(num_blocks * BUCKETS_PER_BLOCK, MAX_BUCKETS)
    table = Bucketed(checkpointer.next_folder(), BLOCK_SCHEMA, ["block"], num_buckets)
    term_counts = counts.select("story_id", "term", "occurrences")
    with_block_id = term_counts.withColumn(
        "block", pmod(xxhash64("story_id"), lit(num_blocks))
    )
    try:
        grouped = with_block_id.repartition(num_buckets, "block").groupBy("block")
        table.write(grouped.applyInArrow(encode_block, BLOCK_SCHEMA))
        # Alias the block column so Spark can disambiguate the two sides of the cogroup.
        terms = table.read(spark).selectExpr(
            "block AS block", "posexplode(terms) AS (place, term)"
        )
        yield StoryBlocks(table.read(spark).drop("terms"), terms)
    finally:
        table.forget(spark)
        checkpointer.release()
