"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last return rows of ``docs``
unchanged, including any extra columns. Every stage accepts an empty table and processes each text
in full, without truncation.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from storytide.llm.decontamination import drop_contaminated
from storytide.llm.exact_dedup import drop_exact_duplicates
from storytide.llm.language import drop_language_outliers
from storytide.llm.queries import DEDUP_KEEP_POLICY, pack_for_training, read_table
from storytide.llm.simhash import drop_near_duplicates
from storytide.session import build_session
from storytide.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language learned from ``lang``.

    Each half of the texts is scored by a model trained on the other half, so gibberish is dropped
    even if it is labeled. A row's own ``lang`` may be null, a score exactly at the threshold is
    kept, and duplicate rows are kept or dropped together.
    """
    return drop_language_outliers(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs, DEDUP_KEEP_POLICY)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id from each cluster of SimHash near-duplicates.

    Null and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a passage from the ``benchmark`` table.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    A null or empty text yields one chunk holding only the EOS token; a long text is split into
    several. Duplicate rows are packed separately. Chunks of equal length are placed in hash order.
    """
    return pack_for_training(docs).placed_pieces().withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared scratch space as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("inputs", help="folder with the tables documents and benchmark")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
