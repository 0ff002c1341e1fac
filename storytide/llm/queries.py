"""Predefined corpus queries with production settings, reading ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

import logging
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, format_string

from storytide.llm.decontamination import find_contamination
from storytide.llm.documents import in_fold
from storytide.llm.exact_dedup import find_exact_duplicates
from storytide.llm.jaccard import cluster_similar_documents
from storytide.llm.language import identify_languages, train_language_filters
from storytide.llm.licences import learn_licences, scan_licences
from storytide.llm.packing import PackingResult, pack_documents
from storytide.llm.pseudonyms import pseudonymize
from storytide.llm.quality import learn_quality, score_quality
from storytide.llm.simhash import group_near_duplicates
from storytide.llm.token_files import TokenFiles
from storytide.llm.tokenizing import Vocabulary
from storytide.sources.scratch import scratch_folder

logger = logging.getLogger(__name__)

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
SEQUENCE_END_ID = 1
STREAM_END_ID = 2
DEDUP_KEEP_POLICY = "largest"
OVERLAP_SHINGLE_WORDS = 3
OVERLAP_PERCENT = 90

PSEUDONYM_KEY_SETTING = "spark.storytide.pseudonym.secret"
# Fallback when the setting is absent. This key is public, so use it for testing only.
DEFAULT_PSEUDONYM_KEY = "storytide trial key"

# DuckDB SQL equivalent of ``exact_copies``.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

# DuckDB SQL equivalent of ``find_overlapping_documents``. Compares all pairs that share a shingle.
OVERLAPPING_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^ \t-\r]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i:i + 2], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS overlap
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * overlap >= 90 * (a.n + b.n - overlap)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id, count(*) AS component_size
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_default_vocabulary(spark: SparkSession, end_id: int) -> Vocabulary:
    """Load the word-level BPE vocabulary from the ``TOKENIZER_DIR`` directory."""
    return Vocabulary(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), end_id
    )


def pack_for_training(documents: DataFrame) -> PackingResult:
    vocabulary = load_default_vocabulary(documents.sparkSession, SEQUENCE_END_ID)
    return pack_documents(documents, vocabulary, SEQUENCE_TOKENS)


def get_packed_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in the training sequences, with a checksum."""
    packing = pack_for_training(read_table(spark, data_dir, "documents"))
    with_checksums = packing.pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return replace(packing, pieces=with_checksums).placed_pieces()


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    ensemble = learn_quality(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(documents, ensemble)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates: the one with the largest id."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), DEDUP_KEEP_POLICY
    ).drop("text_hash")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    hex_fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select(
        "doc_id", hex_fingerprint, "component_id", "component_size", "kept"
    )


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(
        documents, train_language_filters(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def detect_document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, with the matching paragraphs."""
    documents = read_table(spark, data_dir, "documents")
    scanned = scan_licences(documents, learn_licences(documents))
    return scanned.select("doc_id", "licence", "licences", "findings")


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the key from the session config."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEFAULT_PSEUDONYM_KEY)
    if key == DEFAULT_PSEUDONYM_KEY:
        logger.warning(
            "%s is not set: anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    pseudonymized = pseudonymize(read_table(spark, data_dir, "documents"), key)
    return pseudonymized.selectExpr(
        "doc_id", "text", "size(replacements) AS replaced", "replacements"
    )


def detect_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(documents, read_table(spark, data_dir, "benchmark"))


def build_token_stream_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each one's position, size and checksum."""
    files = TokenFiles(spark, scratch_folder(spark, "tokens"))
    files.write(
        read_table(spark, data_dir, "documents"),
        load_default_vocabulary(spark, STREAM_END_ID),
    )
    return files.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def find_overlapping_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 90% over three-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return cluster_similar_documents(documents, OVERLAP_SHINGLE_WORDS, OVERLAP_PERCENT)
