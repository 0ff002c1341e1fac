"""Language identification using bit-sliced Bloom filters of letter n-grams.

Each language has a Bloom filter of all its n-grams. In a large corpus, related languages share most
n-grams, so a second filter holds each language's typical n-grams, which therefore count twice. All
filters use the same hash functions and are interleaved, one bit per filter in each slot, so a few
probes return a bitmask of all languages that contain an n-gram. Hits are counted over the whole
text and corrected for each filter's false positive rate, and the highest count gives the language.

Four languages share a byte array (a plane), sized by their n-gram counts so no filter saturates.
Planes too large to broadcast are sharded by n-gram hash, and texts are scored one shard at a time.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitmap_construct_agg,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
)

from storytide.llm.batches import iter_bounded_slices, sizes_to_offsets
from storytide.llm.documents import text_hash, text_or_empty
from storytide.operators.joins import lookup
from storytide.sources.scratch import IterationCheckpointer, materialize

UNDETERMINED = "und"
# A text must reach both this score and this fraction of the language's expected score on new text.
MIN_SCORE = 0.2
MIN_TYPICAL_SCORE_RATIO = 0.7

MAX_NGRAM_LENGTH = 4
# An n-gram is typical of a language unless its relative frequency is far below that in another one.
# The other language needs a minimum count, because small samples inflate relative frequencies.
MIN_RELATIVE_FREQUENCY = 0.3
MIN_NGRAM_COUNT = 20

SLOTS_PER_NGRAM = 10
LANGUAGES_PER_PLANE = 4
SHARD_BYTES = 64 << 20
# The size of Spark's bitmaps.
PAGE_BYTES = 4096
# Odd constants for multiplicative hashing: the golden ratio, and those of SplitMix64 and XXH64.
NGRAM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
PROBE_MULTIPLIERS = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xC2B2AE3D27D4EB4F], "u8"
)

# Per-task limits: characters processed at a time, and n-gram counts buffered before merging.
CHUNK_CHARACTERS = 1 << 17
MAX_BUFFERED_COUNTS = 1 << 20
# Split long texts at word boundaries, which n-grams never cross.
TEXT_CHUNK_PATTERN = re.compile(rf".{{1,{CHUNK_CHARACTERS}}}\w*", re.DOTALL)
MASK_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


class FilterLayout(NamedTuple):
    """Storage layout and statistics of the bit-sliced Bloom filters.

    In each byte of a plane, bit 2n is the filter of all n-grams of the plane's nth language, and
    bit 2n + 1 the filter of its typical n-grams.

    Languages are sorted by amount of training text, descending. ``usual_scores`` is each language's
    expected n-gram coverage of new text, estimated from the n-grams seen only once (Good, 1953).
    """

    languages: list[str]
    usual_scores: list[float]
    plane_slots: list[int]
    shards: int
    false_positive_rates: np.ndarray

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) % np.uint64(self.shards)).view(np.int64)

    def count(
        self,
        texts: Sequence[str],
        letter_table: np.ndarray,
        shard: int,
        planes: np.ndarray,
    ) -> np.ndarray:
        """Count each text's hits per filter in a shard; the last column totals its n-grams there."""
        counts = np.zeros((len(texts), 8 * len(self.plane_slots) + 1), np.int64)
        for text_indices, hashes in iter_letter_ngrams(texts, letter_table):
            start, end = text_indices[0], text_indices[-1] + 1
            in_shard = (
                self.shard_of(hashes) == shard if self.shards > 1 else slice(None)
            )
            row_offsets, hashes = (text_indices[in_shard] - start) << 8, hashes[
                in_shard
            ]
            for plane_index, plane in enumerate(
                np.split(planes, sizes_to_offsets(self.plane_slots))[1:-1]
            ):
                masks = np.bitwise_and.reduce(
                    [plane[slots] for slots in _hash_to_slots(hashes, len(plane))]
                )
                mask_counts = np.bincount(
                    row_offsets | masks, minlength=(end - start) << 8
                ).reshape(-1, 256)
                counts[start:end, 8 * plane_index : 8 * plane_index + 8] += (
                    mask_counts @ MASK_BITS
                )
            counts[start:end, -1] += mask_counts.sum(axis=1)
        return counts

    def verdicts(self, counts: np.ndarray) -> pa.StructArray:
        n_languages = len(self.languages)
        n_ngrams = counts[:, -1]
        fp_rates = self.false_positive_rates
        hit_rates = (counts[:, :-1] / np.maximum(n_ngrams, 1)[:, None] - fp_rates) / (
            1 - fp_rates
        )
        best_indices = (hit_rates[:, 0::2] + hit_rates[:, 1::2])[
            :, : max(n_languages, 1)
        ].argmax(axis=1)
        predicted_indices = np.where(n_ngrams > 0, best_indices, n_languages)
        fields = {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(
                predicted_indices
            ),
            "score": hit_rates[np.arange(len(counts)), 2 * best_indices].clip(0, 1),
            "usual_score": np.array([*self.usual_scores, 0.0])[predicted_indices],
            "ngrams": n_ngrams,
            "counts": pa.array([row.tobytes() for row in counts], pa.binary()),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class LanguageFilters:
    """Trained filters. ``pages`` is a materialized table of ``bits`` per ``shard`` and ``page``."""

    layout: FilterLayout
    pages: DataFrame

    def planes(self, shard: int) -> np.ndarray:
        """Collect one shard's planes into a single concatenated array."""
        buffer = np.zeros(
            (sum(self.layout.plane_slots) // PAGE_BYTES + 1, PAGE_BYTES), np.uint8
        )
        for _, page, bits in self.pages.filter(col("shard") == shard).collect():
            buffer[page] = np.frombuffer(bits, np.uint8)
        return buffer.ravel()


def train_language_filters(
    labelled: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    slots_per_ngram: int = SLOTS_PER_NGRAM,
) -> LanguageFilters:
    """Build the filters from the full ``text`` of every row with a non-null ``lang``.

    Duplicate rows are each counted. Rows without letters are ignored; if no other rows remain,
    the filters contain no languages.
    """
    counts = materialize(_count_ngrams_by_language(labelled))
    totals = counts.groupBy("lang").agg(F.sum("count").alias("total"))
    frequencies = lookup(counts, totals, ["lang"]).withColumn(
        "share", expr("count / total")
    )
    supported_frequency = when(col("count") >= MIN_NGRAM_COUNT, col("share")).otherwise(
        0
    )
    max_frequency = F.max(supported_frequency).over(Window.partitionBy("ngram"))
    flagged_ngrams = materialize(
        frequencies.withColumn(
            "typical", col("share") >= MIN_RELATIVE_FREQUENCY * max_frequency
        )
    )
    stat_aggs = [F.count("*"), count_if("typical"), count_if(col("count") == 1)]
    language_stats = flagged_ngrams.groupBy("lang", "total").agg(*stat_aggs)
    profiles = language_stats.toDF("lang", "total", "size", "typical", "once").collect()
    profiles.sort(key=lambda row: (-row.total, row.lang))

    entry_counts = np.zeros(
        (max(1, -(-len(profiles) // LANGUAGES_PER_PLANE)), 8), np.int64
    )
    entry_counts.flat[: 2 * len(profiles)] = [
        n for row in profiles for n in (row.size, row.typical)
    ]
    plane_slots = np.array(
        [2 << (int(n) * slots_per_ngram // 2).bit_length() for n in entry_counts.max(1)]
    )
    n_shards = 1 << int((plane_slots.sum() - 1) // shard_bytes).bit_length()
    plane_slots = np.maximum(plane_slots // n_shards, 2)
    n_probes = len(PROBE_MULTIPLIERS)
    fp_rates = (
        1 - np.exp(-n_probes * entry_counts / (plane_slots * n_shards)[:, None])
    ) ** n_probes
    languages = [row.lang for row in profiles]
    expected_scores = [1 - row.once / row.total for row in profiles]
    layout = FilterLayout(
        languages, expected_scores, plane_slots.tolist(), n_shards, fp_rates.ravel()
    )
    return LanguageFilters(layout, materialize(_pages(flagged_ngrams, layout)))


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, based only on its full text.

    The score, from 0 to 1, is the fraction of the text's n-grams seen in the predicted language,
    corrected for false positives. Null texts and texts without letters get ``und`` with score 0, as
    do all texts if the filters contain no languages. Ties go to the language with more training
    text. Duplicate rows and other columns are preserved; existing ``lang_pred`` and ``score``
    columns are overwritten.
    """
    row = col("row")
    for name in ("lang_pred", "score"):
        row = row.withField(name, col("verdict")[name])
    return _score_documents(documents, filters).select(row.alias("row")).select("row.*")


def drop_unidentified(
    documents: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows that contain a letter and meet the threshold of their predicted language.

    The threshold is the greater of ``min_score`` and ``MIN_TYPICAL_SCORE_RATIO`` times the
    language's expected score. If the filters contain no languages, every row with a letter is kept.
    """
    return (
        _score_documents(documents, filters)
        .filter(_is_identified(filters, min_score))
        .select("row.*")
    )


def drop_language_outliers(
    documents: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Apply the ``drop_unidentified`` filter using the corpus itself as training data.

    The corpus is split into two folds, each scored by filters trained on the other. Duplicate texts
    land in the same fold, so no text leaks into its own training data. A text with a letter is kept
    if its ``lang`` is missing from the other fold.
    """
    folds = [
        documents.filter(pmod(text_hash(), lit(2)) == fold_index)
        for fold_index in range(2)
    ]
    filtered_folds = []
    for scoring_fold, training_fold in (folds, folds[::-1]):
        filters = train_language_filters(training_fold)
        is_unseen_lang = ~col("row.lang").cast("string").isin(filters.layout.languages)
        should_keep = _is_identified(filters, min_score) | is_unseen_lang & (
            col("verdict.ngrams") > 0
        )
        filtered_folds.append(
            _score_documents(scoring_fold, filters).filter(should_keep).select("row.*")
        )
    return DataFrame.union(*filtered_folds)


def build_letter_table() -> np.ndarray:
    """Build a lookup table that maps each code point to itself if it is a letter, else to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    return code_points * np.strings.isalpha(code_points.view("<U1"))


def iter_letter_ngrams(
    texts: Sequence[str], letter_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of text indices and hashes for all n-grams of two or more characters.

    N-grams come from lower-cased runs of letters, padded with a boundary marker on each side.
    """
    chunks = [
        (text_index, f" {chunk.lower()} ")
        for text_index, text in enumerate(texts)
        for chunk in TEXT_CHUNK_PATTERN.findall(text)
    ]
    chunk_sizes = [len(chunk) for _, chunk in chunks]
    for batch_slice in iter_bounded_slices(chunk_sizes, CHUNK_CHARACTERS):
        text_indices, chunk_texts = zip(*chunks[batch_slice])
        text_index_by_char = np.repeat(text_indices, chunk_sizes[batch_slice])
        codes = letter_table[
            np.frombuffer("".join(chunk_texts).encode("utf-32-le"), "<u4")
        ].astype(np.uint64)
        is_letter = codes > 0
        hashes = (codes + 1) * NGRAM_MULTIPLIER
        in_word = is_letter[:-1] | is_letter[1:]
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] ^ codes[offset:]) * NGRAM_MULTIPLIER
            if len(starts := np.flatnonzero(in_word)):
                yield text_index_by_char[starts], hashes[starts]
            in_word = in_word[:-1] & is_letter[offset:-1]


def _hash_to_slots(hashes: np.ndarray, n_slots: int) -> list[np.ndarray]:
    shift = np.uint64(65 - n_slots.bit_length())
    return [
        (hashes * multiplier >> shift).view(np.int64)
        for multiplier in PROBE_MULTIPLIERS
    ]


def _pages(flagged_ngrams: DataFrame, layout: FilterLayout) -> DataFrame:
    """Compute the bit positions set by each n-gram and aggregate them into one bitmap per page."""

    def emit_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        plane_offsets = sizes_to_offsets(layout.plane_slots)
        for batch in batches:
            language_indices = pc.index_in(
                batch["lang"], pa.array(layout.languages, pa.string())
            )
            plane_indices, bit_offsets = np.divmod(
                2 * language_indices.to_numpy() + batch["kind"].to_numpy(), 8
            )
            for plane_index in np.unique(plane_indices):
                hashes = (
                    batch["ngram"]
                    .to_numpy()
                    .view(np.uint64)[plane_indices == plane_index]
                )
                for slots in _hash_to_slots(hashes, layout.plane_slots[plane_index]):
                    positions = (
                        8 * (plane_offsets[plane_index] + slots)
                        + bit_offsets[plane_indices == plane_index]
                    )
                    yield pa.record_batch(
                        {"shard": layout.shard_of(hashes), "bit": positions}
                    )

    entries = flagged_ngrams.selectExpr(
        "lang", "ngram", "explode(sequence(0, int(typical))) AS kind"
    )
    bit_positions = entries.mapInArrow(emit_bit_positions, "shard long, bit long")
    bits_by_page = bit_positions.groupBy(
        "shard", expr(f"bit div {8 * PAGE_BYTES} AS page")
    )
    return bits_by_page.agg(
        bitmap_construct_agg(col("bit") % (8 * PAGE_BYTES)).alias("bits")
    )


def _score_documents(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return each input ``row`` with its prediction in ``verdict``.

    Executors hold only one shard at a time.
    """
    spark = documents.sparkSession
    layout = filters.layout
    empty_prediction = struct(lit(b"").alias("counts")).alias("verdict")
    scored = documents.select(struct("*").alias("row"), empty_prediction)
    checkpointer = IterationCheckpointer(spark)
    for shard in range(layout.shards):
        broadcast_planes = spark.sparkContext.broadcast(filters.planes(shard))
        scored = scored.withColumn(
            "verdict", _accumulate_shard_scores(layout, shard, broadcast_planes)
        )
        if shard < layout.shards - 1:
            scored = checkpointer.materialize(scored)
            broadcast_planes.destroy()
    return scored


def _accumulate_shard_scores(
    layout: FilterLayout, shard: int, broadcast_planes: Broadcast
) -> Column:
    """Return the prediction after adding this shard's counts to those of the previous shards."""

    @arrow_udf(
        "lang_pred string, score double, usual_score double, ngrams long, counts binary"
    )
    def score_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        letter_table = build_letter_table()
        for texts, previous_counts in batches:
            slices = iter_bounded_slices(pc.binary_length(texts), CHUNK_CHARACTERS)
            counts = np.concatenate(
                [
                    layout.count(
                        texts[s].to_pylist(),
                        letter_table,
                        shard,
                        broadcast_planes.value,
                    )
                    for s in slices
                ]
            )
            if shard:
                counts += np.stack(
                    [
                        np.frombuffer(value, np.int64)
                        for value in previous_counts.to_pylist()
                    ]
                )
            yield layout.verdicts(counts)

    text = coalesce(col("row.text").cast("string"), lit(""))
    return score_batches(make_valid_utf8(text), "verdict.counts")


def _is_identified(filters: LanguageFilters, min_score: float) -> Column:
    score_floor = lit(min_score if filters.layout.languages else 0.0)
    threshold = greatest(
        score_floor, MIN_TYPICAL_SCORE_RATIO * col("verdict.usual_score")
    )
    return (col("verdict.ngrams") > 0) & (col("verdict.score") >= threshold)


def _count_ngrams_by_language(labelled: DataFrame) -> DataFrame:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letter_table = build_letter_table()
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for ngrams, counts in _iter_partial_counts(texts, letter_table):
                    langs = pa.repeat(lang, len(ngrams))
                    yield pa.record_batch(
                        {"lang": langs, "ngram": ngrams, "count": counts}
                    )

    texts = labelled.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), make_valid_utf8(text_or_empty()).alias("text")
    )
    partial_counts = texts.mapInArrow(
        count_ngrams, "lang string, ngram long, count long"
    )
    return partial_counts.groupBy("ngram", "lang").agg(F.sum("count").alias("count"))


def _iter_partial_counts(
    texts: pa.Array, letter_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial n-gram counts, flushing whenever the buffer reaches ``MAX_BUFFERED_COUNTS``."""
    buffer, buffer_size = [], 0
    for batch_slice in iter_bounded_slices(pc.binary_length(texts), CHUNK_CHARACTERS):
        for _, hashes in iter_letter_ngrams(
            texts[batch_slice].to_pylist(), letter_table
        ):
            buffer.append(np.unique(hashes.view(np.int64), return_counts=True))
            buffer_size += len(buffer[-1][0])
            if buffer_size >= MAX_BUFFERED_COUNTS:
                yield _merge_counts(buffer)
                buffer, buffer_size = [], 0
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = map(np.concatenate, zip(*partial_counts))
    unique_hashes, inverse_indices = np.unique(hashes, return_inverse=True)
    return unique_hashes, np.bincount(inverse_indices, counts).astype(np.int64)
