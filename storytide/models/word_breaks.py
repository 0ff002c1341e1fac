"""Unsupervised word segmentation for scripts written without spaces, trained on the stories.

The next character is predictable within a word, but not at a word boundary. An n-gram's autonomy
is the increase in branching entropy due to its first and last characters, relative to the mean for
its length (Magistry and Sagot, 2012). Each run of characters is segmented to maximize total
autonomy. No dictionary is needed; the model is a table of n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    length,
    lit,
    ln,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from storytide.functions.markup import paragraph_text
from storytide.functions.sums import deterministic_sum
from storytide.operators.joins import lookup
from storytide.operators.terms import MIN_TERM_LENGTH, STORY_KEY, text_words
from storytide.sources.scratch import materialize

# The character class adds the Japanese long vowel marks, which belong to none of these scripts.
UNSPACED_SCRIPTS = ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar")
UNSPACED_CHAR_CLASS = (
    "[" + "".join(rf"\p{{Is{script}}}" for script in UNSPACED_SCRIPTS) + "ーｰ]"
)
# Excluding the alphabetic ranges first avoids most Unicode script lookups.
UNSPACED_RUN_PATTERN = (
    rf"[[^\x00-\u0dff]&&{UNSPACED_CHAR_CLASS}][{UNSPACED_CHAR_CLASS}\p{{M}}]*+"
)
GRAPHEME_PATTERN = r".\p{M}*+"
# A whitespace character that text cleaning preserves.
IDEOGRAPHIC_SPACE = "\u3000"

MAX_WORD_LENGTH = 6
MIN_OCCURRENCES = 2
MIN_UNSPACED_TERM_LENGTH = 2


def segment_body_words(stories: DataFrame, join_words: bool = True) -> DataFrame:
    """Tokenize like ``terms.extract_body_words``, segmenting runs of unspaced script into words.

    The words of a run share its ``token_position``, have a 0-based ``part`` index, and are flagged
    ``unspaced``. A run ends at punctuation, a digit or another script. Other text is unchanged.
    """
    text = regexp_replace(
        paragraph_text(col("body")),
        UNSPACED_RUN_PATTERN,
        f"{IDEOGRAPHIC_SPACE}$0{IDEOGRAPHIC_SPACE}",
    )
    tokens = materialize(
        text_words(stories, STORY_KEY, text, join_words).filter("token IS NOT NULL")
    )
    is_run = col("token").rlike(f"^{UNSPACED_RUN_PATTERN}")
    runs = tokens.filter(is_run)
    segmented = lookup(runs, segment_runs(runs), ["token"]).selectExpr(
        "story_id",
        "token_position",
        "posexplode(words) AS (part, token)",
        "true AS unspaced",
    )
    return segmented.unionByName(
        tokens.filter(~is_run).selectExpr("*", "0 AS part", "false AS unspaced")
    )


def count_segmented_terms(words: DataFrame, stop_list: DataFrame) -> DataFrame:
    """Count terms like ``terms.term_counts``, from the output of ``segment_body_words``.

    Terms in unspaced scripts need only two characters.
    """
    min_length = when(col("unspaced"), MIN_UNSPACED_TERM_LENGTH).otherwise(
        MIN_TERM_LENGTH
    )
    tokens = lookup(
        words, stop_list.selectExpr("word AS token"), ["token"], "left_anti"
    )
    terms = tokens.filter(length("token") >= min_length).withColumnRenamed(
        "token", "term"
    )
    return terms.groupBy("story_id", "term", "unspaced").agg(
        count("*").alias("occurrences")
    )


def segment_runs(runs: DataFrame) -> DataFrame:
    """Segment each distinct ``token`` into ``words``, using a model trained on all input rows."""

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segmentations = [
                _find_best_segmentation(candidates.as_py())
                for candidates in batch["pieces"]
            ]
            words = pa.array(segmentations, pa.list_(pa.string()))
            yield pa.record_batch(
                {"token": list(map("".join, segmentations)), "words": words}
            )

    run_counts = (
        runs.groupBy("token").count().withColumn("run", monotonically_increasing_id())
    )
    ngrams = _extract_candidate_words(materialize(run_counts))
    scored = lookup(ngrams, _compute_autonomy(ngrams), ["string"])
    sorted_candidates = sort_array(
        collect_list(struct("start", "length", "string", "autonomy"))
    )
    candidates_by_run = scored.groupBy("run").agg(sorted_candidates.alias("pieces"))
    return candidates_by_run.mapInArrow(
        segment_partition, "token string, words array<string>"
    )


def _extract_candidate_words(runs: DataFrame) -> DataFrame:
    """Return each run's n-grams up to ``MAX_WORD_LENGTH``, with their adjacent characters."""
    lengths_expr = f"sequence(1, least({MAX_WORD_LENGTH}, size(letters) - start))"
    return (
        runs.withColumn(
            "letters", regexp_extract_all("token", lit(GRAPHEME_PATTERN), 0)
        )
        .selectExpr("*", "explode(sequence(0, size(letters) - 1)) AS start")
        .selectExpr("*", f"explode({lengths_expr}) AS length")
        .selectExpr(
            "run",
            "count",
            "start",
            "length",
            "array_join(slice(letters, start + 1, length), '') AS string",
            "get(letters, start - 1) AS before",
            "get(letters, start + length) AS after",
            "array_join(slice(letters, start + 2, length - 1), '') AS without_first",
            "array_join(slice(letters, start + 1, length - 1), '') AS without_last",
        )
    )


def _compute_autonomy(ngrams: DataFrame) -> DataFrame:
    """Return the autonomy of every unigram and each longer n-gram that meets ``MIN_OCCURRENCES``."""
    sides_expr = "stack(2, 0, before, without_first, 1, after, without_last) (side, neighbour, shorter)"
    group_keys = ["string", "side", "shorter", "length"]
    context_counts = (
        ngrams.selectExpr("*", sides_expr)
        .groupBy(*group_keys, "neighbour")
        .agg(F.sum("count"))
    )
    # Treat each run boundary as a distinct neighbour that occurs only once.
    sum_n_log_n = deterministic_sum("if(neighbour IS NULL, 0, n * ln(n))")
    entropies = materialize(
        context_counts.withColumnRenamed("sum(count)", "n")
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n"),
            (ln(F.sum("n")) - sum_n_log_n / F.sum("n")).alias("entropy"),
        )
    )
    inner_entropies = entropies.selectExpr(
        "string AS shorter", "side", "entropy AS inner_entropy"
    )
    entropy_deltas = lookup(
        entropies, inner_entropies, ["shorter", "side"], "left"
    ).groupBy("string", "length", "n")
    entropy_deltas = entropy_deltas.agg(
        deterministic_sum("entropy - zeroifnull(inner_entropy)").alias("rise")
    )
    # Smooth the mean with one zero-delta n-gram, so the only n-gram of a length is not centred to 0.
    mean_deltas = entropy_deltas.groupBy("length").agg(
        (deterministic_sum("rise") / (count("*") + 1)).alias("usual")
    )
    vocabulary = lookup(
        entropy_deltas.filter(f"length = 1 OR n >= {MIN_OCCURRENCES}"),
        mean_deltas,
        ["length"],
    )
    return vocabulary.selectExpr("string", "rise - usual AS autonomy")


def _find_best_segmentation(candidates: list[dict]) -> list[str]:
    """Return the segmentation that maximizes length-weighted autonomy (Viterbi decoding).

    ``candidates`` must be sorted by ``start``.
    """
    best_by_end = {0: (0.0, None)}
    for candidate in candidates:
        end = candidate["start"] + candidate["length"]
        score = (
            best_by_end[candidate["start"]][0]
            + candidate["autonomy"] * candidate["length"]
        )
        if end not in best_by_end or score > best_by_end[end][0]:
            best_by_end[end] = (score, candidate)
    words, end = [], max(best_by_end)
    while candidate := best_by_end[end][1]:
        words.append(candidate["string"])
        end = candidate["start"]
    return words[::-1]
