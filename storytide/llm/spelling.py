"""Find spelling variants at edit distance one and map each to its more frequent canonical form.

Candidate pairs come from joining each word's pivots with the prefixes of other words; see
``pivotal_grams``. The edit falls either after or before the shared bigram, so the bigram has the
same offset from the start or end of both words, and all characters on that side match. These
constraints and the shorter word's length form the join key, ``cell``, which identifies a bucket.
Oversized buckets are split on the half of the remaining characters that the edit leaves unchanged.
No bucket is truncated and no pair is lost.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    explode_outer,
    expr,
    greatest,
    length,
    levenshtein,
    lit,
    octet_length,
    regexp_extract_all,
    right,
    split,
    struct,
    translate,
    when,
    zeroifnull,
    zip_with,
)

from storytide.llm.documents import document_id, text_or_empty
from storytide.llm.expressions import let
from storytide.llm.pivotal_grams import GRAM_LENGTH, MIN_WORD_LENGTH, with_pivots
from storytide.operators.joins import semi_join, lookup, anti_join, union_by_name
from storytide.sources.scratch import materialize

LATIN_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
MIN_CANONICAL_RATIO = 2

MAX_BUCKET_WORDS = 64
# Spark's levenshtein takes quadratic time, so it is the faster option only for short words.
SHORT_WORD_LENGTH = 200


def extract_word_occurrences(
    documents: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return one row of ``doc_id`` and ``word`` per match in each text, with A-Z lowercased.

    Null and empty texts produce no rows, and duplicate rows each produce their own words.
    """
    text = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    # With a plain explode, Catalyst would infer a non-empty filter that runs the regex a second time.
    word = explode_outer(regexp_extract_all(text, lit(pattern), 0))
    return documents.select(document_id(), word.alias("word")).filter(
        "word IS NOT NULL"
    )


def find_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    form_ratio: float = MIN_CANONICAL_RATIO,
    cell_words: int = MAX_BUCKET_WORDS,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` rows.

    ``n`` is the word's frequency, and ``n_near`` counts its neighbours: words one code point
    insertion, deletion or substitution away. ``form`` is the most frequent neighbour (ties go to
    the word that sorts first), provided its frequency ``form_n`` is at least ``form_ratio`` times
    ``n``; otherwise both are null. ``root`` is the end of the chain of forms and identifies the
    variant group.

    Null words and other columns are ignored, long words are not truncated, and an empty input
    gives an empty result.
    """
    if min_length < MIN_WORD_LENGTH or form_ratio <= 1:
        raise ValueError(
            f"words need {MIN_WORD_LENGTH} letters, and a form must be the commoner"
        )
    word_counts = (
        occurrences.filter(length("word") >= min_length).groupBy("word").count()
    )
    words = materialize(word_counts.toDF("word", "n").filter(col("n") >= min_count))
    directed_edges = find_one_edit_pairs(words, cell_words).selectExpr(
        "stack(2, word, -other_n, other, other, -n, word) AS (word, rarity, other)"
    )
    neighbours = directed_edges.groupBy("word").agg(
        count("*").alias("n_near"), F.min(struct("rarity", "other")).alias("best")
    )
    canonical = when(-col("best.rarity") >= form_ratio * col("n"), col("best"))
    with_forms = materialize(
        words.join(neighbours, "word", "left").select(
            "word",
            canonical["other"].alias("form"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            (-canonical["rarity"]).alias("form_n"),
        )
    )
    with_roots = with_forms.join(_resolve_roots(with_forms), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) root", "n", "n_near", "form_n"
    )


def find_one_edit_pairs(
    words: DataFrame, cell_words: int = MAX_BUCKET_WORDS
) -> DataFrame:
    """Return each pair one edit apart once, with both counts. ``words`` must be distinct and materialized."""
    entries = assign_bounded_buckets(
        _build_blocking_entries(materialize(with_pivots(words))), cell_words
    )
    entries = entries.selectExpr(
        "cell", "word", "n", "last_rank", "pivot", "length(word) > shorter AS longer"
    )
    pivots = entries.filter("pivot").alias("a")
    prefixes = entries.alias("b")
    candidates = pivots.join(prefixes, "cell").filter(
        "NOT (a.longer AND b.longer)"
        " AND (a.last_rank < b.last_rank OR a.last_rank = b.last_rank AND a.word < b.word)"
    )
    verified = candidates.filter(_is_one_edit_apart(col("a.word"), col("b.word")))
    return verified.selectExpr(
        "a.word", "a.n", "b.word AS other", "b.n AS other_n"
    ).distinct()


def assign_bounded_buckets(entries: DataFrame, cell_words: int) -> DataFrame:
    """Split buckets until each has at most ``cell_words`` entries or its words differ in one position."""
    finalized = []
    while True:
        bucket_key_sql = (
            "cell, shorter, head, tail, left(word, head), right(word, tail)"
        )
        bucketed = entries.withColumn("cell", expr(f"xxhash64({bucket_key_sql})"))
        bucket_sizes = (
            bucketed.filter("shorter - head - tail > 1").groupBy("cell").count()
        )
        oversized = materialize(
            bucket_sizes.filter(col("count") > cell_words).select("cell")
        )
        if oversized.isEmpty():
            return union_by_name(*finalized, bucketed)
        finalized.append(anti_join(bucketed, oversized, "cell"))
        midpoint_sql = "int((head + shorter - tail) div 2)"
        pending = materialize(semi_join(bucketed, oversized, "cell"))
        entries = _extend_prefix_and_suffix(
            pending, midpoint_sql, f"shorter - {midpoint_sql}"
        )


def _build_blocking_entries(words: DataFrame) -> DataFrame:
    """Emit an entry per prefix gram, candidate length (shorter or not) and side of the edit."""
    grams = words.selectExpr("*", "explode(prefix) AS place").selectExpr(
        "word",
        "n",
        "last_rank",
        "place",
        "array_contains(pivots, place) AS pivot",
        "stack(2, length(word), length(word) - 1) AS shorter",
        "0L AS cell",
        "0 AS head",
        "0 AS tail",
    )
    entries = _extend_prefix_and_suffix(
        grams, f"place + {GRAM_LENGTH}", "length(word) - place"
    )
    return entries.filter("head + tail <= shorter").drop("place")


def _extend_prefix_and_suffix(
    entries: DataFrame, head_sql: str, tail_sql: str
) -> DataFrame:
    """Emit each entry twice: once with a longer matching prefix, once with a longer matching suffix."""
    other_columns = entries.drop("head", "tail").columns
    return entries.selectExpr(
        *other_columns, f"stack(2, {head_sql}, tail, head, {tail_sql}) AS (head, tail)"
    )


def _is_one_edit_apart(word: Column, other: Column) -> Column:
    """Check for edit distance one. Assumes distinct words whose lengths differ by at most one."""

    def suffixes_match(mismatch_position: Column) -> Column:
        suffix_length = (
            greatest(length(word), length(other)) - mismatch_position
        ).cast("int")
        return right(word, suffix_length) == right(other, suffix_length)

    char_matches = zip_with(
        split(word, ""), split(other, ""), lambda a, b: a.eqNullSafe(b)
    )
    short_word_check = when(
        octet_length(word) <= SHORT_WORD_LENGTH, levenshtein(word, other, 1) == 1
    )
    return short_word_check.otherwise(
        let(array_position(char_matches, False), suffixes_match)
    )


def _resolve_roots(with_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word with a form by pointer jumping, doubling the hops on each pass."""
    ancestors = with_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        with_next_hop = materialize(
            lookup(ancestors, ancestors.toDF("root", "onward"), ["root"], "left")
        )
        if with_next_hop.filter("onward IS NOT NULL").isEmpty():
            return ancestors
        ancestors = with_next_hop.selectExpr("word", "coalesce(onward, root) AS root")
