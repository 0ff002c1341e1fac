"""Document-level text statistics for quality filtering in any space-delimited language."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat_ws,
    get,
    length,
    lit,
    nvl,
    regexp_replace,
    size,
    split,
    struct,
    try_divide,
)

from storytide.llm.expressions import let

SHORT_WORD_LENGTH = 3


def compute_text_statistics(text: Column) -> Column:
    """Return text statistics as a struct of non-null doubles, all 0 for an empty text."""
    parts = struct(
        length(text).alias("characters"),
        array_remove(split(text, r"\s+"), "").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        # Prose is mostly lowercase letters and spaces, so strip those before counting other classes.
        regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "").alias("rest"),
    )
    return let(parts, _build_statistics_struct)


def _build_statistics_struct(parts: Column) -> Column:
    char_count = parts["characters"]
    words = parts["words"]
    lines = parts["lines"]

    def char_ratio(character_class: str) -> Column:
        matched_chars = regexp_replace(parts["rest"], f"[^{character_class}]+", "")
        return try_divide(length(matched_chars), char_count)

    def line_ratio(pattern: str) -> Column:
        return _size_ratio(F.filter(lines, lambda line: line.rlike(pattern)), lines)

    short_words = F.filter(words, lambda word: length(word) <= SHORT_WORD_LENGTH)
    repeated_words = F.filter(words, lambda word, index: word == get(words, index - 1))
    statistics = {
        "words": size(words),
        "word_length": try_divide(_total_length(words), size(words)),
        "line_words": try_divide(size(words), size(lines)),
        "capital_share": char_ratio(r"\p{Lu}"),
        "digit_share": char_ratio(r"\p{N}"),
        "stop_share": char_ratio(".,;:"),
        "exclamation_share": char_ratio("!?"),
        "symbol_share": char_ratio(r"\p{S}#%&*@_{}\\"),
        "short_word_share": _size_ratio(short_words, words),
        "echoed_word_share": _size_ratio(repeated_words, words),
        "distinct_word_share": _size_ratio(array_distinct(words), words),
        "distinct_line_share": _size_ratio(array_distinct(lines), lines),
        "distinct_line_text_share": try_divide(
            _total_length(array_distinct(lines)), _total_length(lines)
        ),
        "finished_line_share": line_ratio(r"(?s)^.*[.!?]\p{P}?\s?$"),
        "bullet_line_share": line_ratio(r"^\s*[-*•]"),
    }
    return struct(
        *(nvl(value, lit(0.0)).alias(name) for name, value in statistics.items())
    )


def _size_ratio(subset: Column, items: Column) -> Column:
    return try_divide(size(subset), size(items))


def _total_length(strings: Column) -> Column:
    return length(concat_ws("", strings))
