"""Replace PII with format-preserving pseudonyms using only column expressions.

A pseudonym depends only on the key and the value, so equal values map to the same pseudonym across
documents and runs without a mapping table or shuffle, and distinct values never collide.

Anyone with the key can reverse the replacement. The digest used as the cipher key appears in the
query plan, so plans and event logs need the same protection. Mappings for small domains such as
dates can also be recovered by anyone who can submit texts and see the results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from storytide.llm.documents import text_or_empty
from storytide.llm.expressions import let
from storytide.llm.feistel import FeistelCipher
from storytide.llm.personal_formats import PII_FORMATS, PiiFormat

# A match cannot start or end inside a word or number, but a date may be followed by its time.
START_BOUNDARY = r"(?<![a-z\p{L}\p{N}])"
END_BOUNDARY = r"(?:(?![\p{L}\p{N}])|(?=T\d\d:))"
# How far another format's match may extend past the first format that matches at a position.
LOOKAHEAD_CHARACTERS = 48


def pseudonymize(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace PII throughout each ``text`` and list the changes in ``replacements``.

    Each replacement holds the ``kind`` and ``pseudonym``, in text order. All other text is left
    unchanged, including numbers and dates that fail validation. Invalid values do not mask valid
    ones: every format is tried at every position, and the leftmost of overlapping valid values wins.

    Null and empty texts are unchanged and have no replacements. Duplicate rows and other columns
    are preserved; an existing ``replacements`` column is overwritten.
    """
    return _rewrite_pii(documents, key, formats, inverse=False)


def depseudonymize(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same key and formats."""
    return _rewrite_pii(documents, key, formats, inverse=True).drop("replacements")


def _rewrite_pii(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    digest = hashlib.sha256(key.encode()).hexdigest()
    pii_pattern = f"(?:{'|'.join(fmt.pattern for fmt in formats)}){END_BOUNDARY}"

    def first_valid_replacement(ahead: Column) -> Column:
        ciphers = (FeistelCipher(digest, fmt.kind, inverse) for fmt in formats)
        return coalesce(*map(partial(_replacement_if_valid, ahead), formats, ciphers))

    candidate_pattern = lit(
        f"{START_BOUNDARY}(?=({pii_pattern}(?s:.{{0,{LOOKAHEAD_CHARACTERS}}})))"
    )
    candidates = transform(
        regexp_extract_all(text_or_empty(), candidate_pattern, 1),
        first_valid_replacement,
    )
    # Prepend a space so the split has a leading piece even when the text starts with a match.
    pieces = split(
        concat(lit(" "), text_or_empty()), f"{START_BOUNDARY}(?={pii_pattern})"
    )

    def rewrite_if_matched(found: Column) -> Column:
        return when(
            size(array_compact(found)) > 0,
            let(pieces, partial(_apply_replacements, found)),
        )

    result = col("replacements")
    return documents.withColumn(
        "replacements", let(candidates, rewrite_if_matched)
    ).withColumns(
        {
            "text": coalesce(result["text"], col("text").cast("string")),
            "replacements": coalesce(result["replacements"], array()),
        }
    )


def _replacement_if_valid(
    ahead: Column, own: PiiFormat, cipher: FeistelCipher
) -> Column:
    """Return the replacement for the value at the start of ``ahead``, or null if invalid in this format."""

    def rewrite_match(value: Column) -> Column:
        def build_replacement(pseudonym: Column) -> Column:
            fields = (lit(own.kind).alias("kind"), pseudonym.alias("pseudonym"))
            return when(
                pseudonym.isNotNull(), struct(*fields, length(value).alias("length"))
            )

        return when(value != "", let(own.rewrite(value, cipher), build_replacement))

    return let(
        regexp_extract(ahead, f"^(?:{own.pattern}){END_BOUNDARY}", 0), rewrite_match
    )


def _apply_replacements(found: Column, pieces: Column) -> Column:
    """Return a struct of the new ``text`` and its ``replacements``. Candidate n starts piece n + 1."""
    candidate_pieces = F.slice(pieces, 2, size(found))
    segments = arrays_zip(found.alias("value"), candidate_pieces.alias("piece"))

    def track_overlap(acc: Column, segment: Column) -> Column:
        """Record how many of a piece's characters an earlier replacement has consumed."""
        match_length = zeroifnull(segment["value"]["length"])
        span_length = when(acc["taken"] > 0, acc["taken"]).otherwise(match_length)
        # Appending to a string only copies bytes, whereas an array is rebuilt element by element.
        overlaps = concat_ws(" ", acc["notes"], acc["taken"]).alias("notes")
        next_overlap = greatest(span_length - length(segment["piece"]), lit(0))
        return struct(next_overlap.alias("taken"), overlaps)

    def rewrite_segment(segment: Column, overlap: Column) -> Column:
        value = when(overlap == 0, segment["value"])
        suffix = substr(segment["piece"], coalesce(value["length"], overlap) + 1)
        text = concat_ws("", value["pseudonym"], suffix).alias("text")
        return struct(text, value.dropFields("length").alias("value"))

    def concat_segments(parts: Column) -> Column:
        text = concat(substr(pieces[0], lit(2)), array_join(parts["text"], ""))
        return struct(
            text.alias("text"), array_compact(parts["value"]).alias("replacements")
        )

    overlaps = aggregate(
        segments, expr("struct(0 AS taken, string(null) AS notes)"), track_overlap
    )["notes"]
    return let(
        zip_with(segments, split(overlaps, " ").cast("array<int>"), rewrite_segment),
        concat_segments,
    )
