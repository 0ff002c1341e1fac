"""Plain text cleaning and tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    split,
    struct,
    to_json,
    unhex,
)

# Patterns removed by clean_text, in order. Punctuation goes first, so a URL matches as one token.
LINE_FEED = "\n"
# Excluding the most common characters first avoids most Unicode category lookups.
PUNCTUATION_OR_DIGIT = r"[[^a-z ]&&[\p{P}\p{S}0-9]]"
HANDLE_NAME = r"(?<=@)[\p{L}\p{N}_]+"
SYMBOL_OR_HANDLE = f"{PUNCTUATION_OR_DIGIT}(?:{HANDLE_NAME})?"
LINK = r"http[\p{L}\p{N}_]+"
REPEATED_BLANKS = r"[ \t]{2,}"
# Trims at most one leading and one trailing space, without testing every position.
TRIM_ONE_SPACE_PATTERN = r"(?s)\A ?+(.*)(?:(?<! )| )\z"

WHITE_SPACE = r"[[^!-~]&&\p{IsWhite_Space}]"

LETTERS = "a-z"
LETTERS_AND_DIGITS = "a-z0-9"


def clean_text(text: Column, join_words: bool = True) -> Column:
    """Lowercase text and remove line feeds, @handles, punctuation, symbols, digits and URLs.

    Line feeds and repeated blanks are removed entirely, so "Up 5 points" becomes "uppoints";
    stored topics depend on this. With ``join_words=False`` they are replaced by a single space.
    """
    separator = "" if join_words else " "
    text = replace(lower(text), lit(LINE_FEED), lit(separator))
    text = regexp_replace(text, SYMBOL_OR_HANDLE, "")
    text = regexp_replace(text, LINK, "")
    text = regexp_replace(text, REPEATED_BLANKS, separator)
    return regexp_extract(text, TRIM_ONE_SPACE_PATTERN, 1)


def words(text: Column) -> Column:
    """Split text on Unicode whitespace and drop empty tokens."""
    return array_remove(split(text, WHITE_SPACE), "")


def keep_characters(text: Column, character_class: str) -> Column:
    """Remove all characters outside a regex character class such as ``a-z``."""
    return regexp_replace(text, f"[^{character_class}]+", "")


def row_digest(*columns: str) -> Column:
    """Return a SHA-256 digest of the columns, to compare rows without shuffling long values."""
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return unhex(sha2(to_json(struct(*columns), json_options), 256))
