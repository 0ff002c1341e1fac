"""The Porter2 English stemmer as column expressions, and stem counts per story.

The word lists and suffix tables follow the published algorithm. R1 is the region of a
word after its first vowel-consonant pair, and R2 is the corresponding region within R1.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    str_to_map,
    struct,
    translate,
    try_element_at,
    when,
)

from storytide.operators.joins import lookup
from storytide.sources.scratch import materialize

VOWEL = "[aeiouy]"
CONSONANT = "[^aeiouy]"
SYLLABLE = f"{CONSONANT}*{VOWEL}+{CONSONANT}"
R1_PREFIX_PATTERN = f"(?>gener|commun|arsen|{SYLLABLE})"
ENDS_IN_SHORT_SYLLABLE = f"(?:{CONSONANT}{VOWEL}[^aeiouywxY]|^{VOWEL}{CONSONANT})$"

IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
INVARIANT_WORDS = ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")
POST_STEP_1A_INVARIANTS = (
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
)

STEP_2_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
STEP_3_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
STEP_4_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split()
# Suffixes that match only when preceded by one of the given letters.
REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}


def with_stems(tokens: DataFrame) -> DataFrame:
    """Add the ``stem`` of each lowercase ``token``.

    Materialize the result before filtering on the stem: predicate pushdown through all the steps
    makes the filter expression too large to plan.
    """
    token, stem, r1, r2 = map(col, ("token", "stem", "r1", "r2"))
    # Mark each y that acts as a consonant as Y; the final step restores it.
    normalized = regexp_replace(regexp_replace(token, "^'", ""), f"(^|{VOWEL})y", "$1Y")
    df = tokens.withColumn("stem", normalized).withColumns(
        {
            "r1": _find_region_start(stem, R1_PREFIX_PATTERN),
            "r2": _find_region_start(stem, R1_PREFIX_PATTERN + SYLLABLE),
            "stem": _strip_plural_suffix(stem),
        }
    )
    df = _strip_tense_suffix(df)
    df = df.withColumn("stem", regexp_replace(stem, f"^(.+{CONSONANT})[yY]$", "$1i"))
    df = _replace_suffix(df, STEP_2_SUFFIXES, r1)
    df = _replace_suffix(
        df, STEP_3_SUFFIXES, when(stem.endswith("ative"), r2).otherwise(r1)
    )
    df = _replace_suffix(df, dict.fromkeys(STEP_4_SUFFIXES, ""), r2)
    df = _strip_final_e_or_l(df)
    invariant = when((length(token) <= 2) | token.isin(*INVARIANT_WORDS), token)
    final_stem = coalesce(
        invariant,
        _lookup_replacement(token, IRREGULAR_STEMS),
        translate(stem, "Y", "y"),
    )
    return df.select(*tokens.columns, final_stem.alias("stem"))


def count_stems(tokens: DataFrame) -> DataFrame:
    """Count occurrences and distinct ``forms`` per story and ``stem``.

    ``usual_form`` is the most frequent form, with ties broken alphabetically.
    """
    token_counts = materialize(tokens.groupBy("story_id", "token").count())
    # Tokens repeat across stories, so stem each distinct token once and join the result back.
    stems = materialize(with_stems(token_counts.select("token").distinct()))
    frequency_sort_key = struct(-col("count"), "token")
    return (
        lookup(token_counts, stems, ["token"])
        .groupBy("story_id", "stem")
        .agg(
            F.sum("count").alias("occurrences"),
            count("*").alias("forms"),
            F.min(frequency_sort_key)["token"].alias("usual_form"),
        )
    )


def _find_region_start(word: Column, prefix_pattern: str) -> Column:
    """Return the 0-based start offset of a region, or the word's length if it has no such region."""
    return length(regexp_extract(word, f"^(?:{prefix_pattern}|.*)", 0))


def _lookup_replacement(key: Column | str, replacements: Mapping[str, str]) -> Column:
    pairs = ",".join(f"{old}:{new}" for old, new in replacements.items())
    return try_element_at(str_to_map(lit(pairs)), key)


def _strip_plural_suffix(word: Column) -> Column:
    word = regexp_replace(word, "'(?:s'?)?$", "")
    word = regexp_replace(word, "sses$", "ss")
    word = regexp_replace(word, "^(..+)ie[ds]$", "$1i")
    word = regexp_replace(word, "ie[ds]$", "ie")
    return regexp_replace(word, f"^({CONSONANT}*{VOWEL}.*[^su])s$", "$1")


def _split_suffix(df: DataFrame, suffixes: Iterable[str]) -> DataFrame:
    """Split each ``stem`` into a ``base`` and the longest matching ``suffix`` (empty if none matches)."""
    patterns = [
        (
            f"(?<=[{REQUIRED_PRECEDING_LETTERS[s]}]){s}"
            if s in REQUIRED_PRECEDING_LETTERS
            else s
        )
        for s in suffixes
    ]
    with_suffix = df.withColumn(
        "suffix", regexp_extract("stem", f"(?:{'|'.join(patterns)})$", 0)
    )
    return with_suffix.withColumn(
        "base", expr("left(stem, length(stem) - length(suffix))")
    )


def _replace_suffix(
    df: DataFrame, replacements: Mapping[str, str], region_start: Column
) -> DataFrame:
    replaced = when(
        length("base") >= region_start,
        concat("base", _lookup_replacement("suffix", replacements)),
    )
    return _split_suffix(df, replacements).withColumn(
        "stem", coalesce(replaced, "stem")
    )


def _strip_tense_suffix(df: DataFrame) -> DataFrame:
    word, base, suffix, r1 = map(col, ("stem", "base", "suffix", "r1"))
    with_ee = when(length(base) >= r1, concat(base, lit("ee"))).otherwise(word)
    is_short_word = (length(base) == r1) & base.rlike(ENDS_IN_SHORT_SYLLABLE)
    stem = (
        when((suffix == "") | word.isin(*POST_STEP_1A_INVARIANTS), word)
        .when(suffix.startswith("eed"), with_ee)
        .when(~base.rlike(VOWEL), word)
        .when(base.rlike("(?:at|bl|iz)$") | is_short_word, concat(base, lit("e")))
        .otherwise(regexp_replace(base, r"([bdfgmnprt])\1$", "$1"))
    )
    return _split_suffix(df, ("eed", "eedly", "ed", "edly", "ing", "ingly")).withColumn(
        "stem", stem
    )


def _strip_final_e_or_l(df: DataFrame) -> DataFrame:
    word, base = col("stem"), col("base")
    in_r1 = length(base) >= col("r1")
    in_r2 = length(base) >= col("r2")
    has_removable_e = word.endswith("e") & (
        in_r2 | (in_r1 & ~base.rlike(ENDS_IN_SHORT_SYLLABLE))
    )
    stem = when(has_removable_e | (word.endswith("ll") & in_r2), base).otherwise(word)
    return _split_suffix(df, ("e", "l")).withColumn("stem", stem)
