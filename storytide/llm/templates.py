"""Normalize text into a template, replacing numbers, units and names with typed placeholders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from storytide.llm.expressions import let

PLACEHOLDER_PREFIX = "<"
NAME_PLACEHOLDER = "<name>"
# Thai, Lao, Myanmar, Khmer, kana and Han, where each character is tokenized as a word.
UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u9fff\uf900-\ufaff\x{20000}-\x{3ffff}"
WORD_PATTERN = rf"[a-z[\p{{L}}&&[^{UNSPACED_SCRIPT_RANGES}]]][a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]]*+"
NUMBER_PATTERN = r"\p{N}++(?:[.,]\p{N}++)*+"
ARITHMETIC_OPERATOR_PATTERN = r"[-+*/×÷=^](?<=[\d)] ?.)(?= ?[\d(])"
TOKEN_PATTERN = rf"(?! )(?:{WORD_PATTERN}|{NUMBER_PATTERN}|\p{{L}}\p{{M}}*+|{ARITHMETIC_OPERATOR_PATTERN})"

NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred
thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency, etc. that are pluralized by adding "s".
PLURALIZABLE_UNITS = """
millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile acre hectare
milligram gram kilogram ounce pound lb ton tonne milliliter liter millilitre litre cup pint quart
gallon second minute hour day week month year cent dollar euro rupee degree calorie joule watt volt
""".split()
OTHER_UNITS = (
    "mm cm m km inch inches foot feet ft mg g kg oz ml l min h mph yen percent".split()
)
UNITS = [
    *PLURALIZABLE_UNITS,
    *(f"{unit}s" for unit in PLURALIZABLE_UNITS),
    *OTHER_UNITS,
]

# Pronouns change when a name is substituted, so they all normalize to the same token.
PRONOUNS = "he she him her his hers himself herself".split()

# Words that commonly start sentences and questions; not treated as names when capitalized.
SENTENCE_STARTERS = """
a after all an and answer are as assume at before but by calculate can compute did do does during
each every find for from given how if in is it let no not now of on or question since so solve
suppose that the their then there these they this to was we were what when where which while who
why will with you
""".split()


def extract_template(text: Column) -> Column:
    """Return a struct of two equal-length arrays: the lowercased ``words`` and their ``template``.

    Punctuation and whitespace are dropped, but arithmetic operators are kept. A mixed-case word
    is treated as a name unless it is a common sentence starter.
    """

    def normalize_token(token: Column, word: Column) -> Column:
        starts_with_digit = (word < ":") & (word >= "0")
        needs_replacement = starts_with_digit | word.isin(
            [*NUMBER_WORDS, *UNITS, *PRONOUNS]
        )
        return (
            # Check the common case first, so it costs only a single lookup.
            when((token == word) & ~needs_replacement, word)
            .when(starts_with_digit | word.isin(NUMBER_WORDS), "<number>")
            .when(word.isin(UNITS), "<unit>")
            .when(word.isin(PRONOUNS), "they")
            .when(word.isin(SENTENCE_STARTERS) | (token == upper(token)), word)
            .otherwise(NAME_PLACEHOLDER)
        )

    def build_template_struct(tokens: Column) -> Column:
        return let(
            transform(tokens, lambda token: lower(token)),
            lambda words: struct(
                words.alias("words"),
                zip_with(tokens, words, normalize_token).alias("template"),
            ),
        )

    return let(regexp_extract_all(text, lit(TOKEN_PATTERN), 0), build_template_struct)
