"""Naive pure-Python reference implementations used to verify the Spark text algorithms."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

from storytide.operators import stemming

VOWELS = "aeiouy"


def clean(text: str) -> str:
    text = re.sub(r"@\w+", "", text.lower().replace("\n", ""))
    text = "".join(c for c in text if unicodedata.category(c)[0] not in "PS")
    text = re.sub(r"http\w+", "", re.sub("[0-9]", "", text))
    return re.sub("[ \t]{2,}", "", text).removeprefix(" ").removesuffix(" ")


def textrank(terms: list[str]) -> dict[str, float]:
    neighbors = defaultdict(set)
    for a, b in zip(terms, terms[1:]):
        if a != b:
            neighbors[a].add(b)
            neighbors[b].add(a)
    scores = dict.fromkeys(terms, 1.0)
    for _ in range(20):
        scores = {
            term: 0.15
            + 0.85
            * sum(
                scores[neighbor] / len(neighbors[neighbor])
                for neighbor in neighbors[term]
            )
            for term in scores
        }
    return scores


def stem(token: str) -> str:
    """Return the Porter2 stem of a token, using plain string operations."""
    if len(token) <= 2 or token in stemming.INVARIANT_WORDS:
        return token
    if token in stemming.IRREGULAR_STEMS:
        return stemming.IRREGULAR_STEMS[token]
    word = ""
    for letter in token:
        word += "Y" if letter == "y" and (not word or word[-1] in VOWELS) else letter
    prefix_lengths = [
        len(prefix)
        for prefix in ("gener", "commun", "arsen")
        if word.startswith(prefix)
    ]
    r1 = prefix_lengths[0] if prefix_lengths else _find_region_start(word, 0)
    r2 = _find_region_start(word, r1)

    word = _strip_plural_suffix(word)
    if word in stemming.POST_STEP_1A_INVARIANTS:
        return word
    word = _strip_verb_suffix(word, r1)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"
    word = _replace_suffix(word, stemming.STEP_2_SUFFIXES, r1)
    word = _replace_suffix(
        word, stemming.STEP_3_SUFFIXES, r2 if word.endswith("ative") else r1
    )
    word = _replace_suffix(word, dict.fromkeys(stemming.STEP_4_SUFFIXES, ""), r2)
    last_index = len(word) - 1
    if word.endswith("e") and (
        last_index >= r2
        or (last_index >= r1 and not _ends_with_short_syllable(word[:-1]))
    ):
        word = word[:-1]
    elif word.endswith("ll") and last_index >= r2:
        word = word[:-1]
    return word.replace("Y", "y")


def _find_region_start(word: str, start: int) -> int:
    for i in range(start + 1, len(word)):
        if word[i - 1] in VOWELS and word[i] not in VOWELS:
            return i + 1
    return len(word)


def _ends_with_short_syllable(word: str) -> bool:
    pattern = "".join("v" if letter in VOWELS else "c" for letter in word)
    return pattern == "vc" or (pattern.endswith("cvc") and word[-1] not in "wxY")


def _split_suffix(word: str, suffixes) -> tuple[str, str]:
    suffix = max((s for s in suffixes if word.endswith(s)), key=len, default="")
    return word.removesuffix(suffix), suffix


def _strip_plural_suffix(word: str) -> str:
    base, suffix = _split_suffix(word, ("sses", "ied", "ies", "us", "ss", "s"))
    if suffix == "sses":
        return base + "ss"
    if suffix in ("ied", "ies"):
        return base + ("i" if len(base) > 1 else "ie")
    return base if suffix == "s" and set(base[:-1]) & set(VOWELS) else word


def _strip_verb_suffix(word: str, r1: int) -> str:
    base, suffix = _split_suffix(word, ("eed", "eedly", "ed", "edly", "ing", "ingly"))
    if suffix in ("eed", "eedly"):
        return base + "ee" if len(base) >= r1 else word
    if not suffix or not set(base) & set(VOWELS):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base.endswith(tuple(letter * 2 for letter in "bdfgmnprt")):
        return base[:-1]
    return base + "e" if len(base) <= r1 and _ends_with_short_syllable(base) else base


def _replace_suffix(word: str, replacements: dict[str, str], region_start: int) -> str:
    base, suffix = _split_suffix(word, replacements)
    if not suffix or len(base) < region_start:
        return word
    if (
        suffix in stemming.REQUIRED_PRECEDING_LETTERS
        and base[-1] not in stemming.REQUIRED_PRECEDING_LETTERS[suffix]
    ):
        return word
    return base + replacements[suffix]
