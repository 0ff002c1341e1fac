"""Brute-force reference implementations of the corpus operators, written from their definitions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations, groupby


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def runs(words: Sequence, min_length: int) -> list[tuple[int, int, int]]:
    """Return the start, length and smallest period of each repeated run by trying every period."""
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_length, 2 * period):
                periods.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapsed(words: list[str], repeated_runs: Iterable[tuple[int, int, int]]) -> str:
    dropped_indices = {
        i
        for start, length, period in repeated_runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def is_one_edit_apart(word: str, other: str) -> bool:
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(word + "\0", other + "\1")) if a != b)
    )
    suffix = word[prefix_length:]
    other_suffix = other[prefix_length:]
    return word != other and (
        suffix[1:] in (other_suffix, other_suffix[1:]) or suffix == other_suffix[1:]
    )


def expected_spelling_variants(
    words: Iterable[str], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """Find spelling variants by comparing all pairs of words that share a prefix or suffix."""
    counts = {
        w: n
        for w, n in Counter(words).items()
        if n >= min_count and len(w) >= min_length
    }
    blocks = defaultdict(list)
    neighbors = defaultdict(set)
    for word in counts:
        blocks["start", word[:2]].append(word)
        blocks["end", word[-2:]].append(word)
    for word, other in (
        pair for block in blocks.values() for pair in combinations(block, 2)
    ):
        if abs(len(word) - len(other)) < 2 and is_one_edit_apart(word, other):
            neighbors[word].add(other)
            neighbors[other].add(word)
    top_neighbors = {
        word: min(others, key=lambda w: (-counts[w], w))
        for word, others in neighbors.items()
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    ]


def get_shingles(text: str | None, shingle_words: int) -> frozenset[str]:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    return frozenset(" ".join(words[i : i + shingle_words]) for i in starts)


def expected_jaccard_pairs(
    rows: list[tuple], shingle_words: int, min_percent: int
) -> list[tuple]:
    """Cluster rows by Jaccard similarity, comparing the unhashed shingles of every pair."""
    shingle_sets = [get_shingles(text, shingle_words) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = right not in clusters[left] and len(
            shingle_sets[left] & shingle_sets[right]
        )
        if overlap and 100 * overlap >= min_percent * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    cluster_doc_ids = [
        [rows[i][0] for i in cluster if rows[i][0] is not None] for cluster in clusters
    ]
    return [
        (row[0], len(shingles), min(doc_ids, default=None), len(cluster))
        for row, shingles, doc_ids, cluster in zip(
            rows, shingle_sets, cluster_doc_ids, clusters
        )
    ]
