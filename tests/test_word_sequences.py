"""Tests for stop phrase removal and word segmentation of unspaced scripts. All text is synthetic."""

from __future__ import annotations

import random
import re
from itertools import accumulate, pairwise

import pytest

from storytide.jobs.topic_load import TopicOptions
from storytide.models.word_breaks import count_segmented_terms, segment_body_words
from storytide.operators.phrases import remove_phrases
from storytide.operators.terms import term_counts
from tests.compare import assert_same_rows, get_physical_plan, rows_of
from tests.made_up import make_df


def make_stories_df(spark, texts):
    rows = [(str(index), text and f"<p>{text}</p>") for index, text in enumerate(texts)]
    return make_df(spark, "story_id string, body string", rows)


def make_words_df(spark, *entries):
    return make_df(spark, "word string", zip(entries))


def reference_word_removal(text: str | None, entries: list, stop_words: list) -> tuple:
    words = (text or "").split()
    phrases = [entry.split() for entry in entries if entry and len(entry.split()) > 1]
    matches = [
        range(start, start + len(phrase))
        for start in range(len(words))
        for phrase in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    matched_positions = set().union(*matches)
    remaining_words = [
        word
        for n, word in enumerate(words)
        if n not in matched_positions and word not in stop_words
    ]
    return (
        len({match[0] for match in matches}),
        len(matched_positions),
        " ".join(remaining_words) or None,
        len(remaining_words),
    )


def test_removes_nested_and_overlapping_phrases_in_single_pass(spark):
    phrases_df = make_words_df(
        spark, "last year", "last year alone", "alone again", "Big Bank", "last"
    )
    texts = [
        "last last year year",
        "up last year alone again alone",
        "big bank",
        "last year",
        None,
    ]
    actual_df = remove_phrases(
        make_stories_df(spark, texts), phrases_df, make_words_df(spark, "up", None)
    )
    assert rows_of(actual_df) == [
        ("0", 1, 2, "last year", 2),
        ("1", 2, 4, "alone", 1),
        ("2", 0, 0, "big bank", 2),
        ("3", 1, 2, None, 0),
        ("4", 0, 0, None, 0),
    ]


@pytest.mark.parametrize("phrases", [0, 60])
def test_phrase_removal_matches_python_reference_without_shuffling_tokens(
    spark, phrases
):
    rng = random.Random(1)
    separators = [" ", "  ", "\t", "\xa0"]
    entries = [
        rng.choice(separators).join(["", *rng.choices("abcde", k=rng.randint(2, 7))])
        for _ in range(phrases)
    ]
    entries += [None, "", "a", *entries[:5]]
    texts = [" ".join(rng.choices("abcde", k=size)) for size in [*range(60), 20_000]]
    stories_df = make_stories_df(spark, texts).repartition("story_id")
    actual_df = remove_phrases(
        stories_df, make_words_df(spark, *entries), make_words_df(spark, "e", "e")
    )
    expected = [
        (str(n), *reference_word_removal(text, entries, ["e"]))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(actual_df.collect(), expected)
    final_plan = get_physical_plan(actual_df).partition("\n+- == Initial Plan")[0]
    assert len(re.findall(r"Exchange hashpartitioning\(story_id", final_plan)) == 1


def get_word_spans(words: list[str]) -> set[tuple[int, int]]:
    return set(pairwise(accumulate(map(len, words), initial=0)))


@pytest.mark.parametrize(
    "letters",
    [
        [chr(0x4E00 + n) for n in range(400)],
        [
            consonant + mark
            for consonant in "กขคงจชดตทนบปพมยรลวสห"
            for mark in ["", *"ิีุู่้"]
        ],
    ],
    ids=["Han", "Thai"],
)
def test_segments_synthetic_language_without_dictionary(spark, letters):
    rng = random.Random(2)
    word_lengths = [1, 2, 2, 3, 4]
    lexicon = [
        "".join(rng.choices(letters, k=rng.choice(word_lengths))) for _ in range(200)
    ]
    weights = [1 / (rank + 5) for rank in range(200)]
    sentences = [
        rng.choices(lexicon, weights, k=rng.randint(3, 12)) for _ in range(900)
    ]
    segmented = [[] for _ in sentences]
    for row in sorted(
        segment_body_words(make_stories_df(spark, map("".join, sentences))).collect()
    ):
        segmented[int(row.story_id)].append(row.token)
    assert list(map("".join, segmented)) == list(map("".join, sentences))
    num_correct = sum(
        len(get_word_spans(actual) & get_word_spans(expected))
        for actual, expected in zip(segmented, sentences)
    )
    assert num_correct > 0.9 * max(sum(map(len, segmented)), sum(map(len, sentences)))


def test_segmentation_splits_at_punctuation_and_script_changes_and_keeps_short_terms(
    spark,
):
    texts = [
        "市場。市場、債券bond債券 7市場",
        "コーヒー コーヒー 株",
        "Up 5 points, café rally",
        None,
        "",
    ]
    stories_df = make_stories_df(spark, texts)
    stop_list_df = make_words_df(spark, "債券")
    counts_df = count_segmented_terms(segment_body_words(stories_df), stop_list_df)
    assert rows_of(counts_df.filter("story_id < '2'")) == [
        ("0", "bond", False, 1),
        ("0", "市場", True, 3),
        ("1", "コーヒー", True, 2),
    ]
    space_delimited_df = stories_df.filter("story_id >= '2'")
    expected = rows_of(term_counts(space_delimited_df, stop_list_df))
    assert (
        rows_of(
            TopicOptions(word_breaks=True).term_counts(space_delimited_df, stop_list_df)
        )
        == expected
    )
