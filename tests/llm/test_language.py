import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from storytide.llm.language import (
    drop_unidentified,
    drop_language_outliers,
    identify_languages,
    train_language_filters,
    iter_letter_ngrams,
    build_letter_table,
)
from storytide.llm.queries import detect_document_languages
from tests.compare import rows_of
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_subset,
    documents,
    generate_text,
)

PREDICTION_EXPR = "struct(lang_pred, score) AS verdict"


def generate_syllables(language_id: int) -> str:
    rng = random.Random(language_id)
    return " ".join(
        rng.choice("bdfgklmnprstvzжλ") + rng.choice("aeiouéü") for _ in range(12)
    )


def generate_language_samples(seed: int, num_words: int) -> list[tuple]:
    """Generate one text in each of ten synthetic languages, more than a one-byte bitmask can hold."""
    return [
        (
            n,
            generate_text(random.Random(seed + n), num_words, generate_syllables(n)),
            f"l{n}",
        )
        for n in range(10)
    ]


def predict_languages(spark, filters, *texts: str) -> list:
    result_df = identify_languages(documents(spark, enumerate(texts)), filters)
    return [
        row.verdict
        for row in sorted(result_df.selectExpr("doc_id", PREDICTION_EXPR).collect())
    ]


def ngrams(text: str) -> list[str]:
    return [
        f" {word} "[start : start + size]
        for word in re.findall(r"[^\W\d_]+", text.lower())
        for size in (2, 3, 4)
        for start in range(len(word) + 3 - size)
    ]


def generate_han_text(seed: int, num_chars: int) -> str:
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x9000), k=num_chars))
    )


@pytest.fixture(scope="module")
def filters(spark):
    return train_language_filters(
        documents(
            spark,
            [
                *generate_language_samples(100, 2000),
                *EDGE_CASE_ROWS,
                (20, None, "mute"),
            ],
        )
    )


def test_ngram_counts_match_space_padded_words():
    texts = ["A naïve Naïve 3x", "", "12 !", LONG_TEXT, "字"]
    expected = Counter(
        (i, ngram) for i, text in enumerate(texts) for ngram in ngrams(text)
    )
    batches = iter_letter_ngrams(texts, build_letter_table())
    actual = Counter(
        pair
        for text_indices, codes in batches
        for pair in zip(text_indices.tolist(), codes)
    )
    assert sorted((i, count) for (i, _), count in actual.items()) == sorted(
        (i, count) for (i, _), count in expected.items()
    )


def test_identifies_language_of_unseen_texts(spark, filters):
    rows = identify_languages(
        documents(spark, generate_language_samples(200, 12)), filters
    ).collect()
    assert sorted(filters.layout.languages) == [f"l{n}" for n in range(10)]
    assert all(row.lang_pred == row.lang and 0.8 < row.score <= 1 for row in rows)


def test_long_text_is_scored_without_truncation(spark, filters):
    rng = random.Random(1)
    text = f"{generate_text(rng, 30_000, generate_syllables(1))} {generate_text(rng, 40_000, generate_syllables(9))}"
    assert predict_languages(spark, filters, text)[0].lang_pred == "l9"


def test_scores_correct_for_false_positives_in_saturated_filters(spark):
    saturated_filters = train_language_filters(
        documents(spark, generate_language_samples(100, 2000)), slots_per_ngram=1
    )
    known_prediction, unknown_prediction = predict_languages(
        spark,
        saturated_filters,
        generate_language_samples(200, 50)[3][1],
        generate_han_text(4, 5000),
    )
    assert np.min(saturated_filters.layout.false_positive_rates[:20:2]) > 0.2
    assert known_prediction.lang_pred == "l3" and unknown_prediction.score < 0.1


@pytest.mark.parametrize("shard_bytes, shards", [(1 << 24, 1), (1 << 19, 4)])
def test_scores_match_exact_sets_with_single_and_multiple_shards(
    spark, shard_bytes, shards
):
    train_rows = generate_language_samples(100, 40)
    trained_filters = train_language_filters(
        documents(spark, train_rows), shard_bytes, slots_per_ngram=1000
    )
    ngrams_by_lang = {lang: set(ngrams(text)) for _, text, lang in train_rows}
    test_rows = generate_language_samples(200, 30)
    *predictions, blank_prediction = predict_languages(
        spark, trained_filters, *(text for _, text, _ in test_rows), ""
    )
    assert trained_filters.layout.shards == shards and blank_prediction == ("und", 0)
    for (_, text, lang), prediction in zip(test_rows, predictions):
        expected_score = np.mean(
            [ngram in ngrams_by_lang[lang] for ngram in ngrams(text)]
        )
        assert prediction == (lang, pytest.approx(expected_score, abs=1e-6))


def test_high_cardinality_language_among_many_labels_causes_no_misclassification(spark):
    rare_label_rows = [
        (None, generate_text(random.Random(n), 3, generate_syllables(n)), f"tiny{n}")
        for n in range(20, 150)
    ]
    rows = [
        *generate_language_samples(100, 2000),
        *rare_label_rows,
        (None, generate_han_text(1, 300_000), "zh"),
    ]
    trained_filters = train_language_filters(documents(spark, rows))
    *predictions, thai_prediction = predict_languages(
        spark,
        trained_filters,
        *(text for _, text, _ in generate_language_samples(200, 12)),
        "ภาษาไทย",
    )
    assert [prediction.lang_pred for prediction in predictions] == [
        f"l{n}" for n in range(10)
    ]
    assert (
        trained_filters.layout.false_positive_rates.max() < 0.02
        and thai_prediction.score < 0.2
    )


def test_drops_language_outliers_despite_their_label(spark):
    rng = random.Random(5)
    clean_rows = [
        row
        for seed in range(0, 200, 10)
        for row in generate_language_samples(seed, 100)[:3]
    ]
    clean_rows.append((7, "the only text of its language", "en"))
    noise_texts = [
        generate_text(rng, 50, " ".join("abcdefghijklmnopqrstuvwxyz"))
        for _ in range(20)
    ]
    noise_texts += [generate_han_text(seed, 200) for seed in range(20)]
    input_df = documents(
        spark,
        [*clean_rows, *((99, text, "l0") for text in noise_texts * 2), (98, "4", "xx")],
    )
    filtered_df = drop_language_outliers(input_df)
    assert filtered_df.dtypes == input_df.dtypes
    assert rows_of(filtered_df.select("doc_id", "text", "lang")) == sorted(clean_rows)


def test_every_edge_case_row_gets_a_prediction(spark, filters):
    rows = identify_languages(
        documents(spark, [*EDGE_CASE_ROWS, (1, "12 + 3")]), filters
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in rows
    )
    undetermined = {(row.doc_id, row.score) for row in rows if row.lang_pred == "und"}
    assert undetermined == {(1, 0), (901, 0), (902, 0), (903, 0)}


def test_tie_break_prefers_language_with_more_training_text(spark):
    trained_filters = train_language_filters(
        documents(spark, [(1, "ab", "first"), (2, "ab ab", "second")])
    )
    assert predict_languages(spark, trained_filters, "ab")[0].lang_pred == "second"


def test_rare_label_does_not_displace_ngrams_of_majority_language(spark):
    rows = [(1, "the " * 30 + "quick brown fox " * 300, "large"), (2, "the", "rare")]
    assert predict_languages(
        spark, train_language_filters(documents(spark, rows)), "the"
    ) == [("large", 1)]


def test_rare_and_shared_ngrams_contribute_to_language_score(spark):
    rows = [
        (1, "banana " * 40_000 + "quiz fjord", "large"),
        (2, "fjord " * 50, "other"),
    ]
    trained_filters = train_language_filters(documents(spark, rows))
    predictions = predict_languages(
        spark, trained_filters, "quiz", "banana banana fjord", "fjord"
    )
    assert [row["lang_pred"] for row in predictions] == ["large", "large", "other"]
    assert [row["score"] for row in predictions] == [1, 1, 1]


def test_drops_texts_with_unidentified_language(spark, filters):
    input_df = documents(
        spark,
        [*generate_language_samples(300, 3), (50, "字母表"), (51, None), (52, "42")],
    )
    filtered_df = drop_unidentified(input_df, filters)
    assert_rows_subset(filtered_df, input_df)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(10))


def test_handles_empty_training_and_input_data(spark, filters):
    empty_filters = train_language_filters(documents(spark, []))
    input_df = documents(spark, [(1, "text"), (2, "")])
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(input_df, empty_filters).collect()
    } == {("und", 0)}
    assert [
        row.doc_id for row in drop_unidentified(input_df, empty_filters).collect()
    ] == [1]
    assert identify_languages(documents(spark, []), filters).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, medium_sample):
    source_rows = pq.read_table(f"{medium_sample}/documents.parquet").to_pylist()
    true_labels = {row["doc_id"]: row["lang"] for row in source_rows}
    predictions = detect_document_languages(spark, medium_sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.97
    )
