import math
import operator
import random
import unicodedata
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from storytide.llm.quality import (
    Condition,
    RuleEnsemble,
    learn_quality,
    score_quality,
    parse_tree_rules,
)
from storytide.llm.queries import score_document_quality
from storytide.llm.text_statistics import compute_text_statistics
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)

TREE_DEBUG_STRING = """
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 0 <= 2.5E-4)
      Predict: 1.0
     Else (feature 0 > 2.5E-4)
      Predict: 0.0
    Else (feature 0 > 0.5)
     If (feature 1 <= 3.0)
      Predict: 0.0
     Else (feature 1 > 3.0)
      Predict: 1.0
"""


def labels(spark, rows):
    return add_conflicting_columns(table(spark, rows, "doc_id long, quality int"))


def test_text_statistics_match_hand_computed_values(spark):
    text = lit("Go go go now!\n- 12 $\nGo go go now!\n")
    assert spark.range(1).select(compute_text_statistics(text)).first()[
        0
    ].asDict() == pytest.approx(
        {
            "words": 11,
            "word_length": 24 / 11,
            "line_words": 11 / 3,
            "capital_share": 2 / 35,
            "digit_share": 2 / 35,
            "stop_share": 0,
            "exclamation_share": 2 / 35,
            "symbol_share": 1 / 35,
            "short_word_share": 9 / 11,
            "echoed_word_share": 2 / 11,
            "distinct_word_share": 6 / 11,
            "distinct_line_share": 2 / 3,
            "distinct_line_text_share": 19 / 32,
            "finished_line_share": 2 / 3,
            "bullet_line_share": 1 / 3,
        }
    )


def reference_statistics(text: str) -> dict[str, float]:
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]

    def mean(values) -> float:
        values = list(values)
        return sum(values) / max(len(values), 1)

    def char_fraction(chars: str, category: str = "none") -> float:
        return mean(
            char in chars or unicodedata.category(char).startswith(category)
            for char in text
        )

    return {
        "words": len(words),
        "word_length": mean(map(len, words)),
        "line_words": len(words) / max(len(lines), 1),
        "capital_share": char_fraction("", "Lu"),
        "digit_share": char_fraction("", "N"),
        "stop_share": char_fraction(".,;:"),
        "exclamation_share": char_fraction("!?"),
        "symbol_share": char_fraction("#%&*@_{}\\", "S"),
        "short_word_share": mean(len(word) <= 3 for word in words),
        "echoed_word_share": mean(map(operator.eq, words, [None, *words])),
        "distinct_word_share": len(set(words)) / max(len(words), 1),
        "distinct_line_share": len(set(lines)) / max(len(lines), 1),
        "distinct_line_text_share": len("".join(set(lines)))
        / max(len("".join(lines)), 1),
        "finished_line_share": mean(line.rstrip()[-1] in ".!?" for line in lines),
        "bullet_line_share": mean(line.lstrip()[0] in "-*•" for line in lines),
    }


def test_scores_match_python_reference(spark):
    rng = random.Random(7)
    fragments = [
        " word",
        " Élan",
        " go",
        " go",
        " end.",
        " why?",
        " 42",
        " $",
        " #",
        "\n",
        "\n-",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(200)]

    def make_random_condition(feature: str) -> Condition:
        threshold = reference_statistics(rng.choice(texts))[feature]
        return Condition(feature, rng.choice(["<=", ">"]), float(threshold))

    feature_names = list(reference_statistics(""))
    rules = [
        tuple(map(make_random_condition, rng.sample(feature_names, 2)))
        for _ in range(40)
    ]
    ensemble = RuleEnsemble(0.3, {rule: rng.uniform(-1, 1) for rule in rules})
    for row in score_quality(documents(spark, enumerate(texts)), ensemble).collect():
        stats = reference_statistics(row.text)
        matched_rules = {
            rule
            for rule in rules
            if all(
                (stats[name] > threshold) == (op == ">") for name, op, threshold in rule
            )
        }
        log_odds = 0.3 + sum(map(ensemble.weights.get, matched_rules))
        assert row.score == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_parses_every_tree_path_into_a_rule():
    assert set(parse_tree_rules(TREE_DEBUG_STRING + TREE_DEBUG_STRING, ["a", "b"])) == {
        (("a", "<=", 0.5),),
        (("a", "<=", 0.00025),),
        (("a", "<=", 0.5), ("a", ">", 0.00025)),
        (("a", ">", 0.5),),
        (("a", ">", 0.5), ("b", "<=", 3.0)),
        (("a", ">", 0.5), ("b", ">", 3.0)),
    }


def test_rules_compile_into_one_expression(spark):
    has_words = Condition("words", ">", 0)
    at_most_two_words = Condition("words", "<=", 2)
    ensemble = RuleEnsemble(
        -1.0, {(has_words,): 3.0, (has_words, at_most_two_words): -2.0}
    )
    texts_df = spark.range(3).selectExpr("array(null, 'a b', 'a b c')[id] AS text")
    scored_df = score_quality(texts_df, ensemble)
    actual = [
        (math.log(row.score / (1 - row.score)), row.predicted)
        for row in scored_df.collect()
    ]
    assert actual == [(pytest.approx(-1), 0), (0, 1), (pytest.approx(2), 1)]
    assert ensemble.describe() == [
        "+3.00 if words > 0",
        "-2.00 if words > 0 and words <= 2",
    ]
    assert_no_python_udfs(scored_df)
    assert "Exchange" not in get_physical_plan(scored_df)


def test_learns_sparse_ensemble_despite_edge_case_rows_and_labels(spark):
    rng = random.Random(1)
    rows = [
        (i, generate_text(rng, 40) if i % 2 else f"{generate_text(rng, 2)} " * 20)
        for i in range(200)
    ]
    edge_case_labels = [
        (None, 1),
        (901, 0),
        (902, None),
        (903, 7),
        (904, 1),
        (905, 1),
        (905, 0),
        (5000, 1),
    ]
    input_df = documents(spark, rows + EDGE_CASE_ROWS)
    ensemble = learn_quality(
        input_df, labels(spark, [(i, i % 2) for i in range(120)] + edge_case_labels)
    )
    scored_rows = score_quality(input_df, ensemble).collect()
    assert 0 < len(ensemble.weights) < 40
    assert len(scored_rows) == 200 + len(EDGE_CASE_ROWS) and all(
        0 < row.score < 1 for row in scored_rows
    )
    assert all(
        row.predicted == row.doc_id % 2
        for row in scored_rows
        if row.doc_id in range(120, 200)
    )
    assert len({row.score for row in scored_rows if row.doc_id in (901, 902)}) == 1


def test_single_class_labels_yield_smoothed_prior_of_capped_sample(spark):
    input_df = documents(spark, [(i // 2, "text") for i in range(40)])
    ensemble = learn_quality(
        input_df, labels(spark, [(i, 1) for i in range(90)]), max_examples=8
    )
    assert score_quality(input_df, ensemble).first().score == pytest.approx(9 / 10)


def test_empty_inputs_yield_zero_log_odds(spark):
    ensemble = learn_quality(documents(spark, []), labels(spark, []))
    assert ensemble == RuleEnsemble(0.0, {})
    assert score_quality(documents(spark, []), ensemble).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, medium_sample):
    label_rows = pq.read_table(f"{medium_sample}/labels.parquet").to_pylist()
    true_labels = {row["doc_id"]: row["quality"] for row in label_rows}
    scored_rows = score_document_quality(spark, medium_sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.85
