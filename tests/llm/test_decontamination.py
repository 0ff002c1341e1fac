"""Tests for benchmark decontamination. The benchmark questions are synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from storytide.llm import decontamination
from storytide.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    find_leaked_items,
    find_leaked_passages,
)
from storytide.llm.queries import detect_benchmark_contamination
from tests.compare import sort_rows, rows_of
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    assert_rows_subset,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)

WALK_TEMPLATE = "{} walks {} {} to meet {} and then {} walks back {} {} with {}. How far has {} gone in all?"
QUESTION = WALK_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", "Alice", 3, "miles", "Bob", "Alice"
)
ESSAY = (
    "The tide comes in twice a day because the moon pulls the sea toward itself, while the earth "
    "turns beneath the bulge that this pull has raised."
)
SERIES = "Continue: 2 3 5 7 11 13 17 19 23 29 31 37 41 43"
SHOP_TEMPLATE = (
    "A shop has {} red apples and buys {} more apples at the market, then sells {} of them. "
    "How many are left?"
)
RACE_TEMPLATE = (
    "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who is faster?"
)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, ESSAY),
    (3, SERIES),
    (4, "Which planet has the longest day?"),
    (5, "Is it so?"),
    (6, None),
    (7, ""),
    (None, "An item without any number can still leak into the corpus."),
]
# Maps each text to its matching item ids and whether it is reparameterized (different slot values).
CONTAMINATED_TEXTS = {
    f"Homework. {QUESTION} Good luck!": ([1], False),
    QUESTION.upper().replace(" ", " -\n"): ([1], False),
    QUESTION.lower(): ([1], False),
    QUESTION.title(): ([1], False),
    WALK_TEMPLATE.format("Zoë", "7.5", "km", "Raj", "Zoë", "7.5", "km", "Raj", "Zoë"): (
        [1],
        True,
    ),
    QUESTION
    + WALK_TEMPLATE.format("Li", "ten", "m", "Al", "Li", "ten", "m", "Al", "Li"): (
        [1],
        True,
    ),
    f"{LONG_TEXT} {ESSAY}": ([2], False),
    ESSAY.replace("toward itself", "up and along"): ([2], False),
    ESSAY[:80]: ([2], False),
    f"{SERIES} and {ESSAY}": ([2, 3], False),
    "So, which planet has the longest day? Venus.": ([4], False),
    BENCHMARK_ITEMS[-1][1]: ([], False),
    "Is it so?": ([5], False),
}
CLEAN_TEXTS = [
    WALK_TEMPLATE.format("Ann", 1, "km", "Ben", "Cem", 2, "feet", "Dan", "Eve"),
    "Invoices: 10 20 30 40 50 60 70 80 90 15 25 35 45 55",
    "We know that the tide comes in twice a day because of what we saw.",
    "Is it not so?",
]
ROWS = [
    *enumerate([*CONTAMINATED_TEXTS, *CLEAN_TEXTS]),
    *EDGE_CASE_ROWS,
    (None, ESSAY),
    (906, ESSAY),
    (906, ESSAY),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return add_conflicting_columns(
        table(spark, BENCHMARK_ITEMS, "item_id long, text string")
    )


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(sieve_words=1)])
def test_detects_contamination_without_false_positives(spark, benchmark, matching):
    contaminated = CONTAMINATED_TEXTS | {ESSAY: ([2], False)}
    expected = [
        (doc_id, text in contaminated, *contaminated.get(text, ([], False)))
        for doc_id, text in ROWS
    ]
    result_df = find_contamination(documents(spark, ROWS), benchmark, matching)
    assert rows_of(result_df.drop("matched_words")) == sort_rows(expected)
    assert_no_python_udfs(result_df)


def test_reports_word_offsets_of_leaked_passage(spark, benchmark):
    result_df = find_leaked_passages(
        documents(spark, [(1, f"Read this now: {ESSAY} Done.")]), benchmark
    )
    assert rows_of(result_df.select("first_word", "last_word", "matched_words")) == [
        (4, 30, 27)
    ]


def test_items_sharing_a_template_match_their_exact_copies(spark):
    items = [
        (1, QUESTION),
        (2, WALK_TEMPLATE.format("Al", 1, "m", "Bo", "Bo", 2, "km", "Al", "Cy")),
    ]
    benchmark_df = table(spark, items, "item_id long, text string")
    rows = find_contamination(documents(spark, items), benchmark_df).collect()
    assert {(row.doc_id in row.item_ids, row.reparameterized) for row in rows} == {
        (True, False)
    }


def items_found(spark, items, texts, match_config=MatchConfig()):
    """Return the ids of the benchmark items leaked by each text, numbering the items from 1."""
    benchmark_df = table(spark, [*enumerate(items, 1)], "item_id long, text string")
    matches = sorted(
        find_leaked_items(
            documents(spark, [*enumerate(texts)]), benchmark_df, match_config
        ).collect()
    )
    return [
        [item_id for doc_id, item_id in matches if doc_id == i]
        for i in range(len(texts))
    ]


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(sieve_words=1)])
def test_checks_every_item_sharing_a_template(spark, matching):
    items = [
        SHOP_TEMPLATE.format(*values) for values in [(5, 5, 2), (7, 3, 3), (1, 8, 8)]
    ]
    texts = [
        SHOP_TEMPLATE.format(*values)
        for values in [(9, 4, 4), (9, 9, 4), (6, 6, 6), (9, 4, 6)]
    ]
    assert items_found(spark, items, texts, matching) == [[2, 3], [1], [1, 2, 3], []]


def test_large_template_group_reports_only_first_item_id(spark):
    items = [(n, SHOP_TEMPLATE.format(n, n + 1, n + 2)) for n in range(10, 3000)] + [
        (5000, ESSAY)
    ]
    input_df = documents(spark, [(1, f"{SHOP_TEMPLATE.format(1, 2, 3)} {ESSAY}")])
    result_df = find_contamination(
        input_df, table(spark, items, "item_id long, text string")
    )
    assert result_df.first().item_ids == [10, 5000]


def test_shared_passage_matches_all_items_containing_it(spark):
    items = [f"{ESSAY} Is that true?", f"Explain this to a child. {ESSAY}"]
    assert items_found(spark, items, [ESSAY]) == [[1, 2]]


def test_template_matches_slot_dense_questions_but_not_number_tables(spark):
    squares = "Continue: 1 4 9 16 25 36 49 64 81 100 121 144 169 196"
    items = [RACE_TEMPLATE.format("Alice", 5, 20, "Bob", 3, 15), SERIES, squares, ESSAY]
    reparameterized = RACE_TEMPLATE.format("Carol", 8, 40, "Dan", 6, 25)
    expected = {
        reparameterized: [1],
        reparameterized.replace("and", "and then"): [1],
        RACE_TEMPLATE.format("Alice", 8, 40, "Bob", 6, 25).title(): [1],
        SERIES: [2],
        squares: [3],
        "Continue: " + " ".join(map(str, range(200))): [],
        "The Band Plays In Paris A Week Before The Tour Reaches The Coast Near Nice": [],
    }
    assert items_found(spark, items, expected) == list(expected.values())


def test_matches_varying_names_across_items_and_in_title_case(spark):
    template = "{} has {} red apples and buys some more at the market, then sells half. What is left?"
    names = "Ann Ben Cem Dan Eve Fay".split()
    items = [template.format(name, number) for number, name in enumerate(names, 2)]
    items += [
        RACE_TEMPLATE.format("Alice", 5, 20, "Bob", 3, 15),
        "Who wrote Hamlet?",
        "Who built Petra?",
    ]
    expected = {
        items[0]: [1, 2, 3, 4, 5, 6],
        template.format("Gus", 30): [1, 2, 3, 4, 5, 6],
        template.format("Gus", 30).title(): [1, 2, 3, 4, 5, 6],
        RACE_TEMPLATE.format("Carol", 8, 40, "Dan", 6, 25).title(): [7],
        RACE_TEMPLATE.format("Carol", 8, 40, "Dan", 6, 25)
        .title()
        .replace("Ran", "Swam"): [],
        "Who Wrote Hamlet?": [8],
        "Who Wrote Macbeth?": [],
    }
    assert items_found(spark, items, expected) == list(expected.values())


def test_matches_short_items_unspaced_scripts_and_arithmetic(spark):
    chinese_template = "小明有{}个苹果，他又买了{}个，现在他一共有多少个苹果？"
    items = [
        "Who wrote Hamlet?",
        chinese_template.format(5, 3),
        "What is 12 + 30 - 7 * 4 / 2?",
        "Zyzzyva",
    ]
    expected = {
        "Quiz: who wrote HAMLET? Guess.": [1],
        "Who wrote Macbeth?": [],
        f"练习{chinese_template.format(5, 3)}答案": [2],
        chinese_template.format(12, 9): [2],
        "小明有很多苹果。": [],
        "What is 15 + 31 - 8 * 6 / 3?": [3],
        "What is 15 - 31 + 8 / 6 * 3?": [],
        "What is 15 31 8 6 3 on 2024-01-02 2024-01-03": [],
        "A zyzzyva is a weevil.": [4],
    }
    assert items_found(spark, items, expected) == list(expected.values())


@pytest.mark.parametrize("count", [200, 2000])
def test_shared_instruction_is_not_flagged_and_causes_no_join_fanout(
    spark, monkeypatch, count
):
    instruction = (
        "Read the question below with care and answer it in one short plain sentence."
    )
    rng = random.Random(1)
    captured_dfs = []
    original_pairings = decontamination._pairings
    suffixes = [
        generate_text(rng, 6) if n % 2 else f"Is {n} a prime?" for n in range(count)
    ]
    items = [f"{instruction} {suffix}" for suffix in suffixes]
    texts = [items[1], *(f"{instruction} Thanks, number {n}!" for n in range(200))]

    def capture_pairings(*args):
        captured_dfs.append(original_pairings(*args))
        return captured_dfs[0]

    monkeypatch.setattr(decontamination, "_pairings", capture_pairings)
    assert items_found(spark, items, texts) == [[2]] + [[]] * 200
    assert captured_dfs[0].count() < 100


def test_reparameterized_copies_match_reference_slot_comparison(spark):
    rng = random.Random(2)
    names = "Ann Ben Cem Dan Eve Fay Gus Hal".split()
    slot_values = {
        "{name}": names,
        "{number}": list(map(str, range(2, 99))),
        "{unit}": ["km", "feet"],
    }

    def fill_template(template: list[str], pattern: list[int]) -> str:
        sampled = {
            slot_type: rng.sample(candidates, 2)
            for slot_type, candidates in slot_values.items()
        }
        return " ".join(
            sampled.get(word, [word] * 2)[i] for word, i in zip(template, pattern)
        )

    items, texts, expected = [], [], []
    for item_id in range(1, 101):
        template = [
            *generate_text(rng, 14).split(),
            *rng.choices(list(slot_values), k=4),
        ]
        rng.shuffle(template)
        # Put a name in every window so that no part of a copy is mistaken for case-folded text.
        template = [*template[:6], "{name}", *template[6:12], "{name}", *template[12:]]
        item_pattern, other_pattern = (rng.choices(range(2), k=20) for _ in range(2))
        items.append(fill_template(template, item_pattern))
        for pattern in (item_pattern, other_pattern):
            texts.append(
                f"{generate_text(rng, 9)} {fill_template(template, pattern)} {generate_text(rng, 9)}"
            )
            bindings = {
                slot
                for slot in zip(template, item_pattern, pattern)
                if slot[0] in slot_values
            }
            is_consistent = len({slot[:2] for slot in bindings}) >= 0.8 * len(bindings)
            expected.append([item_id] * is_consistent)
    assert items_found(spark, items, texts) == expected and expected.count([]) == 30


def test_drop_contaminated_preserves_clean_rows(spark, benchmark):
    input_df = documents(spark, ROWS)
    clean_df = drop_contaminated(input_df, benchmark)
    assert_rows_subset(clean_df, input_df)
    expected = [row for row in ROWS if row[1] not in (*CONTAMINATED_TEXTS, ESSAY)]
    assert rows_of(clean_df.select("doc_id", "text")) == sort_rows(expected)


def test_handles_empty_inputs(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    result_df = find_contamination(documents(spark, [(1, ESSAY)]), benchmark.limit(0))
    assert rows_of(result_df) == [(1, False, [], 0, False)]


def test_query_finds_benchmark_items_in_sample(spark, medium_sample):
    items = pq.read_table(f"{medium_sample}/benchmark.parquet").to_pylist()
    item_texts = {item["item_id"]: item["text"].upper() for item in items}
    rows = detect_benchmark_contamination(spark, medium_sample).collect()
    assert {row.doc_id: row.item_ids for row in rows} == {
        row["doc_id"]: [
            item_id
            for item_id, text in item_texts.items()
            if text in row["text"].upper()
        ]
        for row in pq.read_table(f"{medium_sample}/documents.parquet").to_pylist()
    }
