import random

import pytest

import corpus_pipeline
from storytide.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_rows_subset,
    documents,
    generate_text,
    table,
)

RNG = random.Random(9)
BENCHMARK_ITEM = generate_text(RNG, 20)
TEXTS = [generate_text(RNG, 3000) for _ in range(4)]
# Every stage except the last filters out one of these rows.
ROWS = [
    *((doc_id, text, "xx") for doc_id, text in enumerate(TEXTS)),
    (10, "12 34 56", "xx"),
    (11, TEXTS[1], None),
    (12, f"{TEXTS[2]} bako", "xx"),
    (13, f"{generate_text(RNG, 50)} {BENCHMARK_ITEM}", "xx"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, ROWS).write.parquet(f"{path}/documents.parquet")
    benchmark_df = table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return path


def test_pipeline_applies_every_stage(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in pieces} == {0, 2, 3, 11}
    assert all(len(row.ids) == 4 * row.length for row in pieces)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", 8),
        ("exact_dedup", 8),
        ("simhash_near_dedup", 7),
        ("benchmark_decontamination", len(EDGE_CASE_ROWS)),
    ],
)
def test_filter_stages_handle_edge_case_rows(spark, folder, name, kept):
    input_df = documents(spark, EDGE_CASE_ROWS)
    result_df = materialize(dict(corpus_pipeline.STAGES)[name](spark, input_df, folder))
    assert_rows_subset(result_df, input_df)
    assert result_df.count() == kept


def test_packing_handles_edge_case_rows(spark, folder):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, EDGE_CASE_ROWS), folder
    )
    assert pieces_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS)


def test_all_stages_handle_empty_input(spark, folder):
    df = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, folder))
    assert df.collect() == []
