import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from storytide.llm.documents import select_distinct_documents
from storytide.llm.exact_dedup import (
    ENTRY_SCHEMA,
    UNSALTED,
    combine_crowded,
    drop_exact_duplicates,
    find_exact_duplicates,
    trie_terminals,
)
from storytide.llm.queries import EXACT_DUPLICATES_SQL, exact_copies
from storytide.llm.radix_trie import RadixTrie
from tests.compare import connect_duckdb, sort_rows, get_physical_plan, rows_of
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, assert_rows_subset, documents

ROWS = [
    *EDGE_CASE_ROWS,
    (907, LONG_TEXT),
    (908, LONG_TEXT[:-1] + "!"),
    (909, "the same row comes twice."),
    *(
        (n, "A third of all rows" if n % 3 == 0 else f"text {n % 70}")
        for n in range(300)
    ),
]


def to_single_row_batches(entries):
    return [
        pa.RecordBatch.from_pylist([dict(zip(ENTRY_SCHEMA.names, entry))], ENTRY_SCHEMA)
        for entry in entries
    ]


@given(st.lists(st.text("ab", max_size=6).map(str.encode)))
def test_radix_trie_behaves_like_dict(keys):
    trie = RadixTrie()
    for key in keys:
        node = trie.insert(key)
        node.value = (node.value or 0) + 1
    assert sorted(trie.spill()) == sorted((key, keys.count(key)) for key in set(keys))
    assert trie.held_bytes == 0 and not list(trie.spill())


def test_hash_collisions_stay_distinct_and_spills_do_not_split_buckets():
    hashed_texts = [(7, b"abc"), (7, b"abd"), (7, b"abc"), (8, b"xyz"), (8, b"xyz")]
    entries = [
        (3, text_hash, UNSALTED, text, [n], n, 1)
        for n, (text_hash, text) in enumerate(hashed_texts)
    ]
    batches = to_single_row_batches(entries)
    spills = [
        batch["members"].to_pylist() for batch in trie_terminals(batches, trie_bytes=0)
    ]
    assert list(map(sorted, spills)) == [[[0, 2], [1]], [[3, 4]]]


def test_map_side_combine_emits_each_hot_text_once_within_memory_limit():
    salted_texts = [
        (0, b"hot"),
        (UNSALTED, b"odd"),
        (0, b"hat"),
        (0, b"hot"),
        (UNSALTED, b"odd"),
    ]
    batches = to_single_row_batches(
        (3, 7, salt, text, [n], n, 1) for n, (salt, text) in enumerate(salted_texts)
    )

    def run_combiner(trie_bytes):
        rows = pa.Table.from_batches(combine_crowded(batches, trie_bytes)).to_pylist()
        return sorted(
            (row["content"], row["members"], row["owner"], row["copies"])
            for row in rows
        )

    uncombined = [(text, [n], n, 1) for n, (_, text) in enumerate(salted_texts)]
    assert run_combiner(10_000) == [
        uncombined[2],
        (b"hot", [0, 3], 0, 2),
        uncombined[1],
        uncombined[4],
    ]
    assert run_combiner(0) == sorted(uncombined)


def test_hot_text_with_null_id_is_split_into_partial_groups(spark):
    input_df = spark.range(0, 900, 1, 9).selectExpr(
        "if(id % 3 = 0, null, id) AS doc_id",
        "if(id % 3 = 0, 'hot', string(id)) AS text",
    )
    result_df = find_exact_duplicates(input_df, crowded_rows=10)
    partial_groups_df = spark.read.parquet(*result_df.inputFiles())
    assert partial_groups_df.selectExpr("max(size(members))").first()[0] == 34
    assert rows_of(result_df.groupBy("group_size").count()) == [(1, 600), (300, 300)]


@pytest.mark.parametrize(
    "keep, choose, settings",
    [("smallest", min, {}), ("largest", max, {"trie_bytes": 1000, "crowded_rows": 2})],
)
def test_duplicate_groups_match_dict_grouping(spark, keep, choose, settings):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    expected = []
    for text, ids in ids_by_text.items():
        canonical_id = choose((n for n in ids if n is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected += [
            (n, canonical_id, len(ids), n == canonical_id, digest) for n in ids
        ]
    result_df = find_exact_duplicates(documents(spark, ROWS), keep, **settings)
    assert rows_of(result_df.drop("text_hash")) == sort_rows(expected)


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    input_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(input_df)
    assert_rows_subset(deduplicated_df, input_df)
    assert sorted(row.text or "" for row in deduplicated_df.collect()) == sorted(
        {t or "" for _, t in ROWS}
    )


def test_select_distinct_documents_shuffles_full_rows_once(spark, small_sample):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    keys_df = session.range(9).selectExpr(
        "nullif(id, 0) AS doc_id", "nullif(id, 1) AS text_hash"
    )
    result_df = select_distinct_documents(
        session.read.parquet(f"{small_sample}/documents.parquet"), keys_df
    )
    # One shuffle for the documents and one for the selected keys.
    assert get_physical_plan(result_df).count("Exchange hashpartitioning") == 2


def test_empty_input_has_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_sample):
    expected = connect_duckdb(medium_sample).sql(EXACT_DUPLICATES_SQL).fetchall()
    assert rows_of(exact_copies(spark, medium_sample)) == sort_rows(expected)
