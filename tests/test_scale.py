"""Test data skew handling and the query plan properties needed to run efficiently at scale."""

from __future__ import annotations

import random
import re
from contextlib import contextmanager
from datetime import date
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, row_number

from storytide.operators.audiences import compute_city_overlaps
from storytide.operators.facts import (
    compute_ranked_reader_counts,
    compute_reader_counts,
)
from storytide.operators.joins import lookup, anti_join
from storytide.operators.keyword_graph import (
    find_related_stories,
    resolve_partner_roots,
)
from storytide.operators.ranking import (
    with_row_number,
    rank_members,
    compute_ranks_with_ties,
    top_n_per_group,
)
from storytide.operators.sessions import filter_date_range, page_dimensions, story_reads
from storytide.operators.sieve import BloomFilter
from storytide.operators.stories import (
    get_current_labels,
    get_current_versions,
    get_current_versions_for_ids,
)
from storytide.operators.terms import get_current_keywords, build_story_dimension
from storytide.sources.inputs import Inputs
from storytide.sources.scratch import materialize
from tests.compare import get_physical_plan, rows_of
from tests.made_up import make_df


@contextmanager
def settings(spark, values: dict[str, str]):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with a null group key in a third of its rows and many ``score`` ties."""
    group_expr = "if(id % 3 = 0, null, string(id % 50)) AS place"
    return spark.range(0, 9000, 1, 8).selectExpr(
        "id", group_expr, "pmod(hash(id), 5) AS score"
    )


@pytest.mark.parametrize("group", [["place"], []])
def test_distributed_row_number_matches_window_function(spark, skewed, group):
    order_by = [desc("score"), "id"]
    row_number_col = row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_row_number(skewed, group, order_by, "rank")
    assert len(numbered_df.inputFiles()) == 8 and "row_number" not in get_physical_plan(
        numbered_df
    )
    assert rows_of(numbered_df) == rows_of(skewed.withColumn("rank", row_number_col))


def test_splitting_oversized_group_across_tasks_preserves_ranks(skewed):
    duplicated_df = skewed.union(skewed.filter("score = 0"))
    unsplit_df, split_df = (
        rank_members(duplicated_df, ["place"], "id", "score", "rank", max_rows_per_task)
        for max_rows_per_task in (10_000, 1_000)
    )
    assert "_slice" in get_physical_plan(
        split_df
    ) and "_slice" not in get_physical_plan(unsplit_df)
    assert rows_of(unsplit_df) == rows_of(split_df)


def test_current_versions_for_ids_shuffles_bodies_once(spark, small_sample):
    inputs = Inputs(spark, small_sample)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            get_current_versions_for_ids(inputs.metadata, inputs.body_history)
        )
    # Expect one shuffle for the story versions and one for the requested IDs.
    assert "SortMergeJoin" in plan and plan.count("Exchange hashpartitioning") == 2


def test_ranks_with_ties_match_window_function(skewed):
    rank_col = F.rank().over(Window.partitionBy("place").orderBy(desc("score")))
    expected_df = skewed.select("place", "score", rank_col).distinct()
    assert rows_of(
        compute_ranks_with_ties(skewed, ["place"], "score", "rank")
    ) == rows_of(expected_df)


@pytest.mark.parametrize("keep_ties", [False, True])
def test_top_n_applies_partial_limit_before_shuffle(skewed, keep_ties):
    plan = get_physical_plan(
        top_n_per_group(skewed, ["place"], ["id"], 3, "rank", keep_ties)
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_uses_skew_join_even_against_aggregated_table(spark, how):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id), -1) AS key"
    )
    lookup_df = df.groupBy("key").agg(count("*").alias("copies"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        joined_df = lookup(df, lookup_df, ["key"], how)
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_null_join_keys_match_only_in_null_safe_joins(spark):
    df = make_df(spark, "key string", [(None,), ("",), ("a",)])
    lookup_df = make_df(spark, "key string, found int", [(None, 1), ("a", 2)])
    assert rows_of(lookup(df, lookup_df, ["key"])) == [(None, 1), ("a", 2)]
    assert rows_of(lookup(df, lookup_df, ["key"], match_nulls=False)) == [("a", 2)]
    assert rows_of(anti_join(df, lookup_df, "key")) == [("",)]


def test_keyword_extraction_shuffles_once_and_cleans_text_once(spark, small_sample):
    inputs = Inputs(spark, small_sample)
    keywords_df = get_current_keywords(inputs.metadata, inputs.stop_list)
    assert get_physical_plan(keywords_df).count("Exchange hashpartitioning") == 1
    assert (
        keywords_df._jdf.queryExecution().optimizedPlan().toString().count("lower(")
        == 1
    )


def test_story_dimension_cleans_text_once(spark, small_sample):
    inputs = Inputs(spark, small_sample)
    dimension_df = build_story_dimension(
        get_current_versions(inputs.metadata), inputs.stop_list
    )
    assert (
        dimension_df._jdf.queryExecution().optimizedPlan().toString().count("lower(")
        == 1
    )


def test_ranked_reader_counts_scan_sessions_once(spark, small_sample, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    for module in ("facts", "ranking"):
        monkeypatch.setattr(
            f"storytide.operators.{module}.materialize", materialize_spy
        )
    inputs = Inputs(spark, small_sample)
    ranked_df = compute_ranked_reader_counts(
        page_dimensions(inputs.sessions), inputs.reader_areas
    )
    assert (
        len(
            re.findall(
                r"FileScan.*hits#", "\n".join([*plans, get_physical_plan(ranked_df)])
            )
        )
        == 1
    )


def test_both_reader_counts_reuse_one_exchange(spark, small_sample):
    inputs = Inputs(spark, small_sample)
    counts_df = compute_reader_counts(
        page_dimensions(inputs.sessions), inputs.reader_areas
    )
    counts_df.collect()
    final_plan = get_physical_plan(counts_df).partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("web_sessions.parquet") == 2 and "ReusedExchange" in final_plan
    )


def test_labels_prune_body_column_unless_needed_as_tiebreaker(
    spark, small_sample, odd_sample
):
    def get_labels_plan(input_dir: str) -> str:
        return get_physical_plan(
            get_current_labels(Inputs(spark, input_dir).metadata, "primary_site")
        )

    assert "body" not in get_labels_plan(small_sample) and "body" in get_labels_plan(
        odd_sample
    )


def test_date_filter_and_column_pruning_are_pushed_down_to_scan(spark, small_sample):
    sessions_df = filter_date_range(
        Inputs(spark, small_sample).sessions, date(2024, 3, 1), None
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(story_reads(sessions_df).select("city", "story_id"))
    assert "GreaterThanOrEqual(visit_date,20240301)" in plan
    assert (
        "geo_network:struct<city:string>,hits:array<struct<hit_type:string,custom_"
        in plan
    )


def test_related_stories_match_brute_force_comparison(spark):
    rng = random.Random(2)
    vocabulary = "abcdefghijkl"
    stories = {
        f"s{n}": set(rng.sample(vocabulary, rng.randint(1, 6))) for n in range(200)
    }
    stories |= {f"copy{n}": set("abcdef") for n in range(100)}
    expected_rows = []
    for story_id, words in stories.items():
        candidates = sorted(
            (-len(words & other_words), other_id)
            for other_id, other_words in stories.items()
        )
        related = [
            (other_id, -neg_overlap)
            for neg_overlap, other_id in candidates
            if other_id != story_id and neg_overlap <= -2
        ]
        expected_rows += [
            (story_id, rank, *match) for rank, match in enumerate(related[:3], 1)
        ]
    keywords = [
        (story_id, word) for story_id, words in stories.items() for word in words
    ]
    actual_df = find_related_stories(
        make_df(spark, "story_id string, token string", keywords)
    )
    assert rows_of(actual_df) == sorted(expected_rows)


def test_city_pairs_are_unique_regardless_of_shared_topic_count(spark):
    topics = {
        "A": ["a", "b", "c"],
        "B": ["a", "b", "c"],
        "C": ["b", "c", "d"],
        "D": ["e"],
    }
    cities = [("X", city, words) for city, words in topics.items()]
    pairs_df = compute_city_overlaps(
        make_df(spark, "country string, city string, topics array<string>", cities)
    )
    assert rows_of(pairs_df.select("city_a", "city_b")) == list(combinations("ABC", 2))


def test_long_partner_chains_resolve_to_root(spark):
    chain = [(f"w{n:02d}", f"w{n + 1:02d}") for n in range(40)] + [("w40", "w39")]
    edges_df = make_df(
        spark, "token string, partner string", [*chain, ("b", "a"), ("a", "b")]
    )
    roots = {row.token: row.root for row in resolve_partner_roots(edges_df).collect()}
    assert roots == {token: "w39" for token, _ in chain} | {"a": "a", "b": "a"}


@pytest.mark.parametrize("max_words, most", [(1, 20_000), (10_000, 1_300)])
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_words, most
):
    hashes_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    bloom_filter = BloomFilter.of(hashes_df.filter("id < 1000"), "hash", max_words)
    matched_ids = {
        row.id
        for row in hashes_df.filter(bloom_filter.may_hold(hashes_df["hash"])).collect()
    }
    assert matched_ids >= set(range(1000)) and len(matched_ids) <= most
