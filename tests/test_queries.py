"""Test every catalog query on edge-case data, against its reference SQL or expected invariants."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import partial

import pytest

from storytide.plans.catalogue import discover_queries, has_sql_definition
from tests import plain_python
from tests.compare import (
    QueryResult,
    assert_matches_sql,
    assert_same_rows,
    run_concurrently,
    sql_rows,
)

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def results(spark, odd_sample):
    def run_query(name: str) -> QueryResult:
        return QueryResult.of(QUERIES[name](spark, odd_sample))

    futures = run_concurrently({name: partial(run_query, name) for name in QUERIES})
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def expected(odd_sample):
    return partial(sql_rows, odd_sample)


@pytest.fixture(scope="module")
def tokens(expected) -> dict[str, list[str]]:
    tokens_by_story = defaultdict(list)
    for story_id, _, token in sorted(expected("story_tokens")):
        tokens_by_story[story_id].append(token)
    return tokens_by_story


@pytest.fixture(scope="module")
def terms(tokens) -> dict[str, list[str]]:
    terms_by_story = {
        story_id: [word for word in words if len(word) >= 3]
        for story_id, words in tokens.items()
    }
    return {story_id: words for story_id, words in terms_by_story.items() if words}


@pytest.fixture(scope="module")
def stored_stories(spark, odd_sample) -> set[str]:
    history_df = spark.read.parquet(f"{odd_sample}/body_history.parquet")
    return {story_id for (story_id,) in history_df.select("story_id").collect()}


def group_rows(rows, key: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_reference_sql(results, odd_sample, name):
    assert results(name).rows
    assert_matches_sql(results(name), odd_sample, name)


@pytest.mark.parametrize(
    "name, exact",
    [
        ("approx_story_readers", "story_rank_by_location"),
        ("topic_reach_windows", "exact_topic_reach"),
        ("stream_city_readers_48h", "exact_city_readers_48h"),
    ],
)
def test_reader_estimates_are_exact_for_small_groups(results, expected, name, exact):
    result = results(name)
    assert_same_rows(
        result.rows, [row[: len(result.dtypes)] for row in expected(exact)]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_cross_joins_or_row_wise_python_udfs(results, name):
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in results(name).plan


def test_age_quantiles_are_within_rank_error(results, expected):
    ages_by_site = group_rows(expected("story_ages_when_read"), 0)
    rows = results("story_age_quantiles").rows
    assert {row.primary_site for row in rows} == set(ages_by_site)
    for site, read_count, *estimates in rows:
        ages = [age for _, age in ages_by_site[site]]
        assert read_count == len(ages)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in ages
            assert (
                sum(age <= estimate for age in ages) >= (quantile - 0.005) * read_count
            )
            assert (
                sum(age < estimate for age in ages) <= (quantile + 0.005) * read_count
            )


def test_frequent_terms_include_common_and_exclude_rare_terms(results, terms):
    counts = Counter(term for words in terms.values() for term in words)
    rows = results("approx_frequent_terms").rows
    reported_terms = {row.term for row in rows}
    assert {row.total_occurrences for row in rows} == {counts.total()}
    assert {
        term for term in counts if counts[term] >= 0.001 * counts.total()
    } <= reported_terms
    assert all(counts[term] >= 0.0005 * counts.total() for term in reported_terms)


def test_stem_counts_match_python_reference(results, tokens):
    form_counts = defaultdict(Counter)
    for story_id, words in tokens.items():
        for token in words:
            form_counts[story_id, plain_python.stem(token)][token] += 1
    expected_rows = [
        (*key, c.total(), len(c), max(sorted(c), key=c.get))
        for key, c in form_counts.items()
    ]
    assert_same_rows(results("story_stem_counts").rows, expected_rows)


def test_textrank_matches_python_reference(results, terms):
    expected_rows = []
    for story_id, words in terms.items():
        ranked_terms = sorted(
            plain_python.textrank(words).items(),
            key=lambda item: (-round(item[1], 6), item[0]),
        )
        expected_rows += [
            (story_id, *term_score, rank)
            for rank, term_score in enumerate(ranked_terms[:6], 1)
        ]
    assert_same_rows(results("textrank_keywords").rows, expected_rows)


def test_per_story_models_select_story_terms_and_usually_include_most_frequent(
    results, terms
):
    rows = results("per_story_topic_words").rows
    assert sorted(row.story_id for row in rows) == sorted(terms)
    stories_with_top_term = 0
    for row in rows:
        counts = Counter(terms[row.story_id])
        words = row.topics.split(", ")
        assert 1 <= row.word_count == len(words) == len(set(words) & set(counts)) <= 6
        assert row.distinct_terms == len(counts)
        stories_with_top_term += max(map(counts.get, words)) == max(counts.values())
    assert stories_with_top_term >= 0.8 * len(rows)


def test_each_topic_has_ten_terms_by_descending_probability(results):
    rows_by_topic = group_rows(results("corpus_topic_terms").rows, "topic")
    assert set(rows_by_topic) == {1, 2, 3, 4}
    for rows in map(sorted, rows_by_topic.values()):
        betas = [row.beta for row in rows]
        assert [row.term_rank for row in rows] == list(range(1, 11))
        assert (
            betas == sorted(betas, reverse=True) and betas[-1] > 0 and sum(betas) <= 1
        )


def test_topic_shares_sum_to_one_with_single_dominant_topic(results, terms):
    rows_by_story = group_rows(results("story_topic_mixture").rows, "story_id")
    assert set(rows_by_story) == set(terms)
    for story_id, rows in rows_by_story.items():
        assert sorted(row.topic for row in rows) == [1, 2, 3, 4]
        assert sum(row.topic_share for row in rows) == pytest.approx(1)
        assert [row for row in rows if row.dominant] == [
            max(rows, key=lambda r: r.topic_share)
        ]
        assert rows[0].story_terms == len(terms[story_id])


def test_models_score_exactly_the_held_out_stories(results, terms, stored_stories):
    vocabulary = {
        term for story_id in stored_stories for term in terms.get(story_id, [])
    }
    held_out = {
        story_id: words
        for story_id, words in terms.items()
        if story_id not in stored_stories
    }
    known_counts = {
        story_id: sum(term in vocabulary for term in words)
        for story_id, words in held_out.items()
    }

    scored_rows = results("topic_model_score_new").rows
    assert {
        r.story_id: (r.known_terms, r.unseen_terms, r.topic is None)
        for r in scored_rows
    } == {
        story_id: (count, len(held_out[story_id]) - count, count == 0)
        for story_id, count in known_counts.items()
    }
    assert sorted(row.story_id for row in results("site_classifier").rows) == sorted(
        held_out
    )

    candidates = results("topic_count_selection").rows
    test_story_count = sum(count > 0 for count in known_counts.values())
    expected_sizes = (
        len(terms) - len(held_out),
        test_story_count,
        len(vocabulary),
        sum(known_counts.values()),
    )
    assert sorted(row[:5] for row in candidates) == [
        (num_topics, *expected_sizes) for num_topics in (2, 4, 8)
    ]
    assert [row for row in candidates if row.best] == [
        min(candidates, key=lambda r: r.perplexity)
    ]


def test_cluster_similarity_is_cosine_to_nearest_centroid(results, expected):
    def l2_normalize(vector: dict) -> dict:
        norm = sum(weight**2 for weight in vector.values()) ** 0.5
        return {term: weight / norm for term, weight in vector.items()}

    tfidf_by_story = group_rows(expected("story_tfidf"), 0)
    vectors = {
        story_id: l2_normalize({row[1]: row[4] for row in rows})
        for story_id, rows in tfidf_by_story.items()
    }
    clusters = group_rows(results("story_clusters").rows, "cluster_id")
    centroids = {
        cluster_id: l2_normalize(
            sum((Counter(vectors[row.story_id]) for row in rows), Counter())
        )
        for cluster_id, rows in clusters.items()
    }
    assert set(clusters) == {1, 2, 3, 4} and sum(map(len, clusters.values())) == len(
        vectors
    )
    for row in results("story_clusters").rows:
        vector = vectors[row.story_id]
        cosines = {
            n: sum(w * c.get(t, 0) for t, w in vector.items())
            for n, c in centroids.items()
        }
        assert row.similarity == pytest.approx(cosines[row.cluster_id])
        assert row.cluster_id == max(cosines, key=cosines.get)
        assert row.cluster_size == len(clusters[row.cluster_id])
        assert row.distinct_terms == len(vector)


@pytest.mark.parametrize("name", ["story_topic_load", "per_story_topic_load"])
def test_topic_loads_stage_ranked_terms_for_each_pending_story(results, expected, name):
    pending_ids = {row[0] for row in expected("topic_load_restart")}
    valid_pairs = {
        (story_id, term) for _, _, story_id, term, _ in expected("stored_row_terms")
    }
    latest_job = max(row[0] for row in expected("story_ledger_rebuild"))
    rows_by_story = group_rows(results(name).rows, "story_id")
    assert set(rows_by_story) == pending_ids
    for rows in rows_by_story.values():
        staged_pairs = {(row.story_id, row.token) for row in rows}
        assert staged_pairs <= valid_pairs and len(staged_pairs) == len(rows) <= 6
        assert sorted(row.word_rank for row in rows) == list(range(1, len(rows) + 1))
        assert {(row.promoted, row.job_number) for row in rows} == {(True, latest_job)}


def test_article_load_stages_stems_by_descending_score(
    results, expected, spark, odd_sample
):
    history_df = spark.read.parquet(f"{odd_sample}/body_history.parquet")
    article_ids = {
        row.story_id for row in history_df.filter("story_type = 'article'").collect()
    }
    stem_counts = defaultdict(Counter)
    for _, _, story_id, term, occurrences in expected("stored_row_terms"):
        if len(stem := plain_python.stem(term)) >= 3:
            stem_counts[story_id][stem] += occurrences
    rows_by_story = group_rows(results("article_stem_topic_load").rows, "story_id")
    assert set(rows_by_story) == article_ids & {
        row[0] for row in expected("topic_load_restart")
    }
    for story_id, rows in rows_by_story.items():
        scores = [row.score for row in sorted(rows)]
        assert (
            len(rows) == min(6, len(stem_counts[story_id]))
            and len({row.topic for row in rows}) == 1
        )
        assert (
            scores == sorted(scores, reverse=True)
            and 0 < scores[-1] <= sum(scores) <= 1
        )
        assert all(
            row.occurrences == stem_counts[story_id][row.token] and row.promoted
            for row in rows
        )


def test_first_two_daily_runs_load_and_third_is_rejected(results, expected):
    job_counts = {
        job: (entry_count, new_count)
        for _, job, _, _, _, entry_count, new_count in expected("daily_run_restart")
    }
    first, second, third = sorted(results("daily_run_end_to_end").rows)
    assert first[:8] == (
        1,
        "loaded",
        1,
        "20240305",
        *job_counts[1],
        job_counts[1][1],
        job_counts[1][1],
    )
    assert second[:7] == (
        2,
        "loaded",
        2,
        "20240312",
        *job_counts[2],
        job_counts[1][1] + job_counts[2][1],
    )
    assert second.topic_input == job_counts[2][1] + (
        0 if first.topic_flag else first.topic_input
    )
    assert third == (3, "refused", *[None] * 8)


def test_history_reconciliation_failure_aborts_next_run(results):
    check_results = {row.code: row.passed for row in results("daily_run_gate_log").rows}
    assert check_results == {"same_day": True, "volume": True, "reconciliation": False}


def test_all_quality_checks_run_when_known_failures_are_accepted(results):
    checks = sorted(results("daily_run_known_faults").rows)
    assert [row.gate_no for row in checks] == list(range(1, 9))
    assert [row.gate_no for row in checks if row.accepted] == [3, 5]
