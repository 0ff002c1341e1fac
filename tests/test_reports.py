"""Test reports on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date, datetime

from storytide.jobs.upkeep import refresh_keywords
from storytide.models.coherence import compute_term_coherence
from storytide.operators import alerts, audiences, audit, corpus
from storytide.operators.terms import get_current_keywords
from storytide.plans.catalogue import discover_queries
from storytide.sources import tables
from tests.compare import assert_same_rows
from tests.made_up import (
    make_audit_row,
    make_fact_row,
    make_df,
    hit,
    make_ledger_row,
    session,
    story,
)
from tests.scenarios import FIRST, SECOND, THIRD, scenario

COUNTS_SCHEMA = "story_id string, term string, occurrences long"
KEYWORDS_SCHEMA = "story_id string, token string"
AREA_READS_SCHEMA = (
    "full_visitor_id string, functional_area string, country string, story_id string"
)


def assert_report_rows(report_df, expected_rows, columns: str = "*") -> None:
    assert_same_rows(report_df.select(*columns.split()).collect(), expected_rows)


def query(world, name: str, **table_rows):
    return discover_queries()[name](world.spark, world.inputs(**table_rows).folder)


def make_topic_run(job_number: int, flag: int) -> dict:
    return dict(job_number=job_number, input_count=0, output_count=0, flag=flag)


@scenario
def test_only_late_sessions_at_or_before_watermark_are_skipped(world):
    late = session("u", "20240229", exported_at=SECOND)
    on_time = session("v", "20240229", exported_at=FIRST)
    sessions_df = world.inputs(
        web_sessions=[late, late, on_time, session("u", "20240302")]
    ).sessions
    assert_report_rows(
        audit.build_watermark_report(sessions_df, "20240229", FIRST),
        [
            ("20240229", "20240229", False, 0, 2, 1),
            ("20240302", "20240229", True, 2, 1, 0),
        ],
    )
    assert_report_rows(
        audit.build_watermark_report(sessions_df, None, None),
        [("20240229", None, True, None, 2, 0), ("20240302", None, True, None, 1, 0)],
    )


@scenario
def test_daily_volumes_are_checked_against_fixed_and_scaled_bounds(world):
    row_counts = {"01": 1, "02": 2, "03": 6, "04": 20, "05": 21}
    visits_df = make_df(
        world.spark,
        "visit_date string",
        [(d,) for d in row_counts for _ in range(row_counts[d])],
    )
    prior_audit_df = world.inputs(
        load_audit=[make_audit_row(7, None, None, flag=0)]
    ).load_audit
    assert_report_rows(
        audit.check_daily_volumes(visits_df, prior_audit_df, audit.VolumeBand(2, 6)),
        [(8, 1, 0, 0), (9, 2, 1, 1), (10, 6, 1, 1), (11, 20, 0, 1), (12, 21, 0, 0)],
        "job_number entry flag scaled_flag",
    )


@scenario
def test_missing_day_is_attributed_to_first_accepted_job_covering_it(world):
    loads = [
        (20240228, FIRST),
        (20240228, SECOND),
        (20240301, SECOND),
        (20240302, THIRD),
    ]
    jobs = [(1, "20240228", 1), (2, "20240229", 0), (3, "20240301", 1)]
    inputs = world.inputs(
        fact_history=[make_fact_row(day, "a", run_time) for day, run_time in loads],
        load_audit=[
            make_audit_row(job, last_day, None, flag=flag)
            for job, last_day, flag in jobs
        ],
    )
    assert_report_rows(
        audit.compute_calendar_coverage(inputs.fact_history, inputs.load_audit),
        [
            (20240228, 2, 2, "multiple", 1),
            (20240229, 0, 0, "missing", 3),
            (20240301, 1, 1, "single", 3),
            (20240302, 1, 1, "single", None),
        ],
    )


@scenario
def test_topic_check_failures_are_reported_per_job(world):
    bodies = [
        ("a", "bond", 1),
        ("b", None, 2),
        *[("c", "zinc ore", 3)] * 2,
        ("d", "coal", 4),
    ]
    inputs = world.inputs(
        body_history=[
            story(story_id, text, job_number=job) for story_id, text, job in bodies
        ],
        body_ledger=[
            make_ledger_row(job, n, 0) for job, n in enumerate([1, 1, 2, 2, 0], 1)
        ],
    )
    assert_report_rows(
        audit.run_topic_checks_by_job(
            inputs.body_history, inputs.body_ledger, inputs.stop_list
        ),
        [
            (1, 1, 1, True, 1, 0.0, True, 0, 1),
            (2, 1, 1, True, 0, 1.0, False, 0, 0),
            (3, 2, 2, True, 1, 0.5, False, 2, 0),
            (4, 1, 2, False, 1, 0.0, True, 0, 0),
            (5, 0, 0, False, 0, None, False, 0, 0),
        ],
    )


@scenario
def test_topic_coverage_classifies_stories_by_pipeline_stage(world):
    fact_overrides = [
        dict(uvs=2),
        dict(uvs=2, functional_area="Legal"),
        dict(uvs=4, city="Leeds"),
    ]
    bodies = [
        ("a", None, 1),
        ("a", "bond", 2),
        ("b", "of", 2),
        ("b", "ore", 3),
        ("c", "tin", 3),
    ]
    coverage_df = query(
        world,
        "fact_topic_coverage",
        fact_history=[
            make_fact_row(20240301, "a", FIRST, uvs=99),
            *(
                make_fact_row(20240301, "a", SECOND, **overrides)
                for overrides in fact_overrides
            ),
            *(make_fact_row(20240301, story_id, SECOND) for story_id in "bcde"),
            make_fact_row(20240302, "e", THIRD, uvs=0),
        ],
        body_history=[
            story(story_id, text, job_number=job) for story_id, text, job in bodies
        ],
        story_metadata=[story("b"), story("d"), story("unread")],
        topic_log=[make_topic_run(2, flag=1), make_topic_run(3, flag=0)],
    )
    uncovered_rows = [(20240301, state, 1, 1, 0.1) for state in audit.TOPIC_STATES[:4]]
    last_day_row = (20240302, "unknown", 1, 0, None)
    assert_report_rows(
        coverage_df, [(20240301, "covered", 1, 6, 0.6), *uncovered_rows, last_day_row]
    )


@scenario
def test_rank_changes_span_month_boundaries_but_not_date_gaps(world):
    fact_overrides = [
        dict(uvs=2),
        dict(uvs=2, functional_area="Legal"),
        dict(uvs=2, latitude="1"),
    ]
    facts = [
        make_fact_row(20240229, "a", FIRST, uvs=5),
        make_fact_row(20240229, "b", FIRST, uvs=5),
        make_fact_row(20240301, "a", FIRST, uvs=99),
        make_fact_row(20240301, "a", SECOND, uvs=3),
        *(
            make_fact_row(20240301, "b", SECOND, **overrides)
            for overrides in fact_overrides
        ),
        make_fact_row(20240303, "b", THIRD),
    ]
    assert_report_rows(
        query(world, "city_rank_movers", fact_history=facts).drop("country", "city"),
        [
            (20240229, "a", 5, 1, None, None),
            (20240229, "b", 5, 2, None, None),
            (20240301, "b", 4, 1, 2, 1),
            (20240301, "a", 3, 2, 1, -1),
            (20240303, "b", 1, 1, None, None),
        ],
    )


@scenario
def test_unknown_story_counts_as_separate_null_site(world):
    reads = {"u": ["a", "a", "b"], "v": ["a", "unknown"], "w": ["c"], "idle": []}
    assert_report_rows(
        query(
            world,
            "readership_by_site",
            web_sessions=[
                session(visitor_id, "20240301", hit(*story_ids))
                for visitor_id, story_ids in reads.items()
            ],
            story_metadata=[story("a"), story("b"), story("c", primary_site=None)],
        ),
        [("20240301", "markets", 2, 2, 1, 2 / 3), ("20240301", None, 2, 2, 1, 2 / 3)],
    )


@scenario
def test_enrichment_coverage_distinguishes_anonymous_unmatched_and_matched_readers(
    world,
):
    visits = [
        ("u", "a", "R1"),
        ("v", "a", "R2"),
        ("w", "unknown", "R3"),
        ("x", "a", None),
    ]
    areas = [("R1", "Finance"), ("R1", "Legal"), ("R2", "n/a")]
    coverage_df = query(
        world,
        "enrichment_coverage",
        web_sessions=[
            session(v, "20240301", hit(story_id, account=account_id))
            for v, story_id, account_id in visits
        ],
        reader_areas=[
            dict(account_id=account_id, functional_area=area)
            for account_id, area in areas
        ],
        story_metadata=[story("a")] * 2,
    )
    assert_report_rows(
        coverage_df, [("20240301", "United Kingdom", 4, 3, 1, 2, 1, 0.25)]
    )


@scenario
def test_sentiment_counts_every_occurrence_of_unambiguous_words(world):
    lexicon = [
        (" Good ", 2),
        ("good", 2),
        ("bad", -3),
        ("odd", 1),
        ("ODD", 2),
        ("flat", 0),
    ]
    texts = {"a": "good good bad odd flat", "b": "bad", "c": None}
    assert_report_rows(
        query(
            world,
            "story_sentiment",
            story_metadata=[story(story_id, text) for story_id, text in texts.items()],
            sentiment_lexicon=[dict(word=word, score=score) for word, score in lexicon],
        ),
        [
            ("a", 2, 1, 1, "positive"),
            ("b", 0, 1, -3, "negative"),
            ("c", 0, 0, 0, "neutral"),
        ],
    )


@scenario
def test_topic_comparison_pivots_by_country_and_gives_ties_equal_rank(world):
    reads = ["uFAa", "uFAb", "vFAa", "vFAa", "wFBb", "xFCa"]
    keywords_df = make_df(world.spark, KEYWORDS_SCHEMA, ["ax", "ay", "bx", "bz"])
    assert_report_rows(
        audiences.compare_topics_by_country(
            make_df(world.spark, AREA_READS_SCHEMA, reads), keywords_df, "AB"
        ),
        [("x", 2, 1, 1, 1), ("y", 2, 0, 1, None), ("z", 1, 1, 3, 1)],
        "token a_readers b_readers a_rank b_rank",
    )


@scenario
def test_lift_deduplicates_multi_area_readers_in_overall_counts(world):
    reads_df = make_df(
        world.spark, AREA_READS_SCHEMA, ["uF-a", "uL-a", "vL-b", "wL-b", "wL-b"]
    )
    assert_report_rows(
        audiences.compute_area_affinities(
            reads_df, make_df(world.spark, KEYWORDS_SCHEMA, ["ax", "by"])
        ),
        [("F", "x", 1, 1, 1, 3.0), ("L", "x", 1, 3, 1, 1.0), ("L", "y", 2, 3, 2, 1.0)],
    )


@scenario
def test_cities_are_compared_only_with_specified_hubs(world):
    top_topics = [
        ("X", "A", "abc"),
        ("X", "B", "bcde"),
        ("Y", "A", "e"),
        ("Y", "C", "az"),
    ]
    schema = "country string, city string, topics array<string>"
    cities_df = make_df(
        world.spark,
        schema,
        [(*city_key, list(topics)) for *city_key, topics in top_topics],
    )
    assert_report_rows(
        audiences.compute_hub_overlaps(cities_df, [("X", "A"), ("Z", "absent")]),
        [("X", "B", "X", "A", 2, 0.4, "b, c"), ("Y", "C", "X", "A", 1, 0.25, "a")],
    )


@scenario
def test_writing_alert_requires_three_stories_and_low_p_value(world):
    window_start = datetime(2024, 3, 1)
    before_window = datetime(2024, 2, 29, 23, 59)
    rows = (
        [("surge", window_start)] * 3
        + [("surge", before_window), ("gone", before_window)]
        + [("new", window_start)] * 2
    )
    rows += [("usual", window_start)] * 3 + [("usual", before_window)] * 14
    keywords_df = make_df(world.spark, "token string, published_at timestamp_ntz", rows)

    def prob_at_least_three(mean: float) -> float:
        return 1 - math.exp(-mean) * (1 + mean + mean**2 / 2)

    assert_report_rows(
        alerts.detect_writing_alerts(keywords_df, date(2024, 3, 2)),
        [
            ("surge", 3, 1, 1 / 14, prob_at_least_three(1 / 14), True),
            ("usual", 3, 14, 1.0, prob_at_least_three(1), False),
            ("new", 2, 0, 0.0, 1e-12, False),
        ],
    )


@scenario
def test_tfidf_is_smoothed_and_zero_for_term_in_every_story(world):
    counts = [("a", "all", 5), ("b", "all", 1), ("c", "all", 1), ("a", "one", 3)]
    assert_report_rows(
        corpus.with_tfidf(make_df(world.spark, COUNTS_SCHEMA, counts)).filter(
            "story_id = 'a'"
        ),
        [("a", "all", 5, 3, 0.0), ("a", "one", 3, 1, 3 * math.log(4 / 2))],
    )


@scenario
def test_word_cloud_weights_terms_by_story_reader_count(world):
    top_stories = [("mon", "a", 10), ("mon", "b", 2), ("tue", "b", 1)]
    stories_df = make_df(
        world.spark, "visit_date string, story_id string, readers long", top_stories
    )
    counts = [
        ("a", "x", 1),
        ("b", "x", 5),
        ("a", "z", 1),
        ("b", "y", 5),
        ("c", "z", 99),
    ]
    assert_report_rows(
        corpus.build_word_clouds(
            stories_df, make_df(world.spark, COUNTS_SCHEMA, counts), limit=2
        ),
        [
            ("mon", "x", 20, 2, 1.0),
            ("mon", "y", 10, 1, 0.5),
            ("tue", "x", 5, 1, 1.0),
            ("tue", "y", 5, 1, 1.0),
        ],
    )


@scenario
def test_coherence_handles_full_partial_and_zero_cooccurrence(world):
    texts = {"a": "pqxy", "b": "pqx", "c": "pqz", "d": "pq"}
    counts_df = make_df(
        world.spark, COUNTS_SCHEMA, [(s, term, 7) for s in texts for term in texts[s]]
    )
    topic_terms = [
        (1, 1, "p"),
        (1, 2, "q"),
        (2, 1, "x"),
        (2, 2, "y"),
        (2, 3, "z"),
        (3, 1, "p"),
    ]
    assert_report_rows(
        compute_term_coherence(
            make_df(world.spark, "topic int, term_rank int, term string", topic_terms),
            counts_df,
        ),
        [
            (1, 1, 2, "p", "q", 4, 4, 4, 1.0, 1.0),
            (2, 1, 2, "x", "y", 2, 1, 1, 0.5, -0.5),
            (2, 1, 3, "x", "z", 2, 1, 0, -1.0, -0.5),
            (2, 2, 3, "y", "z", 1, 1, 0, -1.0, -0.5),
        ],
    )


@scenario
def test_keyword_refresh_handles_added_and_removed_stop_words(world):
    stories = [
        story("a", "aaa bbb ccc ddd eee fff ggg"),
        story("b", "bbb"),
        story("c", "zzz"),
    ]
    metadata_df = world.inputs(story_metadata=stories).metadata
    empty_df, extended_df = (
        make_df(world.spark, "word string", words) for words in ([], [["bbb"], [None]])
    )
    world.store.overwrite(tables.KEYWORDS, get_current_keywords(metadata_df, empty_df))
    transitions = [
        (empty_df, extended_df, "removed", "added"),
        (extended_df, empty_df, "added", "removed"),
    ]
    for (
        old_stop_list,
        new_stop_list,
        stop_word_change,
        replacement_change,
    ) in transitions:
        assert_report_rows(
            refresh_keywords(world.store, metadata_df, old_stop_list, new_stop_list),
            [
                ("a", "bbb", stop_word_change, 1, 2),
                ("a", "ggg", replacement_change, 1, 6),
                ("b", "bbb", stop_word_change, 1, 1),
            ],
        )
    assert len(world.stored(tables.KEYWORDS, "token")) == 8
