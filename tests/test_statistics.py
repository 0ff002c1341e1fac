"""Test Poisson tail probabilities, alert windows and sketch-based estimates."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from storytide.functions.poisson import poisson_tail
from storytide.functions.sketches import estimate_distinct_readers, build_reader_sketch
from storytide.operators.alerts import detect_reading_alerts, topic_readers, with_alerts
from storytide.operators.audiences import estimate_trailing_reach
from storytide.operators.corpus import estimate_frequent_terms
from storytide.operators.sessions import DateRange
from tests.compare import rows_of
from tests.made_up import make_df


def reference_poisson_tail(count: int, mean: float) -> float:
    upper_bound = int(max(count, mean) + 12 * math.sqrt(mean) + 60)
    log_probs = (
        n * math.log(mean) - mean - math.lgamma(n + 1)
        for n in range(count, upper_bound)
    )
    return math.fsum(map(math.exp, log_probs))


def test_poisson_tail_is_accurate_across_wide_range_of_means(spark):
    cases = {
        (max(0, round(mean + z_score * math.sqrt(mean)) + offset), mean)
        for mean in (1e-4, 0.1, 1.0, 2.0, 7.5, 19.0, 21.0, 100.0, 746.0, 5e4, 2e6)
        for z_score in (-40, -5, -1, 0, 1, 3, 7)
        for offset in (0, 1, 3)
    }
    tail_col = poisson_tail(col("count"), col("mean"))
    cases_df = make_df(spark, "count long, mean double", cases)
    for count, mean, actual in cases_df.select("*", tail_col).collect():
        assert actual == pytest.approx(
            reference_poisson_tail(count, mean), rel=1e-8, abs=0
        )


def test_alert_requires_at_least_three_observations(spark):
    counts_df = make_df(
        spark, "observed long, expected double", [(0, 0), (2, 0), (3, 0), (99, 1)]
    )
    assert rows_of(with_alerts(counts_df).drop("expected")) == [
        (0, 1.0, False),
        (2, 1e-12, False),
        (3, 1e-12, True),
        (99, 1e-12, True),
    ]


@pytest.mark.parametrize("first_day, tested", [(1, 1), (2, 0), (3, 0)])
def test_reading_alerts_require_baseline_day_before_window(spark, first_day, tested):
    location_fields = "country string, city string"
    schema = (
        f"visit_date string, {location_fields}, story_id string, full_visitor_id string"
    )
    reads_df = make_df(
        spark,
        schema,
        [("20240303", "Japan", "Tokyo", "a", visitor_id) for visitor_id in "uvwxy"],
    )
    keywords_df = make_df(spark, "story_id string, token string", [("a", "bond")])
    date_range = DateRange(date(2024, 3, first_day), date(2024, 3, 3))
    assert (
        len(
            detect_reading_alerts(
                topic_readers(reads_df, keywords_df, date_range), date_range
            ).collect()
        )
        == tested
    )


def test_reader_estimates_are_within_tolerance_and_ignore_duplicates_and_order(spark):
    visitors_df = spark.range(200_000).selectExpr("string(id) AS full_visitor_id")
    baseline_estimate = (
        visitors_df.coalesce(1)
        .agg(estimate_distinct_readers(build_reader_sketch()))
        .first()[0]
    )
    duplicated_estimate_df = (
        visitors_df.union(visitors_df)
        .repartition(7)
        .agg(estimate_distinct_readers(build_reader_sketch()))
    )
    assert (
        baseline_estimate
        == duplicated_estimate_df.first()[0]
        == pytest.approx(200_000, rel=0.05)
    )


def test_daily_sketches_have_bounded_size_and_merge_into_weekly_reach(spark):
    days_df = make_df(
        spark, "visit_date string, first long", [("20240229", 0), ("20240306", 20_000)]
    )
    reads_df = days_df.selectExpr(
        "*", "'bond' AS token", "explode(sequence(first, first + 29999)) AS v"
    )
    sketches_df = reads_df.groupBy("token", "visit_date").agg(
        build_reader_sketch("v").alias("sketch")
    )
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 33_000
    latest_reach = rows_of(estimate_trailing_reach(sketches_df))[-1]
    assert latest_reach[2:] == pytest.approx((30_000, 30_000, 50_000), rel=0.05)


def test_frequent_terms_are_accurate_when_vocabulary_exceeds_sketch_capacity(spark):
    token_expr = """
        CASE WHEN id % 3 = 1 THEN 'hot' WHEN id % 999 = 0 THEN 'just common'
        WHEN id % 2001 = 2 THEN 'just rare' ELSE string(id) END AS token
    """
    rows = estimate_frequent_terms(
        spark.range(0, 600_000, 1, 3).selectExpr(token_expr)
    ).collect()
    actual_counts = {row.term: row.occurrences for row in rows}
    assert actual_counts == pytest.approx({"hot": 200_000, "just common": 601}, abs=300)


def test_empty_corpus_has_no_frequent_terms(spark):
    tokens_df = (
        spark.range(9).selectExpr("string(id) AS token").filter("length(token) > 2")
    )
    assert estimate_frequent_terms(tokens_df).collect() == []
