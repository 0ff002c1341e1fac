"""Tests for model quality and edge cases."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from storytide.models import topics
from storytide.models.blocks import story_blocks
from storytide.models.clusters import cluster_stories
from storytide.models.inference import exp_digamma
from storytide.models.single_story import (
    heaviest_term_places,
    own_topics,
    textrank_scores,
)
from storytide.models.sites import SMOOTHING, predict_sites
from storytide.models.topics import TopicModel
from storytide.operators.joins import semi_join, anti_join
from storytide.operators.stories import get_current_labels
from storytide.operators.terms import get_current_term_counts
from storytide.sources.inputs import Inputs
from storytide.sources.scratch import materialize
from tests.compare import assert_same_rows, get_physical_plan, rows_of, run_concurrently
from tests.made_up import make_df

COUNTS_SCHEMA = "story_id string, term string, occurrences long"


@pytest.fixture(scope="module")
def inputs(spark, medium_sample):
    return Inputs(spark, medium_sample)


@pytest.fixture(scope="module")
def sites(inputs):
    return materialize(get_current_labels(inputs.metadata, "primary_site").dropna())


@pytest.fixture(scope="module")
def counts(inputs):
    return materialize(get_current_term_counts(inputs.metadata, inputs.stop_list))


@pytest.fixture(scope="module")
def fitted(spark, inputs, counts, sites, tmp_path_factory):
    """Run the shared model fits concurrently and return a function that gets a result by name."""
    train_df = materialize(semi_join(counts, inputs.body_history, "story_id"))
    holdout_df = materialize(anti_join(counts, inputs.body_history, "story_id"))
    model_path = str(tmp_path_factory.mktemp("model"))
    empty_df = make_df(spark, COUNTS_SCHEMA, [])
    duplicates_df = make_df(
        spark, COUNTS_SCHEMA, [(f"s{n}", f"term{min(n, 3)}", 1) for n in range(60)]
    )

    def fit_model_versions():
        model = TopicModel.fit(train_df)
        model.save(model_path)
        reloaded = TopicModel.load(spark, model_path)
        return model, reloaded, reloaded.update(holdout_df), holdout_df

    def repartition_counts(num_partitions: int):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        session.conf.set(
            "spark.sql.execution.arrow.maxRecordsPerBatch", 9000 // num_partitions
        )
        df = session.read.parquet(*counts.inputFiles()).repartition(num_partitions)
        return materialize(df)

    futures = run_concurrently(
        {
            "versions": fit_model_versions,
            "topics": lambda: TopicModel.fit(repartition_counts(1)),
            "topics in many tasks": lambda: TopicModel.fit(repartition_counts(5)),
            "sites": lambda: predict_sites(train_df, sites, holdout_df).collect(),
            "clusters": lambda: cluster_stories(repartition_counts(1)).collect(),
            "clusters in many tasks": lambda: cluster_stories(
                repartition_counts(5)
            ).collect(),
            "clusters of copies": lambda: cluster_stories(duplicates_df).collect(),
            "untrained": lambda: (
                topics.classify_stories(
                    TopicModel.fit(empty_df), duplicates_df
                ).collect(),
                predict_sites(empty_df, sites, duplicates_df).collect(),
                topics.compare_topic_counts(empty_df, duplicates_df).collect(),
                cluster_stories(empty_df).collect(),
            ),
        }
    )
    return lambda name: futures[name].result()


def compute_term_probabilities(
    model: TopicModel, counts
) -> dict[tuple[str, str], tuple[float, int]]:
    """Map each story and in-vocabulary term to (topic shares dot term weights, occurrences)."""
    weights = dict(model.weights().collect())
    shares = {row.story_id: row.shares for row in model.shares(counts).collect()}
    in_vocab_rows = [row for row in counts.collect() if row.term in weights]
    return {
        (story_id, term): (np.dot(shares[story_id], weights[term]), n)
        for story_id, term, n in in_vocab_rows
    }


def compute_gain_over_baseline(groups: dict[str, int], sites) -> float:
    """Return the accuracy of each group's majority site minus the majority-class baseline."""
    site_counts_by_group = defaultdict(Counter)
    for story_id, site in sites.collect():
        if story_id in groups:
            site_counts_by_group[groups[story_id]][site] += 1
    site_totals = sum(site_counts_by_group.values(), Counter())
    num_correct = sum(
        max(site_counts.values()) for site_counts in site_counts_by_group.values()
    )
    return (num_correct - max(site_totals.values())) / site_totals.total()


def test_saved_topic_model_groups_unseen_stories_by_site(fitted, sites):
    *models, _, holdout_df = fitted("versions")
    original, reloaded = (
        rows_of(topics.classify_stories(model, holdout_df)) for model in models
    )
    assert original == reloaded
    assert (
        compute_gain_over_baseline(
            {story_id: topic for story_id, topic, *_ in reloaded}, sites
        )
        > 0.15
    )


def test_term_weights_are_positive_and_topic_counts_sum_to_occurrences(
    fitted, counts, sites
):
    model = fitted("topics")
    occurrences = dict(counts.groupBy("term").sum().collect())
    assert {row.term: sum(row[1:]) for row in model.terms.collect()} == pytest.approx(
        occurrences
    )
    weights = np.array([row.weights for row in model.weights().collect()])
    assert weights.min() > 0 and weights.sum(axis=0) == pytest.approx(np.ones(4))
    dominant_topics = {
        row.story_id: np.argmax(row.shares) for row in model.shares(counts).collect()
    }
    assert compute_gain_over_baseline(dominant_topics, sites) > 0.15


def test_fits_are_bitwise_identical_across_partition_counts(fitted):
    single_task = fitted("topics")
    multi_task = fitted("topics in many tasks")
    assert single_task.stories >= 400 and len(multi_task.terms.inputFiles()) > len(
        single_task.terms.inputFiles()
    )
    assert rows_of(single_task.weights()) == rows_of(multi_task.weights())
    assert sorted(fitted("clusters")) == sorted(fitted("clusters in many tasks"))


def test_training_iteration_shuffles_block_terms_but_not_story_counts(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    counts_df = session.range(200_000).selectExpr(
        "string(id div 50) story_id",
        "string(id % 50 + id div 50 % 7 * 20) term",
        "1L occurrences",
    )
    model = TopicModel.fit(counts_df)
    assert len(list(tmp_path.glob("*/*"))) == 1

    with story_blocks(counts_df, 200_000) as blocks:
        assignments_df = model.assignments(blocks)
        assert len(assignments_df.collect()) == blocks.terms.count() < 200_000 / 100
        shuffle_keys = re.findall(
            r"Exchange hashpartitioning\((.*)",
            get_physical_plan(assignments_df).split("Initial")[0],
        )
    assert len(shuffle_keys) == 3 and not [
        keys for keys in shuffle_keys if "story" in keys
    ]
    assert "Bucketed: true" in get_physical_plan(assignments_df)


def test_topic_words_are_top_six_terms_by_probability(fitted, counts):
    terms_by_story = defaultdict(list)
    for (story_id, term), (probability, _) in compute_term_probabilities(
        fitted("topics"), counts
    ).items():
        terms_by_story[story_id].append((-probability, term))
    expected = [
        (story_id, rank, term, -score)
        for story_id, terms in terms_by_story.items()
        for rank, (score, term) in enumerate(sorted(terms)[:6], 1)
    ]
    actual_df = topics.likely_words(counts).select(
        "story_id", "word_rank", "token", "score"
    )
    assert_same_rows(actual_df.collect(), expected)


def test_perplexity_is_exp_of_cross_entropy_over_known_terms(fitted):
    model, *_, holdout_df = fitted("versions")
    probabilities, occurrences = zip(
        *compute_term_probabilities(model, holdout_df).values()
    )
    cross_entropy = -np.average(np.log(probabilities), weights=occurrences)
    assert model.perplexity(holdout_df) == pytest.approx(
        np.exp(cross_entropy), rel=1e-9
    )


def test_update_learns_new_terms_and_preserves_topic_ids(fitted):
    _, base_model, updated_model, holdout_df = fitted("versions")
    full_model = fitted("topics")
    assert (
        base_model.size < updated_model.size == full_model.size
        and updated_model.stories == full_model.stories
    )
    top_terms, perplexity = defaultdict(set), {}
    for row in topics.build_version_report(
        [base_model, updated_model], holdout_df
    ).collect():
        top_terms[row.model_version, row.topic].add(row.term)
        perplexity[row.model_version] = row.perplexity
    assert perplexity[2] < perplexity[1]
    for topic in range(1, 5):
        overlaps = [
            len(top_terms[2, topic] & top_terms[1, old_topic])
            for old_topic in range(1, 5)
        ]
        assert overlaps[topic - 1] == max(overlaps) > 0


def test_naive_bayes_matches_manual_calculation_and_handles_thousands_of_sites(spark):
    def predict(train_rows, labels, term):
        labels_df = make_df(spark, "story_id string, primary_site string", labels)
        test_df = make_df(
            spark, COUNTS_SCHEMA, [("new", term, 1), ("new", "unseen", 9)]
        )
        return predict_sites(
            make_df(spark, COUNTS_SCHEMA, train_rows), labels_df, test_df
        ).first()[1:]

    odds = ((np.log(2) + SMOOTHING) / SMOOTHING) ** np.log(2)
    prediction = predict([("a", "x", 1), ("b", "y", 1)], ["aA", "bB"], "y")
    assert prediction == ("B", pytest.approx(odds / (odds + 1)))
    names = list(map(str, range(5000)))
    assert predict([(n, n, 1) for n in names], zip(names, names), "4321")[0] == "4321"


def test_scores_sites_that_share_no_terms_with_story(spark):
    train_rows = [("a1", "x", 1), ("a1", "y", 9999), ("a2", "y", 9999), ("b", "z", 1)]
    labels = [("a1", "A"), ("a2", "A"), ("b", "B")]
    predictions_df = predict_sites(
        make_df(spark, COUNTS_SCHEMA, train_rows),
        make_df(spark, "story_id string, primary_site string", labels),
        make_df(spark, COUNTS_SCHEMA, [("short", "x", 1), ("strange", "unseen", 1)]),
    )
    term_weight = np.log(2)
    total_smoothing = 3 * SMOOTHING
    score_a = (
        2
        * (
            (term_weight + SMOOTHING)
            / (term_weight + 2 * np.log(10_000) + total_smoothing)
        )
        ** term_weight
    )
    score_b = (SMOOTHING / (term_weight + total_smoothing)) ** term_weight
    assert {row.story_id: row[1:] for row in predictions_df.collect()} == {
        "short": ("B", pytest.approx(score_b / (score_b + score_a))),
        "strange": ("A", pytest.approx(2 / 3)),
    }


def test_site_classifier_beats_majority_baseline_on_unseen_stories(fitted, sites):
    labels = dict(sites.collect())
    predictions = [row for row in fitted("sites") if row.story_id in labels]
    num_correct = sum(row.predicted_site == labels[row.story_id] for row in predictions)
    majority_count = max(Counter(labels[row.story_id] for row in predictions).values())
    assert (
        len(predictions) >= 200
        and (num_correct - majority_count) / len(predictions) > 0.25
    )
    assert all(0 < row.confidence <= 1 for row in predictions)


def test_clusters_are_balanced_and_align_with_sites(fitted, sites):
    clusters = {row.story_id: row.cluster_id for row in fitted("clusters")}
    sizes = Counter(clusters.values())
    assert len(sizes) == 4 and max(sizes.values()) <= 0.8 * len(clusters)
    assert compute_gain_over_baseline(clusters, sites) > 0.15


def test_four_distinct_stories_with_duplicates_form_four_clusters(fitted):
    sizes = Counter(row.cluster_id for row in fitted("clusters of copies"))
    assert sorted(sizes.values()) == [1, 1, 1, 57]


def test_empty_training_set_yields_no_predictions(fitted):
    topic_rows, site_rows, comparison_rows, cluster_rows = fitted("untrained")
    assert {row[1:] for row in topic_rows} == {(None, None, 0, 1)} and len(
        topic_rows
    ) == 60
    assert {row[1:] for row in site_rows} == {(None, None)} and len(site_rows) == 60
    assert comparison_rows == cluster_rows == []


def test_exp_digamma_matches_known_values():
    euler = np.euler_gamma
    expected = np.exp([-euler - 2 * np.log(2), -euler, 1.5 - euler])
    assert exp_digamma(np.array([0.5, 1, 3])) == pytest.approx(expected, rel=1e-5)


def test_textrank_scores_single_term_and_term_pair():
    single_scores, pair_scores = textrank_scores(
        pa.array([["a", "a"], ["b", "a", "b"]])
    ).to_pylist()
    assert single_scores == pytest.approx([0.15]) and pair_scores == pytest.approx(
        [1, 1]
    )


def test_per_story_topics_are_distributions_consistent_with_term_counts():
    stories = pa.array([[40, 9, 3, *[1] * 48], [1]])
    weights = own_topics(stories[:1])
    assert weights.sum(axis=1) == pytest.approx(np.ones(4))
    assert weights[:, 0].min() < 0.4 < weights[:, 0].max()
    top_indices, single_term_indices = heaviest_term_places(stories).to_pylist()
    assert top_indices[0] == 0 and set(single_term_indices) == {0}
    assert top_indices == list(np.argsort(-weights.T.ravel(), kind="stable")[:6] // 4)
    assert own_topics(stories[:1], topics=60).sum(axis=1) == pytest.approx(np.ones(60))


def test_per_story_results_are_independent_of_batching():
    rng = np.random.default_rng(1)
    stories = pa.array(
        [rng.zipf(1.6, size) % 40 + 1 for size in rng.integers(1, 300, 50)]
    )
    single_story_batches = [stories[n : n + 1] for n in range(len(stories))]
    assert np.array_equal(
        own_topics(stories), np.hstack([*map(own_topics, single_story_batches)])
    )
    for func in (textrank_scores, heaviest_term_places):
        assert func(stories) == pa.concat_arrays([*map(func, single_story_batches)])
