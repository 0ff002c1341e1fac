"""Queries that fit models on story text. Production history is the training set; other stories are new."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storytide.models import topics
from storytide.models.clusters import cluster_stories
from storytide.models.coherence import compute_term_coherence
from storytide.models.single_story import (
    extract_textrank_keywords,
    summarize_single_story_topics,
)
from storytide.models.sites import predict_sites
from storytide.operators.stories import get_current_labels, get_current_versions
from storytide.operators.terms import (
    extract_body_tokens,
    get_current_term_counts,
    filter_terms,
    term_counts,
)
from storytide.sources import tables
from storytide.sources.inputs import Inputs
from storytide.sources.scratch import materialize, scratch_folder
from storytide.sources.store import Store


def corpus_topic_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-weighted terms per topic from a four-topic model of all stories."""
    return _fit_top_terms(_materialize_term_counts(Inputs(spark, folder)))


def topic_coherence(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often the top terms of each fitted topic co-occur in the same stories."""
    counts = _materialize_term_counts(Inputs(spark, folder))
    return compute_term_coherence(_fit_top_terms(counts), counts)


def story_topic_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return each story's topic distribution under a four-topic model of all stories."""
    return topics.compute_topic_mixtures(
        _materialize_term_counts(Inputs(spark, folder))
    )


def topic_model_score_new(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the dominant topic of each new story using a trained, saved and reloaded model."""
    training_counts, new_counts = _split_training_and_new(Inputs(spark, folder))
    return topics.classify_stories(
        _save_and_reload(topics.TopicModel.fit(training_counts)), new_counts
    )


def topic_model_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top terms of a saved topic model before and after updating it with new stories."""
    training_counts, new_counts = _split_training_and_new(Inputs(spark, folder))
    base_model = _save_and_reload(topics.TopicModel.fit(training_counts))
    updated_model = _save_and_reload(base_model.update(new_counts))
    report = topics.build_version_report([base_model, updated_model], new_counts)
    return report if 0 < base_model.stories < updated_model.stories else report.limit(0)


def topic_count_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Compare models with two, four and eight topics, using new stories as the holdout set."""
    return topics.compare_topic_counts(*_split_training_and_new(Inputs(spark, folder)))


def site_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the site predicted from each new story's text alongside the editor-assigned site."""
    inputs = Inputs(spark, folder)
    training_counts, new_counts = _split_training_and_new(inputs)
    sites = get_current_labels(inputs.metadata, "primary_site")
    return sites.join(predict_sites(training_counts, sites, new_counts), "story_id")


def story_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group all stories into four clusters by TF-IDF similarity, as an alternative to the topic model."""
    return cluster_stories(_materialize_term_counts(Inputs(spark, folder)))


def per_story_topic_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top words from a separate four-topic model fitted on each story."""
    inputs = Inputs(spark, folder)
    return summarize_single_story_topics(
        get_current_term_counts(inputs.metadata, inputs.stop_list)
    )


def textrank_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return each story's top six terms by TextRank centrality in its word co-occurrence graph."""
    inputs = Inputs(spark, folder)
    tokens = extract_body_tokens(
        get_current_versions(inputs.metadata), inputs.stop_list
    )
    return extract_textrank_keywords(filter_terms(tokens))


def _fit_top_terms(counts: DataFrame) -> DataFrame:
    store = Store.in_scratch(counts.sparkSession)
    store.overwrite(
        tables.TOPIC_WEIGHTS,
        topics.get_topic_term_weights(topics.TopicModel.fit(counts)),
    )
    return topics.get_top_terms(store.read(tables.TOPIC_WEIGHTS))


def _save_and_reload(model: topics.TopicModel) -> topics.TopicModel:
    spark = model.terms.sparkSession
    model.save(model_path := scratch_folder(spark, "model"))
    return topics.TopicModel.load(spark, model_path)


def _materialize_term_counts(inputs: Inputs) -> DataFrame:
    return materialize(get_current_term_counts(inputs.metadata, inputs.stop_list))


def _split_training_and_new(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    stored_ids = inputs.body_history.selectExpr("story_id", "true AS stored").distinct()
    stories = get_current_versions(inputs.metadata).join(stored_ids, "story_id", "left")
    counts = materialize(term_counts(stories, inputs.stop_list, ["story_id", "stored"]))
    return counts.filter("stored").drop("stored"), counts.filter("stored IS NULL").drop(
        "stored"
    )
