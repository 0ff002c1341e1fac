"""Predict a story's editorial section with multinomial naive Bayes.

The model is a sparse table of observed site-term pairs, so it scales to any number of either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_distinct,
    exp,
    explode,
    expr,
    lit,
    ln,
    map_from_entries,
    pmod,
    sequence,
    sort_array,
    struct,
)

from storytide.functions.sums import deterministic_sum
from storytide.operators.joins import semi_join, lookup
from storytide.sources.scratch import materialize

SMOOTHING = 0.3
# Log-scale the counts so that one long story cannot dominate its section.
TERM_WEIGHT_EXPR = "log1p(occurrences)"
# Approximate number of sites that a story is scored against within one row.
SITES_PER_BLOCK = 64


def predict_sites(
    train_counts: DataFrame, labels: DataFrame, test_counts: DataFrame
) -> DataFrame:
    """Return ``predicted_site`` and ``confidence`` for each story in ``test_counts``.

    ``train_counts`` and ``test_counts`` are stored ``terms.term_counts`` rows. Only the non-null
    ``primary_site`` labels of training stories are used; if there are none, predictions are null.
    Every story is scored against every site, including sites that share no term with it.
    """
    examples = lookup(train_counts, labels.dropna(subset="primary_site"), ["story_id"])
    weight_sum = deterministic_sum(TERM_WEIGHT_EXPR)
    model = materialize(
        examples.groupBy("term", "primary_site").agg(weight_sum.alias("mass"))
    )
    vocabulary_size = model.select("term").distinct().count()
    if vocabulary_size == 0:
        null_predictions = [
            "string(null) AS predicted_site",
            "double(null) AS confidence",
        ]
        return test_counts.selectExpr("story_id", *null_predictions).distinct()
    sites = materialize(
        examples.groupBy("primary_site").agg(
            ln(count_distinct("story_id")).alias("prior"),
            ln(SMOOTHING / (weight_sum + SMOOTHING * vocabulary_size)).alias("unseen"),
        )
    )

    # Score each in-vocabulary term as unseen by every site, then correct the observed pairs by join.
    known_weights = (
        semi_join(test_counts, model, "term")
        .groupBy("story_id")
        .agg(weight_sum.alias("known"))
    )
    term_evidence = lookup(test_counts, model, ["term"]).selectExpr(
        "story_id",
        "primary_site",
        f"{TERM_WEIGHT_EXPR} * log1p(mass / {SMOOTHING}) AS evidence",
    )
    site_evidence = term_evidence.groupBy("story_id", "primary_site").agg(
        deterministic_sum("evidence").alias("evidence")
    )
    stories = (
        test_counts.select("story_id")
        .distinct()
        .join(known_weights, "story_id", "left")
    )
    return _select_best_sites(stories.fillna(0.0, "known"), site_evidence, sites)


def _select_best_sites(
    stories: DataFrame, evidence: DataFrame, sites: DataFrame
) -> DataFrame:
    """Find each story's best site and confidence by reducing within, then across, site blocks."""
    num_blocks = -(-sites.count() // SITES_PER_BLOCK)
    block_id = pmod(F.hash("primary_site"), lit(num_blocks)).alias("block")
    candidate_sites = collect_list(struct("primary_site", "prior", "unseen")).alias(
        "rivals"
    )
    evidence_map = map_from_entries(
        collect_list(struct("primary_site", "evidence"))
    ).alias("shown")
    scores_expr = """transform(rivals, site -> struct(
        -(site.prior + known * site.unseen + coalesce(shown[site.primary_site], 0)) AS cost,
        site.primary_site AS site,
        1D AS total
    ))"""
    best_per_block = (
        stories.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
        .join(
            evidence.groupBy("story_id", block_id).agg(evidence_map),
            ["story_id", "block"],
            "left",
        )
        .transform(
            lookup, materialize(sites.groupBy(block_id).agg(candidate_sites)), ["block"]
        )
        .select("story_id", sort_array(expr(scores_expr)).alias("ranked"))
        .select("story_id", _reduce_site_scores("ranked").alias("best"))
    )
    merged = best_per_block.groupBy("story_id").agg(
        sort_array(collect_list("best")).alias("ranked")
    )
    best_per_story = merged.select(
        "story_id", _reduce_site_scores("ranked").alias("best")
    )
    return best_per_story.selectExpr(
        "story_id", "best.site AS predicted_site", "1 / best.total confidence"
    )


def _reduce_site_scores(ranked_col: str) -> Column:
    """Return the lowest-cost entry of a sorted array.

    Its ``total`` is set to the summed probability of all entries, relative to its own.
    """
    best = col(ranked_col)[0]
    total = aggregate(
        ranked_col, lit(0.0), lambda acc, x: acc + x.total * exp(best.cost - x.cost)
    )
    return best.withField("total", total)
