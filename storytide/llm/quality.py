"""Document quality scoring with a sparse rule ensemble (Friedman and Popescu, 2008).

A random forest of shallow trees is trained on text statistics. Every root-to-node path becomes a
rule, a lasso logistic regression selects and weights a few of them, and those compile into one
column expression. Scoring needs no shuffle or Python UDF, and the model is interpretable.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, exp, expr

from storytide.llm.documents import document_id, presample_by_hash, text_or_empty
from storytide.llm.text_statistics import compute_text_statistics
from storytide.sources.scratch import materialize, temporary_scratch

MAX_EXAMPLES = 20_000
NUM_TREES = 24
MAX_DEPTH = 3
MAX_BINS = 128
REG_PARAM = 0.001
SEED = 1234

# Matches a branch in MLlib's tree debug string; the indentation gives its depth.
BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    statistic: str
    comparison: str
    threshold: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of good quality are ``intercept`` plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics_col: str) -> Column:
        """Compile the model into an expression over the named ``compute_text_statistics`` column."""
        rules = self.weights.items()
        terms = [
            f"{weight!r}D * {_rule_indicator_sql(rule, statistics_col)}"
            for rule, weight in rules
        ]
        return 1 / (1 + exp(-expr(" + ".join([f"{self.intercept!r}D", *terms]))))

    def describe(self) -> list[str]:
        """Return the rules as readable strings, sorted by descending absolute weight."""
        return [
            f"{weight:+.2f} if "
            + " and ".join("{} {} {:.4g}".format(*condition) for condition in rule)
            for rule, weight in sorted(
                self.weights.items(), key=lambda item: -abs(item[1])
            )
        ]


@temporary_scratch()
def learn_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    penalty: float = REG_PARAM,
) -> RuleEnsemble:
    """Fit a rule ensemble to the ``quality`` (0 or 1) of each ``doc_id`` in ``labels``.

    At most ``max_examples`` labelled documents are used, sampled by a hash of their id. Labels
    with a null id or any other value are ignored; duplicate labels count once, and conflicting
    labels both count. If either class is missing, every text gets the smoothed positive rate.
    """
    # MLlib's random sampling depends on partitioning, so keep the bounded sample in one partition.
    examples = materialize(
        _sample_training_examples(documents, labels, max_examples)
    ).coalesce(1)
    num_positive, num_negative = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    rules = _fit_forest_rules(examples) if num_positive and num_negative else []
    if not rules:
        return RuleEnsemble(math.log((num_positive + 1) / (num_negative + 1)), {})

    # Collapse examples with the same label and matching rules into one row, weighted by count.
    indicators = expr(
        f"array({', '.join(_rule_indicator_sql(rule, 'statistics') for rule in rules)})"
    )
    weighted_examples = (
        examples.groupBy("label", indicators.alias("holding")).count().coalesce(1)
    )
    weighted_examples = materialize(
        weighted_examples.sortWithinPartitions("label", "holding")
    ).coalesce(1)
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1.0, standardization=False, weightCol="count"
    )
    model = lasso.fit(
        weighted_examples.withColumn("features", array_to_vector("holding"))
    )
    weights = zip(rules, model.coefficients.toArray().tolist())
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(documents: DataFrame, ensemble: RuleEnsemble) -> DataFrame:
    """Add a ``score`` between 0 and 1, and ``predicted``: 1 if the score is at least 0.5, else 0.

    The score depends only on the full text; null is scored as empty. Duplicate rows and other
    columns are preserved; existing ``score`` and ``predicted`` columns are overwritten.
    """
    # Stage the statistics in the output column, so no temporary name can collide with the input.
    with_statistics = documents.withColumn(
        "score", compute_text_statistics(text_or_empty())
    )
    scored = with_statistics.withColumn("score", ensemble.score("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def parse_tree_rules(debug_string: str, feature_names: Sequence[str]) -> list[Rule]:
    """Parse MLlib's tree debug string into the distinct paths from a root to any other node."""
    rules, path = set(), {}
    for indent, feature, comparison, threshold in BRANCH_PATTERN.findall(debug_string):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = Condition(
            feature_names[int(feature)], comparison, float(threshold)
        )
        # For the same feature and operator, the deeper condition is the tighter one.
        tightest = {
            (condition.statistic, condition.comparison): condition
            for condition in path.values()
        }
        rules.add(tuple(sorted(tightest.values())))
    return sorted(rules)


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    texts = documents.select(document_id(), text_or_empty().alias("text"))
    valid_labels = labels.filter("quality IN (0, 1)").select(
        document_id(), col("quality").alias("label")
    )
    matched_labels = valid_labels.join(
        texts.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    presampled = presample_by_hash(materialize(matched_labels), limit, "doc_id")
    sampled_labels = presampled.orderBy("draw", "label").limit(limit)
    # The second limit enforces the bound when ids are duplicated. Compute the statistics first,
    # because that limit moves all rows to a single task.
    examples = materialize(
        texts.join(broadcast(sampled_labels), "doc_id").select(
            "draw", "label", compute_text_statistics(col("text")).alias("statistics")
        )
    )
    return examples.orderBy("draw", "label", "statistics").limit(limit)


def _fit_forest_rules(examples: DataFrame) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=NUM_TREES, maxDepth=MAX_DEPTH, maxBins=MAX_BINS, seed=SEED
    )
    features = array_to_vector(array("statistics.*")).alias("features")
    model = forest.fit(examples.select("label", features))
    return parse_tree_rules(
        model.toDebugString, examples.schema["statistics"].dataType.names
    )


def _rule_indicator_sql(rule: Rule, statistics_col: str) -> str:
    """Return a SQL expression that is 1 where the rule matches and 0 otherwise."""
    conditions = (
        f"{statistics_col}.{name} {comparison} {threshold!r}D"
        for name, comparison, threshold in rule
    )
    return f"double({' AND '.join(conditions)})"
