"""Keyword co-occurrence, keyword clustering and related-story lookup.

``keywords`` has one row per ``story_id`` and ``token``, and at most ``TOPIC_WORDS_LIMIT`` per story.
It is scanned several times, so pass a stored or materialized table.
"""

from __future__ import annotations

from collections.abc import Container

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    least,
    lit,
    size,
    sort_array,
    split,
    when,
)

from storytide.operators.corpus import count_distinct_stories
from storytide.operators.joins import lookup
from storytide.operators.ranking import top_n_per_group
from storytide.operators.tasks import repartition_by_workload
from storytide.operators.terms import TOPIC_WORDS_LIMIT
from storytide.sources.scratch import materialize

MIN_PAIR_STORIES = 2
MIN_SHARED_KEYWORDS = 2
RELATED_STORIES_LIMIT = 3
# Target number of keyword rows per task; a story with six keywords expands to 57 subsets.
TASK_KEYWORDS = 30_000


def generate_keyword_subsets(keywords: DataFrame, sizes: Container[int]) -> DataFrame:
    """Return one row per story and keyword ``subset`` whose ``size`` is in ``sizes``.

    A subset is encoded as its sorted tokens joined by spaces. Tokens never contain spaces.
    """
    token_lists = keywords.groupBy("story_id").agg(
        sort_array(collect_list("token")).alias("tokens")
    )
    masks = ", ".join(
        str(mask) for mask in range(2**TOPIC_WORDS_LIMIT) if mask.bit_count() in sizes
    )
    token_exprs = ", ".join(
        f"if(bit_get(mask, {n}) = 1, tokens[{n}], null)"
        for n in range(TOPIC_WORDS_LIMIT)
    )
    return (
        token_lists.selectExpr("*", f"explode(array({masks})) AS mask")
        .filter("mask < shiftleft(1, size(tokens))")
        .selectExpr(
            "story_id",
            f"concat_ws(' ', {token_exprs}) AS subset",
            "bit_count(mask) AS size",
        )
    )


def compute_keyword_pairs(keywords: DataFrame) -> DataFrame:
    """Return co-occurring keyword pairs with their ``jaccard`` similarity and ``lift``."""
    pairs = (
        generate_keyword_subsets(keywords, [2])
        .groupBy("subset")
        .agg(count("*").alias("stories"))
        .filter(col("stories") >= MIN_PAIR_STORIES)
        .withColumn("pair", split("subset", " "))
        .selectExpr("pair[0] AS token_a", "pair[1] AS token_b", "stories")
    )
    token_counts = keywords.groupBy("token").count()
    for side in "ab":
        pairs = lookup(
            pairs,
            token_counts.toDF(f"token_{side}", f"stories_{side}"),
            [f"token_{side}"],
        )
    n_ab, n_a, n_b = (
        col(name).cast("double") for name in ("stories", "stories_a", "stories_b")
    )
    return pairs.withColumns(
        {
            "jaccard": n_ab / (n_a + n_b - n_ab),
            "lift": n_ab * count_distinct_stories(keywords) / (n_a * n_b),
        }
    )


def find_related_stories(
    keywords: DataFrame, limit: int = RELATED_STORIES_LIMIT
) -> DataFrame:
    """Return each story's top matches by shared keyword count, breaking ties by smaller id.

    Comparing all stories that share a keyword would be quadratic. Instead, each keyword subset
    contributes its ``limit + 1`` smallest story ids as candidates. The result is still exact: a
    story pruned from a shared subset is outranked by ``limit`` others that share at least as many
    keywords.
    """
    keyword_count = keywords.count()
    by_story = repartition_by_workload(
        keywords, keyword_count, TASK_KEYWORDS, "story_id"
    )
    subsets = generate_keyword_subsets(
        by_story, range(MIN_SHARED_KEYWORDS, TOPIC_WORDS_LIMIT + 1)
    )
    subset_candidates = (
        top_n_per_group(subsets, ["subset"], ["story_id"], limit + 1, "place")
        .groupBy("subset")
        .agg(collect_list("story_id").alias("nominees"))
        .filter(size("nominees") > 1)
    )
    story_candidates = lookup(subsets, subset_candidates, ["subset"]).drop("subset")
    candidate_pairs = (
        repartition_by_workload(
            story_candidates, keyword_count, TASK_KEYWORDS, "story_id"
        )
        .withColumn("related_story_id", explode("nominees"))
        .filter("related_story_id != story_id")
        .groupBy("story_id", "related_story_id")
        .agg(F.max("size").alias("shared_keywords"))
    )
    match_order = [desc("shared_keywords"), "related_story_id"]
    top_matches = top_n_per_group(
        candidate_pairs, ["story_id"], match_order, limit, "match_rank"
    )
    return top_matches.select(
        "story_id", "match_rank", "related_story_id", "shared_keywords"
    )


def cluster_keywords(keywords: DataFrame) -> DataFrame:
    """Link each keyword to its nearest neighbor (``partner``) and label the connected components."""
    edges = compute_keyword_pairs(keywords).selectExpr(
        "stack(2, token_a, token_b, token_b, token_a) AS (token, partner)", "jaccard"
    )
    nearest = top_n_per_group(
        edges, ["token"], [desc("jaccard"), "partner"], 1, "place"
    )
    members = resolve_partner_roots(nearest.select("token", "partner"))
    clusters = members.groupBy("root").agg(
        F.min("token").alias("group_label"), count("*").alias("group_size")
    )
    labeled = lookup(members, clusters, ["root"])
    return lookup(
        keywords.select("token").distinct(), labeled, ["token"], "left"
    ).select(
        "token",
        "partner",
        coalesce("group_label", "token").alias("group_label"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def resolve_partner_roots(edges: DataFrame) -> DataFrame:
    """Add the component ``root`` to each ``token`` -> ``partner`` edge, using pointer jumping.

    Similarity is symmetric and ties are broken consistently, so every path ends in a pair of mutual
    nearest neighbors; the smaller token is the root. Each iteration doubles the distance covered,
    so a path of n tokens takes log2(n) iterations.
    """
    edges = materialize(edges)
    two_hop = lookup(edges, edges.toDF("partner", "answer"), ["partner"])
    is_mutual = col("answer") == col("token")
    root = when(is_mutual, least("token", "partner")).otherwise(col("answer"))
    paths = two_hop.select(
        "token", "partner", root.alias("root"), is_mutual.alias("ended")
    )
    while True:
        next_hops = paths.selectExpr("token AS root", "root AS next_root", "ended")
        joined = lookup(paths.drop("ended"), next_hops, ["root"])
        paths = materialize(
            joined.selectExpr("token", "partner", "next_root AS root", "ended")
        )
        if paths.filter("NOT ended").isEmpty():
            return paths.drop("ended")
