"""Exact Jaccard similarity self-join of documents on their word shingles.

Candidate pairs are found in R-trees of count vectors and verified against the shingle sets; see
``count_tree``. A single tree over all documents would not fit in a task, so the job first
partitions them without losing any similar pair:

1. Identical sets are deduplicated into one node.
2. Sets with enough unique signatures cannot match any other set and are pruned.
3. Sets that share one of their rarest signatures are grouped into a neighbourhood.
4. Each neighbourhood is sorted by set size and split into pages, subtrees that fit in a task. Each
   page is self-joined. Then only the sets outside the neighbourhood's largest component (flagged
   ``stray``) are used to query its other pages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    first,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from storytide.llm.components import find_connected_components
from storytide.llm.count_tree import (
    DIMENSIONS,
    TreeJoin,
    count_vector,
    meets_jaccard_threshold,
)
from storytide.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_id,
    text_hash,
    text_or_empty,
)
from storytide.llm.shingle_sets import (
    PARTITION_SIGNATURES_DDL,
    PARTITION_SIGNATURES_TYPE,
    cuts,
    compute_shingle_sets,
)
from storytide.llm.word_arrays import iter_text_slices
from storytide.operators.joins import semi_join, lookup
from storytide.operators.ranking import with_row_number
from storytide.operators.sieve import BloomFilter
from storytide.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

MAX_SETS_PER_PAGE = 512
MAX_SHINGLES_PER_PAGE = 1 << 20
# Fraction of each page copied to the previous one, to connect near-duplicate clusters across pages.
PAGE_OVERLAP = 1 / 16

PAGE = ("neighbourhood", "stray", "page")


class SimilarPairs(NamedTuple):
    """Similar pairs of equivalence classes, where a class holds rows with identical shingle sets.

    ``members`` maps each row's ``doc_id`` to ``class_id``, the smallest id in its class. ``links``
    has one row per similar pair: ``class_id``, a greater ``other_id``, and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def cluster_similar_documents(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    max_sets_per_page: int = MAX_SETS_PER_PAGE,
) -> DataFrame:
    """Cluster rows into components connected by a Jaccard similarity of at least ``min_percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``component_size`` for each row. Shingles are compared by their 64-bit hashes.

    Null and blank texts have no shingles and match nothing; long texts are not truncated. The
    threshold is inclusive. Duplicate rows are each counted and returned. Null ids are kept, but
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input gives an empty result.
    """
    summaries, nodes, sets = _deduplicate_shingle_sets(
        documents, shingle_words, min_percent
    )
    roots = _cluster_neighbourhoods(
        sets, _assign_neighbourhoods(sets), min_percent, max_sets_per_page
    )

    set_labels = _add_component_labels(nodes, roots).select("set_digest", "label")
    members = lookup(summaries.drop("cuts"), set_labels, ["set_digest"], "left")
    component_stats = members.groupBy("label").agg(
        F.min("doc_id").alias("least"), count("*").alias("n")
    )
    return lookup(members, component_stats, ["label"]).selectExpr(
        "doc_id",
        "n_shingles",
        "if(label IS NULL, doc_id, least) AS component_id",
        "if(label IS NULL, 1, n) AS component_size",
    )


def find_similar_pairs(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    max_sets_per_page: int = MAX_SETS_PER_PAGE,
) -> SimilarPairs:
    """Return all similar pairs. See ``cluster_similar_documents`` for edge-case handling.

    The pair count is quadratic in the size of a near-duplicate cluster, so prefer clustering when
    the components are enough.
    """

    def build_pairs_table(tree_join: TreeJoin, labels: np.ndarray) -> pa.Table:
        left, right, intersection_sizes, union_sizes = tree_join.pairs()
        return pa.table(
            {
                "node": labels[left],
                "other": labels[right],
                "share": intersection_sizes / union_sizes,
            }
        )

    summaries, nodes, sets = _deduplicate_shingle_sets(
        documents, shingle_words, min_percent
    )
    singletons = _assign_neighbourhoods(sets).selectExpr(
        "*", "node AS label", "true AS stray"
    )
    assignments = _replicate_to_page_pairs(
        singletons, sets, min_percent, max_sets_per_page
    )
    edges = _run_tree_join(
        assignments,
        sets,
        min_percent,
        build_pairs_table,
        "node long, other long, share double",
    )

    class_ids = (
        summaries.groupBy("set_digest")
        .agg(F.min("doc_id").alias("name"))
        .join(nodes, "set_digest")
    )
    for endpoint in ("node", "other"):
        edges = lookup(
            edges,
            class_ids.select("node", "name").toDF(endpoint, f"{endpoint}_name"),
            [endpoint],
        )
    sorted_ids = sort_array(array("node_name", "other_name"))
    members = lookup(
        summaries, class_ids.select("set_digest", "name"), ["set_digest"], "left"
    )
    return SimilarPairs(
        members.selectExpr("doc_id", "coalesce(name, doc_id) AS class_id"),
        edges.select(sorted_ids[0], sorted_ids[1], "share").toDF(
            "class_id", "other_id", "similarity"
        ),
    )


def _deduplicate_shingle_sets(
    documents: DataFrame, shingle_words: int, min_percent: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row summaries, one node per distinct non-empty set, and the candidate sets."""
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "the similarity must be 1 to 100 percent, and a shingle needs a word"
        )
    texts = documents.select(document_id(), text_hash(), text_or_empty().alias("text"))
    summaries = materialize(_summarize_shingle_sets(texts, shingle_words, min_percent))
    nodes = materialize(
        summaries.filter("n_shingles > 0")
        .groupBy("set_digest")
        .agg(F.min(struct("node", *DOCUMENT_KEY_COLUMNS)).alias("first"))
        .select("set_digest", "first.*")
    )
    candidates = materialize(
        semi_join(nodes, _find_candidate_nodes(summaries), "node").drop("set_digest")
    )
    prefiltered = texts.filter(
        BloomFilter.of(candidates, "text_hash").may_hold(col("text_hash"))
    )
    candidate_texts = (
        lookup(prefiltered, candidates, DOCUMENT_KEY_COLUMNS)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return (
        summaries,
        nodes,
        materialize(_build_shingle_sets(candidate_texts, shingle_words, min_percent)),
    )


def _summarize_shingle_sets(
    texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Return each row's set size, digest and partition signatures, with a unique ``node`` id."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, "text"):
            sets = compute_shingle_sets(batch["text"], shingle_words)
            columns = {
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "set_digest": pa.array(map(xxh3_128_digest, sets), pa.binary()),
                "cuts": pa.array(
                    [cuts(elements, min_percent) for elements in sets],
                    PARTITION_SIGNATURES_TYPE,
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in DOCUMENT_KEY_COLUMNS} | columns
            )

    schema = f"doc_id long, text_hash long, n_shingles long, set_digest binary, cuts {PARTITION_SIGNATURES_DDL}"
    return texts.mapInArrow(summarize_batches, schema).withColumn(
        "node", monotonically_increasing_id()
    )


def _build_shingle_sets(
    texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, "text"):
            sets = compute_shingle_sets(batch["text"], shingle_words)
            columns = {
                "size": pa.array(map(len, sets), pa.int64()),
                "elements": pa.array(
                    [elements.tobytes() for elements in sets], pa.binary()
                ),
                "point": pa.array(map(count_vector, sets), pa.list_(pa.int32())),
                "cuts": pa.array(
                    [cuts(elements, min_percent) for elements in sets],
                    PARTITION_SIGNATURES_TYPE,
                ),
            }
            yield pa.record_batch({"node": batch["node"]} | columns)

    schema = f"node long, size long, elements binary, point array<int>, cuts {PARTITION_SIGNATURES_DDL}"
    return texts.mapInArrow(shingle_batches, schema)


def _explode_signatures(sets: DataFrame) -> DataFrame:
    exploded = sets.selectExpr("node", "posexplode(cuts) AS (cut, parts)")
    return exploded.selectExpr(
        "node", "cut", "parts.needed", "explode(parts.signatures) signature"
    )


def _find_candidate_nodes(summaries: DataFrame) -> DataFrame:
    """Return the nodes with too few unique signatures to rule out a similar set."""
    distinct_sets = summaries.groupBy("set_digest").agg(
        F.min("node").alias("node"), first("cuts").alias("cuts")
    )
    owner_aggs = [F.min(column).alias(column) for column in ("node", "cut")]
    frequencies = (
        _explode_signatures(distinct_sets)
        .groupBy("signature")
        .agg(count("*").alias("sets"), *owner_aggs)
    )
    unique_signatures = frequencies.filter("sets = 1").selectExpr(
        "node", "cut", "-1 AS missing"
    )
    required_counts = summaries.selectExpr(
        "node", "posexplode(cuts.needed) AS (cut, missing)"
    )
    deficits = (
        required_counts.union(unique_signatures)
        .groupBy("node", "cut")
        .agg(F.sum("missing").alias("missing"))
    )
    return deficits.filter("missing > 0")


def _assign_neighbourhoods(sets: DataFrame) -> DataFrame:
    """Return ``node``, ``size`` and ``neighbourhood`` for each set that may match another."""
    signatures = _explode_signatures(sets)
    with_counts = lookup(
        signatures, signatures.groupBy("signature").count(), ["signature"]
    )
    rarity_rank = row_number().over(
        Window.partitionBy("node", "cut").orderBy("count", "signature")
    )
    rarest = with_counts.withColumn("place", rarity_rank).filter(
        "place <= needed AND count > 1"
    )
    rarest = materialize(rarest.select("signature", "node"))
    hubs = rarest.groupBy("signature").agg(F.min("node").alias("hub"))
    roots = find_connected_components(
        lookup(rarest, hubs, ["signature"]).select("node", "hub")
    )
    members = roots.union(roots.select("root", "root").distinct()).toDF(
        "node", "neighbourhood"
    )
    return materialize(members.join(sets.select("node", "size"), "node"))


def _cluster_neighbourhoods(
    sets: DataFrame, members: DataFrame, min_percent: int, max_sets_per_page: int
) -> DataFrame:
    """Return the connected components of the similar pairs within each neighbourhood."""
    paged = _assign_pages(
        members.selectExpr("*", "node AS label", "true AS stray"), max_sets_per_page
    )
    overlap = paged.filter(f"page > 0 AND place < capacity * {PAGE_OVERLAP}")
    assignments = paged.union(overlap.withColumn("page", col("page") - 1)).selectExpr(
        "struct(neighbourhood, page) AS meeting",
        "node",
        "label",
        "true asking",
        "true indexed",
    )
    roots = find_connected_components(
        _find_spanning_edges(assignments, sets, min_percent)
    )

    labelled = _add_component_labels(
        semi_join(members, overlap, "neighbourhood"), roots
    )
    component_sizes = (
        labelled.groupBy("neighbourhood", "label").count().groupBy("neighbourhood")
    )
    largest_label = F.max(struct("count", "label"))["label"].alias("main")
    disconnected = materialize(
        component_sizes.agg(largest_label, count("*").alias("groups")).filter(
            "groups > 1"
        )
    )
    if disconnected.isEmpty():
        return roots
    flagged = lookup(labelled, disconnected, ["neighbourhood"]).selectExpr(
        "*", "label != main AS stray"
    )
    assignments = _replicate_to_page_pairs(
        materialize(flagged), sets, min_percent, max_sets_per_page
    )
    return find_connected_components(
        roots.union(_find_spanning_edges(assignments, sets, min_percent))
    )


def _replicate_to_page_pairs(
    members: DataFrame, sets: DataFrame, min_percent: int, max_sets_per_page: int
) -> DataFrame:
    """Replicate each member once per candidate page pair that includes its page."""
    paged = materialize(_assign_pages(members, max_sets_per_page))
    points = paged.join(sets.select("node", "point"), "node")
    return paged.join(
        materialize(_find_candidate_page_pairs(points, min_percent)), list(PAGE)
    )


def _add_component_labels(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(roots, "node", "left")
    return joined.withColumn("label", coalesce("root", "node")).drop("root")


def _assign_pages(members: DataFrame, max_sets_per_page: int) -> DataFrame:
    """Add each set's ``page``, its offset in the page (``place``), and the page ``capacity``."""
    partition_keys = ["neighbourhood", "stray"]
    capacity = expr(
        f"least({max_sets_per_page}, greatest({MAX_SHINGLES_PER_PAGE} div max(size), 1)) capacity"
    )
    numbered = with_row_number(members, partition_keys, ["size", "node"], "number")
    with_capacity = lookup(
        numbered, members.groupBy(*partition_keys).agg(capacity), partition_keys
    )
    return with_capacity.selectExpr(
        "*", "(number - 1) div capacity page", "(number - 1) % capacity place"
    )


def _find_candidate_page_pairs(paged: DataFrame, min_percent: int) -> DataFrame:
    """Pair each ``stray`` page with the pages that bounding-box pruning cannot rule out.

    Returns one row per page in each pair, with the pair's key in ``meeting``. ``asking`` marks the
    query side and ``indexed`` the index side.
    """
    upper_bounds = array(*(F.max(col("point")[axis]) for axis in range(DIMENSIONS)))
    bounding_boxes = paged.groupBy(*PAGE).agg(
        upper_bounds.alias("upper"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
        when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
    )
    minima = zip_with("a.upper", "b.upper", lambda left, right: least(left, right))
    minima_sum = aggregate(minima, lit(0).cast("long"), lambda acc, x: acc + x)
    max_intersection = least(minima_sum, "a.most", "b.most")
    page_pairs = (
        bounding_boxes.filter("stray")
        .alias("a")
        .join(bounding_boxes.alias("b"), "neighbourhood")
        .filter(
            "(a.page <= b.page OR NOT b.stray) AND (a.only_label = b.only_label) IS NOT TRUE"
        )
        .filter(
            meets_jaccard_threshold(
                max_intersection, col("a.least"), col("b.least"), min_percent
            )
        )
    )
    pair_sides = page_pairs.selectExpr(
        "neighbourhood",
        "struct(neighbourhood, a.page AS asking_page, b.stray, b.page) AS meeting",
        "stack(2, a.stray, a.page, true, b.stray, b.page, false) AS (stray, page, asks)",
    )
    role_aggs = [bool_or("asks").alias("asking"), (~bool_and("asks")).alias("indexed")]
    return pair_sides.groupBy("meeting", *PAGE).agg(*role_aggs)


def _find_spanning_edges(
    assignments: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return label edges with the same connectivity as all similar pairs in each page pair."""

    def build_edges_table(tree_join: TreeJoin, labels: np.ndarray) -> pa.Table:
        merged_labels = tree_join.merged(labels)
        return pa.table({"label": labels, "merged": merged_labels}).filter(
            labels != merged_labels
        )

    return _run_tree_join(
        assignments, sets, min_percent, build_edges_table, "label long, merged long"
    )


def _run_tree_join(
    assignments: DataFrame,
    sets: DataFrame,
    min_percent: int,
    build_result: Callable[[TreeJoin, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    def join_group(group: pa.Table) -> pa.Table:
        elements = [
            np.frombuffer(value, np.uint64) for value in group["elements"].to_pylist()
        ]
        labels, is_query, is_indexed = (
            group[name].to_numpy() for name in ("label", "asking", "indexed")
        )
        return build_result(
            TreeJoin(elements, is_query, is_indexed, min_percent), labels
        )

    projected = assignments.select("meeting", "node", "label", "asking", "indexed")
    grouped = projected.join(sets.select("node", "elements"), "node").groupBy("meeting")
    return grouped.applyInArrow(join_group, schema)
