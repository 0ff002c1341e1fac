"""Detect benchmark items in a corpus, including copies with different numbers, names or units.

Only DataFrame operations are used:

1. Items and documents are converted to templates, and every sliding window is hashed.
2. Document windows are hash-joined to item windows, without shuffling the corpus.
3. Windows that match the same item at the same offset form an alignment. It is kept if its slots
   are consistent: a value repeated in the item must map to a single value in the document.
4. Nearby alignments are merged into a passage, which tolerates small edits. A long enough passage
   marks its document as contaminated.

Items with the same template that repeat values at the same positions form a family. They all pass
or fail the slot check together, so each family is aligned once, regardless of its size. A window is
aligned with every occurrence in every family that contains it. The exception is boilerplate shared
by many items, such as an instruction: it can only extend an alignment anchored by a rarer window.
Boilerplate alone is therefore not a leak, and is never joined to all the items that contain it.

Slots alone would match any table of numbers or list of names, so a template match only counts if
the family's whole passage has at least half a window of literal (non-slot) words. Windows that are
mostly slots are also indexed by their verbatim text, which is exempt from this requirement.

In title case, literal words also look like names. Such a window is hashed once for each set of
positions at which some item has actual names, with all other apparent names treated as literals.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_union,
    arrays_zip,
    bool_and,
    bool_or,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    initcap,
    inline,
    least,
    lit,
    lower,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    zip_with,
)

from storytide.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_id,
    exclude_documents,
    text_hash,
    text_or_empty,
)
from storytide.llm.expressions import let
from storytide.llm.templates import (
    NAME_PLACEHOLDER,
    PLACEHOLDER_PREFIX,
    extract_template,
)
from storytide.operators.joins import semi_join, lookup, union_by_name
from storytide.operators.sieve import MAX_WORDS, BloomFilter
from storytide.sources.scratch import materialize

PREFIX_WORDS = 3
# Minimum number of literal (non-slot) words in a template match, however short the template is.
MIN_LITERAL_WORDS = 3
BY_TEMPLATE, BY_NAMES, BY_WORDS = range(3)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for classifying a passage as a leak. Lengths are in words.

    A passage must match ``passage_words`` words, or the fraction ``item_share`` of a shorter item.
    An item shorter than a window must match in full. ``consistency`` is the minimum ratio of an
    alignment's distinct slots to its distinct slot-value pairs. A window is an anchor if it occurs
    in at most ``shared_by`` items, or if its item has no rarer window. ``sieve_words`` caps the
    size of the Bloom filters that prefilter the corpus before joins.
    """

    window_words: int = 8
    passage_words: int = 13
    item_share: float = 0.8
    consistency: float = 0.8
    shared_by: int = 3
    sieve_words: int = MAX_WORDS


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag rows whose full text contains a passage of a benchmark item (``item_id``, ``text``).

    Returns ``doc_id``, ``contaminated``, ``item_ids``, ``matched_words`` and ``reparameterized``
    (at least one slot has a different value). Families can be arbitrarily large, so ``item_ids``
    lists only the smallest id of each matching family; use ``find_leaked_items`` to get all ids.

    Null and empty documents are clean. Null and empty items match nothing, nor does an empty
    benchmark. Null item ids are omitted. Duplicate items count once; duplicate documents and
    documents with a null id are returned like any other row. Other columns are ignored.
    """
    leaks = (
        find_leaked_passages(documents, benchmark, config)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(
            sort_array(_collect_array_union("item_ids")).alias("item_ids"),
            F.sum("matched_words").alias("matched_words"),
            bool_or("reparameterized").alias("reparameterized"),
        )
    )
    return lookup(
        documents.select(document_id(), text_hash()),
        leaks,
        DOCUMENT_KEY_COLUMNS,
        "left",
    ).selectExpr(
        "doc_id",
        "matched_words IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(matched_words, 0) AS matched_words",
        "coalesce(reparameterized, false) AS reparameterized",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns."""
    leaks, _ = _find_leaks(documents, benchmark, config)
    return exclude_documents(
        documents, materialize(leaks.select(*DOCUMENT_KEY_COLUMNS))
    )


def find_leaked_passages(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per leaked passage, with 1-based ``first_word`` and ``last_word`` indices."""
    passages, family_items = _find_leaks(documents, benchmark, config)
    span_columns = [*DOCUMENT_KEY_COLUMNS, "first_word", "last_word"]
    metric_columns = ["matched_words", "reparameterized"]
    families = family_items.groupBy("family").agg(F.min("item_id").alias("item_id"))
    return (
        lookup(passages.withColumn("family", explode("families")), families, ["family"])
        .groupBy(*span_columns, *metric_columns)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .select(*span_columns, "item_ids", *metric_columns)
    )


def find_leaked_items(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the distinct leaked (``doc_id``, ``item_id``) pairs. Clean documents are omitted."""
    passages, family_items = _find_leaks(documents, benchmark, config)
    leaked = passages.select("doc_id", explode("families").alias("family")).distinct()
    return (
        lookup(leaked, family_items.dropna().distinct(), ["family"])
        .drop("family")
        .distinct()
    )


def _find_leaks(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return leaked passages with their ``families``, and the ``item_id`` to ``family`` mapping."""
    items = materialize(_prepare_benchmark_items(benchmark, config))
    item_columns = [
        "family",
        "spelling",
        "stem",
        "slot_ids",
        "needed",
        "titled",
        "opening",
    ]
    starts = _explode_window_starts(items).withColumn(
        "opening", expr(_prefix_hash_sql())
    )
    name_positions = _name_slot_positions(
        F.slice("pattern", col("position"), col("size"))
    )
    windows = _build_windows(
        starts,
        item_columns,
        array_union(array(name_positions), _position_lists_literal([])),
    )
    index = materialize(_build_window_index(windows, config.shared_by))
    hits = _add_verbatim_flag(
        _find_window_hits(documents, index, config.sieve_words), windows
    )
    max_item_words = items.agg(F.max(size("words"))).first()[0] or 0
    alignments = _build_alignments(
        materialize(_select_probe_hits(hits, max_item_words)), index
    )
    distinct_slots = size(array_distinct("fillings.slot"))
    consistent = alignments.filter(
        distinct_slots >= config.consistency * size("fillings")
    )

    passages = (
        _assign_passage_ids(
            _filter_by_literal_words(consistent, config), DOCUMENT_KEY_COLUMNS, config
        )
        .groupBy(*DOCUMENT_KEY_COLUMNS, "passage")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            collect_set("family").alias("families"),
            size(_collect_array_union("matched")).alias("matched_words"),
            (
                size(_collect_array_union("verbatim"))
                < size(_collect_array_union("matched"))
            ).alias("reparameterized"),
            F.min("needed").alias("needed"),
        )
    )
    family_items = items.select(
        "item_id", explode(array("family", "spelling")).alias("family")
    )
    return passages.filter("matched_words >= needed"), family_items


def _assign_passage_ids(
    alignments: DataFrame, partition_by: Sequence[str], config: MatchConfig
) -> DataFrame:
    """Assign a ``passage`` id to each run of nearby alignments (gaps and islands)."""
    window_spec = Window.partitionBy(*partition_by).orderBy("first_word", "last_word")
    previous_end = F.max("last_word").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = alignments.withColumn(
        "opens", col("first_word") > previous_end + config.window_words
    )
    return flagged.withColumn("passage", count_if("opens").over(window_spec))


def _filter_by_literal_words(alignments: DataFrame, config: MatchConfig) -> DataFrame:
    """Keep verbatim alignments, and those adding literal words to a passage with enough of them."""
    family_keys = [*DOCUMENT_KEY_COLUMNS, "family"]
    literal_positions = collect_set("wording").over(
        Window.partitionBy(*family_keys, "passage")
    )
    return (
        _assign_passage_ids(
            alignments.filter("literal OR size(wording) > 0"), family_keys, config
        )
        .withColumn("wording", size(array_distinct(flatten(literal_positions))))
        .filter(f"literal OR 2 * wording >= size AND wording >= {MIN_LITERAL_WORDS}")
    )


def _explode_window_starts(texts: DataFrame) -> DataFrame:
    """Explode each text into one row per start ``position`` of a window of ``size`` words."""
    starts = expr(
        "if(size(words) >= size, sequence(1, size(words) - size + 1), array())"
    )
    return texts.withColumn("position", explode(starts))


def _build_windows(
    starts: DataFrame, keep: Sequence[str], name_position_lists: Column
) -> DataFrame:
    """Return each window's ``words``, ``template`` and ``slots``, with one row per join ``key``.

    Every window is keyed by its template hash. A window that is mostly slots gets extra keys,
    distinguished by ``kind``: the hash of its words and, for each list in ``name_position_lists``,
    the hash of the template with name slots at all other positions replaced by their words.
    """
    windows = starts.withColumns(
        {
            name: F.slice(name, col("position"), col("size"))
            for name in ("words", "template")
        }
    )
    template_text = col("shape")
    template = col("template")
    slot_count = octet_length(template_text) - octet_length(
        replace(template_text, lit(PLACEHOLDER_PREFIX))
    )

    def build_variant(
        kind: int, key: Column, variant_template: Column = template
    ) -> Column:
        return struct(
            lit(kind).alias("kind"), key.alias("key"), variant_template.alias("read")
        )

    def build_name_variant(positions: Column) -> Column:
        filled_template = _fill_name_slots(lambda i: array_contains(positions, i))
        return build_variant(
            BY_NAMES,
            xxhash64(template_text, concat_ws(" ", filled_template)),
            filled_template,
        )

    def has_names_at(positions: Column) -> Column:
        return forall(positions, lambda i: get(template, i) == NAME_PLACEHOLDER)

    template_variant = build_variant(BY_TEMPLATE, xxhash64(template_text))
    verbatim_variant = build_variant(BY_WORDS, _verbatim_key())
    name_variants = transform(
        F.filter(name_position_lists, has_names_at), build_name_variant
    )
    variants = when(
        _is_mostly_slots(),
        concat(array(template_variant, verbatim_variant), name_variants),
    )
    return (
        windows.withColumn("shape", concat_ws(" ", template))
        .withColumn("slots", slot_count)
        .select("*", inline(variants.otherwise(array(template_variant))))
        .selectExpr(
            *keep,
            "position",
            "size",
            "words",
            "read AS template",
            "slots",
            "kind",
            "key",
        )
    )


def _fill_name_slots(should_keep_slot: Callable[[Column], Column]) -> Column:
    """Fill the name slots of ``template`` from ``words``, except where ``should_keep_slot``."""

    def fill_slot(token: Column, i: Column) -> Column:
        return when(
            (token == NAME_PLACEHOLDER) & ~should_keep_slot(i), get("words", i)
        ).otherwise(token)

    return transform("template", fill_slot)


def _name_slot_positions(template: Column) -> Column:
    return array_compact(
        transform(template, lambda token, i: when(token == NAME_PLACEHOLDER, i))
    )


def _position_lists_literal(position_lists: Sequence[Sequence[int]]) -> Column:
    """Build an array literal of the distinct position lists, always including the empty list."""
    distinct = sorted({(), *map(tuple, position_lists)})
    return from_json(lit(json.dumps(distinct)), "array<array<int>>")


def _is_mostly_slots() -> Column:
    return expr(f"2 * slots > size OR size - slots < {MIN_LITERAL_WORDS}")


def _verbatim_key() -> Column:
    """Hash the exact ``words``. The separator keeps this key distinct from template hashes."""
    return xxhash64(concat_ws("|", "words"), lit("|"))


def _prepare_benchmark_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute each item's ``words``, ``template``, ``family`` and minimum match length.

    ``pattern`` is the template with name slots kept only for actual names.
    """
    # Names are detected by capitalization, so also index lower, upper and title case variants.
    text = text_or_empty()
    case_variants = array_distinct(array(text, lower(text), upper(text), initcap(text)))
    # Names cannot be identified in an item that is already in title case.
    original_template = extract_template(
        when(text == initcap(text), lower(text)).otherwise(text)
    )["template"]
    word_count = size("words")
    slot_values = zip_with(
        "template",
        "words",
        lambda token, word: when(token.startswith(PLACEHOLDER_PREFIX), word),
    )
    # A slot's id is the first position of its value, which is the same for all items in a family.
    slot_ids = let(
        slot_values,
        lambda values: transform(values, lambda value: array_position(values, value)),
    )
    return (
        benchmark.select("item_id", "text", original_template.alias("original"))
        .select("item_id", "original", explode(case_variants).alias("text"))
        .withColumn("titled", col("text") == initcap("text"))
        .select(
            "item_id",
            "original",
            "titled",
            inline(array(extract_template(col("text")))),
        )
        .filter(word_count > 0)
        .withColumn(
            "pattern",
            _fill_name_slots(lambda i: get("original", i).eqNullSafe(NAME_PLACEHOLDER)),
        )
        .withColumn("slot_ids", slot_ids)
        .withColumns(
            {
                "size": least(word_count, lit(config.window_words)),
                "needed": least(
                    ceil(word_count * config.item_share), lit(config.passage_words)
                ),
                "family": xxhash64("template", "pattern", "slot_ids"),
                "stem": xxhash64("original"),
                "spelling": _verbatim_key(),
            }
        )
    )


def _build_window_index(windows: DataFrame, max_anchor_frequency: int) -> DataFrame:
    """Build an inverted index with one row per family, window and key, plus an ``anchor`` flag."""
    # In title case, literal words look like names and must be restored before comparison.
    kind = when(col("titled") & _is_mostly_slots(), BY_NAMES).otherwise(BY_TEMPLATE)
    # For verbatim keys, only items with identical words share a family.
    is_verbatim = col("kind") == BY_WORDS
    family = when(is_verbatim, col("spelling")).otherwise(col("family"))
    slot_ids = F.slice("slot_ids", col("position"), col("size")).alias("slot_ids")
    item = struct("position", "template", slot_ids)
    entry_columns = [
        "key",
        "opening",
        "kind",
        family.alias("family"),
        "size",
        "needed",
        item.alias("item"),
    ]
    hash_columns = ["spelling", "stem", _verbatim_key().alias("spelled")]
    indexed_windows = windows.filter(is_verbatim | (col("kind") == kind))
    entries = materialize(
        indexed_windows.select(*entry_columns, *hash_columns).distinct()
    )

    # A window can be shared by different templates, or verbatim by different items.
    template_counts = entries.groupBy("key").agg(
        count_distinct("stem").alias("templates")
    )
    item_counts = entries.groupBy("spelled").agg(
        count_distinct("spelling").alias("items")
    )
    with_counts = lookup(
        lookup(entries, template_counts, ["key"]), item_counts, ["spelled"]
    )
    frequency = greatest("templates", "items")
    # Each case variant of an item needs its own anchor, since a copy matches only one of them.
    min_frequency = F.min(frequency).over(Window.partitionBy("spelling", "family"))
    return (
        with_counts.withColumn(
            "anchor", frequency <= greatest(min_frequency, lit(max_anchor_frequency))
        )
        .groupBy("key", "opening", "kind", "family", "size", "needed", "item")
        .agg(bool_or("anchor").alias("anchor"))
    )


def _find_window_hits(
    documents: DataFrame, index: DataFrame, sieve_words: int
) -> DataFrame:
    """Return the document windows whose key is in the index, scanning the corpus once."""
    # Safe to collect: an eight-word window has at most 256 sets of name positions.
    name_positions = when(
        col("kind") == BY_NAMES, _name_slot_positions(col("item.template"))
    )
    sizes, name_position_lists = index.agg(
        collect_set("size"), collect_set(name_positions)
    ).first()
    # Generators, unlike projections, are never inlined into downstream filters and joins.
    texts = documents.select(
        document_id(), text_hash(), text_or_empty().alias("text")
    ).select(
        inline(
            array(
                struct(
                    *DOCUMENT_KEY_COLUMNS, extract_template(col("text")).alias("parsed")
                )
            )
        )
    )
    with_sizes = texts.select(
        *DOCUMENT_KEY_COLUMNS, "parsed.*", explode(lit(sizes or [1])).alias("size")
    )
    bloom_predicates = {
        column: BloomFilter.of(index, column, sieve_words).may_hold(col(column))
        for column in ("opening", "key")
    }
    # Hash each prefix in place, and only slice out windows whose prefix passes the Bloom filter.
    starts = _explode_window_starts(with_sizes).selectExpr(
        "*", f"stack(1, {_prefix_hash_sql()}) opening"
    )
    windows = _build_windows(
        starts.filter(bloom_predicates["opening"]),
        DOCUMENT_KEY_COLUMNS,
        _position_lists_literal(name_position_lists),
    )
    return semi_join(materialize(windows.filter(bloom_predicates["key"])), index, "key")


def _prefix_hash_sql() -> str:
    words = (
        f"if(size > {n}, template[position + {n - 1}], '')" for n in range(PREFIX_WORDS)
    )
    return f"xxhash64(size, {', '.join(words)})"


def _add_verbatim_flag(hits: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Add ``verbatim``: true if any item contains the window's exact words, otherwise null."""
    verbatim_keys = item_windows.select(
        _verbatim_key().alias("spelled"), lit(True).alias("verbatim")
    )
    keyed_hits = hits.withColumn("spelled", _verbatim_key())
    return lookup(
        keyed_hits, materialize(verbatim_keys.distinct()), ["spelled"], "left"
    ).drop("spelled")


def _select_probe_hits(hits: DataFrame, max_item_words: int) -> DataFrame:
    """Prune hits that cannot count, so a numeric table is not joined to every item containing one.

    A slot-only template needs literal words in its alignment, which spans at most one item length.
    """
    position = col("position")
    has_literal = exists(
        "template", lambda token: ~token.startswith(PLACEHOLDER_PREFIX)
    )
    window_spec = Window.partitionBy(*DOCUMENT_KEY_COLUMNS)
    literal_position = when(has_literal, position)
    distance_to_prev = position - F.max(literal_position).over(
        window_spec.orderBy(position)
    )
    distance_to_next = (
        F.min(literal_position).over(window_spec.orderBy(position.desc())) - position
    )
    flagged = hits.withColumn(
        "near", least(distance_to_prev, distance_to_next) < max_item_words
    )
    return flagged.filter(col("near") | (col("kind") == BY_WORDS)).drop("near", "kind")


def _pairings(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join document windows to anchors, then to the family's non-anchors at the same offset."""
    anchor_matches = materialize(lookup(probes, index.filter("anchor"), ["key"]))
    offsets = anchor_matches.selectExpr(
        *DOCUMENT_KEY_COLUMNS, "family", "position - item.position AS shift"
    )
    non_anchors = lookup(offsets.distinct(), index.filter("NOT anchor"), ["family"])
    expected_windows = non_anchors.withColumn(
        "position", expr("item.position + shift")
    ).drop("shift")
    return union_by_name(
        anchor_matches,
        lookup(expected_windows, probes, [*DOCUMENT_KEY_COLUMNS, "position", "key"]),
    )


def _build_alignments(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Aggregate the ``matched`` positions and slot values per document, family and offset.

    ``wording`` holds the item positions of the words that were compared literally.
    """
    item = col("item")
    positions = expr("sequence(position, position + size - 1)")
    slot_word_pairs = arrays_zip(
        item["slot_ids"].alias("slot"), col("words").alias("value")
    )

    def is_slot(i: Column) -> Column:
        return item["template"][i].startswith(PLACEHOLDER_PREFIX)

    slot_bindings = F.filter(slot_word_pairs, lambda _, i: is_slot(i))
    item_positions = sequence(item["position"], item["position"] + col("size") - 1)
    literal_positions = F.filter(item_positions, lambda _, i: ~is_slot(i))
    offset = col("position") - item["position"]
    return (
        _pairings(probes, index.drop("size"))
        .groupBy(
            *DOCUMENT_KEY_COLUMNS, "family", "size", "needed", offset.alias("shift")
        )
        .agg(
            _collect_array_union(positions).alias("matched"),
            _collect_array_union(when(col("verbatim"), positions)).alias("verbatim"),
            _collect_array_union(slot_bindings).alias("fillings"),
            _collect_array_union(literal_positions).alias("wording"),
            bool_and(col("kind") == BY_WORDS).alias("literal"),
        )
        .withColumns(
            {"first_word": array_min("matched"), "last_word": array_max("matched")}
        )
    )


def _collect_array_union(arrays: Column | str) -> Column:
    """Collect the distinct elements of a group's arrays. No group here exceeds one document."""
    return array_distinct(flatten(collect_set(arrays)))
