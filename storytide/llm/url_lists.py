"""Point-in-time URL filtering with blocklists and allowlists, using only DataFrame operations.

Lists are stored as a change log: starting at ``effective_at``, list ``list_name`` applies
``action`` (``block``, ``allow`` or ``remove``) to ``entry``, a host with an optional path. An entry
also matches its subdomains and subpaths. The log is converted to validity intervals, and an as-of
join matches each capture to the entries that were active when it was fetched.

Both steps use hierarchical windows: within a short time bucket, then over one row per bucket.
This avoids task skew from a host with most of the captures or an entry with a long history,
and avoids joining each capture to every interval of its entry.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    element_at,
    explode,
    flatten,
    greatest,
    hour,
    isnull,
    lead,
    least,
    lit,
    lower,
    minute,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    to_date,
    transform,
    trim,
    try_url_decode,
    when,
)

from storytide.llm.expressions import let
from storytide.operators.joins import lookup, union_by_name
from storytide.sources.scratch import materialize

# In ascending order of precedence, used to break ties between changes or entries.
ACTIONS = ("remove", "allow", "block")
# Optional scheme and user, the host, an optional port, and the path.
URL_PATTERN = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)(?::\d*)?([^?#]*)"
TIMELINE_KEY = ("entry", "list_name")


def apply_url_lists(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Classify each row's ``url`` against the lists as of its ``fetched_at``.

    Adds ``verdict``, ``kept`` (true unless ``block``), and the winning rule's ``list_name``,
    ``entry``, ``valid_from`` and ``valid_to``. Precedence goes to the longer host, then the longer
    path, then block over allow, then the list name that sorts last. The verdict is ``unlisted`` if
    no active entry matches, and ``unknown`` if the host or timestamp is missing. Matching supports
    URLs of any length and ignores case, scheme, user, port, query and fragment. Duplicate rows and
    other columns are preserved; existing columns with the added names are overwritten.
    """
    intervals = materialize(build_validity_intervals(changes))
    max_labels, max_segments = intervals.agg(F.max("labels"), F.max("segments")).first()
    # Parts beyond the deepest entry cannot affect a match. Equal truncated URLs are evaluated once.
    address = _truncate_address(
        _parse_url(col("url")), max_labels or 1, max_segments or 0
    )
    fetched_at = col("fetched_at").cast("timestamp_ntz").alias("at")
    keyed_captures = captures.select(
        struct("*").alias("row"), address.alias("address"), fetched_at
    )

    fetches = keyed_captures.select("address", "at").filter("at IS NOT NULL")
    candidates = fetches.withColumn(
        "entry", explode(_build_candidate_entries(col("address")))
    )
    matches = lookup(candidates, intervals.select(*TIMELINE_KEY).distinct(), ["entry"])
    matches = materialize(matches.distinct())
    active_rules = _as_of_join(
        matches.select(*TIMELINE_KEY, "at").distinct(), intervals
    )
    precedence = ("labels", "segments", "strength", *reversed(TIMELINE_KEY))
    winning_rules = (
        lookup(matches, active_rules, ["at", *TIMELINE_KEY])
        .groupBy("at", "address")
        .agg(
            F.max(struct(*precedence, "action", "valid_from", "valid_to")).alias(
                "ruling"
            )
        )
    )

    rule = col("ruling")
    is_valid = col("at").isNotNull() & (size("address.labels") > 0)
    verdict = coalesce(rule["action"], when(is_valid, "unlisted").otherwise("unknown"))
    new_columns = {"verdict": verdict, "kept": verdict != "block"}
    new_columns |= {
        name: rule[name] for name in ("list_name", "entry", "valid_from", "valid_to")
    }
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    joined = lookup(keyed_captures, winning_rules, ["at", "address"], "left")
    return joined.select(row.alias("row")).select("row.*")


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Return a half-open interval for each block or allow change, ending at the entry's next change.

    Changes without a host, timestamp or known action are ignored; a null list name is treated as a
    regular list. For simultaneous changes, the precedence is block, then allow, then remove.
    """
    address = col("address")
    valid_changes = changes.select(
        "list_name",
        _parse_url(col("entry")).alias("address"),
        col("effective_at").cast("timestamp_ntz").alias("valid_from"),
        array_position(lit(list(ACTIONS)), lower("action"))
        .cast("int")
        .alias("strength"),
    ).filter("size(address.labels) > 0 AND valid_from IS NOT NULL AND strength > 0")
    deduplicated = valid_changes.groupBy(
        _format_entry(address["labels"], address["segments"]).alias("entry"),
        "list_name",
        "valid_from",
        to_date("valid_from").alias("day"),
        size(address["labels"]).alias("labels"),
        size(address["segments"]).alias("segments"),
    ).agg(F.max("strength").alias("strength"))

    day_window = Window.partitionBy(*TIMELINE_KEY).orderBy("day")
    days = deduplicated.groupBy(*TIMELINE_KEY, "day").agg(
        F.min("valid_from").alias("first")
    )
    days = days.select(
        *TIMELINE_KEY, "day", lead("first").over(day_window).alias("later")
    )
    next_in_day = lead("valid_from").over(
        Window.partitionBy(*TIMELINE_KEY, "day").orderBy("valid_from")
    )
    return (
        deduplicated.withColumn("same_day", next_in_day)
        .transform(lookup, days, [*TIMELINE_KEY, "day"])
        .withColumn("valid_to", coalesce("same_day", "later"))
        .withColumn("action", element_at(lit(list(ACTIONS)), col("strength")))
        .filter("action != 'remove'")
        .drop("day", "same_day", "later")
    )


def _as_of_join(queries: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the interval, if any, that contains each query's ``at`` for its timeline key."""
    value_columns = [
        name for name in intervals.columns if name not in (*TIMELINE_KEY, "valid_from")
    ]
    start_events = intervals.select(
        *TIMELINE_KEY,
        col("valid_from").alias("at"),
        struct("valid_from", *value_columns).alias("span"),
    )
    time_columns = {
        "day": to_date("at"),
        "minute": hour("at") * 60 + minute("at"),
        # An interval start sorts before a query with the same timestamp.
        "turn": struct("at", isnull("span").alias("asked")),
    }
    return (
        _forward_fill_spans(
            union_by_name(start_events, queries).withColumns(time_columns),
            list(time_columns),
        )
        .filter(
            "turn.asked AND span IS NOT NULL AND (span.valid_to IS NULL OR at < span.valid_to)"
        )
        .select(*TIMELINE_KEY, "at", "span.*")
    )


def _forward_fill_spans(events: DataFrame, time_columns: Sequence[str]) -> DataFrame:
    """Give each event the latest preceding ``span``. ``time_columns`` run from coarse to fine."""
    *bucket_columns, order_column = time_columns
    if bucket_columns:
        # Seed each bucket with the preceding span. The seed row's null order column sorts first.
        buckets = events.groupBy(*TIMELINE_KEY, *bucket_columns).agg(
            F.max("span").alias("span")
        )
        events = union_by_name(events, _forward_fill_spans(buckets, bucket_columns))
    bucket_window = Window.partitionBy(*TIMELINE_KEY, *bucket_columns).orderBy(
        order_column
    )
    previous_span = F.max("span").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return events.withColumn("span", previous_span).filter(
        col(order_column).isNotNull()
    )


def _parse_url(url: Column) -> Column:
    """Parse a URL into lowercase host ``labels`` and decoded path ``segments``."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(0)))
        child = array_append(acc, segment)
        return (
            when(segment == "..", parent)
            .when(segment.isin("", "."), acc)
            .otherwise(child)
        )

    normalized = lower(trim(coalesce(url, lit(""))))
    host = regexp_extract(normalized, URL_PATTERN, 1)
    path = regexp_extract(normalized, URL_PATTERN, 2)
    raw_segments = split(coalesce(lower(try_url_decode(path)), path), "/")
    return struct(
        array_remove(split(host, r"\."), "").alias("labels"),
        aggregate(raw_segments, array().cast("array<string>"), resolve_segment).alias(
            "segments"
        ),
    )


def _truncate_address(address: Column, labels: int, segments: int) -> Column:
    def truncate(parsed: Column) -> Column:
        num_labels = least(size(parsed["labels"]), lit(labels))
        return struct(
            F.slice(
                parsed["labels"], size(parsed["labels"]) - num_labels + 1, num_labels
            ).alias("labels"),
            F.slice(parsed["segments"], 1, segments).alias("segments"),
        )

    return let(address, truncate)


def _build_candidate_entries(address: Column) -> Column:
    """Return every combination of host suffix and path prefix."""
    labels = address["labels"]
    segments = address["segments"]
    paths = transform(
        sequence(lit(0), size(segments)), lambda n: F.slice(segments, 1, n)
    )
    hosts = transform(labels, lambda _, index: F.slice(labels, index + 1, size(labels)))
    entries = transform(
        hosts, lambda host: transform(paths, lambda path: _format_entry(host, path))
    )
    return flatten(entries)


def _format_entry(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
