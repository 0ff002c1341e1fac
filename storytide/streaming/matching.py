"""Stream-stream join of reads and story versions, independent of arrival order.

The join uses only ids and timestamps, and its watermarks evict each row once no on-time row can
match it. Spark would drop rows behind the watermark, so both sides are also persisted, partitioned
by time and lateness. Each batch then joins its rows to the few stored partitions where one side of
a candidate pair was late.

Join cost scales with the number of state rows, so reads are grouped by story and day beforehand.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat,
    concat_ws,
    date_sub,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from storytide.functions.dates import (
    EPOCH,
    date_to_key,
    to_event_time,
    interval,
    timestamp_literal,
)
from storytide.operators.joins import lookup, anti_join, union_by_name
from storytide.operators.sessions import story_reads
from storytide.operators.stories import get_current_labels
from storytide.sources import tables
from storytide.sources.schemas import STORY_FIELDS, STORY_METADATA, WEB_SESSIONS
from storytide.sources.scratch import materialize
from storytide.sources.store import Store, Table
from storytide.streaming.feeds import Feed, get_batch_load_name
from storytide.streaming.state import extend, record_batch_progress

READ_KEY = ("session_id", "story_id", "visit_start")
VERSION_KEY = ("story_id", "published_at")
# Spark adds days to a timestamp in the session time zone, so the join bounds need a margin.
TIMEZONE_MARGIN = timedelta(hours=3)

READ_GROUP_SCHEMA = "story_id string, sessions array<long>, visits array<timestamp_ntz>"
# Approximate number of reads a task buffers at a time, which also bounds the size of a group.
MAX_BUFFERED_READS = 200_000


@dataclass(frozen=True)
class StreamJoinConfig:
    """Join settings. A version matches if published in ``[visit - before, visit + after]``.

    The watermark trails the slower stream by ``lateness``. A story's reads are spread over
    ``salts`` salt values, with its publish dates replicated to each. All settings are fixed for the
    lifetime of a store.
    """

    before: timedelta = timedelta(days=30)
    after: timedelta = timedelta(hours=24)
    lateness: timedelta = timedelta(hours=6)
    salts: int = 16

    def allow(
        self, published_at: Column, visit_start: Column, margin: timedelta = timedelta()
    ) -> Column:
        lower_bound = visit_start - interval(self.before + margin)
        return (published_at >= lower_bound) & (
            published_at <= visit_start + interval(self.after + margin)
        )


class _JoinSide(NamedTuple):
    """The persisted rows of one join input, partitioned by period start date and lateness."""

    table: Table
    moment: str
    part_days: int

    def add(
        self, store: Store, df: DataFrame, watermark: datetime, load_name: str
    ) -> list[str]:
        event_date = col(self.moment).cast("date")
        partition_start = date_to_key(
            date_sub(event_date, pmod(unix_date(event_date), lit(self.part_days)))
        )
        is_late = to_event_time(col(self.moment)) <= to_event_time(
            timestamp_literal(watermark)
        )
        partition = concat_ws(
            "-", partition_start, when(is_late, "late").otherwise("punctual")
        )
        return extend(store, self.table, df.withColumn("part", partition), load_name)


READS_SIDE = _JoinSide(tables.ARRIVED_READS, "visit_start", 1)
VERSIONS_SIDE = _JoinSide(tables.ARRIVED_VERSIONS, "published_at", 28)


def start_matching(
    store: Store,
    sessions: Feed,
    stories: Feed,
    rules: StreamJoinConfig = StreamJoinConfig(),
) -> StreamingQuery:
    """Append each read to ``READ_MATCHES`` with the publish date of every version in its range.

    A read expires once the watermark passes the end of that range. If it has no match by then, it
    is written once to ``UNMATCHED_READS``, although a late version can still match it. Versions
    with a null id or publish date never match. The query uses the trigger of ``sessions``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state only if all its rows are consumed, even on a replay.
        batch_df = materialize(batch_df)
        load_name = get_batch_load_name(batch_id)
        max_time_exprs = [
            F.max(side.moment).alias(side.moment)
            for side in (READS_SIDE, VERSIONS_SIDE)
        ]
        batch_max_times = batch_df.agg(*max_time_exprs).first()
        if not any(batch_max_times) or load_name in store.loads(tables.MATCH_PROGRESS):
            return
        prior_max_times = store.read(tables.MATCH_PROGRESS).agg(*max_time_exprs).first()
        watermark = _compute_watermark(rules, prior_max_times)

        reads = batch_df.filter("published_at IS NULL").select(*READ_KEY).distinct()
        versions = batch_df.filter("session_id IS NULL").select(*STORY_FIELDS)
        updated_partitions = READS_SIDE.add(store, reads, watermark, load_name)
        VERSIONS_SIDE.add(store, versions, watermark, load_name)
        candidates = union_by_name(batch_df, *_find_late_pairs(store, rules, load_name))
        matches = candidates.filter(
            rules.allow(col("published_at"), col("visit_start"))
        )
        extend(
            store,
            tables.READ_MATCHES,
            _deduplicate_and_add_day(matches.select(*READ_KEY, "published_at")),
            load_name,
        )

        expiry_cutoffs = [
            time - rules.after
            for time in (
                watermark,
                _compute_watermark(rules, prior_max_times, batch_max_times),
            )
        ]
        extend(
            store,
            tables.UNMATCHED_READS,
            _find_overdue_reads(store, updated_partitions, *expiry_cutoffs),
            load_name,
        )
        record_batch_progress(
            store, tables.MATCH_PROGRESS, batch_id, **batch_max_times.asDict()
        )

    reads = story_reads(sessions.read(store.spark, WEB_SESSIONS)).select(*READ_KEY)
    versions = stories.read(store.spark, STORY_METADATA).dropna(subset=VERSION_KEY)
    stream_df = union_by_name(
        _join_reads_to_versions(reads, versions.select(*VERSION_KEY), rules),
        reads,
        versions,
    )
    return sessions.start(stream_df, process_batch, store, tables.READ_MATCHES)


def matched_reads(store: Store) -> DataFrame:
    """Return all reads so far, with a ``matched`` flag and the labels of their best version."""
    grouped = union_by_name(
        store.read(READS_SIDE.table), store.read(tables.READ_MATCHES)
    ).groupBy(*READ_KEY)
    reads = grouped.agg(F.max("published_at").alias("published_at"))
    # Versions sharing a publish date match the same reads, so deduplicate per story and date.
    version_key = concat(col("published_at").cast("string"), lit("/"), "story_id")
    versions = store.read(VERSIONS_SIDE.table).withColumn("story_id", version_key)
    labels = get_current_labels(versions, "headline", "primary_site")
    labels_by_version = labels.withColumnRenamed("story_id", "version")
    return lookup(
        reads.withColumn("version", version_key), labels_by_version, ["version"], "left"
    ).selectExpr(
        *READ_KEY,
        "published_at IS NOT NULL AS matched",
        "published_at",
        "headline",
        "primary_site",
    )


def _join_reads_to_versions(
    reads: DataFrame, versions: DataFrame, rules: StreamJoinConfig
) -> DataFrame:
    def add_salt_and_watermark(
        df: DataFrame, time_column: str, salt: Column
    ) -> DataFrame:
        salted = df.select(
            "*",
            salt.alias("salt"),
            to_event_time(col(time_column)).alias(f"_{time_column}"),
        )
        return salted.withWatermark(
            f"_{time_column}", f"{rules.lateness.total_seconds()} seconds"
        )

    # Use the last visit as event time, so a group is not late or evicted until all its reads are.
    read_groups = _group_reads(reads).withColumn("last_visit", array_max("visits"))
    left = add_salt_and_watermark(
        read_groups, "last_visit", pmod(F.hash("sessions"), lit(rules.salts))
    )
    all_salts = explode(sequence(lit(0), lit(rules.salts - 1)))
    right = add_salt_and_watermark(versions, "published_at", all_salts)
    right = right.withColumnsRenamed({"story_id": "version_id", "salt": "version_salt"})
    widened_rules = replace(rules, before=rules.before + timedelta(days=1))
    in_range = widened_rules.allow(
        col("_published_at"), col("_last_visit"), TIMEZONE_MARGIN
    )
    joined = left.join(
        right, expr("story_id = version_id AND salt = version_salt") & in_range
    )
    explode_reads_expr = (
        "inline(arrays_zip(sessions, visits)) AS (session_id, visit_start)"
    )
    return joined.selectExpr(explode_reads_expr, *VERSION_KEY)


def _group_reads(reads: DataFrame) -> DataFrame:
    """Collect reads into ``sessions`` and ``visits`` arrays per story and day, within each task."""

    def group_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            buffer = [first_batch]
            row_count = len(first_batch)
            while (
                row_count < MAX_BUFFERED_READS
                and (next_batch := next(batches, None)) is not None
            ):
                buffer.append(next_batch)
                row_count += len(next_batch)
            grouped = pa.Table.from_batches(buffer).group_by(
                ["story_id", "day"], use_threads=False
            )
            aggregated = grouped.aggregate(
                [("session_id", "list"), ("visit_start", "list")]
            )
            renames = {"session_id_list": "sessions", "visit_start_list": "visits"}
            yield from aggregated.select(["story_id", *renames]).rename_columns(
                renames
            ).to_batches()

    return reads.withColumn("day", col("visit_start").cast("date")).mapInArrow(
        group_batches, READ_GROUP_SCHEMA
    )


def _compute_watermark(
    rules: StreamJoinConfig, *max_event_times: Iterable[datetime | None]
) -> datetime:
    """Return an upper bound on Spark's watermark, given the max event times of both streams."""
    max_per_stream = [
        max(filter(None, times), default=EPOCH) for times in zip(*max_event_times)
    ]
    return max(min(max_per_stream), EPOCH + rules.lateness) - rules.lateness


def _find_late_pairs(
    store: Store, rules: StreamJoinConfig, load_name: str
) -> list[DataFrame]:
    """Return read-version pairs the stream join may have missed, with one side from this load."""

    def may_have_late_matches(read_partition: str, version_partition: str) -> bool:
        offset = _parse_partition_start(version_partition) - _parse_partition_start(
            read_partition
        )
        min_offset = -rules.before - timedelta(VERSIONS_SIDE.part_days)
        in_range = min_offset <= offset <= rules.after + timedelta(READS_SIDE.part_days)
        return in_range and "late" in read_partition + version_partition

    pair_dfs = []
    for read_load, version_load in ((load_name, None), (None, load_name)):
        version_partitions = store.splits(VERSIONS_SIDE.table, version_load)
        read_partitions = store.splits(READS_SIDE.table, read_load)
        if partition_pairs := [
            (r, v)
            for r in read_partitions
            for v in version_partitions
            if may_have_late_matches(r, v)
        ]:
            read_partitions, version_partitions = map(set, zip(*partition_pairs))
            reads = store.read(
                READS_SIDE.table, read_partitions, read_load and [read_load]
            )
            versions = store.read(
                VERSIONS_SIDE.table, version_partitions, version_load and [version_load]
            )
            pair_dfs.append(
                lookup(reads, versions.select(*VERSION_KEY).distinct(), ["story_id"])
            )
    return pair_dfs


def _find_overdue_reads(
    store: Store, updated_partitions: list[str], since: datetime, until: datetime
) -> DataFrame:
    """Return reads before ``until`` with no outcome, skipping unchanged partitions before ``since``."""
    partitions = [
        partition
        for partition in store.splits(READS_SIDE.table)
        if _parse_partition_start(partition) < until
        and (
            partition in updated_partitions
            or _parse_partition_start(partition) + timedelta(READS_SIDE.part_days)
            > since
        )
    ]
    days = {int(partition.partition("-")[0]) for partition in partitions}
    outcomes = [
        store.read(table, days)
        for table in (tables.READ_MATCHES, tables.UNMATCHED_READS)
    ]
    expired_reads = store.read(READS_SIDE.table, partitions).filter(
        col("visit_start") < timestamp_literal(until)
    )
    return _deduplicate_and_add_day(
        anti_join(
            expired_reads, union_by_name(*outcomes), "session_id", "story_id"
        ).select(*READ_KEY)
    )


def _parse_partition_start(partition_name: str) -> datetime:
    return datetime.fromisoformat(partition_name.partition("-")[0].zfill(8))


def _deduplicate_and_add_day(reads: DataFrame) -> DataFrame:
    return reads.distinct().withColumn("day", date_to_key(col("visit_start")))
