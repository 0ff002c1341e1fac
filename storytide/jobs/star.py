"""Facts, topics and story details bucketed on the same key so that they join without a shuffle.

Bucketing by story alone would skew the buckets, as all facts of a popular story would land in one.
The key is therefore salted with a ``shard``: the facts of a skewed story are spread across shards
by day and place, and its few topic and detail rows are replicated to every shard.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
)

from storytide.operators.sessions import PLACE_COLUMNS
from storytide.sources import tables
from storytide.sources.bucketed import Bucketed
from storytide.sources.schemas import (
    FACT_FIELDS,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    build_struct,
)
from storytide.sources.scratch import materialize, create_small_df, temporary_scratch
from storytide.sources.store import Store

STORY_SHARD_KEY = ["story_id", "shard"]
# Caps a shard at roughly 1 / SHARDS_PER_BUCKET of the average bucket size.
SHARDS_PER_BUCKET = 16

SCHEMAS = {
    "facts": build_struct(
        date_key=INT, **FACT_FIELDS, sys_run_time=TIMESTAMP, shard=INT
    ),
    "topics": build_struct(
        story_id=TEXT, token=TEXT, occurrences=LONG, word_rank=INT, shard=INT
    ),
    "details": build_struct(story_id=TEXT, headline=TEXT, shard=INT),
}


class StarSchema(NamedTuple):
    """The bucketed tables. Join on ``STORY_SHARD_KEY``; shard 0 has each topic and detail once."""

    facts: DataFrame
    topics: DataFrame
    details: DataFrame

    @classmethod
    def open(cls, store: Store) -> StarSchema:
        """Open the latest published star schema, regardless of which Spark session wrote it."""
        layout = store.read(tables.STAR_LAYOUT).first()
        if layout is None:
            raise FileNotFoundError("no star has been published in this store")
        return cls(
            *(
                _build_bucketed_table(name, *layout).read(store.spark)
                for name in cls._fields
            )
        )

    def topic_history(self) -> DataFrame:
        """Return the story count, total reads and most-read story per day and topic.

        A story counts in full toward each of its topics, or toward a null ``token`` if it has
        none. The facts are aggregated by shard and day before any shuffle.
        """
        place_reads_df = self.facts.groupBy(
            *STORY_SHARD_KEY, "date_key", *PLACE_COLUMNS
        ).agg(F.max("uvs").alias("uvs"))
        shard_reads_df = place_reads_df.groupBy(*STORY_SHARD_KEY, "date_key").agg(
            F.sum("uvs").alias("reads")
        )
        story_reads_df = (
            shard_reads_df.join(self.topics, STORY_SHARD_KEY, "left")
            .join(self.details, STORY_SHARD_KEY, "left")
            .groupBy("date_key", "token", "story_id", "headline")
            .agg(F.sum("reads").alias("reads"))
        )
        top_story = F.min(struct(-col("reads"), "story_id", "headline"))
        return story_reads_df.groupBy("date_key", "token").agg(
            count("*").alias("stories"),
            F.sum("reads").alias("story_reads"),
            top_story["story_id"].alias("lead_story_id"),
            F.max("reads").alias("lead_reads"),
            top_story["headline"].alias("lead_headline"),
        )


@temporary_scratch()
def publish_star(
    store: Store,
    facts: DataFrame,
    topics: DataFrame,
    details: DataFrame,
    buckets: int | None = None,
) -> None:
    """Rewrite all three tables, by default with one bucket per shuffle partition."""
    buckets = buckets or int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    layout = dict(folder=store.new_folder("published/star"), buckets=buckets)
    facts = materialize(facts)
    rows_per_shard = facts.count() // (buckets * SHARDS_PER_BUCKET) + 1
    shard_counts_df = facts.groupBy("story_id").agg(
        ceil(count("*") / rows_per_shard).cast("int")
    )
    # Safe to broadcast: fewer than SHARDS_PER_BUCKET * buckets stories can exceed one shard.
    skewed_stories_df = broadcast(
        materialize(shard_counts_df.toDF("story_id", "shards").filter("shards > 1"))
    )

    num_shards = coalesce("shards", lit(1))
    hashed_shard = pmod(F.hash("date_key", *PLACE_COLUMNS), num_shards)
    all_shards = explode(sequence(lit(0), num_shards - 1))
    for name, df in zip(StarSchema._fields, (facts, topics, details)):
        shard = hashed_shard if df is facts else all_shards
        sharded_df = df.join(skewed_stories_df, "story_id", "left").withColumn(
            "shard", shard
        )
        _build_bucketed_table(name, **layout).write(sharded_df)
    layout_df = create_small_df(store.spark, tables.STAR_LAYOUT.schema, [layout])
    store.overwrite(tables.STAR_LAYOUT, layout_df)


def _build_bucketed_table(name: str, folder: str, buckets: int) -> Bucketed:
    return Bucketed(f"{folder}/{name}", SCHEMAS[name], STORY_SHARD_KEY, buckets)
