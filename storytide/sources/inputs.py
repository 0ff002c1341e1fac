"""The publisher's input tables, stored as ``<folder>/<table>.parquet`` files or directories."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from storytide.sources import schemas, tables
from storytide.sources.store import Store, Table

# Maps each store table that can be seeded with historical data to its input table name.
HISTORY_INPUT_NAMES = {
    tables.FACTS: "fact_history",
    tables.LOAD_AUDIT: "load_audit",
    tables.STORIES: "body_history",
    tables.LEDGER: "body_ledger",
    tables.TOPIC_LOG: "topic_log",
}


class Inputs:
    """Lazily loads each input table with its declared schema.

    To override a table's source, assign a DataFrame to its attribute, for example
    ``inputs.sessions = store.read(tables.SESSIONS)``.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def hand_over(self, store: Store, *history_tables: Table) -> None:
        """Seed tables in a new store with the history from previous loads, without copying data."""
        for table in history_tables:
            store.adopt(table, self.path(HISTORY_INPUT_NAMES[table]))

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))

    @cached_property
    def sessions(self) -> DataFrame:
        """The analytics export: one row per visit, with nested hits. May contain duplicates."""
        return self._read("web_sessions", schemas.WEB_SESSIONS)

    @cached_property
    def metadata(self) -> DataFrame:
        """Stories from the CMS, one row per delivered version."""
        return self._read("story_metadata", schemas.STORY_METADATA)

    @cached_property
    def reader_areas(self) -> DataFrame:
        """The functional area (profession) of each account holder."""
        return self._read("reader_areas", schemas.READER_AREAS)

    @cached_property
    def fact_history(self) -> DataFrame:
        """The production story fact table, as written by previous loads."""
        return self._read("fact_history", schemas.FACT_HISTORY)

    @cached_property
    def load_audit(self) -> DataFrame:
        """The audit log of previous fact loads, by job and shard; older logs lack ``min_date``."""
        return self._read("load_audit", schemas.LOAD_AUDIT)

    @cached_property
    def body_history(self) -> DataFrame:
        """The production story table, as written by previous loads."""
        return self._read("body_history", schemas.BODY_HISTORY)

    @cached_property
    def body_ledger(self) -> DataFrame:
        """The running count of loaded stories, by job and shard."""
        return self._read("body_ledger", schemas.BODY_LEDGER)

    @cached_property
    def topic_log(self) -> DataFrame:
        """The log of previous topic loads; older logs lack ``sys_run_time``."""
        return self._read("topic_log", tables.TOPIC_LOG.schema)

    @cached_property
    def standard_stop_words(self) -> DataFrame:
        """Standard English stop words."""
        return self._read("stop_words", schemas.WORD_LIST)

    @cached_property
    def custom_stop_words(self) -> DataFrame:
        """Manually maintained, newsroom-specific stop words."""
        return self._read("custom_stop_words", schemas.WORD_LIST)

    @cached_property
    def stop_list(self) -> DataFrame:
        """The union of the standard and custom stop words, not normalized or deduplicated."""
        return self.standard_stop_words.unionByName(self.custom_stop_words)

    @cached_property
    def sentiment_lexicon(self) -> DataFrame:
        """Words scored from -5 (negative) to 5 (positive)."""
        return self._read("sentiment_lexicon", schemas.SENTIMENT_LEXICON)
