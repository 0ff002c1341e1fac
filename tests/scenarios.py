"""Helpers for scenario tests, which run several jobs in an isolated environment per test.

A scenario runs hundreds of tiny Spark jobs and spends most of its time waiting for them, so the
first scenario reached in a module starts all of that module's selected scenarios concurrently.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from storytide.jobs.daily import run_daily
from storytide.operators.audit import VolumeBand
from storytide.operators.terms import frequent_words
from storytide.sources import schemas
from storytide.sources.inputs import Inputs
from storytide.sources.store import Store, Table
from storytide.streaming.catalogue import VIEWS
from storytide.streaming.feeds import Feed
from tests.compare import rows_of
from tests.made_up import hit, session, story, write_tables

PERMISSIVE_BAND = VolumeBand(1, 100)
FIRST, SECOND, THIRD = (datetime(2024, 3, day, 12) for day in (1, 2, 3))
THREE_DAY_INPUTS = dict(
    web_sessions=[
        session("u", "20240301", hit("a", "unknown")),
        session("u", "20240302", hit("a", "b")),
        session("v", "20240303", hit("a")),
    ],
    story_metadata=[story("a", "bond"), story("b", "zinc")],
)


def scenario(check: Callable[[World], None]) -> Callable:
    """Wrap a function taking a ``World`` as a test run by ``scenario_outcomes``."""

    def test(scenario_outcomes) -> None:
        scenario_outcomes[check.__name__].result()

    test.check = check
    return test


class World:
    """An isolated store, input directory and stream source directory for one scenario."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark, self.folder = spark, folder
        self.store = Store(spark, folder / "store")
        self.feed = Feed(str(folder / "arrivals"))
        Path(self.feed.folder).mkdir()

    def inputs(self, **rows_by_table) -> Inputs:
        return Inputs(self.spark, write_tables(self.folder / "inputs", **rows_by_table))

    def daily(self, **rows_by_table):
        inputs = self.inputs(**rows_by_table)
        return partial(
            run_daily, inputs=inputs, band=PERMISSIVE_BAND, extractor=frequent_words
        )

    def stored(self, table, *columns: str) -> list[tuple]:
        return rows_of(self.store.read(table).select(*columns))

    def live(self, view_name: str, *columns: str) -> list[tuple]:
        return rows_of(VIEWS[view_name](self.store).select(*columns or "*"))

    def second_feed(self) -> Feed:
        (self.folder / "more arrivals").mkdir(exist_ok=True)
        return Feed(str(self.folder / "more arrivals"))

    def drop_off(
        self, *rows, schema=schemas.WEB_SESSIONS, feed: Feed | None = None
    ) -> None:
        source_dir = Path((feed or self.feed).folder)
        file_index = len(list(source_dir.iterdir()))
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
        pq.write_table(table, path := source_dir / f"{file_index}.parquet")
        # Spark processes files in modification-time order, so each needs a distinct mtime.
        os.utime(path, (path.stat().st_mtime + file_index,) * 2)

    def deliver(self, start_stream, *rows, schema=schemas.WEB_SESSIONS):
        self.drop_off(*rows, schema=schema)
        query = start_stream(self.feed)
        query.awaitTermination()
        return query

    def repeat_last_batch(self, start_stream, stream_name: str = "*") -> None:
        """Replay the last batch, simulating a crash between its writes and its commit log entry."""
        commits = self.folder.glob(f"store/streams/{stream_name}/commits/[0-9]*")
        last_commit = max(commits, key=lambda path: int(path.name))
        for commit_file in (
            last_commit,
            *last_commit.parent.glob(f".{last_commit.name}.*"),
        ):
            commit_file.unlink()
        start_stream(self.feed).awaitTermination()
        assert last_commit.exists()

    def failing_after(self, table: Table) -> Store:
        """Return a store over the same files that raises right after appending to ``table``."""

        class FailingStore(Store):
            def append(self, target: Table, df, load_id: str) -> None:
                super().append(target, df, load_id)
                if target is table:
                    raise OSError("the store went away")

        return FailingStore(self.spark, self.store.files.root)
