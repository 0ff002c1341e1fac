"""Fault injection for testing recovery: abort a job at a chosen write to simulate node failure."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame

from storytide.sources.store import Store, Table


class SimulatedCrash(BaseException):
    """Aborts a job immediately, bypassing its error handling as a process kill would."""


class FaultInjectingStore(Store):
    """Store that raises ``SimulatedCrash`` right after the next append to a given table."""

    def __init__(self, store: Store, last_table: Table) -> None:
        super().__init__(store.spark, store.files.root)
        self.last_table = last_table

    def append(self, table: Table, df: DataFrame, load_name: str) -> None:
        super().append(table, df, load_name)
        if table is self.last_table:
            raise SimulatedCrash(table.folder)


def run_with_crash_after(
    store: Store, last_table: Table, job: Callable[[Store], object]
) -> None:
    """Run ``job`` and simulate a crash after its first append to ``last_table``, if any."""
    with suppress(SimulatedCrash):
        job(FaultInjectingStore(store, last_table))
