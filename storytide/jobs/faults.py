"""Accept known violations from earlier loads so that they no longer block the daily run."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from storytide.functions.dates import timestamp_literal, utc_now
from storytide.jobs.tallies import get_current_row_counts
from storytide.operators import audit
from storytide.sources import tables
from storytide.sources.store import Store


def find_current_faults(store: Store) -> DataFrame:
    """Return the ``name`` and ``figures`` of every reconciliation or ledger violation."""
    reconciled_df = audit.reconcile_counts(
        get_current_row_counts(store), store.read(tables.LOAD_AUDIT)
    )
    ledger_df = audit.check_ledger(
        audit.aggregate_ledger_by_job(store.read(tables.LEDGER))
    )
    return audit.list_reconciliation_violations(reconciled_df).unionByName(
        audit.list_ledger_violations(ledger_df)
    )


def accept_faults(
    store: Store, reason: str, names: Collection[str] | None = None
) -> DataFrame:
    """Record the named violations (all current ones by default) as accepted and return them.

    Facts, audit rows and the ledger are not modified. An acceptance applies only to the current
    ``figures`` and expires when they change.
    """
    faults_df = find_current_faults(store)
    if names is not None:
        faults_df = faults_df.filter(col("name").isin(*names))
        if unknown_names := set(names) - {fault.name for fault in faults_df.collect()}:
            raise ValueError(f"there is no fault called {sorted(unknown_names)}")
    now = utc_now()
    load_name = f"accepted-at-{now.isoformat()}"
    accepted_df = faults_df.withColumns(
        {"reason": lit(reason), "accepted_at": timestamp_literal(now)}
    )
    store.append(tables.ACCEPTED_FAULTS, accepted_df, load_name)
    return store.read(tables.ACCEPTED_FAULTS, loads=[load_name])


def accepted_faults(store: Store) -> DataFrame | None:
    """Return the accepted violations, or None if none have ever been accepted."""
    return (
        store.read(tables.ACCEPTED_FAULTS)
        if store.loads(tables.ACCEPTED_FAULTS)
        else None
    )
