"""Parameterised SQL for analysts over the inputs and the store, with text-processing functions.

A statement can query these views:

- each input table under its own name, and ``current_stories`` with each story's current version;
- each stored table as ``<layer>_<table>``, such as ``production_facts`` or ``live_keywords``;
- the bucketed star schema as ``star_facts``, ``star_topics`` and ``star_details``.

See ``functions.in_sql`` for the available functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storytide.functions.in_sql import register_text_functions
from storytide.jobs.star import StarSchema
from storytide.operators.stories import get_current_versions
from storytide.sources import tables
from storytide.sources.inputs import Inputs
from storytide.sources.store import Store, Table
from storytide.streaming.catalogue import VIEWS

Views = dict[str, Callable[[], DataFrame]]


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    inputs: str | None = None,
    store_path: str | None = None,
) -> DataFrame:
    """Run a SQL query against the tables in the ``inputs`` folder, at ``store_path``, or both.

    ``:name`` placeholders are bound as values, never interpolated as SQL text. Views and functions
    are registered in an isolated session that copies the configuration of ``spark``, so the
    caller's session is unaffected and statements can run concurrently. Only views named in the
    statement are loaded.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    register_text_functions(session)
    views = _build_input_views(Inputs(session, inputs)) if inputs else {}
    views |= _build_store_views(Store(session, store_path)) if store_path else {}
    for name in views.keys() & set(re.findall(r"\w+", statement.lower())):
        views[name]().createTempView(name)
    return session.sql(statement, args=dict(parameters or {}))


def _build_input_views(inputs: Inputs) -> Views:
    return {
        "web_sessions": lambda: inputs.sessions,
        "story_metadata": lambda: inputs.metadata,
        "current_stories": lambda: get_current_versions(inputs.metadata),
        "reader_areas": lambda: inputs.reader_areas,
        "fact_history": lambda: inputs.fact_history,
        "load_audit": lambda: inputs.load_audit,
        "body_history": lambda: inputs.body_history,
        "body_ledger": lambda: inputs.body_ledger,
        "topic_log": lambda: inputs.topic_log,
        "stop_words": lambda: inputs.standard_stop_words,
        "custom_stop_words": lambda: inputs.custom_stop_words,
        "sentiment_lexicon": lambda: inputs.sentiment_lexicon,
    }


def _build_store_views(store: Store) -> Views:
    def read_star_table(name: str) -> DataFrame:
        return getattr(StarSchema.open(store), name)

    stored_tables = [
        table for table in vars(tables).values() if isinstance(table, Table)
    ]
    return {
        **{
            f"{table.layer}_{table.name}": partial(store.read, table)
            for table in stored_tables
        },
        **{f"live_{name}": partial(view, store) for name, view in VIEWS.items()},
        **{
            f"star_{name}": partial(read_star_table, name)
            for name in StarSchema._fields
        },
    }
