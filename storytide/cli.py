"""Command-line interface. Loads that fail a quality gate exit with status 1 for the scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from storytide.functions.dates import parse_day, utc_now
from storytide.jobs import publish, upkeep
from storytide.jobs.archive import look_up_stories, publish_archive
from storytide.jobs.daily import run_daily
from storytide.jobs.fact_load import AuditState, rebuild_reconciliation, run_fact_load
from storytide.jobs.faults import accept_faults, accepted_faults, find_current_faults
from storytide.jobs.gates import all_passed, reconciliation
from storytide.jobs.rollback import roll_back, add_remaining_totals
from storytide.jobs.seals import record_fact_checksums, verify_facts
from storytide.jobs.star import publish_star
from storytide.jobs.status import get_run_history
from storytide.jobs.story_load import get_pending_facts, run_story_load
from storytide.jobs.topic_load import (
    EXTRACTORS,
    TopicOptions,
    get_extractor,
    run_topic_load,
)
from storytide.models.topics import NUM_TOPICS
from storytide.operators.audit import MAX_MISSING_RATE, VolumeBand
from storytide.operators.facts import deduplicate_facts
from storytide.operators.sessions import filter_date_range
from storytide.operators.stories import get_current_labels
from storytide.plans.catalogue import discover_queries
from storytide.session import build_session
from storytide.sources import tables
from storytide.sources.inputs import HISTORY_INPUT_NAMES, Inputs
from storytide.sources.schemas import TEXT, build_struct
from storytide.sources.scratch import create_small_df
from storytide.sources.store import Store
from storytide.statements import run_sql
from storytide.streaming.catalogue import STREAMS
from storytide.streaming.feeds import Feed

# Options for all commands. Each command accepts those that match its function's parameter names.
OPTIONS = {
    "store": dict(help="root folder of the table store"),
    "inputs": dict(help="folder of the input tables"),
    "output": dict(help="folder to write to"),
    "run_time": dict(
        type=datetime.fromisoformat, help="UTC, in ISO format; now by default"
    ),
    "min_rows": dict(type=int, help="fewest fact rows that a load may have"),
    "max_rows": dict(type=int, help="most fact rows that a load may have"),
    "extractor": dict(choices=EXTRACTORS, help="how topic words are picked"),
    "max_missing": dict(
        type=float, help="share of the stories that may give no topic words"
    ),
    "topic_count": dict(type=int, help="the number of topics of a model"),
    "story_type": dict(help="give topics to stories of this type only"),
    "stem": dict(action="store_true", help="take word stems as terms"),
    "keep_gaps": dict(
        action="store_true", help="don't join the words around removed characters"
    ),
    "word_breaks": dict(
        action="store_true", help="cut scripts without spaces into words"
    ),
    "first_job": dict(type=int, help="the first job to undo"),
    "afresh": dict(action="store_true", help="accept all of production as it is now"),
    "story": dict(action="append", metavar="ID", help="may be repeated"),
    "buckets": dict(
        type=int, help="files of each table; one per shuffle partition by default"
    ),
    "reason": dict(help="why the faults are accepted"),
    "fault": dict(
        action="append", metavar="NAME", help="may be repeated; all faults by default"
    ),
    "export": dict(help="folder of the daily session export"),
    "first_day": dict(
        type=parse_day, help="the first session day to take, as yyyyMMdd"
    ),
    "last_day": dict(type=parse_day, help="the last session day to take, as yyyyMMdd"),
    "arrivals": dict(help="folder in which Parquet files arrive"),
    "story_arrivals": dict(
        help="for matched_reads: folder in which story versions arrive"
    ),
    "interval": dict(
        help="such as '5 minutes'; without it, take what is there and stop"
    ),
    "table": dict(choices=STREAMS, help="the live table to keep current"),
    "name": dict(
        choices=discover_queries(), metavar="NAME", help="see the queries command"
    ),
    "statement": dict(
        help="Spark SQL over views named <layer>_<table>, with :name parameters"
    ),
    "parameter": dict(action="append", metavar="NAME=VALUE", help="may be repeated"),
}


def adopt(store: Store, inputs: Inputs) -> None:
    """Initialize a new store from the input history tables without copying them."""
    inputs.hand_over(store, *HISTORY_INPUT_NAMES)


def ingest(store: Store, export: str, first_day: date, last_day: date) -> None:
    """Ingest exported sessions for a date range. Subsequent loads read the ingested sessions."""
    print("ingested days:", *upkeep.ingest_sessions(store, export, first_day, last_day))


def daily(
    store: Store,
    inputs: Inputs,
    run_time: datetime | None = None,
    min_rows: int = VolumeBand().least,
    max_rows: int = VolumeBand().most,
    last_day: date | None = None,
    extractor: str = "model",
    topic_count: int = NUM_TOPICS,
    story_type: str | None = None,
    stem: bool = False,
    keep_gaps: bool = False,
    max_missing: float = MAX_MISSING_RATE,
    word_breaks: bool = False,
) -> bool:
    """Run the fact, story and topic loads."""
    inputs.sessions = filter_date_range(inputs.sessions, None, last_day)
    bounds = VolumeBand(min_rows, max_rows)
    extractor_fn = get_extractor(extractor, topic_count)
    options = TopicOptions(story_type, stem, not keep_gaps, max_missing, word_breaks)
    return run_daily(
        store, inputs, run_time or utc_now(), bounds, extractor_fn, options
    ).succeeded


def facts(
    store: Store,
    inputs: Inputs,
    run_time: datetime | None = None,
    min_rows: int = VolumeBand().least,
    max_rows: int = VolumeBand().most,
    last_day: date | None = None,
) -> bool:
    """Run only the fact load."""
    inputs.sessions = filter_date_range(inputs.sessions, None, last_day)
    result = run_fact_load(
        store, inputs, run_time or utc_now(), VolumeBand(min_rows, max_rows)
    )
    return all_passed(result.gates)


def stories(store: Store, inputs: Inputs) -> bool:
    """Run only the story load, for the last accepted fact job."""
    job = AuditState.of(store.read(tables.LOAD_AUDIT)).last_accepted
    if job is None:
        raise SystemExit("no fact load has been accepted yet")
    pending_df = get_pending_facts(store)
    gates = run_story_load(
        store, pending_df, inputs.metadata, job.job_number, job.sys_run_time
    )
    return all_passed(gates)


def topics(
    store: Store,
    inputs: Inputs,
    extractor: str = "model",
    topic_count: int = NUM_TOPICS,
    story_type: str | None = None,
    stem: bool = False,
    keep_gaps: bool = False,
    max_missing: float = MAX_MISSING_RATE,
    word_breaks: bool = False,
) -> bool:
    """Run only the topic load."""
    extractor_fn = get_extractor(extractor, topic_count)
    options = TopicOptions(story_type, stem, not keep_gaps, max_missing, word_breaks)
    return run_topic_load(
        store, inputs.stop_list, extractor_fn, utc_now(), options
    ).promoted


def repair(store: Store) -> None:
    """Remove duplicate and superseded loads from the production fact table."""
    upkeep.repair_facts(store)


def relabel(store: Store, inputs: Inputs) -> None:
    """Update the production fact table with each story's current section, date and headline."""
    upkeep.relabel_facts(store, inputs.metadata)


def rollback(store: Store, first_job: int) -> None:
    """Roll back a job and all later jobs so that the next run reloads their dates."""
    add_remaining_totals(roll_back(store, first_job), store).orderBy("job_number").show(
        truncate=False
    )


def recount(store: Store) -> bool:
    """Recount and reconcile all production rows, ignoring the cached row counts."""
    gate = reconciliation(
        rebuild_reconciliation(store, recount=True), accepted_faults(store)
    )
    print(gate.message)
    return gate.passed


def seal(store: Store, afresh: bool = False) -> None:
    """Record checksums for loads that do not have them yet."""
    record_fact_checksums(store, afresh)


def verify(store: Store, output: str | None = None) -> bool:
    """Verify production data against the recorded checksums and show the stories that changed."""
    verification = verify_facts(store)
    _write_or_show(verification.stories, output)
    return verification.gate.passed


def faults(store: Store) -> None:
    """List the discrepancies that fail the reconciliation or the ledger check."""
    for name, details in sorted(find_current_faults(store).collect()):
        print(f"{name}: {details}")


def accept(store: Store, reason: str, fault: list[str] | None = None) -> None:
    """Mark known discrepancies as accepted so that they no longer block the daily run."""
    print(
        "accepted:",
        *sorted(row.name for row in accept_faults(store, reason, fault).collect()),
    )


def dashboards(store: Store, inputs: Inputs, output: str) -> None:
    """Publish the story text and topic star schema, and export the daily top stories as CSV."""
    facts_df = store.read(tables.FACTS)
    publish.publish_story_text(store, inputs.metadata, inputs.stop_list)
    publish.publish_topic_star(store, facts_df, store.read(tables.TOPICS))
    publish.export_top_stories(facts_df, output)


def archive(store: Store, inputs: Inputs) -> None:
    """Publish all stories and their keywords, sorted by story id, for the lookup command."""
    publish_archive(store, inputs.metadata, inputs.stop_list)


def lookup(store: Store, story: list[str], output: str | None = None) -> None:
    """Fetch the bodies and topics of the given stories from the archive."""
    ids_df = create_small_df(
        store.spark,
        build_struct(story_id=TEXT),
        [{"story_id": story_id} for story_id in story],
    )
    _write_or_show(look_up_stories(store, ids_df), output)


def star(store: Store, inputs: Inputs, buckets: int | None = None) -> None:
    """Publish production facts, topics and headlines, bucketed for shuffle-free joins."""
    facts_df = deduplicate_facts(store.read(tables.FACTS))
    topics_df = store.read(tables.TOPICS)
    publish_star(
        store,
        facts_df,
        topics_df,
        get_current_labels(inputs.metadata, "headline"),
        buckets,
    )


def stream(
    store: Store,
    inputs: Inputs,
    table: str,
    arrivals: str,
    story_arrivals: str | None = None,
    interval: str | None = None,
) -> None:
    """Run a streaming query that updates a live table from incoming files."""
    if (table == "matched_reads") != bool(story_arrivals):
        raise SystemExit("matched_reads, and no other table, needs --story-arrivals")
    sources = [Feed(path, interval) for path in (arrivals, story_arrivals) if path]
    STREAMS[table](store, inputs)(*sources).awaitTermination()


def status(store: Store) -> None:
    """Show the latest runs and quality gate results."""
    get_run_history(store).orderBy("run_no", ascending=False).show(truncate=False)
    store.read(tables.GATE_LOG).orderBy("sys_run_time", ascending=False).show(
        truncate=False
    )


def sql(
    statement: str,
    store: Store | None = None,
    inputs: Inputs | None = None,
    parameter: list[str] | None = None,
    output: str | None = None,
) -> None:
    """Run a SQL statement on the store or input tables, with the text functions registered."""
    spark = (store or inputs).spark if store or inputs else build_session()
    sql_params = dict(pair.split("=", 1) for pair in parameter or [])
    paths = (inputs and inputs.folder, store and store.files.root)
    _write_or_show(run_sql(spark, statement, sql_params, *paths), output)


def query(inputs: Inputs, name: str, output: str | None = None) -> None:
    """Run a predefined query and write it to a new Parquet directory or show its first rows."""
    _write_or_show(discover_queries()[name](inputs.spark, inputs.folder), output)


def queries() -> None:
    """List the predefined queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name}: {query_fn.__doc__}")


LOAD_COMMANDS = (adopt, ingest, daily, facts, stories, topics, stream)
UPKEEP_COMMANDS = (repair, relabel, rollback, accept, recount, seal, verify)
PUBLISH_COMMANDS = (dashboards, archive, star)
READ_COMMANDS = (status, faults, lookup, sql, query, queries)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    store = None
    if options.get("store"):
        store = options["store"] = Store(spark or build_session(), options["store"])
    if options.get("inputs"):
        inputs = options["inputs"] = Inputs(spark or build_session(), options["inputs"])
        if store and store.loads(tables.SESSIONS):
            inputs.sessions = store.read(tables.SESSIONS)
    return 1 if command(**options) is False else 0


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="storytide", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for command in LOAD_COMMANDS + UPKEEP_COMMANDS + PUBLISH_COMMANDS + READ_COMMANDS:
        subparser = subparsers.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            required = parameter.default is parameter.empty
            kwargs = (
                dict(required=True) if required else dict(default=parameter.default)
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **kwargs, **OPTIONS[name]
            )
    return parser


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=80)
