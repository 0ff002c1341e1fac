"""End-to-end tests of each CLI command's arguments and exit code."""

from __future__ import annotations

from pathlib import Path

from storytide import cli
from storytide.plans.catalogue import discover_queries
from storytide.sources import tables
from storytide.sources.session_export import write_session_export
from tests.compare import rows_of
from tests.made_up import story
from tests.scenarios import THREE_DAY_INPUTS, scenario


def run(env, command: str, **options) -> int:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    return cli.main([command, *flags], env.spark)


@scenario
def test_daily_run_populates_dashboards_and_rejects_rerun(env):
    paths = dict(
        store=env.store.files.root, inputs=env.inputs(**THREE_DAY_INPUTS).folder
    )
    load_options = dict(
        paths, run_time="2024-03-03T12:00", last_day="20240302", min_rows=1
    )
    topic_options = dict(extractor="tfidf", story_type="article", max_missing=0.1)
    assert run(env, "daily", **topic_options, **load_options) == 0
    assert run(env, "daily", **load_options) == 1
    assert run(env, "status", store=paths["store"]) == 0
    assert run(env, "dashboards", output=env.folder / "csv", **paths) == 0
    assert len(list(env.folder.glob("csv/date_key=*/*.csv"))) == 2

    statement = (
        "SELECT DISTINCT token FROM published_topic_star WHERE story_id = :story"
    )
    sql_options = dict(
        statement=statement, parameter="story=b", output=env.folder / "answer"
    )
    assert run(env, "sql", store=paths["store"], **sql_options) == 0
    assert rows_of(env.spark.read.parquet(str(sql_options["output"]))) == [("zinc",)]


@scenario
def test_individual_load_commands_read_ingested_sessions(env):
    inputs = env.inputs(**THREE_DAY_INPUTS)
    export_path = f"{env.folder}/export"
    paths = dict(store=env.store.files.root, inputs=inputs.folder)
    write_session_export(inputs.sessions, export_path)
    date_range = dict(first_day="20240303", last_day="20240304")
    assert run(env, "adopt", **paths) == 0
    assert (
        run(env, "ingest", store=paths["store"], export=export_path, **date_range) == 0
    )
    assert run(env, "facts", min_rows=1, **paths) == 0
    assert run(env, "stories", **paths) == 0
    assert [run(env, "topics", extractor="counts", **paths) for _ in range(2)] == [0, 1]
    assert run(env, "faults", store=paths["store"]) == 0
    assert run(env, "accept", store=paths["store"], reason="none to accept") == 0
    assert run(env, "repair", store=paths["store"]) == 0
    assert env.stored(tables.FACTS, "date_key", "story_id") == [(20240303, "a")]
    assert env.stored(tables.TOPICS, "story_id", "token") == [("a", "bond")]


@scenario
def test_archive_star_seal_and_rollback_commands(env):
    store = env.store.files.root
    paths = dict(store=store, inputs=env.inputs(**THREE_DAY_INPUTS).folder)

    def run_and_collect(command: str, **options) -> list[tuple]:
        output = f"{env.folder}/{command}"
        assert run(env, command, store=store, output=output, **options) == 0
        return rows_of(env.spark.read.parquet(output))

    assert run(env, "daily", extractor="counts", min_rows=1, **paths) == 0
    assert run(env, "archive", **paths) == run(env, "star", buckets=2, **paths) == 0
    assert run_and_collect("lookup", story="b") == [
        ("b", True, 2, "About b", "<p>zinc</p>", "zinc")
    ]
    statement = (
        "SELECT DISTINCT token FROM star_facts JOIN star_topics USING (story_id, shard)"
    )
    assert run_and_collect("sql", statement=statement) == [("bond",), ("zinc",)]

    assert run(env, "seal", store=store) == 0 and run_and_collect("verify") == []
    env.inputs(story_metadata=[story("b", headline="Corrected")])
    assert [run(env, "relabel", **paths), run(env, "verify", store=store)] == [0, 1]
    assert run(env, "rollback", store=store, first_job=1) == 0
    assert (
        env.stored(tables.FACTS, "story_id")
        == env.stored(tables.TOPICS, "story_id")
        == []
    )


@scenario
def test_stream_stream_join_is_queryable_as_live_table(env):
    inputs = env.inputs(**THREE_DAY_INPUTS)
    versions_dir = env.second_feed().folder
    inputs.sessions.write.parquet(f"{env.feed.folder}/first")
    inputs.metadata.write.parquet(f"{versions_dir}/first")
    paths = dict(store=env.store.files.root, inputs=inputs.folder)
    source_dirs = dict(arrivals=env.feed.folder, story_arrivals=versions_dir)
    assert run(env, "stream", table="matched_reads", **source_dirs, **paths) == 0
    statement = "SELECT story_id FROM live_matched_reads WHERE NOT matched"
    output_path = f"{env.folder}/answer"
    assert run(env, "sql", statement=statement, output=output_path, **paths) == 0
    assert rows_of(env.spark.read.parquet(output_path)) == [("unknown",)]


@scenario
def test_streams_and_queries_run_by_name(env):
    inputs = env.inputs(**THREE_DAY_INPUTS)
    output_path = f"{env.folder}/answer"
    inputs.sessions.write.parquet(f"{env.feed.folder}/first")
    paths = dict(
        store=env.store.files.root, inputs=inputs.folder, arrivals=env.feed.folder
    )
    assert run(env, "stream", table="new_stories", **paths) == 0
    assert env.stored(tables.LIVE_NEW_STORIES, "story_id") == [("a",), ("b",)]
    assert (
        run(env, "query", inputs=inputs.folder, name="story_tokens", output=output_path)
        == 0
    )
    assert rows_of(env.spark.read.parquet(output_path)) == [
        ("a", 1, "bond"),
        ("b", 1, "zinc"),
    ]


def test_every_query_is_listed_and_documented(capsys):
    assert cli.main(["queries"]) == 0
    listing = capsys.readouterr().out
    docs_page = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in discover_queries().items():
        assert f"{name}: {query.__doc__}" in listing
        assert f"`{name}` | {query.__doc__}" in docs_page
