"""Tests for the table store, scratch storage and file formats."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit

from storytide.jobs.upkeep import ingest_sessions, replace_rows
from storytide.sources import tables
from storytide.sources.daily_csv import read_daily_csv, write_daily_csv
from storytide.sources.schemas import INT, TEXT, WEB_SESSIONS, build_struct
from storytide.sources.scratch import (
    materialize,
    scratch_folder,
    create_small_df,
    temporary_scratch,
)
from storytide.sources.session_export import write_session_export
from storytide.sources.store import SchemaMismatchError, Store, Table
from tests import made_up
from tests.compare import rows_of
from tests.made_up import make_df

NOTES_TABLE = Table(
    "test",
    "notes",
    build_struct(day=TEXT, value=INT, required=("value",)),
    split_by="day",
)


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, "day string, value int", rows)


def test_new_table_is_empty_with_declared_schema(store):
    assert store.read(NOTES_TABLE).dtypes == [("day", "string"), ("value", "int")]
    assert store.read(NOTES_TABLE).isEmpty() and store.loads(NOTES_TABLE) == []


def test_append_replaces_load_with_same_name(store, notes):
    store.append(NOTES_TABLE, notes(("01", 1)), "first")
    store.append(NOTES_TABLE, notes(("01", 2)), "second")
    store.append(NOTES_TABLE, notes(("02", 3)), "second")
    assert rows_of(store.read(NOTES_TABLE)) == [("01", 1), ("02", 3)]
    assert rows_of(store.read(NOTES_TABLE, loads=["second"])) == [("02", 3)]
    assert (
        store.splits(NOTES_TABLE) == ["01", "02"]
        and len(store.superseded(NOTES_TABLE)) == 1
    )


def test_overwrite_from_same_table_preserves_reader_snapshot(store, notes):
    store.append(NOTES_TABLE, notes(("01", 1)), "first")
    snapshot_df = store.read(NOTES_TABLE)
    store.overwrite(NOTES_TABLE, snapshot_df.withColumn("value", col("value") + 1))
    assert rows_of(store.read(NOTES_TABLE)) == [("01", 2)]
    assert rows_of(snapshot_df) == [("01", 1)]
    assert "first" in store.loads(NOTES_TABLE)


def test_schema_violation_leaves_table_unchanged(store, notes):
    store.overwrite(NOTES_TABLE, notes(("01", 1)))
    with pytest.raises(SchemaMismatchError):
        store.overwrite(NOTES_TABLE, notes(("01", 2)).withColumn("value", lit("text")))
    with pytest.raises(Exception, match="value must not be null"):
        store.append(
            NOTES_TABLE, notes(("02", 2), ("03", None)).repartition(2), "broken"
        )
    assert rows_of(store.read(NOTES_TABLE)) == [("01", 1)]


def test_concurrent_write_conflict_fails_slower_writer(spark, store, notes):
    class ConflictingStore(Store):
        def _write(self, table, df):
            store.append(NOTES_TABLE, notes(("01", 1)), "faster")
            return super()._write(table, df)

    with pytest.raises(FileExistsError):
        ConflictingStore(spark, store.files.root).append(
            NOTES_TABLE, notes(("02", 2)), "slower"
        )
    assert rows_of(store.read(NOTES_TABLE)) == [("01", 1)]


def test_replacing_partitions_does_not_rewrite_other_partitions(store, notes):
    store.overwrite(NOTES_TABLE, notes(("01", 1), ("02", 2), ("02", 3), ("03", 4)))
    untouched_files = store.read(NOTES_TABLE, ["01"]).inputFiles()
    stale_keys_df = notes(("02", 2), ("03", 4)).select("value")
    replace_rows(store, NOTES_TABLE, stale_keys_df, notes(("02", 5)), ["02", "03"])
    assert rows_of(store.read(NOTES_TABLE)) == [("01", 1), ("02", 3), ("02", 5)]
    assert store.read(NOTES_TABLE, ["01"]).inputFiles() == untouched_files
    with pytest.raises(ValueError, match="outside the splits"):
        store.replace_splits(NOTES_TABLE, notes(("01", 6)), ["02"])


def test_registered_external_files_are_read_in_place(store, notes, tmp_path):
    notes(("01", 1)).write.parquet(f"{tmp_path}/earlier")
    store.adopt(NOTES_TABLE, f"{tmp_path}/earlier")
    store.append(NOTES_TABLE, notes(("02", 2)), "new")
    assert rows_of(store.read(NOTES_TABLE)) == [("01", 1), ("02", 2)]
    assert rows_of(store.read(NOTES_TABLE, ["02"])) == [("02", 2)]
    with pytest.raises(FileExistsError):
        store.adopt(NOTES_TABLE, f"{tmp_path}/earlier")


def test_temporary_scratch_removes_only_tables_created_in_its_scope(spark):
    def get_first_file(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    retained_file = get_first_file(materialize(spark.range(1)))
    with temporary_scratch():
        temp_file = get_first_file(materialize(spark.range(1)))
        assert temp_file.exists()
    assert retained_file.exists() and not temp_file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict):
        context = SimpleNamespace(
            master="yarn", applicationId="a", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_spark = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_folder(configured_spark, "table").startswith(
        "hdfs:///shared/storytide-a/table-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_cluster_session({}), "table")


def test_csv_round_trips_text_and_overwrites_only_exported_days(spark, tmp_path):
    schema = "date_key int, first string, story_id string, last string"
    retained_rows = [(20240301, text, "x", text) for text in made_up.EDGE_CASE_TEXTS]
    replacement_df = make_df(spark, schema, [(20240302, "new", "x", None)])
    write_daily_csv(
        make_df(spark, schema, [*retained_rows, (20240302, "old", "x", "")]),
        str(tmp_path),
    )
    write_daily_csv(replacement_df, str(tmp_path))
    expected = rows_of(make_df(spark, schema, retained_rows).union(replacement_df))
    assert (
        rows_of(read_daily_csv(spark, str(tmp_path), replacement_df.schema)) == expected
    )


def test_ingest_loads_date_range_without_data_loss_or_duplicates(
    spark, store, tmp_path
):
    sessions_df = create_small_df(
        spark, WEB_SESSIONS, made_up.make_edge_case_rows()["web_sessions"]
    )
    export_path = f"{tmp_path}/export"
    write_session_export(sessions_df, export_path)
    assert ingest_sessions(store, export_path, date(2024, 3, 1), date(2024, 3, 11)) == [
        "20240310"
    ]
    ingest_sessions(store, export_path, date(2024, 1, 15), date(2024, 3, 10))
    assert ingest_sessions(store, export_path, date(2025, 1, 1), date(2025, 1, 2)) == []
    expected_df = (
        sessions_df.filter("visit_date <= '20240310'").distinct().orderBy("session_id")
    )
    assert (
        store.read(tables.SESSIONS).orderBy("session_id").collect()
        == expected_df.collect()
    )


# These records are intentionally malformed.
@pytest.mark.parametrize(
    "line", ["{broken", '{"session_id": "one"}', '{"session_id": 1}']
)
def test_ingest_fails_on_malformed_records(store, tmp_path, line):
    partition_dir = tmp_path / "export" / "visit_date=20240301"
    partition_dir.mkdir(parents=True)
    (partition_dir / "sessions.json").write_text(line)
    with pytest.raises(Exception, match="MALFORMED_RECORD|must not be null"):
        ingest_sessions(
            store, str(partition_dir.parent), date(2024, 3, 1), date(2024, 3, 1)
        )
    assert store.loads(tables.SESSIONS) == []
