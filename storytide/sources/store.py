"""Staging, production and audit tables stored as plain Parquet with atomic commits.

Spark cannot overwrite a Parquet folder that it is reading, and a failed append leaves partial
output behind. Every write therefore goes to a new folder and is committed by writing a small
manifest that lists the table's current folders::

    <root>/<layer>/<table>/write=<id>/...     Immutable Parquet files, never deleted
    <root>/<layer>/<table>/v0000000007.json   {"job-1": [folders], "job-2": [folders]}

The manifest records each load by name, so a restarted job can see what it has already committed.
A table supports one writer at a time and any number of readers. If two writers conflict, the later
commit fails, although simultaneous commits can both succeed on a file system whose rename
overwrites. Manifests are numbered consecutively and must not be deleted; old ones may be emptied.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from storytide.sources.files import Folder
from storytide.sources.scratch import scratch_folder, create_small_df

UNPARTITIONED_KEY = "all"
ADOPTED_LOAD = "adopted"
ORIGIN_COLUMN = "_origin"

LoadsByPartition = dict[str, list[str]]
Transform = Callable[[DataFrame], DataFrame]


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not match the schema of the target table."""


@dataclass(frozen=True)
class Table:
    """A table definition: its location, schema and optional partition column (``split_by``).

    ``sorted_by`` sorts files by a column so that filters on it can skip Parquet pages. ``ranged``
    means that the input is already range-partitioned by ``split_by`` and is not shuffled on write.
    """

    layer: str
    name: str
    schema: StructType
    split_by: str | None = None
    sorted_by: str | None = None
    ranged: bool = False

    @property
    def folder(self) -> str:
        return f"{self.layer}/{self.name}"

    def checked(self, df: DataFrame) -> DataFrame:
        """Validate the schema and order the columns. Nulls in required columns fail the write."""
        expected = {field.name: field.dataType.simpleString() for field in self.schema}
        if dict(df.dtypes) != expected:
            raise SchemaMismatchError(
                f"{self.folder} holds {expected}, not {dict(df.dtypes)}"
            )
        return df.selectExpr(*map(self._checked_column, self.schema))

    def _checked_column(self, field: StructField) -> str:
        if field.nullable:
            return field.name
        error_expr = f"raise_error('{self.folder}: {field.name} must not be null')"
        return f"coalesce({field.name}, {error_expr}) AS {field.name}"


class Store:
    """Versioned tables under one root folder. A table that was never written reads as empty."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = Folder(spark, root)
        self._seen_versions: Counter[str] = Counter()

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the shared scratch space."""
        return cls(spark, scratch_folder(spark, "store"))

    def read(
        self,
        table: Table,
        partitions: Collection | None = None,
        loads: Collection[str] | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read a snapshot of the current or an earlier ``version``, unaffected by later writes.

        Optionally restrict the read to the given partitions or loads.
        """
        manifest = (
            self._loads(table) if version is None else self._loads_at(table, version)
        )
        selected = {
            name: load
            for name, load in manifest.items()
            if loads is None or name in loads
        }
        adopted_paths = selected.pop(ADOPTED_LOAD, [])
        values = set(map(str, partitions or ()))
        folders = [
            folder
            for load in selected.values()
            for folder in load
            if partitions is None or _parse_partition_value(folder) in values
        ]
        df = self._scan(table, folders, adopted_paths).drop(ORIGIN_COLUMN)
        return (
            df
            if partitions is None
            else df.filter(df[table.split_by].isin(*partitions))
        )

    def stamps(self, table: Table) -> dict[str, str]:
        """Return a size-based fingerprint for each folder of the table and for ``ADOPTED_LOAD``.

        No data is read, so a change that preserves the size in bytes is not detected.
        """
        loads = self._loads(table)
        adopted = [
            f"{p}: {Folder(self.spark, p).size('')}"
            for p in loads.pop(ADOPTED_LOAD, [])
        ]
        folders = [folder for load in loads.values() for folder in load]
        sizes = {
            folder: str(self.files.size(f"{table.folder}/{folder}"))
            for folder in folders
        }
        return sizes | ({ADOPTED_LOAD: ", ".join(adopted)} if adopted else {})

    def read_origins(self, table: Table, origins: Collection[str]) -> DataFrame:
        """Read the given origins (keys of ``stamps``), tagging each row in ``ORIGIN_COLUMN``."""
        adopted_paths = (
            self._loads(table)[ADOPTED_LOAD] if ADOPTED_LOAD in origins else []
        )
        return self._scan(table, set(origins) - {ADOPTED_LOAD}, adopted_paths)

    def version(self, table: Table) -> int:
        """Return the table's current version number, or 0 if it was never written."""
        return self._current(table)[0]

    def loads(self, table: Table) -> list[str]:
        """Return the names of all loads in the current manifest."""
        return list(self._loads(table))

    def splits(self, table: Table, load_name: str | None = None) -> list[str]:
        """Return the partition values written by one load or by all loads, as sorted strings."""
        loads = self._loads(table)
        names = loads.keys() - {ADOPTED_LOAD} if load_name is None else [load_name]
        return sorted(
            {_parse_partition_value(folder) for name in names for folder in loads[name]}
        )

    def crowded_splits(self, table: Table, min_folders: int) -> list[dict[str, int]]:
        """Return folder sizes in bytes for each partition with at least ``min_folders`` folders."""
        folders_by_partition = defaultdict(list)
        for name, load in self._loads(table).items():
            for folder in load if name != ADOPTED_LOAD else ():
                folders_by_partition[
                    table.split_by and _parse_partition_value(folder)
                ].append(folder)
        return [
            {folder: self.files.size(f"{table.folder}/{folder}") for folder in folders}
            for folders in folders_by_partition.values()
            if len(folders) >= min_folders
        ]

    def adopt(self, table: Table, path: str) -> None:
        """Initialise an empty table from external Parquet files without copying them."""
        with self._new_version(table) as loads:
            if loads:
                raise FileExistsError(f"{table.folder} already has contents")
            loads[ADOPTED_LOAD] = [Folder(self.spark, path).absolute()]

    def overwrite(
        self, table: Table, df: DataFrame, load_name: str = UNPARTITIONED_KEY
    ) -> None:
        """Replace all rows, keeping earlier load names. ``df`` may be derived from the table."""
        with self._new_version(table) as loads:
            loads.pop(ADOPTED_LOAD, None)
            loads.update({name: [] for name in loads})
            loads[load_name] = self._write(table, df)

    def append(self, table: Table, df: DataFrame, load_name: str) -> None:
        """Append a named load. Reusing a name replaces that load, so retries are idempotent."""
        with self._new_version(table) as loads:
            loads[load_name] = self._write(table, df)

    def log(self, table: Table, records: Sequence[Mapping], load_name: str) -> None:
        """Append a small number of records as a single file."""
        self.append(
            table,
            create_small_df(self.spark, table.schema, records).coalesce(1),
            load_name,
        )

    def replace_splits(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection,
        load_name: str = UNPARTITIONED_KEY,
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving all other partitions untouched.

        Other loads that are left empty are removed from the manifest.
        """
        partitions = set(map(str, partitions))
        with self._new_version(table) as loads:
            if ADOPTED_LOAD in loads:
                raise ValueError(
                    f"overwrite {table.folder} once before replacing parts of it"
                )
            new_folders = self._write(table, df)
            if not partitions.issuperset(map(_parse_partition_value, new_folders)):
                raise ValueError(
                    f"rows for {table.folder} lie outside the splits to replace"
                )
            for name in list(loads):
                loads[name] = [
                    old
                    for old in loads[name]
                    if _parse_partition_value(old) not in partitions
                ]
                if not loads[name]:
                    del loads[name]
            loads.setdefault(load_name, []).extend(new_folders)

    def merge_folders(
        self, table: Table, folders: Collection[str], merge_fn: Transform
    ) -> None:
        """Compact ``folders`` through ``merge_fn`` and remove empty loads from the manifest."""
        with self._new_version(table) as loads:
            merged_df = merge_fn(self._scan(table, folders).drop(ORIGIN_COLUMN))
            if table.ranged:
                merged_df = merged_df.hint("rebalance", table.split_by)
            new_folders = self._write(table, merged_df)
            for name in list(loads):
                loads[name] = [
                    folder for folder in loads[name] if folder not in folders
                ]
                if not loads[name]:
                    del loads[name]
            loads.setdefault(UNPARTITIONED_KEY, []).extend(new_folders)

    def revise(self, table: Table, filter_fn: Transform, update_fn: Transform) -> None:
        """Rewrite with ``update_fn`` only the folders that contain rows selected by ``filter_fn``.

        Load names and their order are preserved.
        """
        loads = self._loads(table)
        managed_folders = {
            folder for name in loads.keys() - {ADOPTED_LOAD} for folder in loads[name]
        }
        matched_df = filter_fn(
            self._scan(table, managed_folders, loads.get(ADOPTED_LOAD, []))
        )
        if not (
            origins := {
                origin
                for (origin,) in matched_df.select(ORIGIN_COLUMN).distinct().collect()
            }
        ):
            return
        with self._new_version(table) as loads:
            for name, load in loads.items():
                if name == ADOPTED_LOAD and ADOPTED_LOAD in origins:
                    new_folders = self._write(
                        table, update_fn(self.read(table, loads=[name]))
                    )
                    roots = {
                        f"{table.folder}/{folder.split('/')[0]}"
                        for folder in new_folders
                    }
                    load[:] = [f"{self.files.absolute()}/{root}" for root in roots]
                elif stale := origins.intersection(load):
                    new_folders = self._write(
                        table, update_fn(self._scan(table, stale).drop(ORIGIN_COLUMN))
                    )
                    load[:] = [
                        *(folder for folder in load if folder not in stale),
                        *new_folders,
                    ]

    def new_folder(self, prefix: str) -> str:
        """Return a unique path for files with a custom layout, to be referenced from a table."""
        return f"{self.files.absolute()}/{prefix}/{uuid.uuid4().hex}"

    def superseded(self, table: Table) -> list[str]:
        """List folders not referenced by the current version, for a retention job to expire."""
        folders = [folder for load in self._loads(table).values() for folder in load]
        referenced = {name for folder in folders for name in folder.split("/")}
        write_folders = self.files.matching(f"{table.folder}/write=*")
        return [
            self.files.location(f"{table.folder}/{w}")
            for w in write_folders
            if w not in referenced
        ]

    def _scan(
        self, table: Table, folders: Collection[str], adopted_paths: Sequence[str] = ()
    ) -> DataFrame:
        """Read the given managed folders and adopted external paths, adding ``ORIGIN_COLUMN``."""
        scans = [
            (self.spark.read.schema(table.schema).parquet(p), repr(ADOPTED_LOAD))
            for p in adopted_paths
        ]
        if folders:
            base_path = self.files.location(table.folder)
            paths = [f"{base_path}/{folder}" for folder in folders]
            schema = StructType([*table.schema, StructField("write", StringType())])
            suffix_expr = (
                f" || '/{table.split_by}=' || {table.split_by}"
                if table.split_by
                else ""
            )
            managed_df = self.spark.read.load(
                paths, "parquet", schema, basePath=base_path
            )
            scans.append((managed_df, f"'write=' || write{suffix_expr}"))
        scans = scans or [(create_small_df(self.spark, table.schema, []), "''")]
        tagged_dfs = [
            df.selectExpr(*table.schema.names, f"{expr} AS {ORIGIN_COLUMN}")
            for df, expr in scans
        ]
        return reduce(DataFrame.union, tagged_dfs)

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        name = f"write={uuid.uuid4().hex}"
        folder = f"{table.folder}/{name}"
        df = table.checked(df)
        layout_columns = [
            column for column in (table.split_by, table.sorted_by) if column
        ]
        if layout_columns and not table.ranged:
            # Rebalance so that small partitions get one file and large ones span many tasks.
            df = df.hint("rebalance", layout_columns[0])
        if table.sorted_by:
            df = df.sortWithinPartitions(*layout_columns)
        if table.split_by is None:
            df.write.parquet(self.files.location(folder))
            return [name]
        df.write.partitionBy(table.split_by).parquet(self.files.location(folder))
        return [
            f"{name}/{partition}"
            for partition in self.files.matching(f"{folder}/{table.split_by}=*")
        ]

    def _current(self, table: Table) -> tuple[int, LoadsByPartition]:
        """Find the latest version and its manifest by exponential search, avoiding a listing."""
        version = self._seen_versions[table.folder]
        step = 1
        while step:
            if self.files.exists(_get_manifest_path(table, version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._seen_versions[table.folder] = version
        return version, self._loads_at(table, version)

    def _loads_at(self, table: Table, version: int) -> LoadsByPartition:
        return (
            json.loads(self.files.read_text(_get_manifest_path(table, version)))
            if version
            else {}
        )

    def _loads(self, table: Table) -> LoadsByPartition:
        return self._current(table)[1]

    @contextmanager
    def _new_version(self, table: Table) -> Iterator[LoadsByPartition]:
        """Yield the manifest and commit it, unless the block raises or another writer commits first."""
        version, loads = self._current(table)
        yield loads
        temp_path = f"{table.folder}/draft-{uuid.uuid4().hex}"
        self.files.write_text(temp_path, json.dumps(loads, indent=1))
        self.files.rename(temp_path, _get_manifest_path(table, version + 1))


def _get_manifest_path(table: Table, version: int) -> str:
    return f"{table.folder}/v{version:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
