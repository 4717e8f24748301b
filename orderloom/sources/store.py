"""Atomic commits across multiple Parquet tables.

Spark commits one write at a time. To update several tables atomically, a job writes each to a new
directory and then writes one small manifest that lists them. Readers use the latest manifest, so an
interrupted run has no visible effect. Directories are never overwritten or deleted, and a store supports
only one writer at a time::

    <store>/manifests/0000000002.json
    <store>/tables/<table>-<random>/part-*.parquet
"""

import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.columns import as_column
from orderloom.operators.joins import join_aggregates
from orderloom.runtime import run_concurrently, range_partition_by_size
from orderloom.sources.files import Folder
from orderloom.sources.tables import Tables

# A table is compacted with a full rewrite once it has accumulated this many patches.
PATCHES_PER_REWRITE = 32

_MANIFESTS_DIR = "manifests"
_TABLES_DIR = "tables"
_PATCH_NO = "_patch_no"
_MAX_FOLDER_NAME_LENGTH = 64


@dataclass(frozen=True)
class StoredTable:
    """Manifest entry for one table. ``rows`` is the row count, or None for a linked or patched table.

    ``patched_keys`` lists one directory per patch, containing the ``key`` values whose earlier rows it supersedes.
    """

    schema: dict[str, Any]
    folders: list[str]
    rows: int | None
    key: str | None = None
    patched_keys: list[str] = field(default_factory=list)


class Version:
    """A snapshot of the tables committed together, plus the job ``state`` recorded in the same commit."""

    def __init__(
        self,
        store: "TableStore",
        number: int,
        tables: Mapping[str, StoredTable],
        state: Mapping[str, Any],
    ):
        self.store = store
        self.number = number
        self.tables = dict(tables)
        self.state = dict(state)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table using the schema in the manifest, merging any patches on read."""
        if name not in self.tables:
            raise LookupError(f"{self.store.folder.path} has no table {name!r}")
        table = self.tables[name]
        schema = StructType.fromJson(table.schema)
        if not table.patched_keys:
            return self._scan(table.folders, schema)
        df = self._scan(
            table.folders, StructType(list(schema)).add(_PATCH_NO, "integer")
        )
        patched_keys_df = self._scan(
            table.patched_keys,
            StructType([schema[table.key]]).add(_PATCH_NO, "integer"),
        )
        df = join_aggregates(
            df, patched_keys_df, [table.key], F.max(_PATCH_NO).alias("_last_patch")
        )
        return df.filter(F.col(_PATCH_NO).eqNullSafe(F.col("_last_patch"))).select(
            *map(as_column, schema.names)
        )

    def read_all(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        return {
            name: self.read(name) for name in (self.tables if names is None else names)
        }

    def draft(self) -> "Draft":
        """Start a draft of the next version. Unmodified tables carry over without being copied."""
        return Draft(self.store, self.number + 1, self.tables, self.state)

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        paths = (
            (
                self.store.folder.child(path)
                if path.startswith(f"{_TABLES_DIR}/")
                else path
            )
            for path in folders
        )
        return self.store.spark.read.schema(schema).parquet(*paths)


class Draft(Version):
    """An uncommitted version, visible only to the job writing it until ``publish`` is called.

    If the state lists ``clustered_by`` columns, every file that contains those columns is sorted by them. Full
    table writes are also range-partitioned on them, which requires a shuffle. Any other table that is rewritten
    after being patched is range-partitioned on its patch key.
    """

    def write(
        self, replace: Tables | None = None, append: Tables | None = None
    ) -> "Draft":
        """Overwrite the tables in ``replace`` and append to those in ``append``, running all writes concurrently."""
        writes = {
            name: partial(self._replaced, name, df)
            for name, df in (replace or {}).items()
        }
        writes |= {
            name: partial(self._appended, name, df)
            for name, df in (append or {}).items()
        }
        self.tables.update(
            zip(writes, run_concurrently(self.store.spark, writes.values()))
        )
        return self

    def patch(
        self, name: str, key: str, updates_df: DataFrame, keys: DataFrame | None = None
    ) -> "Draft":
        """Upsert ``updates_df`` by ``key``, writing only the changed rows (merge-on-read).

        This keeps the cost of a small batch independent of table size; readers filter out the superseded rows.
        If given, ``keys`` must include every key in ``updates_df``, and any additional keys are deleted.
        """
        if name not in self:
            return self.write({name: updates_df})
        table = self.tables[name]
        patch_dfs = [
            updates_df.to(StructType.fromJson(table.schema)),
            *([] if keys is None else [keys.select(as_column(key))]),
        ]
        patch_no = F.lit(len(table.patched_keys) + 1)
        writes = (
            partial(self._written, name, df.withColumn(_PATCH_NO, patch_no))
            for df in patch_dfs
        )
        written = run_concurrently(self.store.spark, writes)
        patched_keys = table.patched_keys + written[-1].folders
        self.tables[name] = StoredTable(
            table.schema, table.folders + written[0].folders, None, key, patched_keys
        )
        return (
            self.write({name: self.read(name)})
            if len(patched_keys) >= PATCHES_PER_REWRITE
            else self
        )

    def link(self, name: str, path: str, schema: StructType) -> "Draft":
        """Register an external Parquet table without copying it. Its files are never modified."""
        self.tables[name] = StoredTable(
            schema.jsonValue(), [Folder(self.store.spark, path).path], None
        )
        return self

    def drop(self, name: str) -> "Draft":
        del self.tables[name]
        return self

    def publish(self, **state: Any) -> Version:
        """Commit the draft as the latest version. Fails if another run has published since the draft was created."""
        version = Version(self.store, self.number, self.tables, {**self.state, **state})
        tables = {name: asdict(table) for name, table in version.tables.items()}
        manifest = json.dumps(
            {"state": version.state, "tables": tables}, ensure_ascii=False, indent=1
        )
        self.store.folder.write_text(_manifest_name(self.number), manifest)
        return version

    def _clustering(self, df: DataFrame) -> list[Column]:
        column_names = self.state.get("clustered_by", [])
        return (
            list(map(as_column, column_names))
            if set(column_names) <= set(df.columns)
            else []
        )

    def _replaced(self, name: str, df: DataFrame) -> StoredTable:
        patch_key = self.tables[name].key if name in self else None
        if partition_cols := self._clustering(df) or (
            patch_key in df.columns and [as_column(patch_key)]
        ):
            df = range_partition_by_size(df, *partition_cols)
        return self._written(name, df)

    def _written(self, name: str, df: DataFrame) -> StoredTable:
        folder = f"{_TABLES_DIR}/{re.sub('[^A-Za-z0-9]+', '-', name)[:_MAX_FOLDER_NAME_LENGTH]}-{uuid.uuid4().hex}"
        if sort_cols := self._clustering(df):
            df = df.sortWithinPartitions(*sort_cols)
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.parquet(
            self.store.folder.child(folder)
        )
        return StoredTable(
            df.schema.toNullable().jsonValue(), [folder], observation.get["rows"]
        )

    def _appended(self, name: str, df: DataFrame) -> StoredTable:
        if name not in self:
            return self._replaced(name, df)
        table = self.tables[name]
        if table.patched_keys:
            raise ValueError(
                f"Table {name!r} is patched by key, so new rows must come as a patch too"
            )
        appended = self._written(name, df.to(StructType.fromJson(table.schema)))
        row_count = None if table.rows is None else table.rows + appended.rows
        return (
            StoredTable(table.schema, table.folders + appended.folders, row_count)
            if appended.rows
            else table
        )


class TableStore:
    """A directory of versioned Parquet tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        matches = (
            re.fullmatch(r"([0-9]+)\.json", name)
            for name in self.folder.names(_MANIFESTS_DIR)
        )
        self._newest_seen = max(
            (int(match[1]) for match in matches if match), default=0
        )

    def latest(self) -> Version:
        """Return the latest published version, or the empty version 0 if nothing has been published."""
        number = self._newest_seen
        while self.folder.exists(_manifest_name(number + 1)):
            number += 1
        self._newest_seen = number
        return self.version(number) if number else Version(self, 0, {}, {})

    def version(self, number: int) -> Version:
        manifest = json.loads(self.folder.read_text(_manifest_name(number)))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Version(self, number, tables, manifest["state"])

    def is_vacant(self) -> bool:
        """Return whether the directory is empty, ignoring files left by unpublished drafts."""
        unrelated_entries = [
            name
            for name in self.folder.names()
            if name not in (_TABLES_DIR, _MANIFESTS_DIR)
        ]
        return not unrelated_entries and self.latest().number == 0

    def publish(
        self, replace: Tables | None = None, append: Tables | None = None, **state: Any
    ) -> Version:
        """Write tables and publish them as the next version."""
        return self.latest().draft().write(replace, append).publish(**state)

    def compact(self) -> Version:
        """Rewrite each appended or patched table into a single directory without changing its rows."""
        version = self.latest()
        fragmented_tables = version.read_all(
            name for name, table in version.tables.items() if len(table.folders) > 1
        )
        return (
            version.draft().write(fragmented_tables).publish()
            if fragmented_tables
            else version
        )

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List table directories not referenced by the last ``keep_versions`` versions, for a retention job to delete.

        Call this only while no job is writing to the store, since an unpublished draft's directories are listed too.
        """
        latest_number = self.latest().number
        retained = (
            self.version(number)
            for number in range(
                max(1, latest_number - keep_versions + 1), latest_number + 1
            )
        )
        tables = (table for version in retained for table in version.tables.values())
        referenced_paths = {
            path for table in tables for path in table.folders + table.patched_keys
        }
        existing_paths = (
            f"{_TABLES_DIR}/{name}" for name in self.folder.names(_TABLES_DIR)
        )
        return [
            self.folder.child(path)
            for path in existing_paths
            if path not in referenced_paths
        ]


def _manifest_name(number: int) -> str:
    return f"{_MANIFESTS_DIR}/{number:010d}.json"
