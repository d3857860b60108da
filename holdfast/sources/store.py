"""Storage for job outputs: named Parquet tables with atomic multi-table commits.

Overwriting a folder deletes the old table before the new one exists. Instead, every write goes to
a new subfolder, `<table>/<commit>-<random>/`, and becomes visible once a small JSON commit file in
`_commits/` references it. A job that fails midway leaves the previous tables readable, and
metadata (`notes`) such as "load 17 is applied" is committed atomically with the rows it describes.

Each folder supports one writer at a time. A writer only deletes superseded subfolders it wrote.
"""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from itertools import groupby
from posixpath import basename, dirname
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdfast.session import run_in_parallel, session_options
from holdfast.sources.folders import Folder

# Tables that support compaction are compacted rather than growing beyond this many parts.
MAX_PARTS = 16

# Superseded files are retained for this many commits so that in-flight readers can finish.
RETAINED_COMMITS = 5

# Each task keeps one file open per partition value, up to this limit, to avoid sorting its rows.
_UNSORTED_WRITE_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": 8}

_COMMITS_DIR = "_commits"
_WRITE_NAME_PATTERN = re.compile(r"(?P<version>\d{6,})-[0-9a-f]{12}")


class Store:
    """A snapshot of a folder's tables, taken on opening and advanced by this instance's commits."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, folder)
        commits = [
            name
            for name in self.folder.names_in(_COMMITS_DIR)
            if name.endswith(".json")
        ]
        last_commit = (
            self.folder.read_json(f"{_COMMITS_DIR}/{commits[-1]}") if commits else {}
        )
        self.version: int = last_commit.get("version", 0)
        self.tables: dict[str, dict[str, Any]] = last_commit.get("tables", {})
        self.notes: dict[str, Any] = last_commit.get("notes", {})
        self._last_needed: dict[str, int] = {}

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's current parts."""
        if name not in self:
            raise LookupError(f"{self.folder.uri} holds no committed {name!r}")
        return [self.folder.path(part) for part in self.tables[name]["parts"]]

    def read(self, name: str) -> DataFrame:
        paths = self.paths(name)
        table = self.tables[name]
        if not (paths and table.get("partitioned")):
            return self.spark.read.schema(table["schema"]).parquet(*paths)
        dfs = [
            self.spark.read.schema(table["schema"])
            .option("basePath", base)
            .parquet(*partitions)
            for base, partitions in groupby(sorted(paths), key=dirname)
        ]
        return reduce(DataFrame.union, dfs).select(
            StructType.fromDDL(table["schema"]).names
        )

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[Transaction]:
        """Open a transaction, and commit its writes and `notes` if the block succeeds."""
        txn = Transaction(self, notes)
        try:
            yield txn
        finally:
            for scratch_dir in txn.scratch:
                self.folder.remove(scratch_dir)
        commit_file = f"{_COMMITS_DIR}/{txn.version:010d}.json"
        self.folder.create_json(
            commit_file,
            {"version": txn.version, "tables": txn.tables, "notes": txn.notes},
        )
        self.version, self.tables, self.notes = txn.version, txn.tables, txn.notes
        self._last_needed |= dict.fromkeys([commit_file, *txn.written], self.version)
        self._remove_own_superseded_files()

    def superseded(self) -> list[str]:
        """List subfolders from past commits that no table references, for manual cleanup."""
        in_use = self._in_use()
        return [
            self.folder.path(f"{name}/{write_dir}")
            for name in self.folder.names_in(".")
            for write_dir in self.folder.names_in(name)
            if (match := _WRITE_NAME_PATTERN.fullmatch(write_dir))
            and int(match["version"]) <= self.version
            and f"{name}/{write_dir}" not in in_use
        ]

    def _in_use(self) -> set[str]:
        parts = {part for table in self.tables.values() for part in table["parts"]}
        return parts | {dirname(part) for part in parts}

    def _remove_own_superseded_files(self) -> None:
        in_use = self._in_use()
        for path, last_used_version in list(self._last_needed.items()):
            if path in in_use:
                self._last_needed[path] = self.version
            elif self.version - last_used_version > RETAINED_COMMITS:
                self.folder.remove(path)
                del self._last_needed[path]


class Transaction:
    """The staged writes of one commit. They are not visible through `store` until committed."""

    def __init__(self, store: Store, notes: Mapping[str, Any]) -> None:
        self.store = store
        self.version = store.version + 1
        self.tables = copy.deepcopy(store.tables)
        self.notes = {**store.notes, **notes}
        self.written: list[str] = []
        self.scratch: list[str] = []

    def pin(self, key: str, value: str) -> None:
        """Record a setting the stored data depends on, raising if it differs from the saved one."""
        if self.notes.setdefault(key, value) != value:
            raise ValueError(
                f"{self.store.folder.uri} was built with {key} {self.notes[key]}"
            )

    def declare(self, name: str, schema: str) -> None:
        """Create an empty table with the given schema if it does not exist."""
        self.tables.setdefault(name, {"schema": schema, "parts": []})

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the written rows."""
        self.tables.pop(name, None)
        return self.append(name, df)

    def replace_all(self, dfs: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables in parallel."""
        run_in_parallel(
            self.store.spark, (partial(self.replace, *table) for table in dfs.items())
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` without rewriting existing data and return the written rows."""
        part = self._new_part(name)
        self._add_parts(name, [part], df)
        return self._write(df, self.store.folder.path(part))

    def append_or_compact(
        self, name: str, df: DataFrame, compact: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append `df`, or at `MAX_PARTS` parts, rewrite the old and new rows using `compact`."""
        if name in self.store and len(self.store.paths(name)) >= MAX_PARTS:
            self.replace(name, compact(df.unionByName(self.store.read(name))))
        else:
            self.append(name, df)

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, values: Sequence[Any]
    ) -> None:
        """Overwrite only the `column` partitions listed in `values` or present in `df`."""
        parts = self._write_partitioned(name, df, column)
        replaced = {f"{column}={value}" for value in values} | set(map(basename, parts))
        old_parts = self.tables.pop(name, {"parts": []})["parts"]
        self._add_parts(
            name, [p for p in old_parts if basename(p) not in replaced] + parts, df
        )
        self.tables[name]["partitioned"] = True

    def distribute(
        self, df: DataFrame, columns: Mapping[str, Sequence[str]], replace: bool = False
    ) -> DataFrame:
        """Route each row to the table named in its `destination` column, evaluating `df` once.

        `columns` maps each destination table to its columns. Returns all the written rows.
        """
        parts = self._write_partitioned("rows", df, "destination")
        for name, table_columns in columns.items():
            if replace:
                self.tables.pop(name, None)
            table_parts = [
                part for part in parts if basename(part) == f"destination={name}"
            ]
            self._add_parts(name, table_parts, df.select(*table_columns))
            if table_parts:
                self._merge_newest_parts(name)
        base_paths = {self.store.folder.path(dirname(part)) for part in parts}
        return self.store.spark.read.schema(df.schema).parquet(*base_paths)

    def replace_files(self, name: str) -> str:
        """Return a new output path for a non-Parquet artifact, such as a model or CSV export."""
        part = self._new_part(name)
        self.tables[name] = {"parts": [part]}
        return self.store.folder.path(part)

    def scratch_folder(self) -> str:
        """Return a new temporary path that is deleted when the transaction ends."""
        self.scratch.append(f"scratch-{uuid.uuid4().hex}")
        return self.store.folder.path(self.scratch[-1])

    def intermediate(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to temporary files, which also gives joins its size statistics."""
        return self._write(df, self.scratch_folder())

    def _merge_newest_parts(self, name: str) -> None:
        """Run tiered compaction, merging every `MAX_PARTS` parts of a tier into one of the next.

        This keeps an append-only table's part count low without a full rewrite for each small load.
        """
        table = self.tables[name]
        folder = self.store.folder
        append_count = table["additions"] = table.get("additions", 0) + 1
        while append_count % MAX_PARTS == 0:
            newest_paths = map(folder.path, table["parts"][-MAX_PARTS:])
            df = self.store.spark.read.schema(table["schema"]).parquet(*newest_paths)
            table["parts"][-MAX_PARTS:] = [self._new_part(name)]
            self._write(df.hint("rebalance"), folder.path(table["parts"][-1]))
            append_count //= MAX_PARTS

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        df.write.parquet(path)
        return self.store.spark.read.schema(df.schema).parquet(path)

    def _new_part(self, name: str) -> str:
        part = f"{name}/{self.version:06d}-{uuid.uuid4().hex[:12]}"
        self.written.append(part)
        return part

    def _write_partitioned(self, name: str, df: DataFrame, column: str) -> list[str]:
        base = self._new_part(name)
        with session_options(df.sparkSession, _UNSORTED_WRITE_OPTIONS):
            df.write.partitionBy(column).parquet(self.store.folder.path(base))
        children = self.store.folder.names_in(base)
        return [
            f"{base}/{child}" for child in children if child.startswith(f"{column}=")
        ]

    def _add_parts(self, name: str, parts: Sequence[str], df: DataFrame) -> None:
        schema = df.schema.toNullable().toDDL()
        self.declare(name, schema)
        table = self.tables[name]
        if set(StructType.fromDDL(table["schema"])) != set(StructType.fromDDL(schema)):
            raise ValueError(
                f"{name} holds ({table['schema']}) and cannot take ({schema})"
            )
        table["parts"] += parts
