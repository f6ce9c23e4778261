"""Versioned Parquet tables with atomic multi-table commits.

Spark writes every change to a new directory, ``TABLE/write=ID``. A numbered JSON manifest in
``_versions`` then lists the directories that make up each table, and readers see only what the
latest manifest lists. A job that stops before writing its manifest commits nothing. Data
files are never overwritten or deleted, so earlier versions stay readable.
"""

from __future__ import annotations

import json
from collections.abc import Container, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count

from staymart.operators.joins import broadcast_if_small
from staymart.session import apply_runtime_defaults, create_literal_df
from staymart.storage.files import Folder
from staymart.storage.scratch import new_scratch_path
from staymart.storage.table import Table, to_schema_ddl

DAYS_PER_FOLDER = "days_per_folder"
"""Store state key for the number of days per partition in date-partitioned tables."""


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits a version while this job's transaction is open."""


class TableStore:
    """A directory of versioned tables that supports a single writer and any number of concurrent readers."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        """Open the store at ``location``, or a new one in the shared scratch directory."""
        apply_runtime_defaults(spark)
        self.spark = spark
        self.is_scratch = location is None
        self.folder = Folder(spark, location or new_scratch_path(spark, "store"))
        # Data directories are immutable, so their file listings can be cached.
        self._open = lru_cache(maxsize=64)(self._open_folders)
        self.names_in = lru_cache(maxsize=1024)(self.folder.names_in)

    def latest(self) -> Snapshot:
        """Return the latest committed snapshot. All tables are empty at version 0."""
        return self.at(self._latest_version())

    def at(self, version: int) -> Snapshot:
        """Return the snapshot as of ``version``."""
        if version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.folder.read_text(_version_file_path(version)))
        return Snapshot(self, version, manifest["folders"], manifest["state"])

    @contextmanager
    def publishing(self) -> Iterator[Transaction]:
        """Yield a transaction for the next version, and commit it if the block exits without an error."""
        base = self.latest()
        txn = Transaction(self, base.version + 1, base.folders, base.state)
        yield txn
        manifest = json.dumps(
            {"folders": txn.folders, "state": txn.state}, indent=1, sort_keys=True
        )
        try:
            self.folder.create(_version_file_path(txn.version), manifest.encode())
        except FileExistsError as error:
            raise ConcurrentWriteError(f"another job has published {error}") from error

    def scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given data directories of ``table``."""
        if not folders:
            return create_literal_df(self.spark, table.columns)
        df = self._open(
            table.name,
            to_schema_ddl({**table.columns, "write": "string"}),
            tuple(folders),
        )
        return df.selectExpr(*table.columns)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List data directories that no retained version references: superseded data and writes from failed jobs.

        Call this only while no job is writing, because an open transaction's directories are also unreferenced.
        """
        if keep_versions < 1:
            raise ValueError("the latest version must be kept")
        retained = [
            self.at(version).folders
            for version in range(self._latest_version(), 0, -1)[:keep_versions]
        ]
        referenced = {
            f"{name}/{folder}"
            for tables in retained
            for name in tables
            for folder in tables[name]
        }
        parents = {name for tables in retained for name in tables} | {
            path.rpartition("/")[0] for path in referenced
        }
        entries = {
            f"{path}/{name}"
            for path in parents - referenced
            for name in self.folder.names_in(path)
        }
        unused = [
            path
            for path in entries - referenced - parents
            if "=" in path.rpartition("/")[2]
        ]
        return sorted(f"{self.folder.location}/{path}" for path in unused)

    def _open_folders(
        self, table_name: str, schema: str, folders: Sequence[str]
    ) -> DataFrame:
        base_path = f"{self.folder.location}/{table_name}"
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders))

    def _latest_version(self) -> int:
        """Binary search the contiguous version numbers to avoid listing a stream's thousands of manifests."""
        low, high = 0, 1
        while self.folder.exists(_version_file_path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high)
                if self.folder.exists(_version_file_path(mid))
                else (low, mid)
            )
        return low


@dataclass(frozen=True)
class Snapshot:
    """One version of a store: each table's data directories and the small JSON ``state`` that jobs commit with them."""

    store: TableStore
    version: int
    folders: dict[str, list[str]]
    state: dict[str, Any]

    def read(self, table: Table) -> DataFrame:
        """Read all rows of ``table`` at this version."""
        return self.store.scan(table, self._folders_of(table))

    def was_written(self, table: Table) -> bool:
        """Return whether any job has written ``table``, even if the write was empty."""
        return table.name in self.folders

    def has_rows(self, table: Table) -> bool:
        return bool(self._folders_of(table))

    def partitions_of(self, table: Table, rows: DataFrame) -> list[int]:
        """Return the distinct partitions of ``table`` that ``rows`` belong to."""
        return rows.agg(collect_set(self._partition_value(table))).first()[0]

    def read_partitions(self, table: Table, partitions: Container[int]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        layout = self._folders_by_partition(table)
        return self.store.scan(
            table,
            [
                folder
                for value in layout
                if value in partitions
                for folder in layout[value]
            ],
        )

    def read_matching(
        self, table: Table, rows: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Read the rows of a partitioned table that match ``rows``, using a semi join on the ``on`` columns.

        The join keys default to the table's key and must determine the partition. Other partitions are pruned,
        and a small set of keys is broadcast to avoid shuffling the stored data.
        """
        if not self.has_rows(table):
            return self.read(table)
        keys_df = rows.select(*(on or table.key))
        key_count, partitions = keys_df.agg(
            count("*"), collect_set(self._partition_value(table))
        ).first()
        distinct_keys_df = broadcast_if_small(keys_df.distinct(), key_count)
        return self.read_partitions(table, set(partitions)).join(
            distinct_keys_df, keys_df.columns, "left_semi"
        )

    def extends(self, base: Snapshot, table: Table) -> bool:
        """Return whether all changes to ``table`` since ``base`` were appends."""
        return set(base._folders_of(table)) <= set(self._folders_of(table))

    def changes_since(self, base: Snapshot, table: Table) -> DataFrame:
        """Return rows inserted or updated since ``base``. Directories shared by both versions are not read."""
        current = set(self._folders_of(table))
        prior = set(base._folders_of(table))
        added_df = self.store.scan(table, sorted(current - prior))
        return (
            added_df.exceptAll(self.store.scan(table, sorted(prior - current)))
            if prior - current
            else added_df
        )

    def _folders_of(self, table: Table) -> list[str]:
        return self.folders.get(table.name, [])

    def _partition_value(self, table: Table) -> Column:
        return table.partition.value(self.state.get(DAYS_PER_FOLDER, 1))

    def _folders_by_partition(self, table: Table) -> dict[int, list[str]]:
        partition_prefix = f"/{table.partition.name}="
        layout: dict[int, list[str]] = {}
        for folder in self._folders_of(table):
            children = (
                []
                if partition_prefix in folder
                else self.store.names_in(f"{table.name}/{folder}")
            )
            for path in (folder, *(f"{folder}/{name}" for name in children)):
                if partition_prefix in path:
                    layout.setdefault(
                        int(path.partition(partition_prefix)[2]), []
                    ).append(path)
        return layout


@dataclass(frozen=True)
class WriteResult:
    """The output directories, row count and observed metrics of a single write in a transaction."""

    store: TableStore
    table: Table
    folders: list[str]
    row_count: int
    measured: dict[str, Any]

    def read(self) -> DataFrame:
        return self.store.scan(self.table, self.folders)


class Transaction(Snapshot):
    """The uncommitted next version of a store. It reads its own writes, which others cannot see until commit.

    Different tables may be written from different threads.
    """

    def clear(self, table: Table) -> None:
        """Truncate ``table``."""
        self.folders[table.name] = []

    def replace(
        self, table: Table, rows: DataFrame, **aggregates: Column
    ) -> WriteResult:
        """Overwrite ``table`` with ``rows``."""
        result = self._write(table, rows, **aggregates)
        self.folders[table.name] = result.folders
        return result

    def append(self, table: Table, rows: DataFrame) -> WriteResult:
        """Append ``rows`` to ``table`` without rewriting existing data."""
        result = self._write(table, rows)
        self.folders[table.name] = self._folders_of(table) + result.folders
        return result

    def append_new(self, table: Table, rows: DataFrame) -> WriteResult:
        """Deduplicate ``rows`` by key and append those whose key is not yet in the partitioned table."""
        key_cols = list(table.key)
        existing_df = self.read_matching(table, rows)
        return self.append(
            table,
            rows.dropDuplicates(key_cols).join(existing_df, key_cols, "left_anti"),
        )

    def upsert(
        self, table: Table, rows: DataFrame, replaced: DataFrame | None = None
    ) -> WriteResult:
        """Upsert ``rows`` into a partitioned table, removing the existing rows in ``replaced``.

        ``replaced`` defaults to the rows with matching keys. Only partitions containing a replaced row are rewritten.
        """
        result = self._write(table, rows)
        if self.has_rows(table):
            replaced = (
                self.read_matching(table, result.read())
                if replaced is None
                else replaced
            )
            if affected := set(self.partitions_of(table, replaced)):
                unchanged_df = self.read_partitions(table, affected).join(
                    replaced, list(table.key), "left_anti"
                )
                self._replace_partitions(table, affected, unchanged_df)
        self.folders[table.name] = self._folders_of(table) + result.folders
        return result

    def compact(self, table: Table, max_folders: int) -> None:
        """Compact each partition that spans more than ``max_folders`` directories into one directory."""
        if len(self._folders_of(table)) <= max_folders:
            return
        layout = self._folders_by_partition(table)
        if fragmented := {
            value for value, folders in layout.items() if len(folders) > max_folders
        }:
            self._replace_partitions(
                table, fragmented, self.read_partitions(table, fragmented)
            )

    def _replace_partitions(
        self, table: Table, partitions: Container[int], rows: DataFrame
    ) -> None:
        layout = self._folders_by_partition(table)
        retained = [
            folder
            for value, folders in layout.items()
            if value not in partitions
            for folder in folders
        ]
        self.folders[table.name] = retained + self._write(table, rows).folders

    def _write(
        self, table: Table, rows: DataFrame, **aggregates: Column
    ) -> WriteResult:
        rows = rows.selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in table.columns.items()
            )
        )
        partition_by = []
        if table.partition:
            partition_by.append(table.partition.name)
            # Rebalancing merges small partitions and splits large ones to produce evenly sized files.
            rows = rows.withColumn(
                table.partition.name, self._partition_value(table)
            ).hint("rebalance", *partition_by)
        observation = Observation()
        metric_exprs = (expr.alias(name) for name, expr in aggregates.items())
        observed_df = rows.observe(
            observation, count("*").alias("row_count"), *metric_exprs
        )
        folder = f"write={uuid4().hex}"
        observed_df.write.parquet(
            f"{self.store.folder.location}/{table.name}/{folder}",
            partitionBy=partition_by,
        )
        metrics = observation.get
        row_count = metrics.pop("row_count")
        return WriteResult(
            self.store, table, [folder] if row_count else [], row_count, metrics
        )


def _version_file_path(version: int) -> str:
    return f"_versions/{version:010d}.json"
