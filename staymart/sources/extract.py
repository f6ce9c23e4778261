"""Read the booking database from a directory of Parquet extracts.

The directory contains ``NAME.parquet`` (a file or a directory) for each current table, and
``NAME_snapshot.parquet`` with dated snapshots of each master table. All readers treat empty
strings as null, matching the booking database. A table store to which the scrub job has published
the current tables can also be used as the source directory.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from staymart.functions.dates import is_on_or_before
from staymart.operators.sets import union_all
from staymart.session import apply_runtime_defaults
from staymart.sources.schema import MASTER_TABLES, TABLES
from staymart.storage.store import TableStore
from staymart.storage.table import Table, to_schema_ddl

_SNAPSHOT_SUFFIX = "_snapshot"


class Extract:
    """The source tables for one load, opened lazily and accessed by name: ``extract["booking"]``."""

    def __init__(
        self, spark: SparkSession, open_table: Callable[[str], DataFrame]
    ) -> None:
        apply_runtime_defaults(spark)
        self.spark = spark
        self._open_table = cache(open_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    @classmethod
    def current(cls, spark: SparkSession, source_dir: str) -> Extract:
        """Return the current source state. Snapshot tables are also available: ``extract["room_snapshot"]``."""
        published = TableStore(spark, source_dir).latest()

        def open_table(name: str) -> DataFrame:
            table = get_published_table(name)
            return (
                published.read(table)
                if published.was_written(table)
                else _read_table(spark, source_dir, name)
            )

        return cls(spark, open_table)

    @classmethod
    def as_of(cls, spark: SparkSession, source_dir: str, as_of_date: date) -> Extract:
        """Return the source at the end of ``as_of_date``: that day's snapshots and the transactions entered by then."""

        def open_table(name: str) -> DataFrame:
            if TABLES[name].is_transactional:
                return _read_table(spark, source_dir, name).filter(
                    is_on_or_before("entered_at", as_of_date)
                )
            snapshots = _read_table(spark, source_dir, name + _SNAPSHOT_SUFFIX)
            return snapshots.filter(col("snapshot_date") == as_of_date).drop(
                "snapshot_date"
            )

        return cls(spark, open_table)

    def where_dated(self, predicate: Callable[[str], Column]) -> Extract:
        """Filter booking lines and service usage by applying ``predicate`` to their check-in or usage time."""

        def open_table(name: str) -> DataFrame:
            event_time_col = TABLES[name.removesuffix(_SNAPSHOT_SUFFIX)].dated_by
            return (
                self[name].filter(predicate(event_time_col))
                if event_time_col
                else self[name]
            )

        return Extract(self.spark, open_table)


def list_snapshot_dates(extract: Extract) -> list[date]:
    """Return the distinct snapshot dates across all master tables, in ascending order."""
    dates_df = union_all(
        extract[table.name + _SNAPSHOT_SUFFIX].select("snapshot_date")
        for table in MASTER_TABLES
    )
    return sorted(row.snapshot_date for row in dates_df.distinct().collect())


def read_source_stream(
    spark: SparkSession, source_dir: str, name: str, max_batch_bytes: int
) -> DataFrame:
    """Read a table as a stream that ingests new files as they arrive in its directory.

    Each micro-batch reads up to ``max_batch_bytes``, but at least one file. Remaining files go to later batches.
    """
    columns = get_extract_columns(name)
    reader = spark.readStream.schema(to_schema_ddl(columns)).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # A plain path must be a directory; a glob pattern also matches a single-file table.
    return _empty_text_as_null(
        reader.parquet(f"{source_dir}/{{{name}.parquet}}"), columns
    )


def get_extract_columns(name: str) -> dict[str, str]:
    """Return an extract file's declared columns, plus ``snapshot_date`` or ``entered_at`` where applicable."""
    table = TABLES[name.removesuffix(_SNAPSHOT_SUFFIX)]
    if name.endswith(_SNAPSHOT_SUFFIX):
        return {**table.columns, "snapshot_date": "date"}
    return (
        {**table.columns, "entered_at": "timestamp_ntz"}
        if table.is_transactional
        else table.columns
    )


def get_published_table(name: str) -> Table:
    """Return the table definition for a source extract published to a table store."""
    return Table(
        f"source_{name}",
        get_extract_columns(name),
        TABLES[name.removesuffix(_SNAPSHOT_SUFFIX)].key,
    )


def _read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    columns = get_extract_columns(name)
    df = spark.read.schema(to_schema_ddl(columns)).parquet(
        f"{source_dir}/{name}.parquet"
    )
    return _empty_text_as_null(df, columns)


def _empty_text_as_null(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *(
            f"nullif({name}, '') AS {name}" if data_type == "string" else name
            for name, data_type in columns.items()
        )
    )
