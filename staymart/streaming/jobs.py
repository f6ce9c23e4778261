"""Run incremental loads into a table store with Structured Streaming.

Rows can arrive hours or years late, so any watermark would drop some of them. Job state is therefore
stored in partitioned tables alongside the results rather than in executor state. Each micro-batch is
merged into those tables and committed as a single version. The merges are idempotent, so a batch that
Spark replays after a restart has no effect.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from staymart.operators.sets import union_all
from staymart.plans.steps import LogEntry, load_stage
from staymart.sources.extract import Extract, read_source_stream
from staymart.storage.store import (
    DAYS_PER_FOLDER,
    Transaction,
    Snapshot,
    TableStore,
    WriteResult,
)
from staymart.storage.table import Table

BATCH_BYTES = 1 << 40
"""Maximum bytes per feed in a micro-batch (1 TiB). Limits the work lost if a backlog load is interrupted."""

MAX_FOLDERS_PER_PARTITION = 16
"""Partitions that span more folders than this are compacted into a single folder."""


@dataclass(frozen=True)
class StreamJob:
    """Definition of a streaming load.

    ``feeds`` maps each streaming source table to the columns to select. ``merge`` applies one micro-batch to
    ``tables`` and returns the inserted or updated result rows. In the extract passed to ``merge``, the feeds
    contain only the current batch's rows, and all other tables are re-read from the source.
    """

    name: str
    feeds: Mapping[str, Sequence[str]]
    tables: Sequence[Table]
    merge: Callable[[Transaction, Extract], WriteResult]

    def start(
        self,
        source_dir: str,
        store: TableStore,
        *,
        every: str | None = None,
        batch_bytes: int = BATCH_BYTES,
        days_per_folder: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from the store's checkpoint.

        ``every`` is the trigger interval. If omitted, the query processes all available data and stops.

        ``days_per_folder`` is fixed by the store's first batch. It defaults to 1 so that a batch reads and rewrites
        only the affected days. Scratch stores are never updated by later runs, so they default to one year per
        folder to reduce the file count.
        """
        folder_days = days_per_folder or (366 if store.is_scratch else 1)
        stream_df = union_all(
            read_source_stream(store.spark, source_dir, feed, batch_bytes).select(
                lit(feed).alias("feed"), *columns
            )
            for feed, columns in self.feeds.items()
        )
        location = store.folder.location
        return (
            stream_df.writeStream.foreachBatch(
                lambda df, _: self.publish_batch(df, source_dir, location, folder_days)
            )
            .option("checkpointLocation", f"{location}/_progress/{self.name}")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def catch_up(
        self, source_dir: str, store: TableStore, **options: int | None
    ) -> Snapshot:
        """Process all available data and return the latest snapshot. ``options`` are passed to :meth:`start`."""
        self.start(source_dir, store, **options).awaitTermination()
        return store.latest()

    def publish_batch(
        self, batch: DataFrame, source_dir: str, location: str, days_per_folder: int
    ) -> None:
        """Merge one micro-batch into the store at ``location``."""
        spark = batch.sparkSession
        static = Extract.current(spark, source_dir)

        def read_table(name: str) -> DataFrame:
            return (
                batch.filter(col("feed") == name).select(*self.feeds[name])
                if name in self.feeds
                else static[name]
            )

        with load_stage(TableStore(spark, location), self.name) as (draft, log):
            draft.state.setdefault(DAYS_PER_FOLDER, days_per_folder)
            log.append(
                LogEntry.of(self.name, self.merge(draft, Extract(spark, read_table)))
            )
            for table in self.tables:
                draft.compact(table, MAX_FOLDERS_PER_PARTITION)
