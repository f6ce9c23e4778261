"""State tables that track processed feed rows for deduplication across micro-batches.

They replace streaming ``dropDuplicates``, whose state could never be evicted.
"""

from __future__ import annotations

from staymart.sources.extract import get_extract_columns
from staymart.sources.schema import SourceTable
from staymart.storage.table import Partition, Table

BOOKING_PARTITION = Partition.by_id("booking_id")
USAGE_DAY_PARTITION = Partition.by_day("usage_date")


def define_state_table(
    name: str, feed: SourceTable, partition: Partition, *columns: str
) -> Table:
    """Define a table that stores the key and the given ``columns`` of each distinct row of ``feed``."""
    column_types = get_extract_columns(feed.name)
    return Table(
        name,
        {column: column_types[column] for column in (*feed.key, *columns)},
        feed.key,
        partition,
    )
