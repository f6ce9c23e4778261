"""Maintain the guest and room dimensions from snapshots that arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by, struct

from staymart.catalog import job
from staymart.operators.keys import with_dense_keys
from staymart.operators.sets import union_all
from staymart.plans.dimensions import (
    GUESTS,
    ROOM_VERSION_COLUMNS,
    next_key,
    advance_key_counter,
)
from staymart.plans.room_history import room_versions
from staymart.plans.schema import DIM_GUEST, DIM_ROOM
from staymart.sources.extract import Extract
from staymart.storage.scratch import checkpoint_with_metrics
from staymart.storage.store import Transaction, TableStore, WriteResult
from staymart.storage.table import Partition, Table
from staymart.streaming.jobs import StreamJob

LIVE_GUESTS = Table(
    "live_guests",
    {**DIM_GUEST.columns, "first_seen": "date", "last_seen": "date"},
    key=("guest_id",),
    partition=Partition.by_id("guest_id"),
)

SEEN_ROOM_SNAPSHOTS = Table(
    "seen_room_snapshots",
    {**DIM_ROOM.types_of("room_id", "room_type", "bed_count"), "snapshot_date": "date"},
    key=("room_id", "snapshot_date"),
    partition=Partition.by_id("room_id"),
)

LIVE_ROOM_VERSIONS = Table(
    "live_room_versions",
    DIM_ROOM.types_of(*ROOM_VERSION_COLUMNS),
    key=("room_id", "effective_date"),
    partition=Partition.by_id("room_id"),
)


def _upsert_guests(draft: Transaction, arrived: Extract) -> WriteResult:
    guests_df = GUESTS.cleanse(GUESTS.describe(arrived["guest_snapshot"]))
    guests_df = guests_df.withColumns(
        {"first_seen": col("snapshot_date"), "last_seen": col("snapshot_date")}
    )
    existing_df = draft.read_matching(LIVE_GUESTS, guests_df)
    latest_df = (
        union_all([existing_df, guests_df])
        .groupBy("guest_id")
        .agg(
            F.max("guest_key").alias("guest_key"),
            max_by(struct(*GUESTS.rule.tracked), "last_seen").alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .select("guest_key", "guest_id", "latest.*", "first_seen", "last_seen")
    )
    is_new = col("guest_key").isNull()
    latest_df, metrics = checkpoint_with_metrics(latest_df, new=count_if(is_new))
    new_df = latest_df.filter(is_new).drop("guest_key")
    first_key = next_key(draft, LIVE_GUESTS)
    new_df = with_dense_keys(
        new_df, "guest_key", "guest_id", most_rows=metrics["new"], first_key=first_key
    )
    advance_key_counter(draft, LIVE_GUESTS, metrics["new"])
    return draft.upsert(
        LIVE_GUESTS, latest_df.filter(~is_new).unionByName(new_df), replaced=existing_df
    )


def _rebuild_room_versions(draft: Transaction, arrived: Extract) -> WriteResult:
    """Rebuild the history of each room with a new snapshot, since a late arrival can split or merge versions."""
    new_df = draft.append_new(SEEN_ROOM_SNAPSHOTS, arrived["room_snapshot"]).read()
    snapshots_df = draft.read_matching(SEEN_ROOM_SNAPSHOTS, new_df, on=["room_id"])
    stale_df = draft.read_matching(LIVE_ROOM_VERSIONS, new_df, on=["room_id"])
    return draft.upsert(
        LIVE_ROOM_VERSIONS, room_versions(snapshots_df), replaced=stale_df
    )


GUEST_UPSERT = StreamJob(
    "guest_upsert",
    feeds={
        "guest_snapshot": (
            "guest_id",
            "first_name",
            "last_name",
            "state",
            "country",
            "region",
            "snapshot_date",
        )
    },
    tables=[LIVE_GUESTS],
    merge=_upsert_guests,
)

ROOM_VERSIONS = StreamJob(
    "room_versions",
    feeds={"room_snapshot": tuple(SEEN_ROOM_SNAPSHOTS.columns)},
    tables=[SEEN_ROOM_SNAPSHOTS, LIVE_ROOM_VERSIONS],
    merge=_rebuild_room_versions,
)


@job
def stream_guest_upsert(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert each guest's latest cleansed attributes under a stable surrogate key; older rows never overwrite them."""
    return GUEST_UPSERT.catch_up(source_dir, TableStore(spark, store_dir)).read(
        LIVE_GUESTS
    )


@job
def stream_room_versions(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain each room's version history in snapshot date order, regardless of arrival order."""
    return ROOM_VERSIONS.catch_up(source_dir, TableStore(spark, store_dir)).read(
        LIVE_ROOM_VERSIONS
    )
