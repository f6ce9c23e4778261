"""Build the full SCD Type 2 room history from dated snapshots in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lag, last, lead, lit, when

from staymart.catalog import job
from staymart.operators.merge import OPEN_END_DATE
from staymart.plans.dimensions import (
    HISTORY_START,
    ROOM_VERSION_COLUMNS,
    ROOMS,
    replace_dimension,
)
from staymart.plans.steps import LogEntry, load_stage
from staymart.sources.extract import Extract
from staymart.storage.store import TableStore


def room_versions(snapshots_df: DataFrame) -> DataFrame:
    """Return the SCD Type 2 versions that merging each room's snapshots in date order would produce.

    A merge compares a snapshot with the current version and treats a null room type on either side as unchanged.
    A bed count change always starts a version. Between those changes, a room type starts a version if it
    differs from the last non-null type, unless the current version started with a null type. This needs no
    loop over dates, only a window partitioned by room, with at most one row per snapshot date.
    """
    room_window = Window.partitionBy("room_id").orderBy("snapshot_date")
    running_window = room_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = room_window.rowsBetween(Window.unboundedPreceding, -1)
    room_type = col("room_type")
    bed_count_changed = col("new_beds")
    next_start = col("next_start")
    version_has_type = last(
        when(bed_count_changed, room_type.isNotNull()), ignorenulls=True
    ).over(running_window)
    type_changed = room_type != last(room_type, ignorenulls=True).over(preceding_window)
    return (
        snapshots_df.withColumn(
            "new_beds", ~lag("bed_count").over(room_window).eqNullSafe(col("bed_count"))
        )
        .withColumn("opens", bed_count_changed | (version_has_type & type_changed))
        .filter("opens")
        .withColumn("next_start", lead("snapshot_date").over(room_window))
        .select(
            "room_id",
            col("snapshot_date").alias("effective_date"),
            "room_type",
            "bed_count",
            coalesce(date_sub(next_start, 1), lit(OPEN_END_DATE)).alias("expiry_date"),
            when(next_start.isNull(), "Y").otherwise("N").alias("current_flag"),
        )
    )


def build_backdated_room_versions(snapshots_df: DataFrame) -> DataFrame:
    """Like :func:`room_versions`, but backdate versions from the earliest snapshot to ``HISTORY_START``."""
    first_snapshot_date = snapshots_df.select(F.min("snapshot_date")).scalar()
    effective_date = col("effective_date")
    return room_versions(snapshots_df).withColumn(
        "effective_date",
        when(effective_date == first_snapshot_date, HISTORY_START).otherwise(
            effective_date
        ),
    )


@job
def dim_room_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the room dimension with the full version history from the source snapshots.

    All versions get new surrogate keys, so this must run before room facts are loaded.
    """
    snapshots_df = Extract.current(spark, source_dir)["room_snapshot"]
    with load_stage(TableStore(spark, warehouse_dir), "room_backfill") as (txn, log):
        result = replace_dimension(
            txn,
            ROOMS,
            build_backdated_room_versions(snapshots_df),
            most_rows=snapshots_df.count(),
        )
        log.append(LogEntry.of("room_backfill", result))
    return result.read().select("room_key", *ROOM_VERSION_COLUMNS)
