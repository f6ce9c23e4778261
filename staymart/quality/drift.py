"""Audit source changes over time and detect drift between the source and an incrementally loaded warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from staymart.catalog import job
from staymart.functions.dates import is_on_or_before
from staymart.functions.measures import money_sum, coalesce_zero
from staymart.operators.merge import overwrite_changed
from staymart.operators.sets import union_all
from staymart.periods import BASELINE_DATE, CALENDAR
from staymart.plans.dimensions import FACILITIES, HOTELS, ROOMS, Dimension
from staymart.plans.facts import get_booking_lines_in_range
from staymart.plans.star import SourceStar, StoredStar
from staymart.sources.extract import Extract
from staymart.sources.schema import BOOKING_DETAIL, MASTER_TABLES, SourceTable
from staymart.storage.store import TableStore

_CURRENT_SNAPSHOT_DATE = date.max
"""Sentinel date that sorts the current tables after all snapshots."""


@job
def source_change_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count master rows added, removed or changed between consecutive snapshots, ending with the current table.

    ``to_date`` is null for the current table. An id missing from one snapshot counts as removed, then added.
    """
    extract = Extract.current(spark, source_dir)
    transitions = union_all(
        _count_snapshot_transitions(extract, table) for table in MASTER_TABLES
    )
    # The data is small from here on: at most one row per table and date pair.
    snapshot_counts = transitions.groupBy("table_name", "from_date").agg(
        F.sum("ids").alias("ids"),
        F.min("next_date").alias("next_date"),
        min_by("ids", "next_date").alias("carried"),
        min_by("same", "next_date").alias("same"),
    )
    window = Window.partitionBy("table_name").orderBy("from_date")
    to_date = lead("from_date").over(window)
    retained, unchanged = (
        coalesce_zero(when(col("next_date") == to_date, col(c)))
        for c in ("carried", "same")
    )
    return snapshot_counts.select(
        "table_name",
        "from_date",
        when(to_date < _CURRENT_SNAPSHOT_DATE, to_date).alias("to_date"),
        (lead("ids", 1, 0).over(window) - retained).alias("added"),
        (col("ids") - retained).alias("removed"),
        (retained - unchanged).alias("changed"),
        unchanged.alias("unchanged"),
    ).filter(col("from_date") < _CURRENT_SNAPSHOT_DATE)


def find_stale_attributes(
    dimension: Dimension, stored_df: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Return the string attributes that differ between a dimension's stored and source members.

    Attributes are reported under their source column names, e.g. ``facility_name`` as ``service_name``.
    """
    natural_key = dimension.rule.natural_key
    comparisons = [
        struct(
            lit(name.replace(dimension.name, dimension.source)).alias("attribute"),
            col(f"stored.{name}").alias("warehouse_value"),
            col(f"source.{name}").alias("source_value"),
        )
        for name, dtype in source_df.dtypes
        if dtype == "string"
    ]
    return (
        stored_df.alias("stored")
        .join(source_df.alias("source"), natural_key)
        .select(
            lit(dimension.name).alias("dimension"),
            col(natural_key).alias("natural_id"),
            inline(array(*comparisons)),
        )
        .filter("warehouse_value IS DISTINCT FROM source_value")
    )


@job
def stale_dimension_attributes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report dimension attributes left stale because merges ignore addresses and changes to or from null.

    Without ``warehouse_dir``, simulate merging the current source into the baseline and check the result.
    """
    current = Extract.current(spark, source_dir)
    baseline = Extract.as_of(spark, source_dir, BASELINE_DATE)
    star = (
        StoredStar(TableStore(spark, warehouse_dir).latest()) if warehouse_dir else None
    )

    def get_stored_members(dimension: Dimension) -> DataFrame:
        if star:
            return star.members(dimension)
        return overwrite_changed(
            dimension.members(baseline), dimension.members(current), dimension.rule
        )

    return union_all(
        find_stale_attributes(
            dimension, get_stored_members(dimension), dimension.members(current)
        )
        for dimension in (HOTELS, FACILITIES, ROOMS)
    )


def compute_revenue_drift(facts: DataFrame) -> DataFrame:
    """Break down the difference between room facts' stored ``amount`` and ``rebuilt`` amount by hotel, year and cause.

    Repriced facts were loaded at a price that has since changed. Orphaned facts (``stranded_facts``) have no
    rebuilt amount because their guest, room or hotel was deleted from the source.
    """
    stored_amount = col("amount")
    rebuilt_amount = col("rebuilt")
    return facts.groupBy("hotel_id", "year").agg(
        money_sum(stored_amount).alias("stored_amount"),
        money_sum(rebuilt_amount).alias("rebuilt_amount"),
        count_if(stored_amount != rebuilt_amount).alias("repriced_facts"),
        money_sum(stored_amount - rebuilt_amount).alias("repriced_gap"),
        count_if(rebuilt_amount.isNull()).alias("stranded_facts"),
        money_sum(stored_amount, rebuilt_amount.isNull()).alias("stranded_amount"),
    )


@job
def incremental_revenue_drift(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile room revenue between an incrementally loaded warehouse and a full rebuild.

    Without ``warehouse_dir``, simulate the baseline load and one incremental load and check the resulting facts.
    """
    current = Extract.current(spark, source_dir)
    if not warehouse_dir:
        return compute_revenue_drift(
            _simulate_incremental_facts(
                Extract.as_of(spark, source_dir, BASELINE_DATE), current
            )
        )
    star = StoredStar(TableStore(spark, warehouse_dir).latest())
    join_keys = list(BOOKING_DETAIL.key)
    rebuilt_facts = SourceStar(current, star.span).room_facts.select(
        *join_keys, col("amount").alias("rebuilt")
    )
    return compute_revenue_drift(star.room_facts.join(rebuilt_facts, join_keys, "left"))


def _count_snapshot_transitions(extract: Extract, table: SourceTable) -> DataFrame:
    """Count total and unchanged ids, grouped by snapshot date and the next snapshot date on which each id appears."""
    current_df = extract[table.name].withColumn(
        "snapshot_date", lit(_CURRENT_SNAPSHOT_DATE)
    )
    row_struct = struct(*table.columns)
    window = Window.partitionBy(*table.key).orderBy("snapshot_date")
    return (
        extract[f"{table.name}_snapshot"]
        .union(current_df)
        .select(
            lit(table.name).alias("table_name"),
            col("snapshot_date").alias("from_date"),
            lead("snapshot_date").over(window).alias("next_date"),
            lead(row_struct).over(window).eqNullSafe(row_struct).alias("is_same"),
        )
        .groupBy("table_name", "from_date", "next_date")
        .agg(count("*").alias("ids"), count_if("is_same").alias("same"))
    )


def _simulate_incremental_facts(baseline: Extract, current: Extract) -> DataFrame:
    """Return the room facts that loading ``baseline`` then ``current`` would produce, with their ``rebuilt`` amount.

    To avoid running three loads, booking lines are joined once to guests and rooms that carry both their
    baseline (``*_then``) and current (``*_now``) state.
    """

    def build_presence_flags(table: str) -> DataFrame:
        baseline_ids = baseline[table].selectExpr(
            f"{table}_id", f"true AS {table}_then"
        )
        return baseline_ids.join(
            current[table].selectExpr(f"{table}_id", f"true AS {table}_now"),
            f"{table}_id",
            "full",
        )

    def get_room_state(extract: Extract, suffix: str) -> DataFrame:
        rooms = extract["room"].join(build_presence_flags("hotel"), "hotel_id")
        return rooms.selectExpr(
            "room_id",
            f"struct(hotel_id, price, hotel_{suffix} AS has_hotel) AS room_{suffix}",
        )

    in_baseline = is_on_or_before("entered_at", BASELINE_DATE)
    in_initial_load = expr(
        "line_then AND booking_then AND guest_then AND room_then.has_hotel"
    )
    return (
        get_booking_lines_in_range(
            current["booking_detail"].withColumn("line_then", in_baseline), CALENDAR
        )
        .join(current["booking"].withColumn("booking_then", in_baseline), "booking_id")
        .join(build_presence_flags("guest"), "guest_id")
        .join(
            get_room_state(baseline, "then").join(
                get_room_state(current, "now"), "room_id", "full"
            ),
            "room_id",
        )
        .withColumn(
            "loaded", when(in_initial_load, col("room_then")).otherwise(col("room_now"))
        )
        .filter("loaded IS NOT NULL")
        .selectExpr(
            "loaded.hotel_id",
            "year",
            "duration_days * loaded.price AS amount",
            "if(guest_now AND room_now.has_hotel, duration_days * room_now.price, NULL) AS rebuilt",
        )
    )
