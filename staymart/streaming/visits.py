"""Sessionize the facility usage stream into visits per guest and hotel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, expr, sequence, to_date

from staymart.catalog import job
from staymart.functions.measures import MONEY, money_sum
from staymart.operators.intervals import merge_nearby
from staymart.operators.joins import counted
from staymart.sources.extract import Extract
from staymart.sources.schema import GUEST_SERVICE
from staymart.storage.scratch import checkpoint_with_metrics
from staymart.storage.store import Transaction, TableStore, WriteResult
from staymart.storage.table import Partition, Table
from staymart.streaming.jobs import StreamJob
from staymart.streaming.ledgers import USAGE_DAY_PARTITION, define_state_table

SESSION_GAP = "INTERVAL 48 HOURS"
"""Maximum gap between usage events in a visit. Must be at least one day, as events are pre-aggregated by day."""

_VISITOR_KEY = ["guest_id", "hotel_id"]
_MAX_VISIT_DAYS_KEY = "longest_visit_days"

VISIT_USAGE = define_state_table(
    "visit_uses", GUEST_SERVICE, USAGE_DAY_PARTITION, "total_amount"
)

VISITS = Table(
    "visits",
    {
        "guest_id": "bigint",
        "hotel_id": "bigint",
        "first_use": "timestamp_ntz",
        "last_use": "timestamp_ntz",
        "uses": "bigint",
        "amount": MONEY,
    },
    key=(*_VISITOR_KEY, "first_use"),
    partition=Partition.by_day("last_use"),
)


def _merge_visits(draft: Transaction, arrived: Extract) -> WriteResult:
    """Merge new usage events into the stored visits. A late event can extend a visit or merge two visits.

    Events with an unknown service are not marked as processed, so they count if redelivered once it exists.
    """
    valid_usage = arrived["guest_service"].join(
        arrived["service"], "service_id", "left_semi"
    )
    new_usage = (
        draft.append_new(VISIT_USAGE, valid_usage)
        .read()
        .join(arrived["service"], "service_id")
    )
    daily_usage = (
        new_usage.groupBy(*_VISITOR_KEY, to_date("usage_date").alias("day"))
        .agg(
            F.min("usage_date").alias("first_use"),
            F.max("usage_date").alias("last_use"),
            count("*").alias("uses"),
            money_sum("total_amount").alias("amount"),
        )
        .drop("day")
    )
    gap = expr(SESSION_GAP)
    existing = _read_candidate_visits(draft, daily_usage, gap)
    visits = merge_nearby(
        daily_usage.unionByName(existing),
        _VISITOR_KEY,
        "first_use",
        "last_use",
        gap,
        ["uses", "amount"],
    )
    visits, metrics = checkpoint_with_metrics(
        visits, longest=F.max(expr("datediff(date(last_use), date(first_use))"))
    )
    draft.state[_MAX_VISIT_DAYS_KEY] = max(
        draft.state.get(_MAX_VISIT_DAYS_KEY, 0), metrics["longest"] or 0
    )
    # A visit with the same key and usage count is unchanged, so exclude it from the upsert.
    join_keys = [*VISITS.key, "uses"]
    return draft.upsert(
        VISITS,
        visits.join(existing, join_keys, "left_anti"),
        replaced=existing.join(visits, join_keys, "left_anti"),
    )


def _read_candidate_visits(
    draft: Transaction, daily_usage: DataFrame, gap: Column
) -> DataFrame:
    """Read these visitors' stored visits, pruning partitions that cannot hold a visit within ``gap`` of new usage."""
    if not draft.has_rows(VISITS):
        return draft.read(VISITS)
    earliest = to_date(col("first_use") - gap).alias("earliest")
    latest = date_add(
        to_date(col("last_use") + gap), draft.state[_MAX_VISIT_DAYS_KEY]
    ).alias("latest")
    end_dates = (
        daily_usage.select(earliest, latest)
        .distinct()
        .select(explode(sequence("earliest", "latest")))
    )
    candidates = draft.read_partitions(
        VISITS, set(draft.partitions_of(VISITS, end_dates.toDF("last_use")))
    )
    return candidates.join(
        counted(daily_usage.select(_VISITOR_KEY).distinct()), _VISITOR_KEY, "left_semi"
    )


GUEST_VISITS = StreamJob(
    "guest_visits",
    feeds={"guest_service": tuple(VISIT_USAGE.columns)},
    tables=[VISIT_USAGE, VISITS],
    merge=_merge_visits,
)


@job
def stream_guest_visits(
    spark: SparkSession,
    source_dir: str,
    store_dir: str | None = None,
    days_per_folder: int | None = None,
) -> DataFrame:
    """Return one row per visit: a session of a guest's usage events at one hotel with no gap over 48 hours."""
    return GUEST_VISITS.catch_up(
        source_dir, TableStore(spark, store_dir), days_per_folder=days_per_folder
    ).read(VISITS)
