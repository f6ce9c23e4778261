"""Incrementally join the booking line stream to the booking header stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, expr, lit, to_date, when

from staymart.catalog import job
from staymart.operators.joins import join_lookup
from staymart.operators.sets import union_all
from staymart.sources.extract import Extract
from staymart.sources.schema import BOOKING, BOOKING_DETAIL
from staymart.storage.scratch import checkpoint
from staymart.storage.store import Transaction, TableStore, WriteResult
from staymart.streaming.jobs import StreamJob
from staymart.streaming.ledgers import BOOKING_PARTITION, define_state_table

MATCH_TOLERANCE = "INTERVAL 24 HOURS"
"""Maximum difference, in either direction, between the entry times of a line and its header."""

SEEN_HEADERS = define_state_table(
    "seen_headers", BOOKING, BOOKING_PARTITION, "guest_id", "payment_date", "entered_at"
)

PENDING_LINES = define_state_table(
    "waiting_lines", BOOKING_DETAIL, BOOKING_PARTITION, "checkin_date", "entered_at"
)
"""Lines whose header has not arrived yet. This table is small and is the only one that is not append-only."""

LINE_MATCHES = define_state_table(
    "line_matches", BOOKING_DETAIL, BOOKING_PARTITION
).with_columns(is_matched="boolean", guest_id="bigint", lead_days="int")


def _match_lines(draft: Transaction, arrived: Extract) -> WriteResult:
    """Join new and pending lines to their headers.

    A line stays pending until its header arrives. Its result is then final, even if it is outside the tolerance.
    """
    key = list(LINE_MATCHES.key)
    new_headers = draft.append_new(SEEN_HEADERS, arrived["booking"]).read()
    lines = arrived["booking_detail"]
    seen_keys = union_all(
        draft.read_matching(table, lines).select(key)
        for table in (LINE_MATCHES, PENDING_LINES)
    )
    resolved_lines = draft.read_matching(PENDING_LINES, new_headers, on=["booking_id"])
    lines_to_match = (
        lines.dropDuplicates(key)
        .join(seen_keys, key, "left_anti")
        .unionByName(resolved_lines)
    )

    booking_ids = lines.select("booking_id").union(new_headers.select("booking_id"))
    headers = draft.read_matching(SEEN_HEADERS, booking_ids).withColumnRenamed(
        "entered_at", "header_at"
    )
    within_tolerance = expr(
        f"header_at BETWEEN entered_at - {MATCH_TOLERANCE} AND entered_at + {MATCH_TOLERANCE}"
    )
    matches = join_lookup(lines_to_match, headers, ["booking_id"], "left").withColumns(
        {
            "is_matched": within_tolerance.eqNullSafe(True),
            "guest_id": when(within_tolerance, col("guest_id")),
            "lead_days": when(
                within_tolerance, datediff(to_date("checkin_date"), "payment_date")
            ),
        }
    )
    matches = checkpoint(matches)
    draft.upsert(
        PENDING_LINES, matches.filter("header_at IS NULL"), replaced=resolved_lines
    )
    return draft.append(LINE_MATCHES, matches.filter("header_at IS NOT NULL"))


BOOKING_LINE_MATCH = StreamJob(
    "booking_line_match",
    feeds={
        "booking_detail": tuple(PENDING_LINES.columns),
        "booking": tuple(SEEN_HEADERS.columns),
    },
    tables=[SEEN_HEADERS, PENDING_LINES, LINE_MATCHES],
    merge=_match_lines,
)


@job
def stream_booking_line_match(
    spark: SparkSession, source_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return every booking line, with guest and lead time if its header was entered within 24 hours of it."""
    snapshot = BOOKING_LINE_MATCH.catch_up(source_dir, TableStore(spark, store_dir))
    pending_lines = snapshot.read(PENDING_LINES).select(
        *PENDING_LINES.key, lit(False).alias("is_matched")
    )
    return union_all([snapshot.read(LINE_MATCHES), pending_lines])
