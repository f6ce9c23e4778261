"""Test that streaming loads match their definitions regardless of arrival order, batch boundaries and restarts."""

import random
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from staymart.storage.store import TableStore
from staymart.streaming import dimensions, facts, jobs, line_matching, takings, visits
from tests.support.compare import assert_matches_definition
from tests.support.odd_source import generate_edge_case_tables
from tests.support.source import TABLE_NAMES, add_file, write_source

pytestmark = pytest.mark.usefixtures("uncompiled")

STREAMS = [
    (facts.ROOM_FACTS, facts.stream_room_facts),
    (facts.FACILITY_FACTS, facts.stream_facility_facts),
    (dimensions.GUEST_UPSERT, dimensions.stream_guest_upsert),
    (dimensions.ROOM_VERSIONS, dimensions.stream_room_versions),
    (takings.DAILY_HOTEL_REVENUE, takings.stream_daily_hotel_revenue),
    (line_matching.BOOKING_LINE_MATCH, line_matching.stream_booking_line_match),
    (visits.GUEST_VISITS, visits.stream_guest_visits),
]


class FailAfterPublish(jobs.StreamJob):
    """Force a replay by failing after a batch is published but before Spark commits it to the checkpoint."""

    def publish_batch(self, *args):
        super().publish_batch(*args)
        raise OSError("stopped by the test")


def write_source_batches(source_dir, feeds, parts):
    """Write the static edge-case tables, then one batch of shuffled rows for each feed per iteration."""
    tables = generate_edge_case_tables()
    for name in TABLE_NAMES:
        random.Random(name).shuffle(tables[name])
        if name not in feeds:
            add_file(source_dir, name, tables[name])
    for batch_index in range(parts):
        for name in feeds:
            add_file(source_dir, name, tables[name][batch_index::parts])
        yield batch_index


@pytest.mark.parametrize(
    ("stream", "run"), STREAMS, ids=[stream.name for stream, _ in STREAMS]
)
def test_out_of_order_batches_with_replay_match_definition(
    spark, settings, odd_dir, tmp_path, store_dir, stream, run
):
    source_dir = str(tmp_path / "source")
    store = TableStore(spark, store_dir)
    batches = write_source_batches(source_dir, stream.feeds, parts=3)
    next(batches)
    stream.catch_up(source_dir, store, days_per_folder=7)
    next(batches)
    broadcast_disabled = settings(
        {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )  # Simulate a large batch.
    with broadcast_disabled, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        FailAfterPublish(**vars(stream)).catch_up(source_dir, store)
    next(batches)
    assert_matches_definition(run(spark, source_dir, store_dir), run.__name__, odd_dir)
    assert store.latest().version == 4


def test_backlog_exceeding_batch_size_is_fully_loaded(
    spark, odd_dir, tmp_path, store_dir
):
    stream = takings.DAILY_HOTEL_REVENUE
    source_dir = str(tmp_path / "source")
    batches = list(write_source_batches(source_dir, stream.feeds, parts=3))
    snapshot = stream.catch_up(
        source_dir, TableStore(spark, store_dir), batch_bytes=1, days_per_folder=366
    )
    assert snapshot.version == len(batches)
    assert_matches_definition(
        snapshot.read(takings.DAILY_REVENUE), "stream_daily_hotel_revenue", odd_dir
    )


def test_failed_batch_publishes_nothing_and_is_retried_on_restart(
    spark, odd_dir, store_dir
):
    stream = takings.DAILY_HOTEL_REVENUE
    store = TableStore(spark, store_dir)

    def merge_and_fail(draft, batch):
        stream.merge(draft, batch)
        raise OSError("stopped by the test")

    with pytest.raises(StreamingQueryException):
        replace(stream, merge=merge_and_fail).catch_up(odd_dir, store)
    assert store.latest().version == 0
    result_df = takings.stream_daily_hotel_revenue(
        spark, odd_dir, store_dir, days_per_folder=366
    )
    assert_matches_definition(result_df, "stream_daily_hotel_revenue", odd_dir)


def test_guest_surrogate_keys_are_stable_across_batches_and_compaction(
    spark, tmp_path, store_dir, monkeypatch
):
    monkeypatch.setattr(jobs, "MAX_FOLDERS_PER_PARTITION", 1)
    source_dir = str(tmp_path / "source")
    previous_keys = {}
    for _ in write_source_batches(source_dir, dimensions.GUEST_UPSERT.feeds, parts=3):
        guests = dimensions.stream_guest_upsert(spark, source_dir, store_dir).collect()
        keys = {row.guest_id: row.guest_key for row in guests}
        assert previous_keys.items() <= keys.items()
        assert sorted(keys.values()) == list(range(1, len(guests) + 1))
        previous_keys = keys


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (facts.FACILITY_FACTS, facts.LIVE_FACILITY_FACTS),
        (takings.DAILY_HOTEL_REVENUE, takings.DAILY_REVENUE),
        (visits.GUEST_VISITS, visits.VISITS),
    ],
    ids=["facility_facts", "takings", "visits"],
)
def test_batch_rewrites_only_affected_date_partitions(
    spark, tmp_path, store_dir, stream, table
):
    def make_usage_row(days, hour=12):
        return {"usage_date": datetime(2020, 1, 1, hour) + timedelta(days=days)}

    history = [make_usage_row(days) for days in range(0, 120, 4)]
    source_dir = write_source(
        tmp_path / "source", hotel=[{}], guest=[{}], service=[{}], guest_service=history
    )
    store = TableStore(spark, store_dir)
    before = set(stream.catch_up(source_dir, store).read(table).inputFiles())
    add_file(
        source_dir, "guest_service", [make_usage_row(40, hour=8), make_usage_row(200)]
    )
    result_df = stream.catch_up(source_dir, store).read(table)
    after = set(result_df.inputFiles())
    assert (
        len(before),
        len(before - after),
        len(after - before),
        result_df.count(),
    ) == (30, 1, 2, 31)


@pytest.mark.parametrize(
    ("run", "counted"),
    [
        (takings.stream_daily_hotel_revenue, ["checkins", "uses"]),
        (visits.stream_guest_visits, ["uses"]),
    ],
    ids=["takings", "visits"],
)
def test_orphan_row_is_counted_when_redelivered_after_parent_arrives(
    spark, tmp_path, store_dir, run, counted
):
    feeds = {
        "booking_detail": [{}, {"room_id": 2}],
        "guest_service": [{}, {"service_id": 2}],
    }
    source_dir = write_source(tmp_path / "source", room=[{}], service=[{}], **feeds)
    assert run(spark, source_dir, store_dir).select(counted).collect() == [
        (1,) * len(counted)
    ]
    for name, rows in {
        "room": [{"room_id": 2}],
        "service": [{"service_id": 2}],
        **feeds,
    }.items():
        add_file(source_dir, name, rows)
    assert run(spark, source_dir, store_dir).select(counted).collect() == [
        (2,) * len(counted)
    ]


def test_late_booking_header_does_not_rewrite_matched_lines(spark, tmp_path, store_dir):
    lines = [{"booking_id": key} for key in (1, 2, 3)]
    source_dir = write_source(
        tmp_path / "source", booking=lines[:1], booking_detail=lines
    )
    store = TableStore(spark, store_dir)
    before = line_matching.BOOKING_LINE_MATCH.catch_up(source_dir, store)
    add_file(source_dir, "booking", lines[1:2])
    matches_df = line_matching.stream_booking_line_match(spark, source_dir, store_dir)
    assert sorted(matches_df.select("booking_id", "is_matched").collect()) == [
        (1, True),
        (2, True),
        (3, False),
    ]
    assert store.latest().extends(before, line_matching.LINE_MATCHES)


def test_late_usage_event_merges_two_visits_in_running_stream(
    spark, tmp_path, store_dir
):
    start = datetime(2020, 1, 1)
    store = TableStore(spark, store_dir)

    def make_usage_row(hours):
        return {"usage_date": start + timedelta(hours=hours)}

    source_dir = write_source(
        tmp_path / "source",
        service=[{}],
        guest_service=[make_usage_row(0), make_usage_row(96)],
    )
    query = visits.GUEST_VISITS.start(source_dir, store, every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert [row.uses for row in store.latest().read(visits.VISITS).collect()] == [
            1,
            1,
        ]
        add_file(tmp_path / "late", "guest_service", [make_usage_row(48)])
        for staged_file in Path(tmp_path, "late", "guest_service.parquet").iterdir():
            Path(source_dir, "guest_service.parquet", staged_file.name).hardlink_to(
                staged_file
            )
        query.processAllAvailable()
    finally:
        query.stop()
    assert [
        (row.first_use, row.uses)
        for row in store.latest().read(visits.VISITS).collect()
    ] == [(start, 3)]
