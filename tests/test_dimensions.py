"""Tests for surrogate keys and idempotency of dimension loads. Attributes are covered by the SQL definition tests."""

from datetime import date

import pytest

from staymart.operators.keys import DuplicateKeyError
from staymart.periods import BASELINE_DATE, RUN_DATE
from staymart.plans import dimensions
from staymart.plans.dimensions import (
    FACILITIES,
    GUESTS,
    HOTELS,
    ROOMS,
    load_dimension,
    merge_dimension,
)
from staymart.plans.recovery import reload_key_continuity
from staymart.plans.room_history import dim_room_history
from staymart.sources.extract import Extract
from staymart.storage.store import TableStore
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_source import SNAPSHOT_DATES
from tests.support.source import write_source

pytestmark = pytest.mark.usefixtures("uncompiled")


@pytest.mark.parametrize(
    "dimension", dimensions.DIMENSIONS, ids=lambda dimension: dimension.name
)
def test_merge_preserves_keys_continues_sequence_and_is_idempotent(
    spark, odd_dir, dimension
):
    rule, store = dimension.rule, TableStore(spark)

    def read_key_map(version):
        return dict(
            store.at(version)
            .read(dimension.table)
            .select(rule.surrogate_key, rule.natural_key)
            .collect()
        )

    with store.publishing() as draft:
        load_result = load_dimension(
            draft, dimension, Extract.as_of(spark, odd_dir, BASELINE_DATE)
        )
    with store.publishing() as draft:
        merge_result = merge_dimension(
            draft, dimension, Extract.current(spark, odd_dir), RUN_DATE
        )
    assert sorted(read_key_map(1)) == list(range(1, load_result.row_count + 1))
    assert sorted(read_key_map(2)) == list(
        range(1, load_result.row_count + merge_result.inserted + 1)
    )
    assert read_key_map(1).items() < read_key_map(2).items()
    assert_same_rows(
        collect_rows(merge_result.rows.drop("action")),
        collect_rows(draft.read(dimension.table)),
    )

    before = store.latest()
    with store.publishing() as draft:
        rerun_result = merge_dimension(
            draft, dimension, Extract.current(spark, odd_dir), date(2025, 9, 1)
        )
    assert (rerun_result.inserted, rerun_result.updated, rerun_result.expired) == (
        0,
        0,
        0,
    )
    assert_same_rows(
        collect_rows(store.latest().read(dimension.table)),
        collect_rows(before.read(dimension.table)),
    )


@pytest.mark.parametrize(
    ("dimension", "old", "new", "action"),
    [
        (GUESTS, {"state": " ", "country": ""}, {"state": "", "country": " "}, "keep"),
        (
            GUESTS,
            {"state": "S", "country": "C", "region": None},
            {"state": "s", "country": "c", "region": ""},
            "update",
        ),
        (
            HOTELS,
            {"email": None, "city": "Balby"},
            {"email": "desk", "city": "Modru"},
            "keep",
        ),
        (HOTELS, {"rating": None}, {}, "update"),
        (FACILITIES, {"service_type": "Dining"}, {"service_type": ""}, "keep"),
        (FACILITIES, {"service_type": "Dining"}, {"service_type": "dining"}, "update"),
    ],
)
def test_merge_change_detection(spark, tmp_path, dimension, old, new, action):
    source_dir = write_source(
        tmp_path, **{f"{dimension.source}_snapshot": [old], dimension.source: [new]}
    )
    merge_job = getattr(dimensions, f"{dimension.table.name}_merge")
    assert [row.action for row in merge_job(spark, source_dir).collect()] == [action]


def test_scd2_room_versions_are_contiguous_at_run_date(spark, tmp_path):
    source_dir = write_source(
        tmp_path, room_snapshot=[{"bed_count": 1}], room=[{"bed_count": 2}]
    )
    old, new = (
        dimensions.dim_room_scd2(spark, source_dir, run_date=date(2025, 3, 1))
        .orderBy("room_key")
        .collect()
    )
    assert (old.bed_count, old.expiry_date, old.current_flag) == (
        1,
        date(2025, 2, 28),
        "N",
    )
    assert (new.bed_count, new.effective_date, new.current_flag) == (
        2,
        date(2025, 3, 1),
        "Y",
    )


def test_scd2_rejects_run_date_before_current_effective_date(
    spark, tmp_path, store_dir
):
    first_dir = write_source(
        tmp_path / "first", room_snapshot=[{"bed_count": 1}], room=[{"bed_count": 2}]
    )
    dimensions.dim_room_scd2(spark, first_dir, store_dir)
    version_before = TableStore(spark, store_dir).latest().version
    second_dir = write_source(tmp_path / "second", room=[{"bed_count": 3}])
    with pytest.raises(ValueError, match=f"version that began on {RUN_DATE}"):
        dimensions.dim_room_scd2(
            spark, second_dir, store_dir, run_date=date(2025, 3, 1)
        )
    assert TableStore(spark, store_dir).latest().version == version_before


def test_insert_only_merge_does_not_rewrite_existing_files(spark, tmp_path, store_dir):
    source_dir = write_source(
        tmp_path / "source", hotel_snapshot=[{}], hotel=[{}, {"hotel_id": 2}]
    )
    dimensions.dim_hotel_merge(spark, source_dir, store_dir)
    store = TableStore(spark, store_dir)
    assert store.latest().extends(store.at(1), HOTELS.table)
    assert dict(
        store.latest().read(HOTELS.table).select("hotel_id", "hotel_key").collect()
    ) == {1: 1, 2: 2}


@pytest.mark.parametrize(
    "job", [dimensions.dim_hotel_initial, dimensions.dim_hotel_merge]
)
def test_rejects_duplicate_natural_key(spark, tmp_path, store_dir, job):
    source_dir = write_source(
        tmp_path / "source", hotel=[{"hotel_id": 5}, {"hotel_id": 5}, {"hotel_id": 6}]
    )
    with pytest.raises(DuplicateKeyError, match="hotel_id, such as 5"):
        job(spark, source_dir, store_dir)
    assert not TableStore(spark, store_dir).latest().has_rows(HOTELS.table)


def test_reload_continues_surrogate_key_sequence(spark, odd_dir):
    keys_by_load = {}
    for row in reload_key_continuity(spark, odd_dir).collect():
        keys_by_load.setdefault(
            (row.dimension, row.first_key, row.last_key), []
        ).append(row.surrogate_key)
    assert len(keys_by_load) == 8
    assert all(
        sorted(keys) == list(range(first, last + 1))
        for (_, first, last), keys in keys_by_load.items()
    )


def test_backfilled_history_matches_sequential_snapshot_merges(spark, odd_dir):
    with TableStore(spark).publishing() as draft:
        load_dimension(draft, ROOMS, Extract.as_of(spark, odd_dir, SNAPSHOT_DATES[0]))
        for snapshot_date in SNAPSHOT_DATES[1:]:
            merge_dimension(
                draft,
                ROOMS,
                Extract.as_of(spark, odd_dir, snapshot_date),
                snapshot_date,
            )
    history_df = dim_room_history(spark, odd_dir)
    assert_same_rows(
        collect_rows(history_df.drop("room_key")),
        collect_rows(draft.read(ROOMS.table).drop("room_key")),
    )
    versions = history_df.orderBy("room_id", "effective_date").collect()
    assert sorted(row.room_key for row in versions) == list(range(1, len(versions) + 1))
    assert versions == sorted(versions, key=lambda row: (row.room_id, row.room_key))


@pytest.mark.parametrize(
    "job",
    [dim_room_history, dimensions.dim_guest_initial, dimensions.dim_facility_initial],
)
def test_rejects_overwrite_of_dimension_referenced_by_facts(
    spark, odd_dir, odd_warehouse, job
):
    with pytest.raises(dimensions.KeysInUseError, match="facts"):
        job(spark, odd_dir, odd_warehouse)
    assert TableStore(spark, odd_warehouse).latest().version == 1
