import json

from staymart.plans.loads import initial_load
from staymart.quality.scrub import SCRUB_REJECTS, source_scrub
from staymart.sources.extract import Extract
from staymart.sources.schema import EXTRACTED_TABLES
from staymart.storage.store import TableStore
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.source import read_table, write_source


def satisfies_constraints(field, value):
    if value is None:
        return not field.required
    size = len(str(abs(value) if isinstance(value, int) else value))
    in_bounds = not field.bounds or field.bounds[0] <= value <= field.bounds[1]
    return (
        size <= (field.size or size)
        and in_bounds
        and value in (field.allowed or [value])
    )


def clean_value(field, value):
    if isinstance(value, str):
        canonical_values = {
            allowed.encode().lower(): allowed for allowed in field.allowed
        }
        value = (
            canonical_values.get(value.strip(" ").encode().lower(), value.strip(" "))
            or None
        )
    return value if field.required or satisfies_constraints(field, value) else None


def reference_scrub(source_dir):
    outcomes, valid_rows = [], {}
    for table in EXTRACTED_TABLES:
        rows_by_key = {
            tuple(row[name] for name in table.key): row
            for row in read_table(source_dir, table.name)
        }
        parent_ids = {
            field.name: {row[field.name] for row in valid_rows[field.parent]}
            for field in table.foreign_keys
        }
        valid_rows[table.name], seen_emails = [], set()
        for key, original in sorted(rows_by_key.items()):
            row = original | {
                field.name: clean_value(field, original[field.name])
                for field in table.fields
            }
            if "email" in row:
                row["email"] = None if row["email"] in seen_emails else row["email"]
                seen_emails.add(row["email"])
            outcome = (
                "kept"
                if all(row[name] in ids for name, ids in parent_ids.items())
                else "orphan"
            )
            outcome = (
                outcome
                if all(
                    satisfies_constraints(field, row[field.name])
                    for field in table.fields
                )
                else "bad_value"
            )
            change_count = sum(
                row[name] != (None if value == "" else value)
                for name, value in original.items()
            )
            outcomes.append(
                (table.name, *(*key, None, None)[:3], change_count, outcome)
            )
            valid_rows[table.name] += [row] * (outcome == "kept")
    return outcomes, valid_rows


def test_scrub_matches_reference_implementation(spark, source_dir, store_dir):
    outcomes, valid_rows = reference_scrub(source_dir)
    assert sorted(
        map(tuple, source_scrub(spark, source_dir, store_dir).collect())
    ) == sorted(outcomes)
    for name, rows in valid_rows.items():
        assert_same_rows(collect_rows(Extract.current(spark, store_dir)[name]), rows)
    rejects_df = TableStore(spark, store_dir).latest().read(SCRUB_REJECTS)
    assert rejects_df.count() == len(outcomes) - sum(map(len, valid_rows.values()))


def test_scrub_is_idempotent_and_output_is_loadable(
    spark, uncompiled, tmp_path, store_dir
):
    # Deliberately malformed values; the last one contains a non-ASCII Kelvin sign.
    rooms = [{"room_type": " sUITE "}, {"room_id": 2, "room_type": " tent "}]
    bookings = [
        {"payment_method": "cash"},
        {"booking_id": 2, "payment_method": "Ban\N{KELVIN SIGN} Transfer"},
    ]
    tables = {
        "room": rooms,
        "booking": bookings,
        "booking_detail": [{}, {"room_id": 2}, {"booking_id": 2}],
    }
    source_dir = write_source(tmp_path / "source", hotel=[{}], guest=[{}], **tables)
    source_scrub(spark, source_dir, store_dir)
    (rejected_room,) = (
        TableStore(spark, store_dir)
        .latest()
        .read(SCRUB_REJECTS)
        .filter("table_name = 'room'")
        .collect()
    )
    assert (
        rejected_room.outcome,
        json.loads(rejected_room.source_row)["room_type"],
    ) == ("bad_value", " tent ")
    assert [
        row[-2:] for row in source_scrub(spark, store_dir, store_dir).collect()
    ] == [(0, "kept")] * 5
    assert (
        initial_load(spark, store_dir)
        .filter("table_name = 'fact_booking_room'")
        .first()
        .row_count
        == 1
    )
