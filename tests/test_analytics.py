"""Tests for analytics without an exact SQL definition: error bounds of approximate aggregates, and hotel flow rank."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from staymart.analytics.estimates import (
    LEAD_TIME_QUANTILES,
    approx_distinct_guests,
    approx_heavy_guests,
    approx_lead_time_quantiles,
)
from staymart.analytics.flows import BAND_BITS, hotel_flow_rank, hotel_moves
from tests.support.compare import assert_same_rows, query_definition_rows, collect_rows
from tests.support.source import read_table, write_source


@pytest.fixture(params=["large_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_flow_rank_matches_reference_power_iteration(spark, source_dir):
    hotel_ids = [row["hotel_id"] for row in read_table(source_dir, "hotel")]
    stays = sorted(
        {
            (row["guest_id"], row["day"], row["hotel_id"])
            for row in query_definition_rows("room_facts", source_dir)
        }
    )
    moves = [
        (prev[2], curr[2])
        for prev, curr in pairwise(stays)
        if prev[0] == curr[0] and prev[2] != curr[2]
    ]
    moves_out, moves_in = (Counter(endpoints) for endpoints in zip(*moves))
    scores = dict.fromkeys(hotel_ids, 1 / len(hotel_ids))
    for _ in range(20):
        contributions = dict.fromkeys(
            hotel_ids,
            sum(scores[hotel_id] for hotel_id in hotel_ids if not moves_out[hotel_id])
            / len(hotel_ids),
        )
        for source, target in moves:
            contributions[target] += scores[source] / moves_out[source]
        scores = {
            hotel_id: 0.15 / len(hotel_ids) + 0.85 * contributions[hotel_id]
            for hotel_id in hotel_ids
        }
    assert math.isclose(sum(scores.values()), 1)
    expected = [
        {
            "hotel_id": hotel_id,
            "moves_in": moves_in[hotel_id],
            "moves_out": moves_out[hotel_id],
            "score": scores[hotel_id],
        }
        for hotel_id in hotel_ids
    ]
    assert_same_rows(collect_rows(hotel_flow_rank(spark, source_dir)), expected)


def test_hotel_moves_are_counted_across_hotel_id_bands_and_days(spark):
    rng = random.Random(0)
    hotel_ids = [
        (band << BAND_BITS) + offset
        for band in (-1, 0, 1, 2, 1 << 30)
        for offset in (-1, 0, 1)
    ]
    stays = [
        (rng.randrange(9), rng.randrange(12), rng.choice(hotel_ids)) for _ in range(500)
    ]
    moves = [
        (prev[2], curr[2])
        for prev, curr in pairwise(sorted(set(stays)))
        if prev[0] == curr[0]
    ]
    actual = hotel_moves(
        spark.createDataFrame(stays, "guest_id bigint, day int, hotel_id bigint")
    ).collect()
    assert {row[:2]: row.weight for row in actual} == Counter(
        move for move in moves if move[0] != move[1]
    )


def test_approx_distinct_guests_is_within_error_bounds(spark, folder):
    groups = defaultdict(list)
    for fact in query_definition_rows("all_facts", folder):
        hotel_id, year = fact["hotel_id"], fact["year"]
        for group_key in (
            (0, hotel_id, year),
            (1, hotel_id, None),
            (2, None, year),
            (3, None, None),
        ):
            groups[group_key].append(fact["guest_id"])
    rows = approx_distinct_guests(spark, folder).collect()
    assert {row[:3]: row.facts for row in rows} == {
        group_key: len(guest_ids) for group_key, guest_ids in groups.items()
    }
    errors = [
        (abs(row.guests_estimate - exact), exact)
        for row in rows
        for exact in [len(set(groups[row[:3]]))]
    ]
    assert all(error <= max(0.10 * exact, 6) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.99 * len(
        rows
    )
    assert min(row.guests_estimate for row in rows) >= 1


def test_approx_lead_time_quantiles_are_within_error_bounds(spark, folder):
    groups = defaultdict(list)
    for fact in query_definition_rows("room_facts", folder):
        if fact["lead_days"] > 0:
            groups[fact["year"], fact["quarter"]].append(fact["lead_days"])
    rows = approx_lead_time_quantiles(spark, folder).collect()
    assert {row[:2]: row.stays for row in rows} == {
        group_key: len(lead_times) for group_key, lead_times in groups.items()
    }
    for row in rows:
        lead_times = groups[row[:2]]
        assert row.p50_days <= row.p90_days <= row.p99_days
        for column, quantile in LEAD_TIME_QUANTILES.items():
            assert row[column] in lead_times
            assert (
                sum(days < row[column] for days in lead_times)
                <= (quantile + 0.005) * len(lead_times) + 1
            )
            assert (
                sum(days <= row[column] for days in lead_times)
                >= (quantile - 0.005) * len(lead_times) - 1
            )


def assert_heavy_hitters_found(spark, source_dir):
    usage_rows = read_table(source_dir, "guest_service")
    year_counts = Counter(usage["usage_date"].year for usage in usage_rows)
    exact_counts = Counter(
        (usage["usage_date"].year, usage["guest_id"]) for usage in usage_rows
    )
    estimates = {
        (row.year, row.guest_id): row
        for row in approx_heavy_guests(spark, source_dir).collect()
    }
    assert estimates.keys() >= {
        key
        for key, count in exact_counts.items()
        if count >= 0.002 * year_counts[key[0]]
    }
    for key, row in estimates.items():
        assert row.year_rows == year_counts[row.year]
        assert (
            exact_counts[key]
            >= 0.001 * row.year_rows
            >= abs(row.rows_estimate - exact_counts[key])
        )


def test_finds_heavy_hitters(spark, folder):
    assert_heavy_hitters_found(spark, folder)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    guest_ids = [-1] * 200 + [-2] * 99 + [-3] * 30_000 + list(range(69_701))
    assert_heavy_hitters_found(
        spark,
        write_source(tmp_path, guest_service=[{"guest_id": key} for key in guest_ids]),
    )
