"""Compare the generic operators with brute-force results, with AQE partition coalescing disabled."""

import math
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from staymart.operators.components import connected_components
from staymart.operators.cooccurrence import count_item_pairs
from staymart.operators.integrity import ForeignKey, count_orphans
from staymart.operators.intervals import find_overlapping_intervals
from staymart.operators.keys import with_dense_keys
from staymart.operators.ranking import with_ranks


@pytest.fixture(autouse=True)
def many_partitions(settings):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def frame(spark):
    return lambda columns, rows: spark.createDataFrame(
        pa.table(dict(zip(columns.split(), zip(*rows))))
    )


@pytest.fixture
def rng():
    return random.Random(5)


def test_dense_keys_are_contiguous_and_independent_of_partitioning(frame, rng):
    ids_df = frame(
        "id",
        [
            (value,)
            for value in {
                -(2**63),
                2**63 - 1,
                *(rng.getrandbits(40) for _ in range(20_000)),
            }
        ],
    )
    original_keys, repartitioned_keys = (
        dict(
            with_dense_keys(
                df, "key", "id", most_rows=20_002, first_key=2**33
            ).collect()
        )
        for df in (ids_df, ids_df.repartition(5))
    )
    assert sorted(original_keys) == list(range(2**33, 2**33 + ids_df.count()))
    assert original_keys == repartitioned_keys


@pytest.mark.parametrize("descending", [True, False])
def test_ranks_and_running_totals(frame, rng, descending):
    cents = [0] * 200 + [
        rng.choice([1, -1]) * rng.randrange(10 ** rng.randrange(1, 15))
        for _ in range(300)
    ]
    cents += [10**12 + rng.randrange(20) for _ in range(100)]
    rows = [
        (rng.choice([None, "a", "a", "b"]), Decimal(value).scaleb(-2))
        for value in cents
    ]
    ranked = with_ranks(
        frame("team value", rows), "value", within=["team"], descending=descending
    ).collect()
    assert Counter((row.team, row.value) for row in ranked) == Counter(rows)
    for row in ranked:
        group = [value for team, value in rows if team == row.team]
        preceding = [
            value
            for value in group
            if (value > row.value if descending else value < row.value)
        ]
        assert (row.rank, row.group_size, row.group_total) == (
            len(preceding) + 1,
            len(group),
            sum(group),
        )
        assert row.running_total == sum(preceding) + row.value * group.count(row.value)


def test_overlapping_intervals_match_brute_force(frame, rng):
    starts = [(rng.choice([1, 1, 2, 3]), rng.randrange(-50, 150)) for _ in range(150)]
    rows = [
        (n, key, start, start + rng.choice([1, 1, 2, 5, 40]))
        for n, (key, start) in enumerate(starts)
    ]
    rows += [
        (150, *rows[0][1:]),
        (151, 4, 0, 2),
        (152, 4, 2, 3),
        (153, 5, 0, 1),
        (154, 5, 0, 1),
    ]
    expected = []
    for row_id, row_key, *bounds in rows:
        points = set(range(*bounds))
        overlaps = [
            points & set(range(start, stop))
            for n, key, start, stop in rows
            if key == row_key and n != row_id
        ]
        if any(overlaps):
            expected.append(
                (row_id, sum(map(bool, overlaps)), len(set().union(*overlaps)))
            )
    actual_df = find_overlapping_intervals(
        frame("n key start stop", rows), "key"
    ).select("n", "overlaps", "shared")
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_connected_components_on_path_star_and_random_graphs(frame, rng):
    edges = [*pairwise(rng.sample(range(-300, 300), 600)), *pairwise(range(1000, 1600))]
    edges += [(5000, leaf) for leaf in range(2000, 2500)] + [(7, 7), (2**62, 2**62)]
    edges += [
        (rng.randrange(6000, 6900), rng.randrange(6000, 6900)) for _ in range(500)
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        sorted(
            map(
                tuple,
                connected_components(frame("a b", edges))
                .select("node", "root")
                .collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize("items_per_shelf", [64, 4])
def test_item_pair_counts_with_single_and_multiple_blocks(frame, rng, items_per_shelf):
    rows = [
        (rng.choice([0, rng.randrange(60)]), f"item {rng.randrange(25)}")
        for _ in range(500)
    ]
    owners = defaultdict(set)
    for owner, item in rows:
        owners[item].add(owner)
    total_owners = len(set().union(*owners.values()))
    pairs = count_item_pairs(
        frame("owner item", rows), "owner", "item", items_per_shelf
    ).collect()
    assert sorted((row.item_a, row.item_b) for row in pairs) == [
        (a, b) for a, b in combinations(sorted(owners), 2) if owners[a] & owners[b]
    ]
    for row in pairs:
        a, b = owners[row.item_a], owners[row.item_b]
        assert (row.owners_a, row.owners_b, row.owners_both) == (
            len(a),
            len(b),
            len(a & b),
        )
        assert math.isclose(row.lift, len(a & b) * total_owners / (len(a) * len(b)))


def test_null_foreign_key_is_orphan_even_if_parent_has_null_key(frame):
    child = frame("a b", [(1, 1), (1, 2), (1, 2), (None, 1)])
    parent = frame("a b", [(1, 1), (1, 1), (2, 2), (None, 1)])
    counts = count_orphans(
        [
            ForeignKey(child, parent, columns, {"name": "".join(columns)})
            for columns in ("ab", "b")
        ]
    )
    assert sorted(map(tuple, counts.collect())) == [("ab", 4, 3, 2), ("b", 4, 0, 0)]
