"""Test query plans under large-cluster conditions: no broadcast joins, and a hot key with a third of the rows."""

import pytest
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from staymart.catalog import all_jobs
from staymart.operators.intervals import find_overlapping_intervals
from staymart.operators.joins import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    counted,
    join_lookup,
)
from staymart.periods import RUN_DATE
from staymart.plans.facts import FACILITY_FACT
from staymart.plans.loads import run_initial_load
from staymart.plans.star import SourceStar, StoredStar, open_star
from staymart.reports.annual import report_annual
from staymart.reports.quarterly import report_quarterly
from staymart.sources.extract import Extract
from staymart.sources.schema import EXTRACTED_TABLES
from staymart.sources.synthetic import Volumes, generate_synthetic_extract
from staymart.storage.store import TableStore
from tests.support.compare import (
    assert_matches_definition,
    assert_same_rows,
    collect_rows,
)
from tests.support.source import write_source

JOBS = all_jobs()

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITION_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.leafNodeDefaultParallelism": "16",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def largest_task_share(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def with_hot_key(df, column):
    return df.withColumn(
        column, when(xxhash64(*df.columns) % 3 == 0, 1).otherwise(col(column))
    )


def test_lookup_join_against_aggregate_splits_skewed_partition(spark, settings):
    with settings(SMALL_PARTITION_CONF):
        skewed_df = with_hot_key(
            spark.range(90_000).selectExpr(
                "id % 5000 AS key", "xxhash64(id) AS payload"
            ),
            "key",
        )
        counts_df = skewed_df.groupBy("key").count()
        assert largest_task_share(skewed_df.join(counts_df, "key")) > 0.3
        assert largest_task_share(join_lookup(skewed_df, counts_df, ["key"])) < 0.1


@pytest.mark.parametrize("is_stored", [False, True])
def test_fact_partitions_are_balanced_with_skewed_room_or_service_key(
    spark, settings, is_stored
):
    base = generate_synthetic_extract(spark, Volumes())
    keys = {"booking_detail": "room_id", "guest_service": "service_id"}
    skewed = Extract(
        spark,
        lambda name: (
            with_hot_key(base[name], keys[name]) if name in keys else base[name]
        ),
    )
    store = TableStore(spark)
    if is_stored:
        run_initial_load(skewed, store)
    with settings(SMALL_PARTITION_CONF):
        star = StoredStar(store.latest()) if is_stored else SourceStar(skewed)
        assert largest_task_share(star.described_room_facts) < 0.1
        assert largest_task_share(star.described_facility_facts) < 0.1


def test_lifetime_value_partitions_by_guest_and_splits_hot_key(
    spark, settings, monkeypatch, tmp_path
):
    base = generate_synthetic_extract(spark, Volumes())
    tables = {table.name: base[table.name] for table in EXTRACTED_TABLES}
    tables["booking"] = with_hot_key(tables["booking"], "guest_id")
    source_dir = write_source(
        tmp_path, **{name: collect_rows(df) for name, df in tables.items()}
    )
    captured_dfs = []
    df_class = type(tables["booking"])
    original_grouping_sets = df_class.groupingSets

    def spy_grouping_sets(df, *args):
        captured_dfs.append(df)
        return original_grouping_sets(df, *args)

    monkeypatch.setattr(df_class, "groupingSets", spy_grouping_sets)
    with settings(
        {
            **SMALL_PARTITION_CONF,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "160k",
        }
    ):
        assert_matches_definition(
            JOBS["guest_lifetime_value"](spark, source_dir),
            "guest_lifetime_value",
            source_dir,
        )
        (activity_df,) = captured_dfs
        assert largest_task_share(activity_df) < 0.1
        assignments = activity_df.withColumn("task", spark_partition_id()).toArrow()
    tasks_per_guest = assignments.group_by("guest_id").aggregate(
        [("task", "count_distinct")]
    )["task_count_distinct"]
    assert tasks_per_guest.to_pylist().count(1) > 0.9 * len(tasks_per_guest)


def test_identical_intervals_are_distributed_across_partitions(spark, settings):
    with settings(SMALL_PARTITION_CONF):
        df = spark.range(90_000).selectExpr(
            "id % 5000 AS key", "xxhash64(id) AS payload"
        )
        intervals_df = with_hot_key(df, "key").selectExpr(
            "*", "key % 7 AS start", "key % 5 + 7 AS stop"
        )
        assert largest_task_share(find_overlapping_intervals(intervals_df, "key")) < 0.1


def test_broadcasts_only_tables_within_row_threshold(spark, settings, plan_of):
    large_df = spark.range(10**9)

    def is_broadcast(lookup_df):
        return "BroadcastHashJoin" in plan_of(join_lookup(large_df, lookup_df, ["id"]))

    assert is_broadcast(broadcast_if_small(large_df, MAX_BROADCAST_ROWS))
    assert not is_broadcast(broadcast_if_small(large_df, MAX_BROADCAST_ROWS + 1))
    with settings(NO_BROADCAST_CONF):
        assert not is_broadcast(broadcast_if_small(large_df, 1))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert is_broadcast(counted(spark.range(10)))
        assert not is_broadcast(counted(spark.range(MAX_BROADCAST_ROWS + 1)))


@pytest.mark.parametrize(
    "name", ["subsequent_load", "guest_duplicate_clusters", "stay_facility_attribution"]
)
def test_shuffle_joins_match_reference(spark, settings, odd_dir, name):
    with settings(NO_BROADCAST_CONF):
        assert_matches_definition(JOBS[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize(
    "name", ["source_script_load", "hotel_flow_rank", "facility_recommendations"]
)
def test_shuffle_joins_match_broadcast_joins(spark, settings, odd_dir, name):
    with settings(NO_BROADCAST_CONF):
        shuffle_join_rows = collect_rows(JOBS[name](spark, odd_dir))
    assert_same_rows(shuffle_join_rows, collect_rows(JOBS[name](spark, odd_dir)))


@pytest.mark.parametrize("report", [report_annual, report_quarterly])
def test_stored_warehouse_reports_avoid_joins(spark, odd_warehouse, plan_of, report):
    plan = plan_of(report(spark, odd_warehouse))
    assert "Join" not in plan and "guest_key" not in plan


def test_source_reports_prune_unused_columns(spark, odd_dir, plan_of):
    plan = plan_of(report_annual(spark, odd_dir))
    unused_columns = (
        "email",
        "description",
        "payment_method",
        "checkout_date",
        "entered_at",
    )
    assert not any(column in plan for column in unused_columns)


def test_year_filter_prunes_warehouse_partitions(spark, odd_warehouse, plan_of):
    plan = plan_of(open_star(spark, odd_warehouse).in_year(2024).facts)
    filters = [
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    ]
    assert len(filters) == 2 and all(
        ">= 2024" in line and "<= 2024" in line for line in filters
    )


@pytest.mark.parametrize("folder", ["odd_dir", "odd_warehouse"])
def test_star_date_filters_match_filtering_facts_directly(spark, request, folder):
    star = open_star(spark, request.getfixturevalue(folder))
    expected = [
        fact
        for fact in collect_rows(star.facts)
        if fact["year"] == RUN_DATE.year and fact["day"] <= RUN_DATE
    ]
    assert_same_rows(
        collect_rows(star.up_to(RUN_DATE).in_year(RUN_DATE.year).facts), expected
    )
    assert star.in_year(2028).facts.isEmpty() and star.up_to_year(2007).facts.isEmpty()


def test_finding_new_usage_rows_shuffles_source_once(
    spark, settings, odd_dir, odd_warehouse, plan_of
):
    with settings(NO_BROADCAST_CONF):
        new_df = FACILITY_FACT.find_new(
            TableStore(spark, odd_warehouse).latest(), Extract.current(spark, odd_dir)
        )
        shuffles = [
            line for line in plan_of(new_df).splitlines() if "hashpartitioning" in line
        ]
    source_and_target_shuffles = [
        line for line in shuffles if "guest_id" in line and "service_id" in line
    ]
    assert len(source_and_target_shuffles) == 2
