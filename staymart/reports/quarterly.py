"""Quarterly analysis of prepaid stays: revenue, volume and payment lead time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    datediff,
    desc,
    expr,
    format_string,
    lag,
    lit,
    quarter,
    rank,
)

from staymart.catalog import job
from staymart.functions.formats import (
    format_dollars,
    format_growth,
    format_decimal,
    rounded_ratio,
)
from staymart.functions.measures import growth_percent, money_sum, coalesce_zero, ratio
from staymart.plans.star import Star, StoredStar, open_star
from staymart.storage.scratch import checkpoint
from staymart.storage.store import Snapshot

_REPORT_COLUMNS = (
    "quarter_rank",
    "room_revenue",
    "revenue_yoy_pct",
    "bookings",
    "volume_yoy_pct",
    "avg_lead_days",
    "lead_change_days",
)


def get_stays_with_lead_time(star: Star) -> DataFrame:
    """Return room facts with their ``quarter`` and the ``lead_days`` from payment to check-in."""
    return star.room_facts.withColumns(
        {"quarter": quarter("day"), "lead_days": datediff("day", "payment_date")}
    )


def is_prepaid() -> Column:
    """Return a predicate matching stays paid before their check-in date."""
    return col("lead_days") > 0


def compute_quarterly_metrics(star: Star, *group_cols: str) -> DataFrame:
    """Total prepaid ``room_revenue``, ``bookings`` (booking lines) and ``lead_days`` by quarter and ``group_cols``."""
    return (
        get_stays_with_lead_time(star)
        .filter(is_prepaid())
        .groupBy(*group_cols, "year", "quarter")
        .agg(
            money_sum("amount").alias("room_revenue"),
            count("*").alias("bookings"),
            F.sum("lead_days").alias("lead_days"),
        )
    )


def compare_quarters(metrics: DataFrame, *group_cols: str) -> DataFrame:
    """Rank each quarter within its year and compare it with the same quarter of the latest available prior year.

    If there is no prior year, previous values are treated as 0, so the first row's lead time change equals its
    full lead time.
    """
    yoy_window = Window.partitionBy(*group_cols, "quarter").orderBy("year")
    rank_window = Window.partitionBy(*group_cols, "year").orderBy(desc("room_revenue"))
    lag_cols = ("year", "room_revenue", "bookings", "lead_days")
    previous_values = {
        f"previous_{name}": lag(name).over(yoy_window) for name in lag_cols
    }
    # Both windows share one shuffle: each group has at most four rows per year.
    partitioned_df = (
        metrics.repartition(*group_cols) if group_cols else metrics.repartition(1)
    )
    return partitioned_df.withColumns(
        {**previous_values, "quarter_rank": rank().over(rank_window)}
    ).withColumns(
        {
            "revenue_yoy_pct": growth_percent("room_revenue", "previous_room_revenue"),
            "volume_yoy_pct": growth_percent("bookings", "previous_bookings"),
            "avg_lead_days": ratio("lead_days", "bookings"),
            "lead_change_days": ratio(*_lead_change_fraction()),
        }
    )


def quarterly_revenue(star: Star) -> DataFrame:
    """Return quarterly prepaid room revenue, volume and lead time, with year-over-year change and in-year rank."""
    return compare_quarters(compute_quarterly_metrics(star)).select(
        "year", "quarter", *_REPORT_COLUMNS
    )


def compute_payment_restatement(
    warehouse: Snapshot, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Compute how correcting the booking table from ``before`` to ``after`` restates a warehouse's quarterly report.

    ``facts_gained`` and ``facts_lost`` count the stays that gain and lose prepaid status. No facts are reloaded.
    """
    versions = {"before": before, "after": after}
    stays = get_stays_with_lead_time(StoredStar(warehouse))
    for version, bookings in versions.items():
        payments = bookings.select("booking_id", col("payment_date").alias(version))
        stays = stays.join(payments, "booking_id", "left").withColumn(
            version, coalesce_zero(datediff("day", version))
        )
    # Pre-aggregate to at most four rows per quarter and reuse them for both report versions.
    aggregated_df = checkpoint(
        stays.groupBy(
            "year",
            "quarter",
            *((col(version) > 0).alias(f"in_{version}") for version in versions),
        ).agg(
            money_sum("amount").alias("amount"),
            count("*").alias("stays"),
            *(F.sum(version).alias(version) for version in versions),
        )
    )
    restated_df = (
        aggregated_df.filter("in_before OR in_after")
        .groupBy("year", "quarter")
        .agg(
            expr("sum(if(in_before, 0, stays))").alias("facts_gained"),
            expr("sum(if(in_after, 0, stays))").alias("facts_lost"),
            *(
                money_sum("amount", col(f"in_{version}")).alias(f"revenue_{version}")
                for version in versions
            ),
        )
    )
    report_cols = {
        "lead_days": "avg_lead_days",
        "rank": "quarter_rank",
        "yoy_pct": "revenue_yoy_pct",
    }
    output_cols = [
        *restated_df.columns,
        *(f"{prefix}_{version}" for prefix in report_cols for version in versions),
    ]
    for version in versions:
        prepaid = aggregated_df.filter(f"in_{version}").groupBy("year", "quarter")
        metrics = prepaid.agg(money_sum("amount"), F.sum("stays"), F.sum(version))
        report = compare_quarters(
            metrics.toDF("year", "quarter", "room_revenue", "bookings", "lead_days")
        )
        metric_cols = (
            col(column).alias(f"{prefix}_{version}")
            for prefix, column in report_cols.items()
        )
        restated_df = restated_df.join(
            report.select("year", "quarter", *metric_cols), ["year", "quarter"], "left"
        )
    return restated_df.select(output_cols)


@job
def report_quarterly(
    spark: SparkSession, folder: str, source_dir: str | None = None
) -> DataFrame:
    """Report quarterly prepaid room revenue, volume and lead time, with year-over-year change and in-year rank.

    When reading a warehouse, pass its ``source_dir`` to include payment dates corrected after the load.
    """
    return quarterly_revenue(open_star(spark, folder, source_dir))


@job
def hotel_quarterly_report(
    spark: SparkSession, folder: str, source_dir: str | None = None
) -> DataFrame:
    """Return the quarterly report per hotel, including the comparison year for each quarter."""
    quarters = compare_quarters(
        compute_quarterly_metrics(open_star(spark, folder, source_dir), "hotel_id"),
        "hotel_id",
    )
    return quarters.select(
        "hotel_id", "year", "quarter", "previous_year", *_REPORT_COLUMNS
    )


@job
def report_quarterly_display(
    spark: SparkSession, folder: str, source_dir: str | None = None
) -> DataFrame:
    """Format the quarterly report for display, sorted by ascending year and quarter."""
    lead_change = format_decimal(
        rounded_ratio(*_lead_change_fraction(), 1), 1, signed=True
    )
    return (
        compare_quarters(
            compute_quarterly_metrics(open_star(spark, folder, source_dir))
        )
        .select(
            "year",
            format_string("Q%s", "quarter").alias("qtr"),
            format_string("#%s", "quarter_rank").alias("qtr_rank"),
            format_dollars("room_revenue").alias("room_revenue"),
            format_growth("room_revenue", "previous_room_revenue", 1).alias(
                "revenue_yoy"
            ),
            format_decimal("bookings").alias("bookings"),
            format_growth("bookings", "previous_bookings", 1).alias("volume_yoy"),
            format_decimal(rounded_ratio("lead_days", "bookings", 1), 1).alias(
                "avg_lead_time"
            ),
            concat(lead_change, lit(" Days")).alias("lead_time_change"),
        )
        .orderBy("year", "qtr")
    )


def _lead_change_fraction() -> tuple[Column, Column]:
    """Return the change in average lead time as an exact (numerator, denominator) pair."""
    stay_count = col("bookings").cast("decimal(18,0)")
    previous_count = coalesce("previous_bookings", lit(1)).cast("decimal(18,0)")
    return (
        col("lead_days") * previous_count
        - coalesce_zero("previous_lead_days") * stay_count,
        stay_count * previous_count,
    )
