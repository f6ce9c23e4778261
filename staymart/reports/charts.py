"""Reshape report data into chart series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    format_string,
    inline,
    lag,
    lit,
    month,
    sequence,
    struct,
    when,
)

from staymart.catalog import job
from staymart.functions.dates import date_key, quarter_end
from staymart.functions.formats import format_growth
from staymart.functions.measures import (
    growth_percent,
    money_sum,
    coalesce_zero,
    percent,
    ratio,
    prior_year_value,
)
from staymart.functions.text import NOT_AVAILABLE, coalesce_label
from staymart.periods import LAST_FULL_YEAR, RUN_DATE
from staymart.plans.star import FACILITY, ROOM, open_star
from staymart.reports.ancillary import CATEGORIES, CATEGORY_COLUMNS, peer_ranking
from staymart.reports.quarterly import compare_quarters, compute_quarterly_metrics

MILLION = 1_000_000


@job
def chart_annual_growth(
    spark: SparkSession, folder: str, cut_off: date = RUN_DATE
) -> DataFrame:
    """Return stacked annual revenue in millions with growth markers, up to ``cut_off``.

    The cut-off year is incomplete, so it is compared with the same year-to-date period of the previous year.
    """
    in_ytd_period = date_key("day") % 10000 <= cut_off.month * 100 + cut_off.day
    annual_revenue = (
        open_star(spark, folder)
        .up_to(cut_off)
        .facts.groupBy("year")
        .agg(
            *(
                money_sum("amount", col("revenue_kind") == kind).alias(kind)
                for kind in (ROOM, FACILITY)
            ),
            money_sum("amount", in_ytd_period).alias("to_date"),
        )
        .withColumns(
            {"total": col(ROOM) + col(FACILITY), "is_ytd": col("year") == cut_off.year}
        )
    )
    window = Window.orderBy("year")
    baseline = when(col("is_ytd"), prior_year_value("to_date", window)).otherwise(
        lag("total").over(window)
    )
    growth = col("growth_pct")
    return annual_revenue.select(
        "year",
        *(
            ratio(kind, lit(MILLION)).alias(f"{kind}_millions")
            for kind in (ROOM, FACILITY)
        ),
        "is_ytd",
        growth_percent("total", baseline).alias("growth_pct"),
    ).withColumn(
        "growth_sign", when(growth >= 0, "positive").when(growth < 0, "negative")
    )


@job
def chart_ytd_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return year-to-date revenue per year and closing month, compared with the same period of the previous year."""
    ytd_revenue = (
        open_star(spark, folder)
        .revenue_by("year", month("day").alias("month"))
        .withColumn("through_month", explode(sequence(lit(1), lit(12))))
        .groupBy("year", "through_month")
        .agg(
            money_sum("total_revenue", col("month") <= col("through_month")).alias(
                "ytd_revenue"
            )
        )
    )
    previous_ytd = coalesce_zero(
        prior_year_value(
            "ytd_revenue", Window.partitionBy("through_month").orderBy("year")
        )
    )
    return ytd_revenue.withColumn("previous_ytd_revenue", previous_ytd).withColumn(
        "growth_pct", growth_percent("ytd_revenue", "previous_ytd_revenue")
    )


@job
def chart_quarter_heatmap(
    spark: SparkSession,
    folder: str,
    cut_off: date = RUN_DATE,
    source_dir: str | None = None,
) -> DataFrame:
    """Pivot prepaid revenue growth into a labeled year-by-quarter grid, omitting quarters incomplete at ``cut_off``."""
    completed_df = compute_quarterly_metrics(
        open_star(spark, folder, source_dir)
    ).filter(quarter_end("year", "quarter") <= cut_off)
    cells = compare_quarters(completed_df).withColumn(
        "label", format_growth("room_revenue", "previous_room_revenue", 1, signed=True)
    )

    def pivot_quarter(quarter: int, value_col: str) -> Column:
        return F.max(when(col("quarter") == quarter, col(value_col)))

    quarters = range(1, 5)
    return cells.groupBy("year").agg(
        *(
            pivot_quarter(quarter, "revenue_yoy_pct").alias(f"q{quarter}_pct")
            for quarter in quarters
        ),
        *(
            coalesce_label(pivot_quarter(quarter, "label"), NOT_AVAILABLE).alias(
                f"q{quarter}_label"
            )
            for quarter in quarters
        ),
    )


@job
def chart_spend_mix(
    spark: SparkSession, folder: str, year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Return each hotel's spend mix as stacked bar data: one row per category with its share and start offset.

    ``sort_rank`` orders the bars by ascending spend per night.
    """
    label = format_string("%s (%s)", coalesce_label("city", ""), "peer_rank_text")
    bars = peer_ranking(open_star(spark, folder), year, overall=True).withColumn(
        "label", label
    )
    segments = [
        struct(
            lit(category).alias("category"),
            col(CATEGORY_COLUMNS[index]).alias("amount"),
            percent(expr(" + ".join(["0", *CATEGORY_COLUMNS[:index]])), "spend").alias(
                "left_pct"
            ),
        )
        for index, category in enumerate(CATEGORIES)
    ]
    return bars.select("*", inline(array(*segments))).select(
        "hotel_id",
        "category",
        "label",
        "amount",
        percent("amount", "spend").alias("share_pct"),
        "left_pct",
        "spend_per_night",
        "sort_rank",
    )
