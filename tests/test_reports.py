"""Compare formatted reports with exact rational arithmetic and test report parameters."""

import math
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from staymart.functions.formats import (
    format_dollars,
    format_growth,
    format_decimal,
    rounded_ratio,
)
from staymart.functions.measures import MONEY, money_sum, ratio
from staymart.reports.ancillary import (
    CATEGORY_COLUMNS,
    report_ancillary,
    report_ancillary_display,
)
from staymart.reports.annual import report_annual_display
from staymart.reports.charts import chart_annual_growth, chart_quarter_heatmap
from staymart.reports.quarterly import report_quarterly_display
from staymart.session import create_literal_df
from tests.support.compare import assert_same_rows, query_definition_rows, collect_rows
from tests.support.source import write_source


def text(value, scale=0, unit="", plus="", commas=","):
    unscaled = math.floor(abs(Fraction(value)) * 10**scale + Fraction(1, 2))
    sign = "-" if value < 0 and unscaled else plus
    return f"{sign}{unit}{Decimal(unscaled).scaleb(-scale):{commas}.{scale}f}"


def growth(value, previous, scale, plus=""):
    if not previous:
        return "N/A"
    return (
        text(
            100 * Fraction(value - previous) / Fraction(previous),
            scale,
            plus=plus,
            commas="",
        )
        + "%"
    )


def reference_quarterly_metrics(source_dir):
    """Return revenue, stay count and mean lead time by (year, quarter), paired with the nearest prior year's values."""
    stays = defaultdict(list)
    for fact in query_definition_rows("room_facts", source_dir):
        if fact["lead_days"] > 0:
            stays[fact["year"], fact["quarter"]].append(fact)
    latest_by_quarter, result = {}, {}
    for (year, quarter), facts in sorted(stays.items()):
        avg_lead_days = Fraction(sum(fact["lead_days"] for fact in facts), len(facts))
        metrics = (sum(fact["amount"] for fact in facts), len(facts), avg_lead_days)
        result[year, quarter], latest_by_quarter[quarter] = (
            metrics,
            latest_by_quarter.get(quarter, (0, 0, 0)),
        ), metrics
    return result


def test_formatters_round_exact_values(spark):
    pairs = [
        ("201.01", "200"),
        ("198.99", "200"),
        ("2.01", "2"),
        ("-0.49", "-0.49"),
        ("-0.50", "3"),
        ("1234567.50", "0"),
        ("999999.99", "1000000"),
        ("9999999999999999.99", "0.01"),
        ("2000099999999.99", "2000000000000"),
        ("5", "-7"),
    ]
    pairs = [(Decimal(value), Decimal(previous)) for value, previous in pairs]
    formatted_df = create_literal_df(
        spark, {"value": "decimal(18,2)", "previous": "decimal(18,2)"}, pairs
    ).select(
        format_dollars("value"),
        format_decimal("value", 1, signed=True),
        format_growth("value", "previous", 2),
        format_growth("value", "previous", 1, signed=True),
        format_dollars(rounded_ratio("value", "previous", 2), 2),
    )
    assert list(map(tuple, formatted_df.collect())) == [
        (
            text(value, unit="$"),
            text(value, 1, plus="+"),
            growth(value, previous, 2),
            growth(value, previous, 1, "+"),
            text(Fraction(value) / Fraction(previous), 2, "$") if previous else None,
        )
        for value, previous in pairs
    ]


def test_equal_fractions_give_equal_doubles(spark):
    rows = [(Decimal("0.10") * nights, nights) for nights in range(1, 30)]
    spend_df = create_literal_df(
        spark, {"spend": "decimal(18,2)", "nights": "bigint"}, rows
    )
    assert {row[0] for row in spend_df.select(ratio("spend", "nights")).collect()} == {
        0.1
    }


def test_money_sum_preserves_precision_for_large_totals(spark):
    amounts = [
        Decimal(value) for value in ("9999999999999999.97", "0.01", "-0.29", "0.30")
    ]
    df = create_literal_df(spark, {"amount": MONEY}, [(amount,) for amount in amounts])
    totals_df = df.agg(
        money_sum("amount"),
        money_sum("amount", df.amount < 0),
        money_sum("amount", df.amount == 0),
    )
    assert tuple(totals_df.first()) == (sum(amounts), Decimal("-0.29"), 0)


def test_annual_display(spark, source_dir):
    columns = ("room_revenue", "facility_revenue", "total_revenue", "previous_revenue")
    expected = [
        (
            row["year"],
            *(text(row[name], unit="$") for name in columns),
            growth(*(row[name] for name in columns[2:]), 2),
        )
        for row in query_definition_rows("report_annual", source_dir)
    ]
    assert list(
        map(tuple, report_annual_display(spark, source_dir).collect())
    ) == sorted(expected)


def test_quarter_heatmap(spark, source_dir):
    empty_cell = {"pct": None, "label": "N/A"}
    empty_row = {
        f"q{quarter}_{name}": value
        for quarter in range(1, 5)
        for name, value in empty_cell.items()
    }
    grid = {}
    for (year, quarter), ((revenue, *_), (previous, *_)) in reference_quarterly_metrics(
        source_dir
    ).items():
        if (year, quarter) <= (2025, 2):
            row = grid.setdefault(year, {"year": year, **empty_row})
            row[f"q{quarter}_pct"] = (
                float(100 * (revenue - previous) / previous) if previous else None
            )
            row[f"q{quarter}_label"] = growth(revenue, previous, 1, "+")
    assert_same_rows(
        collect_rows(chart_quarter_heatmap(spark, source_dir)), list(grid.values())
    )


def test_ancillary_display(spark, source_dir):
    def rank_key(row):
        return row["rating"] is not None, -(row["rating"] or 0), -spend_per_night(row)

    def spend_per_night(row):
        return (
            Fraction(sum(row[name] for name in CATEGORY_COLUMNS)) / row["room_nights"]
        )

    hotels = query_definition_rows("report_ancillary", source_dir)
    expected = [
        (
            row["hotel_id"],
            1 + sum(rank_key(other) < rank_key(row) for other in hotels),
            f"{'' if row['rating'] is None else row['rating']} Star: {row['peer_rank']} of {row['peer_count']}",
            row["city"],
            row["country"],
            text(spend_per_night(row), 2, "$"),
            *(text(row[name], unit="$") for name in CATEGORY_COLUMNS),
        )
        for row in sorted(hotels, key=lambda row: (rank_key(row), row["hotel_id"]))
    ]
    assert (
        list(map(tuple, report_ancillary_display(spark, source_dir).collect()))
        == expected
    )


def test_ancillary_report_filters_by_year(spark, odd_dir):
    report_df = report_ancillary(spark, odd_dir, year=2016)
    hotels = [
        row
        for row in query_definition_rows("peer_ranking", odd_dir)
        if row["year"] == 2016
    ]
    assert hotels
    assert_same_rows(
        collect_rows(report_df),
        [{name: row[name] for name in report_df.columns} for row in hotels],
    )


def test_latest_facility_year_ignores_rejected_usage_rows(spark, tmp_path):
    days = [datetime(year, 5, 1) for year in (2019, 2021, 2025)]
    source_dir = write_source(
        tmp_path,
        **{name: [{}] for name in ("hotel", "guest", "room", "service")},
        booking=[{"booking_id": day.year} for day in days],
        booking_detail=[{"booking_id": day.year, "checkin_date": day} for day in days],
        guest_service=[
            {"usage_date": day, "guest_id": 9999 if day.year == 2025 else 1}
            for day in days
        ],
    )
    assert [row.year for row in report_ancillary(spark, source_dir).collect()] == [2021]


def test_annual_chart_compares_ytd_with_same_period_of_prior_year(spark, sample_dir):
    def sum_revenue(start, end):
        return sum(
            fact["amount"]
            for fact in query_definition_rows("all_facts", sample_dir)
            if start <= fact["day"] <= end
        )

    latest_row = (
        chart_annual_growth(spark, sample_dir, cut_off=date(2020, 3, 15))
        .orderBy("year")
        .collect()[-1]
    )
    expected = 100 * (
        sum_revenue(date(2020, 1, 1), date(2020, 3, 15))
        / sum_revenue(date(2019, 1, 1), date(2019, 3, 15))
        - 1
    )
    assert (latest_row.year, latest_row.is_ytd) == (2020, True)
    assert math.isclose(latest_row.growth_pct, expected)
