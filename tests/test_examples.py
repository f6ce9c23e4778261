"""Small test cases with expected results computed by hand, independently of the jobs and their SQL definitions."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from staymart.analytics.days import festival_uplift
from staymart.analytics.facilities import stay_facility_attribution
from staymart.analytics.guests import guest_cohort_retention
from staymart.analytics.hotels import (
    hotel_growth_drivers,
    hotel_monthly_occupancy,
    hotel_rolling_revenue,
)
from staymart.analytics.payments import booking_pace, prepayment_revenue_bridge
from staymart.analytics.revenue import revenue_change_contributors, revenue_cube
from staymart.periods import CALENDAR
from staymart.plans.calendar import calendar_days
from staymart.quality.bookings import room_double_bookings
from staymart.quality.drift import source_change_audit
from staymart.reports.ancillary import report_ancillary_display
from staymart.reports.annual import report_annual_display
from staymart.reports.charts import chart_ytd_growth
from staymart.reports.quarterly import report_quarterly_display
from tests.support.source import write_source

pytestmark = pytest.mark.usefixtures("uncompiled")


@pytest.fixture(scope="module")
def small_chain(tmp_path_factory):
    """Source extract with four hotels (one room each at 100 per night), one guest, and a restaurant in hotel 1."""
    stays = [
        # booking_id, room_id, payment_date, checkin_date, nights
        (1, 1, date(2018, 1, 5), datetime(2018, 1, 15), 4),
        (2, 1, date(2021, 1, 10), datetime(2021, 1, 30, 15), 3),
        (3, 1, date(2021, 2, 1), datetime(2021, 2, 1, 23), 2),
        (4, 2, date(2021, 7, 2), datetime(2021, 7, 1), 1),
        (5, 3, date(2021, 7, 2), datetime(2021, 7, 1), 1),
        (6, 4, date(2021, 7, 2), datetime(2021, 7, 1), 1),
    ]
    dining_charges = [
        (datetime(2019, 3, 1), "50.00"),
        (datetime(2021, 1, 31, 8), "10.25"),
        (datetime(2021, 1, 31, 20), "999.00"),
        (datetime(2021, 2, 2), "20.25"),
    ]
    return write_source(
        tmp_path_factory.mktemp("chain"),
        hotel=[
            {"hotel_id": 1},
            {"hotel_id": 2},
            {"hotel_id": 3},
            {"hotel_id": 4, "rating": None},
        ],
        room=[{"room_id": key, "hotel_id": key} for key in range(1, 5)],
        guest=[{}],
        service=[{"service_type": "Dining"}],
        **make_booking_tables(stays),
        guest_service=[
            {"usage_date": used_at, "total_amount": Decimal(amount)}
            for used_at, amount in dining_charges
        ],
    )


@pytest.fixture(scope="module")
def two_seasons(tmp_path_factory):
    """Source extract with one hotel, two rooms (100 and 150 per night), and stays in February 2020 and 2021."""
    stays = [
        # booking_id, room_id, payment_date, checkin_date, nights
        (1, 1, date(2019, 12, 20), datetime(2020, 2, 14), 2),
        (2, 2, date(2020, 11, 1), datetime(2021, 2, 14), 4),
        (3, 1, date(2020, 12, 25), datetime(2021, 2, 20), 1),
    ]
    return write_source(
        tmp_path_factory.mktemp("seasons"),
        hotel=[{}],
        room=[{}, {"room_id": 2, "price": Decimal(150)}],
        guest=[{}],
        **make_booking_tables(stays),
    )


def make_booking_tables(stays):
    return {
        "booking": [
            {"booking_id": booking_id, "payment_date": paid_on}
            for booking_id, _, paid_on, _, _ in stays
        ],
        "booking_detail": [
            {
                "booking_id": booking_id,
                "room_id": room_id,
                "checkin_date": checkin_date,
                "duration_days": nights,
            }
            for booking_id, room_id, _, checkin_date, nights in stays
        ],
    }


def values(df):
    return [tuple(row) for row in df.collect()]


def test_calendar_days(spark):
    days = {
        row.date_key: row[2:]
        for row in calendar_days(spark, CALENDAR).drop("last_day_of_month").collect()
    }
    assert len(days) == 5844
    assert days[20210101] == (
        2021,
        1,
        1,
        "January  ",
        1,
        1,
        6,
        "Friday   ",
        "N",
        "Y",
        1,
        "New Year's Day",
    )
    assert days[20200229] == (
        2020,
        1,
        2,
        "February ",
        29,
        60,
        7,
        "Saturday ",
        "Y",
        "N",
        9,
        None,
    )
    assert days[20200422] == (
        2020,
        2,
        4,
        "April    ",
        22,
        113,
        4,
        "Wednesday",
        "N",
        "N",
        17,
        "Earth Day",
    )
    assert days[20231231] == (
        2023,
        4,
        12,
        "December ",
        31,
        365,
        1,
        "Sunday   ",
        "Y",
        "Y",
        53,
        "New Year's Eve",
    )


def test_annual_growth_skips_years_without_facts(spark, small_chain):
    assert values(report_annual_display(spark, small_chain)) == [
        (2018, "$400", "$0", "$400", "$0", "N/A"),
        (2019, "$0", "$50", "$50", "$400", "-87.50%"),
        (2021, "$800", "$31", "$831", "$50", "1561.00%"),
    ]


def test_quarterly_report_counts_only_stays_paid_before_checkin_date(
    spark, small_chain
):
    assert values(report_quarterly_display(spark, small_chain)) == [
        (2018, "Q1", "#1", "$400", "N/A", "1", "N/A", "10.0", "+10.0 Days"),
        (2021, "Q1", "#1", "$300", "-25.0%", "1", "0.0%", "20.0", "+10.0 Days"),
    ]


def test_unrated_hotels_sort_first_and_ties_share_rank(spark, small_chain):
    ranking_df = report_ancillary_display(spark, small_chain)
    assert values(
        ranking_df.select("hotel_id", "sort_rank", "peer_rank_text", "spend_per_night")
    ) == [
        (4, 1, " Star: 1 of 1", "$0.00"),
        (1, 2, "4.0 Star: 1 of 3", "$6.10"),
        (2, 3, "4.0 Star: 2 of 3", "$0.00"),
        (3, 3, "4.0 Star: 2 of 3", "$0.00"),
    ]


def test_double_booked_night_is_flagged_and_counted_once_in_occupancy(
    spark, small_chain
):
    assert sorted(values(room_double_bookings(spark, small_chain))) == [
        (2, 1, date(2021, 1, 30), 1, 1),
        (3, 1, date(2021, 2, 1), 1, 1),
    ]
    feb_df = hotel_monthly_occupancy(spark, small_chain).filter(
        "month_start = '2021-02-01'"
    )
    assert values(
        feb_df.select("sold_nights", "occupied_nights", "available_nights", "revenue")
    ) == [(3, 2, 28, 300)]


def test_facility_usage_is_attributed_to_latest_overlapping_stay(spark, small_chain):
    stays_df = stay_facility_attribution(spark, small_chain).filter("facility_uses > 0")
    assert dict(values(stays_df.select("booking_id", "facility_amount"))) == {
        2: Decimal("10.25"),
        3: Decimal("20.25"),
    }


def test_revenue_cube_counts_distinct_guests_at_each_grouping_level(spark, small_chain):
    cube_df = revenue_cube(spark, small_chain).filter(
        "total_level IN (6, 7) OR total_level = 3 AND year = 2021"
    )
    assert sorted(
        values(cube_df.select("facts", "revenue", "guests", "revenue_kind"))
    ) == [
        (3, Decimal("80.50"), 1, "facility"),
        (6, 1200, 1, "room"),
        (7, Decimal("830.50"), 1, None),
        (9, Decimal("1280.50"), 1, None),
    ]


def test_contributors_are_ranked_by_absolute_revenue_change(spark, small_chain):
    hotels_df = revenue_change_contributors(spark, small_chain).filter(
        "dimension = 'hotel' AND year IN (2019, 2021)"
    )
    assert sorted(
        values(hotels_df.select("year", "member", "revenue_change", "change_rank"))
    ) == [
        (2019, "1", -350, 1),
        (2021, "1", Decimal("530.50"), 1),
        *((2021, hotel_id, 100, 2) for hotel_id in "234"),
    ]


def test_stay_paid_on_checkin_date_is_not_prepaid(spark, small_chain):
    assert sorted(values(prepayment_revenue_bridge(spark, small_chain))) == [
        (2018, "x", 1, 400, 400, 0, 10),
        (2021, "x", 5, 800, 300, 500, 20),
    ]


def test_cohort_retention_includes_inactive_years(spark, small_chain):
    activity_by_offset = {0: (1, 400, 100), 3: (1, 800, 100)}
    assert sorted(values(guest_cohort_retention(spark, small_chain))) == [
        (2018, year_offset, 1, *activity_by_offset.get(year_offset, (0, 0, 0)))
        for year_offset in range(8)
    ]


def test_booking_pace_excludes_payments_on_cutoff_date(spark, two_seasons):
    pace_df = (
        booking_pace(spark, two_seasons).filter("year = 2021").orderBy("days_before")
    )
    assert values(
        pace_df.select(
            "days_before", "paid_revenue", "paid_pct", "last_year_paid_revenue"
        )
    ) == [
        (0, 700, 100, 200),
        (7, 600, pytest.approx(600 / 7), 200),
        (30, 600, pytest.approx(600 / 7), 0),
        (90, 0, 0, 0),
        (180, 0, 0, 0),
    ]


def test_festival_uplift_uses_all_other_days_of_month_as_baseline(spark, two_seasons):
    uplift_df = (
        festival_uplift(spark, two_seasons).filter("checkins > 0").orderBy("full_date")
    )
    assert values(
        uplift_df.select("full_date", "revenue", "ordinary_revenue", "uplift_pct")
    ) == [
        (date(2020, 2, 14), 200, 0, None),
        (date(2021, 2, 14), 600, pytest.approx(100 / 27), pytest.approx(16100)),
    ]


def test_growth_decomposes_into_volume_and_rate_effects(spark, two_seasons):
    assert sorted(values(hotel_growth_drivers(spark, two_seasons))) == [
        (1, 2020, 2, 200, 100, None, None, None),
        (1, 2021, 5, 700, 140, 500, 300, 200),
    ]


def test_rolling_revenue_uses_trailing_twelve_month_window(spark, two_seasons):
    monthly_rows = sorted(
        values(hotel_rolling_revenue(spark, two_seasons).drop("hotel_id"))
    )
    assert len(monthly_rows) == 13
    assert monthly_rows[-2:] == [
        (date(2021, 1, 1), 0, 200, 0, None),
        (date(2021, 2, 1), 700, 700, 200, 250),
    ]


def test_ytd_growth_compares_same_months_of_prior_year(spark, two_seasons):
    assert sorted(
        values(chart_ytd_growth(spark, two_seasons).filter("through_month <= 2"))
    ) == [
        (2020, 1, 0, 0, None),
        (2020, 2, 200, 0, None),
        (2021, 1, 0, 0, None),
        (2021, 2, 700, 200, 250),
    ]


def test_room_missing_from_one_snapshot_is_reported_as_removed_then_added(
    spark, tmp_path
):
    first_date = date(2023, 12, 31)
    second_date = date(2024, 12, 31)
    snapshot_rows = [
        {"room_id": key, "room_type": "", "snapshot_date": first_date}
        for key in (1, 2, 3)
    ]
    snapshot_rows += [{"room_id": 1, "room_type": None}, {"room_id": 2}]
    source_dir = write_source(
        tmp_path,
        room_snapshot=snapshot_rows,
        room=[{"room_id": key} for key in (2, 3, 4)],
    )
    assert sorted(values(source_change_audit(spark, source_dir))) == [
        ("room", first_date, second_date, 0, 1, 1, 1),
        ("room", second_date, None, 2, 1, 0, 1),
    ]
