"""Tests for model accuracy on the holdout year and for data leakage from that year."""

import math
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from staymart.models.forecast import forecast_chain_revenue, hotel_revenue_forecast
from staymart.models.guest_return import guest_return_model
from staymart.models.recommendations import facility_recommendations
from staymart.models.segments import guest_value_segments, hotel_spend_mix_clusters
from staymart.models.stay_spend import stay_spend_model
from staymart.periods import CALENDAR
from staymart.reports.ancillary import CATEGORIES
from tests.support.compare import assert_same_rows, query_definition_rows, collect_rows
from tests.support.odd_source import generate_edge_case_tables
from tests.support.source import write_source

YEAR = 2024


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys) if keys[1:] else row[keys[0]]].append(
            row
        )
    return groups


def total(facts):
    return sum(fact["amount"] for fact in facts)


def mean_squared_error(predicted, actual):
    return np.mean((np.asarray(predicted, float) - np.asarray(actual, float)) ** 2)


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def assert_tight_clusters(points, labels, num_clusters, max_sse_ratio):
    assert sorted(set(labels)) == list(range(num_clusters))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(num_clusters)]
    )
    sq_dist = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (sq_dist.argmin(axis=1) == labels).mean() >= 0.9
    assert (
        sq_dist[np.arange(len(points)), labels].sum()
        <= max_sse_ratio * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_hotel_clusters_have_low_within_cluster_variance(spark, sample_dir, large_dir):
    for data_dir in (sample_dir, large_dir):
        hotels = hotel_spend_mix_clusters(spark, data_dir).toPandas()
        assert_tight_clusters(
            hotels.filter(like="_share").to_numpy(),
            hotels.cluster_id.to_numpy(),
            4,
            0.6,
        )


def test_hotel_spend_shares_match_reference(spark, odd_dir):
    expected = {}
    for hotel, facts in group_rows(
        query_definition_rows("facility_facts", odd_dir), "hotel_id"
    ).items():
        totals = [
            total(group_rows(facts, "service_type")[category])
            for category in CATEGORIES
        ]
        if min(totals) >= 0 < sum(totals):
            expected[hotel] = pytest.approx(
                [float(amount / sum(totals)) for amount in totals]
            )
    assert {
        row.hotel_id: list(row[1:5])
        for row in hotel_spend_mix_clusters(spark, odd_dir).collect()
    } == expected


def test_guest_segments_have_low_within_cluster_variance(spark, sample_dir, large_dir):
    for data_dir in (sample_dir, large_dir):
        guests = guest_value_segments(spark, data_dir).toPandas()
        features = np.log1p(
            guests[["recency_days", "active_days", "revenue"]]
            .to_numpy(float)
            .clip(min=0)
        )
        assert_tight_clusters(
            features / features.std(axis=0), guests.segment.to_numpy(), 5, 0.5
        )


def test_guest_rfm_features_match_reference(spark, odd_dir):
    expected = [
        (
            guest,
            (CALENDAR.last - max(group_rows(facts, "day"))).days,
            len(group_rows(facts, "day")),
            total(facts),
        )
        for guest, facts in group_rows(
            query_definition_rows("all_facts", odd_dir), "guest_id"
        ).items()
    ]
    assert sorted(
        row[:4] for row in guest_value_segments(spark, odd_dir).collect()
    ) == sorted(expected)


def test_forecast_beats_seasonal_naive_baseline(spark, large_dir):
    monthly = hotel_revenue_forecast(spark, large_dir).toPandas().astype(float)
    baseline_mse = mean_squared_error(monthly.last_year_revenue, monthly.actual_revenue)
    assert (
        mean_squared_error(monthly.forecast_revenue, monthly.actual_revenue)
        <= 0.9 * baseline_mse
    )
    chain = monthly.groupby("month").sum()
    assert (
        chain.forecast_revenue - chain.actual_revenue
    ).abs().sum() <= 0.12 * chain.actual_revenue.sum()


def test_forecast_rows_match_reference(spark, odd_dir):
    facts = [
        {**fact, "month": fact["day"].month}
        for fact in query_definition_rows("room_facts", odd_dir)
    ]
    monthly_facts = group_rows(facts, "hotel_id", "year", "month")
    expected = [
        (
            hotel,
            month,
            total(monthly_facts[hotel, YEAR, month]),
            total(monthly_facts[hotel, YEAR - 1, month]),
        )
        for hotel in {fact["hotel_id"] for fact in facts if fact["year"] < YEAR}
        for month in range(1, 13)
    ]
    rows = hotel_revenue_forecast(spark, odd_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert all(0 <= row.forecast_revenue < math.inf for row in rows)


def test_chain_forecast_is_robust_to_one_year_revenue_drop():
    totals = {year: 100 * 1.1 ** (year - 2015) for year in range(2015, 2022)}
    assert forecast_chain_revenue({**totals, 2021: 40.0}, 2022) == pytest.approx(
        100 * 1.1**7
    )


def test_return_model_beats_recency_and_base_rate_baselines(spark, large_dir):
    guests = guest_return_model(spark, large_dir).toPandas()
    recency_auc = roc_auc(pd.to_datetime(guests.last_checkin), guests.returned)
    assert roc_auc(guests.return_probability, guests.returned) > recency_auc
    assert mean_squared_error(
        guests.return_probability, guests.returned
    ) <= 0.85 * np.var(guests.returned.to_numpy())


def test_return_model_rows_match_reference(spark, odd_dir):
    expected = [
        (
            guest,
            len(prior_checkins),
            max(prior_checkins),
            any(fact["year"] == YEAR for fact in facts),
        )
        for guest, facts in group_rows(
            query_definition_rows("room_facts", odd_dir), "guest_id"
        ).items()
        if (prior_checkins := [fact["day"] for fact in facts if fact["year"] < YEAR])
    ]
    rows = guest_return_model(spark, odd_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert all(0 <= row.return_probability <= 1 for row in rows)


def test_spend_model_beats_training_mean_baseline(spark, large_dir):
    years = {
        (fact["booking_id"], fact["room_id"]): fact["year"]
        for fact in query_definition_rows("room_facts", large_dir)
    }
    stays = query_definition_rows("stay_facility_attribution", large_dir)
    mean = np.mean(
        [
            float(row["facility_amount"])
            for row in stays
            if years[row["booking_id"], row["room_id"]] < YEAR
        ]
    )
    predictions = stay_spend_model(spark, large_dir).toPandas()
    model_mse = mean_squared_error(
        predictions.predicted_amount, predictions.facility_amount
    )
    assert model_mse <= 0.95 * mean_squared_error(mean, predictions.facility_amount)


def test_spend_model_rows_match_reference(spark, odd_dir):
    stays = group_rows(
        query_definition_rows("stay_facility_attribution", odd_dir),
        "booking_id",
        "room_id",
    )
    holdout = group_rows(
        group_rows(query_definition_rows("room_facts", odd_dir), "year")[YEAR],
        "booking_id",
        "room_id",
    )
    rows = stay_spend_model(spark, odd_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, stays[key][0]["facility_amount"]) for key in holdout
    )
    assert all(0 <= row.predicted_amount < math.inf for row in rows)


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    facts = query_definition_rows("facility_facts", large_dir)
    train = {
        (fact["guest_id"], fact["service_id"]) for fact in facts if fact["year"] < YEAR
    }
    holdout = {
        (fact["guest_id"], fact["service_id"]) for fact in facts if fact["year"] >= YEAR
    }
    popularity = Counter(service for _, service in train)
    ranked_services = sorted(
        popularity, key=lambda service: (-popularity[service], service)
    )
    baseline_recs = {
        (guest, service)
        for guest in {guest for guest, _ in train}
        for _, service in zip(
            range(5),
            (service for service in ranked_services if (guest, service) not in train),
        )
    }
    model_recs = {
        (row.guest_id, row.service_id)
        for row in facility_recommendations(spark, large_dir).collect()
    }
    model_hits, baseline_hits = (
        len({guest for guest, _ in recs & holdout})
        for recs in (model_recs, baseline_recs)
    )
    assert model_hits >= 1.25 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, source_dir):
    facts = [
        fact
        for fact in query_definition_rows("facility_facts", source_dir)
        if fact["year"] < YEAR
    ]
    guest_counts = {
        key: len(group_rows(rows, "guest_id"))
        for key, rows in group_rows(facts, "hotel_id", "service_id").items()
    }
    hotel_totals = Counter()
    for (hotel, _), guest_count in guest_counts.items():
        hotel_totals[hotel] += guest_count
    recs = group_rows(
        collect_rows(facility_recommendations(spark, source_dir).orderBy("pick_no")),
        "guest_id",
    )
    for guest, history in group_rows(facts, "guest_id").items():
        months = Counter(
            hotel
            for hotel, *_ in {
                (row["hotel_id"], row["year"], row["day"].month) for row in history
            }
        )
        used_services = group_rows(history, "service_id")
        scores = {
            service: months[hotel] * guest_count / hotel_totals[hotel]
            or guest_count / hotel_totals.total() - 1
            for (hotel, service), guest_count in guest_counts.items()
            if service not in used_services
        }
        top_scores = sorted(scores.values(), reverse=True)[:5]
        assert [rec["pick_no"] for rec in recs[guest]] == list(
            range(1, len(top_scores) + 1)
        )
        assert len(group_rows(recs[guest], "service_id")) == len(top_scores)
        assert [rec["score"] for rec in recs[guest]] == pytest.approx(top_scores)
        assert [scores[rec["service_id"]] for rec in recs[guest]] == pytest.approx(
            top_scores
        )


def test_spend_model_ignores_holdout_spend_and_does_not_cap_stay_length(
    spark, tmp_path
):
    stays = [(YEAR - 1, 2), (YEAR - 1, 20), (YEAR, 2), (YEAR, 20), (YEAR, 180)]
    checkins = [datetime(year, month, 1) for month, (year, _) in enumerate(stays, 1)]

    def predict_spend(holdout_spend):
        source_dir = write_source(
            tmp_path / str(holdout_spend),
            **{name: [{}] for name in ("hotel", "guest", "room", "service")},
            booking=[{"booking_id": booking_id} for booking_id in range(len(stays))],
            booking_detail=[
                {
                    "booking_id": booking_id,
                    "checkin_date": checkins[booking_id],
                    "duration_days": nights,
                }
                for booking_id, (_, nights) in enumerate(stays)
            ],
            guest_service=[
                {
                    "usage_date": day,
                    "total_amount": Decimal(holdout_spend if day.year == YEAR else 42),
                }
                for day in checkins
            ],
        )
        rows = stay_spend_model(spark, source_dir).orderBy("booking_id").collect()
        assert {row.facility_amount for row in rows} == {holdout_spend}
        return [row.predicted_amount for row in rows]

    assert (
        predict_spend(1)
        == predict_spend(9000)
        == pytest.approx([42, 42, 181 * 84 / 24])
    )


@pytest.mark.parametrize(
    ("model", "outcome"),
    [
        (hotel_revenue_forecast, "actual_revenue"),
        (guest_return_model, "returned"),
        (facility_recommendations, ""),
    ],
)
def test_holdout_years_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, model, outcome
):
    tables = generate_edge_case_tables()
    for name, date_column in (
        ("booking_detail", "checkin_date"),
        ("guest_service", "usage_date"),
    ):
        tables[name] = [row for row in tables[name] if row[date_column].year < YEAR]
    train_dir = write_source(tmp_path, **tables)
    full_df, train_only_df = (
        model(spark, data_dir).drop(outcome) for data_dir in (odd_dir, train_dir)
    )
    assert_same_rows(collect_rows(full_df), collect_rows(train_only_df))
