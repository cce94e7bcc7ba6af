"""Test the models against simple baselines on a time-based holdout set, and with sparse training data."""

from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from scanhouse.models.delay_risk import delay_risk
from scanhouse.models.shift_clusters import hub_shift_clusters
from scanhouse.models.transit_time import transit_time
from scanhouse.models.volume_forecast import hub_volume_forecast
from scanhouse.plans import predictions
from tests.support import connect_duckdb, make_fact, make_fact_df, values

START_TIME = datetime(2026, 1, 5, 8)
SHIPMENTS_SQL = """
    WITH facts AS (SELECT *, max(event_time) OVER () - INTERVAL 28 DAY AS cutoff FROM fact_shipment_events)
    SELECT shipment_id, any_value(cutoff) AS cut, min(event_time) FILTER (status = 'PICKED_UP') AS picked_up_at,
           first(partner_id ORDER BY event_time) FILTER (status = 'PICKED_UP') AS partner,
           min(event_time) FILTER (status = 'DELIVERED') AS delivered_at,
           CASE WHEN delivered_at >= picked_up_at THEN epoch(delivered_at - picked_up_at) / 3600 END AS hours,
           count(*) FILTER (is_delayed) > 0 AS delayed,
           count(*) FILTER (is_delayed AND event_time < cutoff) > 0 AS known
    FROM facts GROUP BY shipment_id HAVING picked_up_at IS NOT NULL
"""


@pytest.fixture(params=["large_sample_dir", "sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def join_predictions_to_shipments(predictions_df, data_dir):
    """Return all picked-up shipments and the holdout set joined to its predictions, asserting one per shipment."""
    shipments = connect_duckdb(data_dir).execute(SHIPMENTS_SQL).df()
    holdout = shipments[shipments.picked_up_at >= shipments.cut]
    predictions_pdf = pd.DataFrame(
        predictions_df.collect(), columns=predictions_df.columns
    )
    assert sorted(predictions_pdf.shipment_id) == sorted(holdout.shipment_id)
    return shipments, holdout.merge(predictions_pdf, on="shipment_id")


def predict_partner_means(training, column, holdout):
    return holdout.partner.map(training.groupby("partner")[column].mean()).fillna(
        training[column].mean()
    )


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def test_delay_risk_auc_is_near_or_above_partner_baseline(spark, folder):
    shipments, holdout = join_predictions_to_shipments(
        predictions.delay_risk_model(spark, folder), folder
    )
    training = shipments[shipments.picked_up_at < shipments.cut]

    assert (
        list(holdout.was_delayed) == list(holdout.delayed)
        and holdout.delay_risk.between(0, 1).all()
    )
    if len(training) >= 1000:
        baseline_auc = compute_roc_auc(
            predict_partner_means(training, "known", holdout), holdout.delayed
        )
        assert (
            compute_roc_auc(holdout.delay_risk, holdout.delayed) >= baseline_auc - 0.01
        )


def test_transit_time_mae_does_not_exceed_partner_baseline(spark, folder):
    shipments, holdout = join_predictions_to_shipments(
        predictions.transit_time_model(spark, folder), folder
    )
    training = shipments[
        shipments.hours.notna() & (shipments.delivered_at < shipments.cut)
    ]

    assert list(holdout.actual_hours) == pytest.approx(list(holdout.hours), nan_ok=True)
    assert holdout.predicted_hours.between(0, 1e6).all()
    if len(training) >= 1000:
        baseline_mae = (
            (predict_partner_means(training, "hours", holdout) - holdout.hours)
            .abs()
            .mean()
        )
        assert (holdout.predicted_hours - holdout.hours).abs().mean() <= baseline_mae


def test_forecast_error_does_not_exceed_seasonal_naive_baseline(spark, folder):
    cursor = connect_duckdb(folder).execute(
        "SELECT hub_id, date_key, count(*) FROM fact_shipment_events GROUP BY ALL"
    )
    counts = {
        (hub, day): count
        for hub, day, count in cursor.fetchall()
        if None not in (hub, day)
    }
    start = max((day for _, day in counts), default=START_TIME.date()) - timedelta(
        days=13
    )
    hubs = {hub for hub, day in counts if day < start}
    result = values(predictions.hub_volume_forecast(spark, folder))

    assert [row[:2] for row in result] == sorted(
        (hub, start + timedelta(step)) for hub in hubs for step in range(14)
    )
    model_error = baseline_error = 0
    for hub, day, actual, forecast in result:
        assert actual == counts.get((hub, day), 0) and 0 <= forecast < 1e9
        model_error += abs(forecast - actual)
        baseline_error += abs(
            counts.get((hub, start + timedelta((day - start).days % 7 - 7)), 0) - actual
        )
    assert model_error <= baseline_error


def test_each_hub_is_assigned_to_nearest_centroid(spark, folder):
    query = "SELECT hub_id, hour(event_time) FROM fact_shipment_events WHERE status = 'PICKED_UP' AND hub_id NOTNULL"
    pickups = defaultdict(lambda: np.zeros(24))
    for hub, hour in connect_duckdb(folder).execute(query).fetchall():
        pickups[hub][hour] += 1
    result = values(predictions.hub_shift_clusters(spark, folder))

    assert [row[:3] for row in result] == sorted(
        (hub, hours.sum(), hours.argmax()) for hub, hours in pickups.items()
    )
    profiles = np.array([pickups[hub] / count for hub, count, _, _ in result])
    clusters = np.array([cluster for *_, cluster in result])
    assert set(clusters) == ({0, 1, 2} if result else set())
    for profile, assigned_cluster in zip(profiles, clusters):
        distances = [
            np.linalg.norm(profile - profiles[clusters == cluster].mean(axis=0))
            for cluster in range(3)
        ]
        assert distances[assigned_cluster] <= min(distances) + 1e-6


def test_cluster_count_does_not_exceed_distinct_profile_count(spark):
    hours = {1: [8], 2: [8, 8], 3: [8, 20], 4: [20, 8]}
    pickups = [
        make_fact(1, START_TIME.replace(hour=hour), "PICKED_UP", hub_id=hub)
        for hub in hours
        for hour in hours[hub]
    ]

    clusters = values(
        hub_shift_clusters(make_fact_df(spark, *pickups)), "hub_id", "cluster_id"
    )

    assert [cluster for _, cluster in clusters] in ([0, 0, 1, 1], [1, 1, 0, 0])


@pytest.mark.parametrize(
    ("model", "prediction"),
    [(delay_risk, "delay_risk"), (transit_time, "predicted_hours")],
)
def test_events_after_cutoff_do_not_leak_into_predictions(spark, model, prediction):
    def after_days(days):
        return START_TIME + timedelta(days=days)

    facts = [
        make_fact(number, START_TIME, "PICKED_UP", partner_id=number % 2)
        for number in range(40)
    ]
    facts += [
        make_fact(number, after_days(1 + number % 2), "DELIVERED")
        for number in range(30)
    ]
    facts += [make_fact(number, after_days(1), "DELAYED") for number in range(1, 20, 2)]
    facts += [
        make_fact(100 + partner, after_days(50), "PICKED_UP", partner_id=partner)
        for partner in (0, 1, 7)
    ]
    facts += [
        make_fact(
            200,
            after_days(60),
            "PICKED_UP",
            hub_id=None,
            partner_id=None,
            weight_kg=None,
            destination_pincode=None,
        )
    ]
    future_facts = [
        make_fact(number, after_days(55), status)
        for number in (30, 32, 100)
        for status in ("DELAYED", "DELIVERED")
    ]

    def predict(rows):
        return [
            value
            for _, value in values(
                model(make_fact_df(spark, *rows)), "shipment_id", prediction
            )
        ]

    reliable, slow, unseen, unknown = predict(facts)
    assert reliable < unseen < slow and reliable < unknown < slow
    assert predict(facts + future_facts) == pytest.approx(
        [reliable, slow, unseen, unknown], rel=1e-3
    )


def test_insufficient_history_yields_fallback_predictions(spark):
    facts_df = make_fact_df(
        spark,
        make_fact(1, START_TIME, "PICKED_UP"),
        make_fact(2, START_TIME + timedelta(days=14), "PICKED_UP"),
    )

    assert values(delay_risk(facts_df), "delay_risk") == [0.5, 0.5]
    assert values(transit_time(facts_df), "predicted_hours") == [0, 0]
    assert values(hub_volume_forecast(facts_df), "forecast_events") == pytest.approx(
        [1] * 14
    )


def test_forecast_ignores_outliers_but_tracks_level_shifts(spark):
    def base_volume(day):
        return 1 if day % 7 == 6 else 4

    volumes = {
        (1, day): {24: 400, 31: 0, 40: 90}.get(day, base_volume(day))
        for day in range(49)
    }
    volumes |= {
        (2, day): base_volume(day) * (3 if day >= 28 else 1) for day in range(49)
    }
    facts = [
        make_fact(n, START_TIME + timedelta(day), hub_id=hub)
        for (hub, day), count in volumes.items()
        for n in range(count)
    ]

    forecasts = [
        row[-1] for row in values(hub_volume_forecast(make_fact_df(spark, *facts)))
    ]

    assert forecasts == pytest.approx(
        [base_volume(day) * factor for factor in (1, 3) for day in range(35, 49)]
    )


def test_weekly_seasonality_uses_full_history_without_extending_calendar_to_epoch_outlier(
    spark,
):
    def volume(day):
        return 8 if day < 140 and day % 7 == 0 else 1

    facts = [
        make_fact(number, START_TIME + timedelta(day))
        for day in range(238)
        for number in range(volume(day))
    ]

    forecasts = [
        row[-1]
        for row in values(
            hub_volume_forecast(
                make_fact_df(spark, make_fact(1, "1970-01-01T00:00"), *facts)
            )
        )
    ]

    assert forecasts == pytest.approx([8, 1, 1, 1, 1, 1, 1] * 2)
