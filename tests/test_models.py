"""Evaluate the models on held-out data and injected patterns."""

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest

from tallywatch import jobs
from tallywatch.definitions import get_job_sql
from tests.builders import alert, payment, segments
from tests.compare import assert_matches_sql, rows

MODELS = [
    "fraud_risk_model",
    "alert_triage_model",
    "client_behaviour_clusters",
    "client_tier_inference",
    "missed_fraud_rule_mining",
]

# Maps each scoring job to the SQL query that selects the rows it must score.
SCORING_TABLES = {
    "fraud_risk_model": "payments_to_score",
    "alert_triage_model": "alerts_to_score",
    "client_tier_inference": "clients_to_score",
}


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("name", SCORING_TABLES)
def test_every_row_gets_a_probability(spark, awkward, name):
    scored = getattr(jobs, name)(spark, awkward)
    assert (
        assert_matches_sql(
            scored.drop("score"), awkward, get_job_sql(SCORING_TABLES[name])
        )
        > 0
    )
    assert all(0 <= score <= 1 for (score,) in rows(scored, "score"))


@pytest.mark.parametrize("name", MODELS)
def test_handles_insufficient_training_data(spark, empty, warehouse, name):
    assert rows(getattr(jobs, name)(spark, empty)) == []
    two_client_source = warehouse(
        screened_txns=[alert(client_id="C1"), alert(client_id="C2")],
        client_segments=segments(("C1", "T1 SME"), ("C2", "T1 SME")),
    )
    expected = 0 if name == "missed_fraud_rule_mining" else 2
    assert len(rows(getattr(jobs, name)(spark, two_client_source))) == expected


def test_fraud_scores_meet_auc_and_calibration_thresholds(spark, data_dir):
    scored = to_pandas(jobs.fraud_risk_model(spark, data_dir / "sf0.1"))
    assert area_under_roc(scored.is_fraud, scored.score) >= 0.65
    assert scored.score.mean() == pytest.approx(scored.is_fraud.mean(), rel=0.3)


def test_triage_scores_meet_auc_and_calibration_thresholds(spark, data_dir):
    scored = to_pandas(jobs.alert_triage_model(spark, data_dir / "sf0.1"))
    assert area_under_roc(scored.actioned, scored.score) >= 0.6
    assert scored.score.mean() == pytest.approx(scored.actioned.mean(), abs=0.05)


def test_saved_model_reproduces_scores_without_using_history_or_labels(
    spark, warehouse, tmp_path
):
    history = [
        alert("h1", "2026-01-05", "sharp", is_rfi=True),
        alert("h2", "2026-01-05", "blunt"),
    ]
    new_alerts = [alert(key, rule_key=key) for key in ("sharp", "unseen", "blunt")]
    source = warehouse(screened_txns=history * 30 + new_alerts)
    scores = dict(
        rows(jobs.alert_triage_model(spark, source, output=tmp_path), "txn_id", "score")
    )
    assert scores["sharp"] > scores["unseen"] > scores["blunt"]

    relabelled_source = warehouse(
        screened_txns=[{**row, "is_rfi": True, "fraud_flag": 1} for row in new_alerts]
    )
    rescored = jobs.alert_triage_model(
        spark, relabelled_source, train=False, output=tmp_path
    )
    assert dict(rows(rescored, "txn_id", "score")) == scores


def test_forecast_outperforms_flat_baseline(spark, data_dir):
    forecasts = to_pandas(jobs.alert_volume_forecast(spark, data_dir / "sf0.1"))
    errors = (
        forecasts[["forecast", "flat_baseline"]]
        .sub(forecasts.actual, axis=0)
        .abs()
        .sum()
    )
    assert errors["forecast"] <= 0.9 * errors["flat_baseline"]


def test_forecast_covers_all_days_with_actual_counts(spark, awkward, empty):
    query = get_job_sql("days_to_forecast")
    for source in (awkward, empty):
        forecasts = jobs.alert_volume_forecast(spark, source)
        assert assert_matches_sql(forecasts.drop("forecast"), source, query) == 84
        assert all(
            0 <= forecast < np.inf for (forecast,) in rows(forecasts, "forecast")
        )


def test_forecast_captures_weekly_seasonality_and_ignores_spikes_and_future_data(
    spark, warehouse
):
    days = [datetime(2026, 7, 22) - timedelta(days_ago) for days_ago in range(1, 113)]
    weekdays = [day for day in days if day.weekday() < 5]
    spike_day = days[7]
    history = [
        payment(txn_ts=day, is_alert=n < 2 or day == spike_day)
        for day in weekdays
        for n in range(10)
    ]
    for future_alerts in ([], [alert(txn_ts="2026-07-22")] * 50):
        result = jobs.alert_volume_forecast(
            spark, warehouse(screened_txns=history + future_alerts)
        )
        for day, forecast in rows(
            result.where("txn_type = 'DEPOSIT'"), "txn_day", "forecast"
        ):
            assert forecast == pytest.approx(2 if day.weekday() < 5 else 0)


def test_cluster_features_match_sql(spark, awkward):
    clients = jobs.client_behaviour_clusters(spark, awkward)
    assert_matches_sql(
        clients.drop("cluster_id"), awkward, get_job_sql("client_features")
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_six_clusters_meet_explained_variance_threshold(spark, data_dir, size):
    clients = to_pandas(jobs.client_behaviour_clusters(spark, data_dir / size))
    features = clients.drop(columns=["client_id", "cluster_id"])
    scaled = (features - features.mean()) / features.std()
    residuals = scaled - scaled.groupby(clients.cluster_id).transform("mean")
    assert set(clients.cluster_id) == set(range(6))
    assert (residuals**2).sum().sum() <= 0.55 * (scaled**2).sum().sum()


def test_tier_inference_meets_auc_threshold_on_held_out_clients(spark, data_dir):
    scored = jobs.client_tier_inference(spark, data_dir / "sf0.01")
    clients = to_pandas(scored.where("tier != 'OTH'"))
    assert area_under_roc(clients.tier == "ENT_T1", clients.score) >= 0.75


def test_client_tier_label_does_not_leak_into_own_score(spark, warehouse):
    payments = [payment(client_id=f"C{n}", amount_usd=2**n) for n in range(24)]
    other_segments = [(f"C{n}", "T1 SME" if n > 12 else "T3 SME") for n in range(1, 24)]
    scores = []
    for segment in ("T3 SME", "Enterprise"):
        source = warehouse(
            screened_txns=payments,
            client_segments=segments(("C0", segment), *other_segments),
        )
        scores.append(
            dict(rows(jobs.client_tier_inference(spark, source), "client_id", "score"))
        )
    assert scores[0]["C0"] == pytest.approx(scores[1]["C0"], abs=1e-9)
    assert scores[0] != pytest.approx(scores[1], abs=1e-3)


def test_injected_anomalies_score_highest_and_report_main_factor(spark, warehouse):
    rng = Random(3)
    anomaly_week = datetime(2026, 8, 10)
    payments = []
    for client in ["volume", "amount", "mix", *(f"C{i}" for i in range(20))]:
        for week in (
            anomaly_week - timedelta(weeks=weeks_ago) for weeks_ago in range(10)
        ):
            anomaly_type = client if week == anomaly_week else None
            txn_types = (
                ["DIRECT_DEBIT"] if anomaly_type == "mix" else ["DEPOSIT", "PAYMENT"]
            )
            payments += [
                payment(
                    txn_ts=week,
                    client_id=client,
                    amount_usd=round(
                        rng.lognormvariate(11 if anomaly_type == "amount" else 6, 1), 2
                    ),
                    txn_type=rng.choice(txn_types),
                )
                for _ in range(200 if anomaly_type == "volume" else rng.randint(8, 14))
            ]
    scored = jobs.client_week_anomalies(spark, warehouse(screened_txns=payments))
    top_anomalies = scored.orderBy(scored.score.desc()).limit(3)
    assert rows(top_anomalies, "client_id", "week_start", "main_factor") == [
        (factor, anomaly_week.date(), factor) for factor in ("amount", "mix", "volume")
    ]


def test_rule_mining_proposes_only_the_injected_missed_fraud_pattern(spark, warehouse):
    payments = [
        payment(
            txn_ts=datetime(2026, month, 3, hour),
            txn_type=txn_type,
            fraud_flag=int(i < 10 and (txn_type, hour) == ("PAYMENT", 2)),
        )
        for month in (2, 7)
        for hour in (2, 9, 15)
        for txn_type in ("DEPOSIT", "PAYMENT")
        for i in range(40)
    ]
    detected_fraud = [alert(txn_ts="2026-02-03 20:00", fraud_flag=1)] * 50
    source = warehouse(screened_txns=payments + detected_fraud + [payment(txn_ts=None)])
    expected_metrics = (10, 40, 25.0, 100.0, pytest.approx(6.0))
    proposed_rules = jobs.missed_fraud_rule_mining(spark, source, alert_budget_pct=100)
    assert rows(proposed_rules) == [
        (1, "type=PAYMENT AND hours=00-06", *expected_metrics, *expected_metrics)
    ]
    # The rule alerts on a sixth of the payments, which exceeds a 16% alert budget.
    assert rows(jobs.missed_fraud_rule_mining(spark, source, alert_budget_pct=16)) == []


@pytest.mark.parametrize("days", [28, 10])
def test_forecast_is_constant_for_short_constant_history(spark, warehouse, days):
    timestamps = [
        datetime(2026, 7, 22) - timedelta(days_ago) for days_ago in range(1, days + 1)
    ]
    history = [
        payment(txn_ts=ts, is_alert=n < 3) for ts in timestamps for n in range(10)
    ]
    result = jobs.alert_volume_forecast(spark, warehouse(screened_txns=history))
    assert (
        rows(result.where("txn_type = 'DEPOSIT'"), "forecast")
        == [(pytest.approx(3),)] * 28
    )


def test_forecast_trains_on_full_history(spark, warehouse):
    history = [
        payment(
            txn_ts=datetime(2026, 7, 22) - timedelta(days_ago),
            is_alert=n == 0 or days_ago <= 7 * 16,
        )
        for days_ago in range(1, 7 * 35 + 1)
        for n in range(2)
    ]
    result = jobs.alert_volume_forecast(spark, warehouse(screened_txns=history))
    assert (
        rows(result.where("txn_type = 'DEPOSIT'"), "forecast")
        == [(pytest.approx(1),)] * 28
    )
