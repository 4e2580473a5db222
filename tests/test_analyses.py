"""Edge-case tests for the audit and analysis jobs, with hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from tallywatch import jobs
from tests.builders import alert, evaluation, payment, result, rule_version, segments
from tests.compare import rows

AUG_3 = date(2026, 8, 3)
AUG_10 = date(2026, 8, 10)
NOON = datetime(2026, 8, 12, 12)
TICK = timedelta(microseconds=1)


def test_audit_classifies_duplicate_txn_ids(spark, warehouse):
    payments = [
        *[payment("copy", loaded_at=NOON)] * 2,
        *(payment("reload", loaded_at=ts) for ts in (NOON, None)),
        *(payment("conflict", client_id=client) for client in ("C", None)),
        *[payment(None)] * 2,
        payment("single"),
    ]
    audit_df = jobs.duplicate_txn_audit(spark, warehouse(screened_txns=payments))
    assert rows(audit_df, "txn_id", "kind") == [
        (kind,) * 2 for kind in ("conflict", "copy", "reload")
    ]


def test_latency_percentiles_use_delays_rounded_down(spark, warehouse):
    delays = [-TICK, *(timedelta(milliseconds=delay_ms) for delay_ms in range(1, 20))]
    source = warehouse(
        screened_txns=[payment(f"t{n}", NOON) for n in range(20)],
        rule_evaluations=[
            evaluation(f"t{n}", NOON + delay) for n, delay in enumerate(delays)
        ]
        * 2,
    )
    assert rows(jobs.evaluation_latency(spark, source)) == [
        (AUG_10, 20, 1, 9, 18, 19, 19)
    ]


def test_hits_use_rule_version_effective_at_evaluation_time(spark, warehouse):
    valid_to = NOON + timedelta(hours=1)
    source = warehouse(
        rule_versions=[
            rule_version("V", NOON, "ACCEPT", "VERIFY"),
            rule_version("V", NOON, "ACCEPT", "NOTIFY", profile_id=None),
            rule_version("V", NOON + TICK, "REJECT", profile_id=None),
            rule_version("V", valid_to, "REJECT"),
        ],
        rule_evaluations=[
            evaluation("t", ts, result("V"))
            for ts in (NOON - TICK, NOON, valid_to - TICK, valid_to)
        ],
    )
    assert rows(jobs.point_in_time_verification_hits(spark, source)) == [
        (AUG_10, "V", 2, 0)
    ]


def test_consecutive_versions_with_same_action_types_merge_into_one_interval(
    spark, warehouse
):
    days = [datetime(2026, 1, day) for day in (1, 2, 3, 4)]
    action_types = [("A", "B"), ("B", "A", "A"), (), ("A", "B")]
    versions = [
        rule_version("R", day, *actions) for day, actions in zip(days, action_types)
    ]
    history_df = jobs.rule_version_history(spark, warehouse(rule_versions=versions * 2))
    assert rows(history_df.drop("profile_id", "rule_id")) == [
        (days[0], days[2], "A,B", 2),
        (days[2], days[3], "", 1),
        (days[3], None, "A,B", 1),
    ]


@pytest.mark.parametrize(("alerts", "expected"), [(4, []), (5, [(5, 1.0, 1.0)])])
def test_spike_must_strictly_exceed_threshold(spark, warehouse, alerts, expected):
    baseline_alerts = [
        alert(txn_ts=NOON - timedelta(days_ago)) for days_ago in range(2, 29, 2)
    ] * 2
    source = warehouse(screened_txns=baseline_alerts + [alert(txn_ts=NOON)] * alerts)
    assert (
        rows(jobs.rule_alert_spikes(spark, source).drop("rule_id", "txn_day"))
        == expected
    )


def test_frequent_rule_sets_avoid_combinatorial_explosion(spark, warehouse):
    long_rule_key = ",".join(["A", "B", *(f"X{n}" for n in range(2_000))])
    rule_keys = ["A,B", "B, A,A", long_rule_key, "A", "C", "C"]
    source = warehouse(screened_txns=[alert(rule_key=key) for key in rule_keys])
    assert rows(jobs.frequent_rule_sets(spark, source)) == [("A,B", 2, 3, 0.5, 1.5)]


def test_greedy_cover_skips_rules_that_add_no_fraud_coverage(spark, warehouse):
    rule_keys = {"t1": "A,B", "t2": "A,B", "t3": "A,C", "t4": "C,D"}
    fraud_alerts = [
        alert(txn_id, rule_key=key, fraud_flag=1) for txn_id, key in rule_keys.items()
    ]
    cover_df = jobs.greedy_rule_cover(spark, warehouse(screened_txns=fraud_alerts * 2))
    assert rows(cover_df) == [(1, "A", 3, 3, 3, 75.0), (2, "C", 2, 1, 4, 100.0)]


def test_mix_and_rate_effects_sum_to_alert_rate_change(spark, warehouse):
    previous_week_txns = [
        alert(txn_ts="2026-08-05"),
        *[payment(txn_ts="2026-08-05")] * 3,
    ]
    current_week_txns = [alert(amount_usd=10**6), payment()]
    effects_df = jobs.alert_rate_mix_shift(
        spark, warehouse(screened_txns=previous_week_txns + current_week_txns)
    )
    assert rows(effects_df.where("txns > 0"), "band", "mix_effect", "rate_effect") == [
        ("0-10k", -12.5, -12.5),
        ("1m+", 0.0, 50.0),
    ]


def test_trend_includes_weeks_without_payments(spark, warehouse):
    source = warehouse(screened_txns=[alert(txn_ts="2026-07-29"), payment()])
    trend_df = jobs.week_over_week_trend(spark, source)
    assert trend_df.count() == 9
    assert rows(trend_df.where("tier = 'OTH'").drop("tier")) == [
        (date(2026, 7, 27), 1, 1, 100.0, None, 100.0),
        (AUG_3, 0, 0, None, None, 100.0),
        (AUG_10, 1, 0, 0.0, None, 50.0),
    ]


def test_target_is_inclusive_and_string_targets_are_ignored(spark, warehouse):
    targets_json = '{"alertRate": {"overall": 0.7, "enterprise": "0.7"}}'
    source = warehouse(
        screened_txns=[alert()] * 7 + [payment()] * 993,
        client_segments=segments(("C", "Enterprise")),
        previous_snapshot=[{"section": "targets", "payload": targets_json}],
    )
    assert rows(
        jobs.target_attainment(spark, source), "audience", "target", "on_target"
    ) == [
        ("enterprise", None, None),
        ("overall", 0.7, True),
    ]


def test_top_clients_end_with_the_client_that_reaches_80_percent(spark, warehouse):
    source = warehouse(screened_txns=[alert(client_id=client) for client in "aaabc"])
    ranking_df = jobs.client_alert_concentration(spark, source)
    assert rows(ranking_df, "client_id", "cumulative_pct", "in_top_80") == [
        ("a", 60.0, True),
        ("b", 80.0, True),
        ("c", 100.0, False),
    ]


def test_repeat_rfi_lookback_is_720_hours_inclusive(spark, warehouse):
    window_start = NOON - timedelta(hours=720)
    rfi_events = [
        ("in", window_start),
        ("in", NOON),
        ("out", window_start - TICK),
        ("out", NOON),
    ]
    rfi_payments = [
        payment(str(ts), ts, client_id=client, is_rfi=True) for client, ts in rfi_events
    ]
    friction_df = jobs.repeat_rfi_friction(
        spark, warehouse(screened_txns=rfi_payments * 2)
    )
    assert rows(friction_df)[-1] == (AUG_10, 2, 0, 1, 2, 1)


@pytest.mark.parametrize("max_rows", [1, 100])
def test_velocity_window_boundaries_have_microsecond_precision(
    spark, warehouse, max_rows
):
    day, week = timedelta(days=1), timedelta(weeks=1)
    timestamps = [NOON - week - TICK, NOON - week, NOON - day, NOON - day + TICK]
    payments = [alert("earlier", ts) for ts in timestamps] + [alert("now", NOON)] * 2
    source = warehouse(screened_txns=payments)
    velocity_df = jobs.client_velocity(spark, source, max_rows_per_task=max_rows)
    assert (
        rows(velocity_df.where("txn_id = 'now'"))
        == [("now", "C", NOON, 3, 150, 3, timestamps[-1])] * 2
    )
