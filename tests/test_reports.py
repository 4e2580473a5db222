"""Test dashboard reports and sections against hand-calculated results."""

from datetime import date

import pytest

from tallywatch import jobs
from tallywatch.functions.dates import DayRange, quarter_to_date, trailing_weeks
from tallywatch.operators.rollup import build_rollup_for_ranges, filter_rollup_to_range
from tallywatch.plans.dashboard import payment_reports
from tallywatch.sources import Warehouse
from tests.builders import (
    accounts,
    alert,
    evaluation,
    payment,
    result,
    rule_version,
    segments,
    write_warehouse,
)
from tests.compare import rows
from tests.worked_case import WORKED_CASE_TABLES

AUG_10 = date(2026, 8, 10)
AUG_17 = date(2026, 8, 17)
VERIFY_RULE_VERSIONS = [rule_version("V1", "2026-01-01", "ACCEPT", "VERIFY")]


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("worked"), **WORKED_CASE_TABLES)


def test_weekly_core(spark, worked):
    assert rows(jobs.weekly_core(spark, worked)) == [
        (AUG_10, "ALL", 4, 3, 1, 1, 1, 10000, 1120000, 1, 10000),
        (AUG_10, "ENT_T1", 2, 2, 1, 1, 1, 10000, 20000, 1, 10000),
        (AUG_10, "T24", 1, 1, 0, 0, 0, 0, 100000, 0, 0),
    ]


def test_verification_hits_include_test_accounts_and_exclude_other_txn_types(
    spark, worked
):
    assert rows(jobs.weekly_verification_hits(spark, worked)) == [(AUG_10, "ENT_T1", 2)]


def test_top_rules_count_all_hits_by_evaluation_week(spark, worked):
    assert rows(jobs.top_rules(spark, worked).drop("rule_name")) == [
        (AUG_10, "R1", 2, 1, 1, 2, 0),
        (AUG_10, "R1,R2", 1, 0, 0, 1, 0),
        (AUG_10, "V1", 3, 3, 0, 1, 1),
        (AUG_17, "V1", 2, 2, 0, 1, 1),
    ]


def test_trends(spark, worked):
    assert rows(jobs.period_alert_trend(spark, worked)) == [
        (AUG_10, 4, 25.0, 50.0, 0.0)
    ]
    assert rows(jobs.fraud_trend(spark, worked)) == [(AUG_10, 0.8929, 50.0, 0.0)]


def test_funnel(spark, worked):
    funnel = rows(jobs.amount_band_funnel(spark, worked))
    assert len(funnel) == 12
    assert ("TOTAL", "ALL", 4, 3, 1, 1, 75.0, 25.0, 33.3, 100.0, 33.3, 66.7) in funnel
    assert ("TOTAL", "1m+", 1, 0, 0, 0, 0.0, 0.0, None, None, None, None) in funnel


def test_rfi_section_reports_hits_separately_from_rfis(spark, worked):
    assert rows(jobs.weekly_rfi_section(spark, worked)) == [
        (AUG_10, 1, "Aug 10", 3, 1, 33.3, 1, 2)
    ]


def test_nested_funnel_is_in_display_order(spark, worked):
    funnel = jobs.amount_band_section(spark, worked, nested=True).first()
    assert funnel.period == "Jul–Aug 2026"
    assert [
        (segment.name, [row.band for row in segment.rows])
        for segment in funnel.segments
    ] == [
        ("Enterprise", ["0-10k", "ALL"]),
        ("Enterprise + T1 SME", ["0-10k", "10k-100k", "ALL"]),
        ("T2-T4 SME", ["100k-1m", "ALL"]),
        ("TOTAL", ["0-10k", "10k-100k", "100k-1m", "1m+", "ALL"]),
    ]


def test_funnel_is_empty_on_the_first_day_of_a_quarter(spark, awkward):
    assert rows(jobs.amount_band_funnel(spark, awkward, as_of=date(2026, 7, 1))) == []


def test_date_range_includes_start_and_excludes_report_date(spark, warehouse):
    timestamps = [
        "2026-05-24 23:59:59.999999",
        "2026-05-25",
        "2026-08-16 23:59:59.999999",
        "2026-08-17",
    ]
    source = warehouse(screened_txns=[payment(txn_ts=ts) for ts in timestamps])
    report = jobs.weekly_core(spark, source, as_of=AUG_17)
    assert rows(report, "week_start", "txns") == [(date(2026, 5, 25), 1), (AUG_10, 1)]


@pytest.mark.parametrize(
    ("listed", "counted"), [([], 3), ([None], 3), (["AX", None], 1), (["ax"], 2)]
)
def test_null_account_is_counted_only_when_no_accounts_are_excluded(
    spark, warehouse, listed, counted
):
    payments = [payment(account_id=account) for account in ("A", "AX", None)]
    source = warehouse(screened_txns=payments, excluded_accounts=accounts(*listed))
    assert rows(jobs.weekly_core(spark, source), "txns") == [(counted,)]


def test_duplicate_payment_doubles_hits_only_in_top_rules(spark, warehouse):
    source = warehouse(
        screened_txns=[payment("t1"), payment("t1")],
        rule_evaluations=[evaluation("t1", "2026-08-12", result("V1"))],
        rule_versions=VERIFY_RULE_VERSIONS,
    )
    assert rows(jobs.weekly_verification_hits(spark, source), "cv_hits") == [(1,)]
    assert rows(jobs.top_rules(spark, source), "alerts", "clients") == [(2, 1)]


def test_top_rules_count_all_clients_for_duplicate_txn_id_and_none_for_unmatched(
    spark, warehouse
):
    timestamps = ["2025-11-24", "2025-12-01", "2026-08-17"]
    clients = ["C1", "C2", None]
    source = warehouse(
        screened_txns=[
            alert("shared", "2026-08-17", "V1", client_id=c) for c in clients
        ],
        rule_evaluations=[
            evaluation("unknown", "2026-08-10", result("V1")),
            *(evaluation("shared", ts, result("V1")) for ts in timestamps),
        ],
        rule_versions=VERIFY_RULE_VERSIONS,
    )
    assert rows(
        jobs.top_rules(spark, source, weeks=100), "week_start", "alerts", "clients"
    ) == [
        (date(2025, 11, 24), 3, 2),
        (date(2025, 12, 1), 3, 2),
        (AUG_10, 1, 0),
        (AUG_17, 6, 2),
    ]


def test_top_rules_merge_alerts_with_hits_and_break_ties_by_lowest_rule_id(
    spark, warehouse
):
    source = warehouse(
        screened_txns=[alert(rule_key=key) for key in ("V1", "B", "A")],
        rule_evaluations=[evaluation(None, "2026-08-12", result("V1"))],
        rule_versions=VERIFY_RULE_VERSIONS,
    )
    report = jobs.top_rules(spark, source, rules=2)
    assert rows(report, "rule_id", "alerts", "rfis", "is_cv") == [
        ("A", 1, 0, 0),
        ("V1", 2, 1, 1),
    ]


def test_trends_use_fixed_start_dates(spark, warehouse):
    timestamps = ["2025-11-30", "2025-12-28", "2025-12-29", "2026-01-01"]
    source = warehouse(
        screened_txns=[
            payment(txn_ts=ts, fraud_flag=int(ts > "2026")) for ts in timestamps
        ]
    )
    assert rows(jobs.period_alert_trend(spark, source), "period_start", "txns") == [
        (date(2025, 12, 1), 1),
        (date(2025, 12, 29), 2),
    ]
    assert rows(jobs.fraud_trend(spark, source)) == [
        (date(2025, 12, 29), 100.0, None, None)
    ]


def test_reports_round_half_up_and_sections_round_half_even(spark, warehouse):
    source = warehouse(screened_txns=[alert(is_rfi=i == 0) for i in range(16)])
    assert set(rows(jobs.amount_band_funnel(spark, source), "alert_to_rfi")) == {(6.3,)}
    assert rows(jobs.weekly_rfi_section(spark, source), "rfi_rate") == [(6.2,)]


def test_funnel_rate_can_exceed_100_percent(spark, warehouse):
    source = warehouse(screened_txns=[alert(is_rfi=True), payment(is_rfi=True)])
    assert set(rows(jobs.amount_band_funnel(spark, source), "alert_to_rfi")) == {
        (200.0,)
    }


def test_undefined_rate_is_null_in_report_and_zero_in_section(spark, warehouse):
    source = warehouse(
        screened_txns=[alert()], client_segments=segments(("C", "T1 SME"))
    )
    assert rows(jobs.period_alert_trend(spark, source), "enterprise", "sme") == [
        (100.0, None)
    ]
    assert rows(jobs.period_trend_section(spark, source), "enterprise", "sme") == [
        (100.0, 0.0)
    ]


def test_weekly_fraud_section_computes_rate_from_rounded_amounts(spark, warehouse):
    payments = [payment(amount_usd=0.5, fraud_flag=1), payment(amount_usd=1.5)]
    source = warehouse(screened_txns=payments)
    assert rows(jobs.weekly_fraud_section(spark, source), "fraud_rate") == [(50.0,)]
    assert rows(jobs.fraud_trend(spark, source), "fraud_rate") == [(25.0,)]


def test_reports_match_across_shared_stored_and_dedicated_rollups(spark, awkward):
    as_of = date(2026, 7, 22)
    report_ranges = {
        payment_reports.weekly_core_from: trailing_weeks(as_of),
        payment_reports.period_alert_trend_from: DayRange(date(2025, 12, 8), as_of),
        payment_reports.fraud_trend_from: DayRange(date(2026, 1, 1), as_of),
        payment_reports.amount_band_funnel_from: quarter_to_date(as_of),
    }
    tables = Warehouse(spark, awkward)
    stored_rollup = jobs.daily_outcome_rollup(spark, awkward)
    shared_rollup = build_rollup_for_ranges(tables, *report_ranges.values())
    for build_report, date_range in report_ranges.items():
        expected = rows(build_report(build_rollup_for_ranges(tables, date_range)))
        assert expected and all(
            rows(build_report(filter_rollup_to_range(rollup, date_range))) == expected
            for rollup in (stored_rollup, shared_rollup)
        )
