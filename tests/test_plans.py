"""Check the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from tallywatch import jobs
from tallywatch.sources.warehouse import get_table_locations
from tests.plans import get_physical_plan, recorded_plans


def collect_job_plans(spark, source, job_name: str) -> str:
    with recorded_plans() as plans:
        result = getattr(jobs, job_name)(spark, source)
    return "\n\n".join([*plans, get_physical_plan(result)])


def find_scan_nodes(plan: str, table: str) -> list[str]:
    return [
        node for node in plan.split("\n\n") if re.search(f"Location: .*/{table}", node)
    ]


def find_plan_nodes(plan: str, node_type: str) -> list[str]:
    return [
        node
        for node in plan.split("\n\n")
        if re.match(rf"\s*\(\d+\) {node_type}\b", node)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "weekly_core",
        "top_rules",
        "period_alert_trend",
        "fraud_trend",
        "amount_band_funnel",
    ],
)
def test_date_filter_is_pushed_down_to_every_payment_scan(spark, awkward, name):
    scans = find_scan_nodes(collect_job_plans(spark, awkward, name), "screened_txns")
    assert scans
    for scan in scans:
        assert "GreaterThanOrEqual(txn_ts," in scan and "LessThan(txn_ts," in scan


def test_report_scan_prunes_unused_columns(spark, awkward):
    (scan,) = find_scan_nodes(
        collect_job_plans(spark, awkward, "fraud_trend"), "screened_txns"
    )
    scanned_columns = re.findall(r"(\w+):", scan.partition("ReadSchema:")[2])
    assert scanned_columns == [
        "txn_ts",
        "txn_type",
        "account_id",
        "client_id",
        "amount_usd",
        "fraud_flag",
    ]


def test_refresh_scans_and_parses_evaluation_log_once(spark, awkward):
    plan = collect_job_plans(spark, awkward, "dashboard_refresh")
    (scan,) = find_scan_nodes(plan, "rule_evaluations")
    assert "GreaterThanOrEqual(eval_ts," in scan
    # One parse for the payloads and one for their nested messages.
    assert plan.count("(columnNameOfCorruptRecord,misfit)") == 2


def test_report_shuffles_only_aggregates_when_broadcast_is_disabled(
    spark, awkward, large_scale_plans
):
    plan = collect_job_plans(spark, awkward, "weekly_core")
    shuffles = find_plan_nodes(plan, "Exchange")
    assert shuffles and "Broadcast" not in plan
    assert not any(
        "amount_usd" in shuffle or "txn_ts" in shuffle for shuffle in shuffles
    )


@pytest.mark.parametrize(
    "name", ["rule_top_clients", "alert_change_drivers", "review_sample"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, awkward, name):
    plan = collect_job_plans(spark, awkward, name)
    assert any("Partial" in node for node in find_plan_nodes(plan, "WindowGroupLimit"))


@pytest.mark.parametrize(
    ("name", "count"), [("outcome_cube", 1), ("top_rules", 2), ("dashboard_refresh", 3)]
)
def test_payment_scan_count(spark, awkward, name, count):
    assert (
        len(find_scan_nodes(collect_job_plans(spark, awkward, name), "screened_txns"))
        == count
    )


def test_schedule_scans_large_tables_no_more_than_single_refresh(spark, awkward):
    plan = collect_job_plans(spark, awkward, "refresh_and_publish")
    assert len(find_scan_nodes(plan, "screened_txns")) == 3
    assert len(find_scan_nodes(plan, "rule_evaluations")) == 1


def test_date_filter_is_pushed_down_for_timestamp_ntz(spark, awkward, tmp_path):
    payments = spark.read.parquet(f"{awkward}/screened_txns.parquet")
    payments = payments.withColumn("txn_ts", payments.txn_ts.cast("timestamp_ntz"))
    payments.write.parquet(f"{tmp_path}/plain")
    source = {**get_table_locations(awkward), "screened_txns": f"{tmp_path}/plain"}
    plan = collect_job_plans(spark, source, "weekly_core")
    assert (
        "GreaterThanOrEqual(txn_ts,2026-05-25T00:00), LessThan(txn_ts,2026-08-19T00:00)"
        in plan
    )


def test_eligibility_waterfall_does_not_reshuffle_payments(
    spark, awkward, large_scale_plans
):
    shuffles = find_plan_nodes(
        get_physical_plan(jobs.eligibility_waterfall(spark, awkward)), "Exchange"
    )
    assert shuffles and not any("txn_ts" in shuffle for shuffle in shuffles)
