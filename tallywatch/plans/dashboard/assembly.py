"""Compute all dashboard sections from shared intermediate results.

The four payment reports share one rollup. The two rule reports share one parse of the evaluation
log and one join of its hits to the payments. All of these can be reused across report dates.
Independent steps run concurrently.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tallywatch import policy
from tallywatch.functions.dates import (
    DayRange,
    quarter_to_date,
    get_enclosing_range,
    trailing_weeks,
)
from tallywatch.operators.joins import union_all
from tallywatch.operators.rollup import build_rollup_for_ranges, filter_rollup_to_range
from tallywatch.operators.rule_events import (
    MatchedHits,
    match_hits,
    filter_matched_hits,
    aggregate_weekly_alerts_by_client,
)
from tallywatch.plans.dashboard import (
    checks,
    payment_reports,
    rule_reports,
    sections,
    snapshot,
)
from tallywatch.session import run_concurrently
from tallywatch.sources import Warehouse, materialize, temporary_tables


@dataclass(frozen=True)
class SourceTotals:
    """Materialized aggregates of ``tables``, used to compute sections for a set of report dates.

    ``weeks`` spans the weekly reports of all those dates.
    """

    tables: Warehouse
    weeks: DayRange
    rollup: DataFrame
    alerts: DataFrame
    matched: MatchedHits


def aggregate_sources(warehouse: Warehouse, *report_dates: date) -> SourceTotals:
    """Aggregate payments and the log once for all ``report_dates``, since their ranges overlap."""
    weekly_ranges = [trailing_weeks(as_of) for as_of in report_dates]
    payment_ranges = [
        date_range for as_of in report_dates for date_range in _payment_ranges(as_of)
    ]
    rollup, matched_hits, alerts = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            build_rollup_for_ranges(warehouse, *payment_ranges), "rollup"
        ),
        lambda: match_hits(warehouse, *weekly_ranges),
        lambda: aggregate_weekly_alerts_by_client(warehouse, *weekly_ranges),
    )
    return SourceTotals(
        warehouse, get_enclosing_range(*weekly_ranges), rollup, alerts, matched_hits
    )


def compute_snapshot(
    warehouse: Warehouse,
    previous_snapshot: DataFrame,
    as_of: date,
    totals: SourceTotals | None = None,
) -> DataFrame:
    """Compute the dashboard's ``(section, payload)`` rows for ``as_of``, if both checks pass.

    Pass ``totals`` to avoid rescanning the large tables; ``as_of`` must be one of its report dates.
    """
    checks.require_targets(previous_snapshot)
    with temporary_tables(warehouse.spark) as materialize_result:
        totals, weekly_range = totals or aggregate_sources(
            warehouse, as_of
        ), trailing_weeks(as_of)
        (core_report, payment_sections), matched_hits = run_concurrently(
            warehouse.spark,
            lambda: _build_payment_sections(totals.rollup, as_of),
            lambda: _get_matched_hits(totals, weekly_range),
        )
        hit_sections, rule_section = run_concurrently(
            warehouse.spark,
            lambda: _build_hit_sections(warehouse, core_report, matched_hits, as_of),
            lambda: _build_rule_section(
                filter_rollup_to_range(totals.alerts, weekly_range), matched_hits, as_of
            ),
        )
        computed_sections = union_all(payment_sections, hit_sections, rule_section)
        new_snapshot = snapshot.build_snapshot(
            computed_sections, previous_snapshot, as_of
        )
        return materialize_result(new_snapshot.hint("rebalance"), "snapshot")


def _payment_ranges(as_of: date) -> tuple[DayRange, DayRange, DayRange, DayRange]:
    """Return the date ranges for the core report, funnel, alert trend and fraud trend."""
    alert_trend_range = DayRange(policy.PERIOD_ANCHOR, as_of)
    fraud_trend_range = DayRange(policy.FRAUD_TREND_START, as_of)
    return (
        trailing_weeks(as_of),
        quarter_to_date(as_of),
        alert_trend_range,
        fraud_trend_range,
    )


def _build_payment_sections(
    rollup: DataFrame, as_of: date
) -> tuple[DataFrame, DataFrame]:
    """Build the weekly core report and the section payloads that do not depend on the log."""
    weekly_range, quarter_range, alert_trend_range, fraud_trend_range = _payment_ranges(
        as_of
    )
    core_report = materialize(
        payment_reports.weekly_core_from(filter_rollup_to_range(rollup, weekly_range)),
        "core",
    )
    checks.require_core_rows(core_report, weekly_range)
    alert_trend = payment_reports.period_alert_trend_from(
        filter_rollup_to_range(rollup, alert_trend_range)
    )
    fraud_trend = payment_reports.fraud_trend_from(
        filter_rollup_to_range(rollup, fraud_trend_range)
    )
    funnel = payment_reports.amount_band_funnel_from(
        filter_rollup_to_range(rollup, quarter_range)
    )
    return core_report, _materialize_payloads(
        as_of,
        monthlyTrend=sections.period_trend_rows(alert_trend),
        weeklyAlert=sections.weekly_alert_rows(core_report),
        fraudTrendFull=sections.fraud_trend_rows(fraud_trend),
        amountBand=sections.amount_band_rows(funnel, as_of),
    )


def _get_matched_hits(totals: SourceTotals, weekly_range: DayRange) -> MatchedHits:
    return (
        totals.matched
        if weekly_range == totals.weeks
        else filter_matched_hits(totals.matched, weekly_range)
    )


def _build_hit_sections(
    warehouse: Warehouse, core_report: DataFrame, matched_hits: MatchedHits, as_of: date
) -> DataFrame:
    weekly_hits = materialize(
        rule_reports.compute_weekly_verification_hits(warehouse, matched_hits),
        "weekly-hits",
    )
    return _materialize_payloads(
        as_of,
        weeklySegment=sections.weekly_segment_rows(core_report, weekly_hits),
        weeklyRfi=sections.weekly_rfi_rows(core_report, weekly_hits),
    )


def _build_rule_section(
    alerts: DataFrame, matched_hits: MatchedHits, as_of: date
) -> DataFrame:
    top_rules = rule_reports.compute_top_rules(alerts, matched_hits)
    return _materialize_payloads(
        as_of, topRulesByWeek=sections.top_rules_rows(top_rules)
    )


def _materialize_payloads(as_of: date, **computed_sections: DataFrame) -> DataFrame:
    return materialize(snapshot.serialise(computed_sections, as_of), "payloads")
