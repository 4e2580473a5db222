"""The four reports on payment outcomes.

Each is derived from the additive rollup. The ``*_from`` functions take a rollup for their date
range, which may be filtered from a refresh's shared rollup or from the stored daily table.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, trunc, when

from tallywatch import policy
from tallywatch.functions.dates import (
    DayRange,
    period_start,
    quarter_to_date,
    trailing_weeks,
)
from tallywatch.functions.labels import funnel_labels, reporting_tier
from tallywatch.functions.measures import AMOUNT_FILTERS, roll_up_measures
from tallywatch.functions.numbers import pct_or_null, round_to_dollars
from tallywatch.operators.rollup import build_rollup_for_ranges
from tallywatch.operators.series import with_subtotal
from tallywatch.sources import Source, Warehouse

# Measure columns of the core report, in output order.
CORE_MEASURES = (
    "txns",
    "alerts",
    "rfis",
    "rejects",
    "adj_alerts",
    "reject_amt",
    "total_amt",
    "fraud_txns",
    "fraud_amt",
)

FUNNEL_COUNTS = ("txns", "alerts", "rfis", "rejects")

# Maps each funnel percentage to (numerator, denominator, decimal places). The numerator's rows
# need not be a subset of the denominator's, so a percentage can exceed 100.
FUNNEL_RATES = {
    "alert_pct": ("alerts", "txns", 3),
    "rfi_pct": ("rfis", "txns", 3),
    "alert_to_rfi": ("rfis", "alerts", 1),
    "rfi_to_reject": ("rejects", "rfis", 1),
    "alert_to_reject": ("rejects", "alerts", 1),
    "alert_to_action": ("actioned", "alerts", 1),
}


def weekly_core(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = policy.DEFAULT_AS_OF,
    weeks: int = policy.TRAILING_WEEKS,
) -> DataFrame:
    """Compute weekly counts and whole-dollar totals of payments and outcomes by customer tier.

    Segment ``ALL`` includes the clients of tier ``OTH``, which has no row of its own.
    """
    rollup = build_rollup_for_ranges(
        Warehouse(spark, source), trailing_weeks(as_of, weeks)
    )
    return weekly_core_from(rollup).orderBy("week_start", "segment")


def weekly_core_from(rollup: DataFrame) -> DataFrame:
    """Compute :func:`weekly_core` from an existing rollup."""
    totals = with_subtotal(
        _with_week_and_segment(rollup), ["week_start"], "segment", CORE_MEASURES
    )
    return totals.where("segment != 'OTH'").select(
        "week_start",
        "segment",
        *(
            round_to_dollars(name).alias(name) if name in AMOUNT_FILTERS else name
            for name in CORE_MEASURES
        ),
    )


def period_alert_trend(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = policy.DEFAULT_AS_OF,
    anchor: date = policy.PERIOD_ANCHOR,
) -> DataFrame:
    """Compute the percentage of payments alerted but not rejected per 28-day period from ``anchor``.

    ``overall`` covers all eligible payments, ``enterprise`` tier ``ENT_T1`` and ``sme`` tier
    ``T24``. The rate is null for a tier with no payments. The last period may be incomplete.
    """
    rollup = build_rollup_for_ranges(Warehouse(spark, source), DayRange(anchor, as_of))
    return period_alert_trend_from(rollup, anchor).orderBy("period_start")


def period_alert_trend_from(
    rollup: DataFrame, anchor: date = policy.PERIOD_ANCHOR
) -> DataFrame:
    """Compute :func:`period_alert_trend` from an existing rollup."""
    if anchor.weekday() != 0:
        raise ValueError(
            f"periods consist of whole weeks, but {anchor} is not a Monday"
        )
    rates = _rates_by_tier(
        "adj_alerts", "txns", 3, names=("overall", "enterprise", "sme")
    )
    grouped_by_period = _with_week_and_segment(rollup).groupBy(
        period_start("txn_day", anchor)
    )
    return grouped_by_period.agg(*roll_up_measures("txns"), *rates)


def fraud_trend(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = policy.DEFAULT_AS_OF,
    start: date = policy.FRAUD_TREND_START,
) -> DataFrame:
    """Compute weekly fraud as a percentage of dollar volume since ``start``, by customer tier.

    Rates use unrounded sums of eligible payments, including negative amounts, and are null when
    the denominator is 0. The start date is fixed and does not reset each year.
    """
    rollup = build_rollup_for_ranges(Warehouse(spark, source), DayRange(start, as_of))
    return fraud_trend_from(rollup).orderBy("week_start")


def fraud_trend_from(rollup: DataFrame) -> DataFrame:
    """Compute :func:`fraud_trend` from a rollup. The first and last week may be partial."""
    names = ("fraud_rate", "ent_fraud_rate", "sme_fraud_rate")
    rates = _rates_by_tier("fraud_amt", "total_amt", 4, names)
    return _with_week_and_segment(rollup).groupBy("week_start").agg(*rates)


def amount_band_funnel(
    spark: SparkSession, source: Source, *, as_of: date = policy.DEFAULT_AS_OF
) -> DataFrame:
    """Compute the quarter-to-date payment-to-rejection funnel by customer label and amount band.

    Labels overlap, so rows must not be summed across labels. Band ``ALL`` is a label's subtotal.
    """
    rollup = build_rollup_for_ranges(Warehouse(spark, source), quarter_to_date(as_of))
    return amount_band_funnel_from(rollup).orderBy("seg_label", "band")


def amount_band_funnel_from(rollup: DataFrame) -> DataFrame:
    """Compute :func:`amount_band_funnel` from an existing rollup."""
    labelled = _with_week_and_segment(rollup).withColumn(
        "seg_label", explode(funnel_labels("tier"))
    )
    totals = with_subtotal(
        labelled, ["seg_label"], "band", [*FUNNEL_COUNTS, "actioned"]
    )
    rates = (
        pct_or_null(*rate_spec).alias(name) for name, rate_spec in FUNNEL_RATES.items()
    )
    return totals.select("seg_label", "band", *FUNNEL_COUNTS, *rates)


def _with_week_and_segment(rollup: DataFrame) -> DataFrame:
    return rollup.withColumns(
        {"week_start": trunc("txn_day", "week"), "segment": reporting_tier("tier")}
    )


def _rates_by_tier(
    numerator: str, denominator: str, scale: int, names: tuple[str, str, str]
) -> list[Column]:
    """Build percentage aggregates over all rows, ``ENT_T1`` rows and ``T24`` rows."""
    tier_filters = (lit(True), col("segment") == "ENT_T1", col("segment") == "T24")
    return [
        pct_or_null(
            F.sum(when(tier_filter, col(numerator))),
            F.sum(when(tier_filter, col(denominator))),
            scale,
        ).alias(name)
        for name, tier_filter in zip(names, tier_filters)
    ]
