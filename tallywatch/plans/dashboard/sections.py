"""Format reports as dashboard sections: sorted, labelled and with nulls filled.

Each section has a transform that reshapes report rows and a job that runs it standalone.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, sort_array, struct

from tallywatch import policy
from tallywatch.functions import ColumnOrName
from tallywatch.functions.dates import quarter_label, trailing_weeks, week_label
from tallywatch.functions.labels import display_order
from tallywatch.functions.measures import roll_up_measures
from tallywatch.functions.numbers import pct_or_zero
from tallywatch.operators.ranking import with_row_number
from tallywatch.operators.rollup import build_rollup_for_ranges
from tallywatch.operators.rule_events import match_hits
from tallywatch.operators.series import pivot_segments
from tallywatch.plans.dashboard.payment_reports import (
    FUNNEL_COUNTS,
    FUNNEL_RATES,
    amount_band_funnel,
    fraud_trend,
    period_alert_trend,
    weekly_core,
    weekly_core_from,
)
from tallywatch.plans.dashboard.rule_reports import (
    top_rules,
    compute_weekly_verification_hits,
)
from tallywatch.sources import Source, Warehouse

# Column prefix for each segment in the pivoted weekly output.
_TIER_PREFIXES = {"ENT_T1": "ent_", "T24": "sme_"}
_PREFIXES = {policy.ALL: "", **_TIER_PREFIXES}


def weekly_alert_section(
    spark: SparkSession, source: Source, *, as_of: date = policy.DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per week with adjusted alert rates by tier, volumes and rejected USD."""
    return weekly_alert_rows(weekly_core(spark, source, as_of=as_of))


def weekly_alert_rows(core_df: DataFrame) -> DataFrame:
    """Build the weekly alert rows, where ``alerts`` counts adjusted (non-rejected) alerts."""
    return _to_time_series(
        pivot_segments(
            core_df, _PREFIXES, ["txns", "adj_alerts", "rejects", "reject_amt"]
        ),
        pct_or_zero("adj_alerts", "txns", 3).alias("overall"),
        pct_or_zero("ent_adj_alerts", "ent_txns", 3).alias("enterprise"),
        pct_or_zero("sme_adj_alerts", "sme_txns", 3).alias("sme"),
        "txns",
        col("adj_alerts").alias("alerts"),
        "rejects",
        "reject_amt",
    )


def weekly_segment_section(
    spark: SparkSession, source: Source, *, as_of: date = policy.DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per week with enterprise and small-business metrics side by side."""
    return weekly_segment_rows(*_compute_core_and_hits(Warehouse(spark, source), as_of))


def weekly_segment_rows(core_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Pivot weekly metrics and verification hits by tier.

    Requests sent by operations staff (``ops_rfis``) and hits are reported separately, not summed.
    """
    metrics_df = pivot_segments(
        core_df, _TIER_PREFIXES, ["txns", "alerts", "rfis", "rejects", "reject_amt"]
    )
    return _to_time_series(
        join_weekly_hits(
            metrics_df, pivot_segments(hits_df, _TIER_PREFIXES, ["cv_hits"])
        ),
        *metrics_df.drop("week_start").columns,
        col("ent_rfis").alias("ent_ops_rfis"),
        "ent_cv_hits",
        col("sme_rfis").alias("sme_ops_rfis"),
        "sme_cv_hits",
    )


def weekly_rfi_section(
    spark: SparkSession, source: Source, *, as_of: date = policy.DEFAULT_AS_OF
) -> DataFrame:
    """Return weekly information requests (RFIs) as a share of alerts, and verification hits."""
    return weekly_rfi_rows(*_compute_core_and_hits(Warehouse(spark, source), as_of))


def weekly_rfi_rows(core_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Build the weekly RFI rows, summing hits across all tiers, including ``OTH``."""
    total_hits_df = hits_df.groupBy("week_start").agg(*roll_up_measures("cv_hits"))
    return _to_time_series(
        join_weekly_hits(core_df.where(col("segment") == policy.ALL), total_hits_df),
        "alerts",
        "rfis",
        pct_or_zero("rfis", "alerts", 1).alias("rfi_rate"),
        col("rfis").alias("ops_rfis"),
        "cv_hits",
    )


def weekly_fraud_section(
    spark: SparkSession, source: Source, *, as_of: date = policy.DEFAULT_AS_OF
) -> DataFrame:
    """Return one row per week with fraud USD, total USD and their ratio, by tier.

    The dashboard shows a manually curated section instead; this is the computed equivalent.
    """
    return weekly_fraud_rows(weekly_core(spark, source, as_of=as_of))


def weekly_fraud_rows(core_df: DataFrame) -> DataFrame:
    """Build the weekly fraud rows.

    Rates use whole-dollar totals, and ``deposit_usd`` covers all monitored payment types.
    """
    prefixes = _PREFIXES.values()
    return _to_time_series(
        pivot_segments(core_df, _PREFIXES, ["fraud_amt", "total_amt"]),
        *(f"{prefix}fraud_amt" for prefix in prefixes),
        *(
            col(f"{prefix}total_amt").alias(f"{prefix}deposit_usd")
            for prefix in prefixes
        ),
        *(
            pct_or_zero(f"{prefix}fraud_amt", f"{prefix}total_amt", 4).alias(
                f"{prefix}fraud_rate"
            )
            for prefix in prefixes
        ),
    )


def period_trend_section(
    spark: SparkSession, source: Source, *, as_of: date = policy.DEFAULT_AS_OF
) -> DataFrame:
    """Return the 28-day alert trend, ordered and labelled for charting."""
    return period_trend_rows(period_alert_trend(spark, source, as_of=as_of))


def period_trend_rows(trend_df: DataFrame) -> DataFrame:
    """Format the alert trend as a time series, using 0 for tiers with no payments."""
    return _to_time_series(
        trend_df.fillna(0), "overall", "sme", "enterprise", "txns", unit="period"
    )


def fraud_trend_section(
    spark: SparkSession, source: Source, *, as_of: date = policy.DEFAULT_AS_OF
) -> DataFrame:
    """Return the weekly fraud trend, ordered and labelled for charting."""
    return fraud_trend_rows(fraud_trend(spark, source, as_of=as_of))


def fraud_trend_rows(trend_df: DataFrame) -> DataFrame:
    """Format the fraud trend as a time series, using 0 for tiers with no dollar volume."""
    return _to_time_series(
        trend_df.fillna(0), "fraud_rate", "ent_fraud_rate", "sme_fraud_rate"
    )


def top_rules_section(
    spark: SparkSession, source: Source, *, as_of: date = policy.DEFAULT_AS_OF
) -> DataFrame:
    """Return weekly rows for the top rules in display order, flagging verification rules."""
    return top_rules_rows(top_rules(spark, source, as_of=as_of))


def top_rules_rows(rules_df: DataFrame) -> DataFrame:
    """Number and label rule rows, ordering by week ascending, then alert count descending."""
    return with_row_number(rules_df, "week_start", desc("alerts"), "rule_id").select(
        "week_start",
        "rule_id",
        "ordinal",
        week_label("week_start").alias("week_label"),
        "rule_name",
        "alerts",
        "rfis",
        "rejects",
        "clients",
        (col("is_cv") == 1).alias("cv"),
    )


def amount_band_section(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = policy.DEFAULT_AS_OF,
    nested: bool = False,
) -> DataFrame:
    """Return the amount-band funnel in display order, flat or ``nested`` by customer segment."""
    bands_df = amount_band_rows(amount_band_funnel(spark, source, as_of=as_of), as_of)
    return nest_bands(bands_df, as_of) if nested else bands_df


def amount_band_rows(funnel_df: DataFrame, as_of: date) -> DataFrame:
    """Number and label funnel rows. Segments and bands with no payments are not filled in."""
    ordered_df = with_row_number(
        funnel_df.fillna(0),
        display_order("seg_label", policy.FUNNEL_LABELS),
        display_order("band", [*policy.BANDS, policy.ALL]),
    )
    period_label = quarter_label(as_of).alias("period_label")
    return ordered_df.select(
        "seg_label", "band", "ordinal", period_label, *FUNNEL_COUNTS, *FUNNEL_RATES
    )


def nest_bands(bands_df: DataFrame, as_of: date) -> DataFrame:
    """Return one row of ``period`` and ``segments``, each with a ``name`` and its band ``rows``."""
    segments_df = bands_df.groupBy(col("seg_label").alias("name")).agg(
        collect_by_ordinal("band", *FUNNEL_COUNTS, *FUNNEL_RATES).alias("rows"),
        F.min("ordinal").alias("ordinal"),
    )
    return segments_df.agg(
        quarter_label(as_of).alias("period"),
        collect_by_ordinal("name", "rows").alias("segments"),
    )


def collect_by_ordinal(*columns: str) -> Column:
    """Aggregate ``columns`` into an array of structs sorted by ``ordinal``."""
    entries = collect_list(struct("ordinal", struct(*columns).alias("row")))
    return sort_array(entries)["row"]


def join_weekly_hits(metrics_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Left join hit counts to the weeks that have payments, filling nulls with 0."""
    return metrics_df.join(hits_df, "week_start", "left").fillna(0)


def _compute_core_and_hits(
    warehouse: Warehouse, as_of: date
) -> tuple[DataFrame, DataFrame]:
    date_range = trailing_weeks(as_of)
    core_df = weekly_core_from(build_rollup_for_ranges(warehouse, date_range))
    return core_df, compute_weekly_verification_hits(
        warehouse, match_hits(warehouse, date_range)
    )


def _to_time_series(
    df: DataFrame, *columns: ColumnOrName, unit: str = "week"
) -> DataFrame:
    start_col = f"{unit}_start"
    label = week_label(start_col).alias(f"{unit}_label")
    return with_row_number(df, start_col).select(start_col, "ordinal", label, *columns)
