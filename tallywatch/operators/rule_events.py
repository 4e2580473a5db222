"""Normalize real-time alerts and verification hits into rule events and aggregate them by week."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    getbit,
    lit,
    sequence,
    trunc,
)

from tallywatch.functions.dates import (
    DayRange,
    date_bucket_start,
    period_start,
    week_start,
    merge_ranges,
)
from tallywatch.functions.measures import roll_up_measures, matches_count_filter
from tallywatch.functions.numbers import bit_mask
from tallywatch.operators.evaluations import extract_verification_hits
from tallywatch.operators.joins import lookup_join, salted_lookup_join, union_all
from tallywatch.operators.population import filter_eligible, has_monitored_type
from tallywatch.sources import Warehouse, materialize

# Number of weeks encoded in one bitmask, at one bit per week.
_WEEKS_PER_NUMBER = 60


@dataclass(frozen=True)
class MatchedHits:
    """Verification hits in a date range and the matching payments in the same range.

    Both are pre-aggregated by payment id, so a hot id in either table is reduced to a few rows.
    """

    hits: DataFrame
    payments: DataFrame


def aggregate_weekly_hits_by_txn(warehouse: Warehouse, *ranges: DayRange) -> DataFrame:
    """Count verification ``hits`` by payment id, week and rule, materialized to parse the log once.

    Weeks are split by ``eval_day`` at the boundaries of ``ranges``.
    """
    evaluations = union_all(*map(warehouse.evaluations, merge_ranges(*ranges)))
    hits = extract_verification_hits(evaluations, warehouse.rule_versions)
    eval_day = date_bucket_start("eval_ts", *ranges).alias("eval_day")
    totals = hits.groupBy("txn_id", eval_day, "rule_id").agg(
        count("*").alias("hits"), F.max("rule_name").alias("rule_name")
    )
    return materialize(totals, "hits").withColumn(
        "week_start", trunc("eval_day", "week")
    )


def match_hits(warehouse: Warehouse, *ranges: DayRange) -> MatchedHits:
    """Match the hits within ``ranges`` to their payments, including ineligible payments."""
    hits = aggregate_weekly_hits_by_txn(warehouse, *ranges)
    payments = union_all(*map(warehouse.payments, merge_ranges(*ranges)))
    matched_payments = salted_lookup_join(payments, hits, "txn_id", "left_semi")
    txn_day = date_bucket_start("txn_ts", *ranges).alias("txn_day")
    totals = matched_payments.groupBy(
        "txn_id", "client_id", txn_day, has_monitored_type().alias("is_monitored")
    ).agg(count("*").alias("txn_rows"))
    materialized = materialize(totals, "hit-payments")
    return MatchedHits(
        hits, materialized.withColumn("week_start", trunc("txn_day", "week"))
    )


def filter_matched_hits(matched: MatchedHits, date_range: DayRange) -> MatchedHits:
    """Filter hits that were matched over several date ranges to one of those ranges.

    A payment in the range is dropped if all of its hits fall outside the range.
    """
    hits = matched.hits.where(date_range.holds_day("eval_day"))
    payments = matched.payments.where(date_range.holds_day("txn_day"))
    matched_payments = salted_lookup_join(
        payments, hits, "txn_id", "left_semi", like=matched.payments
    )
    return MatchedHits(hits, materialize(matched_payments, "hit-payments"))


def aggregate_weekly_alerts_by_client(
    warehouse: Warehouse, *ranges: DayRange
) -> DataFrame:
    """Aggregate real-time events by week, rule and client, materialized to scan the alerts once.

    Weeks are split by ``txn_day`` at the boundaries of ``ranges``.
    """
    payments = union_all(*map(warehouse.payments, merge_ranges(*ranges)))
    txn_day = date_bucket_start("txn_ts", *ranges).alias("txn_day")
    alerts = build_realtime_rule_events(payments, warehouse.excluded_accounts, txn_day)
    totals = aggregate_weekly_rule_totals(
        alerts, also_by=["txn_day", "client_id", "is_cv"]
    )
    return materialize(totals, "alerts")


def build_realtime_rule_events(
    payments: DataFrame, excluded: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Build one event per eligible alert. A multi-rule ``rule_key`` is treated as a single rule."""
    alerts = filter_eligible(
        payments.where("is_alert AND rule_key IS NOT NULL"), excluded
    )
    return alerts.select(
        week_start("txn_ts"),
        col("rule_key").alias("rule_id"),
        "rule_name",
        "client_id",
        *(
            matches_count_filter(name).cast("bigint").alias(name)
            for name in ("alerts", "rfis", "rejects")
        ),
        lit(0).alias("is_cv"),
        *extra_cols,
    )


def build_verification_rule_events(matched: MatchedHits) -> DataFrame:
    """Convert hits to events in their evaluation week, each an alert and an information request.

    A hit counts once per matching payment row, or once if no payment matches.
    """
    txn_counts = matched.payments.groupBy("txn_id").agg(*roll_up_measures("txn_rows"))
    event_count = col("hits") * coalesce("txn_rows", lit(1))
    return lookup_join(matched.hits, txn_counts, "txn_id").select(
        "week_start",
        "rule_id",
        "rule_name",
        event_count.alias("alerts"),
        event_count.alias("rfis"),
        lit(0).cast("bigint").alias("rejects"),
        lit(1).alias("is_cv"),
    )


def aggregate_weekly_rule_totals(
    events: DataFrame, *extra_aggs: Column, also_by: Sequence[str] = ()
) -> DataFrame:
    """Sum events by week and rule, keeping the maximum ``rule_name`` in each group."""
    return events.groupBy("week_start", "rule_id", *also_by).agg(
        F.max("rule_name").alias("rule_name"),
        *roll_up_measures("alerts", "rfis", "rejects"),
        *extra_aggs,
    )


def count_weekly_rule_clients(alerts: DataFrame, matched: MatchedHits) -> DataFrame:
    """Return the exact count of distinct ``clients`` with an alert or hit, per week and rule.

    A placeholder payment id may have hits every week and be shared by most clients. Weeks are
    therefore encoded as a bitmask, so the join fans out per client and rule but not per week.
    """
    first_week = period_start("week_start", days=7 * _WEEKS_PER_NUMBER)
    bit_index = datediff("week_start", first_week) / 7
    bitmask_cols = {"first_week": first_week, "weeks": bit_mask(bit_index)}
    combined_mask = bit_or("weeks").alias("weeks")

    grouped_hits = matched.hits.withColumns(bitmask_cols).groupBy(
        "txn_id", "rule_id", "first_week"
    )
    txn_clients = matched.payments.select("txn_id", "client_id").distinct()
    hit_clients = salted_lookup_join(
        txn_clients,
        grouped_hits.agg(combined_mask),
        "txn_id",
        "inner",
        matched.payments,
    )
    return (
        union_all(alerts.withColumns(bitmask_cols), hit_clients)
        .groupBy("rule_id", "first_week", "client_id")
        .agg(combined_mask)
        .groupBy("rule_id", "first_week", "weeks")
        .agg(count("client_id").alias("clients"))
        .withColumn("place", explode(sequence(lit(0), lit(_WEEKS_PER_NUMBER - 1))))
        .where(getbit("weeks", "place") == 1)
        .groupBy(
            date_add("first_week", col("place") * 7).alias("week_start"), "rule_id"
        )
        .agg(*roll_up_measures("clients"))
    )
