"""Rule reports: weekly verification hits and top rules.

Their verification hit counts may differ. The first counts distinct payments by payment week;
the second counts every hit by evaluation week.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc

from tallywatch import policy
from tallywatch.functions.dates import trailing_weeks
from tallywatch.functions.measures import roll_up_measures
from tallywatch.operators.joins import salted_lookup_join, union_all
from tallywatch.operators.population import deduplicate_client_segments, with_tiers
from tallywatch.operators.ranking import top_k
from tallywatch.operators.rule_events import (
    MatchedHits,
    match_hits,
    build_verification_rule_events,
    aggregate_weekly_alerts_by_client,
    count_weekly_rule_clients,
    aggregate_weekly_rule_totals,
)
from tallywatch.sources import Source, Warehouse


def weekly_verification_hits(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = policy.DEFAULT_AS_OF,
    weeks: int = policy.TRAILING_WEEKS,
) -> DataFrame:
    """Count the payments that hit a verification rule, by week and customer tier.

    Only monitored payment types count. Test accounts and null amounts are included.
    """
    warehouse = Warehouse(spark, source)
    report = compute_weekly_verification_hits(
        warehouse, match_hits(warehouse, trailing_weeks(as_of, weeks))
    )
    return report.orderBy("week_start", "segment")


def compute_weekly_verification_hits(
    warehouse: Warehouse, matched_hits: MatchedHits
) -> DataFrame:
    """Compute :func:`weekly_verification_hits` from hits already matched to payments."""
    segments = deduplicate_client_segments(warehouse.client_segments)
    payments = salted_lookup_join(
        matched_hits.payments.where("is_monitored"), segments, "client_id"
    )
    weekly_groups = with_tiers(payments).groupBy(
        "week_start", col("tier").alias("segment")
    )
    return weekly_groups.agg(count_distinct("txn_id").alias("cv_hits"))


def top_rules(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = policy.DEFAULT_AS_OF,
    weeks: int = policy.TRAILING_WEEKS,
    rules: int = policy.TOP_RULES,
) -> DataFrame:
    """Return weekly time series for the rules with the most alerts and verification hits.

    The top ``rules`` are selected once over the full date range; ties go to the smaller rule id.
    """
    warehouse = Warehouse(spark, source)
    date_range = trailing_weeks(as_of, weeks)
    report = compute_top_rules(
        aggregate_weekly_alerts_by_client(warehouse, date_range),
        match_hits(warehouse, date_range),
        rules,
    )
    return report.orderBy("week_start", desc("alerts"), "rule_id")


def compute_top_rules(
    alerts: DataFrame, matched_hits: MatchedHits, rules: int = policy.TOP_RULES
) -> DataFrame:
    """Compute :func:`top_rules` from per-client alert aggregates and matched hits.

    Clients are counted only for the selected rules.
    """
    events = union_all(alerts, build_verification_rule_events(matched_hits))
    totals = events.groupBy("rule_id").agg(*roll_up_measures("alerts"))
    top_rule_rows = top_k(totals, [desc("alerts"), "rule_id"], rules).collect()
    is_top_rule = col("rule_id").isin([row.rule_id for row in top_rule_rows])

    top_hits = MatchedHits(matched_hits.hits.where(is_top_rule), matched_hits.payments)
    client_counts = count_weekly_rule_clients(alerts.where(is_top_rule), top_hits)
    combined = union_all(events.where(is_top_rule), client_counts).fillna(
        {"clients": 0}
    )
    return aggregate_weekly_rule_totals(
        combined, *roll_up_measures("clients"), F.max("is_cv").alias("is_cv")
    )
