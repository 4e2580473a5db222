"""Fraud recall and target attainment over the full payment history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, try_variant_get

from tallywatch import policy
from tallywatch.functions.dates import week_start
from tallywatch.functions.json_text import extract_json_number, parse_json_variant
from tallywatch.functions.measures import IS_FRAUD
from tallywatch.functions.numbers import pct
from tallywatch.operators.population import drop_nulls, aggregate_eligible
from tallywatch.operators.series import with_subtotal
from tallywatch.sources import Source, Warehouse

# Maps each segment to its key in the dashboard's targets section.
AUDIENCES = {policy.ALL: "overall", "ENT_T1": "enterprise", "T24": "sme"}


def aggregate_weekly_by_tier(
    warehouse: Warehouse, payments: DataFrame, measures: list[str]
) -> DataFrame:
    """Aggregate ``measures`` over eligible ``payments`` by week and reporting tier."""
    return aggregate_eligible(
        drop_nulls(payments, "txn_ts"),
        warehouse.excluded_accounts,
        keys=[week_start("txn_ts")],
        measures=measures,
        segments=warehouse.client_segments,
    )


def weekly_fraud_recall(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weekly share of confirmed fraud that raised an alert, by count and dollar amount.

    Covers eligible payments by reporting tier, with an ``ALL`` subtotal. A null flag counts as a
    miss. The dashboard's own recall section is manually curated and may use a different definition.
    """
    warehouse = Warehouse(spark, source)
    measures = ["frauds", "alerts", "rejects", "fraud_amt", "alerted_amt"]
    weekly = aggregate_weekly_by_tier(
        warehouse, warehouse.payments().where(IS_FRAUD), measures
    )
    return (
        with_subtotal(weekly, ["week_start"], "tier", measures)
        .withColumnsRenamed(
            {"tier": "segment", "alerts": "alerted", "rejects": "rejected"}
        )
        .withColumn("recall_pct", pct("alerted", "frauds"))
        .withColumn("amount_recall_pct", pct("alerted_amt", "fraud_amt"))
    )


def target_attainment(spark: SparkSession, source: Source) -> DataFrame:
    """Compare weekly adjusted alert rates with the targets in the dashboard's curated section.

    The comparison uses decimal arithmetic, so a rate exactly equal to its target is on target.
    """
    warehouse = Warehouse(spark, source)
    measures = ["txns", "adj_alerts"]
    weekly = aggregate_weekly_by_tier(warehouse, warehouse.payments(), measures)
    section = warehouse.previous_snapshot.where("section = 'targets'")
    targets = try_variant_get(
        parse_json_variant(F.max("payload")), "$.alertRate", "map<string, variant>"
    )
    rates = (
        with_subtotal(weekly, ["week_start"], "tier", measures)
        .where(col("tier").isin(*AUDIENCES))
        .replace(AUDIENCES, subset="tier")
        .withColumn("target", section.agg(targets).scalar()[col("tier")])
    )
    rate = pct("adj_alerts", "txns")
    target = extract_json_number("target")
    threshold = extract_json_number("target", "decimal(22,18)") * col("txns").cast(
        "decimal(15,0)"
    )
    # A target that overflows the decimal is far enough from any rate to compare safely as a double.
    on_target = coalesce(col("adj_alerts") * 100 <= threshold, rate <= target)
    return rates.select(
        "week_start",
        col("tier").alias("audience"),
        *measures,
        rate.alias("rate"),
        target.alias("target"),
        on_target.alias("on_target"),
    )
