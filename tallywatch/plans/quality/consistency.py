"""Consistency audits for contradictory records that distort dashboard metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from tallywatch.functions.dates import week_start
from tallywatch.functions.measures import roll_up_measures
from tallywatch.functions.numbers import pct
from tallywatch.operators.evaluations import extract_rule_hits
from tallywatch.operators.joins import union_all
from tallywatch.operators.population import (
    explode_alert_rules,
    drop_nulls,
    aggregate_eligible,
)
from tallywatch.operators.versions import filter_active_versions
from tallywatch.sources import Source, Warehouse

# Maps each outcome column check to the SQL predicate that matches its violations.
FLAG_CHECKS = {
    "rfi_without_alert": "is_rfi AND is_alert IS NOT TRUE",
    "reject_without_alert": "is_reject AND is_alert IS NOT TRUE",
    "rule_without_alert": "names_rule AND is_alert IS NOT TRUE",
    "alert_without_rule": "is_alert AND NOT names_rule",
    "alert_without_verdict": "is_alert AND is_reject IS NULL",
}


def outcome_flag_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count eligible payments with inconsistent outcome columns per week.

    RFIs and rejections without an alert inflate funnel rates, possibly above 100%. An alert without
    a rule is unattributed, and one without a verdict is excluded from the adjusted alert rate.
    """
    tables = Warehouse(spark, source)
    has_rule = coalesce(col("rule_key").rlike("[^, ]"), lit(False)).alias("names_rule")
    flag_counts = aggregate_eligible(
        drop_nulls(tables.payments(), "txn_ts"),
        tables.excluded_accounts,
        keys=[week_start("txn_ts"), "is_alert", "is_rfi", "is_reject", has_rule],
        measures=["txns"],
    )
    checks = {**FLAG_CHECKS, "inconsistent": " OR ".join(FLAG_CHECKS.values())}
    weekly = flag_counts.groupBy("week_start").agg(
        *roll_up_measures("txns"),
        *(
            expr(f"sum(IF({predicate}, txns, 0))").alias(name)
            for name, predicate in checks.items()
        ),
    )
    return weekly.withColumn("inconsistent_pct", pct("inconsistent", "txns"))


def unlisted_rule_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find rules that have alerts or hits but no active version in the rule history.

    Their hits can never count as verification hits. ``finding`` is ``never_active`` if the rule
    has only drafts, archived versions or versions for other checkpoints, and ``unknown`` otherwise.
    """
    tables = Warehouse(spark, source)

    def tag_records(
        kind: str, df: DataFrame, timestamp_expr: str = "NULL"
    ) -> DataFrame:
        return df.selectExpr(
            "rule_id", f"'{kind}' AS kind", f"{timestamp_expr} AS seen_at"
        )

    def count_kind(kind: str) -> Column:
        return count_if(col("kind") == kind)

    rule_records = union_all(
        tag_records("alert", explode_alert_rules(tables.payments()), "txn_ts"),
        tag_records("hit", extract_rule_hits(tables.evaluations()), "eval_ts"),
        tag_records("version", tables.rule_versions),
        tag_records("active", filter_active_versions(tables.rule_versions)),
    )
    rule_stats = rule_records.groupBy("rule_id").agg(
        when(count_kind("version") > 0, "never_active")
        .otherwise("unknown")
        .alias("finding"),
        count_kind("alert").alias("alerts"),
        count_kind("hit").alias("hits"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        count_kind("active").alias("active"),
    )
    return rule_stats.where("active = 0 AND alerts + hits > 0").drop("active")
