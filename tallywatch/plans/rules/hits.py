"""Rule hit reports derived from the evaluation log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    struct,
    unix_micros,
    when,
)

from tallywatch import policy
from tallywatch.functions.dates import start_of_day, trailing_weeks, week_start
from tallywatch.functions.numbers import pct
from tallywatch.operators.evaluations import (
    explode_results,
    extract_verification_hits,
    parse_payloads,
    parse_result_messages,
    extract_rule_hits,
)
from tallywatch.operators.joins import lookup_join, union_all
from tallywatch.operators.population import explode_alert_rules, drop_nulls
from tallywatch.operators.versions import filter_active_versions, build_version_timeline
from tallywatch.sources import Source, Warehouse


def verification_hits(
    spark: SparkSession, source: Source, *, as_of: date = policy.DEFAULT_AS_OF
) -> DataFrame:
    """Return all verification rule hits in the weekly reporting window, including duplicates.

    Use these detail rows to trace a metric in either of the two rule reports.
    """
    tables = Warehouse(spark, source)
    return extract_verification_hits(
        tables.evaluations(trailing_weeks(as_of)), tables.rule_versions
    )


def rule_hit_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly hit and failure rates for each evaluated rule.

    A failed check has no parseable message, so it is attributed to the result's ``outer_rule_id``.
    """
    evaluations = drop_nulls(Warehouse(spark, source).evaluations(), "eval_ts")
    results = parse_result_messages(explode_results(parse_payloads(evaluations)))
    weekly = (
        results.withColumn("rule_id", coalesce("rule_id", "outer_rule_id"))
        .where("rule_id IS NOT NULL")
        .groupBy(week_start("eval_ts"), "rule_id")
        .agg(
            count("*").alias("checks"),
            count_if(~col("message_ok")).alias("failures"),
            count_if("is_hit").alias("hits"),
            count_distinct(when(col("is_hit"), col("txn_id"))).alias("hit_txns"),
        )
    )
    return weekly.withColumns(
        {
            "hit_pct": pct("hits", col("checks") - col("failures")),
            "failure_pct": pct("failures", "checks"),
        }
    )


def point_in_time_verification_hits(spark: SparkSession, source: Source) -> DataFrame:
    """Count weekly verification hits using both point-in-time and current rule versions.

    The reports use current versions, so editing a rule changes their historical results. This job
    measures the difference.
    """
    tables = Warehouse(spark, source)
    hits = extract_rule_hits(drop_nulls(tables.evaluations(), "eval_ts"))
    hit_micros = unix_micros("eval_ts")
    return (
        lookup_join(
            hits,
            _build_verification_intervals(tables.rule_versions),
            "rule_id",
            "inner",
        )
        .where((hit_micros >= col("since")) & (hit_micros < col("until")))
        .groupBy(week_start("eval_ts"), "rule_id")
        .agg(
            count_if("verified").alias("hits_then"),
            count_if("verifies").alias("hits_now"),
        )
    )


def _build_verification_intervals(versions: DataFrame) -> DataFrame:
    """Build non-overlapping verification status intervals per rule, in epoch microseconds.

    An interval is returned if the rule required verification during it (``verified``) or currently
    does (``verifies``). A running count of profiles requiring verification merges all profiles into
    one timeline, keeping only status changes. Each hit thus joins to few intervals and falls within
    at most one.
    """
    min_micros, max_micros = lit(-(2**62)), 2**62
    timeline = build_version_timeline(versions).select(
        "profile_id",
        "rule_id",
        coalesce(unix_micros("created_at"), min_micros).alias("since"),
        col("is_verification").cast("int").alias("is_on"),
    )
    profile_window = Window.partitionBy("profile_id", "rule_id").orderBy("since")
    delta = col("is_on") - lag("is_on", default=0).over(profile_window)
    initial_event = struct(min_micros.alias("since"), lit(0).alias("step"))
    deltas = (
        timeline.withColumn("step", delta)
        .select("rule_id", inline(array(initial_event, struct("since", "step"))))
        .groupBy("rule_id", "since")
        .agg(F.sum("step").alias("step"))
    )
    rule_window = Window.partitionBy("rule_id").orderBy("since")
    unbounded_window = rule_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        deltas.withColumn("verified", F.sum("step").over(rule_window) > 0)
        .withColumn("verified_before", lag("verified").over(rule_window))
        .where("verified IS DISTINCT FROM verified_before")
        .select(
            "rule_id",
            "since",
            lead("since", default=max_micros).over(rule_window).alias("until"),
            "verified",
            last("verified").over(unbounded_window).alias("verifies"),
        )
        .where("verified OR verifies")
    )


def dormant_rules(
    spark: SparkSession, source: Source, *, as_of: date = policy.DEFAULT_AS_OF
) -> DataFrame:
    """Find active rules with no alerts or hits in the weekly reporting window.

    These are candidates for retirement. ``last_alert`` and ``last_hit`` cover the full history
    before ``as_of`` and all payment types. Both are null for a rule that has never fired.
    """
    tables = Warehouse(spark, source)
    date_range = trailing_weeks(as_of)
    alerts = explode_alert_rules(
        tables.payments().where(col("txn_ts") < start_of_day(date_range.end))
    )
    hits = extract_rule_hits(
        tables.evaluations().where(col("eval_ts") < start_of_day(date_range.end))
    )
    versions = filter_active_versions(tables.rule_versions)
    rule_records = union_all(
        versions.select("rule_id", "created_at", lit(True).alias("is_active")),
        alerts.select("rule_id", "txn_ts"),
        hits.select("rule_id", "eval_ts"),
    )
    rule_stats = rule_records.groupBy("rule_id").agg(
        bool_or("is_active").alias("is_active"),
        F.min("created_at").alias("first_active"),
        F.max("txn_ts").alias("last_alert"),
        F.max("eval_ts").alias("last_hit"),
    )
    last_seen = greatest("last_alert", "last_hit")
    is_dormant = last_seen.isNull() | (last_seen < start_of_day(date_range.start))
    return rule_stats.where(col("is_active") & is_dormant).drop("is_active")
