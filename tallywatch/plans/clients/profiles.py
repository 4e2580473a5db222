"""Reports on client profiles and monitoring outcomes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lit,
    struct,
    unix_micros,
    when,
)

from tallywatch import policy
from tallywatch.functions.dates import (
    MICROS_PER_HOUR,
    period_start,
    utc_day,
    week_start,
)
from tallywatch.functions.labels import detailed_tier
from tallywatch.functions.measures import roll_up_measures, aggregate_measures
from tallywatch.functions.numbers import pct
from tallywatch.operators.joins import lookup_join
from tallywatch.operators.population import (
    join_client_tiers,
    filter_eligible,
    exclude_accounts,
    filter_monitored,
    drop_nulls,
    deduplicate_client_segments,
    aggregate_eligible,
    with_tiers,
)
from tallywatch.operators.ranking import with_running_totals
from tallywatch.sources import Source, Warehouse

_HOURS_PER_WEEK = 168


def client_tiers(spark: SparkSession, source: Source) -> DataFrame:
    """Return one segment and tier per client, flagging conflicting commercial records.

    Reports use the bytewise greatest segment. ``tiers_disagree`` flags clients for which that
    choice matters because their records map to more than one detailed tier.
    """
    record_tier = when(col("segment").isNotNull(), detailed_tier("segment"))
    clients = deduplicate_client_segments(
        Warehouse(spark, source).client_segments,
        count("*").alias("records"),
        (~F.min(record_tier).eqNullSafe(F.max(record_tier))).alias("tiers_disagree"),
    )
    return with_tiers(clients).select(
        "client_id", "segment", "detailed_tier", "tier", "records", "tiers_disagree"
    )


def client_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return each client's tier, activity, outcomes and most frequently alerting rule key.

    Covers the client's full history of eligible payments, as a starting point for case reviews.
    """
    warehouse = Warehouse(spark, source)
    payments = drop_nulls(warehouse.payments(), "client_id")
    outcome_measures = ["alerts", "rfis", "rejects", "frauds", "amount_usd"]
    account_totals = (
        filter_monitored(payments)
        .groupBy("client_id", "account_id")
        .agg(
            *aggregate_measures("txns", *outcome_measures),
            F.min("txn_ts").alias("first_txn"),
            F.max("txn_ts").alias("last_txn"),
        )
    )
    activity = (
        exclude_accounts(account_totals, warehouse.excluded_accounts)
        .groupBy("client_id")
        .agg(
            *roll_up_measures("txns"),
            count("account_id").alias("accounts"),
            *roll_up_measures(*outcome_measures),
            F.min("first_txn").alias("first_txn"),
            F.max("last_txn").alias("last_txn"),
        )
    )
    most_frequent_key = F.min(struct(-col("count"), "rule_key"))["rule_key"]
    top_rule_keys = (
        filter_eligible(
            payments.where("is_alert AND rule_key IS NOT NULL"),
            warehouse.excluded_accounts,
        )
        .groupBy("client_id", "rule_key")
        .count()
        .groupBy("client_id")
        .agg(most_frequent_key.alias("top_rule_key"))
    )
    return join_client_tiers(
        lookup_join(activity, top_rule_keys, "client_id"), warehouse.client_segments
    ).select(
        "client_id",
        "tier",
        *activity.drop("client_id").columns,
        pct("alerts", "txns").alias("alert_pct"),
        "top_rule_key",
    )


def client_alert_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank alerted clients by alert count, with their cumulative share for Pareto analysis.

    ``in_top_80`` flags the clients needed to reach 80% of all alerts.
    """
    warehouse = Warehouse(spark, source)
    alerts = drop_nulls(warehouse.payments(), "client_id").where("is_alert")
    ranked = with_running_totals(
        aggregate_eligible(
            alerts, warehouse.excluded_accounts, ["client_id"], ["alerts"]
        ),
        keys=[],
        order=[desc("alerts"), "client_id"],
        client_rank=lit(1),
        cumulative_alerts="alerts",
    )
    cumulative_alerts = col("cumulative_alerts")
    total_alerts = col("final_cumulative_alerts")
    return ranked.select(
        "client_id",
        "alerts",
        "client_rank",
        "cumulative_alerts",
        pct(cumulative_alerts, total_alerts).alias("cumulative_pct"),
        ((cumulative_alerts - col("alerts")) * 100 < total_alerts * 80).alias(
            "in_top_80"
        ),
    )


def client_cohort_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate client activity, alerts and fraud by first-payment cohort and cohort age.

    ``period_age`` counts 28-day periods from 0, to show whether new clients are riskier than
    established ones. The earliest cohort also includes clients who joined before the data begins.
    """
    warehouse = Warehouse(spark, source)
    count_measures = ["txns", "alerts", "frauds"]
    client_periods = aggregate_eligible(
        drop_nulls(warehouse.payments(), "client_id", "txn_ts"),
        warehouse.excluded_accounts,
        keys=["client_id", period_start(utc_day("txn_ts"))],
        measures=count_measures,
    ).withColumn(
        "cohort_start", F.min("period_start").over(Window.partitionBy("client_id"))
    )
    period_age = (datediff("period_start", "cohort_start") / policy.PERIOD_DAYS).cast(
        "int"
    )
    cohorts = client_periods.groupBy(
        "cohort_start", period_age.alias("period_age")
    ).agg(count("*").alias("active_clients"), *roll_up_measures(*count_measures))
    # Every client in a cohort is active at age 0, so the maximum equals the cohort size.
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_start"))
    return cohorts.select(
        "cohort_start",
        "period_age",
        cohort_size.alias("cohort_clients"),
        "active_clients",
        *count_measures,
        pct("alerts", "txns").alias("alert_pct"),
    )


def repeat_rfi_friction(
    spark: SparkSession, source: Source, *, hours: int = 720
) -> DataFrame:
    """Count weekly information requests (RFIs) and repeats to the same client within ``hours``.

    ``hours`` must span at least a week, so every request after a client's first in a week is a
    repeat. Only the first needs a lookback, so even high-volume clients reduce to one row per week.
    """
    if hours < _HOURS_PER_WEEK:
        raise ValueError(f"hours must be at least {_HOURS_PER_WEEK}")
    payments = drop_nulls(
        Warehouse(spark, source).payments(), "txn_id", "client_id", "txn_ts"
    )
    client_weeks = (
        payments.where("is_rfi")
        .groupBy("client_id", "txn_id")
        .agg(F.min("txn_ts").alias("asked_at"))
        .groupBy("client_id", week_start("asked_at"))
        .agg(
            count("*").alias("requests"),
            unix_micros(F.min("asked_at")).alias("earliest"),
            unix_micros(F.max("asked_at")).alias("latest"),
        )
    )
    client_window = Window.partitionBy("client_id").orderBy("week_start")
    is_within_lookback = coalesce(col("pause") <= hours * MICROS_PER_HOUR, lit(False))
    return (
        client_weeks.withColumn(
            "pause", col("earliest") - lag("latest").over(client_window)
        )
        .withColumn("repeats", col("requests") - 1 + is_within_lookback.cast("int"))
        .groupBy("week_start")
        .agg(
            *roll_up_measures("requests"),
            count_if(col("pause").isNull()).alias("first_requests"),
            *roll_up_measures("repeats"),
            count("*").alias("clients"),
            count_if(col("repeats") > 0).alias("repeat_clients"),
        )
    )
