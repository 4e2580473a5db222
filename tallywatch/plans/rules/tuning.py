"""Rule tuning reports: effectiveness, most-alerted clients and amount threshold backtests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    posexplode,
    size,
)

from tallywatch.functions.measures import (
    roll_up_measures,
    matches_count_filter,
    aggregate_measures,
)
from tallywatch.functions.numbers import MONEY_TOTAL, pct
from tallywatch.operators.joins import lookup_join
from tallywatch.operators.population import (
    explode_alert_rules,
    filter_eligible,
    drop_nulls,
)
from tallywatch.operators.ranking import top_k_per_group
from tallywatch.sources import Source, Warehouse, materialize

DEFAULT_AMOUNT_THRESHOLDS = (100, 1_000, 10_000, 100_000)


def rule_effectiveness(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each rule's alerts, their outcomes and the fraud that no other rule detected.

    An eligible alert counts for every rule that fired on it, and as ``sole`` if only one did.
    ``action_pct`` is the percentage that led to an RFI or rejection. A rule with many alerts, a low
    action rate and no sole frauds is not cost-effective.
    """
    rule_stats = (
        _eligible_alerts(Warehouse(spark, source))
        .groupBy("rule_id")
        .agg(
            *aggregate_measures("alerts"),
            count_if("is_sole").alias("sole_alerts"),
            *aggregate_measures("rfis", "rejects", "frauds"),
            count_if(col("is_sole") & matches_count_filter("frauds")).alias(
                "sole_frauds"
            ),
            count_distinct("client_id").alias("clients"),
            *aggregate_measures("fraud_amt", "actioned"),
        )
    )
    rates = {
        "action_pct": pct("actioned", "alerts"),
        "fraud_pct": pct("frauds", "alerts"),
    }
    return rule_stats.withColumns(rates).drop("actioned")


def rule_top_clients(
    spark: SparkSession, source: Source, *, clients: int = 5
) -> DataFrame:
    """Return each rule's top ``clients`` by alert count, to find rules dominated by one client.

    ``share_pct`` is a client's share of the rule's eligible alerts with a non-null ``client_id``.
    ``rule_alerts`` and ``rule_clients`` are the rule's totals before the top-N filter.
    """
    alerts = drop_nulls(_eligible_alerts(Warehouse(spark, source)), "client_id")
    client_counts = alerts.groupBy("rule_id", "client_id").agg(
        *aggregate_measures("alerts", "frauds")
    )
    client_counts = materialize(client_counts, "rule-clients")
    rule_totals = client_counts.groupBy("rule_id").agg(
        F.sum("alerts").alias("rule_alerts"), count("*").alias("rule_clients")
    )
    top_clients = top_k_per_group(
        client_counts,
        ["rule_id"],
        [desc("alerts"), "client_id"],
        clients,
        "client_rank",
    )
    return lookup_join(top_clients, rule_totals, "rule_id").select(
        "rule_id",
        "client_id",
        "client_rank",
        "alerts",
        "frauds",
        "rule_alerts",
        "rule_clients",
        pct("alerts", "rule_alerts").alias("share_pct"),
    )


def amount_floor_backtest(
    spark: SparkSession,
    source: Source,
    *,
    floors: Sequence[int] = DEFAULT_AMOUNT_THRESHOLDS,
) -> DataFrame:
    """Backtest minimum amount thresholds per rule, reporting alerts saved and detections lost.

    An alert only counts as saved if no other rule fired on it, since that rule would still raise it.
    """
    floors = lit(sorted(set(floors)))
    floors_reached = size(F.filter(floors, lambda floor: col("amount_usd") >= floor))
    buckets = (
        _eligible_alerts(Warehouse(spark, source))
        .groupBy("rule_id", "is_sole", floors_reached.alias("floors_reached"))
        .agg(*aggregate_measures("alerts", "rejects", "frauds", "fraud_amt"))
        .select("*", posexplode(floors).alias("position", "floor_usd"))
    )
    is_below = col("floors_reached") <= col("position")
    below_flag = is_below.cast("int")
    saved_flag = (is_below & col("is_sole")).cast("int")
    return buckets.groupBy("rule_id", "floor_usd").agg(
        *roll_up_measures("alerts"),
        F.sum(buckets.alerts * below_flag).alias("below_floor"),
        F.sum(buckets.alerts * saved_flag).alias("alerts_saved"),
        F.sum(buckets.rejects * saved_flag).alias("rejects_lost"),
        F.sum(buckets.frauds * saved_flag).alias("frauds_lost"),
        F.sum(buckets.fraud_amt * saved_flag).cast(MONEY_TOTAL).alias("fraud_amt_lost"),
    )


def _eligible_alerts(tables: Warehouse) -> DataFrame:
    return explode_alert_rules(
        filter_eligible(tables.payments().where("is_alert"), tables.excluded_accounts)
    )
