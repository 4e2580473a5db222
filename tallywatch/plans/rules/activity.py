"""Alert volume trends per rule."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    lit,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from tallywatch import policy
from tallywatch.functions.dates import utc_day
from tallywatch.functions.measures import roll_up_measures, aggregate_measures
from tallywatch.functions.numbers import pct
from tallywatch.operators.joins import lookup_join
from tallywatch.operators.population import explode_alert_rules, drop_nulls
from tallywatch.operators.ranking import with_running_totals
from tallywatch.operators.rule_events import (
    build_realtime_rule_events,
    aggregate_weekly_rule_totals,
)
from tallywatch.operators.series import trailing_days_window
from tallywatch.operators.versions import filter_active_versions
from tallywatch.sources import Source, Warehouse


def rule_week_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate weekly alerts, outcomes and clients per raw rule key over the full history.

    Equivalent to the top-rule report without its top-N limit, date filter or verification hits.
    ``total_alerts`` sums a key's eligible alerts over all weeks.
    """
    events = _dated_rule_events(Warehouse(spark, source))
    weekly = aggregate_weekly_rule_totals(
        events, count_distinct("client_id").alias("clients")
    )
    return weekly.withColumn(
        "total_alerts", F.sum("alerts").over(Window.partitionBy("rule_id"))
    )


def weekly_rule_ranking(
    spark: SparkSession, source: Source, *, rules: int = policy.TOP_RULES
) -> DataFrame:
    """Return each week's top rule keys with their previous week's rank, even if outside the top N.

    This shows rank changes and new entries that a single overall ranking hides. ``previous_rank``
    is null if the key had no eligible alerts in the previous week. Ties break by ascending key.
    """
    events = _dated_rule_events(Warehouse(spark, source))
    ranked = with_running_totals(
        events.groupBy("week_start", "rule_id").agg(*roll_up_measures("alerts")),
        keys=["week_start"],
        order=[desc("alerts"), "rule_id"],
        week_rank=lit(1),
        volume="alerts",
    ).withColumn("week_rank", col("week_rank").cast("int"))
    previous_week_window = trailing_days_window("rule_id", "week_start", 7)
    return ranked.select(
        "week_start",
        "rule_id",
        "alerts",
        "week_rank",
        pct("alerts", "final_volume").alias("share_pct"),
        zeroifnull(F.max("alerts").over(previous_week_window)).alias("previous_alerts"),
        F.max("week_rank").over(previous_week_window).alias("previous_rank"),
    ).where(col("week_rank") <= rules)


def rule_alert_spikes(
    spark: SparkSession,
    source: Source,
    *,
    baseline_days: int = 28,
    deviations: int = 3,
    min_alerts: int = 3,
) -> DataFrame:
    """Detect spikes in each rule's daily alert count relative to the preceding ``baseline_days``.

    Days without alerts have no row and count as 0. The threshold check uses exact integer
    arithmetic, so rounding errors never flag a day that is exactly at the threshold.
    """
    payments = drop_nulls(Warehouse(spark, source).payments(), "txn_ts")
    first_day = payments.agg(utc_day(F.min("txn_ts"))).scalar()
    baseline_window = trailing_days_window("rule_id", "txn_day", baseline_days)
    alert_count = col("alerts").cast("decimal(15,0)")
    daily = _count_daily_alerts(payments).withColumns(
        {
            "total": zeroifnull(F.sum(alert_count).over(baseline_window)),
            "squares": zeroifnull(
                F.sum(alert_count * alert_count).over(baseline_window)
            ),
        }
    )
    # The excess over the mean and the standard deviation are both scaled by baseline_days.
    excess = alert_count * baseline_days - daily.total
    variance = daily.squares * baseline_days - daily.total * daily.total
    return (
        daily.where(datediff("txn_day", first_day) >= baseline_days)
        .where(
            (alert_count >= min_alerts)
            & (excess > 0)
            & (excess * excess > variance * deviations**2)
        )
        .select(
            "rule_id",
            "txn_day",
            "alerts",
            (daily.total.cast("double") / baseline_days).alias("baseline_mean"),
            (sqrt(variance) / baseline_days).alias("baseline_sd"),
        )
    )


def rule_change_impact(
    spark: SparkSession, source: Source, *, days: int = 14
) -> DataFrame:
    """Compare a rule's alerts per 100 payments in the ``days`` before and after each rule change.

    Payments are pre-aggregated by day, so overlapping windows only duplicate the daily counts.
    """
    tables = Warehouse(spark, source)
    payments = drop_nulls(tables.payments(), "txn_ts")
    versions = drop_nulls(filter_active_versions(tables.rule_versions), "created_at")
    date_spine = (
        versions.select("rule_id", utc_day("created_at").alias("change_day"))
        .distinct()
        .withColumn("distance", explode(sequence(lit(-days), lit(days))))
        .withColumn("txn_day", date_add("change_day", "distance"))
    )
    daily_volume = payments.groupBy(utc_day("txn_ts").alias("txn_day")).agg(
        *aggregate_measures("txns")
    )
    counts = lookup_join(date_spine, daily_volume, "txn_day")
    counts = lookup_join(counts, _count_daily_alerts(payments), ["rule_id", "txn_day"])

    periods = {"before": col("distance") < 0, "after": col("distance") > 0}
    changes = counts.groupBy("rule_id", "change_day").agg(
        *(
            _sum_where(measure, in_period).alias(f"{measure}_{period}")
            for measure in ("txns", "alerts")
            for period, in_period in periods.items()
        )
    )
    return changes.withColumns(
        {
            f"rate_{period}": pct(f"alerts_{period}", f"txns_{period}")
            for period in periods
        }
    )


def _dated_rule_events(tables: Warehouse) -> DataFrame:
    payments = drop_nulls(tables.payments(), "txn_ts")
    return build_realtime_rule_events(payments, tables.excluded_accounts)


def _count_daily_alerts(payments: DataFrame) -> DataFrame:
    by_day = explode_alert_rules(payments).groupBy(
        "rule_id", utc_day("txn_ts").alias("txn_day")
    )
    return by_day.agg(*aggregate_measures("alerts"))


def _sum_where(col_name: str, condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col(col_name))))
