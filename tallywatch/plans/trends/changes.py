"""Week-over-week alert changes and their drivers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lag, zeroifnull

from tallywatch import policy
from tallywatch.functions.dates import week_start
from tallywatch.functions.labels import amount_band
from tallywatch.functions.measures import roll_up_measures
from tallywatch.functions.numbers import pct
from tallywatch.operators.joins import lookup_join, union_all
from tallywatch.operators.population import (
    filter_eligible,
    drop_nulls,
    aggregate_eligible,
)
from tallywatch.operators.ranking import top_k_per_group
from tallywatch.operators.series import (
    trailing_days_window,
    fill_missing_categories,
    fill_missing_weeks,
)
from tallywatch.plans.trends.outcomes import aggregate_weekly_by_tier
from tallywatch.sources import Source, Warehouse, materialize

CHANGE_DIMENSIONS = ("client_id", "rule_key", "txn_type")


def week_over_week_trend(
    spark: SparkSession, source: Source, *, rolling_weeks: int = 4
) -> DataFrame:
    """Return a gap-filled weekly series of each tier's adjusted alert rate, change and trend.

    ``change_pts`` is the change from the previous week in percentage points. ``rolling_rate`` is
    volume-weighted over the last ``rolling_weeks`` weeks. Weeks with no payments have a null rate.
    """
    warehouse = Warehouse(spark, source)
    measures = ["txns", "adj_alerts"]
    weekly = aggregate_weekly_by_tier(warehouse, warehouse.payments(), measures)
    series = fill_missing_weeks(
        fill_missing_categories(weekly, "tier", policy.REPORTING_TIERS, measures),
        "tier",
        measures,
    )
    tier_window = Window.partitionBy("tier").orderBy("week_start")
    rolling_window = tier_window.rowsBetween(1 - rolling_weeks, Window.currentRow)
    return series.withColumn("rate", pct("adj_alerts", "txns")).withColumns(
        {
            "change_pts": col("rate") - lag("rate").over(tier_window),
            "rolling_rate": pct(
                F.sum("adj_alerts").over(rolling_window),
                F.sum("txns").over(rolling_window),
            ),
        }
    )


def alert_rate_mix_shift(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each weekly alert rate change into mix and rate effects per amount band.

    ``mix_effect`` comes from the change in a band's share of payments, and ``rate_effect`` from the
    change in its alert rate. A week's effects sum to its overall rate change, in percentage points.
    """
    warehouse = Warehouse(spark, source)
    measures = ["txns", "alerts"]
    weekly = aggregate_eligible(
        drop_nulls(warehouse.payments(), "txn_ts"),
        warehouse.excluded_accounts,
        keys=[week_start("txn_ts"), amount_band()],
        measures=measures,
    )
    bands = fill_missing_categories(weekly, "band", policy.BANDS, measures).withColumns(
        {
            "share": col("txns") / F.sum("txns").over(Window.partitionBy("week_start")),
            "rate": zeroifnull(pct("alerts", "txns")),
        }
    )
    prev_week_window = trailing_days_window("band", "week_start", 7)
    prev_share = F.max("share").over(prev_week_window)
    prev_rate = F.max("rate").over(prev_week_window)
    return bands.select(
        "week_start",
        "band",
        *measures,
        ((bands.share - prev_share) * prev_rate).alias("mix_effect"),
        (bands.share * (bands.rate - prev_rate)).alias("rate_effect"),
    ).where("mix_effect IS NOT NULL")


def alert_change_drivers(
    spark: SparkSession, source: Source, *, top: int = 5
) -> DataFrame:
    """Return the top clients, rule keys and payment types by absolute weekly change in alerts.

    Includes values whose alerts dropped to zero. A week is reported only if both it and the
    previous week had alerts.
    """
    warehouse = Warehouse(spark, source)
    payments = drop_nulls(warehouse.payments(), "txn_ts").where("is_alert")
    weekly = (
        filter_eligible(payments, warehouse.excluded_accounts)
        .unpivot([week_start("txn_ts")], CHANGE_DIMENSIONS, "dimension", "driver")
        .groupBy("week_start", "dimension", "driver")
        .agg(count("*").alias("alerts"))
    )
    weekly = materialize(weekly, "weekly-alerts")
    lagged = weekly.withColumn("week_start", date_add("week_start", 7))
    combined = union_all(
        weekly, lagged.withColumnRenamed("alerts", "previous_alerts")
    ).fillna(0)
    comparable_weeks = (
        combined.groupBy("week_start")
        .agg(*roll_up_measures("alerts", "previous_alerts"))
        .where("alerts > 0 AND previous_alerts > 0")
    )
    deltas = (
        drop_nulls(combined, "driver")
        .groupBy("week_start", "dimension", "driver")
        .agg(*roll_up_measures("alerts", "previous_alerts"))
        .withColumn("delta", col("alerts") - col("previous_alerts"))
        .where("delta != 0")
    )
    order_by = [F.abs("delta").desc(), "driver"]
    top_drivers = top_k_per_group(
        deltas, ["week_start", "dimension"], order_by, top, "driver_rank"
    )
    return lookup_join(top_drivers, comparable_weeks, "week_start", "left_semi").select(
        "week_start",
        "dimension",
        "driver",
        "driver_rank",
        "alerts",
        "previous_alerts",
        "delta",
    )
