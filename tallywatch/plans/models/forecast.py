"""Forecast alert volume for the review queue."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    median,
    regr_intercept,
    regr_slope,
    sequence,
    try_divide,
    weekday,
    when,
)

from tallywatch import policy
from tallywatch.functions.dates import start_of_day, period_start, utc_day
from tallywatch.operators.joins import union_all
from tallywatch.operators.population import aggregate_eligible
from tallywatch.sources import Source, Warehouse

HORIZON_DAYS = 28
DEFAULT_FIRST_DAY = policy.DEFAULT_AS_OF - timedelta(days=HORIZON_DAYS)


def alert_volume_forecast(
    spark: SparkSession, source: Source, *, first_day: date = DEFAULT_FIRST_DAY
) -> DataFrame:
    """Forecast daily alerts per payment type for four weeks, alongside the actual counts.

    Payment volume is far more stable than alert volume, so the forecast is the product of a linear
    payment trend, a day-of-week factor and an alert rate. The rate is the median over past weeks,
    which is robust to misfiring rules. The model is fitted on all days between the first payment
    and ``first_day``, except whole weeks with no payments, which are treated as missing data.
    ``flat_baseline``, the mean of the last 28 days, serves as a naive benchmark.
    """
    day_offset = datediff("txn_day", lit(first_day))
    series_df = _build_daily_series(Warehouse(spark, source), first_day).withColumns(
        {
            "day": day_offset,
            "past_txns": when(day_offset < 0, col("txns")),
            "past_alerts": when(day_offset < 0, col("alerts")),
        }
    )
    recent_alerts = F.sum(
        when(series_df.day.between(-HORIZON_DAYS, -1), series_df.alerts).otherwise(0)
    )
    forecast_df = _with_forecast(series_df).select(
        "txn_type",
        "txn_day",
        col("alerts").alias("actual"),
        (recent_alerts.over(Window.partitionBy("txn_type")) / HORIZON_DAYS).alias(
            "flat_baseline"
        ),
        "forecast",
    )
    return forecast_df.where(col("txn_day") >= first_day)


def _with_forecast(series_df: DataFrame) -> DataFrame:
    """Fit and apply the model using window functions. Expects one row per payment type and day."""
    type_window = Window.partitionBy("txn_type")
    week_window = Window.partitionBy("txn_type", floor(series_df.day / 7))
    weekday_window = Window.partitionBy("txn_type", weekday("txn_day"))
    alerts = F.sum("past_alerts")
    txns = F.sum("past_txns")
    avg_txns = avg("past_txns")
    weekday_factor = try_divide(
        avg_txns.over(weekday_window), avg_txns.over(type_window)
    )
    daily_df = series_df.withColumns(
        {
            "week_rate": try_divide(alerts.over(week_window), txns.over(week_window)),
            "weekday_factor": coalesce(weekday_factor, lit(1.0)),
        }
    )
    deseasonalised_txns = try_divide("past_txns", "weekday_factor")
    intercept = regr_intercept(deseasonalised_txns, "day").over(type_window)
    slope = regr_slope(deseasonalised_txns, "day").over(type_window)
    trend = coalesce(intercept + slope * daily_df.day, avg_txns.over(type_window))
    forecast = trend * daily_df.weekday_factor * median("week_rate").over(type_window)
    return daily_df.withColumn("forecast", greatest(forecast, lit(0.0)))


def _build_daily_series(warehouse: Warehouse, first_day: date) -> DataFrame:
    """Count payments and alerts per monitored type for each training and forecast day."""
    counts_df = aggregate_eligible(
        warehouse.payments().where(
            col("txn_ts") < start_of_day(first_day + timedelta(HORIZON_DAYS))
        ),
        warehouse.excluded_accounts,
        keys=[
            col("txn_type").alias("counted_type"),
            utc_day("txn_ts").alias("counted_day"),
        ],
        measures=["txns", "alerts"],
    )
    horizon_df = warehouse.spark.range(0, HORIZON_DAYS, 7, numPartitions=1).select(
        date_add(lit(first_day), col("id").cast("int")).alias("week")
    )
    keys_match = "txn_type = counted_type AND txn_day = counted_day"
    series_start = F.min(F.min("counted_day")).over(Window.partitionBy("txn_type"))
    return (
        union_all(
            counts_df.withColumn("week", period_start("counted_day", first_day, 7)),
            horizon_df,
        )
        .withColumn("txn_day", explode(sequence("week", date_add("week", 6))))
        .withColumn("txn_type", explode(lit(list(policy.MONITORED_TYPES))))
        .groupBy("txn_type", "txn_day")
        .agg(
            *(
                expr(f"sum(IF({keys_match}, {name}, 0))").alias(name)
                for name in ("txns", "alerts")
            ),
            least(series_start, lit(first_day)).alias("start"),
        )
        .where("txn_day >= start")
    )
