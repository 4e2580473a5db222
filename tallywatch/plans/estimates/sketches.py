"""Estimate distinct clients, percentiles and heavy hitters using bounded-size sketches."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    col,
    concat,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from tallywatch import policy
from tallywatch.functions.dates import DayRange, utc_day, week_start
from tallywatch.functions.measures import (
    roll_up_measures,
    matches_count_filter,
    aggregate_measures,
)
from tallywatch.operators.population import (
    explode_alert_rules,
    filter_eligible_with_tiers,
    drop_nulls,
)
from tallywatch.sources import (
    Source,
    StoredTable,
    Warehouse,
    materialize,
    scratch_folder,
)

# A client HLL sketch has 2^14 registers: at most 16 kB, for a standard error below 1%.
_HLL_LG_CONFIG_K = 14

# A KLL sketch of this size takes about 200 kB, with a maximum rank error of about 0.04%.
_QUANTILE_SKETCH_SIZE = 8_192

# Number of salt buckets used to spread each group's sketch merge across tasks.
_SKETCH_SALT_BUCKETS = 256

# Smallest amount increment. Sketching integer multiples of it avoids precision loss.
_AMOUNT_STEP = Decimal("0.0001")

# Number of hash buckets per pair that can reach the heavy-hitter threshold.
_COUNTERS_PER_HEAVY_PAIR = 32


def approx_rule_clients(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct alerted clients per rule, for each week and across ``ALL`` weeks.

    Covers timestamped alerts of any type. ``alerts`` is exact. Client counts use HyperLogLog
    sketches with a standard error below 1%, which avoids shuffling client ids.
    """
    alerts_df = explode_alert_rules(
        drop_nulls(Warehouse(spark, source).payments(), "txn_ts")
    )
    weekly_df = alerts_df.groupBy("rule_id", week_start("txn_ts")).agg(
        *aggregate_measures("alerts"), _client_sketch().alias("clients")
    )
    periods = array(col("week_start").cast("string"), lit(policy.ALL))
    return (
        weekly_df.withColumn("period", explode(periods))
        .groupBy("rule_id", "period")
        .agg(
            *roll_up_measures("alerts"),
            _merged_estimate("clients").alias("approx_clients"),
        )
    )


def approx_rolling_clients(
    spark: SparkSession, source: Source, *, days: int = 28, output: str | None = None
) -> DataFrame:
    """Estimate active and alerted clients over a rolling window of ``days`` days.

    Returns one row per day with payments. The daily sketches are written to ``output``; use
    :func:`estimate_clients_in_range` to query other date ranges.
    """
    payments_df = drop_nulls(Warehouse(spark, source).payments(), "client_id", "txn_ts")
    sketch_table = StoredTable(
        spark, output or scratch_folder(spark, "client-sketches")
    )
    sketch_table.replace(
        payments_df.groupBy(utc_day("txn_ts").alias("txn_day")).agg(
            *aggregate_measures("txns"),
            _client_sketch().alias("active_clients"),
            _client_sketch("is_alert").alias("alerted_clients"),
        )
    )
    return (
        sketch_table.read()
        .withColumn("age", explode(sequence(lit(0), lit(days - 1))))
        .groupBy(date_add("txn_day", "age").alias("txn_day"))
        .agg(*_summary_merge_exprs(), F.min("age").alias("youngest"))
        .where("youngest = 0")
        .drop("youngest")
    )


def estimate_clients_in_range(
    sketches_df: DataFrame, date_range: DayRange
) -> DataFrame:
    """Merge the daily sketches in ``date_range`` into one row of payments and estimated clients."""
    return (
        sketches_df.where(date_range.holds_day("txn_day"))
        .agg(*_summary_merge_exprs())
        .fillna(0)
    )


def approx_amount_percentiles(
    spark: SparkSession,
    source: Source,
    *,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate amount percentiles by tier and alert status, for reviewing band boundaries.

    Each estimate is an actual amount from the group's eligible payments. Estimates come from
    merged KLL sketches, whose rank error rarely exceeds 0.04% of the group size.
    """
    warehouse = Warehouse(spark, source)
    payments_df = filter_eligible_with_tiers(
        warehouse.payments(), warehouse.excluded_accounts, warehouse.client_segments
    )
    scaled_amount = (col("amount_usd") * int(1 / _AMOUNT_STEP)).cast("bigint")
    sketch = kll_sketch_agg_bigint(scaled_amount, _QUANTILE_SKETCH_SIZE).alias("sketch")
    merged_sketch = kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE)
    ranks = lit([percentile / 100 for percentile in percentiles])
    amounts = transform(
        kll_sketch_get_quantile_bigint(merged_sketch, ranks),
        lambda value: (value * lit(_AMOUNT_STEP)).cast(
            payments_df.schema["amount_usd"].dataType
        ),
    )
    return (
        payments_df.withColumn("salt", spark_partition_id() % _SKETCH_SALT_BUCKETS)
        .groupBy("tier", matches_count_filter("alerts").alias("alerted"), "salt")
        .agg(*aggregate_measures("txns"), sketch)
        .groupBy("tier", "alerted")
        .agg(*roll_up_measures("txns"), amounts.alias("amount_usd"))
        .withColumn("pct", lit(list(percentiles)))
        .select("tier", "alerted", "txns", inline(arrays_zip("pct", "amount_usd")))
        .select("tier", "alerted", "pct", "txns", "amount_usd")
    )


def approx_heavy_alert_sources(
    spark: SparkSession, source: Source, *, one_in: int = 2_000
) -> DataFrame:
    """Find the (client, rule) pairs that account for at least ``1 / one_in`` of rule firings.

    The first pass hashes all pairs into a fixed number of buckets. At most ``one_in`` buckets can
    reach the threshold, and any bucket with a heavy hitter does. The second pass counts only the
    few percent of pairs in those buckets, so there are no false negatives or overcounts.
    """
    alerts_df = explode_alert_rules(
        drop_nulls(Warehouse(spark, source).payments(), "client_id")
    )
    bucket = pmod(
        xxhash64("client_id", "rule_id"), lit(one_in * _COUNTERS_PER_HEAVY_PAIR)
    )
    firings_df = alerts_df.select("client_id", "rule_id", bucket.alias("counter"))
    buckets_df = materialize(firings_df.groupBy("counter").count(), "alert-counters")
    total_firings = buckets_df.agg(F.sum("count")).scalar()
    is_heavy = col("count") * one_in >= total_firings
    # Safe to broadcast: at most ``one_in`` buckets pass the filter, regardless of input size.
    candidates_df = firings_df.join(
        broadcast(buckets_df.where(is_heavy)), "counter", "left_semi"
    )
    return (
        candidates_df.groupBy("client_id", "rule_id")
        .count()
        .where(is_heavy)
        .withColumnRenamed("count", "approx_alerts")
        .withColumn("total_occurrences", total_firings)
    )


def _client_sketch(condition: str = "true") -> Column:
    # HLL sketches ignore empty strings, which are valid client ids. Add a prefix to count them.
    prefixed_id = concat(lit("c"), "client_id")
    return hll_sketch_agg(when(expr(condition), prefixed_id), _HLL_LG_CONFIG_K)


def _merged_estimate(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def _summary_merge_exprs() -> list[Column]:
    sketch_cols = ("active_clients", "alerted_clients")
    return [
        *roll_up_measures("txns"),
        *(_merged_estimate(name).alias(name) for name in sketch_cols),
    ]
