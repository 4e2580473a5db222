"""Audits of the rule evaluation log, including reconciliation against payments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    size,
    unix_micros,
    when,
)

from tallywatch import policy
from tallywatch.functions.dates import trailing_weeks, utc_day, week_start
from tallywatch.functions.measures import roll_up_measures
from tallywatch.functions.numbers import floor_div, parse_integer_or_default
from tallywatch.operators.evaluations import (
    extract_evaluated_txn_ids,
    explode_results,
    parse_payloads,
    parse_result_messages,
)
from tallywatch.operators.joins import lookup_join, salted_lookup_join, union_all
from tallywatch.operators.population import has_monitored_type, drop_nulls
from tallywatch.operators.ranking import with_running_totals
from tallywatch.operators.rule_events import aggregate_weekly_hits_by_txn
from tallywatch.sources import Source, Warehouse

LATENCY_PERCENTILES = (50, 95, 99)


def payload_health(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily totals of records the reports silently skip, rule hits and engine time.

    A payload counts as ``unreadable``, and a result message as bad, unless it is one complete JSON
    object. An increase in either means hits are being lost. ``elapsed_ms`` treats non-numeric
    values as 0. Evaluations with a null timestamp are grouped into one row.
    """
    parsed = parse_payloads(Warehouse(spark, source).evaluations())
    results = parse_result_messages(explode_results(parsed, keep_empty=True))
    is_result = col("slot").isNotNull()
    is_readable = col("is_readable")
    # Take payload-level metrics from the first exploded row only, to avoid double counting.
    is_first = coalesce("slot", lit(1)) == 1
    elapsed = when(is_first, parse_integer_or_default("elapsed"))
    return results.groupBy(utc_day("eval_ts").alias("eval_day")).agg(
        count_if(is_first).alias("evaluations"),
        count_if(~is_readable).alias("unreadable"),
        count_if(is_first & is_readable & col("txn_id").isNull()).alias("no_txn_id"),
        count_if(is_readable & ~is_result).alias("no_results"),
        count_if(is_result).alias("result_count"),
        count_if(is_result & ~col("message_ok")).alias("bad_messages"),
        count_if("is_hit").alias("hits"),
        F.sum(elapsed).alias("elapsed_ms"),
    )


def evaluation_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count payment ids per week by whether they appear in payments, evaluations or both.

    ``not_evaluated`` ids have no rule evaluation, and ``unknown_txn`` ids were evaluated but never
    loaded. Each id is assigned to the week of its earliest payment row, falling back to its
    earliest evaluation.
    """
    is_unknown = col("txn_rows") == 0
    coverage = (
        when(is_unknown, "unknown_txn")
        .when(col("evaluations") == 0, "not_evaluated")
        .otherwise("evaluated")
    )
    first_seen = when(is_unknown, col("eval_ts")).otherwise(col("txn_ts"))
    txn_summary = _summarise_txn_occurrences(Warehouse(spark, source))
    return txn_summary.groupBy(week_start(first_seen), coverage.alias("coverage")).agg(
        count("*").alias("ids"),
        *roll_up_measures("txn_rows", "evaluations"),
        F.max("evaluations").alias("max_evaluations"),
    )


def evaluation_latency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact weekly percentiles of the latency from payment to first evaluation, in ms.

    Percentiles come from a cumulative histogram, so they are always observed values and a week's
    latencies never have to be collected in one place.
    """
    txn_summary = drop_nulls(
        _summarise_txn_occurrences(Warehouse(spark, source)), "txn_ts", "eval_ts"
    )
    latency_ms = floor_div(unix_micros("eval_ts") - unix_micros("txn_ts"), 1_000)
    histogram = txn_summary.groupBy(
        week_start("txn_ts"), latency_ms.alias("delay")
    ).agg(count("*").alias("txns"))
    cumulative_counts = with_running_totals(
        histogram, ["week_start"], ["delay"], place="txns"
    )
    percentiles = (
        expr(
            f"min(delay) FILTER (WHERE place * 100 >= final_place * {percentile}) AS p{percentile}_ms"
        )
        for percentile in LATENCY_PERCENTILES
    )
    return cumulative_counts.groupBy("week_start").agg(
        *roll_up_measures("txns"),
        F.sum(when(col("delay") < 0, col("txns")).otherwise(0)).alias("early"),
        *percentiles,
        F.max("delay").alias("max_ms"),
    )


def _summarise_txn_occurrences(tables: Warehouse) -> DataFrame:
    """Return each payment id's row count and earliest timestamp in payments and in evaluations.

    Uses a union and one aggregation instead of a full outer join to avoid fan-out on duplicate ids.
    """
    payments = drop_nulls(tables.payments(), "txn_id").select("txn_id", "txn_ts")
    occurrences = union_all(
        payments.withColumn("is_payment", lit(True)),
        extract_evaluated_txn_ids(tables.evaluations()).withColumn(
            "is_payment", lit(False)
        ),
    )
    return occurrences.groupBy("txn_id").agg(
        count_if("is_payment").alias("txn_rows"),
        count_if(~col("is_payment")).alias("evaluations"),
        F.min("txn_ts").alias("txn_ts"),
        F.min("eval_ts").alias("eval_ts"),
    )


def hit_count_reconciliation(
    spark: SparkSession, source: Source, *, as_of: date = policy.DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile the two rule reports by classifying each week's hits by ``outcome``.

    The top-rule report counts all hits. The hit report counts ``same_week`` hits in that week and
    ``other_week`` hits in a different week, and excludes the rest.
    """
    tables = Warehouse(spark, source)
    date_range = trailing_weeks(as_of)
    hits = aggregate_weekly_hits_by_txn(tables, date_range)
    in_range = date_range.holds("txn_ts")
    reported_week = when(in_range & has_monitored_type(), week_start("txn_ts"))
    payments = (
        salted_lookup_join(tables.payments(), hits, "txn_id", "left_semi")
        .groupBy("txn_id")
        .agg(
            count_if(in_range).alias("in_range"),
            collect_set(reported_week).alias("weeks"),
        )
    )
    outcome = (
        when(col("txn_id").isNull(), "no_txn_id")
        .when(col("in_range").isNull(), "unknown_txn")
        .when(col("in_range") == 0, "out_of_range")
        .when(size("weeks") == 0, "other_type")
        .when(array_contains("weeks", col("week_start")), "same_week")
        .otherwise("other_week")
    )
    return (
        lookup_join(hits, payments, "txn_id")
        .groupBy("week_start", outcome.alias("outcome"))
        .agg(*roll_up_measures("hits"), count_distinct("txn_id").alias("txns"))
    )
