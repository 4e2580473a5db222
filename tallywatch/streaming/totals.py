"""Streaming running totals. Each batch is aggregated independently and merged exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, desc, lit, window

from tallywatch import policy
from tallywatch.functions.dates import week_start
from tallywatch.functions.measures import roll_up_measures, aggregate_measures
from tallywatch.functions.numbers import pct
from tallywatch.operators.evaluations import extract_verification_hits
from tallywatch.operators.joins import union_all
from tallywatch.operators.population import (
    filter_eligible,
    has_monitored_type,
    drop_nulls,
    aggregate_eligible,
)
from tallywatch.operators.ranking import with_row_number, top_k
from tallywatch.sources import (
    Source,
    StoredTable,
    Warehouse,
    materialize,
    scratch_folder,
)
from tallywatch.streaming.runner import maintain_streaming_totals, run_stream

LEADERBOARD_SCHEMA = "rule_id string, rule_rank int, alerts bigint, rfis bigint, rejects bigint, clients bigint"


def stream_weekly_core(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain weekly outcome counts of eligible payments by reporting tier.

    A late payment is counted in its event-time week, under its client's tier at processing time.
    """
    warehouse = Warehouse(spark, source)
    stream_df = drop_nulls(warehouse.stream("screened_txns", files_per_batch), "txn_ts")
    measures = [
        "txns",
        "alerts",
        "rfis",
        "rejects",
        "adj_alerts",
        "fraud_txns",
        "total_amt",
    ]

    def aggregate(batch_df: DataFrame) -> DataFrame:
        keys = [week_start("txn_ts")]
        return aggregate_eligible(
            batch_df,
            warehouse.excluded_accounts,
            keys,
            measures,
            warehouse.client_segments,
        )

    def combine(partials: DataFrame) -> DataFrame:
        return partials.groupBy("week_start", "tier").agg(*roll_up_measures(*measures))

    output = output or scratch_folder(spark, "weekly-core")
    return maintain_streaming_totals(stream_df, aggregate, combine, output, every)


def stream_alert_rate_monitor(
    spark: SparkSession,
    source: Source,
    *,
    min_txns: int = 20,
    max_alert_pct: int = 10,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Monitor each payment type's alert rate over 24-hour windows that slide every six hours.

    ``breach`` flags windows with at least ``min_txns`` payments and an alert rate above
    ``max_alert_pct``, which can indicate a misfiring rule.
    """
    stream_df = Warehouse(spark, source).stream("screened_txns", files_per_batch)
    payments = drop_nulls(stream_df, "txn_ts").where(has_monitored_type())
    measures = ["txns", "alerts", "rejects"]
    txns = col("txns")
    alerts = col("alerts")

    def aggregate(batch_df: DataFrame) -> DataFrame:
        windows = batch_df.groupBy(window("txn_ts", "24 hours", "6 hours"), "txn_type")
        partials = windows.agg(*aggregate_measures(*measures))
        return partials.selectExpr(
            "window.start AS window_start", "txn_type", *measures
        )

    def combine(partials: DataFrame) -> DataFrame:
        is_breach = (txns >= min_txns) & (alerts * 100 > txns * max_alert_pct)
        windows = partials.groupBy("window_start", "txn_type").agg(
            *roll_up_measures(*measures)
        )
        return windows.withColumns(
            {"alert_pct": pct(alerts, txns), "breach": is_breach}
        )

    output = output or scratch_folder(spark, "alert-rates")
    return maintain_streaming_totals(payments, aggregate, combine, output, every)


def stream_verification_hits(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain weekly hit counts per verification rule, skipping malformed payloads.

    A late hit is counted in its event-time week. The rule history is read when the stream starts.
    """
    warehouse = Warehouse(spark, source)
    stream_df = drop_nulls(
        warehouse.stream("rule_evaluations", files_per_batch), "eval_ts"
    )

    def to_partials(batch_df: DataFrame) -> DataFrame:
        hits = extract_verification_hits(batch_df, warehouse.rule_versions)
        measure_cols = lit(1).alias("hits"), col("eval_ts").alias("last_hit")
        return hits.select(week_start("eval_ts"), "rule_id", "rule_name", *measure_cols)

    def combine(partials: DataFrame) -> DataFrame:
        rule_name = F.max("rule_name").alias("rule_name")
        last_hit = F.max("last_hit").alias("last_hit")
        return partials.groupBy("week_start", "rule_id").agg(
            rule_name, *roll_up_measures("hits"), last_hit
        )

    output = output or scratch_folder(spark, "verification-hits")
    return maintain_streaming_totals(stream_df, to_partials, combine, output, every)


def stream_rule_leaderboard(
    spark: SparkSession,
    source: Source,
    *,
    rules: int = policy.TOP_RULES,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the top rule keys by alert count, with exact distinct client counts.

    ``<output>/rules`` holds totals for all rule keys, so a key that enters the leaderboard later has
    complete counts. Spark's state store tracks (rule, client) pairs; a batch looks up only its own.
    """
    warehouse = Warehouse(spark, source)
    measures = ["alerts", "rfis", "rejects", "clients"]
    output = output or scratch_folder(spark, "leaderboard")
    table = StoredTable(spark, f"{output}/table", schema=LEADERBOARD_SCHEMA)
    totals = StoredTable(
        spark, f"{output}/rules", schema=table.read().drop("rule_rank").schema
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        # A replayed batch must still be consumed, or Spark would not commit its state.
        partials = batch_df.groupBy("rule_id").agg(
            *aggregate_measures(*measures[:-1]), count("new").alias("clients")
        )
        partials = materialize(partials, "rule-sums")
        if totals.last_label() != label:
            combined_df = partials.unionByName(totals.read())
            totals.replace(
                combined_df.groupBy("rule_id").agg(*roll_up_measures(*measures)), label
            )
        order = [desc("alerts"), "rule_id"]
        top_rules = with_row_number(
            top_k(totals.read(), order, rules), *order, name="rule_rank"
        )
        table.replace(top_rules.select("rule_id", "rule_rank", *measures), label)

    stream_df = warehouse.stream("screened_txns", files_per_batch)
    alerts = filter_eligible(
        stream_df.where("is_alert AND rule_key IS NOT NULL"),
        warehouse.excluded_accounts,
    )
    alerts = alerts.selectExpr(
        "rule_key rule_id", "client_id", "is_alert", "is_rfi", "is_reject"
    )
    run_stream(
        union_all(alerts, _first_seen_rule_clients(alerts)),
        write_batch,
        output,
        every,
        mode="update",
    )
    return table.read()


def _first_seen_rule_clients(alerts: DataFrame) -> DataFrame:
    """Emit each (rule, client) pair in the batch where it first appears, with the client as ``new``.

    Unlike ``dropDuplicates``, an aggregation collapses hot keys before the shuffle. In a stream,
    ``current_timestamp`` is the batch timestamp and stays the same if the batch is replayed.
    """
    timestamped_df = drop_nulls(alerts, "client_id").withColumn(
        "batch", current_timestamp()
    )
    is_first = (F.min("batch") == F.max("batch")).alias("is_first")
    rule_clients = timestamped_df.groupBy("rule_id", "client_id").agg(is_first)
    return rule_clients.where("is_first").selectExpr("rule_id", "client_id AS new")
