"""Typed, cleaned payment and rule evaluation tables, with excluded rows quarantined for audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tallywatch.functions.dates import period_start, utc_day, week_start
from tallywatch.functions.labels import amount_band
from tallywatch.functions.measures import aggregate_measures
from tallywatch.operators.evaluations import (
    explode_results,
    parse_payloads,
    parse_result_messages,
)
from tallywatch.operators.joins import salted_lookup_join
from tallywatch.operators.population import (
    filter_eligible_with_tiers,
    has_monitored_type,
    lacks_account,
    drop_nulls,
    aggregate_eligible,
)
from tallywatch.sources import Source, StoredTable, Warehouse, scratch_folder
from tallywatch.sources.schemas import SCREENING_COLUMNS

RESULT_COLUMNS = (
    "eval_ts",
    "txn_id",
    "slot",
    "outer_rule_id",
    "rule_name",
    "rule_id",
    "message_ok",
    "is_hit",
)


def eligible_txns(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write every eligible payment with its detailed tier, band, week and 28-day period.

    The table is partitioned by period and overwritten on each run.
    """
    warehouse = Warehouse(spark, source)
    payments = filter_eligible_with_tiers(
        warehouse.payments(), warehouse.excluded_accounts, warehouse.client_segments
    )
    enriched = payments.select(
        *SCREENING_COLUMNS,
        col("detailed_tier").alias("tier"),
        amount_band(),
        week_start("txn_ts"),
        period_start(utc_day("txn_ts")),
    )
    output = output or scratch_folder(spark, "eligible")
    table = StoredTable(spark, output, col("period_start"), rebalance=False)
    table.replace(enriched)
    return table.read()


def eligibility_waterfall(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Reconcile all payments: row, alert, fraud and dollar totals by week and ``reason``.

    Excluded rows are written to the quarantine table in ``output``, partitioned by reason, and
    aggregated from there. Eligible rows use the same aggregation as the reports, which reads only
    a few columns and avoids a second shuffle of payments.
    """
    warehouse = Warehouse(spark, source)
    payments = with_exclusion_reason(warehouse.payments(), warehouse.excluded_accounts)
    output = output or scratch_folder(spark, "quarantine")
    quarantine = StoredTable(spark, output, col("reason"), rebalance=False)
    quarantine.replace(payments.where("reason != 'eligible'"))

    week = week_start("txn_ts")
    measures = ("txns", "alerts", "fraud_txns", "amount_usd")
    excluded_totals = (
        quarantine.read().groupBy(week, "reason").agg(*aggregate_measures(*measures))
    )
    dated_txns = drop_nulls(warehouse.payments(), "txn_ts")
    eligible_totals = aggregate_eligible(
        dated_txns, warehouse.excluded_accounts, [week], measures
    )
    return excluded_totals.unionByName(
        eligible_totals.withColumn("reason", lit("eligible"))
    )


def with_exclusion_reason(
    payments: DataFrame, excluded_accounts: DataFrame
) -> DataFrame:
    """Add a ``reason`` column with the first matching exclusion reason, or ``eligible``."""
    test_accounts = excluded_accounts.distinct().withColumn("is_test", lit(True))
    reason = (
        when(col("txn_ts").isNull(), "no_time")
        .when(~has_monitored_type().eqNullSafe(True), "other_type")
        .when(lacks_account(excluded_accounts), "no_account")
        .when(col("is_test"), "test_account")
        .when(col("amount_usd").isNull(), "no_amount")
        .otherwise("eligible")
    )
    flagged = salted_lookup_join(payments, test_accounts, "account_id")
    return flagged.select(*payments.columns, reason.alias("reason"))


def rule_results_flat(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Flatten the evaluation log to one typed row per rule result, then write and return the rows.

    A single pass writes two partitions: ``results``, and ``quarantine``, which holds the raw
    ``payload`` of each evaluation that could not be parsed.
    """
    parsed = parse_payloads(Warehouse(spark, source).evaluations())
    results = explode_results(parsed, keep_empty=True).where(
        "slot IS NOT NULL OR NOT is_readable"
    )
    table = StoredTable(
        spark,
        output or scratch_folder(spark, "rule-results"),
        partition_by=when(col("slot").isNotNull(), "results").otherwise("quarantine"),
        rebalance=False,
    )
    table.replace(parse_result_messages(results).select(*RESULT_COLUMNS, "payload"))
    return table.read(["results"]).select(*RESULT_COLUMNS)
