"""Merge the payment corrections feed (updates, inserts and deletes) and report its impact."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tallywatch.functions.dates import week_start
from tallywatch.functions.numbers import MONEY_TOTAL
from tallywatch.operators.joins import lookup_join, salted_lookup_join, union_all
from tallywatch.operators.population import drop_nulls, aggregate_eligible
from tallywatch.operators.versions import latest_changes
from tallywatch.sources import Source, StoredTable, Warehouse, scratch_folder
from tallywatch.sources.schemas import PAYMENT_COLUMNS

_METRIC_COLUMNS = ("txns", "rfis", "rejects", "fraud_txns", "amount_usd")


def txn_corrections_merge(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write the corrected payments to ``<output>/payments`` and return them.

    Corrections with a null ``txn_id`` cannot be applied and go to ``<output>/quarantine``. The
    previous table version stays readable until the new one is complete.
    """
    warehouse = Warehouse(spark, source)
    output = output or scratch_folder(spark, "corrected")
    invalid = warehouse.corrections.where("txn_id IS NULL").withColumn(
        "reason", lit("no_txn_id")
    )
    StoredTable(spark, f"{output}/quarantine").replace(invalid)
    merged_table = StoredTable(spark, f"{output}/payments")
    merged_table.replace(apply_corrections(warehouse.payments(), warehouse.corrections))
    return merged_table.read()


def apply_corrections(payments: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest correction per ``txn_id`` as an upsert or delete.

    All existing rows with that ID are replaced or removed. The ``origin`` column marks each row
    as ``kept``, ``updated`` or ``inserted``.
    """
    unchanged = salted_lookup_join(payments, corrections, "txn_id", "left_anti")
    matched_ids = salted_lookup_join(
        payments.select("txn_id"), corrections, "txn_id", "left_semi"
    )
    matched_ids = matched_ids.distinct().withColumn("origin", lit("updated"))
    upserts = lookup_join(_get_upsert_rows(corrections), matched_ids, "txn_id").fillna(
        {"origin": "inserted"}
    )
    return (
        union_all(unchanged, upserts)
        .fillna({"origin": "kept"})
        .select(*PAYMENT_COLUMNS, "origin")
    )


def report_restatement_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Return the weekly client metrics changed by corrections.

    Each affected week and client has an ``old`` row, a ``new`` row or both. Payments are tagged
    with the sides of the diff they belong to, so both sides are computed in one scan.
    """
    warehouse = Warehouse(spark, source)
    corrected_ids = warehouse.corrections.select(
        "txn_id", lit("old").alias("only_on")
    ).distinct()
    payments = union_all(
        salted_lookup_join(warehouse.payments(), corrected_ids, "txn_id"),
        _get_upsert_rows(warehouse.corrections).withColumn("only_on", lit("new")),
    )
    subtotals = aggregate_eligible(
        drop_nulls(payments, "txn_ts", "client_id"),
        warehouse.excluded_accounts,
        keys=[week_start("txn_ts"), "client_id", "only_on"],
        measures=_METRIC_COLUMNS,
    )
    comparison = subtotals.groupBy("week_start", "client_id").agg(
        _metrics_struct("old"), _metrics_struct("new")
    )
    return (
        comparison.where("old != new")
        .unpivot(["week_start", "client_id"], ["old", "new"], "side", "figures")
        .select("week_start", "client_id", "side", "figures.*")
        .where("txns > 0")
        .withColumn("amount_usd", col("amount_usd").cast(MONEY_TOTAL))
    )


def _get_upsert_rows(corrections: DataFrame) -> DataFrame:
    return (
        latest_changes(corrections)
        .where("is_deleted IS NOT TRUE")
        .select(*PAYMENT_COLUMNS)
    )


def _metrics_struct(side: str) -> Column:
    matches_side = coalesce("only_on", lit(side)) == side
    metrics = (
        F.sum(when(matches_side, col(name))).alias(name) for name in _METRIC_COLUMNS
    )
    return struct(*metrics).alias(side)
