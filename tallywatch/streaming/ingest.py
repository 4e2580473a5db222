"""Streaming jobs that ingest payments and their corrections into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    isnull,
    sha2,
    struct,
    to_json,
    unhex,
    unix_micros,
    when,
)

from tallywatch.functions.dates import period_start, utc_day
from tallywatch.operators.joins import lookup_join
from tallywatch.operators.population import drop_nulls
from tallywatch.operators.versions import latest_changes
from tallywatch.sources import (
    Source,
    StoredTable,
    Warehouse,
    materialize,
    scratch_folder,
)
from tallywatch.sources.schemas import SCHEMAS, SCREENING_COLUMNS
from tallywatch.streaming.runner import enforce_partition_layout, run_stream

CORRECTED_COLUMNS = (
    "txn_id",
    "change_id",
    "txn_ts",
    "client_id",
    "amount_usd",
    "is_alert",
    "is_rfi",
    "is_reject",
    "fraud_flag",
)
_CHANGE_COLUMNS = (*CORRECTED_COLUMNS, "is_deleted")


def stream_txn_ingest(
    spark: SparkSession,
    source: Source,
    *,
    partition_days: int = 7,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append incoming payments to ``<output>/table``, deduplicating redelivered records.

    Duplicates differ only in their load time. They share a partition and a ``digest``, so the
    check for existing records scans only that column in the batch's partitions.
    Rows with a null ID or timestamp go to ``<output>/quarantine`` with their ``reason``.
    """
    reason = when(isnull("txn_id"), "no_txn_id").when(isnull("txn_ts"), "no_time")
    stream_df = Warehouse(spark, source).stream("screened_txns", files_per_batch)
    stream_df = stream_df.withColumn("reason", reason)
    output = output or scratch_folder(spark, "ingest")
    enforce_partition_layout(spark, output, partition_days=partition_days)
    quarantine = StoredTable(spark, f"{output}/quarantine")
    target = StoredTable(
        spark,
        f"{output}/table",
        partition_by=period_start(utc_day("txn_ts"), days=partition_days),
        schema=_deduplicate_and_hash(stream_df).schema,
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if quarantine.last_label() != label:
            quarantine.append(batch_df.where("txn_id IS NULL OR txn_ts IS NULL"), label)
        if target.last_label() != label:
            target.append(
                _filter_new_records(target, _deduplicate_and_hash(batch_df)), label
            )
        quarantine.compact()
        target.compact()

    run_stream(stream_df, write_batch, output, every)
    return target.read().drop("digest")


def _deduplicate_and_hash(payments: DataFrame) -> DataFrame:
    """Return the distinct screening columns of valid rows, with a SHA-256 digest of each row.

    The digest does not compress, so it is added after the deduplication shuffle.
    """
    other_cols = [name for name in SCREENING_COLUMNS if name != "txn_ts"]
    row_json = to_json(struct(unix_micros("txn_ts").alias("txn_ts"), *other_cols))
    digest = unhex(sha2(row_json, 256)).alias("digest")
    records = (
        drop_nulls(payments, "txn_id", "txn_ts").select(*SCREENING_COLUMNS).distinct()
    )
    return records.select(digest, *SCREENING_COLUMNS)


def _filter_new_records(target: StoredTable, records: DataFrame) -> DataFrame:
    """Return the ``records`` that are not already in ``target``.

    The records are materialized because the lookup reads them three times. An initial load, which
    may contain the full history, has nothing to deduplicate against and is returned unchanged.
    """
    if not target.partitions():
        return records
    records = materialize(records, "records")
    existing_digests = target.read(target.partitions_of(records)).select("digest")
    duplicates = lookup_join(
        existing_digests, records.select("digest"), "digest", "left_semi"
    )
    return lookup_join(records, duplicates, "digest", "left_anti")


def stream_corrections_upsert(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert corrections and return the latest state of each corrected, non-deleted payment.

    Each batch appends its latest change per payment, and :func:`read_corrected_payments` selects
    the latest overall. Tombstones are retained so that a late-arriving older change cannot restore
    a deleted payment.
    """
    stream_df = Warehouse(spark, source).stream("txn_corrections", files_per_batch)
    output = output or scratch_folder(spark, "corrections")
    table = _changes_table(spark, output)

    def upsert(batch_df: DataFrame, label: str) -> None:
        if table.last_label() != label:
            table.append(latest_changes(batch_df), label)
        table.compact()

    run_stream(stream_df.select(*_CHANGE_COLUMNS), upsert, output, every)
    return read_corrected_payments(spark, output)


def read_corrected_payments(spark: SparkSession, output: str) -> DataFrame:
    """Read the current payments from the ``output`` of :func:`stream_corrections_upsert`."""
    latest_df = _changes_table(spark, output).read()
    return latest_df.where("is_deleted IS NOT TRUE").select(*CORRECTED_COLUMNS)


def _changes_table(spark: SparkSession, output: str) -> StoredTable:
    schema = ", ".join(
        f"{name} {SCHEMAS['txn_corrections'][name]}" for name in _CHANGE_COLUMNS
    )
    return StoredTable(spark, f"{output}/table", schema=schema, merge=latest_changes)
