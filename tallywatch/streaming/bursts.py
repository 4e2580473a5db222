"""Streaming job that sessionizes each client's alerts into bursts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, unix_micros

from tallywatch.functions.dates import MICROS_PER_HOUR, utc_day
from tallywatch.functions.measures import roll_up_measures, aggregate_measures
from tallywatch.operators.population import drop_nulls
from tallywatch.sources import Source, StoredTable, Warehouse, scratch_folder
from tallywatch.streaming.runner import run_stream

BURST_SCHEMA = """
    client_id string, first_alert timestamp, last_alert timestamp,
    alerts bigint, rfis bigint, rejects bigint, amount_usd decimal(28,4)
"""

# Maximum gap between consecutive alerts in a burst, in microseconds.
_SESSION_GAP_MICROS = 24 * MICROS_PER_HOUR

_MEASURES = ("alerts", "rfis", "rejects", "amount_usd")


def stream_alert_bursts(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of bursts: sessions of a client's alerts with gaps of at most 24 hours.

    Each burst represents one case. A late alert may extend a burst or bridge two, so each batch
    only appends its own bursts and :func:`read_bursts` merges them on read.
    """
    stream_df = Warehouse(spark, source).stream("screened_txns", files_per_batch)
    alerts = drop_nulls(stream_df, "client_id", "txn_ts").where("is_alert")
    output = output or scratch_folder(spark, "bursts")
    table = _bursts_table(spark, output)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        if table.last_label() != label:
            table.append(join_bursts(aggregate_daily_bursts(batch_df)), label)
        table.compact()

    run_stream(alerts, write_batch, output, every)
    return read_bursts(spark, output)


def read_bursts(spark: SparkSession, output: str) -> DataFrame:
    """Read the current bursts from the ``output`` of :func:`stream_alert_bursts`."""
    return _bursts_table(spark, output).read()


def aggregate_daily_bursts(alerts: DataFrame) -> DataFrame:
    """Pre-aggregate by client and day to limit skew. Same-day alerts always share a burst."""
    by_client_day = alerts.groupBy("client_id", utc_day("txn_ts").alias("txn_day"))
    return by_client_day.agg(
        *_burst_bounds("txn_ts", "txn_ts"), *aggregate_measures(*_MEASURES)
    ).drop("txn_day")


def join_bursts(pieces: DataFrame) -> DataFrame:
    """Merge each client's partial bursts that overlap or are at most the session gap apart."""
    window = Window.partitionBy("client_id").orderBy("first_alert")
    prev_max_end = F.max("last_alert").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "pause", unix_micros("first_alert") - unix_micros(prev_max_end)
        )
        .withColumn("burst", count_if(col("pause") > _SESSION_GAP_MICROS).over(window))
        .groupBy("client_id", "burst")
        .agg(*_burst_bounds("first_alert", "last_alert"), *roll_up_measures(*_MEASURES))
        .drop("burst")
    )


def _bursts_table(spark: SparkSession, output: str) -> StoredTable:
    return StoredTable(spark, f"{output}/table", schema=BURST_SCHEMA, merge=join_bursts)


def _burst_bounds(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("first_alert"), F.max(end_col).alias("last_alert")]
