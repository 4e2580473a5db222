"""The rollup of additive outcome measures that feeds all payment reports on the dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallywatch.functions.dates import (
    DayRange,
    date_bucket_start,
    get_enclosing_range,
    utc_day,
)
from tallywatch.functions.labels import amount_band
from tallywatch.operators.population import drop_nulls, aggregate_eligible
from tallywatch.sources import Warehouse

ROLLUP_MEASURES = (
    "txns",
    "alerts",
    "rfis",
    "rejects",
    "adj_alerts",
    "actioned",
    "fraud_txns",
    "total_amt",
    "reject_amt",
    "fraud_amt",
)


def build_daily_rollup(warehouse: Warehouse) -> DataFrame:
    """Aggregate all timestamped, eligible payments by day, detailed tier and band, unrounded."""
    return _build_rollup(
        warehouse, drop_nulls(warehouse.payments(), "txn_ts"), utc_day("txn_ts")
    )


def build_rollup_for_ranges(warehouse: Warehouse, *ranges: DayRange) -> DataFrame:
    """Build the coarsest rollup that supports weekly reports for each of ``ranges``, in one scan.

    Days are bucketed by week, with weeks split at range boundaries; ``txn_day`` is the first day
    of each bucket. Filtering the rollup to any of the ranges is therefore exact.
    """
    return _build_rollup(
        warehouse,
        warehouse.payments(get_enclosing_range(*ranges)),
        date_bucket_start("txn_ts", *ranges),
    )


def filter_rollup_to_range(rollup: DataFrame, date_range: DayRange) -> DataFrame:
    """Return the rollup rows whose ``txn_day`` is within ``date_range``."""
    return rollup.where(date_range.holds_day("txn_day"))


def _build_rollup(warehouse: Warehouse, payments: DataFrame, day: Column) -> DataFrame:
    totals = aggregate_eligible(
        payments,
        warehouse.excluded_accounts,
        keys=[day.alias("txn_day"), amount_band()],
        measures=ROLLUP_MEASURES,
        segments=warehouse.client_segments,
        tier="detailed_tier",
    )
    return totals.select(
        "txn_day", col("detailed_tier").alias("tier"), "band", *ROLLUP_MEASURES
    )
