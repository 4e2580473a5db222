"""Daily rollup tables, maintained by full or incremental refresh."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from tallywatch import policy
from tallywatch.functions.dates import start_of_day, get_week_start_date, utc_day
from tallywatch.functions.measures import roll_up_measures
from tallywatch.operators.joins import lookup_join
from tallywatch.operators.population import drop_nulls, aggregate_eligible
from tallywatch.operators.rollup import build_daily_rollup
from tallywatch.sources import (
    Source,
    StoredTable,
    Warehouse,
    materialize,
    scratch_folder,
    temporary_tables,
)

_MONDAYS = [
    get_week_start_date(policy.DEFAULT_AS_OF) - timedelta(weeks=weeks_ago)
    for weeks_ago in (2, 1, 0)
]

# Simulate a weekly schedule: three loads, a catch-up load, and a late retry of the third load.
DEFAULT_CUTOFFS = (*_MONDAYS, date.max, _MONDAYS[-1])


def daily_outcome_rollup(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write unrounded outcomes by day, detailed tier and band, overwriting the table.

    All four of the dashboard's payment reports can be derived from this table for any report date.
    """
    table = StoredTable(spark, output or scratch_folder(spark, "daily-rollup"))
    table.replace(build_daily_rollup(Warehouse(spark, source)))
    return table.read()


def incremental_rollup_refresh(
    spark: SparkSession,
    source: Source,
    *,
    cutoffs: Sequence[date] = DEFAULT_CUTOFFS,
    output: str | None = None,
) -> DataFrame:
    """Merge new and late-arriving rows into the stored daily totals and return the totals.

    Each cutoff defines one load: the unmerged rows that reached the warehouse before it. Scheduled
    runs pass their run date, and ``date.max`` includes all available rows. Repeating a cutoff is a
    no-op unless more rows have arrived.
    """
    warehouse = Warehouse(spark, source)
    rollup = IncrementalRollup(
        spark, output or scratch_folder(spark, "incremental-rollup")
    )
    for cutoff in cutoffs:
        rollup.merge(warehouse.payments(), warehouse.excluded_accounts, cutoff)
    return rollup.read()


class IncrementalRollup:
    """Totals of eligible payments by day and type, with each load merged exactly once.

    Distinct client counts are not additive across loads, so a second table stores each load's
    per-client totals and flags a client's first payment for each day and type. It also tracks a
    watermark (the latest load time merged) and the source row count up to that watermark.

    If that count grows because rows arrive with a null or backdated load time, the next load is
    the delta between the source and the stored totals. If it shrinks, the source no longer
    matches what was merged and an error is raised.
    """

    _KEYS = ("txn_day", "txn_type")
    _MEASURES = ("txns", "alerts", "rfis", "rejects", "clients", "amount_usd")
    _ADDITIVE = tuple(name for name in _MEASURES if name != "clients")

    def __init__(self, spark: SparkSession, path: str):
        month = trunc("txn_day", "month")
        self._by_client = StoredTable(spark, f"{path}/by_client", month)
        self._totals = StoredTable(spark, f"{path}/totals", month)

    def read(self) -> DataFrame:
        """Return the current totals, with the zero-based ``last_load`` that updated each row."""
        return self._totals.read()

    def merge(
        self, payments: DataFrame, excluded_accounts: DataFrame, cutoff: date
    ) -> None:
        """Merge unprocessed rows loaded before ``cutoff`` into the affected daily totals."""
        self._update_totals()
        progress = self._by_client.progress() or {
            "cutoff": "",
            "through": None,
            "count": 0,
        }
        loaded_at = col("loaded_at")
        is_new = loaded_at.isNotNull()
        if progress["through"] is not None:
            is_new &= loaded_at > timestamp_micros(lit(progress["through"]))
        in_batch = (
            is_new
            if cutoff == date.max
            else is_new & (loaded_at < start_of_day(cutoff))
        )
        max_loaded_at = F.max(when(in_batch, unix_micros(loaded_at)))
        old_count, batch_count, watermark = payments.agg(
            count_if(~is_new), count_if(in_batch), max_loaded_at
        ).first()
        if old_count < progress["count"]:
            raise ValueError(
                f"the source has lost {progress['count'] - old_count} rows that were merged"
            )
        if (
            old_count + batch_count == progress["count"]
            and cutoff.isoformat() <= progress["cutoff"]
        ):
            return

        with temporary_tables(payments.sparkSession):
            if old_count == progress["count"]:
                delta = self._sums(payments.where(in_batch), excluded_accounts)
            else:
                delta = self._not_recorded(
                    self._sums(payments.where(~is_new | in_batch), excluded_accounts)
                )
            self._by_client.append(
                self._with_new_clients(delta),
                f"load-{self._by_client.writes()}",
                cutoff=max(cutoff.isoformat(), progress["cutoff"]),
                through=watermark if batch_count else progress["through"],
                count=old_count + batch_count,
            )
        self._update_totals()

    def _sums(self, payments: DataFrame, excluded_accounts: DataFrame) -> DataFrame:
        dated_txns = drop_nulls(payments, "txn_ts").withColumn(
            "txn_day", utc_day("txn_ts")
        )
        return aggregate_eligible(
            dated_txns, excluded_accounts, [*self._KEYS, "client_id"], self._ADDITIVE
        )

    def _not_recorded(self, totals: DataFrame) -> DataFrame:
        if not self._by_client.writes():
            return totals
        negated_history = self._by_client.read().withColumns(
            {c: -col(c) for c in self._ADDITIVE}
        )
        grouped = totals.unionByName(negated_history.select(totals.columns)).groupBy(
            *self._KEYS, "client_id"
        )
        return grouped.agg(*roll_up_measures(*self._ADDITIVE)).where("txns > 0")

    def _with_new_clients(self, delta: DataFrame) -> DataFrame:
        keys = [*self._KEYS, "client_id"]
        load_index = self._by_client.writes()
        is_new_client = col("client_id").isNotNull()
        if load_index > 0:
            # Filter history to this load's keys first, so a small load avoids shuffling it.
            delta = materialize(delta, "load")
            history = self._by_client.read(self._by_client.partitions_of(delta))
            existing_clients = lookup_join(
                history.where("clients = 1"), delta.select(*keys), keys, "left_semi"
            )
            delta = lookup_join(
                delta, existing_clients.select(*keys, lit(True).alias("counted")), keys
            )
            is_new_client &= col("counted").isNull()
        new_columns = {
            "clients": is_new_client.cast("bigint"),
            "last_load": lit(load_index),
        }
        return delta.withColumns(new_columns).select(
            *keys, *self._MEASURES, "last_load"
        )

    def _update_totals(self) -> None:
        """Apply the last recorded load to the totals if missing, e.g. after an interrupted run."""
        latest_label = self._by_client.last_label()
        applied_label = self._totals.last_label()
        if latest_label == applied_label:
            return
        months = self._by_client.last_partitions()
        subtotals = self._by_client.read_last_write(months).drop("client_id")
        if applied_label is not None:
            subtotals = subtotals.unionByName(self._totals.read(months))
        merged = subtotals.groupBy(*self._KEYS).agg(
            *roll_up_measures(*self._MEASURES), F.max("last_load").alias("last_load")
        )
        self._totals.replace_partitions(merged, months, latest_label)
