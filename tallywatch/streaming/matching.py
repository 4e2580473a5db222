"""Streaming job that joins rule hits to their payments."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    unix_micros,
    when,
)

from tallywatch.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    period_start,
    utc_day,
)
from tallywatch.functions.numbers import floor_div
from tallywatch.operators.evaluations import extract_rule_hits
from tallywatch.operators.joins import salted_join, salted_lookup_join, union_all
from tallywatch.operators.population import drop_nulls
from tallywatch.sources import (
    Source,
    StoredTable,
    Warehouse,
    materialize,
    scratch_folder,
)
from tallywatch.streaming.runner import enforce_partition_layout, run_stream

MATCH_SCHEMA = """
    eval_ts timestamp, txn_id string, rule_id string,
    txn_ts timestamp, client_id string, amount_usd decimal(18,4), ends_wait boolean
"""

_COLUMNS_BY_SIDE = {
    "hits": ("eval_ts", "txn_id", "rule_id"),
    "payments": ("txn_id", "txn_ts", "client_id", "amount_usd"),
}

# Maximum time by which a hit may follow or precede its payment, in microseconds.
_MAX_DELAY_MICROS = 168 * MICROS_PER_HOUR
_MAX_LEAD_MICROS = 60 * MICROS_PER_SECOND


def stream_hit_txn_match(
    spark: SparkSession,
    source: Source,
    *,
    partition_days: int = 7,
    output: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a left outer join of rule hits to payments, with nulls for hits not yet matched.

    A hit matches each payment with the same ``txn_id`` from a week before the hit to a minute after
    it. Either side may arrive first, and the table is exact after every batch.
    """
    warehouse = Warehouse(spark, source)
    output = output or scratch_folder(spark, "hit-matches")
    hits = extract_rule_hits(warehouse.stream("rule_evaluations", files_per_batch))
    payments = warehouse.stream("screened_txns", files_per_batch)
    stream_df = union_all(
        drop_nulls(hits, "eval_ts", "txn_id").select(*_COLUMNS_BY_SIDE["hits"]),
        drop_nulls(payments, "txn_ts", "txn_id").select(*_COLUMNS_BY_SIDE["payments"]),
    )
    enforce_partition_layout(spark, output, partition_days=partition_days)
    join = _LogBackedStreamJoin(spark, output, partition_days)
    run_stream(stream_df, join.add_batch, output, every)
    return read_matches(spark, output)


def read_matches(spark: SparkSession, output: str) -> DataFrame:
    """Read the current join result from the ``output`` of :func:`stream_hit_txn_match`."""
    df = _matches_table(spark, output).read()
    initially_unmatched = df.where("txn_ts IS NULL")
    late_matches = df.where("ends_wait")
    unmatched = salted_lookup_join(
        initially_unmatched, late_matches, ["eval_ts", "txn_id"], "left_anti"
    )
    return union_all(unmatched, df.where("txn_ts IS NOT NULL")).drop("ends_wait")


def _matches_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of matches and unmatched hits. ``ends_wait`` rows supersede the latter."""
    return StoredTable(spark, f"{output}/table", schema=MATCH_SCHEMA)


class _LogBackedStreamJoin:
    """A stream-stream outer join. Spark's built-in one needs a watermark and would drop late rows.

    Both sides are appended to a log partitioned by period. A batch's hits are joined to all
    payments in the match window, and its payments only to hits from earlier batches, so each match
    is emitted exactly once. Matches are immutable, so the output is append-only.
    """

    def __init__(self, spark: SparkSession, output: str, partition_days: int):
        side = when(col("eval_ts").isNotNull(), "hits").otherwise("payments")
        period = period_start(
            utc_day(coalesce("eval_ts", "txn_ts")), days=partition_days
        )
        partition_key = concat_ws("_", side, period)
        self._log = StoredTable(
            spark, f"{output}/arrivals", partition_key, rebalance=False
        )
        self._reach = timedelta(days=partition_days, microseconds=_MAX_DELAY_MICROS)
        self._matches = _matches_table(spark, output)

    def add_batch(self, batch_df: DataFrame, label: str) -> None:
        if self._matches.last_label() == label:
            return
        if self._log.last_label() != label:
            self._log.append(batch_df, label)

        new_hits = self._new("hits")
        new_payments = self._new("payments")
        matches = _join_hits_to_payments(
            new_hits, union_all(new_payments, self._earlier("payments", near="hits"))
        )
        late_matches = _join_hits_to_payments(
            self._earlier("hits", near="payments"), new_payments
        )
        matches = materialize(matches, "pairs")
        unmatched = salted_lookup_join(
            new_hits, matches, ["eval_ts", "txn_id"], "left_anti"
        )
        result_df = union_all(
            unmatched, matches, late_matches.withColumn("ends_wait", lit(True))
        )
        self._matches.append(result_df, label)
        self._matches.compact()
        self._log.compact()

    def _new(self, side: str) -> DataFrame:
        return self._log.read_last_write(self._periods(side)).select(
            *_COLUMNS_BY_SIDE[side]
        )

    def _earlier(self, side: str, near: str) -> DataFrame:
        """Read earlier ``side`` rows, pruned to partitions that new ``near`` rows could match."""
        new_periods = self._periods(near, self._log.last_partitions()).values()
        partitions = [
            name
            for name, start in self._periods(side).items()
            if any(abs(start - new_start) < self._reach for new_start in new_periods)
        ]
        return self._log.read_earlier_writes(partitions).select(*_COLUMNS_BY_SIDE[side])

    def _periods(
        self, side: str, partitions: list[str] | None = None
    ) -> dict[str, date]:
        prefix = f"{side}_"
        return {
            name: date.fromisoformat(name.removeprefix(prefix))
            for name in (self._log.partitions() if partitions is None else partitions)
            if name.startswith(prefix)
        }


def _join_hits_to_payments(hits: DataFrame, payments: DataFrame) -> DataFrame:
    """Join each hit to every matching payment with a bucketed range join.

    The join key includes a time bucket as wide as the match window. Each hit probes the two buckets
    that its window overlaps, so an ID reused for months does not collapse into a single join key.
    """
    bucket_micros = _MAX_DELAY_MICROS + _MAX_LEAD_MICROS
    hit_at = unix_micros("eval_ts")
    paid_at = unix_micros("txn_ts")
    first_bucket = floor_div(hit_at - _MAX_DELAY_MICROS, bucket_micros)
    bucketed_hits = hits.withColumn(
        "block", explode(array(first_bucket, first_bucket + 1))
    )
    bucketed_payments = payments.withColumn("block", floor_div(paid_at, bucket_micros))
    candidates = salted_join(
        bucketed_hits, bucketed_payments, ["txn_id", "block"]
    ).drop("block")
    return candidates.where(
        (hit_at - paid_at).between(-_MAX_LEAD_MICROS, _MAX_DELAY_MICROS)
    )
