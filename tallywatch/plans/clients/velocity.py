"""Rolling client activity metrics for each payment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit, unix_micros, zeroifnull

from tallywatch.functions.dates import MICROS_PER_HOUR
from tallywatch.functions.measures import roll_up_measures, matches_count_filter
from tallywatch.functions.numbers import MONEY_TOTAL, floor_div
from tallywatch.operators.joins import salted_lookup_join, split_heavy_keys, union_all
from tallywatch.operators.population import drop_nulls
from tallywatch.sources import Source, Warehouse, materialize

_DAY_MICROS = 24 * MICROS_PER_HOUR
_WEEK_MICROS = 7 * _DAY_MICROS

# Width of the time slices that partition a heavy client's history: ten minutes, in microseconds.
_SLICE_MICROS = MICROS_PER_HOUR // 6

_WEIGHT_COLUMNS = ("txns", "amount_usd", "alerts")
_METRIC_COLUMNS = ("txns_24h", "amount_24h", "alerts_7d", "previous_ts")


def client_velocity(
    spark: SparkSession, source: Source, *, max_rows_per_task: int = 200_000
) -> DataFrame:
    """Compute the client's trailing activity at each payment, for tuning velocity rules.

    ``txns_24h`` and ``amount_24h`` cover the 24 hours up to and including the payment's timestamp.
    ``alerts_7d`` and ``previous_ts`` use only strictly earlier rows. Clients with more than
    ``max_rows_per_task`` payments use an equivalent plan that distributes their rows across tasks.
    """
    payments = drop_nulls(
        Warehouse(spark, source).payments(), "client_id", "txn_ts"
    ).select(
        "txn_id",
        "client_id",
        "txn_ts",
        unix_micros("txn_ts").alias("at"),
        lit(1).alias("txns"),
        "amount_usd",
        matches_count_filter("alerts").cast("int").alias("alerts"),
    )
    light, heavy = split_heavy_keys(payments, "client_id", max_rows_per_task)
    result = _compute_velocity_windowed(light)
    if heavy is not None:
        result = union_all(
            result, _compute_velocity_for_heavy_keys(heavy, max_rows_per_task)
        )
    result = result.withColumn("amount_24h", col("amount_24h").cast(MONEY_TOTAL))
    return result.select("txn_id", "client_id", "txn_ts", *_METRIC_COLUMNS)


def _compute_velocity_windowed(payments: DataFrame) -> DataFrame:
    """Compute rolling sums as differences of cumulative sums.

    This avoids a sliding window frame, which Spark would re-aggregate for every row.
    """
    client_window = Window.partitionBy("client_id").orderBy("at")

    def rolling_sum(column: str, start_exclusive: int, end_inclusive: int) -> Column:
        return _cumulative_sum(column, client_window, end_inclusive) - _cumulative_sum(
            column, client_window, start_exclusive
        )

    return payments.withColumns(
        {
            "txns_24h": rolling_sum("txns", -_DAY_MICROS, 0),
            "amount_24h": rolling_sum("amount_usd", -_DAY_MICROS, 0),
            "alerts_7d": rolling_sum("alerts", -_WEEK_MICROS - 1, -1),
            "previous_ts": F.max("txn_ts").over(_cumulative_window(client_window, -1)),
        }
    )


def _compute_velocity_for_heavy_keys(payments: DataFrame, max_rows: int) -> DataFrame:
    """Compute velocity metrics for heavy clients, handling timestamp skew.

    Time slices cannot split rows that share a timestamp, so each heavy client-timestamp key is
    pre-aggregated into one weighted row and its metrics are joined back.
    """
    light, heavy = split_heavy_keys(payments, ["client_id", "at"], max_rows)
    if heavy is None:
        return _compute_velocity_by_slice(light)
    heavy_totals = heavy.groupBy("client_id", "at", "txn_ts").agg(
        *roll_up_measures(*_WEIGHT_COLUMNS)
    )
    velocity = _compute_velocity_by_slice(union_all(light, heavy_totals)).withColumn(
        "stands_in", col("txns") > 1
    )
    velocity = materialize(velocity.drop("slice", *_WEIGHT_COLUMNS), "velocity")
    heavy_metrics = materialize(
        velocity.where("stands_in").select("client_id", "at", *_METRIC_COLUMNS),
        "instants",
    )
    heavy = salted_lookup_join(heavy, heavy_metrics, ["client_id", "at"])
    return union_all(velocity.where("NOT stands_in"), heavy)


def _compute_velocity_by_slice(payments: DataFrame) -> DataFrame:
    """Compute velocity metrics partitioned by client and time slice.

    Adding a negative event when a payment leaves a window turns rolling sums into cumulative sums.
    Each slice is summed independently, starting from a carry-forward row (null ``at``) that holds
    the totals of all earlier slices.
    """
    events = payments.selectExpr(
        "client_id",
        f"""stack(3,
            at,           txns,  amount_usd,  alerts,  txn_ts, txn_id,
            at + {_DAY_MICROS},  -txns, -amount_usd, NULL,    NULL,   NULL,
            at + {_WEEK_MICROS}, NULL,  NULL,        -alerts, NULL,   NULL
        ) AS (at, txns, amount_usd, alerts, txn_ts, txn_id)""",
    )
    events = events.where("txns != 0 OR alerts != 0")
    events = events.withColumn("slice", floor_div(col("at"), _SLICE_MICROS))

    prior_slices_window = _cumulative_window(
        Window.partitionBy("client_id").orderBy("slice"), -1
    )
    carry_forward = events.groupBy("client_id", "slice").agg(
        *(
            F.sum(F.sum(column)).over(prior_slices_window).alias(column)
            for column in _WEIGHT_COLUMNS
        ),
        F.max(F.max("txn_ts")).over(prior_slices_window).alias("txn_ts"),
    )
    slice_window = Window.partitionBy("client_id", "slice").orderBy(
        asc_nulls_first("at")
    )
    metrics = {
        "txns_24h": _cumulative_sum("txns", slice_window, 0),
        "amount_24h": _cumulative_sum("amount_usd", slice_window, 0),
        "alerts_7d": _cumulative_sum("alerts", slice_window, -1),
        "previous_ts": F.max("txn_ts").over(_cumulative_window(slice_window, -1)),
    }
    return drop_nulls(
        union_all(events, carry_forward).withColumns(metrics), "at", "txn_ts"
    )


def _cumulative_window(ordered_window: WindowSpec, offset: int) -> WindowSpec:
    return ordered_window.rangeBetween(Window.unboundedPreceding, offset)


def _cumulative_sum(column: str, ordered_window: WindowSpec, offset: int) -> Column:
    return zeroifnull(F.sum(column).over(_cumulative_window(ordered_window, offset)))
