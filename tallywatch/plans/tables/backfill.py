"""Point-in-time backfill of historical weekly reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lit

from tallywatch import policy
from tallywatch.functions.dates import (
    get_week_start_date,
    get_enclosing_range,
    trailing_weeks,
    week_start,
)
from tallywatch.functions.measures import roll_up_measures
from tallywatch.functions.numbers import round_to_dollars
from tallywatch.operators.population import aggregate_eligible
from tallywatch.sources import Source, StoredTable, Warehouse, scratch_folder

DEFAULT_LAST_MONDAY = get_week_start_date(policy.DEFAULT_AS_OF)
DEFAULT_FIRST_MONDAY = DEFAULT_LAST_MONDAY - timedelta(weeks=27)

_COUNT_COLUMNS = ("txns", "alerts", "rfis", "rejects", "adj_alerts")


def weekly_report_backfill(
    spark: SparkSession,
    source: Source,
    *,
    first: date = DEFAULT_FIRST_MONDAY,
    last: date = DEFAULT_LAST_MONDAY,
    replace: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Write one partition of weekly totals for each Monday from ``first`` to ``last``.

    Each report includes only rows loaded before its date. Partitions already in ``output`` are
    skipped, so a rerun fills in the missing ones. Set ``replace`` to recompute them.
    """
    report_dates = _mondays(first, last)
    table = StoredTable(
        spark, output or scratch_folder(spark, "backfill"), col("as_of")
    )
    completed_partitions = [] if replace else table.partitions()
    pending = [
        as_of for as_of in report_dates if as_of.isoformat() not in completed_partitions
    ]
    if pending:
        reports = _build_reports(Warehouse(spark, source), pending)
        table.replace_partitions(
            reports, map(date.isoformat, pending), label=str(pending[-1])
        )
    return table.read(map(date.isoformat, report_dates))


def _mondays(first: date, last: date) -> list[date]:
    if first.weekday() != 0 or last < first:
        raise ValueError(
            f"report dates must run forward from a Monday, not {first} to {last}"
        )
    return [
        first + timedelta(days=days) for days in range(0, (last - first).days + 1, 7)
    ]


def _build_reports(warehouse: Warehouse, report_dates: list[date]) -> DataFrame:
    """Build all reports in one scan by pre-aggregating on payment week and load week."""
    weekly_totals = aggregate_eligible(
        warehouse.payments(get_enclosing_range(*map(trailing_weeks, report_dates))),
        warehouse.excluded_accounts,
        keys=[week_start("txn_ts"), week_start("loaded_at").alias("load_week")],
        measures=[*_COUNT_COLUMNS, "total_amt"],
    )
    in_range = datediff("as_of", "week_start").between(7, 7 * policy.TRAILING_WEEKS)
    was_loaded = col("load_week").isNull() | (col("load_week") < col("as_of"))
    return (
        weekly_totals.withColumn("as_of", explode(lit(report_dates)))
        .where(in_range & was_loaded)
        .groupBy("as_of", "week_start")
        .agg(
            *roll_up_measures(*_COUNT_COLUMNS),
            round_to_dollars(F.sum("total_amt")).alias("total_amt"),
        )
    )
