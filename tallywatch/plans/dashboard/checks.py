"""Data quality checks that must pass before the dashboard is published."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallywatch import policy
from tallywatch.functions.dates import (
    DayRange,
    get_enclosing_range,
    trailing_weeks,
    utc_day,
)
from tallywatch.operators.population import aggregate_eligible
from tallywatch.sources import Source, Warehouse

DEFAULT_CHECK_DATES = (date(2025, 11, 17), policy.DEFAULT_AS_OF, date(2027, 1, 4))


class PublishBlocked(RuntimeError):
    """Raised when a failed check prevents publishing."""


def publish_checks(
    spark: SparkSession,
    source: Source,
    *,
    report_dates: Sequence[date] = DEFAULT_CHECK_DATES,
) -> DataFrame:
    """Return the check results for each report date, and whether a refresh may publish.

    ``core_rows`` requires eligible payments in the report's range; a failure suggests a failed
    load. ``targets`` requires that curated section; a failure suggests a corrupt snapshot.
    """
    warehouse = Warehouse(spark, source)
    ranges_by_date = {as_of: trailing_weeks(as_of) for as_of in report_dates}
    daily_counts = aggregate_eligible(
        warehouse.payments(get_enclosing_range(*ranges_by_date.values())),
        warehouse.excluded_accounts,
        keys=[utc_day("txn_ts").alias("txn_day")],
        measures=["txns"],
    )
    count_exprs = [
        struct(
            lit(as_of).alias("as_of"),
            zeroifnull(
                F.sum(when(date_range.holds_day("txn_day"), daily_counts.txns))
            ).alias("core_rows"),
        )
        for as_of, date_range in ranges_by_date.items()
    ]
    targets_count = (
        filter_valid_targets(warehouse.previous_snapshot).agg(count("*")).scalar()
    )
    observed_counts = daily_counts.agg(array(*count_exprs).alias("dates")).select(
        inline("dates"), targets_count.alias("targets")
    )
    checks = observed_counts.withColumn(
        "may_publish", least("core_rows", "targets") > 0
    ).unpivot(
        ["as_of", "may_publish"], ["core_rows", "targets"], "check_name", "observed"
    )
    passed = (col("observed") > 0).alias("passed")
    return checks.select("as_of", "check_name", "observed", passed, "may_publish")


def filter_valid_targets(snapshot: DataFrame) -> DataFrame:
    """Filter a snapshot to rows with a non-empty ``targets`` section."""
    return snapshot.where("section = 'targets' AND payload != ''")


def require_targets(previous_snapshot: DataFrame) -> None:
    """Raise :class:`PublishBlocked` if the ``targets`` section is missing or empty."""
    if filter_valid_targets(previous_snapshot).isEmpty():
        raise PublishBlocked("the previous snapshot has no targets section")


def require_core_rows(core_report: DataFrame, date_range: DayRange) -> None:
    """Raise :class:`PublishBlocked` if the weekly core report is empty."""
    if core_report.isEmpty():
        raise PublishBlocked(
            f"there are no eligible payments from {date_range.start} up to {date_range.end}"
        )
