"""Payment eligibility filters and client tier lookups for reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, size

from tallywatch import policy
from tallywatch.functions import ColumnOrName
from tallywatch.functions.labels import detailed_tier, reporting_tier
from tallywatch.functions.measures import roll_up_measures, aggregate_measures
from tallywatch.functions.rules import parse_fired_rules
from tallywatch.operators.joins import fits_broadcast, lookup_join, salted_lookup_join


def has_monitored_type() -> Column:
    """Return whether a payment's type is monitored, or null if the type is null."""
    return col("txn_type").isin(*policy.MONITORED_TYPES)


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using a filter that supports pushdown."""
    return df.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def filter_monitored(payments: DataFrame) -> DataFrame:
    """Return payments with a monitored type and a non-null amount."""
    return drop_nulls(payments, "amount_usd").where(has_monitored_type())


def lacks_account(excluded: DataFrame) -> Column:
    """Return whether ``account_id`` is null and ``excluded`` has at least one test account."""
    return col("account_id").isNull() & drop_nulls(excluded, "account_id").exists()


def exclude_accounts(totals: DataFrame, excluded: DataFrame) -> DataFrame:
    """Keep the per-account totals that are known not to belong to a test account.

    Follows SQL ``NOT IN`` semantics without the broadcast that Spark forces for it at any size.
    """
    return lookup_join(
        totals.where(~lacks_account(excluded)), excluded, "account_id", "left_anti"
    )


def filter_eligible(
    payments: DataFrame, excluded: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Return payments eligible for reports: monitored, with an amount and not on a test account.

    When filtering several subsets of a table, pass the table as ``like`` to detect hot keys once.
    """
    candidates = filter_monitored(payments).where(~lacks_account(excluded))
    return salted_lookup_join(candidates, excluded, "account_id", "left_anti", like)


def filter_eligible_with_tiers(
    payments: DataFrame,
    excluded: DataFrame,
    segments: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return eligible payments with their client's ``segment``, ``detailed_tier`` and ``tier``."""
    like = payments if like is None else like
    eligible = filter_eligible(payments, excluded, like)
    return with_tiers(
        salted_lookup_join(
            eligible, deduplicate_client_segments(segments), "client_id", like=like
        )
    )


def explode_alert_rules(payments: DataFrame) -> DataFrame:
    """Explode alerts into one row per fired ``rule_id``. ``is_sole`` flags single-rule alerts."""
    alerts = payments.where("is_alert AND rule_key IS NOT NULL").withColumn(
        "rules", parse_fired_rules()
    )
    # A plain explode makes Spark infer a filter that parses each rule key again during the scan.
    rule_id = explode_outer("rules").alias("rule_id")
    exploded = alerts.select("*", (size("rules") == 1).alias("is_sole"), rule_id)
    return drop_nulls(exploded, "rule_id")


def deduplicate_client_segments(segments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Keep each client's maximum ``segment`` in byte order, e.g. ``T2 SME`` over ``Enterprise``."""
    records = drop_nulls(segments, "client_id")
    return records.groupBy("client_id").agg(
        F.max("segment").alias("segment"), *extra_aggs
    )


def join_client_tiers(totals: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``segment``, ``detailed_tier`` and reporting ``tier`` to per-client totals."""
    return with_tiers(
        lookup_join(totals, deduplicate_client_segments(segments), "client_id")
    )


def with_tiers(df: DataFrame) -> DataFrame:
    """Add ``detailed_tier`` and ``tier`` columns derived from ``segment``."""
    df = df.withColumn("detailed_tier", detailed_tier("segment"))
    return df.withColumn("tier", reporting_tier("detailed_tier"))


def aggregate_eligible(
    payments: DataFrame,
    excluded: DataFrame,
    keys: Sequence[ColumnOrName],
    measures: Sequence[str],
    segments: DataFrame | None = None,
    tier: str = "tier",
) -> DataFrame:
    """Aggregate eligible payments by ``keys``, plus the ``tier`` column if ``segments`` is given.

    If the lookup tables can be broadcast, they are joined first and no raw payments are shuffled.
    Otherwise, payments are pre-aggregated by account and client. The joins then shuffle only these
    partial aggregates, in which a hot account or client is already reduced to a few rows.
    """
    by_tier = segments is not None
    df = filter_monitored(payments)
    aggregates = aggregate_measures(*measures)
    if not fits_broadcast(excluded) or (by_tier and not fits_broadcast(segments)):
        key_names = df.select(*keys).columns
        join_keys = ["account_id", "client_id"] if by_tier else ["account_id"]
        df = df.groupBy(*keys, *(key for key in join_keys if key not in key_names)).agg(
            *aggregates
        )
        keys = key_names
        aggregates = roll_up_measures(*measures)
    df = exclude_accounts(df, excluded)
    if by_tier:
        df = join_client_tiers(df, segments)
        keys = [*keys, tier]
    return df.groupBy(*keys).agg(*aggregates)
