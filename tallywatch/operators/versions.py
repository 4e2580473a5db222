"""Select the effective records from the history of rule versions and payment corrections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from tallywatch import policy
from tallywatch.functions.rules import extract_action_types, requires_verification
from tallywatch.operators.population import drop_nulls


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest record for each key by ``order``, with nulls sorting lowest.

    Uses an aggregation rather than a window, so rows are reduced before the shuffle and
    ``extra_aggs`` are computed over all of a key's rows in the same pass.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("newest"), *extra_aggs
    )
    return latest.select("*", "newest.*").drop("newest")


def latest_changes(corrections: DataFrame) -> DataFrame:
    """Return the latest change for each corrected payment, including withdrawals."""
    return get_latest_records(
        drop_nulls(corrections, "txn_id"), ["txn_id"], ["change_id"]
    )


def filter_active_versions(versions: DataFrame) -> DataFrame:
    """Return the rule versions that were activated for payments."""
    is_active = (col("checkpoint") == policy.ACTIVE_CHECKPOINT) & (
        col("status") == policy.ACTIVE_STATUS
    )
    active = drop_nulls(versions, "rule_id").where(is_active)
    return active.select("profile_id", "rule_id", "created_at", "actions")


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return the latest active version per profile and rule, ignoring newer inactive versions."""
    latest = get_latest_records(
        filter_active_versions(versions),
        ["profile_id", "rule_id"],
        ["created_at", "actions"],
        count("*").alias("versions"),
    )
    return _with_action_types(latest)


def build_version_timeline(versions: DataFrame) -> DataFrame:
    """Deduplicate active versions by profile, rule and creation timestamp."""
    keys = ["profile_id", "rule_id", "created_at"]
    return _with_action_types(
        get_latest_records(filter_active_versions(versions), keys, ["actions"])
    )


def get_verification_rules(versions: DataFrame) -> DataFrame:
    """Return the rules whose current version requires verification in at least one profile."""
    rules = (
        get_current_versions(versions)
        .groupBy("rule_id")
        .agg(
            count_if("is_verification").alias("verifying_profiles"),
            count("*").alias("active_profiles"),
        )
    )
    return rules.where("verifying_profiles > 0")


def _with_action_types(versions: DataFrame) -> DataFrame:
    df = versions.withColumn("action_types", extract_action_types("actions"))
    return df.withColumn("is_verification", requires_verification("action_types"))
