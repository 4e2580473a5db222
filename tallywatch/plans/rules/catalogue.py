"""Current and historical rule versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import array_join, col, count, lag, lead, row_number

from tallywatch.operators.population import drop_nulls
from tallywatch.operators.versions import (
    get_current_versions,
    get_verification_rules,
    build_version_timeline,
)
from tallywatch.sources import Source, Warehouse


def current_rule_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current version of each rule per profile, with its action types.

    The current version is the latest active one, and ``versions`` counts the active versions. A
    null ``created_at`` sorts as oldest; ties go to the lexicographically greater actions string.
    """
    return get_current_versions(Warehouse(spark, source).rule_versions).select(
        "profile_id",
        "rule_id",
        "created_at",
        "versions",
        array_join("action_types", ",").alias("action_types"),
        "is_verification",
    )


def verification_rules(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rules that accept a payment but require a follow-up, with their profile counts.

    If a rule requires verification in any profile, all of its hits count in the hit reports.
    """
    return get_verification_rules(Warehouse(spark, source).rule_versions)


def rule_version_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build an SCD Type 2 history of each rule's action types per profile.

    ``valid_to`` is exclusive, and null for the current interval.
    """
    dated_versions = drop_nulls(Warehouse(spark, source).rule_versions, "created_at")
    version_window = Window.partitionBy("profile_id", "rule_id").orderBy("created_at")
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    versions = build_version_timeline(dated_versions).withColumns(
        {
            "types_before": lag("action_types").over(version_window),
            "from_here": count("*").over(unbounded_window)
            - row_number().over(version_window)
            + 1,
        }
    )
    return versions.where("action_types IS DISTINCT FROM types_before").select(
        "profile_id",
        "rule_id",
        col("created_at").alias("valid_from"),
        lead("created_at").over(version_window).alias("valid_to"),
        array_join("action_types", ",").alias("action_types"),
        (col("from_here") - lead("from_here", default=0).over(version_window)).alias(
            "versions"
        ),
    )
