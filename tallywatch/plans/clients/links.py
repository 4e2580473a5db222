"""Graph analysis of clients linked by shared payment accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tallywatch.functions.measures import IS_FRAUD, aggregate_measures
from tallywatch.operators.graph import (
    MAX_LINKS_PER_TASK,
    connected_components,
    find_nearest_origin,
)
from tallywatch.operators.joins import lookup_join
from tallywatch.operators.population import drop_nulls
from tallywatch.sources import Source, Warehouse, materialize


def linked_client_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group clients by connected component so alerts and fraud can be reviewed per group.

    Links are transitive, with no depth limit. The group id is the group's smallest client id.
    """
    warehouse = Warehouse(spark, source)
    payments = drop_nulls(warehouse.payments(), "client_id")
    clients = payments.groupBy("client_id").agg(*aggregate_measures("alerts", "frauds"))
    members = lookup_join(
        clients, connected_components(build_account_links(warehouse)), "client_id"
    )
    members = members.withColumn("component", coalesce("component", "client_id"))
    members = materialize(members, "group-members")
    groups = members.groupBy("component").agg(
        F.min("client_id").alias("group_id"),
        count("*").alias("group_clients"),
        F.sum("alerts").alias("group_alerts"),
        F.sum("frauds").alias("group_frauds"),
    )
    return lookup_join(
        members.select("client_id", "component"), groups, "component"
    ).drop("component")


def fraud_link_distance(
    spark: SparkSession, source: Source, *, max_links_per_task: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Compute each client's shortest-path distance to a client with confirmed fraud.

    Unreachable clients are omitted. ``max_links_per_task`` controls how the search is
    distributed and does not affect the result.
    """
    warehouse = Warehouse(spark, source)
    fraud_payments = drop_nulls(warehouse.payments(), "client_id").where(IS_FRAUD)
    fraud_clients = materialize(
        fraud_payments.select("client_id").distinct(), "fraud-clients"
    )
    distances = find_nearest_origin(
        build_account_links(warehouse), fraud_clients, max_links_per_task
    )
    return distances.withColumnRenamed("origin", "nearest_fraud_client")


def build_account_links(warehouse: Warehouse) -> DataFrame:
    """Return the distinct client-account pairs in the payments, excluding test accounts."""
    payments = drop_nulls(warehouse.payments(), "client_id", "account_id")
    links = payments.select("client_id", "account_id").distinct()
    return materialize(
        lookup_join(links, warehouse.excluded_accounts, "account_id", "left_anti"),
        "links",
    )
