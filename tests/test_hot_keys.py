"""Plans for hot keys, large groups and long chains return the same results as the default plans."""

from collections import defaultdict
from itertools import accumulate
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tallywatch import jobs
from tallywatch.definitions import get_job_sql
from tallywatch.operators import graph
from tallywatch.operators.joins import lookup_join, salted_join, salted_lookup_join
from tallywatch.operators.ranking import with_running_totals
from tests.builders import accounts, alert, payment
from tests.compare import assert_matches_sql, rows
from tests.plans import get_physical_plan


def make_client_chain(prefix: str, length: int) -> list[dict]:
    """Build payments for a chain of clients with shuffled IDs, each sharing an account with the next."""
    clients = Random(5).sample(range(length), length)
    return [
        payment(
            client_id=f"{prefix}{client}", account_id=f"{prefix}-{position + offset}"
        )
        for position, client in enumerate(clients)
        for offset in (0, 1)
    ]


def test_lookup_join_splits_skewed_partition_with_aggregated_lookup(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    ids = spark.range(90_000, numPartitions=6)
    facts = ids.selectExpr("if(id % 3 = 0, 0, id) AS key", "uuid()")
    labels = spark.range(100).groupBy(col("id").alias("key")).count()
    joined = lookup_join(facts, labels, "key")
    assert joined.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(joined)


@pytest.mark.parametrize("hot_key", ["7", "-1", "NULL"])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_distributes_hot_key_and_matches_plain_join(
    spark, configure, how, hot_key
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    facts = spark.range(6_000, numPartitions=8).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    labels = spark.range(1_000).selectExpr("id AS key", "id * 2 AS label")
    joined = salted_lookup_join(facts, labels, "key", how)
    assert rows(joined) == rows(facts.join(labels, "key", how))
    assert max(rows(joined.groupBy(spark_partition_id()).count(), "count")) < (2_000,)


@pytest.mark.parametrize("name", ["client_alert_concentration", "rule_effectiveness"])
def test_lost_shuffle_outputs_are_recomputed_deterministically(
    spark, awkward, large_scale_plans, name
):
    result = getattr(jobs, name)(spark, awkward)
    before = sorted(result.collect())
    # Simulate executor loss: Spark unregisters all shuffle outputs stored on that executor.
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result.collect()) == before


def test_lookup_join_broadcasts_only_within_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    facts = spark.range(10**9)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(facts, spark.range(10), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(facts, spark.range(10**6), "id")
    )


def test_running_totals_accumulate_across_partitions(spark, large_scale_plans):
    rng, groups = Random(1), defaultdict(list)
    for _ in range(300):
        groups[rng.choice(["hot"] * 8 + ["cold", None])].append(rng.randint(-9, 99))
    records = [
        (key, *entry) for key, values in groups.items() for entry in enumerate(values)
    ]
    totals_df = with_running_totals(
        spark.createDataFrame(
            rng.sample(records, len(records)), "key string, place int, value int"
        ),
        keys=["key"],
        order=["place"],
        total="value",
        rank=lit(1),
    )
    assert set(rows(totals_df)) == {
        (key, position, value, total, position + 1, sum(values), len(values))
        for key, values in groups.items()
        for position, (value, total) in enumerate(zip(values, accumulate(values)))
    }


@pytest.mark.parametrize(
    ("name", "limit"),
    [("client_velocity", 25), ("client_velocity", 3), ("client_amount_baseline", 25)],
)
def test_high_volume_client_metrics_match_sql(
    spark, awkward, large_scale_plans, name, limit
):
    result = getattr(jobs, name)(spark, awkward, max_rows_per_task=limit)
    assert assert_matches_sql(result, awkward, get_job_sql(name)) > 0


@pytest.mark.parametrize("max_rows", [20, 1000])
def test_baseline_trims_outliers_iteratively_and_keeps_constant_amounts(
    spark, warehouse, max_rows
):
    amounts = {
        "layers": [100] * 30 + [200, 10**4, 10**12],
        "flat": [0.1] * 30,
        "few": [5] * 19,
    }
    payments = [
        payment(client_id=c, amount_usd=a)
        for c, values in amounts.items()
        for a in values
    ]
    source = warehouse(screened_txns=payments)
    baselines = jobs.client_amount_baseline(spark, source, max_rows_per_task=max_rows)
    assert rows(baselines, "client_id", "txns", "kept", "rounds") == [
        ("flat", 30, 30, 0),
        ("layers", 33, 30, 3),
    ]


def test_connected_components_converge_quickly_on_long_chain(
    spark, warehouse, large_scale_plans
):
    hub_payments = [
        payment(client_id=f"crowd{i}", account_id="hub") for i in range(200)
    ]
    ignored_links = [
        alert(client_id=c, account_id=a)
        for c in ("a0", "crowd0")
        for a in ("test", None)
    ]
    payments = make_client_chain("a", 600) + hub_payments + ignored_links
    source = warehouse(screened_txns=payments, excluded_accounts=accounts("test"))
    with patch.object(graph, "_merge_nearby", wraps=graph._merge_nearby) as merge_spy:
        groups = jobs.linked_client_groups(spark, source)
    assert merge_spy.call_count <= 12
    assert set(rows(groups.drop("client_id"))) == {
        ("a0", 600, 2, 0),
        ("crowd0", 200, 2, 0),
    }


def test_fraud_link_distance_on_large_component_with_long_chain(spark, warehouse):
    hub_payments = [
        payment(client_id=f"crowd{i}", account_id="a-0") for i in range(300)
    ]
    fraud_payments = [
        payment(client_id=client, account_id=account, fraud_flag=1)
        for client, account in [("f2", "a-0"), ("f1", "a-41"), ("f3", None)]
    ]
    source = warehouse(
        screened_txns=make_client_chain("a", 120)
        + make_client_chain("clean", 200)
        + hub_payments
        + fraud_payments
    )
    with patch.object(graph, "_advance", wraps=graph._advance) as advance_spy:
        distances = jobs.fraud_link_distance(spark, source, max_links_per_task=250)
    assert 0 < advance_spy.call_count <= 8
    assert (
        assert_matches_sql(distances, source, get_job_sql("fraud_link_distance")) == 423
    )


def test_fraud_link_distance_matches_sql_using_only_joins(spark, awkward):
    distances = jobs.fraud_link_distance(spark, awkward, max_links_per_task=1)
    assert_matches_sql(distances, awkward, get_job_sql("fraud_link_distance"))


@pytest.mark.parametrize("max_rows_per_task", [5, 1_000])
def test_baseline_keeps_amounts_at_exactly_three_standard_deviations(
    spark, warehouse, max_rows_per_task
):
    payments = [
        payment(client_id=f"C{scale}", amount_usd=amount * scale)
        for scale in range(1, 41)
        for amount in [10] * 2 + [100] * 33 + [1_000] * 2
    ]
    source = warehouse(screened_txns=payments)
    baselines = jobs.client_amount_baseline(
        spark, source, max_rows_per_task=max_rows_per_task
    )
    assert rows(baselines, "kept", "rounds") == [(37, 0)] * 40


def test_salted_join_distributes_hot_keys_on_either_side(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    ids = spark.range(6_000, numPartitions=2)
    hits = ids.selectExpr("if(id % 2 = 0, 1, id) AS key", "id AS hit")
    payments = ids.selectExpr("if(id % 2 = 0, 3, id) AS key", "id AS payment")
    joined = salted_join(hits, payments, ["key"])
    assert rows(joined) == rows(hits.join(payments, "key"))
    # Without salting, a single task would produce all 3,000 rows for a hot key.
    assert max(rows(joined.groupBy("key", spark_partition_id()).count(), "count")) < (
        2_000,
    )


def test_only_shared_accounts_linked_to_fraud_are_searched(spark, warehouse):
    fraud_payment = payment(client_id="near0", account_id="own", fraud_flag=1)
    source = warehouse(
        screened_txns=[
            *make_client_chain("near", 4),
            *make_client_chain("far", 30),
            fraud_payment,
        ]
    )
    with patch.object(
        graph, "_search_within_tasks", wraps=graph._search_within_tasks
    ) as search_spy:
        assert jobs.fraud_link_distance(spark, source).count() == 4
    searched_accounts = set(rows(search_spy.call_args.args[0], "account_id"))
    assert searched_accounts == {("near-1",), ("near-2",), ("near-3",)}
