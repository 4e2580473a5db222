"""Rule redundancy analysis: pairwise overlap, frequent itemsets and greedy set cover."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_position,
    arrays_overlap,
    col,
    desc,
    explode,
    get,
    lit,
    size,
    try_divide,
    when,
)

from tallywatch import policy
from tallywatch.functions.measures import IS_FRAUD
from tallywatch.functions.numbers import pct
from tallywatch.functions.rules import parse_fired_rules
from tallywatch.operators.evaluations import extract_rule_hits
from tallywatch.operators.itemsets import (
    build_payment_baskets,
    count_distinct_baskets,
    extend_itemsets,
    singleton_itemsets,
)
from tallywatch.operators.joins import lookup_join, union_all
from tallywatch.operators.population import explode_alert_rules
from tallywatch.sources import Source, Warehouse, materialize


def rule_overlap_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Compute Jaccard similarity and containment for each pair of rules that hit the same payment.

    To avoid a self-join on hits, pairs are generated once per distinct rule set, regardless of how
    many payments or repeated evaluations share it. Every generated pair appears in the result.
    Rows are rebalanced before pairing to spread large rule sets across tasks.
    """
    singletons = singleton_itemsets(
        build_payment_baskets(extract_rule_hits(Warehouse(spark, source).evaluations()))
    )
    txn_counts = singletons.groupBy("item").agg(F.sum("weight"))
    pairs = (
        extend_itemsets(singletons.hint("rebalance"))
        .groupBy(col("combination")[0].alias("rule_a"), col("item").alias("rule_b"))
        .agg(F.sum("weight").alias("txns_both"))
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, txn_counts.toDF(f"rule_{side}", f"txns_{side}"), f"rule_{side}"
        )
    return pairs.selectExpr(
        "rule_a",
        "rule_b",
        "txns_a",
        "txns_b",
        "txns_both",
        "txns_both / (txns_a + txns_b - txns_both) AS jaccard",
        "txns_both / least(txns_a, txns_b) AS containment",
    )


def frequent_rule_sets(
    spark: SparkSession,
    source: Source,
    *,
    max_size: int = 4,
    min_alerts: int = 3,
    one_in: int = 500,
) -> DataFrame:
    """Find sets of 2 to ``max_size`` rules that often fire together, as candidates for merging.

    A set needs at least ``min_alerts`` alerts and a support of at least ``1 / one_in``. Following
    Apriori (Agrawal and Srikant, 1994), only frequent sets are extended, one rule at a time, so an
    alert with dozens of rules is never expanded into all of its subsets.
    """
    alerts = Warehouse(spark, source).payments().where("is_alert")
    baskets = count_distinct_baskets(alerts, parse_fired_rules())
    total_alerts = _total_weight(baskets)
    is_frequent = (col("alerts") >= min_alerts) & (
        col("alerts") * one_in >= total_alerts
    )
    support = try_divide("alerts", lit(total_alerts))

    singletons = singleton_itemsets(baskets)
    frequent_rules = (
        singletons.groupBy("item")
        .agg(F.sum("weight").alias("alerts"))
        .where(is_frequent)
    )
    frequent_rules = materialize(
        frequent_rules.select("item", support.alias("share")), "frequent-rules"
    )
    # "chance" is the expected support of a set if its rules fired independently.
    candidates = lookup_join(
        singletons, frequent_rules, "item", "inner"
    ).withColumnRenamed("share", "chance")
    frequent_sets = []
    for _ in range(2, max_size + 1):
        candidates = lookup_join(
            extend_itemsets(candidates), frequent_rules, "item", "inner"
        )
        candidates = candidates.withColumn("chance", col("chance") * col("share")).drop(
            "share"
        )
        itemset_counts = candidates.groupBy("combination", "chance").agg(
            F.sum("weight").alias("alerts")
        )
        frequent_sets.append(
            materialize(itemset_counts.where(is_frequent), "frequent-sets")
        )
        candidates = lookup_join(
            candidates,
            frequent_sets[-1].select("combination"),
            "combination",
            "left_semi",
        )

    return union_all(*frequent_sets).select(
        array_join("combination", ",").alias("rule_set"),
        size("combination").alias("set_size"),
        "alerts",
        support.alias("support"),
        (support / col("chance")).alias("lift"),
    )


def greedy_rule_cover(
    spark: SparkSession, source: Source, *, rules: int = policy.TOP_RULES
) -> DataFrame:
    """Greedily select up to ``rules`` rules, each covering the most fraud not yet covered.

    Payments are scanned once. Each iteration aggregates over the distinct rule sets.
    """
    frauds = Warehouse(spark, source).payments().where(IS_FRAUD)
    baskets = build_payment_baskets(explode_alert_rules(frauds))
    basket_rules = baskets.withColumn("rule_id", explode("items"))

    selected_ids, uncovered = [], basket_rules
    for _ in range(rules):
        gains = uncovered.groupBy("rule_id").agg(F.sum("weight").alias("gain"))
        best_rule = gains.orderBy(desc("gain"), "rule_id").first()
        if best_rule is None:
            break
        selected_ids.append(best_rule.rule_id)
        uncovered = basket_rules.where(~arrays_overlap("items", lit(selected_ids)))

    selected_array = lit(selected_ids).cast("array<string>")
    first_covering_rule = get(array_intersect(selected_array, "items"), 0)
    rule_coverage = basket_rules.groupBy(
        array_position(selected_array, col("rule_id")).cast("int").alias("pick"),
        "rule_id",
    ).agg(
        F.sum("weight").alias("rule_frauds"),
        F.sum(when(col("rule_id") == first_covering_rule, col("weight"))).alias(
            "new_frauds"
        ),
    )
    # The unpartitioned window is safe because it holds only one row per selected rule.
    return (
        rule_coverage.where("pick > 0")
        .withColumn("covered_frauds", F.sum("new_frauds").over(Window.orderBy("pick")))
        .withColumn("covered_pct", pct("covered_frauds", lit(_total_weight(baskets))))
    )


def _total_weight(baskets: DataFrame) -> int:
    return baskets.agg(F.sum("weight")).first()[0] or 0
