"""Mine candidate screening rules from undetected fraud."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    col,
    get,
    greatest,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)

from tallywatch.functions.dates import start_of_day
from tallywatch.functions.measures import roll_up_measures, aggregate_measures
from tallywatch.functions.numbers import pct
from tallywatch.operators.itemsets import extend_itemsets, singleton_itemsets
from tallywatch.operators.joins import union_all
from tallywatch.operators.population import filter_eligible_with_tiers, drop_nulls
from tallywatch.plans.models.scoring import DEFAULT_SCORE_FROM
from tallywatch.plans.models.traits import payment_features
from tallywatch.sources import Source, Warehouse, materialize

# Z-score for a 95% confidence interval.
_CONFIDENCE_Z = 1.96

# Minimum fraud count and minimum lift over the base fraud rate for a rule to qualify.
_MIN_FRAUDS = 2
_MIN_LIFT = 2


def missed_fraud_rule_mining(
    spark: SparkSession,
    source: Source,
    *,
    holdout_from: date = DEFAULT_SCORE_FROM,
    rules: int = 10,
    max_conditions: int = 3,
    alert_budget_pct: float = 5.0,
) -> DataFrame:
    """Propose up to ``rules`` short rules that would have caught fraud which raised no alert.

    A rule is a conjunction such as ``type=DEPOSIT AND hours=00-06``. Rules are selected greedily
    on unalerted payments before ``holdout_from``, each maximising the precision lower bound on
    payments not covered by earlier rules. Together they alert on at most ``alert_budget_pct`` of
    the training payments.

    Each rule's metrics count only its incremental matches, so they can be summed across rules.
    The ``holdout_`` metrics use the later payments and show whether the rule generalises.
    """
    counts_df = _count_by_features(Warehouse(spark, source), holdout_from)
    train_df = counts_df.where("NOT is_holdout")
    txns, frauds = train_df.agg(*roll_up_measures("txns", "frauds")).fillna(0).first()
    min_precision = _MIN_LIFT * frauds / max(txns, 1)
    meets_thresholds = col("frauds") >= greatest(
        lit(_MIN_FRAUDS), col("txns") * min_precision
    )
    sort_keys = [-_precision_lower_bound(), size("combination"), "combination"]

    conjunctions_df = _explode_conjunctions(train_df, max_conditions)
    selected_rules = []
    remaining_budget = txns * alert_budget_pct / 100
    for _ in range(rules):
        best_rule = (
            conjunctions_df.where(_first_matching_rule(selected_rules) == 0)
            .groupBy("combination")
            .agg(*roll_up_measures("txns", "frauds"))
            .where(meets_thresholds & (col("txns") <= remaining_budget))
            .orderBy(*sort_keys)
            .first()
        )
        if best_rule is None:
            break
        selected_rules.append(best_rule.combination)
        remaining_budget -= best_rule.txns
    return _build_report(counts_df, selected_rules)


def _count_by_features(warehouse: Warehouse, holdout_from: date) -> DataFrame:
    """Count unalerted payments by feature set, so the search scans only a few hundred rows."""
    unalerted_df = drop_nulls(warehouse.payments(), "txn_ts").where(
        "is_alert IS NOT TRUE"
    )
    is_holdout = col("txn_ts") >= start_of_day(holdout_from)
    counts_df = (
        filter_eligible_with_tiers(
            unalerted_df, warehouse.excluded_accounts, warehouse.client_segments
        )
        .groupBy(payment_features().alias("items"), is_holdout.alias("is_holdout"))
        .agg(*aggregate_measures("txns", "frauds"))
    )
    return materialize(counts_df, "trait-cells")


def _explode_conjunctions(counts_df: DataFrame, max_conditions: int) -> DataFrame:
    """Explode each feature set into one row per ``combination`` of conditions it satisfies."""
    itemsets_by_size = [singleton_itemsets(counts_df)]
    while len(itemsets_by_size) < max_conditions:
        itemsets_by_size.append(extend_itemsets(itemsets_by_size[-1]))
    return materialize(union_all(*itemsets_by_size), "conjunctions")


def _precision_lower_bound() -> Column:
    """Return the Wilson lower bound on precision, which penalises rules with low support."""
    frauds = col("frauds")
    txns = col("txns")
    z_squared = _CONFIDENCE_Z**2
    margin = _CONFIDENCE_Z * sqrt(frauds * (1 - frauds / txns) + z_squared / 4)
    return (frauds + z_squared / 2 - margin) / (txns + z_squared)


def _as_array(rules: list[list[str]]) -> Column:
    return lit(rules).cast("array<array<string>>")


def _first_matching_rule(rules: list[list[str]]) -> Column:
    """Return the 1-based index of the first rule that the row's ``items`` satisfy, or 0 if none."""
    unmet_counts = transform(
        _as_array(rules), lambda rule: size(array_except(rule, "items"))
    )
    return array_position(unmet_counts, 0).cast("int")


def _build_report(counts_df: DataFrame, rules: list[list[str]]) -> DataFrame:
    split_filters = {"": ~col("is_holdout"), "holdout_": col("is_holdout")}
    per_rule_df = counts_df.groupBy(_first_matching_rule(rules).alias("pick")).agg(
        *(
            F.sum(when(in_split, col(name)).otherwise(0)).alias(prefix + name)
            for prefix, in_split in split_filters.items()
            for name in ("frauds", "txns")
        )
    )
    # The unpartitioned window is small: one row per rule, plus one for unmatched payments.
    metrics, global_window = [], Window.partitionBy()
    for prefix in split_filters:
        frauds = col(f"{prefix}frauds")
        txns = col(f"{prefix}txns")
        total_frauds = F.sum(frauds).over(global_window)
        total_txns = F.sum(txns).over(global_window)
        metrics += [
            frauds.alias(f"{prefix}frauds_caught"),
            txns.alias(f"{prefix}extra_alerts"),
            pct(frauds, txns).alias(f"{prefix}precision_pct"),
            pct(frauds, total_frauds).alias(f"{prefix}recall_pct"),
            try_divide(pct(frauds, txns), pct(total_frauds, total_txns)).alias(
                f"{prefix}lift"
            ),
        ]
    rule = array_join(get(_as_array(rules), col("pick") - 1), " AND ")
    return (
        per_rule_df.select("pick", rule.alias("rule"), *metrics)
        .where("pick > 0")
        .orderBy("pick")
    )
