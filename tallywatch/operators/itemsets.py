"""Itemset counting, for example to find rules that fire together.

Identical baskets are deduplicated first, so cost scales with the number of distinct baskets rather
than payments. Itemsets are then extended one item at a time and can be pruned between steps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_set,
    count,
    posexplode,
    size,
    sort_array,
)

from tallywatch.sources import materialize


def count_distinct_baskets(df: DataFrame, items: Column) -> DataFrame:
    """Return each distinct, non-empty set of ``items``, sorted, and its row count as ``weight``."""
    baskets = df.groupBy(sort_array(items).alias("items")).agg(
        count("*").alias("weight")
    )
    return materialize(baskets, "baskets").where(size("items") > 0)


def build_payment_baskets(matches: DataFrame) -> DataFrame:
    """Collect all rules matched by each payment id into a basket and count the distinct baskets.

    Baskets are sets, partially aggregated before the shuffle and bounded by the number of rules.
    """
    valid_matches = matches.where("txn_id IS NOT NULL")
    payments = valid_matches.groupBy("txn_id").agg(
        collect_set("rule_id").alias("rules")
    )
    return count_distinct_baskets(payments, col("rules"))


def singleton_itemsets(baskets: DataFrame) -> DataFrame:
    """Return 1-itemsets, one row per basket and item, in the schema of :func:`extend_itemsets`."""
    empty_itemset = array().cast("array<string>")
    return extend_itemsets(
        baskets.withColumns({"combination": empty_itemset, "later_items": col("items")})
    )


def extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Extend each ``combination`` with every later ``item`` in its basket, avoiding duplicates."""
    extended = itemsets.drop("item").select(
        "*", posexplode("later_items").alias("position", "item")
    )
    return extended.withColumns(
        {
            "combination": array_append("combination", col("item")),
            "later_items": F.slice(
                "later_items", col("position") + 2, size("later_items")
            ),
        }
    ).drop("position")
