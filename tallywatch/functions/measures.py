"""Additive payment measures shared by all jobs.

Flags use three-valued logic: null means unknown and counts as neither true nor false. An alert
with a null reject flag is therefore neither a reject nor an adjusted alert.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallywatch.functions.numbers import MONEY_TOTAL

# The only review outcome that means fraud; 0 is cleared and 2 is undecided.
IS_FRAUD = "fraud_flag = 1"

# SQL predicate selecting the payments to count for each count measure.
COUNT_FILTERS = {
    "txns": "true",
    "alerts": "is_alert",
    "rfis": "is_rfi",
    "rejects": "is_reject",
    "adj_alerts": "is_alert AND NOT is_reject",
    "actioned": "is_rfi OR is_reject",
    "fraud_txns": IS_FRAUD,
    "frauds": IS_FRAUD,
}

# SQL predicate selecting the payments to sum for each dollar measure.
AMOUNT_FILTERS = {
    "amount_usd": "true",
    "total_amt": "true",
    "alerted_amt": "is_alert",
    "reject_amt": "is_reject",
    "fraud_amt": IS_FRAUD,
}


def aggregate_measures(*names: str) -> list[Column]:
    """Build aggregates that compute the named measures from payment rows; 0 if no rows match."""
    return [_build_measure_aggregate(name).alias(name) for name in names]


def roll_up_measures(*names: str) -> list[Column]:
    """Build aggregates that roll up measures computed at a finer grain."""
    return [
        F.sum(name)
        .cast(MONEY_TOTAL if name in AMOUNT_FILTERS else "bigint")
        .alias(name)
        for name in names
    ]


def matches_count_filter(name: str) -> Column:
    """Check if a payment row matches the named count measure's filter; never null."""
    return expr(f"({COUNT_FILTERS[name]}) IS TRUE")


def _build_measure_aggregate(name: str) -> Column:
    if name in COUNT_FILTERS:
        return expr(f"count_if({COUNT_FILTERS[name]})")
    return expr(f"coalesce(sum(amount_usd) FILTER (WHERE {AMOUNT_FILTERS[name]}), 0)")
