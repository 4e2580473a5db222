"""Categorical payment features available before screening, encoded as ``name=value`` strings."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    get,
    lit,
    pmod,
    unix_seconds,
    when,
)

from tallywatch import policy
from tallywatch.functions.dates import SECONDS_PER_DAY
from tallywatch.functions.labels import amount_band

# Equal-width buckets of the UTC day.
_HOUR_BUCKETS = ["00-06", "06-12", "12-18", "18-24"]


def payment_features() -> Column:
    """Build an array like ``[type=DEPOSIT, tier=T24, segment=T4 SME, hours=00-06, amount=0-10k]``.

    Screening flags, rules and findings are excluded. Each feature has low cardinality, so any
    number of payments aggregates to a small table of distinct arrays.
    """
    segment = col("segment")
    normalized_segment = (
        when(segment.contains(policy.ENTERPRISE_SUBSTRING), policy.ENTERPRISE_SUBSTRING)
        .when(segment.isin(policy.T1_SEGMENT, *policy.T24_SEGMENTS), segment)
        .otherwise("other")
    )
    second_of_day = pmod(unix_seconds("txn_ts"), lit(SECONDS_PER_DAY))
    features = {
        "type": col("txn_type"),
        "tier": col("tier"),
        "segment": normalized_segment,
        "hours": get(
            lit(_HOUR_BUCKETS),
            (second_of_day * len(_HOUR_BUCKETS) / SECONDS_PER_DAY).cast("int"),
        ),
        "amount": amount_band(),
    }
    return array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )
