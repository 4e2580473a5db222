"""Detect anomalies in weekly client behaviour."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    element_at,
    greatest,
    lit,
    log,
    sqrt,
    when,
    zeroifnull,
)

from tallywatch import policy
from tallywatch.functions.dates import week_start
from tallywatch.functions.measures import aggregate_measures
from tallywatch.functions.numbers import log_abs_amount
from tallywatch.operators.joins import lookup_join
from tallywatch.operators.population import (
    join_client_tiers,
    filter_eligible,
    drop_nulls,
)
from tallywatch.operators.series import trailing_days_window
from tallywatch.sources import Source, Warehouse, materialize

_SCORE_FACTORS = ("volume", "amount", "mix")
_TYPE_SHARES = {
    f"{txn_type.lower()}_share": txn_type for txn_type in policy.MONITORED_TYPES
}

# Smoothing terms added to each weekly feature's historical variance: a constant, and a term
# divided by the week's payment count. Without them, a tiny change after a few identical weeks,
# or a single outlier in a low-volume week, would outrank every real anomaly.
_TOLERANCES = {
    "volume": (0.1, 0.25),
    "amount": (0.1, 2.0),
    **dict.fromkeys(_TYPE_SHARES, (0.01, 0.25)),
}

# Number of active weeks at which a client's own history and its peers' have equal weight.
_PRIOR_WEIGHT_WEEKS = 2


def client_week_anomalies(
    spark: SparkSession,
    source: Source,
    *,
    history_weeks: int = policy.TRAILING_WEEKS,
    threshold: float = 2.0,
) -> DataFrame:
    """Score each client's active weeks by their deviation from earlier weeks.

    Volume (log payment count), amount (mean log amount) and mix (payment type shares) each get
    two z-scores: against the client's ``own`` active weeks in the last ``history_weeks``, and
    against those of its ``peer`` clients in the same tier. Either is null without such history.
    ``score`` is the weighted root mean square of all six, with the client's own history gaining
    weight as it grows, and ``main_factor`` names the largest contributor. ``is_anomaly`` flags
    weeks that score at least ``threshold``.
    """
    weekly_df = materialize(
        _aggregate_client_weeks(Warehouse(spark, source)), "client-weeks"
    )
    moment_terms = {"weeks": lit(1)}
    for name in _TOLERANCES:
        moment_terms |= {name: col(name), f"{name}_squared": col(name) * col(name)}
    weekly_df = weekly_df.withColumns(moment_terms)

    def sum_over_history(partition_col: str, baseline: str) -> list[Column]:
        window = trailing_days_window(partition_col, "week_start", 7 * history_weeks)
        return [
            F.sum(name).over(window).alias(f"{baseline}_{name}")
            for name in moment_terms
        ]

    tiers_df = weekly_df.groupBy("tier", "week_start").agg(
        *(F.sum(name).alias(name) for name in moment_terms)
    )
    peer_history_df = materialize(
        tiers_df.select("tier", "week_start", *sum_over_history("tier", "peer")),
        "peers",
    )
    own_history_df = weekly_df.select("*", *sum_over_history("client_id", "own"))
    z_scores_df = lookup_join(
        own_history_df, peer_history_df, ["tier", "week_start"]
    ).select(
        "client_id",
        "week_start",
        "tier",
        "txns",
        "amount_usd",
        zeroifnull("own_weeks").alias("history_weeks"),
        *_z_scores("own"),
        *_z_scores("peer"),
    )
    return _with_score(z_scores_df).withColumn("is_anomaly", col("score") >= threshold)


def _aggregate_client_weeks(warehouse: Warehouse) -> DataFrame:
    payments_df = drop_nulls(warehouse.payments(), "client_id", "txn_ts")
    weekly_df = (
        filter_eligible(payments_df, warehouse.excluded_accounts)
        .groupBy("client_id", week_start("txn_ts"))
        .agg(
            *aggregate_measures("txns", "amount_usd"),
            log(count("*")).alias("volume"),
            avg(log_abs_amount("amount_usd")).alias("amount"),
            *(
                avg((col("txn_type") == txn_type).cast("int")).alias(share_col)
                for share_col, txn_type in _TYPE_SHARES.items()
            ),
        )
    )
    return join_client_tiers(weekly_df, warehouse.client_segments).select(
        *weekly_df.columns, "tier"
    )


def _z_scores(baseline: str) -> list[Column]:
    def z_score(feature: str) -> Column:
        mean = col(f"{baseline}_{feature}") / col(f"{baseline}_weeks")
        variance = (
            col(f"{baseline}_{feature}_squared") / col(f"{baseline}_weeks")
            - mean * mean
        )
        fixed_var, payment_var = _TOLERANCES[feature]
        return (col(feature) - mean) / sqrt(
            variance + fixed_var + payment_var / col("txns")
        )

    mix_z = sqrt(
        sum(z_score(share_col) ** 2 for share_col in _TYPE_SHARES) / len(_TYPE_SHARES)
    )
    scores = (z_score("volume"), z_score("amount"), mix_z)
    return [
        score.alias(f"{baseline}_{factor}_z")
        for factor, score in zip(_SCORE_FACTORS, scores)
    ]


def _with_score(z_scores_df: DataFrame) -> DataFrame:
    own_weight = col("history_weeks") / (col("history_weeks") + _PRIOR_WEIGHT_WEEKS)
    contributions = [
        own_weight * zeroifnull(f"own_{factor}_z") ** 2
        + (1 - own_weight) * zeroifnull(f"peer_{factor}_z") ** 2
        for factor in _SCORE_FACTORS
    ]
    max_index = array_position(array(*contributions), greatest(*contributions)).cast(
        "int"
    )
    scored_df = z_scores_df.withColumn(
        "score", sqrt(sum(contributions) / len(_SCORE_FACTORS))
    )
    main_factor = when(
        scored_df.score > 0, element_at(lit(list(_SCORE_FACTORS)), max_index)
    )
    return scored_df.withColumn("main_factor", main_factor)
