"""Per-client baseline statistics for payment amounts."""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    lit,
    log,
    pandas_udf,
    sort_array,
    stddev_samp,
    transform,
)

from tallywatch.functions.measures import aggregate_measures
from tallywatch.operators.joins import salted_lookup_join, split_heavy_keys, union_all
from tallywatch.sources import Source, Warehouse, materialize

# Maximum absolute z-score of a log amount, per client. The floating-point tolerance retains
# amounts exactly on the threshold, regardless of summation order.
_Z_SCORE_THRESHOLD = 3 + 1e-9


def client_amount_baseline(
    spark: SparkSession,
    source: Source,
    *,
    min_txns: int = 20,
    max_rows_per_task: int = 200_000,
) -> DataFrame:
    """Compute baselines for per-client thresholds by trimming outlier amounts until convergence.

    Outliers are detected on a log scale. Clients with at most ``max_rows_per_task`` payments are
    trimmed within a single row; larger ones use iterative aggregation to avoid collecting amounts.
    """
    amounts = Warehouse(spark, source).payments().select("client_id", "amount_usd")
    amounts = amounts.where("client_id IS NOT NULL AND amount_usd > 0")
    light, heavy = split_heavy_keys(amounts, "client_id", max_rows_per_task)
    baselines = _trim_outliers_in_task(light, min_txns)
    if heavy is not None:
        baselines = union_all(
            baselines, _trim_outliers_distributed(materialize(heavy, "heavy-amounts"))
        )
    return baselines.where(col("txns") >= min_txns).select(
        "client_id",
        "txns",
        "kept",
        "log_mean",
        "log_sd",
        "usual_min",
        "usual_max",
        "rounds",
    )


def _trim_outliers_in_task(amounts: DataFrame, min_txns: int) -> DataFrame:
    """Trim outliers in a pandas UDF, iterating inside the task so only one shuffle is needed."""

    @pandas_udf("below int, kept bigint, log_mean double, log_sd double, rounds int")
    def trim_outliers(log_amounts: pd.Series) -> pd.DataFrame:
        def trim_until_converged(values):
            start_index = 0
            for iteration in count():
                if values[0] == values[-1]:
                    return start_index, len(values), values[0], 0.0, iteration
                mean, stddev = values.mean(), values.std(ddof=1)
                inlier_indices = np.flatnonzero(
                    np.abs(values - mean) <= _Z_SCORE_THRESHOLD * stddev
                )
                if len(inlier_indices) == len(values):
                    return start_index, len(values), mean, stddev, iteration
                values = values[inlier_indices]
                start_index = start_index + inlier_indices[0]

        return pd.DataFrame(map(trim_until_converged, log_amounts))

    return (
        amounts.groupBy("client_id")
        .agg(
            *aggregate_measures("txns"),
            sort_array(collect_list("amount_usd")).alias("amounts"),
        )
        .where(col("txns") >= min_txns)
        .withColumn(
            "trimmed", trim_outliers(transform("amounts", lambda amount: log(amount)))
        )
        .selectExpr(
            "client_id",
            "txns",
            "trimmed.*",
            "amounts[trimmed.below] AS usual_min",
            "amounts[trimmed.below + trimmed.kept - 1] AS usual_max",
        )
    )


def _trim_outliers_distributed(amounts: DataFrame) -> DataFrame:
    """Trim outliers by iterative aggregation.

    Inliers always form one interval, so iterations track its bounds instead of individual rows.
    """

    def is_inlier(amount_col: str) -> Column:
        return (
            F.abs(log(amount_col) - col("log_mean"))
            <= col("log_sd") * _Z_SCORE_THRESHOLD
        )

    all_equal = col("usual_min") == col("usual_max")
    has_converged = all_equal | (is_inlier("usual_min") & is_inlier("usual_max"))
    client_stats = _compute_client_stats(amounts).withColumn("txns", col("kept"))
    converged = []
    for iteration in count():
        client_stats = materialize(client_stats, "baselines")
        converged.append(
            client_stats.where(has_converged).withColumn("rounds", lit(iteration))
        )
        pending = client_stats.where(~has_converged)
        if pending.isEmpty():
            return union_all(*converged)
        inliers = salted_lookup_join(amounts, pending, "client_id", "inner").where(
            is_inlier("amount_usd")
        )
        client_stats = _compute_client_stats(
            inliers.where("amount_usd BETWEEN usual_min AND usual_max"), "txns"
        )


def _compute_client_stats(amounts: DataFrame, *extra_keys: str) -> DataFrame:
    return amounts.groupBy("client_id", *extra_keys).agg(
        F.count("*").alias("kept"),
        avg(log("amount_usd")).alias("log_mean"),
        stddev_samp(log("amount_usd")).alias("log_sd"),
        F.min("amount_usd").alias("usual_min"),
        F.max("amount_usd").alias("usual_max"),
    )
