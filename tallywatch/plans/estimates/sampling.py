"""Stratified sampling of payments for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, xxhash64

from tallywatch.functions.dates import week_start
from tallywatch.functions.labels import amount_band
from tallywatch.operators.joins import lookup_join
from tallywatch.operators.population import filter_eligible, drop_nulls
from tallywatch.operators.ranking import top_k_per_group
from tallywatch.sources import Source, Warehouse


def review_sample(
    spark: SparkSession, source: Source, *, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample ``size`` unalerted payments per week and amount band to check for false negatives.

    Selecting the ids with the smallest seeded hashes makes the sample uniform within each stratum
    and deterministic for a given seed. ``weight`` extrapolates findings to the full stratum.
    """
    warehouse = Warehouse(spark, source)
    stratum_cols = ["week_start", "band"]
    unalerted_df = drop_nulls(warehouse.payments(), "txn_id", "txn_ts").where(
        "NOT is_alert"
    )
    ids_df = (
        filter_eligible(unalerted_df, warehouse.excluded_accounts)
        .select(week_start("txn_ts"), amount_band(), "txn_id")
        .distinct()
    )
    stratum_sizes_df = ids_df.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_size")
    )
    hashed_df = ids_df.withColumn(
        "ticket", xxhash64(lit(seed), *stratum_cols, "txn_id")
    )
    sampled_df = top_k_per_group(
        hashed_df, stratum_cols, ["ticket", "txn_id"], size, "draw"
    )
    return (
        lookup_join(
            sampled_df.select(*stratum_cols, "txn_id"),
            stratum_sizes_df,
            stratum_cols,
            "inner",
        )
        .withColumn("sample_size", least("stratum_size", lit(size)))
        .withColumn("weight", col("stratum_size") / col("sample_size"))
    )
