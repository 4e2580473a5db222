"""Joins that handle skewed keys and lookup tables too large to broadcast."""

from collections.abc import Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallywatch.sources import materialize

# A key is salted if a sample shows it would fill at least this fraction of an average task.
_HOT_KEY_TASK_FRACTION = 0.25
_SAMPLE_FRACTION = 0.01

# Streams cannot be sampled, so every key is salted into at most this many buckets.
_STREAM_SALT_BUCKETS = 16

# Sample size for a key at the row threshold, enough to estimate its count within a few percent.
_SAMPLED_ROWS_AT_THRESHOLD = 1_000

# Hot key hashes detected so far, cached per live DataFrame and its join keys.
_hot_key_cache: WeakKeyDictionary[DataFrame, dict[tuple, list[int]]] = (
    WeakKeyDictionary()
)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which is based on input file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, typically pre-aggregated, to a lookup table of any size.

    ``lookup`` is broadcast if it fits. Otherwise it is shuffled, and adaptive query execution (AQE)
    splits any skewed partitions of ``rows``. AQE only does this if each side has its own shuffle
    before the join. A side just grouped by the join key would reuse that partitioning and silently
    disable skew handling, which the rebalance hint prevents.
    """
    lookup = broadcast(lookup) if fits_broadcast(lookup) else lookup.hint("rebalance")
    return rows.join(lookup, _as_list(on), how)


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`lookup_join` with salting, for unaggregated ``rows`` with arbitrary key skew.

    AQE detects skew by compressed size, so it misses heavily duplicated rows, and it does not
    apply to streams. If ``lookup`` cannot be broadcast, hot keys are therefore salted across all
    tasks, and their few rows in ``lookup`` are replicated per salt. Hot keys are detected by
    sampling ``rows``, or ``like`` if given as a cheaper proxy; the sample never affects the result.

    Filter ``rows`` before calling: Spark does not push filters down past the salt column.
    """
    on = _as_list(on)
    like = rows if like is None else like
    if how in ("left_semi", "left_anti"):
        lookup = lookup.select(*on).distinct()
    if fits_broadcast(lookup):
        return lookup_join(rows, lookup, on, how)

    num_buckets = (
        lit(min(_num_shuffle_partitions(rows), _STREAM_SALT_BUCKETS))
        if like.isStreaming
        else _salt_bucket_count(like, on)
    )
    # Salt by partition id because, unlike a random number, it is stable across task retries.
    salted = rows.withColumn("_salt", spark_partition_id() % num_buckets)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
    return lookup_join(salted, replicated, [*on, "_salt"], how).drop("_salt")


def salted_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames of any size, either of which may have hot keys.

    A key that is hot on one side is salted by row hash on that side and replicated on the other.
    """
    on = list(on)
    if fits_broadcast(left) or fits_broadcast(right):
        return lookup_join(
            *sorted([left, right], key=estimated_bytes, reverse=True), on, "inner"
        )
    left_buckets = _salt_bucket_count(left, on)
    right_buckets = when(left_buckets > 1, 1).otherwise(_salt_bucket_count(right, on))

    def add_salt(
        rows: DataFrame, num_buckets: Column, num_replicas: Column
    ) -> DataFrame:
        rows = rows.withColumn("_salt", pmod(F.hash("*"), num_buckets))
        return rows.withColumn(
            "_salt", explode(sequence("_salt", col("_salt") + num_replicas - 1))
        )

    sides = add_salt(left, left_buckets, right_buckets), add_salt(
        right, right_buckets, left_buckets
    )
    return lookup_join(*sides, [*on, "_salt"], "inner").drop("_salt")


def split_heavy_keys(
    rows: DataFrame, on: str | Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` by key frequency into light (up to about ``max_rows`` rows) and heavy keys.

    A light key fits in one task; heavy keys need a distributed plan. The second result is ``None``
    if there are no heavy keys. Counts are estimated from a sample, so a key near the threshold may
    fall on either side, but every row appears in exactly one result.
    """
    on = _as_list(on)
    fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / max_rows)
    key_counts = rows.select(*on).sample(fraction, seed=0).groupBy(*on).count()
    heavy_keys = materialize(
        key_counts.where(col("count") > max_rows * fraction).select(*on), "heavy-keys"
    )
    if heavy_keys.isEmpty():
        return rows, None
    light_rows = salted_lookup_join(rows, heavy_keys, on, "left_anti")
    return light_rows, salted_lookup_join(rows, heavy_keys, on, "left_semi")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _salt_bucket_count(rows: DataFrame, on: list[str]) -> Column:
    """Return each key's salt bucket count: one per shuffle partition if hot in ``rows``, else 1.

    Keys are compared by hash, so null and composite keys need no special handling.
    """
    key_hash = xxhash64(*on)
    max_hot_keys = int(_num_shuffle_partitions(rows) / _HOT_KEY_TASK_FRACTION)
    cache = _hot_key_cache.setdefault(rows, {})
    if (max_hot_keys, *on) not in cache:
        sampled = (
            rows.select(*on)
            .sample(_SAMPLE_FRACTION, seed=0)
            .select(key_hash.alias("key"))
        )
        repeated_keys = sampled.rollup("key").count().where("count > 1")
        counts = dict(
            repeated_keys.orderBy(desc("count"), "key").take(max_hot_keys + 1)
        )
        total = counts.pop(None, 0)
        cache[(max_hot_keys, *on)] = [
            hashed for hashed, count in counts.items() if count * max_hot_keys >= total
        ]
    return when(
        key_hash.isin(cache[(max_hot_keys, *on)]), _num_shuffle_partitions(rows)
    ).otherwise(1)


def _num_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
