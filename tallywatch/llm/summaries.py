"""Bounded-size summaries that tasks use in place of large tables."""

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, expr, floor, log2

from tallywatch.llm.kernels.hashing import HashIndex

_LEVELS_PER_DOUBLING = 8

_MAX_FILTER_WORDS = 1 << 22

# Offsets of the four 6-bit hash fields that select which bits to set in a Bloom filter word.
_HASH_BIT_OFFSETS = (40, 46, 52, 58)

_MAX_COPIED_SETS = 1 << 17


def collect_most_frequent(counts_df: DataFrame, count_col: str, limit: int) -> pa.Table:
    """Collect all rows whose ``count_col`` meets a threshold chosen to return at most ``limit`` rows.

    The threshold comes from a histogram, because a sort with a limit would send ``limit`` rows from
    every task to a single task. ``counts_df`` is read twice, so it should be materialized.
    """
    level = floor(log2(count_col) * _LEVELS_PER_DOUBLING)
    cumulative_rows = 0
    for cutoff_level, num_rows in sorted(
        counts_df.groupBy(level).count().collect(), reverse=True
    ):
        cumulative_rows += num_rows
        if cumulative_rows > limit:
            return counts_df.where(level > cutoff_level).toArrow()
    return counts_df.toArrow()


class BroadcastLookup:
    """A broadcast map from hashes to integers, built from two columns of a bounded-size table."""

    def __init__(self, spark: SparkSession, keys: ArrayLike, values: ArrayLike):
        lookup_table = HashIndex(np.asarray(keys)), np.append(np.asarray(values), 0)
        self._content = spark.sparkContext.broadcast(lookup_table)

    def get(self, hashes: np.ndarray, default: np.ndarray | int) -> np.ndarray:
        hash_index, values = self._content.value
        indices = hash_index.find(hashes)
        return np.where(indices < 0, default, values[indices])


class DuplicateSetFilter:
    """Lets tasks skip duplicate sets, so a heavily duplicated set cannot skew a bucket.

    ``sets_df`` is a materialized table with each ``set_id``, its number of ``copies``, and the
    ``row_key`` of one row that contains it.
    """

    def __init__(self, sets_df: DataFrame):
        duplicates_df = sets_df.where("copies > 1").select(
            "set_id", "copies", "row_key"
        )
        frequent_sets = collect_most_frequent(duplicates_df, "copies", _MAX_COPIED_SETS)
        self._holders = BroadcastLookup(
            sets_df.sparkSession, frequent_sets["set_id"], frequent_sets["row_key"]
        )

    def originals(self, set_ids: np.ndarray, row_keys: np.ndarray) -> np.ndarray:
        """Return the indices of the sets to process. Every set is selected in at least one chunk."""
        indices = np.flatnonzero(self._holders.get(set_ids, row_keys) == row_keys)
        return indices[np.unique(set_ids[indices], return_index=True)[1]]


class BloomFilter:
    """A broadcast Bloom filter over a materialized, single-column table of hashes.

    The filter is capped at 32 MB. Larger tables produce more false positives, which the exact join
    downstream removes.
    """

    def __init__(self, hashes_df: DataFrame):
        words = np.zeros(
            min(2 << hashes_df.count().bit_length(), _MAX_FILTER_WORDS), np.int64
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))"
            for offset in _HASH_BIT_OFFSETS
        )
        by_word = hashes_df.toDF("hash").groupBy(
            expr(f"hash & {len(words) - 1}").alias("word")
        )
        word_masks = by_word.agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        self._words = hashes_df.sparkSession.sparkContext.broadcast(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        words = self._words.value
        hashes = hashes.view(np.int64)
        probed_words = words[hashes & (len(words) - 1)]
        indices = np.flatnonzero(probed_words)
        for offset in _HASH_BIT_OFFSETS:
            indices = indices[
                (probed_words[indices] >> (hashes[indices] >> offset & 63) & 1).astype(
                    bool
                )
            ]
        return indices
