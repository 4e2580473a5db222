"""Verify the Jaccard similarity of sets within candidate groups, using bounded-size tiles.

Member rows have the columns ``group``, ``set_id``, ``size`` and ``tokens``. Large groups are split
into blocks. A tile holds two blocks, whose members are flagged ``is_left`` and ``is_right``. Pairs
are compared as a matrix in the task that processes the tile and are never materialized as rows.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallywatch.llm.kernels.overlaps import JaccardThreshold, count_overlaps
from tallywatch.llm.kernels.ragged import Ragged, batches_by_weight, run_offsets
from tallywatch.llm.tasks import Columns, map_batches
from tallywatch.operators.joins import salted_lookup_join
from tallywatch.sources import materialize

# A set's weight is its token count plus this overhead, which caps a block at about 1,000 sets.
_SET_WEIGHT = 128
BLOCK_WEIGHT = 1 << 17

# Small tiles are batched up to this total weight to reduce per-call overhead.
_STEP_WEIGHT = 1 << 13


def find_oversized_groups(members: DataFrame, block_weight: int) -> DataFrame:
    """Return the ``members`` and ``blocks`` counts of each ``group`` that needs multiple blocks."""
    n_blocks = least(ceil(F.sum(col("size") + _SET_WEIGHT) / block_weight), count("*"))
    counts = members.groupBy("group").agg(
        count("*").alias("members"), n_blocks.alias("blocks")
    )
    return materialize(counts.where("blocks > 1"), "split-groups")


def build_diagonal_tiles(members: DataFrame, splits: DataFrame) -> DataFrame:
    """Build tiles that compare each block with itself."""
    both_sides = lit(True)
    return _assign_tiles(
        _with_block_count(members, splits, "own"),
        _block_index(),
        _block_index(),
        both_sides,
        both_sides,
    )


def build_pairwise_tiles(members: DataFrame, splits: DataFrame) -> DataFrame:
    """Build one tile per unordered pair of blocks in a group, including self-pairs."""
    exploded = _with_block_count(members, splits, "own").withColumn(
        "other", _explode_block_indices("own")
    )
    block = _block_index()
    other_block = col("other")
    high = greatest(block, other_block)
    low = least(block, other_block)
    return _assign_tiles(
        exploded, high, low, block >= other_block, block <= other_block
    )


def build_cross_tiles(
    left_df: DataFrame,
    left_splits: DataFrame,
    right_df: DataFrame,
    right_splits: DataFrame,
) -> DataFrame:
    """Build tiles that compare a small ``left_df`` with all ``right_df`` rows in the same group."""

    def replicate(df, own_splits, other_splits):
        with_counts = _with_block_count(
            _with_block_count(df, own_splits, "own"), other_splits, "facing"
        )
        return with_counts.withColumn("other", _explode_block_indices("facing"))

    true = lit(True)
    false = lit(False)
    other_block = col("other")
    left = _assign_tiles(
        replicate(left_df, left_splits, right_splits),
        _block_index(),
        other_block,
        true,
        false,
    )
    right = _assign_tiles(
        replicate(right_df, right_splits, left_splits),
        other_block,
        _block_index(),
        false,
        true,
    )
    return left.unionByName(right)


def map_tiles(
    tiles: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to record batches that contain only complete tiles."""
    ordered = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_batches(
        ordered, lambda batches: map(func, _iter_complete_tiles(batches)), schema
    )


def verify_tiles(
    batch: pa.RecordBatch, threshold: JaccardThreshold
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield left row indices, right row indices and a within-tile match matrix for all tiles."""
    tokens = Ragged.from_lists(batch["tokens"])
    tile_ids, sizes, is_left, is_right = (
        np.asarray(batch[name]) for name in ("tile", "size", "is_left", "is_right")
    )
    weights = Ragged(tokens.sizes + _SET_WEIGHT, run_offsets(tile_ids))
    for tile_slice in batches_by_weight(weights.sums(), _STEP_WEIGHT):
        rows = np.arange(
            weights.offsets[tile_slice.start], weights.offsets[tile_slice.stop]
        )
        left = rows[is_left[rows]]
        right = rows[is_right[rows]]
        overlaps = count_overlaps(tokens.take(left), tokens.take(right))
        matches = threshold.is_met(overlaps, sizes[left, None], sizes[right])
        yield left, right, matches & (tile_ids[left, None] == tile_ids[right])


def _with_block_count(
    members: DataFrame, splits: DataFrame, output_col: str
) -> DataFrame:
    joined = salted_lookup_join(members, splits.drop("members"), "group")
    return joined.withColumn(output_col, coalesce("blocks", lit(1))).drop("blocks")


def _block_index() -> Column:
    return pmod("set_id", "own")


def _explode_block_indices(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _assign_tiles(
    df: DataFrame,
    left_block: Column,
    right_block: Column,
    is_left: Column,
    is_right: Column,
) -> DataFrame:
    tile_id = xxhash64("group", left_block, right_block)
    tiled = df.withColumns({"tile": tile_id, "is_left": is_left, "is_right": is_right})
    return tiled.drop("group", "own", "facing", "other")


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = run_offsets(batch["tile"].to_numpy())[-2]
        pending = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from pending
