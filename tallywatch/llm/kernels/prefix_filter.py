"""Prefix, length, positional and bitmap filters for an exact set-similarity join.

See Xiao, Wang, Lin and Yu (2008) for the first three, and Sandes, Teodoro and Melo (2020) for the
bitmap filter. None of them produces false negatives.
"""

import numpy as np

from tallywatch.llm.kernels.overlaps import JaccardThreshold
from tallywatch.llm.kernels.ragged import (
    Ragged,
    batches_by_weight,
    concat_ranges,
    union_components,
)

_BITMAP_WORDS_PER_STEP = 1 << 19


def sort_by_frequency(sets: Ragged, frequency_levels: np.ndarray) -> Ragged:
    """Reorder each sorted set by its tokens' one-byte frequency levels, preserving order on ties."""
    keys = (
        sets.owners() << 39
        | frequency_levels.astype(np.int64) << 31
        | np.arange(len(frequency_levels))
    )
    keys.sort()
    return Ragged(sets.values[keys & ((1 << 31) - 1)], sets.offsets)


def build_parity_bitmaps(sets: Ragged, num_bits: int) -> np.ndarray:
    """Build XOR bitmaps whose Hamming distance is a lower bound on the symmetric difference size."""
    flips = np.zeros(len(sets) * num_bits, np.uint8)
    bit_indices = (sets.values >> 24).view(np.int64) & (num_bits - 1)
    np.add.at(flips, sets.owners() * num_bits + bit_indices, np.uint8(1))
    return np.packbits(flips & 1).view(np.uint64).reshape(len(sets), num_bits // 64)


def label_candidate_groups(
    threshold: JaccardThreshold,
    tokens: np.ndarray,
    sizes: np.ndarray,
    positions: np.ndarray,
    bitmaps: np.ndarray,
) -> np.ndarray:
    """Label posting list entries so that any pair that passes all filters shares a label.

    Each entry holds a 32-bit token, the size of its set and its position in that set's prefix.
    """
    keys = tokens.astype(np.int64) << 31 | sizes
    order = keys.argsort()
    keys = keys[order]
    sizes = sizes[order].astype(np.int64)
    bitmaps = bitmaps.take(order, axis=0)
    # If this is a pair's first common token, the remaining token count bounds their overlap.
    remaining = sizes - positions[order]
    max_match_sizes = np.maximum(threshold.largest_match(sizes, remaining), 0)
    entries = np.arange(len(keys))
    num_candidates = np.maximum(
        keys.searchsorted(keys - sizes + max_match_sizes, "right") - entries - 1, 0
    )

    roots = entries.copy()
    for batch in batches_by_weight(
        num_candidates, _BITMAP_WORDS_PER_STEP // bitmaps.shape[1]
    ):
        a = entries[batch].repeat(num_candidates[batch])
        b = concat_ranges(entries[batch] + 1, num_candidates[batch])
        passed = threshold.is_met(remaining[b], sizes[a], sizes[b]) & (
            roots[a] != roots[b]
        )
        a, b = a[passed], b[passed]
        differing_bits = np.bitwise_count(
            bitmaps.take(a, axis=0) ^ bitmaps.take(b, axis=0)
        )
        max_overlap = (
            sizes[a] + sizes[b] - differing_bits.sum(axis=1, dtype=np.int64)
        ) >> 1
        passed = threshold.is_met(max_overlap, sizes[a], sizes[b])
        roots = union_components(roots, a[passed], b[passed])
    labels = np.empty_like(roots)
    labels[order] = roots
    return labels
