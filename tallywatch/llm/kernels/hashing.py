"""64-bit hashing of words, word windows and sets.

Values with equal hashes are treated as equal. For n distinct values, the expected number of
collisions is about n² / 2⁶⁵, which is below one for up to six billion values.
"""

import numpy as np

from tallywatch.llm.kernels.ragged import Ragged, sizes_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span ``data[start:end]`` in full, in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes += lengths.view(np.uint64) * _GOLDEN_GAMMA

    long_spans = np.flatnonzero(lengths > 8)
    num_extra_chunks = (lengths[long_spans] - 1) >> 3
    chunk_offsets = concat_ranges(1, num_extra_chunks) << 3
    chunk_starts = starts[long_spans].repeat(num_extra_chunks) + chunk_offsets
    chunks = (
        uint64_view[chunk_starts]
        & _LOW_BYTE_MASKS[
            np.minimum(ends[long_spans].repeat(num_extra_chunks) - chunk_starts, 8)
        ]
    )
    chunks += chunk_offsets.view(np.uint64) * _GOLDEN_GAMMA
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks), sizes_to_offsets(num_extra_chunks)[:-1]
    )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def hash_sequences(rows: Ragged) -> np.ndarray:
    """Return an order-dependent hash of each row of hashes."""
    return rows.sums(
        mix64(rows.values + rows.positions().view(np.uint64) * _GOLDEN_GAMMA)
    )


def hash_sets(sets: Ragged) -> np.ndarray:
    """Return a signed, order-independent hash of each row of distinct hashes."""
    return mix64(sets.sums()).view(np.int64)


class HashIndex:
    """Open-addressing hash index over distinct ``keys``, with vectorised lookups."""

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys.view(np.int64), 0)
        self._mask = (4 << len(keys).bit_length()) - 1
        self._slots = np.full(self._mask + 1, -1, np.int32)
        pending, probe = np.arange(len(keys))[::-1], 0
        while len(pending):
            target_slots = (self._keys[pending] + probe) & self._mask
            is_free = self._slots[target_slots] < 0
            self._slots[target_slots[is_free]] = pending[is_free]
            pending = pending[self._slots[target_slots] != pending]
            probe = probe + 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash in the keys, or -1 if it is missing."""
        hashes = hashes.view(np.int64)
        indices = self._slots[hashes & self._mask]
        pending = np.flatnonzero((indices >= 0) & (self._keys[indices] != hashes))
        probe = 1
        while len(pending):
            indices[pending] = candidates = self._slots[
                (hashes[pending] + probe) & self._mask
            ]
            pending = pending[
                (candidates >= 0) & (self._keys[candidates] != hashes[pending])
            ]
            probe = probe + 1
        return indices
