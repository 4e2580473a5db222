"""Exact set overlap counts and the bounds implied by a Jaccard threshold."""

from fractions import Fraction

import numpy as np

from tallywatch.llm.kernels.ragged import Ragged, concat_ranges

# For posting lists longer than this, dense matrix multiplication is cheaper than scanning.
MAX_SCANNED_LIST_LENGTH = 16


class JaccardThreshold:
    """Minimum Jaccard similarity. Uses integer arithmetic so pairs exactly at the threshold match."""

    def __init__(self, similarity: float):
        if not 0.5 < similarity <= 1:
            raise ValueError("the similarity must be above 0.5 and at most 1")
        self._part, self._whole = (
            Fraction(similarity).limit_denominator(1000).as_integer_ratio()
        )

    def is_met(self, overlap, size, other_size):
        return overlap * self._whole >= self._part * (size + other_size - overlap)

    def least_overlap(self, size):
        """Return the minimum overlap required for a match, which is also a match's minimum size."""
        return -(-size * self._part // self._whole)

    def is_central(self, distance, size):
        """Check whether a set is within the radius of a centre that guarantees pairwise matches."""
        return distance * (self._whole + self._part) <= size * (
            self._whole - self._part
        )

    def largest_match(self, size, overlap):
        """Return the maximum size of a match that shares at most ``overlap`` tokens with the set."""
        return overlap * (self._part + self._whole) // self._part - size


def count_overlaps(left: Ragged, right: Ragged) -> np.ndarray:
    """Count the shared tokens of every left/right pair, using an inverted index on ``right``."""
    order = right.values.argsort()
    tokens = right.values[order]
    right_rows = right.owners()[order]
    left_rows = left.owners()
    starts = tokens.searchsorted(left.values)
    lengths = tokens.searchsorted(left.values, "right") - starts
    is_long = lengths > MAX_SCANNED_LIST_LENGTH

    scan_lengths = np.where(is_long, 0, lengths)
    flat_indices = (left_rows * len(right)).repeat(scan_lengths) + right_rows[
        concat_ranges(starts, scan_lengths)
    ]
    overlaps = np.bincount(flat_indices, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )
    if is_long.any():
        starts, first_indices, columns = np.unique(
            starts[is_long], return_index=True, return_inverse=True
        )
        postings = Ragged.of_sizes(
            concat_ranges(starts, lengths[is_long][first_indices]),
            lengths[is_long][first_indices],
        )
        left_matrix = np.zeros((len(left), len(postings)), np.float32)
        right_matrix = np.zeros((len(postings), len(right)), np.float32)
        left_matrix[left_rows[is_long], columns] = 1
        right_matrix[postings.owners(), right_rows[postings.values]] = 1
        overlaps += (left_matrix @ right_matrix).astype(np.int64)
    return overlaps
