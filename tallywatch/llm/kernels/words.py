"""Vectorised word splitting for batches of texts. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywatch.llm.kernels.hashing import hash_sequences, hash_spans, hash_windows
from tallywatch.llm.kernels.ragged import Ragged


def to_terminated_bytes(texts: pa.Array) -> Ragged:
    """Return each text's UTF-8 bytes with a trailing newline to separate adjacent texts."""
    return Ragged.from_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )


class Words:
    """Word spans and hashes for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. ASCII letters are lowercased unless ``keep_case`` is set.
    """

    def __init__(self, texts: pa.Array, keep_case: bool = False):
        self._texts = to_terminated_bytes(texts if keep_case else pc.ascii_lower(texts))
        self.data = self._texts.values
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.hashes = hash_spans(self.data, self.starts, self.ends)

    def by_text(self) -> Ragged:
        """Return word hashes grouped by text."""
        return Ragged(self.hashes, np.searchsorted(self.starts, self._texts.offsets))

    def by_line(self) -> tuple[Ragged, np.ndarray]:
        """Return word hashes grouped by line, and the line count of each text."""
        line_offsets = np.append(0, np.flatnonzero(self.data == 0x0A) + 1)
        lines_per_text = np.diff(np.searchsorted(line_offsets, self._texts.offsets))
        return (
            Ragged(self.hashes, np.searchsorted(self.starts, line_offsets)),
            lines_per_text,
        )


def build_shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return each text's distinct ``width``-word shingle hashes; shorter non-empty texts yield one."""
    shingle_hashes = np.zeros(len(words.values), np.uint64)
    window_hashes = hash_windows(words.values, width)
    shingle_hashes[: len(window_hashes)] = window_hashes
    short_rows = np.flatnonzero((words.sizes > 0) & (words.sizes < width))
    shingle_hashes[words.offsets[short_rows]] = hash_sequences(words.take(short_rows))
    shingle_counts = np.maximum(words.sizes - width + 1, words.sizes > 0)
    return Ragged(shingle_hashes, words.offsets).heads(shingle_counts).as_sets()
