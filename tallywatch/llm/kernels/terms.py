"""Fixed-length text feature vectors built from words, word shapes and repetitions."""

import string

import numpy as np
import pyarrow as pa

from tallywatch.llm.kernels.words import Words, build_shingle_sets

NUM_TERMS = 1024

# Weights are quantised to integers up to this value, so sums and products are order-independent.
_WEIGHT_SCALE = 1024

# A word's shape combines its length class with the classes of its first and last bytes. Non-ASCII
# bytes map to class 0, and unlisted ASCII characters map to the last class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,:;",
    "!?",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 2
_EXPLICIT_BYTE_CLASSES = {
    ord(char): class_id
    for class_id, chars in enumerate(_BYTE_CLASSES, 1)
    for char in chars
}
_BYTE_TO_CLASS = np.array(
    [_EXPLICIT_BYTE_CLASSES.get(byte, _NUM_BYTE_CLASSES - 1) for byte in range(128)]
    + [0] * 128
)
_LENGTH_CLASS = np.array([0, 0, 1, 1, 2, 2, 2, 2, 2, 3])

_STUTTER, _ECHO, _FIRST_SHAPE = range(3)
_WORD_TERM_OFFSET = _FIRST_SHAPE + (_LENGTH_CLASS[-1] + 1) * _NUM_BYTE_CLASSES**2


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row per text with the scaled square root of each term's relative frequency.

    The ``_STUTTER`` column counts consecutive duplicate words, and ``_ECHO`` counts repeated word
    trigrams. Word shapes come next, and words are hashed into the remaining columns.
    """
    word_spans = Words(texts, keep_case=True)
    words = word_spans.by_text()
    row_offsets = words.owners() * NUM_TERMS
    shapes = _LENGTH_CLASS.take(word_spans.ends - word_spans.starts, mode="clip")
    for byte_indices in (word_spans.starts, word_spans.ends - 1):
        shapes = (
            shapes * _NUM_BYTE_CLASSES + _BYTE_TO_CLASS[word_spans.data[byte_indices]]
        )
    buckets = (words.values >> 32).view(np.int64) * (
        NUM_TERMS - _WORD_TERM_OFFSET
    ) >> 32
    repeat_offsets = row_offsets[1:][
        (words.values[1:] == words.values[:-1]) & (row_offsets[1:] == row_offsets[:-1])
    ]
    flat_indices = [
        row_offsets + _WORD_TERM_OFFSET + buckets,
        row_offsets + _FIRST_SHAPE + shapes,
        repeat_offsets + _STUTTER,
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(words) * NUM_TERMS
    ).reshape(-1, NUM_TERMS)
    counts[:, _ECHO] = np.maximum(
        words.sizes - 2 - build_shingle_sets(words, 3).sizes, 0
    )
    return np.ceil(
        np.sqrt(counts / np.maximum(words.sizes, 1)[:, None]) * _WEIGHT_SCALE
    )
