"""Token encoding with the ``tokenizers`` library, caching the ids of recurring words."""

import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tallywatch.llm.kernels.hashing import hash_spans
from tallywatch.llm.kernels.ragged import Ragged, concat_ranges

_CACHED_SPANS = 1 << 21
_CACHED_IDS = 1 << 23

# Latin, Greek or Cyrillic words, which the pre-tokenizer would pass to the model unsplit.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
_IS_SPACE_OR_UNPRINTABLE = np.array(
    [chr(byte) == " " or not chr(byte).isprintable() for byte in range(256)]
)
_BYTE_ALPHABET = np.where(
    _IS_SPACE_OR_UNPRINTABLE, 255 + _IS_SPACE_OR_UNPRINTABLE.cumsum(), np.arange(256)
).astype("<u2")

# Possible UTF-8 lead bytes of whitespace and control characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


class TokenEncoder:
    """Caching encoder that returns the same ids as ``tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer splits text into words and merges bytes only within a word. Texts are
    therefore split at guaranteed pre-tokenizer boundaries, and each span's ids are cached in a
    fixed-size table. For other tokenizers, texts are encoded without splitting.
    """

    def __init__(self, definition: str, specials_as_text: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._opens_word = _build_word_start_mask(self._tokenizer)
        self._hashes = np.zeros(_CACHED_SPANS, np.uint64)
        self._extents = np.zeros((_CACHED_SPANS, 2), np.int32)
        self._ids = np.empty(_CACHED_IDS, np.uint32)
        self._used = 0

    def encode(self, texts: pa.Array, eos_id: int) -> Ragged:
        """Encode each text as uint32 token ids followed by ``eos_id``."""
        content = Ragged.from_bytes(texts)
        spans = Ragged(content.values, self._cuts(content))
        ids = self._ids_of(spans)
        offsets = ids.offsets[np.searchsorted(spans.offsets, content.offsets)]
        return Ragged(
            np.insert(ids.values, offsets[1:], eos_id),
            offsets + np.arange(len(offsets)),
        )

    def _cuts(self, content: Ragged) -> np.ndarray:
        data = content.values
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._opens_word is not None:
            prev_bytes, next_bytes = data[:-1], data[1:]
            is_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
            is_boundary[1:-1] = (
                is_letter & (next_bytes >= ord("!")) & (next_bytes <= ord("/"))
            )
            separators = np.flatnonzero(
                (prev_bytes == ord(" ")) | (prev_bytes == ord("\n"))
            )
            separators = separators[self._opens_word[next_bytes[separators]]]
            is_boundary[separators] = True
            is_boundary[separators[prev_bytes[separators] == ord("\n")] + 1] = True
            # Don't split before a text's last byte, since its lookahead belongs to the next text.
            is_boundary[content.offsets[1:] - 1] = False
        is_boundary[content.offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, spans: Ragged) -> Ragged:
        if self._used > _CACHED_IDS:
            self._hashes[:], self._used = 0, 0
        hashes = hash_spans(spans.values, spans.offsets[:-1], spans.offsets[1:])
        slots = hashes.view(np.int64) & (_CACHED_SPANS - 1)
        extents = self._extents.take(slots, axis=0)
        cache_misses = np.flatnonzero(self._hashes[slots] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[cache_misses], return_index=True, return_inverse=True
        )
        new_spans = cache_misses[first_indices]
        extents[cache_misses] = self._learn(spans.take(new_spans))[inverse]
        new_spans = new_spans[np.unique(slots[new_spans], return_index=True)[1]]
        self._hashes[slots[new_spans]], self._extents[slots[new_spans]] = (
            hashes[new_spans],
            extents[new_spans],
        )
        starts, sizes = extents.T.astype(np.int64, order="C")
        return Ragged.of_sizes(self._ids[concat_ranges(starts, sizes)], sizes)

    def _learn(self, spans: Ragged) -> np.ndarray:
        """Encode spans into the cache's id buffer and return each span's (offset, token count)."""
        raw = spans.to_bytes()
        is_word = pc.match_substring_regex(
            raw.view(pa.large_string()), _PLAIN_WORD_PATTERN
        ).to_pylist()
        byte_level_text = _BYTE_ALPHABET[spans.values].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        bounds = spans.offsets.tolist()
        ids, ends = array("I"), [0]
        for i, (start, end) in enumerate(zip(bounds, bounds[1:])):
            if is_word[i] and self._opens_word is not None:
                ids.fromlist(
                    [token.id for token in tokenize(byte_level_text[start:end])]
                )
            else:
                text = raw[i].as_py().decode(errors="replace")
                ids.fromlist(self._tokenizer.encode(text, add_special_tokens=False).ids)
            ends.append(len(ids))

        offsets = self._used + np.array(ends)
        self._used += len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used + self._used // 4)
        self._ids[offsets[0] : self._used] = ids
        return np.column_stack([offsets[:-1], np.diff(offsets)])


@lru_cache(maxsize=1)
def encoder_for(definition: str, specials_as_text: bool) -> TokenEncoder:
    """Return the per-worker encoder, whose cache is reused across tasks."""
    return TokenEncoder(definition, specials_as_text)


def compute_checksums(ids: Ragged) -> np.ndarray:
    """Compute the CRC-32 of each row's ids, encoded as little-endian uint32."""
    rows = Ragged(ids.values.astype("<u4", copy=False), ids.offsets)
    return np.fromiter(map(zlib.crc32, rows), np.int64, len(rows))


def _build_word_start_mask(tokenizer: Tokenizer) -> np.ndarray | None:
    """Flag bytes that always start a word after whitespace, or return None if splitting is unsafe."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or any(
            token.lstrip or token.rstrip or min(token.content) <= "/"
            for token in added_tokens
        )
    ):
        return None
    is_word_start = np.ones(256, bool)
    is_word_start[
        _WHITESPACE_LEAD_BYTES + [token.content.encode()[0] for token in added_tokens]
    ] = False
    return is_word_start
