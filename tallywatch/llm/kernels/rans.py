"""Static range asymmetric numeral systems (rANS) with interleaved lanes (Duda, 2013; Giesen, 2014).

Symbol ``i`` belongs to lane ``i % lanes``. Each lane has a state below 2⁶³, and all lanes share one
stream of 32-bit words, so a single vectorised operation advances every lane.
"""

from functools import cached_property

import numpy as np

_STATE_LOWER_BOUND = 1 << 31


class Coder:
    """rANS encoder and decoder. The symbol ``frequencies`` must sum to a power of two."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.int64)
        self._starts = self.frequencies.cumsum() - self.frequencies
        self._bits = int(self.frequencies.sum()).bit_length() - 1

    @classmethod
    def for_counts(cls, counts: np.ndarray) -> "Coder":
        """Build a coder by largest-remainder scaling, keeping observed symbols' frequencies nonzero."""
        counts = counts if counts.any() else np.ones_like(counts)
        total = 16 << len(counts).bit_length()
        scaled_counts = counts / counts.sum() * (total - np.count_nonzero(counts))
        frequencies = scaled_counts.astype(np.int64) + (counts > 0)
        frequencies[
            np.argsort(-(scaled_counts % 1), kind="stable")[: total - frequencies.sum()]
        ] += 1
        return cls(frequencies)

    def encode(self, symbols: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``symbols``, returning the initial decoder states and the words in decoding order."""
        states = np.full(lanes, _STATE_LOWER_BOUND, np.int64)
        words = [np.empty(0, np.uint32)]
        for start in reversed(range(0, len(symbols), lanes)):
            batch = symbols[start : start + lanes].astype(np.intp)
            state = states[: len(batch)]
            frequency = self.frequencies[batch]
            if not frequency.all():
                raise ValueError("a symbol is missing from the frequency table")
            renorm_lanes = np.flatnonzero(state >> (63 - self._bits) >= frequency)
            words.append(state[renorm_lanes].astype(np.uint32))
            state[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << self._bits) + remainder + self._starts[batch]
        return states, np.concatenate(words[::-1])

    def decode(self, states: np.ndarray, words: np.ndarray, count: int) -> np.ndarray:
        """Decode ``count`` symbols from the ``states`` and ``words`` returned by :meth:`encode`."""
        states = states.astype(np.int64)
        symbols = np.empty(count, np.uint32)
        read_offset = 0
        for start in range(0, count, len(states)):
            state = states[: count - start]
            slot = state & ((1 << self._bits) - 1)
            symbols[start : start + len(state)] = batch = self._symbol_at[slot].astype(
                np.intp
            )
            state[:] = (
                self.frequencies[batch] * (state >> self._bits)
                + slot
                - self._starts[batch]
            )
            renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[read_offset : read_offset + len(renorm_lanes)]
            )
            read_offset += len(renorm_lanes)
        return symbols

    @cached_property
    def _symbol_at(self) -> np.ndarray:
        alphabet_size = len(self.frequencies)
        return np.arange(alphabet_size, dtype=np.min_scalar_type(alphabet_size)).repeat(
            self.frequencies
        )
