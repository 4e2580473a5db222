"""Token windows over literal text and over templates with typed slots for numbers, names and units."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywatch.llm.kernels.hashing import HashIndex, hash_spans, hash_windows, mix64
from tallywatch.llm.kernels.ragged import Ragged, concat_ranges
from tallywatch.llm.kernels.words import Words, to_terminated_bytes

# Slot types, stored in the two lowest bits of each slot value.
FIXED, NUMBER, NAME, UNIT = range(4)

# Spelled-out numbers, units (recognised only after a number), and common sentence-initial words
# that are not treated as names even when capitalised.
_KNOWN_WORDS = {
    NUMBER: """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen
        fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty
        ninety hundred thousand million billion dozen""",
    UNIT: """mm cm m km meter meters metre metres kilometer kilometers kilometres inch inches foot
        feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces lb lbs pound
        pounds ton tons ml l liter liters litre litres cup cups gallon gallons second seconds minute
        minutes hour hours day days week weeks month months year years mph cent cents dollar dollars
        euro euros yen percent degree degrees""",
    FIXED: """a after an and as at before but by calculate each every find for from given he her his
        how i if in is it its of on she so suppose that the their then there these they this to we
        what when where which while who why with you""",
}
_KNOWN_WORD_HASHES = Words(pa.array(_KNOWN_WORDS.values(), pa.string())).by_text()
_KNOWN_INDEX = HashIndex(_KNOWN_WORD_HASHES.values)
_KNOWN_TYPES = np.append(
    np.repeat(list(_KNOWN_WORDS), _KNOWN_WORD_HASHES.sizes), NAME
).astype(np.uint8)

_GAP, _LETTER, _DIGIT = range(3)
_BYTE_KINDS = bytes(
    (
        _LETTER
        if byte > 127 or chr(byte).isalpha()
        else _DIGIT if chr(byte).isdigit() else _GAP
    )
    for byte in range(256)
)


@dataclass(frozen=True)
class TokenView:
    """Token hashes per text (``symbols``) and placeholder values (``slots``, 0 for fixed tokens)."""

    symbols: Ragged
    slots: np.ndarray
    is_template: bool

    def hash_windows(self, width: int) -> np.ndarray:
        """Hash the window starting at each token. Literal and template views hash differently."""
        return hash_windows(self.symbols.values, width) + np.uint64(self.is_template)

    def describe(
        self, starts: np.ndarray, width: int
    ) -> dict[str, np.ndarray | pa.Array]:
        """Return metadata for the windows at ``starts``, dropping any that cross a text boundary."""
        offsets = self.symbols.offsets
        rows = offsets.searchsorted(starts, "right") - 1
        in_bounds = starts + width <= offsets[rows + 1]
        starts, rows = starts[in_bounds], rows[in_bounds]
        slots = self.slots[starts[:, None] + np.arange(width)]
        return {
            "start": starts,
            "row": rows,
            "position": starts - offsets[rows],
            "length": self.symbols.sizes[rows],
            "is_template": np.full(len(rows), self.is_template),
            "slots": Ragged(
                slots.reshape(-1), np.arange(len(rows) + 1) * width
            ).to_lists(),
        }

    def roles(
        self, windows: dict, width: int, coverage_threshold: float
    ) -> dict[str, np.ndarray]:
        """Flag alignment anchors and search seeds, given :meth:`describe` output for all windows.

        An anchor must contain a fixed word, since slots alone match any list of numbers or names.
        In a text without fixed words, mixed slot types suffice. Seeds start as the anchors that are
        at most half slots. Anchors with progressively more slots are added until non-seed windows
        cover less than ``coverage_threshold`` of the text.
        """
        rows = windows["row"]
        token_indices = windows["start"][:, None] + np.arange(width)
        types = self.slots[token_indices] & 3
        slot_counts = (types != FIXED).sum(axis=1)
        has_only_slots = self.symbols.where(self.slots == 0).sizes == 0
        is_anchor = (slot_counts < width) | (
            has_only_slots[rows] & (types != types[:, :1]).any(axis=1)
        )
        is_seed = 2 * slot_counts <= width
        for max_slots in range(width // 2 + 1, width + 1):
            is_covered = np.zeros(len(self.slots), bool)
            is_covered[token_indices[~is_seed]] = True
            coverage = self.symbols.where(is_covered).sizes[rows] / windows["length"]
            is_seed |= (
                is_anchor
                & (slot_counts <= max_slots)
                & (coverage >= coverage_threshold)
            )
        return {"is_anchor": is_anchor, "is_seed": is_seed}


def build_token_views(texts: pa.Array) -> tuple[TokenView, TokenView]:
    """Build the literal and template views, ignoring case, punctuation and whitespace."""
    content = to_terminated_bytes(pc.replace_substring(texts, "ß", "ss"))
    kinds = _classify_bytes(content.values)
    runs = Ragged(content.values, np.append(0, np.flatnonzero(np.diff(kinds)) + 1))
    token_runs = np.flatnonzero(kinds[runs.offsets[:-1]])
    starts = runs.offsets[token_runs]
    ends = runs.offsets[token_runs + 1]
    tokens = runs.to_bytes().take(token_runs).view(pa.large_string())
    lowercased = Ragged.from_bytes(pc.utf8_lower(tokens))
    hashes = hash_spans(
        lowercased.values, lowercased.offsets[:-1], lowercased.offsets[1:]
    )
    words = Ragged(hashes, starts.searchsorted(content.offsets))

    types = _KNOWN_TYPES[_KNOWN_INDEX.find(hashes)]
    types[(types == NAME) & ~np.asarray(pc.utf8_is_title(tokens))] = FIXED
    types[kinds[starts] == _DIGIT] = NUMBER
    gaps = starts - np.roll(ends, 1)
    prev_types = np.roll(types, 1)
    is_adjacent = (gaps == 0) | (
        (gaps == 1) & (content.values[starts - 1] != ord("\n"))
    )
    types[(types == UNIT) & ~(is_adjacent & (prev_types == NUMBER))] = FIXED

    # Merge adjacent slots of the same type, so "Mary Ann" and "twenty-five" each become one slot.
    is_symbol_start = (types == FIXED) | ~is_adjacent | (types != np.roll(types, 1))
    slot_types = Ragged(types.astype(np.uint64), words.offsets).where(is_symbol_start)
    values = np.add.reduceat(hashes, np.flatnonzero(is_symbol_start))
    is_slot = slot_types.values != FIXED
    symbols = Ragged(
        np.where(is_slot, mix64(slot_types.values), values), slot_types.offsets
    )
    slots = np.where(is_slot, values << 2 | slot_types.values, 0)
    return TokenView(words, np.zeros_like(hashes), False), TokenView(
        symbols, slots, True
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Classify each byte as part of a word, a number or a separator."""
    kinds = np.frombuffer(bytearray(data).translate(_BYTE_KINDS), np.uint8)
    # Separators: Latin-1 symbols (U+0080-00BF), punctuation and currencies (U+2000-20BF), CJK punctuation.
    lead_indices = np.flatnonzero((data == 0xC2) | (data == 0xE2) | (data == 0xE3))
    lead_bytes = data[lead_indices]
    second_bytes = data[lead_indices + 1]
    lead_indices = lead_indices[
        (lead_bytes == 0xC2)
        | (second_bytes <= np.where(lead_bytes == 0xE2, 0x82, 0x80))
    ]
    kinds[concat_ranges(lead_indices, np.where(data[lead_indices] == 0xC2, 2, 3))] = (
        _GAP
    )

    between_digits = np.flatnonzero((kinds[:-2] == _DIGIT) & (kinds[2:] == _DIGIT)) + 1
    kinds[between_digits[np.isin(data[between_digits], list(b".,"))]] = _DIGIT
    return kinds
