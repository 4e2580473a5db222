"""Document-level text counts and ratios, computed using only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallywatch.llm.documents import WORD_PATTERN
from tallywatch.llm.expressions import let

# Must be a power of two, because window hashes are built by repeatedly doubling the width.
REPEAT_WINDOW = 8

# Regex character class for each count column.
_CHARACTER_COUNT_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_digits": "[0-9]",
    "n_stops": "[.!?]",
}

# The numerator and denominator of each ratio.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by :data:`RATIOS`. ``text`` must not be null.

    ``word_chars`` counts code points in words. Lines without a word are ignored, and a line is a
    duplicate if it equals an earlier one. ``n_repeat_words`` counts the words covered by any
    repeated 8-gram, including its first occurrence.
    """

    def build_counts(words, lines):
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_distinct_words": size(array_distinct(words)),
            "n_repeat_words": let(_window_hashes(words), _count_words_in_repeats),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in _CHARACTER_COUNT_PATTERNS.items()
            },
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    word_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words,
        lambda words: let(word_lines, lambda lines: build_counts(words, lines)),
    )


def build_ratio_columns() -> dict[str, Column]:
    """Build each ratio expression from the count columns. A zero denominator yields 0."""
    return {
        name: col(numer) / greatest(denom, lit(1))
        for name, (numer, denom) in RATIOS.items()
    }


def _window_hashes(words: Column, width: int = REPEAT_WINDOW) -> Column:
    if width == 1:
        return transform(words, lambda word: xxhash64(word))

    def combine_hashes(hashes):
        count = greatest(size(hashes) - width // 2, lit(0))
        left_half = F.slice(hashes, 1, count)
        right_half = F.slice(hashes, width // 2 + 1, count)
        return zip_with(
            left_half, right_half, lambda left, right: xxhash64(left, right)
        )

    return let(_window_hashes(words, width // 2), combine_hashes)


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated windows.

    Sorting makes duplicate hashes adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_repeat_starts(ordered):
        def is_duplicate(window, index):
            return window["hash"].isin(
                *(get(ordered, index + step)["hash"] for step in (-1, 1))
            )

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts):
        def words_until_next(start, index):
            return least(get(starts, index + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, words_until_next), lit(0), lambda acc, x: acc + x
        )

    def with_start(window_hash, start):
        return struct(window_hash.alias("hash"), start.alias("start"))

    count = let(
        let(sort_array(transform(windows, with_start)), find_repeat_starts),
        count_covered_words,
    )
    return when(size(array_distinct(windows)) < size(windows), count).otherwise(0)
