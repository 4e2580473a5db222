"""Column expressions that generate surrogates preserving an entity's type, script and format."""

import hmac
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    conv,
    create_map,
    initcap,
    left,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    sha2,
    split,
    substr,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
    zip_with,
)

from tallywatch.llm.entities import GIVEN_NAMES
from tallywatch.llm.expressions import let

# Entity kinds whose separators are formatting rather than part of the value.
_NUMBER_KINDS = ("card", "iban", "phone", "ssn")

# Alphabets to alternate between for each script: consonants, then vowels if the script has them.
_LATIN_LETTERS = ("bdfghklmnprstvz", "aeiou")
_LETTERS_BY_SCRIPT = {
    "Arabic": ("بتجحدرسعفقكلمن", "اوي"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζθκλμνπρτφ", "αεηιο"),
    "Han": ("王李张刘陈杨黄赵周吴", "伟芳敏静磊洋勇杰涛明"),
    "Hangul": ("김이박최정강조윤", "민서지현준우영수"),
    "Hebrew": ("בגדזחטלסקרשת", "אהוי"),
}

# Surname suffixes that indicate gender in Slavic languages and Greek.
_GENDERED_SUFFIX_PATTERN = "(?<=..)(?:[оеё]ва?|ина?|ская|ский|ová|sk[ai]|ας|ης|ος|ου)$"

# From this attempt on, a surrogate may be longer than the original value, so retries can still
# succeed when a format's value space is exhausted.
_FORMAT_PRESERVING_ATTEMPTS = 6


def canonicalize_entity(kind: Column, mention: Column) -> Column:
    """Normalize a mention to the canonical form shared by all mentions of the entity."""
    return (
        when(kind == "secret", mention)
        .when(
            kind.isin(*_NUMBER_KINDS),
            lower(regexp_replace(mention, r"[^\p{Alnum}]", "")),
        )
        .otherwise(lower(mention))
    )


def substitute_given_name(name: Column, key: str) -> Column:
    """Map a given name to the next one of the same script and gender, in secret-keyed HMAC order."""
    map_args = []
    for names in GIVEN_NAMES.values():
        cycle = sorted(
            names,
            key=lambda given_name: hmac.digest(
                key.encode(), given_name.encode(), "sha256"
            ),
        )
        map_args += [
            given_name
            for pair in zip(cycle, cycle[1:] + cycle[:1])
            for given_name in pair
        ]
    map_args += [given_name.upper() for given_name in map_args]
    return try_element_at(create_map(*map(lit, map_args)), name)


def generate_surrogate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    """Generate a canonical surrogate deterministically from the key, entity and attempt number."""
    inner_hash = sha2(concat_ws("\0", lit(key), lit(attempt), kind, entity), 256)
    pad_length = max(attempt - _FORMAT_PRESERVING_ATTEMPTS + 1, 0)
    template = lower(concat(repeat(left(entity, lit(1)), pad_length), entity))

    def generate_by_kind(seed):
        is_hex = template.rlike(r"^[0-9a-f:-]+$")
        letters = when(is_hex, string.hexdigits[10:16]).otherwise(
            string.ascii_lowercase
        )
        return (
            when(
                kind == "surname",
                _randomize_stem(template, _GENDERED_SUFFIX_PATTERN, seed),
            )
            .when(kind == "email", _randomize_stem(template, r"\.[^.]+$", seed))
            .when(
                kind == "ipv4",
                _generate_ipv4_address(entity, seed, keep_widths=not pad_length),
            )
            .when(kind == "card", _generate_card_number(template, seed))
            .when(kind == "iban", _generate_iban(entity, seed))
            .otherwise(
                let(
                    letters,
                    lambda alphabet: _randomize_characters(template, seed, alphabet),
                )
            )
        )

    return let(sha2(concat(lit(key), inner_hash), 256), generate_by_kind)


def format_surrogate(kind: Column, surrogate: Column, mention: Column) -> Column:
    """Format a canonical surrogate to match the case and separators of the original mention."""
    return (
        when((kind == "surname") & (mention == upper(mention)), upper(surrogate))
        .when(kind == "surname", initcap(surrogate))
        .when(kind.isin(*_NUMBER_KINDS), upper(_restore_separators(surrogate, mention)))
        .otherwise(_restore_case(surrogate, mention))
    )


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _seeded_index(num_choices: Column | int, seed: Column, position: Column) -> Column:
    return pmod(xxhash64(seed, position), lit(num_choices)).cast("int")


def _randomize_characters(
    template: Column, seed: Column, letters: Column | None = None
) -> Column:
    """Randomize each digit and letter. Without ``letters``, generate syllables in the original script."""

    def randomize_character(character, position):
        def select_alphabet(alphabets):
            return when(position % 2 == 0, alphabets[0]).otherwise(alphabets[1])

        def sample_character(alphabet):
            return substr(
                alphabet, _seeded_index(length(alphabet), seed, position) + 1, lit(1)
            )

        choices = when(character.rlike(r"\p{N}"), string.digits)
        choices = choices.when(character.rlike(r"\P{L}"), character)
        if letters is None:
            for script, alphabets in _LETTERS_BY_SCRIPT.items():
                choices = choices.when(
                    character.rlike(rf"\p{{Is{script}}}"), select_alphabet(alphabets)
                )
        choices = choices.otherwise(
            select_alphabet(_LATIN_LETTERS) if letters is None else letters
        )
        return let(choices, sample_character)

    return array_join(transform(_split_characters(template), randomize_character), "")


def _randomize_stem(template: Column, suffix_pattern: str, seed: Column) -> Column:
    stem = regexp_replace(template, suffix_pattern, "")
    return concat(
        _randomize_characters(stem, seed), regexp_extract(template, suffix_pattern, 0)
    )


def _generate_ipv4_address(template: Column, seed: Column, keep_widths: bool) -> Column:
    def randomize_octet(octet, position):
        width = length(octet) if keep_widths else lit(0)
        min_value, num_choices = (
            lit(by_width)[width] for by_width in ([0, 1, 10, 100], [256, 9, 90, 155])
        )
        return (min_value + _seeded_index(num_choices, seed, position)).cast("string")

    return array_join(transform(split(template, r"\."), randomize_octet), ".")


def _generate_card_number(template: Column, seed: Column) -> Column:
    """Generate a Luhn-valid card number, preserving the first digit, which identifies the network."""

    def append_check_digit(payload):
        def compute_luhn_term(digit, position):
            doubled = translate(digit, string.digits, "0246813579")
            return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

        luhn_terms = transform(_split_characters(reverse(payload)), compute_luhn_term)
        checksum = aggregate(luhn_terms, lit(0), lambda acc, x: acc + x)
        return concat(payload, pmod(-checksum, lit(10)).cast("string"))

    middle_digits = substr(template, lit(2), length(template) - 2)
    return let(
        concat(left(template, lit(1)), _randomize_characters(middle_digits, seed)),
        append_check_digit,
    )


def _generate_iban(template: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid ISO 7064 check digits."""
    country_code = left(template, lit(2))

    def update_mod97(remainder, character):
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    def add_check_digits(bban):
        remainder = aggregate(
            _split_characters(concat(bban, country_code, lit("00"))),
            lit(0),
            update_mod97,
        )
        return concat(country_code, lpad((98 - remainder).cast("string"), 2, "0"), bban)

    return let(_randomize_characters(substr(template, lit(5)), seed), add_check_digits)


def _restore_separators(surrogate: Column, mention: Column) -> Column:
    def count_alnum(text):
        return regexp_count(text, lit(r"\p{Alnum}"))

    def append_character(acc, character):
        next_character = substr(surrogate, count_alnum(acc) + 1, lit(1))
        return concat(
            acc, when(count_alnum(character) > 0, next_character).otherwise(character)
        )

    formatted = aggregate(_split_characters(mention), lit(""), append_character)
    return concat(formatted, substr(surrogate, count_alnum(mention) + 1))


def _restore_case(surrogate: Column, mention: Column) -> Column:
    def match_case(replacement, original):
        return when(original != lower(original), upper(replacement)).otherwise(
            replacement
        )

    return array_join(
        zip_with(_split_characters(surrogate), _split_characters(mention), match_case),
        "",
    )
