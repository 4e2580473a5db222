"""Patterns for detecting PII and credentials, in Java regex syntax."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat,
    concat_ws,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    upper,
    when,
)


class EntityFormat(NamedTuple):
    """One format of an entity ``kind``: a ``lead`` prefix to preserve and a ``value`` to replace."""

    kind: str
    lead: str
    value: str


_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_DOMAIN = r"(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}"
_SECRET_SETTING_NAME = (
    r"(?i:(?:access|api|secret)[_-]?key|password|secret|token)[\"']? {0,4}"
)
_SECRET_ASSIGNMENT = _SECRET_SETTING_NAME + r"[=:] {0,4}[\"']?"
_VENDOR_KEY_PREFIX = "AKIA|gh[opsu]_|sk-|xox[abp]-"
_PRIVATE_KEY_HEADER = r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----\r?\n"
_HEX_PAIR = r"\p{XDigit}{2}"
_HEX_GROUP = r"\p{XDigit}{1,4}+"

# Prefixes of global, private and link-local IPv6 addresses, to match "fe80::1" but not "face::add".
_IPV6_PREFIX = r"(?:[23]\p{XDigit}{3}|(?i:fd\p{XDigit}{2}|fe80))"

# Treat an unquoted word after a colon as prose if it has no digits and more text follows on the line.
_NOT_PROSE = r"(?:(?<!: {0,4})|(?=[A-Za-z_+/-]++(?:\d|=|[ \t\r]*+(?:\n|\z))))"

# Order matters: if two formats match at the same position, the first takes precedence.
ENTITY_FORMATS = (
    EntityFormat("email", "", r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@" + _DOMAIN),
    EntityFormat(
        "secret", _PRIVATE_KEY_HEADER, r"[\p{Alnum}+/]{16,}+(?:\r?\n[\p{Alnum}+/]++)*+"
    ),
    EntityFormat(
        "secret",
        f"(?:{_SECRET_ASSIGNMENT})?eyJ",
        r"[\w-]{8,1024}+\.[\w-]{8,}+\.[\w-]{8,}+",
    ),
    EntityFormat("secret", _SECRET_ASSIGNMENT, _NOT_PROSE + r"[\w+/-]{8,}+(?!@)"),
    EntityFormat("secret", _VENDOR_KEY_PREFIX, r"[\w-]{16,}+"),
    EntityFormat(
        "iban", "", r"[A-Z]{2}\d{2} ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"
    ),
    EntityFormat("ipv4", r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityFormat("ipv6", "", f"{_HEX_GROUP}(?::{_HEX_GROUP}){{7}}"),
    EntityFormat(
        "ipv6", "", f"{_IPV6_PREFIX}(?::{_HEX_GROUP}){{0,5}}:(?::{_HEX_GROUP}){{1,6}}"
    ),
    EntityFormat("mac", "", f"{_HEX_PAIR}(?::{_HEX_PAIR}){{5}}"),
    EntityFormat(
        "card", "", r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
    ),
    EntityFormat("ssn", "", r"\d{3}-\d{2}-\d{4}"),
    EntityFormat(
        "phone",
        r"(?:\+1[ .-]?)?",
        r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[.-]\d{4}",
    ),
    EntityFormat(
        "phone", r"\+\d{1,3}[ .-]", r"(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
    ),
    EntityFormat("phone", r"\+\d", r"\d{8,13}"),
)

# Common given names by script and gender. Names that are also everyday words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amanda Anna Barbara Camille Carmen Charlotte Claire Elena
        Elizabeth Emily Emma Fatima Hannah Helga Isabel Jane Jennifer Jessica Julia Karen Laura
        Linda Lucía Maria Marie Mary Olivia Patricia Priya Sarah Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andrew Antonio Bob Carlos Charles Daniel David Diego Edward George
        Hans Henry Jacques James Javier John José Joseph Juan Klaus Louis Luca Michael Miguel Omar
        Paul Peter Pierre Richard Robert Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}

# Honorifics, which mark the next word as a name.
_TITLES = r"(?:Dr|Mme|Mr|Mrs|Ms|Prof|Sr|Sra)\.?|Frau|Herr|Madame|Monsieur|Señor|Señora"

_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_NAME_WORD = r"(?:O['’]|Ma?c)?\p{Lu}\p{Ll}{1,30}"
_NAME_PART = rf"(?!(?:{_TITLES}) ){_NAME_WORD}(?:-{_NAME_WORD})?"

# Initials and surname particles, which appear between the parts of a name and are not replaced.
_NAME_PARTICLES = r"(?:(?:\p{Lu}\.|da|de|del|der|di|la|van|von) ){0,3}"

_PERSON_PATTERN = (
    rf"(?=\p{{Lu}}){_START}(?:(?:{_TITLES}) |(?=(?:{_GIVEN_NAME_PATTERN}) {_NAME_PARTICLES}\p{{Lu}}[\p{{L}}'’]))"
    rf"((?:(?:{_GIVEN_NAME_PATTERN}) ){{0,3}}{_NAME_PARTICLES}{_NAME_PART}(?: {_NAME_PARTICLES}{_NAME_PART})?){_END}"
)


def extract_person_names(text: Column) -> Column:
    """Extract the words of names that follow a title or pair a known given name with another word.

    Each word is also returned in uppercase, as it would appear in headings and signatures.
    """
    full_names = array_join(regexp_extract_all(text, lit(_PERSON_PATTERN), 1), " ")
    words = array_distinct(regexp_extract_all(full_names, lit(_NAME_WORD), 0))
    return flatten(transform(words, lambda word: array(word, upper(word))))


def build_mention_pattern(names: Column) -> Column:
    """Build a regex matching every entity format and any occurrence of ``names``, even standalone."""
    formats = "|".join(
        f"(?:{prefix})(?:{value})" for _, prefix, value in ENTITY_FORMATS
    )
    alternation = concat_ws("|", lit(formats), names)
    return concat(lit(f"{_START}(?:"), alternation, lit(f"){_END}"))


def may_contain_entity_format(text: Column) -> Column:
    """Prefilter cheaply so most texts skip the full regex; every format contains one of these markers."""
    return text.rlike("[0-9@:=]") | text.rlike(f"{_VENDOR_KEY_PREFIX}|eyJ|-----BEGIN")


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of its ``kind``, preserved ``lead`` and ``written`` value."""

    def build_struct(kind, prefix, value):
        return struct(
            lit(kind).alias("kind"), prefix.alias("lead"), value.alias("written")
        )

    is_given_name = mention.isin(
        *_GIVEN_NAME_PATTERN.split("|"), *_GIVEN_NAME_PATTERN.upper().split("|")
    )
    cases = when(is_given_name, build_struct("given_name", lit(""), mention))
    for kind, prefix, value in ENTITY_FORMATS:
        pattern = f"^({prefix})({value})$"
        parts = (regexp_extract(mention, pattern, group) for group in (1, 2))
        cases = cases.when(mention.rlike(pattern), build_struct(kind, *parts))
    return cases.otherwise(build_struct("surname", lit(""), mention))
