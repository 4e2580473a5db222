"""Strict parsing of JSON strings that may be truncated, have trailing data or not be JSON at all.

Spark's parsers stop after the first value and ignore the rest. To detect trailing data, the input
is wrapped in an envelope as the first element of an array. It is a single complete value only if
the array has two elements and the second is the sentinel. The sentinel key is random, so the input
cannot spoof it.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    get,
    lit,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from tallywatch.functions import ColumnOrName, as_column

_SENTINEL_KEY = f"seal{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_CORRUPT_RECORD_OPTIONS = {
    **_STRICT_JSON_OPTIONS,
    "columnNameOfCorruptRecord": "misfit",
}


def parse_json_object(text: ColumnOrName, schema: str) -> Column:
    """Parse ``text`` as a struct of type ``schema``; null unless it is one complete JSON object.

    The schema's leaf fields must be strings. A value of the wrong type becomes null without
    affecting other fields. The fast path (``from_json``) cannot do that, so the few records it
    marks as corrupt are reparsed as variants. Variants reject duplicate keys, so records with
    those fall back to level-by-level parsing.

    Returns a generator expression that yields exactly one row. Filters are not pushed below a
    generator, so the text is parsed once no matter how often the struct is referenced.
    """
    struct_type = StructType.fromDDL(schema)
    envelope = _wrap_in_envelope(text)
    fields_ddl = ", ".join(field.simpleString() for field in struct_type)
    envelope_schema = f"struct<{_SENTINEL_KEY}: array<struct<{fields_ddl}, {_SENTINEL_KEY}: string>>, misfit: string>"

    def reparse_if_corrupt(parsed: Column) -> Column:
        from_variant = try_variant_get(try_parse_json(envelope), "$", envelope_schema)
        fallback = coalesce(
            from_variant,
            _parse_json_by_level(envelope, StructType.fromDDL(envelope_schema)),
        )
        return when(parsed["misfit"].isNull(), parsed).otherwise(fallback)[
            _SENTINEL_KEY
        ]

    def extract_payload(elements: Column) -> Column:
        payload = get(elements, 0)
        is_complete = (
            (size(elements) == 2)
            & get(elements, 1)[_SENTINEL_KEY].isNotNull()
            & payload.isNotNull()
        )
        return when(
            is_complete,
            struct(*(payload[name].alias(name) for name in struct_type.names)),
        )

    parse_results = transform(
        array(from_json(envelope, envelope_schema, _CORRUPT_RECORD_OPTIONS)),
        reparse_if_corrupt,
    )
    return explode(transform(parse_results, extract_payload))


def parse_json_variant(text: ColumnOrName) -> Column:
    """Parse ``text`` as a variant; null unless it is exactly one JSON value of any type."""
    parsed = try_parse_json(_wrap_in_envelope(text))
    is_complete = try_variant_get(
        parsed, f"$.{_SENTINEL_KEY}[1].{_SENTINEL_KEY}", "boolean"
    )
    return when(
        is_complete, try_variant_get(parsed, f"$.{_SENTINEL_KEY}[0]", "variant")
    )


def canonicalize_json(text: ColumnOrName) -> Column:
    """Serialize JSON in a canonical form. Invalid JSON is returned unchanged."""
    return coalesce(to_json(parse_json_variant(text)), text)


def quote_json_string(text: ColumnOrName) -> Column:
    """Encode ``text`` as a quoted JSON string, preserving nulls."""
    return to_json(as_column(text).cast("variant"))


def extract_json_number(value: ColumnOrName, number_type: str = "double") -> Column:
    """Extract a number from a variant; null otherwise, even for numeric strings, which stay quoted."""
    return to_json(value).try_cast(number_type)


def _wrap_in_envelope(text: ColumnOrName) -> Column:
    return concat(
        lit(f'{{"{_SENTINEL_KEY}":['),
        as_column(text),
        lit(f',{{"{_SENTINEL_KEY}":true}}]}}'),
    )


def _parse_json_by_level(text: Column, data_type: DataType) -> Column:
    """Parse JSON one nesting level at a time, reading members as strings to avoid type mismatches."""
    if isinstance(data_type, ArrayType):
        elements = from_json(text, "array<string>", _STRICT_JSON_OPTIONS)
        return transform(
            elements,
            lambda element: _parse_json_by_level(element, data_type.elementType),
        )
    if not isinstance(data_type, StructType):
        return text

    def parse_fields(raw_struct: Column) -> Column:
        fields = (
            _parse_json_by_level(raw_struct[field.name], field.dataType).alias(
                field.name
            )
            for field in data_type
        )
        return when(text.startswith("{"), struct(*fields))

    string_schema = ", ".join(f"{name} string" for name in data_type.names)
    return transform(
        array(from_json(text, string_schema, _STRICT_JSON_OPTIONS)), parse_fields
    )[0]
