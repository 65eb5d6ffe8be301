"""Strict JSON parsing and field validation.

Spark's JSON parsers stop after the first value, so they accept ``{"id": 1} trailing text``. These
functions wrap the input in an array and append its checksum. The checksum is parsed as the second
element only if the input is exactly one JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    explode,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}

# Maps Spark variant types to JSON types; all unlisted types are numbers.
_KINDS = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}

_OBJECT_START_PATTERN = r"\A\s*\{"
# Captures the text before the next unquoted number with a fraction or exponent, then the number itself.
_NEXT_FLOAT_PATTERN = (
    r"""\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)(-?\d[\d.eE+-]*+)"""
)
_CONTAINS_DOUBLE_PATTERN = r"""[:,\[](-?\d+\.\d+(E-?\d+)?|"-?Infinity")[,}\]]"""
# ISO-8601 timestamp with optional fractional seconds and a required time zone.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)\z"
)


def parse_with_checksum(text: Column, schema: StructType, carrier: str) -> Column:
    """Parse JSON with an explicit schema; unwrap the result with ``extract_verified_object``.

    The checksum is appended as a second object, in the schema's string field named by ``carrier``.
    """
    envelope_schema = StructType(
        [StructField("items", ArrayType(schema)), StructField("unparsed", StringType())]
    )
    envelope_json = concat(
        lit('{"items":['), text, lit(f',{{"{carrier}":"'), _checksum(text), lit('"}]}')
    )
    return from_json(envelope_json, envelope_schema, _STRICT_OPTIONS)


def extract_verified_object(envelope: Column, text: Column, carrier: str) -> Column:
    """Return the parsed struct, or null unless ``text`` was a single object matching the schema."""
    is_valid = envelope["unparsed"].isNull() & (
        get(envelope["items"], 1)[carrier] == _checksum(text)
    )
    return when(is_valid, get(envelope["items"], 0))


def _checksum(text: Column) -> Column:
    return xxhash64(text).cast("string")


def extract_raw_field(text: Column, key: str, parsed: Column) -> Column:
    """Extract a field as JSON text, preserving its numeric literals exactly.

    When Spark parses a nested value into a string (``parsed``), it converts floats to doubles, which
    can be lossy. If there are any, the object is reparsed with them quoted and tagged with a marker.
    """
    marker = concat(lit("number "), _checksum(text), lit(" "))
    quoted_json = regexp_replace(
        text, lit(_NEXT_FLOAT_PATTERN), concat(lit('$1"'), marker, lit('$2"'))
    )
    quoted_field = from_json(quoted_json, StructType([StructField(key, StringType())]))[
        key
    ]
    raw_field = regexp_replace(
        quoted_field, concat(lit('"'), marker, lit('([^"]*)"')), lit("$1")
    )
    return when(parsed.rlike(_CONTAINS_DOUBLE_PATTERN), raw_field).otherwise(parsed)


def is_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object."""
    return text.rlike(_OBJECT_START_PATTERN) & _has_valid_checksum(
        _parse_variant_with_checksum(text), text
    )


def parse_object_variant(text: Column) -> Column:
    """Parse ``text`` as a variant; return null unless it is exactly one well-formed JSON object."""

    def unwrap(envelope: Column) -> Column:
        return when(
            _has_valid_checksum(envelope, text),
            try_variant_get(envelope, "$[0]", "variant"),
        )

    # Transform a single-element array so the envelope is parsed once despite being referenced twice.
    return when(
        text.rlike(_OBJECT_START_PATTERN),
        get(transform(array(_parse_variant_with_checksum(text)), unwrap), 0),
    )


def _parse_variant_with_checksum(text: Column) -> Column:
    return try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    )


def _has_valid_checksum(envelope: Column, text: Column) -> Column:
    return try_variant_get(envelope, "$[1]", "bigint").eqNullSafe(xxhash64(text))


def prevent_inlining(column: Column) -> Column:
    """Wrap a column in a generator so downstream steps do not re-evaluate it.

    Spark inlines a projected expression into every filter that references it, which would repeat
    the parsing. Generator output is not inlined.
    """
    return explode(array(column))


def json_kind(variant: Column) -> Column:
    """Return a variant's JSON type as ``kind``: object, array, string, boolean, null or number."""
    sql_type = substring_index(schema_of_variant(variant), "<", 1)
    kind_map = create_map(*[lit(name) for pair in _KINDS.items() for name in pair])
    return coalesce(try_element_at(kind_map, sql_type), lit("number")).alias("kind")


def variant_to_map(variant: Column) -> Column:
    """Cast a variant object to a map of keys to variants; return null for non-objects."""
    return variant.try_cast("map<string, variant>")


def key_kinds(variant: Column, prefix: str) -> Column:
    """Return an array with each key's prefixed ``path`` and ``kind``; empty for non-objects."""

    def describe_entry(entry: Column) -> Column:
        return struct(
            concat(lit(prefix), entry["key"]).alias("path"), json_kind(entry["value"])
        )

    return coalesce(
        transform(map_entries(variant_to_map(variant)), describe_entry), array()
    )


def extract_typed_field(variant: Column, path: str, sql_type: str) -> Column:
    """Extract the string, boolean or bigint at a dotted path; other types yield null instead of being cast."""
    value = try_variant_get(variant, f"$.{path}", "variant")
    return when(schema_of_variant(value) == sql_type.upper(), value.cast(sql_type))


def digits_to_long(text: Column) -> Column:
    """Cast a string of ASCII digits to bigint; return null for other input or on overflow."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or a UTC offset; return null if it is invalid."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))
