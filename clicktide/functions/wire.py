"""Parsing and serialization helpers for the JSON wire format."""

import secrets
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Wire format timestamps are ISO-8601 with microseconds and a numeric offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)
_CANONICAL_INTEGER_PATTERN = r"\A(?:0|[1-9]\d{0,17})\z"
_OTHER_JSON_VALUE_PATTERN = r"\A(?:[\[{]|true\z|false\z|-?\d+[.eE][-+\deE]+\z)"
_LIST = secrets.token_hex(6)
_SEAL = secrets.token_hex(6)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_json_envelope(payload: Column, field_names: Sequence[str]) -> Column:
    """Parse top-level fields of ``payload`` as strings, for use with ``unwrap_json_envelope``.

    On its own, ``from_json`` ignores trailing content and returns partial results for malformed
    JSON. To detect both, the payload is wrapped in an array and followed by a sentinel. The array's
    key and the sentinel are random, so producers cannot forge them. The sentinel is the second
    element only if the payload is exactly one complete value.
    """
    body_schema = StructType(
        [StructField(name, StringType()) for name in (*field_names, "seal")]
    )
    envelope_schema = (
        StructType().add(_LIST, ArrayType(body_schema)).add("corrupt", StringType())
    )
    text = try_validate_utf8(payload.cast("string"))
    wrapped = concat(lit(f'{{"{_LIST}":['), text, lit(f',{{"seal":"{_SEAL}"}}]}}'))
    return from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)


def unwrap_json_envelope(envelope: Column) -> Column:
    """Return the parsed fields as a struct, or null if the payload was not a single JSON object."""
    has_sentinel = get(envelope[_LIST], 1)["seal"] == _SEAL
    return when(has_sentinel & envelope["corrupt"].isNull(), get(envelope[_LIST], 0))


def extract_string_or_integer(text: Column, payload: Column, field_name: str) -> Column:
    """Return the field's parsed ``text`` if it is a string or integer in ``payload``, else null.

    The parser converts every JSON type to a string. The payload is re-parsed only when ``text``
    could have come from another type.
    """
    value = try_variant_get(
        try_parse_json(payload.cast("string")), f"$.{field_name}", "variant"
    )
    return when(
        ~text.rlike(_OTHER_JSON_VALUE_PATTERN) | (schema_of_variant(value) == "STRING"),
        text,
    )


def may_contain_json_string(payload: Column, value: str) -> Column:
    """Check whether ``payload`` may contain the JSON string ``value``, which must be plain ASCII.

    There are no false negatives: the string either appears literally or has at least one character
    written as a Unicode escape.
    """
    escape_prefixes = sorted({f"\\u{ord(char) >> 4:03x}" for char in value})
    text = payload.cast("string")
    return reduce(
        or_, (text.contains(substring) for substring in (value, *escape_prefixes))
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or an offset; null for other formats or invalid dates."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def parse_canonical_integer(text: Column) -> Column:
    """Cast ``text`` to long if it is a non-negative integer that round-trips exactly, else null."""
    return when(text.rlike(_CANONICAL_INTEGER_PATTERN), text.try_cast("long"))
