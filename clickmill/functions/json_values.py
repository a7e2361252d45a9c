"""Typed extraction of JSON values. Missing or mistyped values return null instead of raising an error."""

from __future__ import annotations

import uuid

# Numbers that would lose precision in a VARIANT are wrapped in an object that holds their text under this key.
RAW_NUMBER_KEY = f"n{uuid.uuid4().hex[:16]}"


def integer_sql(text: str) -> str:
    """Parse a quoted or unquoted 64-bit JSON integer from the value's text."""
    return (
        rf"CASE WHEN {text} RLIKE r'\A-?[0-9]+\z' THEN try_cast({text} AS BIGINT) END"
    )


def string_sql(variant: str) -> str:
    """Extract and unescape a JSON string."""
    return f"CASE WHEN schema_of_variant({variant}) = 'STRING' THEN CAST({variant} AS STRING) END"


def number_sql(variant: str) -> str:
    """Extract any JSON number as the nearest double."""
    return f"CASE WHEN {json_type_sql(variant)} = 'number' THEN CAST({text_sql(variant)} AS DOUBLE) END"


def boolean_sql(variant: str) -> str:
    """Extract a JSON boolean."""
    return f"CASE WHEN schema_of_variant({variant}) = 'BOOLEAN' THEN CAST({variant} AS BOOLEAN) END"


def identifier_sql(variant: str) -> str:
    """Extract a JSON string, or an integer of any length, as a string."""
    return rf"""CASE WHEN schema_of_variant({variant}) RLIKE r'\A(?:STRING|BIGINT|DECIMAL\([0-9]+,0\))'
        THEN CAST({variant} AS STRING) ELSE regexp_substr({_raw_number_sql(variant)}, r'\A-?[0-9]+\z') END"""


def json_type_sql(variant: str) -> str:
    """Return the JSON type name: string, number, boolean, null, array or object."""
    return f"""IF({_raw_number_sql(variant)} IS NOT NULL, 'number', map(
        'STRI', 'string', 'BIGI', 'number', 'DECI', 'number', 'DOUB', 'number',
        'BOOL', 'boolean', 'VOID', 'null', 'ARRA', 'array', 'OBJE', 'object'
    )[left(schema_of_variant({variant}), 4)])"""


def text_sql(variant: str) -> str:
    """Convert a JSON value to text: strings are unescaped, null stays null and other values are serialised as JSON."""
    return _restore_numbers_sql(f"CAST({variant} AS STRING)")


def object_sql(variant_map: str) -> str:
    """Serialise a map of JSON values as a JSON object."""
    return _restore_numbers_sql(f"to_json({variant_map})")


def _raw_number_sql(variant: str) -> str:
    return f"try_variant_get({variant}, '$.{RAW_NUMBER_KEY}', 'STRING')"


def _restore_numbers_sql(text: str) -> str:
    return rf"""regexp_replace({text}, r'\x7B"{RAW_NUMBER_KEY}":"([^"]*)"\x7D', '$1')"""
