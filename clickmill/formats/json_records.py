"""Schema-based JSON decoding that tolerates missing fields, type mismatches and malformed input.

A message is parsed if it is exactly one strictly valid JSON object. Keys are case-sensitive, and duplicate keys
keep the last value. `from_json` is not used because it accepts any value as a string and ignores trailing text.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from py4j.java_gateway import JavaClass
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from clickmill.functions import json_values
from clickmill.functions.sql_text import literal, quoted
from clickmill.functions.times import MICROSECOND_TIMESTAMP_OPTIONS
from clickmill.plans.reuse import with_column_once

# Maps each schema type to the type a field is extracted as and the function that validates the result.
# Strings are the only JSON values that can be extracted as BINARY.
_FIELD_DECODERS = {
    LongType(): ("STRING", json_values.integer_sql),
    StringType(): ("BINARY", "CAST({} AS STRING)".format),
    DoubleType(): ("VARIANT", json_values.number_sql),
    BooleanType(): ("VARIANT", json_values.boolean_sql),
}

# Spark's parser ignores anything after the first value. To detect trailing text, the input is wrapped in an
# array ending in this sentinel, which is the second element only if the input is exactly one complete value.
_SENTINEL = uuid.uuid4().hex[:16]

# Matches through the next whole number written as a decimal, such as 12.0, skipping string literals.
_UP_TO_WHOLE_FRACTION = (
    r'\G(?:[^".]++|"(?:[^"\\]++|\\.)*+"|\.(?!0++(?![0-9eE])))*+\.0++'
)

# VARIANT preserves integers of up to 38 digits, and other numbers of up to 15 digits with at most two exponent digits.
_LONG_NUMBER_HINT = r"[0-9](?:[0-9.]{15}|[eE][+-]?+[0-9]{3})"
_SHORT_NUMBER = (
    r"-?+(?:[0-9]{1,38}+|[0-9.]{1,15}+(?:[eE][+-]?+[0-9]{1,2}+)?+)(?![0-9.eE])"
)
_ANY_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_UP_TO_LONG_NUMBER = rf'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|{_SHORT_NUMBER})*+)({_ANY_NUMBER})(?=\s*+[,\]}}])'


def decode_json(
    messages: DataFrame,
    schema: str,
    json_col: str = "payload",
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a `parsed` flag and one column per field in `schema`. Missing or mistyped fields become null.

    BIGINT accepts JSON integers, quoted or not; STRING accepts strings, DOUBLE numbers and BOOLEAN booleans.
    Nested types are cast. `rename` maps field names to output column names.
    """
    raw_fields, exprs = [], []
    for field in StructType.fromDDL(schema) if schema else ():
        raw_type, value_sql = _get_field_decoder(field)
        raw_fields.append(f"{quoted(field.name)}: {raw_type}")
        exprs.append(
            f"{value_sql} AS {quoted((rename or {}).get(field.name, field.name))}"
        )
    documents = _with_parsed_object(
        messages,
        F.col(quoted(json_col)),
        "_document",
        f"STRUCT<{', '.join(raw_fields)}>",
    )
    return documents.selectExpr(
        *map(quoted, messages.columns), "_document IS NOT NULL AS parsed", *exprs
    )


def decode_json_map(
    messages: DataFrame, json_col: str = "payload", output: str = "members"
) -> DataFrame:
    """Add `output`, a map of all top-level fields with their JSON types preserved, or null if parsing fails.

    Read the values with the `json_values` helpers, which restore numbers of any length without precision loss.
    """
    raw_json = F.col(quoted(json_col))
    with_wrapped_numbers = F.regexp_replace(
        raw_json, _UP_TO_LONG_NUMBER, f'$1{{"{json_values.RAW_NUMBER_KEY}":"$2"}}'
    )
    lossless_json = F.when(
        raw_json.rlike(_LONG_NUMBER_HINT), with_wrapped_numbers
    ).otherwise(raw_json)
    prepared_df = with_column_once(messages, "_exact", lossless_json)
    return _with_parsed_object(
        prepared_df, F.col("_exact"), output, "MAP<STRING, VARIANT>"
    ).drop("_exact")


def may_exceed_parser_limits_sql(text: str) -> str:
    """Return a SQL predicate for text that may exceed Spark's JSON parser limits.

    The limits are 50,000 characters per key, 1,000 digits per number and 1,000 nesting levels.
    """
    bracket_count = f"length({text}) - length(translate({text}, {literal('[{')}, ''))"
    return f"(length({text}) > 50000 OR {bracket_count} >= 1000 OR {text} RLIKE '(?<![0-9])[0-9]{{500}}')"


def encode_json(schema: str) -> Column:
    """Serialise the columns in `schema` as a JSON object. Columns are resolved by name, not position."""
    struct_type = StructType.fromDDL(schema)
    return F.to_json(
        F.struct(*map(quoted, struct_type.names)).cast(struct_type),
        MICROSECOND_TIMESTAMP_OPTIONS,
    )


def _with_parsed_object(
    messages: DataFrame, raw_json: Column, output: str, object_type: str
) -> DataFrame:
    """Parse `raw_json` once per row into a struct or map column, which is null unless the input is one JSON object."""
    # Append an exponent so that VARIANT does not render 12.0 as the integer 12.
    with_exponents = F.regexp_replace(raw_json, _UP_TO_WHOLE_FRACTION, "$0e0")
    body = F.when(raw_json.contains(".0"), with_exponents).otherwise(raw_json)
    wrapped_df = messages.select(
        "*", F.concat(F.lit("["), body, F.lit(f',"{_SENTINEL}"]')).alias("_text")
    )
    parsed_df = with_column_once(
        wrapped_df,
        "_sealed",
        _parse_json_allowing_duplicate_keys(messages.sparkSession, "_text"),
    )
    parsed_object = F.expr(
        f"""CASE WHEN try_variant_get(_sealed, '$[1]', 'STRING') = '{_SENTINEL}'
        THEN try_variant_get(_sealed, '$[0]', {literal(object_type)}) END"""
    )
    return with_column_once(parsed_df, output, parsed_object).drop("_text", "_sealed")


def _parse_json_allowing_duplicate_keys(spark: SparkSession, json_col: str) -> Column:
    """Return a `try_parse_json(json_col)` expression that keeps the last value for duplicate keys.

    Spark normally reads this setting from the session config at query time. Setting it on the expression
    avoids modifying the caller's session.
    """

    def get_jvm_class(name: str) -> JavaClass:
        return getattr(spark._jvm, f"org.apache.spark.sql.{name}")

    attribute = get_jvm_class("catalyst.analysis.UnresolvedAttribute").quoted(json_col)
    parse_expr = get_jvm_class("catalyst.expressions.variant.ParseJson")(
        attribute, False
    ).replacement()
    arguments = parse_expr.arguments().updated(
        1, get_jvm_class("catalyst.expressions.Literal").TrueLiteral()
    )
    return Column(
        get_jvm_class("classic.ExpressionUtils").column(
            parse_expr.withNewChildren(arguments)
        )
    )


def _get_field_decoder(field: StructField) -> tuple[str, str]:
    """Return the type to extract `field` as, and the SQL that converts the extracted value to its output column."""
    raw_sql = f"_document.{quoted(field.name)}"
    if isinstance(field.dataType, ArrayType | MapType | StructType | VariantType):
        return field.dataType.simpleString(), raw_sql
    if field.dataType not in _FIELD_DECODERS:
        raise ValueError(
            f"member {field.name} cannot be declared as {field.dataType.simpleString()}"
        )
    raw_type, decoder = _FIELD_DECODERS[field.dataType]
    return raw_type, decoder(raw_sql)
