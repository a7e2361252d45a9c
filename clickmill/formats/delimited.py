"""Parsing for unquoted delimited lines, such as web server logs."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.functions.sql_text import quoted
from clickmill.plans.reuse import with_column_once


def with_fields(
    lines: DataFrame, line_col: Column | str, delimiter: str = "|"
) -> DataFrame:
    """Add a `fields` array by splitting on a literal delimiter. Empty fields are kept and quotes are not special."""
    return with_column_once(lines, "fields", F.split(line_col, re.escape(delimiter)))


def decode_delimited(
    lines: DataFrame, schema: str, line_col: str, delimiter: str = "|"
) -> DataFrame:
    """Decode delimited lines, adding a `parsed` flag and the columns in `schema`.

    A line is parsed if it has exactly as many fields as `schema`. Fields that are empty or fail to cast
    become null. Spark's CSV reader is not used because it interprets quotes.
    """
    struct_type = StructType.fromDDL(schema)
    parsed_sql = f"array_size(fields) <=> {len(struct_type)}"
    exprs = (
        f"try_cast(CASE WHEN {parsed_sql} AND get(fields, {index}) <> '' THEN get(fields, {index}) END"
        f" AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for index, field in enumerate(struct_type)
    )
    return with_fields(lines, line_col, delimiter).selectExpr(
        *map(quoted, lines.columns), f"{parsed_sql} AS parsed", *exprs
    )
