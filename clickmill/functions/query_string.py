r"""Parse parameters from query strings in web server logs.

The web server encodes a space as `+` and a non-ASCII byte as `\xNN`. A pair is valid only if it has the form
`name=value`, with a non-empty value and no further `=` except at the end. Duplicate names keep the last valid pair.
Spark's `str_to_map` is not used because it keeps invalid pairs and fails on duplicate keys.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from clickmill.functions.sql_text import literal, quoted

_VALUE_PATTERN = r"=([^&=]++)=*+(?![^&])"
_INVALID_PAIR_PATTERN = rf"&(?![^&=]*+{_VALUE_PATTERN})[^&]*+"
_PAIR_VALUE_SQL = "substring_index(substring_index(piece, '=', 2), '=', -1)"
_INVALID_ESCAPE_PATTERN = r"\\x(?![0-9A-Fa-f][0-9A-Fa-f])"

# Splitting a query string costs about as much as searching it for this many parameters.
_PER_PARAM_SEARCH_THRESHOLD = 6


def with_params(
    df: DataFrame, query_string: str, column_to_param: Mapping[str, str]
) -> DataFrame:
    """Add a string column for each entry in `column_to_param`, which maps column names to parameter names.

    Missing or undecodable parameters are null. Columns that the query doesn't use are pruned and add no cost.
    """
    if len(column_to_param) <= _PER_PARAM_SEARCH_THRESHOLD:
        params_sql = _normalize_query_sql(query_string)
        raw_values = {
            quoted(column): _find_last_value_sql("_params", name)
            for column, name in column_to_param.items()
        }
    else:
        params_sql = _tokens_sql(query_string)
        raw_values = {
            quoted(column): _raw_value_sql("_params", literal(f"&{name}"))
            for column, name in column_to_param.items()
        }
    input_columns = [quoted(name) for name in df.columns]
    return (
        df.selectExpr(*input_columns, f"{params_sql} AS _params")
        .selectExpr(
            *input_columns,
            *(f"{value} AS {column}" for column, value in raw_values.items()),
        )
        .selectExpr(
            *input_columns,
            *(f"{_decode_value_sql(column)} AS {column}" for column in raw_values),
        )
    )


def explode_params(df: DataFrame, query_string: str) -> DataFrame:
    """Explode each row into one row per parameter, adding `param_name` and the decoded `value`."""
    input_columns = [quoted(name) for name in df.columns]
    exploded_df = df.selectExpr(
        *input_columns, f"inline({_entries_sql(query_string)}) AS (param_name, value)"
    )
    return exploded_df.selectExpr(
        *input_columns, "param_name", f"{_decode_value_sql('value')} AS value"
    )


def register_param_map(
    spark: SparkSession, function_name: str = "query_params"
) -> None:
    """Register a SQL function, `query_params(query_string)` by default, returning a map of all decoded parameters."""
    raw_map = f"map_from_entries({_entries_sql('query_string')})"
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {function_name}(query_string STRING)
        RETURNS MAP<STRING, STRING>
        RETURN transform_values({raw_map}, (name, raw) -> {_decode_value_sql("raw")})"""
    )


def register_param_columns(spark: SparkSession, num_columns: int) -> str:
    """Register a SQL table function that extracts query parameters into `num_columns` columns.

    Returns the function name. The caller lists the parameters to extract and aliases the columns::

        SELECT p.* FROM log, LATERAL query_param_columns_2(query_string, array('userid', 'lat')) p(who, lat)
    """
    function_name = f"query_param_columns_{num_columns}"
    indices = range(num_columns)
    raw_values = (
        _raw_value_sql("tokens", f"'&' || names[{i}]") + f" AS raw{i}" for i in indices
    )
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION {function_name}(query_string STRING, names ARRAY<STRING>)
        RETURNS TABLE({", ".join(f"value{i} STRING" for i in indices)})
        RETURN SELECT {", ".join(_decode_value_sql(f"raw{i}") for i in indices)}
        FROM (SELECT {", ".join(raw_values)} FROM (SELECT {_tokens_sql("query_string")} AS tokens))"""
    )
    return function_name


def names_array_sql(names: Iterable[str]) -> str:
    """Format parameter names as a SQL array literal."""
    return f"array({', '.join(map(literal, names))})"


def _normalize_query_sql(query_string: str) -> str:
    """Remove every `%` and prepend `&`, so that all pairs start with the same delimiter."""
    return f"'&' || replace({query_string}, '%')"


def _valid_pairs_sql(query_string: str) -> str:
    return f"regexp_replace({_normalize_query_sql(query_string)}, r'{_INVALID_PAIR_PATTERN}', '')"


def _find_last_value_sql(pairs: str, name: str) -> str:
    """Return the last raw (undecoded) value of `name`, or null if there is none."""
    return f"try_element_at(regexp_extract_all({pairs}, {literal(f'&{re.escape(name)}{_VALUE_PATTERN}')}), -1)"


def _tokens_sql(query_string: str) -> str:
    """Split the valid pairs into name and value tokens, in reverse order.

    `a=1&b=&c=2` gives `2`, `&c`, `1`, `&a`. Only names start with `&`, so they cannot be confused with values.
    """
    return f"reverse(split(replace({_valid_pairs_sql(query_string)}, '&', '=&'), '='))"


def _entries_sql(query_string: str) -> str:
    """Return (name, raw value) entries in their original order, keeping the last occurrence of each name.

    Deduplication sorts the pairs by name and position, and is skipped when all names are unique.
    """
    indexed_names = "transform(names, (name, n) -> (name, -n AS lateness))"
    first_per_name = "filter(sorted, (e, n) -> NOT e.name <=> get(sorted, n - 1).name)"
    last_occurrences = _let_sql(
        "sorted", f"sort_array({indexed_names})", first_per_name
    )
    deduplicated = f"transform(sort_array(transform({last_occurrences}, e -> -e.lateness)), n -> pieces[n])"
    names = "transform(pieces, piece -> substring_index(piece, '=', 1))"
    unique_pairs = _let_sql(
        "names",
        names,
        f"IF(size(array_distinct(names)) = size(names), pieces, {deduplicated})",
    )
    pairs = _let_sql(
        "pieces",
        f"array_remove(split({_valid_pairs_sql(query_string)}, '&'), '')",
        unique_pairs,
    )
    return f"transform({pairs}, piece -> (substring_index(piece, '=', 1), {_PAIR_VALUE_SQL}))"


def _let_sql(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` within `body`, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _raw_value_sql(tokens: str, name_token: str) -> str:
    """Return the raw value preceding the first `name_token` in `tokens`, or null if there is none."""
    return f"get({tokens}, int(array_position({tokens}, {name_token})) - 2)"


def _decode_value_sql(raw_value: str) -> str:
    """Unescape a raw value. Returns null if an escape sequence lacks its two hex digits."""
    return rf"""CASE
        WHEN NOT contains({raw_value}, r'\x') THEN replace({raw_value}, '+', ' ')
        WHEN {raw_value} NOT RLIKE r'{_INVALID_ESCAPE_PATTERN}' THEN url_decode(replace({raw_value}, r'\x', '%'))
    END"""
