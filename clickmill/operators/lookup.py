"""Fact-to-dimension joins that handle dimensions of any size and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, LongType, TimestampType

from clickmill.functions.sql_text import quoted
from clickmill.plans.size import fits_broadcast
from clickmill.plans.skew import (
    STREAM_SALTS,
    find_hot_keys,
    get_share_count,
    replicate_for_salts,
    with_salt,
)

_MAX_PUSHDOWN_KEYS = 1000
# Key types that support range pushdown, mapped to the SQL functions that convert them to and from integers.
_INTEGER_CONVERSIONS = {
    LongType(): ("bigint", "bigint"),
    DateType(): ("unix_date", "date_from_unix_date"),
    TimestampType(): ("unix_micros", "timestamp_micros"),
}


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    condition: str | None = None,
    *,
    match_nulls: bool = False,
    dimension_rows: int | None = None,
) -> DataFrame:
    """Join `facts` to `dimension` on the `on` columns and an optional SQL `condition`.

    The dimension's size is measured first; an upper bound in `dimension_rows` can avoid that scan. If it
    fits the session's broadcast threshold, it is broadcast and the facts are not shuffled. Otherwise a
    salted sort-merge join spreads the facts of each hot key across tasks and replicates the matching
    dimension rows to each of them. `how` is `left`, `inner`, `left_semi` or `left_anti`.
    """
    join_keys = list(on)
    if fits_broadcast(dimension, dimension_rows):
        dimension = dimension.hint("broadcast")
    else:
        facts, dimension = _salt_join_sides(facts, dimension, join_keys)
        dimension = dimension.hint("merge")
        join_keys.append("_salt")
    aliases = {key: f"_wanted_{key}" for key in join_keys}
    predicates = [
        f"{quoted(key)} {'<=>' if match_nulls else '='} {quoted(alias)}"
        for key, alias in aliases.items()
    ]
    if condition:
        predicates.append(f"({condition})")
    joined = facts.join(
        dimension.withColumnsRenamed(aliases), F.expr(" AND ".join(predicates)), how
    )
    return joined.drop("_salt", *aliases.values())


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter a large `df` to the rows that match a row of `keys_df` on all of its columns.

    A small set of integer keys is pushed down as an IN list, so a database or sorted files can skip other rows.
    Otherwise the first key column's range is pushed down, if its type allows, followed by a semi join.
    """
    distinct_keys = keys_df.distinct()
    key_col = quoted(keys_df.columns[0])
    key_type = keys_df.schema[0].dataType
    if len(keys_df.columns) == 1 and isinstance(key_type, IntegralType):
        key_values = [key for (key,) in distinct_keys.take(_MAX_PUSHDOWN_KEYS + 1)]
        if len(key_values) <= _MAX_PUSHDOWN_KEYS:
            return df.filter(_in_list_sql(key_col, key_values))
    count = None
    if key_type in _INTEGER_CONVERSIONS:
        to_int, from_int = _INTEGER_CONVERSIONS[key_type]
        count, *bounds = distinct_keys.selectExpr(
            "count(*)", *(f"{to_int}({f}({key_col}))" for f in ("min", "max"))
        ).first()
        low, high = (f"{from_int}({bound or 0})" for bound in bounds)
        df = df.filter(
            f"({key_col} >= {low} AND {key_col} <= {high}) OR {key_col} IS NULL"
        )
    return lookup_join(
        df,
        distinct_keys,
        keys_df.columns,
        "left_semi",
        match_nulls=True,
        dimension_rows=count,
    )


def _in_list_sql(column: str, keys: Sequence[int | None]) -> str:
    predicate = f"{column} IN ({', '.join(str(key) for key in keys if key is not None) or 'NULL'})"
    return f"{predicate} OR {column} IS NULL" if None in keys else predicate


def _salt_join_sides(
    facts: DataFrame, dimension: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add `_salt` to both sides. A stream cannot be sampled in advance, so all its keys are treated as hot."""
    if facts.isStreaming:
        num_salts, is_hot = STREAM_SALTS, F.lit(True)
    else:
        key_hash = F.xxhash64(*join_keys)
        hot_hashes = find_hot_keys(facts.select(key_hash.alias("key_hash")), "key_hash")
        num_salts = get_share_count(facts)
        is_hot = key_hash.isin(*hot_hashes)
    cast_dimension = dimension.withColumns(
        {key: F.col(key).try_cast(facts.schema[key].dataType) for key in join_keys}
    )
    return with_salt(facts, is_hot, num_salts), replicate_for_salts(
        cast_dimension, is_hot, num_salts
    )
