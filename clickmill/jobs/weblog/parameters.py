"""Extract and analyze query-string parameters from the raw log, before any cleaning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.functions.numbers import integer_sql
from clickmill.functions.query_string import (
    explode_params,
    names_array_sql,
    register_param_columns,
    register_param_map,
    with_params,
)
from clickmill.functions.sql_text import quoted
from clickmill.functions.times import arrival_day
from clickmill.jobs.weblog.records import with_query_string
from clickmill.plans.reuse import with_column_once
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source

_COMMON_PARAMS = {
    "user_id": "userid",
    "event_type": "eventType",
    "search_tag": "searchTag",
    "area_name": "to_areaname",
    "coupon_id": "couponid",
}


def query_string_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged query string into a map of decoded parameters using the `query_params` SQL function."""
    register_param_map(spark)
    return spark.sql(
        "SELECT msg_id, query_params(query_string) AS params, size(params) AS param_count FROM {log}",
        log=with_query_string(
            create_parquet_source(data_dir, "access_log").read(spark)
        ),
    )


def extract_param_columns(log: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Extract one string column per entry of `columns`, which maps column names to parameter names."""
    function_name = register_param_columns(log.sparkSession, len(columns))
    call_sql = f"{function_name}(query_string, {names_array_sql(columns.values())}) params({', '.join(map(quoted, columns))})"
    return log.sparkSession.sql(
        f"SELECT msg_id, params.* FROM {{log}}, LATERAL {call_sql}",
        log=with_query_string(log),
    )


def query_params_to_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract commonly used parameters from each logged query string using the SQL table function."""
    return extract_param_columns(
        create_parquet_source(data_dir, "access_log").read(spark), _COMMON_PARAMS
    )


def profile_params(spark: SparkSession, access_log: Source) -> DataFrame:
    """Profile the parameters sent by clients, including counts of undecodable, integer and distinct values."""
    value_counts = (
        explode_params(with_query_string(access_log.read(spark)), "query_string")
        .groupBy("param_name", "value")
        .agg(F.count("*").alias("messages"), F.min("arrived_at").alias("first_seen"))
    )
    return value_counts.groupBy("param_name").agg(
        F.sum("messages").alias("messages"),
        F.expr("sum(IF(value IS NULL, messages, 0))").alias("undecodable"),
        F.expr(f"sum(IF({integer_sql('value')} IS NULL, 0, messages))").alias(
            "integers"
        ),
        F.count("value").alias("distinct_values"),
        F.min("first_seen").alias("first_seen"),
    )


def query_param_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the query parameters in the stored log."""
    return profile_params(spark, create_parquet_source(data_dir, "access_log"))


def count_search_terms(spark: SparkSession, access_log: Source) -> DataFrame:
    """Count daily searches and distinct users per search term, without normalizing the terms."""
    # Parameter names are never escaped, so a cheap substring filter avoids parsing unrelated requests.
    candidates = access_log.read(spark).filter(
        "contains(replace(log_line, '%'), 'searchTag=')"
    )
    params = {"event_type": "eventType", "term": "searchTag", "user_text": "userid"}
    decoded = with_params(with_query_string(candidates), "query_string", params)
    search_struct = F.expr(
        f"struct(event_type, term, {integer_sql('user_text')} AS user_id)"
    )
    return (
        with_column_once(decoded, "search", search_struct)
        .select(arrival_day(), "search.*")
        .filter("event_type = 'search' AND term IS NOT NULL")
        .groupBy("day", "term")
        .agg(
            F.count("*").alias("searches"),
            F.expr("count(DISTINCT IF(user_id > 0, user_id, NULL)) AS searchers"),
        )
    )


def search_terms_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily search term counts for the stored log."""
    return count_search_terms(spark, create_parquet_source(data_dir, "access_log"))
