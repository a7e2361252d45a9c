"""Parse raw log lines into typed click records. Shared by streaming and batch jobs."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill.formats.delimited import with_fields
from clickmill.functions.numbers import decimal_sql, integer_sql
from clickmill.functions.query_string import with_params
from clickmill.functions.sql_text import literal
from clickmill.functions.times import format_utc_sql
from clickmill.sources.shop import create_parquet_source

TRACKING_HOST = "beacon.shop.example"

# The web server's log format.
LOG_FIELDS = (
    "remote_addr",
    "host",
    "request_time",
    "time_local",
    "msec",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_cookie",
    "http_user_agent",
    "http_x_forwarded_for",
    "upstream_addr",
    "request_length",
    "query_string",
)
LOG_SCHEMA = ", ".join(f"{name} STRING" for name in LOG_FIELDS)


class Param(NamedTuple):
    """A mapping from a query-string parameter to a typed column."""

    column: str
    name: str
    type: str = "BIGINT"

    def value_sql(self, expr: str, default: int) -> str:
        """Return SQL that parses `expr`, using `default` for missing or invalid numbers and '' for missing strings."""
        if self.type == "STRING":
            return f"coalesce({expr}, '') AS {self.column}"
        number_sql = decimal_sql(expr) if self.type == "DOUBLE" else integer_sql(expr)
        return f"coalesce({number_sql}, {default}) AS {self.column}"


# Query parameters of a click record. Names match the spelling sent by the apps.
CLICK_PARAMS = (
    Param("user_id", "userid"),
    Param("event_type", "eventType", "STRING"),
    Param("from_type", "fromType", "STRING"),
    Param("column_type", "columnType", "STRING"),
    Param("groupon_id", "grouponid"),
    Param("site_id", "site_id"),
    Param("partner_id", "partner_id"),
    Param("category_id", "categorySec_id"),
    Param("merchandise_id", "merchandiseId"),
    Param("share_user_id", "share_userid"),
    Param("order_id", "orderid"),
    Param("active_id", "activeid"),
    Param("point_index", "point_index"),
    Param("flash_kill_tab_id", "flashkilltabid"),
    Param("live_id", "live_id"),
    Param("kingkong_id", "kingkong_id"),
    Param("latitude", "lat", "DOUBLE"),
    Param("longitude", "lon", "DOUBLE"),
)


def select_click_params(*columns: str) -> list[Param]:
    """Return the parameter definitions for the given click record columns."""
    return [param for param in CLICK_PARAMS if param.column in columns]


def field_sql(name: str) -> str:
    """Return SQL that extracts the named field from a split line, yielding null if the line is too short."""
    return f"get(fields, {LOG_FIELDS.index(name)})"


def with_query_string(log: DataFrame) -> DataFrame:
    """Add the raw `query_string` column and drop lines with too few fields. Does not filter by host."""
    split_lines = with_fields(log, "log_line").filter(
        f"array_size(fields) >= {len(LOG_FIELDS)}"
    )
    return split_lines.selectExpr(
        *log.columns, f"{field_sql('query_string')} AS query_string"
    )


def validate_log_lines(log: DataFrame, host: str = TRACKING_HOST) -> DataFrame:
    """Add each line's `fields` (with `%` removed) and `outcome` (`kept`, or the first matching rejection reason)."""
    request = field_sql("request")
    # Trailing empty fields are excluded from the field count.
    trailing_fields = (
        f"array_join(slice(fields, {len(LOG_FIELDS)}, array_size(fields)), '')"
    )
    outcome = f"""CASE
        WHEN fields IS NULL THEN 'null_line'
        WHEN {trailing_fields} = '' THEN 'too_few_fields'
        WHEN startswith({field_sql("remote_addr")}, '127.0.0.1') THEN 'local'
        WHEN {field_sql("host")} <> {literal(host)} THEN 'other_host'
        WHEN {request} IN ('HEAD / HTTP/1.0', 'GET / HTTP/1.0') THEN 'probe'
        WHEN startswith({request}, 'OPTIONS') THEN 'options'
        WHEN {field_sql("query_string")} = '' THEN 'empty_query'
        ELSE 'kept'
    END"""
    return with_fields(log, F.expr("replace(log_line, '%')")).selectExpr(
        "*", f"{outcome} AS outcome"
    )


def logged_millis_sql(msec: str) -> str:
    """Return SQL that converts epoch seconds with three decimals to milliseconds; null unless 1 to 14 digits long."""
    digits = f"replace({msec}, '.')"
    return rf"CASE WHEN {digits} RLIKE r'\A[0-9]+\z' AND length({digits}) <= 14 THEN CAST({digits} AS BIGINT) END"


def click_records(
    log: DataFrame,
    host: str = TRACKING_HOST,
    params: Iterable[Param] = CLICK_PARAMS,
    keep: Iterable[str] = ("msg_id",),
) -> DataFrame:
    """Parse tracking requests in `log` into records with the `keep` columns, `ts`, `tss` and a column per parameter.

    Invalid parameter values default to 0 or an empty string and never fail the job.
    """
    params, keep = list(params), list(keep)
    valid_requests = validate_log_lines(log, host).filter("outcome = 'kept'")
    timestamped_requests = valid_requests.selectExpr(
        *keep,
        f"{logged_millis_sql(field_sql('msec'))} AS ts",
        f"{field_sql('query_string')} AS query_string",
    )
    return with_params(
        timestamped_requests,
        "query_string",
        {param.column: param.name for param in params},
    ).selectExpr(
        *keep,
        "ts",
        f"{format_utc_sql('ts')} AS tss",
        *(param.value_sql(param.column, 0) for param in params),
    )


def access_log_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click record of every tracking request in the stored log."""
    return click_records(create_parquet_source(data_dir, "access_log").read(spark))
