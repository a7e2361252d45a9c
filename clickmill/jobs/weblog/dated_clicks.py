"""Apply a schema to the access log and transform it into dated click records with one SQL statement.

Unlike the cleaning job, this accepts requests to any host and defaults missing numbers to -1, so that
analysts can distinguish them from a real 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmill.formats.delimited import decode_delimited
from clickmill.functions.query_string import register_param_map
from clickmill.functions.times import format_utc_sql
from clickmill.jobs.weblog.records import LOG_SCHEMA, Param, logged_millis_sql
from clickmill.sinks.append import AppendTable
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.run import Run, await_queries
from clickmill.workspace import Workspace

# Query parameters of a dated click record. Names match the spelling sent by the apps.
DATED_CLICK_PARAMS = (
    Param("user_id", "userid"),
    Param("event_type", "eventType", "STRING"),
    Param("from_type", "fromType", "STRING"),
    Param("column_type", "columnType", "STRING"),
    Param("site_id", "site_id"),
    Param("groupon_id", "grouponid"),
    Param("partner_id", "partner_id"),
    Param("category_id", "categoryid"),
    Param("sec_category_id", "categorySec_id"),
    Param("merchandise_id", "merchandiseid"),
    Param("share_user_id", "share_userid"),
    Param("active_id", "activeid"),
    Param("point_index", "point_index"),
    Param("kingkong_id", "kingkong_id"),
    Param("flash_kill_tab_id", "flashkilltabid"),
    Param("live_id", "live_id"),
    Param("order_id", "orderid"),
    Param("latitude", "lat", "DOUBLE"),
    Param("longitude", "lon", "DOUBLE"),
    Param("coupon_id", "couponid", "STRING"),
    Param("search_tag", "searchTag", "STRING"),
    Param("area_name", "to_areaname", "STRING"),
)

DATED_CLICKS = AppendTable(
    "msg_id BIGINT, ts BIGINT, tss STRING, tss_day STRING, "
    + ", ".join(f"{param.column} {param.type}" for param in DATED_CLICK_PARAMS)
    + ", processed_at TIMESTAMP"
)

_DATED_CLICKS_SQL = f"""
WITH requests AS (
    SELECT msg_id, {logged_millis_sql("msec")} AS ts, query_params(query_string) AS params
    FROM {{log}}
    WHERE parsed AND char_length(query_string) > 1
)
SELECT
    msg_id,
    ts,
    {format_utc_sql("ts")} AS tss,
    left(tss, 10) AS tss_day,
    {", ".join(param.value_sql(f"params['{param.name}']", -1) for param in DATED_CLICK_PARAMS)},
    current_timestamp() AS processed_at
FROM requests
"""


def dated_clicks(log: DataFrame) -> DataFrame:
    """Return a dated click record for every well-formed line of `log` that has a query string."""
    register_param_map(log.sparkSession)
    return log.sparkSession.sql(
        _DATED_CLICKS_SQL, log=decode_delimited(log, LOG_SCHEMA, "log_line")
    )


def load_dated_clicks(
    spark: SparkSession, access_log: Source, output: str, run: Run
) -> StreamingQuery:
    """Append the log's dated click records to a table, each with a processing timestamp."""
    return run.append(dated_clicks(access_log.stream(spark)), DATED_CLICKS.at(output))


def access_log_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored log from its earliest message and return the dated click records."""
    workspace = Workspace(spark, "load_dated_clicks")
    await_queries(
        load_dated_clicks(
            spark,
            create_parquet_source(data_dir, "access_log"),
            workspace.path("clicks"),
            Run.once(workspace),
        )
    )
    return DATED_CLICKS.at(workspace.path("clicks")).read(spark).drop("processed_at")
