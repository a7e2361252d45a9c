"""A three-layer real-time warehouse: cleaned clicks, zone-enriched clicks, and hourly zone metrics.

Each layer is a separate streaming query that reads the previous layer's output, so any layer can be
stopped, changed and resumed independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import HOUR, floor_time
from clickmill.jobs.measures import ACTIONS, NOT_STAFF
from clickmill.jobs.sites import get_primary_site_rows
from clickmill.jobs.weblog.records import (
    TRACKING_HOST,
    select_click_params,
    click_records,
)
from clickmill.operators.aggregates import Metrics
from clickmill.operators.lookup import lookup_join
from clickmill.sinks.append import AppendTable
from clickmill.sinks.keyed import KeyedTable
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.live import start_metrics_upsert
from clickmill.streaming.run import Run, Until, await_queries
from clickmill.workspace import Workspace

_CLICK_SCHEMA = (
    "msg_id BIGINT, ts BIGINT, user_id BIGINT, site_id BIGINT, event_type STRING"
)
_PARAMS = select_click_params("user_id", "site_id", "event_type")
_HOURLY_ZONE_METRICS = Metrics(
    ("hour_start", "zone_id", "event_type"), ACTIONS, {"visitors": "user_id"}
)

CLEANED_CLICKS = AppendTable(_CLICK_SCHEMA, format="json")
ENRICHED_CLICKS = AppendTable(f"{_CLICK_SCHEMA}, zone_id BIGINT")
HOURLY_METRICS = KeyedTable(
    "hour_start TIMESTAMP, zone_id BIGINT, event_type STRING, actions BIGINT, visitors BIGINT",
    _HOURLY_ZONE_METRICS.keys,
)


def run_warehouse_layers(
    spark: SparkSession,
    access_log: Source,
    site_zones: Source,
    warehouse: str,
    run: Run,
    layer: str | None = None,
    host: str = TRACKING_HOST,
) -> list[StreamingQuery]:
    """Run the `cleaned`, `widened` and `hourly` layers, or only `layer`, in subdirectories of `warehouse`.

    With `Until.STOPPED`, layers run concurrently. Otherwise each waits for the previous one to finish.
    """
    cleaned_table = CLEANED_CLICKS.at(f"{warehouse}/cleaned")
    enriched_table = ENRICHED_CLICKS.at(f"{warehouse}/widened")
    layers = {
        "cleaned": lambda layer_run: layer_run.append(
            click_records(access_log.stream(spark), host, _PARAMS), cleaned_table
        ),
        "widened": lambda layer_run: _enrich_clicks(
            cleaned_table.stream(spark), site_zones, enriched_table, layer_run
        ),
        "hourly": lambda layer_run: _aggregate_hourly(
            enriched_table.stream(spark),
            HOURLY_METRICS.at(f"{warehouse}/hourly"),
            layer_run,
        ),
    }
    if layer is not None and layer not in layers:
        raise ValueError(f"there is no layer {layer}; choose from {', '.join(layers)}")
    queries: list[StreamingQuery] = []
    for name in [layer] if layer else layers:
        if run.until is not Until.STOPPED:
            await_queries(*queries)
        queries.append(layers[name](run.part(name)))
    return queries


def layered_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all layers over the stored log and return the hourly zone metrics."""
    workspace = Workspace(spark, "warehouse_layers")
    sources = create_parquet_source(data_dir, "access_log"), create_parquet_source(
        data_dir, "site_zones"
    )
    await_queries(
        *run_warehouse_layers(spark, *sources, workspace.root, Run.once(workspace))
    )
    return HOURLY_METRICS.at(workspace.path("hourly")).read(spark)


def _enrich_clicks(
    clicks: DataFrame, site_zones: Source, output: AppendTable, run: Run
) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        zones = get_primary_site_rows(site_zones.read(batch.sparkSession), "zone_id")
        output.write(lookup_join(batch, zones, ["site_id"]), batch_id)

    return run.each_batch(clicks.filter(NOT_STAFF), write_batch)


def _aggregate_hourly(
    clicks: DataFrame, output: KeyedTable, run: Run
) -> StreamingQuery:
    clicks_with_hour = clicks.filter("ts IS NOT NULL").withColumn(
        "hour_start", floor_time("timestamp_millis(ts)", HOUR)
    )
    return start_metrics_upsert(_HOURLY_ZONE_METRICS, clicks_with_hour, output, run)
