"""Bootstrap a live table from archived history, then cut over to the topic with no gap or overlap."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.functions.times import DAY, utc_midnight
from clickmill.jobs.measures import SIGNED_IN
from clickmill.operators.aggregates import Metrics
from clickmill.sinks.append import AppendTable
from clickmill.sinks.keyed import KeyedTable
from clickmill.sources.shop import create_table_source, create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.live import aggregate_metric_states, upsert_metrics
from clickmill.streaming.run import Run, await_queries
from clickmill.workspace import Workspace

USER_TOTALS = KeyedTable(
    "user_id BIGINT, actions BIGINT, live_actions BIGINT, viewed_items BIGINT, first_seen TIMESTAMP, "
    "last_seen TIMESTAMP",
    ("user_id",),
)

_HISTORY = AppendTable(
    "user_id BIGINT, item BIGINT, actions BIGINT, live_actions BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP"
)
_TOTAL_AGGREGATES = {
    "actions": "sum(actions)",
    "live_actions": "sum(live_actions)",
    "first_seen": "min(first_seen)",
    "last_seen": "max(last_seen)",
}
_USER_METRICS = Metrics(USER_TOTALS.key, _TOTAL_AGGREGATES, {"viewed_items": "item"})


def hand_over_user_totals(
    spark: SparkSession,
    archive: str,
    app_actions: Source,
    cut: dt.datetime,
    store: str,
    run: Run,
) -> StreamingQuery:
    """Maintain per-user totals, reading actions that arrived before `cut` from `archive` and the rest from the topic.

    The history is aggregated once and stored before the stream starts. That aggregate is also the stream's first
    input, which seeds the state with the items viewed before the cutover, so no micro-batch needs a history lookup.
    """
    run.pin(spark, "cut", cut.astimezone(dt.UTC))
    totals = USER_TOTALS.at(store)
    history = _HISTORY.at(f"{run.checkpoint}/history")
    if not history.batch_ids(spark):
        archived_actions = _to_metric_inputs(
            create_table_source("app_actions", archive).read(spark, end=cut),
            is_live=False,
        )
        history.write(
            Metrics(("user_id", "item"), _TOTAL_AGGREGATES).of(archived_actions), 0
        )
    if totals.last_batch(spark) is None:
        totals.write(_USER_METRICS.of(history.read(spark)), 0)

    def write_batch(states: DataFrame, batch_id: int) -> None:
        live_states = states.filter("live_actions > 0").withColumn(
            "is_new", F.expr("is_new AND live_actions = actions")
        )
        upsert_metrics(_USER_METRICS, live_states, batch_id + 1, totals)

    actions = _to_metric_inputs(
        app_actions.starting_at(cut).stream(spark), is_live=True
    )
    return run.each_batch(
        aggregate_metric_states(
            _USER_METRICS, actions.unionByName(history.stream(spark))
        ),
        write_batch,
        "update",
    )


def archive_to_live_handover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-user totals for the stored actions, streaming the last day and backfilling the earlier days."""
    workspace = Workspace(spark, "hand_over_user_totals")
    actions = create_parquet_source(data_dir, "app_actions")
    cutover = utc_midnight(actions.latest_arrival_day(spark))
    topic = actions.starting_at(cutover - DAY)
    await_queries(
        hand_over_user_totals(
            spark,
            actions.location,
            topic,
            cutover,
            workspace.path("totals"),
            Run.once(workspace),
        )
    )
    return USER_TOTALS.at(workspace.path("totals")).read(spark)


def _to_metric_inputs(actions: DataFrame, *, is_live: bool) -> DataFrame:
    return actions.filter(SIGNED_IN).selectExpr(
        "user_id",
        "IF(event_type = 'view' AND merchandise_id > 0, merchandise_id, NULL) AS item",
        "1L AS actions",
        f"{int(is_live)}L AS live_actions",
        "arrived_at AS first_seen",
        "arrived_at AS last_seen",
    )
