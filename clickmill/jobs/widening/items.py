"""Enrich actions with item columns from the change log, on-demand product store lookups, or a batch join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.formats.changelog import (
    CHANGE_ORDER,
    CHANGE_ORDER_SCHEMA,
    extract_keyed_changes,
)
from clickmill.functions.times import MINUTE, arrival_day
from clickmill.jobs.products.documents import (
    PRODUCT_STORE,
    load_products,
    get_latest_documents,
)
from clickmill.jobs.sites import VALID_SITE_ID, get_primary_site_rows
from clickmill.operators.dedup import keep_last
from clickmill.operators.lookup import lookup_join, filter_by_keys
from clickmill.operators.ordered import as_of_join
from clickmill.plans.reuse import cached
from clickmill.sinks.append import AppendTable
from clickmill.sinks.daily import DailyTable
from clickmill.sinks.keyed import DELETED, KeyedTable
from clickmill.sources.shop import create_parquet_source
from clickmill.sources.source import Source
from clickmill.streaming.lookup_cache import LookupCache
from clickmill.streaming.run import Run, await_queries
from clickmill.streaming.side_by_side import foreach_paired_batch
from clickmill.workspace import Workspace

_ITEM_COLUMNS = "category_id BIGINT, price BIGINT, soldout BIGINT"
_ITEM_VERSION_SCHEMA = f"merchandise_id BIGINT, {_ITEM_COLUMNS}, {CHANGE_ORDER_SCHEMA}, arrived_at TIMESTAMP"
_ITEM_HISTORY = AppendTable(f"{_ITEM_VERSION_SCHEMA}, {DELETED} BOOLEAN")
_PRODUCT_COLUMNS = "category_id BIGINT, category_title STRING, sale_price BIGINT"

ITEM_STORE = KeyedTable(_ITEM_VERSION_SCHEMA, ("merchandise_id",), CHANGE_ORDER)
PRICED_ACTIONS = AppendTable(
    f"msg_id BIGINT, merchandise_id BIGINT, found BOOLEAN, {_ITEM_COLUMNS}"
)
DESCRIBED_ACTIONS = AppendTable(
    f"msg_id BIGINT, merchandise_id BIGINT, found BOOLEAN, {_PRODUCT_COLUMNS}"
)
WIDE_ACTIONS = DailyTable(
    "msg_id BIGINT, ts BIGINT, user_id BIGINT, event_type STRING, site_id BIGINT, merchandise_id BIGINT, "
    "site_name STRING, zone_name STRING, category_title STRING, sale_price BIGINT, day DATE"
)


def price_actions(
    spark: SparkSession,
    app_actions: Source,
    binlog_feed: Source,
    item_store: str,
    output: str,
    run: Run,
) -> StreamingQuery:
    """Append each item action with its price and stock state as of arrival, and upsert changes into the item store.

    The change log is never throttled, so it cannot lag behind the actions. When it is ahead of them, for example
    while processing a backlog, earlier item versions are read from the change history.
    """
    item_table = ITEM_STORE.at(item_store)
    history = _ITEM_HISTORY.at(f"{run.checkpoint}/item-changes")

    def read_prior_versions(actions: DataFrame, batch_id: int) -> DataFrame:
        session = actions.sparkSession
        current = item_table.read(
            session,
            before=batch_id,
            keys=actions.select("merchandise_id"),
            with_deleted=True,
        )
        min_arrival_micros = actions.selectExpr("unix_micros(min(arrived_at))").first()[
            0
        ]
        updated_keys = current.filter(
            F.unix_micros("arrived_at") > F.lit(min_arrival_micros)
        ).select("merchandise_id")
        return (
            current
            if updated_keys.isEmpty()
            else current.unionByName(
                filter_by_keys(history.read(session), updated_keys)
            )
        )

    def write_batch(actions: DataFrame, changes: DataFrame, batch_id: int) -> None:
        history.write(changes, batch_id)
        item_table.write(keep_last(changes, item_table.key, CHANGE_ORDER), batch_id)
        if item_table.last_batch(actions.sparkSession, before=batch_id) is not None:
            changes = changes.unionByName(read_prior_versions(actions, batch_id))
        item = F.expr(
            f"IF({DELETED}, NULL, struct(category_id, price, soldout)) AS item"
        )
        versions = changes.withColumn("version", F.struct(*CHANGE_ORDER, item))
        priced = as_of_join(
            actions, versions, "merchandise_id", "arrived_at", "msg_id", "version"
        )
        columns = (
            "msg_id",
            "merchandise_id",
            "version.item IS NOT NULL AS found",
            "version.item.*",
        )
        PRICED_ACTIONS.at(output).write(priced.selectExpr(*columns), batch_id)

    actions = (
        app_actions.stream(spark)
        .filter("merchandise_id > 0")
        .select("msg_id", "arrived_at", "merchandise_id")
    )
    changes = extract_keyed_changes(
        binlog_feed.unthrottled().stream(spark), "merchandise", _ITEM_COLUMNS
    ).drop("row_values")
    return foreach_paired_batch(
        run, actions, changes.withColumnRenamed("id", "merchandise_id"), write_batch
    )


def live_dimension_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored item actions enriched with the price and stock state as of their arrival time."""
    workspace = Workspace(spark, "price_actions")
    sources = create_parquet_source(data_dir, "app_actions"), create_parquet_source(
        data_dir, "binlog_feed"
    )
    await_queries(
        price_actions(
            spark,
            *sources,
            workspace.path("items"),
            workspace.path("actions"),
            Run.once(workspace),
        )
    )
    return PRICED_ACTIONS.at(workspace.path("actions")).read(spark)


def describe_actions(
    spark: SparkSession,
    app_actions: Source,
    product_store: str,
    output: str,
    run: Run,
    expiry: dt.timedelta = 10 * MINUTE,
) -> StreamingQuery:
    """Append each item action with its product's category and price, fetching only the referenced items.

    Lookup results, including misses, are cached for `expiry` before the product store is queried again.
    """

    def fetch_products(item_keys: DataFrame) -> DataFrame:
        products = PRODUCT_STORE.at(product_store).read(
            item_keys.sparkSession, keys=item_keys
        )
        return products.withColumnRenamed("groupon_sale_price_avg", "sale_price")

    cache = LookupCache(
        "merchandise_id BIGINT",
        _PRODUCT_COLUMNS,
        fetch_products,
        expiry,
        f"{run.checkpoint}/products",
    )
    actions = (
        app_actions.stream(spark)
        .filter("merchandise_id > 0")
        .select("msg_id", "merchandise_id")
    )
    sink = DESCRIBED_ACTIONS.at(output)
    return run.each_batch(
        actions,
        lambda batch, batch_id: sink.write(cache.widen(batch, batch_id), batch_id),
    )


def on_demand_product_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product store, then return the stored item actions enriched with product columns."""
    workspace = Workspace(spark, "describe_actions")
    load_products(
        create_parquet_source(data_dir, "product_docs").read(spark),
        0,
        workspace.path("products"),
    )
    actions = create_parquet_source(data_dir, "app_actions")
    await_queries(
        describe_actions(
            spark,
            actions,
            workspace.path("products"),
            workspace.path("actions"),
            Run.once(workspace),
        )
    )
    return DESCRIBED_ACTIONS.at(workspace.path("actions")).read(spark)


def build_wide_actions(
    spark: SparkSession,
    app_actions: Source,
    site_zones: Source,
    product_docs: Source,
    output: str,
) -> None:
    """Write one row per action with its site, zone and product, overwriting the affected arrival-day partitions."""
    actions = app_actions.read(spark).select(
        "msg_id",
        "ts",
        "user_id",
        "event_type",
        "site_id",
        "merchandise_id",
        arrival_day(),
    )
    sites = get_primary_site_rows(
        site_zones.read(spark).filter(VALID_SITE_ID), "site_name", "zone_name"
    )
    products = (
        get_latest_documents(
            product_docs.read(spark),
            "category_title STRING, groupon_sale_price_avg BIGINT",
        )
        .filter(f"NOT {DELETED}")
        .selectExpr(
            "merchandise_id", "category_title", "groupon_sale_price_avg AS sale_price"
        )
    )
    with cached(products):
        actions_with_products = lookup_join(actions, products, ["merchandise_id"])
        WIDE_ACTIONS.at(output).replace_days(
            lookup_join(actions_with_products, sites, ["site_id"])
        )


def multi_dimension_widening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the wide table for the stored actions."""
    output = Workspace(spark, "build_wide_actions").path("actions")
    sources = (
        create_parquet_source(data_dir, name)
        for name in ("app_actions", "site_zones", "product_docs")
    )
    build_wide_actions(spark, *sources, output)
    return WIDE_ACTIONS.at(output).read(spark).drop("day")
