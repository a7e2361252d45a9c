"""Parse and validate product documents, and maintain a dimension table with each product's latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmill.formats.json_records import decode_json
from clickmill.operators.dedup import keep_last
from clickmill.sinks.append import AppendTable
from clickmill.sinks.fan_out import QUARANTINE, quarantining
from clickmill.sinks.keyed import DELETED, KeyedTable
from clickmill.sources.shop import JSON_FEED_SCHEMA
from clickmill.sources.source import Source
from clickmill.streaming.replay import create_backlog_source
from clickmill.streaming.run import Run, await_queries
from clickmill.workspace import Workspace

# The fields of a product document.
PRODUCT_SCHEMA = (
    "groupon_id BIGINT, main_site_id BIGINT, merchandise_id BIGINT, category_id BIGINT, category_title STRING, "
    "merchandise_activity_type BIGINT, max_quantity BIGINT, limit_quantity BIGINT, groupon_sale_price_avg BIGINT, "
    "merchtype_supplyprice_avg BIGINT, deleted BIGINT, soldout BIGINT, is_operation BIGINT, is_supcon BIGINT, "
    "is_special BIGINT, is_direct_partner BIGINT, binlog_ts BIGINT"
)
_STORED_FIELDS_SCHEMA = (
    "groupon_id BIGINT, main_site_id BIGINT, category_id BIGINT, category_title STRING, "
    "groupon_sale_price_avg BIGINT, merchtype_supplyprice_avg BIGINT, soldout BIGINT"
)

PARSED_PRODUCTS = AppendTable(f"msg_id BIGINT, {PRODUCT_SCHEMA}")
ACCEPTED_DOCUMENTS = AppendTable(JSON_FEED_SCHEMA)
PRODUCT_STORE = KeyedTable(
    f"merchandise_id BIGINT, {_STORED_FIELDS_SCHEMA}, binlog_ts BIGINT, msg_id BIGINT",
    key=("merchandise_id",),
    version=("binlog_ts", "msg_id"),
)


def parse_products(
    spark: SparkSession, product_docs: Source, output: str, quarantine: str, run: Run
) -> StreamingQuery:
    """Append each product document as typed columns, and quarantine documents that fail to parse."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with quarantining(batch, quarantine, batch_id) as products:
            PARSED_PRODUCTS.at(output).write(products, batch_id)

    return run.each_batch(
        decode_json(product_docs.stream(spark), PRODUCT_SCHEMA), write_batch
    )


def product_json_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored product documents and return them as typed columns."""
    workspace = Workspace(spark, "parse_products")
    documents = create_backlog_source(workspace, data_dir, "product_docs")
    await_queries(
        parse_products(
            spark,
            documents,
            workspace.path("products"),
            workspace.path("quarantine"),
            Run.once(workspace),
        )
    )
    return PARSED_PRODUCTS.at(workspace.path("products")).read(spark)


def validate_products(
    spark: SparkSession, product_docs: Source, output: str, quarantine: str, run: Run
) -> StreamingQuery:
    """Append each document unchanged if it is a single well-formed JSON object, and quarantine the rest."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with quarantining(
            batch, quarantine, batch_id, keep_text=True
        ) as valid_documents:
            ACCEPTED_DOCUMENTS.at(output).write(valid_documents, batch_id)

    return run.each_batch(
        decode_json(product_docs.stream(spark), schema=""), write_batch
    )


def product_json_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored product documents and return the union of both outputs with an `accepted` flag."""
    workspace = Workspace(spark, "validate_products")
    documents = create_backlog_source(workspace, data_dir, "product_docs")
    await_queries(
        validate_products(
            spark,
            documents,
            workspace.path("accepted"),
            workspace.path("quarantine"),
            Run.once(workspace),
        )
    )
    accepted = ACCEPTED_DOCUMENTS.at(workspace.path("accepted")).read(spark)
    rejected = QUARANTINE.at(workspace.path("quarantine")).read(spark)
    return accepted.selectExpr("msg_id", "true AS accepted", "payload").unionByName(
        rejected.selectExpr("msg_id", "false AS accepted", "text AS payload")
    )


def get_latest_documents(messages: DataFrame, fields_schema: str) -> DataFrame:
    """Return the `fields_schema` columns of each product's latest document; `_deleted` flags deleted products."""
    documents = decode_json(
        messages,
        f"merchandise_id BIGINT, binlog_ts BIGINT, deleted BIGINT, {fields_schema}",
    )
    versions = (
        documents.filter("merchandise_id IS NOT NULL AND binlog_ts IS NOT NULL")
        .withColumn(DELETED, F.expr("deleted <=> 1"))
        .drop("arrived_at", "payload", "parsed", "deleted")
    )
    return keep_last(versions, PRODUCT_STORE.key, PRODUCT_STORE.version)


def load_products(messages: DataFrame, batch_id: int, store: str) -> None:
    """Merge one batch of documents into the product store, writing each product at most once."""
    PRODUCT_STORE.at(store).write(
        get_latest_documents(messages, _STORED_FIELDS_SCHEMA), batch_id
    )


def store_products(
    spark: SparkSession, product_docs: Source, store: str, run: Run
) -> StreamingQuery:
    """Upsert each product's latest document into a keyed store. Late-arriving older versions are ignored."""
    return run.each_batch(
        product_docs.stream(spark),
        lambda batch, batch_id: load_products(batch, batch_id, store),
    )


def product_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate the product store from the stored documents and return its contents."""
    workspace = Workspace(spark, "store_products")
    await_queries(
        store_products(
            spark,
            create_backlog_source(workspace, data_dir, "product_docs"),
            workspace.path("store"),
            Run.once(workspace),
        )
    )
    return PRODUCT_STORE.at(workspace.path("store")).read(spark).drop("msg_id")
