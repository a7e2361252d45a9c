"""Helpers for registering tables in the Spark catalog, so that jobs and SQL users share one definition."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickmill.functions.sql_text import literal, quoted
from clickmill.sources.source import Source
from clickmill.storage import Location

_FORMATS_WITH_BUILTIN_SCHEMA = {"jdbc", "kafka", "text"}


def ensure_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    """Create the database if it does not exist. `location` defaults to the cluster's warehouse directory."""
    location_clause = (
        f"LOCATION {literal(Location(spark, location).qualified)}" if location else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_qualified_name(database)} {location_clause}"
    )


def ensure_table(spark: SparkSession, table: str, source: Source) -> None:
    """Create `table` backed by `source` if it does not exist. The source's start position is not stored."""
    options = {**source.unthrottled().options, **source.address(spark)}
    options_sql = ", ".join(
        f"{literal(name)} {literal(value)}" for name, value in options.items()
    )
    columns_sql = (
        "" if source.format in _FORMATS_WITH_BUILTIN_SCHEMA else f"({source.schema})"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_qualified_name(table)} {columns_sql} USING {source.format} OPTIONS ({options_sql})"
    )


def ensure_table_like(spark: SparkSession, table: str, source_table: str) -> None:
    """Create an empty `table` with the same schema as `source_table` if it does not exist."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote_qualified_name(table)} LIKE {_quote_qualified_name(source_table)} USING parquet"
    )


def get_table_metadata(
    spark: SparkSession, table: str
) -> tuple[StructType, str, dict[str, str]]:
    """Return the schema, location and properties of `table`, which must already be quoted.

    Reads the session catalog directly, because SQL output would redact some of these values.
    """
    session_state = spark._jsparkSession.sessionState()
    metadata = session_state.catalog().getTableMetadata(
        session_state.sqlParser().parseTableIdentifier(table)
    )
    properties = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        metadata.properties()
    )
    location = (
        unquote(metadata.location().toString())
        if metadata.storage().locationUri().isDefined()
        else ""
    )
    return StructType.fromDDL(metadata.schema().toDDL()), location, dict(properties)


def overwrite_by_name(df: DataFrame, table: str) -> None:
    """Overwrite a Parquet `table` with `df`, matching columns by name. Missing columns are filled with null.

    Each load writes to a new directory under the database location. The table location is switched only
    after the write completes.
    """
    spark = df.sparkSession
    target_schema = spark.table(table).schema
    target_columns = {name.lower() for name in target_schema.names}
    if unknown_columns := [
        name for name in df.columns if name.lower() not in target_columns
    ]:
        raise ValueError(f"{table} has no column {', '.join(unknown_columns)}")
    metadata = spark.catalog.getTable(_quote_qualified_name(table))
    path = f"{spark.catalog.getDatabase(quoted(metadata.database)).locationUri}/{metadata.name}-{uuid.uuid4().hex[:12]}"
    df.to(target_schema).write.parquet(path)
    spark.sql(
        f"ALTER TABLE {_quote_qualified_name(table)} SET LOCATION {literal(path)}"
    )
    spark.catalog.refreshTable(_quote_qualified_name(table))


def _quote_qualified_name(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))
