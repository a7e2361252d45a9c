"""Run a streaming SQL script from a file. See `clickmill.streaming.sql_script` for the supported statements."""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmill.catalog import ensure_database
from clickmill.functions.times import MINUTE
from clickmill.sources.shop import create_parquet_source
from clickmill.storage import Location
from clickmill.streaming.run import Run, await_queries
from clickmill.streaming.sql_script import get_declared_tables, start_script
from clickmill.workspace import Workspace

CAMPAIGN_ZONES = resources.files(__package__).joinpath("campaign_zones.sql").read_text()


def run_sql_script(
    spark: SparkSession,
    script: str,
    run: Run,
    variables: tuple[str, ...] = (),
    reload_every: dt.timedelta = MINUTE,
) -> list[StreamingQuery]:
    """Register the tables declared in a SQL file and start its INSERT statements as streaming queries.

    Each entry in `variables` has the form `name=value`. `reload_every` is the refresh interval for dimension tables.
    """
    substitutions = dict(variable.split("=", 1) for variable in variables)
    return start_script(
        spark, Location(spark, script).read_text(), run, substitutions, reload_every
    )


def streaming_sql_script_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the campaign script over the stored clicks and return its totals per campaign and zone."""
    workspace = Workspace(spark, "campaign_zones")
    ensure_database(spark, workspace.name, workspace.path("database"))
    sources = {
        name: create_parquet_source(data_dir, name)
        for name in ("action_feed", "site_zones")
    }
    input_paths = {
        name: Location(spark, source.location).qualified
        for name, source in sources.items()
    }
    await_queries(
        *start_script(
            spark,
            CAMPAIGN_ZONES,
            Run.once(workspace),
            input_paths | {"output": workspace.root},
            MINUTE,
        )
    )
    return get_declared_tables(spark, workspace.name)["campaign_zones"].keyed.read(
        spark
    )
