"""Run a Spark SQL script, starting each INSERT statement as a streaming query.

The table property `kind` sets each table's type:

- `json`, `delimited`: a source of text messages, parsed into the declared columns. Malformed messages are skipped,
  and `msg_id` and `arrived_at` are available implicitly. The `feed` property gives the location, as Parquet files,
  `lines:<files>` or `kafka://<brokers>/<topic>`. `text` names the message column (default `payload`), and
  `delimiter` sets the field separator (default `|`).
- `dimension`: any table that Spark can read. It is refreshed periodically.
- `append`: an append-only table at its LOCATION. Other statements read it as a stream.
- `keyed`: a table at its LOCATION, upserted on the `key` columns. If `version` columns are set, the row with the
  highest version is kept for each key. Other statements read a snapshot taken when they start.

`SET consumer = <name>` before an INSERT names its checkpoint, which defaults to the target table's name.
`SET start = <time>` skips messages that arrived before that time. Both apply only to the next INSERT.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickmill.catalog import ensure_database, get_table_metadata
from clickmill.formats.delimited import decode_delimited
from clickmill.formats.json_records import decode_json
from clickmill.functions.query_string import register_param_map
from clickmill.functions.sql_text import quoted
from clickmill.functions.times import moment
from clickmill.operators.dedup import keep_last
from clickmill.session import clone_session
from clickmill.sinks.append import AppendTable
from clickmill.sinks.keyed import KeyedTable
from clickmill.sources.shop import ENVELOPE_SCHEMA, create_source
from clickmill.streaming.run import Run, Until, await_queries
from clickmill.streaming.upkeep import start_periodic_refresh

_QUOTED = r"""\br'[^']*'|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_COMMENT = r"--[^\n]*|/\*.*?\*/"
_STATEMENT = re.compile(
    rf"(?:\s|{_COMMENT})*+((?:{_QUOTED}|{_COMMENT}|[^;])*+);?", re.DOTALL
)
_INSERT = re.compile(
    r"INSERT\s+INTO\s+`?(?P<target>\w+)`?\s*(?:\((?P<columns>\s*`?\w+`?(?:\s*,\s*`?\w+`?)*)\s*\))?(?P<query>.*)",
    re.DOTALL | re.IGNORECASE,
)


@dataclass(frozen=True)
class DeclaredTable:
    """A table in the script's database, as defined in the catalog."""

    name: str
    schema: StructType
    location: str
    properties: Mapping[str, str]

    @property
    def kind(self) -> str:
        return self.properties.get("kind", "dimension")

    @property
    def appended(self) -> AppendTable:
        return AppendTable(self.schema.toDDL()).at(self.location)

    @property
    def keyed(self) -> KeyedTable:
        key, version = (
            tuple(re.findall(r"\w+", self.properties.get(name, "")))
            for name in ("key", "version")
        )
        if not key:
            raise ValueError(f"the keyed table {self.name} needs the property key")
        return KeyedTable(self.schema.toDDL(), key, version).at(self.location)

    def rows(self, spark: SparkSession, start_time: dt.datetime | None) -> DataFrame:
        """Read the table as a streaming or static DataFrame, depending on its kind."""
        match self.kind:
            case "json" | "delimited":
                return self._messages(spark, start_time)
            case "append":
                return self.appended.stream(spark)
            case "keyed":
                return self.keyed.read(spark)
            case "dimension":
                spark.catalog.refreshTable(self.name)
                return spark.table(self.name)
        raise ValueError(f"{self.name} is of the unknown kind {self.kind}")

    def insert(self, stream: DataFrame, run: Run) -> StreamingQuery:
        """Start writing `stream` to the table."""
        if self.kind == "keyed":
            table = self.keyed
            table.check_location(stream.sparkSession)

            def upsert(batch_df: DataFrame, batch_id: int) -> None:
                table.write(
                    keep_last(batch_df, table.key, table.version or table.key), batch_id
                )

            return run.each_batch(stream, upsert, "update")
        if self.kind != "append":
            raise ValueError(
                f"{self.name} takes no rows, because it is neither an append nor a keyed table"
            )
        try:
            return run.append(stream, self.appended)
        except AnalysisException as error:
            if "OUTPUT_MODE" not in (error.getCondition() or ""):
                raise
            raise ValueError(
                f"{self.name} is append-only, but its statement revises rows"
            ) from error

    def _messages(
        self, spark: SparkSession, start_time: dt.datetime | None
    ) -> DataFrame:
        text_col = self.properties.get("text", "payload")
        schema_ddl = self.schema.toDDL()
        source = create_source(
            self.properties["feed"],
            f"{ENVELOPE_SCHEMA}, {text_col} STRING",
            is_text=True,
        )
        messages = source.starting_at(start_time).stream(spark)
        if self.kind == "json":
            decoded_df = decode_json(messages, schema_ddl, text_col)
        else:
            decoded_df = decode_delimited(
                messages, schema_ddl, text_col, self.properties.get("delimiter", "|")
            )
        return decoded_df.filter("parsed").drop("parsed", text_col)


def get_declared_tables(spark: SparkSession, database: str) -> dict[str, DeclaredTable]:
    """Return the tables in `database`, keyed by lowercase name."""
    rows = spark.sql(f"SHOW TABLES IN {quoted(database)}").collect()
    full_names = {
        row.tableName: f"{quoted(database)}.{quoted(row.tableName)}"
        for row in rows
        if not row.isTemporary
    }
    return {
        name.lower(): DeclaredTable(fqn, *get_table_metadata(spark, fqn))
        for name, fqn in full_names.items()
    }


def start_script(
    spark: SparkSession,
    script: str,
    run: Run,
    variables: Mapping[str, str],
    refresh_interval: dt.timedelta,
) -> list[StreamingQuery]:
    """Execute `script` in the database named after the run, and return the streaming queries for its INSERTs.

    `${name}` placeholders are substituted from `variables`. Queries that run until stopped execute concurrently;
    otherwise they execute sequentially. If a statement fails, all started queries are stopped.
    """
    if not run.name:
        raise ValueError("a script needs a name, which is also that of its database")
    session = clone_session(spark, variables)
    queries = {}
    ensure_database(session, run.name)
    session.catalog.setCurrentDatabase(run.name)
    register_param_map(session)
    with ExitStack() as stack:
        for statement in filter(None, _STATEMENT.findall(script)):
            if not re.match(r"INSERT\b", statement, re.IGNORECASE):
                session.sql(statement)
                continue
            if not (insert := _INSERT.fullmatch(statement)):
                raise ValueError(
                    f"a stream is started by INSERT INTO <table> [(<columns>)] <query>, not: {statement}"
                )
            consumer, start = _pop_setting(
                session, "consumer", insert["target"].lower()
            ), _pop_setting(session, "start", "earliest")
            if consumer in queries:
                raise ValueError(
                    f"two statements are the consumer {consumer}; give each its own by SET consumer"
                )
            if run.until is not Until.STOPPED:
                await_queries(*queries.values())
            start_time = None if start == "earliest" else moment(start)
            queries[consumer] = _start_insert(
                session, insert, start_time, run.part(consumer), refresh_interval
            )
            stack.callback(queries[consumer].stop)
        stack.pop_all()
    return list(queries.values())


def _pop_setting(session: SparkSession, setting: str, default: str) -> str:
    value = session.conf.get(setting, default)
    session.conf.unset(setting)
    return value.strip("'\"")


def _start_insert(
    session: SparkSession,
    insert: re.Match,
    start_time: dt.datetime | None,
    run: Run,
    refresh_interval: dt.timedelta,
) -> StreamingQuery:
    tables = get_declared_tables(session, session.catalog.currentDatabase())
    if (target := tables.get(insert["target"].lower())) is None:
        raise ValueError(f"the script declares no table {insert['target']}")
    referenced_tables = tables.keys() & set(re.findall(r"\w+", insert["query"].lower()))
    inputs = {
        name: tables[name].rows(session, start_time) for name in referenced_tables
    }
    with ExitStack() as stack:
        for name, df in inputs.items():
            df.createOrReplaceTempView(name)
            stack.callback(session.catalog.dropTempView, name)
        result_df = session.sql(insert["query"])
    columns = re.findall(r"\w+", insert["columns"] or "") or target.schema.names
    if unknown_columns := set(map(str.lower, columns)) - set(
        map(str.lower, target.schema.names)
    ):
        raise ValueError(
            f"{target.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    query = target.insert(result_df.toDF(*columns).to(target.schema), run)
    for name, df in inputs.items():
        if tables[name].kind == "dimension":
            start_periodic_refresh(df, query, refresh_interval)
    return query
