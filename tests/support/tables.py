"""Helpers for building test input tables from rows and collecting results as Python values."""

from __future__ import annotations

import datetime as dt
import itertools
import json
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clickmill.sources.shop import SCHEMAS, create_parquet_source
from clickmill.sources.source import Source

START = dt.datetime(2025, 3, 3, tzinfo=dt.UTC)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<STRUCT<name:STRING,type:STRING>>": pa.list_(
        pa.struct({"name": pa.string(), "type": pa.string()})
    ),
}


class Tables:
    """Shop tables stored in one directory. Each call to `add` appends one Parquet file to a table."""

    def __init__(self, folder: Path) -> None:
        self.folder = str(folder)
        self._numbers = itertools.count(1)

    def add(self, name: str, rows: Iterable[dict] = ()) -> Source:
        """Append rows. `msg_id` defaults to the next ID, `arrived_at` to START, and other columns to null."""
        columns = (column.split() for column in SCHEMAS[name].split(", "))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        records = [
            {"msg_id": next(self._numbers), "arrived_at": START, **row} for row in rows
        ]
        table_dir = Path(self.folder, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write then rename, so a running stream never reads a partially written file.
        pq.write_table(pa.Table.from_pylist(records, schema), table_dir / ".partial")
        (table_dir / ".partial").rename(
            table_dir / f"part-{next(self._numbers):06d}.parquet"
        )
        return self.source(name)

    def source(self, name: str) -> Source:
        return create_parquet_source(self.folder, name)

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(Path(self.folder, f"{name}.parquet")).to_pylist()


def at(**offset: float) -> dt.datetime:
    """Return START plus `offset`, given as `timedelta` keyword arguments."""
    return START + dt.timedelta(**offset)


def ms(**offset: float) -> int:
    """Return START plus `offset` in epoch milliseconds."""
    return int(at(**offset).timestamp() * 1000 + 0.5)


def message(payload: object, **arrival: float) -> dict:
    """Build a JSON feed message, serializing the payload unless it is a string or None."""
    text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    return {"payload": text, "arrived_at": at(**arrival)}


def make_cdc_message(
    table: str, kind: str, es: object, *rows: dict, old: object = None, **arrival: float
) -> dict:
    """Build a CDC message. Non-null row values are converted to strings, as the source database sends them."""
    data = [
        {name: None if value is None else str(value) for name, value in row.items()}
        for row in rows
    ]
    return message(
        {
            "database": "mall",
            "table": table,
            "type": kind,
            "es": es,
            "data": data,
            "old": old,
        },
        **arrival,
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC and maps as lists of key-value pairs."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect `columns` (all by default) as sorted tuples, or as sorted values if there is only one column."""
    selected_df = df.select(*columns or df.columns)
    rows = [tuple(row.values()) for row in collect_dicts(selected_df)]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def count_state_rows(query: StreamingQuery) -> int:
    """Return the total number of state store rows after the query's last micro-batch."""
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, with untruncated scan filters and columns."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_executed_plan_nodes(df: DataFrame, name: str) -> list[JavaObject]:
    """Collect `df` and return the executed plan nodes named `name`. Reused nodes are included once."""

    def walk_plan(node: JavaObject) -> Iterator[JavaObject]:
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    df.collect()
    return [
        node
        for node in walk_plan(df._jdf.queryExecution().executedPlan())
        if node.nodeName().strip() == name
    ]


def count_shuffled_rows(df: DataFrame) -> int:
    """Collect `df` and return the total number of shuffle records written."""
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in get_executed_plan_nodes(df, "Exchange")
    )
