"""A file-based registry of versioned schemas, shared by all jobs."""

from __future__ import annotations

import datetime as dt
import itertools
import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickmill.formats.json_records import decode_json
from clickmill.functions.sql_text import quoted
from clickmill.storage import Location

_EPOCH = dt.datetime.fromtimestamp(0, dt.UTC)


class SchemaVersion(NamedTuple):
    """The schema for a topic's messages that arrive at or after `valid_from`."""

    number: int
    schema: str
    valid_from: dt.datetime


class SchemaRegistry:
    """Stores schemas under `path` as one immutable JSON file per topic and version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Location(spark, path)

    def versions(self, topic: str) -> list[SchemaVersion]:
        """Return a topic's schema versions, oldest first."""
        versions = []
        for number in itertools.takewhile(
            lambda n: self._file(topic, n).exists(), itertools.count(1)
        ):
            entry = json.loads(self._file(topic, number).read_text())
            versions.append(
                SchemaVersion(
                    number,
                    entry["schema"],
                    dt.datetime.fromisoformat(entry["valid_from"]),
                )
            )
        return versions

    def register(
        self, topic: str, schema: str, valid_from: dt.datetime = _EPOCH
    ) -> int:
        """Register a schema version if it does not exist, and return its version number.

        A new version may add or remove fields. It must not change a field's type, which would break
        readers, and must start after the latest version, so that older messages decode the same way.
        """
        versions = self.versions(topic)
        for version in versions:
            if (version.schema, version.valid_from) == (schema, valid_from):
                return version.number
        if versions and valid_from <= versions[-1].valid_from:
            raise ValueError(
                f"a new version of {topic} must start after {versions[-1].valid_from}"
            )
        new_version = SchemaVersion(len(versions) + 1, schema, valid_from)
        _member_types([*versions, new_version])
        entry = {"schema": schema, "valid_from": valid_from.isoformat()}
        self._file(topic, new_version.number).create_text(json.dumps(entry))
        return new_version.number

    def decode(self, topic: str, messages: DataFrame) -> DataFrame:
        """Decode batch or streaming messages, adding `schema_version`, `parsed` and the fields of all versions.

        Each message uses the version in effect at its arrival time. Fields not in that version are null.
        """
        versions = self.versions(topic)
        if not versions:
            raise LookupError(f"no schema is registered for {topic}")
        effective_version = F.lit(1)
        for version in versions[1:]:
            effective_version += (F.col("arrived_at") >= version.valid_from).cast("int")
        types = _member_types(versions)
        merged_schema = ", ".join(
            f"{quoted(name)} {type_name}" for name, type_name in types.items()
        )
        decoded = decode_json(
            messages.withColumn("schema_version", effective_version), merged_schema
        )
        field_names = {
            version.number: StructType.fromDDL(version.schema).names
            for version in versions
        }
        field_versions = {
            name: ", ".join(
                str(number) for number in field_names if name in field_names[number]
            )
            for name in types
        }
        return decoded.withColumns(
            {
                name: F.expr(
                    f"IF(schema_version IN ({field_versions[name]}), {quoted(name)}, NULL)"
                )
                for name in types
            }
        )

    def _file(self, topic: str, number: int) -> Location:
        return self._root / f"{topic}/{number}.json"


def _member_types(versions: list[SchemaVersion]) -> dict[str, str]:
    types: dict[str, str] = {}
    for version in versions:
        for field in StructType.fromDDL(version.schema):
            type_name = field.dataType.simpleString()
            if types.setdefault(field.name, type_name) != type_name:
                raise ValueError(
                    f"member {field.name} cannot change from {types[field.name]} to {type_name}"
                )
    return types
