"""Semi-structured JSON events: declared fields become columns, and the rest go into a catch-all column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmill.formats.json_records import decode_json_map
from clickmill.functions.json_values import identifier_sql, object_sql
from clickmill.functions.sql_text import literal, quoted

MEMBERS = "members"


@dataclass(frozen=True)
class EventFormat:
    """JSON event codec. `declared` lists the fields extracted as strings; `others` names the catch-all column."""

    declared: tuple[str, ...] = ("key", "uid")
    others: str = "others"

    def split(self, messages: DataFrame, json_col: str = "payload") -> DataFrame:
        """Add `parsed`, the declared columns and `members`, a map of the remaining fields with types preserved."""
        return self.with_declared(
            decode_json_map(messages, json_col, MEMBERS)
        ).withColumn(MEMBERS, self._undeclared())

    def with_declared(self, events: DataFrame) -> DataFrame:
        """Add `parsed` and extract the declared columns from `members`, keeping strings and stringifying integers."""
        exprs = (
            f"{identifier_sql(f'{MEMBERS}[{literal(name)}]')} AS {quoted(name)}"
            for name in self.declared
        )
        return events.selectExpr("*", f"{MEMBERS} IS NOT NULL AS parsed", *exprs)

    def decode(self, messages: DataFrame, json_col: str = "payload") -> DataFrame:
        """Add `parsed`, the declared columns and a catch-all column with the remaining fields as a JSON string."""
        events = self.split(messages, json_col)
        return events.withColumn(
            MEMBERS, F.expr(object_sql(MEMBERS))
        ).withColumnRenamed(MEMBERS, self.others)

    def encode(self, events: DataFrame, json_col: str = "payload") -> DataFrame:
        """Merge the declared and catch-all columns into one JSON column. Declared columns take precedence."""
        decoded = decode_json_map(
            events.withColumnRenamed(self.others, "_others"), "_others", MEMBERS
        ).drop("_others")
        return self.join(
            decoded.withColumn(MEMBERS, F.coalesce(self._undeclared(), F.create_map())),
            json_col,
        )

    def join(
        self, events: DataFrame, json_col: str = "payload", members: str = MEMBERS
    ) -> DataFrame:
        """Merge the declared columns and the `members` map into one JSON column. This is the inverse of `split`."""
        entries = ", ".join(
            f"{literal(name)}, CAST({quoted(name)} AS VARIANT)"
            for name in self.declared
        )
        payload = F.expr(object_sql(f"map_concat(map({entries}), {quoted(members)})"))
        return events.withColumn(json_col, payload).drop(members, *self.declared)

    def _undeclared(self) -> Column:
        return F.map_filter(MEMBERS, lambda name, _: ~name.isin(list(self.declared)))
