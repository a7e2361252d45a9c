"""Messages in JSON Lines format, `{"msg_id":7,"payload":{...}}`, readable by any JSON loader."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ID_PREFIX = '{"msg_id":'
_PAYLOAD_PREFIX = ',"payload":'


def to_line() -> Column:
    """Serialise `msg_id` and `payload` as one JSON line. `payload` must be single-line JSON."""
    return F.concat(
        F.lit(_ID_PREFIX),
        F.col("msg_id").cast("string"),
        F.lit(_PAYLOAD_PREFIX),
        "payload",
        F.lit("}"),
    )


def from_line(line_col: str) -> list[Column]:
    """Split a line written by `to_line` into `msg_id` and `payload`, without parsing the payload."""
    id_field = f"substring_index({line_col}, ',', 1)"
    payload_start = f"length({id_field}) + {len(_PAYLOAD_PREFIX) + 1}"
    return [
        F.expr(f"CAST(substr({id_field}, {len(_ID_PREFIX) + 1}) AS BIGINT) AS msg_id"),
        F.expr(
            f"substr({line_col}, {payload_start}, length({line_col}) - ({payload_start})) AS payload"
        ),
    ]
