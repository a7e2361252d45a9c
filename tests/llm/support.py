"""Synthetic documents and helpers for the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "doc_key",
        "text_key",
        "fingerprint",
        "spans",
        "kept",
        "measures",
        "start",
        "key",
        "count",
        "score",
    ),
    *(
        "size",
        "shard",
        "slot",
        "ids",
        "n_tokens",
        "trains",
        "item_id",
        "toxic",
        "_salt",
        "a.b",
    ),
)


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioubcdfghklmnprstvéß", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "ÉCOLE École x 家😀\x00 ▁ <|endoftext|> </s> it's  #1 & <b>\r\n\r\n   end   "),
    (6, random_text(1, 120)),
    (6, random_text(1, 120)),
    (6, random_text(2, 70)),
    (7, random_text(1, 120)),
    (None, random_text(1, 120)),
    (None, None),
    (8, "la " * 400),
    (9, "x" * 5000),
    (
        10,
        "\n".join(
            [
                random_text(3, 12),
                random_text(4, 60),
                random_text(3, 12),
                " ",
                " ",
                random_text(3, 12) + "\r",
            ]
        ),
    ),
    (-(2**63), random_text(5, 30_000)),
    (2**63 - 2, random_text(6, 55)),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a two-partition DataFrame from (doc_id, text) rows, adding `CONFLICTING_COLUMNS`."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    extra_columns = {
        name: pa.array([name if i % 2 else None] * len(rows), pa.string())
        for i, name in enumerate(CONFLICTING_COLUMNS)
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).repartition(2)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order returned by `values`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def split_words(text: str | None) -> list[str]:
    return re.findall("[^ \t-\r]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
