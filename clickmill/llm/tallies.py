"""Corpus-wide counts of keys, such as words or byte n-grams, and per-document sums of their values.

The key table grows with the corpus and stays distributed. Only the most frequent keys are broadcast, up to a byte
budget; occurrences of all other keys are resolved with a join. This avoids shuffling hot keys without dropping rare
ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from clickmill.llm.batches import rebatch_by_bytes, dictionary_encode
from clickmill.llm.corpus import DOC_KEY_COLUMNS
from clickmill.workspace import Workspace

_MAX_BUFFERED_KEYS = 1 << 20
_BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class KeyExtractor:
    """Extracts keys of `sql_type` from texts. `extract` yields chunks of (keys, index of each key's source text)."""

    sql_type: str
    extract: Callable[[pa.Array], Iterator[tuple[pa.Array, np.ndarray]]]

    def count(self, texts: DataFrame) -> DataFrame:
        """Count occurrences of each `key` in `text`: `uses` over all rows, `count` over rows where `trains` is true."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer: list[pa.RecordBatch] = []
            for batch in rebatch_by_bytes(batches):
                is_training = batch["trains"].to_numpy(zero_copy_only=False)
                for keys, doc_indices in self.extract(batch["text"]):
                    buffer.append(_sum_by_key(keys, None, is_training[doc_indices]))
                    if sum(map(len, buffer)) > _MAX_BUFFERED_KEYS:
                        buffer = [_sum_by_key(*pa.concat_batches(buffer).columns)]
                        if len(buffer[0]) > _MAX_BUFFERED_KEYS * 3 // 4:
                            yield buffer.pop()
            if buffer:
                yield _sum_by_key(*pa.concat_batches(buffer).columns)

        partial_counts = texts.select("text", "trains").mapInArrow(
            count_partition, f"key {self.sql_type}, uses long, count long"
        )
        return partial_counts.groupBy("key").agg(
            F.sum("uses").alias("uses"), F.sum("count").alias("count")
        )

    def sum_by_document(
        self,
        texts: DataFrame,
        key_table: DataFrame,
        value_columns: Sequence[str],
        max_broadcast_bytes: int,
        workspace: Workspace,
    ) -> DataFrame:
        """Sum `value_columns` over all key occurrences in each document's `text`.

        `key_table` must be materialized and hold every `key`, its `uses` and values. At most `max_broadcast_bytes` are broadcast.
        """
        key_table = key_table.select(
            "key", "uses", *(F.col(name).cast("double") for name in value_columns)
        )
        hot_table, cold_table = _split_hot_keys(key_table, max_broadcast_bytes)
        hot_broadcast = texts.sparkSession.sparkContext.broadcast(hot_table.toArrow())

        def look_up_hot_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hot_keys = hot_broadcast.value["key"].combine_chunks()
            columns = [
                np.append(hot_broadcast.value[name].to_numpy(), 0)
                for name in value_columns
            ]
            names = [*DOC_KEY_COLUMNS, "key", *value_columns]
            for batch in rebatch_by_bytes(batches):
                doc_keys = batch.select(DOC_KEY_COLUMNS)
                sums = np.zeros((len(value_columns), len(batch)))
                for keys, doc_indices in self.extract(batch["text"]):
                    key_indices = (
                        pc.index_in(keys, hot_keys).fill_null(len(hot_keys)).to_numpy()
                    )
                    sums += [
                        np.bincount(doc_indices, column.take(key_indices), len(batch))
                        for column in columns
                    ]
                    misses = np.flatnonzero(key_indices == len(hot_keys))
                    null_values = [pa.nulls(len(misses), pa.float64())] * len(
                        value_columns
                    )
                    yield pa.record_batch(
                        [
                            *doc_keys.take(doc_indices[misses]).columns,
                            keys.take(misses),
                            *null_values,
                        ],
                        names,
                    )
                yield pa.record_batch(
                    [*doc_keys.columns, pa.nulls(len(batch), hot_keys.type), *sums],
                    names,
                )

        schema = StructType(
            [
                *texts.select(*DOC_KEY_COLUMNS).schema,
                *key_table.drop("uses").schema.toNullable(),
            ]
        )
        partial_results = workspace.save(
            texts.select(*DOC_KEY_COLUMNS, "text").mapInArrow(look_up_hot_keys, schema)
        )
        cold_values = partial_results.select(*DOC_KEY_COLUMNS, "key").join(
            cold_table.hint("merge"), "key"
        )
        # Each copy of an input row adds to its document's sums and emits one null key, so divide by the null-key count.
        totals = (
            (F.sum(name) / F.count_if(F.isnull("key"))).alias(name)
            for name in value_columns
        )
        return (
            partial_results.filter("key IS NULL")
            .unionByName(cold_values)
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(*totals)
        )


def _sum_by_key(
    keys: pa.Array, occurrences: pa.Array | None, training_counts: pa.Array | np.ndarray
) -> pa.RecordBatch:
    distinct_keys, key_indices = dictionary_encode(keys)
    sums = (
        np.bincount(key_indices, weights).astype(np.int64)
        for weights in (occurrences, training_counts)
    )
    return pa.record_batch([distinct_keys, *sums], ["key", "uses", "count"])


def _split_hot_keys(
    key_table: DataFrame, byte_budget: int
) -> tuple[DataFrame, DataFrame]:
    """Split the most frequent keys that fit in `byte_budget` from the rest, using a histogram of a few hundred bins."""
    frequency_bin = F.floor(F.log2("uses") * _BINS_PER_DOUBLING)
    is_binary = isinstance(key_table.schema["key"].dataType, BinaryType)
    row_bytes = F.lit(8 * len(key_table.columns)) + (
        F.length("key") if is_binary else 0
    )
    is_hot = F.lit(False)
    for bin_index, bin_bytes in sorted(
        key_table.groupBy(frequency_bin).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        byte_budget -= bin_bytes
        if byte_budget < 0:
            break
        is_hot = frequency_bin >= bin_index
    return key_table.filter(is_hot).drop("uses"), key_table.filter(~is_hot).drop("uses")
