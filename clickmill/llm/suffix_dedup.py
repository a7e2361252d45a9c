"""Exact, byte-level substring deduplication across a corpus using suffix arrays.

A byte is a duplicate if it lies in a window of `min_bytes` that also occurs earlier: in a document with a smaller id,
or at a smaller offset in the same document. Windows never cross documents. Each task only needs its own shard:

1. Split texts into fragments such that identical windows have the same anchor.
2. Deduplicate fragments by anchor and 64-bit digest, keeping the first occurrence. A fragment whose anchor is then
   unique cannot contain a duplicate window. This step shuffles no text.
3. Shard the remaining fragments by anchor, and find identical windows from each shard's suffix array and longest
   common prefix (LCP) array, built by external induced sorting. Hot anchors, shared by too many fragments, are first
   broken up by splitting those fragments again with longer anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clickmill.llm.batches import (
    from_byte_buffer,
    rebatch_by_bytes,
    chunk_slices,
    to_byte_buffer,
    dictionary_encode,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from clickmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    build_doc_keys,
    shuffle_cleanup,
    text_bytes,
    pack_rows,
)
from clickmill.llm.fragments import find_anchor_offsets, split_fragments
from clickmill.llm.induced_sort import build_suffix_array
from clickmill.llm.spill import SpillAllocator, AppendableArray
from clickmill.operators.lookup import lookup_join
from clickmill.storage import Location
from clickmill.workspace import Workspace, scratch

_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "start"]
_POSITION_SCHEMA = "doc_key long, text_key long, start long"
_FRAGMENT_CHUNK_SIZE = 1 << 13
_SUFFIXES_AT_ONCE = 1 << 18
_ANCHOR_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class SuffixDedup:
    """Finds duplicate bytes: those in a window of `min_bytes` that also occurs earlier in the corpus.

    Null texts are treated as empty, and null ids sort last. Rows with the same id and text are one document and get
    the same result; different texts with the same id are ordered by their hash.

    The other fields only affect performance. `shard_bytes` is the target shard size, and an anchor with more than
    `crowd` distinct fragments is split. Arrays and queues over `memory_bytes` spill to `spill_folder`, a path mounted
    on the executors. It defaults to the shared folder; if that is not a mount, shards are sorted in memory.
    """

    min_bytes: int = 100
    shard_bytes: int = 4 << 20
    crowd: int = 512
    memory_bytes: int = 32 << 20
    spill_folder: str | None = None

    def __post_init__(self) -> None:
        if min(self.min_bytes, self.shard_bytes, self.crowd, self.memory_bytes) < 1:
            raise ValueError("all sizes must be positive")

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, its maximal duplicate `spans` (`start`, `stop`), and the `kept` bytes."""
        texts = docs.select("doc_id", *build_doc_keys(), text_bytes().alias("text"))
        return texts.join(self.repeated_spans(docs), DOC_KEY_COLUMNS, "left").select(
            "doc_id",
            F.coalesce("spans", F.array()).alias("spans"),
            _remove_spans(F.col("text"), whole_characters=False).alias("kept"),
        )

    def drop_repeated_passages(self, docs: DataFrame) -> DataFrame:
        """Remove duplicate spans and any partial characters they leave, and drop fully duplicated documents."""
        rows = pack_rows(docs).join(self.repeated_spans(docs), DOC_KEY_COLUMNS, "left")
        text = F.col("row.text").cast("binary")
        first_span = F.get("spans", 0)
        is_full_duplicate = (first_span["stop"] - first_span["start"]).eqNullSafe(
            F.octet_length(text)
        ) & text.isNotNull()
        deduped_text = _remove_spans(text, whole_characters=True).cast("string")
        return (
            rows.filter(~is_full_duplicate)
            .select(F.col("row").withField("text", deduped_text).alias("row"))
            .select("row.*")
        )

    def repeated_spans(self, docs: DataFrame) -> DataFrame:
        """Return the key columns and sorted, maximal `spans` of each document that has duplicate bytes."""
        spark = docs.sparkSession
        texts = docs.select(
            *build_doc_keys(),
            F.lit(0).cast("long").alias("start"),
            text_bytes().alias("text"),
        )
        anchor_lengths = sorted(
            {max(int(self.min_bytes * fraction), 1) for fraction in (0.5, 0.8, 1)}
        )
        with scratch(spark, "suffix_shards") as workspace, shuffle_cleanup(spark):
            allocator = SpillAllocator(
                self.spill_folder or _mounted_folder(workspace), self.memory_bytes
            )
            shared_anchors = workspace.save(
                self._shared_anchors(texts, anchor_lengths[0])
            )
            span_dfs = [shared_anchors.select(*DOC_KEY_COLUMNS, F.inline("copies"))]
            passages = texts.join(
                shared_anchors.filter("size(wanted) > 0").drop("copies"),
                DOC_KEY_COLUMNS,
            )
            for anchor_bytes in anchor_lengths:
                fragments = workspace.save(self._fragments(passages, anchor_bytes))
                distinct_fragments, duplicate_spans = _deduplicate_fragments(
                    fragments, workspace
                )
                span_dfs.append(duplicate_spans)
                if anchor_bytes == self.min_bytes:
                    break
                candidates, count, hot_fragments = self._contested(
                    distinct_fragments, workspace
                )
                span_dfs.append(
                    self._repeats_by_shard(candidates, count, anchor_bytes, allocator)
                )
                if hot_fragments is None:
                    break
                passages = hot_fragments.select(
                    *_POSITION_COLUMNS,
                    "text",
                    F.lit(None).cast("array<long>").alias("wanted"),
                )
            return Workspace(spark, "repeated_spans").save(
                _merge_spans(reduce(DataFrame.unionByName, span_dfs))
            )

    def _shared_anchors(self, texts: DataFrame, anchor_bytes: int) -> DataFrame:
        """Return each document's duplicate fragment spans (`copies`) and offsets of fragments to shard (`wanted`)."""

        def describe_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, _ANCHOR_BATCH_BYTES):
                yield _describe_fragments(batch, self.min_bytes, anchor_bytes)

        schema = f"{_POSITION_SCHEMA}, length int, anchor long, digest long, salt int, is_copy boolean, is_mixed boolean"
        anchor_window = Window.partitionBy("anchor", "salt")
        position = F.struct(*_POSITION_COLUMNS)
        # Sort so that a retried task builds the same batches and sends each fragment to the same partition.
        metadata = texts.sortWithinPartitions(*DOC_KEY_COLUMNS).mapInArrow(
            describe_batches, schema
        )
        with_counts = metadata.withColumn("batches", F.count("*").over(anchor_window))
        ordered_window = anchor_window.orderBy("digest", *_POSITION_COLUMNS)
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        matches_previous = (
            F.lag("digest").over(ordered_window).eqNullSafe(F.col("digest"))
        )
        has_multiple_digests = F.max("is_mixed").over(full_window) | (
            F.min("digest").over(full_window) < F.max("digest").over(full_window)
        )
        flagged = with_counts.filter("batches > 1 OR is_copy OR is_mixed").withColumns(
            {
                "is_copy": F.col("is_copy")
                | matches_previous & (F.lag(position).over(ordered_window) < position),
                "is_mixed": has_multiple_digests,
            }
        )
        return (
            flagged.filter("is_copy OR is_mixed")
            .repartition(*DOC_KEY_COLUMNS)
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(
                F.expr(
                    "collect_list(struct(start, start + length AS stop)) FILTER (WHERE is_copy) AS copies"
                ),
                F.expr("collect_list(start) FILTER (WHERE NOT is_copy) AS wanted"),
            )
        )

    def _fragments(self, passages: DataFrame, anchor_bytes: int) -> DataFrame:
        """Extract the fragments that start at each passage's `wanted` offsets, or all of them if `wanted` is null."""

        def extract_fragments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches):
                (data, offsets), selected_starts = (
                    to_byte_buffer(batch["text"]),
                    batch["wanted"],
                )
                fragments = split_fragments(batch["text"], self.min_bytes, anchor_bytes)
                positions = offsets[fragments.owners] + fragments.starts
                is_selected = np.repeat(
                    selected_starts.is_null().to_numpy(zero_copy_only=False),
                    np.diff(offsets),
                )
                is_selected[
                    offsets[pc.list_parent_indices(selected_starts).to_numpy()]
                    + selected_starts.flatten().to_numpy()
                ] = True
                selected = np.flatnonzero(is_selected[positions])
                for indices in (
                    selected[chunk]
                    for chunk in chunk_slices(len(selected), _FRAGMENT_CHUNK_SIZE)
                ):
                    *doc_keys, passage_starts = (
                        batch.select(_POSITION_COLUMNS)
                        .take(fragments.owners[indices])
                        .columns
                    )
                    texts = from_byte_buffer(
                        data[
                            concat_ranges(
                                positions[indices], fragments.lengths[indices]
                            )
                        ],
                        lengths_to_offsets(fragments.lengths[indices]),
                    )
                    columns = [
                        *doc_keys,
                        pc.add(passage_starts, fragments.starts[indices]),
                        fragments.anchors[indices],
                        texts,
                    ]
                    yield pa.record_batch(
                        columns, [*_POSITION_COLUMNS, "anchor", "text"]
                    )

        return passages.mapInArrow(
            extract_fragments, f"{_POSITION_SCHEMA}, anchor long, text binary"
        )

    def _contested(
        self, distinct_fragments: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, int, DataFrame | None]:
        """Split fragments that share an anchor into (regular fragments, their count, hot-anchor fragments or None)."""
        is_hot = F.col("count") > self.crowd
        shared_anchors = (
            distinct_fragments.groupBy("anchor")
            .count()
            .filter("count > 1")
            .select("anchor", is_hot.alias("is_crowded"))
        )
        shared_anchors, anchor_counts = workspace.save_counted(
            shared_anchors, count="true"
        )
        flagged = lookup_join(
            distinct_fragments,
            shared_anchors,
            ["anchor"],
            "inner",
            dimension_rows=anchor_counts["count"],
        )
        flagged, counts = workspace.save_counted(
            flagged, crowded="is_crowded", other="NOT is_crowded"
        )
        hot_fragments = flagged.filter("is_crowded") if counts["crowded"] else None
        return flagged.filter("NOT is_crowded"), counts["other"], hot_fragments

    def _repeats_by_shard(
        self,
        fragments: DataFrame,
        count: int,
        anchor_bytes: int,
        allocator: SpillAllocator,
    ) -> DataFrame:
        min_shards = math.ceil(self.min_bytes * count / self.shard_bytes)
        shards = fragments.repartition(
            max(min_shards, fragments.sparkSession.sparkContext.defaultParallelism),
            "anchor",
        )

        def find_duplicates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _find_duplicate_spans(
                batches, self.min_bytes, anchor_bytes, allocator
            )

        sorted_shards = shards.select(
            *_POSITION_COLUMNS, "anchor", "text"
        ).sortWithinPartitions("anchor", *_POSITION_COLUMNS)
        return sorted_shards.mapInArrow(
            find_duplicates, f"{_POSITION_SCHEMA}, stop long"
        )


def _mounted_folder(workspace: Workspace) -> str | None:
    folder = Location(workspace.spark, workspace.path("spill"))
    if not folder.is_on_local_disk:
        return None
    folder.ensure_folder()
    return urlparse(folder.qualified).path


def _describe_fragments(
    batch: pa.RecordBatch, window_size: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Return fragment metadata, flagging duplicates and anchors with multiple digests within the batch.

    The first fragment of each anchor gets salt 0, so it is compared across batches. The rest are already resolved
    and are salted to avoid skew when many documents contain the same passage.
    """
    _, doc_indices = np.unique(
        np.column_stack(batch.select(DOC_KEY_COLUMNS).columns),
        axis=0,
        return_index=True,
    )
    batch = batch.take(doc_indices)
    (data, offsets), fragments = to_byte_buffer(batch["text"]), split_fragments(
        batch["text"], window_size, anchor_bytes
    )
    positions = offsets[fragments.owners] + fragments.starts
    contents = map(
        data.tobytes().__getitem__,
        map(slice, positions.tolist(), (positions + fragments.lengths).tolist()),
    )
    digests = np.fromiter(map(xxh3_64_intdigest, contents), np.uint64).view(np.int64)
    _, first_per_anchor, anchor_ids = np.unique(
        fragments.anchors, return_index=True, return_inverse=True
    )
    salts = np.arange(1, len(positions) + 1, dtype=np.int32)
    is_duplicate = np.ones(len(positions), bool)
    salts[first_per_anchor] = 0
    distinct_indices = np.unique(
        anchor_ids << 32 | dictionary_encode(digests)[1], return_index=True
    )[1]
    is_duplicate[distinct_indices] = False
    has_multiple_digests = (
        np.bincount(anchor_ids[distinct_indices], minlength=len(first_per_anchor))[
            anchor_ids
        ]
        > 1
    )
    doc_keys = batch.select(DOC_KEY_COLUMNS).take(fragments.owners).columns
    columns = [
        *doc_keys,
        fragments.starts,
        fragments.lengths.astype(np.int32),
        fragments.anchors,
        digests,
        salts,
        is_duplicate,
        has_multiple_digests,
    ]
    return pa.record_batch(
        columns,
        [
            *_POSITION_COLUMNS,
            "length",
            "anchor",
            "digest",
            "salt",
            "is_copy",
            "is_mixed",
        ],
    )


def _deduplicate_fragments(
    fragments: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct fragment, and the spans of its duplicates."""
    grouped = fragments.groupBy("anchor", "text").agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("place")
    )
    distinct_fragments = workspace.save(grouped.select("place.*", "anchor", "text"))
    spans = fragments.select(
        *_POSITION_COLUMNS, (F.col("start") + F.octet_length("text")).alias("stop")
    )
    return distinct_fragments, spans.join(
        distinct_fragments.select(*_POSITION_COLUMNS), _POSITION_COLUMNS, "left_anti"
    )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch],
    window_size: int,
    anchor_bytes: int,
    allocator: SpillAllocator,
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows. Fragments must be sorted by anchor, then by corpus position.

    Identical windows have their anchor at the same offset, so each anchor is encoded as one symbol for suffix sorting.
    """
    text = AppendableArray(allocator, np.int32)
    is_window_start = AppendableArray(allocator, np.bool_)
    metadata = AppendableArray(allocator, np.int64, len(_POSITION_COLUMNS) + 2)
    num_symbols = 0
    alphabet_size = 257
    last_anchor = 0
    encoded_window_size = window_size - anchor_bytes + 1
    for batch in filter(len, batches):
        anchors = batch["anchor"].to_numpy()
        anchor_symbols = (
            alphabet_size - 1 + np.cumsum(np.diff(anchors, prepend=last_anchor) != 0)
        )
        symbols, offsets = _replace_anchors(
            batch["text"], anchor_symbols, window_size, anchor_bytes
        )
        text.append(symbols)
        is_window_start.append(
            np.arange(len(symbols)) + encoded_window_size
            <= offsets[1:][offsets_to_segment_ids(offsets)]
        )
        metadata.append(
            np.column_stack(
                [
                    *batch.select(_POSITION_COLUMNS).columns,
                    num_symbols + offsets[:-1],
                    num_symbols + offsets[1:],
                ]
            )
        )
        num_symbols = num_symbols + len(symbols)
        alphabet_size = int(anchor_symbols[-1]) + 1
        last_anchor = anchors[-1]
    is_duplicate = _mark_duplicate_windows(
        *build_suffix_array(text.finish(), alphabet_size, allocator),
        is_window_start.finish(),
        encoded_window_size,
        allocator,
    )
    fragments = metadata.finish()
    for chunk in chunk_slices(len(fragments), _FRAGMENT_CHUNK_SIZE):
        *doc_keys, doc_offsets, symbol_starts, symbol_ends = fragments[chunk].T
        positions = symbol_starts[0] + np.flatnonzero(
            is_duplicate[symbol_starts[0] : symbol_ends[-1]]
        )
        fragment_ids = np.searchsorted(symbol_ends, positions, "right")
        run_starts = np.flatnonzero(np.diff(positions + fragment_ids, prepend=-2) > 1)
        fragment_ids, lengths = (
            fragment_ids[run_starts],
            np.diff(run_starts, append=len(positions)) + window_size - 1,
        )
        starts = (
            doc_offsets[fragment_ids]
            + positions[run_starts]
            - symbol_starts[fragment_ids]
        )
        yield pa.record_batch(
            [*(key[fragment_ids] for key in doc_keys), starts, starts + lengths],
            [*_POSITION_COLUMNS, "stop"],
        )


def _replace_anchors(
    fragments: pa.Array, names: np.ndarray, window_size: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten fragments like `to_byte_buffer`, replacing each anchor's bytes with its symbol from `names`."""
    (data, offsets), anchor_offsets = to_byte_buffer(fragments), find_anchor_offsets(
        fragments, window_size, anchor_bytes
    )
    symbols = data.astype(np.int32)
    symbols[anchor_offsets] = names
    drop_indices = anchor_offsets[:, None] + np.arange(1, anchor_bytes)
    return np.delete(symbols, drop_indices.ravel()), offsets - np.arange(
        len(offsets)
    ) * (anchor_bytes - 1)


def _mark_duplicate_windows(
    order: np.ndarray,
    lcp: np.ndarray,
    is_window_start: np.ndarray,
    window_size: int,
    allocator: SpillAllocator,
) -> np.ndarray:
    """Mark all but the earliest window in each run of suffixes that share a prefix of `window_size` symbols."""
    is_duplicate = allocator.zeros(len(order), np.bool_)
    carried_min = np.zeros(0, np.int64)
    for chunk in chunk_slices(len(order), _SUFFIXES_AT_ONCE):
        run_ids = np.cumsum(lcp[chunk] < window_size)
        is_valid = is_window_start[order[chunk]]
        positions = np.concatenate([carried_min, order[chunk][is_valid]])
        window_run_ids = np.concatenate([np.zeros_like(carried_min), run_ids[is_valid]])
        min_positions = np.full(run_ids[-1] + 1, len(order))
        np.minimum.at(min_positions, window_run_ids, positions)
        is_duplicate[positions[positions > min_positions[window_run_ids]]] = True
        carried_min = min_positions[-1:][min_positions[-1:] < len(order)]
    return is_duplicate


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into a sorted array per document."""
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    )
    with_run_ids = flagged.withColumn("run", F.count_if("opens").over(doc_window))
    merged = with_run_ids.groupBy(*DOC_KEY_COLUMNS, "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return merged.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )


def _remove_spans(text: Column, *, whole_characters: bool) -> Column:
    """Remove the byte ranges in the `spans` column from binary `text`. Texts without spans stay in the JVM."""

    def remove_from_text(data: bytes, spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(offset for span in spans for offset in (span["start"], span["stop"])),
            len(data),
        ]
        segments = (
            data[start:stop]
            for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
        )
        return b"".join(
            segment.decode(errors="ignore").encode() if whole_characters else segment
            for segment in segments
        )

    def remove_from_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts, spans, strict=True)
        return pa.array(
            (
                (
                    remove_from_text(data.as_py(), row_spans.as_py())
                    if data.is_valid
                    else None
                )
                for data, row_spans in rows
            ),
            pa.binary(),
        )

    return F.coalesce(
        F.arrow_udf(remove_from_batch, "binary")(
            F.when(F.isnotnull("spans"), text), "spans"
        ),
        text,
    )
