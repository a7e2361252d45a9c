"""Detect exact and near-duplicate occurrences of benchmark items in a corpus.

A 64-bit SimHash is computed for sliding word windows over each document, with window sizes based on item lengths.
Multi-index hashing finds every item window within a Hamming radius. Each candidate is aligned with the full item and
verified using the exact weighted Jaccard similarity of their shingles. The corpus is scanned and never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from clickmill.llm.batches import (
    ALPHANUMERIC,
    rebatch_by_bytes,
    chunk_slices,
    to_byte_buffer,
    normalize_texts,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
)
from clickmill.llm.corpus import (
    DOC_KEY_COLUMNS,
    build_doc_keys,
    to_valid_utf8,
    pack_rows,
)
from clickmill.operators.lookup import lookup_join
from clickmill.workspace import Workspace

_BITS = 64
_MAX_BLOCK_BITS = 16
# Window sizes grow geometrically by this ratio, so that a few sizes cover items of all lengths.
_SIZE_RATIO = 1.2
_WINDOWS_AT_ONCE = 1 << 16
_PAIR_CHUNK_SIZE = 1 << 18
# Words per chunk, chosen so that their SimHash bit votes fit in the CPU cache.
_VOTE_CHUNK_SIZE = 1 << 12
_MATCH_SCHEMA = "first_word long, n_words long, distance int, similarity double"
_BYTE_POSITION_HASHES = splitmix64(np.arange(1 << 13))


@dataclass(frozen=True)
class Decontamination:
    """Find and remove documents that contain benchmark items.

    A document contains an item if one of its item-sized windows is a candidate and reaches `min_similarity`.
    Candidates are within a Hamming distance of `radius` from the item; exact copies always qualify.

    Words are case-insensitive runs of letters and digits. A shingle has `shingle_words` words, or all words of a
    shorter item, and is weighted by its byte length times its count. Null texts have no words, and items without words
    never match. The benchmark is broadcast in blocks of `block_bytes`, each of which requires one scan of the corpus.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7
    block_bytes: int = 2 << 20

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or not 0 <= self.radius < _BITS
        ):
            raise ValueError(
                "shingle_words must be positive, min_similarity in (0, 1] and radius between 0 and 63"
            )

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the best window for each matching pair of a `docs` row and a `benchmark` row (`item_id`, `text`).

        Columns: `doc_id`, the document keys, `item_id`, the window's zero-based `first_word` and `n_words`, the Hamming
        `distance` between the fingerprints, and `similarity`. Ties in similarity go to the earliest window.
        """
        texts = docs.select("doc_id", *build_doc_keys(), to_valid_utf8().alias("text"))
        items = benchmark.select("item_id", to_valid_utf8().alias("text"))
        fields = [
            *texts.drop("text").schema,
            items.schema["item_id"],
            *StructType.fromDDL(_MATCH_SCHEMA),
        ]
        scans = (
            self._scan(texts, block, StructType(fields))
            for block in self._blocks(items)
        )
        return reduce(DataFrame.union, scans)

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop rows that contain a benchmark item and return the rest unchanged."""
        matched_keys = self.matches(docs, benchmark).select(*DOC_KEY_COLUMNS).distinct()
        matched_keys, counts = Workspace(
            docs.sparkSession, "contaminated"
        ).save_counted(matched_keys, docs="true")
        clean_docs = lookup_join(
            pack_rows(docs),
            matched_keys,
            DOC_KEY_COLUMNS,
            "left_anti",
            dimension_rows=counts["docs"],
        )
        return clean_docs.select("row.*")

    def window_size(self, item_words: int) -> int:
        """Return the largest geometric window size that fits the intact span of a match whose ends were edited."""
        num_shingles = max(item_words - self.shingle_words + 1, 1)
        min_intact_words = item_words - math.floor(
            num_shingles * (1 - self.min_similarity) / (1 + self.min_similarity)
        )
        size = min(min_intact_words, 1)
        while (
            next_size := max(size + 1, math.floor(size * _SIZE_RATIO))
        ) <= min_intact_words:
            size = next_size
        return size

    def _blocks(self, items: DataFrame) -> Iterator[list[tuple]]:
        block, size = [], 0
        for item_id, text, length in items.withColumn(
            "length", F.octet_length("text") + 32
        ).toLocalIterator():
            if block and size + length > self.block_bytes:
                yield block
                block, size = [], 0
            block.append((item_id, text))
            size += length
        yield block

    def _scan(
        self, texts: DataFrame, block: list[tuple], schema: StructType
    ) -> DataFrame:
        broadcast_items = texts.sparkSession.sparkContext.broadcast(block)
        arrow_schema = to_arrow_schema(schema)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = ItemIndex([text for _, text in broadcast_items.value], self)
            for batch in rebatch_by_bytes(batches, 1 << 20):
                if matches := index.search(batch["text"]):
                    row_indices, item_indices, *metrics = zip(*matches, strict=True)
                    doc_columns = (
                        batch.drop_columns("text").take(list(row_indices)).columns
                    )
                    item_ids = [
                        broadcast_items.value[item_idx][0] for item_idx in item_indices
                    ]
                    yield pa.record_batch(
                        [*doc_columns, item_ids, *metrics], schema=arrow_schema
                    )

        return texts.mapInArrow(search_partition, schema)


class Match(NamedTuple):
    text: int
    item: int
    first_word: int
    n_words: int
    distance: int
    similarity: float


class HammingIndex:
    """Multi-index hash table for finding all fingerprints within a Hamming distance of `radius`.

    By the pigeonhole principle, a match differs by at most one bit in at least one of the radius // 2 + 1 blocks.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._radius = radius
        self._width = min(_BITS // (radius // 2 + 1), _MAX_BLOCK_BITS)
        flip_masks = np.append(0, 1 << np.arange(self._width))
        self._tables = []
        for block in range(radius // 2 + 1):
            keys = (self._block(fingerprints, block)[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=1 << self._width)
            entries = (np.argsort(keys) // len(flip_masks)).astype(np.int32)
            # Use the smallest offset dtype and store fingerprints in key order for CPU cache locality.
            offsets = lengths_to_offsets(counts).astype(np.min_scalar_type(len(keys)))
            self._tables.append((counts > 0, offsets, entries, fingerprints[entries]))

    def within_radius(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, fingerprint indices and distances for pairs within the radius, block by block."""
        for block, (is_occupied, offsets, entries, fingerprints) in enumerate(
            self._tables
        ):
            keys = self._block(queries, block)
            query_indices = np.flatnonzero(is_occupied.take(keys))
            keys = keys.take(query_indices)
            starts = offsets.take(keys).astype(np.int64)
            counts = offsets[1:].take(keys) - starts
            for chunk in _slice_by_total(counts, _PAIR_CHUNK_SIZE):
                positions = concat_ranges(starts[chunk], counts[chunk])
                distances = np.bitwise_count(
                    np.repeat(queries.take(query_indices[chunk]), counts[chunk])
                    ^ fingerprints.take(positions)
                )
                if len(hits := np.flatnonzero(distances <= self._radius)):
                    matched_queries = query_indices[chunk][
                        np.searchsorted(counts[chunk].cumsum(), hits, "right")
                    ]
                    yield matched_queries, entries[positions[hits]], distances[hits]

    def _block(self, fingerprints: np.ndarray, block: int) -> np.ndarray:
        return (
            fingerprints.view(np.int64) >> block * self._width & (1 << self._width) - 1
        )


class ItemIndex:
    """Search index over the windows of benchmark items, with one `HammingIndex` per window size."""

    def __init__(self, texts: Sequence[str], rules: Decontamination) -> None:
        self._rules = rules
        self._words = split_words(
            normalize_texts(pa.array(texts, pa.string())), ALPHANUMERIC
        )
        self._offsets = self._words.offsets(len(texts))
        self._item_shingles, self._similarity = cache(self._shingles_of), lru_cache(
            1 << 10
        )(self._compare)
        hashes = hash_words(self._words.values)
        windows_by_size = {}
        self._hashed_shingles = cache(
            lambda item_idx: set(
                self._shingles(item_idx, hashes[self._span(item_idx)].tolist())
            )
        )
        for start, length in zip(
            self._offsets.tolist(), np.diff(self._offsets).tolist(), strict=False
        ):
            if size := rules.window_size(length):
                (fingerprints,) = compute_window_fingerprints(
                    hashes[start : start + length], [size]
                )
                windows_by_size.setdefault(size, []).append(
                    (start + np.arange(len(fingerprints)), fingerprints)
                )
        self._indexes = {}
        for size, windows in windows_by_size.items():
            starts, fingerprints = map(np.concatenate, zip(*windows, strict=True))
            self._indexes[size] = starts, HammingIndex(fingerprints, rules.radius)

    def search(self, texts: pa.Array) -> list[Match]:
        """Return the best verified window for each text and item."""
        words = split_words(normalize_texts(texts), ALPHANUMERIC)
        hashes = hash_words(words.values)
        offsets = words.offsets(len(texts)).tolist()
        best_matches = {}
        for text_idx, item_idx, start, distance in self._candidates(
            hashes, words.owners
        ):
            stop = min(
                start + int(self._offsets[item_idx + 1] - self._offsets[item_idx]),
                offsets[text_idx + 1],
            )
            start = max(start, offsets[text_idx])
            # Disjoint shingle hashes imply a similarity of 0, so skip the window without materializing its words.
            if self._hashed_shingles(item_idx).isdisjoint(
                self._shingles(item_idx, hashes[start:stop].tolist())
            ):
                continue
            similarity = self._similarity(
                item_idx, tuple(words.values[start:stop].tolist())
            )
            if similarity >= self._rules.min_similarity:
                match = Match(
                    text_idx,
                    item_idx,
                    start - offsets[text_idx],
                    stop - start,
                    distance,
                    similarity,
                )
                candidates = match, best_matches.get((text_idx, item_idx), match)
                best_matches[text_idx, item_idx] = min(
                    candidates, key=lambda m: (-m.similarity, m.first_word, m.distance)
                )
        return list(best_matches.values())

    def _candidates(
        self, hashes: np.ndarray, text_indices: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield each candidate's text index, item index, aligned start word position and Hamming distance."""
        for chunk in chunk_slices(
            len(hashes) if self._indexes else 0, _WINDOWS_AT_ONCE
        ):
            candidates = []
            fingerprints_by_size = compute_window_fingerprints(
                hashes[chunk.start : chunk.stop + max(self._indexes) - 1],
                list(self._indexes),
            )
            for (size, (item_starts, index)), fingerprints in zip(
                self._indexes.items(), fingerprints_by_size, strict=True
            ):
                for query_indices, entries, distances in index.within_radius(
                    fingerprints[:_WINDOWS_AT_ONCE]
                ):
                    starts = chunk.start + query_indices
                    item_indices = self._words.owners[item_starts[entries]]
                    aligned_starts = starts - (
                        item_starts[entries] - self._offsets[item_indices]
                    )
                    rows = np.column_stack(
                        [text_indices[starts], item_indices, aligned_starts, distances]
                    )
                    candidates.append(
                        rows[text_indices[starts] == text_indices[starts + size - 1]]
                    )
            if candidates:
                rows = np.unique(np.concatenate(candidates), axis=0)
                yield from rows[
                    np.diff(rows[:, :3], axis=0, prepend=-1).any(axis=1)
                ].tolist()

    def _span(self, item_idx: int) -> slice:
        return slice(*self._offsets[item_idx : item_idx + 2].tolist())

    def _shingles(self, item_idx: int, words: Sequence) -> Iterator[tuple]:
        """Generate shingles from `words` using the shingle size of the given item."""
        size = min(
            self._rules.shingle_words,
            self._offsets[item_idx + 1] - self._offsets[item_idx],
        )
        return zip(*(words[offset:] for offset in range(size)), strict=False)

    def _shingles_of(self, item_idx: int) -> Counter:
        return _count_weighted_shingles(
            self._shingles(item_idx, self._words.values[self._span(item_idx)].tolist())
        )

    def _compare(self, item_idx: int, window: tuple[bytes, ...]) -> float:
        item_weights = self._item_shingles(item_idx)
        window_weights = _count_weighted_shingles(self._shingles(item_idx, window))
        intersection = sum(
            min(item_weights[shingle], window_weights[shingle])
            for shingle in item_weights.keys() & window_weights.keys()
        )
        return intersection / (
            item_weights.total() + window_weights.total() - intersection
        )


def hash_words(words: pa.Array) -> np.ndarray:
    """Hash non-empty words by tabulation, summing a pseudorandom value for each (byte, position modulo 32) pair."""
    data, offsets = to_byte_buffer(words)
    position_deltas = np.ones(len(data), np.uint16)
    position_deltas[offsets[1:-1]] -= np.diff(offsets[:-1]).astype(np.uint16)
    table_indices = np.cumsum(position_deltas, dtype=np.uint16) % 32 << 8 | data
    return splitmix64(
        np.add.reduceat(_BYTE_POSITION_HASHES.take(table_indices), offsets[:-1])
    )


def compute_window_fingerprints(
    hashes: np.ndarray, sizes: Sequence[int]
) -> list[np.ndarray]:
    """Return the SimHash (bitwise majority of word hashes) of every sliding window, for each window size."""
    lane_dtype = np.min_scalar_type(max(sizes))
    fingerprints_by_size = [
        np.empty(max(len(hashes) - size + 1, 0), np.uint64) for size in sizes
    ]
    for chunk in chunk_slices(len(hashes), max(_VOTE_CHUNK_SIZE, *sizes)):
        padded_hashes = np.append(
            np.uint64(0), hashes[chunk.start : chunk.stop + max(sizes) - 1]
        )
        # Several counters are packed into each uint64. Prefix sums carry across lanes, but per-window counts fit.
        votes = np.unpackbits(padded_hashes.view(np.uint8)).astype(
            lane_dtype, copy=False
        )
        prefix_sums = (
            votes.view(np.uint64).reshape(len(padded_hashes), -1).cumsum(axis=0)
        )
        for size, fingerprints in zip(sizes, fingerprints_by_size, strict=True):
            num_windows = len(fingerprints[chunk])
            bit_counts = (
                prefix_sums[size : size + num_windows] - prefix_sums[:num_windows]
            ).view(lane_dtype)
            fingerprints[chunk] = np.packbits(bit_counts > size // 2).view(np.uint64)
    return fingerprints_by_size


def _slice_by_total(counts: np.ndarray, limit: int) -> Iterator[slice]:
    """Split `counts` into consecutive slices whose sums may exceed `limit` by less than one element's value."""
    total = counts.sum()
    boundaries = (
        np.searchsorted(counts.cumsum(), np.arange(limit, total, limit)).tolist()
        if total > limit
        else []
    )
    return map(slice, [0, *boundaries], [*boundaries, len(counts)])


def _count_weighted_shingles(shingles: Iterator[tuple[bytes, ...]]) -> Counter:
    counts = Counter(map(b" ".join, shingles))
    return Counter({shingle: count * len(shingle) for shingle, count in counts.items()})
