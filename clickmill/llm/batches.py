"""Task-side text utilities: evenly sized Arrow batches, exposed as contiguous byte buffers for NumPy."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 2 << 20

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
_ROW_BYTES = 32
# Punctuation and spaces in the Latin-1, General Punctuation and CJK Unicode blocks.
_UNICODE_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


def build_byte_mask(characters: str) -> np.ndarray:
    """Return a boolean lookup table, indexed by byte value, that is true for the given ASCII `characters`."""
    return np.isin(np.arange(256), list(characters.encode()))


WHITESPACE = build_byte_mask(string.whitespace)
# ASCII letters and digits, plus all bytes of multi-byte characters.
ALPHANUMERIC = build_byte_mask(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)
UTF8_START_BYTES = np.arange(256) >> 6 != 0b10


class TextSegments(NamedTuple):
    """Ordered segments of a batch's texts, each with its source text index and its byte offset in the batch."""

    values: pa.Array
    owners: np.ndarray
    starts: np.ndarray

    def offsets(self, num_texts: int) -> np.ndarray:
        """Return the index of each text's first segment, followed by the end offset of the last text."""
        return np.searchsorted(self.owners, np.arange(num_texts + 1))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order by `text` size. A batch may exceed `target_bytes` by less than the size of its last row."""
    pending, remaining_bytes = [], target_bytes
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            stop = min(
                np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            remaining_bytes -= byte_offsets[stop] - byte_offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], target_bytes
    if pending:
        yield pa.concat_batches(pending)


def make_text_udf(
    make_transform: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF for non-null texts. Each task calls `make_transform` once and applies the result per batch."""

    def transform_texts(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in rebatch_by_bytes(
            (pa.record_batch([texts], ["text"]) for texts in arrays), batch_bytes
        ):
            transform = transform or make_transform()
            yield transform(batch["text"])

    return F.arrow_udf(transform_texts, return_type)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a non-null string or binary array, and the offset of each value."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, word_mask: np.ndarray = ~WHITESPACE) -> TextSegments:
    """Split each text into words, defined as maximal runs of the bytes selected by `word_mask`."""
    data, offsets = to_byte_buffer(texts)
    in_word = word_mask.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    text_indices = offsets_to_segment_ids(np.searchsorted(starts, offsets))
    return TextSegments(
        from_byte_buffer(
            data[in_word], lengths_to_offsets(inclusive_ends + 1 - starts)
        ),
        text_indices,
        starts,
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase valid UTF-8 texts in any script and replace non-ASCII punctuation with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " ")


def dictionary_encode(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first appearance, and each input value's dictionary index."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `lengths` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position up to the last offset."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def chunk_slices(length: int, chunk_size: int) -> Iterator[slice]:
    """Split `range(length)` into consecutive slices of at most `chunk_size` elements."""
    return (
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to pseudorandom 64-bit values using the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
