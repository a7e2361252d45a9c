"""Content-defined chunking that places identical byte windows in fragments with the same anchor.

A window's anchor is its minimizer: the minimum hash of its short substrings. Adjacent windows usually share an anchor,
and a fragment is a run of windows whose anchor first occurs at the same position. As a result, every window belongs to
exactly one fragment, the windows within a fragment are distinct, and a fragment is shorter than two windows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clickmill.llm.batches import chunk_slices, to_byte_buffer, splitmix64

_BYTE_HASHES = splitmix64(np.arange(256))
_HASH_MULTIPLIER = np.uint64(0x9FB21C651E98DF25)
# Sized so that one chunk of hashes fits in the CPU cache.
_WINDOWS_AT_ONCE = 1 << 14


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's source text index, byte offset in that text, byte length and anchor hash."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def split_fragments(texts: pa.Array, window: int, anchor_bytes: int) -> Fragments:
    """Split texts into fragments, skipping texts shorter than `window` bytes."""
    data, offsets = to_byte_buffer(texts)
    num_windows = max(len(data) - window + 1, 0)
    is_boundary = np.zeros(num_windows + 1, bool)
    # Also split where windows start to cross into the next text.
    is_boundary[
        np.clip(np.concatenate([offsets, offsets - window + 1]), 0, num_windows)
    ] = True
    anchors = [np.zeros(0, np.uint64)]
    prev_anchor = 0
    prev_anchor_expires = True
    for chunk in chunk_slices(num_windows, _WINDOWS_AT_ONCE):
        hashes = _rolling_hashes(
            data[chunk.start : chunk.stop + window - 1], anchor_bytes
        )
        minimizers = _sliding_reduce(hashes, window - anchor_bytes + 1, np.minimum)
        anchor_expires = hashes[: len(minimizers)] == minimizers
        is_boundary[chunk.start] |= prev_anchor_expires or prev_anchor != minimizers[0]
        is_boundary[chunk][1:] |= anchor_expires[:-1] | (
            minimizers[1:] != minimizers[:-1]
        )
        anchors.append(minimizers[is_boundary[chunk]])
        prev_anchor = minimizers[-1]
        prev_anchor_expires = anchor_expires[-1]
    bounds = np.flatnonzero(is_boundary)
    text_ids = np.searchsorted(offsets, bounds[:-1], "right") - 1
    columns = (
        text_ids,
        bounds[:-1] - offsets[text_ids],
        np.diff(bounds) + window - 1,
        np.concatenate(anchors).view(np.int64),
    )
    is_within_text = bounds[:-1] + window <= offsets[text_ids + 1]
    return Fragments(*(column[is_within_text] for column in columns))


def find_anchor_offsets(
    fragments: pa.Array, window: int, anchor_bytes: int
) -> np.ndarray:
    """Return the offset of each fragment's anchor substring in the concatenated bytes of `fragments`."""
    data, offsets = to_byte_buffer(fragments)
    positions = offsets[:-1].copy()
    for chunk in chunk_slices(len(positions), _WINDOWS_AT_ONCE // window + 1):
        positions[chunk] += _rolling_hashes(
            data[positions[chunk] + np.arange(window)[:, None]], anchor_bytes
        ).argmin(axis=0)
    return positions


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    return _sliding_reduce(_BYTE_HASHES.take(data), width, _hash_pair)


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values by repeatedly combining two halves, which may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left >> 29
    mixed ^= left
    mixed *= _HASH_MULTIPLIER
    mixed += right
    return mixed
