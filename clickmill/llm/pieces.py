"""Pre-tokenization: split texts at guaranteed token boundaries so that repeated pieces are processed only once."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from clickmill.llm.batches import (
    TextSegments,
    from_byte_buffer,
    chunk_slices,
    to_byte_buffer,
    dictionary_encode,
    offsets_to_segment_ids,
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def cut_pieces(texts: pa.Array, boundaries: np.ndarray) -> TextSegments:
    """Split texts between each pair of adjacent bytes marked true in the 256 x 256 lookup table `boundaries`."""
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = boundaries.ravel().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[offsets] = True
    splits = np.flatnonzero(is_boundary)
    return TextSegments(
        from_byte_buffer(data, splits),
        offsets_to_segment_ids(np.searchsorted(splits, offsets)),
        splits[:-1],
    )


class PieceCache:
    """Memoizes a function of pieces in up to `limit` bytes. Cache misses are computed in batches of `at_once`.

    On overflow, only the oldest half of the cache is retained, since frequent pieces tend to be seen first.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        return_type: pa.DataType,
        limit: int = 24 << 20,
        at_once: int = 8192,
    ) -> None:
        self._compute = compute
        self._limit = limit
        self._at_once = at_once
        self._pieces = pa.array([], pa.binary())
        self._results = pa.array([], return_type)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        num_cached = len(self._pieces)
        distinct, indices = dictionary_encode(pa.concat_arrays([self._pieces, pieces]))
        misses = distinct[num_cached:]
        computed = (
            self._compute(misses[chunk])
            for chunk in chunk_slices(len(misses), self._at_once)
        )
        results = pa.concat_arrays([self._results, *computed])
        num_retained = (
            len(distinct)
            if distinct.nbytes + results.nbytes <= self._limit
            else num_cached // 2
        )
        self._pieces, self._results = distinct[:num_retained], results[:num_retained]
        return results.take(indices[num_cached:])
