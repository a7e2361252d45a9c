"""Gap-weighted subsequence kernel between a batch of words and a fixed set of landmark words.

Based on Lodhi et al., "Text Classification using String Kernels". Each word is padded with a boundary byte at both
ends and represented by its three-byte subsequences (gapped trigrams). Each gap may skip up to two bytes, and every
skipped byte multiplies the weight by a decay factor, so most trigrams survive character insertions and deletions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.llm.batches import chunk_slices, to_byte_buffer

_MAX_GAP = 2
_WORD_CHUNK_SIZE = 256


class SubsequenceKernel:
    """Cosine similarity between the gapped trigrams of a word and of each landmark, raised to `power`."""

    def __init__(self, landmarks: pa.Array, decay: float, power: int) -> None:
        self.landmarks = landmarks
        self._decay = decay
        self._power = power

    def __reduce__(self) -> tuple:
        return SubsequenceKernel, (self.landmarks, self._decay, self._power)

    def blocks(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the kernel matrix for the non-empty `words` in chunks of (word indices, kernel rows)."""
        vocabulary, weight_table = self._landmark_table
        for word_indices, word_bytes in _group_by_length(words):
            trigram_ids = (
                pc.index_in(_encode_trigrams(word_bytes).ravel(), vocabulary)
                .fill_null(len(vocabulary))
                .to_numpy()
            )
            trigram_ids = trigram_ids.reshape(-1, len(word_indices))
            gaps = _trigram_gaps(len(word_bytes))
            dot_products = np.zeros(
                (len(word_indices), len(self.landmarks)), np.float32
            )
            for gap in range(gaps.max(), -1, -1):
                dot_products *= self._decay
                for ids in trigram_ids[gaps == gap]:
                    dot_products += weight_table.take(ids, axis=0)
            yield word_indices, (
                dot_products / self._norms(word_bytes)[:, None]
            ) ** self._power

    def matrix(self, words: pa.Array, dtype: type = np.float32) -> np.ndarray:
        kernel_matrix = np.zeros((len(words), len(self.landmarks)), dtype)
        for word_indices, block in self.blocks(words):
            kernel_matrix[word_indices] = block
        return kernel_matrix

    @cached_property
    def _landmark_table(self) -> tuple[pa.Array, np.ndarray]:
        """The trigram vocabulary and trigram-by-landmark weights, with a final zero row for unknown trigrams."""
        groups = list(_group_by_length(self.landmarks))
        vocabulary = np.unique(
            np.concatenate(
                [
                    np.zeros(0, np.int32),
                    *(_encode_trigrams(word_bytes).ravel() for _, word_bytes in groups),
                ]
            )
        )
        weight_table = np.zeros((len(vocabulary) + 1, len(self.landmarks)), np.float32)
        for landmark_indices, word_bytes in groups:
            weights = self._decay ** _trigram_gaps(len(word_bytes))[
                :, None
            ] / self._norms(word_bytes)
            np.add.at(
                weight_table,
                (
                    np.searchsorted(vocabulary, _encode_trigrams(word_bytes)),
                    landmark_indices,
                ),
                weights,
            )
        return pa.array(vocabulary), weight_table

    def _norms(self, word_bytes: np.ndarray) -> np.ndarray:
        """Return sqrt(K(w, w)) per word, summing left times right match weights over all pairs of equal bytes."""
        gaps = np.arange(len(word_bytes)) - np.arange(len(word_bytes))[:, None] - 1
        gap_weights = np.where(
            (gaps >= 0) & (gaps <= _MAX_GAP), self._decay**gaps, 0
        ).astype(np.float32)
        matches = (word_bytes[:, None] == word_bytes).astype(np.float32)
        left, right = (
            np.tensordot(weights, weights @ matches, 1)
            for weights in (gap_weights.T, gap_weights)
        )
        return np.sqrt((matches * left * right).sum(axis=(0, 1)))


@cache
def _trigram_indices(length: int) -> np.ndarray:
    triples = np.array(list(combinations(range(length), 3)))
    return triples[np.diff(triples).max(axis=1) <= _MAX_GAP + 1].T


def _trigram_gaps(length: int) -> np.ndarray:
    first, _, last = _trigram_indices(length)
    return last - first - 2


def _encode_trigrams(word_bytes: np.ndarray) -> np.ndarray:
    first, middle, last = word_bytes.astype(np.int32)[_trigram_indices(len(word_bytes))]
    return first << 16 | middle << 8 | last


def _group_by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of equal-length words as (word indices, space-padded byte matrix with one column per word)."""
    data, offsets = to_byte_buffer(words)
    lengths = np.diff(offsets)
    for length in np.unique(lengths).tolist():
        group_indices = np.flatnonzero(lengths == length)
        for word_indices in (
            group_indices[chunk]
            for chunk in chunk_slices(len(group_indices), _WORD_CHUNK_SIZE)
        ):
            word_bytes = np.full((length + 2, len(word_indices)), ord(" "), np.uint8)
            word_bytes[1:-1] = data[offsets[word_indices] + np.arange(length)[:, None]]
            yield word_indices, word_bytes
