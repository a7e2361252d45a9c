"""Suffix array and longest common prefix (LCP) array construction by induced sorting in external memory.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory". An LMS (leftmost S-type)
suffix is smaller than both of its neighbours in the text. The LMS suffixes are sorted first, by recursing on a text of
at most half the length. One ascending and one descending scan then induce the order of all other suffixes: popping a
suffix from the priority queue enqueues the suffix that starts one symbol earlier, along with its LCP.

All steps process data in blocks. The queues and all text-sized arrays are backed by a `SpillAllocator`. The recursion
stops once the reduced text is small enough to sort in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from clickmill.llm.batches import chunk_slices
from clickmill.llm.spill import (
    SpillingQueue,
    SpillAllocator,
    AppendableArray,
    stable_argsort,
)

# Columns of a queued suffix: sort key (twice the first symbol, plus one if sorted before this scan), text position,
# run length of the first symbol, LCP with the previous suffix, and the key of the suffix one position earlier.
_KEY, _PLACE, _RUN, _COMMON, _EARLIER = range(5)
_BLOCK = 1 << 16
_MAX_SYMBOLS = 4 * 10**9
_MEMORY_PER_SYMBOL = 100


def build_suffix_array(
    text: np.ndarray, alphabet_size: int, allocator: SpillAllocator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of `text` and its LCP array, which compares each suffix with the previous one.

    `text` must contain fewer than 4 billion symbols, each an integer in [0, `alphabet_size`).
    """
    if len(text) >= _MAX_SYMBOLS:
        raise ValueError(
            "the text is too long for a rank and a symbol to share a key; cut it into shards"
        )
    if not len(text):
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    return _induced_sort(
        text,
        alphabet_size,
        *_sort_lms_suffixes(text, alphabet_size, allocator),
        allocator,
    )


def _index_type(text: np.ndarray) -> type:
    return np.int32 if len(text) < 1 << 29 else np.int64


def _find_lms_positions(text: np.ndarray, allocator: SpillAllocator) -> np.ndarray:
    """Return the LMS positions: those where the symbol decreases and the next change of symbol is an increase."""
    lms_positions = AppendableArray(allocator, _index_type(text))
    changes = np.zeros(0, np.int64)
    is_descent = np.zeros(0, bool)
    for chunk in chunk_slices(len(text) - 1, _BLOCK):
        symbols = text[chunk]
        next_symbols = text[1:][chunk]
        mismatches = np.flatnonzero(symbols != next_symbols)
        changes = np.append(changes[-1:], mismatches + chunk.start + 1)
        is_descent = np.append(
            is_descent[-1:], symbols[mismatches] > next_symbols[mismatches]
        )
        lms_positions.append(changes[:-1][is_descent[:-1] & ~is_descent[1:]])
    return lms_positions.finish()


def _sort_lms_suffixes(
    text: np.ndarray, alphabet_size: int, allocator: SpillAllocator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix and LCP arrays for the LMS suffixes only."""
    lms_positions = _find_lms_positions(text, allocator)
    if len(lms_positions) < 2:
        return lms_positions, np.zeros_like(lms_positions)
    ranks = _rank_lms_substrings(text, alphabet_size, lms_positions, allocator)
    num_distinct = _densify_ranks(ranks, allocator)
    if len(ranks) * _MEMORY_PER_SYMBOL <= allocator.memory_bytes:
        order, reduced_lcp = _sort_by_prefix_doubling(ranks)
    else:
        order, reduced_lcp = build_suffix_array(ranks, num_distinct, allocator)
    positions, lcp = (
        allocator.zeros(len(lms_positions), lms_positions.dtype) for _ in range(2)
    )
    positions[0] = lms_positions[order[0]]
    for chunk in chunk_slices(len(lms_positions) - 1, _BLOCK):
        prev = order[chunk]
        curr = order[1:][chunk]
        num_shared = reduced_lcp[1:][chunk]
        tail_lcp = _common_prefix_lengths(
            text, lms_positions[prev + num_shared], lms_positions[curr + num_shared]
        )
        positions[1:][chunk], lcp[1:][chunk] = (
            lms_positions[curr],
            lms_positions[curr + num_shared] - lms_positions[curr] + tail_lcp,
        )
    return positions, lcp


def _sort_by_prefix_doubling(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix and LCP arrays in memory by ranking prefixes of doubling length until all ranks are distinct."""
    levels, ranks, num_distinct = [], text, 0
    while num_distinct < len(text):
        level_ranks = np.append(ranks + 1, 0).astype(np.int32)
        shifted_ranks = level_ranks.take(
            np.arange(len(text)) + (1 << len(levels)), mode="clip"
        )
        pairs, ranks = np.unique(
            level_ranks[:-1].astype(np.int64) << 32 | shifted_ranks, return_inverse=True
        )
        levels.append(level_ranks)
        num_distinct = len(pairs)
    order = np.argsort(ranks)
    lcp = np.zeros(len(text), np.int64)
    for level, level_ranks in reversed(list(enumerate(levels))):
        lcp[1:] += (
            level_ranks[order[:-1] + lcp[1:]] == level_ranks[order[1:] + lcp[1:]]
        ) * (1 << level)
    return order, lcp


def _rank_lms_substrings(
    text: np.ndarray,
    alphabet_size: int,
    lms_positions: np.ndarray,
    allocator: SpillAllocator,
) -> np.ndarray:
    """Rank each LMS substring (from one LMS position to the next) by the number of smaller LMS substrings.

    Ranks are refined in repeated passes through a queue, keyed by the current rank and as many more symbols as fit.
    """
    ranks = allocator.zeros(len(lms_positions), lms_positions.dtype)
    bits = (alphabet_size + 1).bit_length()
    sentinel = alphabet_size + 1
    symbols_per_key = (63 - len(lms_positions).bit_length()) // bits
    pending, depth = range(len(lms_positions)), 0
    while len(pending):
        queue = SpillingQueue(allocator, np.int64, columns=2)
        for chunk in chunk_slices(len(pending), _BLOCK):
            indices = pending[chunk] if depth else np.arange(chunk.start, chunk.stop)
            keys, starts = (
                ranks[indices].astype(np.int64),
                lms_positions[indices] + depth,
            )
            ends = np.where(
                indices + 1 < len(lms_positions),
                lms_positions.take(indices + 1, mode="clip"),
                len(text),
            )
            for positions in (starts + step for step in range(symbols_per_key)):
                # End of text sorts first. An exhausted substring continues with an increase, so it sorts last.
                symbols = (text.take(positions, mode="clip").astype(np.int64) + 1) * (
                    positions < len(text)
                )
                keys = keys << bits | np.where(positions > ends, sentinel, symbols)
            queue.push(np.column_stack([keys, indices]))
        next_pending = AppendableArray(allocator, lms_positions.dtype)
        last_key = -1
        num_popped = 0
        group_start = [0]
        subgroup_start = [0]
        while len(queue.peek()):
            keys, indices = queue.pop(len(queue.peek())).T
            positions = num_popped + np.arange(len(keys))
            old_ranks = np.append(last_key, keys) >> bits * symbols_per_key
            group_start = np.maximum.accumulate(
                np.where(np.diff(old_ranks), positions, group_start[-1])
            )
            subgroup_start = np.maximum.accumulate(
                np.where(np.diff(keys, prepend=last_key), positions, subgroup_start[-1])
            )
            ranks[indices] = old_ranks[1:] + subgroup_start - group_start
            next_pending.append(indices[keys % (1 << bits) != sentinel])
            last_key = keys[-1]
            num_popped = num_popped + len(keys)
        pending = next_pending.finish()
        depth = depth + symbols_per_key
    return ranks


def _densify_ranks(ranks: np.ndarray, allocator: SpillAllocator) -> int:
    """Convert `ranks` to zero-based dense ranks in place, and return the number of distinct ranks."""
    dense_ranks = allocator.zeros(len(ranks), ranks.dtype)
    num_distinct = 0
    for chunk in chunk_slices(len(ranks), _BLOCK):
        dense_ranks[ranks[chunk]] = 1
    for chunk in chunk_slices(len(ranks), _BLOCK):
        dense_ranks[chunk] = num_distinct + np.cumsum(dense_ranks[chunk])
        num_distinct = int(dense_ranks[chunk.stop - 1])
    for chunk in chunk_slices(len(ranks), _BLOCK):
        ranks[chunk] = dense_ranks[ranks[chunk]] - 1
    return num_distinct


def _common_prefix_lengths(
    text: np.ndarray, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Compute the LCP of each suffix pair symbol by symbol. Only suitable for pairs with short common prefixes."""
    max_lcp = len(text) - np.maximum(one, other)
    lcp = np.zeros(len(one), np.int64)
    matching = np.flatnonzero(max_lcp > 0)
    step = 0
    while len(matching):
        matching = matching[text[one[matching] + step] == text[other[matching] + step]]
        step += 1
        lcp[matching] = step
        matching = matching[max_lcp[matching] > step]
    return lcp


def _induced_sort(
    text: np.ndarray,
    alphabet_size: int,
    lms_positions: np.ndarray,
    lms_lcp: np.ndarray,
    allocator: SpillAllocator,
) -> tuple[np.ndarray, np.ndarray]:
    """Induce the full suffix and LCP arrays from the sorted LMS suffixes and their LCP values."""
    ascending_scan = _InductionScan(text, alphabet_size, allocator, descending=False)
    # The empty suffix at the end of the text is the smallest, and induces the suffix at the last symbol.
    ascending_scan.push(np.array([len(text) - 1]), 1, 0, is_sorted=False)
    for chunk in chunk_slices(len(lms_positions), _BLOCK):
        run_lengths = (
            _common_prefix_lengths(text, lms_positions[chunk], lms_positions[chunk] + 1)
            + 1
        )
        ascending_scan.push(
            lms_positions[chunk], run_lengths, lms_lcp[chunk], is_sorted=True
        )
    l_type_suffixes = AppendableArray(allocator, lms_positions.dtype, columns=3)
    for suffixes in ascending_scan:
        l_type_suffixes.append(
            suffixes.compress(suffixes[:, _KEY] & 1 == 0, axis=0)[:, _PLACE:_EARLIER]
        )
    l_type_suffixes.append(np.zeros((1, 3)))

    # Reversing the order shifts each LCP value to the adjacent suffix.
    descending_scan = _InductionScan(text, alphabet_size, allocator, descending=True)
    positions, run_lengths, l_type_lcp = l_type_suffixes.finish()[::-1].T
    for chunk in chunk_slices(len(positions) - 1, _BLOCK):
        descending_scan.push(
            positions[1:][chunk],
            run_lengths[1:][chunk],
            l_type_lcp[chunk],
            is_sorted=True,
        )
    order = AppendableArray(allocator, lms_positions.dtype)
    lcp = AppendableArray(allocator, lms_positions.dtype)
    for suffixes in descending_scan:
        order.append(suffixes[:, _PLACE])
        lcp.append(suffixes[:, _COMMON])
    lcp.append(np.zeros(1))
    return order.finish()[::-1], lcp.finish()[:0:-1]


class _InductionScan:
    """One induced-sorting pass: each suffix induces its predecessor in the text, unless the scan has passed it."""

    def __init__(
        self,
        text: np.ndarray,
        alphabet_size: int,
        allocator: SpillAllocator,
        *,
        descending: bool,
    ) -> None:
        self._text = text
        self._alphabet = alphabet_size
        self._descending = descending
        self._type = _index_type(text)
        self._queue = SpillingQueue(allocator, self._type, columns=5)
        self._prefixes = _LcpTracker(allocator.zeros(alphabet_size, self._type))

    def push(
        self,
        places: np.ndarray,
        run_lengths: np.ndarray | int,
        lcp: np.ndarray | int,
        *,
        is_sorted: bool,
    ) -> None:
        rows = np.empty((len(places), 5), self._type)
        rows[:, _KEY] = self._keys(places) + is_sorted
        rows[:, _PLACE], rows[:, _RUN], rows[:, _COMMON] = places, run_lengths, lcp
        rows[:, _EARLIER] = np.where(places > 0, self._keys(places - 1), -1)
        self._queue.push(rows)

    def __iter__(self) -> Iterator[np.ndarray]:
        while len(head := self._queue.peek()):
            # Pop suffixes as one batch, stopping before the first that must sort after a newly induced suffix.
            keys = head[:, _KEY].copy()
            predecessor_keys = head[:, _EARLIER].copy()
            can_induce = predecessor_keys >= keys
            min_induced_keys = np.minimum.accumulate(
                np.where(can_induce, predecessor_keys, 2 * self._alphabet)
            )
            suffixes = self._queue.pop(
                1 + np.count_nonzero(min_induced_keys[:-1] >= keys[1:])
            )
            (source_indices,) = can_induce[: len(suffixes)].nonzero()
            source_indices = source_indices.take(
                stable_argsort(predecessor_keys.take(source_indices))
            )
            lcp = self._prefixes.advance(suffixes, source_indices)
            sources = suffixes.take(source_indices, axis=0)
            run_lengths = (
                sources[:, _RUN] * (sources[:, _EARLIER] == sources[:, _KEY]) + 1
            )
            self.push(sources[:, _PLACE] - 1, run_lengths, lcp, is_sorted=False)
            yield suffixes

    def _keys(self, places: np.ndarray) -> np.ndarray:
        keys = np.multiply(self._text.take(places), 2, dtype=self._type)
        return 2 * (self._alphabet - 1) - keys if self._descending else keys


class _LcpTracker:
    """Tracks LCP values during one induction scan.

    The LCP of two suffixes induced consecutively with the same first symbol is one (for that symbol) plus the
    minimum LCP of all suffixes popped between their source suffixes.
    """

    def __init__(self, zeros_by_symbol: np.ndarray) -> None:
        self._passed = 0
        self._after_last_source = zeros_by_symbol
        self._last = np.full((1, 5), -2, zeros_by_symbol.dtype)
        # Monotonic stack: the ranks and values of the LCPs seen so far that are smaller than all later ones.
        self._low_ranks = np.zeros(0, np.int64)
        self._lows = zeros_by_symbol[:0]

    def advance(self, suffixes: np.ndarray, source_indices: np.ndarray) -> np.ndarray:
        """Finalize the LCPs of `suffixes` in place. Return the LCPs induced by `source_indices`, ordered by symbol."""
        # Adjacent suffixes with different keys share at most a run of their first symbol.
        padded = np.concatenate([self._last, suffixes])
        (boundaries,) = (padded[:-1, _KEY] != suffixes[:, _KEY]).nonzero()
        prev = padded.take(boundaries, axis=0)
        curr = suffixes.take(boundaries, axis=0)
        is_same_symbol = curr[:, _KEY] >> 1 == prev[:, _KEY] >> 1
        suffixes[boundaries, _COMMON] = (
            np.minimum(curr[:, _RUN], prev[:, _RUN]) * is_same_symbol
        )

        symbols = suffixes[:, _EARLIER].take(source_indices) >> 1
        stop_ranks = source_indices + (self._passed + 1)
        start_ranks = self._after_last_source.take(symbols)
        np.copyto(start_ranks[1:], stop_ranks[:-1], where=symbols[1:] == symbols[:-1])
        np.maximum.at(
            self._after_last_source, symbols, stop_ranks.astype(start_ranks.dtype)
        )
        values = np.concatenate([self._lows, suffixes[:, _COMMON]])
        starts = self._low_ranks.searchsorted(start_ranks) + np.maximum(
            start_ranks - self._passed, 0
        )
        induced_lcp = 1 + _range_minima(
            values, starts, source_indices + (len(self._lows) + 1)
        )

        ranks = np.concatenate(
            [self._low_ranks, np.arange(self._passed, self._passed + len(suffixes))]
        )
        is_minimum = np.concatenate(
            [values[:-1] < np.minimum.accumulate(values[::-1])[-2::-1], [True]]
        )
        self._low_ranks, self._lows = ranks[is_minimum], values[is_minimum]
        self._passed, self._last = self._passed + len(suffixes), suffixes[-1:]
        return induced_lcp


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries with a sparse table, covering each with two overlapping power-of-two ranges."""
    table = np.empty(
        (len(values).bit_length(), len(values)), np.min_scalar_type(values.max())
    )
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    levels = np.frexp(stops - starts)[1] - 1
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << levels)),
    ).astype(values.dtype)
