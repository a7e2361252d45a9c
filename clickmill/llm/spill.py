"""Arrays and a priority queue that spill to disk when they exceed their memory budget within a task."""

from __future__ import annotations

import tempfile
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Maximum number of rows the queue reads from one sorted run at a time.
_BLOCK_ROWS = 1 << 14


@dataclass(frozen=True)
class SpillAllocator:
    """Spill arrays larger than `memory_bytes` to memory-mapped files in the mounted `folder`, if one is set.

    The files are anonymous, so they are deleted when their arrays are released or the task is lost.
    """

    folder: str | None = None
    memory_bytes: int = 32 << 20

    def spills(self, num_bytes: int) -> bool:
        return self.folder is not None and num_bytes > self.memory_bytes

    def new_file(self) -> BinaryIO:
        return tempfile.TemporaryFile(dir=self.folder)

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        if not self.spills(length * np.dtype(dtype).itemsize):
            return np.zeros(length, dtype)
        with self.new_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))


class AppendableArray:
    """An array built by appending blocks. If `columns` is set, the blocks are two-dimensional."""

    def __init__(
        self, allocator: SpillAllocator, dtype: type, columns: int | None = None
    ) -> None:
        self._spool = allocator
        self._empty = np.zeros((0, columns) if columns else 0, dtype)
        self._blocks: list[np.ndarray] = []
        self._size = 0
        self._file: BinaryIO | None = None

    def append(self, block: np.ndarray) -> None:
        self._blocks.append(np.array(block, self._empty.dtype, order="C"))
        self._size += self._blocks[-1].nbytes
        if self._spool.spills(self._size):
            self._file = self._file or self._spool.new_file()
            self._file.writelines(self._blocks)
            self._blocks.clear()

    def finish(self) -> np.ndarray:
        """Return the appended blocks as a single array. This instance cannot be used afterwards."""
        if self._file is None:
            blocks, self._blocks = self._blocks, []
            return np.concatenate([self._empty, *blocks])
        with self._file:
            self._file.flush()
            return np.asarray(np.memmap(self._file, self._empty.dtype, "r")).reshape(
                -1, *self._empty.shape[1:]
            )


class SpillingQueue:
    """A min-priority queue of integer rows, keyed on the first column, with ties in insertion order.

    Rows are pushed and popped in batches and stored as sorted runs. Small runs are merged and large ones spill to
    disk. Only one block from the head of each run is in use at a time.
    """

    def __init__(self, allocator: SpillAllocator, dtype: type, columns: int) -> None:
        self._spool = allocator
        self._front = np.zeros((0, columns), dtype)
        # Pushing rows with low keys re-sorts the front buffer, so limit it to a few times the typical pop size.
        self._bulk = _BLOCK_ROWS
        self._runs: list[np.ndarray] = []
        self._pending: list[np.ndarray] = []
        self._pending_bytes = 0

    def push(self, rows: np.ndarray) -> None:
        if len(self._front) and (front_mask := rows[:, 0] < self._front[-1, 0]).any():
            self._front, rows = _merge_sorted_runs(
                [self._front, rows.compress(front_mask, 0)]
            ), rows.compress(~front_mask, 0)
        self._pending.append(rows)
        self._pending_bytes += rows.nbytes
        if self._pending_bytes > self._spool.memory_bytes:
            self._seal()

    def peek(self) -> np.ndarray:
        """Return a sorted batch of the rows with the lowest keys. It is empty only if the queue is empty."""
        if not len(self._front):
            self._refill()
        return self._front[: 2 * self._bulk]

    def pop(self, count: int) -> np.ndarray:
        """Remove and return the first `count` of the rows returned by `peek`."""
        rows, self._front = self._front[:count], self._front[count:]
        self._bulk = min((3 * self._bulk + 2 * count) // 4 + 1, _BLOCK_ROWS)
        return rows

    def _seal(self) -> None:
        """Flush the pending rows to a sorted run, merging in the most recent runs that are not much larger."""
        parts = self._pending
        num_bytes = self._pending_bytes
        while (
            self._runs
            and self._runs[-1].nbytes <= 2 * num_bytes
            and not self._spool.spills(num_bytes)
        ):
            num_bytes += self._runs[-1].nbytes
            parts.insert(0, self._runs.pop())
        run = _merge_sorted_runs(parts)
        if self._spool.spills(num_bytes):
            spill_array = AppendableArray(self._spool, run.dtype, run.shape[1])
            spill_array.append(run)
            run = spill_array.finish()
        self._runs.append(run)
        self._pending, self._pending_bytes = [], 0

    def _refill(self) -> None:
        """Refill the front buffer with the rows from all runs that sort before every run's second block."""
        if self._pending:
            self._seal()
        row_bytes = self._front.itemsize * self._front.shape[1]
        block_rows = min(
            self._spool.memory_bytes // (row_bytes * max(len(self._runs), 1)) + 1,
            self._bulk,
        )
        block_ends = [
            (run[block_rows - 1, 0], run_index)
            for run_index, run in enumerate(self._runs)
            if len(run) > block_rows
        ]
        cutoff_key, cutoff_run_index = min(
            block_ends, default=(np.iinfo(self._front.dtype).max, len(self._runs))
        )
        heads, tails = [self._front], []
        for run_index, run in enumerate(self._runs):
            count = run[:block_rows, 0].searchsorted(
                cutoff_key, "right" if run_index <= cutoff_run_index else "left"
            )
            heads.append(run[:count])
            tails.append(run[count:])
        self._front, self._runs = _merge_sorted_runs(heads), [
            tail for tail in tails if len(tail)
        ]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort`. Keys of up to 32 bits are packed with their indices, which is several times faster."""
    if keys.itemsize > 4:
        return keys.argsort(kind="stable")
    packed = keys.astype(np.int64) << 32
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & 0xFFFFFFFF


def _merge_sorted_runs(parts: list[np.ndarray]) -> np.ndarray:
    rows = np.concatenate(parts)
    return rows.take(stable_argsort(rows[:, 0]), axis=0)
