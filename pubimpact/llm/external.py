"""Arrays and a priority queue that spill to a task's disk when they exceed their memory limit."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from numpy.typing import DTypeLike

from pubimpact.llm.spill import open_spill_file


@dataclass(frozen=True)
class SpillStorage:
    """Spillable storage that limits each array or queue to about `memory_rows` rows in memory."""

    memory_rows: int = 2**19

    @property
    def block_rows(self) -> int:
        """Number of rows per block in a scan."""
        return max(self.memory_rows // 32, 2)

    def blocks(self, count: int) -> Iterator[slice]:
        """Yield slices that cover `count` rows, one block at a time."""
        return (
            slice(i, min(i + self.block_rows, count))
            for i in range(0, count, self.block_rows)
        )

    def zeros(self, *shape: int, dtype: DTypeLike = np.int64) -> np.ndarray:
        """Allocate a zeroed array, memory-mapped to a sparse file if it exceeds `memory_rows`."""
        if shape[0] <= self.memory_rows:
            return np.zeros(shape, dtype)
        with open_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=shape))

    def gather(self, blocks: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate `blocks` into one array. Requires at least one block."""
        output = AppendOnlyArray(self)
        for block in blocks:
            output.append(block)
        return output.finish()


class AppendOnlyArray:
    """An array of unknown length that is written block by block."""

    def __init__(self, storage: SpillStorage) -> None:
        self._memory_rows = storage.memory_rows
        self._blocks: list[np.ndarray] = []
        self._file = None
        self.rows = 0

    def append(self, block: np.ndarray) -> None:
        """Append the rows of `block`."""
        self._blocks.append(block)
        self.rows += len(block)
        if self.rows > self._memory_rows:
            self._file = self._file or open_spill_file()
            self._file.writelines(buffered.tobytes() for buffered in self._blocks)
            self._blocks = [block[:0].copy()]

    def finish(self) -> np.ndarray:
        """Return all rows as one array. No rows may be appended afterwards."""
        buffered = np.concatenate(self._blocks)
        if self._file is None:
            return buffered
        with self._file as file:
            file.flush()
            return np.asarray(
                np.memmap(
                    file, buffered.dtype, "r", shape=(self.rows, *buffered.shape[1:])
                )
            )


class SpillingPriorityQueue:
    """A batched priority queue of integer rows, keyed by their first column, which must be unique.

    Rows are stored in sorted runs. In-memory runs of similar length are merged, and all are spilled
    to disk as one run when they exceed the memory limit. At most `capacity` rows may be pushed.
    """

    def __init__(self, storage: SpillStorage, capacity: int) -> None:
        self._storage, self._capacity = storage, capacity
        self._arrivals: list[np.ndarray] = []
        self._in_memory: list[np.ndarray] = []
        self._on_disk: list[np.ndarray] = []
        self._free_disk: np.ndarray | None = None

    def __bool__(self) -> bool:
        return bool(self._arrivals or self._in_memory or self._on_disk)

    def push(self, rows: np.ndarray) -> None:
        """Add `rows`, which do not need to be sorted."""
        if len(rows):
            self._arrivals.append(rows)
        if sum(map(len, self._arrivals + self._in_memory)) > self._storage.memory_rows:
            self._form_run(spill=True)

    def _form_run(self, spill: bool) -> None:
        runs, self._arrivals = self._arrivals, []
        num_rows = sum(map(len, runs))
        while self._in_memory and (spill or len(self._in_memory[-1]) <= num_rows):
            runs.append(self._in_memory.pop())
            num_rows += len(runs[-1])
        if not spill:
            self._in_memory.append(_merge_sorted_runs(runs))
            return
        if self._free_disk is None:
            self._free_disk = self._storage.zeros(self._capacity, runs[0].shape[1])
        run, self._free_disk = np.split(self._free_disk, [num_rows])
        run[:] = _merge_sorted_runs(runs)
        self._on_disk.append(run)

    def peek(self, count: int) -> np.ndarray:
        """Return the smallest rows in key order: at least one, and at most `count` per run."""
        if self._arrivals:
            self._form_run(spill=False)
        runs = self._in_memory + self._on_disk
        rows_per_run = min(count, self._storage.memory_rows // len(runs) + 1)
        if boundary_keys := [
            run[rows_per_run - 1, 0] for run in runs if len(run) > rows_per_run
        ]:
            cutoff = min(boundary_keys)
            runs = [
                run[: run[:rows_per_run, 0].searchsorted(cutoff, "right")]
                for run in runs
            ]
        return _merge_sorted_runs(runs)

    def drop_through(self, key: int) -> None:
        """Remove the rows returned by the last `peek`, up to and including `key`."""
        for runs in (self._in_memory, self._on_disk):
            remaining = [run for run in runs if run[-1, 0] > key]
            runs[:] = [run[run[:, 0].searchsorted(key, "right") :] for run in remaining]


def _merge_sorted_runs(runs: list[np.ndarray]) -> np.ndarray:
    rows = np.concatenate(runs)
    keys = rows[:, 0].copy()
    return (
        rows
        if (keys[:-1] < keys[1:]).all()
        else rows.take(keys.argsort(kind="stable"), axis=0)
    )
