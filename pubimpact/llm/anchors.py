"""Split texts into overlapping, content-defined chunks so identical byte windows can be grouped.

A window's anchor is its minimizer: the seed (a shorter, fixed-length substring) with the smallest
hash. It depends only on the window's bytes, so identical windows have the same anchor regardless
of position. Consecutive windows that share an anchor position form one chunk, which contains no
duplicate windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from pubimpact.llm.batches import (
    expand_ranges,
    sizes_to_parent_indices,
    run_start_mask,
    splitmix64,
)

# Number of windows hashed per block, regardless of text length.
_CHUNK_SIZE = 2**16

_HASH_BASE = 0x9E3779B97F4A7C15


class TextChunks(NamedTuple):
    """Per-chunk arrays: source text index, buffer offset, byte length, anchor and content hash."""

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


class AnchorChunker:
    """Minimizer-based chunker for sliding windows of `window` bytes.

    A window whose anchor is in `hot_anchors` becomes its own chunk, anchored by its content hash.
    """

    def __init__(self, window: int, hot_anchors: np.ndarray) -> None:
        self._window, self._seed = window, -(-window // 3)
        self._crowded = np.sort(hot_anchors)
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(_CHUNK_SIZE + window, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        self._powers *= np.uint64(_HASH_BASE)

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> TextChunks:
        """Split the texts at `offsets` in `data` into chunks covering every window exactly once."""
        empty = np.zeros((len(TextChunks._fields), 0), np.int64)
        return TextChunks(*np.hstack([empty, *self._steps(data, offsets)]))

    def _steps(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        window = self._window
        for block_start in range(0, len(data) - window + 1, _CHUNK_SIZE):
            block = data[block_start : block_start + _CHUNK_SIZE + window - 1]
            seed_hashes, anchor_pos = self._anchor_places(block)
            is_chunk_start = run_start_mask(anchor_pos)
            new_texts = slice(
                *offsets.searchsorted([block_start, block_start + len(anchor_pos)])
            )
            is_chunk_start[offsets[new_texts] - block_start] = True
            starts = np.flatnonzero(is_chunk_start)
            text_idx = offsets.searchsorted(block_start + starts, "right") - 1
            ends = np.append(starts[1:], len(anchor_pos))
            n_windows = (
                np.minimum(ends, offsets[text_idx + 1] - block_start - window + 1)
                - starts
            )
            anchors = splitmix64(seed_hashes[anchor_pos[starts]]).view(np.int64)

            is_hot = self._is_crowded(anchors)
            n_chunks = np.clip(n_windows, 0, np.where(is_hot, window, 1))
            starts = expand_ranges(starts, n_chunks)
            parent_idx = sizes_to_parent_indices(n_chunks)
            lengths = np.where(is_hot, window, n_windows + window - 1)[parent_idx]
            raw, spans = block.tobytes(), zip(
                starts.tolist(), (starts + lengths).tolist()
            )
            digests = np.array(
                [xxh3_64_intdigest(raw[start:end]) for start, end in spans], np.uint64
            )
            digests = digests.view(np.int64)
            anchors = np.where(is_hot[parent_idx], digests, anchors[parent_idx])
            yield np.stack(
                [text_idx[parent_idx], block_start + starts, lengths, anchors, digests]
            )

    def _is_crowded(self, anchors: np.ndarray) -> np.ndarray:
        return self._crowded.searchsorted(anchors) < self._crowded.searchsorted(
            anchors, "right"
        )

    def _anchor_places(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each seed's rolling hash and the position of each window's leftmost minimizer."""
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * self._powers[: len(block)], out=prefix_sums[1:])
        seed_hashes = prefix_sums[self._seed :] - prefix_sums[: -self._seed]
        seed_hashes *= self._inverse_powers[: len(seed_hashes)]
        minima = seed_hashes.view(np.int64) & -(2**32) | np.arange(len(seed_hashes))
        covered = 1
        seeds_per_window = self._window - self._seed + 1
        while covered < seeds_per_window:
            shift = min(covered, seeds_per_window - covered)
            minima = np.minimum(minima[:-shift], minima[shift:])
            covered = covered + shift
        return seed_hashes, minima & (2**32 - 1)
