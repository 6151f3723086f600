"""Word shingle sets for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from pubimpact.llm.batches import (
    expand_ranges,
    tokenize_lowercase,
    sizes_to_offsets,
    sizes_to_parent_indices,
    factorize_rows,
    run_start_mask,
    splitmix64,
)


@dataclass(frozen=True)
class ShingleSets:
    """Per-text set `sizes` and the concatenated `shingles`, each a row of indices into `words`."""

    sizes: np.ndarray
    shingles: np.ndarray
    words: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build the set of distinct lowercase word n-grams for each text.

        A non-empty text with fewer than `shingle_size` words yields one shingle, padded with -1.
        """
        words = tokenize_lowercase(texts)
        shingle_counts = np.where(
            words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
        )
        text_indices = sizes_to_parent_indices(shingle_counts)
        offsets = sizes_to_offsets(words.counts)
        starts = expand_ranges(offsets[:-1], shingle_counts)
        ends = offsets[text_indices + 1]
        shingle_rows = np.empty((len(text_indices), shingle_size + 1), np.int32)
        shingle_rows[:, 0] = text_indices
        for position in range(shingle_size):
            codes = words.codes.take(starts + position, mode="clip")
            shingle_rows[:, position + 1] = np.where(
                starts + position < ends, codes, -1
            )
        shingle_rows = shingle_rows[
            run_start_mask(np.maximum.accumulate(factorize_rows(shingle_rows)))
        ]
        return cls(
            np.bincount(shingle_rows[:, 0], minlength=len(texts)),
            shingle_rows[:, 1:],
            words.distinct,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle that is stable across tasks."""
        word_bytes = self.words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.array([*map(xxh3_64_intdigest, word_bytes), 0], np.uint64)
        hashes = np.zeros(len(self.shingles), np.uint64)
        for codes in self.shingles.T:
            hashes = hashes * 0x9E3779B97F4A7C15 + word_hashes[codes]
        return splitmix64(hashes)

    def names(self) -> np.ndarray:
        """Return a collision-free integer ID for each shingle, valid only within this batch."""
        return factorize_rows(self.shingles)
