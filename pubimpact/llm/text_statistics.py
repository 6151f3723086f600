"""Document-level statistics that distinguish prose from spam, menus and keyword lists."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pubimpact.llm.batches import (
    SLICE_BYTES,
    split_ranges_by_size,
    tokenize_lowercase,
    sizes_to_parent_indices,
    get_string_buffers,
)

# Byte classes whose share of each text is measured. Any other byte counts as a symbol.
_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\v\f\r",
    "newline": b"\n",
    "punctuation": b".,;:?'\"-()",
}

STATISTICS = (
    *(f"{byte_class}_share" for byte_class in (*_BYTE_CLASSES, "symbol")),
    "log_words",
    "log_word_length",
    "log_line_words",
    "word_variety",
    "top_word_share",
    "stutter_share",
    "repeated_pair_share",
    "repeated_line_share",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of finite `STATISTICS` values per text, all zeros for an empty text."""
    ranges = split_ranges_by_size(pc.binary_length(texts).to_numpy(), SLICE_BYTES)
    blocks = [_compute_batch_statistics(texts[start:end]) for start, end in ranges]
    return np.concatenate([np.empty((0, len(STATISTICS))), *blocks])


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    num_texts = len(texts)
    data, offsets = get_string_buffers(texts)
    sizes = np.diff(offsets)
    num_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    bin_indices = (
        np.repeat(np.arange(num_texts) * num_classes, sizes) + byte_to_class[data]
    )
    byte_counts = np.bincount(bin_indices, minlength=num_texts * num_classes).reshape(
        num_texts, num_classes
    )

    words = tokenize_lowercase(texts)
    text_indices = sizes_to_parent_indices(words.counts)
    codes = words.codes.astype(np.int64)
    distinct_words, top_word_counts = _count_distinct_and_mode(
        text_indices, codes, num_texts
    )
    same_text = text_indices[1:] == text_indices[:-1]
    bigram_text_indices = text_indices[1:][same_text]
    left = codes[:-1][same_text]
    right = codes[1:][same_text]
    bigram_counts = np.bincount(bigram_text_indices, minlength=num_texts)
    distinct_bigrams, _ = _count_distinct_and_mode(
        bigram_text_indices, _dictionary_encode(pa.array(left << 32 | right)), num_texts
    )

    lines = pc.split_pattern(texts, "\n")
    line_counts = lines.value_lengths().to_numpy()
    distinct_lines, _ = _count_distinct_and_mode(
        sizes_to_parent_indices(line_counts),
        _dictionary_encode(lines.flatten()),
        num_texts,
    )
    return np.column_stack(
        [
            _safe_divide(byte_counts, sizes[:, None]),
            np.log1p(words.counts),
            np.log1p(_safe_divide(sizes, words.counts)),
            np.log1p(_safe_divide(words.counts, line_counts)),
            _safe_divide(np.log1p(distinct_words), np.log1p(words.counts)),
            _safe_divide(np.maximum(top_word_counts - 1, 0), words.counts),
            _safe_divide(
                np.bincount(bigram_text_indices[left == right], minlength=num_texts),
                bigram_counts,
            ),
            _safe_divide(bigram_counts - distinct_bigrams, bigram_counts),
            _safe_divide(line_counts - distinct_lines, line_counts),
        ]
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy()


def _count_distinct_and_mode(
    group_ids: np.ndarray, codes: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's number of distinct codes and the count of its most frequent code."""
    keys, counts = np.unique(group_ids << 32 | codes, return_counts=True)
    mode_counts = np.zeros(num_groups, np.int64)
    np.maximum.at(mode_counts, keys >> 32, counts)
    return np.bincount(keys >> 32, minlength=num_groups), mode_counts


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, 1)
