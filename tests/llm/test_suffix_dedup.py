import random
import re
import tracemalloc
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from pubimpact.llm import queries
from pubimpact.llm.external import SpillingPriorityQueue, SpillStorage
from pubimpact.llm.induced_sort import sort_suffixes
from pubimpact.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_rows_equal


def brute_force_dedup(rows, min_bytes):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    seen, results = set(), {}

    def corpus_sort_key(row):
        return row[0] is None, row[0], xxh64_intdigest(row[1], 42) ^ 2**63

    for doc_id, data in sorted(set(rows), key=corpus_sort_key):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (window := data[start : start + min_bytes]) in seen:
                duplicate_mask[start : start + min_bytes] = b"x" * min_bytes
            seen.add(window)
        spans = [
            (match.start(), len(match[0]))
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, data] = doc_id, len(data), spans, retained_bytes
    return [results[row] for row in rows]


def make_repetitive_rows():
    rng = random.Random(0)
    passage = generate_text(1, 200)
    texts = [apply_random_edits(passage, seed, seed % 7) for seed in range(30)]
    texts += [
        f"{generate_text(i, 30)} {passage[: 60 + i % 60]}é{generate_text(-i, 30)}"
        for i in range(2, 400)
    ]
    texts += ["".join(rng.choices("ab", k=400)) for _ in range(10)]
    texts += [
        passage[:50],
        passage[50:100],
        passage[:99],
        passage[:100],
        "y" * 100,
        "z" * 101,
    ]
    rng.shuffle(texts)
    return (
        list(enumerate(texts))
        + EDGE_CASE_ROWS
        + [(950, apply_random_edits(EDGE_CASE_ROWS[-1][1], 0, 50))]
    )


@pytest.mark.parametrize(
    ("min_bytes", "options"),
    [
        (100, {}),
        (100, {"storage": SpillStorage(2000), "crowded_pieces": 100}),
        (13, {}),
        (1, {}),
    ],
)
def test_spans_and_retained_bytes_match_brute_force(spark, min_bytes, options):
    rows = make_repetitive_rows()
    deduped_df = remove_duplicate_substrings(
        make_documents_df(spark, rows), min_bytes, **options
    )
    assert_rows_equal(deduped_df, brute_force_dedup(rows, min_bytes))


def test_repeated_passages_query_matches_brute_force(spark, corpus_dir, given_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_dedup(given_rows, 100)
    ]
    assert_rows_equal(queries.repeated_passages(spark, corpus_dir), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_input_without_duplicates(spark, rows):
    assert_rows_equal(
        remove_duplicate_substrings(make_documents_df(spark, rows)),
        brute_force_dedup(rows, 100),
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 3), max_size=9), st.integers(1, 6)),
        max_size=8,
    ),
    st.sampled_from([1, 4, 300]),
    st.sampled_from([4, 40, 10**6]),
)
def test_suffix_and_lcp_arrays_match_brute_force(runs, max_lcp, memory_rows):
    text = [symbol for pattern, repeats in runs for symbol in pattern * repeats] + [0]
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp_array = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    actual = np.concatenate(
        list(sort_suffixes(np.array(text), 4, max_lcp, SpillStorage(memory_rows)))
    )
    assert actual.T.tolist() == [suffix_array, [0, *np.minimum(lcp_array, max_lcp)]]


def test_suffix_sort_uses_bounded_memory_on_large_input():
    text = np.append(np.random.default_rng(0).integers(1, 5, 300_000), 0).astype(
        np.uint8
    )
    text_bytes = text.tobytes()
    previous_prefix = b""
    count = 0
    tracemalloc.start()
    for block in sort_suffixes(text, 5, 100, SpillStorage(4096)):
        prefixes = [
            previous_prefix,
            *(text_bytes[start : start + 40] for start in block[:, 0].tolist()),
        ]
        assert prefixes == sorted(set(prefixes))
        previous_prefix = prefixes[-1]
        count = count + len(block)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    # Materializing the output array alone would take 16 bytes per suffix.
    assert count == len(text) and peak_bytes < 4 * len(text)


def test_priority_queue_returns_sorted_rows_across_spills():
    keys = np.random.default_rng(0).permutation(1000)
    queue = SpillingPriorityQueue(SpillStorage(50), 1000)
    actual = []
    for batch in np.split(keys, 40):
        queue.push(np.column_stack([batch, -batch]))
    while queue:
        actual += queue.peek(30).tolist()
        queue.drop_through(actual[-1][0])
    assert actual == [[key, -key] for key in range(1000)]
