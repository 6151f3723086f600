import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pubimpact.llm import jaccard_join, queries
from pubimpact.llm.batches import splitmix64
from pubimpact.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from pubimpact.llm.links import find_connected_components, summarize_links
from pubimpact.llm.pigeonhole import (
    SIGNATURE_SCHEMA,
    SizeBands,
    select_cheapest_probes,
    summarize_posting_lists,
)
from pubimpact.sources.folders import Scratch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    apply_random_edits,
    compute_degrees_and_components,
    generate_text,
    words,
)
from tests.support import assert_rows_equal


def shingles(text, length):
    tokens = words(text)
    return {
        tuple(tokens[i : i + length])
        for i in range(max(len(tokens) - length + 1, 1))
        if tokens
    }


def brute_force_jaccard_join(rows, threshold_percent=75, length=5):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(text, length) for _, text in rows]

    def is_similar(a, b):
        if not a or 100 * min(len(a), len(b)) < threshold_percent * max(len(a), len(b)):
            return False
        overlap = len(a & b)
        return 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap)

    pairs = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    ]
    return [
        (doc_id, len(shingle_set), component, degree)
        for doc_id, shingle_set, (degree, component) in zip(
            ids, shingle_sets, compute_degrees_and_components(ids, pairs)
        )
    ]


def make_borderline_rows():
    """Generate near-threshold variants, a chain of overlaps, nested prefixes and heavy boilerplate."""
    texts = [
        apply_random_edits(generate_text(size, size), seed, seed * size // 150)
        for size in (6, 9, 14, 25, 40, 75, 130, 400)
        for seed in range(14)
    ]
    tokens = generate_text(1, 400).split()
    texts += [" ".join(tokens[start : start + 60]) for start in range(0, 300, 8)]
    texts += [" ".join(tokens[:end]) for end in range(1, 50)]
    texts += [
        f"{generate_text(2, 40)} {generate_text(100 + i, i % 12)}" for i in range(60)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("percent", "length", "block_sets"),
    [(75, 5, 1024), (75, 5, 4), (50, 2, 16), (100, 5, 16)],
)
def test_links_match_brute_force(spark, percent, length, block_sets):
    rows = (
        make_borderline_rows()
        + EDGE_CASE_ROWS
        + [(950, apply_random_edits(EDGE_CASE_ROWS[-1][1], 0, 300))]
    )
    actual = find_jaccard_components(
        make_documents_df(spark, rows), percent, length, True, block_sets
    )
    assert_rows_equal(
        actual.drop("row_key"), brute_force_jaccard_join(rows, percent, length)
    )


def test_sample_documents_match_brute_force(spark, corpus_dir, given_rows):
    expected = [row[:3] for row in brute_force_jaccard_join(given_rows)]
    assert_rows_equal(queries.similar_text_groups(spark, corpus_dir), expected)


def test_large_cluster_yields_correct_components_without_all_pairs_comparison(
    spark, monkeypatch
):
    cluster_texts = [
        apply_random_edits(generate_text(5, 120), seed, 1 if seed % 100 else 6)
        for seed in range(600)
    ]
    rows = make_borderline_rows() + list(enumerate(cluster_texts, 1000))
    original_tiles = jaccard_join._tiles
    pair_counts = []

    def tiles_spy(sets, block_assignments, pairs, block_sets):
        pair_counts.append(pairs.distinct().count())
        return original_tiles(sets, block_assignments, pairs, block_sets)

    monkeypatch.setattr(jaccard_join, "_tiles", tiles_spy)
    actual = find_jaccard_components(make_documents_df(spark, rows), block_sets=4)
    assert_rows_equal(
        actual.drop("row_key"), [row[:3] for row in brute_force_jaccard_join(rows)]
    )
    # An all-pairs comparison of the cluster's 150 blocks alone would produce over 11,000 pairs.
    assert sum(pair_counts) < 2000


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(3, 200)
    rows = [
        (7, text),
        (7, text),
        (9, apply_random_edits(text, 1, 2)),
        (8, generate_text(4, 50)),
        (1, ""),
        (2, None),
    ]
    docs = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert_rows_equal(deduplicated.select("doc_id", "text"), [rows[0], *rows[3:]])


def test_empty_input(spark):
    assert find_jaccard_components(make_documents_df(spark, [])).count() == 0


def test_shared_boilerplate_produces_no_candidates(spark):
    rng = np.random.default_rng(0)
    sets = [
        np.append(np.arange(40), rng.integers(10**3, 10**12, 60)) for _ in range(50)
    ]
    tokens = splitmix64(np.concatenate(sets).astype(np.uint64))
    bands = SizeBands.for_similarity(75)
    signature_batch = bands.signatures(np.arange(50), np.full(50, 100), tokens, True)
    signatures = spark.createDataFrame(signature_batch.to_pandas(), SIGNATURE_SCHEMA)
    probes = select_cheapest_probes(
        signatures, summarize_posting_lists(signatures), bands
    ).collect()
    assert len(probes) == 50 and not any(row.reads for row in probes)


def test_pairs_at_exact_threshold_share_a_posting_list(spark):
    rng, bands, sets = np.random.default_rng(0), SizeBands.for_similarity(75), []
    for diff_size in [*range(1, 60)] * 6:
        union = rng.integers(2**63, size=4 * diff_size)
        split = rng.integers(diff_size + 1)
        sets += [union[split:], np.delete(union, slice(split, diff_size))]
    nodes = np.arange(len(sets))
    sizes = np.array([len(token_set) for token_set in sets])
    tokens = splitmix64(np.concatenate(sets).astype(np.uint64))
    signature_table = pa.Table.from_batches(
        [bands.signatures(nodes, sizes, tokens, flag) for flag in (True, False)]
    )
    signatures = spark.createDataFrame(signature_table)
    probes = select_cheapest_probes(
        signatures, summarize_posting_lists(signatures), bands
    ).collect()
    probed, indexed = (
        {row.node: set(row[name]) for row in probes} for name in ("reads", "listed")
    )
    assert all(
        probed[a] & indexed[a + 1] or probed[a + 1] & indexed[a] for a in nodes[::2]
    )


def test_connected_components_are_correct_across_many_tasks(spark):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    star_edges = [(100, leaf) for leaf in range(60, 160)]
    pairs = [
        *pairwise(chain),
        *star_edges,
        *(rng.sample(range(160, 300), 2) for _ in range(70)),
    ]
    rows = [(node, min(pair)) for pair in pairs for node in pair]
    expected = [
        (n, root)
        for n, (degree, root) in enumerate(
            compute_degrees_and_components(range(300), pairs)
        )
        if degree
    ]
    with Scratch(spark, "test") as scratch:
        summaries = spark.createDataFrame(rows, "node long, root long")
        assert_rows_equal(
            find_connected_components(summaries, scratch, pointers_per_task=60),
            expected,
        )


@given(
    st.sets(
        st.tuples(st.integers(0, 11), st.integers(0, 11)).filter(lambda p: p[0] < p[1])
    )
)
def test_tile_summary_has_link_counts_and_components(pairs):
    nodes = np.array([50, 3, 70, 1, 20, 90, 4, 60, 8, 30, 2, 40])
    left, right = np.array(sorted(pairs), int).reshape(-1, 2).T
    summary = summarize_links(nodes, np.ones(12, int), left, right).to_pydict()
    expected = [
        (n, root, degree)
        for n, (degree, root) in zip(
            nodes, compute_degrees_and_components(nodes, pairs)
        )
        if degree
    ]
    assert list(zip(*summary.values())) == expected
