from hashlib import sha256

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pubimpact.llm import queries
from pubimpact.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from pubimpact.llm.radix_trie import RadixTrie
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows_equal

ROWS = (
    [(i, generate_text(i % 40 if i % 3 else 0, 30)) for i in range(300)]
    + EDGE_CASE_ROWS
    + [(-(2**63), "One")]
)


def brute_force_dedup(rows, select_id):
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        kept_id = select_id(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, kept_id, len(group_ids), kept_id == doc_id, sha256(
            (text or "").encode()
        ).hexdigest()


@pytest.mark.parametrize(
    ("keep", "choose", "memory"), [("largest", max, 2**20), ("smallest", min, 999)]
)
def test_duplicate_groups_match_brute_force(spark, keep, choose, memory):
    actual = find_exact_duplicates(make_documents_df(spark, ROWS), keep, memory).drop(
        "row_key"
    )
    assert_rows_equal(actual, brute_force_dedup(ROWS, choose))


def test_sample_documents_match_reference_sql(spark, corpus_dir):
    table = duckdb.read_parquet(f"{corpus_dir}/documents.parquet")
    expected = table.query("documents", queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert_rows_equal(queries.exact_duplicate_groups(spark, corpus_dir), expected)


def test_keeps_one_row_per_text_and_preserves_schema(spark):
    docs = make_documents_df(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = {
        row for row, result in zip(ROWS, brute_force_dedup(ROWS, min)) if result[3]
    }
    assert_rows_equal(deduplicated.select("doc_id", "text"), expected)


def test_empty_input(spark):
    assert drop_exact_duplicates(make_documents_df(spark, [])).count() == 0


@given(
    st.lists(
        st.tuples(
            st.text("ab\0", max_size=6).map(str.encode), st.none() | st.integers()
        )
    ),
    st.sampled_from([0, 1500, 10**6]),
)
def test_trie_matches_dict_at_any_memory_limit(entries, memory_limit):
    trie, ids_by_key = RadixTrie(memory_limit), {}
    for key, doc_id in entries:
        trie.insert(key, doc_id)
        ids_by_key.setdefault(key, []).append(doc_id)
    assert trie.spills or memory_limit or not any(ids_by_key)
    assert list(trie.drain()) == [
        (key, min((i for i in ids if i is not None), default=None), len(ids))
        for key, ids in sorted(ids_by_key.items())
    ]
