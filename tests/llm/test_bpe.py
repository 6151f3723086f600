import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from pubimpact.llm import bpe, queries
from pubimpact.llm.vocabulary import get_tokenizer_path
from pubimpact.sources.folders import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows_equal, new_session, recorded_stages


@pytest.fixture(scope="module")
def tokenizer(tokenizer_dir):
    return bpe.ByteBpeTokenizer.from_file(
        get_tokenizer_path(queries.BPE_TOKENIZER_FILE, tokenizer_dir)
    )


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return Tokenizer.from_file(
        str(get_tokenizer_path(queries.BPE_TOKENIZER_FILE, tokenizer_dir))
    )


def make_edge_case_rows():
    """Generate random texts mixing all whitespace characters, contractions and special tokens."""
    rng = random.Random(0)
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        "\u180e",
        "\u200b",
    ]
    fragments = [
        *whitespace,
        *" " * 15,
        *"\n\n'.!7aé\0\ufeff\u0301\U0001f600\U0001e290",
        "'s",
        "'ll",
        "the",
    ]
    fragments += ["<|endoftext|>", "<|endoftext", "Word"] * 3
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(25)))) for i in range(800)
    ]
    return rows + EDGE_CASE_ROWS + [(None, " " * 30_000), (None, "ab c" * 200_000)]


@pytest.mark.parametrize("frequent_words", [0, 100, 10**6])
def test_token_ids_match_reference_and_decode_to_original_text(
    spark, tokenizer, library, frequent_words
):
    rows = make_edge_case_rows()
    encoded = bpe.encode(make_documents_df(spark, rows), tokenizer, frequent_words)
    actual = bpe.decode(encoded.withColumn("same", encoded.ids), tokenizer)
    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    assert_rows_equal(
        actual.select("doc_id", "text", "same", "packed"),
        [
            (i, text or "", ids, np.array(ids, "<u4").tobytes())
            for (i, text), ids in zip(rows, expected_ids)
        ],
    )


def test_single_pass_round_trip_matches_reference(spark, tokenizer, library):
    rows = make_edge_case_rows()
    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    assert_rows_equal(
        bpe.round_trip(make_documents_df(spark, rows), tokenizer, frequent_words=100),
        [
            (i, np.array(ids, "<u4").tobytes(), text or "")
            for (i, text), ids in zip(rows, expected_ids)
        ],
    )


@pytest.mark.parametrize(
    "more",
    [
        [],
        [(None, "no id")],
        [(None, "no id"), (0, "id zero")],
        [(1, "again"), (1, "again")],
    ],
    ids=["unique", "one null", "null and zero", "repeated"],
)
def test_round_trip_handles_null_and_duplicate_doc_ids(spark, tokenizer, library, more):
    texts = [text for _, text in make_edge_case_rows()[:100] + EDGE_CASE_ROWS]
    rows = [*enumerate(texts, 1), *more]
    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    assert_rows_equal(
        bpe.round_trip(make_documents_df(spark, rows), tokenizer, frequent_words=20),
        [
            (i, np.array(ids, "<u4").tobytes(), text or "")
            for (i, text), ids in zip(rows, expected_ids)
        ],
    )


def test_unique_doc_ids_avoid_shuffling_hashes_and_collected_token_ids(
    spark, tokenizer
):
    session = new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = materialize(
        make_documents_df(session, [(i, generate_text(i, 20)) for i in range(300)])
    )
    actual = bpe.round_trip(docs, tokenizer, frequent_words=0)
    with recorded_stages(spark) as stages:
        assert len(actual.collect()) == 300
    assert "variant" not in actual._jdf.queryExecution().executedPlan().toString()
    # The final join shuffles one row per text and one per rare word, but not the collected lists.
    assert sum(stage.shuffleWriteRecords() for stage in stages) == 300 + 300 * 20


def test_decoding_arbitrary_token_ids_matches_reference(spark, tokenizer, library):
    rng = random.Random(1)
    id_pool = [*range(94, 256), 50256, 10**6, 1000]
    rows = [(i, rng.choices(id_pool, k=rng.randrange(9)), "old") for i in range(2000)]
    edge_cases = [(-1, None, None), (-2, [None, -1, 0], None)]
    encoded = spark.createDataFrame(
        rows + edge_cases, "row int, ids array<int>, text string"
    )
    actual = bpe.decode(encoded, tokenizer)
    expected = [
        (i, library.decode(ids, skip_special_tokens=False)) for i, ids, _ in rows
    ]
    assert_rows_equal(actual, [*expected, (-1, ""), (-2, "!")])


def test_sample_documents_match_reference(spark, corpus_dir, given_rows, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads)

    assert_rows_equal(
        queries.token_round_trips(spark, corpus_dir),
        [build_expected_row(*row) for row in given_rows],
    )


def test_empty_input(spark, tokenizer):
    assert (
        bpe.decode(
            bpe.encode(make_documents_df(spark, []), tokenizer), tokenizer
        ).count()
        == 0
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteBpeTokenizer.from_file(
            get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
        )
