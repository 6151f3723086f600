import random
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, lit

from pubimpact.llm import queries
from pubimpact.llm.attention import AttentionNetwork
from pubimpact.llm.language_model import LanguageModel, train
from pubimpact.llm.lm_scoring import score_documents
from pubimpact.llm.subwords import SubwordVocabulary
from pubimpact.llm.vocabulary import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text, words
from tests.support import assert_rows_equal

SMALL_NETWORK = AttentionNetwork(
    embeddings=9, classes=9, width=6, hidden=7, window=5, stride=3
)


@pytest.fixture(scope="module")
def rank_file(tokenizer_dir):
    return get_tokenizer_path(queries.LANGUAGE_MODEL_RANK_FILE, tokenizer_dir)


def brute_force_scores(rows, is_held_out):
    tokenized_docs = [[*words(text), None] for _, text in rows]
    counts = Counter(
        t
        for row, tokens in zip(rows, tokenized_docs)
        if not is_held_out(row[0])
        for t in tokens
    )
    total = counts.total()
    return [
        (
            *(
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                sum(t in counts for t in tokens),
                total,
            ),
            sum(
                log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1)))
                for t in tokens
            ),
        )
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    ]


def packed(sequences):
    return pa.array([bytes(sequence) for sequence in sequences], pa.binary())


@pytest.mark.parametrize(("held_from", "frequent_words"), [(904, 50), (-9, 0)])
def test_word_statistics_match_brute_force(spark, rank_file, held_from, frequent_words):
    rows = [(i, generate_text(i, 80)) for i in range(20)] + EDGE_CASE_ROWS
    rows = rows if held_from > 0 else [row for row in rows if row[0] is not None]
    held_out = col("doc_id") >= held_from
    scored_df = score_documents(
        make_documents_df(spark, rows),
        held_out,
        rank_file,
        SMALL_NETWORK,
        frequent_words,
    )
    assert_rows_equal(
        scored_df.drop("score"),
        brute_force_scores(rows, lambda doc_id: (doc_id or 0) >= held_from),
    )
    assert all(-np.inf < row.score < 0 for row in scored_df.collect())


def test_language_model_scores_query_matches_brute_force(
    spark, corpus_dir, given_rows, rank_file
):
    expected = brute_force_scores(
        given_rows, lambda doc_id: crc32(str(doc_id).encode()) % 5 == 1
    )
    assert_rows_equal(
        queries.language_model_scores(spark, corpus_dir).drop("score"), expected
    )


def test_held_out_text_scores_higher_than_corrupted_copy(spark, given_rows, rank_file):
    held_out_texts = [text for _, text in given_rows[:100] if len(words(text)) > 30]
    # Deliberately corrupt the text by reversing the characters of each word.
    corrupted_texts = [
        " ".join(word[::-1] for word in words(text)) for text in held_out_texts
    ]
    rows = given_rows[100:] + [
        (-1 - i, text) for i, text in enumerate(held_out_texts + corrupted_texts)
    ]
    scored_df = score_documents(
        make_documents_df(spark, rows), col("doc_id") < 0, rank_file
    )
    scores = (
        scored_df.filter("held_out")
        .orderBy(desc("doc_id"))
        .toArrow()["score"]
        .to_numpy()
    )
    assert (scores[: len(held_out_texts)] > scores[len(held_out_texts) :]).mean() > 0.95


def test_handles_empty_input(spark, rank_file):
    assert (
        score_documents(make_documents_df(spark, []), lit(False), rank_file).count()
        == 0
    )


def test_attention_learns_to_attend_three_tokens_back(spark):
    rng = random.Random(0)
    sequences = packed([rng.choices(range(8), k=3) * 20 + [8] for _ in range(30_100)])
    model = LanguageModel.untrained(
        np.array([60.0] * 8 + [8.0]), AttentionNetwork(9, classes=9)
    )
    model = train(
        model, spark.createDataFrame(pa.table({"ids": sequences[100:]})).repartition(2)
    )
    # Without attention, the best prediction is a uniform distribution over the eight tokens.
    assert model.log10_probabilities(sequences[:100]).mean() / 61 > 0.4 * log10(1 / 8)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = 3 * SMALL_NETWORK.initial_parameters(0).astype(float)
    windows = rng.integers(9, size=(4, 5))
    targets = rng.integers(9, size=(4, 3))
    mask = rng.random((4, 3)) < 0.8

    def loss(params):
        return -SMALL_NETWORK.log_probabilities(params, windows, targets)[mask].mean()

    deltas = 1e-6 * np.eye(len(parameters))
    numerical_gradient = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6 for delta in deltas
    ]
    assert np.allclose(
        SMALL_NETWORK.gradient(parameters, windows, targets, mask),
        numerical_gradient,
        atol=1e-6,
    )


@pytest.mark.parametrize("length", range(11))
def test_each_token_is_scored_once_using_only_preceding_tokens(length):
    model = LanguageModel.untrained(np.arange(1.0, 13), SMALL_NETWORK)
    prefix = random.Random(length).choices(range(11), k=length)
    scores = model.log10_probabilities(
        packed([prefix] + [[*prefix, next_token] for next_token in range(12)])
    )
    assert (10 ** (scores[1:] - scores[0])).sum() == pytest.approx(1, abs=1e-5)


def test_batch_tokenization_matches_per_word_tokenization(rank_file):
    vocabulary = SubwordVocabulary.from_ranks(rank_file.read_bytes())
    input_words = ["the", "世界", "x" * 250, "a b", "<|endoftext|>"]
    ids, offsets = vocabulary.cut(pa.array(input_words))
    per_word_ids = [
        vocabulary.cut(pa.array([word]))[0].tolist() for word in input_words
    ]
    assert [
        word_ids.tolist() for word_ids in np.split(ids, offsets[1:-1])
    ] == per_word_ids
