"""Score texts with a self-attention language model and a unigram baseline.

Both models train on every document that is not held out. Texts are scanned twice: once to count
words and once to encode them as subword ids. Counts of frequent words are broadcast; counts of all
other words are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import log10
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    zeroifnull,
)

from pubimpact.llm import batches as arrays
from pubimpact.llm.attention import AttentionNetwork
from pubimpact.llm.documents import text_or_empty
from pubimpact.llm.language_model import LanguageModel, log10_probability, train
from pubimpact.llm.stages import StageWriter
from pubimpact.llm.subwords import SubwordVocabulary
from pubimpact.llm.sums import sum_partitions
from pubimpact.llm.vocabulary import split_by_frequency
from pubimpact.sources.folders import materialize

NUM_FREQUENT_WORDS = 250_000

# Additive smoothing constant for the unigram baseline.
SMOOTHING = 0.5

# Each distinct word is processed once per slice, so slices are larger here than elsewhere.
_SLICE_BYTES = 4 * arrays.SLICE_BYTES

_ENCODED_SCHEMA = (
    "doc_id long, held_out boolean, n_words long, n_known long, lift double, "
    "rare array<struct<word: string, uses: long>>, ids binary"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    rank_file: str | Path,
    network: AttentionNetwork = AttentionNetwork(),
    frequent_words: int = NUM_FREQUENT_WORDS,
) -> DataFrame:
    """Return `doc_id`, `held_out`, word statistics, `base_score` and `score` for each row.

    Texts are ASCII-lowercased. `n_tokens` counts the words plus one end-of-sequence (EOS) token,
    and `n_known` counts those that occur among the `train_tokens` training tokens. `base_score` is
    the log10 probability under the smoothed unigram model, and `score` is the log10 probability
    under the attention model, using the subword vocabulary in `rank_file`.

    A text without words consists of just the EOS token. Rows where `held_out` is null are used for
    training. Duplicate rows are trained on and scored once per occurrence. Without training data,
    the untrained model is used. Empty input gives empty output. `frequent_words` limits the
    broadcast size and does not affect the result. `score` varies slightly with partitioning, which
    changes the training order.
    """
    sc = docs.sparkSession.sparkContext
    subwords = SubwordVocabulary.from_ranks(Path(rank_file).read_bytes())
    # Broadcast only the fields, since executors may not have this package's classes.
    vocab_broadcast = sc.broadcast(vars(subwords))
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce(held_out, lit(False)).alias("held_out"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    is_train = ~col("held_out")
    with StageWriter(docs.sparkSession, "scoring") as stages:
        partial_counts = texts.filter(is_train).mapInArrow(
            _count_words, "word string, count long"
        )
        word_counts = stages.table(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        frequent, rare = split_by_frequency(word_counts, frequent_words)
        frequent = frequent.toArrow()
        frequent = frequent.append_column(
            "ids", subwords.packed(frequent["word"].combine_chunks())
        )
        encode_fn = partial(
            _encode_documents, vocab_broadcast, sc.broadcast(frequent.combine_chunks())
        )
        encoded = texts.mapInArrow(encode_fn, _ENCODED_SCHEMA)
        encoded = stages.table(encoded.withColumn("row", monotonically_increasing_id()))

        subword_counts = sum_partitions(
            word_counts, partial(_count_subwords, vocab_broadcast), subwords.size
        )
        subword_counts[-1] = eos_count = encoded.filter(is_train).count()
        model = train(
            LanguageModel.untrained(subword_counts, network), encoded.filter(is_train)
        )
        scored = encoded.withColumn("score", log10_probability(model, col("ids")))
        with_rare_totals = scored.join(
            _aggregate_rare_words(encoded, rare), "row", "left"
        )
        baseline_columns = _baseline_score_columns(word_counts, eos_count)
        return materialize(
            with_rare_totals.select("doc_id", "held_out", *baseline_columns, "score")
        )


def _aggregate_rare_words(encoded: DataFrame, rare_counts: DataFrame) -> DataFrame:
    lift = col("uses") * F.log10(1 + col("count") / SMOOTHING)
    known_words = encoded.select("row", inline("rare")).join(rare_counts, "word")
    totals = known_words.groupBy("row").agg(F.sum("uses"), F.sum(lift))
    return totals.toDF("row", "rare_known", "rare_lift")


def _baseline_score_columns(word_counts: DataFrame, eos_count: int) -> list[Column]:
    """Build the token statistics and unigram score columns.

    Every token gets the out-of-vocabulary (OOV) log probability, and known tokens add a `lift`
    based on their count.
    """
    total_words, vocab_size = word_counts.agg(F.sum("count"), count("*")).head()
    train_tokens = (total_words or 0) + eos_count
    vocab_size = vocab_size + (eos_count > 0)
    oov_log_prob = log10(SMOOTHING / (train_tokens + SMOOTHING * (vocab_size + 1)))
    n_tokens = col("n_words") + 1
    lift = col("lift") + zeroifnull("rare_lift") + log10(1 + eos_count / SMOOTHING)
    return [
        n_tokens.alias("n_tokens"),
        (col("n_known") + zeroifnull("rare_known") + int(eos_count > 0)).alias(
            "n_known"
        ),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (n_tokens * oov_log_prob + lift).alias("base_score"),
    ]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches, _SLICE_BYTES):
        words = arrays.tokenize_lowercase(batch["text"])
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )


def _count_subwords(
    shared: Broadcast[dict], batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in batches:
        subwords = SubwordVocabulary(**shared.value)
        ids, offsets = subwords.cut(batch["word"])
        weights = np.repeat(batch["count"].to_numpy(), np.diff(offsets))
        yield np.bincount(ids, weights, subwords.size)


def _encode_documents(
    shared: Broadcast[dict],
    frequent: Broadcast[pa.Table],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches, _SLICE_BYTES):
        words = arrays.tokenize_lowercase(batch["text"])
        frequent_indices = pc.index_in(words.distinct, frequent.value["word"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_words": words.counts,
                **_look_up_frequent_words(words, frequent_indices, frequent.value),
                "ids": _build_subword_sequences(
                    words,
                    frequent_indices,
                    frequent.value,
                    SubwordVocabulary(**shared.value),
                ),
            }
        )


def _look_up_frequent_words(
    words: arrays.TokenizedTexts, frequent_indices: pa.Array, frequent: pa.Table
) -> dict:
    """Return per-text totals for words found in `frequent`, and term frequencies for the rest."""
    num_texts = len(words.counts)
    text_indices = arrays.sizes_to_parent_indices(words.counts)
    counts = frequent["count"].take(frequent_indices).fill_null(0).to_numpy()
    is_rare = (counts == 0)[words.codes]
    keys, term_freqs = np.unique(
        text_indices[is_rare] << 32 | words.codes[is_rare], return_counts=True
    )
    rare_words = pa.StructArray.from_arrays(
        [words.distinct.take(keys % 2**32), term_freqs], ["word", "uses"]
    )
    lifts = np.log10(1 + counts / SMOOTHING)[words.codes]
    return {
        "n_known": words.counts
        - np.bincount(text_indices[is_rare], minlength=num_texts),
        "lift": np.bincount(text_indices, lifts, num_texts).astype(float),
        "rare": arrays.list_array(
            rare_words, np.bincount(keys >> 32, minlength=num_texts)
        ),
    }


def _build_subword_sequences(
    words: arrays.TokenizedTexts,
    frequent_indices: pa.Array,
    frequent: pa.Table,
    subwords: SubwordVocabulary,
) -> pa.Array:
    """Return each text's packed subword ids plus EOS, tokenizing only words not in `frequent`."""
    ids = frequent["ids"].take(frequent_indices).combine_chunks()
    is_rare = frequent_indices.is_null()
    ids = pc.replace_with_mask(
        ids, is_rare, subwords.packed(words.distinct.filter(is_rare))
    )
    ids = pa.concat_arrays([ids, pa.array([subwords.packed_end])])
    codes_with_eos = np.insert(
        words.codes, np.cumsum(words.counts), len(words.distinct)
    )
    data, offsets = arrays.get_string_buffers(ids.take(codes_with_eos))
    return arrays.binary_array(data, offsets[arrays.sizes_to_offsets(words.counts + 1)])
