"""Byte-level BPE tokenization using a lookup table of distinct words.

Spark splits the texts into words, and each distinct word in the corpus is tokenized only once.
The token ids are joined back by position: a broadcast join handles the frequent words, so the
shuffle join for the rare words has no hot keys. Decoding joins the ids to a broadcast table of
token bytes. Both broadcast joins operate on whole arrays of words or ids, which avoids exploding
to one row per token and the shuffle needed to regroup those rows.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode_outer,
    lit,
    make_valid_utf8,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from pubimpact.llm.batches import (
    SLICE_BYTES,
    binary_array,
    split_ranges_by_size,
    list_array,
    sizes_to_offsets,
    get_string_buffers,
)
from pubimpact.llm.documents import text_or_empty
from pubimpact.llm.stages import StageWriter
from pubimpact.llm.vocabulary import split_by_frequency

NUM_FREQUENT_WORDS = 400_000

# Tokens never extend from non-whitespace into whitespace, so a word ends where ASCII whitespace
# follows a character that is not Unicode whitespace.
_WORD_PATTERN = r"(?!\z)\s*\S*(?:(?<=\p{IsWhite_Space})\s+\S*)*+"

# Bytes that byte-level BPE maps to the same code point. The rest map to code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Batch sizes: array elements (words or ids) per lookup, and words per tokenizer call.
_CONCAT_BATCH_SIZE = 2**20
_ENCODE_BATCH_SIZE = 1000


@dataclass(frozen=True)
class ByteBpeTokenizer:
    """A byte-level BPE tokenizer, stored as a JSON `definition` for the tokenizers library.

    Token ids are serialized as `id_type`, the smallest dtype that can hold them.
    """

    definition: str
    id_type: np.dtype

    @classmethod
    def from_file(cls, path: str | Path) -> ByteBpeTokenizer:
        """Load a tokenizer with truncation and padding off. It must encode words independently."""
        config = json.loads(Path(path).read_text("utf-8")) | {
            "truncation": None,
            "padding": None,
        }
        pre_tok = config["pre_tokenizer"] or {}
        splits_words = pre_tok.get("type") == "ByteLevel" and pre_tok.get(
            "use_regex", True
        )
        spans_words = any(
            token["rstrip"] or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
        if (
            not splits_words
            or pre_tok["add_prefix_space"]
            or config["normalizer"]
            or spans_words
        ):
            raise ValueError(
                f"{path} is no byte-level tokenizer that encodes words separately"
            )
        definition = json.dumps(config)
        max_id = max(Tokenizer.from_str(definition).get_vocab().values())
        return cls(definition, np.min_scalar_type(max_id))

    def pieces(self) -> pa.RecordBatch:
        """Return a lookup table from each token `id` to its raw bytes, `piece`."""
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_map = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        byte_map |= {chr(256 + index): byte for index, byte in enumerate(non_printable)}
        vocabulary = Tokenizer.from_str(self.definition).get_vocab()
        pieces = [
            (
                bytes(map(byte_map.get, token))
                if set(token) <= byte_map.keys()
                else token.encode()
            )
            for token in vocabulary
        ]
        return pa.record_batch(
            {"id": pa.array(vocabulary.values(), pa.int32()), "piece": pieces}
        )


def encode(
    docs: DataFrame,
    tokenizer: ByteBpeTokenizer,
    frequent_words: int = NUM_FREQUENT_WORDS,
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `ids` and `packed` (the ids as little-endian int32).

    The ids match those from tokenizing the whole text without adding special tokens; a special
    token that appears in the text is encoded as its id. Null and empty texts produce no ids, and
    invalid UTF-8 is replaced with U+FFFD. Duplicate rows and rows with a null id are preserved,
    and empty input gives empty output. `frequent_words` limits the broadcast size and does not
    affect the result.
    """
    texts, frequent = _pretokenize_and_look_up(docs, tokenizer, frequent_words)
    assemble_ids = partial(_assemble_token_ids, frequent, tokenizer.id_type)
    return texts.mapInArrow(assemble_ids, "doc_id long, ids array<int>, packed binary")


def decode(encoded: DataFrame, tokenizer: ByteBpeTokenizer) -> DataFrame:
    """Replace the `ids` column with the decoded `text`, overwriting any existing `text` column.

    Special tokens are included in the output. Null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD. Only the tokenizer's vocabulary is broadcast.
    """
    pieces = encoded.sparkSession.sparkContext.broadcast(tokenizer.pieces())
    text_bytes = _apply_array_udf(
        col("ids"), partial(_concat_token_bytes, pieces), "binary"
    )
    return encoded.withColumn("text", _decode_utf8(text_bytes)).drop("ids")


def round_trip(
    docs: DataFrame,
    tokenizer: ByteBpeTokenizer,
    frequent_words: int = NUM_FREQUENT_WORDS,
) -> DataFrame:
    """Encode and decode each row, returning `doc_id`, the `packed` ids and the decoded `text`.

    Equivalent to `encode` followed by `decode`, but uses one Python worker per task instead of two.
    """
    texts, frequent = _pretokenize_and_look_up(docs, tokenizer, frequent_words)
    assemble_ids = partial(_assemble_token_ids, frequent, tokenizer.id_type)
    pieces = docs.sparkSession.sparkContext.broadcast(tokenizer.pieces())

    def encode_and_decode(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in assemble_ids(batches):
            text_bytes = _concat_token_bytes(
                pieces, batch["ids"].values, batch["ids"].offsets.to_numpy()
            )
            yield batch.drop_columns("ids").append_column("text", text_bytes)

    decoded = texts.mapInArrow(
        encode_and_decode, "doc_id long, packed binary, text binary"
    )
    return decoded.withColumn("text", _decode_utf8(col("text")))


def _pretokenize_and_look_up(
    docs: DataFrame, tokenizer: ByteBpeTokenizer, frequent_words: int
) -> tuple[DataFrame, Broadcast[pa.Table]]:
    """Return each text's `numbers` and `rare_ids`, and the frequent-word table `numbers` index."""
    spark = docs.sparkSession
    texts = docs.select(col("doc_id").cast("long"), text_or_empty()).select(
        "doc_id",
        zeroifnull("doc_id").alias("doc"),
        xxhash64("text").alias("variant"),
        regexp_extract_all(make_valid_utf8("text"), lit(_WORD_PATTERN), 0).alias(
            "words"
        ),
    )
    # The join key is shuffled with every rare word, so include the text hash only when needed.
    has_duplicate_ids = (
        not texts.groupBy("doc").count().filter(col("count") > 1).isEmpty()
    )
    join_keys = ["doc", "variant"] if has_duplicate_ids else ["doc"]
    with StageWriter(spark, "words") as stages:
        word_counts = (
            texts.select(explode_outer("words").alias("word")).groupBy("word").count()
        )
        definition = spark.sparkContext.broadcast(tokenizer.definition)
        encode_words = partial(_encode_words, definition, tokenizer.id_type)
        word_table = word_counts.dropna().mapInArrow(
            encode_words, "word string, count long, ids binary"
        )
        frequent, rare = split_by_frequency(stages.table(word_table), frequent_words)
        frequent = (
            frequent.toArrow().sort_by([("count", "descending")]).drop_columns("count")
        )
        frequent = spark.sparkContext.broadcast(frequent)

        exploded = posexplode_outer(_filter_rare_words(col("words"), frequent)).alias(
            "place", "word"
        )
        rare_matches = (
            texts.select(*join_keys, exploded)
            .join(rare, "word")
            .select(*join_keys, "place", "ids")
        )
        output_stages = StageWriter(spark, "ids")
        if has_duplicate_ids:
            # Duplicate rows cause key skew, which Spark only handles when joining plain tables.
            rare_ids = output_stages.table(
                _collect_rare_ids(stages.table(rare_matches), join_keys)
            )
        else:
            # The join reuses the shuffle that groups each text's ids.
            rare_ids = _collect_rare_ids(output_stages.table(rare_matches), join_keys)
    indexed = texts.withColumn("numbers", _pack_word_indices(col("words"), frequent))
    return (
        indexed.join(rare_ids, join_keys, "left").select(
            "doc_id", "numbers", "rare_ids"
        ),
        frequent,
    )


def _collect_rare_ids(rare_matches: DataFrame, join_keys: list[str]) -> DataFrame:
    ordered_ids = sort_array(collect_set(struct("place", "ids")))["ids"]
    return (
        rare_matches.repartition(*join_keys)
        .groupBy(join_keys)
        .agg(ordered_ids.alias("rare_ids"))
    )


def _concat_token_bytes(
    pieces: Broadcast[pa.RecordBatch], ids: pa.Array, offsets: np.ndarray
) -> pa.Array:
    data, starts = get_string_buffers(
        pieces.value["piece"].take(pc.index_in(ids, pieces.value["id"]))
    )
    return binary_array(data, starts[offsets])


def _decode_utf8(text_bytes: Column) -> Column:
    return make_valid_utf8(text_bytes.cast("string"))


def _apply_array_udf(
    arrays: Column,
    function: Callable[[pa.Array, np.ndarray], pa.Array],
    result_type: str,
) -> Column:
    """Compute one value per array by calling `function` on the flattened elements and offsets."""

    @arrow_udf(result_type)
    def apply_in_slices(lists: pa.Array) -> pa.Array:
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        ranges = split_ranges_by_size(lengths, _CONCAT_BATCH_SIZE)
        chunks = (
            function(lists[a:b].flatten(), sizes_to_offsets(lengths[a:b]))
            for a, b in ranges
        )
        result = pa.concat_arrays(list(chunks))
        # Python workers are reused, so release freed memory or an idle worker would retain it.
        pa.default_memory_pool().release_unused()
        return result

    return apply_in_slices(arrays)


def _encode_words(
    definition: Broadcast[str], id_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or Tokenizer.from_str(definition.value)
        for chunk in pa.table(batch).to_batches(_ENCODE_BATCH_SIZE):
            encodings = tokenizer.encode_batch_fast(
                chunk["word"].to_pylist(), add_special_tokens=False
            )
            packed = [
                np.array(encoding.ids, id_type).tobytes() for encoding in encodings
            ]
            yield chunk.append_column("ids", pa.array(packed, pa.binary()))


def _filter_rare_words(words: Column, frequent: Broadcast[pa.Table]) -> Column:
    """Return the `words` that are not in the `frequent` table, preserving order."""

    def select_rare(elements: pa.Array, offsets: np.ndarray) -> pa.Array:
        positions = np.flatnonzero(
            pc.invert(pc.is_in(elements, frequent.value["word"]))
        )
        return list_array(
            elements.take(positions), np.diff(positions.searchsorted(offsets))
        )

    return _apply_array_udf(words, select_rare, "array<string>")


def _pack_word_indices(words: Column, frequent: Broadcast[pa.Table]) -> Column:
    """Pack each word's 1-based index in the `frequent` table, using 0 for rare words.

    These indices are shuffled instead of the text. They are stored as byte planes so that the
    high bytes, which are mostly identical, compress well.
    """

    def pack_indices(elements: pa.Array, offsets: np.ndarray) -> pa.Array:
        indices = (
            pc.index_in(elements, frequent.value["word"]).fill_null(-1).to_numpy() + 1
        )
        per_text = np.split(
            indices.view(np.uint8).reshape(-1, indices.itemsize), offsets[1:-1]
        )
        return pa.array(
            [index_bytes.T.tobytes() for index_bytes in per_text], pa.binary()
        )

    return _apply_array_udf(words, pack_indices, "binary")


def _assemble_token_ids(
    frequent: Broadcast[pa.Table], id_type: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        planes, text_offsets = get_string_buffers(batch["numbers"])
        for start, stop in split_ranges_by_size(np.diff(text_offsets), SLICE_BYTES):
            bounds = text_offsets[start : stop + 1]
            index_bytes = np.vstack(
                [planes[a:b].reshape(4, -1).T for a, b in pairwise(bounds)]
            )
            indices = index_bytes.ravel().view(np.int32) - 1
            # In the lookup table, rare words follow the frequent words in order of occurrence.
            indices[indices < 0] = len(frequent.value) + np.arange(
                np.count_nonzero(indices < 0)
            )
            lookup = [
                *frequent.value["ids"].chunks,
                batch["rare_ids"][start:stop].flatten(),
            ]
            data, offsets = get_string_buffers(pa.concat_arrays(lookup).take(indices))
            offsets = (
                offsets[(bounds - bounds[0]) // indices.itemsize] // id_type.itemsize
            )
            ids = data.view(id_type).astype("<i4")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][start:stop],
                    "ids": list_array(ids, np.diff(offsets)),
                    "packed": binary_array(ids, offsets),
                }
            )
