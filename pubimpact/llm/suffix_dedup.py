"""Exact substring deduplication of a corpus using sharded suffix arrays.

A suffix array only finds duplicates within its own shard, so sharding is content-based: texts are
split into anchored chunks, which are partitioned by anchor. Two lossless reductions run first.
Identical chunks are represented by their earliest occurrence, so a large group of duplicates is
sorted only once. Chunks with a unique anchor are skipped, as there is nothing to compare them with.
Chunks are considered identical if their anchors and 64-bit digests match.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    inline,
    lag,
    last,
    lit,
    pmod,
    struct,
    xxhash64,
)

from pubimpact.llm import batches as arrays
from pubimpact.llm.anchors import AnchorChunker
from pubimpact.llm.documents import text_or_empty
from pubimpact.llm.external import SpillStorage, AppendOnlyArray
from pubimpact.llm.induced_sort import sort_suffixes
from pubimpact.llm.stages import StageWriter
from pubimpact.session import get_shuffle_partitions

SHARD_BYTES = 128 * 2**20

# An anchor is hot if it has at least this many distinct chunks, estimated by sampling one text in
# `_SAMPLE_ONE_IN`. `_MAX_HOT_ANCHORS` caps the number of hot anchors to bound the broadcast size.
HOT_ANCHOR_THRESHOLD = 20_000
_SAMPLE_ONE_IN = 50
_MAX_HOT_ANCHORS = 100_000

# A text is keyed by `doc` (its id, or the maximum long if null) and `variant` (its content hash).
_TEXT_KEY = ["doc", "variant"]
_SPANS_SCHEMA = "doc long, variant long, start int, length int"
_CHUNKS_SCHEMA = f"{_SPANS_SCHEMA}, anchor long, digest long, is_copy boolean"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"

# Suffix array alphabet: the end-of-shard sentinel, the chunk separator, then the 256 byte values.
_END, _SEPARATOR, _FIRST_BYTE = range(3)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    storage: SpillStorage = SpillStorage(),
    crowded_pieces: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Deduplicate substrings, returning each row's `doc_id`, `n_bytes`, `removed` and `kept`.

    A byte is removed if it lies in a substring of length `min_bytes` that also starts earlier,
    either in a text with a smaller id or in the same text. Substrings are matched against the
    original input and never cross text boundaries. `removed` lists maximal spans as a zero-based
    `start` and a `length`. Spans can end inside a multibyte character, so the remaining text,
    `kept`, is binary.

    Nothing is removed from null or short texts. Rows with a null id sort last, and texts that
    share an id are ordered by hash. Identical rows count as a single occurrence and get the same
    result. Empty input gives empty output. `storage` and `crowded_pieces` (the hot anchor
    threshold) do not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    texts = texts.withColumns(
        {"doc": coalesce("doc_id", lit(2**63 - 1)), "variant": xxhash64("text")}
    )
    with StageWriter(spark, "repeats") as stages:
        hot_anchors = _find_hot_anchors(texts, min_bytes, crowded_pieces)
        chunks = stages.table(
            _classify_chunks(
                texts.mapInArrow(
                    partial(_split_into_chunks, min_bytes, hot_anchors), _CHUNKS_SCHEMA
                )
            )
        )
        shards = _build_shards(chunks.filter(~col("is_copy")), texts, stages)
        shard_spans = shards.mapInArrow(
            partial(_find_duplicates_in_shard, min_bytes, storage), _SPANS_SCHEMA
        )
        spans = shard_spans.unionByName(
            chunks.filter("is_copy").select(shard_spans.columns)
        )
        span_list = collect_list(struct("start", "length")).alias("spans")
        spans = StageWriter(spark, "spans").table(
            spans.groupBy(*_TEXT_KEY).agg(span_list)
        )
    texts_with_spans = texts.join(spans, _TEXT_KEY, "left").select(
        "doc_id", "text", "spans"
    )
    return texts_with_spans.mapInArrow(_remove_spans, _RESULT_SCHEMA)


def _find_hot_anchors(
    texts: DataFrame, min_bytes: int, crowded_pieces: int
) -> np.ndarray:
    """Return the anchors that would cause shard skew, such as those of a very common line."""
    sample = texts.filter(pmod("variant", lit(_SAMPLE_ONE_IN)) == 0)
    chunks = sample.mapInArrow(
        partial(_split_into_chunks, min_bytes, np.zeros(0, np.int64)), _CHUNKS_SCHEMA
    )
    chunk_counts = (
        chunks.select("anchor", "digest").distinct().groupBy("anchor").count()
    )
    hot_anchors = chunk_counts.filter(col("count") * _SAMPLE_ONE_IN >= crowded_pieces)
    return (
        hot_anchors.orderBy(desc("count"))
        .limit(_MAX_HOT_ANCHORS)
        .toArrow()["anchor"]
        .to_numpy()
    )


def _classify_chunks(chunks: DataFrame) -> DataFrame:
    """Return duplicate chunks (`is_copy`) and first occurrences of chunks that share an anchor."""
    position = struct(*_TEXT_KEY, "start")
    anchor_window = Window.partitionBy("anchor").orderBy("digest", *_TEXT_KEY, "start")
    unbounded_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    annotated = chunks.withColumns(
        {
            "previous": lag("digest").over(anchor_window),
            "moved": lag(position).over(anchor_window) != position,
            "last": last("digest").over(unbounded_window),
        }
    )
    matches_previous = col("previous").eqNullSafe(col("digest"))
    shares_anchor = col("previous").isNotNull() | (col("last") != col("digest"))
    return (
        annotated.withColumn(
            "is_copy", col("is_copy") | (matches_previous & col("moved"))
        )
        .filter(col("is_copy") | (~matches_previous & shares_anchor))
        .select(*_TEXT_KEY, "start", "length", "anchor", "is_copy")
    )


def _build_shards(
    chunks: DataFrame, texts: DataFrame, stages: StageWriter
) -> DataFrame:
    """Extract the `text` of `chunks` into one partition per shard, each sorted in corpus order.

    The chunk texts are materialized first, so that the shuffle files of the full texts are
    released before the sorts need the disk space.
    """
    total_bytes = chunks.agg(F.sum("length")).head()[0] or 0
    num_shards = max(
        total_bytes // SHARD_BYTES + 1, get_shuffle_partitions(chunks.sparkSession)
    )
    chunk_list = collect_list(struct("start", "length", "anchor")).alias("pieces")
    chunk_text = col("text").substr(col("start") + 1, col("length"))
    extracted = stages.table(
        texts.join(chunks.groupBy(*_TEXT_KEY).agg(chunk_list), _TEXT_KEY)
        .dropDuplicates(_TEXT_KEY)
        .select(*_TEXT_KEY, "text", inline("pieces"))
        .select(*_TEXT_KEY, "start", "anchor", chunk_text.alias("text"))
    )
    return extracted.repartition(num_shards, "anchor").sortWithinPartitions(
        *_TEXT_KEY, "start"
    )


def _split_into_chunks(
    min_bytes: int, crowded: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunker = AnchorChunker(min_bytes, crowded)
    for batch in arrays.slice_text_batches(batches):
        data, offsets = arrays.get_string_buffers(batch["text"])
        text_index, start, length, anchor, digest = chunker.cut(data, offsets)
        start = start - offsets[text_index]
        keys = np.column_stack([batch[name].to_numpy() for name in _TEXT_KEY])
        position = (
            np.unique(keys, axis=0, return_inverse=True)[1].ravel()[text_index] << 32
            | start
        )
        group_id = arrays.factorize_rows(np.column_stack([anchor, digest]))
        earliest = np.full(len(position), np.iinfo(np.int64).max)
        np.minimum.at(earliest, group_id, position)
        is_copy = position > earliest[group_id]
        yield pa.record_batch(
            {
                "doc": keys[text_index, 0],
                "variant": keys[text_index, 1],
                "start": start.astype(np.int32),
                "length": length.astype(np.int32),
                # Duplicates found here need no grouping by anchor, so salt the key to avoid skew.
                "anchor": np.where(
                    is_copy, anchor + position + keys[text_index, 0], anchor
                ),
                "digest": digest,
                "is_copy": is_copy,
            }
        )
    # A text full of hot anchors yields one chunk per byte, and the worker would retain that memory.
    pa.default_memory_pool().release_unused()


def _find_duplicates_in_shard(
    min_bytes: int, storage: SpillStorage, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    symbols = AppendOnlyArray(storage)
    chunk_metadata = AppendOnlyArray(storage)
    for batch in arrays.slice_text_batches(batches):
        data, offsets = arrays.get_string_buffers(batch["text"])
        shard_offsets = symbols.rows + offsets + np.arange(len(offsets))
        source_columns = [batch[name].to_numpy() for name in (*_TEXT_KEY, "start")]
        chunk_metadata.append(
            np.column_stack(
                [shard_offsets[:-1], shard_offsets[1:] - 1, *source_columns]
            )
        )
        symbols.append(
            np.insert(data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR)
        )
    if not symbols.rows:
        return
    symbols.append(np.array([_END], np.uint16))
    text = symbols.finish()
    chunks = chunk_metadata.finish()
    is_duplicate = _mark_duplicate_starts(text, min_bytes, storage)
    for block in storage.blocks(len(text)):
        positions = block.start + np.flatnonzero(is_duplicate[block])
        rows = chunks[chunks[:, 0].searchsorted(positions, "right") - 1]
        within_chunk = positions + min_bytes <= rows[:, 1]
        positions = positions[within_chunk]
        rows = rows[within_chunk]
        run_starts = np.flatnonzero(
            arrays.run_start_mask(positions - np.arange(len(positions)))
        )
        shard_offset, _, doc, variant, start = rows[run_starts].T
        start = (start + positions[run_starts] - shard_offset).astype(np.int32)
        length = (np.diff(run_starts, append=len(positions)) + min_bytes - 1).astype(
            np.int32
        )
        yield pa.record_batch(
            {"doc": doc, "variant": variant, "start": start, "length": length}
        )


def _mark_duplicate_starts(
    text: np.ndarray, min_bytes: int, storage: SpillStorage
) -> np.ndarray:
    """Return a mask of the positions whose next `min_bytes` symbols also start earlier."""
    is_duplicate = storage.zeros(len(text), dtype=bool)
    earliest = len(text) - 1
    for block in sort_suffixes(text, _FIRST_BYTE + 256, min_bytes, storage):
        # A group of equal substrings can span blocks, so carry over its earliest position.
        positions = np.append(earliest, block[:, 0])
        is_group_start = np.append(True, block[:, 1] < min_bytes)
        min_positions = np.minimum.reduceat(positions, np.flatnonzero(is_group_start))
        is_duplicate[
            positions[positions > min_positions[np.cumsum(is_group_start) - 1]]
        ] = True
        earliest = min_positions[-1]
    return is_duplicate


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        data, offsets = arrays.get_string_buffers(batch["text"])
        text_indices = arrays.sizes_to_parent_indices(
            batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        starts, lengths = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        order = np.argsort(offsets[text_indices] + starts)
        starts = offsets[text_indices] + starts[order]
        ends = np.maximum.accumulate(starts + lengths[order])
        is_run_start = arrays.run_start_mask(text_indices) | (starts > np.roll(ends, 1))
        text_indices = text_indices[is_run_start]
        starts = starts[is_run_start]
        ends = ends[np.roll(is_run_start, -1)]

        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        kept_bytes = data[
            np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
        ]
        span_counts = np.bincount(text_indices, minlength=len(batch))
        removed_before = arrays.sizes_to_offsets(ends - starts)[
            arrays.sizes_to_offsets(span_counts)
        ]
        spans = {"start": starts - offsets[text_indices], "length": ends - starts}
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": arrays.list_array(
                    pa.record_batch(spans).to_struct_array(), span_counts
                ),
                "kept": arrays.binary_array(kept_bytes, offsets - removed_before),
            }
        )
