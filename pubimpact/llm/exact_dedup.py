"""Find exact duplicates by inserting full texts into Patricia tries.

Each task first pre-aggregates its rows in a trie, so it shuffles each distinct text only once
regardless of the number of duplicates. Texts are then partitioned by length and content hash, and
a second trie in each partition compares the full bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    length,
    lit,
    sha2,
    xxhash64,
)

from pubimpact.llm.batches import SLICE_BYTES, slice_text_batches
from pubimpact.llm.documents import row_key, replicate_rows, text_or_empty
from pubimpact.llm.radix_trie import Entry, RadixTrie
from pubimpact.operators.relational import broadcast_or_salted_join
from pubimpact.sources.folders import materialize

KeepPolicy = Literal["smallest", "largest"]

TRIE_BYTES = 64 * 2**20

_ENTRY_SCHEMA = "text binary, rank long, group_size long"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"text": pa.binary(), "rank": pa.int64(), "group_size": pa.int64()}
)


def find_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `row_key` for each row.

    Rows with identical text form a group, and `keep_id` is the group's smallest or largest id.
    Null and empty texts form a single group. Fully duplicated rows are each counted and all get
    the same result. A row with a null id is kept only if every id in its group is null. Empty
    input gives empty output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")

    def apply_keep_order(ids: Column) -> Column:
        # The trie keeps the minimum. Bitwise NOT reverses the order and is its own inverse.
        return bitwise_not(ids) if keep == "largest" else ids

    doc_id = col("doc_id").cast("long")
    one = lit(1).cast("long")
    digest = sha2("text", 256).alias("text_sha256")
    aggregate = partial(_preaggregate_in_trie, trie_bytes=trie_bytes)
    duplicate_groups = materialize(
        docs.select(text_or_empty().cast("binary"), apply_keep_order(doc_id), one)
        .toDF(*_ENTRY_ARROW_SCHEMA.names)
        .mapInArrow(aggregate, _ENTRY_SCHEMA)
        .repartition(length("text"), xxhash64("text"))
        .mapInArrow(aggregate, _ENTRY_SCHEMA)
        .filter(col("group_size") > 1)
        .select(digest, apply_keep_order(col("rank")).alias("keep_id"), "group_size")
    )
    hashed_docs = docs.select("doc_id", text_or_empty()).select(
        "doc_id", digest, row_key()
    )
    keep_id = coalesce("keep_id", doc_id)
    return broadcast_or_salted_join(
        hashed_docs, duplicate_groups, ["text_sha256"], "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", one).alias("group_size"),
        keep_id.eqNullSafe(doc_id).alias("kept"),
        "text_sha256",
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame, keep: KeepPolicy = "smallest") -> DataFrame:
    """Deduplicate `docs`, keeping exactly one full row per distinct text."""
    keys_to_keep = (
        find_exact_duplicates(docs, keep).filter("kept").select("row_key").distinct()
    )
    return replicate_rows(docs, keys_to_keep.withColumn("copies", lit(1)))


def _preaggregate_in_trie(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    trie = RadixTrie(trie_bytes)
    for batch in slice_text_batches(batches):
        for entry in zip(*batch.to_pydict().values()):
            trie.insert(*entry)
    entries: list[Entry] = []
    buffered_bytes = 0
    for entry in trie.drain():
        entries.append(entry)
        buffered_bytes += len(entry[0])
        if buffered_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*entries)), _ENTRY_ARROW_SCHEMA)
            entries, buffered_bytes = [], 0
    if entries:
        yield pa.record_batch(list(zip(*entries)), _ENTRY_ARROW_SCHEMA)
