"""Column expressions over `doc_id` and `text`, and a helper to filter or replicate documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    crc32,
    explode,
    lit,
    min_by,
    sha2,
    struct,
    to_json,
    unhex,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def row_key(*key_cols: str) -> Column:
    """Return a join key for each row: the SHA-256 hash of `doc_id`, `key_cols` and the text.

    Unlike `doc_id`, it is never null and distinguishes different texts that share an id. Unlike a
    hash of the text alone, it distributes large groups of duplicates across all partitions.
    """
    hash_input = concat(to_json(struct("doc_id", *key_cols)), text_or_empty())
    return unhex(sha2(hash_input, 256)).alias("row_key")


def in_fold(num_folds: int, fold: int = 1) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`; false if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def replicate_rows(
    docs: DataFrame, copy_counts: DataFrame, *key_cols: str
) -> DataFrame:
    """Emit each row of `docs` `copies` times, as given for its `row_key` in `copy_counts`.

    `copy_counts` must have one row per key. Rows of `docs` that share a key are deduplicated
    first, keeping the one whose non-text columns sort first when cast to a string.
    """
    metadata = struct(
        *[f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"]
    )
    keyed = docs.select(
        row_key(*key_cols),
        struct("*").alias("row"),
        metadata.cast("string").alias("others"),
    )
    return (
        keyed.groupBy("row_key")
        .agg(min_by("row", "others").alias("row"))
        .join(copy_counts.select("row_key", "copies"), "row_key")
        .select("row", explode(array_repeat(lit(True), col("copies").cast("int"))))
        .select("row.*")
    )
