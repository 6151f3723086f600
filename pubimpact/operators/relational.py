"""Skew-tolerant deduplication, ranking, row numbering and joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from pubimpact.session import get_shuffle_partitions
from pubimpact.sources.folders import Scratch, materialize

# Size limits for broadcasting a table to the executors.
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 2**20

# `monotonically_increasing_id` stores the row offset within a partition in this many low bits.
_ROW_OFFSET_BITS = 33

# Maximum Bloom filter size in 64-bit words, and the bits each key sets within a single word.
_BLOOM_FILTER_WORDS = 2**20
_BLOOM_BITS_PER_KEY = 3

# Hash buckets per shuffle partition, and the mean rows per key above which a bucket is skewed.
_BUCKETS_PER_PARTITION = 4
_ROWS_PER_KEY = 2


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the greatest row per key by `order_by`, breaking ties on the remaining columns.

    Nulls sort lowest. `aggregates` are computed over all rows of the key and replace columns of
    the same name. Map-side aggregation avoids shuffling all of a key's duplicates to one task.
    """
    row_columns = [name for name in df.columns if name not in aggregates]
    tiebreakers = [name for name in row_columns if name not in (*keys, *order_by)]
    max_row = F.max(struct(*order_by, *tiebreakers)).alias("_best")
    # The aggregation sorts by its keys. IDs share long prefixes, so a leading hash sorts faster.
    grouped = df.groupBy(xxhash64(*keys), *keys).agg(
        max_row, *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return grouped.select(
        *[c if c in keys else f"_best.{c}" for c in row_columns], *aggregates
    )


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into non-skewed and skewed rows. No key appears in both parts.

    The non-skewed part distributes evenly when shuffled by key. The skewed part contains the hot
    keys and benefits from pre-aggregation. A single pass over the keys estimates the rows per key
    in each hash bucket, and only the IDs of the skewed buckets are collected to the driver.
    """
    num_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bucket = pmod(F.hash(*keys), lit(num_buckets))
    exceeds_threshold = count("*") > _ROWS_PER_KEY * approx_count_distinct(
        xxhash64(*keys), rsd=0.1
    )
    skewed_buckets = (
        df.groupBy(bucket)
        .agg(exceeds_threshold.alias("crowded"))
        .filter("crowded")
        .collect()
    )
    is_skewed = bucket.isin([row[0] for row in skewed_buckets])
    return df.filter(~is_skewed), df.filter(is_skewed)


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows per key by `order_by`, with their 1-based rank as `place`.

    Spark applies the limit before the shuffle, so each task sends at most `k` rows per key
    regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def broadcast_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Eagerly evaluate `df` and return it with a broadcast hint, or None if it is too large."""
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return None
    return broadcast(df.sparkSession.createDataFrame(head, df.schema))


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Perform a many-to-one join of `df` to a narrow `lookup_df` with one row per key.

    The lookup table is broadcast if it is small enough. Otherwise each key's rows are salted across
    the shuffle partitions, and its lookup row is replicated once per salt in use.
    """
    keys = list(keys)
    if (broadcast_df := broadcast_if_small(lookup_df, max_broadcast_rows)) is not None:
        return df.join(broadcast_df, keys, how)
    num_salts = lit(get_shuffle_partitions(df.sparkSession))
    salted = materialize(
        df.withColumn("_salt", pmod(monotonically_increasing_id(), num_salts))
    )
    replicated_lookup = salted.select(*keys, "_salt").distinct().join(lookup_df, keys)
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def bloom_filter_join(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    how: Literal["left", "left_semi", "left_anti", "full"],
    num_words: int = _BLOOM_FILTER_WORDS,
    keep_in: Scratch | None = None,
) -> DataFrame:
    """Join `large_df` to `small_df`, shuffling only the `large_df` rows that may have a match.

    A bounded-size Bloom filter lets the other rows bypass the shuffle. The join itself is exact,
    so a saturated filter only shuffles more rows. Both inputs are read up to twice and should be
    materialized. Their join keys must have the same types.

    If `keep_in` is given, the filter and the joined rows are eagerly written there. Each use of
    the result then costs one scan of `large_df` and no shuffle.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6 * _BLOOM_BITS_PER_KEY), lit(num_words))
    bit_positions = [
        pmod(shiftright(key_hash, 6 * i), 64).cast("int")
        for i in range(_BLOOM_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom = small_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    if keep_in:
        bloom = keep_in.table(bloom)

    probed = large_df.join(broadcast(bloom), word_index == col("_word"), "left")
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    joined = (
        probed.filter(might_match).drop(*bloom.columns).join(small_df, list(keys), how)
    )
    if keep_in:
        joined = keep_in.table(joined)
    if how == "left_semi":
        return joined
    return joined.unionByName(
        probed.filter(~might_match).drop(*bloom.columns), allowMissingColumns=True
    )


def build_value_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per key and distinct value, for computing exact ranks and medians.

    `frequency` counts the rows with that value, `below` the key's rows with a smaller value, and
    `total` all of the key's rows. `below` and `total` exclude null values. The window runs over
    each key's distinct values rather than its individual rows.
    """
    frequencies = df.groupBy(*keys, value_col).agg(count("*").alias("frequency"))
    non_null_count = when(col(value_col).isNotNull(), col("frequency")).otherwise(0)
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return frequencies.withColumns(
        {
            "below": F.sum(non_null_count).over(running_window) - non_null_count,
            "total": F.sum(non_null_count).over(full_window),
        }
    )


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate `build_value_histogram` rows to the least value with cumulative count >= `rank`."""
    return F.min(when(col("below") + col("frequency") >= rank, col(value_col)))


def with_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers by `order_by` without using a single partition.

    The rows are range-partitioned, sorted and materialized with their offset in the partition.
    Adding the sizes of the preceding partitions gives the row number; only the partition sizes are
    collected. Sorting reads `df` twice, so materialize it first if it is expensive to compute.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", shiftright("_id", _ROW_OFFSET_BITS))
    partition_sizes = dict(sorted(sorted_df.groupBy("_range").count().collect()))
    partition_starts = pa.table(
        [
            list(partition_sizes),
            list(accumulate(partition_sizes.values(), initial=1))[:-1],
        ],
        schema=pa.schema({"_range": pa.int64(), "_start": pa.int64()}),
    )
    return (
        sorted_df.join(
            broadcast(df.sparkSession.createDataFrame(partition_starts)), "_range"
        )
        .withColumn(output_col, col("_start") + col("_id") % 2**_ROW_OFFSET_BITS)
        .drop("_id", "_range", "_start")
    )
