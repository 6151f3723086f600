"""Split a corpus into contiguous shards, minimizing the size of the largest shard.

Rows are ordered by text digest, which randomizes their order and keeps identical texts in one
atomic group. A binary search finds the smallest capacity at which greedy packing places every
group. The search runs on a coarse histogram of group end offsets, which Spark refines only around
the shard boundaries, so the full set of groups is never collected to the driver. A group larger
than the average shard size may exceed the capacity in a shard of its own, so that it does not raise
the capacity of all the others.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    explode,
    expr,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from pubimpact.llm.documents import text_or_empty
from pubimpact.llm.ordering import with_running_totals
from pubimpact.sources.folders import Scratch, materialize

# Each refinement splits a range into this many buckets, which caps the rows collected per shard.
FAN_OUT = 256


class _OffsetRange(NamedTuple):
    """An inclusive byte range containing `ends` group end offsets, including `low` and `high`."""

    low: int
    high: int
    ends: int


def assign_shards(
    docs: DataFrame, shards: int = 8, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return `doc_id`, `size`, `text_crc32` and the zero-based `shard` and `slot` for each row.

    `slot` is the row's position within its shard, and `size` is the text's UTF-8 byte length plus
    one for a separator. Identical texts share a shard, as do null and empty texts. Within a group,
    rows are ordered by ID with nulls first, and each duplicate row gets its own slot. Trailing
    shards may be empty if there are only a few groups. Empty input yields empty output.
    """
    if shards < 1 or fan_out < 2:
        raise ValueError("shards must be at least 1, and fan_out at least 2")
    doc_stats_df = docs.select("doc_id", text_or_empty()).select(
        "doc_id",
        (octet_length("text").cast("long") + 1).alias("size"),
        crc32("text").alias("text_crc32"),
        unhex(sha2("text", 256)).alias("group"),
    )
    with Scratch(docs.sparkSession, "shards") as scratch:
        order_by = ["group", "doc_id"]
        value_cols = {"end": col("size"), "number": lit(1)}
        offsets_df = scratch.table(
            with_running_totals(
                scratch.table(doc_stats_df), order_by, scratch, **value_cols
            )
        )
        groups_df = offsets_df.groupBy("group").agg(F.max("end"), F.sum("size"))
        group_ends_df = scratch.table(groups_df.drop("group").toDF("end", "size"))
        boundaries = lit(find_minimax_boundaries(group_ends_df, shards, fan_out))
        assigned_df = offsets_df.withColumn(
            "shard", F.size(F.filter(boundaries, lambda b: b < col("end")))
        )
        shard_starts_df = broadcast(
            assigned_df.groupBy("shard").agg(F.min("number").alias("first"))
        )
        slot = (col("number") - col("first")).alias("slot")
        return materialize(
            assigned_df.join(shard_starts_df, "shard").select(
                "doc_id", "size", "text_crc32", "shard", slot
            )
        )


def find_minimax_boundaries(
    group_ends_df: DataFrame, shards: int, fan_out: int = FAN_OUT
) -> list[int]:
    """Return each shard's end offset, given the `size` and `end` offset of every group.

    An unrefined range is assumed to allow a boundary anywhere, which gives a lower bound on the
    capacity. Once every boundary falls on a known group end, that capacity is the true minimum.
    """
    full_range = _OffsetRange(
        *group_ends_df.agg(F.min("end"), F.max("end"), count("*")).first()
    )
    known = (
        [_OffsetRange(0, 0, 1), full_range]
        if full_range.ends
        else [_OffsetRange(0, 0, 1)]
    )
    total_bytes = known[-1].high
    # Safe to collect: fewer than `shards` groups can exceed the average shard size.
    oversized = (
        group_ends_df.filter(col("size") > total_bytes // shards)
        .select("end", "size")
        .collect()
    )
    oversized = [range(end - size, end) for end, size in oversized]
    while True:
        pack = partial(_pack_shards_greedily, known, oversized, shards)
        boundaries = pack(
            bisect_left(
                range(total_bytes), total_bytes, key=lambda capacity: pack(capacity)[-1]
            )
        )
        unresolved = {
            r
            for boundary in boundaries
            if (r := _find_range_at(known, boundary)).low < boundary < r.high
        }
        if not unresolved:
            return boundaries
        known = sorted(
            {*known} - unresolved | _refine_ranges(group_ends_df, unresolved, fan_out)
        )


def _find_range_at(known: list[_OffsetRange], offset: int) -> _OffsetRange:
    return known[bisect_right(known, offset, key=lambda r: r.low) - 1]


def _pack_shards_greedily(
    known: list[_OffsetRange], oversized: list[range], shards: int, capacity: int
) -> list[int]:
    """Return shard end offsets, packing each with as many groups as fit or one `oversized` group."""
    boundaries = [0]
    for _ in range(shards):
        limit = boundaries[-1] + capacity
        low, high, num_ends = _find_range_at(known, limit)
        candidate_end = low if limit < high and num_ends == 2 else min(limit, high)
        boundaries.append(
            max(
                [
                    candidate_end,
                    *(group.stop for group in oversized if boundaries[-1] in group),
                ]
            )
        )
    return boundaries[1:]


def _refine_ranges(
    group_ends_df: DataFrame, ranges: set[_OffsetRange], fan_out: int
) -> set[_OffsetRange]:
    bounds = lit([[low, high] for low, high, _ in sorted(ranges)]).cast(
        "array<array<long>>"
    )
    enclosing_range = explode(
        F.filter(bounds, lambda pair: col("end").between(pair[0], pair[1]))
    )
    bucket = expr(f"(end - around[0]) div ((around[1] - around[0]) div {fan_out} + 1)")
    grouped = group_ends_df.withColumn("around", enclosing_range).groupBy(
        "around", bucket
    )
    histogram_df = grouped.agg(
        struct(F.min("end"), F.max("end"), count("*")).alias("stretch")
    )
    return {_OffsetRange(*row) for row in histogram_df.select("stretch.*").collect()}
