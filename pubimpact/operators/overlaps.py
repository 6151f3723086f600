"""Exact top-k set overlap join that avoids generating all pairs for high-frequency members.

The sets containing a member form its posting list, and short lists are self-joined directly. In a
long list, all candidates that share no other member with a set tie on overlap, so only the first
few in tie-break order can reach the top k. Candidates that share another member are found in that
member's sublist. Long lists are therefore split recursively into their top candidates and these
sublists, for as long as that is cheaper than a self-join.

A member with a long posting list is a *hub*. Two sets match once per shared non-hub member, so
those matches are simply counted. Only hubs need an array intersection, and only the shorter hub
array is shuffled with each pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    asc,
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from pubimpact.operators.relational import top_k_per_key
from pubimpact.session import get_shuffle_partitions
from pubimpact.sources.folders import Scratch, materialize

# Posting lists with up to this many sets are always self-joined without splitting.
MAX_POSTING_LIST_SIZE = 32

# Set-level columns carried by each posting. Their size does not depend on the number of members.
_SET_SUMMARY_COLUMNS = ("id", "size", "hubs", "hub_bits")
_OTHER_ALIASES = {
    name: f"other_{name}" for name in (*_SET_SUMMARY_COLUMNS, "members")
} | {"id": "other"}


def find_top_overlaps(
    sets: DataFrame, k: int, max_list_size: int = MAX_POSTING_LIST_SIZE
) -> DataFrame:
    """Return the top `k` `other` sets per `id` by number of `shared` members, ranked in `place`.

    Ties are broken by ascending `other_size`, then id. Each set's `members` must be distinct.
    """
    with Scratch(sets.sparkSession, "overlaps") as scratch:
        sets = _with_members_by_rarity(sets, max_list_size, scratch)
        postings = sets.select(
            "*", F.size("members").alias("last"), posexplode("members")
        )
        postings = postings.select(
            *_SET_SUMMARY_COLUMNS, "last", "pos", array("col").alias("list")
        )
        match_dfs = []
        while postings is not None:
            split_lists, sublist_postings = _split_posting_lists(
                postings, sets, max_list_size, scratch
            )
            split_postings = postings.join(split_lists, "list", "left_semi")
            top_candidates = top_k_per_key(
                split_postings, ["list"], [asc("size"), asc("id")], k + 1
            )
            candidates = postings.join(split_lists, "list", "left_anti").unionByName(
                top_candidates.drop("place")
            )
            candidates = candidates.select(
                "list", *_SET_SUMMARY_COLUMNS
            ).withColumnsRenamed(_OTHER_ALIASES)
            match_dfs.append(
                postings.join(candidates, "list").filter(col("id") != col("other"))
            )
            postings = sublist_postings

        overlaps = _count_shared_members(reduce(DataFrame.unionByName, match_dfs), sets)
        order_by = [desc("shared"), asc("other_size"), asc("other")]
        return materialize(top_k_per_key(overlaps, ["id"], order_by, k))


def _with_members_by_rarity(
    sets: DataFrame, max_list_size: int, scratch: Scratch
) -> DataFrame:
    """Return each set's `id`, `size` and shared `members`, encoded as integers, rarest first.

    `hubs` counts the trailing members that occur in more than `max_list_size` sets. Each hub is
    hashed to one bit of the 64-bit `hub_bits` mask.
    """
    size = F.size("members").cast("bigint").alias("size")
    memberships = scratch.table(
        sets.select("id", size, explode("members").alias("member"))
    )
    shared_members = memberships.groupBy("member").count().filter(col("count") > 1)
    member_ids = scratch.table(
        shared_members.withColumn("number", monotonically_increasing_id())
    )
    sorted_members = sort_array(collect_list(struct("count", "number")))[
        "number"
    ].alias("members")
    hub_bit = when(
        col("count") > max_list_size, expr("shiftleft(1L, pmod(hash(number), 64))")
    )
    hub_aggs = F.count(hub_bit).cast("int").alias("hubs"), zeroifnull(
        bit_or(hub_bit)
    ).alias("hub_bits")
    return scratch.table(
        memberships.join(member_ids, "member")
        .groupBy("id", "size")
        .agg(sorted_members, *hub_aggs)
    )


def _count_shared_members(matches: DataFrame, sets: DataFrame) -> DataFrame:
    """Count the `shared` members of each (`id`, `other`) pair that matched on any posting list."""
    is_hub_list = col("pos") >= col("last") - col("hubs")
    match_counts = matches.withColumns(
        {
            "shared_rare": when(is_hub_list, 0).otherwise(1),
            "shared_hubs": when(is_hub_list, F.size("list")).otherwise(0),
        }
    )
    # Each shared hub either adds a bit to both masks or collides with another hub in both.
    collisions = [
        col(f"{prefix}hubs") - bit_count(f"{prefix}hub_bits")
        for prefix in ("", "other_")
    ]
    upper_bound = bit_count(col("hub_bits").bitwiseAND(col("other_hub_bits"))) + least(
        *collisions
    )
    may_share_more = col("shared_hubs") < upper_bound
    hub_counts = _count_shared_hubs(match_counts.filter(may_share_more), sets)
    hub_counts = hub_counts.filter(col("shared_hubs") > 0).withColumn(
        "shared_rare", lit(0)
    )
    # One shuffle serves both the aggregation and the top-k selection. Rows are much larger in the
    # aggregation than on disk, so the partitions must not be coalesced based on shuffle size.
    return (
        match_counts.filter(~(is_hub_list & may_share_more))
        .select(hub_counts.columns)
        .union(hub_counts)
        .repartition(get_shuffle_partitions(sets.sparkSession), "id")
        .groupBy("id", "other", "other_size")
        .agg((F.sum("shared_rare") + F.max("shared_hubs")).alias("shared"))
        .select("id", "other", "shared", "other_size")
    )


def _count_shared_hubs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Return each distinct (`id`, `other`) pair with `other_size` and its `shared_hubs` count."""
    set_id, other_id = col("id"), col("other")
    is_swapped = struct("hubs", set_id) > struct(
        col("other_hubs").alias("hubs"), other_id.alias("id")
    )
    canonical_pairs = pairs.select(
        when(is_swapped, other_id).otherwise(set_id).alias("id"),
        when(is_swapped, set_id).otherwise(other_id).alias("other"),
        is_swapped.alias("turned"),
    )
    hub_members = F.slice("members", F.size("members") - col("hubs") + 1, "hubs")
    sets = sets.filter(col("hubs") > 0).select(
        "id", "size", hub_members.alias("members")
    )
    forward = struct(set_id, other_id, "other_size", "shared_hubs")
    reverse = struct(
        other_id.alias("id"),
        set_id.alias("other"),
        col("size").alias("other_size"),
        "shared_hubs",
    )
    return (
        canonical_pairs.groupBy("id", "other")
        .agg(bool_or(~col("turned")).alias("forth"), bool_or("turned").alias("back"))
        .join(sets, "id")
        .join(sets.withColumnsRenamed(_OTHER_ALIASES), "other")
        .withColumn("shared_hubs", F.size(array_intersect("other_members", "members")))
        .select(inline(array(when(col("forth"), forward), when(col("back"), reverse))))
        .dropna(subset=["id"])
    )


def _split_posting_lists(
    postings: DataFrame, sets: DataFrame, max_list_size: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame | None]:
    """Return the posting lists worth splitting and the postings of their sublists, if any.

    A posting links a set to a `list` of members. `pos` is the last member's index in that set.
    """
    length, count = col("length"), col("count")
    suffix_total = F.sum(col("last") - col("pos") - 1).alias("later")
    list_stats = postings.groupBy("list").agg(
        F.count("*").cast("double").alias("length"), suffix_total
    )
    long_lists = scratch.table(
        list_stats.filter((length > max_list_size) & (col("later") < length**2))
    )
    if long_lists.isEmpty():
        return long_lists.select("list"), None

    suffix_members = posexplode(F.slice("members", col("pos") + 2, "last")).alias(
        "step", "member"
    )
    extended_postings = scratch.table(
        postings.join(long_lists, "list")
        .join(sets.select("id", "members"), "id")
        .select(*postings.columns, "length", suffix_members)
    )
    # Skip members that occur in every set of the list, since they do not affect the ranking.
    sublists = extended_postings.groupBy("list", "length", "member").count()
    sublists = scratch.table(
        sublists.filter((count > 1) & (count < length)).drop("length")
    )
    costs = long_lists.join(
        sublists.groupBy("list").agg(F.sum(count**2).alias("pairs")), "list", "left"
    )
    split_lists = scratch.table(
        costs.filter(2 * zeroifnull("pairs") < length**2).select("list")
    )
    sublist_postings = (
        extended_postings.join(
            sublists.join(split_lists, "list"), ["list", "member"], "left_semi"
        )
        .withColumn("list", array_append("list", col("member")))
        .withColumn("pos", col("pos") + col("step") + 1)
    )
    return split_lists, scratch.table(sublist_postings.select(postings.columns))
