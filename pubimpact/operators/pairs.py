"""Co-occurrence counts for members of groups, such as authors on records or cited works."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from pubimpact.operators.relational import top_k_per_key
from pubimpact.session import get_shuffle_partitions
from pubimpact.sources.folders import materialize

# Large groups are split into tiles of about this many members, which are then joined pairwise.
TILE_SIZE = 256

_PAIR_SIDES = ("first", "second")


def find_frequent_pairs(
    groups: DataFrame,
    min_shared: int,
    tile_size: int = TILE_SIZE,
    **measures: Callable[[str], Column],
) -> DataFrame:
    """Return exactly the member pairs that share at least `min_shared` groups (minimum 2).

    `groups` has one row per group, with an array of distinct `members` and a column per measure.
    `measures` maps each such column to the function (`F.sum`, `F.min` or `F.max`) that aggregates
    it over a pair's groups. The result has `member_a` < `member_b`, their `shared` group count,
    the measures, and each member's total group count as `groups_a` and `groups_b`.

    Prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006) avoids expanding groups into all
    pairs. Each member's `min_shared - 1` largest groups are excluded from candidate generation,
    and a qualifying pair still matches in the smallest group it shares. A very large group thus
    only yields candidates among members with enough even larger groups. The excluded groups are
    then looked up for the candidate pairs only.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")

    def aggregate_by(df: DataFrame, *keys: str) -> DataFrame:
        measure_aggs = [
            agg_func(name).alias(name) for name, agg_func in measures.items()
        ]
        return df.groupBy(*keys).agg(F.sum("shared").alias("shared"), *measure_aggs)

    links, members = _index_links(groups.select("members", *measures), min_shared)
    value_cols = ["shared", *measures]
    links = links.withColumn("shared", lit(1))
    prefix_matches = _self_join_in_tiles(
        links.filter(col("rank") < col("cutoff")), tile_size, value_cols
    )
    candidates = materialize(aggregate_by(prefix_matches, *_PAIR_SIDES, "set_aside"))

    # `first` has the lower cutoff, so any shared group not yet counted is in its `set_aside`.
    memberships = links.select(col("id").alias("second"), "rank.group", *value_cols)
    suffix_matches = candidates.select(
        *_PAIR_SIDES, explode("set_aside").alias("group")
    ).join(memberships, ["second", "group"])
    pairs = aggregate_by(
        candidates.drop("set_aside").unionByName(suffix_matches.drop("group")),
        *_PAIR_SIDES,
    )
    return _with_member_names(
        pairs.filter(col("shared") >= min_shared), members, value_cols
    )


def _index_links(groups: DataFrame, min_shared: int) -> tuple[DataFrame, DataFrame]:
    """Return the group-member links and the members, for members in at least `min_shared` groups.

    Candidate pairs far outnumber both, so numeric ids replace names that may be long. A group's
    `rank` is its size and id. Each member has an `id`, a `groups` count, the groups excluded from
    its prefix as `set_aside`, and the lowest rank among those as `cutoff`.
    """
    group_id = monotonically_increasing_id()
    rank = struct(array_size("members").alias("size"), group_id.alias("group"))
    links = materialize(
        groups.withColumn("rank", rank)
        .withColumn("member", explode("members"))
        .drop("members")
    )
    group_counts = links.groupBy("member").agg(count("*").alias("groups"))
    members = materialize(
        top_k_per_key(links, ["member"], [desc("rank")], min_shared - 1)
        .groupBy("member")
        .agg(
            F.min("rank").alias("cutoff"), collect_list("rank.group").alias("set_aside")
        )
        .join(group_counts.filter(col("groups") >= min_shared), "member")
        .withColumn("id", monotonically_increasing_id())
    )
    return materialize(links.join(members, "member").drop("member", "groups")), members


def _self_join_in_tiles(
    links: DataFrame, tile_size: int, value_cols: list[str]
) -> DataFrame:
    """Return one row per pair of `links` in the same group, partitioning the join by tile pair."""
    num_tiles = ceil(col("rank.size") / tile_size)

    def build_join_side(
        name: str, own_tile: str, other_tile: str, *columns: str
    ) -> DataFrame:
        return links.select(
            "rank.group",
            pmod(xxhash64("id"), num_tiles).alias(own_tile),
            explode(sequence(lit(0), num_tiles - 1)).alias(other_tile),
            col("id").alias(name),
            struct("cutoff", "id").alias(f"{name}_order"),
            *columns,
        )

    join_keys = ["group", "first_tile", "second_tile"]
    # The join output is much larger than its input, so partitions must not be coalesced by size.
    left = build_join_side(
        "first", "first_tile", "second_tile", "set_aside", *value_cols
    ).repartition(get_shuffle_partitions(links.sparkSession), *join_keys)
    right = build_join_side("second", "second_tile", "first_tile").hint("shuffle_merge")
    return left.join(right, join_keys).filter(col("first_order") < col("second_order"))


def _with_member_names(
    pairs: DataFrame, members: DataFrame, value_cols: list[str]
) -> DataFrame:
    for side in _PAIR_SIDES:
        names = members.select("id", struct("member", "groups")).toDF(
            side, f"{side}_member"
        )
        pairs = pairs.join(names, side)
    a = least("first_member", "second_member")
    b = greatest("first_member", "second_member")
    return pairs.select(
        a["member"].alias("member_a"),
        b["member"].alias("member_b"),
        *value_cols,
        a["groups"].alias("groups_a"),
        b["groups"].alias("groups_b"),
    )


def count_code_pairs(df: DataFrame, *sum_cols: str) -> DataFrame:
    """Count pairwise co-occurrences of low-cardinality codes, such as classes or countries.

    `df` has an array of distinct `codes` and the `sum_cols` to sum. The result has `code_a` <
    `code_b`, their `shared` row count and sums, and each code's row count as `rows_a` and `rows_b`.
    Rows are pre-aggregated by distinct combination of codes before being expanded into pairs.
    """
    sums = [F.sum(name).alias(name) for name in sum_cols]
    combinations = df.groupBy(sort_array("codes").alias("codes")).agg(
        count("*").alias("shared"), *sums
    )
    # Pair each code with itself too, to get its total row count in the same pass.
    remaining_codes = F.slice("codes", col("index") + 1, array_size("codes"))
    counts = materialize(
        combinations.select("*", posexplode("codes").alias("index", "code_a"))
        .withColumn("code_b", explode(remaining_codes))
        .groupBy("code_a", "code_b")
        .agg(F.sum("shared").alias("shared"), *sums)
    )
    is_self_pair = col("code_a") == col("code_b")
    pairs = counts.filter(~is_self_pair)
    for side in ("a", "b"):
        code_totals = counts.filter(is_self_pair).select(
            f"code_{side}", col("shared").alias(f"rows_{side}")
        )
        pairs = pairs.join(code_totals, f"code_{side}")
    return pairs.select("code_a", "code_b", "shared", *sum_cols, "rows_a", "rows_b")
