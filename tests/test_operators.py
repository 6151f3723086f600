"""Tests for the generic operators, including code paths used only for large or skewed input."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    lit,
    repeat,
    sequence,
    when,
)

from pubimpact.analytics.works import match_free_text
from pubimpact.operators import graphs, overlaps, pairs, relational
from pubimpact.session import using_settings
from tests.plain import studies
from tests.support import assert_rows_equal


def make_random_groups(seed):
    """Generate small random groups, with a hot member in every third one, plus two large groups."""
    rng = random.Random(seed)
    groups = [rng.sample(range(1, 40), rng.randint(0, 7)) for _ in range(90)]
    groups = [
        members + [0] * (group_id % 3 == 0) for group_id, members in enumerate(groups)
    ]
    return [*groups, list(range(120)), list(range(20, 140))]


def make_groups_df(spark, groups):
    rows = [(group_id, members, group_id) for group_id, members in enumerate(groups)]
    return spark.createDataFrame(rows, "group_id int, members array<int>, amount int")


@pytest.mark.parametrize(
    ("min_shared", "tile_size"), [(2, 256), (2, 5), (3, 16), (4, 3)]
)
def test_frequent_pairs_are_exact_for_any_tile_size(spark, min_shared, tile_size):
    groups = make_random_groups(seed=min_shared)
    groups_by_pair = studies.collect(
        (pair, group_id)
        for group_id, g in enumerate(groups)
        for pair in combinations(sorted(g), 2)
    )
    expected = [
        (a, b, pair_count, sum(groups_by_pair[a, b]), count_a, count_b)
        for a, b, pair_count, count_a, count_b in studies.count_pairs(groups)
        if pair_count >= min_shared
    ]
    result_df = pairs.find_frequent_pairs(
        make_groups_df(spark, groups), min_shared, tile_size, amount=F.sum
    )
    assert expected
    assert_rows_equal(result_df, expected)


def test_frequent_pairs_avoid_pair_explosion_for_large_group(spark):
    # Every member is in two groups, and the large group alone would produce five billion pairs.
    small_groups_df = spark.range(50_000).select(
        "id", array(col("id") * 2, col("id") * 2 + 1)
    )
    large_group_df = spark.range(-1, 0).select(
        "id", sequence(col("id") + 1, lit(99_999))
    )
    result_df = pairs.find_frequent_pairs(
        small_groups_df.union(large_group_df).toDF("group_id", "members"), 2
    )
    summary_df = result_df.groupBy(col("member_b") - col("member_a"), "shared").count()
    assert_rows_equal(summary_df, [(1, 2, 50_000)])


@pytest.mark.parametrize("short_list", [2, 32])
def test_top_overlaps_are_exact_for_any_split_threshold(spark, short_list):
    rng = random.Random(5)
    sets = {
        n: {m for m in range(1, 80) if rng.random() < 0.5 / m**0.7} for n in range(500)
    }
    sets |= {n: {*range(100, 110), 200 + n % 7} for n in range(500, 550)}
    df = spark.createDataFrame(
        [(n, [*members]) for n, members in sets.items()], "a int, b array<int>"
    )
    result_df = overlaps.find_top_overlaps(df.toDF("id", "members"), 3, short_list)
    expected = studies.top_overlaps(sets, 3)
    assert_rows_equal(
        result_df.select("id", "place", "other", "shared", "other_size"), expected
    )


def test_top_overlaps_avoid_pair_explosion_for_member_of_every_set(spark):
    # A self-join on the first member, which is in every set, would produce ten billion rows.
    members = array(lit(-1), col("id") % 3 - 4, floor(col("id") / 2))
    result_df = overlaps.find_top_overlaps(
        spark.range(100_000).withColumn("members", members), 1
    )
    assert_rows_equal(result_df.groupBy("shared").count(), [(2, 100_000)])


def test_match_free_text_finds_longest_match_at_any_offset(spark):
    rng = random.Random(6)
    works = {
        ("".join(rng.choices("abé", k=n % 45 + 1)), 2000 + n % 4) for n in range(150)
    }
    texts = [
        f"{'b' * rng.randrange(20)}, {key[rng.randrange(2) :].upper()} (0{year}) {year + 1}{suffix}"
        for key, year in sorted(works)
        for suffix in ("", "9" * 12)
    ]
    result_df = match_free_text(
        spark.createDataFrame(enumerate([*texts, None, "?"]), "citer int, text string"),
        spark.createDataFrame(works, "work_key string, work_year int"),
    )
    expected = {
        citer: studies.find_best_match(text, works) for citer, text in enumerate(texts)
    }
    assert_rows_equal(
        result_df, [(citer, *work) for citer, work in expected.items() if work]
    )


def test_connected_components_with_long_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    edges = [(n, n + 1) for n in range(1500)] + [(2000, n) for n in range(2000, 3000)]
    edges += [
        (rng.randrange(4000, 5000), rng.randrange(4000, 5000)) for _ in range(600)
    ]
    edges.append((9999, 9999))
    rows = graphs.connected_components(
        spark.createDataFrame(edges, "src int, dst int")
    ).collect()
    clusters = studies.collect((row.cluster, row.node) for row in rows).values()
    expected = {
        frozenset(nodes) for nodes in studies.find_connected_components(edges).values()
    }
    assert sorted(map(sorted, clusters)) == sorted(map(sorted, expected))


def test_page_rank_with_sharded_hub_closed_cycle_and_isolated_node(spark):
    edges = [(0, n) for n in range(1, 30)] + [(n, 0) for n in range(1, 10)]
    edges += [(10, 30), (30, 31), (31, 30)]
    original_settings = spark.conf.getAll
    ranks_df = graphs.page_rank(
        spark.range(33).toDF("node"),
        spark.createDataFrame(edges, "src bigint, dst bigint"),
        edges_per_shard=4,
    )
    assert_rows_equal(
        ranks_df, studies.compute_pagerank(range(33), edges).items(), tolerance=2e-7
    )
    assert spark.conf.getAll == original_settings


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_fallback_matches_regular_join(spark, how):
    join_key = when(col("id") % 3 == 0, 1).when(col("id") > 5, col("id") % 20)
    df = spark.range(300).withColumn("key", join_key)
    summary_df = spark.range(15).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    salted_df = relational.broadcast_or_salted_join(
        df, summary_df, ["key"], how, max_broadcast_rows=3
    )
    assert_rows_equal(salted_df, df.join(summary_df, "key", how))


def test_broadcast_if_small_enforces_row_and_byte_limits(spark):
    assert_rows_equal(
        relational.broadcast_if_small(spark.range(3), max_rows=3), spark.range(3)
    )
    assert relational.broadcast_if_small(spark.range(4), max_rows=3) is None
    half_limit_text = repeat(
        col("id").cast("string"), relational.MAX_BROADCAST_BYTES // 2
    )
    assert (
        relational.broadcast_if_small(
            spark.range(3).withColumn("text", half_limit_text)
        )
        is None
    )


def test_global_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(5000).select(
        greatest(col("id") * 7 % 30, lit(10)).alias("file"), "id"
    )
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = relational.with_global_row_number(df, ["file", "id"], "number")
    assert len(numbered_df.inputFiles()) > 1
    assert_rows_equal(
        numbered_df, [(*row, n) for n, row in enumerate(sorted(df.collect()), 1)]
    )
