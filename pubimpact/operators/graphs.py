"""Connected components, communities and PageRank as joins and aggregations over an edge table.

Each level or block of iterations is checkpointed to the shared folder, so losing an executor only
costs the work since the last checkpoint. Scratch tables are deleted once the result is materialized.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    rint,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from pubimpact.operators.relational import broadcast_or_salted_join, top_k_per_key
from pubimpact.session import create_isolated_session, get_shuffle_partitions
from pubimpact.sources.folders import Scratch, materialize

# Pointer-jumping rounds per level. Each round doubles the path length that can be resolved.
_POINTER_JUMPING_ROUNDS = 2

# PageRank iterations to run as one query before checkpointing and testing for convergence.
_STEPS_PER_BLOCK = 8

# Edges per additional task in a PageRank iteration, capped at the session's shuffle partitions.
_LINKS_PER_TASK = 20_000

# Approximate maximum shard size when splitting a source node's edges for the join.
EDGES_PER_SHARD = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`src`, `dst`) with its component as `cluster`."""

    def choose_min_hash_neighbour(graph: DataFrame, _total_weight: float) -> DataFrame:
        # Ordering by hash keeps partner chains short even when ids are sequential along a path.
        neighbour = F.min(struct(xxhash64("dst"), "dst"))["dst"]
        return (
            graph.filter(~_is_self_loop())
            .groupBy("src")
            .agg(neighbour.alias("partner"))
        )

    return _agglomerate(edges.withColumn("weight", lit(1.0)), choose_min_hash_neighbour)


def detect_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign a `cluster` to each `node` of the undirected edges (`src`, `dst`, `weight`).

    Each cluster merges into the neighbour with the highest modularity gain, until no merge has a
    positive gain. A cluster stays in place if that neighbour has a lower degree, so that a fragment
    cannot pull a complete community into another. A higher `resolution` gives smaller communities.
    """

    def choose_max_gain_neighbour(graph: DataFrame, total_weight: float) -> DataFrame:
        degrees = graph.filter(_is_self_loop()).select("src", "weight")
        expected_weight = (
            resolution * (col("src_degree") * col("dst_degree")) / total_weight
        )
        # The tie-breaker must be symmetric so that partner chains cannot form cycles.
        tie_break = xxhash64(least("src", "dst"), greatest("src", "dst"))
        is_dst_smaller = col("dst_degree") < col("src_degree")
        partner = (
            when(is_dst_smaller, col("src")).otherwise(col("dst")).alias("partner")
        )
        # Gains are additive when neighbours merge, so a cluster with no positive gain is final.
        gain = col("weight") - expected_weight
        return (
            graph.filter(~_is_self_loop())
            .join(degrees.toDF("src", "src_degree"), "src")
            .join(degrees.toDF("dst", "dst_degree"), "dst")
            .filter(gain > 0)
            .groupBy("src")
            .agg(F.max(struct(gain, tie_break, partner))["partner"].alias("partner"))
        )

    return _agglomerate(
        edges.withColumn("weight", _to_fixed_point(col("weight"))),
        choose_max_gain_neighbour,
    )


def reassign_members(
    edges: DataFrame, clusters: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Reassign each member `src` to the `cluster` whose weight most exceeds its expected weight.

    Agglomeration never undoes a merge, so one heavy edge can leave a member in the wrong cluster.
    Here each group `dst` adds weight to the cluster that contains most of its other members.
    """
    memberships = materialize(edges.join(clusters.toDF("src", "cluster"), "src"))
    weights = materialize(_compute_cluster_weights(memberships))
    degrees = weights.groupBy("src").agg(F.sum("weight").alias("degree"))
    volumes = weights.groupBy("cluster").agg(F.sum("weight").alias("volume"))
    expected_weight = (
        resolution
        * col("degree")
        * col("volume")
        / weights.agg(F.sum("weight")).scalar()
    )
    candidates = broadcast_or_salted_join(weights, volumes, ["cluster"]).join(
        degrees, "src"
    )
    best_cluster = F.max(struct(col("weight") - expected_weight, "cluster"))["cluster"]
    return candidates.groupBy(col("src").alias("node")).agg(
        best_cluster.alias("cluster")
    )


def _compute_cluster_weights(memberships: DataFrame) -> DataFrame:
    """Sum the `weight` that each member `src` has to each `cluster` through its groups `dst`."""
    cluster_counts = memberships.groupBy("dst", "cluster").agg(
        count("*").alias("inside")
    )
    # The top two clusters per group suffice: excluding one member can at most swap them.
    groups = (
        top_k_per_key(cluster_counts, ["dst"], [desc("inside"), desc("cluster")], 2)
        .groupBy("dst")
        .agg(collect_list(struct("inside", "cluster")).alias("largest"))
        .join(
            cluster_counts.groupBy("dst").agg(F.sum("inside").alias("members")), "dst"
        )
    )

    def exclude_member(cluster_count: Column) -> Column:
        own_count = (cluster_count["cluster"] == col("cluster")).cast("int")
        return cluster_count.withField("inside", cluster_count["inside"] - own_count)

    contribution = col("weight") * col("others.inside") / col("members")
    return (
        memberships.join(materialize(groups), "dst")
        .withColumn("others", array_max(transform("largest", exclude_member)))
        .groupBy("src", "others.cluster")
        .agg(F.sum(_to_fixed_point(contribution)).alias("weight"))
    )


def _to_fixed_point(weight: Column) -> Column:
    # Sums of whole numbers are order-independent, so both ends of an edge compute the same gain.
    return greatest(rint(weight * 1e6), lit(1.0))


def _is_self_loop() -> Column:
    return col("src") == col("dst")


def _agglomerate(
    edges: DataFrame, choose_partners: Callable[[DataFrame, float], DataFrame]
) -> DataFrame:
    """Merge each node with its partner and contract the graph, repeating until no edges remain.

    The graph stores each edge in both directions, plus a self-loop per node weighted by its degree.
    A node with no partner is final and is dropped from the graph along with its edges.
    """
    self_loops = [_edge_struct("src", "src"), _edge_struct("dst", "dst")]
    expanded_edges = when(_is_self_loop(), array(*self_loops)).otherwise(
        array(*self_loops, _edge_struct("src", "dst"), _edge_struct("dst", "src"))
    )
    with Scratch(edges.sparkSession, "clusters") as scratch:
        graph = scratch.table(
            _sum_edge_weights(edges.select(inline(expanded_edges), "weight"))
        )
        nodes = graph.filter(_is_self_loop())
        total_weight = nodes.agg(F.sum("weight")).first()[0]
        levels = []
        while not graph.filter(~_is_self_loop()).isEmpty():
            partners = scratch.table(choose_partners(graph, total_weight))
            levels.append(scratch.table(_resolve_clusters(partners)))
            graph = scratch.table(_sum_edge_weights(_contract_graph(graph, levels[-1])))

        # Resolve the levels in reverse so that each join is only as large as its own level.
        levels.insert(0, nodes.select("src", "dst").toDF("node", "cluster"))
        clusters = levels.pop()
        for level in reversed(levels):
            joined = level.join(clusters.toDF("cluster", "merged"), "cluster", "left")
            clusters = joined.select(
                "node", coalesce("merged", "cluster").alias("cluster")
            )
        return materialize(clusters)


def _edge_struct(src: str, dst: str) -> Column:
    return struct(col(src).alias("src"), col(dst).alias("dst"))


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _resolve_clusters(partners: DataFrame) -> DataFrame:
    """Label each node with the root of its partner chain: a mutual pair or a self-partnered node.

    A two-hop path shows whether the root has been reached, and each pointer-jumping round doubles
    the path length. A node with a longer chain remains a singleton until the next level.
    """
    paths = partners.toDF("node", "last_but_one").join(
        partners.toDF("last_but_one", "last"), "last_but_one"
    )
    reached_root = (col("last") == col("node")) | (col("last") == col("last_but_one"))
    paths = paths.select(
        "node", "last", when(reached_root, least("last_but_one", "last"))
    )
    for _ in range(_POINTER_JUMPING_ROUNDS):
        next_paths = paths.toDF("middle", "last", "end")
        paths = paths.toDF("node", "middle", "_").join(next_paths, "middle")
        paths = paths.select("node", "last", "end")
    return paths.select("node", coalesce("end", "node").alias("cluster"))


def _contract_graph(graph: DataFrame, clusters: DataFrame) -> DataFrame:
    """Relabel clustered nodes by cluster, keeping only self-loops and inter-cluster edges."""
    return (
        graph.join(clusters.toDF("src", "src_cluster"), "src")
        .join(clusters.toDF("dst", "dst_cluster"), "dst")
        .filter(_is_self_loop() | (col("src_cluster") != col("dst_cluster")))
        .select("src_cluster", "dst_cluster", "weight")
        .toDF("src", "dst", "weight")
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 2e-7,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Add each `node`'s PageRank as `rank`, given distinct directed edges (`src`, `dst`).

    Dangling nodes distribute their rank over all nodes. This only scales the solution, so the
    iterations solve mass = 1 + damping * inflow and the masses are normalized at the end. Once no
    mass changes by more than `tolerance`, the relative error of every rank is within `tolerance`.
    """
    with Scratch(edges.sparkSession, "rank") as scratch:
        out_degrees = edges.groupBy(col("src").alias("node")).agg(
            count("*").alias("fan_out")
        )
        indexed_nodes = scratch.table(
            nodes.join(out_degrees, "node", "left").withColumns(
                {
                    "id": monotonically_increasing_id(),
                    "shards": coalesce(ceil(col("fan_out") / edges_per_shard), lit(1)),
                }
            )
        )
        sources = indexed_nodes.select(
            col("node").alias("src"), "id", "fan_out", col("shards").alias("own_shards")
        )
        targets = indexed_nodes.select(
            col("node").alias("dst"), col("id").alias("target"), "shards"
        )
        links = scratch.table(
            edges.join(sources, "src")
            .join(targets, "dst")
            .select(
                "id",
                pmod(xxhash64("target"), col("own_shards")).alias("shard"),
                "target",
                "shards",
                (damping / col("fan_out")).alias("share"),
            )
        )
        masses = _iterate_until_converged(links, tolerance, scratch).select(
            "id", "mass"
        )
        all_masses = indexed_nodes.join(masses, "id", "left").fillna(
            1.0, subset=["mass"]
        )
        rank = col("mass") / all_masses.agg(F.sum("mass")).scalar()
        return materialize(all_masses.select(*nodes.columns, rank.alias("rank")))


def _iterate_until_converged(
    links: DataFrame, tolerance: float, scratch: Scratch
) -> DataFrame:
    """Return the converged masses of nodes with incoming links. All other nodes have mass 1."""
    spark = links.sparkSession
    link_count, is_sharded = links.agg(count("*"), F.max("shard") > 0).first()
    target_cols = [col("target").alias("id"), col("shards")]
    all_shards = explode(sequence(lit(0), col("shards") - 1))
    mass = (1 + F.sum(col("share") * coalesce("mass", lit(1.0)))).alias("mass")
    # The delta propagates along the same links, so consecutive iterations need not be compared.
    delta = F.sum(col("share") * col("move")).alias("move")

    def run_iteration(masses: DataFrame) -> DataFrame:
        # Unsharded masses are already partitioned by the join key: one shuffle per iteration.
        sources = masses.withColumn("shard", all_shards) if is_sharded else masses
        join_keys = ["id", "shard"] if is_sharded else ["id"]
        inflows = links.join(
            sources.drop("shards").hint("shuffle_hash"), join_keys, "left"
        )
        return inflows.groupBy(*target_cols).agg(mass, delta)

    # Every iteration has the same plan and data size, so adaptive execution only adds latency.
    num_partitions = min(
        get_shuffle_partitions(spark), 2 + link_count // _LINKS_PER_TASK
    )
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    session = create_isolated_session(spark, conf)
    links = session.read.schema(links.schema).parquet(*links.inputFiles())
    checkpoints = Scratch(session, "masses", parent=scratch.folder)
    initial = links.withColumns({"mass": lit(1.0), "move": lit(1.0)})
    masses = initial.groupBy(*target_cols).agg(mass, delta)
    while True:
        for _ in range(_STEPS_PER_BLOCK):
            masses = run_iteration(masses)
        masses = checkpoints.table(masses)
        if masses.filter(col("move") > tolerance).isEmpty():
            return spark.read.schema(masses.schema).parquet(*masses.inputFiles())
