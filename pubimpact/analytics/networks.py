"""Co-authorship, co-citation and citation networks of current records and site articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    size,
    substr,
    try_divide,
    when,
)

from pubimpact.functions import record_fields as fields
from pubimpact.functions.text import title_key
from pubimpact.operators import graphs
from pubimpact.operators.articles import extract_citing_links
from pubimpact.operators.overlaps import find_top_overlaps
from pubimpact.operators.pairs import find_frequent_pairs
from pubimpact.operators.records import current_records
from pubimpact.operators.relational import broadcast_or_salted_join
from pubimpact.sources.folders import Scratch, materialize


def get_record_authors(files: DataFrame) -> DataFrame:
    """Return each current record's `record_id`, `batch_year` and distinct `authors`."""
    records = current_records(files, authors=fields.author_ids())
    return records.select("record_id", "batch_year", "authors")


def _coauthor_edge_weight() -> Column:
    """Return the edge weight a record with n authors adds to each co-author pair: 1 / (n - 1)."""
    return try_divide(lit(1.0), size("authors") - 1)


def find_frequent_coauthors(
    record_authors: DataFrame, min_papers: int = 2
) -> DataFrame:
    """Find author pairs with at least `min_papers` co-authored records, and their edge weight."""
    groups = record_authors.select(
        col("authors").alias("members"),
        _coauthor_edge_weight().alias("tie_weight"),
        col("batch_year").alias("first_batch"),
        col("batch_year").alias("last_batch"),
    )
    aggregations = {"tie_weight": F.sum, "first_batch": F.min, "last_batch": F.max}
    return find_frequent_pairs(groups, min_papers, **aggregations).select(
        col("member_a").alias("auid_a"),
        col("member_b").alias("auid_b"),
        col("shared").alias("joint_papers"),
        *aggregations,
    )


def _get_bibliographies(files: DataFrame) -> DataFrame:
    cited_title_keys = fields.REFERENCES.map(
        lambda ref: title_key(ref[fields.CITED_TITLE].text())
    )
    return current_records(files, members=fields.distinct_texts(cited_title_keys))


def recommend_related_records(files: DataFrame, k: int = 10) -> DataFrame:
    """Return each record's top `k` related records by shared references (bibliographic coupling)."""
    related = find_top_overlaps(
        _get_bibliographies(files).withColumnRenamed("record_id", "id"), k
    )
    return related.select("id", "place", "other", "shared", "other_size").toDF(
        "record_id", "place", "related_id", "shared_works", "related_works"
    )


def count_cocitations(files: DataFrame, min_papers: int = 3) -> DataFrame:
    """Count co-citations for pairs of works (by title key) co-cited at least `min_papers` times."""
    return find_frequent_pairs(_get_bibliographies(files), min_papers).select(
        col("member_a").alias("work_a"),
        col("member_b").alias("work_b"),
        col("shared").alias("cociting_papers"),
        col("groups_a").alias("citing_a"),
        col("groups_b").alias("citing_b"),
    )


def find_author_components(record_authors: DataFrame) -> DataFrame:
    """Find each author's connected component, labelled by its smallest author id, and its size."""
    record_authors = materialize(record_authors.select("authors"))
    # A star graph per record gives the same connectivity as linking every pair of its authors.
    star_edges = record_authors.withColumn("src", array_min("authors")).select(
        "src", explode("authors").alias("dst")
    )
    return _label_clusters(
        graphs.connected_components(star_edges).toDF("auid", "cluster"), "component"
    )


def detect_author_communities(
    record_authors: DataFrame, resolution: float = 1.0
) -> DataFrame:
    """Detect each author's research community, labelled by its smallest author id, and its size.

    A record with n authors adds 1 / (n - 1) to each co-author pair's weight, so very long author
    lists contribute little per pair. The pairs are never generated: an equivalent bipartite graph
    makes each record a node, linked to its authors by edges of n times that weight.
    """
    author_node = concat(lit("a"), "auid")
    record_node = concat(lit("r"), "record_id")
    # A single-author record carries no collaboration signal. It only adds its author as a node.
    is_single_author = col("weight").isNull()
    authorships = record_authors.select(
        "record_id",
        (size("authors") * _coauthor_edge_weight()).alias("weight"),
        explode("authors").alias("auid"),
    )
    edges = materialize(
        authorships.select(
            author_node.alias("src"),
            when(is_single_author, author_node).otherwise(record_node).alias("dst"),
            coalesce("weight", lit(0.0)).alias("weight"),
        )
    )
    clusters = graphs.reassign_members(
        edges, graphs.detect_communities(edges, resolution), resolution
    )
    author_clusters = materialize(
        clusters.select(substr("node", lit(2)).alias("auid"), "cluster")
    )
    return _label_clusters(author_clusters, "community")


def _label_clusters(author_clusters: DataFrame, prefix: str) -> DataFrame:
    labels = author_clusters.groupBy("cluster").agg(
        F.min("auid").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return broadcast_or_salted_join(author_clusters, labels, ["cluster"]).drop(
        "cluster"
    )


def compute_article_pagerank(article_pages: DataFrame) -> DataFrame:
    """Compute the PageRank and citation count of every article and every work that cites one."""
    with Scratch(article_pages.sparkSession, "citations") as scratch:
        articles = scratch.table(
            extract_citing_links(article_pages).withColumn(
                "links", array_remove("links", col("url"))
            )
        )
        edges = articles.select(explode("links").alias("src"), col("url").alias("dst"))
        cited_nodes = articles.select(
            col("url").alias("node"), size("links").alias("cited_by")
        )
        citing_nodes = edges.select(col("src").alias("node"), lit(0).alias("cited_by"))
        nodes = (
            cited_nodes.unionByName(citing_nodes)
            .groupBy("node")
            .agg(F.sum("cited_by").alias("cited_by"))
        )
        return graphs.page_rank(nodes, edges).toDF("url", "cited_by", "rank_score")
