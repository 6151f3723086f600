"""Compute link counts and connected components from the tiles of a similarity join.

Instead of emitting its matching pairs, a tile emits one row per linked node, with the node's link
count and the root of its component within the tile. This keeps the output linear in size for large
groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from pubimpact.operators.relational import broadcast_or_salted_join
from pubimpact.sources.folders import Scratch

TILE_SUMMARY_SCHEMA = "node long, root long, links long"

# Target number of parent pointers per task, which sets the partition count for merging components.
POINTERS_PER_TASK = 2**18

_POINTER_SCHEMA = "node long, root long, asks boolean, moved boolean"


def summarize_links(
    nodes: np.ndarray, copies: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Summarize the links between indices `left` and `right` of `nodes` as `TILE_SUMMARY_SCHEMA`.

    Each node represents `copies` identical rows, and a link to it counts once per copy.
    """
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    roots = unique_nodes[
        _find_component_roots(len(unique_nodes), inverse[left], inverse[right])[inverse]
    ]
    return pa.record_batch({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def find_connected_components(
    summaries: DataFrame, scratch: Scratch, pointers_per_task: int = POINTERS_PER_TASK
) -> DataFrame:
    """Map each `node` of the materialized `summaries` to its component's minimum node, `cluster`.

    In each iteration, a task receives all parent pointers for a subset of nodes, merges the
    components they connect, and repoints them at the minimum node. One representative per merged
    group sends a query row (`asks`) to the root's task to check whether the root has changed. This
    limits skew: even the root of a huge component receives only one query per task.
    """
    num_partitions = summaries.count() // pointers_per_task + 1
    partition_key = when(col("asks"), col("root")).otherwise(col("node"))
    pointers = (
        summaries.select("node", "root").distinct().withColumn("asks", lit(False))
    )
    while True:
        pointers = scratch.table(
            pointers.repartition(num_partitions, partition_key).mapInArrow(
                _merge_pointers, _POINTER_SCHEMA
            )
        )
        if pointers.filter("moved").isEmpty():
            return pointers.filter(~col("asks")).select(
                "node", col("root").alias("cluster")
            )


def assign_duplicate_components(
    classes: DataFrame, summaries: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return `key`, `n_links` and `component_id` for each class whose rows have at least one link.

    A class is a group of identical rows with a `key`, a `node`, a number of `copies` and a minimum
    id, `first_id`. Rows in a class link to each other. `component_id` is the minimum id in the
    component.
    """
    summaries = scratch.table(summaries)
    link_counts = summaries.groupBy("node").agg(F.sum("links").alias("links"))
    clustered = scratch.table(
        classes.join(link_counts, "node", "left")
        .withColumn("n_links", col("copies") - 1 + zeroifnull("links"))
        .filter(col("n_links") > 0)
        .join(find_connected_components(summaries, scratch), "node", "left")
        .select(
            "key", "first_id", "n_links", coalesce("cluster", "node").alias("cluster")
        )
    )
    component_ids = clustered.groupBy("cluster").agg(
        F.min("first_id").alias("component_id")
    )
    return broadcast_or_salted_join(clustered, component_ids, ["cluster"]).select(
        "key", "n_links", "component_id"
    )


def _merge_pointers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield new pointers for this partition's nodes and any others that changed, then the queries."""
    if not (partition_batches := list(batches)):
        return
    pointers = pa.Table.from_batches(partition_batches)
    endpoints = np.stack([pointers["node"].to_numpy(), pointers["root"].to_numpy()])
    nodes, (sources, targets) = np.unique(endpoints, return_inverse=True)
    roots = _find_component_roots(len(nodes), sources, targets)
    is_local, changed = np.zeros((2, len(nodes)), bool)
    is_local[sources[~pointers["asks"].to_numpy()]] = True
    is_stale = roots[targets] != targets
    changed[sources[is_stale]] = changed[targets[is_stale]] = True
    representatives = np.flatnonzero(is_local)[
        np.unique(roots[is_local], return_index=True)[1]
    ]
    for indices, is_query in (np.flatnonzero(is_local | changed), False), (
        representatives,
        True,
    ):
        columns = (
            nodes[indices],
            nodes[roots[indices]],
            np.full(len(indices), is_query),
            changed[indices],
        )
        yield pa.record_batch(list(columns), ["node", "root", "asks", "moved"])


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum index in each node's component, given edges from `left` to `right`."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
