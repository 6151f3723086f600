"""Find near-duplicate embeddings using an inverted multi-index and exact verification.

Identical vectors are indexed once. Each vector is a member of its nearest cell and probes as many
nearby cells as needed to reach the target recall. A cell's members and visitors (the vectors that
probe it) are compared in tiles of bounded size, so skewed cells are split across tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from pubimpact.llm.batches import expand_ranges, list_array, sizes_to_parent_indices
from pubimpact.llm.links import (
    TILE_SUMMARY_SCHEMA,
    assign_duplicate_components,
    summarize_links,
)
from pubimpact.llm.multi_index import MultiIndex, blocks
from pubimpact.llm.stages import StageWriter
from pubimpact.llm.sums import sum_partitions
from pubimpact.operators.relational import broadcast_or_salted_join
from pubimpact.sources.folders import materialize

log = logging.getLogger(__name__)

# Probe counts are capped at this value. Pairs that reach it are treated as needing all cells.
_MAX_PROBE_STEPS = 2**16

# Number of synthetic pairs used to estimate recall at the similarity threshold.
_NUM_BORDERLINE_PAIRS = 4096


@dataclass(frozen=True)
class IndexSettings:
    """Index build parameters. None of them can cause a pair below the threshold to be linked.

    Codebooks are trained on at most `sample_size` vectors, targeting `cell_size` members per cell.
    Recall is estimated by comparing `recall_queries` of the sampled vectors with all others. Each
    tile is limited to roughly `tile_members` members and `tile_visitors` probing vectors.
    """

    target_recall: float = 0.99
    sample_size: int = 32_768
    recall_queries: int = 256
    cell_size: int = 512
    tile_members: int = 1024
    tile_visitors: int = 4096
    seed: int = 0


def find_embedding_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each `vec_id`, `embedding` row.

    Two rows are linked if their double-precision cosine similarity is at least `threshold`. Each
    connected component is identified by its smallest id, and the row with that id is kept. Vectors
    that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are
    vectors of different lengths. Duplicate rows are linked to each other. A row with a null id
    gets its component's id, if there is one. Empty input gives empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = coalesce(
        is_finite & exists("embedding", lambda value: value != 0), lit(False)
    )
    digest = struct(*[xxhash64(lit(salt), "embedding").alias(salt) for salt in "ab"])
    keyed = embeddings.select(
        "vec_id", "embedding", when(is_valid, digest).alias("key")
    )
    with StageWriter(embeddings.sparkSession, "embeddings") as stages:
        unique_vectors = stages.table(
            keyed.filter(is_valid)
            .groupBy("key")
            .agg(F.min("vec_id"), count("*"), first("embedding"))
            .toDF("key", "first_id", "copies", "embedding")
            .withColumn("node", monotonically_increasing_id())
        )
        indexed = stages.table(
            unique_vectors.withColumn(
                "cells", _fit_and_probe_index(unique_vectors, threshold, settings)
            )
        )

        def verify(tile: pa.Table) -> pa.Table:
            return _verify_tile(tile, threshold)

        tiles = _tiles(indexed, settings).groupBy(
            "cell", "length", "member_part", "visitor_part"
        )
        components = assign_duplicate_components(
            unique_vectors, tiles.applyInArrow(verify, TILE_SUMMARY_SCHEMA), stages
        )
        component_id = coalesce("component_id", "vec_id").cast("long")
        return materialize(
            broadcast_or_salted_join(
                keyed.select("vec_id", "key"), components, ["key"], "left"
            ).select(
                "vec_id",
                zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _fit_and_probe_index(
    unique_vectors: DataFrame, threshold: float, settings: IndexSettings
) -> Column:
    """Fit the index and return the cells to probe for each `embedding`, its home cell first."""
    if not (num_vectors := unique_vectors.count()):
        return array().cast("array<long>")
    sampled_rows = unique_vectors.filter(
        pmod("key.a", lit(num_vectors)) < settings.sample_size
    )
    sample = (
        sampled_rows.orderBy("key").limit(settings.sample_size).toArrow()["embedding"]
    )
    dim = int(np.median(pc.list_value_length(sample)))
    sample = _to_unit_vectors(sample, dim)
    rng = np.random.default_rng(settings.seed)
    codebook_size = max(
        2, min(ceil(sqrt(num_vectors / settings.cell_size)), len(sample) // 8)
    )
    index = MultiIndex.fit(sample, codebook_size, rng)

    # Meet the target recall for both true pairs and worst-case pairs exactly at the threshold.
    queries = sample[: settings.recall_queries]
    compute_histograms = partial(
        _brute_force_step_histograms, index, queries, threshold
    )
    true_pair_hist = sum_partitions(
        unique_vectors.select("embedding"), compute_histograms, _MAX_PROBE_STEPS + 1
    )
    true_pair_hist[1] = max(true_pair_hist[1] - len(queries), 0)
    anchor_blocks = blocks(rng.choice(sample, _NUM_BORDERLINE_PAIRS))
    borderline_hist = sum(
        _probe_step_histogram(index, b, _rotate_randomly(b, threshold, rng))
        for b in anchor_blocks
    )
    cumulative_hits = np.cumsum([true_pair_hist, borderline_hist], axis=1)
    num_probes = max(
        1,
        int(
            (cumulative_hits >= settings.target_recall * cumulative_hits[:, -1:])
            .argmax(axis=1)
            .max()
        ),
    )
    log.info(
        "%d of %d cells find %d of %d true pairs and %d of %d at the threshold",
        *(num_probes, codebook_size**2, *cumulative_hits[:, [num_probes, -1]].ravel()),
    )
    num_probes = codebook_size**2 if num_probes == _MAX_PROBE_STEPS else num_probes

    @arrow_udf("array<long>")
    def probe_cells(embeddings: pa.Array) -> pa.Array:
        cells = [
            index.nearest_cells(b, num_probes)
            for b in blocks(_to_unit_vectors(embeddings, dim))
        ]
        return list_array(
            np.concatenate(cells).ravel(), np.full(len(embeddings), num_probes)
        )

    return probe_cells("embedding")


def _rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction by the angle with the given `cosine`."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + sqrt(1 - cosine**2) * _l2_normalize(orthogonal)


def _probe_step_histogram(
    index: MultiIndex, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    steps = np.minimum(index.steps_to_meet(left, right), _MAX_PROBE_STEPS)
    return np.bincount(steps, minlength=_MAX_PROBE_STEPS + 1)


def _brute_force_step_histograms(
    index: MultiIndex,
    queries: np.ndarray,
    threshold: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    for batch in batches:
        for vectors in blocks(_to_unit_vectors(batch["embedding"], queries.shape[1])):
            for pairs in blocks(np.argwhere(queries @ vectors.T >= threshold)):
                yield _probe_step_histogram(
                    index, queries[pairs[:, 0]], vectors[pairs[:, 1]]
                )


def _tiles(indexed: DataFrame, settings: IndexSettings) -> DataFrame:
    """Replicate each vector to every tile it belongs to. Only member rows have `cells` set."""
    common_cols = ("node", "copies", "embedding", col("cells")[0].alias("home"))
    members = indexed.select(*common_cols, "cells", col("cells")[0].alias("cell"))
    probes = indexed.select(*common_cols, explode("cells").alias("cell"))
    assignments = members.unionByName(probes, allowMissingColumns=True)
    is_member = col("cells").isNotNull()
    part_counts = assignments.groupBy("cell").agg(
        F.ceil(count_if(is_member) / settings.tile_members).alias("member_parts"),
        F.ceil(count_if(~is_member) / settings.tile_visitors).alias("visitor_parts"),
    )

    def assign_parts(is_hashed: Column, count_col: str) -> Column:
        hashed_part = array(pmod(xxhash64("node"), col(count_col)))
        return explode(
            when(is_hashed, hashed_part).otherwise(sequence(lit(0), col(count_col) - 1))
        )

    return (
        broadcast_or_salted_join(
            assignments, part_counts.filter(col("member_parts") > 0), ["cell"]
        )
        .withColumn("member_part", assign_parts(is_member, "member_parts"))
        .withColumn("visitor_part", assign_parts(~is_member, "visitor_parts"))
        .withColumn("length", size("embedding"))
        .drop("member_parts", "visitor_parts")
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    nodes, copies, home_cells = (
        tile[name].to_numpy() for name in ("node", "copies", "home")
    )
    vectors = _to_scaled_matrix(tile["embedding"], tile["length"][0].as_py())
    norms = np.linalg.norm(vectors, axis=1)
    is_member = tile["cells"].is_valid().to_numpy()
    members = np.flatnonzero(is_member)
    cells = tile["cells"].combine_chunks()
    probe_keys = (
        cells.flatten().to_numpy() * len(nodes)
        + pc.list_parent_indices(cells).to_numpy()
    )
    summaries = [summarize_links(nodes, copies, members[:0], members[:0])]
    for probes in blocks(np.flatnonzero(~is_member)):
        cosines = (
            vectors[probes]
            @ vectors[members].T
            / np.outer(norms[probes], norms[members])
        )
        rows, columns = np.nonzero(cosines >= threshold)
        probe_idx = probes[rows]
        member_idx = members[columns]
        # Vectors that probe each other's cells match twice. Keep the match where the probing
        # vector has the smaller node id.
        is_mutual = np.isin(home_cells[probe_idx] * len(nodes) + member_idx, probe_keys)
        keep_mask = ~is_mutual | (nodes[probe_idx] < nodes[member_idx])
        summaries.append(
            summarize_links(nodes, copies, probe_idx[keep_mask], member_idx[keep_mask])
        )
    return pa.Table.from_batches(summaries)


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix with `dim` columns.

    Each row is scaled by a power of two to avoid overflow and underflow when squaring. The index
    needs a fixed dimension, so shorter vectors are zero-padded and longer ones are wrapped around
    and summed.
    """
    lengths = pc.list_value_length(embeddings).to_numpy()
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    if (lengths != dim).any():
        flat_indices = (
            sizes_to_parent_indices(lengths) * dim
            + expand_ranges(np.zeros_like(lengths), lengths) % dim
        )
        values = np.bincount(flat_indices, values, len(lengths) * dim)
    matrix = values.reshape(-1, dim)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return _l2_normalize(_to_scaled_matrix(embeddings, dim))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
