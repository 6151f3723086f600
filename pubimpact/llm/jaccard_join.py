"""Exact Jaccard self-join on word shingles, returning connected components and link counts.

1. Filter out texts with too many unique shingles to reach the similarity threshold.
2. Group the remaining identical texts into equivalence classes.
3. Use the pigeonhole index to select the posting lists that each class must probe.
4. Pack classes that probe the same lists into blocks. Each pair of blocks that share a list is
   verified in a tile, where exact intersections are computed from the words themselves.

No step produces false negatives or materializes a row per document pair. A large group of near
duplicates is first compared with only one of its blocks. Nodes connected by that pass need not be
compared again, so the work stays linear in the group size unless exact link counts are requested.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from pubimpact.llm import batches as arrays
from pubimpact.llm.documents import row_key, replicate_rows, text_or_empty
from pubimpact.llm.links import (
    TILE_SUMMARY_SCHEMA,
    find_connected_components,
    assign_duplicate_components,
    summarize_links,
)
from pubimpact.llm.pigeonhole import (
    SIGNATURE_SCHEMA,
    SizeBands,
    select_cheapest_probes,
    summarize_posting_lists,
)
from pubimpact.llm.shingles import ShingleSets
from pubimpact.llm.stages import StageWriter
from pubimpact.operators.relational import broadcast_if_small, broadcast_or_salted_join
from pubimpact.session import get_shuffle_partitions
from pubimpact.sources.folders import materialize

# Approximate maximum sets per block. Sets larger than `_SHINGLES_PER_SET` count proportionally more.
SETS_PER_BLOCK = 1024
_SHINGLES_PER_SET = 128

# The prefilter counts unique shingles in a fraction of the hash space: the fraction that rules out
# a link, plus this margin so that nearly all texts without a match are detected.
_PREFILTER_MARGIN = 0.08

# Number of shingles per matrix multiplication when computing a tile's intersection sizes.
_SHINGLES_PER_MATMUL = 2048


def find_jaccard_components(
    docs: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    count_links: bool = False,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id`, `row_key` and, with `count_links`, `n_links`.

    A text's shingle set is its distinct n-grams of `shingle_words` words after ASCII lowercasing;
    a shorter text is a single shingle. Rows are linked if their Jaccard similarity is at least
    `percent` percent, and `component_id` is the smallest id in the component. Null texts and texts
    without words have no links. Duplicate rows link to each other. A row with a null id gets its
    component's id, if there is one. Empty input gives empty output. `block_sets` does not affect
    the result.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError(
            "percent must be from 1 to 100, and a shingle at least one word"
        )
    texts = docs.select(col("doc_id").cast("long"), row_key(), text_or_empty())
    with StageWriter(docs.sparkSession, "jaccard") as stages:
        doc_stats = stages.table(
            texts.withColumn("key", unhex(sha2("text", 256)))
            .mapInArrow(
                partial(_compute_shingle_stats, shingle_words, percent),
                "doc_id long, row_key binary, key binary, size long, screened array<long>",
            )
            .withColumn("node", monotonically_increasing_id())
        )
        classes = stages.table(
            _group_identical_texts(_prefilter_candidates(doc_stats, percent))
        )
        sets = stages.table(_with_texts(classes, texts))
        bands = SizeBands.for_similarity(percent)
        signature_fn = partial(_compute_signatures, shingle_words, bands)
        signatures = sets.select("node", "text").mapInArrow(
            signature_fn, SIGNATURE_SCHEMA
        )
        posting_lists = stages.table(summarize_posting_lists(signatures))
        lookups = stages.table(select_cheapest_probes(signatures, posting_lists, bands))

        def verify_block_pairs(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
            tiles = _tiles(sets, blocks, pairs, block_sets)
            return tiles.mapInArrow(
                partial(_verify_tiles, shingle_words, percent), TILE_SUMMARY_SCHEMA
            )

        families = lookups.select("node", "size", "family", lit(False).alias("settled"))
        placed, summaries = _assign_blocks(families, block_sets), []
        if (
            not count_links
            and not (large_families := placed.filter(col("shares") > 1)).isEmpty()
        ):
            summaries.append(
                stages.table(
                    verify_block_pairs(
                        large_families,
                        large_families.select(_block_key(lit(0)), "block"),
                    )
                )
            )
            families = stages.table(
                _promote_large_clusters(
                    families,
                    find_connected_components(summaries[0], stages),
                    block_sets,
                )
            )
            placed = _assign_blocks(families, block_sets)
        summaries.append(
            verify_block_pairs(
                placed, _find_candidate_block_pairs(lookups, placed, stages)
            )
        )
        components = assign_duplicate_components(
            classes, reduce(DataFrame.union, summaries), stages
        )
        return materialize(
            broadcast_or_salted_join(
                doc_stats.drop("screened"), components, ["key"], "left"
            ).select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("component_id", "doc_id").alias("component_id"),
                "row_key",
                *[zeroifnull("n_links").alias("n_links")] * count_links,
            )
        )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Keep one full row for each distinct document whose `doc_id` equals its `component_id`."""
    components = find_jaccard_components(docs, percent, shingle_words)
    representatives = components.filter(col("doc_id").eqNullSafe(col("component_id")))
    return replicate_rows(
        docs, representatives.select("row_key", lit(1).alias("copies")).distinct()
    )


def _prefilter_candidates(doc_stats: DataFrame, percent: int) -> DataFrame:
    """Keep the rows that could share at least `percent` percent of their shingles with others."""
    unique_shingle_counts = (
        doc_stats.select("node", explode("screened").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("owners"))
        .filter(col("owners") == 1)
        .groupBy("node")
        .count()
    )
    size = col("size")
    is_candidate = (size > 0) & (100 * (size - zeroifnull("count")) >= percent * size)
    return (
        doc_stats.drop("screened")
        .join(unique_shingle_counts, "node", "left")
        .filter(is_candidate)
    )


def _group_identical_texts(candidates: DataFrame) -> DataFrame:
    """Return one row per distinct text, with its number of `copies` and a representative `row_key`."""
    min_aggs = [F.min(name).alias(name) for name in ("node", "size", "row_key")]
    first_id = F.min("doc_id").alias("first_id")
    copies = count("*").alias("copies")
    return candidates.groupBy("key").agg(*min_aggs, first_id, copies)


def _with_texts(classes: DataFrame, texts: DataFrame) -> DataFrame:
    broadcast_classes = broadcast_if_small(classes)
    joined = texts.join(
        classes if broadcast_classes is None else broadcast_classes, "row_key"
    )
    return joined.select("node", "copies", "size", "text").dropDuplicates(["node"])


def _block_load() -> Column:
    """Return an aggregate for the block capacity a group uses: its size-weighted set count."""
    return F.sum(greatest(col("size") / _SHINGLES_PER_SET, lit(1.0)))


def _block_key(block_index: Column) -> Column:
    """Build a block key. Load is the first field, so blocks with higher load compare greater."""
    block_hash = xxhash64("family", "settled", block_index.cast("long")).alias("name")
    return struct(ceil(col("load") / col("shares")).alias("load"), block_hash)


def _assign_blocks(families: DataFrame, block_sets: int) -> DataFrame:
    """Hash-partition each `family` into blocks, adding the block count `shares` and key `block`."""
    family_keys = ["family", "settled"]
    with_load = broadcast_or_salted_join(
        families,
        families.groupBy(family_keys).agg(_block_load().alias("load")),
        family_keys,
    )
    with_block_count = with_load.withColumn("shares", ceil(col("load") / block_sets))
    return with_block_count.withColumn(
        "block", _block_key(pmod(xxhash64("node"), "shares"))
    )


def _promote_large_clusters(
    families: DataFrame, clusters: DataFrame, block_sets: int
) -> DataFrame:
    """Move each large cluster found so far into its own family and mark it as `settled`."""
    loads = (
        families.join(clusters, "node")
        .groupBy("cluster")
        .agg(_block_load().alias("load"))
    )
    large_clusters = loads.filter(4 * col("load") >= block_sets).select("cluster")
    return families.join(
        broadcast_or_salted_join(clusters, large_clusters, ["cluster"]), "node", "left"
    ).select(
        "node",
        "size",
        coalesce("cluster", "family").alias("family"),
        isnotnull("cluster").alias("settled"),
    )


def _find_candidate_block_pairs(
    lookups: DataFrame, placed: DataFrame, stages: StageWriter
) -> DataFrame:
    """Pair each block that probes a posting list with the blocks indexed in that list.

    Pairs within a `settled` family are skipped, as its nodes are already connected.
    """
    group = when(col("settled"), col("family")).otherwise(-1).alias("group")
    list_aggs = [
        array_distinct(flatten(collect_list(name))).alias(name)
        for name in ("reads", "listed")
    ]
    blocks = lookups.select("node", "reads", "listed").join(placed, "node")
    blocks = stages.table(blocks.groupBy(group, "block").agg(*list_aggs))
    probes = blocks.select("group", "block", explode("reads")).toDF(
        "own", "reader", "list"
    )
    postings = blocks.select("group", "block", explode("listed").alias("list"))
    return (
        probes.join(postings.drop("block").distinct(), "list")
        .filter((col("own") != col("group")) | (col("own") == -1))
        .join(postings, ["list", "group"])
        .select("reader", "block")
    )


def _tiles(
    sets: DataFrame, placed: DataFrame, pairs: DataFrame, block_sets: int
) -> DataFrame:
    """Build the tiles to verify, one row per tile.

    The `sets` column holds the sets of one block, followed from index `split` by those of the
    blocks paired with it. `split` is 0 when a block is compared with itself.

    In each pair, the block with the higher load is the `host` and the other is the `guest`. A
    host's guests are grouped into block-sized bundles, so a large block is not replicated once for
    each of many small ones.
    """
    pairs = pairs.toDF("a", "b").select(greatest("a", "b"), least("a", "b"))
    pairs = pairs.toDF("host", "guest").distinct()
    num_bundles = ceil(
        F.sum("guest.load").over(Window.partitionBy("host")) / block_sets
    )
    is_self_pair = col("host") == col("guest")
    tile_keys = ["host", "bundle"]
    is_host = col("block") == col("host")
    tile_blocks = pairs.withColumn(
        "bundle", when(is_self_pair, -1).otherwise(pmod("guest.name", num_bundles))
    )
    tile_blocks = tile_blocks.select(
        *tile_keys, explode(array("host", "guest")).alias("block")
    ).distinct()

    blocks = sets.join(placed.select("node", "block"), "node").groupBy("block")
    blocks = blocks.agg(collect_list(struct("node", "copies", "text")).alias("sets"))
    host_sets, guest_sets = (
        flatten(collect_list(when(condition, col("sets"))))
        for condition in (is_host, ~is_host)
    )
    split = when(col("bundle") < 0, 0).otherwise(F.size(host_sets))
    return (
        tile_blocks.join(blocks, "block")
        .repartition(get_shuffle_partitions(sets.sparkSession), *tile_keys)
        .groupBy(tile_keys)
        .agg(concat(host_sets, guest_sets).alias("sets"), split.alias("split"))
    )


def _compute_shingle_stats(
    shingle_words: int, percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hash_threshold = min(
        int(2**64 * (1 - percent / 100 + _PREFILTER_MARGIN)), 2**64 - 1
    )
    for batch in arrays.slice_text_batches(batches):
        sets = ShingleSets.of(batch["text"], shingle_words)
        hashes = sets.hashes()
        sampled_indices = np.flatnonzero(hashes < hash_threshold)
        counts = np.diff(
            np.searchsorted(sampled_indices, arrays.sizes_to_offsets(sets.sizes))
        )
        sampled_hashes = arrays.list_array(
            hashes[sampled_indices].view(np.int64), counts
        )
        with_sizes = batch.drop_columns("text").append_column(
            "size", pa.array(sets.sizes)
        )
        yield with_sizes.append_column("screened", sampled_hashes)


def _compute_signatures(
    shingle_words: int, bands: SizeBands, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_text_batches(batches):
        sets = ShingleSets.of(batch["text"], shingle_words)
        hashes = sets.hashes()
        for indexed in (True, False):
            yield bands.signatures(
                batch["node"].to_numpy(), sets.sizes, hashes, indexed
            )


def _verify_tiles(
    shingle_words: int, percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_starts = arrays.sizes_to_offsets(batch["sets"].value_lengths().to_numpy())
        nodes, copies, texts = batch["sets"].flatten().flatten()
        tile_bytes = np.diff(arrays.get_string_buffers(texts)[1][tile_starts])
        splits = batch["split"].to_numpy()
        for first, last in arrays.split_ranges_by_size(tile_bytes, arrays.SLICE_BYTES):
            chunk = slice(tile_starts[first], tile_starts[last])
            sets = ShingleSets.of(texts[chunk], shingle_words)
            shingle_ids, offsets = sets.names(), arrays.sizes_to_offsets(sets.sizes)
            starts = tile_starts[first : last + 1] - chunk.start
            links = [
                start
                + _find_similar_pairs(
                    sets.sizes[start:end],
                    shingle_ids[offsets[start] : offsets[end]],
                    split,
                    percent,
                )
                for start, end, split in zip(starts, starts[1:], splits[first:last])
            ]
            yield summarize_links(
                nodes[chunk].to_numpy(), copies[chunk].to_numpy(), *np.hstack(links)
            )


def _find_similar_pairs(
    sizes: np.ndarray, names: np.ndarray, split: int, percent: int
) -> np.ndarray:
    """Return the index pairs of sets that meet the Jaccard threshold, given shingle ids `names`.

    Sets before `split` are compared with the rest. If `split` is 0, all pairs are compared.
    """
    left = slice(0, split or len(sizes))
    right = slice(split, len(sizes))
    order = np.argsort(names)
    is_run_start = arrays.run_start_mask(names[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_indices = arrays.sizes_to_parent_indices(sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersection = np.zeros((left.stop, right.stop - right.start), np.int64)
    for first_column in range(
        0, columns[-1] + 1 if len(columns) else 0, _SHINGLES_PER_MATMUL
    ):
        chunk = slice(
            *np.searchsorted(
                columns, [first_column, first_column + _SHINGLES_PER_MATMUL]
            )
        )
        incidence = np.zeros(
            (len(sizes), columns[chunk][-1] - first_column + 1), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - first_column] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    union = sizes[left, None] + sizes[right] - intersection
    pairs = np.argwhere(100 * intersection >= percent * union).T + [[0], [split]]
    return pairs[:, pairs[0] < pairs[1]]
