"""Partition-based candidate generation for a Jaccard similarity join.

Sets are grouped into size bands, and each band hashes all tokens into a fixed number of segments.
Two similar sets differ in at most H tokens. A probing set assigns each segment a threshold of 0, 1
or 2 such that the thresholds sum to H + 1. By the pigeonhole principle, some segment then differs
by less than its threshold: it matches exactly or after one deletion. Thresholds are allocated to
the segments with the shortest posting lists, which keeps empty segments and boilerplate from
generating candidates. See Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact
Set Similarity Joins" (2015).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from pubimpact.llm.batches import (
    expand_ranges,
    list_array,
    sizes_to_offsets,
    sizes_to_parent_indices,
    run_start_mask,
    splitmix64,
    rebatch_by_key,
)

# A signature is the hash of one segment of a set, either whole or with one token `deleted`. It is
# computed for the set's own band (where it is `indexed`) or for the band below.
SIGNATURE_SCHEMA = (
    "node long, size int, indexed boolean, segment int, deleted boolean, signature long"
)

_PROBE_SCHEMA = (
    "node long, size int, family long, reads array<long>, listed array<long>"
)

# Only segments indexed with their deletion signatures can take a threshold of 2. Deletions
# outnumber segments three to one. Small sets need all of them to avoid long posting lists; for
# large sets, indexing those of every few segments gives enough choice. Any allocation is exact.
_ALWAYS_DELETED, _DELETED_EVERY = 16, 4


def _count_deletion_segments_before(segment: np.ndarray) -> np.ndarray:
    """Count the segments before `segment` that are indexed with deletion signatures."""
    num_leading = np.minimum(segment, _ALWAYS_DELETED)
    return num_leading - (num_leading - segment) // _DELETED_EVERY


def _has_deletions(segment: np.ndarray) -> np.ndarray:
    return _count_deletion_segments_before(
        segment + 1
    ) > _count_deletion_segments_before(segment)


@dataclass(frozen=True)
class SizeBands:
    """Size bands chosen so that a set's smaller matches are in its own band or the one below."""

    percent: int
    largest: np.ndarray

    @classmethod
    def for_similarity(cls, percent: int) -> SizeBands:
        """Build the bands for a minimum Jaccard similarity of `percent` percent."""
        upper_bounds = [100 // percent]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append((upper_bounds[-1] + 1) * 100 // min(percent, 90))
        return cls(percent, np.array(upper_bounds))

    def probed(self, sizes: np.ndarray, is_own_band: np.ndarray | bool) -> np.ndarray:
        """Return the index of each set's own band if `is_own_band`, else of the band below."""
        return np.searchsorted(self.largest, sizes) - 1 + is_own_band

    def allowance(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the threshold budget: 1 + the max Hamming distance to a smaller match in a band."""
        combined_sizes = sizes + np.minimum(sizes, self.largest[bands])
        return combined_sizes * (100 - self.percent) // (100 + self.percent) + 1

    def segments(self, bands: np.ndarray) -> np.ndarray:
        """Return each band's segment count: the threshold budget of its largest probing set."""
        return self.allowance(self.largest[bands] * 100 // self.percent, bands)

    def spare(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return how many of a band's available threshold units each set can leave unused."""
        num_segments = self.segments(bands)
        return (
            num_segments
            + _count_deletion_segments_before(num_segments)
            - self.allowance(sizes, bands)
        )

    def signatures(
        self, nodes: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, indexed: bool
    ) -> pa.RecordBatch:
        """Build `SIGNATURE_SCHEMA` rows for non-empty sets from their concatenated token hashes."""
        bands = self.probed(sizes, indexed)
        can_match = (bands >= 0) & (100 * self.largest[bands] >= self.percent * sizes)
        tokens = tokens[np.repeat(can_match, sizes)]
        nodes = nodes[can_match]
        sizes = sizes[can_match]
        bands = bands[can_match]
        segment_counts = self.segments(bands)
        set_indices = sizes_to_parent_indices(segment_counts)
        segments = expand_ranges(np.zeros_like(segment_counts), segment_counts)

        # A signature is a sum of token hashes, so deleting a token is a subtraction.
        token_buckets = np.repeat(sizes_to_offsets(segment_counts)[:-1], sizes)
        token_buckets += (tokens >> 1).view(np.int64) % np.repeat(segment_counts, sizes)
        segment_hashes = splitmix64(
            (bands[set_indices] + 1 << 32 | segments).view(np.uint64)
        )
        np.add.at(segment_hashes, token_buckets, tokens)
        has_deletions = _has_deletions(segments)
        token_buckets, tokens = (
            token_buckets[has_deletions[token_buckets]],
            tokens[has_deletions[token_buckets]],
        )
        row_indices = np.concatenate([np.arange(len(segment_hashes)), token_buckets])
        return pa.record_batch(
            {
                "node": nodes[set_indices[row_indices]],
                "size": sizes.astype(np.int32)[set_indices[row_indices]],
                "indexed": np.full(len(row_indices), indexed),
                "segment": segments.astype(np.int32)[row_indices],
                "deleted": np.arange(len(row_indices)) >= len(segment_hashes),
                "signature": np.concatenate(
                    [segment_hashes, segment_hashes[token_buckets] - tokens]
                ).view(np.int64),
            }
        )


def summarize_posting_lists(signatures_df: DataFrame) -> DataFrame:
    """Return the length and minimum node of each repeated signature's two posting lists."""
    indexed = col("indexed")
    deleted = col("deleted")
    agg_exprs = [count("*").alias("count")]
    for name, in_list in {
        "whole": indexed & ~deleted,
        "deletion": indexed & deleted,
    }.items():
        agg_exprs.append(count_if(in_list).alias(f"{name}_count"))
        agg_exprs.append(F.min(when(in_list, col("node"))).alias(f"{name}_first"))
    posting_stats_df = (
        signatures_df.groupBy("signature").agg(*agg_exprs).filter(col("count") > 1)
    )
    return posting_stats_df.filter(col("whole_count") + col("deletion_count") > 0).drop(
        "count"
    )


def select_cheapest_probes(
    signatures_df: DataFrame, posting_stats_df: DataFrame, bands: SizeBands
) -> DataFrame:
    """Choose the lowest-cost posting lists to probe for each `node` with a shared signature.

    `reads` holds the lists the node probes, `listed` the lists it appears in, and `family` the
    minimum ID among the node and those it reads. A list is keyed by its signature, bitwise inverted
    for a deletion list.

    A segment's first threshold unit probes the list of equal segments. Its second also probes the
    deletions that equal the segment and the segments that equal its deletions. A unit's cost is the
    number of other sets in its lists, and the most expensive units are left unused.
    """
    hits_df = signatures_df.join(posting_stats_df.fillna(0), "signature").repartition(
        "node"
    )
    sorted_df = hits_df.sortWithinPartitions("node", "indexed", "segment")
    return sorted_df.mapInArrow(partial(_build_probes, bands), _PROBE_SCHEMA)


def _build_probes(
    bands: SizeBands, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, "node"):
        hits = SimpleNamespace(
            **{name: table[name].to_numpy() for name in table.column_names}
        )
        whole_counts = hits.whole_count - (hits.indexed & ~hits.deleted)
        deletion_counts = np.where(hits.deleted, 0, hits.deletion_count)
        thresholds = _allocate_thresholds(
            bands,
            hits,
            np.where(hits.deleted, 0, whole_counts),
            whole_counts + deletion_counts,
        )
        probe_mask = (
            np.column_stack(
                [
                    whole_counts * (thresholds > hits.deleted),
                    deletion_counts * (thresholds > 1),
                ]
            )
            > 0
        )
        posting_keys = np.column_stack([hits.signature, ~hits.signature])
        indexed_keys = np.where(hits.deleted, ~hits.signature, hits.signature)[
            hits.indexed
        ]
        min_nodes = np.where(
            probe_mask.T, [hits.whole_first, hits.deletion_first], hits.node
        )
        node_starts = np.flatnonzero(run_start_mask(hits.node))
        yield pa.record_batch(
            {
                "node": hits.node[node_starts],
                "size": hits.size[node_starts],
                "family": np.minimum.reduceat(
                    np.minimum(min_nodes.min(axis=0), hits.node), node_starts
                ),
                "reads": list_array(
                    posting_keys[probe_mask],
                    np.add.reduceat(probe_mask.sum(axis=1), node_starts),
                ),
                "listed": list_array(
                    indexed_keys, np.add.reduceat(hits.indexed, node_starts, dtype=int)
                ),
            }
        )


def _allocate_thresholds(
    bands: SizeBands,
    hits: SimpleNamespace,
    cost_at_one: np.ndarray,
    cost_at_two: np.ndarray,
) -> np.ndarray:
    """Return the threshold of each hit's segment, given the hit's cost at thresholds 1 and 2.

    A segment's second unit requires its first, so it includes that cost and is dropped earlier.
    """
    is_segment_start = run_start_mask(hits.node, hits.indexed, hits.segment)
    segment_ids = np.cumsum(is_segment_start) - 1
    sizes = hits.size[is_segment_start].astype(int)
    is_own_band = hits.indexed[is_segment_start]
    has_deletions = _has_deletions(hits.segment[is_segment_start])
    probe_ids = np.cumsum(run_start_mask(hits.node[is_segment_start], is_own_band))
    unit_segments = np.concatenate(
        [np.flatnonzero(has_deletions), np.arange(len(probe_ids))]
    )
    unit_costs = np.append(
        np.bincount(segment_ids, cost_at_two)[has_deletions],
        np.bincount(segment_ids, cost_at_one),
    )
    unit_segments = unit_segments[np.lexsort([-unit_costs, probe_ids[unit_segments]])]
    cost_ranks = np.arange(len(unit_segments)) - probe_ids[unit_segments].searchsorted(
        probe_ids[unit_segments]
    )
    is_selected = (
        cost_ranks
        >= bands.spare(sizes, bands.probed(sizes, is_own_band))[unit_segments]
    )
    return np.bincount(unit_segments[is_selected], minlength=len(probe_ids))[
        segment_ids
    ]
