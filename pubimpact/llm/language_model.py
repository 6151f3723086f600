"""Train the attention network on sequences of subword ids and use it to score sequences.

Training is data-parallel: each partition trains a replica on its own sequences, and Spark averages
the replicas' parameters. This repeats for a few phases that together make up one epoch. The
network predicts the class of the next subword; within a class, probability is distributed in
proportion to corpus counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from pubimpact.llm.attention import Adam, AttentionNetwork
from pubimpact.llm.batches import (
    split_ranges_by_size,
    expand_ranges,
    sizes_to_offsets,
    sizes_to_parent_indices,
    get_string_buffers,
)
from pubimpact.llm.subwords import id_type
from pubimpact.llm.sums import sum_partitions

# (percent of sequences, learning rate) for each phase. The first phase is short because replicas
# that diverge far from a random initialization do not average well.
TRAINING_SCHEDULE = ((4, 0.02), (16, 0.01), (40, 0.005), (40, 0.002))

_WINDOWS_PER_BATCH = 256

# Windows are built, and shuffled for training, from this many bytes of ids at a time.
_SLICE_BYTES = 4 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """A network, its `parameters`, and the mappings from subword id to embedding and class.

    The last id is the end-of-sequence token, which also left-pads the start of each sequence.
    """

    network: AttentionNetwork
    parameters: np.ndarray
    embedding_of: np.ndarray
    class_of: np.ndarray
    log_share_of_class: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, network: AttentionNetwork, seed: int = 0
    ) -> LanguageModel:
        """Initialize a model from subword `counts`. Each class is a contiguous range of ids."""
        mass = counts + 0.01
        class_of = _partition_ids_by_mass(mass, network.classes)
        # Frequent subwords get their own embedding; the rest share the last one.
        frequency_rank = np.argsort(np.argsort(-counts, kind="stable"))
        embedding_of = np.minimum(frequency_rank, network.embeddings - 1)
        log_prob_in_class = np.log(mass / np.bincount(class_of, mass)[class_of])
        return cls(
            network,
            network.initial_parameters(seed),
            embedding_of,
            class_of,
            log_prob_in_class,
        )

    def log10_probabilities(self, sequences: pa.Array) -> np.ndarray:
        """Return each sequence's log10 probability. Every token is scored in exactly one window."""
        totals = np.zeros(len(sequences))
        for seq_indices, windows, targets, mask in self.batches(sequences):
            classes = self.class_of.take(targets)
            log_probs = self.network.log_probabilities(
                self.parameters, windows, classes
            )
            log_probs = log_probs + self.log_share_of_class.take(targets)
            np.add.at(totals, seq_indices, np.einsum("ij,ij->i", log_probs, mask))
        return totals / np.log(10)

    def batches(
        self, sequences: pa.Array, rng: np.random.Generator | None = None
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of overlapping windows as (sequence indices, inputs, target ids, mask).

        The mask is true for targets that are not padding. Windows are shuffled if `rng` is given.
        """
        window = self.network.window
        stride = self.network.stride
        eos_id = len(self.class_of) - 1
        data, offsets = get_string_buffers(sequences)
        ids = data.view(id_type(len(self.class_of)))
        offsets = offsets // ids.itemsize
        window_counts = -(-np.diff(offsets) // stride)
        left_padding = window - stride + 1
        # Pad each sequence on both sides so that every window is a contiguous slice.
        padded_offsets = sizes_to_offsets(left_padding + window_counts * stride)
        tokens = np.full(padded_offsets[-1] + window + 1, eos_id, ids.dtype)
        for dest, (first, last) in zip(
            padded_offsets + left_padding, pairwise(offsets)
        ):
            tokens[dest : dest + last - first] = ids[first:last]
        tokens = sliding_window_view(tokens, window + 1)

        seq_indices = sizes_to_parent_indices(window_counts)
        window_offsets = stride * expand_ranges(
            np.zeros_like(window_counts), window_counts
        )
        window_specs = np.column_stack(
            [
                seq_indices,
                padded_offsets[seq_indices] + window_offsets,
                np.diff(offsets)[seq_indices] - window_offsets,
            ]
        )
        if rng:
            window_specs = window_specs.take(rng.permutation(len(window_specs)), axis=0)
        for start in range(0, len(window_specs), _WINDOWS_PER_BATCH):
            batch_seq_indices, window_starts, remaining = window_specs[
                start : start + _WINDOWS_PER_BATCH
            ].T
            windows = tokens[window_starts].astype(np.intp)
            mask = np.arange(stride) < remaining[:, None]
            yield batch_seq_indices, self.embedding_of.take(windows[:, :-1]), windows[
                :, -stride:
            ].copy(), mask


def _partition_ids_by_mass(mass: np.ndarray, num_classes: int) -> np.ndarray:
    """Split ids into non-empty ranges that each take about an equal share of the remaining `mass`."""
    if len(mass) < num_classes:
        raise ValueError(f"{len(mass)} subwords cannot fill {num_classes} classes")
    mass_before, bounds = np.cumsum(mass) - mass, [0]
    for remaining_classes in range(num_classes, 1, -1):
        target_mass = (
            mass_before[bounds[-1]] + mass[bounds[-1] :].sum() / remaining_classes
        )
        boundary = np.searchsorted(mass_before + mass / 2, target_mass)
        bounds.append(
            np.clip(boundary, bounds[-1] + 1, len(mass) - remaining_classes + 1)
        )
    return sizes_to_parent_indices(np.diff([*bounds, len(mass)]))


def train(model: LanguageModel, sequences: DataFrame) -> LanguageModel:
    """Return `model` trained for one epoch on the packed `ids`, or unchanged if there are none."""
    hash_bucket = pmod(xxhash64("ids"), lit(100))
    first_bucket = 0
    for percent, rate in TRAINING_SCHEDULE:
        phase_sequences = sequences.select("ids").filter(
            hash_bucket.between(first_bucket, first_bucket + percent - 1)
        )
        train_fn = partial(_train_replica, model, rate)
        weighted_sum = sum_partitions(
            phase_sequences, train_fn, model.parameters.size + 1
        )
        if total_steps := weighted_sum[-1]:
            model = replace(
                model, parameters=(weighted_sum[:-1] / total_steps).astype(np.float32)
            )
        first_bucket += percent
    return model


def log10_probability(model: LanguageModel, ids: Column) -> Column:
    """Return a column with the log10 probability of the packed `ids` under `model`."""

    @arrow_udf("double")
    def score(sequences: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [*map(model.log10_probabilities, _slice_sequences(sequences))]
            )
        )

    return score(ids)


def _slice_sequences(sequences: pa.Array) -> Iterator[pa.Array]:
    ranges = split_ranges_by_size(pc.binary_length(sequences).to_numpy(), _SLICE_BYTES)
    return (sequences[start:end] for start, end in ranges)


def _train_replica(
    model: LanguageModel, rate: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Train one replica and yield its parameters weighted by step count, with the count appended."""
    optimizer = Adam(model.parameters, rate)
    rng = np.random.default_rng(0)
    for sequences in (
        chunk for batch in batches for chunk in _slice_sequences(batch["ids"])
    ):
        for _, windows, targets, mask in model.batches(sequences, rng):
            classes = model.class_of.take(targets)
            optimizer.step(
                model.network.gradient(optimizer.parameters, windows, classes, mask)
            )
    yield np.append(optimizer.parameters, 1.0) * optimizer.steps
