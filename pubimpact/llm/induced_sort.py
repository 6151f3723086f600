"""Suffix and LCP array construction by induced sorting with disk-backed priority queues.

A suffix is L-type if the next suffix is smaller, and S-type otherwise. An LMS (leftmost S-type)
suffix is an S-type suffix that follows an L-type one. Given the sorted LMS suffixes, an ascending
pass induces the order of all L-type suffixes, and a descending pass that of all S-type suffixes.
The first round of induction sorts the LMS substrings. Replacing them with their ranks gives a
reduced text of at most half the length, whose suffixes are sorted recursively to order the LMS
suffixes for the second round. Each queue entry stores the length of its longest common prefix
(LCP) with the previous entry, so LCP values are induced along with the order. See Bingmann,
Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).

Suffixes are streamed as blocks of (position, LCP with the previous row) rows. Texts and tables
that exceed the memory limit are memory-mapped and accessed by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

from pubimpact.llm.external import SpillingPriorityQueue, SpillStorage

# A queue key packs the symbol, a seed/induced flag, and an arrival index of this many bits.
_ARRIVAL_BITS = 32
MAX_SYMBOLS = 2**31

# Arrival index of an "early" suffix, which joins its batch without going through the queue.
# It sorts after all other arrival indices.
_EARLY_ARRIVAL = 2**_ARRIVAL_BITS - 1

# Approximate minimum number of batches per pass, which keeps the number of early suffixes low.
_NUM_BATCHES = 128


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, storage: SpillStorage
) -> Iterator[np.ndarray]:
    """Yield all suffixes of `text` in ascending order, with LCP values capped at `max_lcp`.

    Symbols must be less than `alphabet_size`, and the last symbol must be the only 0.
    """
    if len(text) > MAX_SYMBOLS:
        raise ValueError(f"a text of {len(text)} symbols is too long; use more shards")
    lms_positions = storage.gather(_find_lms_positions(text, storage))
    ranks, num_ranks = _rank_lms_substrings(text, alphabet_size, lms_positions, storage)
    if num_ranks < len(ranks):
        reduced_suffixes = sort_suffixes(ranks, num_ranks, max_lcp, storage)
    else:
        reduced_suffixes = _argsort_distinct_ranks(ranks, storage)

    def map_to_original_text(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        # Equal ranks mean equal LMS substrings, so only the first differing pair needs comparing.
        last_index = 0
        for block in blocks:
            indices, lcp = block.T
            prev_indices = _shift_right(indices, last_index)
            last_index = indices[-1]
            known_lcp = lms_positions[indices + lcp] - lms_positions[indices]
            extra_lcp = _compute_lcp(
                text,
                lms_positions[indices + lcp],
                lms_positions[prev_indices + lcp],
                max_lcp - known_lcp,
            )
            yield np.column_stack(
                [lms_positions[indices], np.minimum(known_lcp + extra_lcp, max_lcp)]
            )

    descending = _induce_from_lms(
        text, alphabet_size, map_to_original_text(reduced_suffixes), max_lcp, storage
    )
    yield from _reverse_suffix_order((rows for rows, _ in descending), storage)


def _find_lms_positions(
    text: np.ndarray, storage: SpillStorage
) -> Iterator[np.ndarray]:
    """Yield the LMS positions (local minima) of `text`, including its last position."""
    last_change, last_is_descent = 0, False
    for chunk in storage.blocks(len(text) - 1):
        current = text[chunk]
        following = text[chunk.start + 1 : chunk.stop + 1]
        if len(changes := np.flatnonzero(current != following)):
            is_descent = current[changes] > following[changes]
            changes = changes + chunk.start + 1
            yield _shift_right(changes, last_change)[
                _shift_right(is_descent, last_is_descent) & ~is_descent
            ]
            last_change = changes[-1]
            last_is_descent = is_descent[-1]
    yield np.array([len(text) - 1])


def _rank_lms_substrings(
    text: np.ndarray,
    alphabet_size: int,
    lms_positions: np.ndarray,
    storage: SpillStorage,
) -> tuple[np.ndarray, int]:
    """Return the rank of each LMS substring and the number of distinct ranks."""
    seeds = (
        np.column_stack([lms_positions[chunk]] * 2)
        for chunk in storage.blocks(len(lms_positions))
    )
    ranks = storage.zeros(len(lms_positions), dtype=np.int32)
    max_rank = 0
    last_start, last_length = 0, 0
    s_type_blocks = (
        rows[:, 0][is_induced]
        for rows, is_induced in _induce_from_lms(text, alphabet_size, seeds, 0, storage)
    )
    lms_blocks = (
        starts.compress(text.take(starts - 1) > text.take(starts))
        for starts in s_type_blocks
    )
    sorted_lms = storage.gather(lms_blocks)[::-1]
    for chunk in storage.blocks(len(sorted_lms)):
        starts = sorted_lms[chunk]
        indices = lms_positions.searchsorted(starts)
        lengths = lms_positions[indices + 1] - starts + 1
        limits = np.where(lengths == _shift_right(lengths, last_length), lengths, 0)
        is_new = (
            _compute_lcp(text, starts, _shift_right(starts, last_start), limits)
            < lengths
        )
        ranks[indices] = max_rank + np.cumsum(is_new)
        max_rank = max_rank + int(is_new.sum())
        last_start = starts[-1]
        last_length = lengths[-1]
    return ranks, max_rank + 1


def _argsort_distinct_ranks(
    ranks: np.ndarray, storage: SpillStorage
) -> Iterator[np.ndarray]:
    rows = storage.zeros(len(ranks), 2)
    for chunk in storage.blocks(len(ranks)):
        rows[ranks[chunk], 0] = np.arange(chunk.start, chunk.stop)
    return (rows[chunk] for chunk in storage.blocks(len(ranks)))


def _induce_from_lms(
    text: np.ndarray,
    alphabet_size: int,
    lms_blocks: Iterable[np.ndarray],
    max_lcp: int,
    storage: SpillStorage,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Induce all suffixes in descending order from the LMS suffixes, with an S-type mask."""
    ascending = _run_induction_pass(
        text, alphabet_size, lms_blocks, max_lcp, storage, upwards=True
    )
    l_type_blocks = (
        rows.compress(is_induced | (rows[:, 0] == len(text) - 1), axis=0)
        for rows, is_induced in ascending
    )
    return _run_induction_pass(
        text,
        alphabet_size,
        _reverse_suffix_order(l_type_blocks, storage),
        max_lcp,
        storage,
        upwards=False,
    )


def _run_induction_pass(
    text: np.ndarray,
    alphabet_size: int,
    seeds: Iterable[np.ndarray],
    max_lcp: int,
    storage: SpillStorage,
    upwards: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the `seeds` and the suffixes they induce, in order, with a mask of the induced ones.

    Each symbol has a bucket for induced suffixes followed by a bucket for seeds, both in FIFO
    order. Popping a suffix enqueues the one that starts a position earlier, unless the pass is
    already past that suffix's bucket. Each batch pops as many suffixes as sort ahead of
    everything they enqueue.
    """

    def get_buckets(positions: np.ndarray) -> np.ndarray:
        symbols = text.take(positions).astype(np.int64)
        buckets = 2 * (symbols if upwards else alphabet_size - 1 - symbols)
        buckets[positions < 0] = -1
        return buckets

    queue = SpillingPriorityQueue(storage, len(text))
    num_seeds = 0
    for block in seeds:
        keys = get_buckets(block[:, 0]) + 1 << _ARRIVAL_BITS | np.arange(
            num_seeds, num_seeds + len(block)
        )
        queue.push(np.column_stack([keys, block]))
        num_seeds += len(block)

    lcp_tracker = (
        _LcpTracker(text, alphabet_size, max_lcp, storage) if max_lcp else None
    )
    num_popped = 0
    batch_size = min(len(text) // _NUM_BATCHES + 16, storage.block_rows)
    while queue:
        rows, children = _expand_batch_with_induced(
            queue.peek(batch_size), get_buckets, storage.block_rows
        )
        buckets, target_buckets = rows[:, 0] >> _ARRIVAL_BITS, get_buckets(
            rows[:, 1] - 1
        )
        can_induce = target_buckets >= buckets
        blocking_buckets = np.where(
            can_induce & (children == len(rows)), target_buckets, 2 * alphabet_size
        )
        count = int(
            np.count_nonzero(buckets <= np.minimum.accumulate(blocking_buckets))
        )
        if (
            rows[count - 1, 0]
            == blocking_buckets[:count].min() << _ARRIVAL_BITS | _EARLY_ARRIVAL
        ):
            # Early suffixes in this bucket may have to wait for one that goes through the queue.
            count = int(rows[:, 0].searchsorted(rows[count - 1, 0]))
        rows, buckets = rows[:count], buckets[:count]
        queue.drop_through(rows[-1, 0])

        keys = np.sort(
            (target_buckets[:count] << _ARRIVAL_BITS | np.arange(count))[
                can_induce[:count]
            ]
        )
        parents = keys & _EARLY_ARRIVAL
        lcp = np.zeros_like(keys)
        if lcp_tracker:
            rows[:, 2] = lcp_tracker.settle(buckets, rows[:, 1], rows[:, 2])
            lcp = lcp_tracker.induce(
                rows[:, 2], num_popped, parents, keys >> _ARRIVAL_BITS
            )
        induced_rows = np.column_stack(
            [keys + num_popped, rows[:, 1].take(parents) - 1, lcp]
        )
        queue.push(induced_rows.compress(children.take(parents) >= count, axis=0))
        yield rows[:, 1:], buckets & 1 == 0
        num_popped += count


def _expand_batch_with_induced(
    rows: np.ndarray, get_buckets: Callable[[np.ndarray], np.ndarray], max_induced: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge into a batch up to about `max_induced` suffixes that it induces into its own buckets.

    Each of these would end a batch if it went through the queue, so with a large alphabet few
    suffixes could be popped at once. Returns the sorted rows and, for each row, the index of the
    row it induces, or the row count if there is none.
    """
    last_bucket = rows[-1, 0] >> _ARRIVAL_BITS
    levels = [rows]
    parents = []
    total = len(rows)
    if last_bucket == rows[0, 0] >> _ARRIVAL_BITS:
        return rows, np.full(total, total)
    while len(level := levels[-1]) and total <= len(rows) + max_induced:
        target_buckets = get_buckets(level[:, 1] - 1)
        early = np.flatnonzero(
            (target_buckets >= level[:, 0] >> _ARRIVAL_BITS)
            & (target_buckets < last_bucket)
        )
        keys = target_buckets[early] << _ARRIVAL_BITS | _EARLY_ARRIVAL
        unknown_lcp = np.full(len(early), -1)
        levels.append(np.column_stack([keys, level[early, 1] - 1, unknown_lcp]))
        parents.append(total - len(level) + early)
        total += len(early)
    children = np.full(total, total)
    if total == len(rows):
        return rows, children

    # Within a bucket, induced suffixes keep their parents' order, so rank them by prefix doubling
    # over their ancestor chains.
    all_rows = np.concatenate(levels)
    parents = np.concatenate(parents)
    chain_nodes = np.concatenate(
        [parents[parents < len(rows)], np.arange(len(rows), total)]
    )
    ancestors = chain_nodes.searchsorted(
        np.concatenate([parents[parents < len(rows)], parents])
    )
    unique_keys, ranks = np.unique(all_rows[chain_nodes, 0], return_inverse=True)
    while len(unique_keys) < len(chain_nodes):
        unique_keys, ranks = np.unique(
            ranks * len(chain_nodes) + ranks[ancestors], return_inverse=True
        )
        ancestors = ancestors[ancestors]
    early = len(rows) + ranks[-len(parents) :].argsort()
    order = np.insert(
        np.arange(len(rows)), rows[:, 0].searchsorted(all_rows[early, 0]), early
    )
    children[parents[early - len(rows)]] = np.flatnonzero(order >= len(rows))
    return all_rows.take(order, axis=0), children.take(order)


class _LcpTracker:
    """Tracks LCP values during one induction pass."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, max_lcp: int, storage: SpillStorage
    ) -> None:
        self._text, self._cap = text, max_lcp
        self._last_lane, self._last_position = -2, 0
        # Per symbol, the number of suffixes popped when one was last induced into its bucket.
        self._entered_at = storage.zeros(alphabet_size)
        # Monotonic stack for range-minimum queries: ranks and values of the LCPs seen so far that
        # are smaller than all later ones.
        self._low_ranks = np.zeros(0, np.int64)
        self._lows = np.zeros(0, np.min_scalar_type(max_lcp))

    def settle(
        self, buckets: np.ndarray, positions: np.ndarray, stored_lcp: np.ndarray
    ) -> np.ndarray:
        """Return the final LCP values for a batch of popped suffixes.

        Stored values are valid within a bucket. Early suffixes and the first suffix of a bucket
        are compared directly with their predecessors.
        """
        prev_buckets = _shift_right(buckets, self._last_lane)
        prev_positions = _shift_right(positions, self._last_position)
        self._last_lane, self._last_position = buckets[-1], positions[-1]
        lcp = np.where(buckets == prev_buckets, stored_lcp, 0)
        if len(unresolved := np.flatnonzero((buckets ^ prev_buckets == 1) | (lcp < 0))):
            limits = np.full(len(unresolved), self._cap)
            lcp[unresolved] = _compute_lcp(
                self._text, positions[unresolved], prev_positions[unresolved], limits
            )
        return lcp

    def induce(
        self, lcp: np.ndarray, num_popped: int, parents: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Return the LCP values of the suffixes induced by `parents`.

        Each is one more than the minimum LCP between its parent and the previous parent that
        induced a suffix into the same bucket.
        """
        values = np.concatenate([self._lows, lcp, [0]]).astype(self._lows.dtype)
        ranks = np.concatenate(
            [self._low_ranks, np.arange(num_popped, num_popped + len(lcp))]
        )
        range_ends = num_popped + parents + 1
        same_bucket = buckets == _shift_right(buckets, -1)
        range_starts = np.where(
            same_bucket, _shift_right(range_ends, 0), self._entered_at[buckets // 2]
        )
        np.maximum.at(self._entered_at, buckets // 2, range_ends)
        bounds = np.column_stack(
            [ranks.searchsorted(range_starts), len(self._lows) + parents + 1]
        )
        range_min = np.minimum.reduceat(values, bounds.ravel())[::2]

        suffix_min = np.minimum.accumulate(values[-2::-1])[::-1]
        keep_mask = np.append(suffix_min[:-1] < suffix_min[1:], True)
        self._low_ranks, self._lows = ranks[keep_mask], suffix_min[keep_mask]
        return np.minimum(range_min.astype(np.int64) + 1, self._cap)


def _compute_lcp(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes at `left` and `right`, capped at `limits`."""
    lengths = np.zeros(len(left), np.int64)
    active, num_compared = np.flatnonzero(limits > 0), 0
    while len(active):
        width = min(num_compared + 3, 3 * len(left) // len(active))
        offsets = np.arange(num_compared, num_compared + width)[:, None]
        matches = np.equal(
            *[text.take(side[active] + offsets, mode="clip") for side in (left, right)]
        )
        run_lengths = np.logical_and.accumulate(matches).sum(axis=0)
        lengths[active] = np.minimum(num_compared + run_lengths, limits[active])
        num_compared += width
        active = active[(run_lengths == width) & (limits[active] > num_compared)]
    return lengths


def _reverse_suffix_order(
    blocks: Iterable[np.ndarray], storage: SpillStorage
) -> Iterator[np.ndarray]:
    """Yield the suffixes in reverse order, each with its LCP with its new predecessor."""
    rows = storage.gather(block.astype(np.int32) for block in blocks)
    last_lcp = 0
    for chunk in storage.blocks(len(rows)):
        positions, lcp = rows[::-1][chunk].astype(np.int64).T
        yield np.column_stack([positions, _shift_right(lcp, last_lcp)])
        last_lcp = lcp[-1]


def _shift_right(values: np.ndarray, fill_value: int | bool) -> np.ndarray:
    """Shift `values` right by one position, putting `fill_value` first."""
    return np.concatenate([[fill_value], values])[:-1]
