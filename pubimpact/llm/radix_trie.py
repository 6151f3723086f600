"""A Patricia trie that tracks the count and minimum ID of each byte string."""

from __future__ import annotations

import heapq
import pickle
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import BinaryIO

from pubimpact.llm.spill import open_spill_file

# (key, minimum ID or None if the key has no ID, occurrence count)
Entry = tuple[bytes, int | None, int]

# Estimated Python object overhead per node, excluding the label bytes.
_NODE_BYTES = 400


class _Node:
    """A trie node whose incoming edge is `label`. A key ends here if `count` is positive."""

    __slots__ = ("label", "children", "smallest", "count")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, _Node] = {}
        self.smallest: int | None = None
        self.count = 0

    def add(self, identifier: int | None, count: int) -> None:
        self.count += count
        if self.smallest is None or (
            identifier is not None and identifier < self.smallest
        ):
            self.smallest = identifier


class RadixTrie:
    """A trie that spills its largest subtrees to disk as sorted runs above about `memory_bytes`."""

    def __init__(self, memory_bytes: int) -> None:
        self._room = self._memory_bytes = memory_bytes
        self._root = _Node(b"")
        self._subtree_bytes: Counter[int] = Counter()
        self.spills: list[BinaryIO] = []

    def insert(self, key: bytes, identifier: int | None, count: int = 1) -> None:
        """Record `count` occurrences of `key` whose minimum ID is `identifier`."""
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = _Node(key[depth:])
                self._charge(key[0], len(child.label) + _NODE_BYTES)
            elif not key.startswith(child.label, depth):
                child = _split_edge(
                    child, _common_prefix_length(child.label, key[depth:])
                )
                self._charge(key[0], _NODE_BYTES)
            node.children[key[depth]] = child
            node, depth = child, depth + len(child.label)
        node.add(identifier, count)
        if self._room < 0:
            self._spill()

    def drain(self) -> Iterator[Entry]:
        """Yield one entry per distinct key in sorted order, merging in-memory and spilled runs."""
        runs = [_iter_entries([self._root]), *map(_read_spilled_entries, self.spills)]
        merged = _Node(b"")
        for key, min_id, count in heapq.merge(*runs, key=lambda entry: entry[0]):
            if key != merged.label:
                yield from _iter_entries([merged])
                merged = _Node(key)
            merged.add(min_id, count)
        yield from _iter_entries([merged])

    def _charge(self, first_byte: int, num_bytes: int) -> None:
        self._subtree_bytes[first_byte] += num_bytes
        self._room -= num_bytes

    def _spill(self) -> None:
        subtrees = []
        for first_byte, _ in self._subtree_bytes.most_common():
            subtrees.append(self._root.children.pop(first_byte))
            self._room += self._subtree_bytes.pop(first_byte)
            if 2 * self._room >= self._memory_bytes:
                break
        self.spills.append(open_spill_file())
        for entry in _iter_entries(subtrees):
            pickle.dump(entry, self.spills[-1])


def _common_prefix_length(left: bytes, right: bytes) -> int:
    min_length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:min_length]) ^ int.from_bytes(right[:min_length])
    return min_length - (diff_bits.bit_length() + 7) // 8


def _split_edge(node: _Node, prefix_length: int) -> _Node:
    parent = _Node(node.label[:prefix_length])
    node.label = node.label[prefix_length:]
    parent.children[node.label[0]] = node
    return parent


def _iter_entries(subtrees: Iterable[_Node]) -> Iterator[Entry]:
    def sort_descending(
        prefix: bytes, nodes: Iterable[_Node]
    ) -> list[tuple[bytes, _Node]]:
        return [
            (prefix, node)
            for node in sorted(nodes, key=lambda n: n.label, reverse=True)
        ]

    stack = sort_descending(b"", subtrees)
    while stack:
        prefix, node = stack.pop()
        key = prefix + node.label
        if node.count:
            yield key, node.smallest, node.count
        stack += sort_descending(key, node.children.values())


def _read_spilled_entries(file: BinaryIO) -> Iterator[Entry]:
    with file:
        end = file.tell()
        file.seek(0)
        while file.tell() < end:
            yield pickle.load(file)
