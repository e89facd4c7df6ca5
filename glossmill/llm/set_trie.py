"""A prefix tree of ordered sets for Jaccard similarity search.

Sets with a common prefix share a path, so a search computes the overlap with that prefix only once.
Below a node, the overlap can grow by at most the remaining length of the query set or of the
longest path. A subtree is pruned if this upper bound is too low even for its smallest set.
"""

from collections.abc import Hashable, Iterable, Iterator
from fractions import Fraction

import numpy as np


class _Node:
    """A path-compressed trie node with summary statistics for all sets in its subtree."""

    __slots__ = ("run", "children", "ending", "below", "least_size", "longest_rest")

    def __init__(
        self,
        run: np.ndarray,
        min_size: int,
        subtree_mask: int = 0,
        max_suffix_len: int = 0,
    ) -> None:
        self.run = run
        self.children: dict[int, _Node] = {}
        self.ending: list[tuple[int, int]] = []
        self.below = subtree_mask
        self.least_size = min_size
        self.longest_rest = max_suffix_len

    def forked_after(self, length: int) -> "_Node":
        """Split this node and return a new parent holding the first `length` elements of `run`."""
        prefix, self.run = self.run[:length], self.run[length:]
        parent = _Node(
            prefix, self.least_size, self.below, self.longest_rest + len(self.run)
        )
        parent.children[int(self.run[0])] = self
        return parent


class SetTrie:
    """A trie of non-empty ascending arrays, assigned ids from 0 in insertion order.

    A set's `size` may exceed its array length, since elements known to be unique to that set can
    be omitted. Collections of set ids are represented as integer bitmasks.
    """

    def __init__(self, threshold: Fraction) -> None:
        # Similarity meets the threshold when overlap * gain >= (size + other_size) * cost.
        self._cost = threshold.numerator
        self._gain = threshold.numerator + threshold.denominator
        self._branches: dict[int, _Node] = {}
        self._n_sets = 0
        self.n_visits = 0

    def insert(self, elements: np.ndarray, size: int) -> None:
        """Add a set to the trie."""
        children, suffix = self._branches, elements
        while len(suffix):
            first = int(suffix[0])
            node = children.setdefault(first, _Node(suffix, size))
            compare_len = min(len(suffix), len(node.run))
            mismatches = np.flatnonzero(node.run[:compare_len] != suffix[:compare_len])
            prefix_len = mismatches[0] if len(mismatches) else compare_len
            if prefix_len < len(node.run):
                node = children[first] = node.forked_after(prefix_len)
            children = node.children
            suffix = suffix[prefix_len:]
            node.below |= 1 << self._n_sets
            node.least_size = min(node.least_size, size)
            node.longest_rest = max(node.longest_rest, len(suffix))
        node.ending.append((self._n_sets, size))
        self._n_sets += 1

    def search(
        self, elements: np.ndarray, size: int, candidates: "Wanted"
    ) -> Iterator[int]:
        """Yield the ids of candidate sets whose similarity to the query meets the threshold."""
        stack = [(node, 0) for node in self._branches.values()]
        while stack:
            node, overlap = stack.pop()
            if not node.below & candidates.sets:
                continue
            self.n_visits += 1
            insert_idx = elements.searchsorted(node.run, side="right")
            overlap += int(np.count_nonzero(elements[insert_idx - 1] == node.run))
            max_overlap = overlap + min(
                len(elements) - int(insert_idx[-1]), node.longest_rest
            )
            if max_overlap * self._gain < (size + node.least_size) * self._cost:
                continue
            for set_id, other_size in node.ending:
                is_similar = overlap * self._gain >= (size + other_size) * self._cost
                if is_similar and candidates.sets >> set_id & 1:
                    yield set_id
            stack += [(child, overlap) for child in node.children.values()]


class Wanted:
    """A mutable bitmask of candidate set ids. The caller may clear bits during a search."""

    def __init__(self, sets: int = -1) -> None:
        self.sets = sets


def spanning_links(
    sets: Iterable[tuple[np.ndarray, int, Hashable]], threshold: Fraction
) -> Iterator[tuple[Hashable, Hashable]]:
    """Return a spanning forest of label pairs connecting all similar (elements, size, label) sets.

    Sets with the same label are treated as already connected. Each search skips sets already in
    its component, so a cluster of near-duplicates costs about one path traversal per set.
    """
    trie = SetTrie(threshold)
    labels = []
    parent = {}
    component_masks = {}

    def find_root(label: Hashable) -> Hashable:
        while parent.setdefault(label, label) != label:
            label = parent[label]
        return label

    for set_id, (elements, size, label) in enumerate(sets):
        root = find_root(label)
        component_masks[root] = component_masks.get(root, 0) | 1 << set_id
        candidates = Wanted(~component_masks[root])
        for match_id in trie.search(elements, size, candidates):
            root, other_root = sorted((root, find_root(labels[match_id])))
            parent[other_root] = root
            component_masks[root] |= component_masks.pop(other_root)
            candidates.sets = ~component_masks[root]
        trie.insert(elements, size)
        labels.append(label)
    return ((label, find_root(label)) for label in parent if parent[label] != label)
