"""A pre-token trie in which each node stores the best unigram segmentation of its prefix.

Nodes are stored in arrays in level order. Each node depends only on its ancestors, so scoring is
vectorized for wide levels. Narrow levels, caused by a few very long pre-tokens, are scored one node
at a time.
"""

import math
from collections.abc import Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from glossmill.llm.words import get_bytes_and_offsets

_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21
_WIDE_LEVEL = 48

# The smallest code points encoded as one, two, three and four bytes in UTF-8.
_UTF8_STEPS = np.array([0, 0x80, 0x800, 0x10000])


class Vocabulary:
    """An Aho-Corasick automaton over scored pieces.

    A state represents the longest suffix of the text that is a prefix of some piece.
    `end_scores[bounds[state] : bounds[state + 1]]` holds the piece scores for the suffixes of
    length 1, 2, and so on. Unknown characters score lower than any piece.
    """

    def __init__(self, scores: Mapping[str, float]) -> None:
        unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        prefixes = {piece[: n + 1] for piece in scores for n in range(len(piece))}
        self._tails = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        self._states = {suffix: state for state, suffix in enumerate(self._tails)}
        # This state order also keeps the incoming edge keys sorted, as binary search requires.
        edges = (
            self._states[s[:-1]] << _CODE_POINT_BITS | ord(s[-1])
            for s in self._tails[1:]
        )
        self._edges = np.array([-1, *edges])
        self._fallbacks = np.array(
            [self._state_of(suffix[1:]) for suffix in self._tails]
        )
        self._characters = [ord(piece) for piece in scores if len(piece) == 1]

        def get_suffix_scores(suffix: str) -> list[float]:
            multi_char_scores = (
                scores.get(suffix[-n:], -math.inf) for n in range(2, len(suffix) + 1)
            )
            return [scores.get(suffix[-1:], unknown_score), *multi_char_scores]

        self.end_scores = np.fromiter(
            chain.from_iterable(map(get_suffix_scores, self._tails)), float
        )
        self.bounds = np.cumsum([0, *(max(len(suffix), 1) for suffix in self._tails)])

    def _state_of(self, text: str) -> int:
        while text not in self._states:
            text = text[1:]
        return self._states[text]

    def next_state(self, state: int, character: int) -> int:
        """Return the state reached after consuming one character."""
        return self._state_of(self._tails[state] + chr(character))

    def next_states(self, states: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Vectorized version of `next_state`."""
        new_states = np.zeros_like(states)
        pending = np.arange(len(states))
        while len(pending):
            edges = states << _CODE_POINT_BITS | characters[pending]
            candidates = self._edges.searchsorted(edges, side="right") - 1
            has_edge = self._edges[candidates] == edges
            new_states[pending] = candidates * has_edge
            retry_idx = np.flatnonzero(~has_edge & (states > 0))
            pending = pending[retry_idx]
            states = self._fallbacks[states[retry_idx]]
        return new_states

    def lone_counts(self, characters: np.ndarray) -> np.ndarray:
        """Return each character's token count: one if it is a piece, else one per UTF-8 byte."""
        n_bytes = _UTF8_STEPS.searchsorted(characters, side="right").astype(np.int8)
        return np.where(np.isin(characters, self._characters), 1, n_bytes)


def _front_code(sorted_strings: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Front-code sorted strings by dropping the prefix each shares with its predecessor.

    Returns the remaining characters, their depths and their count per string.
    """
    text = get_bytes_and_offsets(sorted_strings)[0].tobytes().decode()
    characters = np.frombuffer(text.encode("utf-32-le"), "<i4")
    lengths = pc.utf8_length(sorted_strings).to_numpy().astype(np.int32)
    ends = np.cumsum(lengths, dtype=np.int32)
    positions = np.arange(len(text), dtype=np.int32)
    starts = np.repeat(ends - lengths, lengths)
    prev_lengths = np.repeat(np.insert(lengths, 0, 0)[:-1], lengths)
    depths = positions - starts + 1
    is_mismatch = (depths > prev_lengths) | (
        characters != characters[positions - prev_lengths]
    )
    suffix_idx = np.flatnonzero(
        np.maximum.accumulate(np.where(is_mismatch, positions, -1)) >= starts
    )
    return (
        characters[suffix_idx],
        depths[suffix_idx],
        np.diff(suffix_idx.searchsorted(ends), prepend=0),
    )


def _build_trie_levels(
    pre_tokens: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return node characters, node parents, level widths and each pre-token's terminal node."""
    sort_order = pc.sort_indices(pre_tokens).to_numpy()
    characters, depths, suffix_lengths = _front_code(pre_tokens.take(sort_order))
    characters = np.insert(characters, 0, 0)
    depths = np.insert(depths, 0, 0)
    # Nodes start in depth-first order, where the parent is the closest preceding node one level up.
    level_order = np.argsort(depths, kind="stable")
    keys = depths[level_order].astype(np.int64) << 32 | level_order
    parents = keys.searchsorted(keys - 2**32) - 1
    dfs_terminals = np.cumsum(suffix_lengths)
    terminals = np.empty(len(sort_order), np.int64)
    terminals[sort_order] = keys.searchsorted(
        depths[dfs_terminals].astype(np.int64) << 32 | dfs_terminals
    )
    return characters[level_order], parents, np.bincount(depths), terminals


class ScoredTrie:
    """A character trie storing the best segmentation's score and token count at each node.

    Ties are broken in favor of the segmentation with the longest final piece.
    """

    def __init__(self, vocabulary: Vocabulary, pre_tokens: pa.Array) -> None:
        self._vocabulary = vocabulary
        self._characters, self._parents, widths, self._terminals = _build_trie_levels(
            pre_tokens
        )
        self._lone_counts = vocabulary.lone_counts(self._characters)
        self._states, self._counts = np.zeros((2, len(self._parents)), np.int64)
        self._scores = np.zeros(len(self._parents))
        ends = np.cumsum(widths)
        is_wide = widths > _WIDE_LEVEL
        n_scored = 1
        for start, end in zip(
            (ends - widths)[is_wide].tolist(), ends[is_wide].tolist()
        ):
            self._score_each(range(n_scored, start))
            self._score_level(np.arange(start, end))
            n_scored = end
        self._score_each(range(n_scored, len(self._parents)))

    def __len__(self) -> int:
        return len(self._parents) - 1

    def terminals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and token count at each pre-token's terminal node."""
        return self._scores[self._terminals], self._counts[self._terminals]

    def _score_level(self, nodes: np.ndarray) -> None:
        vocabulary = self._vocabulary
        scores = self._scores
        counts = self._counts
        ancestors = self._parents[nodes]
        states = vocabulary.next_states(
            self._states[ancestors], self._characters[nodes]
        )
        piece_idx = vocabulary.bounds[states]
        last_piece_idx = vocabulary.bounds[states + 1] - 1
        self._states[nodes] = states
        scores[nodes] = scores[ancestors] + vocabulary.end_scores[piece_idx]
        counts[nodes] = counts[ancestors] + self._lone_counts[nodes]
        while len(active := np.flatnonzero(piece_idx < last_piece_idx)):
            nodes = nodes[active]
            ancestors = self._parents[ancestors[active]]
            piece_idx = piece_idx[active] + 1
            last_piece_idx = last_piece_idx[active]
            new_scores = scores[ancestors] + vocabulary.end_scores[piece_idx]
            improved = np.flatnonzero(new_scores >= scores[nodes])
            scores[nodes[improved]], counts[nodes[improved]] = (
                new_scores[improved],
                counts[ancestors[improved]] + 1,
            )

    def _score_each(self, nodes: range) -> None:
        vocabulary = self._vocabulary
        # Scalar indexing is much faster on a memoryview than on a NumPy array.
        characters = self._characters.data
        parents = self._parents.data
        states = self._states.data
        scores = self._scores.data
        counts = self._counts.data
        char_token_counts = self._lone_counts.data
        end_scores = vocabulary.end_scores.data
        bounds = vocabulary.bounds.data
        for node in nodes:
            ancestor = parents[node]
            state = states[node] = vocabulary.next_state(
                states[ancestor], characters[node]
            )
            char_score, *multi_char_scores = end_scores[
                bounds[state] : bounds[state + 1]
            ]
            best_score = scores[ancestor] + char_score
            best_count = counts[ancestor] + char_token_counts[node]
            for piece_score in multi_char_scores:
                ancestor = parents[ancestor]
                if scores[ancestor] + piece_score >= best_score:
                    best_score = scores[ancestor] + piece_score
                    best_count = counts[ancestor] + 1
            scores[node], counts[node] = best_score, best_count
