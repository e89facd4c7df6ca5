"""Viterbi CKY parsing of part-of-speech tag sequences, vectorised with NumPy."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

START_SYMBOL = "(start"
MAX_CHART_TOKENS = 40

# Minimum cost of a unary rule, so that a unary cycle can never improve a score.
_MIN_UNARY_COST = 1e-3
_MAX_CHART_CELLS = 2**21
# In a fragment parse, a leaf outside any phrase is penalised more than a phrase.
_BARE_LEAF_PARTS = 1.5
_ROOT_LABEL = "S1"
_UNKNOWN_TAG = "(unknown"

# Long sentences are preferably split after one of these punctuation tags.
_SPLIT_PUNCTUATION = (".", ",", ":")

Tags = tuple[str, ...]
Brackets = list[dict[str, str]]


class Rule(NamedTuple):
    """A production `symbol -> left [right]`; `label`, if set, is its label in the output tree."""

    symbol: str
    label: str | None
    left: str
    right: str | None
    log_probability: float


class ParseResult(NamedTuple):
    """The brackets `before` and `after` each leaf, and the method that produced them.

    `made_by` is `grammar` for a full derivation. Otherwise phrases are joined under a root node:
    `fragments` if no derivation exists, `pieces` if the sentence was parsed in segments.
    """

    around: Brackets
    made_by: str


def _split_tags(tags: Tags) -> Iterator[Tags]:
    """Split tags into segments of at most `MAX_CHART_TOKENS`, since CKY takes cubic time."""
    begin = 0
    while len(tags) - begin > MAX_CHART_TOKENS:
        ends = range(begin + MAX_CHART_TOKENS, begin + MAX_CHART_TOKENS // 4, -1)
        end = next(
            (end for end in ends if tags[end - 1] in _SPLIT_PUNCTUATION), ends[0]
        )
        yield tags[begin:end]
        begin = end
    yield tags[begin:]


class _RuleTable:
    """Unary or binary rules stored as arrays, sorted so that each symbol's rules are contiguous."""

    def __init__(self, rules: Iterable[Rule], ids: dict[str, int]) -> None:
        rows = sorted(
            (ids[s], ids[a], ids[b or a], score) for s, _, a, b, score in rules
        )
        columns = np.array(rows).reshape(-1, 4).T
        parents, self.left, self.right = columns[:3].astype(int)
        self.score = columns[3].astype(np.float32)
        self._symbols, self._starts = np.unique(parents, return_index=True)
        rule_slices = map(slice, self._starts, [*self._starts[1:], None])
        self.of_symbol = dict(zip(self._symbols, rule_slices))

    def improve(self, cells: np.ndarray, child_scores: np.ndarray) -> bool:
        """Update `cells` in place with each symbol's best score; return whether any improved."""
        if not self.of_symbol:
            return False
        previous = cells[self._symbols]
        best = np.maximum.reduceat(
            child_scores + self.score[:, None, None], self._starts
        )
        cells[self._symbols] = np.maximum(previous, best)
        return bool((best > previous).any())


class ChartParser:
    """A CKY parser for a fixed grammar."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        rule_symbols = (
            (rule.symbol, rule.left, rule.right or START_SYMBOL) for rule in rules
        )
        symbols = {START_SYMBOL, _UNKNOWN_TAG}.union(*rule_symbols)
        self._numbers = {
            symbol: symbol_id for symbol_id, symbol in enumerate(sorted(symbols))
        }
        self._labels = {self._numbers[rule.symbol]: rule.label for rule in rules}
        self._binary = _RuleTable((rule for rule in rules if rule.right), self._numbers)
        self._unary = _RuleTable(
            (rule for rule in rules if not rule.right), self._numbers
        )
        self._unary.score = self._unary.score.clip(max=-_MIN_UNARY_COST)
        roots = {
            self._numbers[rule.left] for rule in rules if rule.symbol == START_SYMBOL
        }
        self._phrases = sorted(
            {symbol for symbol, label in self._labels.items() if label} - roots
        )

    def _fill(self, sentences: list[Tags]) -> np.ndarray:
        """Compute Viterbi scores[symbol, begin, end, sentence] for equal-length sentences."""
        unknown_id = self._numbers[_UNKNOWN_TAG]
        tag_ids = np.array(
            [[self._numbers.get(tag, unknown_id) for tag in tags] for tags in sentences]
        )
        batch_size, n = tag_ids.shape
        scores = np.full(
            (len(self._numbers), n, n + 1, batch_size), -np.inf, dtype=np.float32
        )
        scores[
            tag_ids, np.arange(n), np.arange(n) + 1, np.arange(batch_size)[:, None]
        ] = 0
        for width in range(1, n + 1):
            begins = np.arange(n - width + 1)
            cells = scores[:, begins, begins + width]
            splits = begins + np.arange(1, width)[:, None]
            child_scores = scores[:, begins, splits][self._binary.left]
            child_scores += scores[:, splits, begins + width][self._binary.right]
            self._binary.improve(cells, child_scores.max(axis=1, initial=-np.inf))
            while self._unary.improve(cells, cells[self._unary.left]):
                pass
            scores[:, begins, begins + width] = cells
        return scores

    def _children(
        self, scores: np.ndarray, symbol: int, begin: int, end: int
    ) -> list[tuple]:
        """Return the (symbol, begin, end) of each child in a node's best derivation."""
        binary, unary = self._binary, self._unary
        if end - begin > 1 and (rows := binary.of_symbol.get(symbol)):
            left = binary.left[rows]
            right = binary.right[rows]
            splits = slice(begin + 1, end)
            totals = scores[left, begin, splits] + scores[right, splits, end]
            totals += binary.score[rows, None]
            rule, offset = divmod(totals.argmax(), end - begin - 1)
            if totals[rule, offset] >= scores[symbol, begin, end]:
                return [
                    (left[rule], begin, begin + 1 + offset),
                    (right[rule], begin + 1 + offset, end),
                ]
        rows = unary.of_symbol[symbol]
        rule = (scores[unary.left[rows], begin, end] + unary.score[rows]).argmax()
        return [(unary.left[rows][rule], begin, end)]

    def _fragments(self, scores: np.ndarray) -> list[tuple]:
        """Return the (symbol, begin, end) of each phrase in the best fragment parse.

        Minimises the weighted count of phrases and bare leaves, breaking ties by probability.
        """
        if not self._phrases:
            return []
        phrase_scores = scores[self._phrases]
        best = phrase_scores.max(axis=0)
        phrase = np.take(self._phrases, phrase_scores.argmax(axis=0))
        covers = [(0, 0.0, [])]
        for end in range(1, scores.shape[1] + 1):
            candidates = [
                (
                    n_parts + 1,
                    cost - best[begin, end],
                    [*nodes, (phrase[begin, end], begin, end)],
                )
                for begin, (n_parts, cost, nodes) in enumerate(covers)
                if np.isfinite(best[begin, end])
            ]
            n_parts, cost, nodes = covers[-1]
            covers.append(min([*candidates, (n_parts + _BARE_LEAF_PARTS, cost, nodes)]))
        return covers[-1][2]

    def _read_off(self, scores: np.ndarray, stack: list[tuple]) -> Brackets:
        brackets = [{"before": "", "after": ""} for _ in range(scores.shape[1])]
        while stack:
            symbol, begin, end = stack.pop()
            if symbol not in self._labels:
                continue
            if label := self._labels[symbol]:
                brackets[begin]["before"] += f"({label} "
                brackets[end - 1]["after"] += ")"
            stack.extend(self._children(scores, symbol, begin, end))
        return brackets

    def _charts(self, sentences: set[Tags]) -> Iterator[tuple[Tags, np.ndarray]]:
        for n, group in groupby(sorted(sentences, key=len), len):
            bucket = list(group)
            batch_size = _MAX_CHART_CELLS // (len(self._numbers) * n * n) + 1
            for start in range(0, len(bucket), batch_size):
                batch = bucket[start : start + batch_size]
                yield from zip(batch, np.moveaxis(self._fill(batch), -1, 0))

    def analyse(self, sentences: Iterable[Tags]) -> dict[Tags, ParseResult]:
        """Parse every non-empty sentence and return the results keyed by tag sequence."""
        segments = {tags: list(_split_tags(tags)) for tags in sentences if tags}
        split_segments = {
            seg for segs in segments.values() if len(segs) > 1 for seg in segs
        }
        results, partial_parses = {}, {}
        for seg, scores in self._charts(
            {seg for segs in segments.values() for seg in segs}
        ):
            root = (self._numbers[START_SYMBOL], 0, len(seg))
            if seg in segments and np.isfinite(scores[root]):
                results[seg] = ParseResult(self._read_off(scores, [root]), "grammar")
            if seg in split_segments or seg not in results:
                partial_parses[seg] = self._read_off(scores, self._fragments(scores))
        for tags in segments.keys() - results.keys():
            brackets = [
                dict(leaf) for seg in segments[tags] for leaf in partial_parses[seg]
            ]
            brackets[0]["before"] = f"({_ROOT_LABEL} {brackets[0]['before']}"
            brackets[-1]["after"] += ")"
            results[tags] = ParseResult(
                brackets, "pieces" if len(segments[tags]) > 1 else "fragments"
            )
        return results
