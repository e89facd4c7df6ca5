"""Column expressions for bracketed parses such as `(S1 (NP (DT a) (NN dog)))`.

A node consists of `(`, a label, either child nodes or bracket-free text, and `)`. The pipe (`|`)
delimits edges in dependency files, so pipes in a parse are always treated as spaces.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    instr,
    lit,
    replace,
    split,
    substr,
    transform,
    trim,
    when,
)

from glossmill.functions import text

# Possessive quantifiers prevent Java's regex engine from recursing once per node.
_NODE_SEQUENCE_PATTERN = r"^\s*+(?:\([^\s()]++(?:\s*+(?=\()|[^()]*+\)[\s)]*+))++\z"
_LEAF_PATTERN = r"\(([^\s()]++)\s*+((?:\s*+[^\s()]++)*+)\s*+\)"


def replace_pipes(parse: Column | str) -> Column:
    """Replace every pipe in the parse with a space."""
    return replace(parse, lit("|"), lit(" "))


def escape_brackets(token: Column | str) -> Column:
    """Escape parentheses in a token or tag as `-LRB-` and `-RRB-`."""
    return replace(replace(token, lit("("), lit("-LRB-")), lit(")"), lit("-RRB-"))


def split_nodes(parse: Column | str) -> Column:
    """Split a parse on opening brackets, returning one substring per node."""
    return split(replace_pipes(substr(parse, instr(parse, "(") + 1)), r"\(")


def closing_count(piece: Column | str) -> Column:
    """Count the closing brackets in a substring of a parse."""
    return text.count_occurrences(piece, ")")


def is_tree(parse: Column | str) -> Column:
    """Check whether the text is a single well-formed tree."""
    root_closed = -1

    def update_depth(depth: Column, num_closed: Column) -> Column:
        # Depth becomes null on an unmatched closing bracket or a node opened after the root closes.
        new_depth = depth + 1 - num_closed
        return when(
            depth != root_closed,
            when(new_depth > 0, new_depth).when(new_depth == 0, root_closed),
        )

    final_state = aggregate(
        transform(split_nodes(parse), closing_count), lit(0), update_depth
    )
    return text.matches(
        replace_pipes(parse), _NODE_SEQUENCE_PATTERN
    ) & final_state.eqNullSafe(root_closed)


def leaf_labels(parse: Column | str) -> Column:
    """Extract a tree's leaf labels (its part-of-speech tags)."""
    return text.find_all(replace_pipes(parse), _LEAF_PATTERN, 1)


def leaf_words(parse: Column | str) -> Column:
    """Extract a tree's leaf words. Words that contained pipes may be empty or contain spaces."""
    return text.find_all(replace_pipes(parse), _LEAF_PATTERN, 2)


def to_leaf_words(tokens: Column | str) -> Column:
    """Normalize tokens to the form returned by `leaf_words`."""
    return transform(tokens, lambda token: trim(replace_pipes(escape_brackets(token))))


def matches_tokens(parse: Column | str, tokens: Column | str) -> Column:
    """Check whether a tree's leaf words exactly match the normalized tokens."""
    return leaf_words(parse) == to_leaf_words(tokens)
