"""Array expressions that run in near-linear time in the array length.

Sentences can have tens of thousands of tokens, so these helpers avoid recomputing or copying the
whole array for each element.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    concat,
    element_at,
    flatten,
    get,
    least,
    length,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

_SCAN_CHUNK_SIZE = 32


def bind(value: Column | str, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `func`.

    Spark may inline a column's definition into a lambda that uses it, and would then evaluate it
    for every element. A lambda variable is never inlined.
    """
    return transform(array(value), func)[0]


def last(values: Column) -> Column:
    """Return the last element of a non-empty array."""
    return element_at(values, -1)


def between(values: Column, start: Column, end: Column) -> Column:
    """Return the elements from `start` to `end` (1-based, inclusive).

    Avoids `slice`, which copies the whole array when used inside a lambda.
    """
    return transform(
        sequence(start, end), lambda position: element_at(values, position)
    )


def shift(values: Column | str, offset: int) -> Column:
    """Shift a string array left by `offset` positions (right if negative), padding with nulls."""
    padding = array_repeat(lit(None).cast("string"), abs(offset))
    if offset >= 0:
        return F.slice(concat(values, padding), offset + 1, size(values))
    return F.slice(concat(padding, values), 1, size(values))


def map_with_neighbours(
    values: Column | str, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply `func(previous, current, next)` to each element; out-of-bounds neighbours are null."""
    return bind(
        values,
        lambda items: transform(
            items, lambda item, i: func(get(items, i - 1), item, get(items, i + 1))
        ),
    )


def true_positions(flags: Column) -> Column:
    """Return the 1-based positions of the true elements in a boolean array."""
    return array_compact(transform(flags, lambda flag, i: when(flag, i + 1)))


def _map_position_ranges(
    positions: Column, n: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """For each k in 1..`n`, apply `func(start, end)` to k's index range in the sorted `positions`.

    Ranges are 1-based and inclusive, with start > end if k does not occur.
    """

    def compute_cumulative_counts(bounds: Column) -> Column:
        def repeat_until_next_bound(bound: Column, i: Column) -> Column:
            return array_repeat(i, zeroifnull(get(bounds, i + 1) - bound))

        return flatten(transform(bounds, repeat_until_next_bound))

    cumulative_counts = bind(
        concat(lit([0]), sort_array(positions), array(n + 1)), compute_cumulative_counts
    )
    return bind(
        cumulative_counts,
        lambda counts: zip_with(
            F.slice(counts, 1, n),
            F.slice(counts, 2, n),
            lambda prev_end, end: func(prev_end + 1, end),
        ),
    )


def flags_at(positions: Column, n: Column) -> Column:
    """Return a boolean mask of length `n`, true at `positions`; the inverse of `true_positions`."""
    return _map_position_ranges(positions, n, lambda start, end: start <= end)


def group_by_position(items: Column, field: str, n: Column) -> Column:
    """Group structs by the position in `field`, returning one array per position from 1 to `n`."""
    keyed = transform(
        items, lambda item: struct(item[field].alias("at"), item.alias("item"))
    )

    def split_into_groups(sorted_items: Column) -> Column:
        def get_group(start: Column, end: Column) -> Column:
            return when(start <= end, between(sorted_items, start, end)).otherwise(
                array()
            )

        return _map_position_ranges(sorted_items[field], n, get_group)

    return bind(sort_array(keyed)["item"], split_into_groups)


def scan(
    values: Column | str, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan with an INT state, returning `initial` and then one state per element.

    Appending to an array copies it, so states are accumulated in small chunks and flattened once.
    """

    def scan_chunk(items: Column, start: Column, state: Column) -> Column:
        states = aggregate(
            sequence(start, least(start + (_SCAN_CHUNK_SIZE - 1), size(items))),
            array(state),
            lambda acc, position: array_append(
                acc, step(last(acc), element_at(items, position))
            ),
        )
        return F.slice(states, 2, _SCAN_CHUNK_SIZE)

    def scan_all(items: Column) -> Column:
        initial_chunk = array(initial).cast("array<int>")
        chunks = aggregate(
            sequence(lit(1), size(items), lit(_SCAN_CHUNK_SIZE)),
            array(initial_chunk),
            lambda acc, start: array_append(
                acc, scan_chunk(items, start, last(last(acc)))
            ),
        )
        return when(size(items) > 0, flatten(chunks)).otherwise(initial_chunk)

    return bind(values, scan_all)


def piece_offsets(pieces: Column | str) -> Column:
    """Return the start offset of each consecutive substring, followed by the final end offset."""
    return scan(pieces, lit(0), lambda offset, piece: offset + length(piece))
