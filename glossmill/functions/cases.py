"""Conditional expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when, zeroifnull


def case_when(cases: Iterable[tuple[Column, Column | str | int]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs.

    Evaluates to the first matching value, or null. Chain `otherwise` to set a default.
    """
    expr = when(lit(False), None)
    for condition, value in cases:
        expr = expr.when(condition, value)
    return expr


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return zeroifnull(try_divide(numerator, denominator))
