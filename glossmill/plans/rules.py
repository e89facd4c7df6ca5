"""Rule tables that are compiled into expressions instead of being joined."""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import from_json, lit


def collect_rules(rules: DataFrame, description: str, limit: int = 5_000) -> list[Row]:
    """Collect a table that does not grow with the corpus; raise ValueError above `limit` rows."""
    rows = rules.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more.")
    return rows


def nested_literal(value: dict | list, data_type: str) -> Column:
    """Convert a nested Python value to a column that the optimizer folds into a single literal."""
    return from_json(lit(json.dumps(value)), data_type)
