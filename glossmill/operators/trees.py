"""Convert bracketed parse trees to node tables and annotate the nodes.

Trees are processed with window functions over their nodes. There is no recursion or self-join, so
cost is independent of tree depth. Trees are shuffled as bracketed strings into partitions small
enough for a task to sort their nodes in memory; the exploded nodes are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    lag,
    last,
    length,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
    zeroifnull,
)

from glossmill.functions import brackets, text
from glossmill.plans.joins import lookup_join
from glossmill.plans.portions import repartition_by_text_size


def tree_window(key_cols: list[str], *order_cols: Column | str) -> WindowSpec:
    """Return a window over each tree's nodes, ordered by `order_cols`."""
    return Window.partitionBy(*key_cols).orderBy(*order_cols)


def forward_fill(value: Column, window: WindowSpec) -> Column:
    """Return the last non-null `value` up to and including the current row."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return last(value, ignorenulls=True).over(running_window)


def _is_leaf() -> Column:
    return col("word").isNotNull()


def explode_tree_nodes(
    trees: DataFrame, key_cols: list[str], min_partitions: int | None = None
) -> DataFrame:
    """Return one row per node of each well-formed `parse`; `key_cols` must identify a tree.

    Columns: `key_cols`, node_no (preorder, from 1), parent_no and parent_label (null for the root),
    depth, label, word (null unless a leaf) and first_tok. Uses at least `min_partitions` partitions.
    Eagerly writes the unexploded trees to a scratch directory to measure their size.
    """
    node_text = col("piece")
    parsed_nodes = (
        repartition_by_text_size(trees, key_cols, "parse", min_partitions)
        .select(
            *key_cols, posexplode(brackets.split_nodes("parse")).alias("at", "piece")
        )
        .withColumn("label", regexp_extract(node_text, r"^[^\s)]++", 0))
        .select(
            *key_cols,
            (col("at") + 1).alias("node_no"),
            "label",
            when(
                node_text.contains(")"),
                text.strip(
                    substr(substring_index(node_text, ")", 1), length("label") + 1)
                ),
            ).alias("word"),
            brackets.closing_count(node_text).alias("closed"),
        )
    )

    preorder_window = tree_window(key_cols, "node_no")
    preceding_window = preorder_window.rowsBetween(Window.unboundedPreceding, -1)
    with_depth = parsed_nodes.select(
        *key_cols,
        "node_no",
        "label",
        "word",
        (col("node_no") - zeroifnull(F.sum("closed").over(preceding_window)))
        .cast("int")
        .alias("depth"),
        (count("word").over(preceding_window) + 1).cast("int").alias("first_tok"),
        lag(when(~_is_leaf(), col("label"))).over(preorder_window).alias("opened_by"),
    )

    # A first child directly follows its parent. Its siblings are the next nodes at the same depth.
    depth_window = tree_window(key_cols, "depth", "node_no")
    parent_no = when(col("opened_by").isNotNull(), col("node_no") - 1)
    return with_depth.select(
        *key_cols,
        "node_no",
        forward_fill(parent_no, depth_window).alias("parent_no"),
        forward_fill(col("opened_by"), depth_window).alias("parent_label"),
        "depth",
        "label",
        "word",
        "first_tok",
    )


def _mark_first_sibling(
    nodes: DataFrame, key_cols: list[str], order_cols: list[Column], flag_col: str
) -> DataFrame:
    """Flag each node's first child when sorted by `order_cols`. The root is never flagged."""
    prev_parent = lag("parent_no").over(tree_window(key_cols, "parent_no", *order_cols))
    return nodes.withColumn(flag_col, ~col("parent_no").eqNullSafe(prev_parent))


def _propagate_leaf_columns(
    nodes: DataFrame, key_cols: list[str], flag_col: str, leaf_columns: dict[str, str]
) -> DataFrame:
    """Copy columns to each node from the leaf reached by following children with `flag_col` set.

    Flagged children form chains. In preorder, an unflagged node opens a chain and a leaf closes the
    innermost open one, like brackets. A node's leaf is therefore the next leaf with the same number
    of open chains.
    """
    running_window = tree_window(key_cols, "node_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    open_chains = count(when(~col(flag_col), 1)).over(running_window) - (
        col("first_tok") - 1
    )
    leaf_first_window = tree_window(key_cols, "_open_chains", desc("node_no"))
    propagated_cols = {
        output_col: forward_fill(when(_is_leaf(), col(source_col)), leaf_first_window)
        for output_col, source_col in leaf_columns.items()
    }
    return (
        nodes.withColumn("_open_chains", open_chains)
        .withColumns(propagated_cols)
        .drop("_open_chains")
    )


def add_last_token(nodes: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add `last_tok`, the position of the last leaf in each node's subtree."""
    flagged_nodes = _mark_first_sibling(nodes, key_cols, [desc("node_no")], "_is_last")
    return _propagate_leaf_columns(
        flagged_nodes, key_cols, "_is_last", {"last_tok": "first_tok"}
    ).drop("_is_last")


def add_rules(nodes: DataFrame, grammar_rules: DataFrame) -> DataFrame:
    """Add head_rank, from_right and relation by left-joining rules on parent_label and label."""
    rules = grammar_rules.withColumnRenamed("child_label", "label")
    return lookup_join(nodes, rules, ["parent_label", "label"], "left")


def add_heads(ranked_nodes: DataFrame, key_cols: list[str]) -> DataFrame:
    """Add is_head_child, head_tok, head_word and head_pos to nodes with head_rank and from_right.

    The head child has the lowest head_rank, then the smallest label. Ties go to the rightmost child
    if from_right, otherwise the leftmost. If no child is ranked, the first child is the head.
    """
    is_ranked = col("head_rank").isNotNull()
    head_order = [
        asc_nulls_last("head_rank"),
        when(is_ranked, col("label")),
        when(is_ranked & col("from_right"), -col("node_no")).otherwise(col("node_no")),
    ]
    flagged_nodes = _mark_first_sibling(
        ranked_nodes, key_cols, head_order, "is_head_child"
    )
    head_cols = {"head_tok": "first_tok", "head_word": "word", "head_pos": "label"}
    return _propagate_leaf_columns(flagged_nodes, key_cols, "is_head_child", head_cols)


def extract_productions(nodes: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return `key_cols`, parent_no, parent_label and `children` labels for each internal node."""
    children = sort_array(collect_list(struct("node_no", "label")))
    return (
        nodes.filter(col("parent_no").isNotNull())
        .groupBy(*key_cols, "parent_no", "parent_label")
        .agg(children["label"].alias("children"))
    )
