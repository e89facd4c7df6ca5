"""Convert reply trees into training conversations using only DataFrame operations.

Ancestors are resolved by pointer doubling with self-joins: a tree of depth n takes log2(n)
iterations, each covering only the messages that have not yet reached their root. This gives the
path length and score of every leaf. The paths of the top-ranked leaves are then expanded by joining
against the same pointers. Only selected paths are built, and the traversal uses ids, not text.
Message text is shuffled once, directly to the task that formats its conversation.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    inline,
    isnull,
    length,
    lit,
    nanvl,
    sort_array,
    stack,
    struct,
    zeroifnull,
)

from glossmill.llm.chat_template import ChatTemplate
from glossmill.llm.tasks import text_or_empty
from glossmill.plans.joins import HotKeys, unsalted_lookup_join, lookup_join
from glossmill.plans.ordering import (
    SortOrder,
    get_first_per_group,
    add_preceding_max,
    get_top_n_per_group,
)
from glossmill.plans.workspace import materialize, materialize_result

_MESSAGE_KEY = ["conv_id", "message_id"]
_BRANCH_COLUMNS = ["conv_id", "branch_rank", "leaf_id", "branch_score"]
_NO_TURN = 2**63 - 1


def _filter_unfinished(hops_df: DataFrame) -> DataFrame:
    return hops_df.filter(col("above").isNotNull())


def _union_finished(levels: list[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union, (hops_df.filter(col("above").isNull()) for hops_df in levels)
    )


def _build_ancestor_levels(edges_df: DataFrame) -> list[DataFrame]:
    """Build one ancestor table per pointer-doubling level.

    Level k maps each message to its ancestor 2**k steps up (`above`), with the message count and
    total score along that path. `above` is null once the path passes the root, and the message is
    then omitted from later levels.
    """
    first_hops_df = edges_df.select(
        *_MESSAGE_KEY, "parent_id", lit(1).cast("long"), "score"
    )
    levels = [
        materialize(first_hops_df.toDF(*_MESSAGE_KEY, "above", "n_turns", "total"))
    ]
    prev_n_unfinished = None
    n_unfinished = _filter_unfinished(levels[-1]).count()
    # If no message reaches a root in an iteration, all remaining messages lead into a cycle.
    while n_unfinished not in (0, prev_n_unfinished):
        latest_hops_df = _union_finished(levels).union(_filter_unfinished(levels[-1]))
        next_hops_df = latest_hops_df.toDF(
            "conv_id", "above", "beyond", "more_turns", "more_total"
        )
        doubled_df = lookup_join(
            _filter_unfinished(levels[-1]), next_hops_df, ["conv_id", "above"], "left"
        ).select(
            *_MESSAGE_KEY,
            col("beyond").alias("above"),
            (col("n_turns") + zeroifnull("more_turns")).alias("n_turns"),
            (col("total") + zeroifnull("more_total")).alias("total"),
        )
        levels.append(materialize(doubled_df))
        prev_n_unfinished = n_unfinished
        n_unfinished = _filter_unfinished(levels[-1]).count()
    return levels


def _best_paths(edges_df: DataFrame, n_branches: int) -> DataFrame:
    """Return the message_id at each `position` of the top branches, starting at 1 for the root."""
    levels = _build_ancestor_levels(edges_df)
    parents_df = (
        levels[0].select("conv_id", col("above").alias("message_id")).distinct()
    )
    leaves_df = unsalted_lookup_join(
        _union_finished(levels), parents_df, _MESSAGE_KEY, "left_anti"
    ).withColumns(
        {"leaf_id": col("message_id"), "branch_score": col("total") / col("n_turns")}
    )
    rank_order = [desc(F.round("branch_score", 9)), desc("n_turns"), "leaf_id"]
    steps_df = get_top_n_per_group(
        leaves_df, ["conv_id"], rank_order, n_branches, "branch_rank"
    ).select(*_BRANCH_COLUMNS, "message_id", col("n_turns").alias("position"))
    for level in reversed(range(len(levels) - 1)):
        hops_df = _filter_unfinished(levels[level]).select(*_MESSAGE_KEY, "above")
        message_and_ancestor = stack(
            lit(2), "message_id", "position", "above", col("position") - 2**level
        )
        steps_df = (
            unsalted_lookup_join(steps_df, hops_df, _MESSAGE_KEY, "left")
            .select(
                *_BRANCH_COLUMNS, message_and_ancestor.alias("message_id", "position")
            )
            .filter(col("position") > 0)
        )
    return steps_df


def _running_aggregate(
    agg_expr: Column, partition_cols: list[str], order_by: SortOrder
) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    return agg_expr.over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _attach_path_steps(
    texts_df: DataFrame, steps_df: DataFrame, order_by: SortOrder
) -> DataFrame:
    """Emit each text row once per matching path step, with its `row_no` within the message.

    A join would shuffle the text by message and then again by conversation. Instead, each
    message's steps are sorted ahead of its text rows and propagated with a window function.
    """
    positions_df = steps_df.select(
        *_MESSAGE_KEY, struct(*_BRANCH_COLUMNS[1:], "position").alias("place")
    )
    steps_first = [isnull("place"), *order_by]
    return (
        texts_df.unionByName(positions_df, allowMissingColumns=True)
        .repartition("conv_id")
        .select(
            *texts_df.columns,
            _running_aggregate(count("text"), _MESSAGE_KEY, steps_first).alias(
                "row_no"
            ),
            _running_aggregate(collect_list("place"), _MESSAGE_KEY, steps_first).alias(
                "places"
            ),
        )
        .filter(col("row_no") > 0)
        .select("conv_id", "role", "text", "row_no", inline("places"))
    )


def _format_branches(turns_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Format `_attach_path_steps` output as one conversation per branch, with no extra shuffle."""
    role = col("role")
    turn = col("turn")
    order_by = ["position", "row_no"]
    turn_end = _running_aggregate(
        F.sum(length(turn)), _BRANCH_COLUMNS[:2], order_by
    ) + len(template.begin)
    sorted_turns = sort_array(collect_list(struct(*order_by, turn, "span")))
    return (
        turns_df.select(
            *_BRANCH_COLUMNS,
            *order_by,
            template.render(role, col("text")).alias("turn"),
            role,
        )
        .withColumn("span", template.loss_span(role, turn_end - length(turn), turn_end))
        .groupBy(*_BRANCH_COLUMNS)
        .agg(count("*").alias("n_turns"), sorted_turns.alias("turns"))
        .select(
            *_BRANCH_COLUMNS,
            "n_turns",
            concat_ws("", lit(template.begin), "turns.turn").alias("text"),
            array_compact("turns.span").alias("loss_spans"),
        )
    )


def _prune_large_trees(
    df: DataFrame, steps_df: DataFrame, dedup_order: SortOrder
) -> DataFrame:
    """Prune trees too large for a single task to one row per message on their selected paths."""
    hot_keys_df = HotKeys(df, "conv_id").salts
    if hot_keys_df is None:
        return df
    large_df, small_df = (
        df.join(broadcast(hot_keys_df), "conv_id", how)
        for how in ("left_semi", "left_anti")
    )
    pruned_df = unsalted_lookup_join(
        get_first_per_group(large_df, _MESSAGE_KEY, dedup_order),
        steps_df,
        _MESSAGE_KEY,
        "left_semi",
    )
    return small_df.unionByName(pruned_df)


def format_reply_trees(
    messages_df: DataFrame, n_branches: int = 1, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the top `n_branches` root-to-leaf paths of each tree as conversations.

    `messages_df` has conv_id, message_id, parent_id, role, text and score. Branches are ranked by
    mean message score, with ties broken by longest path, then smallest leaf_id. Returns conv_id,
    branch_rank (1-based), leaf_id, branch_score, n_turns, text and loss_spans (code point offsets).
    Trees may be arbitrarily wide: for a large tree, only the selected paths go to a single task.

    A null role or text is treated as empty, and a null or NaN score as 0. Text is never truncated.
    Messages with a null or missing parent are roots. Messages with a null conv_id or message_id,
    or whose ancestors lead into a cycle, are dropped. Rows with the same ids are deduplicated,
    keeping the highest score. Other columns are ignored, and empty input produces empty output.
    """
    if n_branches < 1:
        raise ValueError("n_branches must be at least 1.")
    score = zeroifnull(nanvl(col("score").cast("double"), lit(0.0))).alias("score")
    df = messages_df.select(
        *_MESSAGE_KEY, "parent_id", score, text_or_empty("role"), text_or_empty()
    )
    df = df.dropna(subset=_MESSAGE_KEY)
    dedup_order = [desc("score"), "parent_id", "role", "text"]
    edges_df = get_first_per_group(
        df.drop("role", "text"), _MESSAGE_KEY, dedup_order[:2]
    )
    steps_df = materialize_result(
        df.sparkSession, lambda: _best_paths(edges_df, n_branches)
    )
    turns_df = _attach_path_steps(
        _prune_large_trees(df, steps_df, dedup_order), steps_df, dedup_order
    )
    return _format_branches(turns_df.filter(col("row_no") == 1), template)


def format_reply_chains(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows, treating each turn as a reply to the previous one.

    The output schema matches `format_reply_trees`. Every row with a conv_id is a turn, including
    duplicates. `turn` is an integer and may have gaps; nulls sort last, and ties are broken by
    role and text. A null role or text is treated as empty, and text is never truncated. Other
    columns are ignored, and empty input produces empty output.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(_NO_TURN)).alias("message_id")
    df = turns_df.select("conv_id", turn_number, text_or_empty("role"), text_or_empty())
    df = df.dropna(subset=_MESSAGE_KEY)

    def build_paths() -> DataFrame:
        message_id = col("message_id")
        with_parent_df = add_preceding_max(
            df.select(*_MESSAGE_KEY), ["conv_id"], [message_id], message_id, "parent_id"
        )
        edges_df = with_parent_df.filter(~message_id.eqNullSafe(col("parent_id")))
        return _best_paths(edges_df.withColumn("score", lit(0.0)), 1)

    steps_df = materialize_result(df.sparkSession, build_paths)
    return _format_branches(
        _attach_path_steps(df, steps_df, ["role", "text"]), template
    )
