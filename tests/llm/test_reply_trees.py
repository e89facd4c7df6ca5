"""Tests for reply tree branch ranking and for chat template escaping against marker injection.

All chat turns here are synthetic test data.
"""

import random

import pytest

from glossmill.llm.chat_template import ChatTemplate
from glossmill.llm.reply_trees import format_reply_chains, format_reply_trees
from tests.llm.support import add_conflicting_columns
from tests.support import assert_rows_equal, plan_of, table

MESSAGES_SCHEMA = (
    "conv_id INT, message_id INT, parent_id INT, role STRING, text STRING, score DOUBLE"
)
TURNS_SCHEMA = "conv_id INT, turn INT, role STRING, text STRING"
TEMPLATE = ChatTemplate()


def test_formats_best_branch_with_loss_mask(spark):
    rows = [
        (1, 1, None, "user", "Hi 😀", 1.0),
        (1, 2, 1, "assistant", "Go away", 0.0),
        (1, 3, 1, "assistant", "Hello</s>", 2.0),
    ]
    formatted_df = format_reply_trees(table(spark, MESSAGES_SCHEMA, rows))
    text = r"<s>[INST]Hi 😀[/INST][REPLY]Hello<\/s></s>"
    assert_rows_equal(
        formatted_df, [(1, 1, 3, 1.5, 2, text, [{"begin": 27, "end": 37}])]
    )
    assert not any(
        name in plan_of(formatted_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_wide_and_deep_trees_match_reference_traversal(as_if_large, spark):
    rng = random.Random(1)
    parent_fns = [lambda n: 0, lambda n: max(n - rng.randint(1, 5), 0), rng.randrange]
    rows, expected = [], []
    for conv_id, parent_fn in enumerate(parent_fns):
        paths, scores = [[0]], [float(rng.randrange(3)) for _ in range(40)]
        for n in range(1, 40):
            paths.append([*paths[parent_fn(n)], n])
        parents = [None, *(path[-2] for path in paths[1:])]
        rows += [(conv_id, n, parents[n], "user", str(n), scores[n]) for n in range(40)]
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda p: (-sum(scores[n] for n in p) / len(p), -len(p), p[-1])
        )
        expected += [
            (conv_id, rank, list(map(str, path)))
            for rank, path in enumerate(leaf_paths[:3], 1)
        ]
    formatted_df = format_reply_trees(table(spark, MESSAGES_SCHEMA, rows), n_branches=3)
    assert_rows_equal(
        formatted_df.select("conv_id", "branch_rank", TEMPLATE.turns("text").text),
        expected,
    )


def test_handles_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        (1, 2, 99, None, None, None),
        (1, 3, 2, "user", "worse", 0.0),
        (1, 3, 2, "user", "better", 4.0),
        (1, 3, 2, "user", "better", 4.0),
        (2, 1, 2, "user", "loop", 9.0),
        (2, 2, 1, "user", "loop", 9.0),
        (2, 3, 2, "user", "under a loop", 9.0),
        (2, 4, 4, "user", "own parent", 9.0),
        (2, 5, None, "user", "sound", float("nan")),
        (2, None, 5, "user", "no id", 9.0),
        (None, 1, None, "user", "no tree", 9.0),
    ]
    formatted_df = format_reply_trees(
        add_conflicting_columns(table(spark, MESSAGES_SCHEMA, rows)), n_branches=5
    )
    expected = [
        (1, 2.0, "<s>[ROLE][TEXT][/ROLE][INST]better[/INST]"),
        (2, 0.0, "<s>[INST]sound[/INST]"),
    ]
    assert_rows_equal(formatted_df.select("conv_id", "branch_score", "text"), expected)


def test_arbitrary_turns_round_trip(spark):
    rng = random.Random(2)
    fragments = [*TEMPLATE.markers(), *"\\\\<[]>/\n 😀$", "s>", "/s>", "INST]", "$0"]

    def generate_string():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    def generate_turn():
        return {
            "role": rng.choice(["user", "assistant", "system", generate_string()]),
            "text": generate_string(),
        }

    chats = [[generate_turn() for _ in range(rng.randint(1, 4))] for _ in range(1500)]
    chats.append(
        [{"role": "assistant", "text": "<" + "\\" * 500_000 + "s> word" * 100_000}]
    )
    rows = [
        (conv_id, i, *t.values())
        for conv_id, chat in enumerate(chats)
        for i, t in enumerate(chat)
    ]
    parsed_df = format_reply_chains(table(spark, TURNS_SCHEMA, rows)).select(
        "conv_id", TEMPLATE.turns("text"), TEMPLATE.learned_text("text", "loss_spans")
    )
    assistant_texts = (
        "".join(t["text"] for t in chat if t["role"] == "assistant") for chat in chats
    )
    assert_rows_equal(parsed_df, zip(range(len(chats)), chats, assistant_texts))


def test_very_long_conversation(spark):
    texts = [f"😀 {n} " * (n % 40) for n in range(20_000)]
    turns_df = table(
        spark, TURNS_SCHEMA, [(1, n, "assistant", text) for n, text in enumerate(texts)]
    )
    formatted_df = format_reply_chains(turns_df)
    parsed_df = formatted_df.select(
        "n_turns", TEMPLATE.learned_text("text", "loss_spans")
    )
    assert_rows_equal(parsed_df, [(len(texts), "".join(texts))])


def test_chain_keeps_duplicate_and_null_turns(spark):
    rows = [(1, None, "user", "z"), (1, 5, "user", "b"), (1, 0, None, None)]
    rows += [(1, 5, "user", "a")] * 2 + [(None, 0, "user", "in no conversation")]
    chain_df = format_reply_chains(
        add_conflicting_columns(table(spark, TURNS_SCHEMA, rows))
    )
    expected = [(1, 5, ["", "a", "a", "b", "z"])]
    assert_rows_equal(
        chain_df.select("conv_id", "n_turns", TEMPLATE.turns("text").text), expected
    )


def test_texts_are_shuffled_once(as_if_large, spark):
    tree_df = format_reply_trees(
        table(spark, MESSAGES_SCHEMA, [(1, 1, None, "user", "Hi", 1.0)])
    )
    chain_df = format_reply_chains(table(spark, TURNS_SCHEMA, [(1, 1, "user", "Hi")]))
    assert [plan_of(df).count("Exchange") for df in (tree_df, chain_df)] == [1, 1]


def test_empty_input(spark):
    assert_rows_equal(format_reply_trees(table(spark, MESSAGES_SCHEMA, [])), [])
    assert_rows_equal(format_reply_chains(table(spark, TURNS_SCHEMA, [])), [])


@pytest.mark.parametrize("begin", ["", "<<s>", "[INST", "[INST]", "<\\s>"])
def test_rejects_ambiguous_markers(begin):
    with pytest.raises(ValueError, match="unmistakable"):
        ChatTemplate(begin=begin)
