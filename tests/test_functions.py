"""Example-based tests for column expressions."""

from itertools import accumulate

from pyspark.sql.functions import col, lit, size, struct, transform

from glossmill.functions import arrays, brackets, chunks, text
from tests.support import table


def evaluate(spark, column_fn, values, data_type="STRING"):
    df = table(spark, f"n INT, value {data_type}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("n", column_fn(col("value"))).collect())
    ]


def test_items_and_item_count_split_on_whitespace(spark):
    cases = {
        "a b": ["a", "b"],
        "a  b\x0c\x0bc ": ["a", "b", "c"],
        " a": ["", "a"],
        "\x0c a": ["", "a"],
        "a\u00a0b": ["a\u00a0b"],
        " ": [],
        "": [],
    }
    assert evaluate(spark, text.items, [*cases, None]) == [*cases.values(), None]
    assert evaluate(spark, text.item_count, cases) == [
        len(items) for items in cases.values()
    ]


def test_name_keys_ignore_case_and_punctuation(spark):
    names = [" D'Arc, JEANNE!", "Öl-2", "..."]
    assert evaluate(spark, text.name_key, names) == ["d arc jeanne", "öl 2", ""]


def test_document_text_normalizes_newlines_and_trims(spark):
    contents = ["\x1a l1\r\nl2\rl3\u00a0\n"]
    assert evaluate(spark, text.document_text, contents) == ["l1\nl2\nl3\u00a0"]


def test_surface_forms_are_escaped_once(spark):
    escaped = evaluate(spark, text.escape_surface, ["A&B\n<C> \"d'"])
    assert escaped == ["A&amp;B &lt;C&gt; &quot;d&apos;"]


def test_scan_returns_all_states_across_chunk_boundaries(spark):
    input_arrays = [list(range(n)) for n in (0, 1, 31, 32, 33, 64, 1000)]

    def running_sums(values):
        return arrays.scan(values, lit(5), lambda acc, x: acc + x)

    expected = [list(accumulate(values, initial=5)) for values in input_arrays]
    assert evaluate(spark, running_sums, input_arrays, "ARRAY<INT>") == expected


def test_flags_at_and_group_by_position(spark):
    input_arrays = [[], [3, 1, 3, 0]]
    flags = evaluate(
        spark,
        lambda positions: arrays.flags_at(positions, lit(3)),
        input_arrays,
        "ARRAY<INT>",
    )
    assert flags == [[False, False, False], [True, False, True]]

    def group_sizes(positions):
        items = transform(positions, lambda position: struct(position.alias("owner")))
        groups = arrays.group_by_position(items, "owner", lit(3))
        return transform(groups, lambda group: size(group))

    assert evaluate(spark, group_sizes, input_arrays, "ARRAY<INT>") == [
        [0, 0, 0],
        [1, 0, 2],
    ]


def test_is_tree_requires_single_well_formed_root(spark):
    deep_tree = "(A " * 5000 + "x" + ")" * 5000
    wide_tree = "(A " + "(B x) " * 20_000 + ")"
    valid_trees = ["(A x)", "(A)", " (A(B x y)|(C |))\n", deep_tree, wide_tree]
    invalid_trees = [
        "",
        "x",
        "(A x",
        "(A x))",
        "(A x)(B y)",
        "( A x)",
        "(|A x)",
        "(A x (B y))",
        "(A (B y) x)",
    ]
    expected = [True] * len(valid_trees) + [False] * len(invalid_trees)
    assert evaluate(spark, brackets.is_tree, valid_trees + invalid_trees) == expected


def test_matches_tokens_handles_brackets_and_pipes(spark):
    parse = lit("(S (-LRB- -LRB-) (SYM a|b) (SYM |))")
    token_lists = [["(", "a|b", "|"], ["(", "a", "b"], ["(", "A|b", "|"]]
    matches = evaluate(
        spark,
        lambda words: brackets.matches_tokens(parse, words),
        token_lists,
        "ARRAY<STRING>",
    )
    assert matches == [True, False, False]


def test_determiner_starts_new_chunk(spark):
    def build_chunk_field(tags):
        return text.join_with_spaces(chunks.chunk_tags(text.items(tags)))

    assert evaluate(
        spark, build_chunk_field, ["DT NN DT VBD .", "MD VB RB TO IN nn", ""]
    ) == [
        "B-NP I-NP B-NP B-VP O",
        "B-VP I-VP B-ADVP B-PP I-PP O",
        "",
    ]
