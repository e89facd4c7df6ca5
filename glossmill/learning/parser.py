"""A PCFG constituency parser: rules are counted with Spark and decoding runs on the executors.

Phrases use parent annotation (Johnson, 1998). Long productions are binarised with first-order
horizontal Markovisation (Klein and Manning, 2003), so unseen productions can still be parsed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_prepend,
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    format_string,
    get,
    greatest,
    inline,
    lit,
    log,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from glossmill.functions import brackets
from glossmill.learning.chart import START_SYMBOL, ChartParser, Rule
from glossmill.operators import trees as tree_tables
from glossmill.plans.rules import collect_rules
from glossmill.plans.totals import add_share
from glossmill.sources.records import SENTENCE_KEY

# The grammar is broadcast. Exceeding this limit raises an error instead of truncating it.
_MAX_RULES = 200_000


def _phrase_symbol(label: Column, parent_label: Column) -> Column:
    """Build a parent-annotated symbol, prefixed with a bracket so it cannot collide with a tag."""
    return concat(lit("("), concat_ws(" ", label, parent_label))


def _count_rules(trees: DataFrame) -> DataFrame:
    """Return the `count` of each unary and binary rule, keyed by (symbol, label, left, right)."""
    nodes = tree_tables.explode_tree_nodes(trees, SENTENCE_KEY)
    is_phrase = col("word").isNull()
    node_symbol = when(
        is_phrase, _phrase_symbol(col("label"), col("parent_label"))
    ).otherwise(col("label"))
    # A phrase appears in its parent's production and in its own, where it sorts first by node_no.
    production_ids = array_compact(
        array(zeroifnull("parent_no"), when(is_phrase, col("node_no")))
    )
    member = struct("node_no", node_symbol.alias("symbol"), "label")
    is_root = col("family") == 0
    symbols = when(is_root, array_prepend("members.symbol", START_SYMBOL)).otherwise(
        col("members.symbol")
    )
    productions = (
        nodes.select(
            "sent_id", explode(production_ids).alias("family"), member.alias("member")
        )
        .groupBy("sent_id", "family")
        .agg(sort_array(collect_list("member")).alias("members"))
        .groupBy(
            symbols.alias("symbols"),
            when(~is_root, col("members")[0].label).alias("label"),
        )
        .count()
    )

    parent = col("symbols")[0]
    n_children = size("symbols") - 1

    def build_rule(i: Column) -> Column:
        def intermediate_symbol(child_index: Column) -> Column:
            return concat_ws(" ", parent, lit("after"), get("symbols", child_index))

        right = when(i + 1 < n_children, intermediate_symbol(i)).otherwise(
            get("symbols", i + 1)
        )
        return struct(
            when(i == 1, parent).otherwise(intermediate_symbol(i - 1)).alias("symbol"),
            when(i == 1, col("label")).alias("label"),
            get("symbols", i).alias("left"),
            right.alias("right"),
        )

    rules = transform(sequence(lit(1), greatest(n_children - 1, lit(1))), build_rule)
    return (
        productions.select("count", inline(rules))
        .groupBy("symbol", "label", "left", "right")
        .agg(F.sum("count").alias("count"))
    )


@dataclass(frozen=True)
class LearnedParser:
    """A probabilistic grammar, stored as a DataFrame with the fields of `Rule`."""

    rules: DataFrame

    @classmethod
    def train(cls, trees: DataFrame) -> "LearnedParser":
        """Estimate an unpruned grammar from rows with sent_id and a well-formed parse."""
        with_probability = add_share(
            _count_rules(trees), "count", ["symbol"], "probability"
        )
        scored = with_probability.withColumn("log_probability", log("probability"))
        return cls(scored.select(*Rule._fields))

    def save(self, folder: str) -> None:
        """Write the grammar into a new folder."""
        self.rules.write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LearnedParser":
        """Read a saved grammar."""
        return cls(spark.read.parquet(folder))

    def parse(self, sentences: DataFrame) -> DataFrame:
        """Add `predicted_parse` to rows whose `words` and `pos` are in tree leaf format.

        Every non-empty sentence gets a tree; `made_by` records how (see `chart.ParseResult`).
        """
        rows = collect_rules(self.rules, "grammar rules", _MAX_RULES)
        grammar = sentences.sparkSession.sparkContext.broadcast(
            [tuple(row) for row in rows]
        )

        @arrow_udf("around ARRAY<STRUCT<before STRING, after STRING>>, made_by STRING")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            chart_parser = ChartParser([Rule(*rule) for rule in grammar.value])
            brackets_type = pa.list_(
                pa.struct({"before": pa.string(), "after": pa.string()})
            )
            result_type = pa.struct({"around": brackets_type, "made_by": pa.string()})
            for batch in batches:
                tag_lists = [tuple(tags or ()) for tags in batch.to_pylist()]
                results = chart_parser.analyse(tag_lists)
                yield pa.array([results.get(tags) for tags in tag_lists], result_type)

        leaves = zip_with(
            "pos", "words", lambda tag, word: format_string("(%s %s)", tag, word)
        )
        tree_parts = zip_with(
            leaves,
            "_found.around",
            lambda leaf, parens: concat(parens.before, leaf, parens.after),
        )
        return sentences.withColumn("_found", decode("pos")).select(
            *sentences.columns,
            array_join(tree_parts, " ").alias("predicted_parse"),
            "_found.made_by",
        )


def add_leaf_columns(trees: DataFrame) -> DataFrame:
    """Add `words` and `pos` columns with each tree's leaf words and leaf labels."""
    return trees.withColumns(
        {"words": brackets.leaf_words("parse"), "pos": brackets.leaf_labels("parse")}
    )


def bracket_scores(parsed: DataFrame) -> DataFrame:
    """Return a single row with the labelled bracket `f1` of predicted_parse against parse."""
    key = [*SENTENCE_KEY, "is_predicted"]
    trees = parsed.select(
        "sent_id",
        posexplode(array("parse", "predicted_parse")).alias("is_predicted", "parse"),
    )
    nodes = tree_tables.add_last_token(tree_tables.explode_tree_nodes(trees, key), key)
    return (
        nodes.filter(col("word").isNull())
        .groupBy("sent_id", "label", "first_tok", "last_tok")
        .agg((F.max("is_predicted") - F.min("is_predicted") + 1).alias("n_trees"))
        .agg(
            try_divide(2 * count_if(col("n_trees") == 2), F.sum("n_trees")).alias("f1")
        )
    )
