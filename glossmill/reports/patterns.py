"""Syntactic patterns for relation extraction: dependency paths, triples and appositions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    element_at,
    explode,
    expr,
    get,
    inline,
    lead,
    lit,
    lower,
    reverse,
    sequence,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
)

from glossmill.functions import arrays, brackets, text
from glossmill.operators import dependencies, entities
from glossmill.operators import trees as tree_tables
from glossmill.plans.joins import pair_join
from glossmill.plans.portions import repartition_by_size
from glossmill.plans.workspace import materialize
from glossmill.sources.records import SENTENCE_KEY

_SKETCH_MERGERS = 256


def _path_to_root(edges: Column, token: Column) -> Column:
    """Return the edges from a token to the root. The depth of its phrase bounds the path length."""
    start_edge = element_at(edges, token)
    visited = arrays.scan(
        sequence(lit(1), start_edge.depth),
        token,
        lambda tok, _: get(edges, tok - 1).gov_tok,
    )
    return transform(
        F.filter(visited, lambda tok: tok > 0), lambda tok: element_at(edges, tok)
    )


def find_name_pair_paths(
    sentences: DataFrame,
    trees: DataFrame,
    gazetteer: DataFrame,
    grammar_rules: DataFrame,
) -> DataFrame:
    """Return the dependency path between each pair of named entities in a sentence.

    Sentences whose tokens do not match their parse tree are skipped. Each entity's path to the
    root is computed once, and a pair's path consists of the edges the two do not share.
    """
    repartitioned = repartition_by_size(
        sentences.select("sent_id", "words"), SENTENCE_KEY
    )
    tagged = entities.add_entity_tags(repartitioned, SENTENCE_KEY, gazetteer)
    parsed = dependencies.edge_lists(
        dependencies.basic_edges(trees, SENTENCE_KEY, grammar_rules), SENTENCE_KEY
    )

    def build_entity_path(span: Column) -> Column:
        return arrays.bind(
            _path_to_root(col("edges"), span.last_tok),
            lambda path: struct(
                span.last_tok.alias("tok"),
                span.entity_name.alias("name"),
                path.dep_tok.alias("way"),
                path.relation.alias("relations"),
            ),
        )

    name_spans = F.filter(
        entities.tags_to_spans("words", "ner"),
        lambda span: span.entity_type.isin(*entities.NAME_TYPES),
    )
    tokens_match = col("edges.dep_word") == brackets.to_leaf_words("words")
    root_paths = materialize(
        tagged.join(parsed.hint("merge"), "sent_id").select(
            "sent_id",
            explode(when(tokens_match, transform(name_spans, build_entity_path))).alias(
                "a"
            ),
        )
    )

    def steps_to_common_ancestor(entity: Column, other: Column, arrow: str) -> Column:
        relations = F.slice(
            entity.relations, 1, size(array_except(entity.way, other.way))
        )
        return transform(relations, lambda relation: concat(lit(arrow), relation))

    a, b = col("a"), col("b")
    return (
        pair_join(root_paths, root_paths.toDF("sent_id", "b"), SENTENCE_KEY)
        .filter(a.tok < b.tok)
        .withColumn(
            "steps",
            concat(
                steps_to_common_ancestor(a, b, "<"),
                reverse(steps_to_common_ancestor(b, a, ">")),
            ),
        )
        .select(
            "sent_id",
            a.tok.alias("tok_a"),
            b.tok.alias("tok_b"),
            a["name"].alias("name_a"),
            b["name"].alias("name_b"),
            text.join_with_spaces("steps").alias("dep_path"),
            size("steps").alias("n_steps"),
        )
    )


def count_subject_verb_object_triples(edges: DataFrame) -> DataFrame:
    """Count the lower-cased (subject, verb, object) triples of basic dependency edges."""
    verb_key = ["sent_id", "gov_tok", "verb_word"]
    arguments = materialize(
        edges.filter(
            col("gov_pos").startswith("VB") & col("relation").isin("nsubj", "dobj")
        )
        .withColumn("verb_word", lower("gov_word"))
        .groupBy(*verb_key, "relation", lower("dep_word").alias("word"))
        .count()
    )

    def select_arguments(relation: str, role: str) -> DataFrame:
        filtered = arguments.filter(col("relation") == relation).select(
            *verb_key, "word", "count"
        )
        return filtered.toDF(*verb_key, f"{role}_word", f"n_{role}s")

    return (
        pair_join(
            select_arguments("nsubj", "subject"),
            select_arguments("dobj", "object"),
            verb_key,
        )
        .groupBy("subject_word", "verb_word", "object_word")
        .agg(
            F.sum(col("n_subjects") * col("n_objects")).alias("n_occurrences"),
            count_distinct("sent_id").alias("n_sentences"),
            F.min("sent_id").alias("first_sent_id"),
        )
    )


def find_frequent_dependencies(
    edges: DataFrame, min_share: float = 0.0002
) -> DataFrame:
    """Find (gov_word, relation, dep_word) triples making up at least `min_share` of all word pairs.

    A single pass builds a fixed-size frequent-items sketch per task, and only the sketches are
    shuffled. There are no false negatives. approx_count never underestimates, and overestimates by
    less than half of `min_share` of all pairs; it is exact as long as the triples fit the sketch.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(8 / min_share)
    # "(" is a safe delimiter because words in a parse tree never contain brackets.
    triple = concat_ws("(", lower("gov_word"), lower("dep_word"), "relation")
    top_items = expr(f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k})")
    parts = split("item", r"\(", 3)
    return (
        edges.filter(~col("relation").isin(dependencies.ROOT, "punct"))
        .select(
            triple.alias("triple"),
            (spark_partition_id() % _SKETCH_MERGERS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(triple, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("n_pairs"),
        )
        .groupBy(lit("all"))
        .agg(top_items.alias("found"), F.sum("n_pairs").alias("n_pairs"))
        .select(inline("found"), "n_pairs")
        .filter(col("count") / col("n_pairs") >= min_share)
        .select(parts[0], parts[2], parts[1], "count")
        .toDF("gov_word", "relation", "dep_word", "approx_count")
    )


def extract_appositions(trees: DataFrame) -> DataFrame:
    """Extract each `NP , NP` within an NP where a description follows a name: `Ada, the pilot`."""
    trees_with_comma = materialize(
        trees.filter(col("parse").contains("(,")).select("sent_id", "parse")
    )
    nodes = tree_tables.add_last_token(
        tree_tables.explode_tree_nodes(trees_with_comma, SENTENCE_KEY), SENTENCE_KEY
    )
    sibling_window = tree_tables.tree_window([*SENTENCE_KEY, "parent_no"], "node_no")
    node = struct("node_no", "label", "first_tok", "last_tok")
    candidates = (
        nodes.filter(col("parent_label") == "NP")
        .select(
            "sent_id",
            node.alias("entity"),
            lead("label").over(sibling_window).alias("between"),
            lead(node, 2).over(sibling_window).alias("description"),
        )
        .filter(
            array("entity.label", "between", "description.label")
            == lit(["NP", ",", "NP"])
        )
        .groupBy("sent_id")
        .agg(collect_list(struct("entity", "description")).alias("runs"))
    )

    def build_appositions(leaves: Column) -> Column:
        def is_apposition(candidate: Column) -> Column:
            ends_in_name = element_at(
                leaves.labels, candidate.entity.last_tok
            ).startswith("NNP")
            return ends_in_name & (
                element_at(leaves.labels, candidate.description.first_tok) == "DT"
            )

        def get_phrase_text(phrase: Column) -> Column:
            return text.join_with_spaces(
                arrays.between(leaves.words, phrase.first_tok, phrase.last_tok)
            )

        return transform(
            F.filter("runs", is_apposition),
            lambda candidate: struct(
                candidate.entity.node_no.alias("node_no"),
                get_phrase_text(candidate.entity).alias("entity_name"),
                get_phrase_text(candidate.description).alias("description"),
            ),
        )

    leaves = struct(
        brackets.leaf_labels("parse").alias("labels"),
        brackets.leaf_words("parse").alias("words"),
    )
    return candidates.join(trees_with_comma.hint("merge"), "sent_id").select(
        "sent_id", inline(arrays.bind(leaves, build_appositions))
    )
