"""Link graph metrics for articles and article pairs.

An article's in-link set contains the articles that link to it. Set sizes are heavily skewed, so
these sets are never collected into arrays or self-joined in full.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, greatest, least, lit, log, when

from glossmill.linking.encyclopedia import Encyclopedia
from glossmill.linking.scoring import quantize_score
from glossmill.plans.joins import lookup_join, pair_join
from glossmill.plans.ordering import add_row_number
from glossmill.plans.workspace import materialize

_PAIR_KEY = ["title_a", "title_b"]
_STEPS_PER_PLAN = 4


def _degrees(edges: DataFrame, endpoint_col: str, output_col: str) -> DataFrame:
    return edges.groupBy(endpoint_col).agg(count("*").alias(output_col))


def _add_shared_count(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add n_shared to materialized pairs with n_a and n_b, probing from the smaller in-link set."""
    a_is_smaller = col("n_a") <= col("n_b")
    probes = pairs.select(
        *_PAIR_KEY,
        when(a_is_smaller, col("title_a")).otherwise(col("title_b")).alias("to_title"),
        when(a_is_smaller, col("title_b")).otherwise(col("title_a")).alias("larger"),
    )
    links = edges.select("from_title", "to_title")
    shared_counts = (
        pair_join(links, probes, ["to_title"])
        .join(links.toDF("from_title", "larger"), ["from_title", "larger"], "left_semi")
        .groupBy(*_PAIR_KEY)
        .agg(count("*").alias("n_shared"))
    )
    return pairs.join(shared_counts, _PAIR_KEY, "left").fillna(0, ["n_shared"])


def compute_relatedness(encyclopedia: Encyclopedia) -> DataFrame:
    """Score each pair of linked articles by in-link overlap (Milne and Witten, 2008)."""
    edges = encyclopedia.edges
    pairs = edges.select(
        least("from_title", "to_title").alias("title_a"),
        greatest("from_title", "to_title").alias("title_b"),
    ).distinct()
    for side in "ab":
        in_degrees = _degrees(edges, "to_title", "n").toDF(f"title_{side}", f"n_{side}")
        pairs = lookup_join(pairs, in_degrees, f"title_{side}", "left")
    pair_degrees = materialize(pairs.select(*_PAIR_KEY, "n_a", "n_b").fillna(0))
    distance = log(greatest("n_a", "n_b") / col("n_shared")) / log(
        encyclopedia.n_articles / least("n_a", "n_b")
    )
    score = when(col("n_shared") > 0, greatest(1 - distance, lit(0.0))).otherwise(0.0)
    return _add_shared_count(pair_degrees, edges).withColumn(
        "relatedness", quantize_score(score)
    )


def find_related_articles(
    edges: DataFrame, min_similarity: float = 0.5, min_in_links: int = 3
) -> DataFrame:
    """Find article pairs whose in-link sets have a Jaccard `similarity` >= `min_similarity`.

    Prefix filtering (Xiao et al., 2008) has no false negatives: with each set sorted by ascending
    out-degree, two similar sets must share a member in their prefixes. Hubs such as list pages
    sort last, so they generate no candidate pairs unless they make up most of a set.
    """
    in_degrees = _degrees(edges, "to_title", "n").filter(col("n") >= min_in_links)
    in_links = lookup_join(
        lookup_join(edges.select("from_title", "to_title"), in_degrees, "to_title"),
        _degrees(edges, "from_title", "out_degree"),
        "from_title",
    )
    # `n_left` counts this and all later members; at the first shared member it bounds the overlap.
    epsilon = 1e-9
    prefixes = materialize(
        add_row_number(in_links, ["to_title"], ["out_degree", "from_title"], "place")
        .withColumn("n_left", col("n") - col("place") + 1 + epsilon)
        .filter(col("n_left") >= min_similarity * col("n"))
        .select("from_title", "to_title", "n", "n_left")
    )
    overlap_ratio = min_similarity / (1 + min_similarity)
    short_prefixes = prefixes.filter(col("n_left") >= 2 * overlap_ratio * col("n"))
    candidates = pair_join(
        short_prefixes.toDF("from_title", "title_a", "n_a", "left_a"),
        prefixes.toDF("from_title", "title_b", "n_b", "left_b"),
        ["from_title"],
    ).filter(
        (col("n_a") < col("n_b"))
        | ((col("n_a") == col("n_b")) & (col("title_a") < col("title_b")))
    )
    positional_filter = least("left_a", "left_b") >= overlap_ratio * (
        col("n_a") + col("n_b")
    )
    pairs = materialize(
        candidates.filter(positional_filter).select(*_PAIR_KEY, "n_a", "n_b").distinct()
    )
    similarity = col("n_shared") / (col("n_a") + col("n_b") - col("n_shared"))
    return (
        _add_shared_count(pairs, edges)
        .select(
            least(*_PAIR_KEY).alias("title_a"),
            greatest(*_PAIR_KEY).alias("title_b"),
            "n_shared",
            similarity.alias("similarity"),
        )
        .filter(col("similarity") >= min_similarity)
    )


def _compute_walk_weights(
    articles: DataFrame, transitions: DataFrame, max_length: int
) -> DataFrame:
    """Propagate unit weight from every article; return (title, length, weight) per walk length."""
    frontier = articles.select(
        "title", lit(0).alias("length"), lit(1.0).alias("weight")
    )
    batches, pending = [frontier], []
    for length in range(1, max_length + 1):
        incoming_weight = F.sum(col("weight") * col("passed_on"))
        frontier = (
            frontier.join(transitions, "title")
            .groupBy(col("to_title").alias("title"))
            .agg(lit(length).alias("length"), incoming_weight.alias("weight"))
        )
        pending.append(frontier)
        if len(pending) == _STEPS_PER_PLAN or length == max_length:
            batches.append(materialize(reduce(DataFrame.union, pending)))
            frontier = batches[-1].filter(col("length") == length)
            pending = []
    return reduce(DataFrame.union, batches)


def pagerank(
    encyclopedia: Encyclopedia, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each article's title, in_degree, out_degree and pagerank after `iterations` steps.

    Each iteration redistributes the teleport mass and the mass of dangling nodes uniformly over
    all articles. The result is therefore a sum over walks of each length, scaled by the mass
    redistributed that many iterations earlier. These factors are derived from the walk totals
    afterwards, which avoids a global aggregation in every iteration.
    """
    edges = encyclopedia.edges
    out_degrees = _degrees(edges, "from_title", "out_degree")
    transitions = materialize(
        lookup_join(edges, out_degrees, "from_title").select(
            col("from_title").alias("title"),
            "to_title",
            (damping / col("out_degree")).alias("passed_on"),
        )
    )
    walks = _compute_walk_weights(
        encyclopedia.articles,
        transitions.filter(col("to_title").isNotNull()),
        iterations,
    )

    totals = dict(walks.groupBy("length").sum("weight").collect())
    teleports: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            mass * totals.get(lag, 0) for lag, mass in enumerate(teleports, start=1)
        )
        teleports.insert(0, (1 - propagated) / totals.get(0, 1))

    return (
        walks.groupBy("title")
        .agg(
            F.sum(col("weight") * get(lit(teleports), col("length"))).alias("pagerank")
        )
        .join(
            _degrees(edges, "to_title", "in_degree").toDF("title", "in_degree"),
            "title",
            "left",
        )
        .join(out_degrees.toDF("title", "out_degree"), "title", "left")
        .fillna(0)
        .select("title", "in_degree", "out_degree", "pagerank")
    )
