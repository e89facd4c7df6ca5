"""TF-IDF term index of the encyclopedia's articles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, log

from glossmill.linking.encyclopedia import Encyclopedia
from glossmill.linking.scoring import quantize_score
from glossmill.plans.joins import lookup_join
from glossmill.plans.ordering import get_top_n_per_group
from glossmill.plans.workspace import materialize, repartition_small_scan


def top_terms(encyclopedia: Encyclopedia, terms_per_article: int = 20) -> DataFrame:
    """Return each article's top terms by TF-IDF: title, term, tf, df, weight and term_rank."""
    term_freqs = materialize(
        repartition_small_scan(encyclopedia.articles)
        .select("title", explode(encyclopedia.terms("body")).alias("term"))
        .groupBy("title", "term")
        .agg(count("*").alias("tf"))
    )
    doc_freqs = term_freqs.groupBy("term").agg(count("*").alias("df"))
    weight = col("tf") * log(1 + encyclopedia.n_articles / col("df"))
    weighted = lookup_join(term_freqs, doc_freqs, "term").select(
        "title", "term", "tf", "df", weight.alias("weight")
    )
    order_by = [quantize_score("weight").desc(), "term"]
    return get_top_n_per_group(
        weighted, ["title"], order_by, terms_per_article, "term_rank"
    )
