"""Build the title index by resolving each page's redirect chain."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when, zeroifnull

from glossmill.plans.joins import lookup_join
from glossmill.plans.workspace import materialize

_JUMPS_PER_PASS = 3


def _advance_pointers(pointers: DataFrame) -> DataFrame:
    """Run one pointer-jumping pass, advancing unresolved chains through repeated self-joins."""
    successors = pointers.select(
        col("title").alias("next_title"),
        struct("next_title", "article_title", "hops").alias("onward"),
    )
    updated_cols = [
        col("onward.next_title").alias("next_title"),
        coalesce("article_title", "onward.article_title").alias("article_title"),
        (col("hops") + zeroifnull("onward.hops")).alias("hops"),
    ]
    for _ in range(_JUMPS_PER_PASS):
        pointers = lookup_join(pointers, successors, "next_title", "left").select(
            "title", *updated_cols
        )
    return materialize(pointers)


def resolve_titles(pages: DataFrame) -> DataFrame:
    """Return title, article_title, hops and status (article, redirect, missing, loop) per page.

    Each pass quadruples the distance followed along every chain. A terminating chain contains
    terminating chains of every shorter length, so if none terminates at the current length, no
    longer one will, and all remaining chains lead into a cycle.
    """
    is_article = col("redirect_to").isNull()
    pointers = pages.select(
        "title",
        col("redirect_to").alias("next_title"),
        when(is_article, col("title")).alias("article_title"),
        when(is_article, 0).otherwise(1).cast("long").alias("hops"),
    )
    is_terminated = col("next_title").isNull()
    pages_visited = 1
    while True:
        pointers = _advance_pointers(pointers)
        pages_visited *= _JUMPS_PER_PASS + 1
        if pointers.filter(
            is_terminated & (col("hops") >= pages_visited - 1)
        ).isEmpty():
            break

    is_resolved = col("article_title").isNotNull()
    status = (
        when(col("hops") == 0, "article")
        .when(is_resolved, "redirect")
        .when(is_terminated, "missing")
        .otherwise("loop")
    )
    hops = when(is_resolved, col("hops").cast("int"))
    return pointers.select(
        "title", "article_title", hops.alias("hops"), status.alias("status")
    )
