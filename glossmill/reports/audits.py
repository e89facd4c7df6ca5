"""Consistency checks across the annotation layers of a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    bool_and,
    col,
    concat_ws,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    min_by,
    posexplode,
    regexp_count,
    sequence,
    sha2,
    struct,
    substr,
    to_json,
    transform,
    translate,
    unhex,
    when,
)

from glossmill.functions import arrays, brackets, text
from glossmill.functions.cases import is_true
from glossmill.plans.joins import lookup_join
from glossmill.plans.ordering import (
    add_preceding_max,
    add_preceding_min,
    add_preceding_sum,
)
from glossmill.plans.workspace import materialize
from glossmill.sources.records import POSITION_COLUMNS

_PAGE_CHARS = 1024


def find_missing_ids(
    sentence_records: DataFrame,
    sentences: DataFrame,
    chunk_inputs: DataFrame,
    trees: DataFrame,
    texts: DataFrame,
) -> DataFrame:
    """Return (problem, sent_id, doc_name) for ids present in one stage but missing from another.

    All inputs except `sentence_records` must hold only the current row for each key.
    """

    def flag_keys(df: DataFrame, key_col: str, flag_col: str) -> DataFrame:
        return df.select(key_col, lit(True).alias(flag_col))

    documents = materialize(flag_keys(texts, "doc_name", "has_text"))
    presence_flags = (
        flag_keys(sentence_records.dropna(subset="sent_id"), "sent_id", "delivered")
        .distinct()
        .join(sentences.select("sent_id", "doc_name"), "sent_id", "left")
        .join(flag_keys(chunk_inputs, "sent_id", "has_tags"), "sent_id", "full")
        .join(flag_keys(trees, "sent_id", "has_tree"), "sent_id", "full")
    )
    is_delivered, has_tags, has_tree, has_text = (
        is_true(col(flag)) for flag in ("delivered", "has_tags", "has_tree", "has_text")
    )
    is_current = col("doc_name").isNotNull()
    checks = {
        "unreadable": is_delivered & ~is_current,
        "no_tags": is_current & ~has_tags,
        "no_tree": is_current & ~has_tree,
        "no_document": is_current & ~has_text,
        "orphan_tags": has_tags & ~is_delivered,
        "orphan_tree": has_tree & ~is_delivered,
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return lookup_join(presence_flags, documents, "doc_name", "left").select(
        explode(problems).alias("problem"), "sent_id", "doc_name"
    )


def compute_positional_ids(sentence_records: DataFrame, max_tokens: int) -> DataFrame:
    """Compute the id each parse would get if parser output were numbered by position in its file.

    Assumes the parser skips empty sentences and those longer than `max_tokens`.
    Output columns: batch_id, line_no, sent_id, positional_id and drifted.
    """
    is_parsable = regexp_count("tokens", lit(r"\S++")).between(1, max_tokens)
    parser_inputs = (
        sentence_records.dropna(subset=["sent_id", "tokens"])
        .select(*POSITION_COLUMNS, "sent_id", is_parsable.alias("succeeds"))
        .distinct()
    )
    first_ids = parser_inputs.groupBy("batch_id").agg(
        min_by("sent_id", "line_no").alias("first_id")
    )
    numbered = add_preceding_sum(
        parser_inputs.filter("succeeds"), ["batch_id"], ["line_no"], lit(1), "n_before"
    )
    positional_id = col("first_id") + col("n_before")
    return lookup_join(numbered, materialize(first_ids), "batch_id").select(
        *POSITION_COLUMNS,
        "sent_id",
        positional_id.alias("positional_id"),
        (positional_id != col("sent_id")).alias("drifted"),
    )


def repair_tree_ids(sentences: DataFrame, trees: DataFrame) -> DataFrame:
    """Match each tree to the first sentence with the same words at or after its own id.

    Returns sent_id, repaired_id and status. Trees and sentences with identical words are sorted
    together by id, so a boilerplate sentence with a million duplicates costs a sort rather than an
    all-pairs comparison.
    """

    def hash_words(df: DataFrame, leaf_words: Column, is_tree: bool) -> DataFrame:
        digest = unhex(sha2(to_json(leaf_words), 256))
        return df.select(
            "sent_id", digest.alias("digest"), lit(is_tree).alias("is_tree")
        )

    digests = hash_words(sentences, brackets.to_leaf_words("words"), False).union(
        hash_words(trees, brackets.leaf_words("parse"), True)
    )
    sentence_id = when(~col("is_tree"), col("sent_id"))
    order_by = [desc("sent_id"), "is_tree"]
    status = (
        when(col("repaired_id").isNull(), "unmatched")
        .when(col("repaired_id") == col("sent_id"), "ok")
        .otherwise("moved")
    )
    return (
        add_preceding_min(
            materialize(digests), ["digest"], order_by, sentence_id, "repaired_id"
        )
        .filter("is_tree")
        .select("sent_id", "repaired_id", status.alias("status"))
    )


def find_invalid_token_offsets(sentences: DataFrame) -> DataFrame:
    """Return tokens whose offsets are out_of_range or point to different text (mismatch)."""

    def build_token_check(paged_text: Column, token: Column, idx: Column) -> Column:
        in_range = (token.begins <= token.ends) & (token.ends <= paged_text.n_chars)
        found_text = when(
            in_range, _extract_span(paged_text.pages, token.begins, token.ends)
        )
        return struct(
            (idx + 1).alias("tok_idx"),
            token.words.alias("word"),
            token.begins.alias("rel_begin"),
            token.ends.alias("rel_end"),
            found_text.alias("found_text"),
        )

    token_checks = arrays.bind(
        struct(
            _split_into_pages("sent_text").alias("pages"),
            length("sent_text").alias("n_chars"),
        ),
        lambda paged_text: transform(
            arrays_zip("words", "begins", "ends"),
            lambda token, idx: build_token_check(paged_text, token, idx),
        ),
    )
    invalid_tokens = F.filter(
        token_checks, lambda token: ~token.word.eqNullSafe(token.found_text)
    )
    problem = when(col("found_text").isNull(), "out_of_range").otherwise("mismatch")
    return sentences.select("sent_id", inline(invalid_tokens)).withColumn(
        "problem", problem
    )


def _split_into_pages(text_col: str) -> Column:
    """Split text into fixed-length pages, since finding an offset in UTF-8 takes a linear scan."""
    return text.find_all(text_col, rf"(?s).{{1,{_PAGE_CHARS}}}+")


def _page_index(offset: Column) -> Column:
    return floor(offset / _PAGE_CHARS).cast("int")


def _extract_span(pages: Column, begin: Column, end: Column) -> Column:
    """Extract the substring [begin, end) from text that has been split into pages."""
    span_pages = transform(
        sequence(_page_index(begin), _page_index(end)), lambda idx: get(pages, idx)
    )
    return substr(concat_ws("", span_pages), begin % _PAGE_CHARS + 1, end - begin)


def check_sentence_spans(sentences: DataFrame, texts: DataFrame) -> DataFrame:
    """Validate each sentence's span against its document text and report the gap before it.

    Sentences are compared only with the pages they overlap, so a long document is neither
    duplicated per sentence nor checked by a single task.
    """
    documents = materialize(texts.select("doc_name", "doc_text"))
    doc_lengths = materialize(
        documents.select("doc_name", length("doc_text").alias("n_chars"))
    )
    pages = documents.select(
        "doc_name", posexplode(_split_into_pages("doc_text")).alias("page_no", "page")
    )

    begin = col("sent_begin")
    end = col("sent_end")
    spans = materialize(
        sentences.select("sent_id", "doc_name", begin, end, "sent_text")
    )
    has_expected_length = length("sent_text") == end - begin
    page_begin = col("page_no") * _PAGE_CHARS
    part_begin = greatest(begin, page_begin)
    part_length = least(end, page_begin + _PAGE_CHARS) - part_begin
    parts = (
        spans.filter(has_expected_length)
        .withColumn(
            "page_no", explode(sequence(_page_index(begin), _page_index(end - 1)))
        )
        .select(
            "sent_id",
            "doc_name",
            "page_no",
            (part_begin - page_begin).alias("at"),
            substr("sent_text", part_begin - begin + 1, part_length).alias("part"),
        )
    )
    page_substring = translate(substr("page", col("at") + 1, length("part")), "\n", " ")
    match_results = (
        parts.join(pages.hint("merge"), ["doc_name", "page_no"])
        .groupBy("sent_id")
        .agg(bool_and(page_substring == col("part")).alias("agrees"))
    )

    with_previous = add_preceding_max(
        spans.drop("sent_text"),
        ["doc_name"],
        ["sent_id"],
        struct("sent_id", end),
        "previous",
    )
    status = (
        when(col("n_chars").isNull(), "no_document")
        .when((begin > end) | (end > col("n_chars")), "out_of_range")
        .when(col("agrees"), "ok")
        .otherwise("mismatch")
    )
    return (
        lookup_join(with_previous, doc_lengths, "doc_name", "left")
        .join(match_results, "sent_id", "left")
        .select(
            "sent_id",
            "doc_name",
            status.alias("status"),
            (begin - col("previous.sent_end")).alias("gap"),
        )
    )
