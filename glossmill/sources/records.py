"""Layouts, validation rules and type conversions for tab-separated records.

Every record starts with a sentence id. Ingested records also carry their position (batch_id,
line_no) and written_at, which together determine the latest version of a sentence.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    regexp_count,
    size,
    when,
)

from glossmill.functions import brackets, text
from glossmill.plans.ordering import get_latest_per_group
from glossmill.plans.portions import get_latest_with_bounded_sort

SENTENCE_KEY = ["sent_id"]
POSITION_COLUMNS = ["batch_id", "line_no"]
VERSION_COLUMNS = ["written_at", "batch_id", "line_no"]

_OFFSET_PATTERN = "[0-9]{1,9}+"


@dataclass(frozen=True)
class RecordLayout:
    """A record type, defined by the fields after its id and their validation rule."""

    name: str
    fields: tuple[str, ...]
    field_problem: Callable[[], Column] | None = None

    def problem(self) -> Column:
        """Return the rejection reason, or null for a valid record."""
        if self.field_problem is None:
            field_reason = when(_any_null(*self.fields), "missing_field")
        else:
            field_reason = self.field_problem()
        return when(col("sent_id").isNull(), "bad_id").otherwise(field_reason)

    def line(self) -> Column:
        """Serialize a record as TSV. A null id is left empty; any other null ends the line."""
        suffix = lit("")
        for field in reversed(self.fields):
            suffix = coalesce(concat(lit("\t"), col(field), suffix), lit(""))
        return concat_ws("", col("sent_id").cast("string"), suffix)


def _any_null(*fields: str) -> Column:
    return reduce(or_, (col(field).isNull() for field in fields))


def _starts_with_empty_item(field: str) -> Column:
    return text.matches(field, r"^\s++\S")


def _offset_rejection_reason(prefix_pattern: str, n_tokens: Column) -> Column:
    """Return a rejection reason, or null if each token has an offset matching `prefix_pattern`."""
    item_pattern = rf"{prefix_pattern}(?::\S*+)?+"
    n_valid = when(
        text.matches("token_offsets", rf"^{item_pattern}(?: {item_pattern})*+\z"),
        text.count_occurrences("token_offsets", " ") + 1,
    ).otherwise(regexp_count("token_offsets", lit(rf"\G{item_pattern}(?:\s++|\z)")))
    has_missing_offsets = text.item_count("token_offsets") < n_tokens
    return when(
        n_valid < n_tokens,
        when(has_missing_offsets, "misaligned").otherwise("bad_offset"),
    )


@cache
def _sentence_rejection_reason() -> Column:
    return (
        when(_any_null(*SENTENCES.fields) | (col("sent_text") == ""), "missing_field")
        .when(
            ~text.matches(
                "sent_span", rf"^{_OFFSET_PATTERN}\s++{_OFFSET_PATTERN}(?!\S)"
            ),
            "bad_span",
        )
        .when(_starts_with_empty_item("tokens"), "misaligned")
        .otherwise(
            _offset_rejection_reason(
                f"{_OFFSET_PATTERN}:{_OFFSET_PATTERN}", text.item_count("tokens")
            )
        )
    )


@cache
def _chunk_input_rejection_reason() -> Column:
    n_tokens = text.item_count("tokens")
    n_tags = when(_starts_with_empty_item("pos_tags"), 0).otherwise(
        text.item_count("pos_tags")
    )
    return (
        when(_any_null(*CHUNK_INPUTS.fields), "missing_field")
        .when(_starts_with_empty_item("tokens") | (n_tags < n_tokens), "misaligned")
        .otherwise(_offset_rejection_reason(_OFFSET_PATTERN, n_tokens))
    )


def has_parse() -> Column:
    """Check for a non-blank parse. A record without one is valid but has no tree."""
    return col("parse").isNotNull() & ~text.is_blank("parse")


@cache
def _parse_rejection_reason() -> Column:
    return when(has_parse() & ~brackets.is_tree("parse"), "bad_tree")


def _feature_rejection_reason() -> Column:
    return when(_any_null("doc_name", "tokens"), "missing_field").when(
        _starts_with_empty_item("tokens"), "misaligned"
    )


SENTENCES = RecordLayout(
    "sentence_records",
    ("doc_name", "tokens", "token_offsets", "sent_span", "sent_text"),
    _sentence_rejection_reason,
)
CHUNK_INPUTS = RecordLayout(
    "chunk_inputs",
    ("tokens", "token_offsets", "pos_tags"),
    _chunk_input_rejection_reason,
)
PARSES = RecordLayout("parse_records", ("parse",), _parse_rejection_reason)
FEATURES = RecordLayout(
    "feature_sentences", ("doc_name", "tokens", "parse"), _feature_rejection_reason
)
TOKENS = RecordLayout("tokens", ("tokens",))
TAGS = RecordLayout("tags", ("pos", "ner", "lemma"))
CHUNKS = RecordLayout("chunks", ("chunks",))
DEPENDENCIES = RecordLayout("dependencies", ("deps",))

FEEDS = (SENTENCES, CHUNK_INPUTS, PARSES)


def filter_valid_records(records: DataFrame, layout: RecordLayout) -> DataFrame:
    """Return the records that pass the layout's validation."""
    return records.filter(layout.problem().isNull())


def _extract_offsets(pattern: str) -> Column:
    """Extract one integer from each token's offset item, ignoring items beyond the last token."""
    offsets = text.find_all("token_offsets", rf"\G{pattern}\S*+\s*+", 1)
    return F.slice(offsets, 1, size("words")).cast("array<int>")


def to_typed_sentences(records: DataFrame) -> DataFrame:
    """Add words, begins, ends, sent_begin and sent_end to valid sentence records.

    begins and ends are relative to the sentence; sent_begin and sent_end to the document.
    """
    span = text.items("sent_span")
    return records.withColumn("words", text.items("tokens")).withColumns(
        {
            "begins": _extract_offsets("([0-9]++)"),
            "ends": _extract_offsets("[0-9]++:([0-9]++)"),
            "sent_begin": get(span, 0).try_cast("int"),
            "sent_end": get(span, 1).try_cast("int"),
        }
    )


def to_typed_chunk_inputs(records: DataFrame) -> DataFrame:
    """Add the equal-length arrays words, pos and begins to valid chunk inputs."""
    return records.withColumn("words", text.items("tokens")).withColumns(
        {
            "pos": F.slice(text.items("pos_tags"), 1, size("words")),
            "begins": _extract_offsets("([0-9]++)"),
        }
    )


def well_formed_trees(records: DataFrame) -> DataFrame:
    """Return the parse records that have an id and exactly one tree."""
    return records.filter(col("sent_id").isNotNull() & brackets.is_tree("parse"))


def get_current_sentences(records: DataFrame) -> DataFrame:
    """Return the latest valid version of each sentence, with typed columns."""
    return to_typed_sentences(
        get_latest_per_group(
            filter_valid_records(records, SENTENCES), SENTENCE_KEY, VERSION_COLUMNS
        )
    )


def get_current_chunk_inputs(records: DataFrame) -> DataFrame:
    """Return the latest valid chunk input for each sentence, with typed columns."""
    return to_typed_chunk_inputs(
        get_latest_per_group(
            filter_valid_records(records, CHUNK_INPUTS), SENTENCE_KEY, VERSION_COLUMNS
        )
    )


def get_current_trees(records: DataFrame) -> DataFrame:
    """Return the latest well-formed parse per sentence. Eagerly computes the input text size."""
    return get_latest_with_bounded_sort(
        records, SENTENCE_KEY, VERSION_COLUMNS, "parse", well_formed_trees
    )
