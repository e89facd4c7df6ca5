"""Text expressions for whitespace handling, list fields, tokenization and name lookup keys.

Whitespace means space, tab, LF, VT, FF and CR, exactly matching `\\s` in Java regexes; it excludes
the no-break space. Offsets and lengths are measured in code points.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[\p{L}\p{N}]++"
WORD_GAP_PATTERN = r"[^\p{L}\p{N}]*+"

_LIST_ITEM_PATTERN = r"\S++|^(?=\s++\S)"
_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))

# The predefined XML entities; the ampersand goes first so that it is not escaped twice.
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&apos;"}


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the Java regex matches anywhere in the text."""
    return regexp_like(text, lit(pattern))


def find_all(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract all matches of a Java regex, or the given capture group of each match."""
    return regexp_extract_all(text, lit(pattern), group)


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~matches(text, r"\S")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def _is_single_spaced(field: Column | str) -> Column:
    """Check whether items are delimited only by single spaces, so splitting needs no regex."""
    column = col(field) if isinstance(field, str) else field
    irregular_space_checks = map(column.contains, ("  ", *WHITE_SPACE[1:]))
    return ~reduce(or_, irregular_space_checks, column.endswith(" ") | (column == ""))


def items(field: Column | str) -> Column:
    """Split a whitespace-delimited list field into items.

    Leading whitespace produces an empty first item, unless the whole field is blank.
    """
    return when(_is_single_spaced(field), split(field, " ")).otherwise(
        find_all(field, _LIST_ITEM_PATTERN)
    )


def count_occurrences(text: Column | str, character: str) -> Column:
    """Count the occurrences of an ASCII character in the text."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def item_count(field: Column | str) -> Column:
    """Count the elements that `items` would return, without building the array."""
    return when(_is_single_spaced(field), count_occurrences(field, " ") + 1).otherwise(
        regexp_count(field, lit(_LIST_ITEM_PATTERN))
    )


def join_with_spaces(values: Column | str) -> Column:
    """Join an array into a space-delimited field, writing nulls as `null` to preserve positions."""
    return array_join(values, " ", "null")


def words(text: Column | str) -> Column:
    """Tokenize text into maximal runs of letters and numerals."""
    return find_all(text, WORD_PATTERN)


def lower_each(values: Column | str) -> Column:
    """Lowercase every element of a string array."""
    return transform(values, lambda value: lower(value))


def name_key(text: Column | str) -> Column:
    """Normalize a name to its lookup key: lowercased words joined by spaces."""
    return lower(array_join(words(text), " "))


def is_numeric(token: Column | str) -> Column:
    """Check whether a token is digit groups joined by single `.,:/-` characters, like 1,250.5."""
    return matches(token, r"^[0-9]++(?:[.,:/-][0-9]++)*+\z")


def is_capitalised(token: Column | str) -> Column:
    """Check whether a token starts with an uppercase letter."""
    return matches(token, r"^\p{Lu}")


def extract_source(doc_name: Column | str) -> Column:
    """Extract the news source from a document name: the prefix before the first underscore."""
    return substring_index(doc_name, "_", 1)


def document_text(content: Column | str) -> Column:
    """Normalize line endings to LF and trim spaces and control characters from both ends.

    Character offsets refer to this normalized text.
    """
    return btrim(regexp_replace(content, r"\r\n?", "\n"), lit(_SPACE_AND_CONTROLS))


def escape_surface(surface: Column | str) -> Column:
    """Format a surface form for mention files: replace newlines with spaces and XML-escape it."""
    escaped = replace(surface, lit("\n"), lit(" "))
    for character, entity in _XML_ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped
