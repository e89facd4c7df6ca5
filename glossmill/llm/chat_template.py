"""Render chat turns as training text and parse them back, using only native Spark expressions."""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    floor,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substring,
    transform,
    when,
)

from glossmill.functions.arrays import between, bind
from glossmill.functions.text import find_all

_PAGE_CHARS = 1024


@dataclass(frozen=True)
class ChatTemplate:
    r"""Format a conversation as `begin` followed by each turn wrapped in its role's markers.

    `roles` lists (role, opening, closing). Any other role name is written between the first two
    `other_role` markers, and the third closes its text. Loss is computed on `learned_role` turns.

    To prevent marker injection, any marker in the text is escaped with a backslash after its first
    character, as in `<\/s>`. A marker that already has backslashes there gets one more, so
    escaping is reversible. All other text is left unchanged.
    """

    begin: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (
        ("system", "[SYS]", "[/SYS]"),
        ("user", "[INST]", "[/INST]"),
        ("assistant", "[REPLY]", "</s>"),
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        markers = self.markers()
        openings = self._openings()
        first_chars = {marker[:1] for marker in markers}
        if (
            any(len(m) < 2 or "\\" in m or first_chars & set(m[1:]) for m in markers)
            or any(
                longer.startswith(shorter)
                for longer, shorter in permutations(markers, 2)
            )
            or len({self.begin, *openings}) <= len(openings)
        ):
            raise ValueError(
                "Markers must be unmistakable: none may overlap or hold a backslash."
            )
        if self.learned_role not in (role for role, _, _ in self.roles):
            raise ValueError("The learned role needs markers of its own.")

    def markers(self) -> list[str]:
        """Return all distinct markers in sorted order."""
        role_markers = (marker for _, *pair in self.roles for marker in pair)
        return sorted({self.begin, *self.other_role, *role_markers})

    def _openings(self) -> list[str]:
        return [self.other_role[0], *(opening for _, opening, _ in self.roles)]

    def _escape_points(self) -> dict[str, str]:
        """Map each marker's first character to a regex lookahead for the possible suffixes."""
        suffixes: dict[str, list[str]] = {}
        for marker in self.markers():
            suffixes.setdefault(re.escape(marker[0]), []).append(re.escape(marker[1:]))
        return {
            first: rf"(?=\\*+(?:{'|'.join(rest)}))" for first, rest in suffixes.items()
        }

    def escape(self, text: Column) -> Column:
        """Escape every marker in `text`."""
        pattern = "|".join(
            first + rest for first, rest in self._escape_points().items()
        )
        return regexp_replace(text, pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse `escape`, restoring the original text."""
        patterns = self._escape_points().items()
        return regexp_replace(
            text, "|".join(rf"\\(?<={a}\\){rest}" for a, rest in patterns), ""
        )

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn. `role` and `text` must be non-null."""
        other_opening, separator, other_closing = (
            lit(marker) for marker in self.other_role
        )
        openings = [when(role == name, opening) for name, opening, _ in self.roles]
        closings = [when(role == name, closing) for name, _, closing in self.roles]
        return concat(
            coalesce(*openings, concat(other_opening, self.escape(role), separator)),
            self.escape(text),
            coalesce(*closings, other_closing),
        )

    def loss_span(self, role: Column, turn_begin: Column, turn_end: Column) -> Column:
        """Return the (begin, end) of a rendered turn's content for `learned_role`, else null."""
        opening, closing = next(
            pair for name, *pair in self.roles if name == self.learned_role
        )
        begin = turn_begin + len(opening)
        end = turn_end - len(closing)
        return when(
            role == self.learned_role, struct(begin.alias("begin"), end.alias("end"))
        )

    def turns(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into an array of (role, text) structs."""

        def strip_markers(turn: Column, opening: str, closing: str) -> Column:
            return substring(
                turn, len(opening) + 1, length(turn) - len(opening + closing)
            )

        def parse_turn(turn: Column) -> Column:
            other_opening, separator, other_closing = self.other_role
            known_role_cases = (
                when(
                    turn.startswith(opening),
                    array(lit(role), strip_markers(turn, opening, end)),
                )
                for role, opening, end in self.roles
            )
            fallback = split(
                strip_markers(turn, other_opening, other_closing), re.escape(separator)
            )
            return coalesce(*known_role_cases, fallback)

        def unescape_turn(pair: Column) -> Column:
            role = self.unescape(pair[0])
            text = self.unescape(pair[1])
            return struct(role.alias("role"), text.alias("text"))

        segments = split(formatted, f"(?={'|'.join(map(re.escape, self._openings()))})")
        return transform(
            transform(F.filter(segments, lambda _, i: i > 0), parse_turn), unescape_turn
        )

    def learned_text(self, formatted: Column | str, loss_spans: Column | str) -> Column:
        """Extract, unescape and concatenate the text of all loss spans."""

        def extract_span(chunks: Column, span: Column) -> Column:
            first, last = (
                floor(pos / _PAGE_CHARS).cast("int") for pos in (span.begin, span.end)
            )
            chunk_text = array_join(between(chunks, first + 1, last + 1), "")
            span_text = substring(
                chunk_text, span.begin % _PAGE_CHARS + 1, span.end - span.begin
            )
            return self.unescape(span_text)

        # Seeking to an offset scans all preceding text, so read each span only from its own chunks.
        span_texts = bind(
            find_all(formatted, f"(?s).{{1,{_PAGE_CHARS}}}+"),
            lambda chunks: transform(
                loss_spans, lambda span: extract_span(chunks, span)
            ),
        )
        return array_join(span_texts, "")
