"""Synthetic test documents: edge-case rows and randomly generated text."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from glossmill.llm.tokenizer_files import tokenizer_path
from tests.support import table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "digest witness n_bytes n_rows keep_id group_key row column label node size block pool prompt "
    "ids tie_break shard rank original n n_tokens lang_pred position above _salt _place"
).split()

_EDGE_CASE_FRAGMENTS = [
    *"ab eé É ß ' 's 'LL 1 23 . , ! ? - _ ▁ Σ İ 語 ж 😀 <|endoftext|> <| |> the The".split(),
    *" \t\n\r\x0b\x0c\x00\x1c\x85\xa0\u2003\u3000\u0301\ufeff",
    *"    ",
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi su te ra no vi"
) -> str:
    """Generate `n_words` random words of one to four syllables each."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_edge_case_texts(n_texts: int) -> list[str]:
    """Generate short strings mixing Unicode scripts, whitespace, punctuation and special tokens."""
    rng = random.Random(0)
    return [
        "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(n_texts)
    ]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "Same text, twice."),
    (5, "Same text, twice."),
    (6, "A repeated row"),
    (6, "A repeated row"),
    (7, "One id"),
    (7, "with two texts"),
    (None, "No id at all"),
    (-(2**63), "Ça naît 語 😀 <|endoftext|> it's 42"),
    (2**63 - 1, generate_text(1, 60_000)),
    (8, "ab" * 20_000),
]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with the conflicting columns added."""
    return add_conflicting_columns(table(spark, "doc_id BIGINT, text STRING", rows))


def load_reference_tokenizer(name: str) -> Tokenizer:
    """Load the named tokenizer from TOKENIZER_DIR."""
    return Tokenizer.from_file(str(tokenizer_path(name)))


def get_reference_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    """Return the token ids of the full text, without adding special tokens."""
    return tokenizer.encode(text or "", add_special_tokens=False).ids
