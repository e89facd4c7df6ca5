"""Build a test corpus by appending edge-case rows to a small base corpus.

All rows here are synthetic, and many are intentionally malformed.
"""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from glossmill.sources.corpus import SCHEMAS
from tests.support import timestamp_at_hour, make_sentence_fields

_STORY = "Ada Quill , a pilot , said 5 % of New Port Town met Quill in 1999 ."
_STORY_TREE = (
    "(S1 (S (NP (NP (NNP Ada) (NNP Quill)) (, ,) (NP (DT a) (NN pilot)) (, ,)) (VP (VBD said) "
    "(SBAR (S (NP (NP (CD 5) (NN %)) (PP (IN of) (NP (NNP New) (NNP Port) (NNP Town)))) "
    "(VP (VBD met) (NP (NNP Quill)) (PP (IN in) (NP (CD 1999))))))) (. .)))"
)
_REPEATED_NAMES = " ".join(["Ada Quill , Port Town , said"] * 70)
_REPEATED_NAMES_TREE = "(S1 (S {}))".format(
    "(NP (NNP Ada) (NNP Quill)) (, ,) (NP (NNP Port) (NNP Town)) (, ,) (VP (VBD said))"
    * 70
)

_SENTENCES = [
    (-(2**40), "ODD_story", *make_sentence_fields(_STORY)),
    (2**40, "ODD_story", *make_sentence_fields("Quill said", len(_STORY) + 1)),
    (9001, "ODD_story", "", "", "0 0", "no tokens"),
    (9002, "ODD_story", " \x0c ", " junk", "5 2 surplus", " "),
    (
        9003,
        "ODD_story",
        "said\x0bit  twice\x0c",
        "0:4:x 5:7\x0c8:13  surplus ",
        "0\x0c13",
        "said it twice",
    ),
    (9004, "ODD_story", "Ada Quill", "0:999999999 7:5", "0 999999999", "Ada Quill"),
    (9005, "ODD_story", "far", "999999999:999999999", "999999999 1", "far"),
    (9006, "ODD_story", "Ada", "0:70000", "2 3", "Ada"),
    (
        9007,
        "*",
        *make_sentence_fields('( a|b | ) f(x) </s> null "q" \\ 1\u00a01/2 % %'),
    ),
    (
        9008,
        "",
        *make_sentence_fields(
            "🌦 Élan ǅ ٣ ½ x\u2028 1\u0085 2024-01-02 2100 1..2 1,250.5 %"
        ),
    ),
    (9009, "ODD_long", *make_sentence_fields(_REPEATED_NAMES, 1000)),
    (9010, "ODD_long", *make_sentence_fields("ha " * 400 + "ha", 1020)),
    (9011, "ODD_nowhere", *make_sentence_fields("ities ing s sings Said says")),
    (9012, "ODD_story", *make_sentence_fields("deep")),
    (9013, "ODD_wrong", *make_sentence_fields("first version")),
    (9013, "ODD_story", *make_sentence_fields("second version")),
    (9013, "ODD_story", "broken version", "0:6", "0 14", "broken version"),
    *(
        (sent_id, "ODD_story", *make_sentence_fields("More soon ."))
        for sent_id in (9020, 9022, 9024)
    ),
    (None, "ODD_story", *make_sentence_fields("no id")),
    (None, None, None, None, None, None),
    (9030, None, *make_sentence_fields("no document")),
    (9031, "ODD_story", "a", "0:1", "0 1", ""),
    (9032, "ODD_story", "a", "0:1", " 0 1", "a"),
    (9033, "ODD_story", "a", "0:1", "0 1234567890", "a"),
    (9034, "ODD_story", "a", "0:1", "0 1\u2028", "a"),
    (9035, "ODD_story", " a", "0:1 0:1", "0 1", "a"),
    (9036, "ODD_story", "a", " 0:1", "0 1", "a"),
    (9037, "ODD_story", "a b", "0:1 2", "0 3", "a b"),
    (9038, "ODD_story", "a b", "0:1234567890 2:3", "0 3", "a b"),
    (9039, "ODD_story", "a b", "0:1 -2:3", "0 3", "a b"),
]

_CHUNK_INPUTS = [
    (9001, "", "", ""),
    (9002, " ", "x", " y"),
    (
        9007,
        "( a|b f(x) The old dog",
        "0 1:x 2: 3 4 5 surplus",
        "( SYM NN(x) DT JJ NN surplus",
    ),
    (9011, "the a Zorp zorp zorp 12 x", "0 1 2 3 4 5 6", "DT DT VB NN null CD nn"),
    (9012, "deep", "0:4", "NN"),
    (9040, "orphan tags", "0 7", "JJ\x0cNNS  "),
    (9041, "a b", "0 1", "DT"),
    (9042, "a", "0", " DT"),
    (9043, "a", ":1", "DT"),
    (9044, "a", None, "DT"),
]

_PARSES = [
    (-(2**40), _STORY_TREE),
    (
        2**40,
        " |(S1\x0c(S(NP(NNP Quill))(NP (NN it))(VP (VBD  said ) (NP (NN a)) (NP (NN A)))) ) ",
    ),
    (
        9003,
        "(S1 (VP (VBD said) (PP (IN IT) (NP (NN x)) (NP (NN y)) (RB z)) (PP (IN off))))",
    ),
    (9007, "(X (-LRB- -LRB-) (SYM a|b) (SYM |) (SYM) (A|B c))"),
    (9009, _REPEATED_NAMES_TREE),
    (9012, "(NP " * 150 + "(NN deep)" + ")" * 150),
    (9005, "(NN far)"),
    *(
        (sent_id, "(S1 (FRAG (JJR More) (RB soon) (. .)))")
        for sent_id in (9020, 9021, 9025)
    ),
    (9050, None),
    (9051, " \x0b"),
    (None, "(NN x)"),
    *enumerate(
        [
            "(A x) (B y)",
            "(A (B x)",
            "(A x))",
            "( A x)",
            "(A x (B y))",
            "(A (B y) x)",
            "()",
            "log",
        ],
        start=9052,
    ),
    (9060, "(A (B x)))((C y)"),
    (9061, "(A (B x))) (D (E (C y))"),
]

_FILES = {
    "odd/story.txt": (
        f"\x1a \r\n{_STORY}\rQuill said\r\nAda\r\nQuill & <Port\t'Town\"> Quillz Abcdefg \x00"
    ),
    "odd/older/story.txt": "An outdated copy about Port Town.",
    "odd/_long 100%20:[x].gz": "ha " * 4500 + "🌦 Ada Quill of New Port Town, Harbourr",
    "odd/.empty": "",
    "odd/blank": " \r\n\t",
    "odd/no words": "\ufeff... 🌦",
    "odd/unreadable": None,
}

_MANIFEST = [
    ("ODD_story", "odd/story.txt"),
    ("ODD_story", "odd/story.txt"),
    ("ODD_story", "odd/older/story.txt"),
    ("ODD_story", "odd/unreadable"),
    ("ODD_twin", "odd/story.txt"),
    ("ODD_long", "odd/_long 100%20:[x].gz"),
    ("ODD_empty", "odd/.empty"),
    ("ODD_blank", "odd/blank"),
    ("*", "odd/no words"),
    ("ODD_folder", "odd"),
    ("ODD_below_a_file", "odd/blank/x"),
    ("ODD_escape", "odd/../odd/blank"),
    ("ODD_nowhere", ""),
    ("ODD_nowhere", None),
    ("", "odd/story.txt"),
    (None, None),
]

_PAGES = [
    (
        "Ada Quill",
        None,
        "[[Port Town|New Port]] [[Hop 0|a|b]] [[Ada Quill|Quill]] [[]] [[Ha ha|the]] [[x",
    ),
    (
        "Port Town",
        None,
        "[[[Ada Quill]]] [[Quill (pen)|QUILL!]] [[Loop 0]] [[Ha ha|]] [[Ha ha|a b c d e f]]",
    ),
    ("Quill (pen)", None, None),
    ("Harbour", None, "[[Ha ha|ha ha ha ha ha]] ha ha"),
    ("Ha ha", None, ""),
    ("(untitled)", None, "[[Port Town]]"),
    *((f"Hop {n}", f"Hop {n + 1}", "[[Ada Quill]]") for n in range(15)),
    ("Hop 15", "Port Town", None),
    *((f"Loop {n}", f"Loop {(n + 1) % 5}", None) for n in range(5)),
    ("Into a loop", "Loop 2", None),
    *((f"Lost {n}", f"Lost {n + 1}", None) for n in range(20)),
]

_RELATIONS = [
    ("Ada Quill", "born_in", "Hop 3"),
    ("Ada Quill", "born_in", "Port Town"),
    ("Port Town", "honours", "Ada Quill"),
    ("Hop 1", "same_as", "Port Town"),
    ("Ada Quill", None, "Port Town"),
]

_GAZETTEER = [
    ("Ada Quill", "PERSON"),
    ("Quill", "PERSON"),
    ("Quill", "ORGANIZATION"),
    ("New Port", "LOCATION"),
    ("Port Town", "LOCATION"),
    ("1,250.5", "MISC"),
    (" said", "MISC"),
    ("", "MISC"),
    ("said", None),
    ("Ada Quill , a pilot ,", "MISC"),
]

_RAW_DOCUMENTS = [
    (-(2**62), " \n..Hi!?  🌦x\ty\r\n\u00a0. é 3½"),
    (2**62, "no end " * 200),
    (-1, None),
    (-2, " \n\x0b"),
    (-3, ""),
]


def _make_token(word: str, label: str | None = None) -> dict:
    return {"word": word, "pos": label, "lemma": None, "ner": None, "chunk": label}


def _make_link(first_token: int | None, last_token: int, title: str | None) -> dict:
    return {"first_tok": first_token, "last_tok": last_token, "title": title}


_GOLD = [
    (9001, 9001, False, [], [_make_link(1, 1, "Ada Quill")]),
    (
        9002,
        9001,
        True,
        [_make_token("Ada"), _make_token("Quill", "X")],
        [_make_link(1, 2, "Ada Quill")] * 2,
    ),
    (
        9003,
        9001,
        False,
        [_make_token("Quill")],
        [_make_link(0, 1, None), _make_link(None, 1, None), _make_link(1, 1, "x")],
    ),
    (9004, 9002, True, [_make_token(""), _make_token("two words", "NN")], None),
]


def _with_ingestion_metadata(rows: list[tuple]) -> list[tuple]:
    """Add line numbers and a shared batch id and timestamp, then duplicate the first row."""
    lines = [
        (*row, 900, line_no, timestamp_at_hour(743.99))
        for line_no, row in enumerate(rows)
    ]
    return [*lines, lines[0]]


_EDGE_CASE_ROWS = {
    "sentence_records": _with_ingestion_metadata(_SENTENCES),
    "chunk_inputs": _with_ingestion_metadata(_CHUNK_INPUTS),
    "parse_records": _with_ingestion_metadata(_PARSES),
    "documents": _RAW_DOCUMENTS,
    "doc_manifest": [(*line, "odd.tsv") for line in _MANIFEST],
    "doc_files": [
        (path, content, timestamp_at_hour(0.000001)) for path, content in _FILES.items()
    ],
    "kb_pages": [(90_000 + n, *page, None) for n, page in enumerate(_PAGES)],
    "kb_relations": _RELATIONS,
    "gazetteer": _GAZETTEER,
    "gold_sentences": _GOLD,
}


def write_edge_case_corpus(base_dir: Path, output_dir: Path) -> None:
    """Copy the corpus tables from `base_dir` to `output_dir`, appending the edge-case rows."""
    for name in SCHEMAS:
        base_table = pq.read_table(base_dir / f"{name}.parquet")
        rows = [
            dict(zip(base_table.column_names, row))
            for row in _EDGE_CASE_ROWS.get(name, [])
        ]
        edge_cases = pa.Table.from_pylist(rows, base_table.schema)
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]), output_dir / f"{name}.parquet"
        )
