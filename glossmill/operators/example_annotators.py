"""Two small annotators that show how the hooks are used and allow a dry run without a model."""

import unicodedata
from collections.abc import Iterator

from glossmill.operators.hooks import DocumentAnnotator, Sentence, SentenceAnnotator

VOCABULARY_GROWTH_SCHEMA = "sent_no BIGINT, new_words INT, first_begin INT"

_MAX_SHAPE_TOKENS = 200


def load_vocabulary_growth() -> DocumentAnnotator:
    """Return an annotator that counts the words each sentence adds to its document's vocabulary."""

    def annotate(_doc_name: str, sentences: Iterator[Sentence]) -> Iterator[dict]:
        vocabulary: set[str] = set()
        for sent_no, sentence in enumerate(sentences, start=1):
            prev_size = len(vocabulary)
            vocabulary.update(word.lower() for word in sentence.words)
            yield {
                "sent_no": sent_no,
                "new_words": len(vocabulary) - prev_size,
                "first_begin": next(iter(sentence.begins), None),
            }

    return annotate


def load_shape_tagger() -> SentenceAnnotator:
    """Return an annotator that tags tokens CAP, LOW or NUM by their first character.

    Like many models, it enforces a maximum sentence length.
    """

    def classify_shape(first_char: str) -> str | None:
        if first_char.isalpha():
            return "CAP" if unicodedata.category(first_char) == "Lu" else "LOW"
        return "NUM" if "0" <= first_char <= "9" else None

    def annotate(words: list[str]) -> list[str | None]:
        if len(words) > _MAX_SHAPE_TOKENS:
            raise ValueError(f"{len(words)} tokens are more than {_MAX_SHAPE_TOKENS}")
        return [classify_shape(word[0]) for word in words]

    return annotate
