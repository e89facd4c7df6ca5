"""Word-level language identification for texts that may be code-switched.

A linear-chain CRF combines each word's affix, n-gram and lexicon features with learned transition
scores, and forward-backward gives every word a probability per language. Labels exist only for
whole documents, so training data is synthesised by concatenating passages in different languages.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, explode, xxhash64

from glossmill.functions.text import find_all
from glossmill.llm import crf, tasks, words
from glossmill.llm.word_features import WordFeatures, extract_normalized_words
from glossmill.plans.ordering import get_top_n_per_group
from glossmill.plans.rules import collect_rules, nested_literal

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_PASSAGE_PATTERN = r"(?s).{1,160}\S{0,40}"
_PASSAGES_PER_BATCH = 128
_PASSAGES_PER_MIX = 8
_LEXICON_WORDS = 300
_MIN_LEXICON_FREQUENCY = 5
_RESULT_SCHEMA = (
    "doc_id BIGINT, lang_pred STRING, score DOUBLE, "
    "spans ARRAY<STRUCT<begin BIGINT, end BIGINT, lang STRING>>"
)


class LanguageModel(NamedTuple):
    """A trained language tagger. Its size depends only on the number of languages: 256 KB each."""

    languages: list[str]
    features: WordFeatures
    field: crf.Crf

    def block_size(self) -> int:
        """Return how many bytes to label at once; each word needs a few numbers per language."""
        return 2 * tasks.BLOCK_SIZE // max(len(self.languages), 4)

    def label(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Predict the dominant language, its share of the words, and spans per non-null text."""
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                [[]] * len(texts),
            )
        tokens = extract_normalized_words(texts)
        probabilities, _ = self.field.expectations(self.features.chains(tokens))
        text_ids = words.bounds_to_group_ids(tokens.bounds)
        n_words = np.diff(tokens.bounds)
        expected_counts = np.stack(
            [np.bincount(text_ids, p, len(texts)) for p in probabilities.T]
        )
        languages = np.array(self.languages, object)
        predictions = np.where(
            n_words > 0, languages[expected_counts.argmax(axis=0)], UNDETERMINED
        )
        scores = (expected_counts.max(axis=0) / np.maximum(n_words, 1)).round(9)
        return (
            predictions,
            scores,
            self._spans(texts, tokens, probabilities.argmax(axis=1)),
        )

    def _spans(
        self, texts: pa.Array, tokens: words.PreTokenizedTexts, labels: np.ndarray
    ) -> pa.Array:
        text_ids = words.bounds_to_group_ids(tokens.bounds)
        is_text_start = np.diff(text_ids, prepend=-1) != 0
        first_words = np.flatnonzero(is_text_start | (np.diff(labels, prepend=-1) != 0))
        begins = np.where(is_text_start[first_words], 0, tokens.offsets[first_words])
        text_ends = pc.utf8_length(texts).to_numpy()[text_ids[first_words]]
        ends = np.where(
            np.roll(is_text_start[first_words], -1), text_ends, np.roll(begins, -1)
        )
        languages = pa.array(self.languages).take(labels[first_words])
        spans = pa.StructArray.from_arrays(
            [begins, ends, languages], ["begin", "end", "lang"]
        )
        return pa.ListArray.from_arrays(
            first_words.searchsorted(tokens.bounds).astype(np.int32), spans
        )


def _sample_passages(docs: DataFrame, per_language: int) -> list[tuple[str, str]]:
    """Return up to `per_language` (lang, passage) rows per language, sampled and sorted by hash."""
    labelled = docs.select(col("lang").cast("string"), tasks.text_or_empty()).filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    text_hash = xxhash64("text")
    passage_hash = xxhash64("passage")
    text_counts = labelled.groupBy("lang").agg(approx_count_distinct(text_hash))
    count_rows = collect_rules(text_counts, "languages", MAX_LANGUAGES)
    moduli = {lang: max(n // per_language, 1) for lang, n in count_rows}
    passages = (
        labelled.filter(
            text_hash % nested_literal(moduli, "MAP<STRING, BIGINT>")[col("lang")] == 0
        )
        .select("lang", explode(find_all("text", _PASSAGE_PATTERN)).alias("passage"))
        .filter(col("passage").rlike(r"\p{L}"))
        .distinct()
    )
    sampled = get_top_n_per_group(
        passages, ["lang"], [passage_hash, "passage"], per_language, "place"
    )
    rows = sampled.select(F.hash("passage"), "lang", "passage").collect()
    return [(lang, passage) for _, lang, passage in sorted(rows)]


def _frequent_words(passages: list[str]) -> list[str]:
    tokens = extract_normalized_words(pa.array(passages, pa.string()))
    counts = np.bincount(tokens.index, minlength=len(tokens.distinct))
    top_ids = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
    return tokens.distinct.take(
        top_ids[counts[top_ids] >= _MIN_LEXICON_FREQUENCY]
    ).to_pylist()


def _build_code_switched_batch(
    passages: list[tuple[int, str]], features: WordFeatures, rng: np.random.Generator
) -> tuple[crf.SequenceBatch, np.ndarray]:
    """Build code-switched sequences, one word to several passages long, and per-word labels."""
    mixes = tasks.batch_by_weight(passages, lambda _: 1, _PASSAGES_PER_MIX)
    labels, texts = zip(
        *(passage for mix in mixes for passage in _group_by_language(mix))
    )
    tokens = extract_normalized_words(pa.array(texts))
    n_words = len(tokens.index)
    split_points = np.cumsum(2 ** rng.integers(0, 8, n_words))
    bounds = np.concatenate([[0], split_points[split_points < n_words], [n_words]])
    batch = features.chains(tokens._replace(bounds=bounds))
    return batch, np.repeat(labels, np.diff(tokens.bounds))


def _group_by_language(passages: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Sort passages by language, with languages in order of first appearance."""
    labels = [label for label, _ in passages]
    return sorted(passages, key=lambda passage: labels.index(passage[0]))


def train_language_model(
    docs: DataFrame, passages_per_language: int = 1000, epochs: int = 3
) -> LanguageModel:
    """Train a model on the rows with a non-null `lang` and at least one letter in `text`.

    Training uses a bounded sample: for each of at most `MAX_LANGUAGES` languages, at most
    `passages_per_language` distinct passages of up to 200 characters. They are sampled from all
    parts of the texts by content hash, so IDs, partitioning and duplicate rows do not affect the
    result. If there are no labelled rows, the model has no languages.
    """
    sample = _sample_passages(docs, passages_per_language)
    languages = sorted({lang for lang, _ in sample})
    features = WordFeatures(
        [
            _frequent_words([text for lang, text in sample if lang == target])
            for target in languages
        ]
    )
    labelled = ((languages.index(lang), text) for lang, text in sample)
    rng = np.random.default_rng(0)
    batches = [
        _build_code_switched_batch(passages, features, rng)
        for passages in tasks.batch_by_weight(
            labelled, lambda _: 1, _PASSAGES_PER_BATCH
        )
    ]
    crf_model = crf.fit(batches, len(languages), features.n_features(), epochs)
    return LanguageModel(languages, features, crf_model)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang_pred, score and spans for each (doc_id, text) row, without a shuffle.

    `lang_pred` is the language with the highest expected word count, with ties broken by name, and
    `score` is its share of the words. `spans` covers the text with (begin, end, lang) in code
    points.

    A text that is null or has no letters gets `und`, score 0 and no spans, as does every text if
    the model has no languages. Each text is one sequence, whatever its length. Null and duplicate
    IDs pass through row by row. Other columns are ignored. Empty input gives empty output.
    """
    return tasks.map_blocks(
        docs.select(tasks.doc_id(), tasks.text_or_empty()),
        lambda block: [block["doc_id"], *model.label(block["text"])],
        _RESULT_SCHEMA,
        size=model.block_size(),
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep, unchanged, the rows where one language has at least `min_score` of the words in `text`.

    Rows with no letters are dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(tasks.text_or_empty().rlike(r"\p{L}"))

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in tasks.split_batches(batches, size=model.block_size()):
            _, score, _ = model.label(block["text"].fill_null(""))
            yield block.filter(pa.array((score > 0) & (score >= min_score)))

    return docs.mapInArrow(filter_partition, docs.schema)
