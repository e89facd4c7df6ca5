"""Count tokens with a unigram tokenizer without materializing them.

The best segmentation of a prefix does not depend on what follows it, so distinct pre-tokens are
inserted into a trie whose nodes store each prefix's forward (Viterbi) score and piece count. Shared
prefixes are scored once, and a pre-token's count is read from its terminal node. A separate trie is
built for each block of texts to bound task memory.
"""

import math
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from glossmill.llm import tasks, words
from glossmill.llm.scored_trie import ScoredTrie, Vocabulary
from glossmill.llm.tokenizer_files import read_tokenizer_file

MAX_PIECES = 2**20

_SPACE_MARK = "▁"
_SPLIT_BEFORE_SPACES = words.build_split_table((words.ANY_BYTE, b" "))


def read_piece_scores(model_file: Path | str) -> dict[str, float]:
    """Return the log probability of each non-special piece in a SentencePiece model.

    BPE models list pieces by frequency but store ranks instead of scores, so their probabilities
    are estimated from rank using Zipf's law. Counts from the resulting unigram model only
    approximate those from applying the BPE merges.
    """
    model = SentencePieceProcessor(model_proto=read_tokenizer_file(model_file))
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i
        for i in range(len(model))
        if not any(is_special(i) for is_special in special_checks)
    ]
    scores = [model.get_score(i) for i in ids]
    if all(score.is_integer() for score in scores):
        ranks = range(1, len(ids) + 1)
        harmonic_sum = sum(1 / rank for rank in ranks)
        scores = [-math.log(rank * harmonic_sum) for rank in ranks]
    return dict(zip(map(model.id_to_piece, ids), scores))


def count_tokens(docs: DataFrame, piece_scores: Mapping[str, float]) -> DataFrame:
    """Return doc_id, n_pre_tokens, n_tokens and log_probability for each (doc_id, text) row.

    A pre-token starts at every space or `▁`, and a leading space is added to the first if missing.
    Each uses its most probable segmentation, with ties broken by the longest last piece.
    Out-of-vocabulary characters count as one token per UTF-8 byte. No shuffle is required.

    Null or empty texts have 0 tokens, and long texts are never truncated. Rows with null or
    duplicate ids are preserved, extra columns are ignored, and empty input gives an empty result.
    """
    if len(piece_scores) > MAX_PIECES:
        raise ValueError(f"A vocabulary may have at most {MAX_PIECES} pieces.")
    normalized_pieces = {
        piece.replace(_SPACE_MARK, " "): s for piece, s in piece_scores.items() if piece
    }
    get_vocabulary = tasks.cache_per_worker(
        docs.sparkSession, Vocabulary, normalized_pieces
    )

    def count_block_tokens(block: pa.RecordBatch) -> list:
        splits = words.split(
            pc.replace_substring(block["text"], _SPACE_MARK, " "), _SPLIT_BEFORE_SPACES
        )
        pre_tokens = pc.binary_replace_slice(
            pc.ascii_ltrim(splits.distinct, " "), 0, 0, " "
        )
        terminals = ScoredTrie(get_vocabulary(), pre_tokens).terminals()
        row_ids = words.bounds_to_group_ids(splits.bounds)
        scores, counts = (
            np.bincount(row_ids, values[splits.index], len(block))
            for values in terminals
        )
        return [
            block["doc_id"],
            np.diff(splits.bounds),
            counts.astype(np.int64),
            scores,
        ]

    return tasks.map_blocks(
        docs.select(tasks.doc_id(), tasks.text_or_empty()),
        count_block_tokens,
        "doc_id BIGINT, n_pre_tokens BIGINT, n_tokens BIGINT, log_probability DOUBLE",
    )
