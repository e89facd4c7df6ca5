"""Dictionary-encode texts as word sequences so expensive work runs once per distinct word."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ANY_BYTE = bytes(range(256))
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 48 * 2**20
_MAX_CACHED_WORD_LENGTH = 64
_MAX_CHUNKS = 256


def build_split_table(*pairs: tuple[bytes, bytes]) -> np.ndarray:
    """Build a lookup table of split points from (before, after) sets of UTF-8 lead bytes."""
    split_table = np.zeros((256, 256), dtype=bool)
    for before, after in pairs:
        split_table[np.ix_(list(before), list(after))] = True
    return split_table.ravel()


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the string bytes and the offsets that delimit each string."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def gather_bytes(
    table: pa.Array, index: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the entries at `index`, and `bounds` as byte offsets."""
    data, offsets = get_bytes_and_offsets(table.take(index))
    return data, offsets[bounds]


class PreTokenizedTexts(NamedTuple):
    """Texts split into words. Text i is the `distinct` words at `index[bounds[i]:bounds[i + 1]]`.

    `offsets` holds each word's start and the last word's end, in code points across all texts.
    """

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray

    def distinct_strings(self) -> list[str]:
        """Return the distinct words as Python strings."""
        return self.distinct.to_numpy(zero_copy_only=False).tolist()


def split(texts: pa.Array, split_table: np.ndarray) -> PreTokenizedTexts:
    """Losslessly split non-null texts into non-empty words using a `build_split_table` table."""
    data, text_offsets = get_bytes_and_offsets(texts)
    char_starts = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    lead_bytes = data[char_starts[:-1]].astype(np.uint16)
    text_starts = np.searchsorted(char_starts, text_offsets)
    is_boundary = np.zeros(len(char_starts), dtype=bool)
    is_boundary[1:-1] = split_table[lead_bytes[:-1] << 8 | lead_bytes[1:]]
    is_boundary[text_starts] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1,
        pa.py_buffer(char_starts[word_offsets]),
        pa.py_buffer(data),
    ).dictionary_encode()
    return PreTokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        word_offsets.searchsorted(text_starts),
        word_offsets,
    )


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return each item's group index, given the bounds of consecutive groups."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


class WordEncodingCache:
    """A cache of token ids by word, with bounded memory use."""

    def __init__(self) -> None:
        self._known = self._table(pa.array([], pa.large_string()), [])

    @staticmethod
    def _table(words: pa.Array, token_ids: Iterable[list[int]]) -> pa.Table:
        ids = pa.array(token_ids, pa.large_list(pa.uint32()), size=len(words))
        offsets = ids.offsets.to_numpy() * TOKEN_ID_DTYPE.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids.values.to_numpy())]
        packed_ids = pa.Array.from_buffers(pa.large_binary(), len(ids), buffers)
        return pa.table({"word": words, "ids": packed_ids})

    def encode(
        self,
        words: PreTokenizedTexts,
        encode_uncached: Callable[[list[str]], Iterable[list[int]]],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text's ids."""
        if not len(words.index):
            return np.empty(0, TOKEN_ID_DTYPE), words.bounds
        if self._known.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            self._known = self._known.slice(0, len(self._known) // 2)
        cached_entries = self._known.filter(
            pc.is_in(self._known["word"], words.distinct)
        )
        misses = words.distinct.filter(
            pc.invert(pc.is_in(words.distinct, cached_entries["word"]))
        )
        new_entries = self._table(
            misses, encode_uncached(misses.to_numpy(zero_copy_only=False).tolist())
        )
        is_cacheable = pc.less_equal(pc.binary_length(misses), _MAX_CACHED_WORD_LENGTH)
        self._known = pa.concat_tables([self._known, new_entries.filter(is_cacheable)])
        if self._known["word"].num_chunks > _MAX_CHUNKS:
            self._known = self._known.combine_chunks()

        batch_entries = pa.concat_tables([cached_entries, new_entries])
        index = pc.index_in(words.distinct, batch_entries["word"]).to_numpy()[
            words.index
        ]
        data, bounds = gather_bytes(
            batch_entries["ids"].combine_chunks(), index, words.bounds
        )
        return data.view(TOKEN_ID_DTYPE), bounds // TOKEN_ID_DTYPE.itemsize
