"""Word-level encoding cache, so that a task encodes each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import flatten_lists

_MAX_BYTES = 96 << 20


class WordCache:
    """Caches token ids by word. The cache is cleared when full, which affects only performance."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        max_bytes: int = _MAX_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._clear()

    def encode(
        self, words: pa.Array, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words split into texts by ``text_offsets``; return ids and per-text offsets."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._clear()
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary.cast(pa.string()))
        ids, word_offsets = flatten_lists(
            self._ids.take(cache_indices).take(dict_encoded.indices)
        )
        return ids, word_offsets[text_offsets]

    def _places(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and inserting any cache misses."""
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays(
                [self._ids, self._encode_words(new_words.to_pylist())]
            )
        return cache_indices

    def _clear(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))


def append_end_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text and return the updated ids and offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
