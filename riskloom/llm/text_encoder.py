"""Encode text to token ids using a Hugging Face ``tokenizers`` vocabulary."""

from __future__ import annotations

import itertools
import os
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskloom.llm.arrays import (
    binary_array,
    split_batches_by_bytes,
    flatten_binary,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    slices_by_weight,
)
from riskloom.llm.word_cache import WordCache, append_end_id

_BATCH_BYTES = 5 << 20
_CHARS_PER_CALL = 1 << 16
_WORDS_PER_LINE = 256
# Used to detect whether whitespace, case or adjacent words affect the token ids.
_PROBE_TEXT = (
    " It's  a\tTest,\n\nof 12 34\r\n(two) Spaces.) x.y Z\u0301, 'll \u0301e\x0b\x0c. "
)
_OTHER, _SPACE, _STOP, _SMALL, _CAPITAL = range(5)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(b".,;:!?#$%&*)")] = _STOP
_BYTE_CLASSES[list(string.ascii_lowercase.encode())] = _SMALL
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = _CAPITAL


@dataclass(frozen=True)
class TextEncoder:
    """Encodes full texts without special tokens and appends ``end_id`` to each.

    A tokenizer that uses an end-of-word suffix and ignores whitespace and case encodes each word
    independently. In that case each task caches word encodings and calls the tokenizer only on
    cache misses, which is much faster.
    """

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> TextEncoder:
        """Load the tokenizer definition on the driver; executors don't need access to the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield record batches with the flattened token ids of their ``text`` and the row offsets."""
        # Spark already runs one task per core, so tokenizer threads would only oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode_words = _build_word_encoder(tokenizer)
        cache = encode_words and WordCache(encode_words)
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            if cache:
                ids, offsets = cache.encode(*_words(batch["text"]))
            else:
                ids, offsets = flatten_lists(
                    _encode_texts(tokenizer, batch["text"].to_pylist())
                )
            yield batch, *append_end_id(ids, offsets, self.end_id)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before whitespace and trailing punctuation, and lowercase each word's first letter.

    This lets "Word", "word" and "word," share one cache entry.
    """
    data, offsets = flatten_binary(texts)
    byte_classes = _BYTE_CLASSES[data]
    is_space = byte_classes == _SPACE
    data = np.where(is_space, np.uint8(ord(" ")), data)
    data[1:][is_space[:-1] & (byte_classes[1:] == _CAPITAL)] += ord("a") - ord("A")
    is_word_start = np.append(is_space, True)
    is_word_start[1:-1] |= (byte_classes[1:] == _STOP) & (byte_classes[:-1] >= _SMALL)
    is_word_start[offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    return binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _build_word_encoder(
    tokenizer: Tokenizer,
) -> Callable[[Sequence[str]], pa.ListArray] | None:
    """Return a per-word encoder if it produces the same ids as full-text encoding, otherwise None."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix:
        return None
    ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
    ends_word[
        [
            token_id
            for token, token_id in tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ]
    ] = True
    encode_words = partial(_encode_words, tokenizer, ends_word)

    added_tokens = " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    probe = f"{_PROBE_TEXT} {added_tokens} {added_tokens.title()}"
    words = _words(pa.array([probe]))[0].cast(pa.string()).to_pylist()
    ids_match = (
        encode_words(words).flatten() == _encode_texts(tokenizer, [probe]).flatten()
    )
    return encode_words if ids_match else None


def _encode_words(
    tokenizer: Tokenizer, ends_word: np.ndarray, words: Sequence[str]
) -> pa.ListArray:
    """Encode words, joining the alphabetic ones into lines to amortize the per-call overhead.

    Each alphabetic word has exactly one end-of-word token, which is used to split the ids per word.
    """
    stripped = np.array([word.lstrip(" ") for word in words], object)
    is_alpha = np.fromiter(map(str.isalpha, stripped), bool)
    lines = [
        " ".join(line)
        for line in itertools.batched(stripped[is_alpha], _WORDS_PER_LINE)
    ]
    ids = _encode_texts(tokenizer, lines).flatten().to_numpy()
    alpha_ids = list_array(ids, np.append(0, np.flatnonzero(ends_word[ids]) + 1))
    if len(alpha_ids) != is_alpha.sum():
        return _encode_texts(tokenizer, words)
    encoded = pa.concat_arrays(
        [_encode_texts(tokenizer, stripped[~is_alpha].tolist()), alpha_ids]
    )
    return encoded.take(np.argsort(np.argsort(is_alpha, kind="stable")))


def _encode_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> pa.ListArray:
    id_chunks, lengths = [np.zeros(0, np.int32)], []
    for batch_slice in slices_by_weight(
        np.fromiter(map(len, texts), np.int64), _CHARS_PER_CALL
    ):
        encodings = tokenizer.encode_batch_fast(
            texts[batch_slice], add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        id_chunks.append(np.fromiter(itertools.chain.from_iterable(id_lists), np.int32))
        lengths += map(len, id_lists)
    return list_array(np.concatenate(id_chunks), lengths_to_offsets(lengths))
