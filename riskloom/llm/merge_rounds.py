"""Vectorised byte-pair encoding of many words, in merge rounds over one flat symbol array."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd

from riskloom.llm.arrays import lengths_to_offsets, slices_by_weight

_NO_MERGE = np.iinfo(np.int32).max
_SYMBOL_BATCH_SIZE = 1 << 17
# A word of n characters takes up to n rounds, so longer ones are encoded in windows.
_WINDOW_SIZE = 256


class BpeMergeTable:
    """Lookup table from a pair of symbols to its merged piece and merge rank.

    A symbol is a piece id or, for an out-of-vocabulary character, ``n_ids`` plus its code point.
    Two pieces can merge if their concatenation is also a piece. The highest-scoring merge is
    applied first, and ties go to the leftmost pair.
    """

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]) -> None:
        self.n_ids = len(scores)
        self._pieces = {piece_id: piece for piece, piece_id in ids.items()}
        char_ids = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self._letters = pd.Index(char_ids.keys())
        self._letter_ids = np.array([*char_ids.values()])
        merge_rules = [
            (ids[piece[:split]], ids[piece[split:]], piece_id)
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        ]
        left, right, merged = np.array(merge_rules, np.int32).reshape(-1, 3).T
        ranks = np.unique(-np.array(scores), return_inverse=True)[1]
        self._pairs = pd.Index(_pair_keys(left, right))
        self._merged = merged
        # The last rank is a sentinel for pair index -1, which marks symbols that don't merge.
        self._ranks = np.append(ranks[merged], _NO_MERGE).astype(np.int32)

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning a flat symbol array and per-word offsets."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        if lengths.max() <= _WINDOW_SIZE:
            return self._encode_short(words, lengths)
        windows = [
            word[i : i + _WINDOW_SIZE]
            for word in words
            for i in range(0, len(word), _WINDOW_SIZE)
        ]
        symbols, offsets = self.encode(windows)
        encoded = [
            symbols[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]
        bounds = lengths_to_offsets(-(-lengths // _WINDOW_SIZE))
        reencode = functools.lru_cache(1024)(self._redo)
        merged = [
            _merge_windows(encoded[start:end], reencode)
            for start, end in zip(bounds, bounds[1:])
        ]
        return np.concatenate(merged).astype(np.int32), lengths_to_offsets(
            [len(word) for word in merged]
        )

    def _encode_short(
        self, words: Sequence[str], lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        encoded_batches = [
            self._merge(self._symbols("".join(words[batch])), lengths[batch])
            for batch in slices_by_weight(lengths, _SYMBOL_BATCH_SIZE)
        ]
        symbols, counts = map(np.concatenate, zip(*encoded_batches))
        return symbols, lengths_to_offsets(counts)

    def _symbols(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.int32).astype(np.int64)
        indices = self._letters.get_indexer(code_points)
        return np.where(
            indices >= 0, self._letter_ids[indices], self.n_ids + code_points
        ).astype(np.int32)

    def _merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each word's best merge per round, removing finished words from the array."""
        pairs = np.append(self._find(symbols[:-1], symbols[1:]), -1)
        pairs[np.cumsum(lengths) - 1] = -1
        word_ids = np.arange(len(lengths))
        n_words = len(lengths)
        final_symbols, final_word_ids = [], []
        while len(word_ids):
            starts = lengths_to_offsets(lengths)[:-1]
            ranks = self._ranks[pairs]
            best_ranks = np.minimum.reduceat(ranks, starts)
            active = best_ranks != _NO_MERGE
            best_indices = np.flatnonzero(ranks == np.repeat(best_ranks, lengths))
            leftmost = best_indices[np.searchsorted(best_indices, starts[active])]

            keep_mask = np.repeat(active, lengths)
            final_symbols.append(symbols[~keep_mask])
            final_word_ids.append(np.repeat(word_ids[~active], lengths[~active]))
            symbols[leftmost] = self._merged[pairs[leftmost]]
            keep_mask[leftmost + 1] = False
            positions = leftmost - starts[active]
            symbols = symbols[keep_mask]
            pairs = pairs[keep_mask]
            word_ids = word_ids[active]
            lengths = lengths[active] - 1

            merged = lengths_to_offsets(lengths)[:-1] + positions
            pairs[merged] = -1
            changed = np.concatenate(
                [merged[positions > 0] - 1, merged[positions < lengths - 1]]
            )
            pairs[changed] = self._find(symbols[changed], symbols[changed + 1])
        symbol_word_ids = np.concatenate(final_word_ids)
        order = np.argsort(symbol_word_ids, kind="stable")
        return np.concatenate(final_symbols)[order], np.bincount(
            symbol_word_ids, minlength=n_words
        )

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(_pair_keys(left, right))

    def _redo(self, symbols: tuple[int, ...]) -> list[int]:
        """Decode the symbols to text and re-encode it as a single word."""
        text = "".join(
            self._pieces.get(symbol) or chr(symbol - self.n_ids) for symbol in symbols
        )
        return self._merge(self._symbols(text), np.array([len(text)]))[0].tolist()


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) * (2**32 + 15) + right


def _merge_windows(
    windows: Sequence[list[int]], reencode: Callable[[tuple[int, ...]], list[int]]
) -> list[int]:
    """Merge the encodings of consecutive windows into the exact encoding of the full text.

    A symbol sequence is the correct encoding of its text if every adjacent pair is the correct
    encoding of its own text. It is therefore enough to re-encode around each window boundary,
    doubling the context until the outermost symbols are unchanged.
    """
    merged = windows[0]
    for window in windows[1:]:
        context_size = 4
        while True:
            before = merged[-context_size:]
            after = window[:context_size]
            boundary = reencode((*before, *after))
            is_left_stable = len(merged) <= context_size or boundary[0] == before[0]
            if is_left_stable and (
                len(window) <= context_size or boundary[-1] == after[-1]
            ):
                break
            context_size *= 2
        merged[-context_size:] = boundary + window[context_size:]
    return merged
