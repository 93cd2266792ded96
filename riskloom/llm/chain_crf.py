"""A binary linear-chain conditional random field (CRF), vectorised over a batch of texts.

Each token has an emission score computed from its spelling and its neighbours. With two tags, the
transition matrix reduces to a single weight, ``coupling``, for two consecutive tagged tokens.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from riskloom.llm.arrays import lengths_to_offsets, splitmix64

_PREFIX_LENGTHS = (8, 7, 6, 5, 4, 3)
_SUFFIX_LENGTHS = (4,)
_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_SCORE = 30.0
_MIN_UNTAGGED_COUNT = 3


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens (runs of letters, marks and digits) of a batch of texts, stored as flat arrays.

    ``text_offsets`` delimits each text's tokens, and ``starts`` and ``ends`` are code point offsets
    within a text. ``forms`` holds the ID of each token's lowercase form. ``features`` has one row
    of hashes per form: the whole token, prefixes of decreasing length, a suffix, and finally two
    context features that apply to the next and the previous token.
    """

    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    forms: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> TokenizedTexts:
        code_points = _lowercase_code_points(" ".join(["", *texts, ""]))
        in_token = code_points != 0
        boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        forms, features = _spelling_features(code_points, starts, ends)
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        text_offsets = np.searchsorted(starts, text_starts)
        base_offsets = np.repeat(text_starts[:-1], np.diff(text_offsets))
        return cls(
            text_offsets, starts - base_offsets, ends - base_offsets, forms, features
        )

    def texts(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(
            np.arange(len(self.text_offsets) - 1), np.diff(self.text_offsets)
        )

    def continues(self) -> np.ndarray:
        """Return, for each token except the last, whether the next token is in the same text."""
        return np.diff(self.texts()) == 0


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters: a weight per feature in ``keys``, a bias and a transition weight."""

    keys: pd.Index
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        tokens: TokenizedTexts,
        tags: np.ndarray,
        text_weights: np.ndarray,
        l2_penalty: float,
        n_steps: int,
    ) -> ChainCrf:
        """Maximise the weighted conditional likelihood of the tags, with L2 regularisation.

        Uses Rprop (the sign of the gradient with an adaptive step size per weight), which suits
        features whose frequencies differ by orders of magnitude. If no token is tagged, the
        returned model tags nothing.
        """
        if not tags.any():
            return cls(pd.Index([], np.uint64), np.zeros(0), -_MAX_SCORE, 0.0)
        keys = _select_features(tokens, tags)
        feature_ids = _feature_indices(keys, tokens)
        same_text = tokens.continues()
        token_weights = text_weights[tokens.texts()]
        tagged_pairs = tags[1:] & tags[:-1]

        def gradient(params: np.ndarray) -> np.ndarray:
            unary, pairwise = cls(keys, params[:-2], *params[-2:])._infer(
                tokens, feature_ids, same_text
            )
            residuals = (unary - tags) * token_weights
            coupling_grad = (
                (pairwise - tagged_pairs) * same_text * token_weights[1:]
            ).sum()
            feature_grads = _feature_sums(
                residuals, tokens, feature_ids, same_text, len(keys)
            )
            return (
                np.append(feature_grads, [residuals.sum(), coupling_grad])
                + l2_penalty * params
            )

        params = np.zeros(len(keys) + 2)
        params[-2] = math.log(np.average(tags, weights=token_weights))
        step_sizes = np.full_like(params, 0.1)
        prev_signs = np.zeros_like(params)
        for _ in range(n_steps):
            signs = np.sign(gradient(params))
            agreement = signs * prev_signs
            step_sizes = np.minimum(
                step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1.0),
                1.0,
            )
            prev_signs = np.where(agreement < 0, 0, signs)
            params -= prev_signs * step_sizes
        return cls(keys, params[:-2], *params[-2:])

    def marginals(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return the marginal probability that each token is tagged, given its whole text."""
        if not len(tokens.forms):
            return np.zeros(0)
        return self._infer(
            tokens, _feature_indices(self.keys, tokens), tokens.continues()
        )[0]

    def _infer(
        self, tokens: TokenizedTexts, feature_ids: np.ndarray, same_text: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        weights = np.append(0.0, self.weights)[feature_ids]
        scores = (self.bias + weights[:, :-2].sum(axis=1))[tokens.forms]
        scores[1:] += weights[:, -2].take(tokens.forms[:-1]) * same_text
        scores[:-1] += weights[:, -1].take(tokens.forms[1:]) * same_text
        return forward_backward(scores, self.coupling * same_text)


def forward_backward(
    scores: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each token, and each adjacent pair, is tagged.

    ``couplings`` holds the transition weights between adjacent tokens. A zero splits the chain,
    for example at a text boundary.
    """
    odds = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    transitions = np.exp(couplings)
    messages = _forward_messages(odds, transitions)
    forward = odds * messages
    backward = odds * _forward_messages(odds[::-1], transitions[::-1])[::-1]
    marginal_odds = backward * messages
    joint = forward[:-1] * transitions * backward[1:]
    return marginal_odds / (1 + marginal_odds), joint / (
        1 + forward[:-1] + backward[1:] + joint
    )


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the forward messages: the factor by which preceding tokens scale each token's odds.

    The chain is split into sqrt(n) blocks that are scanned together. The first pass multiplies each
    block's 2x2 transfer matrices to get its incoming message; the second pass propagates that
    message through the block. The result is exact, and even long texts need no per-token loop.
    """
    block_size = math.isqrt(len(odds)) + 1

    def to_blocks(values: np.ndarray) -> np.ndarray:
        padded = np.append(values, np.ones(block_size * block_size - len(values)))
        return padded.reshape(block_size, block_size).T.copy()

    steps = list(zip(to_blocks(odds), to_blocks(transitions)))
    upper, lower = np.eye(2)[:, :, None] * np.ones(block_size)
    for token_odds, transition in steps:
        tagged = token_odds * upper
        upper = transition * tagged + lower
        lower = tagged + lower
        scale = lower[0] + lower[1]
        upper, lower = upper / scale, lower / scale

    incoming = [1.0]
    for a, b, c, d in np.vstack([upper, lower]).T[:-1].tolist():
        incoming.append((a * incoming[-1] + b) / (c * incoming[-1] + d))

    messages = [np.array(incoming)]
    for token_odds, transition in steps[:-1]:
        tagged = token_odds * messages[-1]
        messages.append((transition * tagged + 1) / (tagged + 1))
    return np.stack(messages, axis=1).ravel()[: len(odds)]


def _feature_indices(keys: pd.Index, tokens: TokenizedTexts) -> np.ndarray:
    """Return the 1-based index of each feature in ``keys``, or 0 for an unknown feature."""
    return keys.get_indexer(tokens.features.ravel()).reshape(tokens.features.shape) + 1


def _select_features(tokens: TokenizedTexts, tags: np.ndarray) -> pd.Index:
    """Select the features that occur on a tagged token or meet the minimum untagged count."""
    counts = np.bincount(tokens.forms, np.where(tags, _MIN_UNTAGGED_COUNT, 1))
    codes, keys = pd.factorize(tokens.features.ravel())
    totals = np.bincount(codes, np.repeat(counts, tokens.features.shape[1]))
    return pd.Index(keys[totals >= _MIN_UNTAGGED_COUNT])


def _feature_sums(
    values: np.ndarray,
    tokens: TokenizedTexts,
    feature_ids: np.ndarray,
    same_text: np.ndarray,
    n_keys: int,
) -> np.ndarray:
    """For each known feature, sum ``values`` over the tokens whose score it contributes to."""
    n_forms = len(feature_ids)
    per_form = np.empty(feature_ids.shape)
    per_form[:, :-2] = np.bincount(tokens.forms, values, n_forms)[:, None]
    per_form[:, -2] = np.bincount(tokens.forms[:-1], values[1:] * same_text, n_forms)
    per_form[:, -1] = np.bincount(tokens.forms[1:], values[:-1] * same_text, n_forms)
    return np.bincount(feature_ids.ravel(), per_form.ravel(), n_keys + 1)[1:]


def _lowercase_code_points(text: str) -> np.ndarray:
    """Return the lowercased code points, with zero for characters that are not part of a token."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), np.uint32)
    for code_point in np.flatnonzero(counts).tolist():
        if unicodedata.category(chr(code_point))[0] in "LMN":
            lookup[code_point] = ord(chr(code_point).lower()[0])
    return lookup[code_points]


def _spelling_features(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign form IDs and hash each form's features. Prefix sums give O(1) substring hashes."""
    prefix_sums = _powers(_HASH_BASE, len(code_points))
    prefix_sums *= code_points
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(code_points))

    def hash_substring(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return splitmix64(
            (prefix_sums[end - 1] - prefix_sums[start - 1]) * inverse_powers[start]
        )

    forms, form_hashes = pd.factorize(hash_substring(starts, ends))
    representatives = np.zeros(len(form_hashes), np.int64)
    representatives[forms] = np.arange(len(forms))
    start = starts[representatives]
    end = ends[representatives]
    affix_hashes = [
        hash_substring(start, np.minimum(start + n, end)) for n in _PREFIX_LENGTHS
    ]
    affix_hashes += [
        hash_substring(np.maximum(end - n, start), end) for n in _SUFFIX_LENGTHS
    ]
    features = np.column_stack([form_hashes, *affix_hashes, form_hashes, form_hashes])
    return forms, features + np.arange(features.shape[1], dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)
