"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The model trains on word-level labels. If only document labels are available, weak word labels are
derived first: a word in a toxic document is tagged if its spelling is far more common in toxic
documents than in clean ones. Training uses a bounded sample; scoring covers every text in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import split_batches_by_bytes, list_array
from riskloom.llm.chain_crf import ChainCrf, TokenizedTexts
from riskloom.llm.expressions import text_or_empty

_SCORES_SCHEMA = (
    "id long, score double, spans array<struct<start:int, end:int, probability:double>>"
)
_BATCH_BYTES = 2 << 20
# A cue's minimum toxic-to-clean frequency ratio (observed, then lower bound) and the bound's z-score.
_CUE_RATIO = 15.0
_CERTAIN_CUE_RATIO = 2.0
_CUE_DEVIATIONS = 3.0
_MIN_CUE_OCCURRENCES = 5
# Candidate thresholds at which one, two or three high-confidence words make a document toxic.
_EVIDENCE_THRESHOLDS = (0.7, 1.2, 2.2)


@dataclass(frozen=True)
class ToxicityTagger:
    """A fitted CRF and its decision threshold, the evidence at which a document scores 0.5."""

    crf: ChainCrf
    tipping_point: float

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, a toxicity ``score`` from 0 to 1, and its toxic ``spans``.

        A span is a run of words with a toxic probability of at least 0.5, and reports the maximum
        of those probabilities. Offsets are in code points, with an exclusive end. The score
        increases with the total word evidence and is 0.5 at ``tipping_point``. Null texts and texts
        without words score 0. Rows are scored independently, with no shuffle.
        """
        texts = docs.select(
            F.col(id_column).cast("long").alias("id"),
            text_or_empty(text_column).alias("text"),
        )
        return texts.mapInArrow(self._score, _SCORES_SCHEMA).withColumnRenamed(
            "id", id_column
        )

    def _score(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
            words = TokenizedTexts.of(batch["text"].to_pylist())
            marginals = self.crf.marginals(words)
            odds = (_document_evidence(words, marginals) / self.tipping_point) ** 2
            scores = odds / (1 + odds)
            columns = [batch["id"], scores, _marginals_to_spans(words, marginals)]
            yield pa.record_batch(columns, ["id", "score", "spans"])


@dataclass(frozen=True)
class ToxicityTrainer:
    """Fits a ``ToxicityTagger`` on a stratified sample of labelled documents.

    Each class is sampled in a seeded order, up to ``max_documents`` and ``max_characters``. Texts
    are deduplicated and never truncated. Sample weights restore the class proportions of the full
    label set. Duplicate labels count once, and labels without an id, value or text are ignored.
    Without toxic examples every score is close to 0.
    """

    max_documents: int = 5000
    max_characters: int = 4_000_000
    penalty: float = 0.5
    n_steps: int = 50
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"

    def fit_documents(
        self, docs: DataFrame, labels: DataFrame, column: str
    ) -> ToxicityTagger:
        """Fit on ``labels`` whose ``column`` is 1 for toxic documents and 0 for clean ones."""
        targets = labels.select(
            self.id_column, F.col(column).cast("int") != 0, F.lit(None)
        )
        rows, words, weights = self._sample(docs, targets)
        tags = _tag_cue_words(words, np.array([row.toxic for row in rows], bool))
        return self._fit(rows, words, tags, weights)

    def fit_spans(
        self, docs: DataFrame, labels: DataFrame, column: str
    ) -> ToxicityTagger:
        """Fit on ``labels`` whose ``column`` lists any toxic spans (``start``, ``end``)."""
        targets = labels.select(self.id_column, F.array_size(column) > 0, column)
        rows, words, weights = self._sample(docs, targets)
        tags = _tag_words_in_spans(words, [row.spans for row in rows])
        return self._fit(rows, words, tags, weights)

    def _fit(
        self,
        rows: Sequence[Row],
        words: TokenizedTexts,
        tags: np.ndarray,
        weights: np.ndarray,
    ) -> ToxicityTagger:
        """Fit the CRF, then pick the lowest threshold that minimizes weighted training error."""
        crf = ChainCrf.fit(words, tags, weights, self.penalty, self.n_steps)
        evidence = _document_evidence(words, crf.marginals(words))
        is_toxic = [row.toxic for row in rows]
        threshold = min(
            _EVIDENCE_THRESHOLDS, key=lambda t: weights @ ((evidence >= t) != is_toxic)
        )
        return ToxicityTagger(crf, threshold)

    def _sample(
        self, docs: DataFrame, targets: DataFrame
    ) -> tuple[list[Row], TokenizedTexts, np.ndarray]:
        targets = (
            targets.toDF("id", "toxic", "spans")
            .dropna(subset=["id", "toxic"])
            .distinct()
        )
        targets = targets.withColumn("draw", F.xxhash64("id", F.lit(self.seed)))
        toxic_sample, clean_sample = (
            targets.where(F.col("toxic") == value)
            .orderBy("draw")
            .limit(self.max_documents)
            for value in (True, False)
        )
        texts = docs.select(
            F.col(self.id_column).alias("id"),
            text_or_empty(self.text_column).alias("text"),
        ).where(F.length("text").between(1, self.max_characters))
        class_window = Window.partitionBy("toxic").orderBy("draw", "text")
        rows = sorted(
            texts.join(F.broadcast(toxic_sample.union(clean_sample)), "id")
            .groupBy("toxic", "text")
            .agg(F.min("draw").alias("draw"), F.min_by("spans", "draw").alias("spans"))
            .withColumn("so_far", F.sum(F.length("text")).over(class_window))
            .where(F.col("so_far") <= self.max_characters)
            .collect()
        )
        classes = np.array([row.toxic for row in rows], int)
        class_counts = dict(targets.groupBy("toxic").count().collect())
        weights = (
            np.array([class_counts[row.toxic] for row in rows])
            / np.bincount(classes)[classes]
        )
        return (
            rows,
            TokenizedTexts.of([row.text for row in rows]),
            weights / weights.min(initial=np.inf),
        )


def _document_evidence(words: TokenizedTexts, marginals: np.ndarray) -> np.ndarray:
    """Sum the squared marginals per text. Squaring downweights low-probability words."""
    return np.bincount(words.texts(), marginals**2, len(words.text_offsets) - 1)


def _tag_cue_words(words: TokenizedTexts, is_toxic_text: np.ndarray) -> np.ndarray:
    """Tag the words in toxic texts whose form, prefix or suffix is predictive of toxicity.

    Features are evaluated from most to least specific, each on the forms not yet tagged, so that
    an insult doesn't cause false positives on ordinary words that share its prefix.
    """
    in_toxic = is_toxic_text[words.texts()]
    if in_toxic.all() or not in_toxic.any():
        return np.zeros_like(in_toxic)
    toxic_counts = _count_distinct_contexts(words, in_toxic)
    clean_counts = _count_distinct_contexts(words, ~in_toxic)
    baseline_odds = toxic_counts.sum() / clean_counts.sum()
    is_tagged = np.zeros(len(words.features), bool)
    for feature in words.features[:, :-2].T:
        codes = pd.factorize(feature)[0]
        n_toxic, n_clean = (
            np.bincount(codes, counts * ~is_tagged)
            for counts in (toxic_counts, clean_counts)
        )
        rate_lower_bound = _wilson_lower_bound(
            n_toxic, np.maximum(n_toxic + n_clean, 1)
        )
        is_predictive = (n_toxic >= _CUE_RATIO * baseline_odds * n_clean) & (
            rate_lower_bound / (1 - rate_lower_bound)
            >= _CERTAIN_CUE_RATIO * baseline_odds
        )
        is_tagged |= (is_predictive & (n_toxic >= _MIN_CUE_OCCURRENCES))[codes]
    return is_tagged[words.forms] & in_toxic


def _count_distinct_contexts(words: TokenizedTexts, mask: np.ndarray) -> np.ndarray:
    """Count each form once per text and per neighbour, so duplicate passages add little weight."""
    n_forms = len(words.features)
    contexts = (words.texts(), np.roll(words.forms, 1), np.roll(words.forms, -1))
    distinct_pairs = (
        pd.unique(context[mask] * n_forms + words.forms[mask]) for context in contexts
    )
    n_texts, n_left, n_right = (
        np.bincount(pairs % n_forms, minlength=n_forms) for pairs in distinct_pairs
    )
    return np.minimum(n_texts, np.maximum(n_left, n_right))


def _wilson_lower_bound(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
    """Return the lower bound of the Wilson score interval for a proportion."""
    z = _CUE_DEVIATIONS
    margin = z * np.sqrt(successes * (trials - successes) / trials + z**2 / 4)
    return (successes + z**2 / 2 - margin) / (trials + z**2)


def _tag_words_in_spans(
    words: TokenizedTexts, spans_by_text: Sequence[Sequence[Row]]
) -> np.ndarray:
    tags = np.zeros(len(words.forms), bool)
    for text_index, spans in enumerate(spans_by_text):
        text_slice = slice(*words.text_offsets[text_index : text_index + 2])
        for span in spans:
            if span and None not in (span["start"], span["end"]):
                tags[text_slice] |= (words.starts[text_slice] < span["end"]) & (
                    words.ends[text_slice] > span["start"]
                )
    return tags


def _marginals_to_spans(words: TokenizedTexts, marginals: np.ndarray) -> pa.ListArray:
    toxic_indices = np.flatnonzero(marginals >= 0.5)
    text_indices = words.texts()[toxic_indices]
    # Adding the text index creates a gap at each text boundary, so a span never crosses texts.
    run_starts = np.flatnonzero(np.diff(toxic_indices + text_indices, prepend=-2) > 1)
    fields = {
        "start": words.starts[toxic_indices[run_starts]].astype(np.int32),
        "end": np.maximum.reduceat(words.ends[toxic_indices], run_starts).astype(
            np.int32
        ),
        "probability": np.maximum.reduceat(marginals[toxic_indices], run_starts),
    }
    offsets = np.searchsorted(
        text_indices[run_starts], np.arange(len(words.text_offsets))
    )
    return list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), offsets
    )
