"""Detect and redact personally identifiable information (PII) using weak supervision.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. A single
pass over the corpus counts the vote patterns. From these counts, expectation-maximisation estimates
each labeler's reliability, and the resulting soft labels train a logistic span classifier.
Inference is a column expression, so no text is shuffled or leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrays import bind_once, prefix_scan
from riskloom.llm.expressions import extract_spans, text_or_empty
from riskloom.llm.label_model import LabelModel, fit_classifier
from riskloom.llm.pii_finders import (
    EVIDENCE_FUNCTIONS,
    RECOGNIZERS,
    NEGATIVE_LABELERS,
    POSITIVE_LABELERS,
    find_candidate_spans,
)

PII_KINDS = tuple(dict.fromkeys(recognizer.kind for recognizer in RECOGNIZERS))
LABELERS = (*POSITIVE_LABELERS, *NEGATIVE_LABELERS)
_REGEX_VALID_INDEX = LABELERS.index("regex_valid")
_POSITIVE_VOTE_MASK = (1 << len(POSITIVE_LABELERS)) - 1


@dataclass(frozen=True)
class PiiModel:
    """Labeler reliabilities and span classifier weights for each recognizer."""

    reliabilities: Sequence[LabelModel]
    weights: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, docs: DataFrame, text_column: str = "text") -> PiiModel:
        """Fit on all candidate spans in the corpus, falling back to the priors if there are none."""
        pattern_counts = (
            docs.select(F.inline(find_candidate_spans(text_or_empty(text_column))))
            .groupBy("finder", "evidence")
            .count()
        )
        count_table = np.array(sorted(pattern_counts.collect()), np.int64).reshape(
            -1, 3
        )
        fits = [
            _fit_recognizer(*count_table[count_table[:, 0] == i, 1:].T, recognizer.base)
            for i, recognizer in enumerate(RECOGNIZERS)
        ]
        return cls(*zip(*fits))

    def find(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id and its :meth:`spans`."""
        return docs.select(id_column, self.spans(F.col(text_column)).alias("spans"))

    def redact(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Replace each span with a marker such as ``[EMAIL]``; overlapping spans share one marker.

        All rows and all other columns are preserved. Null texts and texts without spans are
        unchanged.
        """
        text = F.col(text_column)

        def redact_text(spans: Column) -> Column:
            return F.when(F.size(spans) > 0, _redact_spans(text, spans)).otherwise(text)

        return docs.withColumn(text_column, bind_once(self.spans(text), redact_text))

    def spans(self, text: Column) -> Column:
        """Return the PII spans in a text, sorted by ``start`` and then in ``PII_KINDS`` order.

        Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and the
        classifier's ``probability``. ``base`` spans, the valid matches of the four base patterns,
        are always included. Other spans accepted by the classifier are included unless they are
        contained in a span already found. A null text has no spans.
        """
        scored = F.transform(find_candidate_spans(text_or_empty(text)), self._scored)
        accepted = F.filter(scored, lambda span: span.base | (span.probability >= 0.5))
        sorted_spans = _sort_spans(
            accepted, lambda span: [span.start, -span.end, ~span.base]
        )
        kinds = F.lit(list(PII_KINDS))
        return _sort_spans(
            bind_once(sorted_spans, _drop_covered_spans),
            lambda span: [span.start, F.array_position(kinds, span.kind)],
        )

    def _scored(self, candidate: Column) -> Column:
        recognizer_index = candidate.finder
        evidence = candidate.evidence
        features = [
            F.lit(1),
            (evidence.bitwiseAND(_POSITIVE_VOTE_MASK) == 0).cast("int"),
            *(F.getbit(evidence, F.lit(bit)) for bit in range(len(EVIDENCE_FUNCTIONS))),
        ]
        weights = F.array(*(F.lit(list(vector)) for vector in self.weights))[
            recognizer_index
        ]
        terms = F.zip_with(
            weights, F.array(*features), lambda weight, value: weight * value
        )
        log_odds = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
        is_base_recognizer = F.lit([recognizer.base for recognizer in RECOGNIZERS])[
            recognizer_index
        ]
        return F.struct(
            F.lit([recognizer.kind for recognizer in RECOGNIZERS])[
                recognizer_index
            ].alias("kind"),
            candidate.start.alias("start"),
            candidate.end.alias("end"),
            (
                is_base_recognizer
                & (F.getbit(evidence, F.lit(_REGEX_VALID_INDEX)) == 1)
            ).alias("base"),
            (1 / (1 + F.exp(-log_odds))).alias("probability"),
        )


def _fit_recognizer(
    evidence: np.ndarray, counts: np.ndarray, is_base: bool
) -> tuple[LabelModel, list[float]]:
    bits = (evidence[:, None] >> np.arange(len(EVIDENCE_FUNCTIONS)) & 1).astype(bool)
    votes, features = np.hsplit(bits, [len(LABELERS)])
    known_positive = votes[:, _REGEX_VALID_INDEX] & is_base
    model = LabelModel.fit(
        votes, np.isin(LABELERS, list(POSITIVE_LABELERS)), counts, known_positive
    )
    design = np.hstack([model.design(votes), features])
    initial_weights = np.append(model.log_odds(), np.zeros(features.shape[1]))
    return (
        model,
        fit_classifier(
            design, model.posterior(votes, known_positive), counts, initial_weights
        ).tolist(),
    )


def _sort_spans(spans: Column, sort_keys: Callable[[Column], list[Column]]) -> Column:
    def with_sort_keys(span: Column) -> Column:
        key_fields = (key.alias(f"key{i}") for i, key in enumerate(sort_keys(span)))
        return F.struct(*key_fields, span.alias("span"))

    return F.transform(
        F.sort_array(F.transform(spans, with_sort_keys)), lambda item: item.span
    )


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of span ends, before each span and after the last one."""
    ends = F.array_prepend(F.transform(spans, lambda span: span.end), 0)
    return prefix_scan(ends, F.greatest)


def _drop_covered_spans(spans: Column) -> Column:
    return bind_once(
        _running_max_end(spans),
        lambda max_ends: F.filter(
            spans, lambda span, i: span.base | (span.end > max_ends[i])
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_gap(max_end: Column, i: Column) -> Column:
        """Return the range up to the next span, plus its marker unless it overlaps an earlier span."""
        span = F.get(spans, i)
        end = F.when(i < F.size(spans), span.start).otherwise(
            F.length(text_or_empty(text))
        )
        marker = F.when(
            end >= max_end, F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        )
        return F.struct(
            max_end.alias("start"), end.alias("end"), marker.alias("marker")
        )

    def concat_gaps(gaps: Column) -> Column:
        segments = extract_spans(text_or_empty(text), gaps)
        with_markers = F.zip_with(
            segments, gaps, lambda segment, gap: F.concat_ws("", segment, gap.marker)
        )
        return F.concat_ws("", with_markers)

    return bind_once(F.transform(_running_max_end(spans), build_gap), concat_gaps)
