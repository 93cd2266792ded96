"""Mix sources according to target weights, matching each source's budget to the word.

Each source is repeated for as many full epochs as its target allows. The remainder is a subset-sum
problem over its document counts by exact length, solved by bounded-knapsack dynamic programming.
A seeded hash determines which documents of each length are sampled.

The sampling plan has one row per source and length, regardless of the number of documents, and is
applied by joining the documents to it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.expressions import WORD_PATTERN, content_hash, text_or_empty
from riskloom.operators.running import running_sum
from riskloom.operators.skew import broadcast_if_small
from riskloom.session import stage
from riskloom.sources.scratch import ScratchDirectory

_PLAN_KEYS = ["source", "size"]
_QUOTAS_SCHEMA = (
    "source string, size long, source_size long, target double, epochs long, quota long"
)
# The part of a budget that is solved exactly. The rest is allocated proportionally across lengths.
_KNAPSACK_WORDS = 1 << 16


@dataclass(frozen=True)
class Mixture:
    """A data mixture that splits ``share`` times the corpus size across sources by ``weights``.

    ``weights`` is either a mapping from source to weight (0 for omitted sources) or a sequence that
    is cycled over the sources in code-point order, with the null source last. No document is
    sampled more than ``max_epochs`` times; a source's shortfall is redistributed to the others by
    weight.

    A document's size is its word count, or ``size_column`` if given. Documents with a null or zero
    size are never sampled. Rows with a duplicate or null id each count as a document, so targets
    are met even with identical rows. Results are deterministic for a given seed, regardless of
    partitioning.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_column: str = "doc_id"
    source_column: str = "source"
    text_column: str = "text"
    size_column: str | None = None

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and nothing in it may be negative"
            )

    def allot(self, docs: DataFrame) -> DataFrame:
        """Return each row's id and ``size``, its source's size and ``target``, and its allocation."""
        sized = stage(self._sized(docs, self.id_column))
        return _with_copy_counts(sized, self._plan(sized)).select(
            "row.*",
            "size",
            "source_size",
            "target",
            F.expr("copies * size AS taken"),
            "copies",
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return each row, with all its columns, once for every time it is sampled."""
        sized = self._sized(docs, "*")
        with ScratchDirectory(docs.sparkSession) as scratch:
            plan = self._plan(scratch.stage(sized.drop("row")))
        repeats = F.array_repeat(F.lit(0), F.col("copies").cast("int"))
        return (
            _with_copy_counts(sized, plan)
            .withColumn("copy", F.explode(repeats))
            .select("row.*")
        )

    def _sized(self, docs: DataFrame, payload_columns: str) -> DataFrame:
        """Select ``source``, ``size`` and ``draw``, with ``payload_columns`` in a ``row`` struct."""
        if self.size_column:
            size = F.greatest(self.size_column, F.lit(0))
        else:
            size = F.regexp_count(text_or_empty(self.text_column), F.lit(WORD_PATTERN))
        return docs.select(
            F.struct(payload_columns).alias("row"),
            _source_key(F.col(self.source_column)).alias("source"),
            size.cast("long").alias("size"),
            F.xxhash64(self.id_column, F.lit(self.seed)).alias("draw"),
        )

    def _plan(self, sized: DataFrame) -> DataFrame:
        """Compute the full ``epochs`` and the ``last_draw`` cutoff for each source and size.

        Rows with a draw up to the cutoff get one extra copy. If several rows tie at the cutoff,
        ``surplus`` is the number of them that exceed the quota.
        """
        with ScratchDirectory(sized.sparkSession) as scratch:
            size_counts = scratch.stage(sized.groupBy("source", "size").count())
            sources = size_counts.groupBy("source").agg(
                F.expr("sum(size * count) AS source_size")
            )
            targets = self._targets(
                scratch.stage(self._weighted(scratch.stage(sources)))
            )
            # A source of n words has at most sqrt(2n) distinct lengths, so these groups stay small.
            quotas = scratch.stage(
                size_counts.join(broadcast_if_small(targets), "source")
                .groupBy("source")
                .applyInArrow(lambda group: self._quotas(group), _QUOTAS_SCHEMA)
            )
            ranked = running_sum(
                sized.withColumn("rank", F.lit(1)), _PLAN_KEYS, "draw", ["rank"]
            )
            cutoffs = (
                ranked.join(broadcast_if_small(quotas.filter("quota > 0")), _PLAN_KEYS)
                .filter("rank >= quota")
                .groupBy(_PLAN_KEYS)
                .agg(
                    F.min("draw").alias("last_draw"),
                    F.expr("min(rank - quota) AS surplus"),
                )
            )
            return stage(quotas.join(cutoffs, _PLAN_KEYS, "left"))

    def _weighted(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            source_keys = F.array(*(_source_key(F.lit(name)) for name in self.weights))
            weight_map = F.map_from_arrays(
                source_keys, F.lit(list(map(float, self.weights.values())))
            )
            return sources.withColumn(
                "weight", F.coalesce(weight_map[F.col("source")], F.lit(0.0))
            )
        numbered = running_sum(
            sources.withColumn("number", F.lit(1)), [], "source", ["number"]
        )
        weight_index = ((F.col("number") - 1) % len(self.weights)).cast("int")
        return numbered.withColumn(
            "weight", F.lit(list(map(float, self.weights)))[weight_index]
        )

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Compute each source's target by water-filling.

        The level, in words per unit of weight, increases until the uncapped sources use up the
        budget.
        """
        cap = self.max_epochs * F.col("source_size")
        level = 0.0
        while True:
            is_capped = cap <= level * F.col("weight")
            remaining_budget, uncapped_weight = sources.select(
                self.share * F.sum("source_size")
                - F.sum(F.when(is_capped, cap).otherwise(0)),
                F.sum(F.when(~is_capped, F.col("weight"))),
            ).first()
            if not uncapped_weight or remaining_budget / uncapped_weight <= level:
                target = F.least(level * F.col("weight"), cap)
                return sources.select("source", "source_size", target.alias("target"))
            level = remaining_budget / uncapped_weight

    def _quotas(self, size_counts: pa.Table) -> pa.Table:
        size_counts = size_counts.sort_by("size")
        sizes = size_counts["size"].to_numpy()
        counts = size_counts["count"].to_numpy()
        source_size, target = (
            size_counts[name][0].as_py() for name in ("source_size", "target")
        )
        epochs, budget = divmod(round(target), max(source_size, 1))
        quotas = np.zeros_like(counts)
        quotas[sizes > 0] = fit_budget(
            sizes[sizes > 0], counts[sizes > 0], budget, self.seed
        )
        return (
            size_counts.select(["source", "size", "source_size", "target"])
            .append_column("epochs", pa.array(epochs * (sizes > 0)))
            .append_column("quota", pa.array(quotas))
        )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many items of each positive size to select so the total is closest to the budget.

    Most of a large budget is allocated as the same fraction of every size, with randomised
    rounding, so the sample is not biased towards short or long documents. The knapsack solver fills
    only the remainder, which keeps its table small for any budget.
    """
    if budget == 0:
        return np.zeros_like(counts)
    rng = np.random.default_rng(seed)
    reserve = max(_KNAPSACK_WORDS, 4 * int(sizes.max()))
    selected = _allocate_proportionally(
        sizes, counts, max(budget - reserve, 0) / int(sizes @ counts), rng
    )
    return selected + _solve_knapsack(
        sizes, counts - selected, budget - int(sizes @ selected), rng
    )


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, share: float, rng: np.random.Generator
) -> np.ndarray:
    """Round ``share * counts``, carrying the error forward to keep the total within one item."""
    selected = np.floor(share * counts).astype(np.int64)
    carry = 0.0
    fractions = share * counts - selected
    for i in np.argsort(-sizes):
        carry += fractions[i] * sizes[i]
        if fractions[i] and carry > rng.random() * sizes[i]:
            selected[i] += 1
            carry -= sizes[i]
    return selected


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve the bounded knapsack by binary splitting into bundles of 1, 2, 4... items.

    The bundles can make up any count. Each sum records the first bundle to reach it, for
    backtracking.
    """
    limit = budget + min(budget, int(sizes.max()))
    bundles = []
    for size_index, remaining in enumerate(np.minimum(counts, limit // sizes).tolist()):
        for power in range(remaining.bit_length()):
            bundles.append((size_index, min(1 << power, remaining)))
            remaining -= bundles[-1][1]

    reachable = np.zeros(limit + 1, bool)
    backpointers = np.zeros(limit + 1, np.int32)
    reachable[0] = True
    for bundle_index in rng.permutation(len(bundles)):
        if reachable[budget]:
            break
        size_index, count = bundles[bundle_index]
        weight = count * sizes[size_index]
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, bundle_index

    sums = np.flatnonzero(reachable)
    selected = np.zeros_like(counts)
    total = sums[np.abs(sums - budget).argmin()]
    while total:
        size_index, count = bundles[backpointers[total]]
        selected[size_index] += count
        total -= count * sizes[size_index]
    return selected


def _source_key(source: Column) -> Column:
    """Return a non-null join key that preserves the source's sort order, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _with_copy_counts(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row to the plan and add its number of ``copies``.

    Only rows tied at a cutoff that has a surplus are ranked, in slices if there are many.
    """
    copies = F.expr("epochs + if(draw <= last_draw, 1, 0)")
    planned = sized.join(broadcast_if_small(plan), _PLAN_KEYS, "left").withColumn(
        "copies", copies
    )
    if plan.filter("surplus > 0").isEmpty():
        return planned
    is_tied = F.expr("(surplus > 0 AND draw = last_draw) IS TRUE")
    # The generated id only orders identical rows, and is materialised so task retries agree on it.
    tiebreaker = F.struct(content_hash("row"), F.monotonically_increasing_id())
    tied = stage(
        planned.filter(is_tied).withColumns({"turn": tiebreaker, "rank": F.lit(1)})
    )
    ranked = running_sum(tied, _PLAN_KEYS, "turn", ["rank"])
    adjusted = ranked.withColumn("copies", F.expr("copies - if(rank <= surplus, 1, 0)"))
    return planned.filter(~is_tied).unionByName(adjusted.drop("turn", "rank"))
