"""Rule-based quality filtering using a table of text metrics and failure bitmasks.

The text is scanned once to build the metrics table. Policies, which select the rules to enforce,
and ablations, which measure each rule's impact, then use the bitmasks without rereading the text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrays import bind_once
from riskloom.functions.columns import pushdown_barrier
from riskloom.llm.expressions import WORD_PATTERN, find_all_matches, text_or_empty

# Failure predicate for each rule. A rule's index is its bit in persisted bitmasks, so only append.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "mostly_repeated_lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "odd_word_length": lambda m: ~m.word_chars.between(3 * m.n_words, 10 * m.n_words),
    "shouting": lambda m: 100 * m.n_capitals > 30 * m.word_chars,
    "few_lettered_words": lambda m: 100 * m.n_lettered_words < 80 * m.n_words,
    "some_repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "bullet_list": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "cut_off_lines": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
    "many_words": lambda m: m.n_words > 100_000,
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}
_PLACE_BITS = 31


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned, immutable set of rules to enforce."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def keeps(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0


MINIMAL_POLICY = QualityPolicy("minimal-1", ("few_words", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (
        *MINIMAL_POLICY.rules,
        "many_symbols",
        "mostly_repeated_lines",
        "odd_word_length",
        "shouting",
        "few_lettered_words",
    ),
)
STRICT_POLICY = QualityPolicy(
    "strict-1",
    (
        *STANDARD_POLICY.rules,
        "some_repeated_lines",
        "bullet_list",
        "cut_off_lines",
        "many_words",
    ),
)
POLICIES = (MINIMAL_POLICY, STANDARD_POLICY, STRICT_POLICY)


def build_quality_metrics(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's id, text metrics and ``failure_bits``, with one bit set per failed rule.

    Null text is treated as empty: all metrics are 0 and only ``few_words`` fails. Rows are processed
    independently, so duplicate rows and null ids are preserved and no shuffle is needed.
    """
    metrics_df = docs.select(
        F.col(id_column).alias("id"),
        pushdown_barrier(compute_text_metrics(F.col(text_column))).alias("measures"),
    )
    return metrics_df.select(
        F.col("id").alias(id_column),
        "measures.*",
        failure_bits(F.col("measures")).alias("failure_bits"),
    )


def keep(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY, text_column: str = "text"
) -> DataFrame:
    """Filter to the rows that pass a policy, keeping all columns, without building a metrics table."""
    return docs.filter(passes_policy(F.col(text_column), policy))


def passes_policy(text: Column, policy: QualityPolicy = STANDARD_POLICY) -> Column:
    """Check whether the text passes every rule in the policy."""
    return policy.keeps(bind_once(compute_text_metrics(text), failure_bits))


def compute_rule_ablations(
    metrics_df: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Count the documents and words each policy retains, both as is and with each rule toggled.

    ``n_failed`` counts all documents that fail the rule. An empty metrics table yields no rows.
    """
    bitmask_counts_df = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(policy.mask).cast("long").alias("mask"),
            F.lit(rule).alias("rule"),
            F.lit(bit).cast("long").alias("bit"),
        )
        for policy in policies
        for rule, bit in RULE_BITS.items()
    ]
    return (
        bitmask_counts_df.select("*", F.inline(F.array(*ablations)))
        .groupBy("policy", "rule", F.expr("mask & bit != 0 AS enforced"))
        .agg(
            F.expr("sum(if(failure_bits & bit != 0, n_docs, 0)) AS n_failed"),
            F.expr("sum(if(failure_bits & mask = 0, n_docs, 0)) AS n_kept"),
            F.expr(
                "sum(if(failure_bits & (mask ^ bit) = 0, n_docs, 0)) AS n_kept_switched"
            ),
            F.expr("sum(if(failure_bits & mask = 0, n_words, 0)) AS words_kept"),
            F.expr(
                "sum(if(failure_bits & (mask ^ bit) = 0, n_words, 0)) AS words_kept_switched"
            ),
        )
    )


def failure_bits(measures: Column) -> Column:
    """Return the bitmask of failed rules for a struct of text metrics."""
    return sum(
        predicate(measures).cast("long") * RULE_BITS[name]
        for name, predicate in RULES.items()
    )


def compute_text_metrics(text: Column) -> Column:
    """Compute all metrics the rules need as one struct. Blank lines are excluded from line counts."""

    def compute_counts(tokenized: Column) -> Column:
        words, lines = tokenized.words, tokenized.lines
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(tokenized.text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_trigrams(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(tokenized.text, F.lit(r"\p{Lu}")),
            "n_lettered_words": F.size(words) - _count_non_alpha_words(tokenized.text),
            "n_bullet_lines": _count_matching(
                lines, lambda line: F.ltrim(line)[1:2].isin("- ", "* ", "• ")
            ),
            "n_ellipsis_lines": _count_matching(
                lines, lambda s: s.endswith("...") | s.endswith("…")
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    def tokenize(bound_text: Column) -> Column:
        lines = F.filter(
            F.split(bound_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        words = find_all_matches(bound_text, WORD_PATTERN)
        return F.struct(
            bound_text.alias("text"), words.alias("words"), lines.alias("lines")
        )

    return bind_once(bind_once(text_or_empty(text), tokenize), compute_counts)


def _count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(items, predicate))


def _count_non_alpha_words(text: Column) -> Column:
    return F.regexp_count(F.concat(F.lit(" "), text), F.lit(r"\s[^\s\p{L}]++(?!\S)"))


def _count_words_in_repeated_trigrams(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes equal trigrams adjacent, so this is O(n log n) in the number of words. Only trigrams
    that share a hash are then sorted by their text, which keeps the count exact despite collisions.
    """

    def build_trigram(position: Column) -> Column:
        trigram = F.concat_ws(
            " ", words[position], words[position + 1], words[position + 2]
        )
        return F.struct(trigram.alias("triple"), position.alias("place"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        duplicates = F.filter(
            sorted_trigrams,
            lambda t, i: (t.triple == F.get(sorted_trigrams, i - 1).triple)
            | (t.triple == F.get(sorted_trigrams, i + 1).triple),
        )
        positions = F.transform(
            duplicates, lambda t: F.array(t.place, t.place + 1, t.place + 2)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return bind_once(
        F.sort_array(
            F.transform(_duplicate_trigram_hash_positions(words), build_trigram)
        ),
        count_covered_words,
    )


def _duplicate_trigram_hash_positions(words: Column) -> Column:
    """Return the start positions of trigrams that share a hash with another trigram."""

    def pack_hash_and_position(word: Column, position: Column) -> Column:
        trigram_hash = F.xxhash64(word, words[position + 1], words[position + 2])
        return F.shiftleft(trigram_hash, _PLACE_BITS).bitwiseOR(position.cast("long"))

    def find_duplicate_positions(keys: Column) -> Column:
        def matches_previous_hash(index: Column) -> Column:
            return (
                F.shiftright(
                    F.get(keys, index).bitwiseXOR(F.get(keys, index - 1)), _PLACE_BITS
                )
                == 0
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(0), F.size(keys)), matches_previous_hash
        )
        duplicate_keys = F.flatten(
            F.transform(duplicate_indices, lambda i: F.array(keys[i - 1], keys[i]))
        )
        return F.transform(
            F.array_distinct(duplicate_keys),
            lambda key: key.bitwiseAND(2**_PLACE_BITS - 1).cast("int"),
        )

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return bind_once(
        F.sort_array(F.transform(first_words, pack_hash_and_position)),
        find_duplicate_positions,
    )
