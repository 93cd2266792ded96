from collections import Counter
from random import Random

import pytest

from riskloom.llm import quality, queries, queries_sql
from tests.llm.support import (
    documents,
    generate_random_words,
    get_physical_plan,
    is_jvm_only,
)
from tests.support import assert_matches_sql, assert_rows, table

WORDS = generate_random_words(Random(5), 100)
PROSE = " ".join(WORDS)
# Synthetic texts mapped to the quality rules they fail.
EXPECTED_FAILURES_BY_TEXT = {
    " ".join(WORDS[:50]): [],
    " ".join(WORDS[:49]): ["few_words"],
    None: ["few_words"],
    " ".join(WORDS[:75] + WORDS[:25]): [],
    " ".join(WORDS[:74] + WORDS[:26]): ["repeated_phrases"],
    "# ".join(WORDS): ["many_symbols"],
    PROSE.upper(): ["shouting"],
    PROSE + "".join(f" {n}" for n in range(1000, 1040)): ["few_lettered_words"],
    " ".join(word * 3 for word in WORDS): ["odd_word_length"],
    PROSE + "\nok" * 4: ["mostly_repeated_lines", "some_repeated_lines"],
    "- " + PROSE: ["bullet_list"],
    PROSE + "...": ["cut_off_lines"],
}


def test_base_metrics_match_hand_computed_values(spark):
    texts = ["a b c d\n \n \na b c d\né\u00a0<|>", "x x x x", "x x x", "", None]
    metrics_df = quality.build_quality_metrics(documents(spark, texts))
    assert_rows(
        metrics_df.select(metrics_df.columns[:6]),
        [
            (0, 9, 13, 3, 1, 8),
            (1, 4, 4, 0, 0, 4),
            (2, 3, 3, 0, 0, 0),
            (3, *[0] * 5),
            (4, *[0] * 5),
        ],
    )


@pytest.mark.parametrize(
    "place_bits", [31, 62], ids=["rare collisions", "two-bit hashes"]
)
def test_repeated_and_alphabetic_word_counts_match_brute_force(
    spark, monkeypatch, place_bits
):
    monkeypatch.setattr(quality, "_PLACE_BITS", place_bits)
    rng = Random(6)
    alphabet = ["a", "b", "1", "é", "😀", "𝒜", "\u00a0", *" \n\t\x0b" * 2]
    texts = ["".join(rng.choices(alphabet, k=length)) for length in range(400)]
    expected = []
    for doc_id, text in enumerate(texts):
        words = [word.decode() for word in text.encode().split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeated_positions = {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
        expected.append(
            (
                doc_id,
                len(repeated_positions),
                sum(any(map(str.isalpha, w)) for w in words),
            )
        )
    metrics_df = quality.build_quality_metrics(documents(spark, texts))
    assert_rows(
        metrics_df.select("doc_id", "n_repeat_words", "n_lettered_words"), expected
    )


def test_each_rule_sets_its_failure_bit(spark):
    expected = [
        sum(quality.RULE_BITS[rule] for rule in rules)
        for rules in EXPECTED_FAILURES_BY_TEXT.values()
    ]
    metrics_df = quality.build_quality_metrics(
        documents(spark, EXPECTED_FAILURES_BY_TEXT)
    )
    assert_rows(metrics_df.select("doc_id", "failure_bits"), enumerate(expected))


def test_ablations_match_toggling_each_rule_per_policy(spark):
    report = quality.compute_rule_ablations(
        quality.build_quality_metrics(documents(spark, EXPECTED_FAILURES_BY_TEXT))
    )

    def count_passing(enabled_rules):
        return sum(
            not enabled_rules & set(failed_rules)
            for failed_rules in EXPECTED_FAILURES_BY_TEXT.values()
        )

    expected = [
        (
            policy.version,
            rule,
            count_passing(set(policy.rules)),
            count_passing(set(policy.rules) ^ {rule}),
        )
        for policy in quality.POLICIES
        for rule in quality.RULES
    ]
    assert_rows(report.select("policy", "rule", "n_kept", "n_kept_switched"), expected)


def test_metrics_do_not_truncate_very_long_text(spark):
    text = " ".join(f"w{n}" for n in range(150_000))
    row = quality.build_quality_metrics(documents(spark, [f"{text}\n{text}"])).first()
    assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (300_000, 300_000, 1)


def test_quality_filter_preserves_columns_and_duplicate_rows(spark):
    rows = [(None, PROSE, 3, "x"), (None, PROSE, 3, "x"), (2, "short", 0, None)]
    docs = table(
        spark, "doc_id long, text string, failure_bits int, measures string", rows
    )
    assert_rows(quality.keep(docs), rows[:2])
    assert (
        quality.build_quality_metrics(docs).count() == 3
        and quality.build_quality_metrics(docs.limit(0)).count() == 0
    )


def test_metrics_are_computed_once_in_jvm_without_shuffle(spark, data_root):
    metrics_df = quality.build_quality_metrics(
        spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    )
    assert is_jvm_only(metrics_df) and "Exchange" not in get_physical_plan(metrics_df)
    # A single evaluation hashes the n-grams once, then sorts the hashes and the candidate repeats.
    assert [
        get_physical_plan(metrics_df).count(name) for name in ("xxhash64", "sort_array")
    ] == [1, 2]


def test_quality_query_matches_reference_sql_and_labels(spark, tables, corpus):
    metrics_df = queries.quality_ledger(spark, tables).cache()
    base_metrics_df = metrics_df.drop("kept", "failure_bits")
    assert_matches_sql(base_metrics_df, corpus, queries_sql.BASE_QUALITY_MEASURES)
    labelled_df = metrics_df.filter("NOT base_failed").join(
        queries.load(spark, tables, "labels"), "doc_id"
    )
    accuracy = labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0]
    metrics_df.unpersist()
    assert accuracy == pytest.approx(1, abs=0.01)
