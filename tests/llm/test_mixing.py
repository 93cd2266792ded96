import itertools
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.mixing import Mixture, fit_budget
from tests.support import assert_rows, table

SCHEMA = "doc_id long, source string, text string"
DOC_LENGTHS_BY_SOURCE = {
    "a": [2, 3, 5],
    "B": [4] * 50,
    "é": [7] * 10,
    None: [1] * 120,
    "empty": [0],
}


@pytest.fixture
def docs(spark):
    rows = [
        (source, "w " * size or None)
        for source, sizes in DOC_LENGTHS_BY_SOURCE.items()
        for size in sizes
    ]
    return table(spark, SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)])


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5), min_size=1, max_size=4),
    st.data(),
)
def test_fit_budget_matches_brute_force_optimum(counts_by_size, data):
    sizes = np.array(list(counts_by_size))
    counts = np.array(list(counts_by_size.values()))
    budget = data.draw(st.integers(0, int(sizes @ counts)))
    choices = itertools.product(*(range(count + 1) for count in counts))
    selected_counts = fit_budget(sizes, counts, budget)
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert abs(sizes @ selected_counts - budget) == min(
        abs(sizes @ choice - budget) for choice in choices
    )


def test_large_budget_is_met_exactly_without_length_bias():
    sizes = np.arange(1, 5001)
    counts = 10**12 // sizes**2
    budget = int(sizes @ counts) // 3
    selected_counts = fit_budget(sizes, counts, budget)
    assert (
        sizes @ selected_counts == budget
        and selected_counts / counts == pytest.approx(1 / 3, abs=1e-3)
    )


def test_redistributes_excess_budget_of_capped_sources(docs, either_plan):
    # Weights for B, a, empty, é and null are 5, 2, 1, 5 and 2. Source a is capped at 30 of 400 words.
    allocation_df = Mixture((5, 2, 1)).allot(docs).join(docs, "doc_id")
    assert_rows(
        allocation_df.groupBy("source", "source_size", "target").sum("taken"),
        [
            ("a", 10, 30, 30),
            ("empty", 0, 0, 0),
            ("B", 200, 370 * 5 / 12, 152),
            ("é", 70, 370 * 5 / 12, 154),
            (None, 120, 370 * 2 / 12, 62),
        ],
    )


def test_mix_matches_allocation_regardless_of_partitioning(docs):
    mixture = Mixture({"a": 1, "B": 3, None: 1}, share=0.5)
    expected_copies = {
        row.doc_id: row.copies for row in mixture.allot(docs).collect() if row.copies
    }
    extra_columns_df = docs.repartition(7).selectExpr(
        "*", "1 AS sized", "2 AS Entry", "3 AS copy"
    )
    mixed_df = mixture.mix(extra_columns_df)
    assert mixed_df.columns == extra_columns_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies
    assert (
        Counter(row.doc_id for row in replace(mixture, seed=1).mix(docs).collect())
        != expected_copies
    )


def test_handles_duplicate_rows_null_ids_and_size_column(spark):
    rows = [(1, "a", 5), (1, "a", 5), (None, "a", 2), (2, "a", None)]
    docs_df = table(spark, "doc_id long, source string, n_tokens int", rows)
    assert_rows(
        Mixture([1], share=2, size_column="n_tokens").mix(docs_df), rows[:3] * 2
    )


@pytest.mark.parametrize("repeated_id", [7, None])
def test_meets_target_when_cutoff_falls_within_duplicate_rows(
    spark, either_plan, repeated_id
):
    rows = [(repeated_id, "a", f"text {n % 3}") for n in range(600)]
    rows += [(n, "a", "two words") for n in range(100, 140)]
    docs_df = table(spark, SCHEMA, rows)
    mixture = Mixture([1], share=0.5)
    allocations = mixture.allot(docs_df).collect()
    assert len(allocations) == 640 and sum(row.taken for row in allocations) == 640
    mixed_rows = mixture.mix(docs_df).collect()
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        r.doc_id for r in allocations if r.copies
    )
    assert_rows(mixture.mix(table(spark, SCHEMA, rows[::-1], partitions=5)), mixed_rows)


def test_empty_input_returns_empty_allocation(spark):
    assert Mixture([1]).allot(table(spark, SCHEMA, [])).count() == 0


def test_query_meets_every_source_target(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs_df = queries.load(spark, data_dir, "documents")
    result_pdf = (
        queries.source_mixture(spark, data_dir).join(docs_df, "doc_id").toPandas()
    )
    source_totals = result_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first"}
    )
    assert (
        len(result_pdf) == docs_df.count()
        and (result_pdf["taken"] <= 3 * result_pdf["size"]).all()
    )
    assert result_pdf["size"].tolist() == [
        len(text.encode().split()) for text in result_pdf["text"]
    ]
    assert source_totals["target"].sum() == pytest.approx(result_pdf["size"].sum())
    assert (
        source_totals["taken"] - source_totals["target"]
    ).abs().max() <= 0.001 * source_totals["target"].min()
