import itertools
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.chain_crf import TokenizedTexts, forward_backward
from riskloom.llm.toxicity import ToxicityTrainer
from tests.llm.support import documents, generate_random_words
from tests.support import table

# Nonsense words that stand in for real insults.
INSULTS = ["zorkwit", "vuxy quzzle"]


def generate_labelled_texts(count):
    rng = Random(3)
    vocabulary = generate_random_words(rng, 150)
    for doc_id in range(count):
        prefix, suffix = (" ".join(rng.choices(vocabulary, k=15)) for _ in range(2))
        insult = rng.choice(INSULTS) if doc_id % 4 == 0 else ""
        spans = [
            {"start": len(prefix) + 1, "end": len(prefix) + 1 + len(insult)}
        ] * bool(insult)
        yield doc_id, f"{prefix} {insult} {suffix}", int(bool(insult)), spans


@pytest.fixture(scope="module")
def examples(spark):
    schema = (
        "doc_id long, text string, toxic int, spans array<struct<start:int, end:int>>"
    )
    edge_cases = [
        (900, None, 1, None),
        (901, "no label", None, None),
        (None, "no id", 1, []),
    ]
    return table(
        spark,
        schema,
        [*generate_labelled_texts(240), *generate_labelled_texts(5), *edge_cases],
    )


@pytest.mark.parametrize("length", [1, 2, 4, 9, 11])
def test_forward_backward_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    unary_scores = rng.normal(0, 3, length)
    pairwise_scores = rng.choice([0, -2, 3.0], length - 1)
    tag_sequences = np.array(list(itertools.product([0, 1], repeat=length)))
    pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
    weights = np.exp(tag_sequences @ unary_scores + pairs @ pairwise_scores)
    unary_marginals, pairwise_marginals = forward_backward(
        unary_scores, pairwise_scores
    )
    assert unary_marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert pairwise_marginals == pytest.approx(weights @ pairs / weights.sum())


def test_tokenization_uses_code_point_offsets_and_ignores_case():
    tokens = TokenizedTexts.of(["😀 Été, été!", "", "x"])
    assert (tokens.starts.tolist(), tokens.ends.tolist()) == ([2, 7, 0], [5, 10, 1])
    assert (tokens.forms.tolist(), tokens.text_offsets.tolist()) == (
        [0, 0, 1],
        [0, 2, 2, 3],
    )


@pytest.mark.parametrize(
    "fit, column", [("fit_documents", "toxic"), ("fit_spans", "spans")]
)
def test_detects_toxic_spans_including_at_end_of_long_text(
    spark, examples, fit, column
):
    tagger = getattr(ToxicityTrainer(), fit)(examples, examples, column)
    clean_text = " ".join(generate_random_words(Random(4), 100_000))
    texts = [
        "😀 a Zorkwit, a vuxy quzzle",
        "zorkwit",
        clean_text + " zorkwit",
        clean_text,
        None,
        "",
        "?!",
    ]
    docs = documents(spark, texts).withColumn("score", F.lit("clashes"))
    rows = tagger.score(docs).sort("doc_id").collect()
    span_texts = [
        [text[span.start : span.end] for span in row.spans]
        for text, row in zip(texts, rows)
    ]
    assert span_texts == [
        ["Zorkwit", "vuxy quzzle"],
        ["zorkwit"],
        ["zorkwit"],
        [],
        [],
        [],
        [],
    ]
    assert [row.score >= 0.5 for row in rows] == [True] * 3 + [False] * 4
    assert rows[4].score == rows[5].score == 0


def test_duplicate_labels_do_not_bias_training_sample(examples):
    duplicated_df = examples.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(60)))
    )
    trainer = ToxicityTrainer(max_documents=60)
    baseline, with_duplicates = (
        trainer.fit_documents(examples, labels, "toxic")
        for labels in (examples, duplicated_df)
    )
    assert len(baseline.crf.weights) and with_duplicates.crf.weights == pytest.approx(
        baseline.crf.weights
    )


def test_scores_are_near_zero_without_positive_labels(spark, examples):
    for labels in (examples.limit(0), examples.filter("toxic = 0")):
        tagger = ToxicityTrainer().fit_documents(examples, labels, "toxic")
        assert tagger.score(examples).agg(F.max("score")).first()[0] < 1e-6
    assert tagger.score(examples.limit(0)).count() == 0


def test_precision_and_recall_on_held_out_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    labels = queries.load(spark, sf_dir, "labels")
    scored_df = queries.toxicity_scores(spark, sf_dir).join(labels, "doc_id")
    precision, recall = (
        scored_df.filter("held_out")
        .selectExpr(
            *(
                f"sum(toxic * predicted) / sum({name})"
                for name in ("predicted", "toxic")
            )
        )
        .first()
    )
    assert precision > 0.95 and recall > 0.9
