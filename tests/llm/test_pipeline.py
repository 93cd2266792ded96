from collections import Counter
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from riskloom.llm import queries
from riskloom.session import stage
from tests.llm.support import generate_random_words
from tests.support import table

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string"
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = Random(13)
    texts = [" ".join(generate_random_words(rng, 100)) for _ in range(14)]
    # Replace the last word with a fake email address.
    texts[0] = texts[0].rpartition(" ")[0] + " someone@mail.example.com"
    rejected_texts = [
        None,
        "",
        "too short",
        "again " * 100,
        texts[1],
        texts[2] + " more",
    ]
    indexed_texts = enumerate(texts + rejected_texts)
    rows = [
        (n, text, None, "a" if n < 5 else None, None, "x") for n, text in indexed_texts
    ]
    table(spark, SCHEMA, rows + rows[3:4]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()

    # Weights 5:2 split 1,400 words into 1,000 for source a (upsampled 2x) and 400 for the null source.
    doc_counts = Counter(row.doc_id for row in encoded)
    assert [doc_counts[n] for n in range(5)] == [2] * 5 and sum(
        doc_counts[n] for n in range(5, 14)
    ) == 4
    assert len(encoded) == 14
    tokenizer = SentencePieceProcessor(
        model_file=queries.vocabulary_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    for row in encoded:
        text = texts[row.doc_id].replace("someone@mail.example.com", "[EMAIL]")
        assert row.ids == tokenizer.encode(text, add_eos=True) and row.n_tokens == len(
            row.ids
        )


def test_failed_job_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    input_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    calls = []
    spark.range(3).write.parquet(f"{input_dir}/documents.parquet")

    def make_select_stage(expression):
        return lambda spark, docs, sf_dir: calls.append(expression) or docs.selectExpr(
            expression
        )

    double_expr = "2 * id AS id"
    fail_expr = "string(raise_error('stopped')) AS id"
    add_expr = "id + 1 AS id"
    first_stage = ("first", make_select_stage(double_expr))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_select_stage(fail_expr))],
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main([input_dir, output_dir])
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_select_stage(add_expr))],
    )
    result = corpus_pipeline.run_with_checkpoints(spark, input_dir, output_dir)[
        "second"
    ].table("docs")
    assert sorted(row.id for row in result.collect()) == [1, 3, 5] and calls == [
        double_expr,
        fail_expr,
        add_expr,
    ]

    spark.range(1).write.parquet(f"{input_dir}/other/documents.parquet")
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run_with_checkpoints(spark, f"{input_dir}/other", output_dir)


def test_empty_input_preserves_schema_between_stages(spark, tmp_path):
    docs = empty_df = table(spark, SCHEMA, [])
    for _, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == empty_df.dtypes
        docs = stage(transform(spark, docs, str(tmp_path)))
    assert docs.count() == 0
