"""Pipeline from raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and consumes the full output of the previous stage.
Every stage except the last preserves its input columns, including any extra ones. Empty input
produces empty output.

To run as a resumable job: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import quality
from riskloom.llm.near_duplicates import NearDuplicateDetector
from riskloom.llm.pieces import SentencePieceBpeModel
from riskloom.llm.pii import PiiModel
from riskloom.llm.queries import (
    MIXTURE,
    SENTENCEPIECE_MODEL_FILE,
    load,
    vocabulary_path,
)
from riskloom.session import stage, get_or_create_session
from riskloom.sources.scratch import ScratchDirectory
from riskloom.sources.versioned import Version, VersionedFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return quality.keep(docs, quality.STANDARD_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each cluster."""
    return NearDuplicateDetector(shingle_words=5, threshold=0.8).drop(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted_df = PiiModel.fit(docs).redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their id."""
    return MIXTURE.mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``ids`` (including EOS) and ``n_tokens``."""
    encoded_df = SentencePieceBpeModel(
        vocabulary_path(SENTENCEPIECE_MODEL_FILE)
    ).encode(docs)
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixture", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each intermediate result."""
    *preprocessing_stages, (_, encode) = STAGES
    docs = load(spark, sf_dir, "documents")
    with ScratchDirectory(spark) as scratch:
        for _, stage_fn in preprocessing_stages:
            docs = scratch.stage(stage_fn(spark, docs, sf_dir))
        return stage(encode(spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, Version]:
    """Like :func:`run`, but checkpoint each stage's result as a ``docs`` table under ``output``.

    Stages completed by an earlier call are skipped, so use a new output directory if the documents
    change. Raises ``ValueError`` if ``output`` was built from a different input directory.
    """
    docs = load(spark, sf_dir, "documents")
    checkpoints = {}
    for name, stage_fn in STAGES:
        stage_dir = VersionedFolder(spark, f"{output}/{name}")
        checkpoint = stage_dir.current()
        if checkpoint is None:
            draft = stage_dir.draft().write({"docs": stage_fn(spark, docs, sf_dir)})
            checkpoint = draft.publish(tables=sf_dir)
        elif checkpoint.facts["tables"] != sf_dir:
            raise ValueError(
                f"{output} holds the results for {checkpoint.facts['tables']}"
            )
        docs, checkpoints[name] = checkpoint.table("docs"), checkpoint
    return checkpoints


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("tables", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a folder for the result of each stage")
    args = parser.parse_args(argv)
    for name, checkpoint in run_with_checkpoints(
        get_or_create_session(), args.tables, args.output
    ).items():
        print(
            f"{name}: {checkpoint.table('docs').count()} rows in {checkpoint.path}/docs"
        )


if __name__ == "__main__":
    main()
