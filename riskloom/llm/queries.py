"""Queries that run each corpus operator over a full table and return one summary row per item.

``sf_dir`` is a directory of Parquet tables. Vocabularies are loaded from the directory set in the
``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.columns import pushdown_barrier
from riskloom.llm import chat, quality, urls
from riskloom.llm.embedding_duplicates import EmbeddingDeduplicator
from riskloom.llm.mixing import Mixture
from riskloom.llm.near_duplicates import NearDuplicateDetector
from riskloom.llm.pieces import SentencePieceBpeModel
from riskloom.llm.pii import PiiModel
from riskloom.llm.text_encoder import TextEncoder
from riskloom.llm.token_files import TokenFiles
from riskloom.llm.toxicity import ToxicityTrainer
from riskloom.session import new_workspace_path, configure_session, stage
from riskloom.sources import files
from riskloom.sources.tables import read_parquet

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"
WORD_END_ID = 1
MIXTURE = Mixture(weights=(5, 2, 1), share=1.0, max_epochs=3)
URL_RULES = (
    urls.UrlRule("block", "net", "/"),
    urls.UrlRule("allow", "example.net", "/en/"),
    urls.UrlRule("block", "example.com", "/de/"),
    urls.UrlRule("allow", "org", "/fr/"),
)
_SMALL_FILE_BYTES = 128 << 20


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using two-word shingles."""
    return NearDuplicateDetector(shingle_words=2).find(load(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of a 20% holdout set."""
    docs = load(spark, sf_dir, "documents")
    labels = load(spark, sf_dir, "labels")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    tagger = ToxicityTrainer().fit_documents(docs, labels.filter(~is_held_out), "toxic")
    return tagger.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        _format_spans(F.col("spans"), "start", "end").alias("toxic_spans"),
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""
    docs = load(spark, sf_dir, "documents")
    spans_df = (
        PiiModel.fit(docs)
        .find(docs)
        .withColumn("spans", pushdown_barrier(F.col("spans")))
    )
    base_spans = F.filter("spans", lambda span: span.base)

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    return spans_df.select(
        "doc_id",
        *(
            count_base_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(_format_spans(base_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def token_file_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, length and checksum."""
    encoder = TextEncoder.from_file(vocabulary_path(WORD_VOCABULARY), WORD_END_ID)
    docs = read_parquet(configure_session(spark), f"{sf_dir}/documents.parquet")
    token_files = TokenFiles(spark, new_workspace_path(spark, "tokens")).write(
        docs, encoder
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return token_files.documents().select("doc_id", "start", "n_tokens", checksum)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page. Pages that fail the quality rules lower their host's reputation."""
    pages = load(spark, sf_dir, "pages")
    is_low_quality = ~quality.passes_policy(urls.extract_visible_text(F.col("html")))
    reputation = urls.compute_host_reputation(
        pages, F.when(F.col("html").isNotNull(), is_low_quality)
    )
    return urls.classify_urls(pages, reputation, URL_RULES)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when mixing sources with 5:2:1 weights."""
    return MIXTURE.allot(load(spark, sf_dir, "documents"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Render conversations, parse them back, and hash the turns and the text inside the loss spans."""
    parsed_df = (
        chat.ChatFormat()
        .render(turns)
        .withColumns(
            {
                "turns": chat.parse(F.col("text")),
                "trained": chat.extract_trained_text(
                    F.col("text"), F.col("loss_spans")
                ),
            }
        )
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.content, F.lit(""))
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", serialized_turns), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "n_escaped",
    )


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    model = SentencePieceBpeModel(vocabulary_path(SENTENCEPIECE_MODEL_FILE))
    return model.encode(load(spark, sf_dir, "documents"), with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's links and duplicate group at a cosine similarity threshold of 0.9."""
    return EmbeddingDeduplicator(threshold=0.9).find(load(spark, sf_dir, "embeddings"))


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the quality metrics table and return each document's base metrics and policy results."""
    failure_bits = F.col("failure_bits")
    return stage(
        quality.build_quality_metrics(load(spark, sf_dir, "documents"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.MINIMAL_POLICY.keeps(failure_bits)).alias("base_failed"),
        quality.STANDARD_POLICY.keeps(failure_bits).alias("kept"),
        failure_bits,
    )


def load(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning a single small file so that it uses all cores instead of one."""
    path = f"{sf_dir}/{name}.parquet"
    df = read_parquet(configure_session(spark), path)
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    if status.isFile() and status.getLen() <= _SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.concat_ws(",", formatted)
