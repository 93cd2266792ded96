import zlib
from random import Random

import numpy as np
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import planes, queries
from riskloom.llm.text_encoder import TextEncoder
from riskloom.llm.token_files import TokenFileLayout, TokenFiles
from tests.llm.support import documents
from tests.support import assert_rows, table


def build_expected_token_stream(rows, vocabulary):
    """Yield (doc_id, start offset, token count, packed ids) per row using the tokenizers library."""
    tokenizer = Tokenizer.from_file(queries.vocabulary_path(vocabulary))
    start = 0
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


def load_encoder(vocabulary):
    return TextEncoder.from_file(queries.vocabulary_path(vocabulary), end_id=1)


@given(st.lists(st.integers(0, 2**32 - 1), min_size=1), st.sampled_from([1, 8]))
def test_plane_compression_round_trip(ids, plane_bits):
    frames = planes.compress(np.array(ids, np.uint32), plane_bits, level=1)
    assert planes.decompress(frames, plane_bits, len(ids)).tolist() == ids


def test_unused_planes_are_omitted_and_corruption_is_detected():
    low, high = planes.compress(np.arange(50_000), planes.BYTE_PLANES, level=3)
    assert len(low) + len(high) < 2000
    # Flip one bit to corrupt the frame.
    with pytest.raises(zstandard.ZstdError):
        planes.decompress(
            [low, high[:-1] + bytes([high[-1] ^ 1])], planes.BYTE_PLANES, 50_000
        )


@pytest.mark.parametrize(
    "vocabulary, layout",
    [
        ("word_bpe_49k.json", TokenFileLayout(64, planes.BIT_PLANES)),
        ("byte_bpe_50k.json", TokenFileLayout(1000)),
    ],
)
def test_token_stream_is_written_in_doc_id_order(spark, tmp_path, vocabulary, layout):
    rng = Random(12)
    fragments = [*" \n\t\x0b\x1c\x85\u00a0\u0301aeİΣ😀'.,1#)"]
    fragments += ["'s", "The", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(2000)]
    rows = [(-5, None), (-1, "a"), (-1, "a"), (-1, "b"), *enumerate(texts)]
    rows += [(10**12, "long text " * 5000), (None, "last")]
    docs = table(spark, "doc_id long, text string", rows).selectExpr(
        "*", "1 AS shard", "2 AS id"
    )
    token_files = TokenFiles(spark, str(tmp_path)).write(
        docs, load_encoder(vocabulary), layout
    )

    expected = list(build_expected_token_stream(rows, vocabulary))
    assert [
        tuple(row) for row in token_files.documents().sort("start").collect()
    ] == expected
    stream = b"".join(row[3] for row in expected)
    index = token_files.index().sort("start").toPandas()
    assert (index["start"] == index["n_ids"].cumsum() - index["n_ids"]).all()
    assert (index["n_ids"] != layout.block_ids).sum() <= index["shard"].nunique()
    for start, stop in ((130, 9000), (7, 7)):
        chunks = sorted(token_files.between(start, stop).collect())
        assert b"".join(chunk.ids for chunk in chunks) == stream[4 * start : 4 * stop]


def test_empty_input_writes_empty_stream(spark, tmp_path):
    token_files = TokenFiles(spark, str(tmp_path))
    assert (
        token_files.write(documents(spark, []), load_encoder("word_bpe_49k.json"))
        .documents()
        .count()
        == 0
    )


def test_token_file_checksums_match_reference_tokenizer(spark, tables, corpus):
    rows = corpus.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in build_expected_token_stream(rows, queries.WORD_VOCABULARY)
    ]
    assert_rows(queries.token_file_checksums(spark, tables), expected)
