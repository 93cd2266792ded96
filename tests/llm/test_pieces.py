import hashlib
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from riskloom.llm import queries
from riskloom.llm.pieces import SentencePieceBpeModel
from riskloom.llm.word_cache import WordCache
from tests.llm.support import documents
from tests.support import assert_rows, table


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=queries.vocabulary_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return SentencePieceBpeModel(
        queries.vocabulary_path(queries.SENTENCEPIECE_MODEL_FILE)
    )


def assert_matches_reference_tokenizer(spark, model, reference, texts):
    rows = model.encode(documents(spark, texts), with_decoded=True).collect()
    assert len(rows) == len(texts)
    for doc_id, ids, decoded in rows:
        assert ids == reference.encode(texts[doc_id] or "", add_eos=True)
        assert decoded == reference.decode(ids)


def test_encode_matches_sentencepiece_on_edge_cases(spark, model, library):
    rng = Random(9)
    fragments = [*"  ▁\n\r\t\x00aaeit.=-;)1é中😀🧬\ufeff\ufffd\u0301"]
    fragments += [" " * 9, "<s>", "<0x41>", "the", "ing"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(4000)]
    blank_texts = [None, *(" " * n for n in range(70))]
    assert_matches_reference_tokenizer(spark, model, library, blank_texts + texts)


def test_encode_matches_sentencepiece_on_very_long_words(spark, model, library):
    rng = Random(10)
    texts = [
        unit * (60_000 // len(unit))
        for unit in ("a", " ", "=", "ab", "the", "中", "hahah")
    ]
    texts += [
        "".join(rng.choices(alphabet, k=60_000))
        for alphabet in ("ab", "etaoinshr", "-=*")
    ]
    assert_matches_reference_tokenizer(
        spark, model, library, [*texts, "x" + "-" * 1001, "word " * 300_000]
    )


def test_decode_matches_sentencepiece_on_arbitrary_ids(spark, model, library):
    rng = Random(11)
    common_ids = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        28708,
        *(3 + byte for byte in "é😀▁".encode()),
    ]
    sequences = [rng.choices(common_ids, k=rng.randint(0, 8)) for _ in range(3000)]
    sequences += [rng.choices(range(32_000), k=50) for _ in range(100)]
    rows = [*enumerate(sequences), (-1, None), (-2, [None])]
    encoded_df = table(spark, "doc_id long, ids array<int>", rows)
    expected = [
        (doc_id, library.decode(ids) or "") for doc_id, ids in enumerate(sequences)
    ]
    assert_rows(model.decode(encoded_df), [*expected, (-1, ""), (-2, "")])


def test_encode_handles_null_ids_duplicate_rows_column_collisions_and_empty_input(
    spark, model
):
    docs = table(
        spark, "doc_id long, text string, ids int, id int", [(None, None, 1, 2)] * 2
    )
    assert_rows(model.encode(docs), [(None, [2])] * 2)
    assert_rows(
        model.encode(docs, add_end=False, with_decoded=True), [(None, [], "")] * 2
    )
    assert model.encode(docs.limit(0)).count() == 0


def test_cache_eviction_does_not_change_results():
    def encode_as_bytes(words):
        return pa.array([list(word.encode()) for word in words], pa.list_(pa.int32()))

    for cache in (WordCache(encode_as_bytes), WordCache(encode_as_bytes, max_bytes=1)):
        cache.encode(pa.array(["b", "cd"]), [0, 2])
        ids, offsets = cache.encode(pa.array(["cd", "a", "cd"]), [0, 0, 3])
        assert (bytes(ids.tolist()), offsets.tolist()) == (b"cdacd", [0, 0, 5])


def test_piece_digests_match_sentencepiece(spark, tables, corpus, library):
    expected = []
    for doc_id, text in corpus.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents"
    ).fetchall():
        ids = library.encode(text, add_eos=True)
        payloads = " ".join(map(str, ids)), library.decode(ids)
        digests = (hashlib.sha256(payload.encode()).hexdigest() for payload in payloads)
        expected.append((doc_id, len(ids), *digests))
    assert_rows(queries.piece_digests(spark, tables), expected)
