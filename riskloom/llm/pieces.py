"""Encode and decode with a SentencePiece BPE model, producing the same ids as the library.

The library is only used to load the model file. Tasks split texts into words that no piece can
span, encode each distinct word with vectorised merge rounds, and gather the ids with Arrow.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskloom.llm.arrays import (
    binary_array,
    split_batches_by_bytes,
    flatten_binary,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    slices_by_weight,
)
from riskloom.llm.expressions import text_or_empty
from riskloom.llm.merge_rounds import BpeMergeTable
from riskloom.llm.word_cache import WordCache, append_end_id

_SPACE_MARKER = "▁"
_BATCH_BYTES = 8 << 20
_ID_BATCH_SIZE = 1 << 20
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")
# Detects models that use normalisation, whitespace trimming or a different algorithm.
_PROBE_TEXT = "  Unbelievably ﬁne\tｔｅｘｔ,\u00a0e\u0301 12345\n\U0001f9ec   ends  "


class SentencePieceBpeModel:
    """A BPE model with byte fallback and no normalisation. Other models are rejected.

    Rows are processed independently, so null ids and duplicate rows pass through and there is no
    shuffle. The model file is read on the driver; executors don't need it.
    """

    def __init__(self, model_file: str) -> None:
        processor = SentencePieceProcessor(model_file=model_file)
        piece_ids = list(range(processor.get_piece_size()))
        pieces = [
            piece.replace(_SPACE_MARKER, " ")
            for piece in processor.id_to_piece(piece_ids)
        ]
        self.end_id = processor.eos_id()
        self._is_control = np.array(processor.is_control(piece_ids))
        self._byte_ids = np.flatnonzero(processor.is_byte(piece_ids)).astype(np.int32)
        special_ids = {
            processor.unk_id(),
            *self._byte_ids,
            *np.flatnonzero(self._is_control),
        }
        vocab = {
            pieces[piece_id]: piece_id
            for piece_id in piece_ids
            if piece_id not in special_ids
        }
        if len(self._byte_ids) != 256 or any(
            " " in piece.lstrip(" ") for piece in vocab
        ):
            raise ValueError(
                f"{model_file} lacks byte fallback or has pieces that span words"
            )

        self._merges = BpeMergeTable(vocab, processor.get_score(piece_ids))
        mergeable_chars = set("".join(piece for piece in vocab if len(piece) > 1))
        self._stands_alone = np.array(
            [n < 128 and chr(n) not in mergeable_chars for n in range(256)]
        )
        self._opens_with_space = np.array([piece.startswith(" ") for piece in pieces])
        surfaces = np.array([piece.encode() for piece in pieces], object)
        surfaces[self._byte_ids] = np.array(
            [bytes([value]) for value in range(256)], object
        )
        surfaces[self._is_control] = b""
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self._surfaces = pa.array(surfaces, pa.binary())

        probe_ids, _ = self.encode_texts(
            pa.array([_PROBE_TEXT]), WordCache(self._encode_words)
        )
        if probe_ids.tolist() != processor.encode(_PROBE_TEXT):
            raise ValueError(f"{model_file} is not a BPE model without normalisation")

    def encode(
        self,
        docs: DataFrame,
        add_end: bool = True,
        with_decoded: bool = False,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each row's id, the token ``ids`` of its full text and, optionally, ``decoded`` text.

        A null text is treated as empty and produces no tokens other than the end id.
        """

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cache = WordCache(self._encode_words)
            for batch in split_batches_by_bytes(batches, _BATCH_BYTES):
                encoded = self.encode_texts(batch["text"], cache)
                if add_end:
                    encoded = append_end_id(*encoded, self.end_id)
                columns = {"id": batch["id"], "ids": list_array(*encoded)}
                if with_decoded:
                    columns["decoded"] = self.decode_ids(*encoded)
                yield pa.record_batch(columns)

        texts = docs.select(
            F.col(id_column).cast("long").alias("id"),
            text_or_empty(text_column).alias("text"),
        )
        schema = "id long, ids array<int>" + (
            ", decoded string" if with_decoded else ""
        )
        return texts.mapInArrow(encode_batches, schema).withColumnRenamed(
            "id", id_column
        )

    def decode(
        self, encoded: DataFrame, id_column: str = "doc_id", ids_column: str = "ids"
    ) -> DataFrame:
        """Return each row's id and ``decoded`` text.

        Null arrays are treated as empty, and null token ids are skipped. Control ids produce no
        text, and each invalid UTF-8 byte becomes U+FFFD. An out-of-vocabulary id raises an error.
        """

        def decode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in slices_by_weight(
                    pc.list_value_length(batch["ids"]).to_numpy(), _ID_BATCH_SIZE
                ):
                    decoded = self.decode_ids(*flatten_lists(batch["ids"][rows]))
                    yield pa.record_batch({"id": batch["id"][rows], "decoded": decoded})

        ids = F.coalesce(F.array_compact(ids_column), F.array()).cast("array<int>")
        token_lists = encoded.select(
            F.col(id_column).cast("long").alias("id"), ids.alias("ids")
        )
        decoded = token_lists.mapInArrow(decode_batches, "id long, decoded string")
        return decoded.withColumnRenamed("id", id_column)

    def encode_texts(
        self, texts: pa.Array, cache: WordCache
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, returning a flat array of token ids and per-text offsets."""
        data, offsets = flatten_binary(pc.replace_substring(texts, _SPACE_MARKER, " "))
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + lengths_to_offsets(has_text)

        is_space = data == ord(" ")
        is_unmergeable = self._stands_alone[data]
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = (
            (is_space[1:] & ~is_space[:-1]) | is_unmergeable[1:] | is_unmergeable[:-1]
        )
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = binary_array(data, word_offsets)
        return cache.encode(words, np.searchsorted(word_offsets, offsets))

    def decode_ids(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode a flat array of token ids into texts, using per-text offsets."""
        data, byte_offsets = flatten_binary(self._surfaces.take(ids))
        # Bytes on either side of a control id must not combine into one character.
        control_indices = np.flatnonzero(self._is_control[ids])
        boundaries = np.unique(
            np.concatenate([offsets, control_indices, control_indices + 1])
        )
        texts = []
        for first, last in zip(
            *np.searchsorted(boundaries, [offsets[:-1], offsets[1:]])
        ):
            parts: list[str] = []
            for start, end in zip(boundaries[first:last], boundaries[first + 1 :]):
                if not self._is_control[ids[start]]:
                    has_dummy_prefix = not parts and self._opens_with_space[ids[start]]
                    parts.append(
                        _decode_utf8(
                            data[
                                byte_offsets[start]
                                + has_dummy_prefix : byte_offsets[end]
                            ]
                        )
                    )
            texts.append("".join(parts))
        return pa.array(texts, pa.string())

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Apply BPE merges, then fall back to UTF-8 bytes for out-of-vocabulary characters."""
        symbols, offsets = self._merges.encode(words)
        is_unknown = symbols >= self._merges.n_ids
        code_points = symbols[is_unknown] - self._merges.n_ids
        token_counts = np.ones(len(symbols), np.int64)
        token_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        fallback_bytes = (
            code_points.astype("<u4").tobytes().decode("utf-32-le").encode()
        )
        ids = np.repeat(symbols, token_counts)
        ids[np.repeat(is_unknown, token_counts)] = self._byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return list_array(ids, lengths_to_offsets(token_counts)[offsets])


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return _UNDECODED_BYTE.sub("\ufffd", str(data, "utf-8", "surrogateescape"))
