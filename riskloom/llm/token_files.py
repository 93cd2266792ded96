"""Store a corpus as one token id stream, in plane-compressed blocks with a block index.

A folder holds two Parquet tables, so it works on any storage that Spark supports, and Spark's
commit protocol handles task retries.

``blocks`` has one file per *shard*, a range of document ids. Each row is a fixed-size block of
token ids (only a shard's last block may be shorter). It stores the ``planes``, each a zstandard
frame, and the ``documents`` that overlap the block, with their offsets in the shard.

``index`` has one row per block: its global offset in the stream, the file that contains it, and
the size of each plane. It is written last, so its presence marks the folder as complete.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import planes
from riskloom.llm.arrays import binary_array
from riskloom.llm.expressions import text_or_empty
from riskloom.llm.text_encoder import TextEncoder
from riskloom.operators.running import running_sum
from riskloom.operators.skew import broadcast_if_small
from riskloom.sources.scratch import ScratchDirectory
from riskloom.sources.tables import read_parquet

_BLOCKS_SCHEMA = """shard int, offset long, n_ids int, plane_bits int, plane_bytes array<int>,
    documents array<struct<id:long, offset:long, n_tokens:long>>, planes array<binary>"""
_INDEX_SCHEMA = (
    "shard int, offset long, start long, n_ids int, file string, plane_bytes array<int>"
)
_FRAGMENTS_SCHEMA = (
    "shard int, block_offset long, id long, offset long, n_tokens long, ids binary"
)
_ROW_GROUP_BYTES = 16 << 20


@dataclass(frozen=True)
class TokenFileLayout:
    """Storage settings: ids per block, bits per plane (1 or 8), zstd level, text bytes per shard."""

    block_ids: int = 1 << 16
    plane_bits: int = planes.BYTE_PLANES
    level: int = 3
    shard_bytes: int = 256 << 20

    def __post_init__(self) -> None:
        if self.block_ids < 1 or self.plane_bits not in (
            planes.BIT_PLANES,
            planes.BYTE_PLANES,
        ):
            raise ValueError(
                "a block needs at least one id, and a plane has 1 or 8 bits"
            )


@dataclass(frozen=True)
class TokenFiles:
    """A folder of token ids. Ids are read back as little-endian unsigned 32-bit integers."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        layout: TokenFileLayout = TokenFileLayout(),
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> TokenFiles:
        """Encode and write all rows in ascending id order. The folder must not contain tokens yet.

        Null text is treated as empty. Rows with duplicate ids are ordered by text, and rows with a
        null id come last. An empty input produces an empty stream.
        """
        texts = docs.select(
            F.col(id_column).cast("long").alias("id"),
            text_or_empty(text_column).alias("text"),
        )
        n_bytes = docs.select(F.sum(F.octet_length(text_column))).first()[0] or 0
        parallelism = self.spark.sparkContext.defaultParallelism
        n_shards = max(math.ceil(n_bytes / layout.shard_bytes), parallelism)
        id_order = F.col("id").asc_nulls_last()
        (
            texts.repartitionByRange(n_shards, id_order)
            .sortWithinPartitions(id_order, "text")
            .withColumn("shard", F.spark_partition_id())
            .mapInArrow(partial(_write_shard, encoder, layout), _BLOCKS_SCHEMA)
            .write.option("parquet.block.size", _ROW_GROUP_BYTES)
            .parquet(f"{self.folder}/blocks", compression="none")
        )
        self._write_index()
        return self

    def index(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder}/index", _INDEX_SCHEMA)

    def documents(self, id_column: str = "doc_id") -> DataFrame:
        """Return each document's id, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

        Only the few documents that cross a block boundary are shuffled.
        """
        single_block_docs, fragments = (
            self._blocks().mapInArrow(
                partial(_read_fragments, whole), _FRAGMENTS_SCHEMA
            )
            for whole in (True, False)
        )
        sorted_fragments = F.sort_array(F.collect_list(F.struct("block_offset", "ids")))
        reassembled_docs = fragments.groupBy("shard", "id", "offset", "n_tokens").agg(
            F.aggregate(
                sorted_fragments, F.lit(b""), lambda acc, x: F.concat(acc, x.ids)
            ).alias("ids")
        )
        shard_starts = self.index().filter("offset = 0").select("shard", "start")
        return (
            reassembled_docs.unionByName(single_block_docs.drop("block_offset"))
            .join(broadcast_if_small(shard_starts), "shard")
            .select(
                F.col("id").alias(id_column),
                F.expr("start + offset AS start"),
                "n_tokens",
                "ids",
            )
        )

    def between(self, start: int, stop: int) -> DataFrame:
        """Return the token range ``[start, stop)`` as one row of ``start`` and ``ids`` per block.

        Blocks outside the range are pruned using the index and are not read or decompressed.
        """
        entries = self.index().filter(
            f"greatest(start, {start:d}) < least(start + n_ids, {stop:d})"
        )
        block_key = F.struct("shard", "offset")
        first, last = entries.select(F.min(block_key), F.max(block_key)).first()
        shard = F.col("shard")
        offset = F.col("offset")
        in_range = F.lit(False)
        if first:
            in_range = (
                shard.between(first.shard, last.shard)
                & ((shard > first.shard) | (offset >= first.offset))
                & ((shard < last.shard) | (offset <= last.offset))
            )
        starts = broadcast_if_small(entries.select("shard", "offset", "start"))
        blocks = (
            self._blocks()
            .filter(in_range)
            .drop("documents")
            .join(starts, ["shard", "offset"])
        )
        return blocks.mapInArrow(
            partial(_read_range, start, stop), "start long, ids binary"
        )

    def _blocks(self) -> DataFrame:
        return read_parquet(self.spark, f"{self.folder}/blocks", _BLOCKS_SCHEMA)

    def _write_index(self) -> None:
        entries = self._blocks().withColumn("file", F.col("_metadata.file_name"))
        with ScratchDirectory(self.spark) as scratch:
            shard_sizes = scratch.stage(
                entries.groupBy("shard").agg(F.sum("n_ids").alias("size"))
            )
            shard_ends = running_sum(
                shard_sizes.withColumn("end", F.col("size")), [], "shard", ["end"]
            )
            (
                entries.join(broadcast_if_small(scratch.stage(shard_ends)), "shard")
                .withColumn("start", F.expr("end - size + offset"))
                .select("shard", "offset", "start", "n_ids", "file", "plane_bytes")
                .write.parquet(f"{self.folder}/index")
            )


def _write_shard(
    encoder: TextEncoder, layout: TokenFileLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split one shard's token ids into blocks, buffering at most one batch and one block."""
    buffer = np.zeros(0, np.int32)
    n_written = 0
    documents = None
    for batch, ids, offsets in encoder.encode(batches):
        shard = batch["shard"][0].as_py()
        fields = [batch["id"], n_written + len(buffer) + offsets[:-1], np.diff(offsets)]
        batch_docs = pa.StructArray.from_arrays(fields, ["id", "offset", "n_tokens"])
        documents = (
            batch_docs
            if documents is None
            else pa.concat_arrays([documents, batch_docs])
        )
        buffer = np.concatenate([buffer, ids])
        while len(buffer) >= layout.block_ids:
            yield _encode_block(
                shard, n_written, buffer[: layout.block_ids], documents, layout
            )
            buffer = buffer[layout.block_ids :]
            n_written = n_written + layout.block_ids
        documents = _overlapping_documents(
            documents, n_written, n_written + len(buffer)
        )
    if len(buffer):
        yield _encode_block(shard, n_written, buffer, documents, layout)


def _encode_block(
    shard: int,
    offset: int,
    ids: np.ndarray,
    documents: pa.StructArray,
    layout: TokenFileLayout,
) -> pa.RecordBatch:
    frames = planes.compress(ids, layout.plane_bits, layout.level)
    block_docs = _overlapping_documents(documents, offset, offset + len(ids))
    return pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "offset": pa.array([offset], pa.int64()),
            "n_ids": pa.array([len(ids)], pa.int32()),
            "plane_bits": pa.array([layout.plane_bits], pa.int32()),
            "plane_bytes": pa.array([list(map(len, frames))], pa.list_(pa.int32())),
            "documents": pa.ListArray.from_arrays([0, len(block_docs)], block_docs),
            "planes": pa.array([frames]),
        }
    )


def _overlapping_documents(
    documents: pa.StructArray, start: int, stop: int
) -> pa.StructArray:
    offsets = documents.field("offset").to_numpy()
    return documents[
        np.searchsorted(offsets, start, "right") - 1 : np.searchsorted(offsets, stop)
    ]


def _decompress_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, np.ndarray]]:
    for batch in batches:
        for block in batch.to_struct_array():
            decompress_args = (
                block[name].as_py() for name in ("planes", "plane_bits", "n_ids")
            )
            yield block, planes.decompress(*decompress_args)


def _read_fragments(
    whole: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's complete documents if ``whole``, otherwise its partial documents."""
    for block, ids in _decompress_blocks(batches):
        documents = pa.RecordBatch.from_struct_array(block["documents"].values)
        starts = np.maximum(documents["offset"].to_numpy() - block["offset"].as_py(), 0)
        boundaries = np.append(starts, len(ids))
        fragments = (
            documents.add_column(0, "shard", pa.repeat(block["shard"], len(starts)))
            .add_column(1, "block_offset", pa.repeat(block["offset"], len(starts)))
            .append_column("ids", binary_array(ids, boundaries))
        )
        yield fragments.filter(
            (np.diff(boundaries) == documents["n_tokens"].to_numpy()) == whole
        )


def _read_range(
    start: int, stop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, ids in _decompress_blocks(batches):
        block_start = block["start"].as_py()
        ids_in_range = ids[max(start - block_start, 0) : stop - block_start]
        yield pa.record_batch(
            {"start": [max(start, block_start)], "ids": [ids_in_range.tobytes()]}
        )
