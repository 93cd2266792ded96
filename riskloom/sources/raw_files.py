"""List, read and write files on executors, preserving their exact bytes and names.

Spark's readers skip names that start with ``_`` or ``.``, strip byte-order marks and fail on
corrupt files, and its writers generate their own file names. Where that matters, tasks open files
through PyArrow, which supports shared disks, HDFS, S3, GCS and Azure. Files are streamed in chunks.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.skew import get_shuffle_parallelism
from riskloom.session import stage
from riskloom.sources import files

# Non-data files created by writers: commit markers, checksums and temporary output.
METADATA_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|\..*\.(crc|partial)", re.DOTALL
)
_READ_BUFFER_BYTES = 4 << 20
_NAMES_PER_BATCH = 10_000


def list_files(
    spark: SparkSession,
    folder: str,
    materialize: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Recursively list each ``file_name`` under ``folder``, repartitioned for parallel reads.

    Directories at each depth are listed in parallel, so no names are collected to the driver.
    ``materialize`` persists each level so that all consumers see the same snapshot.
    """
    files.require(spark, folder)
    list_level = partial(_list_entries, _resolve_uri(spark, folder))
    entries_df = folders_df = spark.sql("SELECT '' AS file_name, true AS is_folder")
    while not folders_df.isEmpty():
        level_df = materialize(
            folders_df.hint("rebalance").mapInArrow(list_level, entries_df.schema)
        )
        entries_df = entries_df.union(level_df)
        folders_df = level_df.filter("is_folder")
    files_df = entries_df.filter("NOT is_folder").select("file_name")
    return files_df.repartition(get_shuffle_parallelism(spark), "file_name")


def read_lines(files_df: DataFrame, folder: str) -> DataFrame:
    """Read files into ``file_name``, ``line_no`` and ``line_text`` rows.

    Joining a file's lines with line feeds reproduces its exact contents.
    """
    read_partition = partial(_read_lines, _resolve_uri(files_df.sparkSession, folder))
    lines_df = files_df.mapInArrow(
        read_partition, "file_name string, line_no bigint, line_text binary"
    )
    return lines_df.withColumn("line_text", F.col("line_text").cast("string"))


def read_texts(files_df: DataFrame, folder: str) -> DataFrame:
    """Read whole files into ``file_name`` and ``file_text`` rows.

    Compression is inferred from the file extension. The text is null for unreadable files.
    """
    read_partition = partial(_read_texts, _resolve_uri(files_df.sparkSession, folder))
    texts_df = files_df.mapInArrow(read_partition, "file_name string, file_text binary")
    return texts_df.withColumn("file_text", F.col("file_text").cast("string"))


def write_files(chunks_df: DataFrame, folder: str, ending: bytes = b"") -> None:
    """Write one file per ``file_name`` into an empty directory.

    Each file contains its ``text`` chunks in ``chunk_no`` order, joined by line feeds and followed
    by ``ending``. Files are written to a temporary path and renamed once complete, so task failures
    and retries are safe.
    """
    spark = chunks_df.sparkSession
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, folder)
    if (
        filesystem.exists(hadoop_path)
        and filesystem.listStatusIterator(hadoop_path).hasNext()
    ):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.mkdirs(hadoop_path)
    (
        chunks_df.repartition(get_shuffle_parallelism(spark), "file_name")
        .sortWithinPartitions("file_name", "chunk_no")
        .selectExpr("file_name", "CAST(text AS BINARY) AS data")
        .mapInArrow(
            partial(_write, _resolve_uri(spark, folder), ending), "file_name string"
        )
        .write.format("noop")
        .mode("append")
        .save()
    )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, folder)
    return re.sub(
        "^s3a:", "s3:", filesystem.makeQualified(hadoop_path).toUri().toASCIIString()
    )


def _iter_file_names(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    return (name for batch in batches for name in batch["file_name"].to_pylist())


def _list_entries(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for folder in _iter_file_names(batches):
        entries = (
            {
                "file_name": posixpath.join(folder, entry.base_name),
                "is_folder": not entry.is_file,
            }
            for entry in filesystem.get_file_info(
                fs.FileSelector(posixpath.join(root, folder))
            )
            if not METADATA_FILE_PATTERN.fullmatch(entry.base_name)
        )
        for rows in batched(entries, _NAMES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(rows))


def _read_lines(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for name in _iter_file_names(batches):
        next_line_no = 1
        with filesystem.open_input_stream(f"{root}/{name}", compression=None) as stream:
            for lines in _iter_complete_lines(stream):
                line_numbers = range(next_line_no, next_line_no + len(lines))
                columns = [
                    pa.repeat(name, len(lines)),
                    pa.array(line_numbers),
                    pa.array(lines),
                ]
                yield pa.record_batch(columns, ["file_name", "line_no", "line_text"])
                next_line_no += len(lines)


def _iter_complete_lines(stream: pa.NativeFile) -> Iterator[list[bytes]]:
    partial_line = b""
    while data := stream.read(_READ_BUFFER_BYTES):
        *lines, partial_line = (partial_line + data).split(b"\n")
        if lines:
            yield lines
    yield [partial_line]


def _read_texts(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    for name in _iter_file_names(batches):
        try:
            with filesystem.open_input_stream(f"{root}/{name}") as stream:
                text = stream.read()
        except OSError:
            text = None
        yield pa.record_batch(
            {"file_name": [name], "file_text": pa.array([text], pa.binary())}
        )


def _write(
    uri: str, ending: bytes, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = fs.FileSystem.from_uri(uri)
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for name, file_chunks in groupby(chunks, itemgetter("file_name")):
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} is not the name of a file inside the folder")
        temp_path = f"{root}/.{uuid.uuid4().hex}.partial"
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            for index, chunk in enumerate(file_chunks):
                stream.write(b"\n" * (index > 0) + chunk["data"])
            stream.write(ending)
        filesystem.create_dir(posixpath.dirname(f"{root}/{name}"))
        filesystem.move(temp_path, f"{root}/{name}")
        yield pa.record_batch({"file_name": [name]})
