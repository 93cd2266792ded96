"""Small-file I/O and directory listing through the same Hadoop FileSystem API that Spark uses."""

from __future__ import annotations

import re
import uuid
from typing import Any

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Matches the start of file names that Spark's readers treat as hidden and skip.
HIDDEN_NAME_PATTERN = r"(?:\.|_[^=/]*(?:/|$))"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise FileNotFoundError(f"there is nothing at {path}")


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a small directory. Returns an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def has_hidden_files(
    spark: SparkSession, folder: str, ignore_pattern: re.Pattern[str]
) -> bool:
    """Check recursively for names that Spark's readers skip, except ``ignore_pattern`` matches."""
    dir_glob = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    while _glob_status(spark, f"{dir_glob}/*"):
        names = (
            entry.getPath().getName()
            for entry in _glob_status(spark, f"{dir_glob}/[_.]*")
        )
        if any(
            re.match(HIDDEN_NAME_PATTERN, name) and not ignore_pattern.fullmatch(name)
            for name in names
        ):
            return True
        dir_glob += "/*"
    return False


def absolute_path(spark: SparkSession, folder: str) -> str:
    """Return the absolute path of ``folder`` without scheme, authority or trailing slash."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")


def relative_path(spark: SparkSession, uri: Column, folder: str) -> Column:
    """Return a file's path relative to ``folder``, or its name if ``folder`` is the file itself."""
    root = absolute_path(spark, folder)
    path = percent_decode(F.regexp_replace(uri, r"\A[^:]+:(//[^/]*)?", ""))
    subpath = F.substr(path, F.lit(len(root) + 2))
    return F.when(subpath != "", subpath).otherwise(F.substring_index(path, "/", -1))


def percent_decode(encoded_path: Column) -> Column:
    """Decode a percent-encoded path, preserving literal plus signs."""
    return F.try_url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small metadata file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small metadata file. Raises ``FileExistsError`` if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, f"{path.rpartition('/')[0]}/.pending-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_status(spark: SparkSession, pattern: str) -> Any:
    """Return the entries matching a glob as a JVM array, without copying them to Python."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return fs.globStatus(hadoop_path) or []
