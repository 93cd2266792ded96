"""Content-addressed versioning of raw files: a name-to-digest manifest and deduplicated content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.fingerprints import chunk_file_lines, file_digests
from riskloom.operators.skew import salted_lookup_join
from riskloom.sources import raw_files
from riskloom.sources.scratch import ScratchDirectory
from riskloom.sources.versioned import VersionedFolder


def read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a folder, byte for byte, into a lines table with no ingestion order.

    Spark estimates the table's size from the file names alone, so use the ``merge`` hint in joins
    to prevent it from being broadcast.
    """
    lines = raw_files.read_lines(raw_files.list_files(spark, folder), folder)
    return lines.withColumn("line_id", F.lit(0).cast("bigint"))


class ContentStore:
    """Immutable, numbered versions of a set of files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.folder = VersionedFolder(spark, root)

    def add(self, lines: DataFrame) -> DataFrame:
        """Store the files in a lines table as the next version, and return their manifest.

        ``first_file`` is the version's earliest file with the same content, which may be the file
        itself. ``first_version`` is the version that first stored the content.
        """
        draft = self.folder.draft()
        with ScratchDirectory(lines.sparkSession) as scratch:
            chunks = scratch.stage(chunk_file_lines(lines))
            digests = scratch.stage(file_digests(chunks))
            contents = digests.groupBy("content_md5").agg(
                F.min(F.struct("first_line", "file_name"))["file_name"].alias(
                    "first_file"
                )
            )
            first_version = F.lit(draft.number)
            if draft.previous:
                stored_chunks = self.folder.accumulated("contents", with_version=True)
                first_chunks = stored_chunks.filter("chunk_no = 0").select(
                    "content_md5", "_version"
                )
                contents = contents.join(first_chunks, "content_md5", "left")
                first_version = F.coalesce("_version", first_version)
            manifest = salted_lookup_join(digests, contents, ["content_md5"]).select(
                "file_name",
                "n_lines",
                "size_bytes",
                "content_md5",
                "first_file",
                F.expr("first_file != file_name AS is_copy"),
                first_version.cast("bigint").alias("first_version"),
            )
            manifest = draft.write({"manifest": manifest}).table("manifest")
            new_contents = manifest.filter(
                f"NOT is_copy AND first_version = {draft.number}"
            )
            new_chunks = (
                salted_lookup_join(
                    chunks,
                    new_contents.select("file_name", "content_md5"),
                    ["file_name"],
                )
                .filter("content_md5 IS NOT NULL")
                .select("content_md5", "chunk_no", "text")
                .sortWithinPartitions("content_md5", "chunk_no")
            )
            return draft.append({"contents": new_chunks}).publish().table("manifest")

    def manifest(self, version: int | None = None) -> DataFrame:
        """Return a version's manifest (default: latest); raise ``LookupError`` if it is missing."""
        return self.folder.require(version).table("manifest")

    def content(self, content_md5: str) -> DataFrame:
        """Return a digest's chunks in order; joining them with line feeds reconstructs the file."""
        chunks = self.folder.accumulated("contents").filter(
            F.col("content_md5") == content_md5
        )
        return chunks.select("chunk_no", "text").orderBy("chunk_no")

    def restore(self, version: int, output_dir: str) -> None:
        """Restore a version into an empty folder; fail before writing if any content is missing."""
        manifest = self.manifest(version)
        contents = self.folder.accumulated("contents")
        stored_sizes = contents.groupBy("content_md5").agg(
            F.expr("sum(octet_length(text) + 1) - 1 AS size_bytes")
        )
        incomplete_file = manifest.join(
            stored_sizes, stored_sizes.columns, "left_anti"
        ).first()
        if incomplete_file:
            raise FileNotFoundError(
                f"the content of {incomplete_file.file_name} is missing from the store"
            )
        raw_files.write_files(manifest.join(contents, "content_md5"), output_dir)

    def status(self, lines: DataFrame) -> DataFrame:
        """Classify files as new, modified, deleted or unchanged, using only the latest manifest.

        ``is_stored`` indicates whether the manifest has an input file's content under any name.
        """
        manifest = self.manifest()
        old, new = (
            files.selectExpr(
                "file_name",
                f"content_md5 AS {prefix}_md5",
                f"size_bytes AS {prefix}_size_bytes",
            )
            for prefix, files in (
                ("old", manifest),
                ("new", file_digests(chunk_file_lines(lines))),
            )
        )
        stored_digests = manifest.filter("NOT is_copy").selectExpr(
            "content_md5 AS new_md5", "true AS found"
        )
        file_status = (
            F.when(F.col("old_md5").isNull(), "new")
            .when(F.col("new_md5").isNull(), "deleted")
            .when(F.col("new_md5") != F.col("old_md5"), "modified")
            .otherwise("unchanged")
        )
        return old.join(
            new.join(stored_digests, "new_md5", "left"), "file_name", "full"
        ).select(
            "file_name",
            file_status.alias("file_status"),
            "old_md5",
            "new_md5",
            "old_size_bytes",
            "new_size_bytes",
            F.expr("if(new_md5 IS NULL, NULL, found IS NOT NULL) AS is_stored"),
        )
